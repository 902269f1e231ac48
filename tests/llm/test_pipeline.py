"""The corpus pipeline on odd documents: nulls, blanks, copies, repeated ids and extra columns."""

from __future__ import annotations

import tempfile

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, key int, score double"
ITEM = "every good cook in our small old town knows his seven sharp knives by name and by weight"
TOKEN = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test


def _folder(spark) -> str:
    folder = tempfile.mkdtemp(prefix="panelfx-corpus-")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, int(i % 2)) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def _row(i, text):
    return i, text, "en", None, len(text) if text is not None else None, "x", 1, 0.5


def test_stages_keep_clean_documents_and_columns(spark):
    folder = _folder(spark)
    texts = {1: None, 2: "", 3: f"Intro words. {ITEM} And more.", 4: f'use token = "{TOKEN}" here', 5: "a calm letter about gardens and rain",
             6: "a calm letter about gardens and rain", 7: "long " * 30_000}
    rows = [_row(i, t) for i, t in texts.items()] + [_row(5, texts[5]), _row(None, "nobody knows my number")]
    rows += [_row(i, f"page{i} " + ("you rotten scoundrel" if i % 2 else "you kind neighbour") + f" number{i} says{i} so{i}") for i in range(100, 160)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), SCHEMA)
    got = docs.collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 1, 4, 5, 7, *range(100, 160, 2)]
    by_id = {r.doc_id: r for r in got}
    assert by_id[4].text == 'use token = "[REDACTED]" here'
    assert by_id[1].text is None and by_id[7].text == texts[7] and by_id[7].n_chars == len(texts[7])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs.where("doc_id is not null"), folder)
    assert packed.select("doc_id").distinct().count() == len(got) - 1


def test_rows_that_repeat_an_id_are_judged_by_their_texts(spark):
    schema = SCHEMA + ", _before string, row int"
    copy, own = "a calm letter about gardens and rain", "an old clock strikes nine in the empty hall"
    rows = [(*_row(i, t), "x", 1) for i, t in [(3, copy), (5, copy), (5, own), (7, own), (9, "a third text about boats on the lake"), (9, "a third text about boats on the lake")]]
    docs = spark.createDataFrame(rows, schema)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, copy), (5, own), (9, rows[-1][1])]
    assert kept.columns == docs.columns == corpus_pipeline.redact_secrets(spark, docs, "").columns


def test_stages_accept_an_empty_table(spark):
    folder = _folder(spark)
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
