"""Models on texts: held-out accuracy and comparisons with plain computations."""

from __future__ import annotations

import math
import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelfx.llm import language_model
from panelfx.llm.language import document_languages, learn_prototypes, predict_language
from panelfx.llm.language_model import DISCOUNT, cross_entropy_difference
from panelfx.llm.toxicity import toxicity_scores, train_toxicity_chain


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    calm, rude, vile = ["river", "stone", "cloud", "letter", "garden", "window"], ["blarg", "zonk"], ["grix", "vump"]

    def row(i: int) -> tuple:
        kind = rng.choice(["calm"] * 3 + ["rude", "vile"])
        words = rng.choices(calm, k=30) + rng.choices({"calm": calm, "rude": rude, "vile": vile}[kind], k=3)
        rng.shuffle(words)
        return i, " ".join(words), int(kind == "rude"), int(kind == "vile"), int(kind != "calm")

    rows = [row(i) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, rude int, vile int, toxic int")
    chain = train_toxicity_chain(frame.where("doc_id < 600"), ["rude", "vile", "toxic"])
    assert [len(w) - len(chain.words) - 1 for w in chain.weights] == [0, 1, 2]
    test = frame.where("doc_id >= 600").select("rude", "vile", "toxic", toxicity_scores(chain, F.col("text")).alias("p"))
    right = sum((r.p[c] >= cut) == bool(r[c]) for r in test.collect() for c, cut in zip(chain.categories, chain.cuts))
    assert right >= 0.98 * 900
    odd = spark.createDataFrame([(None,), ("",), ("??",)], "text string").select(toxicity_scores(chain, F.col("text")).alias("p"))
    assert all(r.p.toxic < chain.cuts[-1] for r in odd.collect())


def test_toxicity_without_examples_rejects_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int")
    chain = train_toxicity_chain(empty, ["toxic"])
    assert spark.createDataFrame([("any",)], "text string").select(toxicity_scores(chain, F.col("text")).alias("p")).first().p.toxic < 1e-9


def test_language_accuracy_on_held_out_documents(spark, sf001):
    found = document_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    right, n = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("lang")).first()
    assert right >= 0.98 * n


def test_language_of_odd_texts(spark):
    rows = [("der hund und die katze", "de"), ("the dog and the cat", "en"), (None, "en"), ("???", "xx"), ("the", None)]
    prototypes = learn_prototypes(spark.createDataFrame(rows, "text string, lang string"))
    assert set(prototypes) == {"de", "en"}
    texts = spark.createDataFrame([(None,), ("",), ("12 _ ½",), ("the cat",), ("DIE KATZE",), ("汉",)], "text string")
    got = [r.p for r in texts.coalesce(1).select(predict_language(prototypes, F.col("text")).alias("p")).collect()]
    assert [p.lang for p in got[:5]] == ["und", "und", "und", "en", "de"]
    assert all(0 <= p.score <= 1 for p in got) and got[5].lang in ("de", "en")
    assert texts.select(predict_language({}, F.col("text")).alias("p")).where("p.lang <> 'und'").count() == 0


def test_cross_entropy_difference_matches_a_plain_computation(spark):
    rng = random.Random(8)
    texts = {i: " ".join(rng.choices(["a", "b", "c", "d", "e", "rare%d" % i], [9, 7, 5, 3, 2, 1], k=40)) for i in range(60)}
    texts |= {60: None, 61: "", 62: "-- !"}
    target = {i for i in texts if i % 3 == 0}
    size = 5
    totals = Counter(w for t in texts.values() for w in (t or "").split() if w[0].isalpha())
    known = {w for w, _ in sorted(totals.items(), key=lambda x: (-x[1], x[0]))[:size - 1]}
    words = {i: [w if w in known else "" for w in (t or "").split() if w[0].isalpha()] for i, t in texts.items()}

    def model(keys):
        pairs, single = Counter(), Counter()
        for i in keys:
            pairs.update(zip(["^", *words[i]], words[i]))
            single.update(words[i])
        n = sum(single.values()) + size

        def loss(before, word):
            alone = (single[word] + 1) / n
            total = sum(c for (b, _), c in pairs.items() if b == before)
            kinds = sum(b == before for b, _ in pairs)
            return -math.log((max(pairs[before, word] - DISCOUNT, 0) + DISCOUNT * kinds * alone) / total if total else alone)
        return loss

    near, far = model(target), model(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    keys = spark.createDataFrame([(i,) for i in target], "k long")
    got = {r.doc_id: r for r in cross_entropy_difference(docs, keys, size=size).collect()}
    for i, own in words.items():
        assert got[i].n_words == len(own)
        if own:
            want = sum(near(b, w) - far(b, w) for b, w in zip(["^", *own], own)) / len(own)
            assert got[i].score == pytest.approx(want, abs=2e-3)
        else:
            assert got[i].score is None


def test_scores_tell_rare_words_apart(spark):
    common = " ".join("w%d" % i for i in range(5000))
    texts = {0: common, 1: common, 2: "violin sonata", 3: "violin sonata", 4: "diesel engine", 5: "diesel engine", 6: None}
    docs = spark.createDataFrame([*texts.items(), (5, "diesel engine"), (None, "violin sonata")], "doc_id long, text string")
    got = cross_entropy_difference(docs, spark.createDataFrame([(0,), (2,)], "k long")).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == len(texts) + 2 and scores[6] is None
    assert scores[2] == scores[3] == scores[None] < scores[4] - 0.5


def test_scores_need_little_disk_however_the_texts_are_cut(spark, monkeypatch):
    rng = random.Random(3)
    texts = [(i, " ".join("w%d" % rng.randrange(5000) for _ in range(500))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    keys = spark.createDataFrame([(i,) for i in range(0, 300, 3)], "k long")
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def stored() -> int:
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    before = stored()
    whole = {r.doc_id: r.score for r in cross_entropy_difference(docs, keys).collect()}
    assert 0 < stored() - before < 10 * 300 * 500
    monkeypatch.setattr(language_model, "BLOCK_WORDS", 20_000)
    monkeypatch.setattr(language_model, "GROUP_HASHES", 30_000)
    cut = {r.doc_id: r.score for r in cross_entropy_difference(docs, keys).collect()}
    assert len(whole) == 300 and cut == pytest.approx(whole, abs=1e-12)
