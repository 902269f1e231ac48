"""Searching texts: ranked documents, benchmark items, licences, secrets and token counts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from panelfx.llm import search
from panelfx.llm.decontamination import items_too_short, with_benchmark_items
from panelfx.llm.licenses import BREAK, CUE, LONG_TEMPLATE, WORD, NoticeFinder, all_wordings, license_notices, places_of, without_parts
from panelfx.llm.secrets import CANDIDATE, forest_from, judged, redact, secrets_in_documents
from panelfx.llm.token_counts import read_vocabulary, token_counts


def test_top_k_matches_scores_of_all_documents(spark):
    rng = random.Random(6)
    vocabulary = ["w%d" % i for i in range(80)]
    texts = {i: " ".join(rng.choices(vocabulary, [1 / (j + 1) for j in range(80)], k=rng.randint(1, 60))) for i in range(400)}
    texts |= {400: None, 401: "", 402: "...", 403: texts[10], 404: texts[10].upper()}
    bags = {i: Counter(w.lower() for w in (t or "").split() if w != "...") for i, t in texts.items()}
    mean = sum(sum(b.values()) for b in bags.values()) / len(bags)
    df = Counter(w for b in bags.values() for w in b)

    def score(query, doc):
        size = search.K1 * (1 - search.B + search.B * sum(bags[doc].values()) / mean)
        return sum(n * math.log1p((len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * bags[doc][w] * (search.K1 + 1) / (bags[doc][w] + size)
                   for w, n in bags[query].items() if w in bags[doc])

    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    queries = docs.where("doc_id % 10 = 0 or doc_id > 400")
    got = {(r.query_id, r["rank"]): r for r in search.top_k(docs, queries, 5).collect()}
    for q in [i for i in texts if i % 10 == 0 or i > 400]:
        ranked = sorted(((-round(score(q, d), 9), d) for d in bags if score(q, d) > 0))[:5]
        assert [got[q, n + 1].doc_id for n in range(len(ranked))] == [d for _, d in ranked]
        assert all(got[q, n + 1].score == pytest.approx(-s) for n, (s, _) in enumerate(ranked))
        assert (q, len(ranked) + 1) not in got
    assert search.top_k(docs.limit(0), queries.limit(0)).count() == 0
    assert search.top_k(docs.where("doc_id in (400, 401, 402)"), queries).count() == 0


def test_every_shard_prunes_without_losing_matches(spark, monkeypatch):
    """Small shards and blocks, frequent words and many equal texts; the result must not depend on them."""
    rng = random.Random(16)
    words = ["w%d" % i for i in range(300)]
    texts = [" ".join(rng.choices(words, [1 / (j + 1) for j in range(300)], k=rng.randint(5, 120))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:40] * 3)), "doc_id long, text string").coalesce(1)
    queries = docs.where("doc_id % 7 = 0")
    whole = sorted(map(tuple, search.top_k(docs, queries, 10**6).where("rank <= 8").collect()))
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 50)
    assert sorted(map(tuple, search.top_k(docs, queries, 8).collect())) == whole


def test_queries_share_the_reading_of_a_shard(spark, monkeypatch):
    """200 queries on one shard: the work is done for many at a time, and splitting them changes nothing."""
    rng = random.Random(17)
    words = ["w%d" % i for i in range(2000)]
    texts = [" ".join(rng.choices(words, [1 / (j + 1) for j in range(2000)], k=60)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    row = search.build_shards(docs).first()
    terms = search.query_terms(docs, "doc_id").toPandas()
    queries = search.QueryBlock(terms["query_id"].to_numpy(), terms["term"].to_numpy().view("uint64"), terms["count"].to_numpy(float))
    calls, sums = [], search.Shard._sums
    monkeypatch.setattr(search.Shard, "_sums", lambda *a: calls.append(1) or sums(*a))
    together, apart = [[] for _ in texts], [[] for _ in texts]
    queries.search(search.Shard(list(row), 60.0), 5, together)
    assert len(calls) <= 4
    monkeypatch.setattr(search, "POSTINGS_AT_ONCE", 1)
    queries.search(search.Shard(list(row), 60.0), 5, apart)
    assert together == apart and all(len(b) == 5 and b[0][1] == i for i, b in enumerate(together))


def test_benchmark_items_with_changed_values(spark):
    item = "On Monday the farmer Alice sold 12 boxes of apples for 5 dollars each and Alice kept 12 boxes at home."
    items = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (4, "every good cook knows his seven sharp knives by name")],
                                  "item_id long, text string")
    texts = {
        "verbatim": "Some words before. " + item + " And after.",
        "decorated": item.replace(" ", "*** "),
        "changed": "x y z. " + item.replace("Alice", "Bob").replace("12", "31").replace("dollars", "euros"),
        "inconsistent": item.replace("12", "7", 1).replace("Alice", "Bob", 1).replace("5", "12", 1),
        "other": "On Monday the farmer went home and slept for 12 hours.",
        "null": None, "empty": "", "blank": " \n\n ",
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    got = {r.name: r.found for r in with_benchmark_items(docs, items, 0.6, "found").collect()}
    assert {n for n, f in got.items() if f} == {"verbatim", "decorated", "changed"}
    assert [(f.item_id, f.changed_values) for f in got["verbatim"]] == [(1, 0)]
    assert got["changed"][0].changed_values == 3
    assert with_benchmark_items(docs, items.limit(0), name="f").where("size(f) > 0").count() == 0


def test_names_that_start_sentences_are_placeholders(spark):
    item = "Natalia sold 48 clips to her friends. Natalia then sold half as many in May. How many clips did Natalia sell in all?"
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [item, item.replace("Natalia", "Igor").replace("48", "62"), item.replace(" ", "\t"), item.replace("Natalia", "Igor", 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: r.f for r in with_benchmark_items(docs, items, name="f").collect()}
    assert [(f.coverage, f.changed_values) for i in range(3) for f in got[i]] == [(1.0, 0), (1.0, 2), (1.0, 0)]
    assert all(f.coverage < 1 for f in got[3])


def test_each_occurrence_of_an_item_has_its_own_values(spark):
    item = "On Monday the farmer Alice sold 12 boxes of apples for 5 dollars each and Alice kept 12 boxes at home."
    other = item.replace("Alice", "Bob").replace("12", "31").replace("5", "8")
    third = item.replace("Alice", "Carol").replace("12", "44").replace("5", "9")
    docs = spark.createDataFrame([(f"{item} {other}",), (f"{other} {item} {third}",), (f"{other} Then came rain. {third}",)], "text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = [[(f.coverage, f.changed_values) for f in r.f] for r in with_benchmark_items(docs, items, name="f").collect()]
    assert got == [[(1.0, 0)], [(1.0, 0)], [(1.0, 3)]]


def test_items_with_few_common_words_are_found_by_exact_copies(spark):
    items = ["What is 12 + 34?", "Solve 3x + 5 = 20 for x", "Name Ohm's law", "1 2 3 4 5 6 7 8 9 10 11 12"]
    texts = [f'First: "{i}" Then more.' for i in items] + ["What is 12 - 34?", "What is 12 + 35?", "Solve 3x + 5 = 21 for x", "1 2 3 4 5 6 7 8 9 10 11", "name the law", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.i: [f.item_id for f in r.f] for r in with_benchmark_items(docs, table, name="f").collect()}
    assert got == {i: [i] if i < len(items) else [] for i in range(len(texts))}


def test_short_items_shared_ids_and_articles(spark):
    story = "the quiet river runs past seven old mills before it reaches the harbour of our town"
    other = "nobody in the whole village could remember who had painted the little chapel blue"
    items = spark.createDataFrame([(1, "Paris"), (2, story), (2, other), (2, "what is 7 + 8?"), (3, "one km loaf"), (4, "buy bread")], "item_id long, text string")
    texts = ["A trip to Paris.", f"x {story} y", f"x {other} y", "so what is 7 + 8?", "one a loaf", "buy bread", f"{story} and {other}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for block_chars in (16_000_000, 100):
        got = {r.i: [tuple(f) for f in r.f] for r in with_benchmark_items(docs, items, name="f", block_chars=block_chars).collect()}
        assert got == {0: [], 1: [(2, 1.0, 0)], 2: [(2, 1.0, 0)], 3: [(2, 1.0, 0)], 4: [], 5: [], 6: [(2, 1.0, 0)]}
    assert {r.text for r in items_too_short(items).collect()} == {"Paris", "buy bread"}


def test_license_notices(spark):
    texts = ["Hello.\nLicensed under the Apache License, Version 2.0.", "This work is licensed under the GNU General Public License, version 2.",
             "Licensed under CC BY-NC-SA 4.0.", "Get a driving licence soon.", "nothing", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", "text", license_notices(F.col("text")).alias("n")).collect()
    got = {r.i: [(n.license, n.confirmed) for n in r.n] for r in rows}
    assert got[0] == [("Apache-2.0", True)] and got[1] == [("GPL-2.0", True)] and got[2] == [("CC-BY-NC-SA-4.0", True)]
    assert got[3] == [(None, False)] and got[4] == got[5] == got[6] == []
    notice = rows[0].n[0]
    assert rows[0].text[notice.start:notice.start + notice.length].startswith("Licensed under")


def test_secrets_are_found_and_redacted(spark):
    """All credentials here are random strings made up for the test."""
    rng = random.Random(9)
    made_up = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(80)]
    texts = [f'see api token = "{s}" in use' for s in made_up] + [f"card {rng.randrange(10**15, 10**16)} paid" for _ in range(80)]
    forest = forest_from(spark.createDataFrame([(t,) for t in texts], "text string"))
    new = "".join(rng.choices("0123456789abcdef", k=40))
    odd = [f'my secret key = "{new}", number 1234567890123456.', "no secret", "", None, new * 400]
    docs = spark.createDataFrame(list(enumerate(odd)), "i int, text string")
    text = F.col("text")
    got = [r.t for r in docs.select("i", redact(text, judged(text, forest)).alias("t")).orderBy("i").collect()]
    assert got[0] == 'my secret key = "[REDACTED]", number 1234567890123456.'
    assert got[1:4] == odd[1:4]
    rebuilt = docs.select("text", redact(text, judged(text, forest), 2.0).alias("t")).where("not text <=> t")
    assert rebuilt.count() == 0 and docs.where(text.rlike(CANDIDATE)).count() == 2
    assert forest_from(docs.limit(0)) is None


def test_wrapped_full_and_double_license_notices(spark):
    gpl = ("/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n */\nint x;")
    mpl = "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy"
    bsd = "// Redistribution and use in source and binary forms, with or without\n// modification, are permitted provided that"
    texts = {gpl: {"GPL-3.0"}, mpl: {"MPL-2.0"}, bsd: {"BSD-3-Clause"}, "Licensed under the MIT License": {"MIT"},
             "Licensed under the MIT License or the Apache License, Version 2.0.": {"MIT", "Apache-2.0"},
             "Intro.\n" + all_wordings()["GPL-2.0"][-1]: {"GPL-2.0"}, "This licence is not under discussion, MIT is a school.": set()}
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: {n.license for n in r.n if n.confirmed} for r in docs.select("i", license_notices(F.col("text")).alias("n")).collect()}
    assert got == dict(enumerate(texts.values()))


def test_ranked_templates_find_what_a_comparison_with_all_finds():
    """Texts made up of wordings and other words; every template is compared with every word."""
    rng, wordings = random.Random(5), all_wordings()
    known = sorted({(name, tuple(WORD.findall(w.lower()))) for name, ws in wordings.items() for w in ws})
    finder = NoticeFinder(wordings)
    short = [w for ws in wordings.values() for w in ws if len(w) < 400]
    for _ in range(40):
        parts = [rng.choice(short) if rng.random() < 0.5 else " ".join(rng.choices("the house of licensed under rain MIT and 2.0 was".split(), k=9)) for _ in range(4)]
        text = "".join(p + rng.choice([". Then ", "\n\n", " in "]) for p in parts)
        words = [m.group().lower() for m in WORD.finditer(text)]
        want = without_parts([(name, places, 0.0) for name, template in known for places in places_of(template, words)])
        got = {n["license"] for n in finder.find(text) if n["confirmed"]}
        spans = [m.start() for m in WORD.finditer(text)]
        # A short wording counts within one sentence that speaks of a licence.
        sentences = [0, *(m.end() for m in BREAK.finditer(text)), len(text)]
        whole = {name for name, p, _ in want
                 if len(p) > LONG_TEMPLATE or any(a <= spans[p[0]] and spans[p[-1]] < b and re.search(CUE, text[a:b]) for a, b in zip(sentences, sentences[1:]))}
        assert whole == got, text


def test_unquoted_and_unnamed_secrets_are_redacted(spark):
    """All credentials here are random strings made up for the test."""
    rng = random.Random(12)

    def made_up(n: int) -> str:
        return "a1" + "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=n - 2))

    texts = [f"API_TOKEN={made_up(rng.randint(18, 44))}" for _ in range(150)]
    texts += [f"paid with {rng.randrange(10**(n - 1), 10**n)} today" for n in range(16, 40) for _ in range(5)]
    texts += [f"see commit {rng.randrange(16**39, 16**40):x} for more" for _ in range(60)]
    forest = forest_from(spark.createDataFrame([(t,) for t in texts], "text string"))
    new = made_up(24)
    forms = ["API_KEY=%s", "export DB_PASSWORD_2_PRODUCTION=%s", "https://example.org/a?token=%s&page=2", "api_key_2_production: %s", "SESSION=%s",
             "he pasted %s there", "secret=%s=="]
    docs = spark.createDataFrame([(f, f % new) for f in forms], "form string, text string")
    got = {r.form: r.t for r in docs.select("form", redact(F.col("text"), judged(F.col("text"), forest)).alias("t")).collect()}
    assert all(new not in t for t in got.values()), got
    assert got["API_KEY=%s"] == "API_KEY=[REDACTED]" and got["secret=%s=="] == "secret=[REDACTED]"
    assert got[forms[1]] == "export DB_PASSWORD_2_PRODUCTION=[REDACTED]"
    harmless = spark.createDataFrame([("paid with 1234567890123456789 today",), (texts[-1],)], "text string")
    assert harmless.where(redact(F.col("text"), judged(F.col("text"), forest)) != F.col("text")).count() == 0


def test_short_and_digit_free_secrets_after_a_credential_name(spark, tmp_path):
    """All credentials here are made up for the test."""
    rng = random.Random(3)
    rows = [(i, f"API_KEY={''.join(rng.choices('abcdefghijklmnopqrstuvwxyz0123456789', k=24))}") for i in range(100)]
    rows += [(i, f"paid with {rng.randrange(10**15, 10**16)} today") for i in range(100, 200)]
    rows += [(200, "password=hunter2xyz99"), (201, "API_KEY=abcdefghijklmnopqrstuvwx"), (202, "my password: hunter2xyz99, twice: password=hunter2xyz99"),
             (203, "The key: everything matters."), (204, None), (205, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted((r.doc_id, r.start, r.length) for r in secrets_in_documents(spark, str(tmp_path)).where("doc_id >= 200").collect())
    assert got == [(200, 9, 12), (201, 8, 24), (202, 13, 12), (202, 43, 12)]


def test_token_counts_match_the_tokenizer(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tied = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -2.0), ("aba", -3.0),
            *[(f"<0x{i:02X}>", -9.0) for i in range(256)]]
    rng = random.Random(1)
    texts = ["", None, " ", "a  b", " lead", "line\nfeed\ttab", "漢字 and ½ \U0001F600\U0001F601", "▁odd▁", "<0x0A> </s> <unk>", "ab" * 300]
    texts += ["".join(rng.choices("ab c", k=12)) for _ in range(60)] + ["The quick brown fox, 1234 times: naïve café!"]
    for pieces in (vocabulary, tied):
        tokenizer = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
        docs = spark.createDataFrame([(t,) for t in texts], "text string")
        for r in docs.select("text", token_counts(pieces, F.col("text")).alias("c")).collect():
            assert r.c.tokens == len(tokenizer.encode(r.text or "").ids), repr(r.text)
