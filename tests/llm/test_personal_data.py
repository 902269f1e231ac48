"""Personal data found by built-in functions against plain patterns.  All addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from panelfx.llm.personal_data import entities, personal_data, personal_data_in_documents, sanitised

PARTS = ["a", "b.c", "@", ".", "-", "_", " ", "+", "4", "12", "255", "300", "4111 1111 1111 1111", "4111-1111", "1.2.3.4", "(", ")", "é", "😀", "x@y.de",
         "+49 (30) 1234", "7", "0", "\n"]


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def _plain(text: str) -> list[tuple[int, int, str]]:
    def digits(m):
        return re.sub("[^0-9]", "", m)

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, m.end(), kind) for k, (kind, pattern, fine) in enumerate(kinds) for m in re.finditer(pattern, text) if fine(m[0])]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_entities_equal_plain_patterns(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 40))) for _ in range(1500)]
    texts += ["1 " * 5000, "a" * 50_000, "a.b" * 5000 + "@c" + ".d" * 5000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: [(s.start, s.end, s.kind) for s in r.found] for r in frame.select("doc_id", entities(F.col("text")).alias("found")).collect()}
    assert all(got[i] == _plain(t) for i, t in enumerate(texts))


def test_words_that_reveal_an_entity(spark):
    """A name beside one phone number in three different places gives it away, a common word does not, copies prove nothing."""
    phone, other = "+49 30 1234567", "+49 30 7654321"
    rows = [(1, f"Call Zorro at {phone} today."), (2, f"Ask for Zorro, {phone}, before noon."), (3, f"Zorro has the number {phone} now."),
            (4, f"The office is at {other} always."), (5, f"The office is at {other} always."), (6, f"The office is at {other} always."), (7, None)]
    rows += [(i, f"Call the office at noon, number {i}.") for i in range(8, 60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data(frame)
    got = {r.doc_id: r for r in found.select("doc_id", "found", sanitised(F.col("text"), F.col("found")).alias("clean")).collect()}
    assert len(got) == len(rows) and got[7].found == [] and got[7].clean == ""
    assert [(s.kind, s.value) for s in got[2].found] == [("term", "Zorro"), ("phone", phone)]
    assert got[1].clean == "Call [TERM] at [PHONE] today." and got[4].clean == "The office is at [PHONE] always."
    assert got[20].clean == rows[19][1]


def test_rows_that_repeat_an_id_share_its_words(spark):
    """A row without personal data gets the words of its id, other ids and rows without an id don't."""
    phone = "+49 30 1234567"
    rows = [(1, f"Call Zorro at {phone} today."), (2, f"Ask for Zorro, {phone}, before noon."), (3, f"Zorro has the number {phone} now."),
            (2, "Zorro sends regards."), (2, None), (4, "Zorro is away."), (None, f"Near {phone} lives Zorro."), (None, "Zorro again.")]
    rows += [(i, f"Call the office at noon, number {i}.") for i in range(5, 80)]
    found = personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id or 0, r.text, [s.kind for s in r.found]) for r in found.where("doc_id is null or doc_id < 5").collect())
    assert got == [(0, f"Near {phone} lives Zorro.", ["phone"]), (0, "Zorro again.", []), (1, rows[0][1], ["term", "phone"]), (2, "", []),
                   (2, rows[1][1], ["term", "phone"]), (2, "Zorro sends regards.", ["term"]), (3, rows[2][1], ["term", "phone"]), (4, "Zorro is away.", [])]
    assert found.count() == len(rows)


def test_texts_without_personal_data_are_not_shuffled(spark):
    rows = [(i, f"Write to user{i}@example.org." if i % 10 == 0 else f"Text {i}.") for i in range(200)]
    plan = personal_data(spark.createDataFrame(rows, "doc_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "FileScan parquet" in plan and "Exchange hashpartitioning" not in plan


def test_odd_documents(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    texts = [(r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    rows = personal_data_in_documents(spark, folder).collect()
    assert sorted((r.doc_id, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in rows) == sorted(
        (i, *[sum(k == kind for _, _, k in _plain(t)) for kind in ("email", "ip", "card", "phone")]) for i, t in texts)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert personal_data_in_documents(spark, str(tmp_path)).count() == 0
