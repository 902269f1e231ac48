"""Find personal data in texts, and the words that would give it away.

E-mail addresses, IP addresses, card numbers and phone numbers have forms of their
own.  Words beside them can reveal them just as well: a name that only ever stands next
to one phone number points to it.  How strongly a word reveals an entity is measured
on the corpus (Sánchez & Batet 2016): the information they share, ``log(p(e|w) / p(e))``,
as a share of all the information in the entity, ``-log p(e)``.  Words beyond a
threshold are marked in every document that holds the entity, and can be removed or
replaced by their kind like the entities themselves.

Everything runs as built-in functions: no Python worker sees a text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.common import match_starts, stored
from panelfx.sources.tables import read_table

# Kinds in the order in which they are listed, with the mark that replaces them.
KINDS = ["email", "ip", "card", "phone", "term"]
# Possessive and tied to the start of a run (or the end of the last match), so that long runs are read once.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# A whole run of 12 to 19 digits with single blanks or hyphens between them.
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){11,18}+(?![\x20-]?[0-9])"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
WORD = r"[\p{L}\p{N}]{3,}"

# Characters on each side of an entity in which words can give it away.
REACH = 60
# Least different surroundings in which a word must stand beside an entity.
MIN_SURROUNDINGS = 3
# Share of an entity's information from which a word reveals it.
THRESHOLD = 0.75

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def located(text: Column, pattern: Column | str, kind: str) -> Column:
    """All matches of ``pattern`` with their places, counted in characters from 0."""
    starts = match_starts(text, pattern)

    def span(value: Column, i: Column) -> Column:
        start = F.get(starts, i)
        return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(value)).alias("end"),
                        F.lit(kind).alias("kind"), value.alias("value"))

    return F.transform(F.regexp_extract_all(text, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(0)), span)


def entities(text: Column) -> Column:
    """Array of the personal data in a text, by place; a null text has none."""

    def found(pattern: str, hint: Column, kind: str, fine) -> Column:
        return F.when(hint, F.filter(located(text, pattern, kind), lambda s: fine(s["value"]))).otherwise(F.array().cast(SPANS))

    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    kinds = [found(EMAIL, text.contains("@"), "email", lambda v: F.lit(True)),
             found(IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]"), "ip", lambda v: v.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
             found(CARD, text.rlike(CARD), "card", lambda v: F.call_function("luhn_check", digits(v))),
             found(PHONE, text.rlike(r"\+[0-9]"), "phone", lambda v: F.length(digits(v)).between(9, 15))]
    return F.array_sort(F.concat(*kinds))


def revealing_words(docs: DataFrame, holders: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``entity`` (kind and value) and ``words``: the words that reveal it, measured on all of ``docs``.

    ``docs`` has ``text``; ``holders`` are its rows with personal data, with ``text`` and ``found``
    (see ``entities``).  A word counts once for equal surroundings, so that copies of a text prove nothing.
    """
    spans = holders.select("text", F.explode("found").alias("s")).select(
        F.concat_ws(":", "s.kind", F.lower("s.value")).alias("entity"),
        F.substring("text", F.greatest(F.col("s.start") - REACH, F.lit(0)) + 1, F.least(F.col("s.start"), F.lit(REACH))).alias("before"),
        F.substring("text", F.col("s.end") + 1, F.lit(REACH)).alias("after"))
    beside = spans.distinct().select("entity", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "before", "after")), F.lit(WORD), F.lit(0)))).alias("word"))
    together = stored(beside.groupBy("entity", "word").agg(F.count(F.lit(1)).alias("n_both")).where(F.col("n_both") >= MIN_SURROUNDINGS), "beside")
    entity_docs = holders.select(F.explode(F.array_distinct(F.transform(
        "found", lambda s: F.concat_ws(":", s["kind"], F.lower(s["value"]))))).alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    words = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("word"))
    word_docs = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    total = docs.agg(F.count(F.lit(1)).alias("n"))
    rated = together.join(entity_docs, "entity").join(word_docs, "word").crossJoin(F.broadcast(total))
    information = F.log(F.col("n") / F.col("n_entity"))
    given = F.log(F.least(F.lit(1.0), F.col("n_both") / F.col("n_word")) * F.col("n") / F.col("n_entity"))
    return rated.where((information > 0) & (given >= threshold * information)).groupBy("entity").agg(F.sort_array(F.collect_set("word")).alias("words"))


def with_terms(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``docs`` with the places of each id's ``_words`` added to ``found``, except inside what was found before."""
    joined = docs.join(words, "doc_id", "left")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_words", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = F.filter(located(F.col("text"), pattern, "term"),
                     lambda t: ~F.exists("found", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    every = F.when(F.col("_words").isNotNull(), F.array_sort(F.concat("found", terms))).otherwise(F.col("found"))
    return joined.withColumn("found", every).drop("_words")


def personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``found``: the personal data of each text and the words that reveal it, by place.

    A null text counts as empty.  Rows that repeat an id each get their own places, and
    share the words.  Texts without personal data need no words unless their id repeats,
    so only the others travel to be joined with them.
    """
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    found = entities(F.col("text"))
    holders = stored(docs.withColumn("found", found).where(F.size("found") > 0), "personal-data")
    others = docs.where(F.size(found) == 0).withColumn("found", F.array().cast(SPANS))
    revealed = revealing_words(docs.select("text"), holders, threshold)
    keyed = holders.select("doc_id", F.explode("found").alias("s")).select("doc_id", F.concat_ws(":", "s.kind", F.lower("s.value")).alias("entity"))
    words = stored(keyed.distinct().join(revealed, "entity").groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("words"))).alias("_words")), "words")
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    shared = stored(words.join(repeated, "doc_id", "left_semi"), "shared-words")
    return with_terms(holders, words).union(with_terms(others, shared))


def sanitised(text: Column, found: Column) -> Column:
    """The text with everything in ``found`` replaced by its kind, such as ``[EMAIL]``; of overlapping finds the first counts."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def replace(done: Column, s: Column) -> Column:
        clean = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.when(s["start"] >= done["at"], F.struct(s["end"].alias("at"), clean.alias("text"))).otherwise(done)

    return F.aggregate(found, begin, replace, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how much personal data of each kind it holds and where, with revealing words among the places."""
    found = personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "found")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.size(F.filter("found", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:-1]]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("found", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def _is_kind(kind: str):
    return lambda s: s["kind"] == kind
