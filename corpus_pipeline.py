"""Corpus pipeline: from raw documents to packed training sequences.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, data_dir)`` and
returns the documents it keeps, with the columns it was given; the last returns
the packed sequences.  Between stages the documents are stored as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.common import stored
from panelfx.llm.decontamination import with_benchmark_items
from panelfx.llm.packing import pack_documents
from panelfx.llm.secrets import CANDIDATE, forest_from, judged, redact
from panelfx.llm.simhash import near_duplicate_groups
from panelfx.llm.toxicity import toxicity_scores, train_on_labels
from panelfx.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity chain rejects; null and empty texts stay."""
    chain = train_on_labels(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_scores(chain, F.col("text"))["toxic"] < chain.cuts[-1])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Rows that repeat an id but not its text are documents of their own; of such rows in
    one group, a digest of the row decides.  Equal rows leave one.  Rows without an id
    belong to no group and stay.
    """
    columns = docs.columns
    keyed = docs.select(F.struct(*columns).alias("row"), F.struct(F.col("doc_id").alias("id"), F.xxhash64(*columns).alias("digest")).alias("key"))
    texts = keyed.where("key.id is not null").select("key", F.col("row.text").alias("text"))
    groups = stored(near_duplicate_groups(texts, shingle_words=3, max_bits=2, key="key"), "near-duplicates")
    dropped = groups.where("key <> component_id").select("key").distinct()
    repeated = groups.where("key = component_id").groupBy("key").count().where("count > 1").select("key")
    kept = keyed.join(dropped, "key", "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, "key", "left_anti").union(kept.join(repeated, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select(*[F.col("row")[c].alias(c) for c in columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    clean = with_benchmark_items(rows, read_table(spark, data_dir, "benchmark"), name="found").where(F.size("found") <= 0)
    return clean.select(*[F.col("row")[c].alias(c) for c in docs.columns])


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    text = F.col("text")
    clean = F.when(text.rlike(CANDIDATE), redact(text, judged(text, forest_from(docs)))).otherwise(text)
    rows = docs.select(F.struct(*docs.columns).alias("row"), clean.alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.when(F.col("row.text") == F.col("clean"), F.col("row.n_chars")).otherwise(F.length("clean").cast("long"))}
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into sequences of 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
