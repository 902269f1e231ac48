"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfx.session import workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared workspace and read it back, which cuts its lineage.

    A table on shared storage survives lost executors, and what is computed
    once is not computed again by every later use.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def match_starts(text: Column, pattern: Column | str) -> Column:
    """Places of all matches of a Java pattern in a text, counted in characters from 0, in order."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    values, between = F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, pattern, -1)
    lengths = F.transform(values, lambda value, i: F.struct(F.length(F.get(between, i)).alias("gap"), F.length(value).alias("size")))
    begin = F.struct(F.lit(0).alias("end"), F.array().cast("array<int>").alias("starts"))

    def add(done: Column, match: Column) -> Column:
        start = done["end"] + match["gap"]
        return F.struct((start + match["size"]).alias("end"), F.concat(done["starts"], F.array(start)).alias("starts"))

    return F.aggregate(lengths, begin, add)["starts"]
