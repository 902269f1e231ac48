"""Joins: many-to-one lookup with key validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyError_(ValueError):
    """A key that must be unique repeats, or is null."""


def assert_unique_keys(frames: dict[str, DataFrame], keys: list[str]) -> dict[str, int]:
    """Fail if any frame has a null or repeated key; return each frame's row count.

    One Spark job for all frames: each is reduced to one summary row (counts per
    key are combined map-side).  Only when a check fails does a second job fetch
    one offending key for the message.
    """
    summaries = None
    for name, df in frames.items():
        k = df.select(*keys)
        null_key = F.greatest(*[F.col(c).isNull() for c in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
        per_key = k.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        row = per_key.agg(F.lit(name).alias("frame"), F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                          F.coalesce(F.max("n"), F.lit(0)).alias("max_rep"),
                          F.coalesce(F.max(null_key.cast("int")), F.lit(0)).alias("nulls"))
        summaries = row if summaries is None else summaries.unionByName(row)
    counts = {}
    for r in summaries.collect():
        if r["nulls"]:
            raise KeyError_(f"{r['frame']}: null key in {keys}")
        if r["max_rep"] > 1:
            bad = (frames[r["frame"]].groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                   .limit(1).collect()[0])
            raise KeyError_(f"{r['frame']}: repeated key {dict((c, bad[c]) for c in keys)}")
        counts[r["frame"]] = int(r["rows"])
    return counts


def lookup_join(df: DataFrame, dim: DataFrame, on: list[str] | str, check: bool = True) -> DataFrame:
    """Left outer many-to-one join: every left row kept, right key must be unique and non-null.

    The lookup side is broadcast by Spark when its stored size is under the
    broadcast threshold (or by adaptive execution once its real size is known);
    otherwise both sides shuffle on the key.
    """
    on = [on] if isinstance(on, str) else list(on)
    if check:
        assert_unique_keys({"lookup table": dim}, on)
    return df.join(dim, on, "left")


# Most keys broadcast to every task when restricting rows to a key set (about 8 MB of BIGINT keys).
MAX_BROADCAST_KEYS = 1_000_000


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: list[str] | str, max_broadcast: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``df`` (batch or streaming) whose key is in ``keys``.

    The distinct keys are counted first (one small job); a set of at most
    ``max_broadcast`` keys is broadcast, so the rows never shuffle for it, and a
    larger set is joined with a shuffle on the key instead of filling every task's memory.
    """
    on = [on] if isinstance(on, str) else list(on)
    distinct = keys.select(*on).distinct()
    n = distinct.count()
    side = F.broadcast(distinct) if n <= max_broadcast else distinct
    return df.join(side, on, "left_semi")
