"""Aggregations: frequency tables, group means, first-row deduplication and
crosswalk resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tabulate(df: DataFrame, col: str) -> DataFrame:
    """Count, percent and cumulative percent per non-null level, ascending.

    The running sum is taken over the (small) table of levels, not over rows.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    running = F.sum("n").over(Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select(col, "n", (F.col("n") * 100.0 / total).alias("percent"),
                         (running * 100.0 / total).alias("cum_percent")).orderBy(col)


def collapse_mean(df: DataFrame, cols: list[str], by: list[str]) -> DataFrame:
    """Mean of each column per group; each column skips its own nulls."""
    return df.groupBy(*by).agg(*[F.avg(c).alias(c) for c in cols])


def dedup_by_key(df: DataFrame, keys: list[str], order_by: list[str], descending: bool = False) -> DataFrame:
    """Keep the first row per key under an explicit order (columns ``order_by``, then the
    remaining columns as tie-breakers, so the choice is deterministic).

    One aggregation with map-side combine: a key repeated across a third of the
    table costs each task one partial row, not one task the whole key.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    row = F.struct(*[F.col(c) for c in order_by + rest])
    pick = F.max(row) if descending else F.min(row)
    return df.groupBy(*keys).agg(pick.alias("_first")).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order_by + rest]) \
        .select(*df.columns)


def resolve_crosswalk(df: DataFrame, unit: str, group: str) -> DataFrame:
    """One row per unit: highest non-null group, count of distinct groups (null is a level),
    ambiguity flag and number of rows.

    One aggregation with map-side combine: a unit listed millions of times costs
    one partial row per task, and the set of groups per unit is at most the number
    of group codes.
    """
    agg = df.groupBy(unit).agg(
        F.max(group).alias("grp"),
        F.size(F.collect_set(group)).alias("_levels"),
        F.max(F.col(group).isNull().cast("int")).alias("_has_null"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    n_groups = (F.col("_levels") + F.col("_has_null")).cast("int")
    return agg.select(F.col(unit).alias(unit), F.col("grp").cast("int").alias("grp"),
                      (n_groups > 1).cast("int").alias("ambiguous"), n_groups.alias("n_groups"),
                      F.col("n_rows").cast("long").alias("n_rows"))
