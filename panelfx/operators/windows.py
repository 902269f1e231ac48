"""Per-group values attached to every row (first-row tags, totals, any, max) and listings.

Totals, "any" flags and maxima are aggregated per group (combined map-side, so a
group holding a large share of the rows costs each task only its share) and
joined back on the group key; adaptive execution broadcasts the small per-group
side or splits a hot key's rows across tasks.  ``tag_first`` needs an order
within the group and so uses a window; prefer ``dedup_by_key`` (an aggregation)
when groups can be very large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], name: str = "tag") -> DataFrame:
    """1 on the first row of each key under an explicit order, else 0."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(name, (F.row_number().over(w) == 1).cast("int"))


def _attach(df: DataFrame, by: Sequence[str], value: Column, name: str) -> DataFrame:
    """Aggregate ``value`` per group and join it back to every row (null group keys match)."""
    keys = list(by)
    per = df.groupBy(*keys).agg(value.alias(name))
    cond = [df[k].eqNullSafe(per[k]) for k in keys]
    return df.join(per, cond, "left").select(df["*"], per[name])


def group_total(df: DataFrame, col: str, by: Sequence[str], name: str | None = None) -> DataFrame:
    """Group sum on every row; an all-null group totals 0."""
    return _attach(df, by, F.coalesce(F.sum(col), F.lit(0)), name or f"{col}_total")


def group_any(df: DataFrame, cond: Column, by: Sequence[str], name: str) -> DataFrame:
    """1 on every row of a group where the condition holds on some row, else 0."""
    return _attach(df, by, F.coalesce(F.max(cond.cast("int")), F.lit(0)), name)


def group_max(df: DataFrame, col: str, by: Sequence[str], name: str | None = None) -> DataFrame:
    return _attach(df, by, F.max(col), name or f"{col}_max")


def list_rows(df: DataFrame, cols: Sequence[str], where: Column | str | None = None,
              order_by: Sequence[Column | str] | None = None) -> DataFrame:
    """Rows for review: filter, project and order (a distributed sort; nothing is collected)."""
    out = df.where(where) if where is not None else df
    out = out.select(*cols)
    return out.orderBy(*order_by) if order_by else out
