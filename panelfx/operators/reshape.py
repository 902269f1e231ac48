"""Reshaping and panel structure: wide-to-long, and panel key validation."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.operators.joins import KeyError_


def wide_to_long(df: DataFrame, columns: list[tuple[str, int]], ids: list[str], j: str = "t",
                 value: str = "value") -> DataFrame:
    """One row per id row and listed column: ``j`` from the given index, null cells kept.

    ``columns`` pairs each wide column with its integer index.  The reshape is one
    ``Generate`` over an array of structs, fused with the scan.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(idx).alias(j), F.col(c).alias(value)) for c, idx in columns]))
    return df.select(*ids, cells).select(*ids, F.col(j).cast("int").alias(j), value)


def stub_columns(columns: list[str], stub: str) -> list[tuple[str, int]]:
    """Columns named ``<stub><integer>`` with their integer suffix, in suffix order."""
    pat = re.compile(rf"^{re.escape(stub)}(\d+)$")
    out = [(c, int(m.group(1))) for c in columns if (m := pat.match(c))]
    return sorted(out, key=lambda x: x[1])


def declare_panel(df: DataFrame, unit: str, time: str) -> DataFrame:
    """Validate a panel key and report its shape, one Spark job.

    Fails on a null unit or time, or a repeated (unit, time).  Returns one row:
    units, periods, rows, first and last period, units observed in every period
    of their own span (no gaps) and whether the panel is balanced.
    """
    keyed = df.select(F.col(unit).alias("_u"), F.col(time).alias("_t"))
    per_key = keyed.groupBy("_u", "_t").agg(F.count(F.lit(1)).alias("n"))
    per_unit = per_key.groupBy("_u").agg(
        F.count(F.lit(1)).alias("n_t"), F.sum("n").alias("n_rows"), F.min("_t").alias("lo"), F.max("_t").alias("hi"),
        F.max("n").alias("rep"),
        F.max(F.col("_t").isNull().cast("int")).alias("null_t"))
    summary = per_unit.agg(
        F.count(F.lit(1)).alias("units"), F.sum("n_rows").alias("rows"), F.min("lo").alias("first"),
        F.max("hi").alias("last"), F.max("rep").alias("max_rep"), F.max("null_t").alias("null_t"),
        F.sum((F.col("hi") - F.col("lo") + 1 == F.col("n_t")).cast("int")).alias("units_without_gaps"),
        F.max(F.col("_u").isNull().cast("int")).alias("null_u"))
    r = summary.first()
    if r is None or r["units"] == 0:
        return summary
    if r["null_u"] or r["null_t"]:
        raise KeyError_(f"panel key ({unit}, {time}) has nulls")
    if r["max_rep"] and r["max_rep"] > 1:
        raise KeyError_(f"panel key ({unit}, {time}) repeats")
    return summary
