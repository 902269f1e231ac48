"""Care of the value series themselves: gaps filled, and their three copies compared."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.functions.dates import month_index_of, month_start
from panelfx.operators.joins import assert_unique_keys
from panelfx.operators.smoothing import smooth_paths
from panelfx.plans.downloads import downloaded_values
from panelfx.plans.feed import latest_values
from panelfx.session import workspace
from panelfx.sources.download import split_fields
from panelfx.sources.sinks import save_table
from panelfx.sources.tables import read_table
from panelfx.sources.wide import read_wide_values

# Least observed months of a series whose gaps are filled.
MIN_OBSERVED = 3
# Series filled together: smoothing holds some twenty numbers for each of their months.
SERIES_AT_ONCE = 500


def _finite(c: str) -> "F.Column":
    """The value if it is a positive number, else null (NaN sorts above infinity)."""
    return F.when((F.col(c) > 0) & (F.col(c) < F.lit(float("inf"))), F.col(c))


def filled_values(spark: SparkSession, data_dir: str, stiffness: float = 1.0, out_dir: str | None = None) -> DataFrame:
    """The missing months inside each zone's series, filled along a smooth path of the log values.

    ``log_se`` is the standard error of the filled log value.  Series with fewer than
    three observed months keep their gaps.  Stored: every zone-month with a value,
    filled ones marked.
    """
    out_dir = out_dir or workspace(spark, "filled-values")
    wide, months = read_wide_values(spark, data_dir)
    columns = {t: c for c, t, _ in months}
    first = min(columns, default=0)
    cells = [_finite(columns[t]) if t in columns else F.lit(None).cast("double") for t in range(first, max(columns, default=0) + 1)]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch.slice(start, SERIES_AT_ONCE) for batch in batches for start in range(0, batch.num_rows, SERIES_AT_ONCE))
        for batch in parts:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            seen = ~np.isnan(values)
            x, inverse, least = smooth_paths(seen.astype(float), np.where(seen, np.log(np.where(seen, values, 1.0)), 0.0), stiffness)
            n = seen.sum(axis=1, keepdims=True)
            inside = np.logical_or.accumulate(seen, axis=1) & np.logical_or.accumulate(seen[:, ::-1], axis=1)[:, ::-1]
            gap = inside & ~seen & (n >= MIN_OBSERVED)
            error = np.sqrt(least[:, None] / np.maximum(n - 2, 1) * np.maximum(inverse, 0))
            row, month = np.nonzero(seen | gap)
            at = row, month
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(month + first, pa.int32()),
                 pa.array(np.where(seen, values, np.exp(np.where(gap, x, 0.0)))[at]), pa.array(error[at], mask=seen[at]), pa.array(gap[at])],
                ["zone_id", "t", "value", "log_se", "filled"])

    rows = wide.select("zone_id", F.array(*cells).alias("v")).mapInArrow(fill, "zone_id long, t int, value double, log_se double, filled boolean")
    table = save_table(rows.select("zone_id", month_start("t").alias("month"), "value", "log_se", "filled"), f"{out_dir}/completed")
    return table.where("filled").select("zone_id", "month", "value", "log_se")


# ---------------------------------------------------------------- three copies

SOURCES = ("wide", "download", "feed")
PAIRS = (("wide", "download"), ("wide", "feed"), ("download", "feed"))


def header_months(lines: DataFrame) -> list[tuple[str, int, dt.date]]:
    """Column name, month index and last day of every month that heads a column of the ``values_*`` files."""
    headers = lines.where("file_name LIKE 'values\\\\_%' AND line_no = 1").select(F.explode(split_fields(F.col("line"))).alias("name"))
    days = [r[0] for r in headers.select(F.to_date(F.regexp_extract("name", r"^\d{4}-\d{2}-\d{2}$", 0).try_cast("date"))).distinct().collect() if r[0]]
    return [(f"m_{d.year}_{d.month:02d}", month_index_of(d.year, d.month), d) for d in sorted(days)
            if d.day == calendar.monthrange(d.year, d.month)[1]]


def source_reconciliation(spark: SparkSession, data_dir: str, tolerance: float = 0.01, out_dir: str | None = None) -> DataFrame:
    """Per pair of sources and month: zones in both, in one only, and in both with values apart.

    The sources are the published table, the downloaded files and the newest releases.
    Values are apart if they differ by more than ``tolerance`` of the first one; these
    zone-months are stored.  Two readable lines for one zone in the downloads are an error.
    """
    out_dir = out_dir or workspace(spark, "reconciliation")
    lines = read_table(spark, data_dir, "download_lines")
    downloaded_months = header_months(lines)
    downloads = save_table(downloaded_values(lines, downloaded_months)[0], f"{out_dir}/downloads")
    assert_unique_keys({"downloaded values": downloads}, ["zone_id"])
    wide, months = read_wide_values(spark, data_dir)

    def long(table: DataFrame, source: str, columns: list) -> DataFrame:
        cells = [F.struct(month_start(F.lit(t)).alias("month"), F.col(c).alias("value")) for c, t, _ in columns]
        cells = cells or [F.struct(F.lit(None).cast("date").alias("month"), F.lit(None).cast("double").alias("value"))]
        return table.select("zone_id", F.inline(F.array(*cells))).withColumn("source", F.lit(source))

    newest = latest_values(read_table(spark, data_dir, "value_feed"))
    feed = newest.select("zone_id", F.trunc("period", "month").alias("month"), "value", F.lit("feed").alias("source"))
    rows = long(wide, "wide", months).union(long(downloads, "download", downloaded_months)).union(feed)
    rows = rows.withColumn("value", _finite("value")).where("value is not null")
    cells = rows.groupBy("zone_id", "month").agg(*[F.max(F.when(F.col("source") == s, F.col("value"))).alias(s) for s in SOURCES])
    pairs = F.array(*[F.struct(F.lit(f"{a}-{b}").alias("pair"), F.col(a).alias("first"), F.col(b).alias("second")) for a, b in PAIRS])
    compared = cells.select("zone_id", "month", F.inline(pairs)).where("first is not null or second is not null")
    apart = F.coalesce(F.abs(F.col("first") - F.col("second")) > tolerance * F.col("first"), F.lit(False))
    # Zone-months apart stay rows of their own, all others are only counted: one pass gives the list and the counts.
    own = [F.when(apart, F.col(c)).alias(c) for c in ("zone_id", "first", "second")]
    counted = save_table(compared.groupBy("pair", "month", apart.alias("apart"), *own).agg(
        F.count_if(F.col("first").isNotNull() & F.col("second").isNotNull()).alias("n_both"), F.count_if(F.col("second").isNull()).alias("n_first_only"),
        F.count_if(F.col("first").isNull()).alias("n_second_only")), f"{out_dir}/counted")
    save_table(counted.where("apart").select("zone_id", "month", "pair", "first", "second"), f"{out_dir}/apart")
    return counted.groupBy("pair", "month").agg(*[F.sum(n).alias(n) for n in ("n_both", "n_first_only", "n_second_only")], F.count_if("apart").alias("n_apart"))
