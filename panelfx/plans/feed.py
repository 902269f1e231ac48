"""The value feed: monthly value releases (vintages) arriving over time.

A release row says "zone z had value v in month p, as published in release r".
Later releases revise earlier ones; rows may repeat, conflict or arrive late.
These jobs validate rows, resolve the newest value per zone-month, report
revisions, repeats and late arrivals, and merge resolved values into the stored
zone-month table.

Per-key work is bounded by the number of releases per zone-month (a few hundred
at most), and every aggregation combines map-side, so a state holding a large
share of the rows costs no single task more than its share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.operators.reshape import wide_to_long as reshape_long
from panelfx.session import workspace
from panelfx.sources.sinks import PartitionedTable, save_table
from panelfx.sources.tables import read_table
from panelfx.sources.wide import read_wide_values

FEED_COLUMNS = ["zone_id", "state", "period", "value", "vintage", "received_at"]
DEFAULT_AS_OF = dt.date(2019, 6, 1)


def is_valid(value: str = "value") -> Column:
    """A usable release row: value present and positive, released after the month it describes."""
    return F.col(value).isNotNull() & (F.col(value) > 0) & (F.col("vintage") > F.col("period"))


def resolve_per_vintage(rows: DataFrame) -> DataFrame:
    """One row per (zone, month, release): the latest-received value, then the greatest."""
    return (rows.groupBy("zone_id", "period", "vintage")
            .agg(F.max(F.struct("received_at", "value")).alias("b"))
            .select("zone_id", "period", "vintage", F.col("b.received_at").alias("received_at"), F.col("b.value").alias("value")))


def latest_values(feed: DataFrame) -> DataFrame:
    """Newest valid value per zone-month and the number of releases that published one.

    Ties within a release go to the later arrival, then the greater value; exact
    repeats change nothing.  The result does not depend on row order.
    """
    valid = feed.where(is_valid())
    agg = valid.groupBy("zone_id", "period").agg(
        F.max(F.struct("vintage", "received_at", "value")).alias("b"),
        F.size(F.collect_set("vintage")).alias("n_vintages"))
    return agg.select("zone_id", "period", F.col("b.value").alias("value"), F.col("b.vintage").alias("vintage"),
                      F.col("n_vintages").cast("int").alias("n_vintages"))


def values_as_of_vintage(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Zone-month values as known at release ``as_of`` (rows of later releases ignored)."""
    feed = read_table(spark, data_dir, "value_feed")
    return latest_values(feed.where(F.col("vintage") <= F.lit(as_of))).select("zone_id", "period", "value", "vintage")


def feed_revision_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release: rows, how many revise an earlier release's value, and the mean relative change."""
    feed = read_table(spark, data_dir, "value_feed")
    per = resolve_per_vintage(feed.where(is_valid()))
    w = Window.partitionBy("zone_id", "period").orderBy("vintage")
    prior = F.lag("value").over(w)
    marked = per.select("vintage", "value", prior.alias("prior"))
    return (marked.groupBy("vintage")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("prior").alias("n_revisions"),
                 F.avg(F.abs(F.col("value") - F.col("prior")) / F.col("prior")).alias("mean_abs_rel")))


def feed_late_arrivals(spark: SparkSession, data_dir: str, max_days: int = 45) -> DataFrame:
    """Rows received more than ``max_days`` days after their release month began (UTC)."""
    feed = read_table(spark, data_dir, "value_feed")
    day = 86_400_000_000
    delay = F.unix_micros("received_at") - F.unix_date("vintage").cast("long") * day
    return (feed.where(delay > F.lit(max_days * day))
            .select("zone_id", "period", "vintage", "received_at", F.floor(delay / day).cast("int").alias("delay_days")))


def feed_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-month-release keys seen more than once: rows, distinct values, all rows identical?

    Two-level aggregation: identical rows collapse first (map-side), then keys are
    summarised, so a key repeated a million times is one partial row per task.
    """
    feed = read_table(spark, data_dir, "value_feed")
    distinct_rows = feed.groupBy(*FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = distinct_rows.groupBy("zone_id", "period", "vintage").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_distinct("value").alias("n_distinct_values"))
    return per_key.where(F.col("n_rows") > 1).select(
        "zone_id", "period", "vintage", F.col("n_rows").cast("long"), F.col("n_distinct_values").cast("long"),
        (F.col("n_distinct_rows") == 1).alias("exact"))


def zone_states(spark: SparkSession, data_dir: str) -> DataFrame:
    wide, _ = read_wide_values(spark, data_dir)
    return wide.select("zone_id", F.col("state").alias("_known_state"), F.lit(True).alias("_known"))


def quarantine_rows(feed: DataFrame, zones: DataFrame) -> DataFrame:
    """Release rows failing validation, with the first failed rule; repeats kept."""
    joined = feed.join(zones, "zone_id", "left")
    known = F.when(F.col("_known"), F.coalesce(F.col("_known_state"), F.lit("")))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("value") <= 0, "non_positive")
              .when(~(F.col("vintage") > F.col("period")), "bad_vintage")
              .when(F.col("_known").isNull(), "unknown_zone")
              .when(~F.col("state").eqNullSafe(known), "state_mismatch"))
    return joined.select(*FEED_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def feed_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Release rows that fail validation, with the first failed rule, stored as a quarantine table for repair."""
    rejected = quarantine_rows(read_table(spark, data_dir, "value_feed"), zone_states(spark, data_dir))
    return save_table(rejected, f"{out_dir or workspace(spark, 'feed-quarantine')}/quarantine")


# ---------------------------------------------------------------- merge

MERGED_COLUMNS = ["zone_id", "month", "value", "vintage", "source"]


def wide_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored zone-month value table as first built from the wide table."""
    wide, months = read_wide_values(spark, data_dir)
    long = reshape_long(wide, [(c, t) for c, t, _ in months], ["zone_id"])
    by_t = {t: d for _, t, d in months}
    month = F.add_months(F.lit(min(by_t.values())), F.col("t") - F.lit(min(by_t)))
    return long.select("zone_id", month.alias("month"), "value", F.lit(None).cast("date").alias("vintage"),
                       F.lit("wide").alias("source"))


def merge_values(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert resolved feed values into a zone-month table; the newest release wins.

    Matching rows take the feed's value and vintage; feed rows with no target row
    are inserted; a target row already holding a newer release keeps it.  Merging
    the same updates again changes nothing.
    """
    u = updates.select("zone_id", F.col("period").alias("month"), F.col("value").alias("_v"), F.col("vintage").alias("_vin"))
    j = target.join(u, ["zone_id", "month"], "full_outer")
    take = F.col("_vin").isNotNull() & (F.col("vintage").isNull() | (F.col("_vin") >= F.col("vintage")))
    return j.select("zone_id", "month", F.when(take, F.col("_v")).otherwise(F.col("value")).alias("value"),
                    F.when(take, F.col("_vin")).otherwise(F.col("vintage")).alias("vintage"),
                    F.when(take, F.lit("feed")).otherwise(F.col("source")).alias("source"))


MERGED_SCHEMA = T.StructType([T.StructField("zone_id", T.LongType()), T.StructField("month", T.DateType()),
                             T.StructField("value", T.DoubleType()), T.StructField("vintage", T.DateType()),
                             T.StructField("source", T.StringType())])


def merge_into_table(spark: SparkSession, table_path: str, updates: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Merge ``updates`` into the stored table and return it.

    Only months with a new or newer value are rewritten.  A merge that stops
    half-way leaves the table as it was, and merging the same rows again changes
    nothing.
    """
    table = PartitionedTable(spark, table_path, by="month")
    if not table.exists():
        if initial is None:
            raise ValueError(f"no table at {table_path} and no initial rows")
        table.replace(merge_values(initial, updates).select(*MERGED_COLUMNS))
        return table.read(MERGED_SCHEMA)
    current = table.read(MERGED_SCHEMA)
    held = current.select("zone_id", "month", F.col("vintage").alias("_held"), F.col("value").alias("_old"))
    new = updates.withColumnRenamed("period", "month").join(held, ["zone_id", "month"], "left")
    newer = F.col("_held").isNull() | (F.col("vintage") > F.col("_held")) | (
        (F.col("vintage") == F.col("_held")) & ~F.col("value").eqNullSafe(F.col("_old")))
    months = [r.month for r in new.where(newer).select("month").distinct().collect()]
    if months:
        changed = merge_values(current.where(F.col("month").isin(months)), updates.where(F.col("period").isin(months)))
        table.replace(changed.select(*MERGED_COLUMNS))
    return table.read(MERGED_SCHEMA)


def feed_merge_values(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Batch upsert of the feed's newest values into the stored zone-month table.

    Release rows that the merge rejects are stored in a quarantine table beside it.
    """
    table_path = table_path or f"{workspace(spark, 'zone-month-values')}/table"
    feed = read_table(spark, data_dir, "value_feed")
    rejected = feed.where(~F.coalesce(is_valid(), F.lit(False)))
    rejected.write.mode("overwrite").parquet(f"{table_path}_quarantine")
    return merge_into_table(spark, table_path, latest_values(feed), initial=wide_target(spark, data_dir))
