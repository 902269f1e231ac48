"""Data-preparation reports: the crosswalk and its problems, the wide table's
coverage, the study panel's balance and simple descriptive tables.

Aggregations over the wide table reshape each row to its month cells in the
scan's own stage (a ``Generate`` feeding a map-side partial aggregate keyed by
month), so only partial counts per (key, month) are shuffled.  This keeps the
aggregate to a handful of buffers whatever the number of month columns; one
aggregate with two buffers per month column grows past what whole-stage code
generation compiles well and measured twice as slow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.functions.dates import format_month, month_start
from panelfx.operators.aggregate import tabulate
from panelfx.operators.joins import assert_unique_keys
from panelfx.operators.reshape import declare_panel, wide_to_long as reshape_long
from panelfx.plans.study import (
    DEFAULT_STUDY,
    build_crosswalk,
    build_study_panel,
    conflicting_rows,
    group_label,
    load_study,
    study_zones,
    valid_hits,
)
from panelfx.session import workspace
from panelfx.sources.sinks import save_table
from panelfx.sources.literal import small_table
from panelfx.sources.tables import read_table
from panelfx.sources.wide import read_wide_values

CROSSWALK_COLUMNS = ["zone_id", "grp", "ambiguous", "n_groups", "n_rows"]


def crosswalk_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved crosswalk: one exposure group per zone, conflicts flagged, stored as a table."""
    return build_crosswalk(spark, read_table(spark, data_dir, "corridor_hits")).table.select(*CROSSWALK_COLUMNS)


def conflicting_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk rows of zones assigned to more than one group, one row per (zone, group)."""
    return conflicting_rows(valid_hits(read_table(spark, data_dir, "corridor_hits")))


def crosswalk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk zones absent from the wide value table (they drop out of the study join)."""
    xw = crosswalk_build(spark, data_dir)
    wide, _ = read_wide_values(spark, data_dir)
    return xw.join(wide.select("zone_id"), "zone_id", "left_anti")


def unmatched_study_zones(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Study zones with no crosswalk row; the study treats them as unambiguous controls."""
    st = load_study(spark, data_dir, study)
    wide, _ = read_wide_values(spark, data_dir)
    xw = crosswalk_build(spark, data_dir)
    return study_zones(wide, st).select("zone_id", "postal_code", "county_name").join(xw.select("zone_id"), "zone_id", "left_anti")


def wide_to_long(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every zone and month column of the wide table as one long zone-month table, stored."""
    wide, months = read_wide_values(spark, data_dir)
    assert_unique_keys({"wide value table": wide}, ["zone_id"])
    long = reshape_long(wide, [(c, t) for c, t, _ in months], ["zone_id", "state", "county_name"])
    out = long.select("zone_id", "t", month_start("t").alias("month"), "state", "county_name", "value")
    return save_table(out, f"{out_dir or workspace(spark, 'long')}/zone_months")


def zone_counts_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones with a usable (non-null, positive) value and their mean, per state and month."""
    wide, months = read_wide_values(spark, data_dir)
    cells = reshape_long(wide, [(c, t) for c, t, _ in months], ["state"])
    ok = F.col("value") > 0
    return cells.groupBy("state", "t").agg(F.count(F.when(ok, 1)).alias("n_zones"),
                                           F.avg(F.when(ok, F.col("value"))).alias("mean_value"))


def study_diagnostics_by_state(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Per state of the wide table, how well the study window's months are covered.

    Vets a state before a study is defined there: zones, window months, missing
    and non-positive cells, the share of cells a log model cannot use, and zones
    with every window month usable or none.  Each wide row is scored on its own
    (array filters over the window's columns), then rows combine map-side by state.
    """
    st = load_study(spark, data_dir, study)
    wide, months = read_wide_values(spark, data_dir)
    window = [c for c, t, _ in months if st.window_start <= t <= st.window_end]
    cells = F.array(*[F.col(c) for c in window]) if window else F.array().cast("array<double>")
    n = F.lit(len(window)).cast("long")
    scored = wide.select("state", F.size(F.filter(cells, lambda v: v.isNull())).cast("long").alias("miss"),
                         F.size(F.filter(cells, lambda v: v <= 0)).cast("long").alias("nonpos"))
    bad = F.col("miss") + F.col("nonpos")
    return scored.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_zones"),
        F.sum("miss").alias("n_missing"),
        F.sum("nonpos").alias("n_nonpos"),
        F.count(F.when(bad == 0, 1)).alias("zones_complete"),
        F.count(F.when(bad == n, 1)).alias("zones_empty"),
    ).select("state", month_start(F.lit(st.window_start)).alias("window_start"),
             month_start(F.lit(st.window_end)).alias("window_end"), n.alias("n_months"), "n_zones",
             "n_missing", "n_nonpos",
             F.try_divide((F.col("n_missing") + F.col("n_nonpos")).cast("double"),
                          (F.col("n_zones") * n).cast("double")).alias("share_unusable"),
             "zones_complete", "zones_empty")


def wide_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month column: missing cells, cells not positive, and rows of the table."""
    wide, months = read_wide_values(spark, data_dir)
    cells = reshape_long(wide, [(c, t) for c, t, _ in months], [])
    counts = cells.groupBy("t").agg(
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.count(F.when(F.col("value") <= 0, 1)).alias("n_nonpos"),
        F.count(F.lit(1)).alias("n_zones"))
    # one row per month column, also when the table has no rows (one row per column: a plan literal)
    columns = small_table(spark, [(t, d) for _, t, d in months],
                          T.StructType([T.StructField("t", T.IntegerType()), T.StructField("month", T.DateType())]))
    return columns.join(counts, "t", "left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_null", "n_nonpos", "n_zones")])


def month_labels(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Readable labels (``2015m4`` and ``Apr-2015``) for every month of the study window."""
    st = load_study(spark, data_dir, study)
    t = F.col("id").cast("int")
    return spark.range(st.window_start, st.window_end + 1).select(
        t.alias("t"), month_start(t).alias("month"), format_month(t, "short").alias("short"),
        format_month(t, "long").alias("long"))


def group_tabulation(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Study zones by exposure group: count, percent, cumulative percent."""
    sp = build_study_panel(spark, data_dir, study)
    zones = sp.panel.select("zone_id", "grp").distinct()
    tab = tabulate(zones, "grp")
    return tab.select(F.col("grp").cast("int").alias("grp"), group_label("grp").alias("label"),
                      F.col("n").alias("n_zones"), "percent", "cum_percent")


def group_month_means(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Mean value and mean log value per exposure group and month over the study panel."""
    sp = build_study_panel(spark, data_dir, study)
    return sp.panel.groupBy("grp", "t").agg(F.avg("value").alias("mean_value"), F.avg("ln_value").alias("mean_ln"),
                                            F.count("value").alias("n_zones"))


def panel_balance_report(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Per study zone: observed months, first and last, gaps and completeness over the window."""
    sp = build_study_panel(spark, data_dir, study)
    st = sp.study
    declare_panel(sp.panel, "zone_id", "t")
    obs = F.col("ln_value").isNotNull()
    per = sp.panel.groupBy("zone_id", "grp").agg(
        F.count(F.when(obs, 1)).alias("n_obs"), F.min(F.when(obs, F.col("t"))).alias("first_t"),
        F.max(F.when(obs, F.col("t"))).alias("last_t"))
    width = st.window_end - st.window_start + 1
    return per.select("zone_id", "grp", "n_obs", "first_t", "last_t",
                      (F.col("last_t") - F.col("first_t") + 1 - F.col("n_obs")).cast("long").alias("n_gaps"),
                      (F.col("n_obs") == width).alias("complete"))


def study_zone_summary(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Per study zone: mean value before the shock, between shock and reversal, after the reversal."""
    sp = build_study_panel(spark, data_dir, study)
    st = sp.study
    v, t = F.col("value"), F.col("t")
    return (sp.panel.where(v.isNotNull()).groupBy("zone_id", "grp")
            .agg(F.avg(F.when(t < st.shock, v)).alias("mean_pre"),
                 F.avg(F.when((t >= st.shock) & (t < st.reversal), v)).alias("mean_mid"),
                 F.avg(F.when(t >= st.reversal, v)).alias("mean_post")))


def approx_group_month_median(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY,
                              accuracy: int = 10_000) -> DataFrame:
    """Approximate median value per group and month (rank error at most n/accuracy), exact counts.

    ``percentile_approx`` keeps a bounded sketch per group, merged map-side, so a
    hot group costs no more memory than a small one.
    """
    sp = build_study_panel(spark, data_dir, study)
    return (sp.panel.where(F.col("value").isNotNull()).groupBy("grp", "t")
            .agg(F.percentile_approx("value", 0.5, accuracy).alias("median_value"), F.count(F.lit(1)).alias("n_rows")))


def approx_distinct_zones_by_vintage(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct zones per release (HyperLogLog++, relative sd ``rsd``), exact row counts."""
    feed = read_table(spark, data_dir, "value_feed")
    return feed.groupBy("vintage").agg(F.approx_count_distinct("zone_id", rsd).cast("long").alias("approx_zones"),
                                       F.count(F.lit(1)).alias("n_rows"))


def study_panel_build(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """The validated, stored zone-by-month study panel with groups, logs and design columns."""
    from panelfx.plans.study import PANEL_COLUMNS

    return build_study_panel(spark, data_dir, study).panel.select(*PANEL_COLUMNS)
