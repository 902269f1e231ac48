"""The original levels analysis: step difference-in-differences in dollars with
zone effects only, fitted values, the untreated (counterfactual) path, the
damage table and the group-month series behind the comparison chart.

The fit is one estimation pass; its coefficients then enter a new lazy plan as
literals, so fitted and counterfactual values are computed on every panel row by
Spark (a window over the zone, which the zone-bucketed panel serves without a
shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfx.functions.dates import month_start
from panelfx.operators.fixed_effects import ModelFit
from panelfx.operators.inference import coefficient_records
from panelfx.plans import models as M
from panelfx.plans.results import COEF_DDL, records_frame
from panelfx.plans.study import DEFAULT_STUDY, TREATED_GROUPS, build_study_panel
from panelfx.session import workspace
from panelfx.sources.sinks import save_table


def fit_step_did(panel: DataFrame) -> tuple[DataFrame, list[str], ModelFit]:
    frame, terms = M.levels_step_design(panel)
    return frame, terms, M.fit_one(frame, "value", terms, two_way=False)


def step_did(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Levels DiD: common and group-specific post-shock and post-reversal steps, zone effects only."""
    sp = build_study_panel(spark, data_dir, study)
    _, _, fit = fit_step_did(sp.panel)
    return records_frame(spark, coefficient_records(fit), COEF_DDL)


def _linear(fit: ModelFit, terms: list[str]) -> Column:
    expr = F.lit(0.0)
    for t in terms:
        if t in fit.beta:
            expr = expr + F.lit(fit.beta[t]) * F.col(t).cast("double")
    return expr


def with_prediction(frame: DataFrame, fit: ModelFit, terms: list[str], y: str = "value") -> DataFrame:
    """Add ``xb``, ``zone_effect`` and ``fitted``; all null outside the estimation sample."""
    in_sample = F.col(y).isNotNull()
    xb = _linear(fit, terms)
    effect = F.avg(F.when(in_sample, F.col(y) - xb)).over(Window.partitionBy("zone_id"))
    return frame.select("*", F.when(in_sample, xb).alias("xb"), F.when(in_sample, effect).alias("zone_effect")) \
        .withColumn("fitted", F.col("xb") + F.col("zone_effect"))


def with_counterfactual(frame: DataFrame, fit: ModelFit) -> DataFrame:
    """Fitted value minus the active group-specific steps (omitted terms count 0); gap to observed."""
    removed = F.lit(0.0)
    for g in TREATED_GROUPS:
        for t in (f"shock_g{g}", f"rev_g{g}"):
            if t in fit.beta:
                removed = removed + F.lit(fit.beta[t]) * F.col(t).cast("double")
    cf = F.col("fitted") - removed
    return frame.withColumn("counterfactual", cf).withColumn("gap", F.col("counterfactual") - F.col("value"))


def _counterfactual_panel(spark, data_dir, study):
    sp = build_study_panel(spark, data_dir, study)
    frame, terms, fit = fit_step_did(sp.panel)
    return sp, with_counterfactual(with_prediction(frame, fit, terms), fit)


def predict_fitted(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Per panel row: the levels model's prediction plus the zone effect."""
    _, cf = _counterfactual_panel(spark, data_dir, study)
    return cf.select("zone_id", "t", "xb", "zone_effect", "fitted")


def counterfactual(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Per panel row: the untreated path (fitted value with the active treatment steps removed)."""
    _, cf = _counterfactual_panel(spark, data_dir, study)
    return cf.select("zone_id", "t", "grp", "value", "fitted", "counterfactual", "gap")


def damage_frame(cf: DataFrame) -> DataFrame:
    return (cf.where((F.col("grp") >= 1) & F.col("gap").isNotNull())
            .groupBy("grp", "post_shock", "post_reversal")
            .agg(F.avg("gap").alias("mean_gap"), F.count(F.lit(1)).alias("n_rows")))


def series_frame(cf: DataFrame) -> DataFrame:
    return (cf.groupBy("grp", "t")
            .agg(F.avg("value").alias("mean_actual"), F.avg("counterfactual").alias("mean_counterfactual"))
            .select("grp", "t", month_start("t").alias("month"), "mean_actual", "mean_counterfactual"))


def damage_summary(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Mean counterfactual-minus-observed gap per treated group and treatment phase."""
    _, cf = _counterfactual_panel(spark, data_dir, study)
    return damage_frame(cf)


def actual_vs_counterfactual(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Mean observed and counterfactual value per group and month."""
    _, cf = _counterfactual_panel(spark, data_dir, study)
    return series_frame(cf)


def original_study_run(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY,
                       out_dir: str | None = None) -> DataFrame:
    """The whole original analysis on one fit: store the counterfactual panel, then the
    damage and series tables, and return both as one table keyed by ``kind``."""
    out_dir = out_dir or workspace(spark, "original-run")
    _, cf = _counterfactual_panel(spark, data_dir, study)
    stored = save_table(cf.select("zone_id", "t", "grp", "post_shock", "post_reversal", "value", "xb", "zone_effect",
                                  "fitted", "counterfactual", "gap"), f"{out_dir}/counterfactual")
    damage = save_table(damage_frame(stored), f"{out_dir}/damage")
    series = save_table(series_frame(stored), f"{out_dir}/series")
    dmg = damage.select(F.lit("damage").alias("kind"), F.col("grp").cast("int").alias("grp"),
                                      F.col("post_shock").cast("int").alias("post_shock"),
                                      F.col("post_reversal").cast("int").alias("post_reversal"),
                                      F.lit(None).cast("int").alias("t"), "mean_gap",
                                      F.lit(None).cast("double").alias("mean_actual"),
                                      F.lit(None).cast("double").alias("mean_counterfactual"))
    ser = series.select(F.lit("series").alias("kind"), F.col("grp").cast("int").alias("grp"),
                                      F.lit(None).cast("int").alias("post_shock"),
                                      F.lit(None).cast("int").alias("post_reversal"), F.col("t").cast("int").alias("t"),
                                      F.lit(None).cast("double").alias("mean_gap"), "mean_actual", "mean_counterfactual")
    return dmg.unionByName(ser)
