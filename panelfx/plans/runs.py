"""Whole-study runs and study-level variants.

``revised_study_run`` fits the full revised analysis (three event-study arms,
the main model, the group-2-vs-3 contrast and three robustness refits) in one
stacked estimation pass over the stored panel, and stores the estimates table
with the pre-trend tests and net slopes beside it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.functions.dates import month_index
from panelfx.operators.fixed_effects import fit_fe
from panelfx.operators.inference import coefficient_records
from panelfx.operators.joins import assert_unique_keys
from panelfx.operators.permute import permute_labels
from panelfx.plans import models as M
from panelfx.plans.analyses import placebo_records
from panelfx.plans.effects import event_study_parts, event_study_records, pretrend_records
from panelfx.plans.feed import DEFAULT_AS_OF, latest_values
from panelfx.plans.results import records_frame
from panelfx.plans.study import (
    DEFAULT_STUDY,
    TREATED_GROUPS,
    build_crosswalk,
    build_study_panel,
    load_studies,
    studies_panel_frame,
)
from panelfx.operators.inference import linear_combination, stack_estimates
from panelfx.session import workspace
from panelfx.sources.sinks import save_table
from panelfx.sources.tables import read_table
from panelfx.sources.wide import read_wide_values

ESTIMATES_DDL = ("model string, term string, estimate double, std_err double, p_value double, n_obs bigint, "
                 "n_clusters bigint")


def _short(rec: dict) -> dict:
    return {k: rec.get(k) for k in ("term", "estimate", "std_err", "p_value", "n_obs", "n_clusters")}


def revised_study_run(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY,
                      out_dir: str | None = None) -> DataFrame:
    """The whole revised analysis as one stacked estimates table (model, term, ...), stored."""
    out_dir = out_dir or workspace(spark, "revised-run")
    sp = build_study_panel(spark, data_dir, study)
    st, panel = sp.study, sp.panel
    parts = event_study_parts(panel, st)                                   # models 0, 1, 2
    tb = M.trend_break_terms()
    parts.append(M.Part(3, M.trend_break_design(panel), "ln_value", tb))
    parts.append(M.Part(4, M.trend_break_design(panel.where("grp IN (2, 3)"), groups=(2,)), "ln_value",
                        M.trend_break_terms((2,))))
    parts.append(M.Part(5, M.trend_break_design(panel, reversal=st.alt_reversal), "ln_value", tb))
    parts.append(M.Part(6, M.trend_break_design(panel.where("ambiguous = 0")), "ln_value", tb))
    frame, terms = M.placebo_design(panel, st, st.placebo)
    parts.append(M.Part(7, frame, "ln_value", terms))
    fits = {m: f.require_ok() for m, f in M.fit_parts(parts).models.items()}

    recs = []
    for i, g in enumerate(TREATED_GROUPS):
        for r in event_study_records(fits[i], st, g):
            recs.append(dict(model=f"es_g{g}", term=f"event_year_{r['event_year']}", **{
                k: r[k] for k in ("estimate", "std_err", "p_value", "n_obs", "n_clusters")}))
    named = {"main": fits[3], "contrast_2v3": fits[4], "alt_reversal": fits[5], "unambiguous": fits[6]}
    recs += [dict(model=c["model"], **_short(c)) for c in stack_estimates(named)]
    recs += [dict(model="placebo", **_short(c)) for c in placebo_records(fits[7])]
    estimates = save_table(records_frame(spark, recs, ESTIMATES_DDL), f"{out_dir}/estimates")

    pre = pretrend_records({g: fits[i] for i, g in enumerate(TREATED_GROUPS)}, st)
    save_table(records_frame(spark, pre, "grp int, f_stat double, df1 int, df2 bigint, p_value double"),
               f"{out_dir}/pretrend_tests")
    net = [dict(grp=g, **linear_combination(fits[3], {f"post_g{g}": 1.0, f"rev_g{g}": 1.0})) for g in TREATED_GROUPS]
    save_table(records_frame(spark, net, "grp int, estimate double, std_err double, t_stat double, p_value double, "
                                         "ci_low double, ci_high double"), f"{out_dir}/net_slopes")
    return estimates


def multi_study_trend_break(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main model for every study of the parameter tables, all fitted in one pass
    over one scan of the wide table.

    A study whose panel has fewer than two zones, or no treated zone, yields no rows.
    """
    studies = sorted(load_studies(spark, data_dir).values(), key=lambda s: s.study_id)
    xw = build_crosswalk(spark, read_table(spark, data_dir, "corridor_hits"), reports=False).table
    wide, months = read_wide_values(spark, data_dir)
    fits, comparable = {}, set()
    if studies:
        in_states = wide.where(F.col("state").isin(sorted({s.state for s in studies})))
        assert_unique_keys({"study zones": in_states, "crosswalk": xw}, ["zone_id"])
        panels = studies_panel_frame(spark, wide, months, xw, studies)
        zones = panels.groupBy("_model").agg(F.count_distinct("zone_id").alias("n"), F.max("grp").alias("grp"))
        comparable = {r["_model"] for r in zones.where("n >= 2 and grp > 0").collect()}
        frame = M.trend_break_design(panels)
        fits = fit_fe(frame, "ln_value", M.trend_break_terms(), unit=M.UNIT, time=M.TIME, model="_model").models
    recs = []
    for i, st in enumerate(studies):
        fit = fits.get(i)
        if fit is None or i not in comparable:
            continue
        recs += [dict(study_id=st.study_id, **_short(c)) for c in coefficient_records(fit)]
    return records_frame(spark, recs, "study_id string, " + ESTIMATES_DDL.split(", ", 1)[1])


def panel_as_of(panel: DataFrame, feed: DataFrame, as_of: dt.date) -> DataFrame:
    """The study panel with values as published by release ``as_of`` (null where none was)."""
    vals = latest_values(feed.where(F.col("vintage") <= F.lit(as_of)))
    upd = vals.select("zone_id", month_index("period").alias("t"), F.col("value").alias("_asof"))
    j = panel.drop("value", "ln_value").join(upd, ["zone_id", "t"], "left")
    return j.withColumn("value", F.col("_asof")).drop("_asof") \
        .withColumn("ln_value", F.when(F.col("value") > 0, F.log("value")))


def study_run_as_of_vintage(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY,
                            as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The main trend-break fit using only values published by release ``as_of``."""
    sp = build_study_panel(spark, data_dir, study)
    fit = M.fit_trend_break(panel_as_of(sp.panel, read_table(spark, data_dir, "value_feed"), as_of))
    return records_frame(spark, [_short(c) for c in coefficient_records(fit)],
                         "term string, estimate double, std_err double, p_value double, n_obs bigint, n_clusters bigint")


def permutation_inference(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, draws: int = 49,
                          seed: int = 20150401) -> DataFrame:
    """Randomization inference for the main model's slopes.

    Each draw shuffles the zones' groups among the zones (a random permutation,
    so every group keeps its exact number of zones; reproducible for a seed),
    refits the main model, and the real estimate is compared with the draws:
    ``p_value = (1 + #{|draw| >= |real|}) / (1 + draws)``.  Each zone carries its
    drawn groups as an array, so the real fit and all draws share one pass over
    one copy of the panel.
    """
    sp = build_study_panel(spark, data_dir, study)
    st, tb = sp.study, M.trend_break_terms()
    perm = permute_labels(sp.panel.select("zone_id", "grp").distinct(), "zone_id", "grp", draws, seed, draw_col="_draw")
    drawn = perm.groupBy("zone_id").agg(F.sort_array(F.collect_list(F.struct("_draw", "grp"))).alias("_drawn"))
    series = M.hinge_series(sp.panel).join(drawn, "zone_id").withColumn("labels", F.concat("labels", F.col("_drawn.grp")))
    design = {"post": st.shock, "rev": st.reversal}
    fits = M.fit_hinges(series, (st.window_start, st.window_end), {m: design for m in range(draws + 1)},
                        labels={m: m for m in range(draws + 1)}, errors=False)
    real = fits[0].require_ok()
    recs = []
    for t in tb:
        b = real.beta.get(t)
        sims = [f.beta[t] for m, f in fits.items() if m > 0 and not f.error and t in f.beta]
        n_ext = None if b is None else sum(1 for s in sims if abs(s) >= abs(b))
        mean = sum(sims) / len(sims) if sims else None
        sd = (sum((s - mean) ** 2 for s in sims) / (len(sims) - 1)) ** 0.5 if len(sims) > 1 else None
        recs.append(dict(term=t, estimate=b, n_draws=len(sims), n_extreme=n_ext, draw_mean=mean, draw_sd=sd,
                         p_value=None if b is None else (1 + n_ext) / (1 + len(sims))))
    return records_frame(spark, recs, "term string, estimate double, n_draws bigint, n_extreme bigint, "
                                      "draw_mean double, draw_sd double, p_value double")
