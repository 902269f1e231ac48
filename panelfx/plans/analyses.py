"""Analyses of the main trend-break model and its simpler relatives.

Each function takes the session and the folder holding the input tables, builds
(or reuses) the stored study panel, runs one estimation pass and returns a small
result table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.functions.dates import month_of_index
from panelfx.operators.inference import (
    coefficient_records,
    equality_test as _equality,
    linear_combination,
    stars,
    vcov_records,
)
from panelfx.plans import models as M
from panelfx.plans.results import COEF_DDL, records_frame
from panelfx.plans.study import DEFAULT_STUDY, TREATED_GROUPS, build_study_panel


def _main_fit(spark, data_dir, study):
    sp = build_study_panel(spark, data_dir, study)
    return sp, M.fit_trend_break(sp.panel)


def trend_break_did(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Main model: per treated group, slope after the shock and slope change after the reversal."""
    _, fit = _main_fit(spark, data_dir, study)
    return records_frame(spark, coefficient_records(fit), COEF_DDL)


def coefficient_table(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, level: float = 0.95) -> DataFrame:
    """Publication table of the main model with intervals at ``level`` and significance stars."""
    _, fit = _main_fit(spark, data_dir, study)
    recs = coefficient_records(fit, level)
    for r in recs:
        r["stars"] = stars(r["p_value"])
    return records_frame(spark, recs, "term string, estimate double, std_err double, t_stat double, p_value double, "
                                      "ci_low double, ci_high double, stars string")


def cluster_covariance(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Zone-clustered covariance of the main model's kept terms, as a long table."""
    _, fit = _main_fit(spark, data_dir, study)
    return records_frame(spark, vcov_records(fit), "term_a string, term_b string, cov double")


def fit_summary(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Estimation-sample facts of the main model."""
    sp, fit = _main_fit(spark, data_dir, study)
    n_panel = sp.panel.count()
    rec = dict(n_obs=fit.n_obs, n_zones=fit.n_clusters, n_months=fit.n_periods, n_dropped=n_panel - fit.n_obs,
               df_resid=fit.df_resid, omitted=list(fit.omitted),
               r2_within=(1.0 - fit.ssr / fit.tss) if fit.tss else None)
    return records_frame(spark, [rec], "n_obs bigint, n_zones bigint, n_months bigint, n_dropped bigint, "
                                       "df_resid bigint, omitted array<string>, r2_within double")


def _net(fit, g, level=0.95):
    return linear_combination(fit, {f"post_g{g}": 1.0, f"rev_g{g}": 1.0}, level)


def net_trend(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Post-reversal slope per treated group: post-shock slope plus reversal change."""
    _, fit = _main_fit(spark, data_dir, study)
    recs = [dict(grp=g, **_net(fit, g)) for g in TREATED_GROUPS]
    return records_frame(spark, recs, "grp int, estimate double, std_err double, t_stat double, p_value double, "
                                      "ci_low double, ci_high double")


def cumulative_gap(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Log-value gap accumulated by the horizon month per treated group (x100 as percent)."""
    sp, fit = _main_fit(spark, data_dir, study)
    st = sp.study
    h = st.horizon if st.horizon is not None else st.window_end
    a, b = max(0, h - st.shock + 1), max(0, h - st.reversal + 1)
    recs = []
    for g in TREATED_GROUPS:
        r = linear_combination(fit, {f"post_g{g}": float(a), f"rev_g{g}": float(b)})
        recs.append(dict(grp=g, estimate=r["estimate"], std_err=r["std_err"], p_value=r["p_value"],
                         ci_low=r["ci_low"], ci_high=r["ci_high"], pct=_pct(r["estimate"]),
                         pct_low=_pct(r["ci_low"]), pct_high=_pct(r["ci_high"])))
    return records_frame(spark, recs, "grp int, estimate double, std_err double, p_value double, ci_low double, "
                                      "ci_high double, pct double, pct_low double, pct_high double")


def _pct(v):
    return None if v is None else 100.0 * v


def annualised_effects(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Yearly growth gap per treated group before and after the reversal (log points a year)."""
    _, fit = _main_fit(spark, data_dir, study)
    recs = []
    for g in TREATED_GROUPS:
        b = fit.beta.get(f"post_g{g}")
        v = fit.cov(f"post_g{g}", f"post_g{g}")
        net = _net(fit, g)
        recs.append(dict(grp=g, after_shock=None if b is None else 12 * b,
                         after_shock_se=None if v is None else 12 * math.sqrt(v),
                         after_reversal=None if net["estimate"] is None else 12 * net["estimate"],
                         after_reversal_se=None if net["std_err"] is None else 12 * net["std_err"]))
    return records_frame(spark, recs, "grp int, after_shock double, after_shock_se double, after_reversal double, "
                                      "after_reversal_se double")


def equality_test(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Do lost-noise and always-affected zones share the post-shock slope, and the reversal change?"""
    _, fit = _main_fit(spark, data_dir, study)
    recs = [dict(term_a=a, term_b=b, **_equality(fit, a, b)) for a, b in (("post_g2", "post_g3"), ("rev_g2", "rev_g3"))]
    return records_frame(spark, recs, "term_a string, term_b string, diff double, std_err double, f_stat double, "
                                      "df1 int, df2 bigint, p_value double")


def pairwise_contrast(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Trend-break model on lost-noise and always-affected zones only, always-affected as base."""
    sp = build_study_panel(spark, data_dir, study)
    sub = sp.panel.where("grp IN (2, 3)")
    fit = M.fit_one(M.trend_break_design(sub, groups=(2,)), "ln_value", M.trend_break_terms((2,)))
    return records_frame(spark, coefficient_records(fit), COEF_DDL)


def exclude_ambiguous(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Main model without zones whose crosswalk rows named several groups."""
    sp = build_study_panel(spark, data_dir, study)
    fit = M.fit_trend_break(sp.panel.where("ambiguous = 0"))
    return records_frame(spark, coefficient_records(fit), COEF_DDL)


def alt_break_date(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY,
                   reversal_months: list[int] | None = None) -> DataFrame:
    """Main model with the reversal hinge rebuilt at other months (default: the study's alternative)."""
    sp = build_study_panel(spark, data_dir, study)
    months = reversal_months or [sp.study.alt_reversal]
    fits = M.fit_hinges(M.hinge_series(sp.panel), (sp.study.window_start, sp.study.window_end),
                        {i: {"post": sp.study.shock, "rev": r} for i, r in enumerate(months)})
    recs = []
    for i, r in enumerate(months):
        for c in coefficient_records(fits[i].require_ok()):
            recs.append(dict(reversal_month=month_of_index(r), **c))
    return records_frame(spark, recs, "reversal_month date, term string, estimate double, std_err double, "
                                      "p_value double, n_obs bigint, n_clusters bigint")


def placebo_test(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, fake_month: int | None = None) -> DataFrame:
    """Fake shock hinge per treated group, fitted on months strictly before the real shock."""
    sp = build_study_panel(spark, data_dir, study)
    f = fake_month if fake_month is not None else sp.study.placebo
    frame, terms = M.placebo_design(sp.panel, sp.study, f)
    fit = M.fit_one(frame, "ln_value", terms)
    return records_frame(spark, placebo_records(fit), PLACEBO_DDL)


PLACEBO_DDL = ("term string, estimate double, std_err double, p_value double, annual double, annual_se double, "
               "n_obs bigint, n_clusters bigint")


def placebo_records(fit) -> list[dict]:
    out = []
    for c in coefficient_records(fit):
        c["annual"] = None if c["estimate"] is None else 12 * c["estimate"]
        c["annual_se"] = None if c["std_err"] is None else 12 * c["std_err"]
        out.append(c)
    return out


def log_step_did(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Log-value step difference-in-differences per treated group, zone and month effects."""
    sp = build_study_panel(spark, data_dir, study)
    frame, terms = M.log_step_design(sp.panel)
    return records_frame(spark, coefficient_records(M.fit_one(frame, "ln_value", terms)), COEF_DDL)


def fe_regression(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """One-way zone fixed effects: log value on common post-shock and post-reversal slopes."""
    sp = build_study_panel(spark, data_dir, study)
    fit = M.fit_one(sp.panel, "ln_value", ["post_t", "rev_t"], two_way=False)
    return records_frame(spark, coefficient_records(fit), COEF_DDL)


def planted_effect_check(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, group: int = 1,
                         post_slope: float = -0.02, rev_slope: float = 0.02) -> DataFrame:
    """Plant known slopes in one group's log values; the main model must move by exactly those.

    Both panels are fitted in one pass.  ``moved`` is built minus original
    estimate, ``se_change`` the same for the error (zero: the planted part is an
    exact linear function of the regressors, so residuals do not change).
    """
    sp = build_study_panel(spark, data_dir, study)
    base = M.trend_break_design(sp.panel)
    built = M.trend_break_design(M.planted_panel(sp.panel, group, post_slope, rev_slope))
    terms = M.trend_break_terms()
    fits = M.fit_parts([M.Part(0, base, "ln_value", terms), M.Part(1, built, "ln_value", terms)], same_rows=True).models
    f0, f1 = fits[0].require_ok(), fits[1].require_ok()
    c0 = {r["term"]: r for r in coefficient_records(f0)}
    c1 = {r["term"]: r for r in coefficient_records(f1)}
    recs = []
    for t in terms:
        a, b = c0[t], c1[t]
        moved = None if a["estimate"] is None or b["estimate"] is None else b["estimate"] - a["estimate"]
        se = None if a["std_err"] is None or b["std_err"] is None else b["std_err"] - a["std_err"]
        recs.append(dict(term=t, moved=moved, se_change=se))
    return records_frame(spark, recs, "term string, moved double, se_change double")
