"""Event studies, design checks and robustness grids.

All event-study arms (one fit per treated group against control) are fitted in one
estimation pass keyed by model id.  All candidate months of a placebo grid or
break-date scan share one copy of the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.functions.dates import month_of_index
from panelfx.functions.distributions import t_quantile
from panelfx.operators.fixed_effects import ModelFit
from panelfx.operators.inference import coefficient_records, wald_test
from panelfx.plans import models as M
from panelfx.plans.analyses import placebo_records
from panelfx.plans.results import records_frame
from panelfx.plans.study import DEFAULT_STUDY, TREATED_GROUPS, Study, build_study_panel

EVENT_DDL = ("grp int, event_year int, estimate double, std_err double, t_stat double, p_value double, "
             "n_obs bigint, n_clusters bigint")


def event_study_parts(panel: DataFrame, study: Study, first_model: int = 0) -> list[M.Part]:
    parts = []
    for i, g in enumerate(TREATED_GROUPS):
        frame, terms = M.event_study_design(panel, study, g)
        parts.append(M.Part(first_model + i, frame, "ln_value", terms))
    return parts


def event_study_records(fit: ModelFit, study: Study, g: int) -> list[dict]:
    """Rows of arm ``g`` for the event years present in its sample (base year -1 excluded)."""
    present = {(t - study.shock) // 12 for t in fit.periods}
    out = []
    for k, c in zip(M.event_years_of(study), coefficient_records(fit)):
        if k in present:
            out.append(dict(grp=g, event_year=k, **{x: c[x] for x in
                                                    ("estimate", "std_err", "t_stat", "p_value", "n_obs", "n_clusters")}))
    return out


def _event_fits(spark, data_dir, study):
    sp = build_study_panel(spark, data_dir, study)
    fits = M.fit_parts(event_study_parts(sp.panel, sp.study)).models
    return sp, {g: fits[i].require_ok() for i, g in enumerate(TREATED_GROUPS)}


def event_study(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Event-year effects of each treated group against control, one fit per group."""
    sp, fits = _event_fits(spark, data_dir, study)
    recs = [r for g in TREATED_GROUPS for r in event_study_records(fits[g], sp.study, g)]
    return records_frame(spark, recs, EVENT_DDL)


def event_study_pooled(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Event-year effects of all treated zones together against control, one fit.

    Same zone and month effects and zone-clustered errors as the per-group arms;
    comparing the two shows whether pooling the groups hides diverging paths.
    """
    sp = build_study_panel(spark, data_dir, study)
    frame, terms = M.pooled_event_study_design(sp.panel, sp.study)
    fit = M.fit_one(frame, "ln_value", terms).require_ok()
    recs = [{k: v for k, v in r.items() if k != "grp"} for r in event_study_records(fit, sp.study, 0)]
    return records_frame(spark, recs, EVENT_DDL.split(", ", 1)[1])


def pretrend_records(fits: dict[int, ModelFit], study: Study) -> list[dict]:
    out = []
    for g, fit in fits.items():
        pre = [M.event_year_term(k, g) for k in M.event_years_of(study) if k <= -2]
        w = wald_test(fit, pre)
        out.append(dict(grp=g, **w))
    return out


def pretrend_test(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Per treated group, joint F test that all pre-shock event-year effects are zero."""
    sp, fits = _event_fits(spark, data_dir, study)
    return records_frame(spark, pretrend_records(fits, sp.study), "grp int, f_stat double, df1 int, df2 bigint, p_value double")


def _signed_label(v: float) -> str:
    """Three decimals with an explicit sign; a value that rounds to zero reads +0.000."""
    text = f"{v:+.3f}"
    return "+0.000" if text == "-0.000" else text


def event_study_chart_data(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY,
                           critical: float | None = None) -> DataFrame:
    """Event-year effects with the baseline row, bounds and signed labels, ready to plot.

    Bounds use the Student t quantile with each arm's clusters minus one degrees of
    freedom, or a fixed ``critical`` value (for example 1.96) when given.
    """
    sp, fits = _event_fits(spark, data_dir, study)
    recs = []
    for g in TREATED_GROUPS:
        fit = fits[g]
        crit = critical if critical is not None else (t_quantile(0.975, fit.n_clusters - 1) if fit.n_clusters > 1 else None)
        rows = event_study_records(fit, sp.study, g) + [dict(grp=g, event_year=-1, estimate=0.0, std_err=0.0)]
        for r in rows:
            est, se = r["estimate"], r["std_err"]
            lo = hi = None
            if est is not None and se is not None and crit is not None:
                lo, hi = est - crit * se, est + crit * se
            recs.append(dict(grp=g, event_year=r["event_year"], estimate=est, std_err=se, ci_low=lo, ci_high=hi,
                             label=None if est is None else _signed_label(est)))
    recs.sort(key=lambda r: (r["grp"], r["event_year"]))
    return records_frame(spark, recs, "grp int, event_year int, estimate double, std_err double, ci_low double, "
                                      "ci_high double, label string")


def validity_verdict(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, alpha: float = 0.05) -> DataFrame:
    """Per treated group: pre-trend test and placebo effect both insignificant at ``alpha``.

    The three event-study arms and the placebo model are fitted in one pass.
    """
    sp = build_study_panel(spark, data_dir, study)
    st = sp.study
    parts = event_study_parts(sp.panel, st)
    frame, terms = M.placebo_design(sp.panel, st, st.placebo)
    parts.append(M.Part(len(parts), frame, "ln_value", terms))
    fits = M.fit_parts(parts).models
    ev = {g: fits[i].require_ok() for i, g in enumerate(TREATED_GROUPS)}
    pre = {r["grp"]: r for r in pretrend_records(ev, st)}
    plc = {r["term"]: r for r in placebo_records(fits[len(parts) - 1].require_ok())}
    recs = []
    for g in TREATED_GROUPS:
        pp, pl = pre[g]["p_value"], plc[f"fake_g{g}"]
        passes = None if pp is None or pl["p_value"] is None else bool(pp >= alpha and pl["p_value"] >= alpha)
        recs.append(dict(grp=g, pretrend_p=pp, placebo_annual=pl["annual"], placebo_p=pl["p_value"], passes=passes))
    return records_frame(spark, recs, "grp int, pretrend_p double, placebo_annual double, placebo_p double, passes boolean")


def placebo_grid(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Placebo test at every fake month from a year after the window start to a year before the shock."""
    sp = build_study_panel(spark, data_dir, study)
    st = sp.study
    months = list(range(st.window_start + 12, st.shock - 12 + 1))
    fits = {}
    if months:
        before = M.hinge_series(sp.panel.where(F.col("t") < st.shock))
        fits = M.fit_hinges(before, (st.window_start, st.shock - 1), {i: {"fake": f} for i, f in enumerate(months)})
    recs = []
    for i, f in enumerate(months):
        for c in coefficient_records(fits[i].require_ok()):
            recs.append(dict(fake_month=month_of_index(f), term=c["term"], estimate=c["estimate"],
                             std_err=c["std_err"], p_value=c["p_value"]))
    return records_frame(spark, recs, "fake_month date, term string, estimate double, std_err double, p_value double")


def break_date_scan(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Fit of the trend-break model at every candidate reversal month (sum of squared residuals)."""
    sp = build_study_panel(spark, data_dir, study)
    st = sp.study
    months = list(range(st.shock + 6, st.window_end - 6 + 1))
    fits = {}
    if months:
        fits = M.fit_hinges(M.hinge_series(sp.panel), (st.window_start, st.window_end),
                            {i: {"post": st.shock, "rev": r} for i, r in enumerate(months)})
    recs = []
    for i, r in enumerate(months):
        fit = fits[i].require_ok()
        recs.append(dict(reversal_month=month_of_index(r), ssr=fit.ssr,
                         **{f"rev_g{g}": fit.beta.get(f"rev_g{g}") for g in TREATED_GROUPS}))
    return records_frame(spark, recs, "reversal_month date, ssr double, rev_g1 double, rev_g2 double, rev_g3 double")


def cluster_jackknife(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> DataFrame:
    """Leave-one-zone-out refits of the main model: estimate without each zone and its shift."""
    from panelfx.operators.jackknife import leave_one_out
    from panelfx.session import workspace

    sp = build_study_panel(spark, data_dir, study)
    full = M.fit_trend_break(sp.panel)
    return leave_one_out(M.trend_break_design(sp.panel), "ln_value", M.trend_break_terms(), "zone_id", "t",
                         full.beta, f"{workspace(spark, 'jackknife')}/refits")


def alternating_fe_fit(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, tol: float = 1e-10) -> DataFrame:
    """Main model on all zones of the study's state, fitted by alternating zone and month demeaning."""
    from panelfx.operators.alternating import fit_fe_alternating

    sp = build_study_panel(spark, data_dir, study, county_filter=False)
    fit, sweeps = fit_fe_alternating(M.trend_break_design(sp.panel), "ln_value", M.trend_break_terms(), "zone_id", "t", tol)
    recs = [dict(term=c["term"], estimate=c["estimate"], std_err=c["std_err"], iters=sweeps)
            for c in coefficient_records(fit.one())]
    return records_frame(spark, recs, "term string, estimate double, std_err double, iters int")
