"""Invariants of result tables built from the study's fits."""

from __future__ import annotations

import math

from panelfx.functions.distributions import t_quantile
from panelfx.plans import analyses, effects, reports
from panelfx.plans.effects import _signed_label


def test_chart_data_has_baseline_and_symmetric_bounds(spark, sf001):
    rows = effects.event_study_chart_data(spark, sf001).collect()
    ev = {(r.grp, r.event_year): r for r in effects.event_study(spark, sf001).collect()}
    for g in (1, 2, 3):
        base = [r for r in rows if r.grp == g and r.event_year == -1]
        assert len(base) == 1 and base[0].estimate == 0.0 and base[0].std_err == 0.0 and base[0].label == "+0.000"
    for r in rows:
        if r.event_year == -1 or r.estimate is None:
            continue
        crit = t_quantile(0.975, ev[(r.grp, r.event_year)].n_clusters - 1)
        assert math.isclose(r.ci_high - r.estimate, crit * r.std_err, rel_tol=1e-9)
        assert math.isclose(r.estimate - r.ci_low, crit * r.std_err, rel_tol=1e-9)
        assert r.label == _signed_label(r.estimate)


def test_signed_labels():
    assert [_signed_label(v) for v in (0.0123, -0.0041, -0.0004, 0.0)] == ["+0.012", "-0.004", "+0.000", "+0.000"]


def test_fit_summary_accounts_for_every_panel_row(spark, sf001):
    s = analyses.fit_summary(spark, sf001).first()
    panel_rows = reports.study_panel_build(spark, sf001).count()
    assert s.n_obs + s.n_dropped == panel_rows
    assert s.df_resid == s.n_zones - 1
    assert 0.0 <= s.r2_within <= 1.0
    assert list(s.omitted) == []


def test_validity_verdict_follows_its_inputs(spark, sf001):
    pre = {r.grp: r.p_value for r in effects.pretrend_test(spark, sf001).collect()}
    plc = {r.term: r for r in analyses.placebo_test(spark, sf001).collect()}
    for r in effects.validity_verdict(spark, sf001, alpha=0.05).collect():
        assert math.isclose(r.pretrend_p, pre[r.grp], rel_tol=1e-9)
        assert math.isclose(r.placebo_p, plc[f"fake_g{r.grp}"].p_value, rel_tol=1e-9)
        assert r.passes == (r.pretrend_p >= 0.05 and r.placebo_p >= 0.05)
