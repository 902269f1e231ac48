"""Study models on the test tables against an explicit-dummy NumPy regression
over the panel built independently by the reference SQL."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelfx.plans import analyses, effects, original
from panelfx.plans import models as M
from panelfx.plans.study import build_study_panel


def _records(df):
    return {r["term"]: r for r in df.collect()}


def test_planted_slopes_are_recovered_exactly(spark, sf001):
    got = _records(analyses.planted_effect_check(spark, sf001))
    for term, r in got.items():
        want = -0.02 if term == "post_g1" else 0.02 if term == "rev_g1" else 0.0
        assert math.isclose(r["moved"], want, abs_tol=1e-9)
        assert abs(r["se_change"]) < 1e-9


def test_jackknife_equals_refit_without_the_zone(spark, sf001):
    sp = build_study_panel(spark, sf001)
    jk = effects.cluster_jackknife(spark, sf001).collect()
    zone = sorted({r["zone_id"] for r in jk})[1]
    refit = M.fit_trend_break(sp.panel.where(f"zone_id != {zone}"))
    full = M.fit_trend_break(sp.panel)
    for r in jk:
        if r["zone_id"] == zone:
            want = refit.beta.get(r["term"])
            if want is None:
                assert r["estimate"] is None
            else:
                assert math.isclose(r["estimate"], want, rel_tol=1e-8, abs_tol=1e-12)
                assert math.isclose(r["shift"], want - full.beta[r["term"]], rel_tol=1e-6, abs_tol=1e-12)


def test_alternating_projections_equal_the_exact_solution(spark, sf001):
    alt = _records(effects.alternating_fe_fit(spark, sf001))
    sp = build_study_panel(spark, sf001, county_filter=False)
    exact = M.fit_trend_break(sp.panel)
    for term, r in alt.items():
        assert r["iters"] >= 1
        assert math.isclose(r["estimate"], exact.beta[term], rel_tol=1e-6)
        assert math.isclose(r["std_err"], math.sqrt(exact.cov(term, term)), rel_tol=1e-6)


def test_counterfactual_of_controls_is_the_fitted_value(spark, sf001):
    rows = original.counterfactual(spark, sf001).collect()
    for r in rows:
        if r["fitted"] is None:
            assert r["counterfactual"] is None and r["value"] is None
        elif r["grp"] == 0:
            assert math.isclose(r["counterfactual"], r["fitted"], rel_tol=1e-12)


def test_net_trend_and_cumulative_gap_are_linear_combinations(spark, sf001):
    tb = _records(analyses.trend_break_did(spark, sf001))
    net = {r["grp"]: r for r in analyses.net_trend(spark, sf001).collect()}
    for g in (1, 2, 3):
        assert math.isclose(net[g]["estimate"], tb[f"post_g{g}"]["estimate"] + tb[f"rev_g{g}"]["estimate"], rel_tol=1e-10)
    cov = {(r["term_a"], r["term_b"]): r["cov"] for r in analyses.cluster_covariance(spark, sf001).collect()}
    for (a, b), v in cov.items():
        assert math.isclose(v, cov[(b, a)], rel_tol=1e-12)
        if a == b:
            assert math.isclose(math.sqrt(v), tb[a]["std_err"], rel_tol=1e-10)
