"""Tables derived from a fit, against the same quantities recomputed from the fit's
own rows (and, for predictions, from the panel of the reference SQL)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from panelfx.plans import analyses, original, runs
from panelfx.plans.study import build_study_panel


def _by_term(rows):
    return {r["term"]: r for r in rows}


def test_equality_test_from_covariance(spark, sf001):
    est = _by_term(analyses.trend_break_did(spark, sf001).collect())
    cov = {(r["term_a"], r["term_b"]): r["cov"] for r in analyses.cluster_covariance(spark, sf001).collect()}
    rows = {(r["term_a"], r["term_b"]): r for r in analyses.equality_test(spark, sf001).collect()}
    assert set(rows) == {("post_g2", "post_g3"), ("rev_g2", "rev_g3")}
    for (a, b), r in rows.items():
        diff = est[a]["estimate"] - est[b]["estimate"]
        se = math.sqrt(cov[(a, a)] + cov[(b, b)] - 2 * cov[(a, b)])
        assert math.isclose(r["diff"], diff, rel_tol=1e-9, abs_tol=1e-13)
        assert math.isclose(r["std_err"], se, rel_tol=1e-7)
        assert math.isclose(r["f_stat"], (diff / se) ** 2, rel_tol=1e-6)
        assert r["df1"] == 1 and r["df2"] == est[a]["n_clusters"] - 1
        assert 0 < r["p_value"] <= 1


def test_annualised_effects_from_main_fit(spark, sf001):
    est = _by_term(analyses.trend_break_did(spark, sf001).collect())
    net = {r["grp"]: r for r in analyses.net_trend(spark, sf001).collect()}
    for r in analyses.annualised_effects(spark, sf001).collect():
        g = r["grp"]
        assert math.isclose(r["after_shock"], 12 * est[f"post_g{g}"]["estimate"], rel_tol=1e-9, abs_tol=1e-13)
        assert math.isclose(r["after_shock_se"], 12 * est[f"post_g{g}"]["std_err"], rel_tol=1e-9)
        both = est[f"post_g{g}"]["estimate"] + est[f"rev_g{g}"]["estimate"]
        assert math.isclose(r["after_reversal"], 12 * both, rel_tol=1e-9, abs_tol=1e-13)
        assert math.isclose(r["after_reversal_se"], 12 * net[g]["std_err"], rel_tol=1e-9)


def test_coefficient_table_matches_main_fit(spark, sf001):
    est = _by_term(analyses.trend_break_did(spark, sf001).collect())
    for r in analyses.coefficient_table(spark, sf001).collect():
        want = est[r["term"]]
        for c in ("estimate", "std_err", "t_stat", "p_value", "ci_low", "ci_high"):
            assert math.isclose(r[c], want[c], rel_tol=1e-9, abs_tol=1e-13), c
        p = r["p_value"]
        assert r["stars"] == ("***" if p < 0.01 else "**" if p < 0.05 else "*" if p < 0.10 else "")


def test_damage_and_chart_tables_from_counterfactual_rows(spark, sf001):
    cf = pd.DataFrame([r.asDict() for r in original.counterfactual(spark, sf001).collect()])
    steps = {(r["zone_id"], r["t"]): (r["post_shock"], r["post_reversal"]) for r in
             build_study_panel(spark, sf001).panel.select("zone_id", "t", "post_shock", "post_reversal").collect()}
    cf["post_shock"] = [steps[(z, t)][0] for z, t in zip(cf["zone_id"], cf["t"])]
    cf["post_reversal"] = [steps[(z, t)][1] for z, t in zip(cf["zone_id"], cf["t"])]
    treated = cf[(cf["grp"] >= 1) & cf["gap"].notna()]
    want = treated.groupby(["grp", "post_shock", "post_reversal"])["gap"].agg(["mean", "size"])
    got = {(r["grp"], r["post_shock"], r["post_reversal"]): r for r in original.damage_summary(spark, sf001).collect()}
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert math.isclose(got[key]["mean_gap"], row["mean"], rel_tol=1e-9, abs_tol=1e-9)
        assert got[key]["n_rows"] == row["size"]
    chart = {(r["grp"], r["t"]): r for r in original.actual_vs_counterfactual(spark, sf001).collect()}
    means = cf.groupby(["grp", "t"])[["value", "counterfactual"]].mean()
    assert len(chart) == len(means)
    for (g, t), row in means.iterrows():
        r = chart[(g, t)]
        for c, name in (("value", "mean_actual"), ("counterfactual", "mean_counterfactual")):
            if pd.isna(row[c]):
                assert r[name] is None
            else:
                assert math.isclose(r[name], row[c], rel_tol=1e-9, abs_tol=1e-9)


def test_multi_study_rows_equal_single_study_fit(spark, sf001):
    want = _by_term(analyses.trend_break_did(spark, sf001).collect())
    got = [r for r in runs.multi_study_trend_break(spark, sf001).collect() if r["study_id"] == "metro_corridor"]
    assert sorted(r["term"] for r in got) == sorted(want)
    for r in got:
        for c in ("estimate", "std_err", "p_value", "n_obs", "n_clusters"):
            assert math.isclose(r[c], want[r["term"]][c], rel_tol=1e-8, abs_tol=1e-13), c


def test_original_run_stacks_damage_and_series(spark, sf001):
    rows = original.original_study_run(spark, sf001).collect()
    damage = {(r["grp"], r["post_shock"], r["post_reversal"]): r for r in rows if r["kind"] == "damage"}
    series = {(r["grp"], r["t"]): r for r in rows if r["kind"] == "series"}
    assert len(damage) + len(series) == len(rows)
    for r in original.damage_summary(spark, sf001).collect():
        got = damage[(r["grp"], r["post_shock"], r["post_reversal"])]
        assert got["t"] is None and math.isclose(got["mean_gap"], r["mean_gap"], rel_tol=1e-9, abs_tol=1e-9)
    want = original.actual_vs_counterfactual(spark, sf001).collect()
    assert len(want) == len(series)
    for r in want:
        got = series[(r["grp"], r["t"])]
        for c in ("mean_actual", "mean_counterfactual"):
            assert (got[c] is None and r[c] is None) or math.isclose(got[c], r[c], rel_tol=1e-9, abs_tol=1e-9)
