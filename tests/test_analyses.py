"""Robustness refits, scans and approximate reports against brute-force versions:
explicit-dummy NumPy regressions over the panel built by the reference SQL, and
exact counts and ranks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from panelfx.plans import analyses, effects, feed, reports, runs
from tests.test_estimator import _oracle


def _hinge(t, at):
    return np.maximum(0, t - at + 1).astype(float)


def _fit(s, y, cols, two_way=True):
    return _oracle(s["zone_id"].astype(float), s["t"].astype(float), s[y].astype(float), np.column_stack(cols),
                   two_way=two_way)


def _ssr(s, y, cols):
    u, t = s["zone_id"].astype(float), s["t"].astype(float)
    uu, tt = np.unique(u), np.unique(t)
    W = np.column_stack([(u[:, None] == uu[None, :]), (t[:, None] == tt[None, 1:])]).astype(float)
    Z = np.column_stack(cols + [W])
    yy = s[y].astype(float)
    e = yy - Z @ np.linalg.lstsq(Z, yy, rcond=None)[0]
    return float(e @ e)


def _check(rows, names, b, se):
    got = {r["term"]: r for r in rows}
    assert sorted(got) == sorted(names)
    for i, name in enumerate(names):
        assert math.isclose(got[name]["estimate"], b[i], rel_tol=1e-7, abs_tol=1e-12), name
        assert math.isclose(got[name]["std_err"], se[i], rel_tol=1e-7), name


def _trend_cols(s, groups=(1, 2, 3), reversal=None):
    g = s["grp"].astype(int)
    rev = s["rev_t"].astype(float) if reversal is None else _hinge(s["t"].astype(int), reversal)
    return ([s["post_t"].astype(float) * (g == k) for k in groups] + [rev * (g == k) for k in groups],
            [f"post_g{k}" for k in groups] + [f"rev_g{k}" for k in groups])


def test_revised_run_models_equal_single_queries(spark, sf001):
    est = runs.revised_study_run(spark, sf001).collect()
    for model, single in (("main", analyses.trend_break_did), ("contrast_2v3", analyses.pairwise_contrast),
                          ("unambiguous", analyses.exclude_ambiguous)):
        want = {r["term"]: r for r in single(spark, sf001).collect()}
        got = {r["term"]: r for r in est if r["model"] == model}
        assert sorted(got) == sorted(want), model
        for t, r in got.items():
            assert math.isclose(r["estimate"], want[t]["estimate"], rel_tol=1e-9, abs_tol=1e-13)
            assert math.isclose(r["std_err"], want[t]["std_err"], rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_zones_by_vintage(spark, data_root, folder):
    import pandas as pd

    d = f"{data_root}/{folder}"
    feed = pd.read_parquet(f"{d}/value_feed.parquet", columns=["vintage", "zone_id"])
    exact = feed.groupby("vintage", dropna=False).agg(z=("zone_id", "nunique"), n=("zone_id", "size"))
    got = {r["vintage"]: r for r in reports.approx_distinct_zones_by_vintage(spark, d).collect()}
    assert len(got) == len(exact)
    for v, row in exact.iterrows():
        key = None if pd.isna(v) else pd.Timestamp(v).date()
        r = got[key]
        assert r["n_rows"] == row["n"]
        assert abs(r["approx_zones"] - row["z"]) <= 0.05 * row["z"] + 1e-9
