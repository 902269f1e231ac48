"""Matched controls and quantities of the main fit against plain NumPy versions."""

from __future__ import annotations

import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfx.plans import analyses, effects, original
from panelfx.plans.matching import matched_control_study
from panelfx.plans.study import build_study_panel


def _dummy_fit(rows, y: str, terms, time: bool = True):
    """Least squares with a dummy per zone (and month); returns coefficients, clustered covariance and the fit."""
    zones, months = sorted({r.zone_id for r in rows}), sorted({r.t for r in rows})
    x = np.array([[f(r) for f in terms] for r in rows], float)
    z = np.array([[r.zone_id == u for u in zones] + [r.t == m for m in months[1:] if time] for r in rows], float)
    values = np.array([r[y] for r in rows])
    basis = np.linalg.qr(z)[0]
    xt, yt = x - basis @ (basis.T @ x), values - basis @ (basis.T @ values)
    beta = np.linalg.lstsq(xt, yt, rcond=None)[0]
    e, inverse = yt - xt @ beta, np.linalg.pinv(xt.T @ xt)
    unit = np.array([r.zone_id for r in rows])
    scores = np.stack([(xt * e[:, None])[unit == u].sum(0) for u in zones])
    g, n, k = len(zones), len(rows), x.shape[1] + (len(months) if time else 1)
    return beta, g / (g - 1) * (n - 1) / (n - k) * inverse @ scores.T @ scores @ inverse, (x, xt, yt, e)


def test_matches_and_estimates(spark, sf001):
    out = tempfile.mkdtemp(prefix="panelfx-match-")
    got = {(r.grp, r.term): r for r in matched_control_study(spark, sf001, out_dir=out).collect()}
    sp = build_study_panel(spark, sf001, county_filter=False)
    rows, shock, start = sp.panel.collect(), sp.study.shock, sp.study.window_start
    before = {}
    for r in rows:
        if r.t < shock and r.ln_value is not None:
            before.setdefault((r.grp, r.zone_id), {})[r.t] = r.ln_value
    paths = {k: {t: v - np.mean(list(p.values())) for t, v in p.items()} for k, p in before.items()}
    assert {g for g, _ in got} == {r.grp for r in rows if r.grp}
    for g in {g for g, _ in got}:
        group = {t: np.mean([p[t] for (h, _), p in paths.items() if h == g and t in p])
                 for t in range(start, shock) if any(h == g and t in p for (h, _), p in paths.items())}
        near = sorted((np.mean([(v - group[t]) ** 2 for t, v in p.items() if t in group]), u) for (h, u), p in paths.items()
                      if h == 0 and len(p) >= 0.9 * (shock - start))
        near = near[:len({r.zone_id for r in rows if r.grp == g})]
        stored = spark.read.parquet(f"{out}/matched_zones").where(F.col("grp") == g)
        assert {r.zone_id for r in stored.collect()} == {u for _, u in near}
        own = {u for _, u in near} | {r.zone_id for r in rows if r.grp == g}
        sample = [r for r in rows if r.zone_id in own and r.ln_value is not None]
        beta, cov, _ = _dummy_fit(sample, "ln_value", [lambda r: r.post_t * (r.grp == g), lambda r: r.rev_t * (r.grp == g)])
        for i, term in enumerate(["post", "rev"]):
            r = got[g, term]
            assert r.n_matched == len(near) and r.mean_distance == pytest.approx(np.mean([d for d, _ in near]))
            assert r.n_obs == len(sample) and r.n_clusters == len({s.zone_id for s in sample})
            assert r.estimate == pytest.approx(beta[i], rel=1e-6) and r.std_err == pytest.approx(math.sqrt(cov[i, i]), rel=1e-6)


def test_pretrend_statistic_gap_and_r2(spark, sf001):
    sp = build_study_panel(spark, sf001)
    rows = [r for r in sp.panel.collect() if r.ln_value is not None]
    pre = {r.grp: r for r in effects.pretrend_test(spark, sf001).collect()}
    years = sorted({r.event_year for r in rows} - {-1})
    for g in (1, 2, 3):
        arm = [r for r in rows if r.grp in (0, g)]
        beta, cov, _ = _dummy_fit(arm, "ln_value", [lambda r, k=k: (r.event_year == k) * (r.grp == g) for k in years])
        early = [i for i, k in enumerate(years) if k < -1]
        f = beta[early] @ np.linalg.solve(cov[np.ix_(early, early)], beta[early]) / len(early)
        assert pre[g].df1 == len(early) and pre[g].f_stat == pytest.approx(f, rel=1e-5)
    terms = [lambda r, g=g: r.post_t * (r.grp == g) for g in (1, 2, 3)] + [lambda r, g=g: r.rev_t * (r.grp == g) for g in (1, 2, 3)]
    beta, cov, (_, _, yt, e) = _dummy_fit(rows, "ln_value", terms)
    assert analyses.fit_summary(spark, sf001).first()["r2_within"] == pytest.approx(1 - e @ e / (yt @ yt), rel=1e-6)
    st = sp.study
    for r in analyses.cumulative_gap(spark, sf001).collect():
        w = np.zeros(6)
        w[r.grp - 1], w[r.grp + 2] = st.horizon - st.shock + 1, st.horizon - st.reversal + 1
        assert r.estimate == pytest.approx(w @ beta, rel=1e-6) and r.std_err == pytest.approx(math.sqrt(w @ cov @ w), rel=1e-6)


def test_counterfactual_of_treated_rows_takes_the_treatment_out(spark, sf001):
    rows = [r for r in build_study_panel(spark, sf001).panel.collect() if r.value is not None]
    terms = [lambda r: r.post_shock, lambda r: r.post_reversal]
    for g in (1, 2, 3):
        terms += [lambda r, g=g: r.post_shock * (r.grp == g), lambda r, g=g: r.post_reversal * (r.grp == g)]
    beta, _, (x, *_) = _dummy_fit(rows, "value", terms, time=False)
    effect = {(r.zone_id, r.t): x[i, 2:] @ beta[2:] for i, r in enumerate(rows)}
    seen = 0
    for r in original.counterfactual(spark, sf001).where("grp > 0 and fitted is not null").collect():
        assert r.fitted - r.counterfactual == pytest.approx(effect[r.zone_id, r.t], rel=1e-6, abs=1e-4)
        seen += abs(effect[r.zone_id, r.t]) > 1
    assert seen
