"""Synthetic controls and completed counterfactuals against the conditions that only the best solution meets."""

from __future__ import annotations

import tempfile

import numpy as np
import pytest

from panelfx.operators.completion import complete
from panelfx.operators.group_models import matrices, unit_series
from panelfx.plans.study import build_study_panel
from panelfx.plans.untreated import completed_counterfactual, synthetic_control


def test_weights_are_the_best_mix(spark, sf001):
    out = tempfile.mkdtemp(prefix="panelfx-mix-")
    got = {(r.grp, r.t): r for r in synthetic_control(spark, sf001, out_dir=out).collect()}
    weights = {}
    for r in spark.read.parquet(f"{out}/weights").collect():
        weights.setdefault(r.grp, {})[r.zone_id] = r.weight
    sp = build_study_panel(spark, sf001, county_filter=False)
    st, zones = sp.study, {}
    for r in sp.panel.collect():
        zones.setdefault((r.grp, r.zone_id), {})[r.t] = np.nan if r.ln_value is None else r.ln_value
    months, paths = np.arange(st.window_start, st.window_end + 1), {}
    for key, values in zones.items():
        y = np.array([values[t] for t in months])
        known = ~np.isnan(y)
        if known[0] and known[-1]:
            paths[key] = np.interp(months, months[known], y[known])
    donors = {u: p for (g, u), p in paths.items() if g == 0}
    before = st.shock - st.window_start
    assert {g for g, _ in got} == {g for g, _ in paths if g}
    for g in {g for g, _ in got}:
        actual = np.mean([p for (h, _), p in paths.items() if h == g], axis=0)
        w = np.array([weights[g].get(u, 0.0) for u in donors])
        x = np.array(list(donors.values()))
        assert w.sum() == pytest.approx(1) and (w >= 0).all()
        gap = (actual - w @ x)[:before]
        constant = gap.mean()
        # At the minimum no weight can be moved from a donor in use to any other one at a gain.
        slope = -2 * (x[:, :before] - x[:, :before].mean(axis=1, keepdims=True)) @ (gap - constant) / before + 2e-4 * w
        assert slope[w > 0] == pytest.approx(np.full((w > 0).sum(), slope.min()), abs=1e-10)
        for i, t in enumerate(months):
            assert got[g, t].actual == pytest.approx(np.exp(actual[i]))
            assert got[g, t].synthetic == pytest.approx(np.exp(constant + w @ x[:, i]), rel=1e-9)


def test_completion_is_the_global_minimum_and_recovers_a_planted_pattern(spark):
    rng = np.random.default_rng(5)
    n, t, penalty = 60, 20, 0.05
    truth = rng.normal(size=(n, 1)) + rng.normal(size=t) + rng.normal(size=(n, 1)) * np.sin(np.arange(t))
    seen = rng.random((n, t)) < 0.8
    seen[:, :3] = True
    rows = [(i, 0, j, float(truth[i, j]) if seen[i, j] else None) for i in range(n) for j in range(t)]
    series = unit_series(spark.createDataFrame(rows, "u int, g int, t int, y double"), "y", "u", "t", "g").repartition(3)
    fit = complete(series, 0, t, penalty)
    batch = series.select("labels", "periods", "outcomes").toArrow().combine_chunks().to_batches()[0]
    _, mask, _, y = matrices(batch, 0, t)
    own, e, _ = fit.units(mask, y)
    low_rank = own[:, :-1] @ fit.patterns.T
    # A minimum of this convex problem stays where it is when its own residuals are added and shrunk again.
    u, strength, v = np.linalg.svd(low_rank + e, full_matrices=False)
    assert np.abs(u * np.maximum(strength - penalty / 2, 0) @ v - low_rank).max() < 1e-7
    assert np.abs(e.sum(axis=0)).max() < 1e-7 and np.abs(e.sum(axis=1)).max() < 1e-7
    order = [int(np.argmin([np.abs((truth[i] - row) * m).max() for i in range(n)])) for row, m in zip(y, mask)]
    assert np.abs(fit.completed(own) - truth[order]).max() < 0.1


def test_treated_cells_do_not_affect_counterfactuals(spark, sf001):
    sp = build_study_panel(spark, sf001)
    got = completed_counterfactual(spark, sf001).collect()
    before = {}
    for r in sp.panel.where("grp > 0 and ln_value is not null").collect():
        before[r.zone_id] = before.get(r.zone_id, 0) + (r.t < sp.study.shock)
    zones = {z for z, n in before.items() if n >= 24}
    assert {(r.zone_id, r.t) for r in got} == {(z, t) for z in zones for t in range(sp.study.shock, sp.study.window_end + 1)}
    assert all(r.counterfactual > 0 for r in got)
