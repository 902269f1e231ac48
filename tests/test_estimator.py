"""The fixed-effects estimator against hand-sized fixtures and an explicit-dummy oracle."""

from __future__ import annotations

import math

import numpy as np
import pytest

from panelfx.operators.fixed_effects import fit_fe


def _fixture_rows():
    # Unbalanced 14-row panel: the regressor is 1 for units 3 and 4 from t = 3.
    vals = {1: [10, 11, 13, 14], 2: [20, 22, 23, None], 3: [30, 31, 36, 38], 4: [None, 42, 45, 48]}
    return [(u, t, None if y is None else float(y), 1.0 if (u in (3, 4) and t >= 3) else 0.0)
            for u, ys in vals.items() for t, y in enumerate(ys, start=1)]


def test_unbalanced_two_way_fixture(spark):
    df = spark.createDataFrame(_fixture_rows(), "unit long, t int, y double, x double")
    fit = fit_fe(df, "y", ["x"], unit="unit", time="t").one()
    assert fit.n_obs == 14 and fit.n_clusters == 4 and fit.n_params == 5
    assert math.isclose(fit.beta["x"], 3.0, rel_tol=1e-12)
    assert math.isclose(math.sqrt(fit.vcov[0, 0]), 0.619419531, rel_tol=1e-8)


def _oracle(u, t, y, X, two_way=True):
    """Explicit unit (and period) dummies, clustered by unit."""
    uu, tt = np.unique(u), np.unique(t)
    D = (u[:, None] == uu[None, :]).astype(float)
    W = np.column_stack([D, (t[:, None] == tt[None, 1:]).astype(float)]) if two_way else D
    Z = np.column_stack([X, W])
    beta = np.linalg.lstsq(Z, y, rcond=None)[0]
    e = y - Z @ beta
    Mx = X - W @ np.linalg.lstsq(W, X, rcond=None)[0]
    Bi = np.linalg.inv(Mx.T @ Mx)
    meat = sum(np.outer(Mx[u == k].T @ e[u == k], Mx[u == k].T @ e[u == k]) for k in uu)
    n, g = len(y), len(uu)
    k = X.shape[1] + (len(tt) if two_way else 1)
    V = g / (g - 1) * (n - 1) / (n - k) * Bi @ meat @ Bi
    return beta[: X.shape[1]], np.sqrt(np.diag(V))


@pytest.mark.parametrize("two_way", [True, False])
def test_random_unbalanced_panel_matches_dummy_regression(spark, two_way):
    rng = np.random.default_rng(7)
    rows = []
    for unit in range(12):
        start = int(rng.integers(0, 4))
        for t in range(start, 15):
            if rng.random() < 0.15:
                continue
            x1, x2 = rng.normal(), float(t > 8) * (unit % 3 == 0)
            rows.append((unit, t, 0.3 * unit + 0.1 * t + 1.5 * x1 - 0.7 * x2 + rng.normal(), x1, x2))
    df = spark.createDataFrame(rows, "u long, t long, y double, x1 double, x2 double")
    fit = fit_fe(df, "y", ["x1", "x2"], unit="u", time="t" if two_way else None).one()
    arr = np.array(rows)
    b, se = _oracle(arr[:, 0], arr[:, 1], arr[:, 2], arr[:, 3:5], two_way)
    assert np.allclose([fit.beta["x1"], fit.beta["x2"]], b, rtol=1e-9)
    assert np.allclose(np.sqrt(np.diag(fit.vcov)), se, rtol=1e-9)


def test_row_order_partitions_and_additive_shifts_change_nothing(spark):
    rows = _fixture_rows()
    df = spark.createDataFrame(rows, "unit long, t int, y double, x double")
    base = fit_fe(df, "y", ["x"], unit="unit", time="t").one()
    shifted = spark.createDataFrame([(u, t, None if y is None else y + 5 * u - 2 * t, x) for u, t, y, x in reversed(rows)],
                                    "unit long, t int, y double, x double").repartition(3)
    other = fit_fe(shifted, "y", ["x"], unit="unit", time="t").one()
    assert math.isclose(base.beta["x"], other.beta["x"], rel_tol=1e-10)
    assert math.isclose(base.vcov[0, 0], other.vcov[0, 0], rel_tol=1e-8)


def test_absorbed_and_collinear_terms_are_omitted(spark):
    rows = [(u, t, float(u * t + (t % 2)), float(u % 2), float(t), 2.0 * t) for u in range(6) for t in range(5)]
    df = spark.createDataFrame(rows, "u long, t long, y double, unit_const double, tt double, tt2 double")
    fit = fit_fe(df, "y", ["unit_const", "tt", "tt2"], unit="u").one()
    assert fit.omitted == ("unit_const", "tt2")
    assert fit.kept == ("tt",)


def test_one_cluster_is_an_error(spark):
    df = spark.createDataFrame([(1, t, float(t * t), float(t)) for t in range(6)], "u long, t long, y double, x double")
    with pytest.raises(ValueError, match="two clusters"):
        fit_fe(df, "y", ["x"], unit="u").one()


def test_stacked_models_equal_separate_fits(spark):
    rows = _fixture_rows()
    df = spark.createDataFrame(rows, "unit long, t int, y double, x double")
    from pyspark.sql import functions as F
    stacked = df.withColumn("m", F.lit(0)).unionByName(df.where("unit != 2").withColumn("m", F.lit(1)))
    fits = fit_fe(stacked, "y", ["x"], unit="unit", time="t", model="m").models
    alone = fit_fe(df.where("unit != 2"), "y", ["x"], unit="unit", time="t").one()
    assert math.isclose(fits[0].beta["x"], 3.0, rel_tol=1e-12)
    assert math.isclose(fits[1].beta["x"], alone.beta["x"], rel_tol=1e-12)
    assert math.isclose(fits[1].vcov[0, 0], alone.vcov[0, 0], rel_tol=1e-10)


def test_wide_design_path_gives_the_same_fit(spark, monkeypatch):
    import panelfx.operators.fixed_effects as fe

    df = spark.createDataFrame(_fixture_rows(), "unit long, t int, y double, x double")
    narrow = fit_fe(df, "y", ["x"], unit="unit", time="t").one()
    monkeypatch.setattr(fe, "WIDE_DESIGN", 0)
    wide = fit_fe(df, "y", ["x"], unit="unit", time="t").one()
    assert math.isclose(wide.beta["x"], narrow.beta["x"], rel_tol=1e-12)
    assert math.isclose(wide.vcov[0, 0], narrow.vcov[0, 0], rel_tol=1e-10)
    assert (wide.n_obs, wide.n_clusters, wide.ssr is not None) == (narrow.n_obs, narrow.n_clusters, True)
    assert math.isclose(wide.ssr, narrow.ssr, rel_tol=1e-10)


def test_large_period_tables_go_through_arrow(spark, monkeypatch):
    import panelfx.sources.literal as lit

    df = spark.createDataFrame(_fixture_rows(), "unit long, t int, y double, x double")
    monkeypatch.setattr(lit, "MAX_LITERAL_ROWS", 0)
    fit = fit_fe(df, "y", ["x"], unit="unit", time="t").one()
    assert math.isclose(fit.beta["x"], 3.0, rel_tol=1e-12)
