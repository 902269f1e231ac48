"""Models fitted on one copy of a panel agree with separate fits on explicit regressors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfx.operators.fixed_effects import fit_fe
from panelfx.operators.group_models import GroupModel, fit_group_models, unit_series

FIRST, PERIODS = 100, 14


@pytest.fixture(scope="module")
def ragged(spark):
    """Units with gaps, single rows, missing outcomes and a period that nobody has; two sets of groups."""
    rng = random.Random(5)
    rows = []
    for unit in range(60):
        groups, level = (unit % 3, rng.randrange(3)), rng.gauss(0, 3)
        for t in range(PERIODS):
            if t != 9 and rng.random() < (0.8 if unit > 3 else 0.1):
                y = None if rng.random() < 0.05 else level + 0.1 * t * groups[0] + rng.gauss(0, 1)
                rows.append((f"u{unit}", FIRST + t, *groups, y))
    return spark.createDataFrame(rows, "unit string, t int, grp int, other int, y double").repartition(5)


def test_matches_separate_fits(ragged):
    trends = np.maximum(0.0, np.arange(PERIODS)[:, None] - np.array([3, 7])[None, :])
    other = ragged.groupBy("unit").agg(F.max("other").alias("other"))
    series = unit_series(ragged, "y", "unit", "t", "grp").join(other, "unit").withColumn("labels", F.concat("labels", F.array("other")))
    terms = {"a1": (0, 1), "a2": (0, 2), "b1": (1, 1), "again": (0, 1), "nobody": (1, 8)}
    got = fit_group_models(series, FIRST, trends, {0: GroupModel(terms), 1: GroupModel(terms, labels=1), 5: GroupModel({"b2": (1, 2)})})
    quick = fit_group_models(series, FIRST, trends, {1: GroupModel(terms, labels=1)}, errors=False)[1]
    for m, (column, own) in {0: ("grp", terms), 1: ("other", terms), 5: ("grp", {"b2": (1, 2)})}.items():
        hinges = [F.greatest(F.lit(0), F.col("t") - FIRST - at) for at in (3, 7)]
        frame = ragged.select("unit", "t", "y", *[(hinges[j] * (F.col(column) == g).cast("int")).alias(x) for x, (j, g) in own.items()])
        want = fit_fe(frame, "y", list(own), "unit", "t").one()
        fit = got[m].require_ok()
        assert (fit.kept, fit.omitted, fit.n_obs, fit.n_clusters, fit.periods) == (want.kept, want.omitted, want.n_obs, want.n_clusters, want.periods)
        assert fit.beta == pytest.approx(want.beta, rel=1e-9)
        assert fit.ssr == pytest.approx(want.ssr, rel=1e-9) and fit.tss == pytest.approx(want.tss, rel=1e-9)
        np.testing.assert_allclose(fit.vcov, want.vcov, rtol=1e-8, atol=1e-14)
    assert quick.vcov is None and quick.beta == pytest.approx(got[1].beta) and quick.ssr == pytest.approx(got[1].ssr)
    assert set(got[0].omitted) == {"again", "nobody"}


def test_no_rows(ragged):
    empty = unit_series(ragged.limit(0), "y", "unit", "t", "grp")
    assert fit_group_models(empty, FIRST, np.ones((PERIODS, 1)), {0: GroupModel({"a": (0, 1)})}) == {}
