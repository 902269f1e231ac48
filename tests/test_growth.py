"""Growth breaks, spillovers and quantile slopes against searches of every possibility."""

from __future__ import annotations

import tempfile
from itertools import combinations

import numpy as np
import pytest
from panelfx.operators.group_models import GroupModel, unit_series
from panelfx.operators.quantiles import fit_quantiles


def _all_divisions(n, shortest, start=0):
    yield []
    for cut in range(start + shortest, n - shortest + 1):
        for rest in _all_divisions(n, shortest, cut):
            yield [cut, *rest]


def _square(x, y, size=1000.0):
    return [(float(a), float(b)) for a, b in ((x, y), (x + size, y), (x + size, y + size), (x, y + size))]


def test_quantile_slopes_reach_the_smallest_loss(spark):
    rng = np.random.default_rng(4)
    rows = [(u, u % 2, t, float(0.3 * t * (u % 2) + t + rng.normal())) for u in range(6) for t in range(3)]
    series = unit_series(spark.createDataFrame(rows, "u int, g int, t int, y double"), "y", "u", "t", "g")
    trends = np.arange(3.0)[:, None]
    x = np.array([[t * g, t == 0, t == 1, t == 2] for _, g, t, _ in rows], float)
    y = np.array([r[3] for r in rows])
    got = fit_quantiles(series, 0, trends, GroupModel({"slope": (0, 1)}), [0.25, 0.5, 0.9], 1.0)
    for q, (slopes, loss) in got.items():
        # Some best line passes through as many rows as it has unknowns.
        least = np.inf
        for own in combinations(range(len(y)), 4):
            if abs(np.linalg.det(x[list(own)])) > 1e-9:
                u = y - x @ np.linalg.solve(x[list(own)], y[list(own)])
                least = min(least, (u * (q - (u < 0))).sum())
        assert least * (1 - 1e-9) <= loss <= least * (1 + 1e-4)
