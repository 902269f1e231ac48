"""Bootstrap tests, spatial errors and the power study against separate refits and all-pairs sums."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from panelfx.functions.distributions import t_two_sided_p
from panelfx.plans import analyses, effects
from panelfx.plans.robust import power_study, spatial_errors, wild_bootstrap
from panelfx.plans.study import build_study_panel
from tests.test_matching import _dummy_fit

TERMS = ["post_g1", "post_g2", "post_g3", "rev_g1", "rev_g2", "rev_g3"]


def _value(term):
    return lambda r: (r.post_t if term[:4] == "post" else r.rev_t) * (r.grp == int(term[-1]))


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return [r for r in build_study_panel(spark, sf001).panel.collect() if r.ln_value is not None]


class _Row:
    """A panel row with another outcome."""

    def __init__(self, row, y):
        self.row, self.y = row, y

    def __getattr__(self, name):
        return getattr(self.row, name)

    def __getitem__(self, name):
        return self.y


def test_bootstrap_statistics_equal_separate_refits(spark, sf001, rows):
    draws = 12
    got = {r.test: r for r in wild_bootstrap(spark, sf001, draws=draws, seed=3).collect()}
    real = {r.term: r.t_stat for r in analyses.trend_break_did(spark, sf001).collect()}
    for r in effects.pretrend_test(spark, sf001).collect():
        assert got[f"pretrend_g{r.grp}"].statistic == pytest.approx(r.f_stat, rel=1e-6)
    for tested in ("post_g2", "rev_g1"):
        beta, _, (x, xt, yt, e) = _dummy_fit(rows, "ln_value", [_value(t) for t in TERMS if t != tested])
        assert got[tested].statistic == pytest.approx(real[tested] ** 2, rel=1e-6)
        fitted = np.array([r.ln_value for r in rows]) - e
        extreme = 0
        for d in range(1, draws + 1):
            keep = np.array([hashlib.md5(f"3:{d}:{r.zone_id}".encode()).hexdigest()[0] < "8" for r in rows])
            drawn = [_Row(r, y) for r, y in zip(rows, fitted + np.where(keep, e, -e))]
            b, cov, _ = _dummy_fit(drawn, "y", [_value(t) for t in TERMS])
            j = TERMS.index(tested)
            extreme += b[j] ** 2 / cov[j, j] >= got[tested].statistic * (1 - 1e-6)
        assert (got[tested].n_draws, got[tested].n_extreme) == (draws, extreme)
        assert got[tested].p_value == pytest.approx((1 + extreme) / (1 + draws))


def test_spatial_errors_equal_a_sum_over_all_pairs(spark, sf001, rows):
    beta, _, (x, xt, yt, e) = _dummy_fit(rows, "ln_value", [_value(t) for t in TERMS])
    zones = sorted({r.zone_id for r in rows})
    unit = np.array([r.zone_id for r in rows])
    scores = np.array([(xt * e[:, None])[unit == z].sum(axis=0) for z in zones])
    centres = {}
    for r in spark.read.parquet(f"{sf001}/zone_shapes.parquet").collect():
        if r.ring is not None and len({(p.x, p.y) for p in r.ring}) >= 3:
            xs, ys = [p.x for p in r.ring], [p.y for p in r.ring]
            centres[r.zone_id] = ((min(xs) + max(xs)) / 2, (min(ys) + max(ys)) / 2)
    inverse, g, n = np.linalg.inv(xt.T @ xt), len(zones), len(rows)
    q = g / (g - 1) * (n - 1) / (n - 6 - len({r.t for r in rows}))
    for reach in (10_000.0, 1e-3):
        near = np.array([[float(a == b) if a == b or a not in centres or b not in centres
                          else max(0.0, 1 - math.dist(centres[a], centres[b]) / reach) for b in zones] for a in zones])
        cov = q * inverse @ scores.T @ near @ scores @ inverse
        got = spatial_errors(spark, sf001, reach=reach).collect()
        assert [r.term for r in got] == TERMS
        for j, r in enumerate(got):
            assert r.n_pairs == (near > 0).sum() / 2 - g / 2
            assert r.estimate == pytest.approx(beta[j], rel=1e-6)
            assert r.std_err == (pytest.approx(math.sqrt(cov[j, j]), rel=1e-5) if cov[j, j] > 0 else None)


def test_power_counts_detected_effects(spark, sf001, rows):
    got = sorted(power_study(spark, sf001, draws=30).collect(), key=lambda r: r.step)
    assert [r.step for r in got] == list(range(11)) and all(r.n_draws == 30 for r in got)
    for r in got:
        assert r.mean_estimate == pytest.approx(got[0].mean_estimate - 0.0005 * r.step, abs=1e-12)
        assert r.power == r.n_detected / r.n_draws
    free = [r for r in rows if r.grp == 0]
    zones, n1 = sorted({r.zone_id for r in free}), len({r.zone_id for r in rows if r.grp == 1})
    # Every draw is one of the possible choices of mock-treated zones; with one zone each they can all be refitted.
    if n1 == 1:
        found = []
        for z in zones:
            b, cov, _ = _dummy_fit(free, "ln_value", [lambda r, z=z: r.post_t * (r.zone_id == z), lambda r, z=z: r.rev_t * (r.zone_id == z)])
            found.append((b[0], math.sqrt(cov[0, 0])))
        least = min(t_two_sided_p((b - 0.005) / s, len(zones) - 1) < 0.05 for b, s in found)
        assert got[10].n_detected >= least * 30
