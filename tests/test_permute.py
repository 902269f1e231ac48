"""Label permutations: exact counts per draw and the same ranking as a brute-force sort."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelfx.operators import permute
from panelfx.operators.permute import bucket_bits, permute_labels
from panelfx.plans import models as M
from panelfx.plans.runs import permutation_inference
from panelfx.plans.study import build_study_panel


@pytest.fixture(scope="module")
def units(spark):
    rows = [(i, [0, 1, 2, 3, None][i % 5] if i % 7 else 0) for i in range(1, 240)]
    return spark.createDataFrame(rows, "zone_id int, grp int")


def _brute_force(spark, units, draws, seed):
    keyed = (units.select("zone_id", F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw"))
             .withColumn("key", F.xxhash64("zone_id", "draw", F.lit(seed))).collect())
    labels = sorted((r.grp for r in units.collect()), key=lambda g: (g is not None, g if g is not None else 0))
    out = set()
    for d in range(1, draws + 1):
        order = sorted(((r.key, r.zone_id) for r in keyed if r.draw == d))
        out |= {(d, z, labels[i]) for i, (_, z) in enumerate(order)}
    return out


@pytest.mark.parametrize("target", [20_000, 7])
def test_permutation_matches_brute_force(spark, units, monkeypatch, target):
    monkeypatch.setattr(permute, "BUCKET_TARGET_ROWS", target)
    got = {(r.draw, r.zone_id, r.grp) for r in permute_labels(units, "zone_id", "grp", 6, 99).collect()}
    assert got == _brute_force(spark, units, 6, 99)


def test_every_draw_keeps_label_counts(spark, units):
    want = Counter(r.grp for r in units.collect())
    rows = permute_labels(units, "zone_id", "grp", 5, 1).collect()
    for d in range(1, 6):
        assert Counter(r.grp for r in rows if r.draw == d) == want
    by_draw = {d: tuple(r.grp for r in sorted((r for r in rows if r.draw == d), key=lambda r: r.zone_id))
               for d in range(1, 6)}
    assert len(set(by_draw.values())) == 5


def test_bucket_bits():
    assert bucket_bits(0) == 1
    assert bucket_bits(20_000) == 1
    assert bucket_bits(80_000) == 2
    assert bucket_bits(10**12) == 16


def test_permutation_inference_draw_equals_separate_fit(spark, sf001):
    got = {r.term: r for r in permutation_inference(spark, sf001, draws=1, seed=7).collect()}
    panel = build_study_panel(spark, sf001).panel
    perm = permute_labels(panel.select("zone_id", "grp").distinct(), "zone_id", "grp", 1, 7)
    drawn = M.fit_trend_break(panel.drop("grp").join(perm.drop("draw"), "zone_id"))
    real = M.fit_trend_break(panel)
    for t in M.trend_break_terms():
        assert got[t].n_draws == 1
        assert got[t].draw_mean == pytest.approx(drawn.beta[t], rel=1e-7, abs=1e-12)
        assert got[t].estimate == pytest.approx(real.beta[t], rel=1e-9)
        assert got[t].p_value == (1.0 if abs(drawn.beta[t]) >= abs(real.beta[t]) else 0.5)
