"""Crosswalk resolution rules and key validation."""

from __future__ import annotations

import pytest

from panelfx.operators.joins import KeyError_, lookup_join
from panelfx.operators.reshape import declare_panel
from panelfx.plans.study import build_crosswalk


def test_resolution_rules(spark):
    hits = spark.createDataFrame(
        [("1", 1), ("1", 2), ("2", 3), ("2", 3), (" 0003 ", 1), ("3", None), ("12a", 2), ("", 1), ("NA", 0),
         ("4", None)],
        "zone_key string, grp int")
    out = build_crosswalk(spark, hits)
    got = {r.zone_id: (r.grp, r.ambiguous, r.n_groups, r.n_rows) for r in out.table.collect()}
    assert got == {1: (2, 1, 2, 2), 2: (3, 0, 1, 2), 3: (1, 1, 2, 2), 4: (None, 0, 1, 1)}
    assert out.quarantine.count() == 3
    assert {(r.zone_id, r.grp) for r in out.conflicts.collect()} == {(1, 1), (1, 2), (3, 1), (3, None)}


def test_lookup_join_rejects_repeated_keys(spark):
    left = spark.createDataFrame([(1,), (2,)], "k long")
    dim = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(KeyError_):
        lookup_join(left, dim, "k")
    ok = spark.createDataFrame([(1, "a")], "k long, v string")
    assert {(r.k, r.v) for r in lookup_join(left, ok, "k").collect()} == {(1, "a"), (2, None)}


def test_panel_key_must_be_unique_and_not_null(spark):
    good = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "u long, t int")
    assert declare_panel(good, "u", "t").first()["units"] == 2
    with pytest.raises(KeyError_):
        declare_panel(spark.createDataFrame([(1, 1), (1, 1)], "u long, t int"), "u", "t")
    with pytest.raises(KeyError_):
        declare_panel(spark.createDataFrame([(1, None)], "u long, t int"), "u", "t")
