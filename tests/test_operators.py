"""General-purpose column, window and aggregation operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelfx.operators.aggregate import collapse_mean, dedup_by_key, tabulate
from panelfx.operators.reshape import stub_columns, wide_to_long
from panelfx.operators.windows import group_any, group_max, group_total, list_rows, tag_first


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame([("a", 1, 10.0), ("a", 2, None), ("b", 1, 5.0), ("b", 3, 7.0), ("c", None, 1.0)],
                                 "k string, g int, v double")


def test_windows_and_aggregates(spark, rows):
    out = group_max(group_any(group_total(tag_first(rows, ["k"], ["g"]), "v", ["k"]), F.col("v") > 8, ["k"], "hi"), "g", ["k"])
    got = {(r.k, r.g): (r.tag, r.v_total, r.hi, r.g_max) for r in out.collect()}
    assert got[("a", 1)] == (1, 10.0, 1, 2) and got[("a", 2)] == (0, 10.0, 1, 2) and got[("b", 3)] == (0, 12.0, 0, 3)
    tab = [(r.g, r.n, r.percent, r.cum_percent) for r in tabulate(rows, "g").collect()]
    assert tab == [(1, 2, 50.0, 50.0), (2, 1, 25.0, 75.0), (3, 1, 25.0, 100.0)]
    means = {r.k: r.v for r in collapse_mean(rows, ["v"], ["k"]).collect()}
    assert means == {"a": 10.0, "b": 6.0, "c": 1.0}
    assert sorted((r.k, r.g) for r in dedup_by_key(rows, ["k"], ["g"], descending=True).collect()) == [
        ("a", 2), ("b", 3), ("c", None)]
    assert sorted((r.k, r.g, r.v) for r in dedup_by_key(rows, ["k"], ["g"]).collect()) == [
        ("a", 1, 10.0), ("b", 1, 5.0), ("c", None, 1.0)]
    assert [r.k for r in list_rows(rows, ["k"], "g > 1", ["k"]).collect()] == ["a", "b"]


def test_wide_to_long_keeps_null_cells(spark):
    wide = spark.createDataFrame([(1, 1.0, None), (2, None, 4.0)], "id long, v10 double, v11 double")
    cols = stub_columns(wide.columns, "v")
    long = wide_to_long(wide, cols, ["id"], j="vnum")
    assert sorted(tuple(r) for r in long.collect()) == sorted([(1, 10, 1.0), (1, 11, None), (2, 10, None), (2, 11, 4.0)],
                                                              key=lambda x: (x[0], x[1]))


def test_wide_csv_round_trip(spark, tmp_path):
    from panelfx.sources.text import csv_scan, wide_csv_scan

    path = str(tmp_path / "wide")
    # Made-up wide file: an id column and two columns headed by month-end dates.
    spark.createDataFrame([(1, "x", 1.5, None), (2, "y", None, 4.0)], "Unit long, Name string, a double, b double") \
        .toDF("Unit", "Name", "1995-01-31", "1995-02-28").coalesce(1).write.option("header", True).csv(path)
    plain = csv_scan(spark, path)
    assert plain.columns == ["unit", "name", "1995-01-31", "1995-02-28"]
    wide = wide_csv_scan(spark, path)
    assert wide.columns == ["unit", "name", "v3", "v4"]
    assert wide.schema["v3"].metadata["header"] == "1995-01-31"
    long = wide_to_long(wide, stub_columns(wide.columns, "v"), ["unit"], j="vnum")
    assert sorted((r.unit, r.vnum, r.value) for r in long.collect() if r.value is not None) == [(1, 3, 1.5), (2, 4, 4.0)]
    assert long.count() == 4
