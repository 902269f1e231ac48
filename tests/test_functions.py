"""Column functions and distribution helpers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from panelfx.functions.dates import format_month, month_index_of, month_start
from panelfx.functions.design import event_time, hinge_trend, log_outcome, step_indicator
from panelfx.functions.distributions import f_sf, t_quantile, t_two_sided_p


def test_event_time_and_hinge_edges(spark):
    shock = 600
    offsets = [-13, -12, -1, 0, 11, 12]
    df = spark.createDataFrame([(shock + o,) for o in offsets], "t int")
    rows = df.select(event_time("t", shock).alias("e"), hinge_trend("t", shock).alias("h"),
                     step_indicator("t", shock).alias("s")).collect()
    assert [r.e for r in rows] == [-2, -1, -1, 0, 0, 1]
    assert [r.h for r in rows] == [0, 0, 0, 1, 12, 13]
    assert [r.s for r in rows] == [0, 0, 0, 1, 1, 1]


def test_log_outcome_is_null_for_zero_negative_and_null(spark):
    df = spark.createDataFrame([(0.0,), (-3.0,), (None,), (math.e,)], "v double")
    assert [r[0] for r in df.select(log_outcome("v")).collect()] == [None, None, None, 1.0]


def test_month_labels(spark):
    t = month_index_of(2015, 4)
    row = spark.range(1).select(month_start(F.lit(t)).alias("m"), format_month(F.lit(t), "short").alias("s"),
                                format_month(F.lit(t), "long").alias("l")).first()
    assert (str(row.m), row.s, row.l) == ("2015-04-01", "2015m4", "Apr-2015")


def test_distributions():
    assert math.isclose(t_quantile(0.975, 10), 2.2281388519649385, rel_tol=1e-9)
    assert math.isclose(t_quantile(0.975, 1e7), 1.959963984540054, rel_tol=1e-6)
    assert math.isclose(t_two_sided_p(2.0, 5), 0.10193947885, rel_tol=1e-8)
    assert math.isclose(f_sf(4.0, 1, 20), t_two_sided_p(2.0, 20), rel_tol=1e-10)
    assert f_sf(0.0, 2, 10) == 1.0
