"""Panels of several studies from one scan equal the panels built one study at a time."""

from __future__ import annotations

import dataclasses

from pyspark.sql import functions as F

from panelfx.plans.study import load_study, panel_frame, studies_panel_frame
from panelfx.sources.wide import read_wide_values
from tests.conftest import assert_same_rows


def test_one_scan_panels_equal_single_study_panels(spark, sf001):
    main = load_study(spark, sf001)
    # a made-up second study over part of the same area, with other dates, so zones and
    # months of the two studies overlap
    other = dataclasses.replace(main, study_id="made_up", counties=main.counties[-1:],
                                window_start=main.window_start + 24, shock=main.shock + 6,
                                reversal=main.reversal + 3)
    studies = [main, other]
    wide, months = read_wide_values(spark, sf001)
    # made-up crosswalk for the test: every zone gets a group
    xw = wide.select("zone_id", (F.col("zone_id") % 4).cast("int").alias("grp"), F.lit(0).alias("ambiguous"))
    multi = studies_panel_frame(spark, wide, months, xw, studies)
    for i, st in enumerate(studies):
        got = [tuple(r) for r in multi.where(F.col("_model") == i).drop("_model").collect()]
        want = [tuple(r) for r in panel_frame(wide, months, xw, st).collect()]
        assert got, st.study_id
        assert_same_rows(got, want)
