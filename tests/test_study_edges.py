"""Studies at the edge of what can be estimated, and panels of changed inputs."""

from __future__ import annotations

import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelfx.operators.alternating import fit_fe_alternating
from panelfx.plans import analyses, runs
from panelfx.plans.study import build_study_panel

TABLES = ["zone_values_wide", "corridor_hits", "study_areas", "study_dates"]


def _copy(data_root: str) -> str:
    folder = tempfile.mkdtemp(prefix="panelfx-edge-")
    for name in TABLES:
        shutil.copyfile(f"{data_root}/sf0.01/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def _rewrite(spark, folder: str, name: str, change) -> None:
    """Put a changed copy of a table in its place."""
    changed = change(spark.read.parquet(f"{folder}/{name}.parquet")).toArrow()
    pq.write_table(changed, f"{folder}/{name}.parquet")


def test_a_changed_table_gives_a_new_panel(spark, data_root):
    folder = _copy(data_root)
    before = build_study_panel(spark, folder)
    assert build_study_panel(spark, folder) is before
    total = before.panel.agg(F.sum("value")).first()[0]
    _rewrite(spark, folder, "zone_values_wide", lambda df: df.withColumns({c: F.col(c) * 2 for c in df.columns if c.startswith("m_")}))
    assert build_study_panel(spark, folder).panel.agg(F.sum("value")).first()[0] == pytest.approx(2 * total)


def test_without_control_zones_unidentified_terms_are_null(spark, data_root):
    folder = _copy(data_root)
    zones = spark.read.parquet(f"{folder}/zone_values_wide.parquet").select(F.format_string("%09d", "zone_id").alias("zone_key"), F.lit(1).alias("grp"))
    rows = zones.toArrow()
    _rewrite(spark, folder, "corridor_hits", lambda df: spark.createDataFrame(rows))
    for job in (analyses.trend_break_did, runs.multi_study_trend_break):
        got = [r for r in job(spark, folder).collect() if "study_id" not in r or r.study_id == "metro_corridor"]
        assert len(got) == 6 and all(r.estimate is None and r.std_err is None and r.n_obs > 0 for r in got)


def test_demeaning_that_has_not_settled_is_an_error(spark):
    rows = [(u, t, float((u * 7 + t * t) % 11), float(u * t % 5)) for u in range(8) for t in range(6) if (u + t) % 3]
    frame = spark.createDataFrame(rows, "u int, t int, y double, x double")
    with pytest.raises(RuntimeError, match="not settled"):
        fit_fe_alternating(frame, "y", ["x"], "u", "t", max_sweeps=1)
