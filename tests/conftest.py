"""Shared fixtures: one local Spark session and the folder of input tables.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd`` (a small copy with nulls, repeated rows and repeated keys).
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from panelfx.plans.sql import reference_sql
from panelfx.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelfx-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Multisets of rows are equal; doubles compared with a relative tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                assert va is not None and vb is not None, (ra, rb)
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert va == vb, (ra, rb)


TABLES = ["zone_values_wide", "value_feed", "corridor_hits", "study_areas", "study_dates", "zone_shapes", "flight_tracks"]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    """Rows of ``sql`` run by DuckDB over the input tables of ``data_dir``, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


PANEL_COLUMNS = ["zone_id", "t", "month", "city", "county_name", "grp", "grp_label", "ambiguous", "value", "ln_value",
                 "post_shock", "post_reversal", "post_t", "rev_t", "event_year"]


@pytest.fixture(scope="session")
def panel_np(sf001):
    """The study panel built by the reference SQL, as NumPy object columns."""
    rows = duck_rows(sf001, reference_sql("study_panel_build"))
    return {c: np.array([r[i] for r in rows], dtype=object) for i, c in enumerate(PANEL_COLUMNS)}


def sample_of(p, y):
    """Panel rows where column ``y`` is not null."""
    keep = np.array([v is not None for v in p[y]])
    return {k: v[keep] for k, v in p.items()}
