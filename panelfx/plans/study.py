"""Study preparation: parameters, the resolved crosswalk and the zone-by-month panel.

A *study* is a set of counties in one state (``study_areas``) and a set of dated
events (``study_dates``): the panel window, the shock, the reversal, an
alternative reversal, a placebo month and a horizon.  Its panel has one row per
study zone and month of the window, with the zone's exposure group from the
resolved crosswalk and the design columns every model needs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.functions.dates import month_index_of, month_start
from panelfx.functions.design import event_time, hinge_trend, log_outcome, step_indicator
from panelfx.operators.aggregate import resolve_crosswalk
from panelfx.operators.joins import assert_unique_keys
from panelfx.session import workspace
from panelfx.sources.literal import MAX_LITERAL_ROWS, small_table
from panelfx.sources.sinks import save_bucketed, save_table
from panelfx.sources.tables import input_state, read_table
from panelfx.sources.wide import read_wide_values

DEFAULT_STUDY = "metro_corridor"

# Exposure groups: code and label.
GROUP_LABELS = {0: "Control", 1: "Newly affected", 2: "Lost noise", 3: "Always affected"}
TREATED_GROUPS = (1, 2, 3)



# Panel rows per bucket of the stored panel (about 100 MB of rows).
ROWS_PER_BUCKET = 1_000_000


def panel_buckets(rows: int) -> int:
    """Buckets of the stored panel, about a million rows each.  Fits keyed by zone then
    read co-partitioned data without a shuffle."""
    return max(1, -(-rows // ROWS_PER_BUCKET))


@dataclass(frozen=True)
class Study:
    """Parameters of one study, with event months as month indexes."""

    study_id: str
    state: str
    counties: tuple[str, ...]
    window_start: int
    window_end: int
    shock: int
    reversal: int
    alt_reversal: int | None = None
    placebo: int | None = None
    horizon: int | None = None

    @property
    def counties_key(self) -> list[str]:
        return sorted({c.strip().lower() for c in self.counties})


def _t_of(d: dt.date) -> int:
    return month_index_of(d.year, d.month)


def load_studies(spark: SparkSession, data_dir: str) -> dict[str, Study]:
    """All studies of the parameter tables (small, fixed-size tables)."""
    areas = read_table(spark, data_dir, "study_areas").select("study_id", "state", "county_name").distinct().collect()
    dates = read_table(spark, data_dir, "study_dates").select("study_id", "event", "event_month").distinct().collect()
    ev: dict[str, dict[str, int]] = {}
    for r in dates:
        ev.setdefault(r["study_id"], {})[r["event"]] = _t_of(r["event_month"])
    out = {}
    for sid, e in ev.items():
        rows = [r for r in areas if r["study_id"] == sid]
        states = {r["state"] for r in rows}
        if len(states) > 1:
            raise ValueError(f"study {sid!r} spans several states: {sorted(states)}")
        missing = [k for k in ("window_start", "window_end", "shock", "reversal") if k not in e]
        if missing or not rows:
            continue
        out[sid] = Study(study_id=sid, state=states.pop(), counties=tuple(sorted(r["county_name"] for r in rows)),
                         window_start=e["window_start"], window_end=e["window_end"], shock=e["shock"],
                         reversal=e["reversal"], alt_reversal=e.get("alt_reversal"), placebo=e.get("placebo"),
                         horizon=e.get("horizon"))
    return out


def load_study(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY) -> Study:
    studies = load_studies(spark, data_dir)
    if study not in studies:
        raise ValueError(f"unknown or incomplete study {study!r}; known: {sorted(studies)}")
    return studies[study]


# ---------------------------------------------------------------- crosswalk

def parse_zone_key(key) -> "F.Column":
    """Zone key text -> BIGINT: blanks trimmed, only ASCII digits accepted, else NULL."""
    k = F.regexp_replace(F.col(key) if isinstance(key, str) else key, r"^\s+|\s+$", "")
    return F.when(k.rlike("^[0-9]+$"), k.try_cast("bigint"))


@dataclass
class CrosswalkBuild:
    table: DataFrame          # one row per zone: zone_id, grp, ambiguous, n_groups, n_rows
    quarantine: DataFrame     # raw rows whose key is not a zone number
    conflicts: DataFrame      # stored (zone_id, grp, n_rows) of zones naming several groups
    path: str


def valid_hits(hits: DataFrame) -> DataFrame:
    """Raw crosswalk rows with a parsed ``zone_id``; rows with invalid keys drop out."""
    return hits.select(parse_zone_key("zone_key").alias("zone_id"), F.col("grp").cast("int").alias("grp")) \
        .where(F.col("zone_id").isNotNull())


def build_crosswalk(spark: SparkSession, hits: DataFrame, out_dir: str | None = None, reports: bool = True) -> CrosswalkBuild:
    """Resolve the raw crosswalk to one group per zone; store it, its quarantine and its conflicts.

    The quarantine holds rows whose key is blank, not all digits or too long for a
    BIGINT; the conflict listing holds the rows of zones naming several groups.
    Without ``reports`` only the resolved table is stored (the others stay lazy).
    """
    out_dir = out_dir or workspace(spark, "crosswalk")
    parsed = hits.select("*", parse_zone_key("zone_key").alias("zone_id"))
    quarantine = parsed.where(F.col("zone_id").isNull()).drop("zone_id")
    valid = parsed.where(F.col("zone_id").isNotNull()).select("zone_id", F.col("grp").cast("int").alias("grp"))
    table = save_table(resolve_crosswalk(valid, "zone_id", "grp"), f"{out_dir}/crosswalk")
    conflicts = conflicting_rows(valid)
    if reports:
        quarantine = save_table(quarantine, f"{out_dir}/quarantine")
        conflicts = save_table(conflicts, f"{out_dir}/conflicts")
    return CrosswalkBuild(table=table, quarantine=quarantine, conflicts=conflicts, path=f"{out_dir}/crosswalk")


def conflicting_rows(valid: DataFrame) -> DataFrame:
    """(zone_id, grp, n_rows) for zones whose rows name more than one group (null is a level)."""
    pairs = valid.groupBy("zone_id", "grp").agg(F.count(F.lit(1)).alias("n_rows"))
    multi = pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("levels")).where(F.col("levels") > 1).select("zone_id")
    return pairs.join(multi, "zone_id", "left_semi")


# ---------------------------------------------------------------- panel

def study_zones(wide: DataFrame, study: Study) -> DataFrame:
    """Zones of the study: same state, county name equal after trimming and case folding."""
    return wide.where((F.col("state") == F.lit(study.state))
                      & F.lower(F.trim(F.col("county_name"))).isin(study.counties_key))


def design_columns(study: Study | None, t: str = "t", value: str = "value", *,
                   shock: "F.Column | None" = None, reversal: "F.Column | None" = None) -> list:
    """Log value, break indicators, hinges and event year of a panel row.

    The break months come from ``study``, or from columns ``shock`` and
    ``reversal`` when rows of several studies share one frame.
    """
    shock = F.lit(study.shock) if shock is None else shock
    reversal = F.lit(study.reversal) if reversal is None else reversal
    return [
        log_outcome(value).alias("ln_value"),
        step_indicator(t, shock).alias("post_shock"),
        step_indicator(t, reversal).alias("post_reversal"),
        hinge_trend(t, shock).alias("post_t"),
        hinge_trend(t, reversal).alias("rev_t"),
        event_time(t, shock).alias("event_year"),
    ]


PANEL_COLUMNS = ["zone_id", "t", "month", "city", "county_name", "grp", "grp_label", "ambiguous", "value",
                 "ln_value", "post_shock", "post_reversal", "post_t", "rev_t", "event_year"]


def group_label(grp) -> "F.Column":
    g = F.col(grp) if isinstance(grp, str) else grp
    return F.element_at(F.create_map(*[x for k, v in GROUP_LABELS.items() for x in (F.lit(k), F.lit(v))]), g)


def panel_frame(wide: DataFrame, months, crosswalk: DataFrame, study: Study, *, county_filter: bool = True) -> DataFrame:
    """Lazy study panel: filter zones, join groups while still wide, then reshape to long.

    Joining before the reshape moves one row per zone instead of one per zone-month;
    only the window's month columns are read from the scan.
    """
    in_window = [(c, t) for c, t, _ in months if study.window_start <= t <= study.window_end]
    zones = study_zones(wide, study) if county_filter else wide.where(F.col("state") == F.lit(study.state))
    zones = zones.select("zone_id", "city", "county_name", *[c for c, _ in in_window])
    xw = crosswalk.select("zone_id", F.col("grp").alias("_grp"), F.col("ambiguous").alias("_amb"))
    joined = zones.join(xw, "zone_id", "left")
    cells = F.inline(F.array(*[F.struct(F.lit(t).alias("t"), F.col(c).alias("value")) for c, t in in_window]))
    long = joined.select("zone_id", "city", "county_name",
                         F.coalesce(F.col("_grp"), F.lit(0)).cast("int").alias("grp"),
                         F.coalesce(F.col("_amb"), F.lit(0)).cast("int").alias("ambiguous"), cells)
    return long.select("zone_id", F.col("t").cast("int").alias("t"), month_start("t").alias("month"), "city",
                       "county_name", "grp", group_label("grp").alias("grp_label"), "ambiguous", "value",
                       *design_columns(study))


STUDY_AREA_SCHEMA = T.StructType([
    T.StructField("_model", T.IntegerType()), T.StructField("_state", T.StringType()),
    T.StructField("_county", T.StringType()), T.StructField("_ws", T.IntegerType()),
    T.StructField("_we", T.IntegerType()), T.StructField("_shock", T.IntegerType()),
    T.StructField("_rev", T.IntegerType()),
])


def studies_panel_frame(spark: SparkSession, wide: DataFrame, months, crosswalk: DataFrame,
                        studies: list[Study]) -> DataFrame:
    """Lazy panels of several studies from one scan of the wide table, keyed ``_model`` (index in ``studies``).

    The studies' counties and dates are a small table (one row per study county,
    from the parameter tables) joined to the zones, so the wide table is read and
    reshaped once whatever the number of studies; each zone-month is kept for
    every study whose area and window hold it.
    """
    rows = [(i, st.state, c, st.window_start, st.window_end, st.shock, st.reversal)
            for i, st in enumerate(studies) for c in st.counties_key]
    areas = small_table(spark, rows, STUDY_AREA_SCHEMA)
    if len(rows) <= MAX_LITERAL_ROWS:
        areas = F.broadcast(areas)
    in_any = [(c, t) for c, t, _ in months if any(st.window_start <= t <= st.window_end for st in studies)]
    states = sorted({st.state for st in studies})
    zones = wide.where(F.col("state").isin(states)).select("zone_id", "city", "county_name", "state",
                        F.lower(F.trim(F.col("county_name"))).alias("_ck"), *[c for c, _ in in_any])
    zones = zones.join(areas, (F.col("state") == F.col("_state")) & (F.col("_ck") == F.col("_county")))
    xw = crosswalk.select("zone_id", F.col("grp").alias("_grp"), F.col("ambiguous").alias("_amb"))
    joined = zones.join(xw, "zone_id", "left")
    cells = F.inline(F.array(*[F.struct(F.lit(t).alias("t"), F.col(c).alias("value")) for c, t in in_any]))
    long = joined.select("_model", "_ws", "_we", "_shock", "_rev", "zone_id", "city", "county_name",
                         F.coalesce(F.col("_grp"), F.lit(0)).cast("int").alias("grp"),
                         F.coalesce(F.col("_amb"), F.lit(0)).cast("int").alias("ambiguous"), cells)
    long = long.where(F.col("t").between(F.col("_ws"), F.col("_we")))
    return long.select("_model", "zone_id", F.col("t").cast("int").alias("t"), month_start("t").alias("month"), "city",
                       "county_name", "grp", group_label("grp").alias("grp_label"), "ambiguous", "value",
                       *design_columns(None, shock=F.col("_shock"), reversal=F.col("_rev")))


@dataclass
class StudyPanel:
    study: Study
    panel: DataFrame
    crosswalk: DataFrame
    path: str


_PANELS: dict[tuple, StudyPanel] = {}


def clear_cache() -> None:
    """Forget stored panels reused within this Python process."""
    _PANELS.clear()


def build_study_panel(spark: SparkSession, data_dir: str, study: str | Study = DEFAULT_STUDY,
                      crosswalk: DataFrame | None = None, *, county_filter: bool = True,
                      reuse: bool = True) -> StudyPanel:
    """Build, validate and store the study panel; reuse a stored one for the same, unchanged inputs.

    Validation: zone ids of the study zones and of the crosswalk must be unique and
    non-null (one job over zone-level rows, not zone-months).  The panel is stored
    bucketed by zone, so every fit's per-zone windows and cluster sums run without
    another shuffle.
    """
    st = study if isinstance(study, Study) else load_study(spark, data_dir, study)
    key = (id(spark), data_dir, st, county_filter, crosswalk is None,
           input_state(spark, data_dir, ["zone_values_wide", "corridor_hits"]))
    if reuse and key in _PANELS:
        return _PANELS[key]
    out = workspace(spark, f"panel-{st.study_id}")
    if crosswalk is None:
        crosswalk = build_crosswalk(spark, read_table(spark, data_dir, "corridor_hits"), f"{out}/xw", reports=False).table
    wide, months = read_wide_values(spark, data_dir)
    zones = study_zones(wide, st) if county_filter else wide.where(F.col("state") == F.lit(st.state))
    counts = assert_unique_keys({"study zones": zones, "crosswalk": crosswalk}, ["zone_id"])
    frame = panel_frame(wide, months, crosswalk, st, county_filter=county_filter)
    panel = save_bucketed(frame, f"{out}/panel", "zone_id",
                          panel_buckets(counts["study zones"] * (st.window_end - st.window_start + 1)),
                          sort_by=["zone_id", "t"])
    sp = StudyPanel(study=st, panel=panel, crosswalk=crosswalk, path=f"{out}/panel")
    if reuse:
        _PANELS[key] = sp
    return sp
