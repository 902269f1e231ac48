"""Tests and errors of the main model that hold where clustered errors may mislead.

* ``wild_bootstrap``: tests of the slopes and pre-trends that stay reliable with few zones;
* ``spatial_errors``: errors that allow for nearby zones moving together;
* ``power_study``: how large an effect the study could have detected at all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.functions.distributions import t_two_sided_p
from panelfx.operators.bootstrap import kept_signs, wild_statistics
from panelfx.operators.fixed_effects import ModelFit, set_covariance
from panelfx.operators.geometry import valid_ring
from panelfx.operators.group_models import GroupModel, fit_group_models, matrices, residuals, scores
from panelfx.operators.inference import coefficient_records, wald_test
from panelfx.operators.permute import random_order
from panelfx.plans import models as M
from panelfx.plans.results import records_frame
from panelfx.plans.study import DEFAULT_STUDY, TREATED_GROUPS, Study, build_study_panel
from panelfx.sources.tables import read_table

# Two statistics closer than this share of each other count as equal.
SAME_STATISTIC = 1e-6
# An error below this share of its estimate is what rounding leaves of a variance of zero.
ROUNDING = 1e-9


def _main_model(study: Study) -> tuple[np.ndarray, GroupModel]:
    """Trends per window month and terms of the trend-break model."""
    months = np.arange(study.window_start, study.window_end + 1)
    trends = np.column_stack([np.maximum(0.0, months - at + 1) for at in (study.shock, study.reversal)])
    return trends, GroupModel({f"{prefix}_g{g}": (j, g) for j, prefix in enumerate(("post", "rev")) for g in TREATED_GROUPS})


def _event_model(study: Study, group: int) -> tuple[np.ndarray, GroupModel]:
    """Event-year indicators per window month and terms of one event-study arm."""
    months = np.arange(study.window_start, study.window_end + 1)
    years = M.event_years_of(study)
    trends = np.column_stack([((months - study.shock) // 12 == k).astype(float) for k in years])
    return trends, GroupModel({M.event_year_term(k, group): (j, group) for j, k in enumerate(years)})


def _test_records(real: dict[str, float | None], draws: dict[str, np.ndarray]) -> list[dict]:
    out = []
    for name, statistic in real.items():
        drawn = draws.get(name, np.array([]))
        drawn = drawn[~np.isnan(drawn)]
        extreme = None if statistic is None else int((drawn >= statistic * (1 - SAME_STATISTIC)).sum())
        out.append(dict(test=name, statistic=statistic, n_draws=len(drawn), n_extreme=extreme,
                        p_value=None if extreme is None else (1 + extreme) / (1 + len(drawn))))
    return out


def wild_bootstrap(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, draws: int = 999, seed: int = 1) -> DataFrame:
    """Wild bootstrap tests: each slope of the main model, and each group's pre-trends.

    ``statistic`` is the squared t statistic of a slope (``test`` names the term) or the
    F statistic of a group's event-year effects before the shock (``pretrend_g<group>``).
    ``p_value`` counts the draws, made without the tested effect, that reach it.
    """
    sp = build_study_panel(spark, data_dir, study)
    st = sp.study
    series = M.hinge_series(sp.panel).withColumn("signs", kept_signs("zone_id", draws, seed))
    trends, model = _main_model(st)
    fits = fit_group_models(series, st.window_start, trends, {0: model})
    records = []
    if fits:
        fit = fits[0].require_ok()
        real = {r["term"]: None if r["t_stat"] is None else r["t_stat"] ** 2 for r in coefficient_records(fit) if r["term"] in fit.kept}
        tests = {t: [t] for t in fit.kept}
        records = _test_records(real, wild_statistics(series, st.window_start, trends, model, fit, tests, draws) if tests else {})
    for g in TREATED_GROUPS:
        trends, model = _event_model(st, g)
        arm = series.where(F.col("labels")[0].isin(0, g))
        name = f"pretrend_g{g}"
        fit = fit_group_models(arm, st.window_start, trends, {0: model}).get(0)
        early = [M.event_year_term(k, g) for k in M.event_years_of(st) if k <= -2]
        early = [t for t in early if fit is not None and t in fit.kept]
        ready = early and fit.vcov is not None
        drawn = wild_statistics(arm, st.window_start, trends, model, fit, {name: early}, draws) if ready else {}
        records += _test_records({name: wald_test(fit, early)["f_stat"] if ready else None}, drawn)
    return records_frame(spark, records, "test string, statistic double, n_draws bigint, n_extreme bigint, p_value double")


# ---------------------------------------------------------------- errors that reach across zones

def zone_scores(series: DataFrame, first: int, trends: np.ndarray, model: GroupModel, fit: ModelFit) -> DataFrame:
    """``zone_id`` and ``score``: per zone, effect-free regressors times residuals, summed over its months."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                labels, seen, n, y = matrices(batch, first, len(trends))
                column = labels[:, model.labels]
                s = scores(column, residuals(column, seen, n, y, trends, model, fit), trends, model, fit)
                yield pa.RecordBatch.from_arrays([batch.column(3), pa.array(list(s), pa.list_(pa.float64()))], ["zone_id", "score"])

    return series.select("labels", "periods", "outcomes", "zone_id").mapInArrow(run, "zone_id long, score array<double>")


def zone_centres(shapes: DataFrame) -> DataFrame:
    """``zone_id``, ``x`` and ``y``: the middle of every valid outline's bounding box."""
    points = F.filter("ring", lambda p: p["x"].isNotNull() & p["y"].isNotNull())

    def middle(axis: str) -> Column:
        values = F.transform(points, lambda p: p[axis])
        return ((F.array_min(values) + F.array_max(values)) / 2).alias(axis)

    return shapes.where(valid_ring(F.col("ring"))).select("zone_id", middle("x"), middle("y")).where("x is not null and y is not null")


def nearby_products(zones: DataFrame, reach: float, k: int) -> tuple[int, np.ndarray]:
    """Pairs of different zones closer than ``reach``, and the sum of their weighted score products over both orders.

    ``zones`` has ``x``, ``y`` and ``score`` (``k`` numbers).  A pair weighs
    ``1 - distance / reach``.  Zones meet through grid cells as wide as the reach: each
    pair lies in one cell or in two that touch, and is found from one side only.  Pairs
    are added up where the join makes them.
    """
    cell = [F.floor(F.col(c) / reach).cast("long") for c in ("x", "y")]
    placed = zones.select("zone_id", "x", "y", "score", cell[0].alias("cx"), cell[1].alias("cy"))
    ahead = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in ((0, 0), (1, -1), (1, 0), (1, 1), (0, 1))])
    left = placed.select("*", F.inline(ahead)).select(
        F.col("zone_id").alias("_zone"), F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("score").alias("_score"),
        (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy"),
        ((F.col("dx") == 0) & (F.col("dy") == 0)).alias("_same"))
    distance = F.sqrt((F.col("x") - F.col("_x")) ** 2 + (F.col("y") - F.col("_y")) ** 2)
    pairs = left.join(placed, ["cx", "cy"]).where(~F.col("_same") | (F.col("_zone") < F.col("zone_id"))) \
        .withColumn("weight", 1 - distance / reach).where("weight > 0")
    products = [F.sum(F.col("weight") * F.col("_score")[a] * F.col("score")[b]).alias(f"p{a}_{b}") for a in range(k) for b in range(k)]
    row = pairs.agg(F.count("weight").alias("n"), *products).first()
    total = np.array([v or 0.0 for v in row[1:]]).reshape(k, k)
    return row[0], total + total.T


def spatial_errors(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, reach: float = 10_000.0) -> DataFrame:
    """The main model with errors that allow zones within ``reach`` metres to move together.

    Two zones count less the farther their centres lie apart, down to nothing at
    ``reach`` (Conley 1999).  Zones without a valid outline count by themselves.
    """
    sp = build_study_panel(spark, data_dir, study)
    trends, model = _main_model(sp.study)
    series = M.hinge_series(sp.panel)
    fits = fit_group_models(series, sp.study.window_start, trends, {0: model})
    if not fits:
        return records_frame(spark, [], SPATIAL_DDL)
    fit = fits[0].require_ok()
    placed = zone_scores(series, sp.study.window_start, trends, model, fit).join(zone_centres(read_table(spark, data_dir, "zone_shapes")), "zone_id")
    k = len(fit.terms)
    n_pairs, nearby = nearby_products(placed, reach, k)
    own = [fit.terms.index(t) for t in fit.kept]
    bread = fit.gram[np.ix_(own, own)]
    scale = fit.n_clusters / (fit.n_clusters - 1) * (fit.n_obs - 1) / (fit.n_obs - fit.n_params)
    by_zone = np.zeros((k, k))
    by_zone[np.ix_(own, own)] = bread @ fit.vcov @ bread / scale
    set_covariance(fit, fit.gram, by_zone + nearby, two_way=True)
    records = [r | {"n_pairs": n_pairs} for r in coefficient_records(fit)]
    for r in records:
        if not r["std_err"] or r["std_err"] <= ROUNDING * abs(r["estimate"]):
            r |= dict.fromkeys(("std_err", "t_stat", "p_value", "ci_low", "ci_high"))
    return records_frame(spark, records, SPATIAL_DDL)


SPATIAL_DDL = ("term string, estimate double, std_err double, t_stat double, p_value double, ci_low double, ci_high double, "
               "n_pairs bigint")


# ---------------------------------------------------------------- power

# Slopes planted in the mock-treated zones, in log points a month: none, then ten steps of this size.
SLOPE_STEP, SLOPE_STEPS = 0.0005, 10


def power_study(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, draws: int = 500, seed: int = 1) -> DataFrame:
    """Share of mock studies that would notice an effect, for effects of growing size.

    Each draw treats as many unexposed zones as the newly affected group has, chosen at
    random, and lowers their growth after the shock by a known slope.  The slope is an
    exact multiple of a regressor, so it shifts the estimate and leaves its error: one
    fit per draw serves every size.
    """
    sp = build_study_panel(spark, data_dir, study)
    st = sp.study
    series = M.hinge_series(sp.panel)
    group = F.col("labels")[0]
    n_treated, n_free = series.agg(F.count_if(group == 1), F.count_if(group == 0)).first()
    if not 0 < n_treated < n_free:
        return records_frame(spark, [], POWER_DDL)
    free = series.where(group == 0)
    order = random_order(free.select("zone_id"), "zone_id", n_free, draws, seed, "_draw")
    mock = order.groupBy("zone_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("_draw", (F.col("rank") < n_treated).cast("int").alias("treated")))), lambda s: s["treated"]).alias("labels"))
    trends, _ = _main_model(st)
    fits = fit_group_models(free.drop("labels").join(mock, "zone_id"), st.window_start, trends,
                            {d: GroupModel({"post": (0, 1), "rev": (1, 1)}, labels=d) for d in range(draws)})
    drawn = [(f.beta["post"], math.sqrt(max(f.cov("post", "post") or 0.0, 0.0)), f.df_resid) for f in fits.values() if "post" in f.kept]
    records, n = [], len(drawn)
    for step in range(SLOPE_STEPS + 1):
        slope = SLOPE_STEP * step
        detected = sum(error > 0 and t_two_sided_p((b - slope) / error, df) < 0.05 for b, error, df in drawn)
        records.append(dict(step=step, slope=slope, n_draws=n, n_detected=detected, power=detected / n if n else None,
                            mean_estimate=sum(b for b, _, _ in drawn) / n - slope if n else None))
    return records_frame(spark, records, POWER_DDL)


POWER_DDL = "step int, slope double, n_draws bigint, n_detected bigint, power double, mean_estimate double"
