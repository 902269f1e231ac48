"""What treated zones' values would have been without the shock.

* ``synthetic_control``: a weighted mix of unexposed zones that follows a treated
  group's path before the shock;
* ``completed_counterfactual``: a path per treated zone from patterns shared by all
  zones' untreated months.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfx.operators.completion import complete
from panelfx.operators.group_models import matrices
from panelfx.operators.simplex import centred, dual_weights, mix_duals
from panelfx.plans import models as M
from panelfx.plans.study import DEFAULT_STUDY, TREATED_GROUPS, build_study_panel
from panelfx.session import workspace
from panelfx.sources.sinks import save_table


def bridged_paths(panel: DataFrame, n_months: int) -> DataFrame:
    """``zone_id``, ``grp`` and ``path``: the log values of all ``n_months``, in order.

    Missing months between two known ones lie on the straight line between them.
    Zones that lack a month before their first or after their last known one drop out.
    """
    point = F.when(F.col("ln_value").isNotNull(), F.struct("t", "ln_value"))
    by_zone = Window.partitionBy("zone_id").orderBy("t")
    ends = panel.select("zone_id", "grp", "t",
                        F.last(point, ignorenulls=True).over(by_zone.rowsBetween(Window.unboundedPreceding, 0)).alias("a"),
                        F.first(point, ignorenulls=True).over(by_zone.rowsBetween(0, Window.unboundedFollowing)).alias("b"))
    share = F.coalesce(F.try_divide(F.col("t") - F.col("a.t"), F.col("b.t") - F.col("a.t")), F.lit(0.0))
    value = F.col("a.ln_value") + share * (F.col("b.ln_value") - F.col("a.ln_value"))
    filled = ends.where("a is not null and b is not null").select("zone_id", "grp", F.struct("t", value.alias("y")).alias("p"))
    paths = filled.groupBy("zone_id").agg(F.max("grp").alias("grp"), F.sort_array(F.collect_list("p")).alias("p"))
    return paths.where(F.size("p") == n_months).select("zone_id", "grp", F.col("p.y").alias("path"))


def synthetic_control(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, ridge: float = 1e-4,
                      out_dir: str | None = None) -> DataFrame:
    """Per treated group and month, its mean log value and that of its weighted mix of unexposed zones, in dollars.

    All unexposed zones of the study's state can take part.  The mix follows the group
    up to a constant in the months before the shock; ``ridge`` spreads the weights.
    The weights above 0 are stored.
    """
    out_dir = out_dir or workspace(spark, "synthetic-control")
    sp = build_study_panel(spark, data_dir, study, county_filter=False)
    st = sp.study
    n_before = st.shock - st.window_start
    paths = save_table(bridged_paths(sp.panel, st.window_end - st.window_start + 1), f"{out_dir}/paths")
    months = paths.select("zone_id", "grp", F.posexplode("path").alias("i", "y"))
    means: dict[int, list[float]] = {}
    for r in months.where(F.col("grp").isin(*TREATED_GROUPS)).groupBy("grp", "i").agg(F.avg("y").alias("y")).orderBy("grp", "i").collect():
        means.setdefault(r.grp, []).append(r.y)
    donors = paths.where("grp = 0").select("path", "zone_id")
    n_donors = donors.count()
    schema = "grp int, zone_id long, weight double"
    if not means or not n_donors or n_before < 1:
        save_table(spark.createDataFrame([], schema), f"{out_dir}/weights")
        return spark.createDataFrame([], "grp int, t int, actual double, synthetic double")
    duals = mix_duals(donors.select("path"), n_donors, {g: np.array(m[:n_before]) for g, m in means.items()}, ridge)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g, dual in duals.items():
                w = dual_weights(centred(batch, 0, n_before), dual, ridge) if batch.num_rows else np.zeros(0)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(w), g), pa.int32()), batch.column(1), pa.array(w)], ["grp", "zone_id", "weight"])

    weights = save_table(donors.mapInArrow(weigh, schema).where("weight > 0"), f"{out_dir}/weights")
    mix = weights.join(months.drop("grp"), "zone_id").groupBy("grp", "i").agg(F.sum(F.col("weight") * F.col("y")).alias("mix"))
    group = F.create_map(*[x for g, m in means.items() for x in (F.lit(g), F.lit(m))])
    both = mix.withColumn("mean", group[F.col("grp")][F.col("i")])
    before = F.when(F.col("i") < n_before, F.col("mean") - F.col("mix"))
    constant = F.avg(before).over(Window.partitionBy("grp"))
    return save_table(both.select("grp", (F.col("i") + st.window_start).cast("int").alias("t"), F.exp("mean").alias("actual"),
                                  F.exp(constant + F.col("mix")).alias("synthetic")), f"{out_dir}/paths_compared")


# Least untreated months that a zone needs to take part.
MIN_UNTREATED = 24


def completed_counterfactual(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, strength: float = 0.005) -> DataFrame:
    """Per treated zone and month from the shock on, its value and what it would have been without the shock.

    Zone effects, month effects and low-rank patterns are fitted to all untreated cells
    and complete the treated ones.  ``strength`` times the root of the number of cells
    is the price of a pattern.
    """
    sp = build_study_panel(spark, data_dir, study)
    st = sp.study
    n_months = st.window_end - st.window_start + 1
    untreated = (F.col("grp") == 0) | (F.col("t") < st.shock)
    enough = M.hinge_series(sp.panel.where(untreated)).where(F.size("periods") >= MIN_UNTREATED)
    n_zones = enough.count()
    if not n_zones:
        return spark.createDataFrame([], COMPLETED_DDL)
    fit = complete(enough, st.window_start, n_months, strength * (n_zones * n_months) ** 0.5)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, seen, _, y = matrices(batch, st.window_start, n_months)
                cells = fit.completed(fit.units(seen, y)[0])
                yield pa.RecordBatch.from_arrays([batch.column(3), pa.array(list(cells), pa.list_(pa.float64()))], ["zone_id", "path"])

    known = sp.panel.where(untreated & F.col("ln_value").isNotNull()).join(enough.select("zone_id"), "zone_id", "left_semi").select("t").distinct()
    treated = enough.where(F.col("labels")[0] > 0).select("labels", "periods", "outcomes", "zone_id")
    paths = treated.mapInArrow(fill, "zone_id long, path array<double>")
    rows = sp.panel.where(F.col("t") >= st.shock).join(F.broadcast(known), "t", "left_semi").join(paths, "zone_id")
    return rows.select("zone_id", "t", "grp", "value", F.exp(F.col("path")[F.col("t") - st.window_start]).alias("counterfactual"))


COMPLETED_DDL = "zone_id long, t int, grp int, value double, counterfactual double"
