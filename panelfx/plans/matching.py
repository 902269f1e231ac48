"""Treated groups compared with unexposed zones that had a similar price path before the shock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.operators.fixed_effects import ModelFit
from panelfx.operators.inference import coefficient_records
from panelfx.plans import models as M
from panelfx.plans.results import records_frame
from panelfx.plans.study import DEFAULT_STUDY, TREATED_GROUPS, Study, build_study_panel
from panelfx.session import workspace
from panelfx.sources.sinks import save_table

MIN_COVERAGE = 0.9


def path_distances(panel: DataFrame, study: Study) -> DataFrame:
    """``grp``, ``zone_id`` and ``distance`` of every control zone to every treated group.

    A path is the log value less its own mean, in the months before the shock.
    Control zones with too few of these months are left out.
    """
    before = panel.where((F.col("t") < study.shock) & F.col("ln_value").isNotNull()).select("zone_id", "t", "grp", "ln_value")
    means = before.groupBy("zone_id").agg(F.avg("ln_value").alias("_mean"), F.count("t").alias("_months"))
    paths = before.join(means, "zone_id").withColumn("_path", F.col("ln_value") - F.col("_mean"))
    groups = paths.where("grp > 0").groupBy(F.col("grp").alias("_grp"), "t").agg(F.avg("_path").alias("_group_path"))
    enough = MIN_COVERAGE * (study.shock - study.window_start)
    gap = F.col("_path") - F.col("_group_path")
    return (paths.where((F.col("grp") == 0) & (F.col("_months") >= enough)).join(groups, "t")
            .groupBy(F.col("_grp").alias("grp"), "zone_id").agg(F.avg(gap * gap).alias("distance")))


def matched_control_study(spark: SparkSession, data_dir: str, study: str = DEFAULT_STUDY, out_dir: str | None = None) -> DataFrame:
    """Trend-break model of each treated group against as many similar control zones of the same state.

    The matched zones are stored.  Zones of equal distance are taken in order of their id.
    """
    out_dir = out_dir or workspace(spark, "matched-controls")
    sp = build_study_panel(spark, data_dir, study, county_filter=False)
    sizes = {r.grp: r.n for r in sp.panel.where("grp > 0").groupBy("grp").agg(F.count_distinct("zone_id").alias("n")).collect()}
    groups = [g for g in TREATED_GROUPS if g in sizes]
    distances = save_table(path_distances(sp.panel, sp.study), f"{out_dir}/distances")
    nearest = distances.limit(0)
    for g in groups:
        nearest = nearest.union(distances.where(F.col("grp") == g).orderBy("distance", "zone_id").limit(sizes[g]))
    matches = save_table(nearest, f"{out_dir}/matched_zones")
    facts = {r.grp: r for r in matches.groupBy("grp").agg(F.count("zone_id").alias("n"), F.avg("distance").alias("distance")).collect()}
    parts = []
    for g in groups:
        controls = sp.panel.join(matches.where(F.col("grp") == g).select("zone_id"), "zone_id", "left_semi")
        rows = sp.panel.where(F.col("grp") == g).unionByName(controls)
        treated = (F.col("grp") == g).cast("int")
        parts.append(M.Part(g, rows.select("zone_id", "t", "ln_value", (F.col("post_t") * treated).alias("post"),
                                           (F.col("rev_t") * treated).alias("rev")), "ln_value", ["post", "rev"]))
    fits = M.fit_parts(parts).models if parts else {}
    records = []
    for g in groups:
        for c in coefficient_records(fits.get(g) or ModelFit(model=g, terms=("post", "rev"))):
            records.append({k: c[k] for k in ("term", "estimate", "std_err", "p_value", "n_obs", "n_clusters")}
                           | {"grp": g, "n_matched": facts[g].n if g in facts else 0,
                              "mean_distance": facts[g].distance if g in facts else None})
    return records_frame(spark, records, "grp int, term string, estimate double, std_err double, p_value double, n_obs bigint, "
                                         "n_clusters bigint, n_matched bigint, mean_distance double")
