"""Two-way fixed effects by alternating projections, for panels with very many periods.

The exact method solves a periods-by-periods system on the Spark driver; when
periods run into the many thousands that system is too large.  Alternating
projections (Guimaraes and Portugal 2010) instead demean every model column by
period and by unit in turn until the period means vanish.  Each sweep is one
Spark job over the rows (the period means, periods-sized, reach the driver and
are broadcast back); lineage is cut with reliable checkpoints every few sweeps.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.operators.fixed_effects import MAX_BROADCAST_BYTES, PanelFit, estimate
from panelfx.session import ensure_checkpoint_dir
from panelfx.sources.literal import driver_table


def fit_fe_alternating(df: DataFrame, y: str, xs: list[str], unit: str, time: str, tol: float = 1e-10,
                       max_sweeps: int = 100_000, checkpoint_every: int = 10) -> tuple[PanelFit, int]:
    """Two-way fixed-effects fit by alternating demeaning; returns the fit and the sweeps used.

    Stops when every period mean of every demeaned column is within ``tol`` of
    zero, relative to the column's root mean square.
    """
    ensure_checkpoint_dir(df.sparkSession)
    spark = df.sparkSession
    xs = tuple(xs)
    nz = len(xs) + 1
    zc = [f"z{j}" for j in range(nz)]
    data = df.select(F.lit(0).cast("long").alias("_m"), F.col(unit).alias("_u"), F.col(time).cast("long").alias("_t"),
                     F.col(y).cast("double").alias("z0"),
                     *[F.col(x).cast("double").alias(f"z{j + 1}") for j, x in enumerate(xs)]).dropna()
    w_unit = Window.partitionBy("_m", "_u")
    cur = data.select("_m", "_u", "_t", *zc, *[(F.col(z) - F.avg(z).over(w_unit)).alias(f"x{j}") for j, z in enumerate(zc)])
    cur = cur.persist(StorageLevel.MEMORY_AND_DISK)
    scale_row = cur.agg(*[F.sqrt(F.avg(F.col(f"x{j}") * F.col(f"x{j}"))).alias(f"r{j}") for j in range(nz)]).first()
    scale = np.array([max(scale_row[f"r{j}"] or 0.0, 1e-300) for j in range(nz)])
    schema = T.StructType([T.StructField("_m", T.LongType()), T.StructField("_t", T.LongType())]
                          + [T.StructField(f"mt{j}", T.DoubleType()) for j in range(nz)])
    sweeps = 0
    periods: list[int] = []
    prev = None
    while True:
        means = cur.groupBy("_m", "_t").agg(*[F.avg(f"x{j}").alias(f"mt{j}") for j in range(nz)]).collect()
        if prev is not None:
            # ``cur`` is cached now (the job above computed every partition); only
            # then may the sweep it was derived from be released.
            prev.unpersist()
            prev = None
        periods = sorted(int(r["_t"]) for r in means)
        worst = max((abs(r[f"mt{j}"]) / scale[j] for r in means for j in range(nz)), default=0.0)
        if worst <= tol:
            break
        if sweeps >= max_sweeps:
            cur.unpersist()
            raise RuntimeError(f"demeaning has not settled after {max_sweeps} sweeps: {worst:.3g} is left, {tol:.3g} is allowed")
        sweeps += 1
        tbl = driver_table(spark, [tuple(r) for r in means], schema)
        if 8 * len(means) * len(schema) <= MAX_BROADCAST_BYTES:
            tbl = F.broadcast(tbl)
        step = cur.join(tbl, ["_m", "_t"]).select("_m", "_u", "_t", *zc,
                                                 *[(F.col(f"x{j}") - F.col(f"mt{j}")).alias(f"x{j}") for j in range(nz)])
        nxt = step.select("_m", "_u", "_t", *zc,
                          *[(F.col(f"x{j}") - F.avg(f"x{j}").over(w_unit)).alias(f"x{j}") for j in range(nz)])
        if sweeps % checkpoint_every == 0:
            nxt = nxt.checkpoint(eager=True)
        nxt = nxt.persist(StorageLevel.MEMORY_AND_DISK)
        prev, cur = cur, nxt
    try:
        fit = estimate(cur, xs, {0: np.array(periods, dtype=np.int64)}, two_way=True)
    finally:
        cur.unpersist()
        if prev is not None:
            prev.unpersist()
    return fit, max(sweeps, 1)
