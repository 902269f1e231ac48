"""Leave-one-cluster-out refits of a two-way fixed-effects model, exactly, in one pass.

Dropping a unit leaves every other unit's within-unit demeaned rows unchanged,
so the refit without unit ``i`` is least squares on the full sample's normal
equations minus unit ``i``'s own contribution.  Those equations, over period
indicators and regressors, are sized by periods and regressors; they are built
once (two Spark jobs) and broadcast, and each unit's refit is solved in an
``applyInPandas`` task from that unit's rows alone.  Work grows linearly with
the units; no unit's refit touches another unit's rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.operators.fixed_effects import _select_terms, period_system
from panelfx.sources.sinks import save_table


def _pinv_sym(a: np.ndarray) -> np.ndarray:
    w, q = np.linalg.eigh(a)
    keep = w > max(w.max(initial=0.0), 1.0) * 1e-12
    return (q[:, keep] / w[keep]) @ q[:, keep].T


def leave_one_out(df: DataFrame, y: str, xs: list[str], unit: str, time: str, full_beta: dict[str, float],
                  out_path: str) -> DataFrame:
    """One row per unit of the sample and term: the estimate without that unit and its shift.

    The result is stored at ``out_path`` and read back.
    """
    xs = tuple(xs)
    nz = len(xs) + 1
    zc = [f"z{j}" for j in range(nz)]
    data = df.select(F.lit(0).cast("long").alias("_m"), F.col(unit).alias("_u"), F.col(time).cast("long").alias("_t"),
                     F.col(y).cast("double").alias("z0"),
                     *[F.col(x).cast("double").alias(f"z{j + 1}") for j, x in enumerate(xs)]).dropna()
    w_unit = Window.partitionBy("_m", "_u")
    dm = data.select("_m", "_u", "_t", *zc, *[(F.col(z) - F.avg(z).over(w_unit)).alias(f"d{j}") for j, z in enumerate(zc)]).cache()
    try:
        periods, nvec, bmat, smat = period_system(dm, nz)
        per, a_full, b_full = periods[0], np.diag(nvec[0]) - smat[0], bmat[0]
        row = dm.agg(F.count(F.lit(1)).alias("n"),
                     *[F.sum(F.col(f"d{a}") * F.col(f"d{b}")).alias(f"g{a}_{b}") for a in range(nz) for b in range(nz)],
                     *[F.sum(z).alias(f"s{j}") for j, z in enumerate(zc)],
                     *[F.sum(F.col(z) * F.col(z)).alias(f"q{j}") for j, z in enumerate(zc)]).first()
        gram = np.array([[row[f"g{a}_{b}"] for b in range(nz)] for a in range(nz)])
        raw_var = np.array([row[f"q{j}"] - row[f"s{j}"] ** 2 / row["n"] for j in range(nz)])
        full = np.array([full_beta.get(x, np.nan) for x in xs])

        def refit(pdf: pd.DataFrame) -> pd.DataFrame:
            idx = np.searchsorted(per, pdf["_t"].to_numpy())
            n = len(idx)
            d = pdf[[f"d{j}" for j in range(nz)]].to_numpy()
            a = a_full.copy()
            a[idx, idx] -= 1.0
            a[np.ix_(idx, idx)] += 1.0 / n
            b = b_full.copy()
            np.subtract.at(b, idx, d)
            g = gram - d.T @ d
            h = _pinv_sym(a)
            bx, by = b[:, 1:], b[:, 0]
            m = g[1:, 1:] - bx.T @ h @ bx
            r = g[1:, 0] - bx.T @ h @ by
            kept = _select_terms(m, raw_var[1:], xs)
            est = np.full(len(xs), np.nan)
            if kept:
                est[kept] = np.linalg.solve(m[np.ix_(kept, kept)], r[kept])
            u = pdf["_u"].iloc[0]
            return pd.DataFrame({"_u": u, "term": list(xs), "estimate": est, "shift": est - full})

        schema = T.StructType([T.StructField("_u", data.schema["_u"].dataType), T.StructField("term", T.StringType()),
                               T.StructField("estimate", T.DoubleType()), T.StructField("shift", T.DoubleType())])
        out = dm.select("_u", "_t", *[f"d{j}" for j in range(nz)]).groupBy("_u").applyInPandas(refit, schema)
        res = out.select(F.col("_u").alias(unit), "term", F.nanvl("estimate", F.lit(None)).alias("estimate"),
                         F.nanvl("shift", F.lit(None)).alias("shift"))
        return save_table(res, out_path)
    finally:
        dm.unpersist()
