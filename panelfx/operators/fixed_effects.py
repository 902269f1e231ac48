"""Fixed-effects least squares with cluster-robust covariance, as Spark jobs.

Model, per model key ``m``::

    y = a_unit + l_time + X b + e          (two-way; ``time=None`` drops l_time)

Both effect sets are removed by Frisch-Waugh-Lovell, exactly, on unbalanced
panels too:

1. Demean every model column within unit (window over the unit).
2. Period effects of the unit-demeaned data solve ``A L = B`` where
   ``B = sum over rows of period t`` of the demeaned columns and
   ``A = diag(n_t) - sum_i w_i w_i' / n_i`` (``w_i`` marks the periods unit ``i``
   has).  ``A`` is summed per distinct period pattern, so a balanced panel costs
   one pattern whatever its number of units; each pattern spells out its period
   pairs and the pairs are summed with a map-side combine.  Only ``A`` (periods x
   periods) and ``B`` reach the Spark driver.
3. The solution ``L`` is broadcast back on period (its size is bounded by the
   number of periods and checked), and each row gets
   ``z~ = z_demeaned - (L_t - mean of L over the unit's rows)``.
4. One aggregation gives ``X~'X~`` and ``X~'y~``; the coefficients are solved on
   the driver, taking terms in declared order and omitting one whose remaining
   variation is negligible (collinear or absorbed by the effects).
5. Scores ``s_c = sum over cluster c of x~ e`` are summed per cluster and their
   outer products summed again on Spark; no per-cluster row reaches the driver.

``V = q (X~'X~)^-1 (sum_c s_c s_c') (X~'X~)^-1`` with
``q = G/(G-1) * (N-1)/(N-K)``, ``K`` = kept regressors + distinct periods for
two-way fits (kept + 1 for one-way fits); unit effects are not counted, as is
right when units nest within clusters.

Several models can be fitted in one pass: give ``model``, an integer column, and
every aggregation is keyed by it.  This is how event-study arms run as one
set of jobs instead of one per model.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfx.sources.literal import driver_table

# Largest period-effect table broadcast back to the rows.
MAX_BROADCAST_BYTES = 64 << 20
# A regressor whose variation left after the effects (and earlier regressors) is
# below this share of its own variation is omitted.
COLLINEAR_TOL = 1e-9
# A regressor whose variation after the effects is below this share of its raw
# (mean-centred) variation has no variation left and is omitted.
ABSORBED_TOL = 1e-10


@dataclass
class ModelFit:
    """One fitted model: coefficients, covariance and estimation-sample facts.

    ``gram`` holds the cross products of the terms, free of the effects.  Fits of many
    models on one copy of a panel also keep ``effects``, the period effects of the
    outcome and of each term, and ``period_inverse``, which gives those of any column
    from its unit-demeaned sums per period.
    """

    model: int
    terms: tuple[str, ...]
    kept: tuple[str, ...] = ()
    omitted: tuple[str, ...] = ()
    beta: dict[str, float] = field(default_factory=dict)
    vcov: np.ndarray | None = None
    n_obs: int = 0
    n_clusters: int = 0
    n_periods: int = 0
    periods: tuple[int, ...] = ()
    n_params: int = 0
    ssr: float | None = None
    tss: float | None = None
    error: str | None = None
    gram: np.ndarray | None = None
    effects: np.ndarray | None = None
    period_inverse: np.ndarray | None = None

    @property
    def df_resid(self) -> int:
        return self.n_clusters - 1

    def index(self, term: str) -> int | None:
        return self.kept.index(term) if term in self.kept else None

    def cov(self, a: str, b: str) -> float | None:
        ia, ib = self.index(a), self.index(b)
        if ia is None or ib is None or self.vcov is None:
            return None
        return float(self.vcov[ia, ib])

    def rename(self, names: dict[str, str]) -> None:
        """Give the terms other names."""
        self.terms, self.kept, self.omitted = (tuple(names[t] for t in ts) for ts in (self.terms, self.kept, self.omitted))
        self.beta = {names[t]: b for t, b in self.beta.items()}

    def require_ok(self) -> "ModelFit":
        if self.error:
            raise ValueError(self.error)
        return self


@dataclass
class PanelFit:
    """All models of one estimation pass, by integer model key."""

    terms: tuple[str, ...]
    two_way: bool
    models: dict[int, ModelFit]

    def one(self) -> ModelFit:
        if len(self.models) != 1:
            raise ValueError(f"expected one model, have {len(self.models)}")
        return next(iter(self.models.values())).require_ok()


def _pair_names(n: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(n) for b in range(a, n)]


def _solve_period_effects(n_t: np.ndarray, s: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least-squares period effects from ``A = diag(n_t) - S`` and right-hand sides ``b``."""
    a = np.diag(n_t) - s
    w, q = np.linalg.eigh(a)
    keep = w > max(w.max(), 1.0) * 1e-12
    inv = (q[:, keep] / w[keep]) @ q[:, keep].T
    return inv @ b


def _select_terms(g: np.ndarray, raw_var: np.ndarray, terms: tuple[str, ...]) -> list[int]:
    """Indices of terms kept, in declared order, by sequential Gram-Schmidt on the Gram matrix."""
    kept: list[int] = []
    for j in range(len(terms)):
        gjj = g[j, j]
        if not np.isfinite(gjj) or gjj <= ABSORBED_TOL * max(raw_var[j], 0.0) or gjj <= 1e-300:
            continue
        if kept:
            gsk = g[np.ix_(kept, kept)]
            gsj = g[kept, j]
            resid = gjj - gsj @ np.linalg.solve(gsk, gsj)
            if resid <= COLLINEAR_TOL * gjj:
                continue
        kept.append(j)
    return kept


def solve_terms(fit: ModelFit, gram: np.ndarray, raw_var: np.ndarray) -> np.ndarray:
    """Set the kept and omitted terms and the coefficients of ``fit``; returns one per term, 0 where omitted.

    ``gram`` holds the cross products of the effect-free outcome (first) and terms.
    """
    kept = _select_terms(gram[1:, 1:], raw_var, fit.terms)
    beta = np.zeros(len(fit.terms))
    if kept:
        beta[kept] = np.linalg.solve(gram[1:, 1:][np.ix_(kept, kept)], gram[1:, 0][kept])
    fit.kept = tuple(fit.terms[i] for i in kept)
    fit.omitted = tuple(x for x in fit.terms if x not in fit.kept)
    fit.beta = {fit.terms[i]: float(beta[i]) for i in kept}
    return beta


def set_covariance(fit: ModelFit, gram: np.ndarray, meat: np.ndarray, two_way: bool) -> None:
    """Set the clustered covariance of ``fit``, or its error.

    ``gram`` and ``meat`` have one row and column per term: cross products, and
    summed outer products of the cluster scores.
    """
    kept, clusters = [fit.terms.index(x) for x in fit.kept], fit.n_clusters
    fit.n_params = len(kept) + (fit.n_periods if two_way else 1)
    if clusters < 2:
        fit.error = f"model {fit.model}: clustered errors need at least two clusters, the sample has {clusters}"
    elif fit.n_obs <= fit.n_params:
        fit.error = f"model {fit.model}: {fit.n_obs} rows cannot identify {fit.n_params} parameters"
    elif not kept:
        fit.vcov = np.zeros((0, 0))
    else:
        inverse = np.linalg.inv(gram[np.ix_(kept, kept)])
        q = clusters / (clusters - 1) * (fit.n_obs - 1) / (fit.n_obs - fit.n_params)
        fit.vcov = q * inverse @ meat[np.ix_(kept, kept)] @ inverse


def fit_fe(df: DataFrame, y: str, xs: list[str] | tuple[str, ...], unit: str, time: str | None = None,
           cluster: str | None = None, model: str | None = None,
           model_terms: dict[int, tuple[str, ...]] | None = None, same_rows: int | None = None) -> PanelFit:
    """Fit fixed-effects least squares with cluster-robust covariance (see module doc).

    ``same_rows`` names a model whose (unit, period) rows every model shares (as for two
    outcomes of one panel); the period pattern matrix is then summed once.

    Rows with a null in any model column leave the sample before any mean is taken;
    single-row units stay (they carry no information but count in N).  With
    ``model``, ``model_terms`` may restrict each model to a subset of ``xs`` (the
    other columns are ignored for that model, not reported as omitted).
    """
    xs = tuple(xs)
    k = len(xs)
    nz = k + 1
    same_cluster = cluster is None or cluster == unit
    spark = df.sparkSession

    cols = [(F.col(model).cast("long") if model else F.lit(0).cast("long")).alias("_m"), F.col(unit).alias("_u")]
    if time:
        cols.append(F.col(time).cast("long").alias("_t"))
    if not same_cluster:
        cols.append(F.col(cluster).alias("_c"))
    cols.append(F.col(y).cast("double").alias("z0"))
    cols += [F.col(x).cast("double").alias(f"z{j + 1}") for j, x in enumerate(xs)]
    data = df.select(*cols).dropna()
    if model:
        # Stacked models multiply the rows: spread them by (model, unit), once, so the
        # per-unit windows and cluster sums of all models run in parallel rather than
        # inside the buckets of a panel stored for single fits.
        data = data.repartition("_m", "_u")
    zc = [f"z{j}" for j in range(nz)]
    cluster_cols = ["_m", "_u"] if same_cluster else ["_m", "_c"]

    w_unit = Window.partitionBy("_m", "_u")
    keep_cols = ["_m", "_u"] + (["_t"] if time else []) + ([] if same_cluster else ["_c"])
    dm = data.select(*keep_cols, *zc, *[(F.col(z) - F.avg(z).over(w_unit)).alias(f"d{j}") for j, z in enumerate(zc)])
    dm = dm.persist(StorageLevel.MEMORY_AND_DISK)
    to_release = [dm]
    try:
        periods: dict[int, np.ndarray] = {}
        if time:
            periods, lam_df = _period_effects(dm, nz, same_rows)
            tilde = (dm.join(lam_df, ["_m", "_t"])
                     .select(*keep_cols, *zc, *[(F.col(f"d{j}") - F.col(f"l{j}") + F.avg(f"l{j}").over(w_unit)).alias(f"x{j}")
                                                for j in range(nz)]))
            tilde = tilde.persist(StorageLevel.MEMORY_AND_DISK)
            to_release.append(tilde)
        else:
            tilde = dm.select(*keep_cols, *zc, *[F.col(f"d{j}").alias(f"x{j}") for j in range(nz)])

        return estimate(tilde, y_terms=xs, periods=periods, two_way=bool(time), model_terms=model_terms,
                        cluster_cols=cluster_cols)
    finally:
        for d in to_release:
            d.unpersist()


def _period_effects(dm: DataFrame, nz: int, same_rows: int | None = None) -> tuple[dict[int, np.ndarray], DataFrame]:
    """Solve for the period effects of the unit-demeaned columns; one Spark job."""
    spark = dm.sparkSession
    periods, nvec, bmat, smat = period_system(dm, nz, same_rows)
    lam_rows = []
    for m, per in periods.items():
        lam = _solve_period_effects(nvec[m], smat[m], bmat[m])
        for i, t in enumerate(per):
            lam_rows.append((m, int(t), *[float(v) for v in lam[i]]))
    lam_schema = T.StructType([T.StructField("_m", T.LongType()), T.StructField("_t", T.LongType())]
                              + [T.StructField(f"l{j}", T.DoubleType()) for j in range(nz)])
    lam_df = driver_table(spark, lam_rows, lam_schema)
    if 8 * len(lam_rows) * len(lam_schema) <= MAX_BROADCAST_BYTES:
        lam_df = F.broadcast(lam_df)
    return periods, lam_df


def period_system(dm: DataFrame, nz: int, same_rows: int | None = None):
    """Per model: periods, period counts ``n_t``, sums ``B`` of the unit-demeaned
    columns ``d0..`` per period, and ``S = sum_i w_i w_i' / n_i``; one Spark job.

    The job returns, in one union, the per-period sums with counts and the summed
    pattern matrices (upper triangle).
    """
    b_side = (dm.groupBy("_m", "_t")
              .agg(F.count(F.lit(1)).cast("double").alias("n"), *[F.sum(f"d{j}").alias(f"b{j}") for j in range(nz)]))
    pat_rows = dm if same_rows is None else dm.where(F.col("_m") == same_rows)
    pats = (pat_rows.groupBy("_m", "_u").agg(F.sort_array(F.collect_list("_t")).alias("pat"))
            .groupBy("_m", "pat").agg(F.count(F.lit(1)).alias("cnt")))
    # Upper triangle of cnt * w w' / n per pattern: each distinct pattern spells out its
    # period pairs (a Generate, JVM-side) and pairs are summed with a map-side combine.
    a_side = (pats.select("_m", "pat", (F.col("cnt") / F.size("pat")).alias("w"))
              .select("_m", "pat", "w", F.explode("pat").alias("ti"))
              .select("_m", "w", "ti", F.explode("pat").alias("tj"))
              .where(F.col("ti") <= F.col("tj"))
              .groupBy("_m", "ti", "tj").agg(F.sum("w").alias("v")))
    both = (b_side.select("_m", F.col("_t").alias("ti"), F.lit(None).cast("long").alias("tj"), "n",
                          *[f"b{j}" for j in range(nz)])
            .unionByName(a_side.select("_m", "ti", "tj", F.col("v").alias("n"),
                                       *[F.lit(None).cast("double").alias(f"b{j}") for j in range(nz)]))
            .toPandas())
    periods, nvec, bmat, smat = {}, {}, {}, {}
    for m, part in both.groupby("_m", sort=False):
        m = int(m)
        bp = part[part["tj"].isna()].sort_values("ti")
        per = bp["ti"].to_numpy(dtype=np.int64)
        periods[m] = per
        nvec[m] = bp["n"].to_numpy(dtype=float)
        bmat[m] = bp[[f"b{j}" for j in range(nz)]].to_numpy(dtype=float)
        ap = part[part["tj"].notna()]
        if same_rows is not None:
            ap = both[(both["_m"] == same_rows) & both["tj"].notna()]
        i = np.searchsorted(per, ap["ti"].to_numpy(dtype=np.int64))
        j = np.searchsorted(per, ap["tj"].to_numpy(dtype=np.int64))
        mat = np.zeros((len(per), len(per)))
        mat[i, j] = ap["n"].to_numpy(dtype=float)
        mat[j, i] = ap["n"].to_numpy(dtype=float)
        smat[m] = mat
    return periods, nvec, bmat, smat


def estimate(tilde: DataFrame, y_terms: tuple[str, ...], periods: dict[int, np.ndarray], two_way: bool,
             model_terms: dict[int, tuple[str, ...]] | None = None,
             cluster_cols: list[str] | None = None) -> PanelFit:
    """Coefficients and clustered covariance from rows whose effects are already removed.

    ``tilde`` has ``_m``, the cluster columns, raw columns ``z0..zk`` (outcome
    first) and effect-free columns ``x0..xk``; ``periods`` lists each model's
    periods (empty for one-way fits).  Two Spark jobs: the Gram matrices, then
    the cluster scores and their outer products.
    """
    xs = tuple(y_terms)
    k = len(xs)
    nz = k + 1
    zc = [f"z{j}" for j in range(nz)]
    cluster_cols = cluster_cols or ["_m", "_u"]
    spark = tilde.sparkSession
    moments = _moments(tilde, [f"x{j}" for j in range(nz)], sums=zc, squares=zc)

    fits: dict[int, ModelFit] = {}
    beta_rows = []
    cand_by: dict[int, list[int]] = {}
    for m, (n, g, sums, squares) in moments.items():
        raw_var = squares - sums ** 2 / n
        allowed = model_terms.get(m, xs) if model_terms else xs
        cand = [i for i, x in enumerate(xs) if x in allowed]
        own = [0, *(i + 1 for i in cand)]
        fit = ModelFit(model=m, terms=tuple(xs[i] for i in cand), n_obs=n,
                       n_periods=len(periods.get(m, [])), tss=float(g[0, 0]),
                       periods=tuple(int(t) for t in periods.get(m, [])))
        beta = np.zeros(k)
        beta[cand] = solve_terms(fit, g[np.ix_(own, own)], raw_var[1:][cand])
        fit.gram = g[1:, 1:][np.ix_(cand, cand)]
        cand_by[m] = cand
        fits[m] = fit
        beta_rows.append((m, *[float(v) for v in beta]))

    # Residuals, cluster scores and the meat of the sandwich.
    beta_schema = T.StructType([T.StructField("_m", T.LongType())]
                               + [T.StructField(f"c{j + 1}", T.DoubleType()) for j in range(k)])
    betas = F.broadcast(driver_table(spark, beta_rows, beta_schema))
    resid = F.col("x0")
    for j in range(1, nz):
        resid = resid - F.col(f"c{j}") * F.col(f"x{j}")
    scored = tilde.join(betas, "_m").withColumn("e", resid)
    per_cluster = scored.groupBy(*cluster_cols).agg(
        *[F.sum(F.col(f"x{j}") * F.col("e")).alias(f"s{j}") for j in range(1, nz)],
        F.sum(F.col("e") * F.col("e")).alias("ee"))
    meats = _moments(per_cluster, [f"s{j}" for j in range(1, nz)], sums=["ee"], squares=[])
    for m, (G, meat, sums, _) in meats.items():
        fit = fits[m]
        fit.n_clusters = G
        fit.ssr = float(sums[0])
        set_covariance(fit, fit.gram, meat[np.ix_(cand_by[m], cand_by[m])], two_way)
    for fit in fits.values():
        if fit.vcov is None and fit.error is None:
            fit.error = f"model {fit.model}: no clusters in the sample"
    return PanelFit(terms=xs, two_way=two_way, models=fits)


# Above this many columns, cross products are summed as partial matrices in
# mapInPandas tasks instead of one SQL aggregate expression per pair.
WIDE_DESIGN = 12


def _moments(df: DataFrame, cross: list[str], sums: list[str], squares: list[str]) -> dict[int, tuple]:
    """Per model ``_m``: row count, the cross-product matrix of ``cross``, column sums
    of ``sums`` and sums of squares of ``squares``; one Spark job, one small result
    row (or a few hundred entries) per model."""
    c = len(cross)
    if c <= WIDE_DESIGN:
        pairs = _pair_names(c)
        agg = (df.groupBy("_m")
               .agg(F.count(F.lit(1)).alias("n"),
                    *[F.sum(F.col(cross[a]) * F.col(cross[b])).alias(f"g{a}_{b}") for a, b in pairs],
                    *[F.sum(x).alias(f"s{j}") for j, x in enumerate(sums)],
                    *[F.sum(F.col(x) * F.col(x)).alias(f"q{j}") for j, x in enumerate(squares)])
               .toPandas())
        out = {}
        for _, r in agg.iterrows():
            g = np.zeros((c, c))
            for a, b in pairs:
                g[a, b] = g[b, a] = r[f"g{a}_{b}"]
            out[int(r["_m"])] = (int(r["n"]), g, np.array([r[f"s{j}"] for j in range(len(sums))], dtype=float),
                                 np.array([r[f"q{j}"] for j in range(len(squares))], dtype=float))
        return out
    schema = T.StructType([T.StructField("_m", T.LongType()), T.StructField("kind", T.IntegerType()),
                           T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
                           T.StructField("v", T.DoubleType())])

    def partial(batches):
        acc: dict[int, list] = {}
        for pdf in batches:
            for m, part in pdf.groupby("_m", sort=False):
                x = part[cross].to_numpy(dtype=float)
                st = acc.setdefault(int(m), [0, np.zeros((c, c)), np.zeros(len(sums)), np.zeros(len(squares))])
                st[0] += len(part)
                st[1] += x.T @ x
                if sums:
                    st[2] += part[sums].to_numpy(dtype=float).sum(axis=0)
                if squares:
                    st[3] += (part[squares].to_numpy(dtype=float) ** 2).sum(axis=0)
        for m, (n, g, sv, qv) in acc.items():
            ia, ib = np.triu_indices(c)
            rows = [pd.DataFrame({"kind": 0, "a": ia, "b": ib, "v": g[ia, ib]}),
                    pd.DataFrame({"kind": 1, "a": np.arange(len(sums)), "b": 0, "v": sv}),
                    pd.DataFrame({"kind": 2, "a": np.arange(len(squares)), "b": 0, "v": qv}),
                    pd.DataFrame({"kind": [3], "a": [0], "b": [0], "v": [float(n)]})]
            frame = pd.concat(rows, ignore_index=True)
            frame.insert(0, "_m", m)
            yield frame.astype({"_m": "int64", "kind": "int32", "a": "int32", "b": "int32", "v": "float64"})

    cols = ["_m", *dict.fromkeys(cross + sums + squares)]
    ent = (df.select(*cols).mapInPandas(partial, schema)
           .groupBy("_m", "kind", "a", "b").agg(F.sum("v").alias("v")).toPandas())
    out = {}
    for m, part in ent.groupby("_m"):
        g = np.zeros((c, c))
        sv, qv = np.zeros(len(sums)), np.zeros(len(squares))
        n = 0
        for kind, a, b, v in part[["kind", "a", "b", "v"]].itertuples(index=False):
            if kind == 0:
                g[a, b] = g[b, a] = v
            elif kind == 1:
                sv[a] = v
            elif kind == 2:
                qv[a] = v
            else:
                n = int(round(v))
        out[int(m)] = (n, g, sv, qv)
    return out
