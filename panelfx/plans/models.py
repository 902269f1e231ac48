"""Model designs on the study panel and the fits every analysis starts from.

Designs (all with zone effects; month effects unless noted):

* trend break: per treated group ``g``, ``post_g = post_t [grp=g]`` (slope after
  the shock) and ``rev_g = rev_t [grp=g]`` (slope change after the reversal);
* log step: ``shock_g = post_shock [grp=g]``, ``rev_g = post_reversal [grp=g]``;
* levels step (zone effects only): common ``post_shock``, ``post_reversal`` and
  group-specific ``shock_g``, ``rev_g`` on the value in dollars;
* one-way trend: common ``post_t``, ``rev_t`` (zone effects only);
* event study: per treated group, indicators of each event year (except -1)
  times the group, fitted against control only; the pooled variant fits one
  set of indicators for all treated zones together against control;
* placebo: ``fake_g = h(t, f) [grp=g]`` on months before the shock.

``stack`` puts several designs in one frame keyed by an integer model id, so one
estimation pass (a fixed number of Spark jobs) fits all of them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfx.functions.design import group_slopes, hinge_trend, log_outcome
from panelfx.operators.fixed_effects import ModelFit, PanelFit, fit_fe
from panelfx.operators.group_models import GroupModel, fit_group_models, unit_series
from panelfx.plans.study import TREATED_GROUPS, Study

UNIT, TIME = "zone_id", "t"


def post_terms(groups=TREATED_GROUPS) -> list[str]:
    return [f"post_g{g}" for g in groups]


def rev_terms(groups=TREATED_GROUPS) -> list[str]:
    return [f"rev_g{g}" for g in groups]


def trend_break_terms(groups=TREATED_GROUPS) -> list[str]:
    return post_terms(groups) + rev_terms(groups)


def trend_break_design(panel: DataFrame, groups=TREATED_GROUPS, reversal: int | Column | None = None) -> DataFrame:
    """Add ``post_g`` and ``rev_g`` columns; ``reversal`` rebuilds the reversal hinge at another month."""
    rev = hinge_trend(TIME, reversal) if reversal is not None else F.col("rev_t")
    return panel.select("*", *group_slopes("post_t", "grp", groups, "post"), *group_slopes(rev, "grp", groups, "rev"))


def log_step_design(panel: DataFrame, groups=TREATED_GROUPS) -> tuple[DataFrame, list[str]]:
    cols = group_slopes("post_shock", "grp", groups, "shock") + group_slopes("post_reversal", "grp", groups, "rev")
    names = [f"shock_g{g}" for g in groups] + [f"rev_g{g}" for g in groups]
    return panel.select("*", *cols), names


def levels_step_design(panel: DataFrame, groups=TREATED_GROUPS) -> tuple[DataFrame, list[str]]:
    names = ["post_shock", "post_reversal"]
    cols = group_slopes("post_shock", "grp", groups, "shock") + group_slopes("post_reversal", "grp", groups, "rev")
    for g in groups:
        names += [f"shock_g{g}", f"rev_g{g}"]
    return panel.select("*", *cols), names


def placebo_design(panel: DataFrame, study: Study, fake: int | Column, groups=TREATED_GROUPS) -> tuple[DataFrame, list[str]]:
    cols = group_slopes(hinge_trend(TIME, fake), "grp", groups, "fake")
    return panel.where(F.col(TIME) < study.shock).select("*", *cols), [f"fake_g{g}" for g in groups]


def event_year_term(k: int, g: int) -> str:
    return f"ey_{'m' if k < 0 else 'p'}{abs(k)}_g{g}"


def event_years_of(study: Study, base: int = -1) -> list[int]:
    """Event years the window can hold, ascending, without the base year."""
    lo = (study.window_start - study.shock) // 12
    hi = (study.window_end - study.shock) // 12
    return [k for k in range(lo, hi + 1) if k != base]


def event_study_design(panel: DataFrame, study: Study, g: int, base: int = -1) -> tuple[DataFrame, list[str]]:
    """Arm ``g`` against control: rows of groups {0, g}, one indicator per event year."""
    years = event_years_of(study, base)
    arm = panel.where(F.col("grp").isin(0, g))
    cols = [((F.col("event_year") == k) & (F.col("grp") == g)).cast("int").alias(event_year_term(k, g)) for k in years]
    return arm.select("*", *cols), [event_year_term(k, g) for k in years]


def pooled_event_year_term(k: int) -> str:
    return f"ey_{'m' if k < 0 else 'p'}{abs(k)}_treated"


def pooled_event_study_design(panel: DataFrame, study: Study, base: int = -1) -> tuple[DataFrame, list[str]]:
    """All zones: one indicator per event year (except ``base``) for zones of any treated group."""
    years = event_years_of(study, base)
    treated = F.col("grp").isin(*TREATED_GROUPS)
    cols = [((F.col("event_year") == k) & treated).cast("int").alias(pooled_event_year_term(k)) for k in years]
    return panel.select("*", *cols), [pooled_event_year_term(k) for k in years]


@dataclass
class Part:
    """One model of a stacked pass: its rows, outcome column and regressors."""

    model: int
    frame: DataFrame
    y: str
    terms: list[str]


def stack(parts: list[Part]) -> tuple[DataFrame, list[str], dict[int, tuple[str, ...]]]:
    """Union the parts into one frame keyed by ``_model`` with the union of regressors.

    A model's frame lacks the other models' regressors; they are filled with 0 and
    excluded from that model by ``model_terms``.
    """
    all_terms: list[str] = []
    for p in parts:
        for t in p.terms:
            if t not in all_terms:
                all_terms.append(t)
    frames = []
    for p in parts:
        cols = [F.lit(p.model).cast("int").alias("_model"), F.col(UNIT), F.col(TIME),
                F.col(p.y).cast("double").alias("_y")]
        cols += [(F.col(t) if t in p.terms else F.lit(0)).cast("double").alias(t) for t in all_terms]
        frames.append(p.frame.select(*cols))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out, all_terms, {p.model: tuple(p.terms) for p in parts}


def fit_parts(parts: list[Part], two_way: bool = True, same_rows: bool = False) -> PanelFit:
    """Fit several designs in one estimation pass (zone-clustered).

    The models share regressor columns by position, so the stacked rows are as
    wide as the largest model, not as all models together.

    ``same_rows``: every part has the same (zone, month) rows, so the month-effect
    system is built once from the first part.
    """
    shared = [Part(p.model, p.frame.select(UNIT, TIME, F.col(p.y).alias("_y"), *[F.col(x).alias(f"_x{j}") for j, x in enumerate(p.terms)]),
                   "_y", [f"_x{j}" for j in range(len(p.terms))]) for p in parts]
    frame, terms, model_terms = stack(shared)
    fit = fit_fe(frame, "_y", terms, unit=UNIT, time=TIME if two_way else None, model="_model",
                 model_terms=model_terms, same_rows=parts[0].model if same_rows else None)
    for p in parts:
        if p.model in fit.models:
            fit.models[p.model].rename({f"_x{j}": x for j, x in enumerate(p.terms)})
    return fit


def hinge_series(panel: DataFrame) -> DataFrame:
    """The panel's log values and groups with one row per zone, as ``fit_hinges`` takes them."""
    return unit_series(panel, "ln_value", UNIT, TIME, "grp")


def fit_hinges(series: DataFrame, window: tuple[int, int], models: dict[int, dict[str, int]], labels: dict[int, int] | None = None,
               groups=TREATED_GROUPS, errors: bool = True) -> dict[int, ModelFit]:
    """Fit many models of group-specific slopes on one copy of the panel.

    A model maps a prefix to the month from which its slopes run; its terms are
    ``<prefix>_g<group>``.  ``window`` holds the first and last month of
    ``series``.  ``labels`` picks another set of group labels for a model.
    """
    breaks = sorted({at for model in models.values() for at in model.values()})
    months = np.arange(window[0], window[1] + 1)
    trends = np.maximum(0.0, months[:, None] - np.array(breaks)[None, :] + 1)
    designs = {m: GroupModel({f"{prefix}_g{g}": (breaks.index(at), g) for prefix, at in model.items() for g in groups}, (labels or {}).get(m, 0))
               for m, model in models.items()}
    return fit_group_models(series, window[0], trends, designs, errors)


def fit_one(frame: DataFrame, y: str, terms: list[str], two_way: bool = True) -> ModelFit:
    return fit_fe(frame, y, terms, unit=UNIT, time=TIME if two_way else None).one()


def fit_trend_break(panel: DataFrame, reversal: int | None = None, groups=TREATED_GROUPS) -> ModelFit:
    """The main model: log value on group slopes after shock and reversal, zone and month effects."""
    return fit_one(trend_break_design(panel, groups, reversal), "ln_value", trend_break_terms(groups))


def planted_panel(panel: DataFrame, group: int = 1, post_slope: float = -0.02, rev_slope: float = 0.02) -> DataFrame:
    """The panel with known slopes added to one group's log values."""
    add = F.lit(post_slope) * F.col("post_t") + F.lit(rev_slope) * F.col("rev_t")
    return panel.withColumn("ln_value", F.when(F.col("grp") == group, F.col("ln_value") + add).otherwise(F.col("ln_value")))


def recompute_log(panel: DataFrame) -> DataFrame:
    return panel.withColumn("ln_value", log_outcome("value"))
