"""Random permutations of a label across units, as Spark jobs.

Randomization inference reassigns treatment labels across units: in every draw
the labels are shuffled among the units, so each label keeps exactly as many
units as it has in the data.  A draw is a permutation: sort the units by a
random key and hand out the labels in sorted-label order along that ranking.

No draw is ranked in one task.  The key is a 64-bit hash of (unit, draw, seed),
uniform over its range, so its top bits (an arithmetic shift, which keeps the
signed order of the key) split every draw into ordered buckets of about equal
size without looking at the data.  Each unit's rank is the count of units
in earlier buckets of its draw (a small per-bucket count table, cumulated with a
window over buckets) plus its position within its own bucket.  Ties of the hash
are broken by the unit itself, so draws are reproducible for a given seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Units per hash bucket aimed at when splitting one draw's ranking.
BUCKET_TARGET_ROWS = 20_000
# Most hash bits used for buckets (2**16 buckets per draw).
MAX_BUCKET_BITS = 16
# Most distinct labels handed out by one permutation (labels become a CASE expression).
MAX_LABELS = 1_000


def bucket_bits(n_units: int) -> int:
    """Hash bits that split ``n_units`` into buckets of about ``BUCKET_TARGET_ROWS``."""
    need = math.ceil(math.log2(max(n_units, 1) / BUCKET_TARGET_ROWS)) if n_units > BUCKET_TARGET_ROWS else 1
    return max(1, min(MAX_BUCKET_BITS, need))


def _label_by_rank(rank: Column, counts: list[tuple[object, int]]) -> Column:
    """The label of position ``rank`` when labels are laid out in the given order and counts."""
    expr, acc = None, 0
    for label, n in counts:
        acc += n
        cond = rank < F.lit(acc)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def random_order(units: DataFrame, unit: str, n_units: int, draws: int, seed: int, draw_col: str = "draw") -> DataFrame:
    """``(draw_col, unit, rank)`` for draws ``1..draws``: the ``n_units`` units in a random order each, ranked from 0."""
    bits = bucket_bits(n_units)
    keyed = (units.select(F.col(unit), F.explode(F.sequence(F.lit(1), F.lit(draws))).alias(draw_col))
             .withColumn("_key", F.xxhash64(F.col(unit), F.col(draw_col), F.lit(seed)))
             .withColumn("_bucket", F.shiftright(F.col("_key"), 64 - bits).cast("int")))
    sizes = keyed.groupBy(draw_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(draw_col).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(draw_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(draw_col, "_bucket").orderBy("_key", unit)
    ranked = (keyed.withColumn("_pos", F.row_number().over(within) - 1)
              .join(offsets, [draw_col, "_bucket"]))
    return ranked.select(F.col(draw_col), F.col(unit), (F.col("_offset") + F.col("_pos")).alias("rank"))


def permute_labels(units: DataFrame, unit: str, label: str, draws: int, seed: int,
                   draw_col: str = "draw") -> DataFrame:
    """``(draw_col, unit, label)`` for draws ``1..draws``: the units' labels shuffled among them.

    ``units`` holds one row per unit (a unit listed twice is an error the caller
    must rule out).  Null labels take part like any other label.  Every draw keeps
    each label's count exactly.
    """
    counts = [(r[label], int(r["n"])) for r in
              units.groupBy(label).agg(F.count(F.lit(1)).alias("n")).orderBy(F.col(label).asc_nulls_first())
              .limit(MAX_LABELS + 1).collect()]
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} distinct values of {label!r}; not a label to permute")
    n_units = sum(n for _, n in counts)
    order = random_order(units, unit, n_units, draws, seed, draw_col)
    return order.select(F.col(draw_col), F.col(unit), _label_by_rank(F.col("rank"), counts).alias(label))
