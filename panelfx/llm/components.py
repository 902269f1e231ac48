"""Connected components of a graph given as a table of links.

Alternates two steps until the links stop changing: every node hands its larger
neighbours to its smallest one, then its smaller neighbours to the smallest.
Each step is a grouped minimum and a join, so no component is ever gathered in
one task, and a chain of any length shrinks in logarithmically many rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfx.llm.common import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Relink each node's larger (or smaller) neighbours to the smallest node around it."""
    if larger:
        around = links.union(links.select("b", "a"))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("centre"), F.least("a", "low").alias("low"))
    joined = around.join(low, around.a == low.centre)
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    new = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger:
        new = new.union(low.select("centre", "low"))
    return new.where("a <> b").distinct()


def connected_components(links: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Columns ``node`` and ``root`` (the smallest node reachable) for every linked node.

    ``links`` has two long columns ``a`` and ``b``.  Nodes without links do not
    appear.  A graph that has not settled after ``max_rounds`` is an error.
    """
    links = links.select("a", "b").where("a <> b").distinct()
    seen = None
    for _ in range(max_rounds):
        links = stored(_star(_star(links, larger=True), larger=False), "components")
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
