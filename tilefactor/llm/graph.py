"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node around it: the larger ones, or the others."""
    flipped = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = edges.union(flipped) if larger else edges
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    tied = near.join(least, "a")
    out = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        out = tied.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is linked to: (node, label), for edges (a, b).

    Large stars and small stars take turns until nothing changes, in about log(nodes)
    rounds. Each round is joins and grouped minimums over the edges, checkpointed, so no
    component is ever gathered in one place. Nulls and loops are ignored.
    """
    edges = (edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return stars.union(edges.select("b", "b").distinct())
