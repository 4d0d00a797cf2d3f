"""Conflict-free tiling of the ratings matrix for parallel SGD.

With d blocks, user index i belongs to block ``i mod d`` and title index j to title
block ``j mod d``. Stratum ``s = (j - i) mod d`` collects the d tiles
(block b, title block (b + s) mod d); the tiles of one stratum share no user and no
title, so they can be trained in parallel without conflicts, and the d strata
together cover every rating exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilefactor.operators.numbering import sequence_numbers


def block_of(index: Column, d: int) -> Column:
    return F.pmod(index, F.lit(d)).cast("int")


def stratum_of(i: Column, j: Column, d: int) -> Column:
    return F.pmod(j - i, F.lit(d)).cast("int")


def assign_blocks(cells: DataFrame, d: int) -> DataFrame:
    """Add ``block``, ``title_block`` and ``stratum`` to rows carrying dense i and j."""
    if d < 1:
        raise ValueError("d must be at least 1")
    return (cells.withColumn("block", block_of(F.col("i"), d))
            .withColumn("title_block", block_of(F.col("j"), d))
            .withColumn("stratum", stratum_of(F.col("i"), F.col("j"), d)))


def visiting_positions(cells: DataFrame, d: int) -> DataFrame:
    """Add ``p``: the position of each rating in its tile's visiting order (i, j, rating).

    Hot tiles (a blockbuster title lands in one tile per stratum) are numbered
    across many tasks by ``sequence_numbers``.
    """
    tiled = cells if "stratum" in cells.columns else assign_blocks(cells, d)
    return sequence_numbers(tiled, ["i", "j", "rating"], ["stratum", "block"], name="p")


def per_update_rate(p: Column, epoch: int, nnz: int, beta: float) -> Column:
    """Learning rate that decays with every update: (1000 + epoch*nnz + p)^(-beta)."""
    return F.pow(F.lit(1000.0 + epoch * nnz) + p.cast("double"), F.lit(-beta))


def per_epoch_rate(epoch: int, beta: float) -> float:
    """Learning rate shared by every update of an epoch: (101 + epoch)^(-beta)."""
    return float((101.0 + epoch) ** (-beta))


def tile_summary(cells: DataFrame, users: DataFrame, titles: DataFrame, d: int) -> DataFrame:
    """Ratings, users and titles that meet in each (stratum, block) tile, empty tiles included.

    ``users``/``titles`` carry the dense indices ``i``/``j``. Every aggregate is
    grouped by a tile or block number, so at most d*d rows are produced.
    """
    spark = cells.sparkSession
    grid = spark.range(d * d).select((F.col("id") / d).cast("int").alias("stratum"),
                                     F.pmod(F.col("id"), F.lit(d)).cast("int").alias("block"))
    rated = (assign_blocks(cells.select("i", "j"), d)
             .groupBy("stratum", "block").agg(F.count(F.lit(1)).alias("n_ratings")))
    user_blocks = (users.select(block_of(F.col("i"), d).alias("block"))
                   .groupBy("block").agg(F.count(F.lit(1)).alias("n_users")))
    title_blocks = (titles.select(block_of(F.col("j"), d).alias("title_block"))
                    .groupBy("title_block").agg(F.count(F.lit(1)).alias("n_titles")))
    return (grid.join(rated, ["stratum", "block"], "left")
            .join(user_blocks, "block", "left")
            .withColumn("title_block", F.pmod(F.col("block") + F.col("stratum"), F.lit(d)).cast("int"))
            .join(title_blocks, "title_block", "left")
            .select("stratum", "block",
                    F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
                    F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
                    F.coalesce("n_titles", F.lit(0)).cast("long").alias("n_titles")))
