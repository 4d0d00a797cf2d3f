"""Queries over the ratings matrix: dense ids, counts, shape and the tiling.

Each query takes a SparkSession and the folder holding the tables, reads
``rating_events`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.operators.indexing import encode_ratings as encode
from tilefactor.operators.indexing import index_ids
from tilefactor.operators.tiling import assign_blocks, per_update_rate, tile_summary, visiting_positions
from tilefactor.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_events")


def index_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense user index i: the number of distinct smaller user ids."""
    return index_ids(_events(spark, base_dir), "user_id", "i")


def index_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense title index j, numbered independently of users."""
    return index_ids(_events(spark, base_dir), "title_id", "j")


def ratings_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """N_i: rating rows per user (repeats included) with the user's dense index."""
    return index_ids(_events(spark, base_dir), "user_id", "i", "n_i")


def ratings_per_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """N_j: rating rows per title (repeats included) with the title's dense index."""
    return index_ids(_events(spark, base_dir), "title_id", "j", "n_j")


def _encoded(events: DataFrame, with_counts: bool = False) -> DataFrame:
    users = index_ids(events, "user_id", "i", "n_i" if with_counts else None)
    titles = index_ids(events, "title_id", "j", "n_j" if with_counts else None)
    return encode(events.select("user_id", "title_id", "rating"), users, titles)


def encode_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with its dense user and title indices; no row dropped or added."""
    return _encoded(_events(spark, base_dir)).select("user_id", "title_id", "i", "j", "rating")


def attach_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with N_i and N_j taken over the whole table."""
    return _encoded(_events(spark, base_dir), with_counts=True).select(
        "user_id", "title_id", "i", "j", "rating", "n_i", "n_j")


def matrix_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """m distinct users, n distinct titles, nnz rows and distinct cells, exactly.

    Exact distinct counts are computed as grouped aggregates (one shuffle each,
    with map-side combining), not as single-task sets.
    """
    events = _events(spark, base_dir)
    m = events.select("user_id").distinct().agg(F.count(F.lit(1)).alias("m"))
    n = events.select("title_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    cells = events.groupBy("user_id", "title_id").agg(F.count(F.lit(1)).alias("c")).agg(
        F.count(F.lit(1)).alias("cells"), F.sum("c").alias("nnz"))
    one = F.lit(1)
    return (m.withColumn("_k", one).join(n.withColumn("_k", one), "_k")
            .join(cells.withColumn("_k", one), "_k")
            .select("m", "n", F.coalesce("nnz", F.lit(0)).cast("long").alias("nnz"), "cells"))


def sum_duplicate_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (user, title) cell: the sum and number of its ratings."""
    return _events(spark, base_dir).groupBy("user_id", "title_id").agg(
        F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("n_rows"))


def assign_blocks_strata(spark: SparkSession, base_dir: str, d: int = 4) -> DataFrame:
    """Every rating row with its user block, title block and stratum for a d-by-d tiling."""
    return assign_blocks(_encoded(_events(spark, base_dir)), d).select(
        "user_id", "title_id", "i", "j", "rating", "block", "title_block", "stratum")


def block_alignment_summary(spark: SparkSession, base_dir: str, d: int = 4) -> DataFrame:
    """Ratings, users and titles handled by each (stratum, block) training task."""
    events = _events(spark, base_dir)
    users = index_ids(events, "user_id", "i")
    titles = index_ids(events, "title_id", "j")
    cells = encode(events.select("user_id", "title_id"), users, titles)
    return tile_summary(cells, users, titles, d)


def update_positions(spark: SparkSession, base_dir: str, d: int = 4, beta: float = 0.6) -> DataFrame:
    """Each rating's position p in its tile and its per-update rate in epochs 0 and 1."""
    events = _events(spark, base_dir)
    encoded = assign_blocks(_encoded(events), d)
    nnz = encoded.count()
    positioned = visiting_positions(encoded, d)
    return positioned.select(
        "user_id", "title_id", "rating", "stratum", "block", "p",
        per_update_rate(F.col("p"), 0, nnz, beta).alias("rate_0"),
        per_update_rate(F.col("p"), 1, nnz, beta).alias("rate_1"))


def tile_balance_report(spark: SparkSession, base_dir: str, d: int = 4) -> DataFrame:
    """Per (stratum, block) tile: ratings, the title with most ratings in it and how many.

    A tile is trained sequentially in one task, and its hottest title's updates form a
    chain that no batching can shorten, so these figures show whether d is large enough
    for the hottest tile to fit one task. Empty tiles are listed with zeros.
    """
    events = _events(spark, base_dir)
    cells = assign_blocks(_encoded(events), d)
    per_title = cells.groupBy("stratum", "block", "title_id").agg(F.count(F.lit(1)).alias("c"))
    per_tile = per_title.groupBy("stratum", "block").agg(
        F.sum("c").alias("n_ratings"),
        F.max(F.struct(F.col("c"), (-F.col("title_id")).alias("neg_id"))).alias("top"))
    grid = spark.range(d * d).select((F.col("id") / d).cast("int").alias("stratum"),
                                     F.pmod(F.col("id"), F.lit(d)).cast("int").alias("block"))
    return grid.join(per_tile, ["stratum", "block"], "left").select(
        "stratum", "block",
        F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        (-F.col("top.neg_id")).alias("hottest_title_id"),
        F.coalesce(F.col("top.c"), F.lit(0)).cast("long").alias("hottest_title_rows"))
