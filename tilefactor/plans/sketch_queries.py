"""Approximate reports that stay cheap on the whole history and the hottest keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.functions.vectors import norm
from tilefactor.operators.sketches import approx_neighbours, heavy_hitters
from tilefactor.plans.stored_model import MODEL_K, stored_title_vectors
from tilefactor.sources.tables import read_table

# Base-2 logarithm of a sketch's slots; 14 keeps the relative standard deviation under 1%.
DISTINCT_SLOTS = 14
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_distinct_users_per_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per title from a mergeable HyperLogLog sketch per title.

    A sketch lists its users while they are few, so unpopular titles take little memory."""
    events = read_table(spark, base_dir, "rating_events")
    return events.groupBy("title_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", DISTINCT_SLOTS)).cast("double").alias("approx_users"))


def approx_rating_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile rating per title."""
    events = read_table(spark, base_dir, "rating_events")
    q = F.percentile_approx("rating", [0.5, 0.9], QUANTILE_ACCURACY)
    return events.groupBy("title_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "title_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_top_titles(spark: SparkSession, base_dir: str, share: float = 0.02) -> DataFrame:
    """Titles holding at least ``share`` of the rating rows, from Misra-Gries summaries.

    With 1000 counters an estimate is within N/2002 of the truth, so reporting
    estimated shares of at least ``share - 0.0025`` keeps every title above
    ``share`` and no title below ``share - 0.005``.
    """
    events = read_table(spark, base_dir, "rating_events")
    hits = heavy_hitters(events, "title_id", share - 0.0025, counters=1000)
    return hits.select(F.col("id").alias("title_id"), "est_rows", "est_share")


def approx_similar_titles(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Approximate ten nearest titles by cosine via random-hyperplane buckets."""
    titles = stored_title_vectors(spark, base_dir).where(norm(F.col("vec")) > 0) \
        .select(F.col("title_id").alias("id"), "vec")
    best = approx_neighbours(titles, MODEL_K, n)
    return best.select(F.col("left_id").alias("title_id"), "rank",
                       F.col("right_id").alias("other_title_id"), F.col("score").alias("cosine"))
