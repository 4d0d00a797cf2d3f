"""Queries over a stored factor model kept in coordinate form.

The model's user factors live in ``user_factor_cells (user_id, f, value)`` and
its title factors in ``title_factor_cells (f, title_id, value)`` (the title is
the second coordinate, as in a k-by-n matrix). Only *usable* vectors, those
without conflicting cells and with finite components, score anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.config import scratch_path
from tilefactor.functions.time import utc_date
from tilefactor.operators.factors import (factor_problems, init_factors as seed_vectors,
                                          pack_factors, unpack_factors)
from tilefactor.operators.indexing import index_ids
from tilefactor.functions.vectors import norm
from tilefactor.operators import scoring
from tilefactor.operators.topk import top_n
from tilefactor.sinks.csv_matrix import (read_dense_csv, write_title_factors_csv,
                                         write_user_factors_csv)
from tilefactor.sources.tables import read_table

MODEL_K = 10


def user_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_factor_cells")


def title_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "title_factor_cells")


def stored_user_vectors(spark: SparkSession, base_dir: str, k: int = MODEL_K) -> DataFrame:
    """(user_id, vec) of the usable stored user vectors."""
    return pack_factors(user_cells(spark, base_dir), "user_id", k).where("usable").select("user_id", "vec")


def stored_title_vectors(spark: SparkSession, base_dir: str, k: int = MODEL_K) -> DataFrame:
    """(title_id, vec) of the usable stored title vectors."""
    return pack_factors(title_cells(spark, base_dir), "title_id", k).where("usable").select("title_id", "vec")


def pack_user_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One length-k vector per stored user; missing components are zero."""
    return pack_factors(user_cells(spark, base_dir), "user_id", MODEL_K)


def pack_title_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """One length-k vector per stored title; missing components are zero."""
    return pack_factors(title_cells(spark, base_dir), "title_id", MODEL_K)


def unpack_user_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed user vectors back to (user_id, f, value) cells."""
    return unpack_factors(pack_user_factors(spark, base_dir), "user_id")


def unpack_title_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packed title vectors back to (f, title_id, value) cells."""
    return unpack_factors(pack_title_factors(spark, base_dir), "title_id").select("f", "title_id", "value")


def init_factors(spark: SparkSession, base_dir: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Seeded start vectors for every distinct user and title of the event table."""
    events = read_table(spark, base_dir, "rating_events")
    users = seed_vectors(index_ids(events, "user_id", "i"), "i", "W", k, seed)
    titles = seed_vectors(index_ids(events, "title_id", "j"), "j", "H", k, seed)
    return users.select(F.lit("W").alias("side"), F.col("user_id").alias("id"),
                        F.col("i").alias("idx"), "vec").unionByName(
        titles.select(F.lit("H").alias("side"), F.col("title_id").alias("id"),
                      F.col("j").alias("idx"), "vec"))


def _model(spark: SparkSession, base_dir: str):
    return stored_user_vectors(spark, base_dir), stored_title_vectors(spark, base_dir)


def predict_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction and residual for every rating row the stored model can score."""
    events = read_table(spark, base_dir, "rating_events").select("user_id", "title_id", "rating")
    return scoring.predict_observed(events, *_model(spark, base_dir), k=MODEL_K)


def squared_loss_each(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of squared residuals, one term per rating row, with rows scored and skipped."""
    events = read_table(spark, base_dir, "rating_events").select("user_id", "title_id", "rating")
    return scoring.squared_loss_each(events, *_model(spark, base_dir), k=MODEL_K)


def squared_loss_summed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loss with repeated ratings of a cell summed first, the term counted per occurrence."""
    events = read_table(spark, base_dir, "rating_events").select("user_id", "title_id", "rating")
    return scoring.squared_loss_summed(events, *_model(spark, base_dir), k=MODEL_K)


def loss_by_title(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-title reconstruction error of the stored model."""
    events = read_table(spark, base_dir, "rating_events").select("user_id", "title_id", "rating")
    return scoring.loss_by(events, *_model(spark, base_dir), "title_id", k=MODEL_K)


def loss_by_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user reconstruction error of the stored model."""
    events = read_table(spark, base_dir, "rating_events").select("user_id", "title_id", "rating")
    return scoring.loss_by(events, *_model(spark, base_dir), "user_id", k=MODEL_K)


def factor_health_check(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Users and titles whose stored cells are missing, repeated, conflicting, out of range
    or not finite; the problem list is written as a table and read back."""
    users = factor_problems(user_cells(spark, base_dir), "user_id", MODEL_K).select(
        F.lit("W").alias("side"), F.col("user_id").alias("id"), "*").drop("user_id")
    titles = factor_problems(title_cells(spark, base_dir), "title_id", MODEL_K).select(
        F.lit("H").alias("side"), F.col("title_id").alias("id"), "*").drop("title_id")
    problems = users.unionByName(titles).where(
        (F.col("n_missing") > 0) | (F.col("n_out_of_range") > 0) | (F.col("n_repeated") > 0)
        | F.col("conflict") | (F.col("n_non_finite") > 0))
    out_path = out_path or scratch_path(spark, "factor_problems")
    problems.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def export_user_factors_csv(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the stored user factors as a dense m-by-k CSV and return it read back."""
    packed = pack_user_factors(spark, base_dir)
    out_path = out_path or scratch_path(spark, "user_factors_csv")
    write_user_factors_csv(packed.select(F.col("user_id").alias("id"), "vec"), MODEL_K, out_path)
    return read_dense_csv(spark, out_path)


def export_title_factors_csv(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the stored title factors as a dense k-by-n CSV and return it read back."""
    packed = pack_title_factors(spark, base_dir)
    out_path = out_path or scratch_path(spark, "title_factors_csv")
    write_title_factors_csv(packed.select(F.col("title_id").alias("id"), "vec"), MODEL_K, out_path)
    return read_dense_csv(spark, out_path)


def score_request_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every scoring request answered with a prediction or the reason it has none."""
    requests = read_table(spark, base_dir, "score_requests")
    return scoring.score_requests(requests, *_model(spark, base_dir), k=MODEL_K).select(
        "request_id", "user_id", "title_id", "prediction", "status")


def cold_start_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request day: requests scored and failed for a new user, title or both."""
    requests = read_table(spark, base_dir, "score_requests")
    answered = scoring.score_requests(requests, *_model(spark, base_dir), k=MODEL_K)
    status = F.col("status")
    return answered.groupBy(utc_date(F.col("requested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(status == "scored", 1)).alias("n_scored"),
        F.count(F.when(status == "no_user", 1)).alias("n_no_user"),
        F.count(F.when(status == "no_title", 1)).alias("n_no_title"),
        F.count(F.when(status == "no_both", 1)).alias("n_no_both"))


def top_n_recommendations(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For every user with a usable vector, the n unrated titles it predicts highest."""
    users, titles = _model(spark, base_dir)
    rated = read_table(spark, base_dir, "rating_events").select(
        F.col("user_id").alias("left_id"), F.col("title_id").alias("right_id"))
    best = top_n(users.select(F.col("user_id").alias("id"), "vec"),
                 titles.select(F.col("title_id").alias("id"), "vec"), n, excluded=rated)
    return best.select(F.col("left_id").alias("user_id"), "rank",
                       F.col("right_id").alias("title_id"), "score")


def similar_titles(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For every title with a usable, non-zero vector, the n other titles of highest cosine."""
    titles = stored_title_vectors(spark, base_dir).where(norm(F.col("vec")) > 0) \
        .select(F.col("title_id").alias("id"), "vec")
    best = top_n(titles, titles, n, cosine=True, exclude_self=True)
    return best.select(F.col("left_id").alias("title_id"), "rank",
                       F.col("right_id").alias("other_title_id"), F.col("score").alias("cosine"))
