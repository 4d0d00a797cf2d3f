"""Keep a served model useful: fit missing vectors, measure its top lists, retrain and publish."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.config import scratch_path
from tilefactor.functions.vectors import dot
from tilefactor.operators.indexing import lookup_join
from tilefactor.operators.topk import top_n
from tilefactor.plans.event_reports import current_ratings, split_valid_events
from tilefactor.plans.factorize import holdout_part, split_ratings
from tilefactor.plans.stored_model import MODEL_K, stored_title_vectors, stored_user_vectors
from tilefactor.plans.training import fit
from tilefactor.sources.tables import read_table

LIST_LENGTH = 10
LIKED = 4


def _solve(k: int, lam: float):
    """Task that solves each row's k normal equations, given the upper half of their matrix."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(k)
        for batch in batches:
            if not batch.num_rows:
                continue
            halves, sides = (np.asarray(batch.column(c).flatten()).reshape(batch.num_rows, -1) for c in (2, 3))
            squares = np.zeros((batch.num_rows, k, k))
            squares[:, upper[0], upper[1]] = squares[:, upper[1], upper[0]] = halves
            vectors = np.linalg.solve(squares + lam * np.eye(k), sides[:, :, None])[:, :, 0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(list(vectors), pa.list_(pa.float64()))], names=["id", "n_samples", "vec"])
    return run


def fit_vectors(ratings: DataFrame, key: str, known: DataFrame, other: str, k: int, lam: float) -> DataFrame:
    """The best vector of each ``key`` while the vectors ``known (other, vec)`` stay as they are.

    It minimizes the squared error over the key's ratings plus ``lam`` times its squared
    length. Spark adds up products of components, combined before the shuffle, so a hot
    title costs no more than its share; only the small equations are solved in Python.
    Returns id, n_samples and vec for keys with a rating of a known ``other``.
    """
    y = [F.get("vec", F.lit(f)) for f in range(k)]
    samples = lookup_join(ratings.select(key, other, F.col("rating").cast("double").alias("rating")), known, other)
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    sums = samples.groupBy(F.col(key).alias("id")).agg(
        F.count(F.lit(1)).alias("n_samples"), *(F.sum(y[a] * y[b]).alias(f"s{a}_{b}") for a, b in pairs),
        *(F.sum(F.col("rating") * y[a]).alias(f"r{a}") for a in range(k)))
    return (sums.select("id", "n_samples", F.array(*(f"s{a}_{b}" for a, b in pairs)).alias("squares"),
                        F.array(*(f"r{a}" for a in range(k))).alias("sides"))
            .mapInArrow(_solve(k, lam), "id bigint, n_samples bigint, vec array<double>"))


def complete_stored_model(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          lam: float = 0.1) -> DataFrame:
    """Vectors for users and titles that were rated but are missing from the stored model.

    Writes the completed model (side, id, vec) to ``out_dir``: stored vectors as they are,
    and the new ones, which are also returned with their number of samples.
    """
    out_dir = out_dir or scratch_path(spark, "completed_model")
    ratings = read_table(spark, base_dir, "rating_events").select("user_id", "title_id", "rating")
    users, titles = stored_user_vectors(spark, base_dir), stored_title_vectors(spark, base_dir)
    new = (fit_vectors(ratings.join(users, "user_id", "left_anti"), "user_id", titles, "title_id", MODEL_K, lam)
           .select(F.lit("W").alias("side"), "*")
           .unionByName(fit_vectors(ratings.join(titles, "title_id", "left_anti"), "title_id", users, "user_id",
                                    MODEL_K, lam).select(F.lit("H").alias("side"), "*"))).checkpoint()
    stored = users.select(F.lit("W").alias("side"), F.col("user_id").alias("id"), "vec").unionByName(
        titles.select(F.lit("H").alias("side"), F.col("title_id").alias("id"), "vec"))
    stored.unionByName(new.drop("n_samples")).write.parquet(out_dir)
    return new


def list_quality(lists: DataFrame, liked: DataFrame, name: str) -> DataFrame:
    """One row: mean precision, recall and ndcg of top lists (user_id, rank, title_id).

    ``liked`` (user_id, title_id, distinct) tells which titles each user would pick.
    """
    gain = 1 / F.log2(F.col("rank") + 1.0)
    best = F.aggregate(F.sequence(F.lit(1), F.least(F.col("n_liked"), F.lit(LIST_LENGTH)).cast("int")),
                       F.lit(0.0), lambda total, rank: total + 1 / F.log2(rank + 1.0))
    per_user = (liked.join(lists, ["user_id", "title_id"], "left").groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_liked"), F.count("rank").alias("n_found"),
                     F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain")))
    return per_user.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("n_users"),
                        F.avg(F.col("n_found") / LIST_LENGTH).alias("precision"),
                        F.avg(F.col("n_found") / F.col("n_liked")).alias("recall"),
                        F.avg(F.col("gain") / best).alias("ndcg"))


def recommendation_quality(spark: SparkSession, base_dir: str, k: int = 4, d: int = 4, epochs: int = 2,
                           beta: float = 0.6, lam: float = 0.1, seed: int = 42) -> DataFrame:
    """How well top-ten lists find liked titles that training never saw: the model's lists
    beside lists of the most-rated titles."""
    split = split_ratings(read_table(spark, base_dir, "rating_events"))
    train = split.where("part = 'train'").select("user_id", "title_id", "rating")
    model = fit(train, k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed, schedule="update")
    liked = (split.where((F.col("part") == "test") & (F.col("rating") >= LIKED)).select("user_id", "title_id").distinct()
             .join(model.users, "user_id", "left_semi").join(model.titles, "title_id", "left_semi")
             .select("user_id", "title_id").checkpoint())
    readers = liked.select("user_id").distinct()
    seen = train.select(F.col("user_id").alias("left_id"), F.col("title_id").alias("right_id"))
    scorers = {
        "factors": (model.user_vectors().join(readers, "user_id", "left_semi").select(F.col("user_id").alias("id"), "vec"),
                    model.title_vectors().select(F.col("title_id").alias("id"), "vec")),
        "popular": (readers.select(F.col("user_id").alias("id"), F.array(F.lit(1.0)).alias("vec")),
                    model.titles.select(F.col("title_id").alias("id"), F.array(F.col("n_j").cast("double")).alias("vec"))),
    }
    rows = [list_quality(top_n(left, right, LIST_LENGTH, excluded=seen).select(
        F.col("left_id").alias("user_id"), "rank", F.col("right_id").alias("title_id")), liked, name)
        for name, (left, right) in scorers.items()]
    return rows[0].unionByName(rows[1])


def refresh_served_model(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = MODEL_K,
                         d: int = 4, epochs: int = 3, beta: float = 0.6, lam: float = 0.1, seed: int = 42) -> DataFrame:
    """Retrain on clean current ratings and publish the candidate if it beats the stored model.

    Both are measured on the same held-out pairs. Failing events go to
    ``<out_dir>/quarantine`` with their reason. Every run writes its winner (side, id, vec)
    to a new folder below ``<out_dir>/published`` and only then adds that folder's name to
    ``<out_dir>/releases``, so readers of the last release never see half a model.
    """
    out_dir = out_dir or scratch_path(spark, "served_model")
    run = scratch_path(spark, "refresh").rsplit("/", 1)[1]
    split_valid_events(read_table(spark, base_dir, "rating_events"), f"{out_dir}/quarantine/{run}", f"{out_dir}/clean/{run}")
    samples = current_ratings(spark.read.parquet(f"{out_dir}/clean/{run}")).select(
        "user_id", "title_id", "rating", holdout_part(F.col("user_id"), F.col("title_id")).alias("part")).checkpoint()
    model = fit(samples.where("part = 'train'"), k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
                schedule="update", check_finite=True)
    vectors = {"candidate": (model.user_vectors().select("user_id", "vec"), model.title_vectors().select("title_id", "vec")),
               "stored": (stored_user_vectors(spark, base_dir), stored_title_vectors(spark, base_dir))}
    scored = samples.where("part = 'test'")
    for name, (users, titles) in vectors.items():
        scored = lookup_join(scored, users.withColumnRenamed("vec", f"{name}_w"), "user_id")
        scored = lookup_join(scored, titles.withColumnRenamed("vec", f"{name}_h"), "title_id")
    error = lambda name: F.col("rating") - dot(F.col(f"{name}_w"), F.col(f"{name}_h"), k)
    found = scored.agg(F.count(F.lit(1)).alias("n"), *(F.sqrt(F.avg(error(m) * error(m))).alias(m) for m in vectors)).first()
    better = "candidate" if found["n"] and found["candidate"] < found["stored"] else "stored"
    users, titles = vectors[better]
    (users.select(F.lit("W").alias("side"), F.col("user_id").alias("id"), "vec")
     .unionByName(titles.select(F.lit("H").alias("side"), F.col("title_id").alias("id"), "vec"))
     .write.parquet(f"{out_dir}/published/{run}"))
    (spark.createDataFrame([(run,)], "folder string").withColumn("released_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{out_dir}/releases"))
    return spark.createDataFrame([(m, found["n"], found[m], m == better) for m in vectors],
                                 "model string, n_scored bigint, rmse double, published boolean")
