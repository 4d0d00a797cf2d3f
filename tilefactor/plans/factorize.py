"""Training jobs: DSGD fits on the event table, whole jobs from raw exports,
warm starts, resumable runs and held-out evaluation.

Every job reads whole tables; the ratings are the samples, repeats included.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.config import scratch_path
from tilefactor.functions.vectors import dot, md5_unit, seeded_vector
from tilefactor.operators.factors import pack_factors
from tilefactor.operators.indexing import index_ids, lookup_join
from tilefactor.plans.ingest import quarantine_table
from tilefactor.plans.training import FactorModel, PreparedRatings, fit, prepare_ratings
from tilefactor.sinks.csv_matrix import write_title_factors_csv, write_user_factors_csv
from tilefactor.sinks.loss_log import write_loss_log
from tilefactor.sources.ratings import detect_format, read_ratings
from tilefactor.sources import rating_lines as csv_lines
from tilefactor.sources import title_files as archive
from tilefactor.sources.tables import rating_samples, read_table


def _samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return rating_samples(read_table(spark, base_dir, "rating_events"))


def sgd_one_stratum(spark: SparkSession, base_dir: str, k: int = 4, d: int = 4, beta: float = 0.8,
                    lam: float = 0.1, seed: int = 42) -> DataFrame:
    """One sub-epoch: the tiles of stratum 0 train in parallel from the seeded vectors."""
    model = fit(_samples(spark, base_dir), k=k, d=d, epochs=1, beta=beta, lam=lam, seed=seed,
                schedule="epoch", check_finite=False, strata=[0])
    return model.vectors()


def fit_per_update(spark: SparkSession, base_dir: str, k: int = 4, d: int = 4, epochs: int = 2,
                   beta: float = 0.6, lam: float = 0.1, seed: int = 42) -> DataFrame:
    """DSGD with a learning rate that decays with every update."""
    return fit(_samples(spark, base_dir), k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
               schedule="update", check_finite=False).vectors()


def fit_per_epoch(spark: SparkSession, base_dir: str, k: int = 4, d: int = 4, epochs: int = 2,
                  beta: float = 0.8, lam: float = 0.1, seed: int = 42) -> DataFrame:
    """DSGD with one learning rate per epoch, (101 + epoch)^(-beta)."""
    return fit(_samples(spark, base_dir), k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
               schedule="epoch", check_finite=False).vectors()


def loss_curve(spark: SparkSession, base_dir: str, k: int = 4, d: int = 4, epochs: int = 3,
               beta: float = 0.8, lam: float = 0.1, seed: int = 42,
               schedule: str = "epoch") -> DataFrame:
    """Training loss at the start (epoch -1) and after every epoch, to watch convergence
    or divergence (per-epoch learning rate unless ``schedule`` says otherwise)."""
    model = fit(_samples(spark, base_dir), k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
                schedule=schedule, check_finite=False, track_loss=True)
    return model.loss_table()


def loss_curve_per_update(spark: SparkSession, base_dir: str, k: int = 4, d: int = 4,
                          epochs: int = 3, beta: float = 0.6, lam: float = 0.1,
                          seed: int = 42) -> DataFrame:
    """Training loss at the start and after every epoch of the per-update fit."""
    return loss_curve(spark, base_dir, k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
                      schedule="update")


def save_model(model: FactorModel, out_dir: str) -> None:
    """Factor tables with raw id, index and vector, plus the two index tables, as Parquet."""
    model.user_vectors().write.mode("overwrite").parquet(f"{out_dir}/user_factors")
    model.title_vectors().write.mode("overwrite").parquet(f"{out_dir}/title_factors")
    model.users.write.mode("overwrite").parquet(f"{out_dir}/user_index")
    model.titles.write.mode("overwrite").parquet(f"{out_dir}/title_index")


def write_dense_factors(model: FactorModel, out_dir: str) -> None:
    """W as m lines of k numbers and H as k lines of n numbers, headerless CSV."""
    w = model.factors.where(F.col("t") == 0).select("idx", "vec")
    h = model.factors.where(F.col("t") == 1).select("idx", "vec")
    write_user_factors_csv(w, model.k, f"{out_dir}/W.csv", indexed=True)
    write_title_factors_csv(h, model.k, f"{out_dir}/H.csv", indexed=True)


def saved_vectors(spark: SparkSession, out_dir: str) -> DataFrame:
    users = spark.read.parquet(f"{out_dir}/user_factors")
    titles = spark.read.parquet(f"{out_dir}/title_factors")
    return users.select(F.lit("W").alias("side"), F.col("user_id").alias("id"),
                        F.col("i").alias("idx"), "vec").unionByName(
        titles.select(F.lit("H").alias("side"), F.col("title_id").alias("id"),
                      F.col("j").alias("idx"), "vec"))


def factorize_ratings(ratings: DataFrame, out_dir: str, k: int, d: int, epochs: int, beta: float,
                      lam: float, seed: int = 42, schedule: str = "epoch",
                      track_loss: bool | str = False, state_dir: str | None = None) -> FactorModel:
    """The whole job on typed ratings: index, seed, train (failing on non-finite
    factors), then store the model tables and the dense CSV matrices under ``out_dir``."""
    model = fit(ratings, k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
                schedule=schedule, track_loss=track_loss, loss_duplicates="sum",
                state_dir=state_dir, check_finite=True)
    save_model(model, out_dir)
    write_dense_factors(model, out_dir)
    return model


def factorize(spark: SparkSession, input_path: str, w_path: str, h_path: str, k: int, d: int,
              epochs: int, beta: float, lam: float, seed: int = 42, schedule: str = "update",
              format: str = "auto", loss_dir: str | None = None) -> FactorModel:
    """The whole command-line job: read ratings (CSV files or a per-title folder), index,
    seed, train, and write W (m lines of k numbers) to ``w_path`` and H (k lines of n
    numbers) to ``h_path``; with ``loss_dir`` also the loss log ``<k>factors.txt``."""
    ratings = read_ratings(spark, input_path, format)
    model = fit(ratings, k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
                schedule=schedule, track_loss=loss_dir is not None, loss_duplicates="sum",
                check_finite=True)
    w = model.factors.where(F.col("t") == 0).select("idx", "vec")
    h = model.factors.where(F.col("t") == 1).select("idx", "vec")
    write_user_factors_csv(w, k, w_path, indexed=True)
    write_title_factors_csv(h, k, h_path, indexed=True)
    if loss_dir is not None:
        write_loss_log(spark, model.losses, model.losses[-1][1], loss_dir, k)
    return model


def factorize_lines(lines: DataFrame, out_dir: str, **params) -> FactorModel:
    """Whole job from raw CSV lines ``(file_name, line_no, line)``: invalid lines are
    quarantined, the valid ones train the model."""
    csv_lines.invalid_rating_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    ratings = csv_lines.parse_rating_lines(lines).select("user_id", "title_id", "rating")
    return factorize_ratings(ratings, out_dir, **params)


def factorize_files(files: DataFrame, out_dir: str, **params) -> FactorModel:
    """Whole job from per-title files ``(file_name, content)``: invalid files are
    quarantined, the ratings of the valid ones train the model."""
    quarantine_table(None, archive.invalid_title_files(files)) \
        .write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    ratings = archive.parse_title_files(files).select("user_id", "title_id", "rating")
    return factorize_ratings(ratings, out_dir, **params)


def factorize_text(spark: SparkSession, input_path: str, out_dir: str, format: str = "auto",
                   **params) -> FactorModel:
    """Whole job from text files (CSV exports or a per-title folder) that may hold bad input.

    Invalid lines or files are set aside under ``<out_dir>/quarantine`` with their origin and
    reason; the rest train the model, stored with its index tables under ``out_dir``.
    """
    if (detect_format(input_path) if format == "auto" else format) == "csv":
        return factorize_lines(csv_lines.read_rating_lines(spark, input_path), out_dir, **params)
    lines = archive.read_title_lines(spark, input_path)
    verdicts = archive.judge_title_lines(lines).checkpoint()
    quarantine_table(None, verdicts.where("reason is not null")).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    ratings = archive.parse_title_lines(lines, verdicts).select("user_id", "title_id", "rating")
    return factorize_ratings(ratings, out_dir, **params)


def factorize_events(spark: SparkSession, base_dir: str, schedule: str = "epoch", k: int = 4,
                     d: int = 4, epochs: int = 2, beta: float = 1.2, lam: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """Whole job on the event table with a chosen learning-rate schedule."""
    out_dir = scratch_path(spark, "factorize_events")
    factorize_ratings(_samples(spark, base_dir), out_dir, k=k, d=d, epochs=epochs, beta=beta,
                      lam=lam, seed=seed, schedule=schedule)
    return saved_vectors(spark, out_dir)


def factorize_with_loss_log(spark: SparkSession, base_dir: str, k: int = 4, d: int = 3,
                            epochs: int = 2, beta: float = 0.6, lam: float = 0.1,
                            seed: int = 42) -> DataFrame:
    """The per-update CSV job that also logs the training loss after every epoch and
    at the end to ``<k>factors.txt``; returns (epoch, loss) with a null epoch for the final."""
    out_dir = scratch_path(spark, "factorize_loss_log")
    model = factorize_lines(read_table(spark, base_dir, "rating_lines"), out_dir, k=k, d=d,
                            epochs=epochs, beta=beta, lam=lam, seed=seed, schedule="update",
                            track_loss=True)
    final = model.losses[-1][1]
    write_loss_log(spark, model.losses, final, out_dir, k)
    rows = [(e, loss) for e, loss in model.losses if e >= 0] + [(None, final)]
    return spark.createDataFrame(rows, "epoch int, loss double")


def factorize_warm_start(spark: SparkSession, base_dir: str, k: int = 10, d: int = 4,
                         epochs: int = 2, beta: float = 1.2, lam: float = 0.1,
                         seed: int = 42) -> DataFrame:
    """Continue training the stored model: usable stored vectors start warm, the rest seeded."""
    out_dir = scratch_path(spark, "factorize_warm")
    users = pack_factors(read_table(spark, base_dir, "user_factor_cells"), "user_id", k) \
        .where("usable").select("user_id", "vec")
    titles = pack_factors(read_table(spark, base_dir, "title_factor_cells"), "title_id", k) \
        .where("usable").select("title_id", "vec")
    model = fit(_samples(spark, base_dir), k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
                schedule="epoch", start_users=users, start_titles=titles, check_finite=True)
    save_model(model, out_dir)
    warm = model.warm
    vectors = saved_vectors(spark, out_dir)
    flags = warm.select(F.when(F.col("t") == 0, "W").otherwise("H").alias("side"), "idx", "warm")
    return vectors.join(flags, ["side", "idx"]).select("side", "id", "idx", "vec", "warm")


def factorize_resume_after_stop(spark: SparkSession, base_dir: str, state_dir: str | None = None,
                                schedule: str = "epoch", k: int = 4, d: int = 4, epochs: int = 3,
                                beta: float = 1.2, lam: float = 0.1, seed: int = 42) -> DataFrame:
    """The event-table job saving every epoch under ``state_dir``; started again with the
    same arguments, in this session or a later one, it resumes after the last saved epoch.

    By default the folder lies in ``spark.checkpoint.dir`` and is named after the input
    path and the parameters."""
    if state_dir is None:
        settings = repr((base_dir, schedule, k, d, epochs, beta, lam, seed))
        name = f"resumable-{hashlib.sha256(settings.encode()).hexdigest()[:16]}"
        shared = spark.conf.get("spark.checkpoint.dir", None)
        state_dir = f"{shared.rstrip('/')}/tilefactor/{name}" if shared else scratch_path(spark, name)
    factorize_ratings(_samples(spark, base_dir), f"{state_dir}/model", k=k, d=d, epochs=epochs,
                      beta=beta, lam=lam, seed=seed, schedule=schedule,
                      state_dir=f"{state_dir}/epochs")
    return saved_vectors(spark, f"{state_dir}/model")


# Held-out evaluation -------------------------------------------------------------------------

TEST_FRACTION = 0.1


def holdout_part(user_id, title_id):
    """'test' for about a tenth of the (user, title) cells, chosen by a hash of the cell."""
    h = md5_unit(F.concat(user_id.cast("string"), F.lit(":"), title_id.cast("string")))
    return F.when(h < F.lit(TEST_FRACTION), F.lit("test")).otherwise(F.lit("train"))


def split_ratings(events: DataFrame) -> DataFrame:
    return events.select("user_id", "title_id", "rating", "rated_at",
                         holdout_part(F.col("user_id"), F.col("title_id")).alias("part"))


def holdout_split(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deterministic train/test split by cell; writes the two tables."""
    out_dir = out_dir or scratch_path(spark, "holdout")
    split = split_ratings(read_table(spark, base_dir, "rating_events"))
    split.write.mode("overwrite").partitionBy("part").parquet(out_dir)
    return spark.read.parquet(out_dir).select("user_id", "title_id", "rating", "rated_at", "part")


def holdout_error(split: DataFrame, k: int, d: int, epochs: int, beta: float, lam: float,
                  seed: int = 42, prepared: PreparedRatings | None = None) -> dict:
    """Train per epoch on the 'train' rows and score the 'test' rows both of whose ids occur
    in training: n_test, n_scored and rmse."""
    train = split.where(F.col("part") == "train").select("user_id", "title_id", "rating")
    test = split.where(F.col("part") == "test").select("user_id", "title_id", "rating")
    model = fit(train, k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed, schedule="epoch",
                check_finite=False, prepared=prepared)
    u = model.user_vectors().select("user_id", F.col("vec").alias("w"))
    t = model.title_vectors().select("title_id", F.col("vec").alias("h"))
    scored = lookup_join(lookup_join(test, t, "title_id", "left"), u, "user_id", "left")
    ok = F.col("w").isNotNull() & F.col("h").isNotNull()
    resid = F.col("rating") - dot(F.col("w"), F.col("h"), k)
    row = scored.agg(F.count(F.lit(1)).alias("n_test"), F.count(F.when(ok, 1)).alias("n_scored"),
                     F.sqrt(F.avg(F.when(ok, resid * resid))).alias("rmse")).first()
    return row.asDict()


def holdout_rmse(spark: SparkSession, base_dir: str, k: int = 4, d: int = 4, epochs: int = 2,
                 beta: float = 1.2, lam: float = 0.1, seed: int = 42) -> DataFrame:
    """Root mean squared error on held-out ratings of a model trained on the rest."""
    split = split_ratings(read_table(spark, base_dir, "rating_events")).persist()
    res = holdout_error(split, k, d, epochs, beta, lam, seed)
    split.unpersist()
    return spark.createDataFrame([(res["n_test"], res["n_scored"], res["rmse"])],
                                 "n_test bigint, n_scored bigint, rmse double")


def hyperparameter_sweep(spark: SparkSession, base_dir: str, ks=(2, 4), lambdas=(0.01, 0.1, 1.0),
                         d: int = 4, epochs: int = 2, beta: float = 1.2, seed: int = 42) -> DataFrame:
    """Held-out error for every (k, lambda) of the grid; the lowest rmse is marked best."""
    split = split_ratings(read_table(spark, base_dir, "rating_events")).persist()
    # every grid point trains on the same rows: index and place them once
    prepared = prepare_ratings(split.where(F.col("part") == "train"), d)
    rows = []
    for k in ks:
        for lam in lambdas:
            res = holdout_error(split, k, d, epochs, beta, lam, seed, prepared)
            rows.append((k, float(lam), res["n_scored"], res["rmse"]))
    prepared.release()
    split.unpersist()

    def rank(r):
        failed = r[3] is None or math.isnan(r[3])
        return (failed, 0.0 if failed else r[3], r[0], r[1])
    best = min(rows, key=rank)
    return spark.createDataFrame([(*r, r is best) for r in rows],
                                 "k int, lambda double, n_scored bigint, rmse double, best boolean")


def global_mean_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of predicting the training mean for every held-out rating."""
    split = split_ratings(read_table(spark, base_dir, "rating_events"))
    mean = split.where(F.col("part") == "train").agg(F.avg("rating").alias("m")).first()["m"]
    test = split.where(F.col("part") == "test")
    dev = F.col("rating") - F.lit(mean)
    return test.agg(F.lit(mean).cast("double").alias("global_mean"),
                    F.count(F.lit(1)).alias("n_test"),
                    F.sqrt(F.avg(dev * dev)).alias("rmse"))


def planted_samples(events: DataFrame, k: int = 3, seed: int = 7) -> DataFrame:
    """One sample per distinct (user, title) cell: the dot product of the cell's seeded
    rank-k vectors, so a perfect rank-k model exists."""
    cells = events.select("user_id", "title_id").distinct()
    users = index_ids(cells, "user_id", "i")
    titles = index_ids(cells, "title_id", "j")
    u = users.select("user_id", seeded_vector(seed, "W", F.col("i"), k).alias("w"))
    t = titles.select("title_id", seeded_vector(seed, "H", F.col("j"), k).alias("h"))
    planted = lookup_join(lookup_join(cells, u, "user_id"), t, "title_id")
    return planted.select("user_id", "title_id", dot(F.col("w"), F.col("h"), k).alias("rating"))


def planted_lowrank_recovery(spark: SparkSession, base_dir: str, k: int = 3, d: int = 4,
                             epochs: int = 3, beta: float = 0.8, lam: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """Train on ratings planted from known rank-3 factors; the loss must fall."""
    samples = planted_samples(read_table(spark, base_dir, "rating_events"))
    model = fit(samples, k=k, d=d, epochs=epochs, beta=beta, lam=lam, seed=seed,
                schedule="epoch", track_loss=True, check_finite=False)
    return model.loss_table()
