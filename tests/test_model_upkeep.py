"""Fitted vectors, list quality and model refresh against plain calculations."""

import math

import numpy as np

from tilefactor.plans.model_upkeep import (complete_stored_model, fit_vectors, list_quality, recommendation_quality,
                                           refresh_served_model)


def test_fitted_vectors_solve_the_ridge_problem(spark):
    rng = np.random.default_rng(3)
    known = {t: rng.normal(size=3) for t in range(6)}
    rows = [(u, t, float(rng.integers(1, 6))) for u in (1, 2) for t in (0, 1, 2, 3, 3, 9)] + [(3, 9, 4.0)]
    found = fit_vectors(spark.createDataFrame(rows, "user_id long, title_id long, rating double"), "user_id",
                        spark.createDataFrame([(t, v.tolist()) for t, v in known.items()], "title_id long, vec array<double>"),
                        "title_id", 3, 0.1).collect()
    assert {r.id: r.n_samples for r in found} == {1: 5, 2: 5}
    for row in found:
        y = np.array([known[t] for u, t, _ in rows if u == row.id and t in known])
        r = np.array([v for u, t, v in rows if u == row.id and t in known])
        assert np.allclose(row.vec, np.linalg.solve(y.T @ y + 0.1 * np.eye(3), y.T @ r), atol=1e-9)


def test_list_quality(spark):
    lists = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10)], "user_id long, rank int, title_id long")
    liked = spark.createDataFrame([(1, 11), (1, 99), (2, 98)], "user_id long, title_id long")
    row = list_quality(lists, liked, "x").first()
    ideal = 1 + 1 / math.log2(3)
    assert (row.model, row.n_users) == ("x", 2)
    assert np.allclose([row.precision, row.recall, row.ndcg], [0.05, 0.25, (1 / math.log2(3)) / ideal / 2])
    empty = list_quality(lists, liked.where("false"), "x").first()
    assert (empty.n_users, empty.precision, empty.ndcg) == (0, None, None)


def test_jobs_on_tables(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    new = complete_stored_model(spark, base, f"{tmp_path}/model")
    stored = spark.read.parquet(f"{tmp_path}/model")
    assert new.count() > 0 and stored.count() == stored.select("side", "id").distinct().count() > new.count()
    quality = {r.model: r for r in recommendation_quality(spark, base).collect()}
    assert quality["factors"].n_users == quality["popular"].n_users > 0
    assert all(0 <= v <= 1 for r in quality.values() for v in (r.precision, r.recall, r.ndcg))
    rows = refresh_served_model(spark, base, f"{tmp_path}/served").collect()
    best = min(rows, key=lambda r: r.rmse)
    assert [r.model for r in rows if r.published] == [best.model]
    folder = spark.read.parquet(f"{tmp_path}/served/releases").first().folder
    assert spark.read.parquet(f"{tmp_path}/served/published/{folder}").count() > 0
    assert spark.read.parquet(f"{tmp_path}/served/quarantine/{folder}").where("reason is null").count() == 0
