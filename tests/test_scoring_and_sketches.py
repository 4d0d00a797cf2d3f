"""Exact top-n against brute force, sketches against their stated error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tilefactor.functions.vectors import dot
from tilefactor.operators.indexing import lookup_join, table_bytes
from tilefactor.operators.sketches import approx_neighbours, heavy_hitters
from tilefactor.operators.topk import in_groups, top_n
from tilefactor.plans import sketch_queries


def brute_top_n(left, right, n, excluded=(), cosine=False, exclude_self=False):
    out = {}
    for lid, lv in left.items():
        scores = []
        for rid, rv in right.items():
            if (lid, rid) in excluded or (exclude_self and lid == rid):
                continue
            s = float(np.dot(lv, rv))
            if cosine:
                s /= float(np.linalg.norm(lv) * np.linalg.norm(rv))
            scores.append((-s, rid))
        out[lid] = [rid for _, rid in sorted(scores)[:n]]
    return out


def as_df(spark, vecs):
    return spark.createDataFrame([(k, [float(x) for x in v]) for k, v in vecs.items()],
                                 "id long, vec array<double>")


@pytest.mark.parametrize("block_rows", [None, 7])
def test_top_n_matches_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    users = {int(u): rng.integers(-2, 3, 3) for u in rng.choice(10 ** 9, 40, replace=False)}
    titles = {int(t): rng.integers(-2, 3, 3) for t in rng.choice(10 ** 6, 30, replace=False)}
    titles[-5] = np.array([0, 0, 0])
    excluded = {(u, t) for u in users for t in titles if rng.random() < 0.3}
    ex_df = spark.createDataFrame(sorted(excluded), "left_id long, right_id long")
    got = top_n(as_df(spark, users), as_df(spark, titles), 10, excluded=ex_df, block_rows=block_rows)
    rows = got.orderBy("left_id", "rank").collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r["left_id"], []).append(r["right_id"])
    assert by_user == brute_top_n(users, titles, 10, excluded)
    assert [r["rank"] for r in rows if r["left_id"] == rows[0]["left_id"]] == list(range(1, 11))


def test_each_group_of_users_is_a_task_of_its_own(spark):
    placed = in_groups(spark.range(2000), "id", 40).withColumn("task", F.spark_partition_id())
    groups = placed.groupBy("task").agg(F.count_distinct("g").alias("groups"), F.count("id").alias("users")).collect()
    assert len(groups) == 40 and {r.groups for r in groups} == {1}
    assert sum(r.users for r in groups) == 2000


def test_exclusions_may_repeat(spark):
    vectors = {t: np.array([float(t)]) for t in range(1, 5)}
    excluded = spark.createDataFrame([(2, 4), (2, 4), (2, 1)], "left_id long, right_id long")
    got = top_n(as_df(spark, {2: np.array([1.0])}), as_df(spark, vectors), 10, excluded=excluded)
    assert [r.right_id for r in got.orderBy("rank").collect()] == [3, 2]


def test_dot_products_agree_with_and_without_a_length(spark):
    rows = [([0.1, -2.0, 3.5], [1e-3, 7.0, -0.0]), ([1.0, float("nan"), 0.0], [0.0, 1.0, 2.0]), (None, [1.0, 2.0, 3.0])]
    df = spark.createDataFrame(rows, "a array<double>, b array<double>")
    for r in df.select(dot(df.a, df.b).alias("loop"), dot(df.a, df.b, 3).alias("terms")).collect():
        assert repr(r["loop"]) == repr(r["terms"])


def test_only_small_tables_are_broadcast(spark):
    big = spark.range(1000)
    wide = spark.range(100).select("id", F.array_repeat(F.lit(1.0), 500).alias("vec"))
    assert table_bytes(wide) == 100 * 8 * 502
    plan = lambda: lookup_join(big, wide, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan()
    spark.conf.set("tilefactor.broadcast.maxBytes", "400000")
    try:
        assert "strategy=broadcast" not in plan()
    finally:
        spark.conf.unset("tilefactor.broadcast.maxBytes")


def test_heavy_hitters_bounds(spark):
    # made up for the test: a skewed id column with one id holding a third of the rows
    rng = np.random.default_rng(1)
    ids = np.concatenate([np.full(20000, 17), rng.zipf(1.3, 40000) % 5000 + 100])
    df = spark.createDataFrame(pd.DataFrame({"title_id": ids.astype(np.int64)})).repartition(6)
    got = {r["id"]: r["est_rows"] for r in heavy_hitters(df, "title_id", 0.0175, 1000).collect()}
    exact = pd.Series(ids).value_counts()
    total = len(ids)
    for key, count in exact.items():
        if count >= 0.02 * total:
            assert key in got
        if key in got:
            assert abs(got[key] - count) <= 0.002 * total
    assert all(exact[k] >= 0.015 * total for k in got)


def test_approximate_reports_stay_within_bounds(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    events = pd.read_parquet(f"{base}/rating_events.parquet")
    exact_users = events.groupby("title_id").user_id.nunique()
    approx = {r["title_id"]: r["approx_users"]
              for r in sketch_queries.approx_distinct_users_per_title(spark, base).collect()}
    for title, n in exact_users.items():
        assert abs(approx[title] - n) <= max(0.05 * n, 2 if n < 40 else 0)
    q = sketch_queries.approx_rating_quantiles(spark, base).toPandas().set_index("title_id")
    for title, ratings in events.groupby("title_id").rating:
        values = np.sort(ratings.to_numpy())
        n = len(values)
        assert q.loc[title, "n"] == n
        for col, frac in (("p50", 0.5), ("p90", 0.9)):
            positions = np.nonzero(values == q.loc[title, col])[0] + 1
            assert len(positions) and np.min(np.abs(positions - frac * n)) <= 0.01 * n + 1
    top = sketch_queries.approx_top_titles(spark, base).toPandas()
    shares = events.title_id.value_counts() / len(events)
    assert set(shares[shares >= 0.02].index) <= set(top.title_id)
    assert (shares[top.title_id] >= 0.015).all()


@pytest.mark.parametrize("rows_per_task", [2000, 3])
def test_approximate_neighbours_find_near_copies(spark, rows_per_task):
    rng = np.random.default_rng(4)
    base = {t: rng.normal(size=6) for t in range(60)}
    twins = {1000 + t: v + rng.normal(scale=0.01, size=6) for t, v in base.items()}
    vecs = {**base, **twins}
    got = approx_neighbours(as_df(spark, vecs), 6, n=3, rows_per_task=rows_per_task) \
        .where(F.col("rank") == 1).collect()
    best = {r["left_id"]: r["right_id"] for r in got}
    found = sum(best.get(t) == 1000 + t for t in base)
    assert found >= 55
    assert all(r["left_id"] != r["right_id"] for r in got)
