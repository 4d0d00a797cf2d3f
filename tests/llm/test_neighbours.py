"""Nearest vectors against a full comparison, on vectors made up for the test."""

import numpy as np

from tilefactor.llm.neighbours import nearest_vectors, search_nearest

SCHEMA = "vec_id long, embedding array<float>, rank int"


def plain(rows, queries, nearest=5):
    fine = [(k, np.array(v, np.float32).astype(float)) for k, v in rows if v is not None and k is not None
            and None not in v and np.isfinite(v).all() and np.any(np.array(v))]
    out = {}
    for q, a in fine:
        if q in queries:
            scores = [(-round(float((a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum())), 12), k) for k, b in fine if k != q]
            out[q] = [k for _, k in sorted(scores)[:nearest]]
    return out


def found(spark, rows, queries):
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    out = {}
    for r in search_nearest(frame, frame.where(frame.vec_id.isin(list(queries)))).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(out[r.query_id])
    return out


def test_ties_copies_and_odd_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(k, [1.0, 2.0, 3.0]) for k in range(300, 0, -1)] + [(400 + k, rng.normal(size=3).tolist()) for k in range(200)]
    rows += [(900, None), (901, [0.0, 0.0, 0.0]), (902, [1.0, None, 2.0]), (903, [1.0, float("nan"), 1.0]), (904, [float("inf"), 1.0, 1.0]),
             (None, [1.0, 2.0, 3.0])]
    assert found(spark, rows, {3, 900, 901, 902, 903, 904}) == {3: [1, 2, 4, 5, 6]}
    assert found(spark, rows[-8:], {598}) == {598: [599]}
    assert found(spark, [], {1}) == {}


def test_recall(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    truth = plain(rows, {k for k, _ in rows if k % 50 == 0})
    out = {}
    for r in nearest_vectors(spark, folder).collect():
        out.setdefault(r.query_id, set()).add(r.vec_id)
    assert np.mean([len(out[q] & set(ids)) / len(ids) for q, ids in truth.items()]) >= 0.9
