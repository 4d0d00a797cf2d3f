"""Bounded-memory summaries: heavy hitters and approximate nearest neighbours.

Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al., "Mergeable
Summaries", PODS 2012): each task keeps at most ``counters`` ids, summaries are
summed by id, and the merged summary is cut back by subtracting its
(counters+1)-th largest count. Every estimate undercounts by at most
N / (counters + 1), whatever the order of the rows.

Approximate neighbours use random-hyperplane signatures (SimHash): vectors whose
signatures agree on all bits of some band land in the same bucket, and exact
cosines are computed only inside buckets, as matrix products in the task.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilefactor.config import ship_by_value
from tilefactor.operators.topk import CHUNK_CELLS, RESULT_SCHEMA, best_of_chunk, matrix_of

ship_by_value(sys.modules[__name__])


def _reduce(ids: np.ndarray, counts: np.ndarray, counters: int):
    if len(ids) <= counters:
        return ids, counts
    cut = np.partition(counts, len(counts) - counters - 1)[len(counts) - counters - 1]
    keep = counts > cut
    return ids[keep], counts[keep] - cut


def misra_gries_partition(counters: int):
    """mapInArrow function: one summary ``(id, count)`` of at most ``counters`` ids per task,
    and the task's number of rows under the id null."""

    def summarize(batches):
        ids = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        rows = 0
        for batch in batches:
            rows += batch.num_rows
            col = batch.column(0).drop_null().to_numpy(zero_copy_only=False)
            b_ids, b_counts = np.unique(col.astype(np.int64), return_counts=True)
            all_ids = np.concatenate([ids, b_ids])
            all_counts = np.concatenate([counts, b_counts])
            uniq, inv = np.unique(all_ids, return_inverse=True)
            summed = np.bincount(inv, weights=all_counts).astype(np.int64)
            ids, counts = _reduce(uniq, summed, counters)
        yield pa.RecordBatch.from_arrays([pa.array([*ids.tolist(), None], pa.int64()),
                                          pa.array([*counts.tolist(), rows], pa.int64())],
                                         names=["id", "count"])

    return summarize


def heavy_hitters(df: DataFrame, column: str, share: float, counters: int = 1000) -> DataFrame:
    """Ids whose estimated share of rows is at least ``share``: ``(id, est_rows, est_share)``.

    One pass over the rows; each task holds at most ``counters`` ids and the merge
    sees at most ``counters`` ids per task. With ``counters`` ≥ 1/(share margin),
    every id above ``share + margin`` is reported and none below ``share - margin``.
    """
    summaries = df.select(F.col(column).cast("long")).mapInArrow(
        misra_gries_partition(counters), "id bigint, count bigint")
    # checkpointed, so the rows are read only once
    summed = summaries.groupBy("id").agg(F.sum("count").alias("count")).checkpoint()
    total = summed.where("id is null").select(F.sum("count")).first()[0] or 0
    merged = summed.where("id is not null")
    # Cut the merged summary back to ``counters`` ids: the (counters+1)-th largest count is
    # found by a bounded top-k (each task keeps counters+1 rows), never by a global sort.
    top = merged.orderBy(F.desc("count")).limit(counters + 1).collect()
    cut = int(top[-1]["count"]) if len(top) > counters else 0
    est = merged.select("id", (F.col("count") - F.lit(cut)).alias("low")).where("low > 0")
    # The estimate undercounts by at most total / (counters + 1); report the midpoint.
    slack = total / (counters + 1)
    est = est.select("id", (F.col("low") + F.lit(slack / 2)).alias("est_rows"))
    return est.select("id", "est_rows", (F.col("est_rows") / F.lit(float(max(total, 1)))).alias(
        "est_share")).where(F.col("est_share") >= share)


def hyperplanes(k: int, bits: int, seed: int) -> np.ndarray:
    """Seeded Gaussian hyperplanes, shape (bits, k), the same on every machine."""
    rng = np.random.default_rng(seed)
    return rng.standard_normal((bits, k))


def signature_bands(vectors: DataFrame, k: int, bands: int, rows_per_band: int, seed: int) -> DataFrame:
    """``(id, vec, band, bucket)``: one row per vector and band, bucket = the band's sign bits."""
    planes = hyperplanes(k, bands * rows_per_band, seed).tolist()
    bit_cols = []
    for p in planes:
        proj = F.aggregate(F.zip_with(F.col("vec"), F.array(*[F.lit(x) for x in p]),
                                      lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        bit_cols.append(F.when(proj >= 0, F.lit(1)).otherwise(F.lit(0)))
    band_keys = []
    for b in range(bands):
        key = F.lit(0).cast("long")
        for r in range(rows_per_band):
            key = key * 2 + bit_cols[b * rows_per_band + r]
        band_keys.append(F.struct(F.lit(b).alias("band"), key.alias("bucket")))
    return vectors.select("id", "vec", F.explode(F.array(*band_keys)).alias("bb")).select(
        "id", "vec", "bb.band", "bb.bucket")


def approx_neighbours(vectors: DataFrame, k: int, n: int = 10, bands: int = 8,
                      rows_per_band: int = 6, seed: int = 20240101,
                      rows_per_task: int = 2000) -> DataFrame:
    """For each ``(id, vec)``, up to n others of highest cosine among its bucket mates.

    Buckets are scored with the exact top-n kernel (cosine, excluding self), so no
    candidate pair is materialized as a row. A crowded bucket is split: its members
    are dealt by a hash of their id into groups of about ``rows_per_task`` and each
    group is scored against the whole bucket, so a hot bucket spreads over many tasks.
    Candidates from several bands are merged by a window over at most n * bands rows
    per id.
    """
    banded = signature_bands(vectors, k, bands, rows_per_band, seed)
    # at most bands * 2^rows_per_band buckets: a bounded table, safe to broadcast
    sizes = banded.groupBy(F.col("band").alias("s_band"), F.col("bucket").alias("s_bucket")).agg(
        F.ceil(F.count(F.lit(1)) / F.lit(rows_per_task)).cast("int").alias("splits"))
    sized = banded.alias("m").join(
        F.broadcast(sizes.alias("s")),
        (F.col("m.band") == F.col("s.s_band")) & (F.col("m.bucket") == F.col("s.s_bucket")))
    left = sized.select(F.col("m.band").alias("band"), F.col("m.bucket").alias("bucket"),
                        F.pmod(F.xxhash64(F.col("m.id")), F.col("splits")).cast("int").alias("part"),
                        F.col("m.id").alias("id"), F.col("m.vec").alias("vec"))
    right = sized.select(F.col("m.band").alias("band"), F.col("m.bucket").alias("bucket"),
                         F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("part"),
                         F.col("m.id").alias("id"), F.col("m.vec").alias("vec"))

    def per_group(members: pa.Table, bucket: pa.Table) -> pa.Table:
        ids = members.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        all_ids = bucket.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        order = np.argsort(all_ids, kind="stable")
        all_ids = all_ids[order]
        others = matrix_of(bucket)[order]
        mat = matrix_of(members)
        other_norms = np.sqrt((others * others).sum(axis=1))
        norms = np.sqrt((mat * mat).sum(axis=1))
        res_l, res_r, res_s = [], [], []
        chunk = max(1, CHUNK_CELLS // max(1, len(all_ids)))
        for start in range(0, len(ids), chunk):
            stop = min(len(ids), start + chunk)
            s = (mat[start:stop] @ others.T) / (norms[start:stop, None] * other_norms[None, :])
            pos = np.searchsorted(all_ids, ids[start:stop])
            s[np.arange(stop - start), pos] = -np.inf
            a, b, c = best_of_chunk(s, ids[start:stop], all_ids, n)
            res_l.append(a)
            res_r.append(b)
            res_s.append(c)
        if not res_l:
            return pa.table({"left_id": pa.array([], pa.int64()), "right_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return pa.table({"left_id": pa.array(np.concatenate(res_l), pa.int64()),
                         "right_id": pa.array(np.concatenate(res_r), pa.int64()),
                         "score": pa.array(np.concatenate(res_s), pa.float64())})

    keys = ["band", "bucket", "part"]
    cands = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        per_group, schema=RESULT_SCHEMA)
    cands = cands.groupBy("left_id", "right_id").agg(F.max("score").alias("score"))
    w = Window.partitionBy("left_id").orderBy(F.desc("score"), F.asc("right_id"))
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("left_id", F.col("rank").cast("int").alias("rank"), "right_id", "score"))
