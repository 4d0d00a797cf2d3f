"""Exact top-n by inner product or cosine between two sets of factor vectors.

Every left vector (a user, or a title) must be compared with every right vector
(the catalog), but never as rows: the right side is cut into blocks of a
bounded, counted size; each block is shipped once to every executor as a
broadcast matrix, and each task multiplies its left vectors against it with
NumPy, keeping only the n best per left id. Exclusions (titles a user already
rated) travel with their left id through a cogroup keyed by a hash of that id.
Each group of some thousand left ids is a task of its own, so more users give more
tasks, not larger ones. Candidates from several right blocks are merged by a window
over at most n rows per block and left id.

Ties go to the smaller right id; a left id never gets a right id it excludes.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilefactor.config import ship_by_value, shuffle_partitions
from tilefactor.operators.numbering import sequence_numbers

ship_by_value(sys.modules[__name__])

RESULT_SCHEMA = "left_id bigint, right_id bigint, score double"
CHUNK_CELLS = 4_000_000
# Left ids that one task scores, with their exclusions.
GROUP_ROWS = 10_000


def matrix_of(table: pa.Table, column: str = "vec") -> np.ndarray:
    if table.num_rows == 0:
        return np.zeros((0, 0))
    lists = table.column(column)
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(table.num_rows, -1)


def best_of_chunk(scores: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray, n: int):
    """Rows (left_id, right_id, score) of the n best finite-scored columns per row.

    ``right_ids`` must be ascending, so a stable sort on the negated score breaks
    ties toward the smaller right id.
    """
    out_l, out_r, out_s = [], [], []
    r = scores.shape[1]
    for row in range(scores.shape[0]):
        s = scores[row]
        if r > 4 * n:
            kth = np.partition(s, r - n)[r - n]
            cand = np.nonzero(s >= kth)[0]
        else:
            cand = np.arange(r)
        cand = cand[s[cand] > -np.inf]
        order = cand[np.argsort(-s[cand], kind="stable")][:n]
        out_l.append(np.full(len(order), left_ids[row], dtype=np.int64))
        out_r.append(right_ids[order])
        out_s.append(s[order])
    if not out_l:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return np.concatenate(out_l), np.concatenate(out_r), np.concatenate(out_s)


def make_scorer(block, n: int, cosine: bool, exclude_self: bool):
    """Arrow function scoring one group of left vectors (and its exclusions) against a
    broadcast right block ``(ids ascending, matrix)``."""

    def score(left: pa.Table, excluded: pa.Table | None) -> pa.Table:
        right_ids, right = block.value
        ids = left.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        if len(ids) == 0 or len(right_ids) == 0:
            return pa.table({"left_id": pa.array([], pa.int64()), "right_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        mat = matrix_of(left)
        right_norm = np.sqrt((right * right).sum(axis=1)) if cosine else None
        left_norm = np.sqrt((mat * mat).sum(axis=1)) if cosine else None
        ex_rows = ex_cols = None
        if excluded is not None and excluded.num_rows:
            order = np.argsort(ids, kind="stable")
            ex_l = excluded.column("left_id").to_numpy(zero_copy_only=False).astype(np.int64)
            ex_r = excluded.column("right_id").to_numpy(zero_copy_only=False).astype(np.int64)
            pos_l = np.searchsorted(ids[order], ex_l)
            pos_r = np.searchsorted(right_ids, ex_r)
            keep = ((pos_l < len(ids)) & (pos_r < len(right_ids)))
            keep &= ids[order][np.minimum(pos_l, len(ids) - 1)] == ex_l
            keep &= right_ids[np.minimum(pos_r, len(right_ids) - 1)] == ex_r
            ex_rows, ex_cols = order[pos_l[keep]], pos_r[keep]
        chunk = max(1, CHUNK_CELLS // max(1, len(right_ids)))
        res_l, res_r, res_s = [], [], []
        for start in range(0, len(ids), chunk):
            stop = min(len(ids), start + chunk)
            s = mat[start:stop] @ right.T
            if cosine:
                s = s / (left_norm[start:stop, None] * right_norm[None, :])
            if ex_rows is not None:
                sel = (ex_rows >= start) & (ex_rows < stop)
                s[ex_rows[sel] - start, ex_cols[sel]] = -np.inf
            if exclude_self:
                pos = np.searchsorted(right_ids, ids[start:stop])
                hit = (pos < len(right_ids))
                hit &= right_ids[np.minimum(pos, len(right_ids) - 1)] == ids[start:stop]
                s[np.nonzero(hit)[0], pos[hit]] = -np.inf
            a, b, c = best_of_chunk(s, ids[start:stop], right_ids, n)
            res_l.append(a)
            res_r.append(b)
            res_s.append(c)
        return pa.table({"left_id": pa.array(np.concatenate(res_l), pa.int64()),
                         "right_id": pa.array(np.concatenate(res_r), pa.int64()),
                         "score": pa.array(np.concatenate(res_s), pa.float64())})

    return score


def in_groups(rows: DataFrame, id_col: str, groups: int) -> DataFrame:
    """Add ``g``, the group of each row's id, and put every group in a partition of its own."""
    group = F.pmod(F.xxhash64(id_col), F.lit(groups)).cast("int")
    return rows.withColumn("g", group).repartitionById(groups, "g")


def top_n(left: DataFrame, right: DataFrame, n: int, excluded: DataFrame | None = None,
          cosine: bool = False, exclude_self: bool = False,
          block_rows: int | None = None) -> DataFrame:
    """For each left ``(id, vec)``, the n right ``(id, vec)`` with the highest score.

    Returns ``(left_id, rank, right_id, score)`` with ranks 1..n. ``excluded``
    holds ``(left_id, right_id)`` pairs that must not be returned; they may repeat.
    """
    spark = left.sparkSession
    limit = block_rows or int(spark.conf.get("tilefactor.topk.blockRows", "200000"))
    right_rows = right.count()
    if right_rows == 0:
        return spark.createDataFrame([], "left_id bigint, rank int, right_id bigint, score double")
    blocks = max(1, math.ceil(right_rows / limit))
    groups = max(shuffle_partitions(spark), math.ceil(left.count() / GROUP_ROWS))
    keyed_left = in_groups(left.select("id", "vec"), "id", groups)
    keyed_ex = None if excluded is None else in_groups(excluded.select("left_id", "right_id"), "left_id", groups)
    if blocks > 1:
        right = sequence_numbers(right.select("id", "vec"), ["id"], name="_pos")
    partials = None
    for b in range(blocks):
        part = right if blocks == 1 else \
            right.where((F.col("_pos") >= b * limit) & (F.col("_pos") < (b + 1) * limit))
        # Each block holds at most ``limit`` rows (exact positions), so its broadcast size is bounded.
        table = part.select("id", "vec").orderBy("id").toArrow()
        ids = table.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        block = spark.sparkContext.broadcast((ids, matrix_of(table)))
        scorer = make_scorer(block, n, cosine, exclude_self)
        if keyed_ex is None:
            scored = keyed_left.groupBy("g").applyInArrow(
                lambda t: scorer(t, None), schema=RESULT_SCHEMA)
        else:
            scored = keyed_left.groupBy("g").cogroup(keyed_ex.groupBy("g")).applyInArrow(
                lambda l, r: scorer(l, r), schema=RESULT_SCHEMA)
        partials = scored if partials is None else partials.unionByName(scored)
    w = Window.partitionBy("left_id").orderBy(F.desc("score"), F.asc("right_id"))
    return (partials.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("left_id", F.col("rank").cast("int").alias("rank"), "right_id", "score"))
