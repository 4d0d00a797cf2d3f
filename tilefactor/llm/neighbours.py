"""Nearest vectors by cosine, searched in a kd-tree over a few stable projections."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilefactor.sources.tables import read_table

NEAREST = 5
#: projections; an even number, for which the chi-square distribution has a closed form
PROJECTIONS = 8
#: chance that a nearer vector would have come up before the search stops
CONFIDENCE = 0.97
LEAF = 64
#: vectors under one tree, and queries broadcast at a time
TREE = 32_768
QUERIES = 8192


def chi_square_quantile(chance: float, degrees: int) -> float:
    """Where the chi-square distribution with an even number of degrees reaches `chance`."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        rest = math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(degrees // 2))
        low, high = (x, high) if 1 - rest < chance else (low, x)
    return high


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each row with the query, each summed alone so that equal rows get equal values."""
    norms = np.sqrt((vectors * vectors).sum(1)) * np.sqrt((query * query).sum())
    return (vectors * query).sum(1) / norms


class ProjectionTree:
    """Vectors in the leaves of a kd-tree over Gaussian projections of their directions.

    The squared distance of two projections, over that of the vectors, is chi-square
    distributed. So once the next leaf is far enough, a nearer vector would most likely
    have been found, and the search stops.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, nearest: int, confidence: float):
        self.nearest, self.stop = nearest, chi_square_quantile(confidence, PROJECTIONS)
        ids, vectors = self._without_copies(ids, vectors, nearest + 1)
        self.axes = np.random.default_rng(11).normal(size=(vectors.shape[1], PROJECTIONS))
        points = vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True)) @ self.axes
        order, cuts = np.arange(len(ids)), [0, len(ids)]
        while max(np.diff(cuts)) > LEAF:
            for a, b in list(zip(cuts[:-1], cuts[1:], strict=True)):
                if b - a > LEAF:
                    part, middle = order[a:b], (b - a) // 2
                    axis = np.ptp(points[part], axis=0).argmax()
                    order[a:b] = part[np.argpartition(points[part, axis], middle)]
                    cuts.append(a + middle)
            cuts.sort()
        self.ids, self.vectors, points = ids[order], vectors[order], points[order]
        self.cuts = np.array(cuts)
        self.low = np.minimum.reduceat(points, self.cuts[:-1])
        self.high = np.maximum.reduceat(points, self.cuts[:-1])

    @staticmethod
    def _without_copies(ids: np.ndarray, vectors: np.ndarray, copies: int) -> tuple[np.ndarray, np.ndarray]:
        """Of equal vectors only the smallest ids can be among the nearest; the others are left out."""
        _, kind = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}")[:, 0],
                            return_inverse=True)
        order = np.lexsort((ids, kind))
        kind = kind[order]
        rank = np.arange(len(kind)) - np.searchsorted(kind, kind)
        keep = order[rank < copies]
        return ids[keep], vectors[keep]

    def search(self, own: int, query: np.ndarray) -> list[tuple[int, float]]:
        """The nearest ids but the query's own, and their cosines."""
        point = query / np.sqrt((query ** 2).sum()) @ self.axes
        gap = (np.maximum(np.maximum(self.low - point, point - self.high), 0) ** 2).sum(1)
        leaves = np.argsort(gap, kind="stable")
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        at, step = 0, 4
        while at < len(leaves):
            if len(ids) == self.nearest and gap[leaves[at]] > self.stop * max(0.0, 2 - 2 * scores[-1]) + 1e-12:
                break
            rows = np.concatenate([np.arange(self.cuts[k], self.cuts[k + 1]) for k in leaves[at:at + step]])
            rows = rows[self.ids[rows] != own]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, cosines(self.vectors[rows], query)])
            best = np.lexsort((ids, -scores))[:self.nearest]
            ids, scores = ids[best], scores[best]
            at, step = at + step, 2 * step
        return list(zip(ids.tolist(), scores.tolist(), strict=True))


def _matrices(ids: list[int], vectors: list[list[float]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by number of dimensions."""
    sizes = np.array([len(v) for v in vectors])
    return {int(n): (np.array(ids)[sizes == n], np.array([v for v in vectors if len(v) == n], np.float64))
            for n in set(sizes.tolist())}


def _search(queries, nearest: int, confidence: float):
    def search(ids: list[int], vectors: list[list[float]]) -> pa.RecordBatch:
        found = []
        for size, (own, rows) in _matrices(ids, vectors).items():
            asked = queries.value.get(size)
            if asked:
                tree = ProjectionTree(own, rows, nearest, confidence)
                found += [(int(q), *hit) for q, vector in zip(*asked, strict=True) for hit in tree.search(q, vector)]
        columns = zip(*found, strict=True) if found else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
            names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            vectors += batch.column(1).to_pylist()
            while len(ids) >= TREE:
                yield search(ids[:TREE], vectors[:TREE])
                ids, vectors = ids[TREE:], vectors[TREE:]
        if ids:
            yield search(ids, vectors)
    return run


def usable(vector) -> object:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def search_nearest(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST,
                   confidence: float = CONFIDENCE) -> DataFrame:
    """The `nearest` vectors by cosine of each query, all but its own; both have vec_id and embedding.

    Every task builds trees over its vectors and searches all queries in them, so vectors
    are never shuffled. Queries are broadcast in blocks of at most 8192; each block is a
    pass over the vectors. A task returns at most `nearest` rows a tree and query.

    Vectors without a direction (`usable`) or a vec_id take no part, and only those of the
    query's size are compared. Repeated rows may be found as often as they occur.
    Returns query_id, rank from 1, vec_id and score; ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    parts = [t.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
             .select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) for t in (vectors, queries)]
    rows = parts[0]
    asked = parts[1].dropDuplicates(["vec_id"])
    blocks = 1 + asked.count() * 5 // (4 * QUERIES)
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        known = _matrices(part.column(0).to_pylist(), part.column(1).to_pylist()) if part.num_rows else {}
        hits = rows.mapInArrow(_search(spark.sparkContext.broadcast(known), nearest, confidence),
                               "query_id long, vec_id long, score double")
        found = hits if found is None else found.union(hits)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return search_nearest(vectors, vectors.where("vec_id % 50 = 0"))
