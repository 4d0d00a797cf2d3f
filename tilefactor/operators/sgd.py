"""One sub-epoch of distributed SGD: every tile of a stratum trains in parallel.

Within a tile the updates are inherently sequential (each rating reads the
vectors the previous one wrote), so a tile is the unit of work of one task. The
tile's ratings and the factor vectors of its users and titles are brought
together by a cogroup on the block number; both sides are placed with
``repartitionById`` so block b is exactly partition b and no block shares a task.
Ratings are sorted once, in many small tasks, and packed some thousands to a row. A
tile's task then trains one part of them after the other, so beside the packed
ratings and the vectors it only needs memory for one part.

Update rule for a rating v of user i and title j at learning rate eps::

    e   = v - w_i . h_j
    w_i = w_i + eps * (2e * h_j - 2 (lambda / N_i) * w_i)
    h_j = h_j + eps * (2e * w_i - 2 (lambda / N_j) * h_j)     (with the new w_i)

Ratings of a tile are visited in ascending (i, j, rating); position p in that
order feeds the per-update learning rate.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilefactor.config import ship_by_value
from tilefactor.operators.tiling import block_of

ship_by_value(sys.modules[__name__])

USER, TITLE = 0, 1
FACTOR_SCHEMA = "t tinyint, idx bigint, cnt bigint, vec array<double>"


class NonFiniteFactorError(FloatingPointError):
    """Training produced a NaN or infinite factor; the learning rate is too large."""


def sgd_tile(i: np.ndarray, j: np.ndarray, v: np.ndarray, w: list, h: list,
             reg_w: list, reg_h: list, rates) -> None:
    """Sequential SGD over one tile, updating the row lists ``w`` and ``h`` in place.

    ``i``/``j`` are row positions into ``w``/``h`` already in visiting order;
    ``reg_w``/``reg_h`` hold 2*lambda/N per row; ``rates`` is one float or one per update.
    """
    k = len(w[0]) if w else 0
    rng = range(k)
    per_update = not isinstance(rates, float)
    eps = rates
    for t, (a, b, value) in enumerate(zip(i.tolist(), j.tolist(), v.tolist())):
        if per_update:
            eps = rates[t]
        wa = w[a]
        hb = h[b]
        pred = 0.0
        for f in rng:
            pred += wa[f] * hb[f]
        e2 = 2 * (value - pred)
        rw = reg_w[a]
        rh = reg_h[b]
        nw = [wa[f] + eps * (e2 * hb[f] - rw * wa[f]) for f in rng]
        h[b] = [hb[f] + eps * (e2 * nw[f] - rh * hb[f]) for f in rng]
        w[a] = nw


# Updates that are Python numbers at a time, which take several times the memory of NumPy's.
LISTED = 1 << 16


def update_levels(i: np.ndarray, j: np.ndarray, n_users: int, n_titles: int) -> np.ndarray:
    """Level of each update: one more than the latest earlier update sharing its user or title.

    Updates of one level touch distinct users and distinct titles, and every update
    comes after all earlier updates it depends on, so applying the levels in order,
    each as one vectorized batch, gives exactly the sequential result.
    """
    last_user = [0] * n_users
    last_title = [0] * n_titles
    levels = np.zeros(len(i), np.int64)
    for lo in range(0, len(i), LISTED):
        some = []
        for a, b in zip(i[lo:lo + LISTED].tolist(), j[lo:lo + LISTED].tolist()):
            level = (last_user[a] if last_user[a] > last_title[b] else last_title[b]) + 1
            last_user[a] = level
            last_title[b] = level
            some.append(level)
        levels[lo:lo + LISTED] = some
    return levels


# One vectorized level costs about as much as this many updates of the scalar loop.
MIN_BATCH = 20


def _heavy(counts: np.ndarray, level_cost: int) -> np.ndarray:
    """The users or titles whose updates are cheaper one after the other than as levels.

    Taking the q most frequent ones out leaves q + 1 bands between them, each with about as
    many levels as its most frequent member has updates.
    """
    order = np.argsort(-counts, kind="stable")
    counts = counts[order].astype(np.float64)
    alone = np.concatenate([[0.0], np.cumsum(counts)])
    return np.sort(order[:np.argmin(alone + level_cost * np.arange(1, len(alone) + 1) * np.append(counts, 0.0))])


def _band(rows: np.ndarray, heavy: np.ndarray) -> np.ndarray:
    """1, 3, ... for the heavy rows in turn and the even numbers for what lies between them."""
    return np.searchsorted(heavy, rows, "left") + np.searchsorted(heavy, rows, "right")


def tile_levels(i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Levels as in ``update_levels``, but wide ones also in a tile with a blockbuster title.

    Ratings are visited by user, then title, so an update only waits for smaller titles of
    its user and smaller users of its title. All updates of smaller titles can therefore
    come before those of a larger title, and likewise for users. That allows a heavy title
    to be trained in one go, between the levels of the titles before and after it, where
    otherwise its long chain would hold up everything its users rated. If so many users or
    titles are heavy that hardly any updates lie between them, each update is a level.
    """
    levels = np.zeros(len(i), np.int64)
    if not len(i):
        return levels
    titles = _heavy(np.bincount(j), MIN_BATCH)
    users = _heavy(np.bincount(i), MIN_BATCH * (len(titles) + 1))
    part = _band(i, users) * (2 * len(titles) + 1) + _band(j, titles)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order])) + 1
    if len(cuts) * MIN_BATCH > len(i):
        return np.arange(1, len(i) + 1)
    done = 0
    for at in np.split(order, cuts):
        (_, a), (_, b) = (np.unique(side[at], return_inverse=True) for side in (i, j))
        some = update_levels(a, b, a.max() + 1, b.max() + 1) if a.max() and b.max() else np.arange(1, len(at) + 1)
        levels[at] = done + some
        done += some.max()
    return levels


def _apply_level(a, b, v, w, h, reg_w, reg_h, eps) -> None:
    """The updates of one level at once, with the scalar loop's operations in the same order."""
    wa, hb = w[a], h[b]
    pred = wa[:, 0] * hb[:, 0]
    for f in range(1, w.shape[1]):
        pred += wa[:, f] * hb[:, f]
    e2 = (2 * (v - pred))[:, None]
    nw = wa + eps * (e2 * hb - reg_w[a][:, None] * wa)
    h[b] = hb + eps * (e2 * nw - reg_h[b][:, None] * hb)
    w[a] = nw


def _apply_in_turn(a, b, v, w, h, reg_w, reg_h, rates) -> None:
    """Updates one after the other, on lists of only the vectors they touch."""
    users, a = np.unique(a, return_inverse=True)
    titles, b = np.unique(b, return_inverse=True)
    wl, hl = w[users].tolist(), h[titles].tolist()
    sgd_tile(a, b, v, wl, hl, reg_w[users].tolist(), reg_h[titles].tolist(), rates)
    w[users], h[titles] = wl, hl


def sgd_tile_batched(i: np.ndarray, j: np.ndarray, v: np.ndarray, w: np.ndarray, h: np.ndarray,
                     reg_w: np.ndarray, reg_h: np.ndarray, rates, levels: np.ndarray,
                     min_batch: int = MIN_BATCH) -> None:
    """The same updates as ``sgd_tile``, bit for bit, level by level.

    A level of at least ``min_batch`` updates is applied at once with NumPy. Runs of
    smaller levels, such as the chain of a blockbuster title, go through the scalar loop.
    """
    if not len(i):
        return
    order = np.argsort(levels, kind="stable")
    i, j, v = i[order], j[order], v[order]
    fixed = isinstance(rates, float)
    rates = rates if fixed else rates[order]
    starts = np.concatenate([[0], np.flatnonzero(np.diff(levels[order])) + 1])
    wide = np.diff(np.append(starts, len(i))) >= min_batch
    starts = starts[wide | np.concatenate([[True], wide[:-1]])]  # neighbouring small levels become one part
    ends = np.append(starts[1:], len(i))
    for lo, hi in zip(starts.tolist(), ends.tolist()):
        part = i[lo:hi], j[lo:hi], v[lo:hi], w, h, reg_w, reg_h
        if levels[order[lo]] == levels[order[hi - 1]] and hi - lo >= min_batch:
            _apply_level(*part, rates if fixed else rates[lo:hi, None])
        else:
            _apply_in_turn(*part, rates if fixed else rates[lo:hi].tolist())


def _vectors(table: pa.Table, k: int) -> np.ndarray:
    flat = pc.list_flatten(table.column("vec")).to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(-1, k)


def _list_column(values: np.ndarray, k: int) -> pa.Array:
    n = values.shape[0]
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), type=pa.float64()))


def _return_memory() -> None:
    """Give the system back what this Python worker no longer uses.

    Spark keeps its workers for later tasks, often more than one per core, and each would
    hold on to the most memory that any of its tasks took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.pythonapi, "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def _tidy(kernel):
    """The cogroup function, which returns its working memory at the end."""
    def run(ratings: pa.Table, factors: pa.Table) -> pa.Table:
        result = kernel(ratings, factors)
        _return_memory()
        return result
    return run


# Ratings that a task packs at a time.
PACKED_ROWS = 1 << 18


def _packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """The ratings of each tile as one row; they keep their order."""
    ratings = pa.Table.from_batches(batches).combine_chunks()
    block, stratum, *sides = (ratings.column(c).to_numpy() for c in ("block", "stratum", "i", "j", "rating"))
    order = np.lexsort((stratum, block))
    block, stratum = block[order], stratum[order]
    starts = np.concatenate([[0], np.flatnonzero(np.diff(block) | np.diff(stratum)) + 1])
    ends = pa.array(np.append(starts, len(order)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(block[starts]), pa.array(stratum[starts]),
         *(pa.ListArray.from_arrays(ends, pa.array(side[order])) for side in sides)],
        names=["block", "stratum", "i", "j", "rating"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.num_rows
        if held >= PACKED_ROWS:
            yield _packed(waiting)
            waiting, held = [], 0
    if held:
        yield _packed(waiting)
    waiting.clear()
    _return_memory()


def pack_tiles(tiled: DataFrame, m: int, parts: int, index_type: str = "bigint") -> DataFrame:
    """The ratings of every tile in visiting order, as rows of arrays ``i``, ``j`` and ``rating``.

    ``tiled`` holds (block, stratum, i, j, rating) with ``i`` below ``m``. Each of ``parts``
    tasks sorts the ratings of as many neighbouring users. ``piece`` ascends in visiting order.
    """
    columns = [F.col(c).cast(index_type).alias(c) if c in "ij" else F.col(c) for c in ("block", "stratum", "i", "j", "rating")]
    part = F.call_function("div", F.col("i") * F.lit(parts).cast("long"), F.lit(m).cast("long")).cast("int")
    return (tiled.select(columns).repartitionById(parts, part).sortWithinPartitions("i", "j", "rating")
            .mapInArrow(_pack, f"block int, stratum int, i array<{index_type}>, j array<{index_type}>, rating array<double>")
            .withColumn("piece", F.monotonically_increasing_id()))


# Ratings of a tile that are trained or scored at a time. Working on them takes about 400
# bytes each, and larger parts are not faster.
PART_ROWS = 1 << 16


def _parts(ratings: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """i, j and rating of a tile's packed ratings in visiting order, about ``PART_ROWS`` at a time.

    The ratings of one cell are never parted.
    """
    rows = []
    for batch in ratings.to_batches():
        sides = [batch.column(c) for c in ("i", "j", "rating")]
        rows += [(piece, [side.slice(r, 1).flatten().to_numpy() for side in sides])
                 for r, piece in enumerate(batch.column("piece").to_pylist())]
    rows.sort(key=lambda row: row[0])
    waiting, held = [], 0
    for at, (_, row) in enumerate(rows, 1):
        waiting.append(row)
        held += len(row[0])
        if held < PART_ROWS and at < len(rows):
            continue
        i, j, v = (np.concatenate(side) for side in zip(*waiting))
        cut = len(i)
        if at < len(rows):
            earlier = np.flatnonzero((i != i[-1]) | (j != j[-1]))
            cut = earlier[-1] + 1 if len(earlier) else 0
        if cut:
            yield i[:cut], j[:cut], v[:cut]
        waiting, held = [[i[cut:], j[cut:], v[cut:]]], 0


def _finder(factors: pa.Table):
    """Function that gives the distinct users or titles of some ratings as rows of ``factors``, and each rating's among them."""
    t = factors.column("t").to_numpy(zero_copy_only=False)
    idx = factors.column("idx").to_numpy(zero_copy_only=False)
    sides = []
    for side in (USER, TITLE):
        rows = np.flatnonzero(t == side)
        rows = rows[np.argsort(idx[rows], kind="stable")]
        sides.append((rows, idx[rows]))

    def find(side: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows, known = sides[side]
        distinct, number = np.unique(ids, return_inverse=True)
        return rows[np.searchsorted(known, distinct)], number

    return find


def make_kernel(k: int, lam: float, rate: float | None, epoch: int, nnz: int, beta: float,
                check_finite: bool = True):
    """Arrow cogroup function for one stratum.

    ``rate`` set: every update uses it (per-epoch schedule). ``rate`` None: update at
    position p uses (1000 + epoch*nnz + p)^(-beta) (per-update schedule). With
    ``check_finite`` the task fails as soon as a tile produces a NaN or infinite factor.
    """

    def kernel(ratings: pa.Table, factors: pa.Table) -> pa.Table:
        cnt = factors.column("cnt").to_numpy(zero_copy_only=False)
        vecs = _vectors(factors, k) if factors.num_rows else np.zeros((0, k))
        if ratings.num_rows:
            vecs, find, done = np.require(vecs, requirements="W"), _finder(factors), 0
            for i, j, v in _parts(ratings):
                (users, a), (titles, b) = find(USER, i), find(TITLE, j)
                reg_w = 2 * (lam / cnt[users].astype(np.float64))
                reg_h = 2 * (lam / cnt[titles].astype(np.float64))
                if rate is None:
                    rates = (1000.0 + epoch * nnz + np.arange(done, done + len(a), dtype=np.float64)) ** (-beta)
                else:
                    rates = float(rate)
                w, h = vecs[users], vecs[titles]
                sgd_tile_batched(a, b, v, w, h, reg_w, reg_h, rates, tile_levels(a, b))
                vecs[users], vecs[titles] = w, h
                done += len(a)
            if check_finite and not np.isfinite(vecs).all():
                raise NonFiniteFactorError(
                    f"a factor became NaN or infinite in epoch {epoch}; lower the learning rate")
        return pa.table({"t": factors.column("t").cast(pa.int8()), "idx": factors.column("idx"),
                         "cnt": factors.column("cnt"), "vec": _list_column(vecs, k)})

    return kernel


def make_loss_kernel(k: int, duplicates: str):
    """Arrow cogroup function that returns a tile's share of the loss (see ``scoring.cell_loss``)."""

    def kernel(ratings: pa.Table, factors: pa.Table) -> pa.Table:
        loss = 0.0
        if ratings.num_rows:
            vecs, find = _vectors(factors, k), _finder(factors)
            for i, j, v in _parts(ratings):
                times = 1.0
                if duplicates == "sum":  # a cell's ratings are neighbours in visiting order
                    first = np.flatnonzero(np.concatenate([[True], (np.diff(i) != 0) | (np.diff(j) != 0)]))
                    times = np.diff(np.append(first, len(i))).astype(np.float64)
                    i, j, v = i[first], j[first], np.add.reduceat(v, first)
                (users, a), (titles, b) = find(USER, i), find(TITLE, j)
                miss = v - np.einsum("rf,rf->r", vecs[users[a]], vecs[titles[b]])
                loss += float((times * miss * miss).sum())
        return pa.table({"loss": pa.array([loss], pa.float64())})

    return kernel


def keyed_factors(factors: DataFrame, d: int, stratum: int) -> DataFrame:
    """Give each vector the block whose tile it meets in ``stratum``, one partition per block.

    Users sit in block ``i mod d``; titles in block ``(j - stratum) mod d``, which is the
    row block their title block is paired with in that stratum.
    """
    key = F.when(F.col("t") == USER, block_of(F.col("idx"), d)) \
        .otherwise(block_of(F.col("idx") - F.lit(stratum), d))
    return factors.withColumn("block", key).repartitionById(d, "block")


def _meet(cells: DataFrame, factors: DataFrame, d: int, stratum: int, placed: bool):
    """The ratings of each tile of ``stratum`` together with its users' and titles' vectors."""
    ratings = cells.where(F.col("stratum") == stratum).select("block", "piece", "i", "j", "rating")
    if not placed:
        ratings = ratings.repartitionById(d, "block")
    keyed = keyed_factors(factors, d, stratum).select("block", "t", "idx", "cnt", "vec")
    return ratings.groupBy("block").cogroup(keyed.groupBy("block"))


def sgd_stratum(cells: DataFrame, factors: DataFrame, d: int, stratum: int, kernel,
                placed: bool = True) -> DataFrame:
    """Train every tile of ``stratum``; returns all factor rows, touched or not.

    ``cells`` is the result of ``pack_tiles``. When ``placed``, it is already
    partitioned with ``repartitionById(d, "block")`` and the ratings side needs no
    exchange; otherwise the stratum's ratings are placed by block here.
    """
    return _meet(cells, factors, d, stratum, placed).applyInArrow(_tidy(kernel), schema=FACTOR_SCHEMA)


def tile_losses(cells: DataFrame, factors: DataFrame, d: int, strata: Sequence[int], k: int,
                duplicates: str = "each", placed: bool = True) -> DataFrame:
    """The loss of every tile of the ``strata``, one row each, measured where the ratings are.

    As in training, only vectors move. A cell's ratings all lie in one tile, so both ways
    of counting ``duplicates`` need no exchange of ratings either.
    """
    kernel = make_loss_kernel(k, duplicates)
    return reduce(DataFrame.unionByName, (
        _meet(cells, factors, d, s, placed).applyInArrow(_tidy(kernel), "loss double")
        for s in strata))
