"""Distributed SGD matrix factorization (DSGD) over conflict-free tiles.

``fit`` takes a ratings DataFrame ``(user_id, title_id, rating)`` where every row
is one training sample (repeats included) and learns k-dimensional vectors for
users (W) and titles (H) so that ``rating ~ w_user . h_title`` on observed cells,
with an L2 penalty spread over each vector's ratings.

Plan per run:

* ids are indexed densely and counted once, in one pass (``index_ratings``);
* ratings are encoded, labelled with block and stratum, sorted into visiting order,
  packed some thousands to a row, placed with ``repartitionById(d, block)`` and cached;
* each epoch runs the d strata in order; a stratum step moves only factor
  vectors (never ratings) and trains each tile in one task;
* after each epoch the factor table is checkpointed to the shared checkpoint
  folder (or saved under ``state_dir`` for resumable runs), which cuts lineage so
  a lost executor recomputes at most one epoch.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilefactor.config import broadcast_byte_limit, scratch_path
from tilefactor.functions.vectors import seeded_vector
from tilefactor.operators.numbering import sequence_numbers
from tilefactor.operators.scoring import DUPLICATES, cell_loss
from tilefactor.operators.sgd import TITLE, USER, make_kernel, pack_tiles, sgd_stratum, tile_losses
from tilefactor.operators.tiling import assign_blocks, per_epoch_rate

SCHEDULES = ("epoch", "update")


@dataclass
class FactorModel:
    """Result of ``fit``: dense id indexes, the factor table and the loss history."""

    users: DataFrame          # user_id, i, n_i
    titles: DataFrame         # title_id, j, n_j
    factors: DataFrame        # t (0 user, 1 title), idx, cnt, vec
    k: int
    m: int
    n: int
    nnz: int
    losses: list = field(default_factory=list)   # (epoch, loss); epoch -1 = start vectors
    warm: DataFrame | None = None                # t, idx, warm

    def user_vectors(self) -> DataFrame:
        """user_id, i, vec."""
        w = self.factors.where(F.col("t") == USER).select(F.col("idx").alias("i"), "vec")
        return self.users.join(w, "i").select("user_id", "i", "vec")

    def title_vectors(self) -> DataFrame:
        """title_id, j, vec."""
        h = self.factors.where(F.col("t") == TITLE).select(F.col("idx").alias("j"), "vec")
        return self.titles.join(h, "j").select("title_id", "j", "vec")

    def vectors(self) -> DataFrame:
        """One row per user ('W') and title ('H'): side, id, idx, vec."""
        w = self.user_vectors().select(F.lit("W").alias("side"), F.col("user_id").alias("id"),
                                       F.col("i").alias("idx"), "vec")
        h = self.title_vectors().select(F.lit("H").alias("side"), F.col("title_id").alias("id"),
                                        F.col("j").alias("idx"), "vec")
        return w.unionByName(h)

    def loss_table(self) -> DataFrame:
        spark = self.factors.sparkSession
        return spark.createDataFrame(self.losses, "epoch int, loss double")


def check_parameters(k: int, d: int, epochs: int, beta: float, lam: float, schedule: str) -> None:
    if k < 1:
        raise ValueError("k must be at least 1")
    if d < 1:
        raise ValueError("d must be at least 1")
    if epochs < 0:
        raise ValueError("the number of epochs must not be negative")
    if lam < 0:
        raise ValueError("lambda must not be negative")
    if beta != beta:
        raise ValueError("beta must be a number")
    if schedule not in SCHEDULES:
        raise ValueError(f"schedule must be one of {SCHEDULES}")


def _start_factors(users: DataFrame, titles: DataFrame, k: int, seed: int,
                   start_users: DataFrame | None, start_titles: DataFrame | None) -> DataFrame:
    """Seeded vectors, replaced by caller-provided ones (``id, vec``) where given."""
    def side(index, id_col, idx_col, cnt_col, code, letter, given):
        base = index.select(F.col(id_col).alias("id"), F.col(idx_col).alias("idx"),
                            F.col(cnt_col).alias("cnt"),
                            seeded_vector(seed, letter, F.col(idx_col), k).alias("seeded"))
        if given is None:
            return base.select(F.lit(code).cast("tinyint").alias("t"), "idx", "cnt",
                               F.col("seeded").alias("vec"), F.lit(False).alias("warm"))
        given = given.select(F.col(given.columns[0]).alias("id"), F.col("vec").alias("stored"))
        return base.join(given, "id", "left").select(
            F.lit(code).cast("tinyint").alias("t"), "idx", "cnt",
            F.coalesce("stored", "seeded").alias("vec"), F.col("stored").isNotNull().alias("warm"))
    return side(users, "user_id", "i", "n_i", USER, "W", start_users).unionByName(
        side(titles, "title_id", "j", "n_j", TITLE, "H", start_titles))


def index_ratings(ratings: DataFrame):
    """Dense user and title indexes with row counts, from one aggregation over the ratings.

    Users and titles are counted in a single grouped pass (side, id) and numbered
    with one ``sequence_numbers`` call grouped by side. Also returns nnz, m, n and
    an order-independent checksum of the rows; raises on empty input or nulls.
    """
    sides = ratings.select(
        F.explode(F.array(
            F.struct(F.lit(USER).cast("tinyint").alias("t"), F.col("user_id").alias("id")),
            F.struct(F.lit(TITLE).cast("tinyint").alias("t"), F.col("title_id").alias("id")))
        ).alias("s"), "rating", "user_id", "title_id")
    per_id = sides.groupBy(F.col("s.t").alias("t"), F.col("s.id").alias("id")).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_ratings"),
        F.sum(F.xxhash64("user_id", "title_id", "rating").cast("decimal(38,0)")).alias("hash"))
    per_id = per_id.persist(StorageLevel.MEMORY_AND_DISK)
    totals = {r["t"]: r for r in per_id.groupBy("t").agg(
        F.count(F.lit(1)).alias("ids"), F.sum("cnt").alias("rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_ids"),
        F.sum("null_ratings").alias("null_ratings"),
        F.sum("hash").cast("string").alias("checksum")).collect()}
    if not totals:
        per_id.unpersist()
        raise ValueError("the ratings are empty")
    nulls = sum(int(r["null_ids"]) for r in totals.values()) + int(totals[USER]["null_ratings"])
    if nulls:
        per_id.unpersist()
        raise ValueError(f"{nulls} ratings have a null user, title or rating")
    numbered = sequence_numbers(per_id.select("t", "id", "cnt"), ["id"], ["t"], name="idx")
    numbered = numbered.persist(StorageLevel.MEMORY_AND_DISK)
    users = numbered.where(F.col("t") == USER).select(
        F.col("id").alias("user_id"), F.col("idx").alias("i"), F.col("cnt").alias("n_i"))
    titles = numbered.where(F.col("t") == TITLE).select(
        F.col("id").alias("title_id"), F.col("idx").alias("j"), F.col("cnt").alias("n_j"))
    stats = {"nnz": int(totals[USER]["rows"]), "m": int(totals[USER]["ids"]),
             "n": int(totals[TITLE]["ids"]), "checksum": totals[USER]["checksum"],
             "counts": per_id}
    return users, titles, stats


PLACEMENTS = ("cache", "table")

# The factor table is checkpointed after this many strata, so a plan never holds more
# steps than this, however finely the matrix is tiled.
STRATA_PER_PLAN = 8

# Ratings that one task sorts before they are packed.
SORTED_ROWS = 1 << 18


def prepare_cells(ratings: DataFrame, users: DataFrame, titles: DataFrame, d: int,
                  m: int, n: int, placement: str = "cache", nnz: int = 0) -> DataFrame:
    """Encoded, tiled ratings, packed by ``pack_tiles`` and placed for the stratum steps.

    They are sorted before they are placed, in more tasks the more ratings (``nnz``) there
    are, so no task sorts a whole block. ``placement="cache"`` puts block b in partition b
    and caches it (memory, then disk): no step moves a rating again, and a partition holds
    about nnz/d ratings. ``placement="table"`` writes the tiled ratings once as a
    Parquet table partitioned by stratum below the checkpoint folder; each step then
    reads only its stratum's folder and places those nnz/d ratings by block, so no
    executor has to hold a block across all strata, at the price of moving every
    rating once per epoch.
    """
    if placement not in PLACEMENTS:
        raise ValueError(f"placement must be one of {PLACEMENTS}")
    spark = ratings.sparkSession
    limit = broadcast_byte_limit(spark) // 16
    u = users.select("user_id", "i")
    t = titles.select("title_id", "j")
    cells = ratings.join(F.broadcast(u) if m <= limit else u, "user_id") \
        .join(F.broadcast(t) if n <= limit else t, "title_id") \
        .select("i", "j", F.col("rating").cast("double").alias("rating"))
    packed = pack_tiles(assign_blocks(cells, d), m, 1 + nnz // SORTED_ROWS, "int" if max(m, n) < 1 << 31 else "bigint")
    if placement == "table":
        path = scratch_path(spark, "tiled_ratings")
        packed.write.partitionBy("stratum").parquet(path)
        return spark.read.parquet(path)
    cells = packed.repartitionById(d, "block").persist(StorageLevel.MEMORY_AND_DISK)
    cells.count()
    return cells


@dataclass
class PreparedRatings:
    """Dense indexes and the placed, cached ratings of one ratings table for one d."""

    users: DataFrame
    titles: DataFrame
    cells: DataFrame
    d: int
    nnz: int
    m: int
    n: int
    checksum: str
    placement: str = "cache"

    def release(self) -> None:
        self.cells.unpersist()


def prepare_ratings(ratings: DataFrame, d: int, placement: str = "cache") -> PreparedRatings:
    """Index ids and place the tiled ratings once, for one or several fits with this d."""
    if d < 1:
        raise ValueError("d must be at least 1")
    ratings = ratings.select("user_id", "title_id", "rating")
    users, titles, stats = index_ratings(ratings)
    cells = prepare_cells(ratings, users, titles, d, stats["m"], stats["n"], placement, stats["nnz"])
    stats.pop("counts").unpersist()
    return PreparedRatings(users=users, titles=titles, cells=cells, d=d, nnz=stats["nnz"],
                           m=stats["m"], n=stats["n"], checksum=stats["checksum"],
                           placement=placement)


def squared_loss(prepared: PreparedRatings, factors: DataFrame, k: int, duplicates: str = "each") -> float:
    """Sum of (rating - w_i . h_j)^2 over the prepared ratings; see ``tilefactor.operators.scoring``.

    Vectors that are small enough are broadcast to the ratings. Otherwise, and where a
    cell's ratings have to be summed first, the loss is measured tile by tile: in both
    cases placed ratings stay where they are.
    """
    if duplicates not in DUPLICATES:
        raise ValueError(f"duplicates must be one of {DUPLICATES}")
    spark, d = factors.sparkSession, prepared.d
    if duplicates == "each" and max(prepared.m, prepared.n) * 8 * (k + 2) <= broadcast_byte_limit(spark):
        return cell_loss(prepared.cells, factors, prepared.m, prepared.n, duplicates, k)
    total = 0.0
    for first in range(0, d, STRATA_PER_PLAN):
        strata = range(first, min(d, first + STRATA_PER_PLAN))
        total += tile_losses(prepared.cells, factors, d, strata, k, duplicates,
                             prepared.placement == "cache").agg(F.sum("loss")).first()[0] or 0.0
    return total


def _checksum(rows: DataFrame | None) -> str | None:
    """Order-free digest of a table's rows, to tell whether start vectors have changed."""
    if rows is None:
        return None
    return str(rows.agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()[0])


def _fingerprint(ratings_stats: dict, params: dict) -> str:
    return json.dumps({"input": ratings_stats, "params": params}, sort_keys=True)


def _read_progress(spark, state_dir: str):
    try:
        rows = spark.read.parquet(f"{state_dir}/progress").collect()
    except AnalysisException:
        return None
    return rows


def fit(ratings: DataFrame, k: int, d: int, epochs: int, beta: float, lam: float,
        seed: int = 42, schedule: str = "epoch", track_loss: bool | str = False,
        loss_duplicates: str = "each", start_users: DataFrame | None = None,
        start_titles: DataFrame | None = None, state_dir: str | None = None,
        check_finite: bool = True, strata: list[int] | None = None,
        prepared: PreparedRatings | None = None, placement: str = "cache",
        on_epoch=None) -> FactorModel:
    """Learn user and title factors by DSGD.

    Parameters follow the usual notation: ``k`` factors, ``d`` blocks per side,
    ``epochs`` passes over the data, learning-rate decay ``beta`` and penalty
    ``lam``. ``schedule="update"`` decays the rate with every update,
    ``(1000 + epoch*nnz + p)^(-beta)``; ``schedule="epoch"`` uses ``(101 + epoch)^(-beta)``
    for the whole epoch. ``start_users``/``start_titles`` (``id, vec``) replace the
    seeded start vectors of the ids they contain. With ``state_dir`` every finished
    epoch is saved there and a restarted run with the same input and parameters
    continues after the last saved epoch. ``track_loss`` measures the loss at the start and
    after every epoch, or with ``"final"`` only once, after the last epoch. ``check_finite`` fails the run as soon as
    a factor becomes NaN or infinite; without it such values are returned as they
    are. ``strata`` restricts every epoch to the listed strata (a partial sweep).
    ``prepared`` reuses the
    indexes and placed ratings of ``prepare_ratings`` across several fits (a parameter
    sweep); ``ratings`` is then ignored. ``placement`` chooses how the ratings wait
    between steps (see ``prepare_cells``). ``on_epoch(epoch, loss)`` is called after
    every finished and saved epoch (loss is None unless tracked), and with epoch -1 once the
    start vectors are scored, for progress reports.
    """
    check_parameters(k, d, epochs, beta, lam, schedule)
    if track_loss not in (False, True, "final"):
        raise ValueError("track_loss must be True, False or 'final'")
    each_epoch = track_loss is True
    own = prepared is None
    if own:
        prepared = prepare_ratings(ratings, d, placement)
    elif prepared.d != d:
        raise ValueError(f"the prepared ratings are tiled for d={prepared.d}, not d={d}")
    spark = prepared.cells.sparkSession
    users, titles, cells = prepared.users, prepared.titles, prepared.cells
    nnz, m, n = prepared.nnz, prepared.m, prepared.n
    stats = {"checksum": prepared.checksum}

    try:
        factors = _start_factors(users, titles, k, seed, start_users, start_titles)
        warm = None
        if start_users is not None or start_titles is not None:
            factors = factors.persist(StorageLevel.MEMORY_AND_DISK)
            warm = factors.select("t", "idx", "warm")
        factors = factors.select("t", "idx", "cnt", "vec")

        first_epoch = 0
        losses: list = []
        if state_dir is not None:
            fingerprint = _fingerprint(
                {"nnz": nnz, "checksum": stats["checksum"], "m": m, "n": n},
                {"k": k, "d": d, "epochs": epochs, "beta": beta, "lam": lam, "seed": seed,
                 "schedule": schedule, "strata": strata,
                 "start": [_checksum(start_users), _checksum(start_titles)]})
            progress = _read_progress(spark, state_dir)
            if progress:
                if any(r["fingerprint"] != fingerprint for r in progress):
                    raise ValueError(f"{state_dir} holds a run with other parameters or input")
                last = max(r["epoch"] for r in progress)
                factors = spark.read.parquet(f"{state_dir}/epoch-{last:05d}")
                losses = sorted((r["epoch"], r["loss"]) for r in progress if r["loss"] is not None)
                first_epoch = last + 1

        if each_epoch and first_epoch == 0:
            losses.append((-1, squared_loss(prepared, factors, k, loss_duplicates)))
            if on_epoch is not None:
                on_epoch(-1, losses[-1][1])

        for epoch in range(first_epoch, epochs):
            rate = per_epoch_rate(epoch, beta) if schedule == "epoch" else None
            kernel = make_kernel(k, lam, rate, epoch, nnz, beta, check_finite)
            for step, s in enumerate(range(d) if strata is None else strata):
                if step and step % STRATA_PER_PLAN == 0:
                    factors = factors.checkpoint(eager=True)
                factors = sgd_stratum(cells, factors, d, s, kernel,
                                      placed=prepared.placement == "cache")
            if state_dir is None:
                factors = factors.checkpoint(eager=True)
            else:
                path = f"{state_dir}/epoch-{epoch:05d}"
                factors.write.mode("overwrite").parquet(path)
                factors = spark.read.parquet(path)
            loss = squared_loss(prepared, factors, k, loss_duplicates) if each_epoch else None
            if each_epoch:
                losses.append((epoch, loss))
            if state_dir is not None:
                spark.createDataFrame([(epoch, fingerprint, loss)],
                                      "epoch int, fingerprint string, loss double") \
                    .write.mode("append").parquet(f"{state_dir}/progress")
            if on_epoch is not None:
                on_epoch(epoch, loss)
        if track_loss == "final":
            losses = [(epochs - 1, squared_loss(prepared, factors, k, loss_duplicates))]
    finally:
        if own:
            cells.unpersist()
    return FactorModel(users=users, titles=titles, factors=factors, k=k, m=m, n=n, nnz=nnz,
                       losses=losses, warm=warm)
