"""Predictions and reconstruction error of a factor model.

A prediction is the plain inner product ``w_user . h_title``: no biases,
clipping or rounding. Losses are plain sums of squared residuals. Giving the vectors'
length ``k`` makes scoring faster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tilefactor.config import broadcast_byte_limit
from tilefactor.functions.vectors import dot
from tilefactor.operators.indexing import lookup_join

#: how the loss counts several ratings of one cell: each alone, or their sum once per rating
DUPLICATES = ("each", "sum")


def _maybe_broadcast(df: DataFrame, rows: int, k: int) -> DataFrame:
    return F.broadcast(df) if rows * 8 * (k + 2) <= broadcast_byte_limit(df.sparkSession) else df


def cell_loss(cells: DataFrame, factors: DataFrame, m: int, n: int,
              duplicates: str = "each", k: int | None = None) -> float:
    """Sum of squared residuals of ``cells (i, j, rating)``, packed in arrays or not, under a factor table.

    ``duplicates="each"`` counts every rating row as its own term, as training
    does. ``duplicates="sum"`` first sums the c ratings of a cell to S and adds
    ``c * (S - w.h)^2``, the figure the original loss report produced.
    """
    k = k or factors.agg(F.max(F.size("vec"))).first()[0] or 0
    if isinstance(cells.schema["rating"].dataType, ArrayType):
        cells = cells.select(F.inline(F.arrays_zip("i", "j", "rating")))
    w = factors.where(F.col("t") == 0).select(F.col("idx").alias("i"), F.col("vec").alias("w"))
    h = factors.where(F.col("t") == 1).select(F.col("idx").alias("j"), F.col("vec").alias("h"))
    if duplicates == "sum":
        cells = cells.groupBy("i", "j").agg(F.sum("rating").alias("rating"),
                                            F.count(F.lit(1)).alias("c"))
        weight = F.col("c")
    elif duplicates == "each":
        weight = F.lit(1)
    else:
        raise ValueError(f"duplicates must be one of {DUPLICATES}")
    joined = cells.join(_maybe_broadcast(w, m, k), "i").join(_maybe_broadcast(h, n, k), "j")
    resid = F.col("rating") - dot(F.col("w"), F.col("h"), k)
    total = joined.agg(F.sum(weight * resid * resid).alias("loss")).first()["loss"]
    return float(total) if total is not None else 0.0


def _joined(ratings: DataFrame, user_vecs: DataFrame, title_vecs: DataFrame,
            how: str = "inner") -> DataFrame:
    u = user_vecs.select("user_id", F.col("vec").alias("w"))
    t = title_vecs.select("title_id", F.col("vec").alias("h"))
    return lookup_join(lookup_join(ratings, t, "title_id", how), u, "user_id", how)


def predict_observed(ratings: DataFrame, user_vecs: DataFrame, title_vecs: DataFrame,
                     k: int | None = None) -> DataFrame:
    """Every rating row whose user and title both have a vector, with prediction and residual.

    ``user_vecs``: (user_id, vec); ``title_vecs``: (title_id, vec).
    """
    pred = dot(F.col("w"), F.col("h"), k)
    return _joined(ratings, user_vecs, title_vecs).select(
        "user_id", "title_id", "rating", pred.alias("prediction"),
        (F.col("rating") - pred).alias("residual"))


def squared_loss_each(ratings: DataFrame, user_vecs: DataFrame, title_vecs: DataFrame,
                      k: int | None = None) -> DataFrame:
    """One row: loss over scorable rating rows, rows scored and rows skipped (one pass)."""
    joined = _joined(ratings, user_vecs, title_vecs, "left")
    scored = F.col("w").isNotNull() & F.col("h").isNotNull()
    resid = F.col("rating") - dot(F.col("w"), F.col("h"), k)
    return joined.agg(
        F.coalesce(F.sum(F.when(scored, resid * resid)), F.lit(0.0)).alias("loss"),
        F.count(F.when(scored, 1)).alias("n_rows"),
        F.count(F.when(~scored, 1)).alias("n_skipped"))


def squared_loss_summed(ratings: DataFrame, user_vecs: DataFrame, title_vecs: DataFrame,
                        k: int | None = None) -> DataFrame:
    """One row: sum over scorable cells of c * (S - w.h)^2, and the number of such cells.

    A cell's c ratings are summed to S before the residual is taken, and the term
    is counted c times.
    """
    cells = ratings.groupBy("user_id", "title_id").agg(
        F.sum("rating").alias("rating"), F.count(F.lit(1)).alias("c"))
    resid = F.col("rating") - dot(F.col("w"), F.col("h"), k)
    return _joined(cells, user_vecs, title_vecs).agg(
        F.coalesce(F.sum(F.col("c") * resid * resid), F.lit(0.0)).alias("loss"),
        F.count(F.lit(1)).alias("n_cells"))


def loss_by(ratings: DataFrame, user_vecs: DataFrame, title_vecs: DataFrame, key: str,
            k: int | None = None) -> DataFrame:
    """Per user or per title: n_rows, sse, rmse and mean residual of the scorable rows."""
    scored = predict_observed(ratings, user_vecs, title_vecs, k)
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("residual") * F.col("residual")).alias("sse"),
        F.avg("residual").alias("mean_residual")).select(
        key, "n_rows", "sse", F.sqrt(F.col("sse") / F.col("n_rows")).alias("rmse"), "mean_residual")


def score_requests(requests: DataFrame, user_vecs: DataFrame, title_vecs: DataFrame,
                   k: int | None = None) -> DataFrame:
    """Answer each request with a prediction or the reason it cannot be scored."""
    joined = _joined(requests, user_vecs, title_vecs, "left")
    has_u = F.col("w").isNotNull()
    has_t = F.col("h").isNotNull()
    status = (F.when(has_u & has_t, "scored").when(~has_u & ~has_t, "no_both")
              .when(~has_u, "no_user").otherwise("no_title"))
    return joined.select("request_id", "user_id", "title_id",
                         F.when(has_u & has_t, dot(F.col("w"), F.col("h"), k)).alias("prediction"),
                         status.alias("status"), *[c for c in ["requested_at"] if c in requests.columns])
