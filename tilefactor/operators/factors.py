"""Factor tables: seeded start vectors, packing coordinate cells into vectors and back,
and validation of a stored model.

A model is stored either in coordinate form, one ``(id, f, value)`` cell per
component, or packed, one ``(id, vec array<double>)`` row per user or title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilefactor.functions.vectors import all_finite, seeded_vector


def init_factors(index: DataFrame, idx_col: str, side: str, k: int, seed: int) -> DataFrame:
    """Add ``vec``: the seeded start vector of every index row (see ``seeded_vector``)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return index.withColumn("vec", seeded_vector(seed, side, F.col(idx_col), k))


def pack_factors(cells: DataFrame, id_col: str, k: int) -> DataFrame:
    """Coordinate cells ``(id, f, value)`` to one row per id: vec, n_missing, usable.

    Cells with f outside 0..k-1 are ignored; exact repeats count once (NaN equals
    NaN); a missing component is 0; a component with two different values makes
    vec null. ``usable`` marks non-null vectors whose components are all finite.
    The k components are folded in one partial-plus-final aggregation per id, so
    only one shuffle is needed and no per-id list is collected.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    aggs = []
    for f in range(k):
        value = F.when(F.col("f") == f, F.col("value"))
        aggs += [F.min(value).alias(f"lo{f}"), F.max(value).alias(f"hi{f}")]
    packed = cells.groupBy(id_col).agg(*aggs)
    # Spark orders NaN above every number and treats NaN = NaN as true, so lo <=> hi
    # holds exactly when all cells of a component carry the same value.
    conflict = F.lit(False)
    missing = F.lit(0)
    for f in range(k):
        conflict = conflict | ~F.col(f"lo{f}").eqNullSafe(F.col(f"hi{f}"))
        missing = missing + F.col(f"lo{f}").isNull().cast("int")
    vec = F.when(~conflict, F.array(*[F.coalesce(F.col(f"lo{f}"), F.lit(0.0)) for f in range(k)]))
    out = packed.select(id_col, vec.alias("vec"), missing.cast("int").alias("n_missing"))
    return out.withColumn("usable", F.coalesce(all_finite(F.col("vec")), F.lit(False)))


def unpack_factors(packed: DataFrame, id_col: str) -> DataFrame:
    """Packed vectors back to one ``(id, f, value)`` cell per component; null vectors give none."""
    return packed.where(F.col("vec").isNotNull()).select(
        id_col, F.posexplode("vec").alias("f", "value")).select(
        id_col, F.col("f").cast("int").alias("f"), "value")


def usable_vectors(cells: DataFrame, id_col: str, k: int) -> DataFrame:
    """``(id, vec)`` for the ids whose stored vector is usable."""
    return pack_factors(cells, id_col, k).where("usable").select(id_col, "vec")


def factor_problems(cells: DataFrame, id_col: str, k: int) -> DataFrame:
    """Per id: missing, out-of-range, repeated, conflicting and non-finite cells.

    Returns every id with its counts (healthy ids included); callers filter.
    """
    in_range = (F.col("f") >= 0) & (F.col("f") < k)
    finite = ~F.isnan("value") & (F.abs(F.col("value")) < F.lit(float("inf")))
    distinct_cells = cells.groupBy(id_col, "f", "value").agg(F.count(F.lit(1)).alias("c"))
    per_id = distinct_cells.groupBy(id_col).agg(
        F.count_distinct(F.when(in_range, F.col("f"))).alias("n_present"),
        F.sum(F.when(in_range, 1).otherwise(0)).alias("n_in_range_distinct"),
        F.sum(F.when(~in_range, F.col("c")).otherwise(0)).alias("n_out_of_range"),
        F.sum(F.col("c") - 1).alias("n_repeated"),
        F.sum(F.when(in_range & ~finite, 1).otherwise(0)).alias("n_non_finite"))
    return per_id.select(
        id_col,
        (F.lit(k) - F.col("n_present")).cast("int").alias("n_missing"),
        F.col("n_out_of_range").cast("int").alias("n_out_of_range"),
        F.col("n_repeated").cast("int").alias("n_repeated"),
        (F.col("n_in_range_distinct") > F.col("n_present")).alias("conflict"),
        F.col("n_non_finite").cast("int").alias("n_non_finite"))
