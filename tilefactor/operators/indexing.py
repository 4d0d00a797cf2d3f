"""Dense ids, per-id counts and the encoded ratings matrix.

Raw user and title ids are sparse 64-bit numbers. Training and the tiling work on
dense indices 0..m-1 and 0..n-1 in ascending id order, users and titles numbered
independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilefactor.config import broadcast_byte_limit
from tilefactor.operators.numbering import sequence_numbers


def index_ids(ratings: DataFrame, id_col: str, index_col: str,
              count_col: str | None = None) -> DataFrame:
    """One row per distinct ``id_col``: the id and its dense index in ascending id order.

    With ``count_col`` the table also carries the number of rating rows of the id
    (repeats included), which is the N_i / N_j that scales that vector's penalty.
    Counting is a partial-plus-final aggregate, so a hot id is combined map-side.
    The result is checkpointed: it is small next to the ratings and joined several times.
    """
    ids = ratings.where(F.col(id_col).isNotNull()).groupBy(id_col)
    ids = ids.agg(F.count(F.lit(1)).alias(count_col)) if count_col else \
        ratings.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    numbered = sequence_numbers(ids, [id_col], name=index_col)
    cols = [id_col, index_col] + ([count_col] if count_col else [])
    return numbered.select(*cols).checkpoint(eager=True)


def table_bytes(table: DataFrame) -> int:
    """Size of a table's values, counted over all rows: 8 bytes for each number, the length of each text."""
    size = F.lit(8 * len(table.columns))
    for name, kind in table.dtypes:
        if kind.startswith("array"):
            size = size + 8 * F.coalesce(F.greatest(F.size(name), F.lit(0)), F.lit(0))
        elif kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return int(table.agg(F.sum(size.cast("long"))).first()[0] or 0)


def lookup_join(big: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a lookup table, broadcasting it only when its counted size is under the limit.

    Above the limit the join falls back to a shuffle join, where adaptive execution
    splits skewed partitions (a blockbuster title or a bot user).
    """
    small = table_bytes(lookup) <= broadcast_byte_limit(big.sparkSession)
    return big.join(F.broadcast(lookup) if small else lookup, on, how)


def encode_ratings(ratings: DataFrame, users: DataFrame, titles: DataFrame) -> DataFrame:
    """Attach dense indices (and any count columns of the index tables) to every rating row."""
    return lookup_join(lookup_join(ratings, users, "user_id"), titles, "title_id")
