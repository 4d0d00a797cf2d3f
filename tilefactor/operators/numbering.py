"""Exact, gap-free row numbering that scales past one task.

``row_number()`` over an unpartitioned window, or over a window partitioned by a
hot key, funnels every row of that key through a single task. ``sequence_numbers``
instead range-partitions on the full sort key, so a large group is spread over
many tasks, and adds to each row's position inside its partition the number of
rows of its group that sit in earlier partitions. Only a table of at most
(partitions + groups) counts is combined on one node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tilefactor.config import shuffle_partitions

_LOW_33_BITS = (1 << 33) - 1


def sequence_numbers(df: DataFrame, order_cols: Sequence[str], group_cols: Sequence[str] = (),
                     name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add column ``name``: 0, 1, 2, ... within each group in ascending ``order_cols``.

    Rows equal in all sort keys take consecutive numbers in an unspecified order.
    The range partitioning is pinned by a reliable checkpoint, so the partition
    counts and the in-partition positions always see the same boundaries, even
    when an executor is lost and a stage is recomputed.
    """
    spark = df.sparkSession
    parts = num_partitions or shuffle_partitions(spark)
    keys = [*group_cols, *order_cols]
    ranged = (df.repartitionByRange(parts, *keys)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    # Sorting inside the pinned partitions keeps the partition index, so the low 33 bits
    # of monotonically_increasing_id are each row's position within its partition.
    local = (ranged.sortWithinPartitions(*keys)
             .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_33_BITS))))
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.unboundedPreceding
    in_part = Window.partitionBy("_part").orderBy(*group_cols).rowsBetween(before, -1) \
        if group_cols else None
    earlier_parts = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(before, -1) \
        if group_cols else Window.orderBy("_part").rowsBetween(before, -1)
    offsets = counts.select(
        "_part", *group_cols,
        (F.coalesce(F.sum("_n").over(earlier_parts), F.lit(0))
         - (F.coalesce(F.sum("_n").over(in_part), F.lit(0)) if group_cols else F.lit(0))
         ).alias("_shift"))
    # offsets has at most (partitions + groups) rows, a bound set by parameters, not data.
    return (local.join(F.broadcast(offsets), ["_part", *group_cols])
            .withColumn(name, (F.col("_local") + F.col("_shift")).cast("long"))
            .drop("_part", "_local", "_shift"))
