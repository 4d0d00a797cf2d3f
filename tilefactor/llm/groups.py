"""Groups of equal rows: their smallest document and size, and fixed-size marks for their keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tilefactor.config import shuffle_partitions

#: number of marks; all of them together take 16 MB, however many keys there are
SLOTS = 1 << 27
#: marks in one row of a table of marks, as Spark's bitmap functions pack them
BUCKET = 1 << 15


def free_names(columns: Iterable[str], *names: str) -> list[str]:
    """The names, each with underscores in front until none of the columns has it."""
    taken = {column.lower() for column in columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        out.append(name)
    return out


def _remainder(key: Column, of: int) -> Column:
    """As Spark takes a remainder for possibly null, it would compute costly keys twice to look for nulls."""
    return F.coalesce(F.pmod(key, F.lit(of)), F.lit(0).cast("long"))


def slot_of(key: Column) -> Column:
    """The mark that stands for a 64-bit key; several keys may share one."""
    return _remainder(key, SLOTS)


def mark_slots(slots: DataFrame) -> DataFrame:
    """Marks for a table of one column of slots: at most 4,096 rows of `bucket` and 4 KB of `marks`."""
    place = F.col(slots.columns[0]) + 1
    return (slots.groupBy((F.bitmap_bucket_number(place) - 1).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks")))


def is_marked(marks: Column, slot: Column) -> Column:
    """Whether a slot is set in the marks of its bucket; without marks it isn't."""
    place = (slot % BUCKET).cast("int")
    byte = F.conv(F.hex(F.substring(marks, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.coalesce(F.getbit(byte, place % 8) == 1, F.lit(False))


def with_first(rows: DataFrame, keys: list[str], doc_id: str, first: str, size: str, salt: str) -> DataFrame:
    """Add the smallest `doc_id` that shares the keys, and how many rows share them.

    The rows of a group are dealt by document over as many tasks as there are shuffle
    partitions, so one group may hold most of the table. `first`, `size` and `salt` name
    the new columns; rows of equal keys and document have equal salts and stay together.
    """
    rows = rows.withColumn(salt, _remainder(F.xxhash64(doc_id), shuffle_partitions(rows.sparkSession)))
    parts = rows.groupBy(*keys, salt).agg(F.min(doc_id).alias(first), F.count(F.lit(1)).alias(size))
    whole = Window.partitionBy(*keys)
    parts = parts.select(*keys, salt, F.min(first).over(whole).alias(first), F.sum(size).over(whole).alias(size))
    return rows.join(parts, [*keys, salt])
