"""Find texts that are exact copies, step by step: by length, by beginning, then by whole content."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilefactor.llm.groups import BUCKET, free_names, is_marked, mark_slots, slot_of, with_first
from tilefactor.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: characters of a text that its second comparison looks at
BEGINNING = 64
ADDED = ["keep_id", "group_size", "kept"]


def one_space(text: Column) -> Column:
    """The text with every run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def whole_hash(plain: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as lowercase hex."""
    return F.coalesce(F.sha2(plain.cast("binary"), 256), F.lit(""))  # never null, so nothing looks for nulls


def mark_copies(docs: DataFrame) -> DataFrame:
    """Tell for each row whether its `text` is kept or is a copy of another document's.

    Texts are equal when they agree after every run of white space is made one space; a
    null text equals an empty one. Of equal texts the row with the smallest doc_id stays.
    Null doc_ids come last, and of rows equal in text and doc_id one stays.

    First the texts are counted by length and beginning. A text that is alone there is no
    copy. What the others share is remembered in a fixed 16 MB of marks, and only texts
    with a mark get a hash of their whole content, which then decides. Some are marked by
    chance; that costs a hash and changes no result.

    Texts are read twice and never shuffled, so the result has every row and column but
    `text`. Added, replacing columns of these names: keep_id (doc_id of the row that
    stays), group_size and kept.
    """
    docs = docs.drop(*ADDED)
    others = [c for c in docs.columns if c.lower() != "text"]
    plain, bucket, marks, digest, salt, turn = free_names(
        [*docs.columns, *ADDED], "plain", "bucket", "marks", "digest", "salt", "turn")
    shaped = docs.withColumn(plain, one_space(F.col("text")))
    shape = [F.char_length(plain), F.xxhash64(F.substring(plain, 1, BEGINNING))]
    shared = (shaped.groupBy(shape[0].alias("length"), shape[1].alias("beginning")).count()
              .where("count > 1").select(slot_of(F.xxhash64("length", "beginning"))))
    known = mark_slots(shared).toDF(bucket, marks)
    slot = slot_of(F.xxhash64(*shape))
    hashed = (shaped.join(F.broadcast(known), F.floor(slot / BUCKET) == F.col(bucket), "left")
              .select(*others, F.when(is_marked(F.col(marks), slot), whole_hash(F.col(plain))).alias(digest))
              .checkpoint())
    alone = hashed.where(F.col(digest).isNull()).select(
        *others, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    rest = with_first(hashed.where(F.col(digest).isNotNull()), [digest], "doc_id", "keep_id", "group_size", salt)
    repeats = Window.partitionBy(digest, salt, "doc_id").orderBy(F.lit(0))
    rest = rest.withColumn(turn, F.row_number().over(repeats)).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col(turn) == 1))
    return alone.unionByName(rest.select(*others, *ADDED))


def copy_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: the document that stands for its text, how many share it, and a digest of it."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", whole_hash(one_space(F.col("text"))).alias("text_sha256"))
    return mark_copies(docs).select("doc_id", *ADDED, "text_sha256")
