"""Structured Streaming jobs over arriving rating events and scoring requests.

Every job keeps its progress and state in a checkpoint folder and writes to an
exactly-once sink, so it can be stopped at any point and started again with the
same paths: no input is lost, repeated or counted twice. Sources are read as
file streams in stored order; ``run_until_caught_up`` processes what is there
now and stops (``availableNow``), which is also how a scheduled job would run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tilefactor.functions.time import utc_date
from tilefactor.operators import scoring
from tilefactor.plans.event_reports import (CURRENT_COLUMNS, EVENT_COLUMNS, merge_current_ratings,
                                            newest_ratings)


def file_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in folder ``source`` as a stream.

    ``source`` may end in a file pattern (``folder/*.parquet``); only matching files are
    read. It may also name one table (``folder/rating_events.parquet``), stored as a
    single file or as a folder of part files.
    """
    folder, _, pattern = source.rstrip("/").rpartition("/")
    if "*" not in pattern and pattern.endswith(".parquet"):
        reader = spark.readStream.schema(spark.read.parquet(source).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Braces make the name a pattern, which matches a file as well as a folder.
        return reader.parquet(f"{folder}/{{{pattern}}}")
    if "*" not in pattern:
        folder, pattern = source.rstrip("/"), "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def event_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Rating events arriving under ``source`` (see ``file_stream``) as a stream."""
    return file_stream(spark, source, files_per_batch)


def run_until_caught_up(writer) -> None:
    """Start a stream, process everything available now, and wait for it to stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


# Exactly-once ingestion with global de-duplication ---------------------------------------------

def ingest_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """Append each distinct event once to ``table``; redelivered copies are dropped however
    late they arrive (the de-duplication state lives in the checkpoint)."""
    events = event_stream(spark, source, files_per_batch).select(*EVENT_COLUMNS)
    run_until_caught_up(events.dropDuplicates(EVENT_COLUMNS).writeStream.format("parquet")
                        .option("path", table).option("checkpointLocation", checkpoint)
                        .outputMode("append"))
    return spark.read.parquet(table)


# Running per-title counts --------------------------------------------------------------------

def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def title_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Per title: distinct events, distinct users and the latest rated_at over the stream.

    Two stateful streams share the source: one de-duplicates whole events and
    aggregates them, the other de-duplicates (title, user) pairs and counts them.
    Each rewrites its complete result per batch, which is idempotent on replay.
    """
    events = event_stream(spark, source, files_per_batch).select(*EVENT_COLUMNS)
    per_title = events.dropDuplicates(EVENT_COLUMNS).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.max("rated_at").alias("last_rated_at"))
    run_until_caught_up(per_title.writeStream.outputMode("complete")
                        .foreachBatch(_overwrite_each_batch(f"{out_dir}/events"))
                        .option("checkpointLocation", f"{checkpoint}/events"))
    users = events.dropDuplicates(["title_id", "user_id"]).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_users"))
    run_until_caught_up(users.writeStream.outputMode("complete")
                        .foreachBatch(_overwrite_each_batch(f"{out_dir}/users"))
                        .option("checkpointLocation", f"{checkpoint}/users"))
    return spark.read.parquet(f"{out_dir}/events").join(
        spark.read.parquet(f"{out_dir}/users"), "title_id").select(
        "title_id", "n_events", "n_users", "last_rated_at")


# Daily counts closed by a watermark ---------------------------------------------------------

def daily_title_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                       lateness: str = "2 days", files_per_batch: int | None = None) -> DataFrame:
    """Per UTC day of rated_at and title: distinct events, for days still open.

    Each day closes once the watermark (latest rated_at seen minus ``lateness``)
    passes its end; events arriving later than that are dropped. Windows are
    emitted as they change and merged by key, keeping the newest figure.
    """
    events = event_stream(spark, source, files_per_batch).select(*EVENT_COLUMNS)
    counted = (events.withWatermark("rated_at", lateness)
               .dropDuplicatesWithinWatermark(EVENT_COLUMNS)
               .groupBy(F.window("rated_at", "1 day").alias("w"), "title_id")
               .agg(F.count(F.lit(1)).alias("n_events")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(utc_date(F.col("w.start")).alias("day"), "title_id", "n_events",
                             F.lit(batch_id).cast("long").alias("batch_id"))
        fresh.write.mode("append").parquet(table)

    run_until_caught_up(counted.writeStream.outputMode("update").foreachBatch(merge)
                        .option("checkpointLocation", checkpoint))
    stored = _read_or_none(spark, table)
    if stored is None:
        return spark.createDataFrame([], "day date, title_id bigint, n_events bigint")
    latest = stored.groupBy("day", "title_id").agg(
        F.max(F.struct("batch_id", "n_events")).alias("v"))
    return latest.select("day", "title_id", F.col("v.n_events").alias("n_events"))


# Current ratings merged batch by batch -------------------------------------------------------

def read_current_ratings(spark: SparkSession, table: str) -> DataFrame | None:
    """The current ratings: the last merged state and the batches after it, merged on read."""
    batches = _read_or_none(spark, f"{table}/batches")
    if batches is None:
        return None
    merged = _read_or_none(spark, f"{table}/merged")
    if merged is not None:
        # a merged state is complete once the batch after it has been written
        last = batches.agg(F.max("batch")).first()[0]
        upto = merged.where(F.col("upto") < F.lit(last)).agg(F.max("upto")).first()[0]
        if upto is not None:
            batches = (merged.where(F.col("upto") == upto).select(*CURRENT_COLUMNS)
                       .unionByName(batches.where(F.col("batch") > upto).select(*CURRENT_COLUMNS)))
    return newest_ratings(batches)


def current_ratings_stream(spark: SparkSession, source: str, table: str, checkpoint: str,
                           merge_every: int = 50, files_per_batch: int | None = None) -> DataFrame:
    """Keep a current-ratings table up to date with every arriving batch.

    A batch only appends its own winners, as ``batches/batch=<id>``; a replayed batch
    replaces that folder, so n_events is never counted twice after a restart. Reading
    merges the batches. Every ``merge_every`` batches the state so far is stored under
    ``merged/upto=<id>``, which keeps reading cheap. Earlier states stay on disk.
    """
    events = event_stream(spark, source, files_per_batch).select(*EVENT_COLUMNS)

    def append(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % merge_every == 0:
            batches = _read_or_none(spark, f"{table}/batches")
            if batches is not None and batches.where(F.col("batch") >= batch_id).isEmpty():
                read_current_ratings(spark, table).write.mode("overwrite").parquet(
                    f"{table}/merged/upto={batch_id - 1}")
        merge_current_ratings(None, batch).write.mode("overwrite").parquet(f"{table}/batches/batch={batch_id}")

    run_until_caught_up(events.writeStream.foreachBatch(append)
                        .option("checkpointLocation", checkpoint))
    current = read_current_ratings(spark, table)
    if current is None:
        return spark.createDataFrame([], "user_id bigint, title_id bigint, rating double, "
                                         "rated_at timestamp, n_events bigint")
    return current.select("user_id", "title_id", "rating", "rated_at", "n_events")


# Scoring requests as they arrive -------------------------------------------------------------

def score_request_stream(spark: SparkSession, source: str, user_vecs: DataFrame,
                         title_vecs: DataFrame, table: str, checkpoint: str,
                         files_per_batch: int | None = None, k: int | None = None) -> DataFrame:
    """Answer each arriving request once with the fixed model, whose vectors have length
    ``k``; answers go to an exactly-once file sink."""
    requests = file_stream(spark, source, files_per_batch)
    answered = scoring.score_requests(requests, user_vecs, title_vecs, k).select(
        "request_id", "user_id", "title_id", "prediction", "status")
    run_until_caught_up(answered.writeStream.format("parquet").option("path", table)
                        .option("checkpointLocation", checkpoint).outputMode("append"))
    return spark.read.parquet(table)
