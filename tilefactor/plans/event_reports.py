"""Clean-up and reports over the typed rating event table.

``rating_events`` holds one row per rating event as the live service emits it:
redelivered exact copies, re-ratings of a pair, out-of-range scores, late
arrivals and device clocks running behind are all expected.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tilefactor.config import scratch_path
from tilefactor.functions.time import seconds_between, utc_date
from tilefactor.sources.tables import read_table

EVENT_COLUMNS = ["user_id", "title_id", "rating", "rated_at", "ingested_at", "client"]


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rating_events")


def in_range(rating: Column) -> Column:
    """Ratings from 1 to 5 inclusive, half stars included."""
    return (rating >= 1) & (rating <= 5)


def _strip(text: Column) -> Column:
    """The text without white space of any kind at both ends."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def normalized_client(client: Column) -> Column:
    """Device family folded to trimmed lower case; null or blank becomes 'unknown'."""
    c = F.lower(_strip(client))
    return F.when(c.isNull() | (c == ""), F.lit("unknown")).otherwise(c)


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per distinct event: rows equal in all six columns (null client equal to null)."""
    return events.select(*EVENT_COLUMNS).dropDuplicates()


def current_ratings(events: DataFrame) -> DataFrame:
    """Each (user, title) pair's winning event: latest rated_at, then latest ingested_at,
    then highest rating; n_events counts every row of the pair.

    The winner is chosen with a max over a struct, a partial-plus-final aggregate,
    so a pair repeated many times is combined map-side instead of sorted in one task.
    """
    return events.groupBy("user_id", "title_id").agg(
        F.max(F.struct("rated_at", "ingested_at", "rating")).alias("win"),
        F.count(F.lit(1)).alias("n_events")).select(
        "user_id", "title_id", F.col("win.rating").alias("rating"),
        F.col("win.rated_at").alias("rated_at"), "n_events")


def dedupe_rating_events(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Drop redelivered copies; keep each distinct event once; writes the clean table."""
    out_path = out_path or scratch_path(spark, "events_deduplicated")
    distinct_events(_events(spark, base_dir)).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def validation_reason(events: DataFrame) -> Column:
    rating, rated, ingested = F.col("rating"), F.col("rated_at"), F.col("ingested_at")
    return (F.when(~in_range(rating) | rating.isNull(), F.lit("rating_out_of_range"))
            .when(ingested < rated, F.lit("clock_skew")))


def split_valid_events(events: DataFrame, quarantine_path: str, clean_path: str) -> DataFrame:
    """Write failing rows with their reason to ``quarantine_path`` and passing rows to
    ``clean_path``; returns the quarantine table."""
    tagged = events.select(*EVENT_COLUMNS, validation_reason(events).alias("reason"))
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    return events.sparkSession.read.parquet(quarantine_path)


def validate_rating_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows breaking a rule (rating outside 1..5 first, then clock skew), with the reason."""
    out_dir = out_dir or scratch_path(spark, "validated_events")
    return split_valid_events(_events(spark, base_dir), f"{out_dir}/quarantine",
                              f"{out_dir}/clean").select(*EVENT_COLUMNS, "reason")


CURRENT_COLUMNS = ["user_id", "title_id", "rating", "rated_at", "ingested_at", "n_events"]


def newest_ratings(rows: DataFrame) -> DataFrame:
    """The winner of each (user, title) pair among rows of a current-ratings table, with
    their ``n_events`` added up. Applying it to parts first, in any split, changes nothing."""
    return rows.groupBy("user_id", "title_id").agg(
        F.max(F.struct("rated_at", "ingested_at", "rating")).alias("win"),
        F.sum("n_events").cast("long").alias("n_events")).select(
        "user_id", "title_id", "win.rating", "win.rated_at", "win.ingested_at", "n_events")


def merge_current_ratings(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of events into a current-ratings table.

    Stored rows compete with the batch's events by the same ordering, so a late
    event with an older rated_at never replaces a newer stored rating, and
    n_events adds up.
    """
    rows = batch.withColumn("n_events", F.lit(1).cast("long")).select(*CURRENT_COLUMNS)
    return newest_ratings(rows if stored is None else stored.select(*CURRENT_COLUMNS).unionByName(rows))


def merge_into_table(spark: SparkSession, events: DataFrame, table_path: str) -> DataFrame:
    """Merge a batch of events into the current-ratings table stored under ``table_path``.

    Each merge writes a new version and then notes it, with a checksum of the batch, in
    the table's log. So a merge that fails leaves the last version in force, and a batch
    merged before changes nothing. Earlier versions stay on disk.
    """
    log_path, log_schema = f"{table_path}/merges", "version int, batch string"
    log = spark.read.schema(log_schema).parquet(log_path).collect() if _exists(spark, log_path) else []
    stored = None
    if log:
        last = max(row["version"] for row in log)
        stored = spark.read.parquet(f"{table_path}/version-{last:06d}")
    digest = F.sum(F.xxhash64(*events.columns).cast("decimal(38,0)"))
    batch = "{}-{}".format(*events.agg(F.count(F.lit(1)), digest).first())
    if batch in {row["batch"] for row in log}:
        return stored
    version = last + 1 if log else 0
    path = f"{table_path}/version-{version:06d}"
    merge_current_ratings(stored, events).write.mode("overwrite").parquet(path)
    spark.createDataFrame([(version, batch)], log_schema).coalesce(1).write.mode("append").parquet(log_path)
    return spark.read.parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException:
        return False
    return True


def upsert_current_ratings(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge all events into the current-ratings table at ``table_path`` (by default a new one)."""
    table_path = table_path or scratch_path(spark, "current_ratings")
    merged = merge_into_table(spark, _events(spark, base_dir), table_path)
    return merged.select("user_id", "title_id", "rating", "rated_at", "n_events")


def events_by_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, distinct users and mean in-range rating per normalized device family."""
    events = _events(spark, base_dir)
    return events.groupBy(normalized_client(F.col("client")).alias("client")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg(F.when(in_range(F.col("rating")), F.col("rating"))).alias("mean_rating"))


def title_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per title: current ratings, in-range ones, their mean and population spread."""
    events = _events(spark, base_dir)
    cur = current_ratings(events)
    valid = F.when(in_range(F.col("rating")), F.col("rating"))
    stats = cur.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("n_users"), F.count(valid).alias("n_valid"),
        F.avg(valid).alias("mean_rating"), F.stddev_pop(valid).alias("stddev_rating"),
        F.sum("n_events").alias("n_events"))
    return stats.select("title_id", "n_users", "n_valid", "mean_rating", "stddev_rating",
                        (F.col("n_users") - F.col("n_valid")).alias("n_invalid"),
                        F.col("n_events").cast("long").alias("n_events"))


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: titles rated, events, mean current in-range rating, first and last rating."""
    events = _events(spark, base_dir)
    per_pair = events.groupBy("user_id", "title_id").agg(
        F.max(F.struct("rated_at", "ingested_at", "rating")).alias("win"),
        F.count(F.lit(1)).alias("n"), F.min("rated_at").alias("first"))
    valid = F.when(in_range(F.col("win.rating")), F.col("win.rating"))
    return per_pair.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_titles"), F.sum("n").cast("long").alias("n_events"),
        F.avg(valid).alias("mean_rating"), F.min("first").alias("first_rated_at"),
        F.max("win.rated_at").alias("last_rated_at"))


def rating_value_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each rating value among distinct events, and their share."""
    counts = distinct_events(_events(spark, base_dir)).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_rows"))
    total = Window.partitionBy()
    # one row per rating value: the window runs over a handful of rows
    return counts.select("rating", "n_rows",
                         (F.col("n_rows") / F.sum("n_rows").over(total)).alias("share"))


def daily_rating_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of rated_at: distinct events, active users and titles touched."""
    events = distinct_events(_events(spark, base_dir)).withColumn("day", utc_date(F.col("rated_at")))
    return events.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("title_id").alias("n_titles"))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day of arrival: rows, late rows (over 24 h), skewed clocks and longest delay."""
    events = _events(spark, base_dir)
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("rated_at")
    return events.groupBy(utc_date(F.col("ingested_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(delay_us > F.lit(86_400_000_000), 1)).alias("n_late"),
        F.count(F.when(delay_us < 0, 1)).alias("n_skewed"),
        F.max(seconds_between(F.col("rated_at"), F.col("ingested_at"))).alias("max_delay_seconds"))


def hot_key_report(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The most frequent titles and users with their share of all rows, for skew planning."""
    events = _events(spark, base_dir)
    total = events.count()

    def kind(col: str, name: str) -> DataFrame:
        counts = events.groupBy(F.col(col).alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
        w = Window.orderBy(F.desc("n_rows"), F.asc("id"))
        # the global ranking only needs the best ``top`` ids, kept by a bounded top-k sort
        best = counts.orderBy(F.desc("n_rows"), F.asc("id")).limit(top)
        return best.select(F.lit(name).alias("kind"), F.row_number().over(w).alias("rank"),
                           "id", "n_rows")

    ranked = kind("title_id", "title").unionByName(kind("user_id", "user"))
    return ranked.select("kind", F.col("rank").cast("int").alias("rank"), "id", "n_rows",
                         (F.col("n_rows") / F.lit(float(max(total, 1)))).alias("share"))
