"""Reading the warehouse tables the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet table ``name`` stored under ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def rating_samples(events: DataFrame) -> DataFrame:
    """Training samples from the event table: every row, repeats included, rating as stored."""
    return events.select("user_id", "title_id", "rating")
