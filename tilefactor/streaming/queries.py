"""Streaming queries over the warehouse tables, each run until it has caught up.

Output, progress and state live in ``work_dir``. A query started again with the same
folder, in this session or a later one, goes on where it stopped; by default each call
takes a new folder below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilefactor.config import scratch_path
from tilefactor.plans.stored_model import MODEL_K, stored_title_vectors, stored_user_vectors
from tilefactor.streaming import events as streams


def _source(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_ingest_events(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct rating events appended exactly once from the event stream."""
    work = work_dir or scratch_path(spark, "stream_ingest")
    return streams.ingest_events(spark, _source(base_dir, "rating_events"), f"{work}/table",
                                 f"{work}/checkpoint")


def stream_title_counts(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-title distinct events, users and latest rating time, maintained from the stream."""
    work = work_dir or scratch_path(spark, "stream_title_counts")
    return streams.title_counts(spark, _source(base_dir, "rating_events"), f"{work}/out",
                                f"{work}/checkpoint")


def stream_daily_counts_watermark(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily per-title counts closed after a two-day lateness allowance."""
    work = work_dir or scratch_path(spark, "stream_daily")
    return streams.daily_title_counts(spark, _source(base_dir, "rating_events"), f"{work}/table",
                                      f"{work}/checkpoint")


def stream_current_ratings(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The current-ratings table kept up to date by merging each arriving batch."""
    work = work_dir or scratch_path(spark, "stream_current")
    return streams.current_ratings_stream(spark, _source(base_dir, "rating_events"),
                                          f"{work}/table", f"{work}/checkpoint")


def stream_score_requests(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every scoring request answered exactly once as it arrives."""
    work = work_dir or scratch_path(spark, "stream_scores")
    # packed once, not again for every batch
    users, titles = stored_user_vectors(spark, base_dir).checkpoint(), stored_title_vectors(spark, base_dir).checkpoint()
    return streams.score_request_stream(spark, _source(base_dir, "score_requests"), users, titles,
                                        f"{work}/table", f"{work}/checkpoint", k=MODEL_K)
