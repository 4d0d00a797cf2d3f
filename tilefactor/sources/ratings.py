"""Reading ratings from the two export layouts into ``(user_id, title_id, rating)``.

* CSV exports: headerless ``user_id,title_id,rating`` lines (see ``rating_lines``).
* Per-title folders: one file per title with a ``<title_id>:`` header (see ``title_files``).

``read_ratings`` picks the layout from the path the way the original command line
did: a ``.`` in the last path segment means CSV files, anything else (including a
path ending in ``/``) a per-title folder. Unless ``strict`` is off, the job that uses the
ratings fails at an invalid line or file and names it; the whole-job functions quarantine
them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilefactor.sources.rating_lines import parse_rating_lines, read_rating_lines
from tilefactor.sources.title_files import judge_title_lines, parse_title_lines, read_title_lines

FORMATS = ("auto", "csv", "files")


def read_ratings_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Ratings from headerless CSV files; extra fields and blank lines are ignored."""
    return parse_rating_lines(read_rating_lines(spark, path), strict).select("user_id", "title_id", "rating")


def read_ratings_grouped(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Ratings from a folder with one file per title; the title id comes from each header."""
    lines = read_title_lines(spark, path)
    return parse_title_lines(lines, judge_title_lines(lines).checkpoint(), strict).select("user_id", "title_id", "rating")


def detect_format(path: str) -> str:
    """'csv' when the last path segment contains a dot, otherwise 'files'."""
    return "csv" if "." in path.split("/")[-1] else "files"


def read_ratings(spark: SparkSession, path: str, format: str = "auto", strict: bool = True) -> DataFrame:
    """Ratings from either layout; ``format`` is 'auto', 'csv' or 'files'."""
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    chosen = detect_format(path) if format == "auto" else format
    if chosen == "csv":
        return read_ratings_csv(spark, path, strict)
    return read_ratings_grouped(spark, path, strict)
