"""Merging batches into the stored current-ratings table."""

import tempfile

import pytest

from tests.helpers import assert_same_rows
from tilefactor.plans.event_reports import merge_into_table
from tilefactor.sources.tables import read_table


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "rating_events").cache()


def test_halves_in_any_order_equal_one_merge(spark, events):
    whole = merge_into_table(spark, events, folder()).toPandas()
    halves = [events.where("user_id % 2 = 0 and title_id % 3 = 0"), events.where("not (user_id % 2 = 0 and title_id % 3 = 0)")]
    late = events.where("minute(rated_at) < 30"), events.where("minute(rated_at) >= 30")
    for first, second in (halves, halves[::-1], late, late[::-1]):
        path = folder()
        merge_into_table(spark, first, path)
        assert_same_rows(merge_into_table(spark, second, path).toPandas(), whole)


def test_a_batch_counts_once(spark, events):
    path = folder()
    once = merge_into_table(spark, events, path).toPandas()
    assert_same_rows(merge_into_table(spark, events, path).toPandas(), once)


def test_a_failed_merge_leaves_the_table_readable(spark, events):
    path = folder()
    before = merge_into_table(spark, events.limit(50).cache(), path).toPandas()
    broken = events.withColumn("rating", events.rating + 1).selectExpr(
        "user_id", "title_id", "if(user_id > 0, raise_error('made up for the test'), rating) as rating", "rated_at", "ingested_at", "client")
    with pytest.raises(Exception, match="made up for the test"):
        merge_into_table(spark, broken, path)
    assert_same_rows(merge_into_table(spark, events.limit(50).cache(), path).toPandas(), before)
