"""Streaming jobs: a run stopped after part of the input and started again ends with the
same table as the batch query over all of it, with nothing lost or counted twice."""

import os
import shutil
import tempfile

import pandas as pd
import pytest

from tests.helpers import assert_same_rows
from tilefactor.plans import event_reports, stored_model
from tilefactor.streaming import events as streams
from tilefactor.streaming import queries


@pytest.fixture(scope="module")
def arriving(data_dir):
    """The sf0.01 events cut into five files in stored order, and a folder to deliver them into."""
    events = pd.read_parquet(f"{data_dir}/sf0.01/rating_events.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{work}/parts")
    size = len(events) // 5 + 1
    for n in range(5):
        events.iloc[n * size:(n + 1) * size].to_parquet(f"{work}/parts/part-{n}.parquet", index=False)
    return work, events


def deliver(work, names, inbox):
    os.makedirs(inbox, exist_ok=True)
    for name in names:
        shutil.copy(f"{work}/parts/{name}", f"{inbox}/{name}")


def run_in_two_goes(work, job):
    inbox = tempfile.mkdtemp(prefix="inbox-", dir=work)
    state = tempfile.mkdtemp(prefix="state-", dir=work)
    deliver(work, ["part-0.parquet", "part-1.parquet"], inbox)
    job(inbox, state)
    deliver(work, ["part-2.parquet", "part-3.parquet", "part-4.parquet"], inbox)
    return job(inbox, state)


def test_ingest_resumes_without_loss_or_repeats(spark, arriving):
    work, events = arriving
    out = run_in_two_goes(work, lambda inbox, state: streams.ingest_events(
        spark, inbox, f"{state}/table", f"{state}/checkpoint", files_per_batch=1))
    expected = events.drop_duplicates()
    assert_same_rows(out.toPandas()[list(expected.columns)], expected)


def test_current_ratings_merge_equals_batch_upsert(spark, arriving, data_dir):
    work, _ = arriving
    out = run_in_two_goes(work, lambda inbox, state: streams.current_ratings_stream(
        spark, inbox, f"{state}/table", f"{state}/checkpoint", files_per_batch=2))
    batch = event_reports.upsert_current_ratings(spark, f"{data_dir}/sf0.01")
    assert_same_rows(out.toPandas(), batch.toPandas())


def test_a_replayed_batch_counts_once_and_merged_states_change_nothing(spark, arriving, data_dir):
    work, _ = arriving
    state = tempfile.mkdtemp(prefix="state-", dir=work)
    inbox = tempfile.mkdtemp(prefix="inbox-", dir=work)
    deliver(work, [f"part-{n}.parquet" for n in range(5)], inbox)
    def run():
        return streams.current_ratings_stream(spark, inbox, f"{state}/table", f"{state}/checkpoint",
                                              merge_every=2, files_per_batch=1)
    run()
    assert sorted(os.listdir(f"{state}/table/merged")) == ["upto=1", "upto=3"]
    for name in ("4", ".4.crc"):  # as if the run had stopped before it noted its last batch
        os.remove(f"{state}/checkpoint/commits/{name}")
    batch = event_reports.upsert_current_ratings(spark, f"{data_dir}/sf0.01")
    assert_same_rows(run().toPandas(), batch.toPandas())


def test_a_query_goes_on_in_its_folder(spark, arriving):
    work, events = arriving
    warehouse = tempfile.mkdtemp(prefix="tables-", dir=work)
    state = tempfile.mkdtemp(prefix="state-", dir=work)
    for part in (["part-0.parquet"], [f"part-{n}.parquet" for n in range(1, 5)]):
        deliver(work, part, f"{warehouse}/rating_events.parquet")
        out = queries.stream_ingest_events(spark, warehouse, work_dir=state)
    expected = events.drop_duplicates()
    assert_same_rows(out.toPandas()[list(expected.columns)], expected)


def test_title_counts_resume(spark, arriving):
    work, events = arriving
    out = run_in_two_goes(work, lambda inbox, state: streams.title_counts(
        spark, inbox, f"{state}/out", f"{state}/checkpoint", files_per_batch=1))
    distinct = events.drop_duplicates()
    expected = distinct.groupby("title_id").agg(
        n_events=("user_id", "size"), n_users=("user_id", "nunique"),
        last_rated_at=("rated_at", "max")).reset_index()
    assert_same_rows(out.toPandas(), expected)


def test_score_requests_answered_once(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    requests = pd.read_parquet(f"{base}/score_requests.parquet")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.mkdir(f"{work}/parts")
    half = len(requests) // 2
    requests.iloc[:half].to_parquet(f"{work}/parts/a.parquet", index=False)
    requests.iloc[half:].to_parquet(f"{work}/parts/b.parquet", index=False)
    inbox, state = f"{work}/inbox", f"{work}/state"
    users = stored_model.stored_user_vectors(spark, base)
    titles = stored_model.stored_title_vectors(spark, base)
    deliver(work, ["a.parquet"], inbox)
    streams.score_request_stream(spark, inbox, users, titles, f"{state}/t", f"{state}/c")
    deliver(work, ["b.parquet"], inbox)
    out = streams.score_request_stream(spark, inbox, users, titles, f"{state}/t", f"{state}/c")
    batch = stored_model.score_request_predictions(spark, base)
    assert_same_rows(out.toPandas(), batch.toPandas())


def test_daily_counts_drop_only_late_events(spark, arriving):
    work, events = arriving
    out = run_in_two_goes(work, lambda inbox, state: streams.daily_title_counts(
        spark, inbox, f"{state}/table", f"{state}/checkpoint", lateness="2 days",
        files_per_batch=1)).toPandas()
    distinct = events.drop_duplicates()
    exact = distinct.groupby([distinct.rated_at.dt.tz_convert("UTC").dt.date, "title_id"]).size()
    assert len(out) > 0
    for r in out.itertuples():
        assert r.n_events <= exact[(r.day, r.title_id)]
    assert out.n_events.sum() >= 0.9 * len(distinct)


def test_a_table_streams_alike_as_one_file_and_as_a_folder(spark, arriving):
    work, events = arriving
    warehouse = tempfile.mkdtemp(prefix="tables-", dir=work)
    deliver(work, [f"part-{n}.parquet" for n in range(5)], f"{warehouse}/folder/rating_events.parquet")
    os.mkdir(f"{warehouse}/file")
    events.to_parquet(f"{warehouse}/file/rating_events.parquet", index=False)
    for name in ("stream_ingest_events", "stream_title_counts", "stream_daily_counts_watermark",
                 "stream_current_ratings"):
        whole, parts = (getattr(queries, name)(spark, f"{warehouse}/{kind}").toPandas() for kind in ("file", "folder"))
        assert len(whole)
        assert_same_rows(parts, whole)
