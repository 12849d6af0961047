"""Test that streaming jobs match batch results regardless of arrival order or interruptions."""

from __future__ import annotations

from datetime import timedelta

import pytest

from stationwise.jobs.lifecycle import sync_store
from stationwise.jobs.refresh import MONTHLY, StoredRollup
from stationwise.jobs.store import is_compacted
from stationwise.operators.feed import get_rejected_rows
from stationwise.operators.rollups import monthly_series
from stationwise.plans import sizes
from stationwise.queries import streams
from stationwise.queries.season import AS_OF
from stationwise.schemas import ARRIVALS_SCHEMA, RAW_FEED_SCHEMA, READING_COLUMNS
from stationwise.sources.inputs import read_input
from stationwise.sources.weekly_store import WeeklyStore
from stationwise.streaming.alerts import read_alerts, watch_outliers
from stationwise.streaming.gaps import read_gaps, watch_gaps
from stationwise.streaming.ingest import ingest_feed, open_ingest_store
from stationwise.streaming.replay import replay_as_stream
from stationwise.streaming.rollups import maintain_rollup
from tests import open_results
from tests.builders import (
    START,
    make_feed_row,
    stopped_before_commit,
    read_stored_output,
    table,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows


@pytest.fixture
def arrivals(spark, awkward_dir):
    """Return out-of-order messages interleaved with redeliveries."""
    return read_input(spark, awkward_dir, "arrivals")


def test_replay_produces_multiple_micro_batches(arrivals, folder):
    query = watch_gaps(replay_as_stream(arrivals, batches=4), folder)
    query.awaitTermination()
    assert [progress.batchId for progress in query.recentProgress] == [0, 1, 2, 3]


@pytest.mark.parametrize("stop_at", ["accepted", "rollup", "quarantine"])
def test_rollup_resumes_without_double_counting(
    spark, arrivals, awkward_dir, folder, stop_at
):
    stream = replay_as_stream(arrivals)
    rollup = StoredRollup.daily_series(spark, f"{folder}/rollup")
    with stopped_before_commit(stop_at, after=1):
        maintain_rollup(stream, rollup, folder).awaitTermination()
    maintain_rollup(stream, rollup, folder).awaitTermination()

    assert_matches_sql(rollup.read(), awkward_dir, streams.STREAM_DAILY_SERIES_SQL)
    rejected = arrivals.join(
        read_stored_output(spark, folder, "accepted"), "arrival_id", "anti"
    )
    quarantine = read_stored_output(spark, folder, "quarantine")
    assert_same_rows(quarantine.select(*arrivals.columns), rejected)
    assert set(collect_sorted_rows(quarantine, "reason")) == {
        ("incomplete",),
        ("too_late",),
    }


def test_ingestion_resumes_without_data_loss_or_duplicates(spark, awkward_dir, folder):
    feed = read_input(spark, awkward_dir, "raw_feed")
    stream = replay_as_stream(feed)
    with stopped_before_commit("quarantine", after=1):
        ingest_feed(stream, folder).awaitTermination()
    ingest_feed(stream, folder).awaitTermination()

    open_results.stream_feed_ingest(
        open_ingest_store(spark, folder).read(), awkward_dir
    )
    assert_same_rows(
        read_stored_output(spark, folder, "quarantine").drop("batch"),
        get_rejected_rows(feed),
    )


def test_ingestion_keeps_first_reading_per_series_timestamp(spark, folder):
    input_dir = f"{folder}/inbox"
    for value in (25.0, 10.0):
        table(spark, "raw_feed", [make_feed_row(value=value)]).write.parquet(
            input_dir, mode="append"
        )
        ingest_feed(
            spark.readStream.schema(RAW_FEED_SCHEMA).parquet(input_dir), folder
        ).awaitTermination()
    assert collect_sorted_rows(open_ingest_store(spark, folder).read(), "value") == [
        (25,)
    ]


def test_alerts_resume_with_original_iqr_fences(spark, arrivals, awkward_dir, folder):
    stream = replay_as_stream(arrivals)
    history = read_input(spark, awkward_dir, "observations")
    with stopped_before_commit("alerts", after=1):
        watch_outliers(stream, history, folder).awaitTermination()
    watch_outliers(stream, history.limit(0), folder).awaitTermination()
    assert_matches_sql(
        read_alerts(spark, folder), awkward_dir, streams.STREAM_OUTLIER_ALERTS_SQL
    )


def test_gap_detection_resumes_after_interruption(spark, arrivals, awkward_dir, folder):
    stream = replay_as_stream(
        arrivals.coalesce(1).sortWithinPartitions("received_at"), batches=5
    )
    with stopped_before_commit("runs", after=2):
        watch_gaps(stream, folder).awaitTermination()
    watch_gaps(stream, folder).awaitTermination()
    assert_matches_sql(
        read_gaps(spark, folder), awkward_dir, streams.STREAM_GAP_WATCH_SQL
    )


def test_late_readings_split_and_then_close_a_gap(spark, folder):
    def ingest_and_get_gap_hours(*hours):
        timestamps = [START + timedelta(hours=hour) for hour in hours]
        messages = [
            (hour, ts, "042", "0007", ts, 20.0, "°C")
            for hour, ts in zip(hours, timestamps)
        ]
        table(spark, "arrivals", messages).write.parquet(
            f"{folder}/inbox", mode="append"
        )
        stream = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(f"{folder}/inbox")
        watch_gaps(stream, folder).awaitTermination()
        return [
            gap_hours
            for _, gap_hours in collect_sorted_rows(
                read_gaps(spark, folder), "gap_start", "gap_hours"
            )
        ]

    assert ingest_and_get_gap_hours(0, 10) == [10]
    assert ingest_and_get_gap_hours(2010) == [10, 2000]
    assert ingest_and_get_gap_hours(4) == [4, 6, 2000]
    assert ingest_and_get_gap_hours(2, 7, -1000) == [1000, 2000]


def test_rollup_recomputes_only_affected_series_and_cleans_up_stale_files(
    spark, folder
):
    recomputed_ids = []

    def compute_and_record(readings):
        recomputed_ids.append(collect_sorted_rows(readings, "arrival_id"))
        return monthly_series(readings)

    def ingest_messages(*messages):
        rows = [
            (arrival_id, START, *series_key, START, 20.0, "°C")
            for arrival_id, *series_key in messages
        ]
        table(spark, "arrivals", rows).write.parquet(f"{folder}/inbox", mode="append")
        stream = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(f"{folder}/inbox")
        maintain_rollup(stream, rollup, folder).awaitTermination()

    rollup = StoredRollup(spark, f"{folder}/rollup", MONTHLY, compute_and_record)
    ingest_messages((1, "a", "x"), (2, "a", "y"), (3, "b", "x"))
    ingest_messages((4, "a", "x"))
    ingest_messages((5, "b", "x"))
    assert recomputed_ids[1:] == [[(1,), (4,)], [(3,), (5,)]]
    counts = collect_sorted_rows(rollup.read(), "station_id", "sensor_id", "readings")
    assert counts == [("a", "x", 2), ("a", "y", 1), ("b", "x", 2)]
    assert len(rollup.table.unused_folders()) == 1


def test_gap_detection_rewrites_only_affected_station_shard(spark, folder):
    def ingest_and_list_run_files(station_ids, ts):
        messages = [
            (0, ts, str(station_id), "0007", ts, 20.0, "°C")
            for station_id in station_ids
        ]
        table(spark, "arrivals", messages).write.parquet(
            f"{folder}/inbox", mode="append"
        )
        stream = spark.readStream.schema(ARRIVALS_SCHEMA).parquet(f"{folder}/inbox")
        watch_gaps(stream, folder).awaitTermination()
        return set(read_stored_output(spark, folder, "runs").inputFiles())

    files_before = ingest_and_list_run_files(range(100), START)
    assert (
        len(files_before) > 1
        and len(
            files_before - ingest_and_list_run_files([7], START + timedelta(hours=9))
        )
        == 1
    )
    assert collect_sorted_rows(read_gaps(spark, folder), "station_id", "gap_hours") == [
        ("7", 9)
    ]


def test_shared_store_jobs_resume_and_can_be_replayed(
    spark, arrivals, awkward_dir, folder
):
    feed = replay_as_stream(read_input(spark, awkward_dir, "raw_feed"))
    lines = replay_as_stream(read_input(spark, awkward_dir, "feed_lines"))
    with stopped_before_commit("incomplete_arrivals"):
        sync_store(feed, arrivals, lines, folder, AS_OF)
    store = sync_store(feed, arrivals, lines, folder, AS_OF)
    ingest_feed(feed, f"{folder}/again", store=store).awaitTermination()
    result = store.read().select(*READING_COLUMNS, "week_start", is_compacted(store))
    open_results.shared_store_lifecycle(result, awkward_dir)


@pytest.mark.parametrize("hot_from", [2, 1000], ids=["hot instants", "no hot instants"])
def test_micro_batch_write_uses_single_shuffle(spark, folder, monkeypatch, hot_from):
    original_write, plans = WeeklyStore._write, []

    def capture_plan_and_write(store, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(store, df)

    monkeypatch.setattr(WeeklyStore, "_write", capture_plan_and_write)
    monkeypatch.setattr(sizes, "ROWS_PER_GROUP", hot_from)
    input_dir = f"{folder}/inbox"
    later_ts = "2025 Jun 02 01:00:00 AM"
    first_batch = [make_feed_row(value=value) for value in (25.0, 24.0, 25.0)]
    second_batch = [
        make_feed_row(value=1.0),
        *(make_feed_row(ts_text=later_ts, value=v) for v in (9.0, 8.0, 9.0)),
    ]
    for batch in (first_batch, second_batch):
        table(spark, "raw_feed", batch).write.parquet(input_dir, mode="append")
        ingest_feed(
            spark.readStream.schema(RAW_FEED_SCHEMA).parquet(input_dir), folder
        ).awaitTermination()
    assert collect_sorted_rows(open_ingest_store(spark, folder).read(), "value") == [
        (8,),
        (24,),
    ]
    assert [(plan.count("- Exchange"), plan.count("- Sort [")) for plan in plans] == [
        (1, 1)
    ] * 2
