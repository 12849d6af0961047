"""Tests for building and maintaining the weekly store."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from stationwise import Model, Period
from stationwise.jobs import store as jobs
from stationwise.queries.season import CUTOFF
from stationwise.queries.store import TIMESERIES_UPSERT_SQL
from stationwise.schemas import SERIES_TIME_KEY
from stationwise.sources import tables
from stationwise.sources.inputs import read_input
from stationwise.sources.weekly_store import WeeklyStore, with_week
from tests.builders import (
    START,
    make_single_series_model,
    stopped_before_commit,
    read_stored_output,
    table,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows

WEEKS = [date(2025, 6, 2), date(2025, 6, 9), date(2025, 6, 16)]


@pytest.fixture
def store(spark, folder):
    """Return a store with three weeks of daily readings, each at midnight."""
    readings = [(START + timedelta(days=day), day) for day in range(21)]
    store = WeeklyStore(spark, f"{folder}/readings")
    store.overwrite(
        with_week(
            make_single_series_model(spark, readings).observations.drop(
                "observation_id"
            )
        )
    )
    return store


def test_build_report_reconciles_row_counts(spark, awkward_dir, folder):
    model = Model.read(spark, awkward_dir)
    with stopped_before_commit("readings"):
        jobs.build_store(model, folder, CUTOFF)
    built_store = jobs.build_store(model, folder, CUTOFF)

    report = read_stored_output(spark, folder, "report").first()
    quarantine = read_stored_output(spark, folder, "quarantine")
    assert report.source_rows == sum(report[1:]) == model.observations.count()
    assert report.cutoff_rows == Period(start=CUTOFF).select(model.observations).count()
    assert report.stored_rows == built_store.read().count()
    assert report.quarantined_rows == quarantine.count()
    reasons = {reason for (reason,) in collect_sorted_rows(quarantine, "reason")}
    assert reasons == {"conflict", "unknown_sensor", "unknown_station"}


def test_upsert_result_is_independent_of_order_and_batching(spark, awkward_dir, folder):
    arrivals = read_input(spark, awkward_dir, "arrivals")
    store = WeeklyStore(spark, f"{folder}/readings")
    store.overwrite(
        with_week(
            jobs.deduplicate_by_latest_id(
                read_input(spark, awkward_dir, "observations")
            )
        )
    )
    quarantine_path = f"{folder}/quarantine"
    jobs.upsert(store, arrivals.filter("arrival_id % 2 = 1"), quarantine_path)
    with stopped_before_commit("readings"):
        jobs.upsert(store, arrivals, quarantine_path)
    for batch_filter in ("arrival_id % 2 = 0", "arrival_id % 3 = 0"):
        jobs.upsert(store, arrivals.filter(batch_filter), quarantine_path)

    assert_matches_sql(jobs.upsert_outcomes(store), awkward_dir, TIMESERIES_UPSERT_SQL)
    assert_same_rows(
        read_stored_output(spark, folder, "quarantine"),
        arrivals.subtract(arrivals.dropna()),
    )


def test_upsert_rewrites_only_weeks_with_updates(spark, store, folder):
    second_week_files, third_week_files = (
        set(store.read([week]).inputFiles()) for week in WEEKS[1:]
    )
    correction = (1, START, "042", "0007", START, 9.5, "°C")
    late_arrival = (2, START, "042", "0007", datetime(2025, 6, 10, 6), 8.5, "°C")
    jobs.upsert(
        store,
        table(spark, "arrivals", [correction, late_arrival]),
        f"{folder}/quarantine",
    )
    assert set(store.read([WEEKS[1]]).inputFiles()) > second_week_files
    assert set(store.read([WEEKS[2]]).inputFiles()) == third_week_files
    changed = jobs.upsert_outcomes(store).filter("outcome != 'unchanged'")
    assert collect_sorted_rows(changed, "value", "outcome") == [
        (8.5, "inserted"),
        (9.5, "updated"),
    ]


def test_unchanged_upsert_skips_rewrite_but_supersedes_earlier_messages(
    spark, store, folder
):
    def upsert_and_read_value(arrival_id, value):
        message = (arrival_id, START, "042", "0007", START, value, "°C")
        jobs.upsert(store, table(spark, "arrivals", [message]), f"{folder}/quarantine")
        return collect_sorted_rows(store.read(), "ts", "value")[0][1]

    parts_before = store.parts()
    assert [upsert_and_read_value(5, 0.0), upsert_and_read_value(4, 7.0)] == [0, 0]
    assert store.parts() == parts_before
    assert [
        upsert_and_read_value(6, 8.0),
        upsert_and_read_value(5, 0.0),
        upsert_and_read_value(9, 8.0),
        upsert_and_read_value(7, 0.0),
    ] == [8, 8, 8, 8]


def test_maintenance_leaves_only_live_rows_on_disk(store):
    date_kwargs = {"cutoff": datetime(2025, 6, 18), "as_of": datetime(2028, 6, 10)}
    with stopped_before_commit("readings", after=2):
        jobs.maintain(store, **date_kwargs)
    report = jobs.maintain(store, **date_kwargs)
    assert collect_sorted_rows(store.read_files(), "value") == [
        (day,) for day in range(7, 16)
    ]
    assert (report.rows_after, report.left_to_owner) == (9, [])
    assert report.rows_before > 21 and report.bytes_before > report.bytes_after
    assert jobs.maintain(store, **date_kwargs) == (*report[2:4], *report[2:])


def test_maintenance_reports_but_never_deletes_files_from_other_runs(
    store, monkeypatch
):
    monkeypatch.setitem(tables._written_folders, f"{store.path}/data", {})
    [previous_run_path] = {
        week_path.rpartition("/")[0] for week_path in store.folders()
    }
    report = jobs.maintain(store, datetime(2025, 6, 18), datetime(2028, 6, 10))
    assert report.left_to_owner == [previous_run_path]
    assert (report.rows_after, store.read().count()) == (21 + 9, 9)


def test_weeks_with_few_late_readings_are_filtered_before_join(spark, store):
    two_key_broadcast_session = spark.newSession()
    two_key_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "150")
    incoming_rows = [(START + timedelta(days=day), 0) for day in (1, 14, 15, 16)]
    readings = make_single_series_model(
        two_key_broadcast_session, incoming_rows
    ).observations
    candidates = WeeklyStore(two_key_broadcast_session, store.path).candidates_for(
        readings, SERIES_TIME_KEY
    )
    assert [day for (day,) in collect_sorted_rows(candidates, "value")] == [
        1,
        *range(14, 21),
    ]


def test_trim_rewrites_only_cutoff_week(store):
    cutoff = datetime(2025, 6, 11)
    first_week_files = store.read(WEEKS[:1]).inputFiles()
    with stopped_before_commit("readings"):
        jobs.trim_from(store, cutoff)
    assert store.read().count() == 21

    assert [
        week[1:4] for week in collect_sorted_rows(jobs.trim_from(store, cutoff))
    ] == [
        (7, 0, 7),
        (7, 5, 2),
        (7, 7, 0),
    ]
    assert store.weeks() == WEEKS[:2]
    assert store.read(WEEKS[:1]).inputFiles() == first_week_files

    parts_before = store.parts()
    assert collect_sorted_rows(jobs.trim_from(store, cutoff), "rows_deleted") == [
        (0,),
        (0,),
    ]
    assert store.parts() == parts_before


def test_week_expires_only_when_fully_outside_retention_period(store):
    jobs.expire(store, datetime(2028, 6, 8, 23, 59))
    assert store.weeks() == WEEKS
    jobs.expire(store, datetime(2028, 6, 9))
    assert store.weeks() == WEEKS[1:]
    assert collect_sorted_rows(jobs.expire(store, datetime(2028, 6, 9)), "expired") == [
        (False,),
        (False,),
    ]


def test_compaction_rewrites_files_and_preserves_rows(store):
    rows_before = collect_sorted_rows(store.read())
    recent_files = store.read(WEEKS[2:]).inputFiles()
    as_of = datetime(2025, 6, 23)
    with stopped_before_commit("readings"):
        jobs.compact(store, as_of)
    assert [jobs.compact(store, as_of) for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(store.read()) == rows_before
    assert store.read(WEEKS[2:]).inputFiles() == recent_files

    [parquet_file] = (
        pq.ParquetFile(urlparse(path).path)
        for path in store.read(WEEKS[:1]).inputFiles()
    )
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    assert parquet_file.read()["value"].to_pylist() == [6, 5, 4, 3, 2, 1, 0]


def test_late_reading_makes_week_eligible_for_recompaction(store):
    jobs.compact(store, datetime(2026, 1, 1))
    store.append(store.read(WEEKS[:1]).limit(1))
    assert collect_sorted_rows(jobs.inventory(store), "compacted", "readings") == [
        (False, 8),
        *[(True, 7)] * 2,
    ]
    assert jobs.compact(store, datetime(2026, 1, 1)) == 1


@pytest.mark.parametrize(
    ("period", "readings", "weeks"),
    [
        (Period(), 21, 3),
        (Period(start=datetime(2025, 6, 15)), 8, 2),
        (Period(end=datetime(2025, 6, 9)), 7, 1),
        (Period(end=datetime(2025, 6, 9), end_inclusive=True), 8, 2),
        (Period(start=datetime(2026, 1, 1)), 0, 0),
    ],
)
def test_read_period_prunes_week_partitions(store, period, readings, weeks):
    actual = store.read_period(period)
    assert (actual.count(), len(actual.inputFiles())) == (readings, weeks)
    assert collect_sorted_rows(period.select(store.read())) == collect_sorted_rows(
        actual
    )
