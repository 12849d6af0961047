"""Tests for loading and merging feeds."""

from __future__ import annotations

from datetime import timedelta

import pytest

from stationwise.jobs import load
from stationwise.operators.validation import check_foreign_keys
from stationwise.sources.inputs import read_input
from stationwise.sources.weekly_store import WeeklyStore
from tests.builders import (
    START,
    track_rows_read,
    make_feed_row,
    make_single_series_model,
    corrupt_parquet_data,
    stopped_before_commit,
    read_stored_output,
    table,
)
from tests.compare import collect_sorted_rows

NEWER_FEED = [
    make_feed_row(),
    make_feed_row(value=21.0, department_name="NORTE", station_name="Renamed"),
    make_feed_row(
        station_id="043", sensor_id="0008", zone_name="Río Nuevo", latitude=7.0
    ),
    make_feed_row(ts_text="never"),
]


def collect_model_tables(model):
    return {name: collect_sorted_rows(df) for name, df in model.tables().items()}


def test_load_writes_normalized_model_and_reports(spark, folder):
    feed = [
        make_feed_row(),
        make_feed_row(ts_text="2025 jun 2 12:00:00 am"),
        *NEWER_FEED[1:],
    ]
    load.load_feed(table(spark, "raw_feed", feed), folder)

    actual = collect_model_tables(load.read_model(spark, folder))
    assert len(actual.pop("observations")) == 3
    assert actual == {
        "departments": [(1, "NORTE")],
        "zones": [(1, "Río Claro"), (2, "Río Nuevo")],
        "municipalities": [(1, "San José", 1, 1), (2, "San José", 1, 2)],
        "stations": [
            ("042", "Peña Alta", 1, 6.25, -75.5),
            ("043", "Peña Alta", 2, 7.0, -75.5),
        ],
        "sensors": [("0007", "AIR 2 m"), ("0008", "AIR 2 m")],
    }
    assert collect_sorted_rows(read_stored_output(spark, folder, "rejected_rows")) == [
        (*feed[-1], "bad_time", "ts_text")
    ]
    conflicts = read_stored_output(spark, folder, "station_conflicts")
    assert collect_sorted_rows(conflicts, "station_name") == [
        ("Peña Alta",),
        ("Renamed",),
    ]
    assert set(
        collect_sorted_rows(
            read_stored_output(spark, folder, "key_violations"),
            "table_name",
            "key_name",
        )
    ) == {
        ("municipalities", "name_department"),
        ("sensors", "name"),
        ("observations", "series_time"),
    }
    assert read_stored_output(spark, folder, "orphans").isEmpty()
    counts_by_zone = spark.sql(
        "SELECT zone_name, count(*) FROM model_observation_locations GROUP BY 1"
    )
    assert collect_sorted_rows(counts_by_zone) == [("Río Claro", 2), ("Río Nuevo", 1)]


def test_reload_after_interruption_produces_same_tables(spark, awkward_dir, folder):
    feed = read_input(spark, awkward_dir, "raw_feed")
    expected = collect_model_tables(load.load_feed(feed, folder))
    with stopped_before_commit("stations"):
        load.load_feed(feed.filter("station_id = 'new'"), folder)
    load.load_feed(feed.repartition(5), folder)
    assert collect_model_tables(load.read_model(spark, folder)) == expected


@pytest.mark.parametrize("stop_at", ["municipalities", "observations"])
def test_merge_preserves_existing_rows_and_is_idempotent(spark, folder, stop_at):
    before = collect_model_tables(
        load.store_model(make_single_series_model(spark, [(START, 20)]), folder)
    )
    feed = table(spark, "raw_feed", NEWER_FEED)
    with stopped_before_commit(stop_at):
        load.merge_feed(feed, folder)
    assert check_foreign_keys(load.read_model(spark, folder)).isEmpty()

    inserted = load.merge_feed(feed, folder)
    assert collect_sorted_rows(inserted, "station_id", "value") == [
        ("042", 21),
        ("043", 20),
    ]
    after = collect_model_tables(load.read_model(spark, folder))
    assert all(set(before[name]) <= set(after[name]) for name in before)
    assert [len(rows) for rows in after.values()] == [1, 2, 2, 2, 2, 3]
    changes = read_stored_output(spark, folder, "station_changes")
    assert collect_sorted_rows(changes, "station_name", "stored.station_name") == [
        ("Renamed", "Peña Alta")
    ]

    assert load.merge_feed(feed, folder).isEmpty()
    assert collect_model_tables(load.read_model(spark, folder)) == after


def test_load_scans_feed_once(spark, folder):
    feed, rows_read = track_rows_read(table(spark, "raw_feed", NEWER_FEED))
    load.load_feed(feed, folder)
    assert rows_read.value == len(NEWER_FEED)


def test_merge_scans_only_week_partitions_in_feed(spark, folder):
    weeks = [START + timedelta(weeks=week) for week in range(4)]
    load.store_model(
        make_single_series_model(spark, [(week, 20) for week in weeks]), folder
    )
    corrupt_parquet_data(
        WeeklyStore(spark, f"{folder}/observations").read(
            week.date() for week in weeks[1:]
        )
    )
    inserted = load.merge_feed(table(spark, "raw_feed", NEWER_FEED), folder)
    assert collect_sorted_rows(inserted.selectExpr("value", "observation_id > 3")) == [
        (20, True),
        (21, True),
    ]


def test_resolve_staging_rerun_fills_only_missing_ids(spark, folder):
    model = make_single_series_model(spark, [])
    first_pass = load.resolve_staging(
        table(spark, "raw_feed", NEWER_FEED[1:3]), model, folder
    )
    assert collect_sorted_rows(first_pass, "zone_id", "municipality_id") == [
        (None, None),
        (1, 1),
    ]

    zones = table(spark, "zones", [(0, "RÍO CLARO"), (5, "río nuevo")])
    second_pass = load.resolve_staging(first_pass, model.replace(zones=zones), folder)
    assert collect_sorted_rows(second_pass, "zone_id", "municipality_id") == [
        (1, 1),
        (5, None),
    ]
