"""End-to-end tests that chain jobs through the CLI, using synthetic files on disk."""

from __future__ import annotations

import csv
import json
from datetime import timedelta
from pathlib import Path

import pytest

from stationwise.cli import main
from stationwise.jobs.load import store_model
from stationwise.operators.validation import ValidationError
from stationwise.schemas import RAW_FEED_SCHEMA
from tests.builders import (
    START,
    make_feed_row,
    make_hourly_readings,
    make_single_series_model,
    read_stored_output,
    table,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def run(spark, capsys, folder):
    """Provide a CLI runner that expands `@` to the test directory and returns stdout."""

    def run_command(command, *extra_args):
        main([arg.replace("@", folder) for arg in command.split()] + list(extra_args))
        return capsys.readouterr().out

    return run_command


def write_feed_csv(path: Path, *days: int) -> None:
    path.parent.mkdir(exist_ok=True)
    rows = [
        make_feed_row(ts_text=f"2025 Jun {day} 1:00:00 PM", station_name='A; "B"')
        for day in days
    ]
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([RAW_FEED_SCHEMA.names, *rows, ["cut", "short"]])


def test_pipeline_from_feed_import_to_store_maintenance(spark, run, tmp_path, folder):
    write_feed_csv(tmp_path / "inbox/first.csv", 2, 2, 3)
    run("import-feed @/inbox @/feed")
    run("load @/feed/staging @/model")
    write_feed_csv(tmp_path / "inbox/second.csv", 3, 10, 20)
    run("import-feed @/inbox @/feed")
    assert collect_sorted_rows(
        read_stored_output(spark, folder, "feed/malformed_lines")
    ) == [
        ("first.csv", "cut,short"),
        ("second.csv", "cut,short"),
    ]
    assert " 2|" in run("merge @/feed/staging @/model")
    run("check @/model")
    assert "Río Claro" in run(
        "sql @/model", "SELECT zone_name FROM model_station_locations"
    )

    run("build-store @/model @/store --cutoff 2026-01-01")
    run("trim @/store/readings --cutoff 2025-06-15")
    assert "0 weeks" in run("compact @/store/readings --as-of 2025-06-20 --age 30")
    assert "1 weeks" in run("compact @/store/readings --as-of 2025-06-20")
    run("rollup daily-municipality @/store/readings @/days --model @/model")
    run(
        "rollup daily-municipality @/store/readings @/days --model @/model --as-of 2025-06-12"
    )
    assert "2025-06-10" in run(
        "latest daily-municipality @/days --model @/model --rows 1"
    )
    run(
        "rollup daily-series @/store/readings @/few --as-of 2025-06-12 --open-days 9 --margin 48"
    )
    assert read_stored_output(spark, folder, "few").count() == 1
    assert read_stored_output(spark, folder, "days").count() == 3
    run("expire @/store/readings --as-of 2026-06-10 --years 1")
    assert "2025-06-02" not in run("inventory @/store/readings")

    def list_part_files(directories):
        return sorted(
            file for path in directories.split() for file in Path(path).rglob("part-*")
        )

    active_files = list_part_files(run("folders @/store/readings"))
    unused_files = list_part_files(run("folders @/store/readings --unused"))
    assert [file.parent.name for file in active_files] == ["week_start=2025-06-09"]
    assert sorted(active_files + unused_files) == list_part_files(
        f"{folder}/store/readings"
    )
    assert "1 rows" in run(
        "maintain @/store/readings --cutoff 2025-06-15 --as-of 2025-06-20"
    )
    assert list_part_files(f"{folder}/store/readings") == active_files


def test_exports_are_readable_by_standard_json_and_csv_parsers(run, awkward_dir):
    run(f"export {awkward_dir} @")
    export_dirs = run(f"export {awkward_dir} @").split()
    assert len(export_dirs) == 12

    def list_station_files(file_format):
        [folder] = (
            path for path in export_dirs if path.endswith(f"/{file_format}/stations")
        )
        return Path(folder).rglob("part-*")

    json_records, csv_records = [], []
    for file in list_station_files("json"):
        json_records += map(json.loads, file.read_bytes().splitlines())
    for file in list_station_files("csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            csv_records += csv.DictReader(lines, delimiter=";")
    for records in (json_records, csv_records):
        stations_by_id = {record["station_id"]: record for record in records}
        assert len(records) == len(stations_by_id) == 11
        assert stations_by_id["042"]["station_name"] == 'Alta; "La Vieja", km 1'
        assert stations_by_id["042"]["municipality_name"] == "San José"


def test_dimension_files_are_routed_by_file_name(spark, run, tmp_path, folder):
    files = {
        "sensors.csv": "\ufeffid;name\r\n0007;AIR 2 m\r\n0008\r\n",
        "zones_1.json": '[\n {"_id": {"$oid": "abc"},\n  "name": "R\\u00edo"}\n]',
        "zones_2.json": '[{"name": "cut',
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())
    run("import-dimensions @/in @/csv")
    run("import-dimensions @/in @/json --json")
    assert collect_sorted_rows(
        read_stored_output(spark, folder, "csv/sensors"), "record_id"
    ) == [("0007",)]
    assert collect_sorted_rows(
        read_stored_output(spark, folder, "csv/malformed_lines"), "line_number"
    ) == [(3,)]
    assert collect_sorted_rows(
        read_stored_output(spark, folder, "json/zones"), "doc_id", "record_name"
    ) == [("abc", "Río")]
    assert collect_sorted_rows(
        read_stored_output(spark, folder, "json/unreadable_files")
    ) == [("zones_2.json", "zones")]


def test_stream_feed_ingests_csv_files(spark, run, tmp_path, folder):
    for name, days in {"first.csv": (2, 3), "second.csv": (3, 4, 31)}.items():
        write_feed_csv(tmp_path / "inbox" / name, *days)
        run("stream-feed @/inbox @")
    expected = {"readings": 3, "quarantine": 1, "malformed_lines": 2}
    assert {
        name: read_stored_output(spark, folder, name).count() for name in expected
    } == expected


def test_arrivals_update_store_rollup_alerts_and_gaps(spark, run, folder):
    store_model(
        make_single_series_model(spark, make_hourly_readings([20, 21, 22, 23])),
        f"{folder}/model",
    )
    later_ts = START + timedelta(hours=7)
    messages = [(1, START, "042", "0007", START, 30.0, "°C")]
    messages += [(2, later_ts, "042", "0007", later_ts, 21.0, "°C")]
    table(spark, "arrivals", messages).write.parquet(f"{folder}/inbox")

    run("build-store @/model @/store --cutoff 2026-01-01")
    run("upsert @/store/readings @/inbox @/store/incomplete")
    assert collect_sorted_rows(
        read_stored_output(spark, folder, "store/readings"), "ts", "value"
    )[0] == (START, 30)
    run("stream-rollup monthly-series @/inbox @/months")
    assert collect_sorted_rows(
        read_stored_output(spark, folder, "months/rollup"), "median_value"
    ) == [(25.5,)]
    run("stream-alerts @/inbox @/model @/watch --normal-max 29")
    alerts = read_stored_output(spark, folder, "watch/alerts")
    assert collect_sorted_rows(alerts, "limit_kind", "iqr_kind") == [
        ("above_normal", "high")
    ]
    assert " 7.0|" in run("stream-gaps @/inbox @/gaps")


def test_documents_are_migrated(run, awkward_dir):
    assert "metadata" in run(f"migrate {awkward_dir}/import_docs.parquet @")


def test_documents_are_validated(run, awkward_dir):
    assert "broken_rule" in run(f"validate-documents {awkward_dir}/store_docs.parquet")
    with pytest.raises(ValidationError):
        run(f"validate-documents {awkward_dir}/store_docs.parquet --strict")


def test_audit_feed_then_compare_models(spark, run, folder):
    table(spark, "raw_feed", [make_feed_row(value=250.0)]).write.parquet(
        f"{folder}/feed"
    )
    assert "excellent" in run("audit-feed @/feed @/out")
    run("compare-models @/out/model @/models --cutoff 2026-01-01")
    excluded_counts = collect_sorted_rows(
        read_stored_output(spark, folder, "models/comparison"), "model_name", "left_out"
    )
    assert excluded_counts == [("documents", 1), ("relational", 0), ("timeseries", 0)]


def test_audit_accepts_threshold_options(run, awkward_dir):
    stdout = run(f"audit {awkward_dir} @ --start 2025-01-01 --max-gap-hours 99999")
    assert ["gaps", "|", "0"] in [line.split() for line in stdout.splitlines()]


def test_check_rejects_invalid_model(run, awkward_dir):
    with pytest.raises(ValidationError):
        run(f"check {awkward_dir}")


def test_queries_are_listed_run_and_stored(run, awkward_dir):
    assert "station_quality_score" in run("queries")
    run(f"query table_counts {awkward_dir} --out @/counts")
    assert "municipalities" in run("show @/counts")
