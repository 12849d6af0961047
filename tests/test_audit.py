"""Tests for the audit job's output tables."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.functions import raise_error

from stationwise import Model, Thresholds
from stationwise.jobs.audit import run_audit
from stationwise.operators import quality
from stationwise.queries import equivalent_sql
from stationwise.queries.quality import first_findings
from stationwise.queries.season import AUDIT_PERIOD
from tests.builders import (
    track_rows_read,
    make_hourly_readings,
    make_single_series_model,
    read_stored_output,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows

# Maps each audit table to the query that returns the same rows.
EQUIVALENT_QUERIES = {
    "table_counts": "table_counts",
    "geographic_distribution": "geographic_distribution",
    "station_catalog": "station_catalog",
    "sensor_catalog": "sensor_catalog",
    "period_summary": "period_summary",
    "monthly_volume": "monthly_volume",
    "station_activity": "station_activity",
    "series_statistics": "series_statistics",
    "sensor_statistics": "sensor_statistics",
    "sensor_problems": "sensor_problems",
    "gaps": "find_gaps",
    "gap_summary": "gap_summary",
    "cadence_check": "cadence_check",
    "limit_outliers": "limit_outliers",
    "iqr_outliers": "series_iqr_outliers",
    "exact_duplicates": "exact_duplicates",
    "near_duplicates": "near_duplicates",
    "sampling_intervals": "sampling_intervals",
    "station_scores": "station_quality_score",
    "station_problems": "station_problems",
}


def test_audit_writes_all_findings_and_overwrites_on_rerun(spark, awkward_dir, folder):
    run_audit(make_single_series_model(spark, make_hourly_readings([99] * 3)), folder)
    outputs = run_audit(Model.read(spark, awkward_dir), folder, AUDIT_PERIOD)
    for name, query in EQUIVALENT_QUERIES.items():
        assert_matches_sql(
            read_stored_output(spark, folder, name),
            awkward_dir,
            equivalent_sql()[query],
        )

    expected_df = first_findings(spark, awkward_dir).drop("check_name")
    assert_same_rows(
        outputs["first_findings"].select(*expected_df.columns), expected_df
    )


def test_audit_computes_top_findings_in_five_scans(spark, folder):
    readings = make_hourly_readings([20, 21, 22, 23, 24, 25, 1, 99])
    readings += [readings[0], readings[0], readings[1], readings[2]]
    for (ts, value), seconds in ((readings[3], 30), (readings[4], 6)):
        readings.append((ts + timedelta(seconds=seconds), value))
    model = make_single_series_model(spark, readings)
    observations, rows_read = track_rows_read(model.observations)
    outputs = run_audit(model.replace(observations=observations), folder)
    assert rows_read.value == 5 * len(readings)
    assert collect_sorted_rows(
        outputs["first_findings"], "check_name", "ranking", "findings", "value"
    ) == [
        *(
            ("exact_duplicates", *finding)
            for finding in [(1, 3, 20), (2, 3, 22), (3, 3, 21)]
        ),
        *(("iqr_outliers", *finding) for finding in [(1, 2, 99), (2, 2, 1)]),
        *(("limit_outliers", *finding) for finding in [(1, 2, 99), (2, 2, 1)]),
        *(("near_duplicates", *finding) for finding in [(1, 2, 24), (2, 2, 23)]),
    ]


def test_missing_column_fails_schema_validation(spark, folder):
    for name, df in (
        make_single_series_model(spark, make_hourly_readings([99])).tables().items()
    ):
        df.withColumnRenamed("value", "reading").write.parquet(
            f"{folder}/{name}.parquet"
        )
    with pytest.raises(ValueError, match="value should be double but is absent"):
        run_audit(Model.read(spark, folder), f"{folder}/audit")


def test_custom_thresholds_apply_to_station_scores(spark, awkward_dir, folder):
    model = Model.read(spark, awkward_dir)
    thresholds = Thresholds(
        normal_max=25, iqr_factor=1, max_gap_hours=1, include_zscore=True
    )
    findings = quality.count_findings_by_series(model.observations, thresholds)
    outputs = run_audit(model, folder, thresholds=thresholds)
    assert_same_rows(outputs["station_scores"], quality.station_scores(model, findings))
    assert (
        not outputs["first_findings"].filter("check_name = 'zscore_outliers'").isEmpty()
    )


def test_failed_step_raises_and_writes_no_report(spark, folder):
    model = make_single_series_model(spark, make_hourly_readings([20, 21]))
    failing_df = model.observations.withColumn(
        "unit", raise_error("disk gone").cast("string")
    )
    with pytest.raises(Exception, match="disk gone"):
        run_audit(model.replace(observations=failing_df), folder)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_stored_output(spark, folder, "report")
