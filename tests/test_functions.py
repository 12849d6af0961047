"""Tests for column functions, periods and schemas. All malformed inputs are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from stationwise import Period, Thresholds
from stationwise.functions import json_fields, times
from stationwise.functions.aggregates import pooled_mean_over, pooled_sd
from stationwise.functions.rounding import round_half_away, round_half_even
from stationwise.schemas import RAW_FEED_SCHEMA, enforce_schema
from stationwise.sources import feed_files
from tests.awkward_tables import INVALID_FEED_TIMESTAMPS
from tests.builders import make_feed_row, table
from tests.compare import collect_sorted_rows


def apply(spark, column_fn, inputs):
    df = spark.range(1).select(explode(lit(list(inputs))).alias("given"))
    return [result for (result,) in df.select(column_fn(F.col("given"))).collect()]


def test_feed_timestamps_use_twelve_hour_clock(spark):
    expected = {
        "2025 Jan 05 12:30:00 AM": datetime(2025, 1, 5, 0, 30),
        "2025 Jan 05 12:30:00 PM": datetime(2025, 1, 5, 12, 30),
        " 2025 dEC 5 1:02:03 pm ": datetime(2025, 12, 5, 13, 2, 3),
        "2024 Feb 29 11:59:59 PM": datetime(2024, 2, 29, 23, 59, 59),
        "2025 Mar 9 02:30:00 AM": datetime(2025, 3, 9, 2, 30),
    }
    assert apply(spark, times.parse_feed_time, expected) == list(expected.values())
    assert set(apply(spark, times.parse_feed_time, INVALID_FEED_TIMESTAMPS)) == {None}


def test_iso_timestamps_are_converted_to_utc(spark):
    expected = {
        "2025-01-01 00:00:00": datetime(2025, 1, 1),
        "2025-01-01T00:00:00.250Z": datetime(2025, 1, 1, 0, 0, 0, 250_000),
        "2025-01-01T00:00:00+05:30": datetime(2024, 12, 31, 18, 30),
        "2025-01-01T00:00:00-00:30": datetime(2025, 1, 1, 0, 30),
        "2025-02-29T00:00:00": None,
        "2025-01-01T00:00:00+25:00": None,
    }
    assert apply(spark, times.parse_iso_time, expected) == list(expected.values())


def test_timestamp_arithmetic_ignores_session_dst_transition(spark):
    dst_gap_df = spark.range(1).select(
        times.timestamp_ntz_literal(datetime(2025, 3, 9, 2, 30)).alias("ts")
    )
    elapsed = F.col("ts") - times.timestamp_ntz_literal(datetime(2025, 3, 9, 1, 30))
    row = dst_gap_df.select(
        times.interval_to_minutes(elapsed), times.truncate_to_hour(), times.week_of()
    ).first()
    assert row == (60.0, datetime(2025, 3, 9, 2), date(2025, 3, 3))


def test_timezone_aware_datetimes_are_rejected(spark):
    with pytest.raises(ValueError, match="without a zone"):
        Period(start=datetime(2025, 1, 1, tzinfo=UTC)).contains()


def test_add_months_clamps_to_last_day_of_month():
    assert times.add_months(datetime(2025, 5, 31, 9), -3) == datetime(2025, 2, 28, 9)
    assert times.add_months(datetime(2024, 12, 1), 1) == datetime(2025, 1, 1)


@pytest.mark.parametrize(
    ("period", "expected"),
    [
        (Period(), True),
        (Period(start=datetime(2025, 6, 9)), False),
        (Period(start=datetime(2025, 6, 8, 23, 59)), True),
        (Period(end=datetime(2025, 6, 2)), False),
        (Period(end=datetime(2025, 6, 2), end_inclusive=True), True),
    ],
)
def test_period_overlaps_a_week(period, expected):
    assert period.overlaps(datetime(2025, 6, 2), timedelta(days=7)) is expected


def test_rounding_ties_tolerates_floating_point_error(spark):
    numbers = [1.005, 1.0049999999999997, -1.005, 1.015, 1.0049, 1e300]
    half_away = apply(spark, lambda col: round_half_away(col, 2), numbers)
    half_even = apply(spark, lambda col: round_half_even(col, 2), numbers)
    assert half_away == [1.01, 1.01, -1.01, 1.02, 1.0, 1e300]
    assert half_even == [1.0, 1.0, -1.0, 1.02, 1.0, 1e300]


@pytest.mark.parametrize(
    "groups",
    [
        [(3, 1e8 + 0.25), (1, 1e8), (5, 1e8 + 0.5)],
        [(10**9, 999.9), (1, 999.8)],
        [(10**6, 23.7), (1, 23.7 + 1e-12)],
        [(3, 0.1), (7, 0.1)],
    ],
)
def test_pooled_sd_is_numerically_stable_with_large_mean_and_skewed_weights(
    spark, groups
):
    df = spark.createDataFrame(groups, "size long, mean double")
    pooled_df = df.select("*", pooled_mean_over([], "size", "mean")).agg(
        pooled_sd("size", "mean")
    )
    count = sum(size for size, _ in groups)
    pooled_mean = sum(size * Fraction(mean) for size, mean in groups) / count
    variance = sum(
        size * (Fraction(mean) - pooled_mean) ** 2 for size, mean in groups
    ) / (count - 1)
    assert pooled_df.first()[0] == pytest.approx(
        float(variance) ** 0.5, rel=1e-11, abs=0
    )


def test_json_fields_preserve_source_types(spark):
    text = (
        '{"a": 5, "b": "5", "c": 5.0, "d": {"$oid": "\\u0041"}, "e": null, "A": true}'
    )
    [fields, *malformed_results] = apply(
        spark,
        lambda body: json_fields.extract_fields(json_fields.parse_json_strict(body)),
        [text, text + " x", text[:-1], f"[{text}]", f"{text},[0]]]"],
    )
    assert {name: tuple(field) for name, field in fields.items()} == {
        "a": ("integer", "5"),
        "b": ("string", "5"),
        "c": ("fraction", "5"),
        "d": ("object_id", "A"),
        "e": ("other", None),
        "A": ("other", "true"),
    }
    assert malformed_results == [None] * 4


def test_feed_parser_preserves_unicode_noncharacters(spark):
    codes = ["%1", "042", "a\uffffb", "\uffff%1%0%\uffff"]
    raw_lines = [f'{code},"{code}",,1.5' + "," * 8 for code in codes]
    lines_df = table(
        spark, "feed_lines", [(n, "feed.csv", line) for n, line in enumerate(raw_lines)]
    )
    parsed_df = feed_files.parse_valid_lines(lines_df.coalesce(1))
    assert collect_sorted_rows(parsed_df, "station_id", "sensor_id", "value") == [
        (c, c, 1.5) for c in codes
    ]
    assert feed_files.malformed_lines(lines_df).isEmpty()


def test_enforce_schema_rejects_missing_or_mistyped_columns(spark):
    feed = table(spark, "raw_feed", [make_feed_row()])
    assert (
        enforce_schema(feed.withColumn("note", lit(1)), RAW_FEED_SCHEMA).columns
        == RAW_FEED_SCHEMA.names
    )
    with pytest.raises(
        ValueError, match="station_id should be string but is int; unit .* absent"
    ):
        enforce_schema(
            feed.withColumn("station_id", lit(42)).drop("unit"), RAW_FEED_SCHEMA
        )


@pytest.mark.parametrize("settings", [{"normal_max": 50}, {"max_gap_hours": 0}])
def test_invalid_thresholds_are_rejected(settings):
    with pytest.raises(ValueError):
        Thresholds(**settings)
