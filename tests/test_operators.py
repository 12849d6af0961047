"""Boundary tests for the analysis operators, with hand-computed expected values."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from stationwise import Model, Thresholds
from stationwise.operators import (
    cadence,
    clipping,
    coverage,
    daily_profiles,
    duplicates,
    gaps,
    outliers,
    quality,
    rollups,
    trends,
    validation,
)
from tests.builders import START, make_hourly_readings, make_single_series_model
from tests.compare import collect_sorted_rows
from tests.open_results import assert_cluster_quality


def make_readings_at_minutes(*minutes):
    return [(START + timedelta(minutes=minute), 20) for minute in minutes]


def test_gap_requires_interval_over_three_hours(spark):
    model = make_single_series_model(
        spark, make_readings_at_minutes(0, 60, 240, 421, 422)
    )
    assert collect_sorted_rows(gaps.find_gaps(model.observations), "gap_hours") == [
        (181 / 60,)
    ]
    assert collect_sorted_rows(
        cadence.sampling_intervals(model), "intervals", "median_minutes"
    ) == [(3, 60)]
    assert collect_sorted_rows(cadence.station_interval_stats(model))[0][2:] == (
        5,
        1,
        105.5,
        181,
        77.848,
    )


def test_gap_threshold_is_configurable(spark):
    observations = make_single_series_model(
        spark, make_readings_at_minutes(0, 45, 91, 3000, 6001)
    ).observations
    assert gaps.find_gaps(observations, Thresholds(max_gap_hours=0.75)).count() == 3
    assert gaps.find_gaps(observations, Thresholds(max_gap_hours=50)).count() == 1


def test_cadence_check_fails_at_five_minute_deviation(spark):
    intervals = cadence.sampling_intervals(
        make_single_series_model(spark, make_readings_at_minutes(0, 55, 110))
    )
    assert not cadence.cadence_check(intervals).first().cadence_ok
    assert (
        cadence.cadence_check(intervals, Thresholds(expected_minutes=59))
        .first()
        .cadence_ok
    )


def test_value_at_limit_gets_less_severe_class(spark):
    model = make_single_series_model(
        spark, make_hourly_readings([-0.1, 0, 4.9, 5, 35, 35.1, 40, 40.1])
    )
    assert collect_sorted_rows(outliers.limit_outliers(model), "value", "kind") == [
        (-0.1, "below_absolute"),
        (0, "below_normal"),
        (4.9, "below_normal"),
        (35.1, "above_normal"),
        (40, "above_normal"),
        (40.1, "above_absolute"),
    ]


def test_value_at_iqr_fence_is_not_an_outlier(spark):
    model = make_single_series_model(
        spark, make_hourly_readings([1.0, 2.0, 2.1, 2.2, 2.3, 2.4, 2.5, 2.6, 3.1])
    )
    actual = outliers.series_iqr_outliers(model)
    assert collect_sorted_rows(
        actual, "value", "kind", "lower_fence", "upper_fence"
    ) == [(1, "low", 1.5, 3.1)]


@pytest.mark.parametrize(("steady", "flagged"), [(10, 1), (9, 0)])
def test_outlier_requires_zscore_above_three(spark, steady, flagged):
    model = make_single_series_model(spark, make_hourly_readings([20] * steady + [30]))
    assert outliers.find_zscore_outliers(model).count() == flagged


def test_iterated_zscore_finds_outlier_masked_by_error_code(spark):
    model = make_single_series_model(
        spark, make_hourly_readings([20, 21] * 20 + [30, 999.9])
    )
    actual = clipping.iterated_zscore_outliers(model.observations)
    assert collect_sorted_rows(actual, "flagged_round", "value") == [
        (1, 999.9),
        (2, 30),
    ]


def test_detects_exact_duplicates_and_key_conflicts(spark):
    first, second, third, _ = make_hourly_readings([20, 21, 22, 0])
    model = make_single_series_model(
        spark, [first] * 3 + [second] * 2 + [third, (third[0], 22.5)]
    )
    exact_duplicates = duplicates.exact_duplicates(model.observations)
    assert duplicates.summarize_duplicates(exact_duplicates).first() == (2, 3)
    conflicts = duplicates.find_key_conflicts(model.observations)
    assert collect_sorted_rows(conflicts, "distinct_values", "value_range") == [
        ([20], 0),
        ([21], 0),
        ([22, 22.5], 0.5),
    ]


def test_detects_near_duplicates_within_sixty_seconds_across_midnight(spark):
    timestamps = [
        START + timedelta(seconds=second - 30) for second in (0, 60, 121, 150)
    ]
    actual = duplicates.near_duplicates(
        make_single_series_model(spark, zip(timestamps, [20, 20, 20, 20.1]))
    )
    assert collect_sorted_rows(actual, "ts", "next_ts", "minutes_apart") == [
        (timestamps[0], timestamps[1], 1.0)
    ]


def test_daily_first_and_last_use_timestamp_not_load_order(spark):
    values_by_minute = {720: 22, 0: 18, 1439: 20, 1440: 5}
    readings = [
        (START + timedelta(minutes=minute), value)
        for minute, value in values_by_minute.items()
    ]
    days = collect_sorted_rows(
        rollups.daily_series(make_single_series_model(spark, readings).observations)
    )
    assert [day[3:] for day in days] == [
        (3, 18, 22, 20, 2, 18, 20),
        (1, 5, 5, 5, None, 5, 5),
    ]


def test_monthly_trend_compares_with_previous_month_with_data(spark):
    means = {1: 20, 2: 21, 4: 21, 5: 19}
    model = make_single_series_model(
        spark, [(datetime(2025, month, 1), mean) for month, mean in means.items()]
    )
    months = collect_sorted_rows(
        trends.compute_monthly_trend(model, "NORTE", "río claro")
    )
    assert [month[-2:] for month in months] == [
        (None, "→"),
        (1, "↑"),
        (0, "→"),
        (-2, "↓"),
    ]
    assert months[3][3] == "May      "


def test_weekly_cycle_starts_on_sunday_and_does_not_wrap(spark):
    readings = [
        (datetime(2025, 6, day), value) for day, value in {1: 10, 2: 20, 7: 60}.items()
    ]
    cycle = trends.compute_weekly_cycle(make_single_series_model(spark, readings))
    actual = collect_sorted_rows(
        cycle, "day_of_week", "zone_mean", "weekday_moving_mean"
    )
    assert actual == [(0, 30, 15), (1, 30, 30), (6, 30, 40)]


def test_coverage_counts_29_days_in_leap_year_february(spark):
    model = make_single_series_model(
        spark, [(datetime(2024, 2, day, 23, 59), 20) for day in range(1, 30)]
    )
    assert coverage.monthly_coverage(model.observations).first()[1:] == (29, 29, 0, 100)
    missing = coverage.missing_days(
        model.observations, date(2024, 1, 31), date(2024, 2, 29)
    )
    assert collect_sorted_rows(missing) == [(date(2024, 1, 31),)]


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        ((0, 0, 0, 0), (100, "excellent", 0)),
        ((4, 9, 0, 0), (90, "excellent", 0)),
        ((5, 1, 19, 9), (75, "good", 0)),
        ((9, 10, 20, 1), (65, "fair", 0)),
        ((0, 49, 99, 10), (60, "fair", 1)),
        ((10, 50, 100, 0), (40, "poor", 3)),
    ],
)
def test_quality_score_tier_boundaries(spark, counts, expected):
    columns = ["station_id", "sensor_id", "readings", *quality.POINT_TIERS]
    findings = spark.createDataFrame([("042", "0007", 500, *counts)], columns)
    scores = quality.station_scores(make_single_series_model(spark, []), findings)
    assert collect_sorted_rows(scores, "score", "quality_class", "problems") == [
        expected
    ]


def test_station_without_readings_scores_80_and_reports_no_data(spark):
    model = make_single_series_model(spark, [])
    scores = quality.station_scores(
        model, quality.count_findings_by_series(model.observations)
    )
    assert collect_sorted_rows(
        quality.station_problems(scores), "problem", "score"
    ) == [("no_data", 80)]


def test_findings_include_zscore_outliers_only_when_enabled(spark):
    observations = make_single_series_model(
        spark, make_hourly_readings([20] * 10 + [30])
    ).observations
    for include_zscore, expected in ((False, 1), (True, 2)):
        findings = quality.count_findings_by_series(
            observations, Thresholds(include_zscore=include_zscore)
        )
        assert findings.first().iqr_outliers == expected


@pytest.mark.parametrize(
    "check",
    [
        validation.check_unique_keys,
        validation.check_foreign_keys,
        lambda model, strict: validation.check_columns(model.tables(), strict),
    ],
)
def test_strict_checks_raise_only_on_violations(spark, awkward_dir, check):
    assert check(
        make_single_series_model(spark, make_hourly_readings([20, 21])), strict=True
    ).isEmpty()
    with pytest.raises(validation.ValidationError):
        check(Model.read(spark, awkward_dir), strict=True)


def test_unique_key_check_reports_duplicate_id(spark):
    model = make_single_series_model(spark, [])
    duplicate_zones = model.zones.union(model.zones.selectExpr("zone_id", "'Otro'"))
    assert collect_sorted_rows(
        validation.check_unique_keys(model.replace(zones=duplicate_zones))
    ) == [("zones", "id", "1", 2)]


def test_daily_cycle_predicts_held_out_days(spark):
    noise = np.random.default_rng(8).normal(0, 0.3, 24 * 20)
    readings = make_hourly_readings(
        20 + 6 * math.sin((h - 9) * math.pi / 12) + e for h, e in enumerate(noise)
    )
    train, held_out = (
        make_single_series_model(spark, split)
        for split in (readings[:360], readings[360:])
    )
    cycles = daily_profiles.fit_daily_cycles(train.observations)
    predicted = daily_profiles.with_expected_value(held_out.observations, cycles)
    assert (
        predicted.selectExpr("sqrt(avg(pow(value - expected_value, 2)))").first()[0]
        < 0.35
    )


@pytest.mark.parametrize(
    "levels",
    [
        [10] * 9 + [11, 25, 30],
        [10, 10, 10, 20, 20],
        [*range(1, 10), 20, 30, 39],
        [0.1] * 3,
    ],
    ids=["start leaves clusters empty", "two distinct", "uneven groups", "all alike"],
)
def test_clusters_are_never_empty(spark, levels):
    profiles = {
        f"{index:02}": np.full(24, float(level)) for index, level in enumerate(levels)
    }
    rows = [
        (station_id, float(profile[0]), profile.tolist())
        for station_id, profile in profiles.items()
    ]
    df = spark.createDataFrame(rows, ["station_id", "profile_mean", "profile"])
    assert_cluster_quality(daily_profiles.cluster_profiles(df), profiles)
