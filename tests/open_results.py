"""Assertions for queries whose results are approximate or nondeterministic."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame

from stationwise.functions.times import monday
from stationwise.queries.loading import FEED_READINGS_SQL
from stationwise.queries.quality import FEED_STATION_SCORES_SQL
from stationwise.queries.sql_parts import (
    AUDITED_OBSERVATIONS_SQL,
    INTERVALS,
    VALID_FEED_SQL,
    VALID_ARRIVALS_SQL,
    MONTH_START_SQL,
    STATIONS_WITH_MUNICIPALITY_SQL,
    WEEK_START_SQL,
)
from tests.brute_force import feed_csv_import
from tests.builders import make_arrow_table
from tests.compare import assert_matches_sql, query_duckdb, collect_sorted_rows

_PLAUSIBLE = f"(SELECT * FROM {AUDITED_OBSERVATIONS_SQL} WHERE value BETWEEN 0 AND 40)"


def _assert_new_unique_ids(result: DataFrame, taken: set[tuple]) -> None:
    ids = collect_sorted_rows(result, "observation_id")
    assert result.dtypes[0] == ("observation_id", "bigint")
    assert len(set(ids) - taken - {(None,)}) == len(ids)


def relational_load(result: DataFrame, data_dir: str) -> None:
    _assert_new_unique_ids(result, set())
    assert_matches_sql(result.drop("observation_id"), data_dir, FEED_READINGS_SQL)


def incremental_feed_load(result: DataFrame, data_dir: str) -> None:
    _assert_new_unique_ids(
        result, set(query_duckdb(data_dir, "SELECT observation_id FROM observations"))
    )
    new_readings_sql = f"""
        SELECT *, station_id NOT IN (SELECT station_id FROM stations) AS new_station,
               sensor_id NOT IN (SELECT sensor_id FROM sensors) AS new_sensor
        FROM ({FEED_READINGS_SQL} EXCEPT SELECT * EXCLUDE observation_id FROM observations)"""
    assert_matches_sql(result.drop("observation_id"), data_dir, new_readings_sql)


def stream_feed_ingest(result: DataFrame, data_dir: str) -> None:
    source_rows = query_duckdb(
        data_dir, f"SELECT *, {WEEK_START_SQL} FROM ({FEED_READINGS_SQL})"
    )
    stored_rows = collect_sorted_rows(result)
    assert set(stored_rows) <= set(source_rows)
    assert [row[:3] for row in stored_rows] == sorted({row[:3] for row in source_rows})


def _parse_valid_feed_readings(data_dir: str) -> list[tuple]:
    """Return the readings parsed from the feed's valid CSV lines."""
    with duckdb.connect() as connection:
        connection.register(
            "raw_feed", make_arrow_table("raw_feed", feed_csv_import(data_dir))
        )
        return connection.sql(FEED_READINGS_SQL).fetchall()


def _assert_one_row_per_key(rows: list[tuple], *sources: list[tuple]) -> None:
    """Assert each key has one row, in the right week, from the first source with that key."""
    allowed, keys = set(), set()
    for source in sources:
        allowed |= {reading for reading in source if reading[:3] not in keys}
        keys |= {reading[:3] for reading in source}
    assert [row[:3] for row in rows] == sorted(keys)
    assert all(row[:5] in allowed and row[5] == monday(row[2].date()) for row in rows)


def stream_feed_files(result: DataFrame, data_dir: str) -> None:
    _assert_one_row_per_key(
        collect_sorted_rows(result), _parse_valid_feed_readings(data_dir)
    )


def shared_store_lifecycle(result: DataFrame, data_dir: str) -> None:
    latest_arrivals_sql = f"""
        SELECT DISTINCT ON (station_id, sensor_id, ts) station_id, sensor_id, ts, value, unit
        FROM {VALID_ARRIVALS_SQL} ORDER BY received_at DESC, arrival_id DESC"""
    sources = (
        query_duckdb(data_dir, sql) for sql in (latest_arrivals_sql, FEED_READINGS_SQL)
    )
    rows = collect_sorted_rows(result)
    _assert_one_row_per_key(rows, *sources, _parse_valid_feed_readings(data_dir))
    assert all(
        compacted == (week <= date(2025, 10, 20)) for *_, week, compacted in rows
    )


def feed_to_quality_audit(result: DataFrame, data_dir: str) -> None:
    assert_matches_sql(result.drop("station_name"), data_dir, FEED_STATION_SCORES_SQL)
    names = query_duckdb(
        data_dir, f"SELECT DISTINCT station_id, station_name FROM {VALID_FEED_SQL}"
    )
    assert set(collect_sorted_rows(result, "station_id", "station_name")) <= set(names)


def normal_value_sample(result: DataFrame, data_dir: str) -> None:
    eligible = query_duckdb(
        data_dir,
        f"SELECT * EXCLUDE unit FROM {AUDITED_OBSERVATIONS_SQL} WHERE value BETWEEN 5 AND 35",
    )
    sample = collect_sorted_rows(result)
    assert len(sample) == len(set(sample) & set(eligible)) == min(len(eligible), 10_000)
    for get_stratum in (lambda row: row[1], lambda row: row[3].month):
        sample_counts = Counter(map(get_stratum, sample))
        for stratum, size in Counter(map(get_stratum, eligible)).items():
            assert (
                abs(sample_counts[stratum] / len(sample) - size / len(eligible)) <= 0.03
            )


def _assert_within_rank_error(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
    max_rank = min(math.ceil((quantile + rank_error) * len(values)) + 1, len(values))
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def approx_series_quartiles(result: DataFrame, data_dir: str) -> None:
    series = query_duckdb(
        data_dir,
        f"SELECT station_id, sensor_id, list(value ORDER BY value) FROM {AUDITED_OBSERVATIONS_SQL} GROUP BY ALL",
    )
    for row, (*key, values) in zip(
        collect_sorted_rows(result), sorted(series), strict=True
    ):
        assert row[:5] == (*key, len(values), values[0], values[-1])
        assert row[5] <= row[6] <= row[7]
        for estimate, quantile in zip(row[5:], (0.25, 0.5, 0.75)):
            _assert_within_rank_error(estimate, values, quantile, 0.01)


def approx_interval_quantiles(result: DataFrame, data_dir: str) -> None:
    values = sorted(
        value for (value,) in query_duckdb(data_dir, f"SELECT minutes FROM {INTERVALS}")
    )
    rows = collect_sorted_rows(result)
    assert [row[:2] for row in rows] == [
        (pct, len(values)) for pct in (25, 50, 75) if values
    ]
    for percentile, _, estimate in rows:
        _assert_within_rank_error(estimate, values, percentile / 100, 0.001)


def approx_monthly_volume(result: DataFrame, data_dir: str) -> None:
    exact_counts = query_duckdb(
        data_dir,
        f"""SELECT zone_id, {MONTH_START_SQL}, count(*), count(DISTINCT station_id),
                   count(DISTINCT (station_id, date_trunc('hour', ts)))
            FROM observations JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id) JOIN zones USING (zone_id)
            GROUP BY ALL""",
    )
    for row, expected in zip(
        collect_sorted_rows(result), sorted(exact_counts), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def daily_cycle_model(result: DataFrame, data_dir: str) -> None:
    series = query_duckdb(
        data_dir,
        f"""SELECT station_id, sensor_id, list([epoch_us(ts) % 86400e6 / 86400e6, value])
            FROM {_PLAUSIBLE} GROUP BY ALL HAVING count(DISTINCT hour(ts)) >= 12""",
    )
    for row, (*key, points) in zip(
        collect_sorted_rows(result), sorted(series), strict=True
    ):
        day_fraction, values = np.array(points).T
        features = np.stack(
            [
                day_fraction**0,
                np.sin(2 * np.pi * day_fraction),
                np.cos(2 * np.pi * day_fraction),
            ],
            axis=1,
        )
        coefficients = np.linalg.lstsq(features, values)[0]
        rmse = np.sqrt(np.mean((values - features @ coefficients) ** 2))
        assert row[:3] == (*key, len(points))
        assert row[3:] == pytest.approx((*coefficients, rmse), abs=5.1e-5)


def station_profile_clusters(result: DataFrame, data_dir: str) -> None:
    hourly_profiles = query_duckdb(
        data_dir,
        f"""SELECT station_id, list(round(mean, 9) ORDER BY hour)
            FROM (SELECT station_id, hour(ts) AS hour, avg(value) AS mean
                  FROM {_PLAUSIBLE} GROUP BY ALL)
            GROUP BY ALL HAVING count(*) = 24""",
    )
    assert_cluster_quality(
        result, {station: np.array(profile) for station, profile in hourly_profiles}
    )


def assert_cluster_quality(result: DataFrame, profiles: dict[str, np.ndarray]) -> None:
    rows = collect_sorted_rows(
        result, "station_id", "profile_mean", "cluster_id", "distance"
    )
    assert [row[0] for row in rows] == sorted(profiles)
    members = defaultdict(list)
    for station, _, cluster, _ in rows:
        members[cluster].append(profiles[station])
    centroids = {cluster: np.mean(group, axis=0) for cluster, group in members.items()}
    distinct_count = len(set(map(tuple, profiles.values())))
    assert (
        sorted(centroids, key=lambda c: (centroids[c].mean(), c))
        == [1, 2, 3, 4][:distinct_count]
    )

    assigned_to_nearest = 0
    for station, profile_mean, cluster, distance in rows:
        distances = {
            c: np.linalg.norm(profiles[station] - centroid)
            for c, centroid in centroids.items()
        }
        assert profile_mean == pytest.approx(profiles[station].mean())
        assert distance == pytest.approx(distances[cluster], abs=1e-7)
        assigned_to_nearest += distances[cluster] <= min(distances.values()) + 1e-9
    assert assigned_to_nearest >= 0.95 * len(rows)

    sorted_profiles = sorted(
        (profiles[station] for station in sorted(profiles)), key=np.mean
    )
    baseline_clusters = [
        group for group in np.array_split(np.array(sorted_profiles), 4) if len(group)
    ]
    baseline_inertia = sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in baseline_clusters
    )
    assert sum(row[3] ** 2 for row in rows) <= baseline_inertia + 1e-6
