"""Queries that detect duplicate readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.operators import duplicates
from stationwise.queries.season import (
    read_all_observations,
    read_audited_model,
    read_audited_observations,
)
from stationwise.queries.sql_parts import (
    AUDITED_OBSERVATIONS_SQL,
    DIMENSION_JOINS_SQL,
    NAMED_SERIES_COLUMNS_SQL,
    round_half_away_sql,
    with_next_reading_sql,
)
from stationwise.sources.inputs import read_input


def raw_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings in the staged feed."""
    return duplicates.raw_duplicates(read_input(spark, data_dir, "raw_feed"))


RAW_DUPLICATES_SQL = """
    SELECT station_id, station_name, sensor_id, municipality_name, zone_name, ts_text, value, unit,
           count(*) AS copies
    FROM raw_feed GROUP BY ALL HAVING count(value) > 1"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited readings that are stored under multiple observation IDs."""
    return duplicates.exact_duplicates(read_audited_observations(spark, data_dir))


EXACT_DUPLICATES_SQL = f"""
    SELECT station_id, sensor_id, ts, value, unit, count(*) AS copies
    FROM {AUDITED_OBSERVATIONS_SQL} GROUP BY ALL HAVING copies > 1"""


def exact_duplicates_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total counts of duplicate groups and surplus rows as a single row."""
    return duplicates.summarize_duplicates(exact_duplicates(spark, data_dir))


EXACT_DUPLICATES_TOTALS_SQL = f"""
    SELECT count(*) AS duplicate_groups, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
    FROM ({EXACT_DUPLICATES_SQL})"""


def duplicates_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate groups and surplus rows per station and sensor."""
    model = read_audited_model(spark, data_dir)
    return duplicates.duplicates_by_series(
        model, duplicates.exact_duplicates(model.observations)
    )


DUPLICATES_BY_SERIES_SQL = f"""
    SELECT {NAMED_SERIES_COLUMNS_SQL}, count(*) AS duplicate_groups, sum(copies - 1)::BIGINT AS surplus_rows
    FROM ({EXACT_DUPLICATES_SQL}) {DIMENSION_JOINS_SQL} GROUP BY ALL"""


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (station, sensor, timestamp) keys with multiple readings and list their distinct values."""
    return duplicates.find_key_conflicts(read_all_observations(spark, data_dir))


KEY_CONFLICTS_SQL = """
    SELECT station_id, sensor_id, ts, count(*) AS readings,
           list(DISTINCT value ORDER BY value) AS distinct_values,
           max(value) - min(value) AS value_range
    FROM observations GROUP BY ALL HAVING readings > 1"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited readings whose next reading repeats the same value within one minute."""
    return duplicates.near_duplicates(read_audited_model(spark, data_dir))


NEAR_DUPLICATES_SQL = f"""
    SELECT {NAMED_SERIES_COLUMNS_SQL}, ts, next_ts, value, {round_half_away_sql("micros / 60e6", 2)} AS minutes_apart
    FROM {with_next_reading_sql(AUDITED_OBSERVATIONS_SQL)} {DIMENSION_JOINS_SQL} WHERE value = next_value AND micros BETWEEN 1 AND 60e6"""


def near_duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count near-duplicates per station."""
    return duplicates.count_near_duplicates_by_station(near_duplicates(spark, data_dir))


NEAR_DUPLICATE_SUMMARY_SQL = f"""
    SELECT station_id, station_name, municipality_name, count(*) AS near_duplicates
    FROM ({NEAR_DUPLICATES_SQL}) GROUP BY ALL"""


def near_duplicate_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate count and time interval statistics as a single row."""
    return duplicates.summarize_near_duplicates(near_duplicates(spark, data_dir))


NEAR_DUPLICATE_SUMMARY_TOTALS_SQL = f"""
    SELECT count(*) AS near_duplicates, min(minutes_apart) AS min_minutes,
           max(minutes_apart) AS max_minutes, avg(minutes_apart) AS mean_minutes
    FROM ({NEAR_DUPLICATES_SQL})"""
