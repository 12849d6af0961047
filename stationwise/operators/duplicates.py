"""Detection of exact duplicates, near-duplicates and key conflicts in readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, sort_array

from stationwise.functions.aggregates import total
from stationwise.functions.rounding import round_half_away
from stationwise.functions.times import interval_to_minutes
from stationwise.model import Model
from stationwise.plans.grouping import repartition_and_group
from stationwise.plans.sequences import pair_consecutive_readings
from stationwise.schemas import (
    SERIES_TIME_KEY,
    NAMED_SERIES_COLUMNS,
    READING_COLUMNS,
    SERIES_KEY,
)
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds

_RAW_DUPLICATE_KEY = (
    "station_id",
    "station_name",
    "sensor_id",
    "municipality_name",
    "zone_name",
    "ts_text",
    "value",
    "unit",
)


def find_duplicate_keys(df: DataFrame, *columns: str) -> DataFrame:
    """Return the values of `columns` that occur more than once, with the row count as `copies`."""
    return (
        repartition_and_group(df, *columns)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def raw_duplicates(feed: DataFrame) -> DataFrame:
    """Find duplicate readings in the staged feed by exact match on the raw values."""
    return find_duplicate_keys(feed.filter("value IS NOT NULL"), *_RAW_DUPLICATE_KEY)


def exact_duplicates(observations: DataFrame) -> DataFrame:
    """Find groups of stored readings that differ only in their id."""
    return find_duplicate_keys(observations, *READING_COLUMNS)


def _duplicate_aggregates() -> list[Column]:
    surplus = total(col("copies") - 1)
    return [count("*").alias("duplicate_groups"), surplus.alias("surplus_rows")]


def summarize_duplicates(duplicates: DataFrame) -> DataFrame:
    """Return a single row counting the `exact_duplicates` groups and their redundant rows."""
    return duplicates.agg(*_duplicate_aggregates())


def duplicates_by_series(model: Model, duplicates: DataFrame) -> DataFrame:
    """Count `exact_duplicates` groups and redundant rows per known station and sensor."""
    per_series = duplicates.groupBy(*SERIES_KEY).agg(*_duplicate_aggregates())
    return model.name_series(per_series).select(
        *NAMED_SERIES_COLUMNS, "duplicate_groups", "surplus_rows"
    )


def find_key_conflicts(observations: DataFrame) -> DataFrame:
    """Find timestamps with multiple readings in a series, with their distinct values and range."""
    per_timestamp = repartition_and_group(observations, *SERIES_TIME_KEY).agg(
        count("*").alias("readings"),
        # Adding zero normalizes -0.0 to 0.0, which collect_set would otherwise treat as distinct.
        sort_array(collect_set(col("value") + 0.0)).alias("distinct_values"),
        (F.max("value") - F.min("value")).alias("value_range"),
    )
    return per_timestamp.filter("readings > 1")


def is_near_duplicate(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Check whether consecutive readings have the same value within `near_duplicate_minutes`."""
    is_within_window = col("step") <= lit(thresholds.echo_window)
    return is_within_window & (col("value") == col("next_value"))


def near_duplicates(
    model: Model,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Find readings of known series that are immediately followed by a near-duplicate.

    Pass the output of `pair_consecutive_readings` as `pairs` to avoid recomputing it.
    """
    pairs = pair_consecutive_readings(model.observations) if pairs is None else pairs
    return model.name_findings(pairs.filter(is_near_duplicate(thresholds))).select(
        *NAMED_SERIES_COLUMNS,
        "ts",
        "next_ts",
        "value",
        round_half_away(interval_to_minutes(col("step")), 2).alias("minutes_apart"),
    )


def count_near_duplicates_by_station(duplicates: DataFrame) -> DataFrame:
    """Count `near_duplicates` per station."""
    by_station = duplicates.groupBy("station_id", "station_name", "municipality_name")
    return by_station.agg(count("*").alias("near_duplicates"))


def summarize_near_duplicates(duplicates: DataFrame) -> DataFrame:
    """Return a single row with the `near_duplicates` count and min, max and mean minutes apart."""
    return duplicates.selectExpr(
        "count(*) AS near_duplicates",
        "min(minutes_apart) AS min_minutes",
        "max(minutes_apart) AS max_minutes",
        "avg(minutes_apart) AS mean_minutes",
    )
