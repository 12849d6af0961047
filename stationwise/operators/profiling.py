"""Profile data volume, time coverage and station activity. Readings are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count_distinct,
    dayofmonth,
    struct,
    try_divide,
)

from stationwise.functions.aggregates import bitmask_agg, total
from stationwise.functions.rounding import round_float_noise
from stationwise.functions.times import (
    day_of,
    interval_to_hours,
    interval_to_seconds,
    month_of,
)
from stationwise.model import Model
from stationwise.plans.distribution import describe, compute_histogram, value_counts
from stationwise.plans.ranking import sample_by_hash, rank_top_n
from stationwise.plans.scratch import materialize
from stationwise.schemas import SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds

_STATION_COLUMNS = ("station_id", "station_name", "municipality_name")


def daily_aggregates() -> list[Column]:
    """Return the mergeable aggregate expressions used by `aggregate_series_by_day`."""
    return [
        F.min(day_of()).alias("obs_day"),
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("value_sum"),
    ]


def aggregate_series_by_day(observations: DataFrame) -> DataFrame:
    """Pre-aggregate to one row per series and day to keep downstream distinct counts cheap."""
    return (
        observations.groupBy(*SERIES_KEY, day_of().alias("day"))
        .agg(*daily_aggregates())
        .drop("day")
    )


def period_summary(daily_stats: DataFrame) -> DataFrame:
    """Summarize `aggregate_series_by_day` in one row: time span, volume and readings per active day."""
    summary = daily_stats.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        interval_to_seconds(F.max("last_ts") - F.min("first_ts")).alias("span_seconds"),
        total("readings").alias("readings"),
        count_distinct("station_id").alias("stations"),
        count_distinct("sensor_id").alias("sensors"),
        count_distinct("obs_day").alias("days_with_data"),
    )
    return summary.withColumn(
        "readings_per_day", try_divide("readings", "days_with_data")
    )


def count_readings_by_station(model: Model) -> DataFrame:
    """Return the reading count and the first and last timestamps for each placed station."""
    station_counts = model.observations.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return model.name_stations(station_counts).select(
        *_STATION_COLUMNS, "readings", "first_ts", "last_ts"
    )


def monthly_volume(daily_stats: DataFrame) -> DataFrame:
    """Compute monthly volume, active station and sensor counts, and temperature statistics.

    Expects the output of `aggregate_series_by_day`.
    """
    return daily_stats.groupBy(month_of("obs_day").alias("obs_month")).agg(
        F.sum("readings").alias("readings"),
        count_distinct("station_id").alias("stations"),
        count_distinct("sensor_id").alias("sensors"),
        bit_count(bitmask_agg(dayofmonth("obs_day")))
        .cast("long")
        .alias("days_with_data"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        (F.sum("value_sum") / F.sum("readings")).alias("mean_value"),
    )


def summarize_monthly_volume(volume: DataFrame) -> DataFrame:
    """Summarize `monthly_volume` in one row, breaking ties by earliest month."""
    return volume.selectExpr(
        "count(*) AS months",
        "avg(readings) AS mean_readings",
        "min_by(obs_month, struct(-readings, obs_month)) AS busiest_month",
        "max(readings) AS busiest_readings",
        "min_by(obs_month, struct(readings, obs_month)) AS quietest_month",
        "min(readings) AS quietest_readings",
    )


def station_activity(model: Model, daily_stats: DataFrame) -> DataFrame:
    """Compute each placed station's reporting period and volume from `aggregate_series_by_day`."""
    activity = daily_stats.groupBy("station_id").agg(
        count_distinct("sensor_id").alias("sensors"),
        F.sum("readings").alias("readings"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        interval_to_hours(F.max("last_ts") - F.min("first_ts")).alias(
            "operating_hours"
        ),
        count_distinct("obs_day").alias("days_with_data"),
    )
    return model.name_stations(activity).select(
        *_STATION_COLUMNS, *activity.columns[1:]
    )


def summarize_station_activity(activity: DataFrame) -> DataFrame:
    """Summarize `station_activity` in one row, breaking ties by lowest station id."""
    return activity.selectExpr(
        "count(*) AS stations",
        "avg(readings) AS mean_readings",
        "avg(days_with_data) AS mean_days",
        "min_by(station_id, struct(-readings, station_id)) AS largest_station_id",
        "max(readings) AS largest_readings",
        "min_by(station_id, struct(readings, station_id)) AS smallest_station_id",
        "min(readings) AS smallest_readings",
    )


def series_statistics(model: Model, series_stats: DataFrame | None = None) -> DataFrame:
    """Compute temperature statistics and exact quartiles per series with a known station and sensor.

    Pass the per-series output of `describe` as `series_stats` to avoid recomputing it.
    """
    if series_stats is None:
        series_stats = describe(
            value_counts(model.observations, SERIES_KEY), SERIES_KEY
        )
    return model.name_series(series_stats).select(
        *SERIES_KEY,
        "station_name",
        "municipality_name",
        "sensor_name",
        "readings",
        "min_value",
        "max_value",
        "mean_value",
        "q1",
        "median_value",
        "q3",
        "sd_value",
    )


def summarize_series_statistics(series_stats: DataFrame) -> DataFrame:
    """Summarize `series_statistics` in one row, weighting all series equally."""
    return series_stats.selectExpr(
        "count(*) AS series",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
        "avg(mean_value) AS mean_of_means",
        "avg(sd_value) AS mean_sd",
    )


def get_coldest_series(series_stats: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` rows of `series_statistics` with the lowest means, coldest first."""
    return rank_top_n(
        series_stats, count, round_float_noise("mean_value"), *SERIES_KEY
    ).select(
        "ranking",
        *SERIES_KEY,
        "station_name",
        "readings",
        "mean_value",
        "min_value",
        "q1",
        "median_value",
        "q3",
        "max_value",
    )


def sensor_statistics(model: Model, counts: DataFrame | None = None) -> DataFrame:
    """Compute station count, volume and temperature statistics per known sensor type with data.

    Pass the per-series output of `value_counts` as `counts` to avoid recomputing it.
    """
    counts = value_counts(model.observations, SERIES_KEY) if counts is None else counts
    per_sensor = counts.groupBy("sensor_id", "value").agg(
        F.sum("weight").alias("weight")
    )
    sensor_stats = describe(materialize(per_sensor), ["sensor_id"])
    series = counts.select(*SERIES_KEY).distinct()
    station_counts = series.groupBy("sensor_id").agg(F.count("*").alias("stations"))
    return (
        sensor_stats.join(station_counts, "sensor_id")
        .join(model.sensors, "sensor_id")
        .select(
            "sensor_id",
            "sensor_name",
            "stations",
            "readings",
            "min_value",
            "max_value",
            "mean_value",
            "sd_value",
            "median_value",
        )
    )


def get_latest_readings(observations: DataFrame) -> DataFrame:
    """Return the latest reading for each series, breaking ties by highest value, then highest id."""
    latest = observations.groupBy(*SERIES_KEY).agg(
        F.max(struct("ts", "value", "observation_id", "unit")).alias("last")
    )
    return latest.select(
        *SERIES_KEY, "last.observation_id", "last.ts", "last.value", "last.unit"
    )


def _filter_normal_range(observations: DataFrame, thresholds: Thresholds) -> DataFrame:
    return observations.filter(
        col("value").between(thresholds.normal_min, thresholds.normal_max)
    )


def compute_value_histogram(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, bins: int = 50
) -> DataFrame:
    """Compute a histogram of the temperatures within the normal range."""
    return compute_histogram(
        value_counts(_filter_normal_range(observations, thresholds), []),
        bins,
        "readings",
    )


def sample_normal_range(
    observations: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    size: int = 10_000,
) -> DataFrame:
    """Uniformly sample readings in the normal range, independent of row order and file layout."""
    eligible = _filter_normal_range(observations, thresholds).select(
        "observation_id", *SERIES_KEY, "ts", "value"
    )
    return sample_by_hash(eligible, size, "observation_id")
