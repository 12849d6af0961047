"""Weekly cycles and month-over-month trends per zone (river basin)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_format,
    dayofweek,
    hour,
    lag,
    lit,
    rpad,
    stddev_samp,
    upper,
    when,
)

from stationwise.functions.aggregates import pooled_mean
from stationwise.functions.rounding import round_half_away, round_float_noise
from stationwise.functions.times import day_of, month_of
from stationwise.model import Model
from stationwise.plans.joins import attach


def compute_weekly_cycle(model: Model) -> DataFrame:
    """Compare the mean temperature per zone, weekday (Sunday is 0) and hour with the zone's baseline.

    The baseline and z-score weight all weekday-hour buckets equally, regardless of reading count.
    Both moving averages include the nearest non-empty bucket on each side and do not wrap around.
    """
    bucket_keys = ("day_of_week", "hour_of_day")
    bucket_means = (
        model.observations.groupBy(
            "station_id",
            (dayofweek(day_of()) - 1).alias("day_of_week"),
            hour("ts").alias("hour_of_day"),
        )
        .agg(count("*").alias("size"), avg("value").alias("mean"))
        .join(model.placed_stations("zone_id"), "station_id")
        .groupBy("zone_id", *bucket_keys)
        .agg(
            F.sum("size").alias("readings"),
            pooled_mean("size", "mean").alias("mean_value"),
        )
        .join(model.zones, "zone_id")
    )
    # Window partitions stay small: a zone has at most 168 weekday-hour buckets.
    zone_window = Window.partitionBy("zone_id")
    weekday_window = Window.partitionBy("zone_id", "hour_of_day").orderBy("day_of_week")
    hour_window = Window.partitionBy("zone_id", "day_of_week").orderBy("hour_of_day")
    mean = avg("mean_value")
    difference = col("mean_value") - mean.over(zone_window)
    stddev = stddev_samp("mean_value").over(zone_window)
    return bucket_means.select(
        "zone_id",
        *bucket_keys,
        "zone_name",
        "readings",
        "mean_value",
        mean.over(zone_window).alias("zone_mean"),
        difference.alias("difference"),
        when(round_float_noise(stddev) > 0, difference / stddev).alias("z_score"),
        mean.over(weekday_window.rowsBetween(-1, 1)).alias("weekday_moving_mean"),
        mean.over(hour_window.rowsBetween(-1, 1)).alias("hour_moving_mean"),
    )


def aggregate_stations_by_month(readings: DataFrame, *keys: str) -> DataFrame:
    """Compute the reading count (`size`) and `mean`, grouped by `keys`, station and month."""
    by_station_month = readings.groupBy(
        *keys, "station_id", month_of().alias("obs_month")
    )
    return by_station_month.agg(count("*").alias("size"), avg("value").alias("mean"))


def compute_month_over_month(
    station_months: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Roll up `aggregate_stations_by_month` by `keys` and compare each month with the previous one.

    Months without data are skipped.
    """
    monthly_stats = station_months.groupBy(*keys, "obs_month").agg(
        F.sum("size").alias("readings"),
        count("*").alias("stations"),
        pooled_mean("size", "mean").alias("mean"),
    )
    previous_mean = lag("mean").over(Window.partitionBy(*keys).orderBy("obs_month"))
    change = col("mean") - previous_mean
    trend = (
        when(round_float_noise(change) > 0, "↑")
        .when(round_float_noise(change) < 0, "↓")
        .otherwise("→")
    )
    return monthly_stats.select(
        *keys,
        "obs_month",
        "readings",
        "stations",
        round_half_away("mean", 3).alias("mean_value"),
        round_half_away(previous_mean, 3).alias("previous_mean"),
        round_half_away(change, 3).alias("mean_change"),
        trend.alias("trend"),
    )


def compute_monthly_trend(model: Model, department: str, zone: str) -> DataFrame:
    """Compute the month-over-month mean temperature trend for one zone within a department.

    Department and zone names are matched case-insensitively.
    """
    departments = model.departments.filter(
        upper("department_name") == upper(lit(department))
    )
    zones = model.zones.filter(upper("zone_name") == upper(lit(zone)))
    stations = (
        model.placed_stations("department_id", "zone_id")
        .join(departments, "department_id", "semi")
        .join(zones, "zone_id")
    )
    readings = attach(model.observations, stations, ["station_id"])
    station_months = aggregate_stations_by_month(readings, "zone_id", "zone_name")
    return compute_month_over_month(station_months, ["zone_id", "zone_name"]).select(
        "zone_id",
        "obs_month",
        "zone_name",
        rpad(date_format("obs_month", "MMMM"), 9, " ").alias("month_name"),
        "readings",
        "stations",
        "mean_value",
        "previous_mean",
        "mean_change",
        "trend",
    )
