"""Data coverage and completeness metrics by day and hour."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    dayofmonth,
    expr,
    hour,
    lag,
    last_day,
    lit,
    unix_date,
)

from stationwise.functions.aggregates import bitmask_agg, percent_of_total
from stationwise.functions.rounding import round_half_away
from stationwise.functions.times import day_of, month_of
from stationwise.schemas import SERIES_KEY
from stationwise.settings import Period


def missing_days(
    observations: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the days from `start_date` to `end_date`, inclusive, on which no station reported."""
    day_offsets = observations.sparkSession.range(
        max((end_date - start_date).days + 1, 0), numPartitions=1
    )
    calendar = day_offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("obs_day")
    )
    in_period = Period.days(start_date, end_date).select(observations)
    return calendar.join(
        in_period.select(day_of().alias("obs_day")).distinct(), "obs_day", "anti"
    )


def monthly_coverage(observations: DataFrame) -> DataFrame:
    """Compute the percentage of days with at least one reading for each month with data."""
    monthly = observations.groupBy(month_of().alias("obs_month")).agg(
        bit_count(bitmask_agg(dayofmonth(day_of()))).alias("days_with_data")
    )
    return monthly.withColumn(
        "days_expected", dayofmonth(last_day("obs_month"))
    ).selectExpr(
        "*",
        "days_expected - days_with_data AS days_missing",
        "100D * days_with_data / days_expected AS coverage_pct",
    )


def hourly_coverage(observations: DataFrame) -> DataFrame:
    """Count readings and reporting stations for all 24 hours of the day, including hours without data."""
    counts = observations.groupBy(hour("ts").alias("hour_of_day")).agg(
        count("*").alias("readings"), count_distinct("station_id").alias("stations")
    )
    hours = observations.sparkSession.range(24, numPartitions=1)
    return (
        hours.selectExpr("CAST(id AS INT) AS hour_of_day")
        .join(counts, "hour_of_day", "left")
        .fillna(0)
        .withColumn("share_pct", round_half_away(percent_of_total("readings"), 2))
    )


def hourly_share(observations: DataFrame) -> DataFrame:
    """Compute the percentage of all readings in each hour of the day, omitting hours without data."""
    by_hour = observations.groupBy(hour("ts").alias("hour_of_day"))
    counts = by_hour.agg(count("*").alias("readings"))
    return counts.withColumn("share_pct", percent_of_total("readings"))


def series_completeness(observations: DataFrame) -> DataFrame:
    """Compute each series' clock-hour coverage and missing days between its first and last reading."""
    daily = observations.groupBy(*SERIES_KEY, unix_date(day_of()).alias("day")).agg(
        bit_count(bitmask_agg(hour("ts"))).alias("hours"),
        hour(F.min("ts")).alias("first_hour"),
        hour(F.max("ts")).alias("last_hour"),
    )
    # Each window partition has one row per day, so its size is bounded regardless of sampling rate.
    previous_day = lag("day").over(Window.partitionBy(*SERIES_KEY).orderBy("day"))
    expected_hours = expr(
        "max(24L * day + last_hour) - min(24L * day + first_hour) + 1"
    )
    return (
        daily.withColumn("absence", coalesce(col("day") - previous_day - 1, lit(0)))
        .groupBy(*SERIES_KEY)
        .agg(
            expected_hours.alias("hours_expected"),
            F.sum("hours").alias("hours_with_data"),
            (100.0 * F.sum("hours") / expected_hours).alias("coverage_pct"),
            F.sum("absence").alias("days_missing"),
            F.max("absence").cast("long").alias("longest_absence_days"),
        )
    )
