"""Hourly, daily and monthly temperature rollups.

Every rollup is computed from the readings, never from a finer rollup's rounded means. Duplicate
readings are included, and time buckets with no readings produce no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    stddev_samp,
    struct,
    var_pop,
    when,
)

from stationwise.functions.aggregates import pooled_mean_over, pooled_mean, pooled_sd
from stationwise.functions.rounding import round_half_away
from stationwise.functions.times import day_of, truncate_to_hour, month_of
from stationwise.operators.outliers import compute_iqr_fences
from stationwise.plans.distribution import describe, classify_iqr_outlier, value_counts
from stationwise.plans.grouping import repartition_and_group
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize
from stationwise.schemas import SERIES_TIME_KEY, SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds

_SERIES_MONTH_KEY = ("obs_month", *SERIES_KEY)


def _aggregate_series(
    readings: DataFrame, bucket_name: str, bucket: Column
) -> DataFrame:
    sort_key = struct("ts", "value")
    return repartition_and_group(
        readings.withColumn(bucket_name, bucket), bucket_name, *SERIES_KEY
    ).agg(
        F.count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        round_half_away(avg("value"), 2).alias("mean_value"),
        round_half_away(stddev_samp("value"), 2).alias("sd_value"),
        F.min(sort_key)["value"].alias("first_value"),
        F.max(sort_key)["value"].alias("last_value"),
    )


def aggregate_series_by_hour(readings: DataFrame) -> DataFrame:
    """Compute hourly statistics per series, with the first and last value in `(ts, value)` order."""
    return _aggregate_series(readings, "hour_start", truncate_to_hour())


def daily_series(readings: DataFrame) -> DataFrame:
    """Compute daily statistics per series, with the first and last value in `(ts, value)` order."""
    return _aggregate_series(readings, "obs_day", day_of())


def monthly_series(readings: DataFrame) -> DataFrame:
    """Compute monthly statistics per series, including the exact median."""
    counts = value_counts(
        readings.withColumn("obs_month", month_of()), _SERIES_MONTH_KEY
    )
    cols_to_round = ("mean_value", "sd_value", "median_value")
    return describe(counts, _SERIES_MONTH_KEY).select(
        *_SERIES_MONTH_KEY,
        "readings",
        "min_value",
        "max_value",
        *(round_half_away(name, 2).alias(name) for name in cols_to_round),
    )


def get_latest_monthly_rollups(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest `count` rows of `monthly_series`.

    The groups are selected before aggregating, so medians are computed only for those groups.
    """
    sort_order = (desc("obs_month"), *SERIES_KEY)
    readings = readings.withColumn("obs_month", month_of())
    latest_keys = (
        readings.select(*_SERIES_MONTH_KEY).distinct().orderBy(*sort_order).limit(count)
    )
    rollup = monthly_series(
        readings.join(broadcast(latest_keys), list(_SERIES_MONTH_KEY), "semi")
    )
    return rollup.select(
        *_SERIES_MONTH_KEY, "mean_value", "max_value", "min_value", "median_value"
    )


def daily_municipality(
    readings: DataFrame, stations: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Compute daily statistics per municipality across all its stations and sensors.

    Readings are pre-aggregated to one row per station and day before the join with `stations`.
    """
    station_days = readings.groupBy(day_of().alias("obs_day"), "station_id").agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        avg("value").alias("mean"),
        var_pop("value").alias("variance"),
    )
    rollup = (
        station_days.join(stations, "station_id")
        .select("*", pooled_mean_over(["obs_day", "municipality_id"], "size", "mean"))
        .groupBy("obs_day", "municipality_id")
        .agg(
            F.sum("size").alias("readings"),
            F.count("*").alias("stations"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            round_half_away(pooled_mean("size", "mean"), 2).alias("mean_value"),
            round_half_away(pooled_sd("size", "mean", "variance"), 2).alias("sd_value"),
        )
    )
    return rollup.join(municipalities, "municipality_id").select(
        "obs_day", "municipality_id", "municipality_name", *rollup.columns[2:]
    )


def build_cleaned_daily_rollup(
    readings: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute daily statistics per station after deduplication and outlier removal.

    Readings with the same series and timestamp are deduplicated if their values match, and all
    dropped if they conflict. Values outside the absolute range are removed next, followed by those
    outside the IQR fences for their station and month.
    """
    min_value = F.min("value")
    in_range = min_value.between(thresholds.absolute_min, thresholds.absolute_max)
    deduped = repartition_and_group(readings, *SERIES_TIME_KEY).agg(
        F.count("*").alias("copies"),
        when((min_value == F.max("value")) & in_range, min_value).alias("value"),
    )
    deduped = materialize(
        deduped.select("station_id", day_of().alias("obs_day"), "copies", "value")
    ).withColumn("obs_month", month_of("obs_day"))

    group_keys = ["station_id", "obs_month"]
    fences = compute_iqr_fences(deduped, group_keys, thresholds.iqr_factor)
    with_fences = attach(
        deduped,
        fences.select(*group_keys, "lower_fence", "upper_fence"),
        group_keys,
        "left",
    )
    return (
        with_fences.withColumn(
            "kept", when(classify_iqr_outlier().isNull(), col("value"))
        )
        .groupBy("obs_day", "station_id")
        .agg(
            F.sum("copies").alias("raw_readings"),
            F.count("kept").alias("kept_readings"),
            F.min("kept").alias("min_value"),
            F.max("kept").alias("max_value"),
            round_half_away(avg("kept"), 2).alias("mean_value"),
        )
    )
