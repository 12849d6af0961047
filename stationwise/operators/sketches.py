"""Approximate aggregates from mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    percentile_approx,
    posexplode,
    xxhash64,
)

from stationwise.functions.aggregates import bitmask_agg
from stationwise.functions.times import day_of, interval_to_minutes, month_of
from stationwise.model import Model
from stationwise.operators.cadence import exclude_gaps
from stationwise.plans.distribution import QUARTILES
from stationwise.plans.sequences import pair_consecutive_readings
from stationwise.schemas import SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds

# Each HyperLogLog (HLL) sketch has 2^14 registers: about 8 KB, with a standard error below 1%.
_SKETCH_BITS = 14


def estimate_series_quartiles(
    observations: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate quartiles per series in one shuffle, with a rank error of at most `1 / accuracy`."""
    estimates = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return observations.groupBy(*SERIES_KEY).agg(
        count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def estimate_interval_quartiles(
    observations: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate quartiles of all sampling intervals, with a rank error of at most `1 / accuracy`."""
    interval_stats = exclude_gaps(
        pair_consecutive_readings(observations), thresholds
    ).agg(
        count("*").alias("intervals"),
        percentile_approx("step", list(QUARTILES.values()), accuracy).alias(
            "estimates"
        ),
    )
    return interval_stats.select(
        "intervals", posexplode("estimates").alias("index", "step")
    ).select(
        (25 * (col("index") + 1)).alias("quantile_pct"),
        "intervals",
        interval_to_minutes(col("step")).alias("approx_minutes"),
    )


def build_daily_zone_sketches(model: Model) -> DataFrame:
    """Count readings and build HLL sketches of distinct stations and station-hours per zone and day.

    Only one row per station and day is joined; its hour bitmask is exploded after the join.
    """
    station_days = model.observations.groupBy(
        "station_id", day_of().alias("obs_day")
    ).agg(count("*").alias("size"), bitmask_agg(hour("ts")).alias("hours"))
    station_hours = station_days.join(
        model.placed_stations("zone_id"), "station_id"
    ).selectExpr(
        "*",
        "posexplode(filter(sequence(0, 23), hour -> getbit(hours, hour) = 1)) AS (nth, hour)",
    )
    station_hour_hash = xxhash64("station_id", "obs_day", "hour")
    sketches = station_hours.groupBy("zone_id", "obs_day").agg(
        expr("sum(size) FILTER (WHERE nth = 0)").alias("readings"),
        hll_sketch_agg(xxhash64("station_id"), _SKETCH_BITS).alias("stations"),
        hll_sketch_agg(station_hour_hash, _SKETCH_BITS).alias("station_hours"),
    )
    return sketches.join(model.zones.select("zone_id"), "zone_id")


def estimate_monthly_zone_volume(daily_sketches: DataFrame) -> DataFrame:
    """Merge `build_daily_zone_sketches` output into monthly estimates without rescanning readings."""
    return daily_sketches.groupBy(
        "zone_id", month_of("obs_day").alias("obs_month")
    ).agg(
        F.sum("readings").alias("readings"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
        hll_sketch_estimate(hll_union_agg("station_hours")).alias(
            "approx_station_hours"
        ),
    )
