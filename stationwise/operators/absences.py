"""Missing readings by hour of day and outage scope (network, station or sensor)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    hour,
    lit,
    sequence,
    when,
)

from stationwise.functions.aggregates import bitmask_agg
from stationwise.functions.times import day_of
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize
from stationwise.schemas import SERIES_KEY


def absence_patterns(observations: DataFrame) -> DataFrame:
    """Count expected `slots` per station and hour of day, and break down missing ones by outage scope.

    A series has a slot for every clock hour from its first reading to its last. A missing slot is
    attributed to the broadest outage in that hour: the network, the station or just the sensor.
    The readings are scanned once and aggregated into one bitmask of hours per series and day.
    """
    daily = observations.groupBy(*SERIES_KEY, day_of().alias("obs_day")).agg(
        bitmask_agg(hour("ts")).alias("sensor"),
        F.min("ts").alias("first"),
        F.max("ts").alias("last"),
    )
    daily = materialize(daily)
    time_ranges = daily.groupBy(*SERIES_KEY).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    day_offset = explode(sequence(lit(0), datediff(day_of("last"), day_of("first"))))
    calendar = time_ranges.withColumn("elapsed", day_offset)
    calendar = calendar.withColumn("obs_day", date_add(day_of("first"), "elapsed"))
    calendar = calendar.join(
        daily.drop("first", "last"), [*SERIES_KEY, "obs_day"], "left"
    )
    for scope, keys in (
        ("station", ["station_id", "obs_day"]),
        ("network", ["obs_day"]),
    ):
        hour_masks = daily.groupBy(*keys).agg(bit_or("sensor").alias(scope))
        calendar = attach(calendar, hour_masks, keys, "left", costly=True)

    def get_boundary_hour(ts_col: str, default: int) -> Column:
        return when(col("obs_day") == day_of(ts_col), hour(ts_col)).otherwise(default)

    def count_missing(scope: str) -> Column:
        return count_if(~bit_get(scope, "hour_of_day").eqNullSafe(1))

    expected_hours = sequence(
        get_boundary_hour("first", 0), get_boundary_hour("last", 23)
    )
    slots = calendar.withColumn("hour_of_day", explode(expected_hours))
    return slots.groupBy("station_id", "hour_of_day").agg(
        count("*").alias("slots"),
        count_missing("sensor").alias("missing_slots"),
        count_missing("network").alias("network_silent"),
        (count_missing("station") - count_missing("network")).alias("station_silent"),
        (count_missing("sensor") - count_missing("station")).alias("sensor_silent"),
        (100 * count_missing("sensor") / count("*")).alias("missing_pct"),
    )
