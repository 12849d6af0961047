"""Compare stations with their peers to detect bias that single-series checks cannot find."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    expr,
    stddev_pop,
    try_divide,
    when,
)

from stationwise.functions.rounding import is_less_after_rounding, round_half_away
from stationwise.functions.times import truncate_to_hour
from stationwise.model import Model
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds


def compare_with_peers(
    model: Model, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the difference and correlation between each placed station's hourly means and its peers'.

    Peers are stations in other municipalities of the same zone. The peer mean is derived by
    subtracting the municipality's totals from the zone's, which avoids a station self-join.
    Values outside the absolute range are excluded.
    """
    in_range = col("value").between(thresholds.absolute_min, thresholds.absolute_max)
    by_station_hour = model.observations.filter(in_range).groupBy(
        "station_id", truncate_to_hour().alias("hour")
    )
    stations = model.placed_stations("municipality_id", "zone_id")
    hourly_means = by_station_hour.agg(avg("value").alias("own"))
    station_means = materialize(
        attach(hourly_means, stations, ["station_id"], costly=True)
    )

    # Use decimal totals so the subtraction does not lose precision when one municipality dominates.
    municipality_keys = ["zone_id", "hour", "municipality_id"]
    zone_keys = ["zone_id", "hour"]
    municipality_totals = station_means.groupBy(*municipality_keys).agg(
        F.sum("own").cast("decimal(27, 15)").alias("local_sum"),
        count("*").alias("local_count"),
    )
    zone_totals = municipality_totals.groupBy(*zone_keys).agg(
        F.sum("local_sum").alias("zone_sum"), F.sum("local_count").alias("zone_count")
    )
    peer_mean_expr = (
        "try_divide(double(zone_sum - local_sum), zone_count - local_count) AS peer"
    )
    peer_means = municipality_totals.join(zone_totals, zone_keys).selectExpr(
        *municipality_keys, peer_mean_expr
    )
    joined = attach(station_means, peer_means, municipality_keys).withColumn(
        "own", expr("nvl2(peer, own, NULL)")
    )

    def has_variance(col_name: str) -> Column:
        return is_less_after_rounding(F.min(col_name), F.max(col_name))

    difference = col("own") - col("peer")
    pearson = try_divide(
        covar_pop("own", "peer"), stddev_pop("own") * stddev_pop("peer")
    )
    return joined.groupBy(*stations.columns).agg(
        count("peer").alias("shared_hours"),
        round_half_away(avg(difference), 3).alias("mean_difference"),
        round_half_away(avg(F.abs(difference)), 3).alias("mean_abs_difference"),
        round_half_away(
            when(has_variance("own") & has_variance("peer"), pearson), 3
        ).alias("correlation"),
    )
