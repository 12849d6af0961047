"""Daily temperature profiles: harmonic regression and k-means clustering of stations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bit_count,
    col,
    cos,
    count,
    count_distinct,
    covar_pop,
    expr,
    lit,
    sin,
    sqrt,
)

from stationwise.functions.aggregates import bitmask_agg
from stationwise.functions.rounding import round_half_away, round_float_noise
from stationwise.functions.times import (
    SECONDS_PER_DAY,
    interval_to_seconds,
    time_of_day,
)
from stationwise.plans.joins import attach
from stationwise.plans.ranking import assign_sequential_ids
from stationwise.plans.scratch import materialize
from stationwise.schemas import SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds

_HOURS = range(24)

Profile = Sequence[float]


def _filter_within_limits(observations: DataFrame, thresholds: Thresholds) -> DataFrame:
    value = col("value")
    return observations.filter(
        value.between(thresholds.absolute_min, thresholds.absolute_max)
    )


def _day_angle() -> Column:
    return interval_to_seconds(time_of_day()) * (2 * math.pi / SECONDS_PER_DAY)


def fit_daily_cycles(
    observations: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    min_hours: int = 12,
) -> DataFrame:
    """Fit `base_level + sin_weight * sin(a) + cos_weight * cos(a)` to each series by least squares.

    The angle `a` is the time of day in radians. Series covering fewer than `min_hours` distinct
    hours of the day are excluded. The fit needs only covariances, so it is a single aggregation.
    """
    readings = _filter_within_limits(observations, thresholds).withColumns(
        {"s": sin(_day_angle()), "c": cos(_day_angle()), "y": col("value")}
    )
    moments = readings.groupBy(*SERIES_KEY).agg(
        count("*").alias("readings"),
        bit_count(bitmask_agg(F.hour("ts"))).alias("hours"),
        *(avg(name).alias(name) for name in "scy"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("ss", "sc", "cc", "sy", "cy", "yy")
        ),
    )
    fitted = (
        moments.filter(col("hours") >= min_hours)
        .selectExpr(
            "*",
            "try_divide(sy * cc - cy * sc, ss * cc - sc * sc) AS sin_weight",
            "try_divide(cy * ss - sy * sc, ss * cc - sc * sc) AS cos_weight",
        )
        .selectExpr(
            "*",
            "y - sin_weight * s - cos_weight * c AS base_level",
            "sqrt(greatest(yy - sin_weight * sy - cos_weight * cy, 0)) AS rmse",
        )
    )
    fit_columns = ("base_level", "sin_weight", "cos_weight", "rmse")
    return fitted.select(
        *SERIES_KEY,
        "readings",
        *(round_half_away(name, 4).alias(name) for name in fit_columns),
    )


def with_expected_value(readings: DataFrame, cycles: DataFrame) -> DataFrame:
    """Add the `expected_value` predicted by `fit_daily_cycles`, or null if the series has no fit."""
    harmonic = col("sin_weight") * sin(_day_angle()) + col("cos_weight") * cos(
        _day_angle()
    )
    expected = (col("base_level") + harmonic).alias("expected_value")
    return attach(readings, cycles, SERIES_KEY, "left").select(
        *readings.columns, expected
    )


def station_profiles(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the `profile` of hourly means and its `profile_mean` for stations with all 24 hours."""
    hourly = (
        _filter_within_limits(observations, thresholds)
        .groupBy("station_id", F.hour("ts").alias("hour"))
        .agg(avg("value").alias("mean"))
    )
    # Round off floating-point noise so that stations with the same readings get identical profiles.
    means = [
        round_float_noise(expr(f"max(mean) FILTER (WHERE hour = {hour})"))
        for hour in _HOURS
    ]
    profiles = hourly.groupBy("station_id").agg(
        count("*").alias("hours"),
        avg("mean").alias("profile_mean"),
        array(*means).alias("profile"),
    )
    return profiles.filter(col("hours") == len(_HOURS)).drop("hours")


def cluster_profiles(
    profiles: DataFrame, k: int = 4, tolerance: float = 0.01
) -> DataFrame:
    """Cluster `station_profiles` with k-means, adding `cluster_id` and the centroid `distance`.

    Clusters are initialized as equal-sized groups ordered by `profile_mean`, so the result is
    deterministic and never worse than that split. Iteration stops once the fraction of stations
    closer to another centroid is at most `tolerance`. Clusters are numbered from 1, coldest first.
    There are fewer than `k` only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    ranked = materialize(
        assign_sequential_ids(profiles, "rank", ["profile_mean", "station_id"])
    )
    station_count, distinct_count = ranked.agg(
        count("*"), count_distinct("profile")
    ).first()
    if not station_count:
        return profiles.selectExpr(
            "*", "INT(NULL) AS cluster_id", "DOUBLE(NULL) AS distance"
        )

    k = min(k, distinct_count)
    base_size, remainder = divmod(station_count, k)
    boundaries = [index * base_size + min(index, remainder) for index in range(1, k)]
    assignment = sum(
        ((col("rank") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    centroids, _ = _update_centroids(ranked, assignment, assignment, k)
    while True:
        next_assignment, next_centroids, reassigned_count = _run_kmeans_step(
            ranked, centroids, assignment
        )
        if reassigned_count <= tolerance * station_count or next_centroids == centroids:
            break
        assignment, centroids = next_assignment, next_centroids

    coldest_first = sorted(
        range(k), key=lambda index: (sum(centroids[index]), centroids[index])
    )
    cluster_ids = [coldest_first.index(index) + 1 for index in range(k)]
    return ranked.withColumn("cluster", assignment).select(
        *profiles.columns,
        lit(cluster_ids)[col("cluster")].alias("cluster_id"),
        sqrt(_squared_distances(centroids)[col("cluster")]).alias("distance"),
    )


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Return the station count and `mean_profile` of each cluster from `cluster_profiles`."""
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("stations"), _mean_profile().alias("mean_profile")
    )


def _mean_profile() -> Column:
    return expr(f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)})")


def _squared_distances(centroids: Sequence[Profile]) -> Column:
    literals = ", ".join(
        f"array({', '.join(f'{x!r}D' for x in centroid)})" for centroid in centroids
    )
    squares = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform(array({literals}), centre -> aggregate({squares}, 0D, (sum, x) -> sum + x))"
    )


def _run_kmeans_step(
    profiles: DataFrame, centroids: Sequence[Profile], prev_assignment: Column
) -> tuple[Column, list[Profile], int]:
    """Run one k-means iteration and return the assignment, new centroids and reassignment count.

    An empty cluster is reinitialized with the profile furthest from its nearest centroid.
    """
    centroids = list(centroids)
    while True:
        distances = _squared_distances(centroids)
        assignment = (array_position(distances, array_min(distances)) - 1).cast("int")
        next_centroids, reassigned_count = _update_centroids(
            profiles, assignment, prev_assignment, len(centroids)
        )
        if None not in next_centroids:
            return assignment, next_centroids, reassigned_count
        furthest = profiles.orderBy(array_min(distances).desc(), "rank").first()
        centroids[next_centroids.index(None)] = furthest.profile


def _update_centroids(
    profiles: DataFrame, assignment: Column, prev_assignment: Column, k: int
) -> tuple[list[Profile | None], int]:
    """Return each cluster's centroid (None if empty) and the number of reassigned stations."""
    assigned = profiles.select(
        "profile", assignment.alias("cluster"), prev_assignment.alias("before")
    )
    summary = assigned.groupBy("cluster").agg(
        _mean_profile().alias("mean"), expr("count_if(cluster != before) AS moved")
    )
    rows = summary.collect()
    centroids = {row.cluster: row.mean for row in rows}
    return [centroids.get(index) for index in range(k)], sum(row.moved for row in rows)
