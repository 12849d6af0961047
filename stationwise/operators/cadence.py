"""Sampling interval statistics that measure how regularly stations report.

An *interval* is the time between consecutive readings of a series, in minutes. Duplicate
timestamps and gaps do not count as intervals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lag, lit, sqrt, var_pop, when

from stationwise.functions.rounding import round_half_even
from stationwise.functions.times import interval_to_minutes, month_of
from stationwise.model import Model
from stationwise.plans.distribution import (
    compute_box_plot_statistics,
    describe,
    compute_histogram,
    value_counts,
)
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize
from stationwise.plans.sequences import pair_consecutive_readings
from stationwise.schemas import SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds


def exclude_gaps(
    pairs: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Filter `pair_consecutive_readings` output to pairs at most `thresholds.max_gap` apart."""
    return pairs.filter(col("step") <= lit(thresholds.max_gap))


def interval_counts(
    pairs: DataFrame, keys: Sequence[str], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return value counts of the interval lengths in `pair_consecutive_readings` output."""
    grouped = exclude_gaps(pairs, thresholds).groupBy(*keys, "step")
    counts = grouped.agg(F.sum("weight").alias("weight"))
    return materialize(
        counts.select(*keys, interval_to_minutes(col("step")).alias("value"), "weight")
    )


def sampling_intervals(
    model: Model,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Compute interval statistics for each series with a known station and sensor.

    Pass the observations' `pair_consecutive_readings` output as `pairs` if it is already computed.
    """
    pairs = pair_consecutive_readings(model.observations) if pairs is None else pairs
    stats = describe(interval_counts(pairs, SERIES_KEY, thresholds), SERIES_KEY)
    known_station_stats = stats.join(model.stations, "station_id")
    return attach(
        known_station_stats, model.sensors, ["sensor_id"], costly=True
    ).selectExpr(
        *SERIES_KEY,
        "station_name",
        "sensor_name",
        "readings AS intervals",
        *(
            f"{name}_value AS {name}_minutes"
            for name in ("min", "max", "mean", "median", "sd")
        ),
    )


def cadence_check(
    intervals: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row comparing `sampling_intervals` output with the expected interval.

    All series are weighted equally, regardless of their number of readings.
    """
    metrics = intervals.unpivot(
        [], ["mean_minutes", "median_minutes", "sd_minutes"], "of", "value"
    )
    # Materialize first: a retried task could sum in another order and shuffle a value to another partition.
    stats = describe(value_counts(materialize(metrics), ["of"]), ["of"])
    summary = stats.selectExpr(
        "coalesce(max(readings), 0) AS series",
        "max(mean_value) FILTER (WHERE of = 'mean_minutes') AS mean_of_means",
        "max(median_value) FILTER (WHERE of = 'median_minutes') AS median_of_medians",
        "max(mean_value) FILTER (WHERE of = 'sd_minutes') AS mean_sd",
    )
    deviation = F.abs(col("mean_of_means") - thresholds.expected_minutes)
    return summary.withColumn(
        "cadence_ok", deviation < thresholds.cadence_tolerance_minutes
    )


def interval_distribution(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row with the mode and box plot statistics of the intervals across all series."""
    counts = interval_counts(pair_consecutive_readings(observations), [], thresholds)
    return compute_box_plot_statistics(counts, [], thresholds.iqr_factor).selectExpr(
        "readings AS intervals",
        "mean_value AS mean_minutes",
        "sd_value AS sd_minutes",
        "mode_value AS mode_minutes",
        "q1",
        "median_value AS median_minutes",
        "q3",
        "whisker_low",
        "whisker_high",
        "beyond_whiskers",
    )


def interval_histogram(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS, bins: int = 50
) -> DataFrame:
    """Compute a histogram of the intervals across all series to show the cadences in use."""
    return compute_histogram(
        interval_counts(pair_consecutive_readings(observations), [], thresholds),
        bins,
        "intervals",
    )


def cadence_changes(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each series' most frequent interval per month and flag changes from the previous one.

    Intervals are rounded to whole minutes and assigned to the month in which they end. Ties are
    broken by taking the shortest interval.
    """
    rounded_minutes = expr("CAST((CAST(step AS BIGINT) + 30) DIV 60 AS INT)")
    monthly_modes = (
        exclude_gaps(pair_consecutive_readings(observations), thresholds)
        .groupBy(
            *SERIES_KEY,
            month_of("next_ts").alias("obs_month"),
            rounded_minutes.alias("minutes"),
        )
        .count()
        .groupBy(*SERIES_KEY, "obs_month")
        .agg(
            F.sum("count").alias("intervals"),
            expr("min_by(minutes, struct(-count, minutes))").alias("mode_minutes"),
        )
    )
    previous_mode = lag("mode_minutes").over(
        Window.partitionBy(*SERIES_KEY).orderBy("obs_month")
    )
    return monthly_modes.withColumn("previous_mode", previous_mode).selectExpr(
        "*", "coalesce(mode_minutes != previous_mode, false) AS changed"
    )


def station_interval_stats(model: Model) -> DataFrame:
    """Summarize the minutes between each station's readings across all sensors, including zeros and gaps.

    Readings with the same timestamp are zero minutes apart. Those zeros are not generated as rows;
    their count is derived from the reading count and used to adjust the statistics.
    """
    minutes = interval_to_minutes(col("step"))
    nonzero_stats = (
        pair_consecutive_readings(model.observations, ["station_id"])
        .groupBy("station_id")
        .agg(
            count("*").alias("steps"),
            F.min(minutes).alias("shortest"),
            F.max(minutes).alias("longest"),
            avg(minutes).alias("mean"),
            var_pop(minutes).alias("variance"),
        )
    )
    num_intervals = col("readings") - 1
    nonzero_ratio = col("steps") / num_intervals
    metrics = {
        "min_minutes": when(col("steps") == num_intervals, col("shortest")).otherwise(
            0.0
        ),
        "mean_minutes": nonzero_ratio * col("mean"),
        "max_minutes": col("longest"),
        "sd_minutes": sqrt(
            nonzero_ratio * (col("variance") + (1 - nonzero_ratio) * col("mean") ** 2)
        ),
    }
    return (
        model.observations.groupBy("station_id")
        .agg(count("*").alias("readings"))
        .join(nonzero_stats, "station_id", "left")
        .fillna(0)
        .join(model.stations, "station_id", "left")
        .select(
            "station_id",
            "station_name",
            "readings",
            *(
                when(num_intervals > 0, round_half_even(metric, 3)).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )
