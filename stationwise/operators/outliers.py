"""Outlier detection using fixed limits, interquartile range (IQR) fences and z-scores.

A value exactly on a limit is not an outlier. Computed limits are compared at nine decimal places
so that floating-point summation order cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    hour,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from stationwise.functions.aggregates import total
from stationwise.functions.rounding import is_less_after_rounding, round_half_away
from stationwise.functions.times import month_of
from stationwise.model import Model
from stationwise.plans.distribution import (
    describe,
    classify_iqr_outlier,
    value_counts,
    with_iqr_fences,
)
from stationwise.plans.joins import attach
from stationwise.plans.ranking import rank_top_n
from stationwise.plans.scratch import materialize
from stationwise.plans.sizes import compact_partitions
from stationwise.schemas import NAMED_SERIES_COLUMNS, SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds

_FINDING_COLUMNS = ("observation_id", *NAMED_SERIES_COLUMNS, "ts", "value")


def limit_kind(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the most severe fixed limit that `value` violates, or null within the normal range."""
    value = col("value")
    return (
        when(value < thresholds.absolute_min, "below_absolute")
        .when(value > thresholds.absolute_max, "above_absolute")
        .when(value < thresholds.normal_min, "below_normal")
        .when(value > thresholds.normal_max, "above_normal")
    )


def z_score() -> Column:
    """Return the z-score of `value` around `mean_value`, or null if `sd_value` is zero or null."""
    return try_divide(col("value") - col("mean_value"), "sd_value")


def classify_zscore_outlier(thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return `low` or `high` if the absolute z-score exceeds `z_limit`, otherwise null."""
    exceeds_limit = is_less_after_rounding(lit(thresholds.z_limit), F.abs(z_score()))
    return when(exceeds_limit, when(z_score() < 0, "low").otherwise("high"))


def compute_iqr_fences(
    readings: DataFrame, keys: Sequence[str], factor: float
) -> DataFrame:
    """Compute summary statistics and IQR fences for each group of readings."""
    return with_iqr_fences(describe(value_counts(readings, keys), keys), factor)


def _find_iqr_outliers(
    readings: DataFrame, keys: Sequence[str], factor: float, *stat_columns: str
) -> DataFrame:
    """Find readings outside their group's IQR fences, adding `kind` and the group's `stat_columns`."""
    fences = compute_iqr_fences(readings, keys, factor).select(
        *keys, "lower_fence", "upper_fence", *stat_columns
    )
    return (
        attach(readings, fences, keys)
        .withColumn("kind", classify_iqr_outlier())
        .filter("kind IS NOT NULL")
    )


def _round_columns(decimals: int, *columns: str) -> list[Column]:
    return [round_half_away(name, decimals).alias(name) for name in columns]


def _is_outside_normal_range(thresholds: Thresholds) -> Column:
    return ~col("value").between(thresholds.normal_min, thresholds.normal_max)


def limit_outliers(
    model: Model, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find readings of known series that are outside the normal range."""
    outliers = model.observations.filter(_is_outside_normal_range(thresholds))
    return _select_limit_findings(model.name_findings(outliers), thresholds)


def series_iqr_outliers(
    model: Model, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find readings of known series that are outside their series' IQR fences."""
    outliers = _find_iqr_outliers(
        model.observations, SERIES_KEY, thresholds.iqr_factor, "q1", "q3"
    )
    return _select_iqr_findings(model.name_findings(outliers))


def find_all_outliers(
    model: Model, series_stats: DataFrame, thresholds: Thresholds
) -> dict[str, DataFrame]:
    """Find outliers for every enabled method in one scan, given per-series `describe` output."""
    is_limit_outlier = _is_outside_normal_range(thresholds)
    is_iqr_outlier = classify_iqr_outlier().isNotNull()
    is_zscore_outlier = classify_zscore_outlier(thresholds).isNotNull() & lit(
        thresholds.include_zscore
    )
    with_stats = attach(
        model.observations,
        with_iqr_fences(series_stats, thresholds.iqr_factor),
        SERIES_KEY,
    )
    outliers = with_stats.filter(is_limit_outlier | is_iqr_outlier | is_zscore_outlier)
    enriched = materialize(compact_partitions(model.name_findings(outliers)))
    findings = {
        "limit_outliers": _select_limit_findings(
            enriched.filter(is_limit_outlier), thresholds
        ),
        "iqr_outliers": _select_iqr_findings(enriched.filter(is_iqr_outlier)),
    }
    if thresholds.include_zscore:
        findings["zscore_outliers"] = _select_zscore_findings(
            enriched.filter(is_zscore_outlier)
        )
    return findings


def _select_limit_findings(outliers: DataFrame, thresholds: Thresholds) -> DataFrame:
    return outliers.select(*_FINDING_COLUMNS, limit_kind(thresholds).alias("kind"))


def _select_iqr_findings(outliers: DataFrame) -> DataFrame:
    stat_columns = _round_columns(2, "q1", "q3", "iqr", "lower_fence", "upper_fence")
    outliers = outliers.withColumn("iqr", col("q3") - col("q1"))
    return outliers.select(
        *_FINDING_COLUMNS, classify_iqr_outlier().alias("kind"), *stat_columns
    )


def _select_zscore_findings(outliers: DataFrame) -> DataFrame:
    return outliers.select(
        *_FINDING_COLUMNS, "mean_value", "sd_value", z_score().alias("z_score")
    )


def find_monthly_iqr_outliers(
    model: Model, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find readings outside the IQR fences for their station and month.

    Fences are computed across all of a station's sensors, but only readings from known stations
    and sensors are returned.
    """
    readings = model.observations.withColumn("obs_month", month_of())
    stat_columns = ("mean_value", "q1", "q3", "sd_value")
    outliers = _find_iqr_outliers(
        readings, ["station_id", "obs_month"], thresholds.iqr_factor, *stat_columns
    )
    stations = model.stations.select("station_id", "station_name")
    enriched = attach(outliers, stations, ["station_id"], costly=True)
    return attach(enriched, model.sensors, ["sensor_id"], costly=True).select(
        "observation_id",
        "station_id",
        "station_name",
        "sensor_id",
        "sensor_name",
        "ts",
        "value",
        "unit",
        "kind",
        *_round_columns(3, "lower_fence", "mean_value", "upper_fence"),
        "q1",
        "q3",
        "sd_value",
    )


def count_outliers_by_value(outliers: DataFrame) -> DataFrame:
    """Count `outliers` by kind and value. High counts help identify error codes."""
    return outliers.groupBy("kind", "value").agg(count("*").alias("outliers"))


def find_contextual_outliers(
    model: Model, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find readings outside the IQR fences for their municipality, month and hour of the day."""
    with_municipality = attach(
        model.observations, model.placed_stations("municipality_id"), ["station_id"]
    )
    readings = with_municipality.withColumns(
        {"obs_month": month_of(), "hour_of_day": hour("ts")}
    )
    group_keys = ["municipality_id", "obs_month", "hour_of_day"]
    return _find_iqr_outliers(
        readings, group_keys, thresholds.iqr_factor, "readings"
    ).select(
        "observation_id",
        *SERIES_KEY,
        "municipality_id",
        "ts",
        "value",
        "kind",
        col("readings").alias("context_readings"),
        *_round_columns(2, "lower_fence", "upper_fence"),
    )


def find_zscore_outliers(
    model: Model, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find readings of known series more than `z_limit` standard deviations from the series mean."""
    moments = model.observations.groupBy(*SERIES_KEY).agg(
        avg("value").alias("mean_value"),
        when(F.min("value") < F.max("value"), stddev_samp("value")).alias("sd_value"),
    )
    outliers = attach(model.observations, moments, SERIES_KEY).filter(
        classify_zscore_outlier(thresholds).isNotNull()
    )
    return _select_zscore_findings(model.name_findings(outliers))


def _classify_distinct_values(
    observations: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return each series' distinct values with their `weight` and classification by each method.

    Equal values are classified identically, so counting outliers needs no second pass over the
    readings.
    """
    counts = value_counts(observations, SERIES_KEY)
    series_stats = with_iqr_fences(
        describe(counts, SERIES_KEY), thresholds.iqr_factor
    ).select(*SERIES_KEY, "lower_fence", "upper_fence", "mean_value", "sd_value")
    return attach(counts, series_stats, SERIES_KEY).select(
        *SERIES_KEY,
        "weight",
        limit_kind(thresholds).alias("limit"),
        classify_iqr_outlier().alias("iqr"),
        classify_zscore_outlier(thresholds).alias("zscore"),
    )


def count_outliers_by_series(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count the total `readings` and the outliers flagged by each method per series.

    `zscore_outliers` is 0 unless `thresholds.include_zscore` is set.
    """

    def count_flagged(method: str, enabled: bool = True) -> Column:
        weight = when(col(method).isNotNull() & lit(enabled), col("weight"))
        return total(weight).alias(f"{method}_outliers")

    return (
        _classify_distinct_values(observations, thresholds)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("weight").alias("readings"),
            count_flagged("limit"),
            count_flagged("iqr"),
            count_flagged("zscore", thresholds.include_zscore),
        )
    )


def count_outliers_by_method(
    model: Model, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count outliers in known series by method and kind, with a total per method."""
    per_series = (
        _classify_distinct_values(model.observations, thresholds)
        .unpivot(
            [*SERIES_KEY, "weight"], ["limit", "iqr", "zscore"], "method_name", "kind"
        )
        .filter("kind IS NOT NULL")
        .groupBy(*SERIES_KEY, "method_name", "kind")
        .agg(F.sum("weight").alias("outliers"))
    )
    return (
        model.name_series(per_series)
        .groupBy("method_name", "kind")
        .agg(F.sum("outliers").alias("outliers"))
        .withColumn(
            "method_outliers", F.sum("outliers").over(Window.partitionBy("method_name"))
        )
    )


def rank_stations_by_outliers(
    model: Model, thresholds: Thresholds = DEFAULT_THRESHOLDS, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` stations by fixed-limit, IQR and combined (`both`) outlier counts."""
    station_columns = ("station_id", "station_name", "municipality_name")
    stations = materialize(
        model.name_series(count_outliers_by_series(model.observations, thresholds))
        .groupBy(*station_columns)
        .agg(
            F.sum("limit_outliers").alias("limit"),
            F.sum("iqr_outliers").alias("iqr"),
            expr("sum(limit_outliers + iqr_outliers + zscore_outliers)").alias("both"),
        )
    )

    def rank_by_method(method: str) -> DataFrame:
        flagged = stations.select(
            *station_columns, col(method).alias("outliers")
        ).filter("outliers > 0")
        top_stations = rank_top_n(flagged, top_n, desc("outliers"), "station_id")
        return top_stations.select(lit(method).alias("method_name"), "*")

    return reduce(DataFrame.union, map(rank_by_method, ("limit", "iqr", "both")))
