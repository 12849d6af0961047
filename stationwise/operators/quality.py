"""Compute and summarize per-station data quality scores from 0 to 100."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from stationwise.functions.aggregates import percent_of_total, total
from stationwise.model import Model
from stationwise.operators.duplicates import is_near_duplicate
from stationwise.operators.outliers import count_outliers_by_series
from stationwise.plans.distribution import (
    compute_box_plot_statistics,
    compute_histogram,
    value_counts,
)
from stationwise.plans.joins import attach
from stationwise.plans.sequences import pair_consecutive_readings
from stationwise.plans.together import run_concurrently
from stationwise.schemas import SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds

POINTS_FOR_DATA = 20
# (max findings, points) tiers per criterion. Counts above the last tier score zero.
POINT_TIERS = {
    "gaps": ((0, 20), (4, 15), (9, 10)),
    "limit_outliers": ((0, 20), (9, 15), (49, 10)),
    "iqr_outliers": ((0, 20), (19, 15), (99, 10)),
    "near_duplicates": ((0, 20), (9, 15)),
}
# Minimum score for each quality class.
QUALITY_CLASSES = {"excellent": 90, "good": 75, "fair": 60, "poor": 0}


def count_findings_by_series(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count each series' readings and findings per criterion, including unknown stations and sensors.

    If `thresholds` enables z-scores, z-score outliers are added to `iqr_outliers`.
    """
    pairs, outliers = run_concurrently(
        observations.sparkSession,
        lambda: pair_consecutive_readings(observations),
        lambda: count_outliers_by_series(observations, thresholds),
    )
    weight = col("weight")
    timing_findings = pairs.groupBy(*SERIES_KEY).agg(
        F.sum(when(col("step") > lit(thresholds.max_gap), weight)).alias("gaps"),
        F.sum(when(is_near_duplicate(thresholds), weight)).alias("near_duplicates"),
    )
    return (
        outliers.withColumn(
            "iqr_outliers", col("iqr_outliers") + col("zscore_outliers")
        )
        .join(timing_findings, list(SERIES_KEY), "left")
        .select(*SERIES_KEY, "readings", *POINT_TIERS)
        .fillna(0)
    )


def _conditional_sums(condition: Column, criteria: Sequence[str]) -> list[Column]:
    return [total(when(condition, col(name))).alias(name) for name in criteria]


def _build_case_when(cases: Sequence[tuple[Column, object]]) -> Column:
    return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))


def _points_by_criterion() -> dict[str, Column]:
    """Return each criterion's points expression, keyed by the problem reported when it scores zero."""
    points = {"no_data": when(col("has_data"), POINTS_FOR_DATA).otherwise(0)}
    for name, tiers in POINT_TIERS.items():
        cases = [
            (col(name) <= max_findings, tier_points)
            for max_findings, tier_points in tiers
        ]
        points[name] = _build_case_when(cases).otherwise(0)
    return points


def station_scores(model: Model, findings: DataFrame) -> DataFrame:
    """Score every placed station from the output of `count_findings_by_series`.

    Gaps are counted for all sensors; outliers and near-duplicates only for known sensors. A station
    with no readings has no findings and therefore scores 80, so check `has_data` as well.
    """
    is_known_sensor = col("sensor_name").isNotNull()
    per_station = (
        attach(findings, model.sensors, ["sensor_id"], "left", costly=True)
        .groupBy("station_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("gaps").alias("gaps"),
            *_conditional_sums(
                is_known_sensor, ["limit_outliers", "iqr_outliers", "near_duplicates"]
            ),
        )
    )
    stations = model.placed_stations(
        "station_name", "municipality_id", "municipality_name"
    )
    station_findings = (
        stations.join(per_station, "station_id", "left")
        .fillna(0, ["readings", *POINT_TIERS])
        .select(
            *stations.columns, (col("readings") > 0).alias("has_data"), *POINT_TIERS
        )
    )
    points_exprs = _points_by_criterion().values()
    class_cases = [
        (col("score") >= min_score, name) for name, min_score in QUALITY_CLASSES.items()
    ]
    return station_findings.withColumn("score", sum(points_exprs)).withColumns(
        {
            "quality_class": _build_case_when(class_cases),
            "problems": sum((points == 0).cast("int") for points in points_exprs),
        }
    )


def station_problems(scores: DataFrame) -> DataFrame:
    """Return one row per station and criterion that scored zero, as a work list for field crews."""
    criteria = [
        struct(
            lit(name).alias("problem"),
            (col(name) if name in POINT_TIERS else lit(0).cast("long")).alias(
                "findings"
            ),
            points.alias("points"),
        )
        for name, points in _points_by_criterion().items()
    ]
    failed = scores.select("*", inline(array(*criteria))).filter("points = 0")
    return failed.select(
        "station_id",
        "problem",
        "station_name",
        "municipality_name",
        "findings",
        "score",
    )


def compute_class_distribution(scores: DataFrame) -> DataFrame:
    """Compute the count and percentage of stations in each non-empty quality class."""
    class_counts = scores.groupBy("quality_class").agg(count("*").alias("stations"))
    return class_counts.withColumn("share_pct", percent_of_total("stations"))


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Return one row of summary statistics for the scores."""
    # The exact median keeps one counter per distinct score, and there are at most 21.
    return scores.selectExpr(
        "count(*) AS stations",
        "min(score) AS min_score",
        "max(score) AS max_score",
        "avg(score) AS mean_score",
        "median(score) AS median_score",
        "stddev_samp(score) AS sd_score",
    )


def compute_score_histogram(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Compute a histogram of the scores, with bins spanning the minimum to the maximum score."""
    return compute_histogram(value_counts(scores, [], "score"), bins, "stations")


def summarize_scores_by_municipality(scores: DataFrame) -> DataFrame:
    """Compute box plot statistics of the scores in each municipality."""
    group_keys = ["municipality_id", "municipality_name"]
    return compute_box_plot_statistics(
        value_counts(scores, group_keys, "score"), group_keys
    ).selectExpr(
        *group_keys,
        "readings AS stations",
        "mean_value AS mean_score",
        "q1",
        "median_value AS median_score",
        "q3",
        "CAST(whisker_low AS INT) AS whisker_low",
        "CAST(whisker_high AS INT) AS whisker_high",
        "beyond_whiskers",
    )


def sensor_problems(model: Model, findings: DataFrame) -> DataFrame:
    """Sum the output of `count_findings_by_series` per known sensor type.

    `readings` includes all stations; findings are counted only for placed stations.
    """
    is_placed = col("municipality_id").isNotNull()
    return (
        findings.join(model.placed_stations("municipality_id"), "station_id", "left")
        .groupBy("sensor_id")
        .agg(
            F.sum("readings").alias("readings"),
            *_conditional_sums(
                is_placed, ["limit_outliers", "iqr_outliers", "near_duplicates"]
            ),
        )
        .join(model.sensors, "sensor_id")
        .selectExpr(
            "sensor_id",
            "sensor_name",
            "readings",
            "limit_outliers",
            "iqr_outliers",
            "limit_outliers + iqr_outliers AS outlier_flags",
            "near_duplicates",
        )
    )
