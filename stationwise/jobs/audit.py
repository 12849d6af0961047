"""End-to-end data quality audit of a model, summarized in a single-row report."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stationwise.functions.aggregates import total
from stationwise.jobs.load import load_feed
from stationwise.jobs.store import build_store
from stationwise.model import Model
from stationwise.operators import (
    cadence,
    catalog,
    duplicates,
    gaps,
    outliers,
    profiling,
    quality,
)
from stationwise.operators.findings import first_findings
from stationwise.plans.distribution import describe, value_counts
from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.plans.sequences import compute_pairs_and_daily_stats
from stationwise.plans.together import run_concurrently
from stationwise.schemas import DIMENSIONS, SERIES_KEY
from stationwise.settings import ALL_TIME, DEFAULT_THRESHOLDS, Period, Thresholds
from stationwise.sources.outputs import save_all

_LISTED_CHECKS = (
    "limit_outliers",
    "iqr_outliers",
    "zscore_outliers",
    "exact_duplicates",
    "near_duplicates",
)
_REPORT_COLUMNS = (
    "first_ts",
    "last_ts",
    "readings",
    "days_with_data",
    "stations",
    "sensors",
    "gap_stations",
    "gaps",
    "hours_lost",
    "longest_gap_hours",
    "mean_of_means",
    "median_of_medians",
    "cadence_ok",
    "limit_outliers",
    "iqr_outliers",
    "limit_outliers + iqr_outliers AS outlier_flags",
    "try_divide(100D * (limit_outliers + iqr_outliers), readings) AS outlier_pct",
    "exact_duplicates AS duplicate_groups",
    "near_duplicates",
    "mean_score",
    "median_score",
    *(f"{name}_stations" for name in quality.QUALITY_CLASSES),
    "sensors_with_data",
    "busiest_sensor_id",
)


@scratch_scope()
def run_audit(
    model: Model,
    folder: str,
    period: Period = ALL_TIME,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, DataFrame]:
    """Audit the observations in `period` and return the tables written to `folder`, keyed by name.

    Outputs include profiles of the network and its readings, all findings, the top findings per
    check, station and sensor problems, and quality scores. The single-row `report` is written
    last. If a step fails, the exception propagates and the previous report is left in place.

    The observations are scanned five times; everything else is derived from summaries and findings.
    """
    model = model.during(period)
    outputs: dict[str, DataFrame] = {}

    def run_stage(*steps: Callable[[], dict[str, DataFrame]]) -> None:
        for tables in run_concurrently(
            model.spark, *(partial(_write, folder, step) for step in steps)
        ):
            outputs.update(tables)

    def check_values() -> None:
        counts = value_counts(model.observations, SERIES_KEY)
        run_stage(
            lambda: _check_series(model, counts, thresholds),
            lambda: {"sensor_statistics": profiling.sensor_statistics(model, counts)},
        )

    def check_timestamps() -> None:
        pairs, daily_stats = compute_pairs_and_daily_stats(
            model.observations, SERIES_KEY, *profiling.daily_aggregates()
        )
        run_stage(
            lambda: _check_timing(model, pairs, thresholds),
            lambda: _build_volume_tables(model, daily_stats),
        )

    def check_duplicates() -> dict[str, DataFrame]:
        return {"exact_duplicates": duplicates.exact_duplicates(model.observations)}

    run_remaining_steps = partial(
        run_stage, check_duplicates, partial(_build_catalog_tables, model)
    )
    run_concurrently(model.spark, check_values, check_timestamps, run_remaining_steps)
    findings_by_check = {
        name: outputs[name] for name in _LISTED_CHECKS if name in outputs
    }
    run_stage(
        lambda: _build_score_tables(model, outputs),
        lambda: {"first_findings": first_findings(findings_by_check)},
        lambda: {"gap_summary": gaps.gap_summary(model, outputs["gaps"])},
        lambda: {
            "cadence_check": cadence.cadence_check(
                outputs["sampling_intervals"], thresholds
            )
        },
    )
    run_stage(lambda: {"report": _build_report(model, outputs)})
    return outputs


def audit_feed(
    feed: DataFrame,
    folder: str,
    period: Period = ALL_TIME,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load `feed`, build a weekly store of readings before the period's end, and audit that store.

    Writes `model`, `store` and `audit` under `folder`. Returns each station's activity, findings
    and score. Stored readings are keyed by series and timestamp, so findings have no
    `observation_id`.
    """
    model = load_feed(feed, f"{folder}/model")
    readings = build_store(model, f"{folder}/store", period.end or datetime.max).read()
    stored_model = model.replace(
        observations=readings.selectExpr("BIGINT(NULL) AS observation_id", "*")
    )
    outputs = run_audit(stored_model, f"{folder}/audit", period, thresholds)
    activity = outputs["station_activity"].drop("station_name")
    stations = outputs["station_scores"].join(activity, "station_id", "left")
    return stations.fillna(0, ["sensors", "readings", "days_with_data"]).select(
        *("station_id", "station_name", "sensors", "readings", "first_ts", "last_ts"),
        *("days_with_data", *quality.POINT_TIERS, "score", "quality_class"),
    )


def _write(
    folder: str, step: Callable[[], dict[str, DataFrame]]
) -> dict[str, DataFrame]:
    return save_all(folder, **step())


def _build_catalog_tables(model: Model) -> dict[str, DataFrame]:
    return {
        "geographic_distribution": catalog.geographic_distribution(model),
        "station_catalog": catalog.station_catalog(model),
        "sensor_catalog": catalog.sensor_catalog(model),
    }


def _build_volume_tables(model: Model, daily_stats: DataFrame) -> dict[str, DataFrame]:
    observation_count = daily_stats.select(lit("observations"), total("readings"))
    return {
        "table_counts": catalog.table_counts(model, DIMENSIONS).union(
            observation_count
        ),
        "period_summary": profiling.period_summary(daily_stats),
        "monthly_volume": profiling.monthly_volume(daily_stats),
        "station_activity": profiling.station_activity(model, daily_stats),
        "series_volume": daily_stats.groupBy(*SERIES_KEY).agg(
            F.sum("readings").alias("readings")
        ),
    }


def _check_series(
    model: Model, counts: DataFrame, thresholds: Thresholds
) -> dict[str, DataFrame]:
    series_summary = materialize(describe(counts, SERIES_KEY))
    statistics = profiling.series_statistics(model, series_summary)
    return {"series_statistics": statistics} | outliers.find_all_outliers(
        model, series_summary, thresholds
    )


def _check_timing(
    model: Model, pairs: DataFrame, thresholds: Thresholds
) -> dict[str, DataFrame]:
    """Compute gaps, near-duplicates and sampling intervals in a single pass over the series."""
    # Keep timestamps and values only for findings; aggregate other pairs to a count per interval.
    is_finding = (col("step") > lit(thresholds.max_gap)) | duplicates.is_near_duplicate(
        thresholds
    )
    detail_columns = ("ts", "next_ts", "value", "next_value")
    finding_details = (
        when(is_finding, col(name)).alias(name) for name in detail_columns
    )
    pairs = materialize(
        pairs.groupBy(*SERIES_KEY, "step", *finding_details).agg(
            count("*").alias("weight")
        )
    )
    return {
        "gaps": gaps.find_gaps_after_spans(
            pairs.withColumnRenamed("ts", "last_ts"), thresholds.max_gap
        ),
        "near_duplicates": duplicates.near_duplicates(model, thresholds, pairs),
        "sampling_intervals": cadence.sampling_intervals(model, thresholds, pairs),
    }


def _build_score_tables(
    model: Model, outputs: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    criterion_by_check = {name: name for name in quality.POINT_TIERS} | {
        "zscore_outliers": "iqr_outliers"
    }
    findings = (
        outputs[check].selectExpr(*SERIES_KEY, f"1L AS {criterion}")
        for check, criterion in criterion_by_check.items()
        if check in outputs
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("readings", *quality.POINT_TIERS))
    series_counts = (
        _union_by_name(outputs["series_volume"], *findings)
        .groupBy(*SERIES_KEY)
        .agg(*agg_exprs)
    )
    scores = materialize(quality.station_scores(model, series_counts))
    return {
        "station_scores": scores,
        "station_problems": quality.station_problems(scores),
        "sensor_problems": quality.sensor_problems(model, series_counts),
    }


def _build_report(model: Model, outputs: dict[str, DataFrame]) -> DataFrame:
    tables_to_count = {"stations": model.stations, "sensors": model.sensors} | {
        check: outputs[check]
        for check in (
            "limit_outliers",
            "iqr_outliers",
            "exact_duplicates",
            "near_duplicates",
        )
    }
    sensor_volume = (
        outputs["series_volume"]
        .groupBy("sensor_id")
        .agg(F.sum("readings").alias("readings"))
        .join(model.sensors, "sensor_id")
    )
    metrics_df = _union_by_name(
        *(df.selectExpr(f"count(*) AS {name}") for name, df in tables_to_count.items()),
        outputs["period_summary"].select(
            "first_ts", "last_ts", "readings", "days_with_data"
        ),
        gaps.compute_gap_totals(outputs["gap_summary"]),
        outputs["cadence_check"],
        quality.summarize_scores(outputs["station_scores"]).select(
            "mean_score", "median_score"
        ),
        outputs["station_scores"].selectExpr(
            *(
                f"count_if(quality_class = '{name}') AS {name}_stations"
                for name in quality.QUALITY_CLASSES
            )
        ),
        sensor_volume.selectExpr(
            "count(*) AS sensors_with_data",
            "min_by(sensor_id, struct(-readings, sensor_id)) AS busiest_sensor_id",
        ),
    )
    # Each column is non-null in at most one row, so `max` collapses the metrics into a single row.
    report_df = metrics_df.selectExpr(
        *(f"max({name}) AS {name}" for name in metrics_df.columns)
    )
    return report_df.selectExpr(*_REPORT_COLUMNS)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
