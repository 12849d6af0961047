"""Gap detection for time series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lead, lit

from stationwise.functions.aggregates import total
from stationwise.functions.rounding import round_float_noise
from stationwise.functions.times import interval_to_hours, time_bucket_index
from stationwise.model import Model
from stationwise.plans.ranking import rank_top_n
from stationwise.schemas import SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds


def build_coverage_spans(readings: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate each series into gap-free spans from `first_ts` to `last_ts`.

    Each span covers the readings in one time bucket of length `max_gap`. The number of spans is
    therefore bounded by the time range regardless of reporting frequency, which keeps window
    partitions small even for the highest-volume series.
    """
    buckets = readings.groupBy(*SERIES_KEY, time_bucket_index(max_gap).alias("slice"))
    return buckets.agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ).drop("slice")


def merge_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most `max_gap` apart into maximal spans."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("first_ts", "last_ts")
    prev_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("first_ts") - prev_max_ts > lit(max_gap))
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*SERIES_KEY, "run")
        .agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
        .drop("run")
    )


def with_next_span(spans: DataFrame) -> DataFrame:
    """Add `next_ts`, the start of the series' next span (null if none). Spans must not overlap."""
    window = Window.partitionBy(*SERIES_KEY).orderBy("first_ts")
    return spans.withColumn("next_ts", lead("first_ts").over(window))


def find_gaps_after_spans(spans: DataFrame, max_gap: timedelta) -> DataFrame:
    """Find gaps longer than `max_gap` in the output of `with_next_span`."""
    gap_duration = col("next_ts") - col("last_ts")
    return spans.filter(gap_duration > lit(max_gap)).select(
        *SERIES_KEY,
        col("last_ts").alias("gap_start"),
        col("next_ts").alias("gap_end"),
        interval_to_hours(gap_duration).alias("gap_hours"),
    )


def find_gaps(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Find gaps strictly longer than `max_gap_hours` between consecutive readings of a series."""
    spans = build_coverage_spans(observations, thresholds.max_gap)
    return find_gaps_after_spans(with_next_span(spans), thresholds.max_gap)


def gap_summary(model: Model, gaps: DataFrame) -> DataFrame:
    """Aggregate gap counts and durations per station with a known location.

    Gaps are counted per sensor, so an outage affecting two sensors counts twice.
    """
    summary = gaps.groupBy("station_id").agg(
        count("*").alias("gaps"),
        F.min("gap_hours").alias("min_hours"),
        F.max("gap_hours").alias("max_hours"),
        avg("gap_hours").alias("mean_hours"),
        F.sum("gap_hours").alias("hours_lost"),
    )
    return model.name_stations(summary).select(
        "station_id", "station_name", "municipality_name", *summary.columns[1:]
    )


def compute_gap_totals(summary: DataFrame) -> DataFrame:
    """Aggregate the output of `gap_summary` into a single row."""
    return summary.agg(
        count("*").alias("gap_stations"),
        total("gaps").alias("gaps"),
        avg("gaps").alias("mean_gaps"),
        F.max("max_hours").alias("longest_gap_hours"),
        total("hours_lost").alias("hours_lost"),
    )


def rank_stations_by_gaps(summary: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` stations in `gap_summary` by gap count and by hours lost."""
    stations = summary.select("station_id", "station_name", "gaps", "hours_lost")
    by_gaps, by_hours = (
        rank_top_n(
            stations, top_n, round_float_noise(metric).desc(), "station_id"
        ).select(lit(metric).alias("ranked_by"), "*")
        for metric in ("gaps", "hours_lost")
    )
    return by_gaps.union(by_hours)
