"""Pairing of consecutive readings without shuffling a whole series to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from stationwise.functions.times import time_bucket_index
from stationwise.plans import sizes
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize
from stationwise.schemas import SERIES_KEY

# Each width evenly divides the previous one. The last covers a single timestamp.
_TIME_BUCKET_WIDTHS = (
    timedelta(days=1),
    timedelta(minutes=1),
    timedelta(milliseconds=10),
    timedelta(microseconds=1),
)


def pair_consecutive_readings(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return one row per pair of consecutive distinct timestamps in each group.

    The output has `keys`, `ts`, `next_ts`, the interval `step` and a `weight` of 1. `value` is the
    maximum at `ts` and `next_value` is the minimum at `next_ts`, so the two readings are adjacent
    in `(ts, value)` order.
    """
    return compute_pairs_and_daily_stats(readings, keys)[0]


def compute_pairs_and_daily_stats(
    readings: DataFrame, keys: Sequence[str] = SERIES_KEY, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Compute consecutive reading pairs and daily `aggregates` per group from the same scans.

    See `pair_consecutive_readings` for the schema of the pairs.
    """
    readings = readings.select(*keys, "ts", "value")
    pairs, daily_stats = _pair_within_groups(
        readings, keys, keys, _TIME_BUCKET_WIDTHS, *aggregates
    )
    pairs = pairs.filter("next_ts > ts").selectExpr(
        "*", "next_ts - ts AS step", "1L AS weight"
    )
    return pairs, daily_stats


def _pair_within_groups(
    readings: DataFrame,
    keys: Sequence[str],
    group_keys: Sequence[str],
    bucket_widths: Sequence[timedelta],
    *aggregates: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the consecutive pairs in each group and the statistics of its time buckets.

    Pairs within a bucket use a window over that bucket; pairs across buckets use a window over
    only their first and last readings. Oversized buckets are split recursively, unless they have
    a single timestamp and therefore no internal pairs. Each reading is shuffled once.
    """
    bucket_keys = [*group_keys, f"_slice{len(bucket_widths)}"]
    bucketed = readings.withColumn(bucket_keys[-1], time_bucket_index(bucket_widths[0]))
    bucket_stats = materialize(
        bucketed.groupBy(*bucket_keys).agg(
            count("*").alias("size"),
            expr("min(struct(ts, value)) AS first"),
            expr("max(struct(ts, value)) AS last"),
            *aggregates,
        )
    )
    pairs = _with_next_reading(
        bucket_stats.select("*", "last.*"), keys, group_keys, start="first."
    )

    oversized = bucket_stats.filter(col("size") > sizes.ROWS_PER_GROUP)
    is_splittable = expr("first.ts < last.ts")
    oversized_count, splittable_count = oversized.agg(
        count("*"), count_if(is_splittable)
    ).first()
    if splittable_count:
        readings_to_split = attach(
            bucketed,
            oversized.filter(is_splittable).select(*bucket_keys),
            bucket_keys,
            "semi",
        )
        pairs = pairs.union(
            _pair_within_groups(
                materialize(readings_to_split), keys, bucket_keys, bucket_widths[1:]
            )[0]
        )
    if oversized_count:
        bucketed = attach(bucketed, oversized.select(*bucket_keys), bucket_keys, "anti")
    return pairs.union(_with_next_reading(bucketed, keys, bucket_keys)), bucket_stats


def _with_next_reading(
    df: DataFrame, keys: Sequence[str], group_keys: Sequence[str], start: str = ""
) -> DataFrame:
    """Select `keys`, `ts` and `value`, plus `next_ts` and `next_value` from the group's next row.

    `start` is an optional struct prefix for the next row's fields, such as `first.`.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY ts, value)"
    lead_exprs = (
        f"lead({start}{name}) {over_clause} AS next_{name}" for name in ("ts", "value")
    )
    return df.selectExpr(*keys, "ts", "value", *lead_exprs)
