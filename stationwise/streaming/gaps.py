"""Incremental gap detection for streaming readings, including late data.

The table stores each series' contiguous runs instead of its readings, about one row per gap. A
batch extends, merges or adds runs. A reading within an existing run is a no-op, so redeliveries
and replayed batches need no deduplication.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, unix_date
from pyspark.sql.streaming import StreamingQuery

from stationwise.functions.times import month_of
from stationwise.operators.arrivals import is_complete
from stationwise.operators.gaps import (
    build_coverage_spans,
    find_gaps_after_spans,
    merge_spans,
    with_next_span,
)
from stationwise.plans.joins import attach, filter_by_keys
from stationwise.plans.scratch import materialize
from stationwise.schemas import ARRIVALS_SCHEMA, SERIES_KEY, enforce_schema
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds
from stationwise.sources.tables import Table
from stationwise.streaming.batches import start

# Runs are partitioned by station shard and by the month in which the series' next run starts.
# The last run of a series has no successor, so it uses this sentinel month.
_SENTINEL_MONTH = date(9999, 12, 1)
_NUM_SHARDS = 8


def _open_runs_table(spark: SparkSession, folder: str) -> Table:
    return Table(
        spark, f"{folder}/runs", partition_by="filed_under", order_by=SERIES_KEY
    )


def _partition_key(month: Column) -> Column:
    return unix_date(month) * _NUM_SHARDS + pmod(F.hash("station_id"), lit(_NUM_SHARDS))


def read_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current gaps, derived from the runs that `watch_gaps` maintains."""
    return find_gaps_after_spans(_open_runs_table(spark, folder).read(), timedelta(0))


def watch_gaps(
    arrivals_df: DataFrame,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update the stored gaps after each batch, closing or splitting those that it fills.

    Only series present in the batch are recomputed. Files written and superseded by this process
    are deleted one batch later.
    """

    def build_runs(spans_df: DataFrame) -> DataFrame:
        runs_df = with_next_span(merge_spans(spans_df, thresholds.max_gap))
        next_run_month = coalesce(month_of("next_ts"), lit(_SENTINEL_MONTH))
        return runs_df.withColumn("filed_under", _partition_key(next_run_month))

    def process_batch(batch: DataFrame, _: int) -> None:
        table = _open_runs_table(batch.sparkSession, folder)
        spans_df = materialize(
            build_coverage_spans(batch.filter(is_complete()), thresholds.max_gap)
        )
        series_df = spans_df.select(*SERIES_KEY)

        def merge_runs(stored_df: DataFrame) -> DataFrame:
            updated_df = build_runs(
                spans_df.union(
                    filter_by_keys(stored_df, series_df).select(*spans_df.columns)
                )
            )
            return updated_df.unionByName(
                attach(stored_df, series_df.distinct(), SERIES_KEY, "anti")
            )

        if not table.exists():
            table.append(build_runs(spans_df))
            return
        # Prune partitions: a gap that ended before the batch's earliest reading in its shard
        # cannot change.
        partition_keys_df = spans_df.select(
            _partition_key(month_of("first_ts")).alias("place")
        )
        min_key_by_shard = dict(
            partition_keys_df.groupBy(pmod("place", lit(_NUM_SHARDS)))
            .min("place")
            .collect()
        )
        stored_keys = {int(part.partition) for part in table.parts()}
        table.reclaim()
        table.rewrite(
            {
                key
                for key in stored_keys
                if key >= min_key_by_shard.get(key % _NUM_SHARDS, math.inf)
            },
            merge_runs,
        )

    return start(
        enforce_schema(arrivals_df, ARRIVALS_SCHEMA),
        folder,
        process_batch,
        trigger_interval,
    )
