"""Streaming ingestion of the feed into the weekly store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationwise.operators.feed import (
    get_valid_rows,
    parse_feed_readings,
    get_rejected_rows,
)
from stationwise.plans.scratch import materialize
from stationwise.plans.together import run_concurrently
from stationwise.schemas import RAW_FEED_SCHEMA, enforce_schema
from stationwise.sources.feed_files import malformed_lines, parse_valid_lines
from stationwise.sources.weekly_store import WeeklyStore
from stationwise.streaming.batches import quarantine_rows, start


def open_ingest_store(spark: SparkSession, folder: str) -> WeeklyStore:
    """Return the store that `ingest_feed` writes to by default."""
    return WeeklyStore(spark, f"{folder}/readings")


def ingest_feed(
    feed_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    store: WeeklyStore | None = None,
) -> StreamingQuery:
    """Ingest a stream of feed rows, deduplicating by station, sensor and timestamp.

    Each key keeps the minimum value from the first batch that contains it. Invalid rows go to the
    `quarantine` table. Pass `store` to write to a store shared with other jobs; only one job may
    write at a time.
    """
    store = store or open_ingest_store(feed_df.sparkSession, folder)
    return start(
        enforce_schema(feed_df, RAW_FEED_SCHEMA),
        folder,
        partial(_ingest_batch, store, folder),
        trigger_interval,
    )


def ingest_feed_lines(
    lines_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
    store: WeeklyStore | None = None,
) -> StreamingQuery:
    """Ingest raw CSV lines like `ingest_feed`, quarantining malformed ones in `malformed_lines`."""
    store = store or open_ingest_store(lines_df.sparkSession, folder)

    def process_batch(batch: DataFrame, number: int) -> None:
        quarantine_rows(malformed_lines(batch), f"{folder}/malformed_lines", number)
        _ingest_batch(store, folder, parse_valid_lines(batch), number)

    return start(lines_df, folder, process_batch, trigger_interval)


def _ingest_batch(
    store: WeeklyStore, folder: str, batch: DataFrame, number: int
) -> None:
    batch = materialize(parse_feed_readings(batch))
    run_concurrently(
        batch.sparkSession,
        lambda: store.append_new_instants(get_valid_rows(batch)),
        lambda: quarantine_rows(
            get_rejected_rows(batch), f"{folder}/quarantine", number
        ),
    )
