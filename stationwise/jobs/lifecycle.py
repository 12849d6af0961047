"""Run streaming ingestion, upserts and compaction in sequence on a weekly store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from stationwise.jobs.store import compact, upsert
from stationwise.sources.weekly_store import WeeklyStore
from stationwise.streaming.ingest import (
    ingest_feed,
    ingest_feed_lines,
    open_ingest_store,
)


def sync_store(
    feed: DataFrame, arrivals: DataFrame, lines: DataFrame, folder: str, as_of: datetime
) -> WeeklyStore:
    """Update the store at `<folder>/readings` from three sources and return it.

    The streams of `feed` rows and CSV `lines` only insert new keys, while `arrivals` is upserted.
    Every stage is idempotent, so the job can be rerun to resume after any interruption.
    """
    store = open_ingest_store(feed.sparkSession, folder)
    ingest_feed(feed, f"{folder}/feed", store=store).awaitTermination()
    compact(store, as_of)
    upsert(store, arrivals, f"{folder}/incomplete_arrivals")
    ingest_feed_lines(lines, f"{folder}/lines", store=store).awaitTermination()
    compact(store, as_of)
    return store
