"""Shared micro-batch and quarantine helpers for the streaming jobs.

Readings can arrive months late, so a watermark would either drop them or retain unbounded state.
The queries are therefore stateless and compare each batch with only the weekly partitions it
affects. Every step is idempotent, so replaying a batch after a restart is safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from stationwise.plans.scratch import scratch_scope
from stationwise.sources.tables import Table


def start(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its batch ID.

    Progress is checkpointed to `<folder>/checkpoint`. `trigger_interval` is the time between
    batches, such as "1 hour". If it is None, the query processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(scratch_scope()(process_batch)).trigger(
        **trigger
    )
    return writer.option("checkpointLocation", f"{folder}/checkpoint").start()


def quarantine_rows(rejected_df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotently write a batch's rejected rows to the quarantine table at `path`."""
    quarantine_df = rejected_df.withColumn("batch", lit(batch_id).cast("long"))
    Table(rejected_df.sparkSession, path, partition_by="batch").replace(
        [batch_id], quarantine_df
    )
