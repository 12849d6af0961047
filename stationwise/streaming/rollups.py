"""Incrementally update a stored rollup as telemetry messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.streaming import StreamingQuery

from stationwise.functions.times import day_of, monday
from stationwise.jobs.refresh import StoredRollup
from stationwise.operators.arrivals import is_complete, is_within_allowed_lateness
from stationwise.plans.scratch import materialize
from stationwise.plans.together import run_concurrently
from stationwise.schemas import ARRIVALS_SCHEMA, enforce_schema
from stationwise.sources.weekly_store import WeeklyStore
from stationwise.streaming.batches import quarantine_rows, start


def maintain_rollup(
    arrivals_df: DataFrame,
    rollup: StoredRollup,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Recompute the rows of `rollup` affected by each batch of `arrivals_df`.

    Accepted messages are deduplicated into the weekly store `<folder>/accepted`. Recomputing from
    that store keeps medians and distinct counts exact. Messages that are incomplete or exceed the
    rollup's allowed lateness go to `<folder>/quarantine`. Rollup files written and superseded by
    this process are deleted one batch later, so readers must finish with them by then.
    """
    grain = rollup.grain
    accepted_store = WeeklyStore(arrivals_df.sparkSession, f"{folder}/accepted")
    is_valid = is_complete() & is_within_allowed_lateness(
        grain.open_months, grain.open_days
    )
    rejection_reason = when(is_complete(), "too_late").otherwise("incomplete")

    def update_rollup(messages_df: DataFrame) -> None:
        messages_df = materialize(messages_df.distinct())
        days, _ = run_concurrently(
            messages_df.sparkSession,
            messages_df.select(day_of()).distinct().collect,
            lambda: accepted_store.append_unseen(messages_df, ["arrival_id"]),
        )
        buckets = sorted({grain.bucket_of(day) for (day,) in days})
        rollup.table.reclaim()
        rollup.update(
            accepted_store.read(map(monday, grain.days_of(buckets))),
            buckets,
            messages_df,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rejected_df = batch.filter(~is_valid).withColumn("reason", rejection_reason)
        run_concurrently(
            batch.sparkSession,
            lambda: update_rollup(batch.filter(is_valid)),
            lambda: quarantine_rows(rejected_df, f"{folder}/quarantine", batch_id),
        )

    return start(
        enforce_schema(arrivals_df, ARRIVALS_SCHEMA),
        folder,
        process_batch,
        trigger_interval,
    )
