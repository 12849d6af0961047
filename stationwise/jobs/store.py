"""Build and maintain the weekly store of readings.

Date-dependent jobs take `as_of` and never read the system clock. Each updates the store atomically,
so an interruption cannot lose or duplicate data. Unaffected weekly partitions are not rewritten.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    expr,
    struct,
)

from stationwise.functions.aggregates import total
from stationwise.functions.times import WEEK, add_months, is_on_days, midnight
from stationwise.model import Model
from stationwise.operators.arrivals import is_complete
from stationwise.plans.grouping import repartition_and_group
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.plans.sizes import compact_partitions
from stationwise.plans.together import run_concurrently
from stationwise.schemas import (
    ARRIVALS_SCHEMA,
    SERIES_TIME_KEY,
    READING_COLUMNS,
    SERIES_KEY,
    enforce_schema,
)
from stationwise.settings import Period
from stationwise.sources.outputs import save
from stationwise.sources.tables import Table
from stationwise.sources.weekly_store import (
    WeeklyStore,
    collect_distinct_weeks,
    with_week,
)


@scratch_scope()
def build_store(model: Model, folder: str, cutoff: datetime) -> WeeklyStore:
    """Store the observations before `cutoff`, keyed by `(station_id, sensor_id, ts)`.

    Identical readings are deduplicated. If a key has conflicting readings, all of them go to the
    `quarantine` table, as do readings from unknown stations or sensors. The `report` table
    reconciles row counts with the source. The store is written to `<folder>/readings`.
    """
    before_cutoff = Period(end=cutoff).contains()
    observations = model.observations.filter(before_cutoff)
    validated_df = materialize(_validate_readings_by_key(model, observations))
    rejected_keys = validated_df.filter("reason IS NOT NULL").select(
        *SERIES_TIME_KEY, "reason"
    )
    valid_df = validated_df.filter("reason IS NULL")

    past_cutoff_df = model.observations.filter(~before_cutoff).selectExpr(
        "1L", "'cutoff'"
    )
    report = (
        validated_df.select("copies", "reason")
        .union(past_cutoff_df)
        .agg(
            total("copies").alias("source_rows"),
            total(expr("if(reason = 'cutoff', copies, 0)")).alias("cutoff_rows"),
            total(expr("if(reason != 'cutoff', copies, 0)")).alias("quarantined_rows"),
            total(expr("if(reason IS NULL, copies - 1, 0)")).alias("duplicate_rows"),
            expr("count_if(reason IS NULL)").alias("stored_rows"),
        )
    )
    store = WeeklyStore(model.spark, f"{folder}/readings")
    run_concurrently(
        model.spark,
        lambda: store.overwrite(with_week(valid_df.select(*READING_COLUMNS))),
        lambda: save(
            compact_partitions(attach(observations, rejected_keys, SERIES_TIME_KEY)),
            f"{folder}/quarantine",
        ),
        lambda: save(report, f"{folder}/report"),
    )
    return store


def _validate_readings_by_key(model: Model, observations: DataFrame) -> DataFrame:
    """Return one row per key with its reading, row count (`copies`) and any rejection `reason`."""
    reading = struct("value", "unit")
    readings_by_key = repartition_and_group(observations, *SERIES_TIME_KEY).agg(
        F.min(reading).alias("reading"),
        (F.min(reading) != F.max(reading)).alias("conflict"),
        count("*").alias("copies"),
    )
    reason = """
        CASE WHEN NOT known_station THEN 'unknown_station'
             WHEN NOT known_sensor THEN 'unknown_sensor'
             WHEN conflict THEN 'conflict' END AS reason"""
    return model.mark_known(readings_by_key, costly=True).selectExpr(
        *SERIES_TIME_KEY, "reading.*", "copies", reason
    )


def deduplicate_by_latest_id(observations: DataFrame) -> DataFrame:
    """Return the reading with the highest `observation_id` for each key."""
    latest_reading = F.max(struct("observation_id", "value", "unit")).alias("newest")
    latest_df = observations.groupBy(*SERIES_TIME_KEY).agg(latest_reading)
    return latest_df.select(*SERIES_TIME_KEY, "newest.value", "newest.unit")


@scratch_scope()
def upsert(store: WeeklyStore, arrivals: DataFrame, quarantine: str) -> None:
    """Upsert `arrivals` into a store with one row per key, keeping the last message received.

    Each merged row records its `message` and the `original` reading it replaced, so the result is
    independent of ordering, batching and replays. New keys are appended, and only weeks in which
    a value or unit changes are rewritten. Messages that match the stored reading are logged in a
    separate confirmation store. Incomplete arrivals are appended to the table at `quarantine`.
    """
    arrivals = enforce_schema(arrivals, ARRIVALS_SCHEMA)
    latest_arrivals, _ = run_concurrently(
        store.spark,
        lambda: materialize(
            _resolve_latest_arrivals(store, arrivals.filter(is_complete()))
        ),
        lambda: _quarantine_messages(
            arrivals.filter(~is_complete()), Table(store.spark, quarantine)
        ),
    )
    changes = latest_arrivals.filter("NOT confirms").drop("confirms")
    updated_keys = changes.filter("replaces").select(*SERIES_TIME_KEY)
    confirmations = with_week(
        latest_arrivals.filter("confirms").select(*READING_COLUMNS, "message")
    )

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        unchanged_df = attach(
            _with_merge_history(existing_df), updated_keys, SERIES_TIME_KEY, "anti"
        )
        return with_week(changes.drop("replaces")).unionByName(unchanged_df)

    run_concurrently(
        store.spark,
        lambda: store.rewrite(collect_distinct_weeks(updated_keys), apply_changes),
        lambda: _get_confirmation_store(store).append(confirmations),
    )


def _get_confirmation_store(store: WeeklyStore) -> WeeklyStore:
    """Return the store of messages that matched a stored reading, used to reject stale updates."""
    return WeeklyStore(store.spark, f"{store.path}/confirmations")


def _get_store_and_confirmations(store: WeeklyStore) -> list[WeeklyStore]:
    return [store, *filter(WeeklyStore.exists, [_get_confirmation_store(store)])]


def _resolve_latest_arrivals(store: WeeklyStore, arrivals: DataFrame) -> DataFrame:
    """Return each key's latest non-stale arrival and whether it `replaces` or `confirms` a stored row."""
    latest_arrival = expr(
        "max(struct(struct(received_at, arrival_id) AS message, value, unit)) AS offer"
    )
    incoming_df = materialize(arrivals.groupBy(*SERIES_TIME_KEY).agg(latest_arrival))
    existing_df, *confirmation_dfs = (
        _with_merge_history(table.candidates_for(incoming_df, SERIES_TIME_KEY))
        for table in _get_store_and_confirmations(store)
    )
    newer_df = incoming_df.join(existing_df, list(SERIES_TIME_KEY), "left")
    newer_df = newer_df.filter("message IS NULL OR offer.message > message")
    for confirmations in confirmation_dfs:
        confirmations = confirmations.groupBy(*READING_COLUMNS).agg(
            F.max("message").alias("confirmed")
        )
        newer_df = newer_df.join(confirmations, list(READING_COLUMNS), "left")
        newer_df = newer_df.filter("confirmed IS NULL OR offer.message > confirmed")
    return newer_df.selectExpr(
        *SERIES_TIME_KEY,
        "offer.value",
        "offer.unit",
        "offer.message",
        "if(message IS NULL AND value IS NOT NULL, struct(value, unit), original) AS original",
        "value IS NOT NULL AS replaces",
        "value <=> offer.value AND unit <=> offer.unit AS confirms",
    )


def _quarantine_messages(messages: DataFrame, quarantine: Table) -> None:
    messages = messages.distinct()
    if quarantine.exists():
        messages = messages.join(quarantine.read(), "arrival_id", "anti")
    quarantine.append(messages)


def _with_merge_history(df: DataFrame) -> DataFrame:
    if "message" in df.columns:
        return df
    return df.selectExpr(
        "*",
        "CAST(NULL AS STRUCT<received_at: TIMESTAMP_NTZ, arrival_id: BIGINT>) AS message",
        "CAST(NULL AS STRUCT<value: DOUBLE, unit: STRING>) AS original",
    )


def upsert_outcomes(store: WeeklyStore) -> DataFrame:
    """Label stored readings `inserted`, `updated` or `unchanged` by the net effect of all upserts."""
    outcome = """
        CASE WHEN message IS NULL OR original = struct(value, unit) THEN 'unchanged'
             WHEN original IS NULL THEN 'inserted'
             ELSE 'updated' END AS outcome"""
    return _with_merge_history(store.read()).selectExpr(*READING_COLUMNS, outcome)


def trim_from(store: WeeklyStore, cutoff: datetime) -> DataFrame:
    """Delete readings at or after `cutoff` and report the effect on each weekly partition.

    Later partitions are dropped entirely; only the one containing the cutoff is rewritten.
    """
    before_df = store.read()
    _trim(store, cutoff)
    return _compare_weekly_counts(before_df, store.read()).selectExpr(
        "week_start",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
        "last_ts",
    )


def expire(store: WeeklyStore, as_of: datetime, years: int = 3) -> DataFrame:
    """Drop the weeks that ended `years` or more before `as_of`, and report on each week.

    The partition that spans the retention cutoff is kept in full.
    """
    before_df = store.read()
    _drop_expired(store, as_of, years)
    return _compare_weekly_counts(before_df, store.read()).selectExpr(
        "week_start",
        "rows_after = 0 AS expired",
        "rows_before",
        "rows_after",
        "first_ts",
    )


def _trim(store: WeeklyStore, cutoff: datetime) -> None:
    retained_period = Period(end=cutoff)
    deleted_period = Period(start=cutoff)
    for table in _get_store_and_confirmations(store):
        if not table.read_period(deleted_period).isEmpty():
            table.rewrite(table.weeks(deleted_period), retained_period.select)


def _drop_expired(store: WeeklyStore, as_of: datetime, years: int) -> None:
    retention_cutoff = add_months(as_of, -12 * years)
    for table in _get_store_and_confirmations(store):
        table.drop(
            week for week in table.weeks() if retention_cutoff - midnight(week) >= WEEK
        )


def _compare_weekly_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    after_stats = after_df.groupBy("week_start").agg(
        count("*").alias("rows_after"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    before_counts = before_df.groupBy("week_start").agg(count("*").alias("rows_before"))
    return before_counts.join(after_stats, "week_start", "left").fillna(0, "rows_after")


def compact(
    store: WeeklyStore, as_of: datetime, age: timedelta = timedelta(days=7)
) -> int:
    """Compact weekly partitions that ended at least `age` before `as_of` and return their count.

    Rows are sorted by series, then by descending timestamp. Already compacted partitions are
    skipped until they receive new writes.
    """
    eligible_weeks = [
        week for week in store.loose_weeks() if as_of - age - midnight(week) >= WEEK
    ]
    if eligible_weeks:
        store.compact(eligible_weeks, [*SERIES_KEY, desc("ts")])
    return len(eligible_weeks)


class SpaceReport(NamedTuple):
    """Storage usage before and after `maintain`, and the unused folders it could not delete."""

    rows_before: int
    bytes_before: int
    rows_after: int
    bytes_after: int
    left_to_owner: list[str]


def maintain(
    store: WeeklyStore,
    cutoff: datetime,
    as_of: datetime,
    years: int = 3,
    age: timedelta = timedelta(days=7),
) -> SpaceReport:
    """Trim, expire and compact a store, then reclaim the unused storage.

    Only folders that this process wrote are deleted. Unused ones from other runs are reported.
    """
    usage_before = store.read_files().count(), store.file_bytes()
    _trim(store, cutoff)
    _drop_expired(store, as_of, years)
    for table in _get_store_and_confirmations(store):
        compact(table, as_of, age)
        table.reclaim()
    unused_folders = [
        folder
        for table in _get_store_and_confirmations(store)
        for folder in table.unused_folders()
    ]
    return SpaceReport(
        *usage_before, store.read_files().count(), store.file_bytes(), unused_folders
    )


def is_compacted(store: WeeklyStore) -> Column:
    """Return a boolean `compacted` column for the partition identified by `week_start`."""
    return (~is_on_days(store.loose_weeks(), "week_start")).alias("compacted")


def inventory(store: WeeklyStore) -> DataFrame:
    """Return each weekly partition's compaction status, reading and series counts, and time range."""
    grouped_by_week = store.read().groupBy("week_start")
    return grouped_by_week.agg(
        date_add("week_start", WEEK.days).alias("week_end"),
        is_compacted(store),
        count("*").alias("readings"),
        count_distinct(*SERIES_KEY).alias("series"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def inventory_totals(inventory_df: DataFrame) -> DataFrame:
    """Aggregate the output of `inventory` into a single summary row."""
    return inventory_df.agg(
        count("*").alias("partitions"),
        count_if("compacted").alias("compacted_partitions"),
        total("readings").alias("readings"),
        F.min("week_start").alias("first_week"),
        F.max("week_start").alias("last_week"),
    )
