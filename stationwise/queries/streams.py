"""Queries that replay a table through a streaming job and return the job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.jobs.lifecycle import sync_store
from stationwise.jobs.refresh import StoredRollup
from stationwise.jobs.store import is_compacted
from stationwise.plans.scratch import create_scratch_folder
from stationwise.queries.season import AS_OF, read_all_observations
from stationwise.queries.sql_parts import (
    IQR_OUTLIER_KIND_SQL,
    LIMIT_OUTLIER_KIND_SQL,
    VALID_ARRIVALS_SQL,
    iqr_fences_sql,
    find_gaps_sql,
    monthly_rollup_sql,
    municipality_rollup_sql,
    series_rollup_sql,
)
from stationwise.schemas import READING_COLUMNS
from stationwise.sources.inputs import read_input
from stationwise.streaming.alerts import read_alerts, watch_outliers
from stationwise.streaming.gaps import read_gaps, watch_gaps
from stationwise.streaming.ingest import (
    ingest_feed,
    ingest_feed_lines,
    open_ingest_store,
)
from stationwise.streaming.replay import replay_as_stream
from stationwise.streaming.rollups import maintain_rollup


def _stream_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_as_stream(read_input(spark, data_dir, "arrivals"))


def _run_streaming_rollup(
    rollup: StoredRollup, spark: SparkSession, data_dir: str
) -> DataFrame:
    stream_dir = create_scratch_folder(spark, "stream")
    maintain_rollup(
        _stream_arrivals(spark, data_dir), rollup, stream_dir
    ).awaitTermination()
    return rollup.read()


def _arrivals_within_lateness_sql(allowed_lateness: str) -> str:
    return f"(SELECT * FROM {VALID_ARRIVALS_SQL} WHERE ts >= received_at - INTERVAL {allowed_lateness})"


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the weekly store and return the stored rows."""
    stream_dir = create_scratch_folder(spark, "stream")
    ingest_feed(
        replay_as_stream(read_input(spark, data_dir, "raw_feed")), stream_dir
    ).awaitTermination()
    return open_ingest_store(spark, stream_dir).read()


def stream_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed's CSV lines into the weekly store and return the stored rows."""
    stream_dir = create_scratch_folder(spark, "stream")
    ingest_feed_lines(
        replay_as_stream(read_input(spark, data_dir, "feed_lines")), stream_dir
    ).awaitTermination()
    return open_ingest_store(spark, stream_dir).read()


def shared_store_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into one store, compact, upsert arrivals, ingest CSV lines and compact again."""
    feed_df, arrivals_df, lines_df = (
        read_input(spark, data_dir, name)
        for name in ("raw_feed", "arrivals", "feed_lines")
    )
    store = sync_store(
        replay_as_stream(feed_df),
        arrivals_df,
        replay_as_stream(lines_df),
        create_scratch_folder(spark, "store"),
        AS_OF,
    )
    return store.read().select(*READING_COLUMNS, "week_start", is_compacted(store))


def stream_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals into the daily series rollup and return the result."""
    rollup = StoredRollup.daily_series(spark, create_scratch_folder(spark, "rollup"))
    return _run_streaming_rollup(rollup, spark, data_dir)


STREAM_DAILY_SERIES_SQL = series_rollup_sql(_arrivals_within_lateness_sql("7 DAY"))


def stream_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals into the monthly series rollup and return the result."""
    rollup = StoredRollup.monthly_series(spark, create_scratch_folder(spark, "rollup"))
    return _run_streaming_rollup(rollup, spark, data_dir)


STREAM_MONTHLY_SERIES_SQL = monthly_rollup_sql(_arrivals_within_lateness_sql("3 MONTH"))


def stream_daily_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals into the daily municipality rollup and return the result."""
    dimension_dfs = (
        read_input(spark, data_dir, name) for name in ("stations", "municipalities")
    )
    rollup = StoredRollup.daily_municipality(
        *dimension_dfs, create_scratch_folder(spark, "rollup")
    )
    return _run_streaming_rollup(rollup, spark, data_dir)


STREAM_DAILY_MUNICIPALITY_SQL = municipality_rollup_sql(
    _arrivals_within_lateness_sql("7 DAY")
)


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed arrivals outside the fixed limits or the historical IQR fences."""
    stream_dir = create_scratch_folder(spark, "stream")
    history_df = read_all_observations(spark, data_dir)
    watch_outliers(
        _stream_arrivals(spark, data_dir), history_df, stream_dir
    ).awaitTermination()
    return read_alerts(spark, stream_dir)


STREAM_OUTLIER_ALERTS_SQL = f"""
    SELECT arrival_id, station_id, sensor_id, ts, value, {LIMIT_OUTLIER_KIND_SQL} AS limit_kind,
           {IQR_OUTLIER_KIND_SQL} AS iqr_kind
    FROM {VALID_ARRIVALS_SQL}
    LEFT JOIN {iqr_fences_sql("observations", "station_id, sensor_id")} USING (station_id, sensor_id)
    WHERE limit_kind IS NOT NULL OR iqr_kind IS NOT NULL"""


def stream_gap_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps that remain after streaming all arrivals."""
    stream_dir = create_scratch_folder(spark, "stream")
    watch_gaps(_stream_arrivals(spark, data_dir), stream_dir).awaitTermination()
    return read_gaps(spark, stream_dir)


STREAM_GAP_WATCH_SQL = find_gaps_sql(VALID_ARRIVALS_SQL)
