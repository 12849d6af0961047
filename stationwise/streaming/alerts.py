"""Streaming alerts for readings outside the fixed limits or their series' historical IQR fences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationwise.operators.arrivals import is_complete
from stationwise.operators.outliers import compute_iqr_fences, limit_kind
from stationwise.plans.distribution import classify_iqr_outlier
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.schemas import ARRIVALS_SCHEMA, SERIES_KEY, enforce_schema
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds
from stationwise.sources.tables import Table
from stationwise.sources.weekly_store import WeeklyStore
from stationwise.streaming.batches import start


def _open_alert_store(spark: SparkSession, folder: str) -> WeeklyStore:
    return WeeklyStore(spark, f"{folder}/alerts")


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts that `watch_outliers` has written so far."""
    return _open_alert_store(spark, folder).read().drop("week_start")


def watch_outliers(
    arrivals_df: DataFrame,
    history_df: DataFrame,
    folder: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Write one alert per message with an outlier reading, deduplicating redeliveries.

    IQR fences are computed from `history_df` and saved on the first run, so restarts reuse them.
    A series with no history is checked against the fixed limits only.
    """
    fences_table = Table(history_df.sparkSession, f"{folder}/fences")
    if not fences_table.exists():
        with scratch_scope():
            initial_fences_df = compute_iqr_fences(
                history_df, SERIES_KEY, thresholds.iqr_factor
            )
            fences_table.overwrite(
                initial_fences_df.select(*SERIES_KEY, "lower_fence", "upper_fence")
            )
    fences_df = fences_table.read()
    outlier_cols = (
        limit_kind(thresholds).alias("limit_kind"),
        classify_iqr_outlier().alias("iqr_kind"),
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        joined_df = attach(batch.filter(is_complete()), fences_df, SERIES_KEY, "left")
        alerts_df = joined_df.select(
            "arrival_id", *SERIES_KEY, "ts", "value", *outlier_cols
        ).filter("limit_kind IS NOT NULL OR iqr_kind IS NOT NULL")
        _open_alert_store(batch.sparkSession, folder).append_unseen(
            materialize(alerts_df.distinct()), ["arrival_id"]
        )

    return start(
        enforce_schema(arrivals_df, ARRIVALS_SCHEMA),
        folder,
        process_batch,
        trigger_interval,
    )
