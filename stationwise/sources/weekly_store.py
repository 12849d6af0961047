"""Storage for readings, partitioned by week and sorted by series and timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, lit, struct

from stationwise.functions.times import WEEK, is_on_days, midnight, week_of
from stationwise.plans import sizes
from stationwise.plans.joins import KeyDistribution
from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.schemas import SERIES_TIME_KEY, READING_COLUMNS
from stationwise.settings import ALL_TIME, Period
from stationwise.sources.tables import Table


def with_week(readings_df: DataFrame) -> DataFrame:
    """Add `week_start`, the Monday on or before `ts`."""
    return readings_df.withColumn("week_start", week_of())


def collect_distinct_weeks(readings_df: DataFrame) -> list[date]:
    return sorted(
        week for (week,) in readings_df.select(week_of()).distinct().collect()
    )


class WeeklyStore(Table):
    """A table of readings partitioned by `week_start`. Apply `with_week` before writing rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, partition_by="week_start", order_by=SERIES_TIME_KEY
        )

    def weeks(self, period: Period = ALL_TIME) -> list[date]:
        """Return the weeks that contain data and overlap `period`."""
        stored_weeks = {date.fromisoformat(part.partition) for part in self.parts()}
        return sorted(
            week for week in stored_weeks if period.overlaps(midnight(week), WEEK)
        )

    def loose_weeks(self) -> list[date]:
        """Return the weeks that were never compacted or have been written to since compaction."""
        uncompacted_weeks = {
            part.partition for part in self.parts() if not part.compacted
        }
        return sorted(map(date.fromisoformat, uncompacted_weeks))

    def read_period(self, period: Period) -> DataFrame:
        """Return the readings in `period`, scanning only the partitions that overlap it."""
        return self.read(self.weeks(period)).filter(period.contains())

    def candidates_for(
        self, readings_df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return a superset of the stored rows that match `readings_df` on `key_cols`.

        Rows with the same key must have the same `ts`, so only the weeks in the input are scanned.
        Late data touches many weeks with a few rows each. Those weeks are prefiltered with a
        broadcast semi join to avoid passing entire partitions into the caller's join.
        """
        dense_weeks = []
        sparse_weeks = []
        row_budget = sizes.get_broadcast_row_limit(readings_df.select(*key_cols))
        incoming_df = with_week(readings_df)
        counts_by_week = dict(incoming_df.groupBy("week_start").count().collect())
        for week in sorted(counts_by_week, key=counts_by_week.get):
            row_budget -= counts_by_week[week]
            (sparse_weeks if row_budget >= 0 else dense_weeks).append(week)
        keys_df = broadcast(
            incoming_df.filter(is_on_days(sparse_weeks, "week_start")).select(*key_cols)
        )
        return self.read(dense_weeks).unionByName(
            self.read(sparse_weeks).join(keys_df, list(key_cols), "semi")
        )

    def append_unseen(self, readings_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append readings whose key is not yet stored. The input must be unique on `key_cols`.

        The append is idempotent, no matter how much later it is repeated.
        """
        if self.exists():
            stored_df = self.candidates_for(readings_df, key_cols)
            readings_df = readings_df.join(stored_df, list(key_cols), "anti").select(
                *readings_df.columns
            )
            # Columns added to the store by other jobs, such as an upsert, are filled with nulls.
            readings_df = readings_df.unionByName(
                self.read([]), allowMissingColumns=True
            )
        self.append(with_week(readings_df))

    @scratch_scope()
    def append_new_instants(self, readings_df: DataFrame) -> None:
        """Append the minimum reading for each series and timestamp that is not yet stored.

        A single shuffle and sort handle deduplication, matching against stored keys and file
        layout. `readings_df` is first checked for size and skew, so it should be cheap to rescan.
        """
        version = self._current()
        sort_cols = ["week_start", *SERIES_TIME_KEY]
        min_reading = F.min(struct("value", "unit")).alias("smallest")
        incoming_df = readings_df.select(*READING_COLUMNS)
        if (
            incoming_df.count() > sizes.ROWS_PER_GROUP
            and KeyDistribution(incoming_df, SERIES_TIME_KEY).has_hot_keys()
        ):
            # The shuffle below sends all rows for a key to one task, so pre-aggregate to avoid skew.
            deduplicated_df = incoming_df.groupBy(*SERIES_TIME_KEY).agg(min_reading)
            incoming_df = materialize(
                deduplicated_df.select(*SERIES_TIME_KEY, "smallest.*")
            )

        combined_df = incoming_df.withColumn("stored", lit(False))
        if version.number:
            stored_df = self.candidates_for(incoming_df, SERIES_TIME_KEY).selectExpr(
                *SERIES_TIME_KEY, "true AS stored"
            )
            combined_df = combined_df.unionByName(stored_df, allowMissingColumns=True)
        grouped = (
            with_week(combined_df).repartitionByRange(*sort_cols).groupBy(*sort_cols)
        )
        new_df = grouped.agg(min_reading, bool_or("stored").alias("stored")).filter(
            "NOT stored"
        )
        output_df = new_df.select(
            *SERIES_TIME_KEY, "smallest.*", "week_start"
        ).sortWithinPartitions(*sort_cols)
        for field in version.schema or ():
            if field.name not in output_df.columns:
                null_col = lit(None).cast(field.dataType.simpleString())
                output_df = output_df.withColumn(field.name, null_col)
        self._swap(version, [], output_df, arranged=True)
