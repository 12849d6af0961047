"""Materialized rollups with incremental refresh over a lookback window.

Run `refresh` from a scheduler, e.g. hourly for daily rollups and twice a day for monthly ones.
"""

from __future__ import annotations

import calendar
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, trunc

from stationwise.functions.times import (
    add_months,
    day_of,
    is_on_days,
    midnight,
    monday,
    month_of,
)
from stationwise.operators import rollups
from stationwise.plans.joins import attach, filter_by_keys
from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.plans.sizes import fits_in_one_split
from stationwise.schemas import SERIES_KEY
from stationwise.settings import Period
from stationwise.sources.tables import Table


@dataclass(frozen=True)
class Grain:
    """A rollup's time buckets, partitioning and refresh window for late-arriving readings."""

    column: str
    of_reading: Callable[[], Column]
    bucket_of: Callable[[date], date]
    days_in: Callable[[date], int]
    # Partition granularity: "week" or "month".
    stored_by: str
    partition_of: Callable[[date], date]
    # Lookback of the refresh window, which ends `margin` before `as_of`.
    open_months: int
    open_days: int
    margin: timedelta

    def open_buckets(self, as_of: datetime) -> list[date]:
        """Return the buckets fully contained in the refresh window."""
        start = add_months(as_of, -self.open_months) - timedelta(days=self.open_days)
        end = as_of - self.margin
        buckets, bucket = [], self.bucket_of(start.date())
        while midnight(next_bucket := bucket + timedelta(self.days_in(bucket))) <= end:
            if midnight(bucket) >= start:
                buckets.append(bucket)
            bucket = next_bucket
        return buckets

    def days_of(self, buckets: Sequence[date]) -> list[date]:
        return [
            bucket + timedelta(n)
            for bucket in buckets
            for n in range(self.days_in(bucket))
        ]


DAILY = Grain(
    column="obs_day",
    of_reading=day_of,
    bucket_of=lambda day: day,
    days_in=lambda day: 1,
    stored_by="week",
    partition_of=monday,
    open_months=0,
    open_days=7,
    margin=timedelta(hours=1),
)
MONTHLY = Grain(
    column="obs_month",
    of_reading=month_of,
    bucket_of=lambda day: day.replace(day=1),
    days_in=lambda month: calendar.monthrange(month.year, month.month)[1],
    stored_by="month",
    partition_of=lambda month: month,
    open_months=3,
    open_days=0,
    margin=timedelta(days=1),
)


class StoredRollup:
    """A rollup materialized as a table. `compute` aggregates readings into rollup rows.

    Each bucket has one row per series, or per municipality if `stations` is provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        grain: Grain,
        compute: Callable[[DataFrame], DataFrame],
        stations: DataFrame | None = None,
    ) -> None:
        self.grain = grain
        self.table = Table(spark, path, partition_by="stored_from")
        self._compute = compute
        self._stations = stations

    @classmethod
    def daily_series(cls, spark: SparkSession, path: str) -> StoredRollup:
        return cls(spark, path, DAILY, rollups.daily_series)

    @classmethod
    def monthly_series(cls, spark: SparkSession, path: str) -> StoredRollup:
        return cls(spark, path, MONTHLY, rollups.monthly_series)

    @classmethod
    def daily_municipality(
        cls, stations: DataFrame, municipalities: DataFrame, path: str
    ) -> StoredRollup:
        def compute(readings: DataFrame) -> DataFrame:
            return rollups.daily_municipality(readings, stations, municipalities)

        return cls(stations.sparkSession, path, DAILY, compute, stations)

    def read(self) -> DataFrame:
        return self.table.read().drop("stored_from")

    @scratch_scope()
    def rebuild(self, readings: DataFrame) -> None:
        """Overwrite the table with the rollup of `readings`."""
        rollup_df = self._rows_for(readings)
        # Large writes sample their input first, so materialize to avoid computing the rollup twice.
        self.table.overwrite(
            rollup_df if fits_in_one_split(rollup_df) else materialize(rollup_df)
        )

    def refresh(self, readings: DataFrame, as_of: datetime) -> None:
        """Recompute the buckets inside the refresh window, leaving all others unchanged."""
        self.recompute(readings, self.grain.open_buckets(as_of))

    @scratch_scope()
    def recompute(self, readings: DataFrame, buckets: Sequence[date]) -> None:
        """Recompute `buckets` from `readings`, which must include every reading in those buckets."""
        outside_buckets = ~is_on_days(buckets, self.grain.column)
        self._replace(
            readings, buckets, lambda existing_df: existing_df.filter(outside_buckets)
        )

    @scratch_scope()
    def update(
        self, readings: DataFrame, buckets: Sequence[date], new_readings: DataFrame
    ) -> None:
        """Like `recompute`, but limited to the rollup rows affected by `new_readings`."""
        bucket = self.grain.of_reading().alias(self.grain.column)
        affected_keys = source_keys = new_readings.select(*SERIES_KEY, bucket)
        if self._stations is not None:
            station_lookup = self._stations.select("station_id", "municipality_id")
            affected_keys = (
                attach(affected_keys, station_lookup, ["station_id"])
                .drop(*SERIES_KEY)
                .distinct()
            )
            source_keys = attach(
                station_lookup, affected_keys, ["municipality_id"]
            ).drop("municipality_id")

        def get_unaffected_rows(existing_df: DataFrame) -> DataFrame:
            return attach(
                existing_df, affected_keys.distinct(), affected_keys.columns, "anti"
            )

        self._replace(
            filter_by_keys(readings.select("*", bucket), source_keys),
            buckets,
            get_unaffected_rows,
        )

    def latest(self, count: int, *order_by: str) -> DataFrame:
        """Return the latest `count` rows, breaking ties by `order_by`. Reads older partitions only if needed."""
        partitions = sorted(
            {part.partition for part in self.table.parts()}, reverse=True
        )
        num_to_read = 1
        while (
            num_to_read < len(partitions)
            and self.table.read(partitions[:num_to_read]).count() < count
        ):
            num_to_read *= 2
        recent_df = self.table.read(partitions[:num_to_read]).drop("stored_from")
        return recent_df.orderBy(desc(self.grain.column), *order_by).limit(count)

    def _replace(
        self,
        readings: DataFrame,
        buckets: Sequence[date],
        get_retained_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        days = self.grain.days_of(buckets)
        if days:
            readings = Period.days(min(days), max(days)).select(readings)
        rollup_df = self._rows_for(readings.filter(is_on_days(days, "ts")))
        if self.table.exists():
            partitions = set(map(self.grain.partition_of, buckets))
            self.table.rewrite(
                partitions,
                lambda existing_df: rollup_df.unionByName(
                    get_retained_rows(existing_df)
                ),
            )
        else:
            self.table.append(rollup_df)

    def _rows_for(self, readings: DataFrame) -> DataFrame:
        partition = trunc(self.grain.column, self.grain.stored_by)
        return self._compute(readings).withColumn("stored_from", partition)
