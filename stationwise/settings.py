"""Time range and threshold settings for an analysis."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stationwise.functions.times import midnight, monday, timestamp_ntz_literal


@dataclass(frozen=True)
class Period:
    """A range of wall-clock time. The start is inclusive; either bound may be None (unbounded)."""

    start: datetime | None = None
    end: datetime | None = None
    end_inclusive: bool = False

    @classmethod
    def year(cls, year: int) -> Period:
        return cls(datetime(year, 1, 1), datetime(year + 1, 1, 1))

    @classmethod
    def days(cls, start_date: date, end_date: date) -> Period:
        """Create a period of whole days from `start_date` to `end_date`, inclusive."""
        return cls(
            midnight(start_date),
            datetime.combine(end_date, time.max),
            end_inclusive=True,
        )

    def contains(self, column: str = "ts") -> Column:
        """Build a range predicate from simple comparisons for pushdown to a scan or database."""
        ts = col(column)
        in_range = lit(True)
        if self.start is not None:
            in_range &= ts >= timestamp_ntz_literal(self.start)
        if self.end is not None:
            end = timestamp_ntz_literal(self.end)
            in_range &= (ts <= end) if self.end_inclusive else (ts < end)
        return in_range

    def select(self, readings_df: DataFrame) -> DataFrame:
        """Filter readings to this period, with partition pruning if they are partitioned by week."""
        if "week_start" in readings_df.columns:
            min_week_start = monday(self.start.date()) if self.start else date.min
            max_week_start = self.end.date() if self.end else date.max
            readings_df = readings_df.filter(
                f"week_start BETWEEN DATE '{min_week_start}' AND DATE '{max_week_start}'"
            )
        return readings_df.filter(self.contains())

    def overlaps(self, start: datetime, duration: timedelta) -> bool:
        """Return whether this period overlaps the interval `[start, start + duration)`."""
        if self.start is not None and self.start - start >= duration:
            return False
        return (
            self.end is None
            or start < self.end
            or (self.end_inclusive and start == self.end)
        )


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the data quality checks. Temperatures are in degrees Celsius."""

    absolute_min: float = 0.0
    absolute_max: float = 40.0
    normal_min: float = 5.0
    normal_max: float = 35.0
    iqr_factor: float = 1.5
    z_limit: float = 3.0
    # Whether z-score outliers count against a station in addition to IQR outliers.
    include_zscore: bool = False
    expected_minutes: float = 60.0
    cadence_tolerance_minutes: float = 5.0
    max_gap_hours: float = 3.0
    near_duplicate_minutes: float = 1.0

    def __post_init__(self) -> None:
        if (
            not self.absolute_min
            <= self.normal_min
            <= self.normal_max
            <= self.absolute_max
        ):
            raise ValueError("The normal range must lie inside the absolute range")
        if self.max_gap <= timedelta(0):
            raise ValueError("max_gap_hours must be positive")

    @property
    def max_gap(self) -> timedelta:
        return timedelta(hours=self.max_gap_hours)

    @property
    def echo_window(self) -> timedelta:
        return timedelta(minutes=self.near_duplicate_minutes)


DEFAULT_THRESHOLDS = Thresholds()
ALL_TIME = Period()
