"""Validation predicates for incoming telemetry messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stationwise.schemas import ARRIVALS_SCHEMA


def is_complete() -> Column:
    """Check that no column of the message is null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in ARRIVALS_SCHEMA.names))


def is_within_allowed_lateness(months: int, days: int) -> Column:
    """Check that the event time `ts` is at most `months` months and `days` days before `received_at`."""
    return expr(f"ts >= received_at - INTERVAL {months} MONTHS - INTERVAL {days} DAYS")
