"""Dates of the 2025 season, the reporting period of the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stationwise.model import Model
from stationwise.settings import Period
from stationwise.sources.inputs import read_input

YEAR = 2025
CUTOFF = datetime(2025, 11, 1)
AUDIT_PERIOD = Period(datetime(2025, 1, 1), CUTOFF, end_inclusive=True)
MAY = Period(datetime(2025, 5, 1), datetime(2025, 6, 1))
# The first and last day on which the network is expected to have reported.
EXPECTED_DATE_RANGE = (date(2025, 1, 1), date(2025, 10, 1))
# Used as the current time by the refresh, compaction and retention jobs.
AS_OF = datetime(2025, 11, 5, 12)


def read_audited_model(spark: SparkSession, data_dir: str) -> Model:
    return Model.read(spark, data_dir).during(AUDIT_PERIOD)


def read_all_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "observations")


def read_audited_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return AUDIT_PERIOD.select(read_all_observations(spark, data_dir))
