"""Queries that build and maintain the weekly store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationwise.jobs import store as jobs
from stationwise.jobs.comparison import compare_models
from stationwise.model import Model
from stationwise.plans.scratch import create_scratch_folder
from stationwise.queries.season import AS_OF, CUTOFF, MAY, read_all_observations
from stationwise.queries.sql_parts import (
    VALID_ARRIVALS_SQL,
    MONTH_START_SQL,
    WEEK_START_SQL,
    round_half_away_sql,
)
from stationwise.settings import Period
from stationwise.sources.inputs import read_input
from stationwise.sources.weekly_store import WeeklyStore, with_week


def _build_store(readings: DataFrame) -> WeeklyStore:
    store = WeeklyStore(
        readings.sparkSession, create_scratch_folder(readings.sparkSession, "store")
    )
    store.overwrite(with_week(readings))
    return store


def timeseries_store_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid observations before November by week, deduplicated by series and timestamp."""
    store_dir = create_scratch_folder(spark, "store")
    return jobs.build_store(Model.read(spark, data_dir), store_dir, CUTOFF).read()


TIMESERIES_STORE_BUILD_SQL = f"""
    SELECT station_id, sensor_id, ts, min(value) AS value, min(unit) AS unit, {WEEK_START_SQL} AS week_start
    FROM observations o SEMI JOIN stations USING (station_id) SEMI JOIN sensors USING (sensor_id)
    WHERE ts < '2025-11-01'
    GROUP BY 1, 2, 3 HAVING count(DISTINCT o.value) = 1 AND count(DISTINCT o.unit) = 1"""


def timeseries_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the arrivals into the store and label each row as inserted, updated or unchanged."""
    store = _build_store(
        jobs.deduplicate_by_latest_id(read_all_observations(spark, data_dir))
    )
    jobs.upsert(
        store,
        read_input(spark, data_dir, "arrivals"),
        create_scratch_folder(spark, "quarantine"),
    )
    return jobs.upsert_outcomes(store)


TIMESERIES_UPSERT_SQL = f"""
    SELECT station_id, sensor_id, ts, coalesce(a.value, o.value) AS value,
           coalesce(a.unit, o.unit) AS unit,
           CASE WHEN o.value IS NULL THEN 'inserted'
                WHEN a.value != o.value OR a.unit != o.unit THEN 'updated'
                ELSE 'unchanged' END AS outcome
    FROM (SELECT DISTINCT ON (station_id, sensor_id, ts) * FROM observations
          ORDER BY observation_id DESC) o
    FULL JOIN (SELECT DISTINCT ON (station_id, sensor_id, ts) * FROM {VALID_ARRIVALS_SQL}
               ORDER BY received_at DESC, arrival_id DESC) a USING (station_id, sensor_id, ts)"""


def trim_from_cutoff(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Store the observations, delete those at or after the cutoff, and return a per-week report."""
    return jobs.trim_from(_build_store(read_all_observations(spark, data_dir)), cutoff)


TRIM_FROM_CUTOFF_SQL = f"""
    SELECT {WEEK_START_SQL} AS week_start, count(*) AS rows_before,
           count(*) FILTER (ts >= '2025-11-01') AS rows_deleted,
           count(*) FILTER (ts < '2025-11-01') AS rows_after,
           max(ts) FILTER (ts < '2025-11-01') AS last_ts
    FROM observations GROUP BY 1"""


def compact_old_weeks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store the observations, compact partitions older than seven days, and list all partitions."""
    store = _build_store(read_all_observations(spark, data_dir))
    jobs.compact(store, as_of)
    return jobs.inventory(store)


COMPACT_OLD_WEEKS_SQL = f"""
    SELECT {WEEK_START_SQL} AS week_start, week_start + 7 AS week_end,
           week_end <= TIMESTAMP '2025-10-29 12:00:00' AS compacted, count(*) AS readings,
           count(DISTINCT (station_id, sensor_id)) AS series, min(ts) AS first_ts,
           max(ts) AS last_ts
    FROM observations GROUP BY 1"""


def compact_old_weeks_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary with the store's total and compacted partition counts."""
    return jobs.inventory_totals(compact_old_weeks(spark, data_dir))


COMPACT_OLD_WEEKS_TOTALS_SQL = f"""
    SELECT count(*) AS partitions, count(*) FILTER (compacted) AS compacted_partitions,
           coalesce(sum(readings), 0)::BIGINT AS readings, min(week_start) AS first_week,
           max(week_start) AS last_week
    FROM ({COMPACT_OLD_WEEKS_SQL})"""


def expire_old_weeks(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Store the observations, drop partitions older than three years, and return a per-week report."""
    return jobs.expire(_build_store(read_all_observations(spark, data_dir)), as_of)


EXPIRE_OLD_WEEKS_SQL = f"""
    SELECT {WEEK_START_SQL} AS week_start, week_start + 7 <= TIMESTAMP '2022-11-05 12:00:00' AS expired,
           count(*) AS rows_before, if(expired, 0, rows_before) AS rows_after,
           if(expired, NULL, min(ts)) AS first_ts
    FROM observations GROUP BY 1"""


def period_extract(
    spark: SparkSession, data_dir: str, period: Period = MAY
) -> DataFrame:
    """Store the observations and read back one period, scanning only the overlapping partitions."""
    return _build_store(read_all_observations(spark, data_dir)).read_period(period)


PERIOD_EXTRACT_SQL = f"""
    SELECT *, {WEEK_START_SQL} AS week_start
    FROM observations WHERE ts >= '2025-05-01' AND ts < '2025-06-01'"""


def store_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, trim, expire, compact and vacuum the store, then return all rows in its data files."""
    store = _build_store(read_all_observations(spark, data_dir))
    jobs.maintain(store, CUTOFF, AS_OF)
    return store.read_files().select("*", jobs.is_compacted(store))


STORE_MAINTENANCE_SQL = f"""
    SELECT *, {WEEK_START_SQL} AS week_start, week_start + 7 <= TIMESTAMP '2025-10-29 12:00:00' AS compacted
    FROM observations
    WHERE ts < '2025-11-01' AND week_start + 7 > TIMESTAMP '2022-11-05 12:00:00'"""


def three_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly station statistics across the relational, time-series and document models."""
    return compare_models(
        Model.read(spark, data_dir), create_scratch_folder(spark, "models"), CUTOFF
    )


THREE_MODEL_COMPARISON_SQL = f"""
    WITH held AS (
        SELECT 'relational' AS model_name, station_id, ts, value FROM observations
        UNION ALL SELECT 'timeseries', station_id, ts, value FROM ({TIMESERIES_STORE_BUILD_SQL})
        UNION ALL SELECT 'documents', station_id, ts, value
        FROM observations JOIN stations USING (station_id) JOIN sensors USING (sensor_id)
        WHERE value BETWEEN -100 AND 200 AND length(unit) >= 2
          AND length(station_name) >= 3 AND length(sensor_name) >= 3
    ), months AS (
        SELECT unnest(['relational', 'timeseries', 'documents']) AS model_name, *
        FROM (SELECT station_id, {MONTH_START_SQL} AS obs_month, count(*) AS given
              FROM observations GROUP BY ALL)
    )
    SELECT model_name, station_id, obs_month, count(value) AS readings,
           min(given) - count(value) AS left_out, min(value) AS min_value,
           max(value) AS max_value, {round_half_away_sql("avg(value)", 2)} AS mean_value
    FROM months LEFT JOIN (SELECT *, {MONTH_START_SQL} AS obs_month FROM held)
        USING (model_name, station_id, obs_month)
    GROUP BY 1, 2, 3"""
