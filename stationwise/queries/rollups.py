"""Queries that build and refresh rollups and compute trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.jobs.refresh import StoredRollup
from stationwise.model import Model
from stationwise.operators import rollups, trends
from stationwise.operators.arrivals import is_complete
from stationwise.plans.scratch import create_scratch_folder
from stationwise.queries.season import AS_OF, YEAR, read_all_observations
from stationwise.queries.sql_parts import (
    VALID_ARRIVALS_SQL,
    MONTH_START_SQL,
    STATIONS_WITH_MUNICIPALITY_SQL,
    trend_arrow_sql,
    to_decimal_sql,
    with_iqr_fences_sql,
    round_half_away_sql,
    monthly_rollup_sql,
    municipality_rollup_sql,
    series_rollup_sql,
)
from stationwise.schemas import READING_COLUMNS
from stationwise.settings import Period
from stationwise.sources.inputs import read_input


def _create_municipality_rollup(spark: SparkSession, data_dir: str) -> StoredRollup:
    dimension_dfs = (
        read_input(spark, data_dir, name) for name in ("stations", "municipalities")
    )
    return StoredRollup.daily_municipality(
        *dimension_dfs, create_scratch_folder(spark, "rollup")
    )


def _build_rollup(
    rollup: StoredRollup, spark: SparkSession, data_dir: str
) -> DataFrame:
    rollup.rebuild(read_all_observations(spark, data_dir))
    return rollup.read()


def _build_and_refresh_rollup(
    rollup: StoredRollup, spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the rollup from the observations, then refresh it from their union with the arrivals."""
    observations_df = read_all_observations(spark, data_dir)
    arrivals_df = (
        read_input(spark, data_dir, "arrivals").filter(is_complete()).distinct()
    )
    rollup.rebuild(observations_df)
    rollup.refresh(
        observations_df.select(*READING_COLUMNS).union(
            arrivals_df.select(*READING_COLUMNS)
        ),
        AS_OF,
    )
    return rollup.read()


def _union_arrivals_sql(start_date: str, end_date: str) -> str:
    return f"""(
        SELECT * FROM observations UNION ALL BY NAME
        SELECT * FROM {VALID_ARRIVALS_SQL} WHERE ts::DATE BETWEEN '{start_date}' AND '{end_date}')"""


def hourly_series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series to one row per clock hour."""
    return rollups.aggregate_series_by_hour(read_all_observations(spark, data_dir))


HOURLY_SERIES_ROLLUP_SQL = series_rollup_sql(
    "observations", "date_trunc('hour', ts) AS hour_start"
)


def daily_series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return daily statistics for each series."""
    rollup = StoredRollup.daily_series(spark, create_scratch_folder(spark, "rollup"))
    return _build_rollup(rollup, spark, data_dir)


DAILY_SERIES_ROLLUP_SQL = series_rollup_sql("observations")


def monthly_series_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return monthly statistics for each series, including the exact median."""
    rollup = StoredRollup.monthly_series(spark, create_scratch_folder(spark, "rollup"))
    return _build_rollup(rollup, spark, data_dir)


MONTHLY_SERIES_ROLLUP_SQL = monthly_rollup_sql("observations")


def daily_municipality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the daily maximum, minimum and mean for each municipality."""
    return _build_rollup(_create_municipality_rollup(spark, data_dir), spark, data_dir)


DAILY_MUNICIPALITY_ROLLUP_SQL = municipality_rollup_sql("observations")


def refresh_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily series rollup after refreshing its last seven days with the arrivals."""
    rollup = StoredRollup.daily_series(spark, create_scratch_folder(spark, "rollup"))
    return _build_and_refresh_rollup(rollup, spark, data_dir)


REFRESH_DAILY_SERIES_SQL = series_rollup_sql(
    _union_arrivals_sql("2025-10-30", "2025-11-04")
)


def refresh_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series rollup after refreshing its last three months with the arrivals."""
    rollup = StoredRollup.monthly_series(spark, create_scratch_folder(spark, "rollup"))
    return _build_and_refresh_rollup(rollup, spark, data_dir)


REFRESH_MONTHLY_SERIES_SQL = monthly_rollup_sql(
    _union_arrivals_sql("2025-09-01", "2025-10-31")
)


def refresh_daily_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipality rollup after refreshing its last seven days with the arrivals."""
    return _build_and_refresh_rollup(
        _create_municipality_rollup(spark, data_dir), spark, data_dir
    )


REFRESH_DAILY_MUNICIPALITY_SQL = municipality_rollup_sql(
    _union_arrivals_sql("2025-10-30", "2025-11-04")
)


def latest_monthly_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the monthly series rollup, ordered by month descending."""
    return rollups.get_latest_monthly_rollups(read_all_observations(spark, data_dir))


LATEST_MONTHLY_ROLLUPS_SQL = f"""
    SELECT obs_month, station_id, sensor_id, mean_value, max_value, min_value, median_value
    FROM ({MONTHLY_SERIES_ROLLUP_SQL}) ORDER BY obs_month DESC, station_id, sensor_id LIMIT 10"""


def cleaned_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily temperatures per station after removing duplicates, conflicts and outliers."""
    return rollups.build_cleaned_daily_rollup(read_all_observations(spark, data_dir))


CLEANED_DAILY_ROLLUP_SQL = f"""
    WITH agreed AS (
        SELECT station_id, ts, {MONTH_START_SQL} AS obs_month, min(value) AS value FROM observations
        GROUP BY station_id, sensor_id, ts
        HAVING count(DISTINCT value) = 1 AND min(value) BETWEEN 0 AND 40),
    kept AS (
        SELECT ts::DATE AS obs_day, station_id, count(*) AS n, min(value) AS min_value,
               max(value) AS max_value, {round_half_away_sql("avg(value)", 2)} AS mean_value
        FROM {with_iqr_fences_sql("agreed", "station_id, obs_month")} WHERE kind IS NULL GROUP BY ALL)
    SELECT obs_day, station_id, raw_readings, coalesce(n, 0) AS kept_readings, min_value,
           max_value, mean_value
    FROM (SELECT ts::DATE AS obs_day, station_id, count(*) AS raw_readings
          FROM observations GROUP BY ALL)
    LEFT JOIN kept USING (obs_day, station_id)"""


def weekly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each river basin's mean temperature by weekday and hour with its baseline."""
    return trends.compute_weekly_cycle(Model.read(spark, data_dir))


WEEKLY_CYCLE_SQL = f"""
    SELECT *, avg(mean_value) OVER basin AS zone_mean, mean_value - zone_mean AS difference,
           if({to_decimal_sql("stddev_samp(mean_value) OVER basin")} > 0,
              difference / stddev_samp(mean_value) OVER basin, NULL) AS z_score,
           avg(mean_value) OVER (PARTITION BY zone_id, hour_of_day ORDER BY day_of_week
                                 ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS weekday_moving_mean,
           avg(mean_value) OVER (PARTITION BY zone_id, day_of_week ORDER BY hour_of_day
                                 ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS hour_moving_mean
    FROM (SELECT zone_id, dayofweek(ts)::INT AS day_of_week, hour(ts)::INT AS hour_of_day,
                 zone_name, count(*) AS readings, avg(value) AS mean_value
          FROM observations JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id) JOIN zones USING (zone_id)
          GROUP BY ALL)
    WINDOW basin AS (PARTITION BY zone_id)"""


def monthly_trend(
    spark: SparkSession,
    data_dir: str,
    department: str = "NORVALIA",
    zone: str = "RÍO TUMBAÍ",
    year: int = YEAR,
) -> DataFrame:
    """Compute the month-over-month change in mean temperature for one river basin in a department."""
    model = Model.read(spark, data_dir).during(Period.year(year))
    return trends.compute_monthly_trend(model, department, zone)


MONTHLY_TREND_SQL = f"""
    SELECT zone_id, obs_month, zone_name, rpad(monthname(obs_month), 9, ' ') AS month_name,
           readings, stations, {round_half_away_sql("mean", 3)} AS mean_value,
           {round_half_away_sql("previous", 3)} AS previous_mean,
           {round_half_away_sql("mean - previous", 3)} AS mean_change, {trend_arrow_sql("mean - previous")} AS trend
    FROM (SELECT zone_id, zone_name, {MONTH_START_SQL} AS obs_month, count(*) AS readings,
                 count(DISTINCT station_id) AS stations, avg(value) AS mean,
                 lag(mean) OVER (PARTITION BY zone_id ORDER BY obs_month) AS previous
          FROM observations JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id)
          JOIN zones USING (zone_id) JOIN departments USING (department_id)
          WHERE year(ts) = 2025
            AND upper(department_name) = 'NORVALIA' AND upper(zone_name) = 'RÍO TUMBAÍ'
          GROUP BY 1, 2, 3)"""
