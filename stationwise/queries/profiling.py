"""Queries that profile the volume and value distribution of the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.model import Model
from stationwise.operators import profiling
from stationwise.queries.season import (
    read_all_observations,
    read_audited_model,
    read_audited_observations,
)
from stationwise.queries.sql_parts import (
    AUDITED_OBSERVATIONS_SQL,
    MONTH_START_SQL,
    DIMENSION_JOINS_SQL,
    NAMED_SERIES_COLUMNS_SQL,
    STATIONS_WITH_MUNICIPALITY_SQL,
    histogram_sql,
    to_decimal_sql,
)


def period_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time span and volume of the audited readings as a single row."""
    return profiling.period_summary(
        profiling.aggregate_series_by_day(read_audited_observations(spark, data_dir))
    )


PERIOD_SUMMARY_SQL = f"""
    SELECT min(ts) AS first_ts, max(ts) AS last_ts,
           (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS span_seconds, count(*) AS readings,
           count(DISTINCT station_id) AS stations, count(DISTINCT sensor_id) AS sensors,
           count(DISTINCT ts::DATE) AS days_with_data,
           readings / nullif(days_with_data, 0) AS readings_per_day
    FROM {AUDITED_OBSERVATIONS_SQL}"""


def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's reading count and first and last timestamps over the full history."""
    return profiling.count_readings_by_station(Model.read(spark, data_dir))


STATION_COUNTS_SQL = f"""
    SELECT station_id, station_name, municipality_name, count(*) AS readings,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM observations JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id) GROUP BY ALL"""


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reading count, active station count and temperature range per audited month."""
    return profiling.monthly_volume(
        profiling.aggregate_series_by_day(read_audited_observations(spark, data_dir))
    )


MONTHLY_VOLUME_SQL = f"""
    SELECT {MONTH_START_SQL} AS obs_month, count(*) AS readings, count(DISTINCT station_id) AS stations,
           count(DISTINCT sensor_id) AS sensors, count(DISTINCT ts::DATE) AS days_with_data,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
    FROM {AUDITED_OBSERVATIONS_SQL} GROUP BY ALL"""


def monthly_volume_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean monthly volume and the highest- and lowest-volume audited months as a single row."""
    return profiling.summarize_monthly_volume(monthly_volume(spark, data_dir))


MONTHLY_VOLUME_TOTALS_SQL = f"""
    SELECT count(*) AS months, avg(readings) AS mean_readings,
           first(obs_month ORDER BY readings DESC, obs_month) AS busiest_month,
           max(readings) AS busiest_readings,
           first(obs_month ORDER BY readings, obs_month) AS quietest_month,
           min(readings) AS quietest_readings
    FROM ({MONTHLY_VOLUME_SQL})"""


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's operating hours, days with data and reading count for the audit period."""
    model = read_audited_model(spark, data_dir)
    return profiling.station_activity(
        model, profiling.aggregate_series_by_day(model.observations)
    )


STATION_ACTIVITY_SQL = f"""
    SELECT station_id, station_name, municipality_name, count(DISTINCT sensor_id) AS sensors,
           count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts,
           (epoch_us(last_ts) - epoch_us(first_ts)) / 3600e6 AS operating_hours,
           count(DISTINCT ts::DATE) AS days_with_data
    FROM {AUDITED_OBSERVATIONS_SQL} JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id) GROUP BY 1, 2, 3"""


def station_activity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit period's mean station activity and most and least active stations as a single row."""
    return profiling.summarize_station_activity(station_activity(spark, data_dir))


STATION_ACTIVITY_TOTALS_SQL = f"""
    SELECT count(*) AS stations, avg(readings) AS mean_readings, avg(days_with_data) AS mean_days,
           first(station_id ORDER BY readings DESC, station_id) AS largest_station_id,
           max(readings) AS largest_readings,
           first(station_id ORDER BY readings, station_id) AS smallest_station_id,
           min(readings) AS smallest_readings
    FROM ({STATION_ACTIVITY_SQL})"""


def series_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature statistics and exact quartiles for each audited series."""
    return profiling.series_statistics(read_audited_model(spark, data_dir))


SERIES_STATISTICS_SQL = f"""
    SELECT {NAMED_SERIES_COLUMNS_SQL}, count(*) AS readings, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, quantile_cont(value, 0.25) AS q1,
           median(value) AS median_value, quantile_cont(value, 0.75) AS q3,
           stddev_samp(value) AS sd_value
    FROM {AUDITED_OBSERVATIONS_SQL} {DIMENSION_JOINS_SQL} GROUP BY ALL"""


def series_statistics_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max, mean of means and mean standard deviation of the audited series as a single row."""
    return profiling.summarize_series_statistics(series_statistics(spark, data_dir))


SERIES_STATISTICS_TOTALS_SQL = f"""
    SELECT count(*) AS series, min(min_value) AS min_value, max(max_value) AS max_value,
           avg(mean_value) AS mean_of_means, avg(sd_value) AS mean_sd
    FROM ({SERIES_STATISTICS_SQL})"""


def coldest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten audited series with the lowest mean temperature."""
    return profiling.get_coldest_series(series_statistics(spark, data_dir))


COLDEST_SERIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY {to_decimal_sql("mean_value")}, station_id, sensor_id)::INT
               AS ranking,
           station_id, sensor_id, station_name, readings, mean_value, min_value, q1, median_value,
           q3, max_value
    FROM ({SERIES_STATISTICS_SQL}) QUALIFY ranking <= 10"""


def sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station count, reading count and temperature statistics per sensor type."""
    return profiling.sensor_statistics(read_audited_model(spark, data_dir))


SENSOR_STATISTICS_SQL = f"""
    SELECT sensor_id, sensor_name, count(DISTINCT station_id) AS stations, count(*) AS readings,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           stddev_samp(value) AS sd_value, median(value) AS median_value
    FROM {AUDITED_OBSERVATIONS_SQL} JOIN sensors USING (sensor_id) GROUP BY ALL"""


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each series."""
    return profiling.get_latest_readings(read_all_observations(spark, data_dir))


LATEST_READINGS_SQL = """
    SELECT station_id, sensor_id, observation_id, ts, value, unit FROM observations
    QUALIFY 1 = row_number() OVER (
        PARTITION BY station_id, sensor_id ORDER BY ts DESC, value DESC, observation_id DESC)"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of the audited temperatures within the normal range."""
    return profiling.compute_value_histogram(read_audited_observations(spark, data_dir))


VALUE_HISTOGRAM_SQL = histogram_sql(
    f"(SELECT value AS x FROM {AUDITED_OBSERVATIONS_SQL} WHERE value BETWEEN 5 AND 35)",
    50,
    "readings",
)


def normal_value_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 10,000 audited readings within the normal range."""
    return profiling.sample_normal_range(read_audited_observations(spark, data_dir))
