"""Queries on the sampling intervals between readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.model import Model
from stationwise.operators import cadence
from stationwise.queries.season import read_audited_model, read_audited_observations
from stationwise.queries.sql_parts import (
    INTERVALS,
    histogram_sql,
    with_iqr_fences_sql,
    round_half_even_sql,
)


def sampling_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sampling intervals of each audited series in minutes, excluding gaps."""
    return cadence.sampling_intervals(read_audited_model(spark, data_dir))


SAMPLING_INTERVALS_SQL = f"""
    SELECT station_id, sensor_id, station_name, sensor_name, count(*) AS intervals,
           min(minutes) AS min_minutes, max(minutes) AS max_minutes, avg(minutes) AS mean_minutes,
           median(minutes) AS median_minutes, stddev_samp(minutes) AS sd_minutes
    FROM {INTERVALS} JOIN stations USING (station_id) JOIN sensors USING (sensor_id) GROUP BY ALL"""


def cadence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the mean interval across series is about 60 minutes. Returns one row."""
    return cadence.cadence_check(sampling_intervals(spark, data_dir))


CADENCE_CHECK_SQL = f"""
    SELECT count(*) AS series, avg(mean_minutes) AS mean_of_means,
           median(median_minutes) AS median_of_medians, avg(sd_minutes) AS mean_sd,
           abs(mean_of_means - 60) < 5 AS cadence_ok
    FROM ({SAMPLING_INTERVALS_SQL})"""


def interval_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mode, quartiles and whiskers of all audited sampling intervals as one row."""
    return cadence.interval_distribution(read_audited_observations(spark, data_dir))


INTERVAL_DISTRIBUTION_SQL = f"""
    WITH pooled AS (SELECT 1 AS network, minutes AS value FROM {INTERVALS})
    SELECT count(*) AS intervals, avg(value) AS mean_minutes, stddev_samp(value) AS sd_minutes,
           (SELECT value FROM pooled GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_minutes,
           max(q1) AS q1, median(value) AS median_minutes, max(q3) AS q3,
           min(value) FILTER (kind IS NULL) AS whisker_low,
           max(value) FILTER (kind IS NULL) AS whisker_high, count(kind) AS beyond_whiskers
    FROM {with_iqr_fences_sql("pooled", "network")}"""


def interval_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-bin histogram of all audited sampling intervals."""
    return cadence.interval_histogram(read_audited_observations(spark, data_dir))


INTERVAL_HISTOGRAM_SQL = histogram_sql(
    f"(SELECT minutes AS x FROM {INTERVALS})", 50, "intervals"
)


def cadence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modal sampling interval per series and month, flagging months where it changed."""
    return cadence.cadence_changes(read_audited_observations(spark, data_dir))


CADENCE_CHANGES_SQL = f"""
    SELECT station_id, sensor_id, obs_month, sum(n)::BIGINT AS intervals,
           first(whole ORDER BY n DESC, whole) AS mode_minutes,
           lag(mode_minutes) OVER (PARTITION BY station_id, sensor_id ORDER BY obs_month)
               AS previous_mode,
           coalesce(mode_minutes != previous_mode, false) AS changed
    FROM (SELECT station_id, sensor_id, date_trunc('month', next_ts)::DATE AS obs_month,
                 floor(minutes + 0.5)::INT AS whole, count(*) AS n FROM {INTERVALS} GROUP BY ALL)
    GROUP BY 1, 2, 3"""


def station_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each station's reading intervals in minutes, across all sensors and dates."""
    return cadence.station_interval_stats(Model.read(spark, data_dir))


STATION_SPACING_SQL = f"""
    SELECT station_id, station_name, count(*) AS readings,
           {round_half_even_sql("min(minutes)", 3)} AS min_minutes,
           {round_half_even_sql("avg(minutes)", 3)} AS mean_minutes,
           {round_half_even_sql("max(minutes)", 3)} AS max_minutes,
           {round_half_even_sql("stddev_pop(minutes)", 3)} AS sd_minutes
    FROM (SELECT station_id, (epoch_us(ts) - lag(epoch_us(ts)) OVER (
                     PARTITION BY station_id ORDER BY ts)) / 60e6 AS minutes FROM observations)
    LEFT JOIN stations USING (station_id) GROUP BY ALL"""
