"""Queries that detect outlier readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.model import Model
from stationwise.operators import clipping, outliers
from stationwise.plans.scratch import create_scratch_folder
from stationwise.plans.sizes import compact_partitions
from stationwise.queries.season import (
    YEAR,
    read_audited_model,
    read_audited_observations,
)
from stationwise.queries.sql_parts import (
    AUDITED_OBSERVATIONS_SQL,
    LIMIT_OUTLIER_KIND_SQL,
    MONTH_START_SQL,
    DIMENSION_JOINS_SQL,
    NAMED_SERIES_COLUMNS_SQL,
    STATIONS_WITH_MUNICIPALITY_SQL,
    to_decimal_sql,
    with_iqr_fences_sql,
    round_half_away_sql,
)
from stationwise.settings import Period
from stationwise.sources.outputs import save


def _round_columns_sql(decimals: int, *columns: str) -> str:
    return ", ".join(
        f"{round_half_away_sql(name, decimals)} AS {name}" for name in columns
    )


def limit_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited readings below 5 or above 35 degrees, labeled with the limit they violate."""
    return outliers.limit_outliers(read_audited_model(spark, data_dir))


LIMIT_OUTLIERS_SQL = f"""
    SELECT observation_id, {NAMED_SERIES_COLUMNS_SQL}, ts, value, {LIMIT_OUTLIER_KIND_SQL} AS kind
    FROM {AUDITED_OBSERVATIONS_SQL} {DIMENSION_JOINS_SQL} WHERE kind IS NOT NULL"""


def series_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited readings outside the interquartile range (IQR) fences of their series."""
    return outliers.series_iqr_outliers(read_audited_model(spark, data_dir))


SERIES_IQR_OUTLIERS_SQL = f"""
    SELECT observation_id, {NAMED_SERIES_COLUMNS_SQL}, ts, value, kind,
           {_round_columns_sql(2, "q1", "q3", "iqr", "lower_fence", "upper_fence")}
    FROM (SELECT *, q3 - q1 AS iqr FROM {with_iqr_fences_sql(AUDITED_OBSERVATIONS_SQL, "station_id, sensor_id")}) {DIMENSION_JOINS_SQL}
    WHERE kind IS NOT NULL"""


def monthly_iqr_outliers(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Save and return a snapshot of the year's IQR outliers, with fences per station and month."""
    outliers_df = outliers.find_monthly_iqr_outliers(
        Model.read(spark, data_dir).during(Period.year(year))
    )
    return save(
        compact_partitions(outliers_df),
        create_scratch_folder(spark, "monthly_outliers"),
    )


MONTHLY_IQR_OUTLIERS_SQL = f"""
    WITH of_year AS (SELECT *, {MONTH_START_SQL} AS obs_month FROM observations WHERE year(ts) = 2025)
    SELECT observation_id, station_id, station_name, sensor_id, sensor_name, ts, value, unit, kind,
           {_round_columns_sql(3, "lower_fence")}, {round_half_away_sql("mean", 3)} AS mean_value,
           {_round_columns_sql(3, "upper_fence")}, q1, q3, sd AS sd_value
    FROM {with_iqr_fences_sql("of_year", "station_id, obs_month")}
    JOIN stations USING (station_id) JOIN sensors USING (sensor_id) WHERE kind IS NOT NULL"""


def outlier_value_frequency(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Count occurrences of each value among the year's monthly IQR outliers."""
    outliers_df = outliers.find_monthly_iqr_outliers(
        Model.read(spark, data_dir).during(Period.year(year))
    )
    return outliers.count_outliers_by_value(outliers_df)


OUTLIER_VALUE_FREQUENCY_SQL = f"""
    SELECT kind, value, count(*) AS outliers FROM ({MONTHLY_IQR_OUTLIERS_SQL}) GROUP BY ALL"""


def contextual_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited readings outside the IQR fences for their municipality, month and hour of day."""
    return outliers.find_contextual_outliers(read_audited_model(spark, data_dir))


CONTEXTUAL_OUTLIERS_SQL = f"""
    WITH placed AS (SELECT *, {MONTH_START_SQL} AS obs_month, hour(ts) AS hour_of_day
                    FROM {AUDITED_OBSERVATIONS_SQL} JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id))
    SELECT observation_id, station_id, sensor_id, municipality_id, ts, value, kind,
           group_size AS context_readings, {_round_columns_sql(2, "lower_fence", "upper_fence")}
    FROM {with_iqr_fences_sql("placed", "municipality_id, obs_month, hour_of_day")} WHERE kind IS NOT NULL"""


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audited readings more than three standard deviations from their series mean."""
    return outliers.find_zscore_outliers(read_audited_model(spark, data_dir))


ZSCORE_OUTLIERS_SQL = f"""
    SELECT observation_id, {NAMED_SERIES_COLUMNS_SQL}, ts, value, mean_value, sd_value,
           (value - mean_value) / sd_value AS z_score
    FROM {AUDITED_OBSERVATIONS_SQL}
    JOIN (SELECT station_id, sensor_id, avg(value) AS mean_value, stddev_samp(value) AS sd_value
          FROM {AUDITED_OBSERVATIONS_SQL} GROUP BY ALL HAVING min(value) < max(value)) USING (station_id, sensor_id)
    {DIMENSION_JOINS_SQL} WHERE abs({to_decimal_sql("z_score")}) > 3"""


def iterated_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in the audited readings by repeating the z-score test until convergence."""
    return clipping.iterated_zscore_outliers(read_audited_observations(spark, data_dir))


ITERATED_ZSCORE_OUTLIERS_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT observation_id, station_id, sensor_id, ts, value, 0 AS flagged_round,
               0::DOUBLE AS z_score, false AS beyond, true AS again
        FROM {AUDITED_OBSERVATIONS_SQL}
        UNION ALL
        SELECT *, bool_or(beyond) OVER (PARTITION BY station_id, sensor_id)
        FROM (SELECT observation_id, station_id, sensor_id, ts, value, flagged_round + 1,
                     if(min(value) OVER w < max(value) OVER w,
                        (value - avg(value) OVER w) / stddev_samp(value) OVER w, 0) AS z,
                     abs({to_decimal_sql("z")}) > 3 AS beyond
              FROM passes WHERE again AND NOT passes.beyond
              WINDOW w AS (PARTITION BY station_id, sensor_id)))
    SELECT * EXCLUDE (beyond, again) FROM passes WHERE beyond"""


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the audited readings flagged by each method: limit, IQR and z-score."""
    return outliers.count_outliers_by_method(read_audited_model(spark, data_dir))


OUTLIER_COUNTS_SQL = f"""
    SELECT method_name, kind, count(*) AS outliers,
           sum(outliers) OVER (PARTITION BY method_name)::BIGINT AS method_outliers
    FROM (SELECT 'limit' AS method_name, kind FROM ({LIMIT_OUTLIERS_SQL})
          UNION ALL SELECT 'iqr', kind FROM ({SERIES_IQR_OUTLIERS_SQL})
          UNION ALL SELECT 'zscore', if(z_score < 0, 'low', 'high') FROM ({ZSCORE_OUTLIERS_SQL}))
    GROUP BY 1, 2"""


def top_outlier_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by limit, IQR and combined outlier count."""
    return outliers.rank_stations_by_outliers(read_audited_model(spark, data_dir))


TOP_OUTLIER_STATIONS_SQL = f"""
    SELECT method_name,
           row_number() OVER (PARTITION BY method_name ORDER BY count(*) DESC, station_id)::INT
               AS ranking,
           station_id, station_name, municipality_name, count(*) AS outliers
    FROM (SELECT unnest(['limit', 'both']) AS method_name, * FROM ({LIMIT_OUTLIERS_SQL})
          UNION ALL BY NAME
          SELECT unnest(['iqr', 'both']) AS method_name, * FROM ({SERIES_IQR_OUTLIERS_SQL}))
    GROUP BY method_name, station_id, station_name, municipality_name QUALIFY ranking <= 10"""
