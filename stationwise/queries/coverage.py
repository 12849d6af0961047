"""Queries on data coverage and gaps in readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.operators import absences, coverage, gaps
from stationwise.queries.season import (
    EXPECTED_DATE_RANGE,
    YEAR,
    read_all_observations,
    read_audited_model,
    read_audited_observations,
)
from stationwise.queries.sql_parts import (
    AUDITED_OBSERVATIONS_SQL,
    MONTH_START_SQL,
    STATIONS_WITH_MUNICIPALITY_SQL,
    to_decimal_sql,
    find_gaps_sql,
    round_half_away_sql,
)
from stationwise.settings import Period


def missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days from 1 January to 1 October with no readings from any station."""
    return coverage.missing_days(
        read_all_observations(spark, data_dir), *EXPECTED_DATE_RANGE
    )


MISSING_DAYS_SQL = """
    SELECT day::DATE AS obs_day
    FROM generate_series(DATE '2025-01-01', DATE '2025-10-01', INTERVAL 1 DAY) days(day)
    EXCEPT SELECT ts::DATE FROM observations"""


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of days with at least one reading per month, over all history."""
    return coverage.monthly_coverage(read_all_observations(spark, data_dir))


MONTHLY_COVERAGE_SQL = f"""
    SELECT {MONTH_START_SQL} AS obs_month, count(DISTINCT ts::DATE)::INT AS days_with_data,
           day(last_day(obs_month))::INT AS days_expected,
           days_expected - days_with_data AS days_missing,
           100 * days_with_data / days_expected AS coverage_pct
    FROM observations GROUP BY 1"""


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings and reporting stations in `YEAR` for each of the 24 hours of the day."""
    return coverage.hourly_coverage(
        Period.year(YEAR).select(read_all_observations(spark, data_dir))
    )


HOURLY_COVERAGE_SQL = f"""
    SELECT h::INT AS hour_of_day, count(ts) AS readings, count(DISTINCT station_id) AS stations,
           {round_half_away_sql("100 * readings / nullif(sum(readings) OVER (), 0)", 2)} AS share_pct
    FROM range(24) hours(h) LEFT JOIN observations ON hour(ts) = h AND year(ts) = 2025 GROUP BY h"""


def hourly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all readings taken in each hour of the day."""
    return coverage.hourly_share(read_all_observations(spark, data_dir))


HOURLY_SHARE_SQL = """
    SELECT hour(ts)::INT AS hour_of_day, count(*) AS readings,
           100 * readings / sum(readings) OVER () AS share_pct
    FROM observations GROUP BY 1"""


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly coverage and missing days for each audited series over its active period."""
    return coverage.series_completeness(read_audited_observations(spark, data_dir))


SERIES_COMPLETENESS_SQL = f"""
    SELECT station_id, sensor_id, date_diff('hour', min(ts), max(ts)) + 1 AS hours_expected,
           count(DISTINCT date_trunc('hour', ts)) AS hours_with_data,
           100 * hours_with_data / hours_expected AS coverage_pct,
           max(ts)::DATE - min(ts)::DATE + 1 - count(DISTINCT ts::DATE) AS days_missing,
           greatest(max(skipped), 0)::BIGINT AS longest_absence_days
    FROM (SELECT *, ts::DATE - 1 - lag(ts::DATE) OVER (
                        PARTITION BY station_id, sensor_id ORDER BY ts) AS skipped FROM {AUDITED_OBSERVATIONS_SQL})
    GROUP BY 1, 2"""


def find_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three hours between consecutive audited readings in each series."""
    return gaps.find_gaps(read_audited_observations(spark, data_dir))


FIND_GAPS_SQL = find_gaps_sql(AUDITED_OBSERVATIONS_SQL)


def gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize gap count, gap duration and total hours lost per station."""
    model = read_audited_model(spark, data_dir)
    return gaps.gap_summary(model, gaps.find_gaps(model.observations))


GAP_SUMMARY_SQL = f"""
    SELECT station_id, station_name, municipality_name, count(*) AS gaps,
           min(gap_hours) AS min_hours, max(gap_hours) AS max_hours, avg(gap_hours) AS mean_hours,
           sum(gap_hours) AS hours_lost
    FROM ({FIND_GAPS_SQL}) JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id) GROUP BY ALL"""


def gap_summary_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide gap statistics and total hours lost as one row."""
    return gaps.compute_gap_totals(gap_summary(spark, data_dir))


GAP_SUMMARY_TOTALS_SQL = f"""
    SELECT count(*) AS gap_stations, coalesce(sum(s.gaps), 0)::BIGINT AS gaps,
           avg(s.gaps) AS mean_gaps, max(max_hours) AS longest_gap_hours,
           coalesce(sum(hours_lost), 0) AS hours_lost
    FROM ({GAP_SUMMARY_SQL}) s"""


def top_gap_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by gap count and the top ten by hours lost."""
    return gaps.rank_stations_by_gaps(gap_summary(spark, data_dir))


TOP_GAP_STATIONS_SQL = " UNION ALL ".join(
    f"""(SELECT '{metric}' AS ranked_by,
                row_number() OVER (ORDER BY {to_decimal_sql(metric)} DESC, station_id)::INT AS ranking,
                station_id, station_name, gaps, hours_lost
         FROM ({GAP_SUMMARY_SQL}) QUALIFY ranking <= 10)"""
    for metric in ("gaps", "hours_lost")
)


def absence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing hourly slots per station and hour of day.

    Counts are broken down by outage scope: network, station or sensor.
    """
    return absences.absence_patterns(read_audited_observations(spark, data_dir))


ABSENCE_PATTERNS_SQL = f"""
    WITH heard AS (
        SELECT DISTINCT station_id, sensor_id, date_trunc('hour', ts) AS slot FROM {AUDITED_OBSERVATIONS_SQL}
    ), slots AS (
        SELECT station_id, sensor_id,
               unnest(generate_series(min(slot), max(slot), INTERVAL 1 HOUR)) AS slot
        FROM heard GROUP BY station_id, sensor_id
    ), judged AS (
        SELECT station_id, slot,
               CASE WHEN network IS NULL THEN 'network' WHEN station IS NULL THEN 'station'
                    WHEN sensor IS NULL THEN 'sensor' END AS silent
        FROM slots
        LEFT JOIN (SELECT *, 1 AS sensor FROM heard) USING (station_id, sensor_id, slot)
        LEFT JOIN (SELECT DISTINCT station_id, slot, 1 AS station FROM heard)
            USING (station_id, slot)
        LEFT JOIN (SELECT DISTINCT slot, 1 AS network FROM heard) USING (slot)
    )
    SELECT station_id, hour(slot)::INT AS hour_of_day, count(*) AS slots,
           count(silent) AS missing_slots, count(*) FILTER (silent = 'network') AS network_silent,
           count(*) FILTER (silent = 'station') AS station_silent,
           count(*) FILTER (silent = 'sensor') AS sensor_silent,
           100 * count(silent) / count(*) AS missing_pct
    FROM judged GROUP BY 1, 2"""
