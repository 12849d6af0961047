"""Queries for station quality scores and the end-to-end audit."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationwise.jobs.audit import audit_feed, run_audit
from stationwise.model import Model
from stationwise.operators import duplicates, findings, outliers, peers, quality
from stationwise.plans.scratch import materialize, create_scratch_folder
from stationwise.plans.together import run_concurrently
from stationwise.queries.cadence import CADENCE_CHECK_SQL
from stationwise.queries.coverage import FIND_GAPS_SQL, GAP_SUMMARY_TOTALS_SQL
from stationwise.queries.duplicates import EXACT_DUPLICATES_SQL, NEAR_DUPLICATES_SQL
from stationwise.queries.outliers import LIMIT_OUTLIERS_SQL, SERIES_IQR_OUTLIERS_SQL
from stationwise.queries.profiling import PERIOD_SUMMARY_SQL, SENSOR_STATISTICS_SQL
from stationwise.queries.season import AUDIT_PERIOD, read_audited_model
from stationwise.queries.sql_parts import (
    AUDITED_OBSERVATIONS_SQL,
    VALID_FEED_SQL,
    STATIONS_WITH_MUNICIPALITY_SQL,
    histogram_sql,
    to_decimal_sql,
    with_iqr_fences_sql,
    round_half_away_sql,
)
from stationwise.schemas import NAMED_SERIES_COLUMNS
from stationwise.sources.inputs import read_input

_LISTED = (
    *(
        "check_name",
        "ranking",
        "findings",
        "observation_id",
        *NAMED_SERIES_COLUMNS,
        "ts",
        "value",
    ),
    *(
        "kind",
        "lower_fence",
        "upper_fence",
        "unit",
        "copies",
        "next_ts",
        "minutes_apart",
    ),
)


def _count_findings_sql(findings_sql: str, key: str) -> str:
    return (
        f"(SELECT count(*) FROM ({findings_sql}) found WHERE found.{key} = owner.{key})"
    )


def station_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's quality score (0-100) and underlying finding counts for the audit period."""
    model = read_audited_model(spark, data_dir)
    return quality.station_scores(
        model, quality.count_findings_by_series(model.observations)
    )


STATION_QUALITY_SCORE_SQL = f"""
    SELECT * EXCLUDE (points), list_sum(points)::INT AS score,
           CASE WHEN score >= 90 THEN 'excellent' WHEN score >= 75 THEN 'good'
                WHEN score >= 60 THEN 'fair' ELSE 'poor' END AS quality_class,
           len(list_filter(points, lambda earned: earned = 0))::INT AS problems
    FROM (SELECT *, [
              if(has_data, 20, 0),
              CASE WHEN gaps = 0 THEN 20 WHEN gaps < 5 THEN 15 WHEN gaps < 10 THEN 10 ELSE 0 END,
              CASE WHEN limit_outliers = 0 THEN 20 WHEN limit_outliers < 10 THEN 15
                   WHEN limit_outliers < 50 THEN 10 ELSE 0 END,
              CASE WHEN iqr_outliers = 0 THEN 20 WHEN iqr_outliers < 20 THEN 15
                   WHEN iqr_outliers < 100 THEN 10 ELSE 0 END,
              CASE WHEN near_duplicates = 0 THEN 20 WHEN near_duplicates < 10 THEN 15 ELSE 0 END
          ] AS points
          FROM (SELECT station_id, station_name, municipality_id, municipality_name,
                       {_count_findings_sql(AUDITED_OBSERVATIONS_SQL, "station_id")} > 0 AS has_data,
                       {_count_findings_sql(FIND_GAPS_SQL, "station_id")} AS gaps,
                       {_count_findings_sql(LIMIT_OUTLIERS_SQL, "station_id")} AS limit_outliers,
                       {_count_findings_sql(SERIES_IQR_OUTLIERS_SQL, "station_id")} AS iqr_outliers,
                       {_count_findings_sql(NEAR_DUPLICATES_SQL, "station_id")} AS near_duplicates
                FROM {STATIONS_WITH_MUNICIPALITY_SQL} owner))"""


def quality_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of stations rated excellent, good, fair and poor."""
    return quality.compute_class_distribution(station_quality_score(spark, data_dir))


QUALITY_CLASS_DISTRIBUTION_SQL = f"""
    SELECT quality_class, count(*) AS stations, 100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM ({STATION_QUALITY_SCORE_SQL}) GROUP BY 1"""


def station_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each criterion on which a station scores zero, as a work list for field crews."""
    return quality.station_problems(station_quality_score(spark, data_dir))


STATION_PROBLEMS_SQL = f"""
    SELECT station_id, problem, station_name, municipality_name, findings, score
    FROM (SELECT *,
            unnest(['no_data', 'gaps', 'limit_outliers', 'iqr_outliers', 'near_duplicates'])
                AS problem,
            unnest([0, gaps, limit_outliers, iqr_outliers, near_duplicates]) AS findings,
            unnest([NOT has_data, gaps >= 10, limit_outliers >= 50, iqr_outliers >= 100,
                    near_duplicates >= 10]) AS failed
          FROM ({STATION_QUALITY_SCORE_SQL}))
    WHERE failed"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range, mean, median and standard deviation of the station scores as a single row."""
    return quality.summarize_scores(station_quality_score(spark, data_dir))


SCORE_SUMMARY_SQL = f"""
    SELECT count(*) AS stations, min(score) AS min_score, max(score) AS max_score,
           avg(score) AS mean_score, median(score) AS median_score, stddev_samp(score) AS sd_score
    FROM ({STATION_QUALITY_SCORE_SQL})"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 10-bin histogram of the station scores, from the minimum to the maximum score."""
    return quality.compute_score_histogram(station_quality_score(spark, data_dir))


SCORE_HISTOGRAM_SQL = histogram_sql(
    f"(SELECT score::DOUBLE AS x FROM ({STATION_QUALITY_SCORE_SQL}))", 10, "stations"
)


def score_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of the station scores per municipality."""
    return quality.summarize_scores_by_municipality(
        station_quality_score(spark, data_dir)
    )


SCORE_BY_MUNICIPALITY_SQL = f"""
    WITH scores AS (SELECT *, score::DOUBLE AS value FROM ({STATION_QUALITY_SCORE_SQL}))
    SELECT municipality_id, municipality_name, count(*) AS stations, avg(score) AS mean_score, q1,
           median(score) AS median_score, q3, min(score) FILTER (kind IS NULL) AS whisker_low,
           max(score) FILTER (kind IS NULL) AS whisker_high, count(kind) AS beyond_whiskers
    FROM {with_iqr_fences_sql("scores", "municipality_id")} GROUP BY ALL"""


def sensor_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers and near-duplicates per sensor type for the audit period."""
    model = read_audited_model(spark, data_dir)
    return quality.sensor_problems(
        model, quality.count_findings_by_series(model.observations)
    )


SENSOR_PROBLEMS_SQL = f"""
    SELECT * EXCLUDE (near_duplicates), limit_outliers + iqr_outliers AS outlier_flags,
           near_duplicates
    FROM (SELECT sensor_id, sensor_name, readings,
                 {_count_findings_sql(LIMIT_OUTLIERS_SQL, "sensor_id")} AS limit_outliers,
                 {_count_findings_sql(SERIES_IQR_OUTLIERS_SQL, "sensor_id")} AS iqr_outliers,
                 {_count_findings_sql(NEAR_DUPLICATES_SQL, "sensor_id")} AS near_duplicates
          FROM ({SENSOR_STATISTICS_SQL}) owner)"""


def quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full audit, write its findings and scores, and return the single-row report."""
    output_dir = create_scratch_folder(spark, "audit")
    return run_audit(Model.read(spark, data_dir), output_dir, AUDIT_PERIOD)["report"]


QUALITY_AUDIT_SQL = f"""
    SELECT first_ts, last_ts, readings, days_with_data, (SELECT count(*) FROM stations) AS stations,
           (SELECT count(*) FROM sensors) AS sensors, gap_stations, gaps, hours_lost,
           longest_gap_hours, mean_of_means, median_of_medians, cadence_ok, limit_outliers,
           iqr_outliers, limit_outliers + iqr_outliers AS outlier_flags,
           100 * outlier_flags / nullif(readings, 0) AS outlier_pct, duplicate_groups,
           near_duplicates, scores.*, sensor_use.*
    FROM ({PERIOD_SUMMARY_SQL}), ({GAP_SUMMARY_TOTALS_SQL}), ({CADENCE_CHECK_SQL}),
         (SELECT count(*) AS limit_outliers FROM ({LIMIT_OUTLIERS_SQL})),
         (SELECT count(*) AS iqr_outliers FROM ({SERIES_IQR_OUTLIERS_SQL})),
         (SELECT count(*) AS duplicate_groups FROM ({EXACT_DUPLICATES_SQL})),
         (SELECT count(*) AS near_duplicates FROM ({NEAR_DUPLICATES_SQL})),
         (SELECT avg(score) AS mean_score, median(score) AS median_score,
                 count(*) FILTER (quality_class = 'excellent') AS excellent_stations,
                 count(*) FILTER (quality_class = 'good') AS good_stations,
                 count(*) FILTER (quality_class = 'fair') AS fair_stations,
                 count(*) FILTER (quality_class = 'poor') AS poor_stations
          FROM ({STATION_QUALITY_SCORE_SQL})) scores,
         (SELECT count(*) AS sensors_with_data,
                 first(sensor_id ORDER BY readings DESC, sensor_id) AS busiest_sensor_id
          FROM ({SENSOR_STATISTICS_SQL})) sensor_use"""


def first_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 findings and the total finding count for each outlier and duplicate check."""
    model = read_audited_model(spark, data_dir)

    def materialize_check(check: Callable[[Model], DataFrame]) -> DataFrame:
        return materialize(check(model))

    checks = {
        "limit_outliers": outliers.limit_outliers,
        "series_iqr_outliers": outliers.series_iqr_outliers,
        "exact_duplicates": lambda model: duplicates.exact_duplicates(
            model.observations
        ),
        "near_duplicates": duplicates.near_duplicates,
    }
    check_results = run_concurrently(
        spark, *(partial(materialize_check, check) for check in checks.values())
    )
    return findings.first_findings(dict(zip(checks, check_results))).select(*_LISTED)


def _rank_findings_sql(name: str, findings_sql: str, order_by: str) -> str:
    return f"""
        SELECT '{name}' AS check_name, (row_number() OVER (ORDER BY {order_by}))::INT AS ranking,
               count(*) OVER () AS findings, * FROM ({findings_sql})"""


_HOTTEST = "value DESC, station_id, sensor_id, ts, observation_id"
_MOST_COPIED = "copies DESC, ts DESC, station_id, sensor_id, value, unit"
_CLOSEST = "next_ts - ts, station_name, station_id, sensor_id, ts"
FIRST_FINDINGS_SQL = f"""
    SELECT {", ".join(_LISTED)}
    FROM ({_rank_findings_sql("limit_outliers", LIMIT_OUTLIERS_SQL, _HOTTEST)}
          UNION ALL BY NAME {_rank_findings_sql("series_iqr_outliers", SERIES_IQR_OUTLIERS_SQL, _HOTTEST)}
          UNION ALL BY NAME {_rank_findings_sql("exact_duplicates", EXACT_DUPLICATES_SQL, _MOST_COPIED)}
          UNION ALL BY NAME {_rank_findings_sql("near_duplicates", NEAR_DUPLICATES_SQL, _CLOSEST)})
    WHERE ranking <= 20"""


def feed_to_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, store and audit the feed in one run; return each station's activity and score."""
    feed_df = read_input(spark, data_dir, "raw_feed")
    return audit_feed(feed_df, create_scratch_folder(spark, "audit"), AUDIT_PERIOD)


# Matches `feed_to_quality_audit` but omits the station name, which is ambiguous in the feed.
FEED_STATION_SCORES_SQL = f"""
    WITH loaded AS {VALID_FEED_SQL}, observations AS (
        SELECT 0 AS observation_id, station_id, sensor_id, ts, min(value) AS value
        FROM loaded l WHERE ts < '2025-11-01' GROUP BY station_id, sensor_id, ts
        HAVING count(DISTINCT l.value) = 1 AND count(DISTINCT l.unit) = 1
    ),
    stations AS (SELECT DISTINCT station_id, '' AS station_name, 1 AS municipality_id FROM loaded),
    municipalities AS (SELECT 1 AS municipality_id, '' AS municipality_name),
    sensors AS (SELECT DISTINCT sensor_id, '' AS sensor_name FROM loaded)
    SELECT station_id, count(DISTINCT sensor_id) AS sensors, count(ts) AS readings,
           min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT ts::DATE) AS days_with_data,
           gaps, limit_outliers, iqr_outliers, near_duplicates, score, quality_class
    FROM ({STATION_QUALITY_SCORE_SQL}) LEFT JOIN {AUDITED_OBSERVATIONS_SQL} USING (station_id) GROUP BY ALL"""


def station_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly means with peers in other municipalities of the same river basin."""
    return peers.compare_with_peers(read_audited_model(spark, data_dir))


STATION_PEER_COMPARISON_SQL = f"""
    WITH hours AS (
        SELECT station_id, municipality_id, zone_id, date_trunc('hour', ts) AS slot,
               avg(value) AS own
        FROM {AUDITED_OBSERVATIONS_SQL} JOIN {STATIONS_WITH_MUNICIPALITY_SQL} USING (station_id) WHERE value BETWEEN 0 AND 40 GROUP BY ALL
    ), paired AS (
        SELECT a.*, avg(b.own) AS peer
        FROM hours a LEFT JOIN hours b
          ON a.zone_id = b.zone_id AND a.slot = b.slot AND a.municipality_id != b.municipality_id
        GROUP BY ALL
    )
    SELECT station_id, municipality_id, zone_id, count(peer) AS shared_hours,
           {round_half_away_sql("avg(own - peer)", 3)} AS mean_difference,
           {round_half_away_sql("avg(abs(own - peer))", 3)} AS mean_abs_difference,
           CASE WHEN count(DISTINCT {to_decimal_sql("peer")}) > 1
                 AND count(DISTINCT {to_decimal_sql("own")}) FILTER (peer IS NOT NULL) > 1
                THEN {round_half_away_sql("corr(own, peer)", 3)} END AS correlation
    FROM paired GROUP BY 1, 2, 3"""
