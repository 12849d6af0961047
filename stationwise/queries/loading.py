"""Queries that load the staged feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.jobs import load
from stationwise.model import Model
from stationwise.operators import feed
from stationwise.plans.joins import attach
from stationwise.plans.scratch import create_scratch_folder
from stationwise.queries.season import YEAR
from stationwise.queries.sql_parts import (
    VALID_FEED_SQL,
    MONTH_START_SQL,
    PARSED_FEED_SQL,
    trend_arrow_sql,
    round_half_away_sql,
)
from stationwise.sources.inputs import read_input


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_feed")


def relational_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty model and return the written observations."""
    return load.load_feed(
        _read_feed(spark, data_dir), create_scratch_folder(spark, "model")
    ).observations


def incremental_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into a copy of the model and return the inserted observations."""
    model_dir = create_scratch_folder(spark, "model")
    load.store_model(Model.read(spark, data_dir), model_dir)
    return load.merge_feed(_read_feed(spark, data_dir), model_dir)


def feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated feed readings with parsed timestamps, without writing any output."""
    return feed.get_distinct_readings(_read_feed(spark, data_dir))


FEED_READINGS_SQL = (
    f"SELECT DISTINCT station_id, sensor_id, ts, value, unit FROM {VALID_FEED_SQL}"
)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed rows and return them with their rejection reason."""
    rejected_df = load.quarantine_rejects(
        _read_feed(spark, data_dir), create_scratch_folder(spark, "rejects")
    )
    return rejected_df.select(
        "station_id", "sensor_id", "ts_text", "value", "reason", "bad_column"
    )


FEED_REJECTS_SQL = f"""
    SELECT station_id, sensor_id, ts_text, value,
           if(null_column IS NULL, 'bad_time', 'missing_field') AS reason,
           coalesce(null_column, 'ts_text') AS bad_column
    FROM {PARSED_FEED_SQL} WHERE ts IS NULL"""


def feed_place_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the place dimensions with new surrogate keys; return municipalities with their department and zone."""
    places = load.derive_places(
        _read_feed(spark, data_dir), create_scratch_folder(spark, "places")
    )
    with_department_df = attach(
        places.municipalities, places.departments, ["department_id"]
    )
    return attach(with_department_df, places.zones, ["zone_id"]).select(
        *feed.PLACE_NAME_COLUMNS, *feed.PLACE_ID_COLUMNS
    )


FEED_PLACE_DIMENSIONS_SQL = f"""
    SELECT *, dense_rank() OVER (ORDER BY department_name) AS department_id,
           dense_rank() OVER (ORDER BY zone_name) AS zone_id,
           row_number() OVER (ORDER BY zone_name, municipality_name, department_name)
               AS municipality_id
    FROM (SELECT DISTINCT
                 min(f.department_name) OVER (PARTITION BY lower(f.department_name))
                     AS department_name,
                 min(f.zone_name) OVER (PARTITION BY lower(f.zone_name)) AS zone_name,
                 min(f.municipality_name) OVER (PARTITION BY lower(f.department_name),
                     lower(f.zone_name), lower(f.municipality_name)) AS municipality_name
          FROM {VALID_FEED_SQL} f)"""


def feed_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's distinct station variants, with counts that reveal unique key violations."""
    outputs = load.derive_variants(
        _read_feed(spark, data_dir), create_scratch_folder(spark, "variants")
    )
    return outputs["station_variants"]


FEED_STATION_DIMENSION_SQL = f"""
    SELECT *, count(*) OVER (PARTITION BY station_id) AS descriptions,
           count(DISTINCT station_id) OVER (PARTITION BY latitude, longitude) AS stations_at_point
    FROM (SELECT DISTINCT station_id, station_name, lower(department_name) AS department_key,
                 lower(zone_name) AS zone_key, lower(municipality_name) AS municipality_key,
                 latitude, longitude
          FROM {VALID_FEED_SQL})"""


def feed_sensor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's distinct sensor ID and description pairs, with the description count per ID."""
    return feed.get_sensor_variants(feed.get_valid_rows(_read_feed(spark, data_dir)))


FEED_SENSOR_DIMENSION_SQL = f"""
    SELECT sensor_id, sensor_name, count(*) OVER (PARTITION BY sensor_id) AS descriptions
    FROM {VALID_FEED_SQL} GROUP BY 1, 2"""


def feed_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each feed row's place names to the model's dimension IDs and save the result."""
    staging_dir = create_scratch_folder(spark, "staging")
    resolved_df = load.resolve_staging(
        _read_feed(spark, data_dir), Model.read(spark, data_dir), staging_dir
    )
    return resolved_df.select(
        "station_id",
        "sensor_id",
        "ts_text",
        *feed.PLACE_NAME_COLUMNS,
        *feed.PLACE_ID_COLUMNS,
    )


FEED_KEY_RESOLUTION_SQL = """
    SELECT *, (SELECT min(municipality_id) FROM municipalities m
               WHERE lower(m.municipality_name) = lower(r.municipality_name)
                 AND m.department_id = r.department_id AND m.zone_id = r.zone_id) AS municipality_id
    FROM (SELECT station_id, sensor_id, ts_text, department_name, zone_name, municipality_name,
                 (SELECT min(department_id) FROM departments d
                  WHERE lower(d.department_name) = lower(f.department_name)) AS department_id,
                 (SELECT min(zone_id) FROM zones z
                  WHERE lower(z.zone_name) = lower(f.zone_name)) AS zone_id
          FROM raw_feed f) r"""


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, duplicate and loaded feed rows per station."""
    return feed.reconcile_row_counts(_read_feed(spark, data_dir))


LOAD_RECONCILIATION_SQL = f"""
    SELECT station_id, count(*) AS staged_rows, count(*) - count(ts) AS rejected_rows,
           count(ts) - count(DISTINCT reading) AS duplicate_rows,
           count(DISTINCT reading) AS loaded_rows, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT *, if(ts IS NULL, NULL, (sensor_id, ts, value, unit)) AS reading FROM {PARSED_FEED_SQL})
    GROUP BY 1"""


def load_reconciliation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's total staged, rejected, duplicate and loaded row counts as a single row."""
    return feed.summarize_reconciliation(load_reconciliation(spark, data_dir))


LOAD_RECONCILIATION_TOTALS_SQL = f"""
    SELECT coalesce(sum(COLUMNS('_rows')), 0)::BIGINT FROM ({LOAD_RECONCILIATION_SQL})"""


def feed_to_zone_trends(
    spark: SparkSession, data_dir: str, year: int = YEAR
) -> DataFrame:
    """Compute monthly temperature trends per department and basin directly from the feed."""
    return load.zone_trends_from_feed(
        _read_feed(spark, data_dir), create_scratch_folder(spark, "trends"), year
    )


FEED_TO_ZONE_TRENDS_SQL = f"""
    SELECT department_key, zone_key, obs_month, readings, stations,
           {round_half_away_sql("mean", 3)} AS mean_value, {round_half_away_sql("change", 3)} AS mean_change,
           {trend_arrow_sql("change")} AS trend
    FROM (SELECT department_key, zone_key, {MONTH_START_SQL} AS obs_month, count(*) AS readings,
                 count(DISTINCT station_id) AS stations, avg(value) AS mean,
                 mean - lag(mean) OVER (PARTITION BY department_key, zone_key ORDER BY obs_month)
                     AS change
          FROM (SELECT DISTINCT lower(department_name) AS department_key,
                       lower(zone_name) AS zone_key, station_id, sensor_id, ts, value, unit
                FROM {VALID_FEED_SQL} WHERE year(ts) = 2025)
          GROUP BY 1, 2, 3)"""
