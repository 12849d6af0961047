"""Queries on the network's stations, sensors and geography."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.model import Model
from stationwise.operators import catalog
from stationwise.queries.season import read_audited_model
from stationwise.queries.sql_parts import (
    AUDITED_OBSERVATIONS_SQL,
    STATIONS_WITH_MUNICIPALITY_SQL,
)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each model table, limiting observations to the audit period."""
    return catalog.table_counts(read_audited_model(spark, data_dir))


TABLE_COUNTS_SQL = f"""
    SELECT 'departments' AS table_name, count(*) AS row_count FROM departments
    UNION ALL SELECT 'zones', count(*) FROM zones
    UNION ALL SELECT 'municipalities', count(*) FROM municipalities
    UNION ALL SELECT 'stations', count(*) FROM stations
    UNION ALL SELECT 'sensors', count(*) FROM sensors
    UNION ALL SELECT 'observations', count(*) FROM {AUDITED_OBSERVATIONS_SQL}"""


def geographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count municipalities and stations by department and river basin."""
    return catalog.geographic_distribution(Model.read(spark, data_dir))


GEOGRAPHIC_DISTRIBUTION_SQL = """
    SELECT d.department_id, z.zone_id, department_name, zone_name,
           count(DISTINCT m.municipality_id) AS municipalities, count(station_id) AS stations
    FROM departments d
    LEFT JOIN municipalities m ON m.department_id = d.department_id
    LEFT JOIN zones z ON z.zone_id = m.zone_id
    LEFT JOIN stations s ON s.municipality_id = m.municipality_id
    GROUP BY ALL"""


def geographic_distribution_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total department, basin, municipality and station counts as one row."""
    return catalog.geographic_totals(geographic_distribution(spark, data_dir))


GEOGRAPHIC_DISTRIBUTION_TOTALS_SQL = f"""
    SELECT count(DISTINCT department_id) AS departments, count(DISTINCT zone_id) AS zones,
           coalesce(sum(municipalities), 0)::BIGINT AS municipalities,
           coalesce(sum(stations), 0)::BIGINT AS stations
    FROM ({GEOGRAPHIC_DISTRIBUTION_SQL})"""


def station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations by department, municipality and name."""
    return catalog.station_catalog(Model.read(spark, data_dir))


STATION_CATALOG_SQL = f"""
    SELECT station_id, department_name, municipality_name, station_name, latitude, longitude
    FROM {STATIONS_WITH_MUNICIPALITY_SQL} JOIN departments USING (department_id)"""


def station_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station with its position and places; also the view `model_station_locations`."""
    locations = catalog.station_locations(Model.read(spark, data_dir))
    locations.createOrReplaceTempView("model_station_locations")
    return locations


STATION_LOCATIONS_SQL = f"""
    SELECT station_id, station_name, municipality_id, municipality_name, zone_id, zone_name,
           department_id, department_name, latitude, longitude
    FROM {STATIONS_WITH_MUNICIPALITY_SQL} JOIN zones USING (zone_id) JOIN departments USING (department_id)"""


def observation_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its station, municipality, zone and department.

    Also registers the result as the temp view `model_observation_locations`.
    """
    locations = catalog.observation_locations(Model.read(spark, data_dir))
    locations.createOrReplaceTempView("model_observation_locations")
    return locations


OBSERVATION_LOCATIONS_SQL = f"""
    SELECT observation_id, l.* EXCLUDE (latitude, longitude)
    FROM observations JOIN ({STATION_LOCATIONS_SQL}) l USING (station_id)"""


def named_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all observations with station and sensor names, which are null if unmatched."""
    return catalog.with_parent_names(Model.read(spark, data_dir)).observations


NAMED_OBSERVATIONS_SQL = """
    SELECT observation_id, station_id, station_name, sensor_id, sensor_name, ts, value, unit
    FROM observations LEFT JOIN stations USING (station_id) LEFT JOIN sensors USING (sensor_id)"""


def sensor_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all sensor types, ranked by name."""
    return catalog.sensor_catalog(Model.read(spark, data_dir))


SENSOR_CATALOG_SQL = """
    SELECT *, (row_number() OVER (ORDER BY sensor_name, sensor_id))::INT AS ranking FROM sensors"""
