"""Queries that validate the model's constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.model import Model
from stationwise.operators import validation
from stationwise.sources.inputs import read_input

_ROW_IDS = {
    "departments": "department_id",
    "zones": "zone_id",
    "municipalities": "municipality_id",
    "stations": "station_id",
    "sensors": "sensor_id",
    "observations": "observation_id",
}


def check_unique_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find rows with a duplicate primary or unique key."""
    return validation.check_unique_keys(Model.read(spark, data_dir), strict)


CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"""(SELECT '{table}' AS table_name, '{key_name}' AS key_name,
                {_ROW_IDS[table]}::VARCHAR AS row_id, count(*) OVER (PARTITION BY {key_columns}) AS copies
         FROM {table} QUALIFY copies > 1)"""
    for table, key_name, key_columns in (
        *((table, "id", id_column) for table, id_column in _ROW_IDS.items()),
        ("departments", "name", "department_name"),
        ("zones", "name", "zone_name"),
        ("sensors", "name", "sensor_name"),
        ("municipalities", "name_department", "municipality_name, department_id"),
        ("stations", "coordinates", "latitude, longitude"),
        ("observations", "series_time", "station_id, sensor_id, ts"),
    )
)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find rows whose foreign key has no matching parent row."""
    return validation.check_foreign_keys(Model.read(spark, data_dir), strict)


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, '{_ROW_IDS[parent]}' AS column_name,
               {_ROW_IDS[child]}::VARCHAR AS row_id, {_ROW_IDS[parent]}::VARCHAR AS missing_ref
        FROM {child} ANTI JOIN {parent} USING ({_ROW_IDS[parent]})"""
    for child, parent in (
        ("municipalities", "departments"),
        ("municipalities", "zones"),
        ("stations", "municipalities"),
        ("observations", "stations"),
        ("observations", "sensors"),
    )
)


def check_columns(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find not-null and maximum-length violations in the model tables and the pending arrivals."""
    tables = Model.read(spark, data_dir).tables()
    tables["arrivals"] = read_input(spark, data_dir, "arrivals")
    return validation.check_columns(tables, strict)


_CELLS = " UNION ".join(
    f"""SELECT '{table}' AS table_name, *
        FROM (SELECT {id_column}::VARCHAR AS row_id, COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))"""
    for table, id_column in {**_ROW_IDS, "arrivals": "arrival_id"}.items()
)
CHECK_COLUMNS_SQL = f"""
    SELECT table_name, column_name, row_id,
           if(cell IS NULL, 'not_null', 'max_length') AS broken_rule,
           length(cell)::INT AS text_length
    FROM ({_CELLS})
    WHERE cell IS NULL
       OR length(cell) > CASE WHEN ends_with(column_name, '_name') THEN 100
                              WHEN column_name = 'station_id' THEN 10
                              WHEN column_name IN ('sensor_id', 'unit') THEN 4 END"""
