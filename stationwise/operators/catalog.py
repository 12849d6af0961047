"""Station and sensor catalogs, location views and geographic summaries."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from stationwise.functions.aggregates import total
from stationwise.model import Model
from stationwise.plans.joins import attach
from stationwise.plans.ranking import assign_sequential_ids
from stationwise.schemas import FOREIGN_KEYS, MODEL_TABLES

_LOCATION_COLUMNS = (
    "station_id",
    "station_name",
    "municipality_id",
    "municipality_name",
    "zone_id",
    "zone_name",
    "department_id",
    "department_name",
)


def table_counts(model: Model, tables: Sequence[str] = MODEL_TABLES) -> DataFrame:
    """Return the row count of each table in `tables`."""
    counts = (
        model.table(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in tables
    )
    return reduce(DataFrame.union, counts)


def geographic_distribution(model: Model) -> DataFrame:
    """Count municipalities and stations per department and zone.

    A department's unknown zones are grouped into one row with a null zone. A department without
    municipalities gets a null-zone row with zero counts.
    """
    station_counts = model.stations.groupBy("municipality_id").count()
    zone_counts = (
        model.municipalities.join(station_counts, "municipality_id", "left")
        .groupBy("department_id", col("zone_id").alias("stated_zone"))
        .agg(count("*").alias("municipalities"), F.sum("count").alias("stations"))
        .join(model.zones, col("stated_zone") == col("zone_id"), "left")
    )
    return (
        model.departments.join(zone_counts, "department_id", "left")
        .groupBy("department_id", "zone_id", "department_name", "zone_name")
        .agg(
            total("municipalities").alias("municipalities"),
            total("stations").alias("stations"),
        )
    )


def geographic_totals(distribution: DataFrame) -> DataFrame:
    """Aggregate `geographic_distribution` output into one row of totals."""
    return distribution.agg(
        count_distinct("department_id").alias("departments"),
        count_distinct("zone_id").alias("zones"),
        total("municipalities").alias("municipalities"),
        total("stations").alias("stations"),
    )


def station_catalog(model: Model) -> DataFrame:
    """List stations sorted by department, municipality and station name. Zones are ignored."""
    municipalities = attach(model.municipalities, model.departments, ["department_id"])
    name_cols = ("department_name", "municipality_name", "station_name")
    catalog = attach(model.stations, municipalities, ["municipality_id"]).orderBy(
        *name_cols, "station_id"
    )
    return catalog.select("station_id", *name_cols, "latitude", "longitude")


def sensor_catalog(model: Model) -> DataFrame:
    """List sensor types with their `ranking` by name, then by id."""
    ranked = assign_sequential_ids(
        model.sensors, "ranking", ["sensor_name", "sensor_id"]
    )
    return ranked.select("sensor_id", "sensor_name", col("ranking").cast("int"))


def station_locations(
    model: Model, join_fn: Callable[..., DataFrame] = attach
) -> DataFrame:
    """Return the stations with a known municipality, zone and department, with their coordinates."""
    municipalities = join_fn(model.municipalities, model.zones, ["zone_id"])
    municipalities = join_fn(municipalities, model.departments, ["department_id"])
    locations = join_fn(model.stations, municipalities, ["municipality_id"])
    return locations.select(*_LOCATION_COLUMNS, "latitude", "longitude")


def observation_locations(
    model: Model, join_fn: Callable[..., DataFrame] = attach
) -> DataFrame:
    """Return the location of each observation whose station is in `station_locations`."""
    observations = model.observations.select("observation_id", "station_id")
    locations = station_locations(model, join_fn).select(*_LOCATION_COLUMNS)
    return join_fn(observations, locations, ["station_id"]).select(
        "observation_id", *_LOCATION_COLUMNS
    )


def with_parent_names(model: Model) -> Model:
    """Denormalize the model by adding the parent's name after each foreign key, or null if unmatched."""
    tables = model.tables()
    for fk in FOREIGN_KEYS:
        columns = list(tables[fk.child].columns)
        columns.insert(columns.index(fk.column) + 1, fk.name_column)
        parent = model.table(fk.parent).select(fk.column, fk.name_column)
        joined = attach(tables[fk.child], parent, [fk.column], "left")
        tables[fk.child] = joined.select(*columns)
    return Model.of(**tables)


def register_views(model: Model, prefix: str = "model_") -> None:
    """Register the six tables and the two location views as temporary SQL views.

    The views use plain joins that Spark plans at query time, so nothing is read until one is used.
    """
    views = model.tables() | {
        "station_locations": station_locations(model, DataFrame.join),
        "observation_locations": observation_locations(model, DataFrame.join),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
