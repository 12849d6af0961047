"""The relational model: five dimension tables and one fact table of observations."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stationwise.plans.joins import attach
from stationwise.schemas import MODEL_TABLES
from stationwise.settings import Period
from stationwise.sources.inputs import read_input


def _table_property(name: str) -> property:
    return property(lambda model: model.table(name))


class Model:
    """Six lazily loaded tables, each with its first column as the primary key.

    A municipality references a department and a zone (a river basin), a station references a
    municipality, and an observation references a station and a sensor type. Foreign keys are not
    enforced: a station, sensor or location is *known* when its id exists in its dimension table,
    and a station is *placed* when its municipality is known.
    """

    departments = _table_property("departments")
    zones = _table_property("zones")
    municipalities = _table_property("municipalities")
    stations = _table_property("stations")
    sensors = _table_property("sensors")
    observations = _table_property("observations")

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = cache(load_table)

    @classmethod
    def of(cls, **tables: DataFrame) -> Model:
        """Build a model from DataFrames. Tables that no operator uses may be omitted."""
        return cls(tables.__getitem__)

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> Model:
        """Build a model that reads each table from `<input_dir>/<table>.parquet`."""
        return cls(lambda name: read_input(spark, input_dir, name))

    @property
    def spark(self) -> SparkSession:
        return self.observations.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return all tables by name, with parent tables before child tables."""
        return {name: self.table(name) for name in MODEL_TABLES}

    def replace(self, **tables: DataFrame) -> Model:
        return Model(lambda name: tables[name] if name in tables else self.table(name))

    def during(self, period: Period) -> Model:
        """Return a copy of the model with its observations filtered to `period`."""
        return self.replace(observations=period.select(self.observations))

    def placed_stations(self, *columns: str) -> DataFrame:
        """Inner join stations to municipalities and select `station_id` and `columns` from either."""
        joined = attach(self.stations, self.municipalities, ["municipality_id"])
        return joined.select("station_id", *columns)

    def name_stations(self, summary: DataFrame) -> DataFrame:
        """Add station and municipality names to a summary with a few rows per station.

        Rows with an unknown station or municipality are dropped.
        """
        return summary.join(
            self.placed_stations("station_name", "municipality_name"), "station_id"
        )

    def name_series(self, summary: DataFrame) -> DataFrame:
        """Apply `name_stations` and add the sensor name, dropping rows with an unknown sensor."""
        return attach(
            self.name_stations(summary), self.sensors, ["sensor_id"], costly=True
        )

    def name_findings(self, findings: DataFrame) -> DataFrame:
        """Add the same names as `name_series` to data with any number of rows per station."""
        stations = self.placed_stations("station_name", "municipality_name")
        joined = attach(findings, stations, ["station_id"], costly=True)
        return attach(joined, self.sensors, ["sensor_id"], costly=True)

    def mark_known(self, df: DataFrame, costly: bool = False) -> DataFrame:
        """Add the `known_station` and `known_sensor` flags; `costly` is passed to `attach`."""
        for dimension, entity in ((self.sensors, "sensor"), (self.stations, "station")):
            join_key = f"{entity}_id"
            flag_col = f"known_{entity}"
            known_ids = dimension.selectExpr(join_key, f"true AS {flag_col}")
            df = attach(df, known_ids, [join_key], "left", costly).fillna(
                False, flag_col
            )
        return df
