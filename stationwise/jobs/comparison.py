"""Load the same readings into all three data models and report how many each model excludes."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    get_json_object,
    lit,
    sha2,
    struct,
    substring,
)

from stationwise.functions.rounding import round_half_away
from stationwise.functions.times import month_of
from stationwise.jobs.migration import migrate_documents
from stationwise.jobs.store import build_store
from stationwise.model import Model
from stationwise.operators.documents import flatten_measurements
from stationwise.plans.together import run_concurrently
from stationwise.schemas import DIMENSIONS, MODEL_TABLES
from stationwise.sources.outputs import FileFormat, save
from stationwise.sources.text_formats import with_gzip

MODELS = ("relational", "timeseries", "documents")
_STATION_MONTH_KEY = ["station_id", "obs_month"]

# Document timestamps have millisecond precision.
_DOCUMENT_JSON = with_gzip(
    FileFormat("json", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS"})
)


def compare_models(model: Model, folder: str, cutoff: datetime) -> DataFrame:
    """Return statistics and the excluded reading count (`left_out`) per model, station and month.

    Writes the weekly `store` of the readings before `cutoff`, the tables as `json`, the `documents`
    migrated from those files, and the `comparison`. Store and documents each have a quarantine.
    """
    store, documents = run_concurrently(
        model.spark,
        lambda: build_store(model, f"{folder}/store", cutoff),
        lambda: migrate_documents(
            _convert_to_documents(model, f"{folder}/json"), f"{folder}/documents"
        ),
    )
    station_lookup = model.stations.select(
        _document_id("stations", col("station_id")), "station_id"
    )
    doc_stats = _aggregate_by_station_month(
        flatten_measurements(documents["measurements"])
    )
    doc_stats = (
        doc_stats.withColumnRenamed("station_id", "doc_id")
        .join(station_lookup, "doc_id")
        .drop("doc_id")
    )
    model_stats = (
        _aggregate_by_station_month(model.observations),
        _aggregate_by_station_month(store.read()),
        doc_stats,
    )
    renamed_stats = (
        df.withColumnRenamed("figures", name) for name, df in zip(MODELS, model_stats)
    )
    wide_df = reduce(
        lambda acc, df: acc.join(df, _STATION_MONTH_KEY, "left"), renamed_stats
    )
    wide_df = wide_df.withColumn("given", col("relational.readings"))
    long_df = wide_df.unpivot(
        [*_STATION_MONTH_KEY, "given"], MODELS, "model_name", "own"
    )
    reading_count = coalesce("own.readings", lit(0))
    comparison = long_df.select(
        *("model_name", "station_id", "obs_month"),
        reading_count.alias("readings"),
        (col("given") - reading_count).alias("left_out"),
        *("own.min_value", "own.max_value", "own.mean_value"),
    )
    return save(comparison, f"{folder}/comparison")


def _aggregate_by_station_month(readings: DataFrame) -> DataFrame:
    stats = struct(
        count("*").alias("readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        round_half_away(avg("value"), 2).alias("mean_value"),
    ).alias("figures")
    return (
        readings.withColumn("obs_month", month_of())
        .groupBy(*_STATION_MONTH_KEY)
        .agg(stats)
    )


def _document_id(table: str, row_id: Column) -> Column:
    """Derive a deterministic object id by hashing the table name and row id."""
    return substring(sha2(concat(lit(f"{table}/"), row_id), 256), 1, 24).alias("doc_id")


def _convert_to_documents(model: Model, folder: str) -> DataFrame:
    """Export the tables as gzipped JSON lines, and import each line as a document."""

    def round_trip_json(table: str) -> DataFrame:
        df = model.table(table)
        generic_columns = ("id", "name") if table in DIMENSIONS else ("id",)
        save(
            df.toDF(*generic_columns, *df.columns[len(generic_columns) :]),
            f"{folder}/{table}",
            _DOCUMENT_JSON,
        )
        return model.spark.read.text(f"{folder}/{table}").select(
            _document_id(table, get_json_object("value", "$.id")),
            lit(table).alias("collection_name"),
            col("value").alias("body"),
        )

    tables = run_concurrently(
        model.spark, *(partial(round_trip_json, table) for table in MODEL_TABLES)
    )
    return reduce(DataFrame.union, tables)
