"""Read Parquet input tables with schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.schemas import TABLE_SCHEMAS, enforce_schema
from stationwise.sources.footers import read_file_schema


def read_input(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `<folder>/<table_name>.parquet` and validate it against the declared schema.

    A missing column raises an error instead of being read as nulls, which checks would not flag.
    """
    path = f"{folder}/{table_name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    files = df._jdf.inputFiles()
    file_schema = read_file_schema(spark, files[0]) if len(files) else ()
    if set(df.dtypes) <= {
        (field.name, field.dataType.simpleString()) for field in file_schema
    }:
        return df
    # Fall back to schema inference, which triggers a job but also discovers partition columns.
    return enforce_schema(spark.read.parquet(path), TABLE_SCHEMAS[table_name])
