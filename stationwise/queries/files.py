"""Queries that import and export text files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stationwise.jobs import imports
from stationwise.jobs.export import export_model
from stationwise.model import Model
from stationwise.plans.scratch import create_scratch_folder
from stationwise.plans.sizes import repartition_if_single_split
from stationwise.queries.catalog import NAMED_OBSERVATIONS_SQL
from stationwise.sources import dimension_files, feed_files
from stationwise.sources.inputs import read_input
from stationwise.sources.text_formats import TEXT_FORMATS


def feed_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the valid lines of the feed's CSV files and quarantine the malformed ones."""
    lines_df = read_input(spark, data_dir, "feed_lines")
    return imports.import_feed(lines_df, create_scratch_folder(spark, "feed"))


def feed_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, skipped and malformed lines in each feed CSV file."""
    return feed_files.count_lines_by_file(read_input(spark, data_dir, "feed_lines"))


def dimension_csv_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the five dimensions from semicolon-delimited CSV files and return all records."""
    lines_df = dimension_files.extract_csv_lines(
        repartition_if_single_split(read_input(spark, data_dir, "export_files"))
    )
    return imports.import_dimension_csv(
        lines_df, create_scratch_folder(spark, "dimensions")
    )


def json_array_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the dimensions from JSON array files and return all records."""
    files_df = read_input(spark, data_dir, "export_files")
    return imports.import_json_arrays(
        files_df, create_scratch_folder(spark, "dimensions")
    )


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model as JSON and CSV, and return the observations read back from both."""
    exports = export_model(
        Model.read(spark, data_dir), create_scratch_folder(spark, "export")
    )
    round_trip_dfs = (
        exports[file_format, "observations"].select(
            lit(file_format).alias("file_format"), "*"
        )
        for file_format in TEXT_FORMATS
    )
    return reduce(DataFrame.union, round_trip_dfs)


MODEL_EXPORT_SQL = f"""
    SELECT unnest(['json', 'csv']) AS file_format, * FROM ({NAMED_OBSERVATIONS_SQL})"""
