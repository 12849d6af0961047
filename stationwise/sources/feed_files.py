"""Read and parse the raw feed: CSV files with one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, when

from stationwise.functions.csv_lines import (
    BYTE_ORDER_MARK,
    is_well_formed,
    parse_csv_line,
)
from stationwise.schemas import RAW_FEED_SCHEMA

_LINE_COLUMNS = ("_metadata.file_name", "value AS line_text")
# Feed files are concatenated, so a header can appear on any line.
_BLANK_OR_HEADER_PATTERN = (
    rf'^{BYTE_ORDER_MARK}?(?:\s*+\z|(?:station_id|"station_id")(?:,|\z))'
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at `path` into one row per line, with `file_name` and `line_text`."""
    return spark.read.text(path).selectExpr(*_LINE_COLUMNS)


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files arriving at `path`, with the same schema as `read_lines`."""
    return spark.readStream.text(path).selectExpr(*_LINE_COLUMNS)


def classify_line() -> Column:
    """Classify a line as `skipped` (blank or header), `good` (well formed) or `malformed`."""
    line = col("line_text")
    skipped = when(line.rlike(_BLANK_OR_HEADER_PATTERN), "skipped")
    return skipped.when(is_well_formed(line, RAW_FEED_SCHEMA, ","), "good").otherwise(
        "malformed"
    )


def parse_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into the twelve columns of `RAW_FEED_SCHEMA`."""
    fields = inline(array(parse_csv_line(col("line_text"), RAW_FEED_SCHEMA, ",")))
    return (
        lines_df.filter(classify_line() == "good")
        .select(fields)
        .select(*RAW_FEED_SCHEMA.names)
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(classify_line() == "malformed")


def count_lines_by_file(lines_df: DataFrame) -> DataFrame:
    """Count the total, good, skipped and malformed lines in each file."""
    statuses = ("good", "skipped", "malformed")
    return (
        lines_df.withColumn("status", classify_line())
        .groupBy("file_name")
        .agg(
            count("*").alias("lines"),
            *(
                count_if(col("status") == status).alias(f"{status}_lines")
                for status in statuses
            ),
        )
    )
