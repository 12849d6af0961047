"""Parse dimension tables exported by other systems as semicolon-delimited CSV or JSON arrays.

`files_df` has one row per file, with `file_name`, `table_name`, `file_format` and `content`.
`lines_df` has one row per CSV line, with `file_name`, `table_name`, `line_number` and `line_text`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
)
from pyspark.sql.types import StringType, StructType

from stationwise.functions import json_fields
from stationwise.functions.csv_lines import (
    BYTE_ORDER_MARK,
    is_well_formed,
    parse_csv_line,
)
from stationwise.functions.json_fields import (
    INTEGER,
    OBJECT_ID,
    STRING,
    get_numeric_value,
    get_text_if_kind,
)
from stationwise.plans.scratch import materialize
from stationwise.schemas import DIMENSIONS, TABLE_SCHEMAS


def _file_metadata_columns() -> list[Column]:
    file_name = col("_metadata.file_name")
    return [
        file_name.alias("file_name"),
        regexp_extract(file_name, "^[a-z]*", 0).alias("table_name"),
        lower(substring_index(file_name, ".", -1)).alias("file_format"),
    ]


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file at `path`, inferring table and format from names like `stations_07.csv`."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.select(*_file_metadata_columns(), col("value").alias("content"))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from the CSV files at `path`, using splits to support files of any size."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        *_file_metadata_columns(),
        "_metadata.file_path",
        "_metadata.file_block_start",
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    # Generated IDs are consecutive within a split, so one offset per split maps them to line numbers.
    lines_df = lines_df.filter("file_format = 'csv'").withColumn(
        "place", monotonically_increasing_id()
    )
    lines_df = materialize(lines_df)
    split_key = ["file_path", "file_block_start"]
    splits_df = lines_df.groupBy(*split_key).agg(
        F.max("place").alias("last"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = materialize(
        splits_df.select(*split_key, (cumulative_lines - col("last")).alias("shift"))
    )
    return lines_df.join(offsets_df, split_key).selectExpr(
        "file_name", "table_name", "place + shift AS line_number", "line_text"
    )


def extract_csv_lines(files_df: DataFrame) -> DataFrame:
    """Explode the CSV files in `files_df` into numbered lines."""
    exploded_lines = posexplode(split("content", r"\r?\n")).alias(
        "position", "line_text"
    )
    return (
        files_df.filter("file_format = 'csv'")
        .select("file_name", "table_name", exploded_lines)
        .selectExpr(
            "file_name", "table_name", "position + 1L AS line_number", "line_text"
        )
    )


def get_csv_schema(table: str) -> StructType:
    """Derive the CSV schema for `table` from the model, with a string ID to preserve leading zeros."""
    base_schema = (
        StructType().add("record_id", StringType()).add("record_name", StringType())
    )
    return StructType([*base_schema, *TABLE_SCHEMAS[table].fields[2:]])


def _validate_csv_lines(lines_df: DataFrame, table: str) -> DataFrame:
    """Add a `good` validity flag to the CSV lines of `table`, skipping headers and empty lines."""
    return (
        lines_df.filter(col("table_name") == table)
        .filter("line_number > 1 AND line_text != ''")
        .withColumn(
            "good", is_well_formed(col("line_text"), get_csv_schema(table), ";")
        )
    )


def parse_csv_records(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse each well-formed CSV line of `table` into a record."""
    schema = get_csv_schema(table)
    fields = inline(array(parse_csv_line(col("line_text"), schema, ";")))
    valid_df = _validate_csv_lines(lines_df, table).filter("good")
    return valid_df.select("*", fields).select("file_name", "table_name", *schema.names)


def find_malformed_csv_lines(lines_df: DataFrame) -> DataFrame:
    """Return the malformed CSV lines of all dimension tables, with their `line_number`."""
    validated_df = reduce(
        DataFrame.union, (_validate_csv_lines(lines_df, table) for table in DIMENSIONS)
    )
    return validated_df.filter("NOT good").drop("good")


def parse_json_arrays(files_df: DataFrame) -> DataFrame:
    """Parse each JSON file into `items` or `objects`; both are null unless it is one array of objects."""
    json_text = regexp_replace("content", f"^{BYTE_ORDER_MARK}", "")
    parsed_df = json_fields.with_json_objects(
        files_df.filter("file_format = 'json'"), json_text, col("file_name")
    )
    return parsed_df.select("file_name", "table_name", "items", "objects")


def extract_json_records(arrays_df: DataFrame) -> DataFrame:
    """Explode `parse_json_arrays` output to one row per object. IDs may be plain values or ObjectIds."""
    fields = col("fields")
    id_fields = {
        "doc_id": "_id",
        "legacy_id": "id",
        "department_ref": "department_id",
        "zone_ref": "zone_id",
        "municipality_ref": "municipality_id",
    }
    doc_id, legacy_id, *foreign_keys = (
        get_text_if_kind(fields[name], OBJECT_ID, STRING, INTEGER).alias(column)
        for column, name in id_fields.items()
    )
    objects_df = json_fields.explode_objects(arrays_df)
    return objects_df.select(
        "file_name",
        "table_name",
        doc_id,
        legacy_id,
        get_text_if_kind(fields["name"], STRING).alias("record_name"),
        *foreign_keys,
        *(
            get_numeric_value(fields[name]).alias(name)
            for name in ("latitude", "longitude")
        ),
    )


def find_malformed_json_files(arrays_df: DataFrame) -> DataFrame:
    """Find files in `parse_json_arrays` output that are truncated or not a single array of objects."""
    return arrays_df.filter("items IS NULL AND objects IS NULL").select(
        "file_name", "table_name"
    )
