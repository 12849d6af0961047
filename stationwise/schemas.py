"""Schema and key definitions for the library's input tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DIMENSIONS = ("departments", "zones", "municipalities", "stations", "sensors")
MODEL_TABLES = (*DIMENSIONS, "observations")

# A series is the sequence of readings from one sensor type at one station.
SERIES_KEY = ("station_id", "sensor_id")
SERIES_TIME_KEY = (*SERIES_KEY, "ts")
READING_COLUMNS = (*SERIES_TIME_KEY, "value", "unit")
NAMED_SERIES_COLUMNS = (*SERIES_KEY, "station_name", "municipality_name", "sensor_name")


class ForeignKey(NamedTuple):
    """A foreign key. `column` is the join key in both tables; `name_column` is in the parent table."""

    child: str
    column: str
    parent: str
    name_column: str


FOREIGN_KEYS = (
    ForeignKey("municipalities", "department_id", "departments", "department_name"),
    ForeignKey("municipalities", "zone_id", "zones", "zone_name"),
    ForeignKey("stations", "municipality_id", "municipalities", "municipality_name"),
    ForeignKey("observations", "station_id", "stations", "station_name"),
    ForeignKey("observations", "sensor_id", "sensors", "sensor_name"),
)

# A column has the same type and meaning in every table that contains it.
_COLUMN_DEFINITIONS = {
    "department_id": (LongType(), "Number of the department"),
    "department_name": (StringType(), "Name of the department"),
    "zone_id": (LongType(), "Number of the river basin"),
    "zone_name": (StringType(), "Name of the river basin"),
    "municipality_id": (LongType(), "Number of the municipality"),
    "municipality_name": (StringType(), "Name of the municipality"),
    "station_id": (StringType(), "Code of the station; leading zeros matter"),
    "station_name": (StringType(), "Name of the station; not unique"),
    "latitude": (DoubleType(), "Degrees north"),
    "longitude": (DoubleType(), "Degrees east"),
    "sensor_id": (StringType(), "Code of the sensor type; leading zeros matter"),
    "sensor_name": (StringType(), "Description of the sensor type"),
    "observation_id": (LongType(), "Number of the stored reading"),
    "ts": (TimestampNTZType(), "Wall-clock time of the measurement"),
    "ts_text": (StringType(), "Time of the measurement as the feed spells it"),
    "value": (DoubleType(), "Measured temperature"),
    "unit": (StringType(), "Unit of the measured temperature"),
    "arrival_id": (LongType(), "Number of the message; a redelivery repeats it"),
    "received_at": (TimestampNTZType(), "Wall-clock time at which the message came in"),
    "line_id": (LongType(), "Number of the line"),
    "line_text": (StringType(), "One line of a text file"),
    "file_name": (StringType(), "Name of the file"),
    "file_format": (StringType(), "csv or json"),
    "table_name": (StringType(), "Table whose rows the file holds"),
    "content": (StringType(), "Whole text of the file"),
    "doc_id": (StringType(), "Object id of the document, as 24 hex digits"),
    "write_id": (LongType(), "Number of the attempt to write a document"),
    "collection_name": (StringType(), "Collection the document belongs to"),
    "body": (StringType(), "The document as JSON text"),
}


def _build_schema(column_names: str) -> StructType:
    fields = []
    for name in column_names.split():
        data_type, comment = _COLUMN_DEFINITIONS[name]
        fields.append(StructField(name, data_type, metadata={"comment": comment}))
    return StructType(fields)


RAW_FEED_SCHEMA = _build_schema(
    "station_id sensor_id ts_text value station_name department_name municipality_name "
    "zone_name latitude longitude sensor_name unit"
)
ARRIVALS_SCHEMA = _build_schema(
    "arrival_id received_at station_id sensor_id ts value unit"
)

TABLE_SCHEMAS = {
    "departments": _build_schema("department_id department_name"),
    "zones": _build_schema("zone_id zone_name"),
    "municipalities": _build_schema(
        "municipality_id municipality_name department_id zone_id"
    ),
    "stations": _build_schema(
        "station_id station_name municipality_id latitude longitude"
    ),
    "sensors": _build_schema("sensor_id sensor_name"),
    "observations": _build_schema("observation_id station_id sensor_id ts value unit"),
    "raw_feed": RAW_FEED_SCHEMA,
    "arrivals": ARRIVALS_SCHEMA,
    "feed_lines": _build_schema("line_id file_name line_text"),
    "import_docs": _build_schema("doc_id collection_name body"),
    "store_docs": _build_schema("write_id collection_name body"),
    "export_files": _build_schema("file_name table_name file_format content"),
}


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order. Raise ValueError on a missing column or type mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'absent')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(
            "The table does not match its declared schema: " + "; ".join(mismatches)
        )
    return df.select(*schema.names)
