"""Parse individual CSV lines with stricter validation than Spark's reader.

Parsing uses `from_csv`, which tolerates stray quotes and accepts `NaN` or `1d` as numbers, so
`is_well_formed` first validates the line against a regex built from the schema.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    forall,
    from_csv,
    lit,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StructType

BYTE_ORDER_MARK = "\ufeff"
# Embedded quotes are doubled. Without the second option, a NUL next to a quote would be lost.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

_NUMBERS = {
    LongType(): r"[+-]?\d++",
    DoubleType(): r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
}
# Fast path: these numbers are too short to overflow, so the line can be validated without parsing.
_SHORT_NUMBERS = {LongType(): r"-?\d{1,18}+", DoubleType(): r"-?\d{1,18}+(?:\.\d++)?"}
_CORRUPT_RECORD_COLUMN = "_unread"
# `from_csv` treats the non-character U+FFFF as end of line, so it is escaped before parsing.
_END_SENTINEL = "\uffff"
_ESCAPE_SEQUENCES = (("%", "%0"), (_END_SENTINEL, "%1"))


def is_well_formed(line: Column, schema: StructType, separator: str) -> Column:
    """Check for balanced quotes, the expected field count and valid or empty numeric fields."""
    # Possessive quantifiers keep matching linear-time on very long malformed lines.
    text_pattern = rf'(?:"(?:[^"]++|"")*+"|[^"{re.escape(separator)}]*+)'

    def matches_schema(numeric_patterns: Mapping[DataType, str]) -> Column:
        patterns = (numeric_patterns.get(field.dataType) for field in schema)
        field_patterns = (
            rf'(?:"(?:{pattern})?"|(?:{pattern})?)' if pattern else text_pattern
            for pattern in patterns
        )
        return line.rlike(rf"^{re.escape(separator).join(field_patterns)}\z")

    numbers_valid = _numeric_fields_valid(
        parse_csv_line(line, schema, separator), schema
    )
    return matches_schema(_SHORT_NUMBERS) | (matches_schema(_NUMBERS) & numbers_valid)


def parse_csv_line(line: Column, schema: StructType, separator: str) -> Column:
    """Parse a CSV line into a struct. Empty fields become null and text is preserved as is."""
    ddl_fields = [f"{field.name} {field.dataType.simpleString()}" for field in schema]
    options = {
        "sep": separator,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
        **DOUBLED_QUOTES,
    }

    def parse(text: Column) -> Column:
        return from_csv(
            text, ", ".join([*ddl_fields, f"{_CORRUPT_RECORD_COLUMN} string"]), options
        )

    def unescape_fields(record: Column) -> Column:
        replacements = [(escaped, raw) for raw, escaped in reversed(_ESCAPE_SEQUENCES)]
        values = {
            name: record[name] for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        }
        for field in schema:
            if field.dataType not in _NUMBERS:
                values[field.name] = _apply_replacements(
                    values[field.name], replacements
                )
        return struct(*(value.alias(name) for name, value in values.items()))

    parsed_with_escaping = transform(
        array(parse(_apply_replacements(line, _ESCAPE_SEQUENCES))), unescape_fields
    )[0]
    return when(line.contains(_END_SENTINEL), parsed_with_escaping).otherwise(
        parse(line)
    )


def _apply_replacements(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _numeric_fields_valid(parsed: Column, schema: StructType) -> Column:
    def is_valid_record(record: Column) -> Column:
        is_valid = record[_CORRUPT_RECORD_COLUMN].isNull()
        for field in schema:
            if field.dataType == DoubleType():
                is_valid &= ~F.abs(record[field.name]).eqNullSafe(float("inf"))
        return is_valid

    return forall(array(parsed), is_valid_record)
