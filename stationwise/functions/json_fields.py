"""Parse JSON documents while preserving the original type of each field.

Reading with a schema coerces `5` to `"5"` and hides the type mismatch. These functions use Spark's
variant type instead and represent each top-level field by its `kind` and its `text`.

Spark's parser rejects some valid JSON: duplicate keys, and very long or deeply nested values.
Rejected input falls back to Python's parser, which keeps the last value of a duplicate key.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    transform_values,
    try_variant_get,
    when,
    xxhash64,
)

from stationwise.plans.scratch import compute_once

STRING = "string"
INTEGER = "integer"
FRACTION = "fraction"
OBJECT_ID = "object_id"
DATE = "date"
OTHER = "other"

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The variant types of {"$oid": "..."} and {"$date": "..."}.
_OBJECT_ID_TYPE = "OBJECT<`$oid`: STRING>"
_DATE_TYPE = "OBJECT<`$date`: STRING>"
# Integers too large for a bigint are parsed as decimals with scale 0.
_INTEGER_TYPE = r"^(?:BIGINT|DECIMAL\((?:19|[23]\d),0\))"
_OBJECTS = "array<map<string, struct<kind: string, text: string>>>"


def with_json_fields(df: DataFrame, text: Column, source_name: Column) -> DataFrame:
    """Parse `text` into a `fields` column, which is null unless `text` is a single JSON object.

    `source_name` identifies the input in error messages.
    """
    parsed_df = compute_once(df, "fields", extract_fields(parse_json_strict(text)))
    rejected_text = when(col("fields").isNull(), text)
    fallback_fields = get(_reparse_json(rejected_text, source_name, is_array=False), 0)
    return compute_once(parsed_df, "fields", coalesce("fields", fallback_fields))


def with_json_objects(df: DataFrame, text: Column, source_name: Column) -> DataFrame:
    """Parse a JSON array into `items` (variants), or `objects` (field maps) if Spark rejects it.

    Both columns are null unless `text` is a single JSON array of objects.
    """
    parsed_df = compute_once(df, "items", parse_json_strict(text, "array<variant>"))
    rejected_text = when(col("items").isNull(), text)
    parsed_df = compute_once(
        parsed_df, "objects", _reparse_json(rejected_text, source_name, is_array=True)
    )
    all_objects = forall(
        "items", lambda item: item.try_cast("map<string,variant>").isNotNull()
    )
    return compute_once(parsed_df, "items", when(all_objects, col("items")))


def explode_objects(arrays_df: DataFrame) -> DataFrame:
    """Explode the output of `with_json_objects` into one row of `fields` per object.

    Inferring field types is expensive, so array items are first repartitioned across all cores.
    """
    items_df = arrays_df.withColumn("fields", explode("items")).drop("items", "objects")
    items_df = items_df.repartition(
        arrays_df.sparkSession.sparkContext.defaultParallelism
    )
    fallback_df = arrays_df.withColumn("fields", explode("objects")).drop(
        "items", "objects"
    )
    return compute_once(items_df, "fields", extract_fields(col("fields"))).unionByName(
        fallback_df
    )


def parse_json_strict(text: Column, schema: str = "variant") -> Column:
    """Parse `text` as a variant or variant array; return null unless it is exactly one such value.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own checksum as the second element, which must also be parsed.
    """
    checksum = xxhash64(text)
    wrapped = concat(lit("[["), text, lit(",["), checksum, lit("]]]"))

    def unwrap_if_valid(items: Column) -> Column:
        checksum_matches = get(items, 1).try_cast("array<long>") == array(checksum)
        return when((size(items) == 2) & checksum_matches, items[0])

    pairs = from_json(wrapped, f"array<array<{schema}>>", _STANDARD_JSON)
    return get(transform(pairs, unwrap_if_valid), 0)


def _reparse_json(text: Column, source_name: Column, is_array: bool) -> Column:
    """Parse a JSON object or array of objects into an array of field maps with Python's parser."""
    wrapper_kinds = {"$oid": OBJECT_ID, "$date": DATE}

    # These helpers are nested so that executors need Arrow but not this package.
    def to_field(value: object) -> tuple[str, str | None]:
        if isinstance(value, dict) and len(value) == 1:
            [(key, inner)] = value.items()
            if key in wrapper_kinds and isinstance(inner, str):
                return wrapper_kinds[key], sanitize_utf8(inner)
        if isinstance(value, str):
            return STRING, sanitize_utf8(value)
        return value if isinstance(value, tuple) else (OTHER, None)

    def sanitize_utf8(string: str) -> str:
        return string.encode(errors="replace").decode()

    def parse_objects(payload: bytes, source_name: str) -> list[dict] | None:
        try:
            value = json.loads(
                payload.decode(),
                parse_int=lambda digits: (INTEGER, digits.replace("-0", "0")),
                parse_float=lambda digits: (FRACTION, digits),
                # NaN and Infinity are not valid JSON; `int` rejects them with a ValueError.
                parse_constant=int,
            )
        except ValueError:
            return None
        except RecursionError:
            raise RecursionError(
                f"The JSON of {source_name} is nested too deeply to be read"
            ) from None
        items = value if is_array else [value]
        if not isinstance(items, list) or not all(
            isinstance(item, dict) for item in items
        ):
            return None
        return [
            {sanitize_utf8(key): to_field(item[key]) for key in item} for item in items
        ]

    def parse_batch(payloads: pa.Array, source_names: pa.Array) -> pa.Array:
        field_type = pa.struct([("kind", pa.string()), ("text", pa.string())])
        results = [None] * len(payloads)
        for index in payloads.is_valid().to_numpy(zero_copy_only=False).nonzero()[0]:
            results[index] = parse_objects(
                payloads[index].as_py(), source_names[index].as_py()
            )
        return pa.array(results, pa.list_(pa.map_(pa.string(), field_type)))

    return arrow_udf(parse_batch, _OBJECTS)(text.cast("binary"), source_name)


def extract_fields(document: Column) -> Column:
    """Return a map of field name to `(kind, text)`, or null if the variant is not a JSON object."""
    fields = document.try_cast("map<string,variant>")
    typed_fields = transform_values(
        fields,
        lambda _, value: struct(
            schema_of_variant(value).alias("type"), value.alias("value")
        ),
    )
    return transform_values(
        typed_fields, lambda _, field: _variant_to_field(field["type"], field["value"])
    )


def _variant_to_field(variant_type: Column, value: Column) -> Column:
    text = value.try_cast("string")
    object_id, date = (
        try_variant_get(value, f"$.${key}", "string") for key in ("oid", "date")
    )
    return (
        when(variant_type == "STRING", make_field(STRING, text))
        .when(variant_type == _OBJECT_ID_TYPE, make_field(OBJECT_ID, object_id))
        .when(variant_type == _DATE_TYPE, make_field(DATE, date))
        .when(variant_type.rlike(_INTEGER_TYPE), make_field(INTEGER, text))
        .when(variant_type.rlike("^(?:DECIMAL|DOUBLE)"), make_field(FRACTION, text))
        .otherwise(make_field(OTHER, text))
    )


def make_field(kind: str, text: Column) -> Column:
    return struct(lit(kind).alias("kind"), text.alias("text"))


def get_text_if_kind(field: Column, *kinds: str) -> Column:
    """Return the field's text if its kind is in `kinds`, otherwise null."""
    return when(field["kind"].isin(*kinds), field["text"])


def get_numeric_value(field: Column) -> Column:
    """Return the field as a double if it is a JSON number, otherwise null."""
    return get_text_if_kind(field, INTEGER, FRACTION).try_cast("double")
