"""Migrate observation documents as typed columns to avoid shuffling their JSON bodies.

A document is *regular* if it has exactly the fields of an imported observation, in any order, and
its values satisfy the field constraints. Irregular documents and those with invalid foreign keys
need field-level error reporting, which `documents.migrate` provides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, length, lit, struct, when, year

from stationwise.functions.json_fields import STRING
from stationwise.functions.times import parse_iso_time
from stationwise.operators.documents import COLLECTIONS, METADATA
from stationwise.plans.joins import attach
from stationwise.plans.scratch import compute_once, materialize
from stationwise.schemas import FOREIGN_KEYS, READING_COLUMNS, SERIES_KEY

_MEASUREMENT_FIELDS = ("ts", "value", "unit")
_OBSERVATION_SCHEMA = "id string, station_id string, sensor_id string, ts string, value double, unit string"

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,18}+)?"
_MEMBER_PATTERN = (
    rf'{_WHITESPACE_PATTERN}"(?:(?:station_id|sensor_id|ts|unit|id)"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_STRING_PATTERN}'
    rf'|(?:value|id)"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}{_NUMBER_PATTERN}){_WHITESPACE_PATTERN}'
)
_REGULAR_DOCUMENT_PATTERN = rf"^{_WHITESPACE_PATTERN}\{{{_MEMBER_PATTERN}(?:,{_MEMBER_PATTERN}){{5}}\}}{_WHITESPACE_PATTERN}\z"


def split_valid(
    raw_docs: DataFrame, parent_lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the migrated regular observations with valid foreign keys, and the remaining raw documents.

    The migrated rows match the `valid_rows` from `documents.migrate` for the same `parent_lookup`.
    """
    parsed = materialize(_with_parsed_reading(raw_docs), compression="zstd")
    regular = parsed.filter("regular")
    series = materialize(
        _resolve_parents(regular.select("reading.*").select(*SERIES_KEY), parent_lookup)
    )

    valid_series = series.filter("sound").drop("sound")
    valid_readings = attach(
        regular.select("doc_id", "reading.*"), valid_series, SERIES_KEY
    )

    regular_docs = regular.select(
        struct(*raw_docs.columns).alias("document"), "reading.*"
    )
    invalid_fk_docs = attach(
        regular_docs, series.filter("NOT sound").select(*SERIES_KEY), SERIES_KEY, "semi"
    )
    irregular_docs = parsed.filter("NOT regular").select(*raw_docs.columns)
    remaining_docs = materialize(
        irregular_docs.union(invalid_fk_docs.select("document.*")), compression="zstd"
    )
    return (
        valid_readings.select("doc_id", *_MEASUREMENT_FIELDS, "parents.*"),
        remaining_docs,
    )


def _satisfies_constraints(record: Column, field_names: tuple[str, ...]) -> Column:
    """Check that the given typed observation fields are all non-null and within bounds."""
    is_valid = lit(True)
    for name in field_names:
        rule = COLLECTIONS["observations"][name]
        is_valid &= record[name].isNotNull()
        if rule.expects == "text":
            is_valid &= length(record[name]) >= rule.low
        elif rule.expects == "number":
            is_valid &= record[name].between(rule.low, rule.high)
        elif rule.expects == "time":
            is_valid &= year(record[name]).between(1, 9999)
    return is_valid


def _with_parsed_reading(raw_docs: DataFrame) -> DataFrame:
    """Add a `regular` flag and a parsed `reading` struct, which is only valid when the flag is true."""
    body, reading = col("body"), col("reading")
    matches_schema = (col("collection_name") == "observations") & body.rlike(
        _REGULAR_DOCUMENT_PATTERN
    )
    parsed = compute_once(
        raw_docs, "reading", when(matches_schema, from_json(body, _OBSERVATION_SCHEMA))
    )
    # Adding zero normalizes -0.0 to 0.0, because document decimals have no signed zero.
    converted = {"ts": parse_iso_time(reading["ts"]), "value": reading["value"] + 0.0}
    typed_reading = struct(
        *(converted.get(name, reading[name]).alias(name) for name in READING_COLUMNS)
    )
    has_ids = reading["id"].isNotNull() & col("doc_id").isNotNull()
    typed_docs = compute_once(parsed, "reading", when(has_ids, typed_reading))
    return typed_docs.withColumn(
        "regular", _satisfies_constraints(col("reading"), READING_COLUMNS)
    )


def _resolve_parents(series_keys: DataFrame, parent_lookup: DataFrame) -> DataFrame:
    """Return one row per series with its new parent ids and names (`parents`) and validity (`sound`)."""
    series = materialize(series_keys.distinct())
    parent_fields = {}
    for fk in (fk for fk in FOREIGN_KEYS if fk.child == "observations"):
        lookup = parent_lookup.filter(
            (col("parent") == fk.parent) & (col("ref_kind") == STRING)
        )
        parent = struct("parent_id", "parent_name").alias(fk.parent)
        lookup = lookup.select(col("old_ref").alias(fk.column), parent)
        series = attach(series, lookup, [fk.column], "left", costly=True)
        parent_fields[fk.column] = col(fk.parent)["parent_id"]
        parent_fields[fk.name_column] = col(fk.parent)["parent_name"]
    parents = struct(*(parent_fields[name].alias(name) for name in METADATA))
    resolved = series.select(*SERIES_KEY, parents.alias("parents"))
    return resolved.withColumn(
        "sound", _satisfies_constraints(col("parents"), METADATA)
    )
