"""Schema validation, reference resolution and time-series layout for the document model.

These functions operate on *parsed* documents, whose `fields` column maps each top-level field to
its kind and text. `fields` is null if the body is not a JSON object.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_union,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    get,
    inline,
    length,
    lit,
    map_concat,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from stationwise.functions import json_fields
from stationwise.functions.json_fields import (
    DATE,
    INTEGER,
    OBJECT_ID,
    STRING,
    get_numeric_value,
    get_text_if_kind,
)
from stationwise.functions.rounding import round_half_even
from stationwise.functions.times import (
    format_zulu_time,
    parse_iso_time,
    parse_zulu_time,
)
from stationwise.operators.validation import enforce_constraints
from stationwise.plans.joins import attach
from stationwise.plans.scratch import compute_once
from stationwise.plans.sizes import repartition_if_single_split
from stationwise.schemas import DIMENSIONS, FOREIGN_KEYS
from stationwise.settings import Period


@dataclass(frozen=True)
class FieldRule:
    """A field's expected type and inclusive bounds. For text, `low` is the minimum length."""

    expects: str
    low: float | None = None
    high: float | None = None


_ID = FieldRule("object_id")
_LINK = FieldRule("link")
_NAME = FieldRule("text", 3)

# The schema of each collection. All fields are required and extra fields are not allowed.
COLLECTIONS = {
    "departments": {"_id": _ID, "name": _NAME},
    "zones": {"_id": _ID, "name": _NAME},
    "sensors": {"_id": _ID, "name": _NAME},
    "municipalities": {
        "_id": _ID,
        "name": _NAME,
        "department_id": _LINK,
        "department_name": _NAME,
        "zone_id": _LINK,
        "zone_name": _NAME,
    },
    "stations": {
        "_id": _ID,
        "name": _NAME,
        "latitude": FieldRule("number", -90, 90),
        "longitude": FieldRule("number", -180, 180),
        "municipality_id": _LINK,
        "municipality_name": _NAME,
    },
    "observations": {
        "_id": _ID,
        "ts": FieldRule("time"),
        "value": FieldRule("number", -100, 200),
        "unit": FieldRule("text", 2),
        "station_id": _LINK,
        "station_name": _NAME,
        "sensor_id": _LINK,
        "sensor_name": _NAME,
    },
}
METADATA = ("station_id", "station_name", "sensor_id", "sensor_name")

_LINKS_OF = {
    name: [link for link in FOREIGN_KEYS if link.child == name] for name in COLLECTIONS
}
# Field kind for ids assigned by the migration. These are exempt from format validation.
_ASSIGNED_ID = "assigned_id"
_PARENT_KEY = ("parent", "ref_kind", "old_ref")


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document's JSON `body` into a `fields` column."""
    return json_fields.with_json_fields(
        repartition_if_single_split(documents), col("body"), col(documents.columns[0])
    )


def _lookup_by_collection(table: Mapping[str, list], item_type: str) -> Column:
    """Return the list in `table` for the document's collection, or null if there is none."""
    lookup = from_json(lit(json.dumps(table)), f"map<string,array<{item_type}>>")
    return lookup[col("collection_name")]


def _check_field_rule(field: Column, rule: Column) -> Column:
    """Return the violation type for a required field, or null if the field is valid."""
    expected_type = rule["expects"]
    kind = field["kind"]
    text = field["text"]
    is_object_id = (kind == _ASSIGNED_ID) | (
        (kind == OBJECT_ID) & text.rlike(r"^\p{XDigit}{24}\z")
    )
    number = get_numeric_value(field)
    has_valid_type = (
        when(expected_type == "text", kind == STRING)
        .when(expected_type == "link", is_object_id | (kind == STRING))
        .when(expected_type == "object_id", is_object_id)
        .when(expected_type == "number", number.isNotNull())
        .otherwise(parse_zulu_time(get_text_if_kind(field, DATE)).isNotNull())
    )
    return (
        when(field.isNull(), "missing")
        .when(~has_valid_type, "type")
        .when((expected_type == "text") & (length(text) < rule["low"]), "length")
        .when(
            (expected_type == "number") & ~number.between(rule["low"], rule["high"]),
            "range",
        )
    )


def _make_violation(field_name: Column, broken_rule: Column) -> Column:
    return struct(field_name.alias("field_name"), broken_rule.alias("broken_rule"))


def with_violations(parsed: DataFrame) -> DataFrame:
    """Add `faults`, an array of (`field_name`, `broken_rule`) violations that is empty if valid."""
    fields = col("fields")
    rules = _lookup_by_collection(
        {
            collection: [
                {"name": name, **asdict(rule)} for name, rule in schema.items()
            ]
            for collection, schema in COLLECTIONS.items()
        },
        "struct<name:string,expects:string,low:double,high:double>",
    )
    required_fields = transform(rules, lambda rule: fields[rule["name"]])
    check_results = zip_with(
        rules,
        required_fields,
        lambda rule, field: _make_violation(
            rule["name"], _check_field_rule(field, rule)
        ),
    )
    failed_checks = F.filter(
        check_results, lambda result: result["broken_rule"].isNotNull()
    )
    extra_fields = array_except(map_keys(fields), rules["name"])
    violations = concat(
        failed_checks,
        transform(extra_fields, lambda name: _make_violation(name, lit("extra"))),
    )
    parse_failure = array(_make_violation(lit(""), lit("unreadable")))
    return compute_once(parsed, "faults", coalesce(violations, parse_failure))


def is_valid() -> Column:
    return size("faults") == 0


def validate(documents: DataFrame, strict: bool = False) -> DataFrame:
    """Return one row per violation, keyed by the first input column. If `strict`, raise on any."""
    violations = with_violations(parse_documents(documents)).select(
        "*", inline("faults")
    )
    columns = (documents.columns[0], "field_name", "collection_name", "broken_rule")
    return enforce_constraints(violations.select(*columns), strict)


def valid_rows(validated: DataFrame, collection: str) -> DataFrame:
    """Return a collection's valid documents as typed columns, with `_id` renamed to `doc_id`."""

    def cast_field(name: str, rule: FieldRule) -> Column:
        text = col("fields")[name]["text"]
        if rule.expects == "number":
            return text.cast("double")
        return parse_zulu_time(text) if rule.expects == "time" else text

    valid = validated.filter((col("collection_name") == collection) & is_valid())
    columns = (
        cast_field(name, rule).alias(name)
        for name, rule in COLLECTIONS[collection].items()
    )
    return valid.select(*columns).withColumnRenamed("_id", "doc_id")


def build_parent_lookup(imported: DataFrame) -> DataFrame:
    """Build a lookup from each dimension's legacy ids to the parent document id and name.

    String and numeric ids never match, so the id's kind is part of the key. If several documents
    share a legacy id, the one with the smallest document id is the parent.
    """
    dimensions = imported.filter(col("collection_name").isin(*DIMENSIONS))
    legacy_id = col("fields")["id"]
    name = get_text_if_kind(col("fields")["name"], STRING)
    candidate = struct(col("doc_id").alias("parent_id"), name.alias("parent_name"))
    return (
        parse_documents(dimensions)
        .filter(legacy_id["kind"].isin(STRING, INTEGER))
        .groupBy(*_parent_key(col("collection_name"), legacy_id))
        .agg(F.min(candidate).alias("first"))
        .select(*_PARENT_KEY, "first.*")
    )


def _parent_key(collection: Column, legacy_id: Column) -> list[Column]:
    parts = (collection, legacy_id["kind"], legacy_id["text"])
    return [part.alias(name) for part, name in zip(parts, _PARENT_KEY)]


def _collection_links() -> Column:
    """Return the foreign keys of the document's collection."""
    foreign_keys = {
        name: [link._asdict() for link in links] for name, links in _LINKS_OF.items()
    }
    return _lookup_by_collection(
        foreign_keys, "struct<column:string,parent:string,name_column:string>"
    )


def _link_join_key() -> list[Column]:
    """Return the key for joining the row's `link` to the output of `build_parent_lookup`."""
    return _parent_key(col("link.parent"), col("fields")[col("link.column")])


def resolve_links(imported: DataFrame) -> DataFrame:
    """Return one row per reference in the imported documents, joined to its parent.

    Unmatched references keep their original value.
    """
    links = (
        parse_documents(imported)
        .withColumn("link", explode(_collection_links()))
        .select("doc_id", "link.column", "collection_name", *_link_join_key())
        .filter(col("ref_kind").isin(STRING, INTEGER))
    )
    return attach(
        links, build_parent_lookup(imported), _PARENT_KEY, "left", costly=True
    ).selectExpr(
        "doc_id",
        "column AS ref_field",
        "collection_name",
        "old_ref",
        "coalesce(parent_id, old_ref) AS new_ref",
        "parent_id IS NOT NULL AS matched",
        "parent_name",
    )


def migrate(imported: DataFrame, directory: DataFrame) -> DataFrame:
    """Migrate imported documents to the `COLLECTIONS` schemas, adding `fields` and `faults`.

    The document id replaces the legacy id, references get their parent's id and name from the
    `directory` lookup, and timestamp strings become dates. Values that cannot be converted are
    passed to validation unchanged.
    """
    fields = col("fields")

    def make_change(name: Column, kind: str, text: Column) -> Column:
        return struct(
            name.alias("name"), json_fields.make_field(kind, text).alias("member")
        )

    utc_time = format_zulu_time(parse_iso_time(get_text_if_kind(fields["ts"], STRING)))
    base_changes = (
        make_change(lit("_id"), _ASSIGNED_ID, col("doc_id")),
        make_change(lit("ts"), DATE, utc_time),
    )
    documents = parse_documents(imported).withColumn("changes", array(*base_changes))
    for index in range(max(map(len, _LINKS_OF.values()))):
        with_join_key = documents.withColumn(
            "link", get(_collection_links(), index)
        ).select("*", *_link_join_key())
        link_changes = array(
            make_change(col("link.column"), _ASSIGNED_ID, col("parent_id")),
            make_change(col("link.name_column"), STRING, col("parent_name")),
        )
        documents = attach(
            with_join_key, directory, _PARENT_KEY, "left", costly=True
        ).select(
            *imported.columns,
            "fields",
            concat("changes", link_changes).alias("changes"),
        )

    changes = col("changes")
    non_null_changes = F.filter(
        changes, lambda entry: entry["member"]["text"].isNotNull()
    )
    unchanged_fields = map_filter(
        fields, lambda name, _: (name != "id") & ~array_contains(changes["name"], name)
    )
    migrated = compute_once(
        compute_once(documents, "changes", non_null_changes).withColumn(
            "premature", _reserved_field_violations()
        ),
        "fields",
        map_concat(unchanged_fields, map_from_entries(changes)),
    )
    violations = array_union("premature", "faults").alias("faults")
    return with_violations(migrated).select(*imported.columns, "fields", violations)


def _reserved_field_violations() -> Column:
    """Return violations for imported fields and types that only the migration may write."""
    fields = col("fields")
    violations = [
        when(fields[name].isNotNull(), _make_violation(lit(name), lit("extra")))
        for name in ("_id", *(link.name_column for link in FOREIGN_KEYS))
    ]
    ts_violation = when(
        fields["ts"]["kind"] == DATE, _make_violation(lit("ts"), lit("type"))
    )
    return array_compact(array(*violations, ts_violation))


def nest_measurements(observations: DataFrame) -> DataFrame:
    """Convert to the time-series layout by nesting station and sensor columns under `metadata`."""
    metadata = struct(*METADATA).alias("metadata")
    return observations.select("doc_id", "ts", "value", "unit", metadata)


def flatten_measurements(measurements: DataFrame) -> DataFrame:
    return measurements.select("doc_id", "ts", "value", "unit", "metadata.*")


def station_means(readings: DataFrame, period: Period) -> DataFrame:
    """Compute the mean temperature per station in `period` from flat or nested readings."""
    if "metadata" in readings.columns:
        readings = flatten_measurements(readings)
    return (
        readings.filter(period.contains())
        .groupBy("station_id")
        .agg(
            F.min("station_name").alias("station_name"),
            count("*").alias("readings"),
            round_half_even(avg("value"), 2).alias("mean_value"),
        )
    )
