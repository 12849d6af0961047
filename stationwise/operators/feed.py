"""Normalization of the flat feed into readings and dimensions.

A feed row is *valid* if none of its twelve columns is null and its timestamp can be parsed. Codes,
units and station names are compared exactly. Place names are compared in lower case, with spaces
and accents preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    struct,
    when,
)

from stationwise.functions.aggregates import total
from stationwise.functions.times import parse_feed_time
from stationwise.plans.joins import attach
from stationwise.plans.scratch import compute_once
from stationwise.schemas import RAW_FEED_SCHEMA, READING_COLUMNS

PLACE_NAME_COLUMNS = ("department_name", "zone_name", "municipality_name")
PLACE_ID_COLUMNS = ("department_id", "zone_id", "municipality_id")
_PARSED_TIME_COLUMN = "_parsed_time"
_COORDINATE_COLUMNS = ("latitude", "longitude")
_CONTROL_TOTAL_COLUMNS = (
    "staged_rows",
    "rejected_rows",
    "duplicate_rows",
    "loaded_rows",
)


def _first_null_column() -> Column:
    cases = " ".join(
        f"WHEN {name} IS NULL THEN '{name}'" for name in RAW_FEED_SCHEMA.names
    )
    return expr(f"CASE {cases} END")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed's timestamps. Persist the result to avoid reparsing them in this module."""
    ts = when(_first_null_column().isNull(), parse_feed_time(col("ts_text")))
    return (
        feed
        if _PARSED_TIME_COLUMN in feed.columns
        else compute_once(feed, _PARSED_TIME_COLUMN, ts)
    )


def parse_feed_readings(feed: DataFrame) -> DataFrame:
    """Apply `parse_feed` and null out the non-reading columns of valid rows to reduce storage."""
    is_rejected = col(_PARSED_TIME_COLUMN).isNull()
    non_reading_columns = (
        name for name in RAW_FEED_SCHEMA.names if name not in READING_COLUMNS
    )
    return parse_feed(feed).withColumns(
        {name: when(is_rejected, col(name)) for name in non_reading_columns}
    )


def _with_timestamp(feed: DataFrame) -> DataFrame:
    """Add `ts`, which is null if and only if the row is invalid."""
    return parse_feed(feed).drop("ts").withColumnRenamed(_PARSED_TIME_COLUMN, "ts")


def get_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the valid rows, with the parsed timestamp as `ts`."""
    return _with_timestamp(feed).filter("ts IS NOT NULL")


def get_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the invalid rows unchanged, with the rejection `reason` and the first `bad_column`."""
    null_column = _first_null_column()
    rejected = _with_timestamp(feed).filter("ts IS NULL")
    return rejected.select(
        *feed.drop(_PARSED_TIME_COLUMN).columns,
        when(null_column.isNull(), "bad_time")
        .otherwise("missing_field")
        .alias("reason"),
        coalesce(null_column, lit("ts_text")).alias("bad_column"),
    )


def get_distinct_readings(feed: DataFrame) -> DataFrame:
    """Deduplicate valid readings. Different values or units at one timestamp remain distinct."""
    return get_valid_rows(feed).select(*READING_COLUMNS).distinct()


def reconcile_row_counts(feed: DataFrame) -> DataFrame:
    """Compute control totals per station code, where staged = rejected + duplicate + loaded."""
    reading_counts = _with_timestamp(feed).groupBy(*READING_COLUMNS).count()
    is_valid = col("ts").isNotNull()
    return reading_counts.groupBy("station_id").agg(
        F.sum("count").alias("staged_rows"),
        total(when(~is_valid, col("count"))).alias("rejected_rows"),
        total(when(is_valid, col("count") - 1)).alias("duplicate_rows"),
        count("ts").alias("loaded_rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def summarize_reconciliation(per_station: DataFrame) -> DataFrame:
    """Sum the control totals from `reconcile_row_counts` into a single row."""
    return per_station.agg(
        *(total(name).alias(name) for name in _CONTROL_TOTAL_COLUMNS)
    )


def count_metadata_variants(feed: DataFrame) -> DataFrame:
    """Count valid rows as `feed_rows` for each combination of station and sensor metadata.

    All dimensions derive from this summary, so building them takes a single scan of the feed.
    """
    metadata_columns = (
        "station_id",
        "station_name",
        *PLACE_NAME_COLUMNS,
        *_COORDINATE_COLUMNS,
        "sensor_id",
        "sensor_name",
    )
    return (
        get_valid_rows(feed)
        .groupBy(*metadata_columns)
        .agg(count("*").alias("feed_rows"))
    )


def name_key(place: str) -> Column:
    """Return the lowercased name of a `department`, `zone` or `municipality` as a join key."""
    return lower(f"{place}_name").alias(f"{place}_key")


def get_station_variants(metadata: DataFrame) -> DataFrame:
    """Return the station variants in `count_metadata_variants`, with counts for uniqueness checks.

    `descriptions` counts the variants per station code and `stations_at_point` counts the codes at
    the same coordinates. Both are 1 for a station without conflicts.
    """
    keys = map(name_key, ("department", "zone", "municipality"))
    variants = metadata.select(
        "station_id", "station_name", *keys, *_COORDINATE_COLUMNS
    ).distinct()
    per_code = variants.groupBy("station_id").agg(count("*").alias("descriptions"))
    per_point = metadata.groupBy(*_COORDINATE_COLUMNS).agg(
        count_distinct("station_id").alias("stations_at_point")
    )
    with_counts = attach(
        attach(variants, per_code, ["station_id"]), per_point, _COORDINATE_COLUMNS
    )
    return with_counts.select(*variants.columns, "descriptions", "stations_at_point")


def get_sensor_variants(metadata: DataFrame) -> DataFrame:
    """Return each sensor code and name in `count_metadata_variants`, with a name count per code."""
    variants = metadata.select("sensor_id", "sensor_name").distinct()
    per_code = variants.groupBy("sensor_id").agg(count("*").alias("descriptions"))
    return attach(variants, per_code, ["sensor_id"])


def lookup_place_id(
    df: DataFrame, place: str, dimension: DataFrame, *parent_keys: str
) -> DataFrame:
    """Fill `<place>_id` with the smallest id in `dimension` that matches the row's place name.

    `parent_keys` are additional join keys. Existing ids are preserved, and missing ids stay null
    if there is no match.
    """
    key, place_id = f"{place}_key", f"{place}_id"
    lookup = dimension.groupBy(name_key(place), *parent_keys).agg(
        F.min(place_id).alias("_match")
    )
    joined = attach(
        df.select("*", name_key(place)), lookup, [key, *parent_keys], "left"
    )
    resolved_id = (
        coalesce(place_id, "_match") if place_id in df.columns else col("_match")
    )
    return joined.withColumn(place_id, resolved_id).drop(key, "_match")


def resolve_place_ids(
    staged: DataFrame,
    departments: DataFrame,
    zones: DataFrame,
    municipalities: DataFrame,
) -> DataFrame:
    """Look up department, zone and municipality ids for all staged rows, including invalid ones."""
    resolved = lookup_place_id(
        lookup_place_id(staged, "department", departments), "zone", zones
    )
    resolved = lookup_place_id(
        resolved, "municipality", municipalities, "department_id", "zone_id"
    )
    return resolved.select(
        *(name for name in staged.columns if name not in PLACE_ID_COLUMNS),
        *PLACE_ID_COLUMNS,
    )


def find_new_places(
    df: DataFrame, place: str, dimension: DataFrame, *parent_keys: str
) -> DataFrame:
    """Return the distinct places missing from `dimension`, using the spelling that sorts first."""
    name = f"{place}_name"
    candidates = df.groupBy(name_key(place), *parent_keys).agg(F.min(name).alias(name))
    existing = dimension.select(name_key(place), *parent_keys)
    return candidates.join(existing, [f"{place}_key", *parent_keys], "anti").select(
        name, *parent_keys
    )


def select_most_frequent_variant(
    metadata: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Return the `attributes` with the most feed rows per `key`. Ties go to the smallest values."""
    variants = metadata.groupBy(key, *attributes).agg(
        (-F.sum("feed_rows")).alias("rarity")
    )
    most_frequent = variants.groupBy(key).agg(
        F.min(struct("rarity", *attributes)).alias("chosen")
    )
    return most_frequent.select(key, *(f"chosen.{name}" for name in attributes))


def find_attribute_mismatches(metadata: DataFrame, dimension: DataFrame) -> DataFrame:
    """Find metadata variants that differ from the `stored` row with the same key in `dimension`."""
    key, *attributes = dimension.columns
    variants = metadata.groupBy(*dimension.columns).agg(
        F.sum("feed_rows").alias("feed_rows")
    )
    stored = dimension.select(key, struct(*attributes).alias("stored"))
    return attach(variants, stored, [key]).filter(
        ~struct(*attributes).eqNullSafe(col("stored"))
    )
