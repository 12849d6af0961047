"""Load the staged feed into the relational model.

A stored model is a folder of tables, with observations partitioned by week. The jobs also write
reports there: `rejected_rows`, and `station_conflicts` and `sensor_conflicts` for codes with
conflicting metadata in the feed. Each such code is stored once, using its most frequent variant.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from stationwise.functions.times import day_of, is_on_days, monday
from stationwise.model import Model
from stationwise.operators import feed as staged
from stationwise.operators.catalog import register_views
from stationwise.operators.trends import (
    compute_month_over_month,
    aggregate_stations_by_month,
)
from stationwise.operators.validation import check_foreign_keys, check_unique_keys
from stationwise.plans.grouping import repartition_and_group
from stationwise.plans.ranking import assign_sequential_ids, assign_unique_ids
from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.plans.sizes import compact_partitions
from stationwise.plans.together import run_concurrently
from stationwise.schemas import (
    DIMENSIONS,
    RAW_FEED_SCHEMA,
    READING_COLUMNS,
    TABLE_SCHEMAS,
    enforce_schema,
)
from stationwise.settings import ALL_TIME, Period
from stationwise.sources.outputs import save, save_all
from stationwise.sources.tables import Table, no_rows
from stationwise.sources.weekly_store import WeeklyStore, with_week


class LocationDimensions(NamedTuple):
    departments: DataFrame
    zones: DataFrame
    municipalities: DataFrame


def _get_location_dimensions(model: Model) -> LocationDimensions:
    return LocationDimensions(model.departments, model.zones, model.municipalities)


def _get_observation_store(spark: SparkSession, folder: str) -> WeeklyStore:
    return WeeklyStore(spark, f"{folder}/observations")


def read_model(spark: SparkSession, folder: str, period: Period = ALL_TIME) -> Model:
    """Read a snapshot of the model in `folder`, pruning weekly partitions outside `period`."""
    dimensions = {name: Table(spark, f"{folder}/{name}").read() for name in DIMENSIONS}
    observations = (
        _get_observation_store(spark, folder).read_period(period).drop("week_start")
    )
    return Model.of(**dimensions, observations=observations)


def store_model(model: Model, folder: str) -> Model:
    """Save an externally built model so that feeds can be merged into it."""
    return Model.of(**_overwrite_tables(model.spark, folder, **model.tables()))


def _overwrite_tables(
    spark: SparkSession, folder: str, **tables: DataFrame
) -> dict[str, DataFrame]:
    def write_table(name: str) -> DataFrame:
        if name == "observations":
            saved_df = _get_observation_store(spark, folder).overwrite(
                with_week(tables[name])
            )
            return saved_df.drop("week_start")
        return Table(spark, f"{folder}/{name}").overwrite(tables[name])

    return dict(
        zip(
            tables,
            run_concurrently(spark, *(partial(write_table, name) for name in tables)),
        )
    )


def _empty_model(spark: SparkSession) -> Model:
    return Model(lambda name: no_rows(spark, TABLE_SCHEMAS[name]))


def _get_max_id(df: DataFrame) -> int:
    # isEmpty() does not trigger a Spark job when the table is known to be empty.
    return 0 if df.isEmpty() else df.agg(F.max(df.columns[0])).first()[0]


def _get_max_observation_id(store: WeeklyStore) -> int:
    """Read the maximum id from Parquet footer statistics, which requires a separate session."""
    spark = store.spark.newSession()
    spark.conf.set("spark.sql.sources.useV1SourceList", "")
    spark.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    reader = spark.read.schema("observation_id long").option(
        "recursiveFileLookup", "true"
    )
    folders = store.folders()
    return (
        reader.parquet(*folders).agg(F.max("observation_id")).first()[0]
        if folders
        else 0
    )


def _build_new_location_rows(variants: DataFrame, model: Model) -> LocationDimensions:
    """Return locations missing from `model`, with ids continuing from each table's maximum."""

    def build_new_rows(
        df: DataFrame, level: str, existing_df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        new_rows = staged.find_new_places(
            df, level, existing_df, *existing_df.columns[2:]
        )
        return materialize(
            assign_sequential_ids(
                new_rows, f"{level}_id", order_by, _get_max_id(existing_df)
            )
        )

    departments, zones = run_concurrently(
        model.spark,
        partial(
            build_new_rows,
            variants,
            "department",
            model.departments,
            ["department_name"],
        ),
        partial(build_new_rows, variants, "zone", model.zones, ["zone_name"]),
    )
    resolved_df = staged.lookup_place_id(
        variants, "department", model.departments.union(departments)
    )
    resolved_df = staged.lookup_place_id(resolved_df, "zone", model.zones.union(zones))
    order_by = ["zone_id", "municipality_name", "department_id"]
    return LocationDimensions(
        departments,
        zones,
        build_new_rows(resolved_df, "municipality", model.municipalities, order_by),
    )


def _build_new_dimension_rows(
    variants: DataFrame, model: Model
) -> dict[str, DataFrame]:
    """Return the rows missing from `model` for each of the five dimensions."""
    new_locations = _build_new_location_rows(variants, model)._asdict()
    all_locations = (model.table(name).union(df) for name, df in new_locations.items())

    def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return staged.select_most_frequent_variant(df, *existing_df.columns).join(
            existing_df, existing_df.columns[0], "anti"
        )

    return new_locations | {
        "stations": find_new_rows(
            staged.resolve_place_ids(variants, *all_locations), model.stations
        ),
        "sensors": find_new_rows(variants, model.sensors),
    }


def _report_conflicts(variants: DataFrame, folder: str) -> None:
    station_variants = staged.get_station_variants(variants)
    save_all(
        folder,
        station_conflicts=station_variants.filter(
            "descriptions > 1 OR stations_at_point > 1"
        ),
        sensor_conflicts=staged.get_sensor_variants(variants).filter(
            "descriptions > 1"
        ),
    )


def load_feed(feed: DataFrame, folder: str) -> Model:
    """Run a full load of `feed`, overwriting the model in `folder`.

    Also writes `key_violations` and `orphans`, and registers the model's SQL views. The output is
    deterministic, including generated ids.
    """
    spark = feed.sparkSession

    def write_dimensions() -> dict[str, DataFrame]:
        variants = materialize(staged.count_metadata_variants(feed))
        dimensions, _ = run_concurrently(
            spark,
            lambda: _overwrite_tables(
                spark,
                folder,
                **_build_new_dimension_rows(variants, _empty_model(spark)),
            ),
            lambda: _report_conflicts(variants, folder),
        )
        return dimensions

    def write_observations() -> dict[str, DataFrame]:
        readings = assign_unique_ids(
            staged.get_distinct_readings(feed), "observation_id"
        )
        return _overwrite_tables(spark, folder, observations=readings)

    with scratch_scope():
        feed = materialize(staged.parse_feed(enforce_schema(feed, RAW_FEED_SCHEMA)))
        dimensions, observations, _ = run_concurrently(
            spark,
            write_dimensions,
            write_observations,
            lambda: quarantine_rejects(feed, folder),
        )
        model = Model.of(**dimensions, **observations)
        run_concurrently(
            spark,
            lambda: save(
                check_unique_keys(model, ids=False), f"{folder}/key_violations"
            ),
            lambda: save(check_foreign_keys(model), f"{folder}/orphans"),
        )
    register_views(model)
    return model


def merge_feed(feed: DataFrame, folder: str) -> DataFrame:
    """Incrementally load `feed` into the model in `folder` and return the inserted observations.

    Existing rows and ids never change. Metadata that differs from a stored station or sensor is
    reported in `station_changes` and `sensor_changes`. Parents are written before their children,
    so an interrupted run leaves no orphans and a rerun inserts only the remaining rows.
    """
    spark = feed.sparkSession
    existing_model = read_model(spark, folder)
    store = _get_observation_store(spark, folder)
    with scratch_scope():
        feed = materialize(staged.parse_feed(enforce_schema(feed, RAW_FEED_SCHEMA)))
        new_readings, *_ = run_concurrently(
            spark,
            lambda: materialize(_find_new_readings(feed, store)),
            lambda: _append_new_dimension_rows(feed, existing_model, folder),
            lambda: quarantine_rejects(feed, folder),
        )
        new_observations = assign_unique_ids(
            new_readings, "observation_id", _get_max_observation_id(store)
        )
        inserted_df = store.append(with_week(new_observations)).drop("week_start")
    return existing_model.mark_known(inserted_df).selectExpr(
        *inserted_df.columns,
        "NOT known_station AS new_station",
        "NOT known_sensor AS new_sensor",
    )


def _find_new_readings(feed: DataFrame, store: WeeklyStore) -> DataFrame:
    """Return the distinct feed readings that are not already in `store`.

    Deduplicates in a single shuffle, including stored readings only for the days in the feed.
    """
    incoming_df = materialize(
        staged.get_valid_rows(feed).selectExpr(*READING_COLUMNS, "false AS stored")
    )
    days = [day for (day,) in incoming_df.select(day_of()).distinct().collect()]
    existing_df = store.read(map(monday, days)).filter(is_on_days(days, "ts"))
    combined_df = incoming_df.union(
        existing_df.selectExpr(*READING_COLUMNS, "true AS stored")
    )
    readings = repartition_and_group(combined_df, *READING_COLUMNS).agg(
        bool_or("stored").alias("stored")
    )
    return readings.filter("NOT stored").drop("stored")


def _append_new_dimension_rows(
    feed: DataFrame, existing_model: Model, folder: str
) -> None:
    variants = materialize(staged.count_metadata_variants(feed))

    def append_new_rows() -> None:
        new_rows = _build_new_dimension_rows(variants, existing_model)
        for name in DIMENSIONS:
            Table(existing_model.spark, f"{folder}/{name}").append(new_rows[name])

    def report_changes() -> None:
        resolved_df = staged.resolve_place_ids(
            variants, *_get_location_dimensions(existing_model)
        )
        save_all(
            folder,
            station_changes=staged.find_attribute_mismatches(
                resolved_df, existing_model.stations
            ),
            sensor_changes=staged.find_attribute_mismatches(
                variants, existing_model.sensors
            ),
        )

    run_concurrently(
        existing_model.spark,
        append_new_rows,
        report_changes,
        lambda: _report_conflicts(variants, folder),
    )


def quarantine_rejects(feed: DataFrame, folder: str) -> DataFrame:
    """Write invalid feed rows to `rejected_rows` and return them."""
    return save(
        compact_partitions(staged.get_rejected_rows(feed)), f"{folder}/rejected_rows"
    )


@scratch_scope()
def derive_places(feed: DataFrame, folder: str) -> LocationDimensions:
    """Write only the departments, zones and municipalities of `feed`, with ids starting at 1."""
    variants = materialize(
        staged.count_metadata_variants(enforce_schema(feed, RAW_FEED_SCHEMA))
    )
    locations = _build_new_location_rows(variants, _empty_model(feed.sparkSession))
    return LocationDimensions(**save_all(folder, **locations._asdict()))


@scratch_scope()
def derive_variants(feed: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write all station and sensor metadata variants in the feed, plus `sensor_conflicts`."""
    variants = materialize(
        staged.count_metadata_variants(enforce_schema(feed, RAW_FEED_SCHEMA))
    )
    sensor_variants = staged.get_sensor_variants(variants)
    return save_all(
        folder,
        station_variants=staged.get_station_variants(variants),
        sensor_variants=sensor_variants,
        sensor_conflicts=sensor_variants.filter("descriptions > 1"),
    )


@scratch_scope()
def resolve_staging(staging: DataFrame, model: Model, path: str) -> DataFrame:
    """Write the staged rows with the model's location ids to `path` and return them.

    After adding locations to the model, rerun this on its own output to backfill null ids.
    """
    return save(
        staged.resolve_place_ids(staging, *_get_location_dimensions(model)), path
    )


def zone_trends_from_feed(feed: DataFrame, folder: str, year: int) -> DataFrame:
    """Compute monthly trends per department and zone for `year` directly from the feed.

    Writes `rejected_rows`, the deduplicated `readings` and `trends`. Returns `trends`.
    """
    feed = enforce_schema(feed, RAW_FEED_SCHEMA)
    group_keys = ["department_key", "zone_key"]
    year_df = staged.get_valid_rows(feed).filter(Period.year(year).contains())
    readings = year_df.select(
        staged.name_key("department"), staged.name_key("zone"), *READING_COLUMNS
    )
    saved_readings, _ = run_concurrently(
        feed.sparkSession,
        lambda: save(readings.distinct(), f"{folder}/readings"),
        lambda: quarantine_rejects(feed, folder),
    )
    trends = compute_month_over_month(
        aggregate_stations_by_month(saved_readings, *group_keys), group_keys
    )
    return save(trends.drop("previous_mean"), f"{folder}/trends")
