"""Queries on the document model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationwise.jobs import migration
from stationwise.operators import documents
from stationwise.plans.scratch import create_scratch_folder
from stationwise.queries.season import MAY
from stationwise.settings import Period
from stationwise.sources.inputs import read_input


def _rebuild_collections(
    spark: SparkSession, data_dir: str, keep_flat: bool = False
) -> dict[str, DataFrame]:
    docs_df = read_input(spark, data_dir, "store_docs")
    return migration.rebuild_measurements(
        docs_df, create_scratch_folder(spark, "collections"), keep_flat
    )


def document_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the imported documents and return the flattened measurements."""
    docs_df = read_input(spark, data_dir, "import_docs")
    outputs = migration.migrate_documents(
        docs_df, create_scratch_folder(spark, "collections")
    )
    return documents.flatten_measurements(outputs["measurements"])


def remap_document_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each reference in the imported documents to its parent's ID and name."""
    return documents.resolve_links(read_input(spark, data_dir, "import_docs"))


def validate_documents(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the documents to be written and return all rule violations."""
    return documents.validate(read_input(spark, data_dir, "store_docs"), strict)


def measurements_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the nested time-series collection from the valid observation documents."""
    return _rebuild_collections(spark, data_dir)["measurements"]


def station_mean_in_range(
    spark: SparkSession, data_dir: str, period: Period = MAY
) -> DataFrame:
    """Compute each station's mean temperature for a period; the flat and nested layouts must agree."""
    outputs = _rebuild_collections(spark, data_dir, keep_flat=True)
    return migration.reconcile_station_means(
        outputs["observations"], outputs["measurements"], period
    )
