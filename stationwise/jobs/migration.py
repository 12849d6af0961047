"""Migrate relational rows to the document model and its time-series collection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from stationwise.operators import documents, regular_documents
from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.settings import Period
from stationwise.sources.outputs import FileFormat, save, save_all

# Object ids are random hex digits: zstd halves their size, but the default codec cannot compress them.
_ZSTD_PARQUET = FileFormat("parquet", {"compression": "zstd"})


def _split_valid_and_quarantined(
    validated_df: DataFrame, collections: Iterable[str]
) -> dict[str, DataFrame]:
    """Return each collection's valid rows and the `quarantine` rows, keyed by table name.

    The documents are parsed once and materialized in a scratch table partitioned by destination.
    """
    is_valid = documents.is_valid()
    destination = when(is_valid, col("collection_name")).otherwise("quarantine")
    routed_df = validated_df.withColumns(
        {"body": when(~is_valid, col("body")), "destination": destination}
    )
    partitioned_df = materialize(routed_df, partition_by="destination")

    def read_partition(name: str) -> DataFrame:
        return partitioned_df.filter(col("destination") == name).drop("destination")

    tables = {
        name: documents.valid_rows(read_partition(name), name) for name in collections
    }
    return tables | {"quarantine": read_partition("quarantine")}


@scratch_scope()
def migrate_documents(imported: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Link, convert and validate imported documents; return the written tables by name.

    Writes the six collections, `measurements`, and a `quarantine` with each invalid document's
    original body, partially migrated fields and validation errors.
    """
    parent_lookup = materialize(documents.build_parent_lookup(imported))
    valid_df, remaining_df = regular_documents.split_valid(imported, parent_lookup)
    tables = _split_valid_and_quarantined(
        documents.migrate(remaining_df, parent_lookup), documents.COLLECTIONS
    )
    observations = tables.pop("observations").unionByName(valid_df)
    flat_df = save(observations, f"{folder}/observations", _ZSTD_PARQUET)
    nested_df = save(
        documents.nest_measurements(flat_df), f"{folder}/measurements", _ZSTD_PARQUET
    )
    saved_tables = save_all(folder, **tables) | {
        "observations": flat_df,
        "measurements": nested_df,
    }
    return {
        name: saved_tables[name]
        for name in (*documents.COLLECTIONS, "measurements", "quarantine")
    }


@scratch_scope()
def rebuild_measurements(
    offered: DataFrame, folder: str, keep_flat: bool = False
) -> dict[str, DataFrame]:
    """Rebuild the time-series collection from observation documents in the migrated schema.

    Writes valid documents to `measurements` (and to flat `observations` if `keep_flat` is set) and
    invalid ones to `quarantine`. Returns the written tables by name.
    """
    parsed_df = documents.parse_documents(
        offered.filter("collection_name = 'observations'")
    )
    tables = _split_valid_and_quarantined(
        documents.with_violations(parsed_df), ["observations"]
    )
    flat_tables = {"observations": tables["observations"]} if keep_flat else {}
    nested_df = documents.nest_measurements(tables["observations"])
    return save_all(
        folder, **flat_tables, measurements=nested_df, quarantine=tables["quarantine"]
    )


def reconcile_station_means(
    flat_df: DataFrame, nested_df: DataFrame, period: Period
) -> DataFrame:
    """Return the station means for `period`, raising ValueError if the two layouts disagree."""
    means = documents.station_means(flat_df, period).union(
        documents.station_means(nested_df, period)
    )
    match_counts = materialize(means.groupBy(*means.columns).count())
    if mismatches := match_counts.filter("count != 2").take(3):
        raise ValueError(
            f"The flat and nested layouts disagree, such as on {mismatches}"
        )
    return match_counts.drop("count")
