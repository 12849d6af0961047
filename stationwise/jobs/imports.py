"""Import source files into tables and quarantine malformed input."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationwise.plans.scratch import materialize, scratch_scope
from stationwise.plans.sizes import compact_partitions, repartition_if_single_split
from stationwise.schemas import DIMENSIONS
from stationwise.sources import dimension_files, feed_files
from stationwise.sources.outputs import save_all


def import_feed(lines: DataFrame, folder: str) -> DataFrame:
    """Parse feed lines into the `staging` and `malformed_lines` tables and return `staging`."""
    lines = repartition_if_single_split(lines)
    saved_tables = save_all(
        folder,
        staging=feed_files.parse_valid_lines(lines),
        malformed_lines=compact_partitions(feed_files.malformed_lines(lines)),
    )
    return saved_tables["staging"]


def import_dimension_csv(lines: DataFrame, folder: str) -> DataFrame:
    """Write one table per dimension and `malformed_lines`; return the records of all dimensions."""
    saved_tables = save_all(
        folder,
        **{
            table: dimension_files.parse_csv_records(lines, table)
            for table in DIMENSIONS
        },
        malformed_lines=dimension_files.find_malformed_csv_lines(lines),
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        (saved_tables[table] for table in DIMENSIONS),
    )


@scratch_scope()
def import_json_arrays(files: DataFrame, folder: str) -> DataFrame:
    """Write one table per collection and `unreadable_files`; return all records.

    Records from non-dimension collections are written to the `other` table.
    """
    collection = col("table_name")
    table_filters = {name: collection == name for name in DIMENSIONS}
    table_filters["other"] = ~collection.isin(*DIMENSIONS)
    arrays = materialize(
        dimension_files.parse_json_arrays(repartition_if_single_split(files))
    )
    records = materialize(dimension_files.extract_json_records(arrays))
    saved_tables = save_all(
        folder,
        **{
            name: records.filter(condition) for name, condition in table_filters.items()
        },
        unreadable_files=dimension_files.find_malformed_json_files(arrays),
    )
    return reduce(DataFrame.union, (saved_tables[name] for name in table_filters))
