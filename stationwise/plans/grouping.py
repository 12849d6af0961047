"""Grouping for large tables with bounded partition sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData

from stationwise.plans import sizes
from stationwise.plans.joins import KeyDistribution


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys`, repartitioning large inputs first.

    Use instead of `groupBy` for nearly unique keys or sort-based aggregates. In both cases a task
    would hold every row it scans, and a split of highly compressed files can contain tens of
    millions. Large tables are therefore repartitioned by key, with the partition count derived
    from the row count. Hot keys are salted across partitions, and Spark merges the partial results.
    """
    row_threshold = 2 * sizes.ROWS_PER_TASK
    if df.isStreaming or not sizes.source_rows_exceed(df, row_threshold):
        return df.groupBy(*keys)
    distribution = KeyDistribution(df, keys)
    if distribution.total <= row_threshold:
        return df.groupBy(*keys)
    num_partitions = sizes.count_tasks_for_rows(df.sparkSession, distribution.total)
    if distribution.has_hot_keys():
        return (
            distribution.salted(df)
            .repartition(num_partitions, *keys, "_salt")
            .groupBy(*keys)
        )
    return df.repartition(num_partitions, *keys).groupBy(*keys)
