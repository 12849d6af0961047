"""Skew-aware joins between a large table and a lookup table of any size."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from stationwise.plans import sizes
from stationwise.plans.scratch import materialize

_NUM_KEY_BUCKETS = 16_384
_MAX_PUSHDOWN_VALUES = 100


def attach(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup`, which has few rows per key; `how` is inner, left, semi or anti.

    Broadcasts the lookup if its measured size allows, to avoid shuffling `rows`. Otherwise uses a
    shuffle join with hot keys salted across tasks. Detecting hot keys takes a second pass over
    `rows`; set `costly` to materialize them first if they are expensive to recompute.
    """
    on = list(on)
    if not sizes.fits_broadcast(lookup):
        # An aggregate of a large table may still be small. Materialize it to get its actual size.
        lookup = materialize(lookup)
        if not sizes.fits_broadcast(lookup):
            return _salted_join(materialize(rows) if costly else rows, lookup, on, how)
    return rows.join(broadcast(lookup), on, how)


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df` on all columns of `keys_df`.

    If the leading key column has few distinct values, they are pushed down as an IN predicate, so
    the scan can skip most of any file sorted by that column.
    """
    leading_column = keys_df.columns[0]
    pushdown_values = (
        keys_df.select(leading_column).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    )
    if len(pushdown_values) <= _MAX_PUSHDOWN_VALUES:
        rows = rows.filter(
            col(leading_column).isin([value for (value,) in pushdown_values])
        )
    return attach(rows, keys_df.distinct(), keys_df.columns, "semi")


def _salted_join(
    rows: DataFrame, lookup: DataFrame, on: list[str], how: str
) -> DataFrame:
    distribution = KeyDistribution(rows, on)
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), distribution.shards() - 1))
    )
    rows = distribution.salted(rows)
    join_keys = [*on, "_salt"]
    if distribution.total > 2 * sizes.ROWS_PER_TASK:
        # Spark sizes partitions by compressed bytes. That works for wide rows, but leaves each task
        # many millions of narrow rows to sort, so repartition by row count in that case.
        num_partitions = sizes.count_tasks_for_rows(
            rows.sparkSession, distribution.total + lookup.count()
        )
        if num_partitions > sizes.estimate_shuffle_partitions(
            rows
        ) + sizes.estimate_shuffle_partitions(lookup):
            rows = rows.repartition(num_partitions, *join_keys)
            salted_lookup = salted_lookup.repartition(num_partitions, *join_keys)
    return rows.join(salted_lookup.hint("merge"), join_keys, how).drop("_salt")


class KeyDistribution:
    """The distribution of rows across keys and the `total` row count, measured in one pass.

    Rows are counted in a fixed number of hash buckets, so the result stays small regardless of key
    cardinality. The shard size is at least twice the average bucket size, which keeps the extra
    rows from replicating a lookup below half its size.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        self._bucket = pmod(xxhash64(*key), lit(_NUM_KEY_BUCKETS)).cast("int")
        bucket_counts = dict(rows.groupBy(self._bucket).count().collect())
        self.total = sum(bucket_counts.values())
        shard_size = max(sizes.ROWS_PER_GROUP, 2 * self.total / _NUM_KEY_BUCKETS)
        self._shards = [
            math.ceil(bucket_counts.get(index, 1) / shard_size)
            for index in range(_NUM_KEY_BUCKETS)
        ]

    def has_hot_keys(self) -> bool:
        return max(self._shards) > 1

    def shards(self) -> Column:
        """Return the number of shards for each row's key, which is 1 unless the key is hot."""
        return from_json(lit(json.dumps(self._shards)), "array<bigint>")[self._bucket]

    def salted(self, rows: DataFrame) -> DataFrame:
        """Add a `_salt` column that assigns each row to one of its key's shards."""
        # Hash the row contents and partition ID rather than relying on row order, so task retries
        # produce the same salt. The partition ID spreads exact duplicates across shards.
        hashable_columns = (
            name for name, data_type in rows.dtypes if "map<" not in data_type
        )
        salt = pmod(xxhash64(spark_partition_id(), *hashable_columns), self.shards())
        return rows.withColumn("_salt", salt)
