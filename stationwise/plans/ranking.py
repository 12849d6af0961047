"""Ranking, ID assignment and sampling without sorting a whole table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    lit,
    log2,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from stationwise.plans.scratch import materialize
from stationwise.plans.sizes import fits_broadcast

_NUM_ID_BUCKETS = 65_536


def rank_top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows sorted by `order_by`, with a 1-based `ranking` column.

    Each task keeps only its local top rows, so the window processes at most `n` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("ranking"), "*"
    )


def assign_sequential_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive IDs to rows sorted by `order_by`, starting at `after + 1`.

    Rows are numbered within range partitions, then offset by the row count of the preceding
    partitions. Inputs small enough to broadcast are numbered in a single partition.
    """
    if fits_broadcast(df):
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("long")
        return df.select((after + row_number).alias(id_column), *df.columns)
    partitioned = df.repartitionByRange(*order_by)
    with_partition_id = materialize(
        partitioned.withColumn("_range", spark_partition_id())
    )
    # Collects only one row per shuffle partition.
    partition_counts = sorted(with_partition_id.groupBy("_range").count().collect())
    offset_map_args = []
    for partition_id, row_count in partition_counts:
        offset_map_args += [f"{partition_id}", f"{after}L"]
        after += row_count
    offset = expr(
        f"CAST(map({', '.join(offset_map_args)}) AS MAP<INT, BIGINT>)[_range]"
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    return with_partition_id.select((offset + row_number).alias(id_column), *df.columns)


def assign_unique_ids(df: DataFrame, id_column: str, after: int = 0) -> DataFrame:
    """Assign deterministic, unique IDs greater than `after` to distinct rows.

    A hash alone would collide in a large table, so it is only used to bucket the rows. Each bucket
    draws from its own disjoint ID sequence, so the IDs may have gaps.
    """
    bucket = pmod(xxhash64(*df.columns), lit(_NUM_ID_BUCKETS))
    row_number = F.row_number().over(Window.partitionBy("_block").orderBy(*df.columns))
    row_id = after + 1 + col("_block") + (row_number - 1).cast("long") * _NUM_ID_BUCKETS
    return df.withColumn("_block", bucket).select(row_id.alias(id_column), *df.columns)


def sample_by_hash(df: DataFrame, sample_size: int, key: str) -> DataFrame:
    """Sample up to `sample_size` rows, taking those with the lowest hashes of the unique `key`.

    A first pass counts the hashes by bit length to find the smallest power-of-two threshold that
    covers enough rows, so only about `2 * sample_size` rows are sorted.
    """
    key_hash = shiftrightunsigned(xxhash64(key), 12)
    bit_length = ceil(log2(key_hash + 1))
    cumulative_count, max_bit_length = 0, 0
    for max_bit_length, count in sorted(df.groupBy(bit_length).count().collect()):
        cumulative_count += count
        if cumulative_count >= sample_size:
            break
    return (
        df.filter(bit_length <= max_bit_length)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )
