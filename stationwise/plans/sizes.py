"""Per-task size limits and size-based planning decisions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from stationwise.sources import footers

# Keys or time buckets with more rows than this are split across tasks. Does not affect results.
ROWS_PER_GROUP = 200_000
# The equivalent limit for distinct values per group, which an exact percentile holds in memory.
VALUES_PER_GROUP = 30_000
# Target rows per task when grouping or joining a large table.
ROWS_PER_TASK = 500_000
# Up to this many partitions, a shuffle writes rows directly and bypasses the in-memory sort.
# Partitions may therefore grow to several times the target size before their count exceeds it.
_UNBUFFERED_TASKS = 200
_PORTION_GROWTH = 8

# Decoded sizes keyed by file names and on-disk size, so each lookup is measured only once.
_size_cache: dict[tuple, int] = {}
_MEASURES_KEPT = 1_000
# Above this many files, a Spark job is faster than reading the footers sequentially.
_FOOTERS_READ = 16


def count_tasks_for_rows(spark: SparkSession, count: int) -> int:
    """Return the number of tasks needed to process `count` rows with bounded partition sizes."""
    target_partitions = math.ceil(count / ROWS_PER_TASK)
    return max(
        spark.sparkContext.defaultParallelism,
        min(target_partitions, _UNBUFFERED_TASKS),
        math.ceil(target_partitions / _PORTION_GROWTH),
    )


def get_source_bytes(rows: DataFrame) -> int:
    """Return the total input file size of `rows`, treating unknown sizes as very large.

    Uses measured source sizes because Spark's estimates for joins and aggregates are unreliable.
    """
    return sum(map(_get_stored_bytes, _get_leaf_plans(rows)))


def source_rows_exceed(rows: DataFrame, count: int) -> bool:
    """Return whether the sources of `rows` have more than `count` rows, using Parquet footers.

    Skips counting if the sources are too small to exceed `count` even at one bit per row.
    """
    if 8 * get_source_bytes(rows) <= count:
        return False
    return (
        sum(
            _plan_to_dataframe(rows.sparkSession, source).count()
            for source in _get_leaf_plans(rows)
        )
        > count
    )


def _plan_to_dataframe(spark: SparkSession, source) -> DataFrame:
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, source), spark)


def _get_leaf_plans(rows: DataFrame) -> list:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def _get_stored_bytes(source) -> int:
    return int(str(source.computeStats().sizeInBytes()))


def _estimate_decoded_bytes(spark: SparkSession, source) -> int:
    """Estimate the in-memory size of a small source, which can be 100x its compressed size."""
    rows = _plan_to_dataframe(spark, source)
    files = tuple(rows.inputFiles())
    if not files:
        return (
            _get_stored_bytes(source)
            if source.nodeName() == "Range"
            else _measure_bytes(rows)
        )
    cache_key = (files, _get_stored_bytes(source))
    if (size := _size_cache.get(cache_key)) is None:
        use_footers = len(files) <= _FOOTERS_READ and all(
            file.endswith(".parquet") for file in files
        )
        decoded_sizes = (
            [footers.read_decoded_size(spark, file) for file in files]
            if use_footers
            else [None]
        )
        size = _measure_bytes(rows) if None in decoded_sizes else sum(decoded_sizes)
        if len(_size_cache) >= _MEASURES_KEPT:
            _size_cache.clear()
        _size_cache[cache_key] = size
    return size


def _measure_bytes(rows: DataFrame) -> int:
    row_size_sql = (
        " + ".join(_column_size_sql(f"`{name}`", kind) for name, kind in rows.dtypes)
        or "0"
    )
    return rows.selectExpr(f"sum({row_size_sql})").collect()[0][0] or 0


def _column_size_sql(column: str, kind: str) -> str:
    if kind in ("string", "binary") or "<" in kind:
        return f"8L + coalesce(octet_length(CAST({column} AS STRING)), 0)"
    return "8L"


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def estimate_shuffle_partitions(rows: DataFrame) -> float:
    """Estimate the shuffle partition count as source size divided by advisory partition size."""
    sql_conf_class = rows.sparkSession._jvm.org.apache.spark.sql.internal.SQLConf
    return get_source_bytes(rows) / _get_sql_conf(rows).getConf(
        sql_conf_class.ADVISORY_PARTITION_SIZE_IN_BYTES()
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether `lookup` can be broadcast, assuming it has no more rows than its sources.

    The limit is the session's `spark.sql.autoBroadcastJoinThreshold`. If the on-disk size fits,
    the sources are opened to check that their decoded size fits too.
    """
    threshold = _get_sql_conf(lookup).autoBroadcastJoinThreshold()
    sources = _get_leaf_plans(lookup)
    if sum(map(_get_stored_bytes, sources)) > threshold:
        return False
    return (
        sum(_estimate_decoded_bytes(lookup.sparkSession, source) for source in sources)
        <= threshold
    )


def get_broadcast_row_limit(keys_df: DataFrame) -> int:
    """Return how many rows of short key columns fit within the broadcast threshold."""
    return _get_sql_conf(keys_df).autoBroadcastJoinThreshold() // (
        24 * len(keys_df.columns)
    )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance the output of a highly selective scan to avoid writing many small files."""
    return df.hint("rebalance")


def fits_in_one_split(rows: DataFrame) -> bool:
    """Return whether the total source size of `rows` fits in a single input split."""
    return get_source_bytes(rows) <= _get_sql_conf(rows).filesMaxPartitionBytes()


def repartition_if_single_split(rows: DataFrame) -> DataFrame:
    """Repartition a single-split input across all cores to parallelize expensive parsing.

    Larger inputs are already read in parallel and are not shuffled.
    """
    if rows.isStreaming or not fits_in_one_split(rows):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
