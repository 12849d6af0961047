"""Exact quartiles, box plot statistics and histograms for groups of any size.

All statistics are computed from *value counts*: one row per group and distinct `value`, with its
frequency in `weight`. Temperature readings have low cardinality, so pre-aggregating removes most
of the data before the shuffle. Low cardinality is not required, though: a high-cardinality group
is never processed in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
    when,
)

from stationwise.functions.aggregates import (
    pooled_mean_over,
    pooled_mean,
    pooled_sd,
    total,
)
from stationwise.functions.rounding import is_less_after_rounding, round_float_noise
from stationwise.plans import sizes
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
_SUMMARY_STAT_COLUMNS = ("readings", "min_value", "max_value", "mean_value", "sd_value")
_NUM_BUCKETS = 16_384


def value_counts(
    df: DataFrame, keys: Sequence[str], column: str = "value"
) -> DataFrame:
    """Count each non-null value of `column` per group and materialize the result."""
    value = col(column).cast("double")
    grouped = df.filter(value.isNotNull()).groupBy(*keys, value.alias("value"))
    return materialize(grouped.agg(count("*").alias("weight")))


def describe(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary statistics and exact quartiles for each group.

    Returns `readings`, `min_value`, `max_value`, `mean_value` and `sd_value`, plus `q1`,
    `median_value` and `q3`, interpolated at position `p * (n - 1)`. Groups whose distinct values
    fit in memory use Spark's `percentile`; high-cardinality groups use distributed selection.
    Always returns one row if `keys` is empty.
    """
    percentiles = expr(f"percentile(value, array{tuple(QUARTILES.values())}, weight)")
    quartiles = [percentiles[index].alias(name) for index, name in enumerate(QUARTILES)]

    def describe_in_memory(group_counts: DataFrame) -> DataFrame:
        with_mean = group_counts.select("*", pooled_mean_over(keys, "weight", "value"))
        return with_mean.groupBy(*keys).agg(*_summary_aggregates(), *quartiles)

    large_groups = find_high_cardinality_groups(counts, keys)
    if large_groups is None:
        return describe_in_memory(counts)
    moments = materialize(
        _with_group_stats(counts, large_groups, keys)
        .groupBy(*keys)
        .agg(*_summary_aggregates())
    )
    stats = _select_quartiles(_with_group_stats(counts, moments, keys), keys)
    return (
        stats.union(describe_in_memory(attach(counts, large_groups, keys, "anti")))
        if keys
        else stats
    )


def _summary_aggregates() -> list[Column]:
    aggregates = (
        total("weight"),
        F.min("value"),
        F.max("value"),
        pooled_mean("weight", "value"),
        pooled_sd("weight", "value"),
    )
    return [
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, _SUMMARY_STAT_COLUMNS)
    ]


def find_high_cardinality_groups(
    counts: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the groups with too many distinct values for one task, or None if there are none.

    The `centre` column holds each group's mean.
    """
    # Coalesce inputs that fit in one split to avoid a shuffle.
    counts = counts.coalesce(1) if sizes.fits_in_one_split(counts) else counts
    groups = counts.groupBy(*keys).agg(
        pooled_mean("weight", "value").alias("centre"), count("*").alias("width")
    )
    large_groups = groups.filter(col("width") > sizes.VALUES_PER_GROUP).drop("width")
    return None if large_groups.isEmpty() else materialize(large_groups)


def _select_quartiles(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute quartiles by iteratively bucketing value counts joined to their group statistics.

    Each pass splits the value ranges into buckets and uses cumulative weights to find those that
    contain a quartile. These become the new ranges, until each is small enough to sort. A range is
    identified by `before`, the cumulative weight below it. The first pass prunes most values.
    """
    positions = {
        name: quantile * (col("readings") - 1) for name, quantile in QUARTILES.items()
    }
    offsets = [position - col("start") for position in positions.values()]
    contains_quartile = reduce(
        or_, ((offset > -1) & (offset < col("size")) for offset in offsets)
    )
    range_window = Window.partitionBy(*keys, "before")
    bucket = expr(f"if(low < high, width_bucket(value, low, high, {_NUM_BUCKETS}), 0)")

    values = values.selectExpr(
        "*", "0L AS before", "min_value AS low", "max_value AS high"
    )
    while True:
        bucketed = values.withColumn("cell", bucket)
        bucket_stats = bucketed.groupBy(*keys, "readings", "before", "cell").agg(
            F.sum("weight").alias("size"),
            count("*").alias("width"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        start = (
            col("before")
            + F.sum("size").over(range_window.orderBy("cell"))
            - col("size")
        )
        quartile_buckets = materialize(
            bucket_stats.withColumn("start", start).filter(contains_quartile)
        )
        candidates = attach(
            bucketed.drop("low", "high"),
            quartile_buckets,
            [*keys, "readings", "before", "cell"],
        )
        values = materialize(
            candidates.withColumn("before", col("start")).select(*values.columns)
        )
        if quartile_buckets.filter(col("width") > sizes.VALUES_PER_GROUP).isEmpty():
            break

    def interpolate_at(position: Column) -> Column:
        lower, upper = (
            F.max(when(col("rank") <= rank, col("value")))
            for rank in (floor(position), ceil(position))
        )
        return lower + (upper - lower) * F.max(position % 1)

    rank = (
        col("before")
        + F.sum("weight").over(range_window.orderBy("value"))
        - col("weight")
    )
    groups = values.withColumn("rank", rank).groupBy(*keys, *_SUMMARY_STAT_COLUMNS)
    return groups.agg(
        *(interpolate_at(position).alias(name) for name, position in positions.items())
    )


def _with_group_stats(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row to its group's `summary`, using a scalar subquery if `keys` is empty."""
    if keys:
        return attach(df, summary, keys)
    global_stats = summary.select(array(struct("*"))).scalar()
    return df.withColumn("figures", global_stats).select(*df.columns, inline("figures"))


def with_iqr_fences(stats: DataFrame, factor: float) -> DataFrame:
    """Add lower and upper fences at `factor` times the IQR below `q1` and above `q3`."""
    margin = factor * (col("q3") - col("q1"))
    return stats.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def classify_iqr_outlier() -> Column:
    """Label a `value` outside its IQR fences as `low` or `high`; null if on or between them."""
    value = col("value")
    return when(is_less_after_rounding(value, col("lower_fence")), "low").when(
        is_less_after_rounding(col("upper_fence"), value), "high"
    )


def compute_box_plot_statistics(
    counts: DataFrame, keys: Sequence[str], factor: float = 1.5
) -> DataFrame:
    """Compute the `describe` statistics, the mode and the box plot whiskers for each group.

    Ties for `mode_value` resolve to the smallest value. `whisker_low` and `whisker_high` are the
    most extreme values within the fences, and `beyond_whiskers` counts the outliers.
    """
    stats = with_iqr_fences(describe(counts, keys), factor)
    values = _with_group_stats(counts, stats, keys).withColumn(
        "inside", classify_iqr_outlier().isNull()
    )
    stat_columns = (*_SUMMARY_STAT_COLUMNS[1:], *QUARTILES)
    return values.groupBy(*keys).agg(
        total("weight").alias("readings"),
        *(F.max(name).alias(name) for name in stat_columns),
        expr("min_by(value, struct(-weight, value)) AS mode_value"),
        expr("min(value) FILTER (WHERE inside) AS whisker_low"),
        expr("max(value) FILTER (WHERE inside) AS whisker_high"),
        total(expr("if(inside, 0, weight)")).alias("beyond_whiskers"),
    )


def compute_histogram(counts: DataFrame, bins: int, count_column: str) -> DataFrame:
    """Compute `bins` equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge. A single distinct value uses the range `value +/- 0.5`,
    and empty input produces no bins.
    """
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    if low is None:
        low, high, bins = 0.0, 0.0, 0
    if low == high:
        low, high = low - 0.5, high + 0.5

    bin_index = floor(round_float_noise(bins * (col("value") - low) / (high - low)))
    binned = counts.select(least(bin_index + 1, lit(bins)).alias("bin"), "weight")
    empty_bins = counts.sparkSession.range(1, bins + 1, numPartitions=1).selectExpr(
        "id", "0L"
    )
    bin_number = col("bin")
    return (
        binned.union(empty_bins)
        .groupBy("bin")
        .agg(F.sum("weight").alias(count_column))
        .select(
            bin_number.cast("int").alias("bin_number"),
            (low + (high - low) * (bin_number - 1) / bins).alias("lower_edge"),
            (low + (high - low) * bin_number / bins).alias("upper_edge"),
            count_column,
        )
    )
