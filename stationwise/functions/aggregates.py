"""Aggregate helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    try_divide,
)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(column), lit(0))


def bitmask_agg(position: Column) -> Column:
    """Aggregate bit positions (0 to 62) into a `long` bitmask.

    Sets of days or hours can then be merged with `bit_or` and counted with `bit_count`, which
    avoids the extra shuffle of a distinct count.
    """
    return bit_or(call_function("shiftleft", lit(1).cast("long"), position))


def percent_of_total(count_col: str) -> Column:
    """Return each row's percentage of the column total.

    Use only on small inputs: the window moves all rows to a single partition.
    """
    return try_divide(
        100.0 * col(count_col), F.sum(count_col).over(Window.partitionBy())
    )


def pooled_mean(count_col: str, mean_col: str) -> Column:
    """Compute the overall mean from per-group counts and means."""
    return F.sum(col(count_col) * col(mean_col)) / F.sum(count_col)


def pooled_mean_over(keys: Sequence[str], count_col: str, mean_col: str) -> Column:
    """Compute `pooled_mean` over a window partitioned by `keys`, aliased as `centre`.

    All rows with the same key are processed by a single task.
    """
    window = Window.partitionBy(*keys)
    weighted_sum = F.sum(col(count_col) * col(mean_col)).over(window)
    return (weighted_sum / F.sum(count_col).over(window)).alias("centre")


def pooled_sd(count_col: str, mean_col: str, variance_col: str | None = None) -> Column:
    """Compute the overall sample standard deviation from per-group statistics.

    `variance_col`, if given, holds each group's population variance. Rows must share a `centre`
    value close to their pooled mean. Centring on it avoids loss of precision, even when the means
    are large and close together or one group dominates.
    """
    ss_within = f"sum({count_col} * {variance_col})" if variance_col else "0"
    moment = f"{count_col} * ({mean_col} - centre)"
    ss_between = f"sum({moment} * ({mean_col} - centre)) - pow(sum({moment}), 2) / sum({count_col})"
    ss_total = f"{ss_within} + if(min({mean_col}) < max({mean_col}), greatest({ss_between}, 0), 0)"
    return expr(f"sqrt(try_divide({ss_total}, sum({count_col}) - 1))")
