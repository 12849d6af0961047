"""Rounding and comparisons that do not depend on floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround

# Digits beyond this decimal place are floating-point noise.
NOISE_ROUNDING_DECIMALS = 9


def round_float_noise(column: Column | str) -> Column:
    return F.round(column, NOISE_ROUNDING_DECIMALS)


def round_half_away(column: Column | str, decimals: int) -> Column:
    return F.round(round_float_noise(column), decimals)


def round_half_even(column: Column | str, decimals: int) -> Column:
    return bround(round_float_noise(column), decimals)


def is_less_after_rounding(left: Column, right: Column) -> Column:
    """Check `left < right` after rounding off floating-point noise.

    The cheap unrounded comparison runs first, so most rows skip the rounding.
    """
    return (left < right) & (round_float_noise(left) < round_float_noise(right))
