"""Iterative z-score outlier detection (sigma clipping) per series.

One error code such as 999.9 inflates the standard deviation enough to mask every other outlier. Each
iteration therefore removes the outliers it finds and retests the rest, until no more are found.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from stationwise.functions.aggregates import pooled_mean, pooled_sd
from stationwise.functions.rounding import (
    NOISE_ROUNDING_DECIMALS,
    is_less_after_rounding,
)
from stationwise.plans.distribution import value_counts, find_high_cardinality_groups
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize
from stationwise.schemas import SERIES_KEY
from stationwise.settings import DEFAULT_THRESHOLDS, Thresholds

_OUTLIER_SCHEMA = "station_id string, sensor_id string, value double, flagged_round int, z_score double"


def iterated_zscore_outliers(
    observations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the outlier readings, each with the iteration that flagged it and its z-score at that point.

    The iterations run on value counts. A low-cardinality series runs all its iterations within one
    task; high-cardinality series take one distributed step per iteration.
    """
    counts = value_counts(observations, SERIES_KEY)
    high_cardinality_keys = find_high_cardinality_groups(counts, SERIES_KEY)
    if high_cardinality_keys is None:
        outliers = _clip_within_tasks(counts, thresholds.z_limit)
    else:
        outliers = _clip_within_tasks(
            attach(counts, high_cardinality_keys, SERIES_KEY, "anti"),
            thresholds.z_limit,
        )
        high_cardinality_counts = materialize(
            attach(counts, high_cardinality_keys, SERIES_KEY, "semi")
        )
        outliers = outliers.union(
            _clip_distributed(high_cardinality_counts, thresholds.z_limit)
        )
    flagged = attach(observations, outliers, [*SERIES_KEY, "value"])
    return flagged.select(
        "observation_id", *SERIES_KEY, "ts", "value", "flagged_round", "z_score"
    )


def _clip_within_tasks(counts: DataFrame, z_limit: float) -> DataFrame:
    decimals = NOISE_ROUNDING_DECIMALS

    # Self-contained, so that executors need NumPy and Arrow but not this package.
    def clip_series(series):
        import numpy as np
        import pyarrow as pa

        values = series["value"].to_numpy()
        weights = series["weight"].to_numpy()
        flagged_rounds = np.zeros(len(values), np.int32)
        z_scores = np.zeros(len(values))
        inliers = np.argsort(values)
        while len(inliers) > 1:
            deviations = values[inliers] - np.average(
                values[inliers], weights=weights[inliers]
            )
            deviations -= np.average(deviations, weights=weights[inliers])
            z = deviations / np.sqrt(
                weights[inliers] @ deviations**2 / (weights[inliers].sum() - 1)
            )
            is_outlier = np.round(np.abs(z), decimals) > z_limit
            if not is_outlier.any():
                break
            flagged_rounds[inliers[is_outlier]], z_scores[inliers[is_outlier]] = (
                flagged_rounds.max() + 1,
                z[is_outlier],
            )
            inliers = inliers[~is_outlier]
        result = series.drop_columns("weight").append_column(
            "flagged_round", pa.array(flagged_rounds)
        )
        return result.append_column("z_score", pa.array(z_scores)).filter(
            flagged_rounds > 0
        )

    return counts.groupBy(*SERIES_KEY).applyInArrow(clip_series, _OUTLIER_SCHEMA)


def _clip_distributed(counts: DataFrame, z_limit: float) -> DataFrame:
    """Run sigma clipping with one distributed step per iteration.

    Each iteration's inliers form a range of values, so only that range and the outliers are stored.
    As in `_clip_within_tasks`, the mean is computed in two passes: an initial estimate (`centre`)
    and a correction for floating-point error (`rest`).
    """
    is_outlier = is_less_after_rounding(lit(z_limit), F.abs("z_score"))
    inliers, outlier_dfs = counts, []
    while True:
        ranges = inliers.groupBy(*SERIES_KEY).agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            pooled_mean("weight", "value").alias("centre"),
        )
        in_range = attach(counts, materialize(ranges), SERIES_KEY).filter(
            "value BETWEEN low AND high"
        )
        in_range = in_range.withColumn("offset", col("value") - col("centre"))
        moments = in_range.groupBy(*SERIES_KEY).agg(
            pooled_mean("weight", "offset").alias("rest"),
            pooled_sd("weight", "value").alias("sd"),
        )
        z_score = try_divide(col("offset") - col("rest"), "sd")
        scored = attach(in_range, materialize(moments), SERIES_KEY).withColumn(
            "z_score", z_score
        )
        flagged_round = lit(len(outlier_dfs) + 1).alias("flagged_round")
        new_outliers = scored.filter(is_outlier).select(
            *SERIES_KEY, "value", flagged_round, "z_score"
        )
        outlier_dfs.append(materialize(new_outliers))
        if outlier_dfs[-1].isEmpty():
            return reduce(DataFrame.union, outlier_dfs)
        unconverged_keys = outlier_dfs[-1].select(*SERIES_KEY).distinct()
        inliers = attach(
            scored.filter(~is_outlier), unconverged_keys, SERIES_KEY, "semi"
        )
