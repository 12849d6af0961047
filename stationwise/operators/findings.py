"""Top-N findings for each data quality check."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, lit

from stationwise.plans.ranking import rank_top_n
from stationwise.schemas import READING_COLUMNS


def first_findings(checks: Mapping[str, DataFrame], top_n: int = 20) -> DataFrame:
    """Return the `top_n` findings per check, with its `check_name` and total `findings` count.

    Exact duplicates are ranked by most copies and then latest timestamp, near-duplicates by
    shortest interval and then station name, and outliers by highest value. Columns that a check
    lacks are null.
    """
    sort_keys = {
        "exact_duplicates": (desc("copies"), desc("ts")),
        "near_duplicates": (col("next_ts") - col("ts"), "station_name"),
    }

    def rank_findings(name: str, findings: DataFrame) -> DataFrame:
        tiebreakers = (
            column
            for column in (*READING_COLUMNS, "observation_id")
            if column in findings.columns
        )
        ranked = rank_top_n(
            findings, top_n, *sort_keys.get(name, [desc("value")]), *tiebreakers
        )
        total = findings.select(count("*")).scalar().alias("findings")
        return ranked.select(
            lit(name).alias("check_name"), "ranking", total, *findings.columns
        )

    per_check = (rank_findings(*check) for check in checks.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), per_check
    )
