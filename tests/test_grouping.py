"""Tests that large aggregations and joins bound their partition sizes without changing results."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from stationwise.operators.duplicates import find_duplicate_keys
from stationwise.plans import sizes
from stationwise.plans.joins import attach
from stationwise.plans.scratch import materialize
from stationwise.queries import all_queries, equivalent_sql
from tests import open_results
from tests.compare import assert_matches_sql, collect_sorted_rows

BATCH_SIZE = 100


@pytest.fixture
def portions(spark, monkeypatch):
    """Lower the target partition size and record rows per partition for each repartition by key."""
    dataframe_cls = type(spark.range(0))
    original_repartition = dataframe_cls.repartition
    partition_sizes = []

    def spy_repartition(df, num_partitions, *keys):
        repartitioned_df = original_repartition(df, num_partitions, *keys)
        if keys:
            counts_df = (
                repartitioned_df.selectExpr("spark_partition_id() AS task")
                .groupBy("task")
                .count()
            )
            partition_sizes.extend(count for _, count in counts_df.collect())
        return repartitioned_df

    monkeypatch.setattr(sizes, "ROWS_PER_TASK", BATCH_SIZE)
    monkeypatch.setattr(sizes, "ROWS_PER_GROUP", BATCH_SIZE // 2)
    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    return partition_sizes


def assert_correct_with_bounded_batches(query_name, spark, data_dir, partition_sizes):
    assert_matches_sql(
        all_queries()[query_name](spark, data_dir),
        data_dir,
        equivalent_sql()[query_name],
    )
    assert partition_sizes and max(partition_sizes) < 4 * BATCH_SIZE


def test_duplicates_are_counted_after_single_shuffle(spark, portions):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "if(id = 1, -0.0D, DOUBLE(id)) AS value"
    )
    duplicates_df = find_duplicate_keys(df, "value")
    plan = duplicates_df._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Aggregate|Exchange", plan) == [
        "Aggregate",
        "Aggregate",
        "Exchange",
    ]
    assert collect_sorted_rows(duplicates_df) == [(0, 2)]
    assert max(portions) < 2 * BATCH_SIZE


def test_hot_key_is_counted_across_multiple_partitions(spark, portions):
    df = spark.range(3000, numPartitions=1).selectExpr(
        "id", "if(id < 2000, NULL, id) AS key"
    )
    assert collect_sorted_rows(find_duplicate_keys(df, "key")) == [(None, 2000)]
    assert max(portions) < 4 * BATCH_SIZE


@pytest.mark.parametrize(
    "key", ["id DIV 2", "if(id < 2000, 0, id DIV 2)"], ids=["even", "hot"]
)
def test_join_with_duplicate_keys_uses_bounded_partitions(
    without_broadcast, portions, key
):
    df = without_broadcast.range(3000, numPartitions=1).selectExpr(
        "id", f"{key} AS key"
    )
    joined_df = attach(df, find_duplicate_keys(df, "key"), ["key"])
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2, "Each side is shuffled once"
    actual = joined_df.selectExpr(
        "id", "copies", "spark_partition_id() AS task"
    ).collect()
    expected = df.selectExpr("id", "count(*) OVER (PARTITION BY key)").collect()
    assert sorted((row.id, row.copies) for row in actual) == sorted(
        map(tuple, expected)
    )
    assert max(Counter(row.task for row in actual).values()) < 4 * BATCH_SIZE


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_repartitioned_join_handles_null_and_duplicate_keys(
    without_broadcast, portions, how
):
    df = without_broadcast.range(900).selectExpr(
        "id", "nullif(greatest(id, 600) % 9, 1) AS key"
    )
    lookup_df = without_broadcast.range(14).selectExpr(
        "nullif(id DIV 2, 2) AS key", "id AS found"
    )
    assert collect_sorted_rows(
        attach(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))
    assert portions


def test_wide_row_join_sizes_partitions_by_bytes(spark, portions):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100")
    wide_df = materialize(
        session.range(900).selectExpr("id", "sha2(STRING(id), 512) AS text")
    )
    assert attach(wide_df, session.range(0, 900, 2), ["id"]).count() == 450
    assert not portions


def test_exact_duplicates_uses_bounded_partitions(spark, awkward_dir, portions):
    assert_correct_with_bounded_batches(
        "exact_duplicates", spark, awkward_dir, portions
    )


def test_check_unique_keys_uses_bounded_partitions(spark, awkward_dir, portions):
    assert_correct_with_bounded_batches(
        "check_unique_keys", spark, awkward_dir, portions
    )


def test_duplicates_by_series_uses_bounded_partitions(spark, awkward_dir, portions):
    assert_correct_with_bounded_batches(
        "duplicates_by_series", spark, awkward_dir, portions
    )


def test_incremental_feed_load_uses_bounded_partitions(spark, awkward_dir, portions):
    new_readings_df = all_queries()["incremental_feed_load"](spark, awkward_dir)
    open_results.incremental_feed_load(new_readings_df, awkward_dir)
    assert portions and max(portions) < 4 * BATCH_SIZE


def test_daily_series_rollup_uses_bounded_partitions(spark, awkward_dir, portions):
    assert_correct_with_bounded_batches(
        "daily_series_rollup", spark, awkward_dir, portions
    )


def test_refresh_daily_series_uses_bounded_partitions(spark, awkward_dir, portions):
    assert_correct_with_bounded_batches(
        "refresh_daily_series", spark, awkward_dir, portions
    )


def test_exact_duplicates_totals_uses_bounded_partitions(spark, awkward_dir, portions):
    assert_correct_with_bounded_batches(
        "exact_duplicates_totals", spark, awkward_dir, portions
    )


def test_raw_duplicates_uses_bounded_partitions(spark, awkward_dir, portions):
    assert_correct_with_bounded_batches("raw_duplicates", spark, awkward_dir, portions)
