"""Tests for the shared plan helpers: correctness on skewed data and partition balance."""

from __future__ import annotations

import itertools
import random
import subprocess
import sys
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql.functions import (
    explode,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from stationwise import Model
from stationwise.operators import clipping
from stationwise.operators.catalog import register_views
from stationwise.plans import sizes
from stationwise.plans.distribution import (
    compute_box_plot_statistics,
    describe,
    compute_histogram,
    value_counts,
    find_high_cardinality_groups,
)
from stationwise.plans.joins import attach
from stationwise.plans.ranking import (
    assign_sequential_ids,
    assign_unique_ids,
    sample_by_hash,
)
from stationwise.plans.scratch import materialize, create_scratch_folder, scratch_scope
from stationwise.plans.sequences import pair_consecutive_readings
from stationwise.plans.together import run_concurrently
from stationwise.queries import all_queries
from tests.builders import START, make_single_series_model
from tests.compare import assert_same_rows, collect_sorted_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of the final stage."""
    # Select all columns so the optimizer does not prune steps that only add a column.
    partition_counts = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.fixture
def many_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    return session


def make_skewed_join_inputs(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 200 END AS key"
    lookup = spark.range(150).selectExpr("id AS key", "-id AS detail")
    return spark.range(6000).selectExpr("id", key_expr), lookup


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(without_broadcast, monkeypatch, how):
    monkeypatch.setattr(sizes, "ROWS_PER_GROUP", 50)
    df, lookup = make_skewed_join_inputs(without_broadcast)
    assert_same_rows(attach(df, lookup, ["key"], how), df.join(lookup, "key", how))


def test_hot_and_null_keys_are_spread_across_partitions(many_tasks, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_GROUP", 50)
    df, lookup = make_skewed_join_inputs(many_tasks)
    joined = attach(df, lookup, ["key"], "left")
    assert "Broadcast" not in get_physical_plan(joined)
    assert get_max_partition_fraction(joined) < 0.12
    assert get_max_partition_fraction(df.join(lookup, "key", "left")) >= 1 / 3


def test_exact_duplicates_are_spread_across_partitions(many_tasks, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_GROUP", 50)
    duplicates = many_tasks.range(6000, numPartitions=20).selectExpr(
        "id DIV 6000 AS key"
    )
    _, lookup = make_skewed_join_inputs(many_tasks)
    assert get_max_partition_fraction(attach(duplicates, lookup, ["key"])) <= 0.25


def test_small_aggregate_of_large_table_is_broadcast(spark):
    large_df = spark.range(3_000_000).selectExpr("id % 5 AS key")
    summary = large_df.groupBy("key").count()
    assert not sizes.fits_broadcast(summary)
    plan = get_physical_plan(attach(large_df, summary, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_with_large_uncompressed_size_is_not_broadcast(spark):
    lookup = materialize(
        spark.range(20_000).selectExpr("id", "repeat('x', 1000) AS name")
    )
    assert sizes.get_source_bytes(lookup) < 1_000_000
    assert "Broadcast" not in get_physical_plan(attach(spark.range(5), lookup, ["id"]))


def test_detects_high_cardinality_group_regardless_of_file_size(spark):
    df = spark.range(sizes.VALUES_PER_GROUP + 2).selectExpr(
        "id > 0 AS wide", "id AS value"
    )
    assert collect_sorted_rows(
        find_high_cardinality_groups(value_counts(df, ["wide"]), ["wide"]), "wide"
    ) == [(True,)]


def test_distributed_and_task_local_sigma_clipping_match(spark):
    series = {
        "stuck": [(23.7, 10**6), (23.700001, 1), (999.9, 1)],
        "barely moved": [(23.7, 10**6), (23.7 + 1e-12, 1)],
        "constant": [(0.1, 3)],
    }
    rows = [
        (name, "0007", *count) for name, counts in series.items() for count in counts
    ]
    counts = spark.createDataFrame(rows, ["station_id", "sensor_id", "value", "weight"])
    task_local_result = clipping._clip_within_tasks(counts, 3.0)
    assert_same_rows(clipping._clip_distributed(counts, 3.0), task_local_result)
    assert [z for (z,) in collect_sorted_rows(task_local_result, "z_score")][:2] == [
        pytest.approx(999.9995)
    ] * 2


def test_register_views_triggers_no_spark_jobs(without_broadcast, awkward_dir):
    model = Model.of(**Model.read(without_broadcast, awkward_dir).tables())
    sc = without_broadcast.sparkContext
    run_concurrently(
        without_broadcast, lambda: sc.setJobGroup("views", "") or register_views(model)
    )
    assert sc.statusTracker().getJobIdsForGroup("views") == []


def test_pairs_consecutive_readings_across_bucket_boundaries(spark, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_GROUP", 3)
    rng = random.Random(5)
    steps = [0, 0, 0, 1, 1, 4_000, 9_000_000, 3_000_000_000, 90_000_000_000]
    offsets = itertools.accumulate(rng.choices(steps, k=500))
    readings = [
        (START + timedelta(microseconds=offset), rng.randrange(3)) for offset in offsets
    ]
    readings += readings[:1] * 20
    expected = [
        (*a, *b) for a, b in itertools.pairwise(sorted(readings)) if a[0] < b[0]
    ]
    pairs = pair_consecutive_readings(
        make_single_series_model(spark, readings).observations
    )
    assert (
        collect_sorted_rows(pairs, "ts", "value", "next_ts", "next_value") == expected
    )


def test_skewed_series_day_is_spread_across_partitions(many_tasks, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_GROUP", 100)
    readings = [(START + timedelta(seconds=second), 20) for second in range(6000)]
    assert (
        get_max_partition_fraction(
            pair_consecutive_readings(
                make_single_series_model(many_tasks, readings).observations
            )
        )
        < 0.15
    )


@pytest.mark.parametrize(
    "widest", [1, 20, 10_000], ids=["all wide", "some wide", "none wide"]
)
def test_quartiles_are_exact(without_broadcast, monkeypatch, widest):
    monkeypatch.setattr(sizes, "VALUES_PER_GROUP", widest)
    rng = np.random.default_rng(3)
    groups = {
        "single": [4.5],
        "pair": [-1.0, 3.0],
        "constant": [0.1] * 7,
        "around zero": rng.normal(0, 1e-3, 101),
        "one cell": 20 + rng.random(200) * 1e-6,
        "repeats": rng.integers(0, 5, 302),
        "far apart": [-1e12, -5.0, 0.0, 1e-12, 7.0, 1e12],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = without_broadcast.createDataFrame(rows, "name string, value double")
    counts = value_counts(df, ["name"])
    for name, size, min_value, max_value, mean, stddev, *quartiles in describe(
        counts, ["name"]
    ).collect():
        values = groups.pop(name)
        assert (size, min_value, max_value) == (len(values), min(values), max(values))
        assert quartiles == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-13
        )
        assert mean == pytest.approx(
            np.mean(values), abs=1e-3 if name == "far apart" else 1e-12
        )
        assert stddev == (pytest.approx(np.std(values, ddof=1)) if size > 1 else None)
    assert not groups


def test_box_plot_whiskers_include_value_at_iqr_fence(spark):
    values = explode(lit([10, 20, 21, 22, 23, 24, 25, 26, 31])).alias("value")
    stats = compute_box_plot_statistics(
        value_counts(spark.range(1).select(values), []), []
    ).first()
    assert (stats.q1, stats.q3, stats.whisker_low, stats.whisker_high) == (
        21,
        25,
        20,
        31,
    )
    assert (stats.beyond_whiskers, stats.mode_value) == (1, 10)


def test_histogram_includes_last_bin_edge_and_expands_zero_width_range(spark):
    multi_value_hist = compute_histogram(
        value_counts(spark.range(11), [], "id"), 5, "n"
    )
    assert [row[-1] for row in collect_sorted_rows(multi_value_hist)] == [2, 2, 2, 2, 3]
    single_value_hist = compute_histogram(
        value_counts(spark.range(7, 8), [], "id"), 2, "n"
    )
    assert collect_sorted_rows(single_value_hist) == [
        (1, 6.5, 7.0, 0),
        (2, 7.0, 7.5, 1),
    ]


def test_sequential_ids_are_contiguous_across_partitions(many_tasks):
    df = many_tasks.range(500).selectExpr("id * 7 % 500 AS place")
    numbered = assign_sequential_ids(df, "number", ["place"], after=10)
    assert collect_sorted_rows(numbered) == [
        (position + 11, position) for position in range(500)
    ]
    assert get_max_partition_fraction(numbered) < 0.5


def test_unique_ids_are_independent_of_partitioning(spark):
    df = spark.range(150_000)
    first, second = (
        assign_unique_ids(input_df, "n", after=9)
        for input_df in (df, df.repartition(5))
    )
    assert first.selectExpr("count(DISTINCT n)", "min(n) > 9").first() == (
        150_000,
        True,
    )
    assert first.subtract(second).isEmpty()


def test_hash_sample_matches_global_sort_and_limit(spark):
    df = spark.range(20_000)
    expected = df.orderBy(shiftrightunsigned(xxhash64("id"), 12)).limit(300)
    assert_same_rows(sample_by_hash(df.repartition(7), 300, "id"), expected)


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_table():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path).parent

    unscoped_path = write_scratch_table()
    with scratch_scope():
        scoped_paths = run_concurrently(spark, write_scratch_table, write_scratch_table)
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)
    assert unscoped_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_unscoped_scratch_tables_are_deleted_on_process_exit(tmp_path):
    (tmp_path / "not ours").touch()
    script = f"""
from stationwise.plans.scratch import materialize
from stationwise.session import local_session
assert materialize(local_session(1, {{"spark.checkpoint.dir": "{tmp_path}"}}).range(3)).count() == 3
"""
    # Capturing output waits for the Spark JVM too, as the pipes stay open until it exits.
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, capture_output=True
    )
    assert (tmp_path / "not ours").exists() and not list(tmp_path.glob("stationwise-*"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=sc), "step")


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(all_queries()["find_gaps"](spark, sample_dir))
    assert "GreaterThanOrEqual(ts,2025-01-01" in plan
    assert (
        "ReadSchema: struct<station_id:string,sensor_id:string,ts:timestamp_ntz>"
        in plan
    )
