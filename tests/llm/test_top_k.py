from __future__ import annotations

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from stationwise.llm import queries, top_k
from stationwise.llm.top_k import InvertedIndex, quantize, top_inner_products
from tests.compare import assert_matches_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_vectors, vectors, k, skip_own=True):
    for query_id, query in query_vectors:
        candidates = (row for row in vectors if not skip_own or row[0] != query_id)
        ranked = sorted(
            (-sum(map(mul, query, vector)), vec_id) for vec_id, vector in candidates
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def random_vectors(seed, count, low, high, density):
    rng = np.random.default_rng(seed)
    return rng.integers(low, high, (count, 12)) * (rng.random((count, 12)) < density)


def build_inverted_index(matrix):
    return InvertedIndex(
        pa.table({"vec_id": np.arange(len(matrix)), "vector": matrix.tolist()})
    )


@pytest.mark.parametrize("density", [0.0, 0.05, 0.4, 1.0])
@pytest.mark.parametrize(("low", "high"), [(-900, 900), (-1, 2), (0, 50), (-9, 0)])
def test_pruned_search_matches_brute_force_including_ties(low, high, density):
    matrix = random_vectors(0, 700, low, high, density)
    index = build_inverted_index(matrix)
    for query in [*random_vectors(1, 25, -5, 9, 0.6), *matrix[:10], *-matrix[:10]]:
        ids, scores = index.search(query, 5)
        expected_ids = np.argsort(-(matrix @ query), kind="stable")[:5]
        assert (ids.tolist(), scores.tolist()) == (
            expected_ids.tolist(),
            (matrix @ query)[expected_ids].tolist(),
        )


def test_low_weight_terms_are_probed_for_few_candidates(monkeypatch):
    index = build_inverted_index(random_vectors(0, 5_000, 0, 100, 1.0))
    probe_sizes = []
    original_probe = index._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda *args: probe_sizes.append(len(args[1])) or original_probe(*args),
    )
    index.search(np.array([90, 80, 70, *[1] * 9]), 5)
    assert len(probe_sizes) >= 9 and max(probe_sizes) < 100


def test_search_raises_on_score_overflow():
    with pytest.raises(OverflowError):
        build_inverted_index(np.array([[2**40]])).search(np.array([2**40]), 1)


@pytest.mark.parametrize("skip_own", [True, False])
def test_merges_shard_results_with_many_duplicate_vectors(spark, monkeypatch, skip_own):
    monkeypatch.setattr(top_k, "VALUES_PER_SHARD", 2_000)
    monkeypatch.setattr(top_k, "VALUES_PER_BLOCK", 60)
    matrix = random_vectors(0, 900, -20, 20, 0.7)
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    input_df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    result_df = top_inner_products(
        input_df.filter("vec_id % 20 = 0"), input_df, 4, skip_own
    )
    assert sorted(result_df.collect()) == list(
        reference_top_k(vectors[::20], vectors, 4, skip_own)
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [(-1, [0, 0]), (1, [3, -2]), (2, []), (3, [1, 1, 7]), (4, [3])]
    edge_case_rows = [
        (1, [3, -2]),
        (4, [-8]),
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
    ]
    input_df = spark.createDataFrame(valid_rows + edge_case_rows, VECTORS_SCHEMA)
    input_df = input_df.withColumns(
        dict.fromkeys(("shard", "block", "score", "rank"), lit("other"))
    )
    result_df = top_inner_products(input_df, input_df)
    assert sorted(result_df.collect()) == list(
        reference_top_k(valid_rows, valid_rows, 10)
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [
        [0.5, -0.0001, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [math.inf],
    ]
    input_df = spark.createDataFrame(
        enumerate(vectors), "n int, embedding array<float>"
    )
    rows = sorted(input_df.select("n", quantize(col("embedding"), 1024)).collect())
    assert [row[1] for row in rows] == [[512, -1, 0], [], None, None, None, None, None]


def test_query_matches_sql(spark, sample_dir):
    result_df = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(
        result_df, sample_dir, queries.NEAREST_VECTORS_SQL, tables=["embeddings"]
    )
