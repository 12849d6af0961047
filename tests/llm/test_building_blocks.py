from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, pmod, when, xxhash64

from stationwise.llm import collisions, components
from stationwise.llm.arrays import TextBatch, minimizer_runs
from stationwise.llm.corpus import ensure_replayable, store, stored_step
from stationwise.llm.spans import merge_spans
from stationwise.plans.scratch import scratch_scope
from tests.llm.graphs import find_component_roots

byte_strings = st.lists(
    st.text("ab \n\x00é", max_size=40).map(str.encode), min_size=1, max_size=6
)


@given(byte_strings, st.integers(1, 50))
def test_chunks_cover_each_text_and_word_exactly_once(strings, max_bytes):
    texts = TextBatch.of(pa.array([b"cut off", *strings])[1:])
    words = []
    for row_slice, chunk in texts.parts(max_bytes):
        assert chunk.to_list() == strings[row_slice]
        starts, ends, offsets = chunk.words()
        chunk_words = chunk.cut(starts, ends).to_list()
        words += [chunk_words[start:end] for start, end in zip(offsets, offsets[1:])]
    assert words == [string.split() for string in strings]


@given(byte_strings, st.integers(1, 9), st.integers(0, 8))
def test_minimizer_runs_cover_each_window_once_and_are_content_defined(
    strings, ngram_size, extra_bytes
):
    texts = TextBatch.of(pa.array(strings))
    window_size = ngram_size + extra_bytes
    windows, minimizers = [], {}
    for minimizer, row, start, end in zip(
        *minimizer_runs(*texts, window_size, ngram_size)
    ):
        for offset in range(start, end - window_size + 1):
            windows.append((row, texts.data[offset : offset + window_size].tobytes()))
            assert minimizers.setdefault(windows[-1][1], minimizer) == minimizer
    assert windows == [
        (row, string[offset : offset + window_size])
        for row, string in enumerate(strings)
        for offset in range(len(string) - window_size + 1)
    ]


def test_collision_candidates_include_all_duplicates_under_key_skew(spark, monkeypatch):
    monkeypatch.setattr(collisions, "ENTRIES_PER_BUCKET", 500)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(pmod(xxhash64("id"), 40_000))
    input_df = store(spark.range(30_000, numPartitions=5).withColumn("key", skewed_key))

    def extract_entries(batch):
        for start in range(0, len(batch), 700):
            chunk = batch[start : start + 700]
            yield chunk["key"].to_numpy().view(np.uint64), chunk["id"].to_numpy()

    candidates_df = collisions.find_collision_candidates(
        input_df, extract_entries, {"id": "long"}, 30_000
    )
    candidate_counts = Counter(row.id for row in candidates_df.collect())
    input_rows = input_df.collect()
    key_counts = Counter(row.key for row in input_rows)
    expected_ids = {row.id for row in input_rows if key_counts[row.key] > 1}
    assert set(candidate_counts.values()) == {1}
    assert (
        expected_ids <= set(candidate_counts)
        and len(candidate_counts) <= len(expected_ids) + 4
    )


@pytest.mark.parametrize("links_per_group", [1_000_000, 150])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, monkeypatch, links_per_group
):
    monkeypatch.setattr(components, "LINKS_PER_GROUP", links_per_group)
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((9_000, leaf) for leaf in range(200, 400)),
        (7_000, 7_000),
    ]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(150)]
    components_df = components.connected_components(
        spark.createDataFrame(edges * 2, components.LINKS)
    )
    expected = [
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    ]
    assert sorted(components_df.collect()) == sorted(expected)


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [
        (1, 0, 9),
        (1, 2, 3),
        (1, 9, 12),
        (1, 13, 15),
        (1, 13, 15),
        (1, 20, 21),
        (2, 4, 5),
    ]
    merged_df = merge_spans(
        spark.createDataFrame(spans, "id long, start int, end int"), ["id"]
    )
    assert sorted(merged_df.collect()) == [
        (1, [0, 13, 20], [12, 15, 21]),
        (2, [4], [5]),
    ]


def test_stored_step_deletes_intermediates_and_keeps_result_until_scope_exit(spark):
    def get_storage_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    @stored_step
    def run_step():
        intermediate_df = store(spark.range(3))
        storage_dirs.append(get_storage_dir(intermediate_df))
        return intermediate_df.filter("id > 0")

    storage_dirs = []
    with scratch_scope():
        result_df = run_step()
        storage_dirs.append(get_storage_dir(result_df))
        assert result_df.count() == 2
        assert [path.exists() for path in storage_dirs] == [False, True]
    assert not storage_dirs[1].exists()


def test_ensure_replayable_materializes_only_when_row_order_is_nondeterministic(spark):
    scan_df = store(spark.range(9)).filter("id > 2").select("id")
    assert ensure_replayable(scan_df) is scan_df
    assert set(ensure_replayable(scan_df.distinct()).inputFiles()).isdisjoint(
        scan_df.inputFiles()
    )
