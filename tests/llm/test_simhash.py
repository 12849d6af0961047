from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from stationwise.llm import queries, simhash
from tests.llm import corpora
from tests.llm.corpora import make_docs_df, sort_rows, rank
from tests.llm.graphs import find_component_roots


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[i : i + 4]), 42):064b}"
        for i in starts
    ]
    majority_bits = ("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
    return int("0" + "".join(majority_bits), 2)


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_simhash_clusters(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    roots = find_component_roots(find_pairs_within_distance(fingerprints, 4))
    component_ids = {}
    for (doc_id, _), fingerprint in sorted(
        zip(docs, fingerprints), key=lambda pair: rank(pair[0][0])
    ):
        yield doc_id, fingerprint, component_ids.setdefault(
            roots.get(fingerprint, fingerprint), doc_id
        )


def test_masks_cover_every_four_bit_difference():
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    diff_masks = np.bitwise_or.reduce(bits, axis=1)
    masks = simhash.covering_masks(4)
    assert np.any([diff_masks & mask == 0 for mask in masks], axis=0).all()
    assert len(masks) == 31 and min(mask.bit_count() for mask in masks) >= 32


@given(st.sets(st.integers(0, 63), min_size=7), st.integers(0, 6), st.randoms())
def test_refined_masks_extend_parent_mask_without_false_negatives(
    free_bits, distance, rng
):
    parent_mask = 2**64 - 1 - sum(1 << bit for bit in free_bits)
    diff_mask = sum(1 << bit for bit in rng.sample(sorted(free_bits), distance))
    masks = simhash.covering_masks(distance, parent_mask)
    assert all(mask & parent_mask == parent_mask != mask for mask in masks)
    assert any(mask & diff_mask == 0 for mask in masks)


@pytest.mark.parametrize(("bucket_size", "max_distance"), [(8_192, 4), (8, 2)])
def test_components_match_brute_force_for_dense_clusters(
    spark, monkeypatch, bucket_size, max_distance
):
    monkeypatch.setattr(simhash, "BUCKET_SIZE", bucket_size)
    rng = random.Random(0)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(3)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(0, 63, 3), 4)) for _ in range(600)
    )
    fingerprints = {rng.choice(centres) ^ mask for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    actual = simhash.fingerprint_components(fingerprints_df, max_distance).collect()
    roots = find_component_roots(find_pairs_within_distance(fingerprints, max_distance))
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_handles_edge_case_rows(spark):
    docs = corpora.make_edge_case_docs()
    rows = simhash.near_duplicate_groups(
        corpora.add_conflicting_columns(make_docs_df(spark, docs))
    ).collect()
    actual = ((row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows)
    assert sort_rows(actual) == sort_rows(reference_simhash_clusters(docs))


def test_keeps_exactly_one_row_per_cluster(spark):
    docs = corpora.make_edge_case_docs()
    rows = simhash.drop_near_duplicates(
        corpora.add_conflicting_columns(make_docs_df(spark, docs))
    ).collect()
    expected_ids = [-3, 5, 5, 8, *range(11, 16), 2**62, None]
    assert sorted((row.doc_id for row in rows), key=rank) == expected_ids
    assert {(row.doc_id, row.text) for row in rows} <= set(docs)
    corpora.assert_columns_preserved(rows)


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    reference_rows = reference_simhash_clusters(corpora.read_sample(sample_dir))
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_rows
    ]
    assert sorted(queries.simhash_groups(spark, sample_dir).collect()) == expected
