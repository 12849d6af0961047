from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stationwise.llm import queries, suffix_dedup
from stationwise.llm.arrays import TextBatch
from stationwise.llm.suffix_dedup import TieredSuffixIndex, remove_repeats
from tests.llm import corpora
from tests.llm.corpora import make_docs_df, sort_rows, generate_text, rank


def reference_suffix_dedup(docs, min_bytes):
    """Yield each document's ID, removed byte spans and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    min_ranks = {}
    for doc_id, text in sorted(encoded_docs, key=lambda doc: rank(doc[0])):
        removal_mask = bytearray(len(text))
        for offset in range(len(text) - min_bytes + 1):
            if min_ranks.setdefault(
                text[offset : offset + min_bytes], rank(doc_id)
            ) < rank(doc_id):
                removal_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def normalize_results(rows):
    return sort_rows(
        (row.doc_id, [*map(tuple, row.removed)], bytes(row.kept)) for row in rows
    )


def test_removes_only_duplicate_spans_of_at_least_50_bytes(spark):
    passage = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWX"
    docs = [
        (2, f"<{passage}>"),
        (1, f"({passage}){passage}"),
        (3, passage[1:]),
        (4, passage[:9]),
    ]
    assert normalize_results(remove_repeats(make_docs_df(spark, docs)).collect()) == [
        (1, [], docs[1][1].encode()),
        (2, [(1, 51)], b"<>"),
        (3, [], docs[2][1].encode()),
        (4, [], docs[3][1].encode()),
    ]


def test_handles_edge_case_rows(spark):
    docs = corpora.make_edge_case_docs()
    rows = remove_repeats(
        corpora.add_conflicting_columns(make_docs_df(spark, docs))
    ).collect()
    assert normalize_results(rows) == sort_rows(reference_suffix_dedup(docs, 50))
    corpora.assert_columns_preserved(rows, "removed", "kept")


def test_removes_boilerplate_and_duplicates_with_small_shards_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_SHARD", 400)
    monkeypatch.setattr(suffix_dedup, "PIECES_PER_BATCH", 7)
    monkeypatch.setattr(suffix_dedup, "CROWDED", 2)
    docs = [
        (n, f"{generate_text(n, 6)} all rights reserved {generate_text(n % 40, 5)}")
        for n in range(300)
    ]
    docs += [(1_000 - n, generate_text(0, 12)) for n in range(150)]
    rows = remove_repeats(
        make_docs_df(spark, docs).repartition(5), min_bytes=17
    ).collect()
    assert normalize_results(rows) == sort_rows(reference_suffix_dedup(docs, 17))


@given(
    st.lists(st.tuples(st.integers(0, 9), st.text("a\0", min_size=5)), min_size=1),
    st.integers(1, 4),
)
def test_tiered_index_matches_across_batches_and_compacts_levels(segments, batch_size):
    segments = sorted(segments)
    index = TieredSuffixIndex(5)
    first_doc_ids = {}
    for start in range(0, len(segments), batch_size):
        ids, texts = zip(*segments[start : start + batch_size])
        matches = index.add(TextBatch.of(pa.array(texts)), np.array(ids))
        assert list(zip(*matches)) == [
            (i, offset)
            for i, text in enumerate(texts)
            for offset in range(len(text) - 4)
            if first_doc_ids.setdefault(text[offset : offset + 5], ids[i]) < ids[i]
        ]
        sizes = [len(level.suffixes) for level in index.levels]
        assert sum(sizes) == len(first_doc_ids)
        assert all(a.bit_length() > b.bit_length() for a, b in zip(sizes, sizes[1:]))


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc_id, spans, kept_bytes in reference_suffix_dedup(
        corpora.read_sample(sample_dir), 50
    ):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(kept_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(queries.suffix_dedup(spark, sample_dir).collect()) == expected
