from __future__ import annotations

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from stationwise.llm import bpe, queries
from stationwise.llm.arrays import TextBatch
from tests.llm import corpora
from tests.llm.corpora import make_docs_df

FRAGMENTS = [*" \n\t\r\x1c\x85\xa0\u2003\u3000'.<1é中😀\u088f"]
FRAGMENTS += ["  ", "'s", "'ll", "the", "aaa", "<|endoftext|>"]
TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(queries.load_production_vocabulary())


def assert_encodings_match(encoder, reference_tokenizer, texts):
    expected = [
        encoding.ids
        for encoding in reference_tokenizer.encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert encoder.encode(TextBatch.of(pa.array(texts))).to_pylist() == expected


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_encode_matches_reference_on_arbitrary_text(encoder, library, texts):
    assert_encodings_match(encoder, library, texts)


def test_pretokenization_matches_reference_across_unicode(encoder, library):
    chars = map(chr, [*range(0x3400), *range(0xE000, 0x32000, 37)])
    assert_encodings_match(
        encoder, library, [f"the{char}re  {char}'s {char}" for char in chars]
    )


def test_ties_merge_leftmost_first_in_long_and_short_words(encoder, library):
    texts = [char * length for char in "a0-\n" for length in (*range(1, 140), 20_001)]
    assert_encodings_match(encoder, library, texts)


def test_tokenize_and_decode_handle_edge_case_docs(spark, encoder, library):
    docs_df = corpora.add_conflicting_columns(
        make_docs_df(spark, corpora.make_edge_case_docs())
    )
    encoded_df = bpe.tokenize(docs_df, encoder.vocabulary)
    decoded_col = bpe.decode(col("token_ids"), encoder.vocabulary)
    rows = encoded_df.withColumn("decoded", decoded_col).collect()
    assert len(rows) == len(corpora.make_edge_case_docs())
    for row in rows:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert row.decoded == (row.text or "")
    corpora.assert_columns_preserved(rows, "token_ids")


def test_decode_matches_reference_on_invalid_token_sequences(spark, encoder, library):
    sequences = [[], [127], [172, 253, 64], [50_256, 99_999, 64], list(range(50_257))]
    input_rows = enumerate([*sequences, None, [None, -1, 64]])
    ids_df = spark.createDataFrame(input_rows, "n int, ids array<int>")
    rows = sorted(
        ids_df.select("n", bpe.decode(col("ids"), encoder.vocabulary)).collect()
    )
    expected = library.decode_batch(sequences, skip_special_tokens=False)
    assert [row[1] for row in rows] == [*expected, "", "a"]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trip_query_matches_reference_on_sample(spark, sample_dir, library):
    expected = []
    for doc_id, text in sorted(corpora.read_sample(sample_dir)):
        ids = library.encode(text, add_special_tokens=False).ids
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        digests = (hashlib.sha256(payload).hexdigest() for payload in (packed, decoded))
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == expected


def test_edge_case_docs_round_trip_in_small_chunks(
    spark, encoder, library, monkeypatch
):
    monkeypatch.setattr(bpe, "_PART_BYTES", 1_000)
    rows = bpe.encode_and_decode(
        make_docs_df(spark, corpora.make_edge_case_docs()), encoder.vocabulary
    ).collect()
    assert len(rows) == len(corpora.make_edge_case_docs())
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (row.packed_ids, row.decoded) == (
            struct.pack(f"<{len(ids)}I", *ids),
            row.text or "",
        )
