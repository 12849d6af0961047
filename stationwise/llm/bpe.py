"""Byte-level BPE encoding and decoding, with a segment tree over each word's pair ranks."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from stationwise.llm.arrays import TextBatch, lengths_to_offsets, concat_ranges
from stationwise.llm.corpus import wrap_with_document_key, row_text, unwrap_with_results
from stationwise.plans.scratch import compute_once

# The byte-level pre-tokenization pattern. Merges never cross the word boundaries it defines.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Each distinct word is merged once per sub-batch, so sub-batches are as large as memory allows.
_PART_BYTES = 3 << 20
_LEAVES_PER_FOREST = 1 << 16
_LISTS_AT_ONCE = 256
# With fewer unfinished words than this, NumPy's overhead outweighs the gain from vectorizing.
_MIN_TOGETHER = 24
_NO_TOKEN = -1
_NO_RANK = (1 << 24) - 1
# The UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. It is serialized to tasks, so only `load` needs the file."""

    # Lookup tables from token id to bytes, and from single byte to token id.
    tokens: TextBatch
    byte_ids: np.ndarray
    # One (left id, right id, merged id) row per merge rule, ordered by rank.
    merges: np.ndarray
    # Added tokens, which always encode to a single id regardless of context.
    added: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a `tokenizers` JSON file. Raises `ValueError` on unsupported options."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        raw_merges = config["model"]["merges"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        # The file stores visible bytes as themselves and remaps the rest starting at U+0100.
        remapped = [
            byte for byte in range(256) if not chr(byte).isprintable() or byte == 32
        ]
        chars = [
            chr(256 + remapped.index(byte) if byte in remapped else byte)
            for byte in range(256)
        ]
        char_to_byte = {ord(char): byte for byte, char in enumerate(chars)}
        learned = ids.keys() - added.keys()
        by_id = {
            ids[token]: token.translate(char_to_byte).encode("latin-1")
            for token in learned
        }
        by_id |= {id_: token.encode() for token, id_ in added.items()}
        tokens = pa.array([by_id.get(id_, b"") for id_ in range(max(by_id) + 1)])
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
        byte_ids = np.array([ids[char] for char in chars])
        return cls(
            TextBatch.of(tokens),
            byte_ids,
            np.array(merges, np.int32).reshape(-1, 3),
            added,
        )

    def spell(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of 32-bit token ids to bytes, skipping null and unknown ids."""
        tokens = pa.concat_arrays([self.tokens.to_arrow(), pa.array([b""])])
        empty_id, texts = len(tokens) - 1, []
        for start in range(0, len(id_lists), _LISTS_AT_ONCE):
            batch = id_lists[start : start + _LISTS_AT_ONCE]
            ids = batch.flatten().fill_null(empty_id).to_numpy()
            token_bytes = TextBatch.of(
                tokens.take(np.minimum(ids.view(np.uint32), empty_id))
            )
            list_offsets = lengths_to_offsets(
                batch.value_lengths().fill_null(0).to_numpy()
            )
            texts.append(
                TextBatch(
                    token_bytes.data, token_bytes.offsets[list_offsets]
                ).to_arrow()
            )
        return pa.concat_arrays(texts)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalizer or further options is supported"
        )


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `token_ids`, the encoding of each full text. Null or empty text gives an empty array."""
    return unwrap_with_results(
        wrap_with_document_key(docs), token_ids=encode(row_text(), vocabulary)
    )


def encode(text: Column, vocabulary: Vocabulary) -> Column:
    """Encode text to token ids, matching the `tokenizers` library without adding special tokens."""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for _, sub_batch in TextBatch.of(texts).parts(_PART_BYTES):
                yield encoder.encode(sub_batch)

    return arrow_udf(encode_batches, "array<int>")(
        make_valid_utf8(coalesce(text, lit("")))
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. A null array gives an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 sequences are replaced with U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.spell(id_lists)

    return make_valid_utf8(
        arrow_udf(decode_batch, "binary")(ids.cast("array<int>")).cast("string")
    )


def encode_and_decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode each full text and decode the resulting ids in a single Python UDF.

    Adds `packed_ids`, the ids as little-endian unsigned 32-bit integers, which is how training jobs
    read them, and the `decoded` text. Both are empty for a null or empty text.
    """

    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for texts in batches:
            for _, sub_batch in TextBatch.of(texts).parts(_PART_BYTES):
                ids = encoder.encode(sub_batch)
                id_bytes = ids.values.to_numpy().astype("<u4").view(np.uint8)
                packed = TextBatch(id_bytes, 4 * ids.offsets.to_numpy()).to_arrow()
                yield pa.StructArray.from_arrays(
                    [packed, vocabulary.spell(ids)], ["ids", "text"]
                )

    result = arrow_udf(round_trip, "ids binary, text binary")(
        make_valid_utf8(row_text())
    )
    rows = compute_once(wrap_with_document_key(docs), "trip", result)
    decoded = make_valid_utf8(col("trip.text").cast("string"))
    return unwrap_with_results(rows, packed_ids=col("trip.ids"), decoded=decoded)


class Encoder:
    """A task-local BPE encoder for batches of texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        left, right, self.merged = np.ascontiguousarray(vocabulary.merges.T, np.int64)
        self.pairs = pd.Index(left << 32 | right)
        self.rank_of_pair = {
            pair: rank for rank, pair in enumerate(self.pairs.tolist())
        }
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self.added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        # Regex engines disagree on recent Unicode letters, so use the one from `tokenizers`.
        self.splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(WORD_PATTERN), "isolated"
        )
        self.opens_word = np.arange(256) > ord(" ")
        self.opens_word[
            [*_SPACE_LEADS, *(token.encode()[0] for token in vocabulary.added)]
        ] = False

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text.

        A space before a visible character always starts a word. Splitting there gives chunks that
        mostly repeat, so they are deduplicated before pre-tokenization and merging.
        """
        splits = np.zeros(len(texts.data) + 1, bool)
        spaces = np.flatnonzero(texts.data[:-1] == ord(" "))
        splits[spaces] = self.opens_word[texts.data[spaces + 1]]
        splits[texts.offsets] = True
        splits = np.flatnonzero(splits)
        chunks = TextBatch(texts.data, splits).to_arrow().dictionary_encode()

        words, ends = [], [0]
        for chunk in TextBatch.of(chunks.dictionary).to_list():
            words += self._words(chunk.decode())
            ends.append(len(words))
        words = pa.array(words, pa.string()).dictionary_encode()
        chunk_tokens = _concat_lists(
            self._word_ids(words.dictionary).take(words.indices), ends
        )
        return _concat_lists(
            chunk_tokens.take(chunks.indices), np.searchsorted(splits, texts.offsets)
        )

    def _words(self, chunk: str) -> list[str]:
        if chunk.removeprefix(" ").isalpha() and not self.added.search(chunk):
            return [chunk]
        words = []
        for part in self.added.split(chunk):
            if part in self.vocabulary.added:
                words.append(part)
            else:
                words += [word for word, _ in self.splitter.pre_tokenize_str(part)]
        return words

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Encode words in batches of similar length. Each token stays at its first byte's index."""
        data, offsets = TextBatch.of(words)
        tokens = self.vocabulary.byte_ids[data]
        depths = np.frexp(np.diff(offsets))[1]
        for depth in np.unique(depths).tolist():
            indices = np.flatnonzero(depths == depth)
            batch_size = max(1, _LEAVES_PER_FOREST >> depth)
            for batch in np.split(indices, range(batch_size, len(indices), batch_size)):
                positions = concat_ranges(offsets[batch], offsets[batch + 1])
                token_mask = (
                    np.arange(1 << depth)
                    < (offsets[batch + 1] - offsets[batch])[:, None]
                )
                padded = np.full(token_mask.shape, _NO_TOKEN)
                padded[token_mask] = tokens[positions]
                self._merge_all(padded)
                tokens[positions] = padded[token_mask]
        for token, id_ in self.vocabulary.added.items():
            if (word_index := words.index(token).as_py()) >= 0:
                tokens[offsets[word_index] : offsets[word_index + 1]] = _NO_TOKEN
                tokens[offsets[word_index]] = id_
        valid = tokens != _NO_TOKEN
        return pa.ListArray.from_arrays(
            lengths_to_offsets(valid)[offsets], tokens[valid].astype(np.int32)
        )

    def _merge_all(self, padded: np.ndarray) -> None:
        """Apply all BPE merges in place to each row of `padded`.

        Each row is one word, padded to a power-of-two width with at least one padding element.
        Leaf i of a word's segment tree packs (rank of the pair starting at i, i) into one integer.
        Inner nodes hold their subtree's minimum, so the root gives the leftmost lowest-ranked pair.
        """

        def get_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self.pairs.get_indexer(left << 32 | right) & _NO_RANK

        def get_rank(left: int, right: int) -> int:
            return self.rank_of_pair.get(left << 32 | right, _NO_RANK)

        num_words, width = padded.shape
        tokens = padded.ravel()
        pos = np.tile(np.arange(width), num_words)
        trees = np.zeros((num_words, 2 * width), np.int64)
        trees[:, width:] = (
            get_ranks(tokens, np.roll(tokens, -1)) * width + pos
        ).reshape(padded.shape)
        level = width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        trees = trees.ravel()
        state = (trees, tokens, (pos + 1) % width, (pos - 1) % width, self.merged)

        offsets = np.arange(num_words) * width
        while (
            len(offsets := offsets[trees[2 * offsets + 1] < _NO_RANK * width])
            >= _MIN_TOGETHER
        ):
            _merge_best_pair(*state, offsets, width, get_ranks, np.minimum)
        state = tuple(map(memoryview, state))
        for offset in offsets.tolist():
            while trees[2 * offset + 1] < _NO_RANK * width:
                _merge_best_pair(*state, offset, width, get_rank, min)


def _merge_best_pair(
    trees,
    tokens,
    next_pos,
    prev_pos,
    merged,
    offset,
    width: int,
    rank_fn: Callable,
    min_fn: Callable,
) -> None:
    """Merge the pair at the root of a word's segment tree and update the three affected leaves.

    `offset` is the word's start in `tokens`: a scalar, or an array to process many words at once.
    """
    tree_offset = 2 * offset
    best = trees[tree_offset + 1]
    left = best & (width - 1)
    right = next_pos[offset + left]
    before = prev_pos[offset + left]
    after = next_pos[offset + right]
    token = merged[best // width]
    tokens[offset + left], tokens[offset + right] = token, _NO_TOKEN
    next_pos[offset + left], prev_pos[offset + after] = after, left
    for leaf, new_rank in (
        (before, rank_fn(tokens[offset + before], token)),
        (left, rank_fn(token, tokens[offset + after])),
        (right, _NO_RANK),
    ):
        node = width + leaf
        value = new_rank * width + leaf
        for _ in range(width.bit_length() - 1):
            trees[tree_offset + node] = value
            node, value = node >> 1, min_fn(value, trees[tree_offset + (node ^ 1)])
        trees[tree_offset + 1] = value


def _concat_lists(
    lists: pa.ListArray, boundaries: np.ndarray | list[int]
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive boundaries."""
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)
