"""Quality filter for repetition within a document, based on word-level suffix arrays."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from stationwise.llm.arrays import (
    TextBatch,
    adjacent_duplicate_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_start_mask,
)
from stationwise.llm.corpus import (
    wrap_with_document_key,
    apply_text_udf,
    row_text,
    unwrap_with_results,
)
from stationwise.plans.scratch import compute_once

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeats",
    "n_repeat_words",
    "repeat_chars",
    "longest_repeat",
)


def judge_repetition(
    docs: DataFrame,
    min_words: int = 5,
    max_fraction: float = 0.2,
    max_repeat_words: int = 100,
) -> DataFrame:
    """Compute repetition metrics for each document and add a boolean `kept` column.

    Words are split on ASCII whitespace. A repeat is a sequence of at least `min_words` words that
    also occurs at another position in the text and is not contained in a longer repeat. A text is
    kept if repeats cover at most `max_fraction` of its word characters and none is longer than
    `max_repeat_words`. Both thresholds are inclusive, and null or empty texts pass. Also adds:

    - `n_words`, `word_chars`: the number of words and their total length in characters.
    - `n_symbols`: the number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeats`: the number of repeats, including first occurrences.
    - `longest_repeat`: the length of the longest repeat, in words.
    - `n_repeat_words`, `repeat_chars`, `repeat_fraction`: coverage of the union of all repeats.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts_col = apply_text_udf(
        partial(_compute_repetition_counts, min_words), schema, row_text()
    )
    keyed_docs = compute_once(wrap_with_document_key(docs), "counts", counts_col)
    counts = {name: col("counts")[name] for name in _COUNT_COLUMNS}
    fraction = counts["repeat_chars"] / greatest(counts["word_chars"], lit(1))
    passes_filter = (fraction <= max_fraction) & (
        counts["longest_repeat"] <= max_repeat_words
    )
    return unwrap_with_results(
        keyed_docs, **counts, repeat_fraction=fraction, kept=passes_filter
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) length of adjacent suffixes.

    The last symbol must be a unique sentinel. Each round of prefix doubling sorts only the suffixes
    that are still tied. The ranks saved from each round then give the LCP lengths bit by bit.
    """
    order = np.argsort(symbols)
    keys = symbols[order]
    tied = np.arange(len(symbols))
    rank = np.zeros(len(symbols), np.int32)
    rank_history = []
    while len(tied):
        is_run_start = run_start_mask(keys)
        rank[order[tied]] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[adjacent_duplicate_mask(is_run_start)]
        suffixes = order[tied]
        keys = (
            rank[suffixes].astype(np.int64) << 32
            | rank[suffixes + (1 << len(rank_history))]
        )
        rank_history.append(rank.copy())
        key_order = np.argsort(keys, kind="stable")
        order[tied], keys = suffixes[key_order], keys[key_order]

    left, right = order[:-1].copy(), order[1:].copy()
    while rank_history:
        rank = rank_history.pop()
        matches = np.flatnonzero(rank[left] == rank[right])
        left[matches] += 1 << len(rank_history)
        right[matches] += 1 << len(rank_history)
    return order, left - order[:-1]


def _repeat_lengths(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that recurs in its text.

    This is the depth of the innermost LCP interval containing the word's suffix. All texts share
    one suffix array, in which each text has a disjoint alphabet and its own sentinel.
    """
    sentinels = np.arange(len(offsets) - 1) << 32
    symbols = np.insert(
        (offsets_to_segment_ids(offsets) << 32) + word_ids + 1, offsets[1:], sentinels
    )
    order, lcp = suffix_array(symbols)
    lcp = np.pad(lcp, 1)
    depth = np.empty(len(symbols), np.int64)
    depth[order] = np.maximum(lcp[:-1], lcp[1:])
    return np.delete(depth, offsets[1:] + np.arange(len(sentinels)))


def _compute_repetition_counts(min_words: int, texts: TextBatch) -> pa.Array:
    words = texts.words()
    word_ids = (
        texts.cut(words.starts, words.ends)
        .to_arrow()
        .dictionary_encode()
        .indices.to_numpy()
    )
    lengths = _repeat_lengths(word_ids, words.offsets)
    lengths[lengths < min_words] = 0
    positions = np.arange(len(lengths))
    max_ends = np.maximum.accumulate(positions + lengths)
    is_covered = max_ends > positions
    is_maximal = run_start_mask(max_ends) & (lengths > 0)
    longest = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(
        longest, offsets_to_segment_ids(words.offsets)[is_maximal], lengths[is_maximal]
    )

    # Count UTF-8 characters by skipping continuation bytes, whose top two bits are 10.
    char_offsets = lengths_to_offsets(texts.data >> 6 != 2)
    word_chars = char_offsets[words.ends] - char_offsets[words.starts]

    def sum_per_document(word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[words.offsets])

    raw_texts = texts.to_list()
    lines_per_doc = (
        [line for line in text.split(b"\n") if line.strip()] for text in raw_texts
    )
    counts = {
        "n_words": np.diff(words.offsets),
        "word_chars": sum_per_document(word_chars),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
        ],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeats": sum_per_document(is_maximal),
        "n_repeat_words": sum_per_document(is_covered),
        "repeat_chars": sum_per_document(word_chars * is_covered),
        "longest_repeat": longest,
    }
    return pa.record_batch(counts).to_struct_array()
