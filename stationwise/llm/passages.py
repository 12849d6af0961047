"""Find exact duplicate passages, regardless of paragraph boundaries.

Word n-grams are selected as fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lead,
    struct,
    zip_with,
)

from stationwise.llm.arrays import (
    TextBatch,
    hashed_words,
    minimizer_runs,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    make_span_hasher,
)
from stationwise.llm.collisions import Entries, find_collision_candidates
from stationwise.llm.corpus import DOCUMENT_KEY, store, stored_step, total_bytes
from stationwise.llm.spans import SPAN_KEY, exclude_first_document
from stationwise.plans.joins import attach

# Each selected n-gram (excerpt) is identified by a 96-bit hash.
_HASH_COLUMNS = ["high", "low"]
_EXCERPT_COLUMN_TYPES = {
    "high": "long",
    "low": "int",
    "id": "long",
    "version": "long",
    "start": "int",
    "end": "int",
}
_CONTEXT_WORDS_TYPE = "array<struct<word: long, edge: int>>"


@stored_step
def repeated_passages(texts: DataFrame, passage_words: int) -> DataFrame:
    """Return spans covering the passages that also occur in an earlier document, `first`.

    Any `passage_words` consecutive words shared by two documents contain a common selected n-gram
    of 60% that length. These n-grams overlap within a passage. Those at the passage boundaries are
    compared with the document that retains them and extended for as long as the words match.
    """
    ngram_size = math.ceil(0.6 * passage_words)
    ngrams = store(_find_colliding_excerpts(texts, passage_words, ngram_size))
    duplicates = store(exclude_first_document(ngrams, _HASH_COLUMNS))
    boundary_ngrams = store(_filter_boundary_repeats(duplicates))
    to_compare = boundary_ngrams.unionByName(
        _find_first_occurrences(ngrams, boundary_ngrams)
    )
    with_context = store(
        _with_context_words(texts, to_compare, ngram_size, passage_words - ngram_size)
    )
    return duplicates.drop(*_HASH_COLUMNS).unionByName(_extend_matches(with_context))


def _find_colliding_excerpts(
    texts: DataFrame, passage_words: int, ngram_size: int
) -> DataFrame:
    """Find collision candidates among the minimum-hash n-grams of each `passage_words` window."""

    def winnow(batch: pa.RecordBatch) -> Entries:
        for rows, chunk in TextBatch.of(batch["text"]).parts():
            words, hashes = hashed_words(chunk)
            runs = minimizer_runs(hashes, words.offsets, passage_words, ngram_size)
            first = concat_ranges(runs.start, runs.end - ngram_size + 1)
            minimizers = np.repeat(
                runs.minimizer, runs.end - ngram_size + 1 - runs.start
            )
            hash_high = make_span_hasher(hashes)
            hash_low = make_span_hasher(hashes, seed=1)
            first = np.sort(
                first[
                    hash_high(slice(None, -ngram_size), slice(ngram_size, None))[first]
                    == minimizers
                ]
            )
            first = first[run_start_mask(first)]
            stop = first + ngram_size
            row = np.searchsorted(words.offsets, first, "right") - 1
            base = chunk.offsets[row]
            start = words.starts[first] - base
            end = words.ends[stop - 1] - base
            document_key = (batch[name].to_numpy()[rows][row] for name in DOCUMENT_KEY)
            key = hash_high(first, stop)
            yield key, key, hash_low(first, stop), *document_key, start, end

    expected_entries = total_bytes(texts) / (passage_words - ngram_size + 2) / 2
    return find_collision_candidates(
        texts, winnow, _EXCERPT_COLUMN_TYPES, expected_entries
    )


def _filter_boundary_repeats(duplicates: DataFrame) -> DataFrame:
    """Keep duplicates not overlapped on both sides by others with the same `first` document."""
    window = Window.partitionBy(*DOCUMENT_KEY, "first").orderBy("start")
    overlaps_prev = lag("end").over(window) > col("start")
    overlaps_next = lead("start").over(window) < col("end")
    flagged = duplicates.distinct().withColumn("inside", overlaps_prev & overlaps_next)
    return flagged.filter("inside IS NOT TRUE").drop("inside")


def _find_first_occurrences(ngrams: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Find the first occurrence of each duplicate n-gram in the document that retains it."""
    original_keys = duplicates.select(
        *_HASH_COLUMNS, col("first").alias("id")
    ).distinct()
    originals = attach(ngrams, original_keys, [*_HASH_COLUMNS, "id"], "semi")
    earliest = originals.groupBy(*_HASH_COLUMNS).agg(
        F.min(struct(*SPAN_KEY)).alias("place")
    )
    return earliest.select(*_HASH_COLUMNS, "place.*", col("place.id").alias("first"))


def _with_context_words(
    texts: DataFrame, ngrams: DataFrame, ngram_size: int, context_size: int
) -> DataFrame:
    """Add up to `context_size` words `before` and `after` each n-gram, nearest first.

    Each entry holds the word's hash, `word`, and the offset of its outer boundary, `edge`.
    """
    columns = _EXCERPT_COLUMN_TYPES | {"first": "long"}

    def extract_context(chunk: TextBatch, spans: pa.ListArray) -> pa.RecordBatch:
        words, hashes = hashed_words(chunk)
        result = dict(zip(columns, spans.flatten().flatten()))
        row = offsets_to_segment_ids(spans.offsets.to_numpy())
        base = chunk.offsets[row]
        first = np.searchsorted(words.starts, base + result["start"].to_numpy())
        stop = first + ngram_size

        def gather_words(
            nearest: np.ndarray, step: int, available: np.ndarray, bounds: np.ndarray
        ):
            offsets = lengths_to_offsets(np.minimum(available, context_size))
            ngram_idx = offsets_to_segment_ids(offsets)
            word_idx = nearest[ngram_idx] + step * (
                np.arange(len(ngram_idx)) - offsets[ngram_idx]
            )
            fields = {
                "word": hashes[word_idx].view(np.int64),
                "edge": np.int32(bounds[word_idx] - base[ngram_idx]),
            }
            return pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            )

        result["before"] = gather_words(
            first - 1, -1, first - words.offsets[row], words.starts
        )
        result["after"] = gather_words(
            stop, 1, words.offsets[row + 1] - stop, words.ends
        )
        return pa.record_batch(result)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in TextBatch.of(batch["text"]).parts():
                yield extract_context(chunk, batch["wanted"][rows])

    spans_by_doc = ngrams.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct(*columns)).alias("wanted")
    )
    texts_with_spans = attach(texts, spans_by_doc, DOCUMENT_KEY).select(
        "text", "wanted"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    return texts_with_spans.mapInArrow(
        process_batches,
        f"{schema}, before {_CONTEXT_WORDS_TYPE}, after {_CONTEXT_WORDS_TYPE}",
    )


def _extend_matches(ngrams: DataFrame) -> DataFrame:
    """Extend each duplicate's span over the context words that match the original's."""
    context_cols = (
        col(f"{side}.word").alias(f"kept_{side}") for side in ("before", "after")
    )
    originals = (
        ngrams.filter("id = first").select(*_HASH_COLUMNS, *context_cols).distinct()
    )

    def extend_boundary(side: str, boundary_col: str) -> Column:
        matches = zip_with(f"{side}.word", f"kept_{side}", lambda x, y: x.eqNullSafe(y))
        match_length = (
            array_position(array_append(matches, False), False).cast("int") - 1
        )
        return coalesce(get(f"{side}.edge", match_length - 1), boundary_col).alias(
            boundary_col
        )

    return attach(ngrams.filter("id > first"), originals, _HASH_COLUMNS).select(
        *DOCUMENT_KEY,
        extend_boundary("before", "start"),
        extend_boundary("after", "end"),
        "first",
    )
