"""Exact substring deduplication across documents, using tiered suffix arrays.

The index is sharded by content: each suffix is assigned by the minimizer of its first `min_bytes`
bytes. Matching suffixes therefore always share a shard, and adjacent suffixes are shuffled together
as one piece of text. Each shard processes its pieces in batches, in document id order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stationwise.llm.arrays import (
    MinimizerRuns,
    TextBatch,
    batch_by_size,
    minimizer_runs,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
    make_span_hasher,
)
from stationwise.llm.collisions import Entries, find_collision_candidates
from stationwise.llm.corpus import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    ensure_replayable,
    row_text,
    store,
    stored_step,
    total_bytes,
    unwrap_with_results,
)
from stationwise.llm.spans import remove_spans, merge_spans

SUFFIXES_PER_SHARD = 100_000
PIECES_PER_BATCH = 2_048
# Skew threshold: a shard with over this multiple of its expected suffix count is redistributed.
CROWDED = 16

# Together with `CROWDED`, this keeps the list of skewed shards under 64 MB for any input.
_MAX_SHARDS = 1 << 28
_PIECES_PER_LOT = 250_000
_LOADS_PER_LOT = 4_000_000
_SPANS = "id long, version long, start long, end long"


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove substrings of at least `min_bytes` bytes also found in a document with a smaller id.

    The result is exact. Texts are treated as UTF-8 bytes and matched against the original input,
    not the deduplicated output. Adds `removed`, the maximal removed spans as (start, end) byte
    offsets, and `kept`, the remaining bytes. `kept` is binary because a span may begin or end
    inside a multi-byte character.

    Texts that are null, empty or shorter than `min_bytes` are unchanged. Repeats within a document
    or between rows with the same id are not removed. Null ids sort last.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    deduplicated = remove_spans(docs, _find_repeated_runs(docs, min_bytes))
    return unwrap_with_results(
        deduplicated, removed=deduplicated["removed"], kept=deduplicated["kept"]
    )


class IndexLevel(NamedTuple):
    """A suffix array over `text`, with the id of the first document containing each suffix."""

    text: np.ndarray
    suffixes: np.ndarray
    holders: np.ndarray


class TieredSuffixIndex:
    """Suffix arrays of geometrically decreasing size, each sorted by the first `depth` bytes.

    Suffixes are deduplicated on that prefix, keeping the first occurrence. There is at most one
    level per power of two, which limits the levels searched per batch and the merges per suffix.
    """

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.levels: list[IndexLevel] = []

    def add(self, pieces: TextBatch, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index a batch of pieces. `ids` must be in ascending order within and across batches.

        Returns the piece index and offset of every suffix that matches one with a smaller id.
        """
        stops = pieces.offsets[1:] - self.depth + 1
        starts = concat_ranges(pieces.offsets[:-1], stops)
        piece_idx = offsets_to_segment_ids(
            lengths_to_offsets(stops - pieces.offsets[:-1])
        )
        prefixes = self._prefixes(pieces.data, starts)
        # Presort on the first eight bytes as integers to speed up the slower string sort.
        order = np.argsort(
            prefixes.astype("S8").view(">u8").astype(np.uint64), kind="stable"
        )
        order = order[np.argsort(prefixes.take(order), kind="stable")]
        is_run_start = run_start_mask(prefixes.take(order))
        distinct_idx = order[is_run_start]
        first_ids = ids[piece_idx[distinct_idx]]

        unseen = np.arange(len(distinct_idx))
        for level in self.levels:
            found, positions = self._scan(level, prefixes.take(distinct_idx[unseen]))
            first_ids[unseen[found]] = level.holders[positions[found]]
            unseen = unseen[~found]
        if len(unseen):
            new_idx = distinct_idx[unseen]
            self._push(
                IndexLevel(
                    *_compact_text(pieces, piece_idx[new_idx], starts[new_idx]),
                    first_ids[unseen],
                )
            )

        first_id_per_suffix = np.empty(len(order), np.int64)
        first_id_per_suffix[order] = first_ids[np.cumsum(is_run_start) - 1]
        is_duplicate = first_id_per_suffix < ids[piece_idx]
        return (
            piece_idx[is_duplicate],
            (starts - pieces.offsets[piece_idx])[is_duplicate],
        )

    def _prefixes(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        windows = np.ndarray(
            len(text) - self.depth + 1, f"S{self.depth}", text, strides=(1,)
        )
        return windows[starts]

    def _scan(
        self, level: IndexLevel, prefixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary search a level for sorted `prefixes` and return a match mask and the positions."""
        level_prefixes = self._prefixes(level.text, level.suffixes)
        positions = np.minimum(
            np.searchsorted(level_prefixes, prefixes), len(level_prefixes) - 1
        )
        return level_prefixes.take(positions) == prefixes, positions

    def _push(self, level: IndexLevel) -> None:
        while self.levels and _size_class(self.levels[-1]) <= _size_class(level):
            older = self.levels.pop()
            text = np.concatenate([older.text, level.text])
            suffixes = np.concatenate(
                [older.suffixes, level.suffixes + len(older.text)]
            )
            # A stable sort of two sorted runs is a single linear merge.
            order = np.argsort(self._prefixes(text, suffixes), kind="stable")
            first_ids = np.concatenate([older.holders, level.holders])
            level = IndexLevel(text, suffixes[order], first_ids[order])
        self.levels.append(level)


def _size_class(level: IndexLevel) -> int:
    return len(level.suffixes).bit_length()


def _compact_text(
    pieces: TextBatch, piece_idx: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop unreferenced pieces and return the remaining text with `starts` remapped to it."""
    lengths = np.diff(pieces.offsets)
    is_used = np.bincount(piece_idx, minlength=len(lengths)) > 0
    return (
        pieces.data[np.repeat(is_used, lengths)],
        starts - np.cumsum(lengths * ~is_used)[piece_idx],
    )


@stored_step
def _find_repeated_runs(docs: DataFrame, depth: int) -> DataFrame:
    segments = _find_candidate_segments(docs, depth)
    pieces = (
        _shard_segments(segments, depth)
        .repartition("shard")
        .sortWithinPartitions("shard", "id")
    )

    def find_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_shard, index = None, None
        for shard, batch in _iter_shard_batches(batches):
            if shard < 0:
                yield batch.select([*DOCUMENT_KEY, "start", "end"])
                continue
            if shard != current_shard:
                current_shard = shard
                index = TieredSuffixIndex(depth)
            piece_idx, offset = index.add(
                TextBatch.of(batch["text"]), batch["id"].to_numpy()
            )
            is_run_start = run_start_mask(piece_idx) | run_start_mask(
                offset - np.arange(len(offset))
            )
            start = batch["start"].to_numpy()[piece_idx] + offset
            spans = batch.select(DOCUMENT_KEY).take(piece_idx[is_run_start])
            spans = spans.append_column("start", pa.array(start[is_run_start]))
            yield spans.append_column(
                "end", pa.array(start[np.roll(is_run_start, -1)] + depth)
            )

    return merge_spans(pieces.mapInArrow(find_duplicate_spans, _SPANS), DOCUMENT_KEY)


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards = batch["shard"].to_numpy()
        for shard_start, shard_end in pairwise(
            [*np.flatnonzero(run_start_mask(shards)), len(shards)]
        ):
            for start in range(shard_start, shard_end, PIECES_PER_BATCH):
                yield shards[shard_start], batch[
                    start : min(start + PIECES_PER_BATCH, shard_end)
                ]


def _compute_minimizer_runs(texts: TextBatch, depth: int) -> MinimizerRuns:
    return minimizer_runs(texts.data, texts.offsets, depth, (depth + 1) // 2)


@stored_step
def _find_candidate_segments(docs: DataFrame, depth: int) -> DataFrame:
    """Return the `text` and `start` offset of each segment whose suffixes may have a match.

    A suffix with a unique minimizer cannot match. This applies to most suffixes, and filtering them
    out keeps the index shuffle close to the size of the corpus.
    """
    texts = wrap_with_document_key(docs).select(
        *DOCUMENT_KEY, row_text().cast("binary").alias("text")
    )
    texts = ensure_replayable(texts)

    def extract_minimizers(batch: pa.RecordBatch) -> Entries:
        for rows, text_batch in TextBatch.of(batch["text"]).parts():
            runs = _compute_minimizer_runs(text_batch, depth)
            ids = batch["id"].to_numpy()[rows][runs.row]
            row_offsets = text_batch.offsets[runs.row]
            yield runs.minimizer, ids, runs.start - row_offsets, runs.end - row_offsets

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in TextBatch.of(batch["text"]).parts():
                starts, ends = batch["starts"][rows], batch["ends"][rows]
                row_idx = offsets_to_segment_ids(starts.offsets.to_numpy())
                start, end = (
                    np.minimum(
                        text_batch.offsets[row_idx] + bounds.flatten().to_numpy(),
                        text_batch.offsets[row_idx + 1],
                    )
                    for bounds in (starts, ends)
                )
                segments = batch[rows].select(DOCUMENT_KEY).take(row_idx)
                segments = segments.append_column("start", starts.flatten())
                yield segments.append_column(
                    "text", text_batch.cut(start, end).to_arrow()
                )

    column_types = {"id": "long", "start": "int", "end": "int"}
    expected_entries = 4 * total_bytes(texts) / depth
    candidate_spans = store(
        merge_spans(
            find_collision_candidates(
                texts.drop("version"),
                extract_minimizers,
                column_types,
                expected_entries,
            ),
            ["id"],
        )
    )
    schema = "id long, version long, start long, text binary"
    return texts.join(candidate_spans, "id").mapInArrow(extract_segments, schema)


def _shard_segments(segments: DataFrame, depth: int) -> DataFrame:
    """Split segments into pieces that cover every suffix, and assign each piece to a `shard`.

    Boilerplate causes skew by giving many different suffixes the same minimizer. The suffixes of a
    skewed shard are redistributed individually, by the hash of their full `depth`-byte prefix.
    """
    num_bytes = total_bytes(segments)
    num_shards = min(max(1, math.ceil(num_bytes / SUFFIXES_PER_SHARD)), _MAX_SHARDS)

    def hash_to_shard(hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % num_shards).astype(np.int32)

    def compute_piece_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_batch in TextBatch.of(batch["text"]).parts():
                runs = _compute_minimizer_runs(text_batch, depth)
                suffix_counts = runs.end - runs.start - depth + 1
                yield pa.record_batch(
                    {"shard": hash_to_shard(runs.minimizer), "load": suffix_counts}
                )

    def preaggregate_loads(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(compute_piece_loads(batches), _LOADS_PER_LOT):
            per_shard = pa.Table.from_batches(chunk).group_by(
                "shard", use_threads=False
            )
            partial_sums = per_shard.aggregate([("load", "sum")])
            yield from partial_sums.rename_columns({"load_sum": "load"}).to_batches()

    shard_loads = (
        segments.select("text")
        .mapInArrow(preaggregate_loads, "shard int, load long")
        .groupBy("shard")
    )
    skewed_shards = shard_loads.agg(F.sum("load").alias("load")).filter(
        col("load") > CROWDED * num_bytes / num_shards
    )
    skewed_shard_ids = skewed_shards.select("shard").toArrow()["shard"].to_numpy()

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_batch in TextBatch.of(batch["text"]).parts():
                runs = _compute_minimizer_runs(text_batch, depth)
                if (
                    is_skewed := np.isin(
                        hash_to_shard(runs.minimizer), skewed_shard_ids
                    )
                ).any():
                    runs = _split_runs_into_suffixes(runs, is_skewed, text_batch, depth)
                source = batch[rows].select([*DOCUMENT_KEY, "start"]).take(runs.row)
                shift = source["start"].to_numpy() - text_batch.offsets[runs.row]
                yield pa.record_batch(
                    {name: source[name] for name in DOCUMENT_KEY}
                    | {"start": runs.start + shift, "end": runs.end + shift}
                    | {"shard": hash_to_shard(runs.minimizer)}
                    | {"text": text_batch.cut(runs.start, runs.end).to_arrow()}
                )

    def split_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batch_by_size(split_into_pieces(batches), _PIECES_PER_LOT):
            yield _deduplicate_pieces(pa.concat_batches(chunk), num_shards)

    return segments.mapInArrow(
        split_and_deduplicate, f"{_SPANS}, shard int, text binary"
    )


def _split_runs_into_suffixes(
    runs: MinimizerRuns, split_mask: np.ndarray, texts: TextBatch, depth: int
) -> MinimizerRuns:
    """Replace each run selected by `split_mask` with one run per suffix."""
    run_starts = runs.start[split_mask]
    stops = runs.end[split_mask] - depth + 1
    starts = concat_ranges(run_starts, stops)
    hashes = make_span_hasher(texts.data)(starts, starts + depth)
    suffix_runs = MinimizerRuns(
        hashes,
        np.repeat(runs.row[split_mask], stops - run_starts),
        starts,
        starts + depth,
    )
    return MinimizerRuns(
        *(
            np.concatenate([old[~split_mask], new])
            for old, new in zip(runs, suffix_runs)
        )
    )


def _deduplicate_pieces(pieces: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    """Deduplicate pieces before the shuffle so that heavily duplicated text does not skew shards.

    A piece that also appears in this batch with a smaller id is already a full match. It is emitted
    with empty text and a negative shard id, so only the copy with the smallest id is indexed.
    """
    ids = pieces["id"].to_numpy()
    text_codes = pieces["text"].dictionary_encode().indices.to_numpy()
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, text_codes, ids)
    is_duplicate = min_ids[text_codes] < ids
    shard_ids = np.where(
        is_duplicate, -1 - ids % num_shards, pieces["shard"].to_numpy()
    ).astype(np.int32)
    spans = pieces.drop_columns(["shard", "text"]).append_column(
        "shard", pa.array(shard_ids)
    )
    return spans.append_column("text", pc.if_else(is_duplicate, b"", pieces["text"]))
