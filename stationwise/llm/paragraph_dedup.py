"""Remove exact and near-duplicate paragraphs using MinHash LSH."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    size,
    sort_array,
    struct,
    when,
)

from stationwise.llm.arrays import (
    TextBatch,
    hashed_words,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    make_span_hasher,
)
from stationwise.llm.collisions import Entries, find_collision_candidates
from stationwise.llm.components import LINKS, connected_components
from stationwise.llm.corpus import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    ensure_replayable,
    row_text,
    store,
    stored_step,
    unwrap_with_results,
)
from stationwise.llm.crowds import meetings
from stationwise.llm.passages import repeated_passages
from stationwise.llm.spans import (
    SPAN_KEY,
    exclude_first_document,
    remove_spans,
    merge_spans,
)
from stationwise.plans.joins import attach

# Buckets are compared in blocks of about this many shingles, so no task holds an entire bucket.
SHINGLES_PER_BLOCK = 100_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate paragraph detection."""

    shingle_words: int = 5
    min_jaccard: float = 0.8
    # Adjacent lines shorter than this are merged. An isolated one, such as a heading, is kept.
    min_words: int = 20
    # Probability that a pair at exactly `min_jaccard` shares a band. Higher for more similar pairs.
    recall: float = 0.999
    max_hashes: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must be from 1 to min_words")
        if not (0 < self.min_jaccard <= 1 and 0 < self.recall < 1):
            raise ValueError("min_jaccard and recall must lie between 0 and 1")

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) for the longest, most selective bands meeting `recall`."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.min_jaccard**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove paragraphs from `text` that have an exact or near duplicate in a lower-id document.

    A paragraph is a line of at least `min_words` words, a run of shorter lines totalling that many,
    or an entire text with fewer. Words are compared after ASCII lowercasing. Paragraphs that share
    a MinHash band are linked if their exact Jaccard similarity meets the threshold, and each
    connected component is kept only in the lowest `doc_id` that contains one of its members.

    Paragraph similarity misses passages copied into the middle of other text, so word n-grams are
    also clustered, selected so that any `passage_words` consecutive words shared by two documents
    contain a common n-gram. The surrounding passage is removed as far as it matches the document
    that retains the n-gram. Passages as short as 60% of `passage_words` may also be detected. Pass
    None to disable passage matching.

    Adds `removed`, the removed spans as (start, end) UTF-8 offsets, and `kept_in`, the sorted ids
    of the documents that retain them. Texts with nothing to remove, including nulls, are unchanged.
    Duplicates within a document or between rows with the same id are kept. Null ids sort last.
    """
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be at least 1")
    rows = remove_spans(docs, _find_spans_to_remove(docs, similarity, passage_words))
    cleaned = col("kept").cast("string")
    return unwrap_with_results(
        rows,
        text=when(col("row.text").isNotNull(), cleaned),
        removed=rows["removed"],
        kept_in=coalesce("kept_in", array().cast("array<long>")),
    )


@stored_step
def _find_spans_to_remove(
    docs: DataFrame, similarity: SimilarityConfig, passage_words: int | None
) -> DataFrame:
    texts = ensure_replayable(
        wrap_with_document_key(docs).select(
            *DOCUMENT_KEY, row_text().cast("binary").alias("text")
        )
    )
    spans = _find_duplicate_paragraphs(texts, similarity)
    if passage_words:
        spans = spans.unionByName(repeated_passages(texts, passage_words))
    return merge_spans(spans, DOCUMENT_KEY, kept_in=sort_array(collect_set("first")))


@stored_step
def _find_duplicate_paragraphs(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    paragraphs = store(_compute_minhash_bands(texts, similarity))
    edges = _find_verified_edges(texts, paragraphs, similarity)
    members = attach(
        paragraphs.drop("bands"), connected_components(edges), ["node"], "left"
    )
    members = members.select(*SPAN_KEY, coalesce("component", "node").alias("cluster"))
    return exclude_first_document(store(members), ["cluster"]).drop("cluster")


def _paragraph_spans(
    texts: TextBatch, word_starts: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each paragraph in `texts.data`.

    Short lines are first merged up to the next blank line, to handle wrapped prose. Segments that
    are still too short are then merged across blank lines, to handle double-spaced lists.
    """

    def count_words(bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(word_starts, bounds))

    bounds = np.union1d(texts.offsets, np.flatnonzero(texts.data == ord("\n")) + 1)
    for min_words_to_merge in (1, 0):
        counts = count_words(bounds)
        standalone = np.flatnonzero(
            (counts >= min_words) | (counts < min_words_to_merge)
        )
        bounds = np.union1d(
            texts.offsets, bounds[np.append(standalone, standalone + 1)]
        )
    counts = count_words(bounds)
    is_text_bound = np.isin(bounds, texts.offsets)
    indices = np.flatnonzero(
        counts >= np.where(is_text_bound[:-1] & is_text_bound[1:], 1, min_words)
    )
    return bounds[indices], bounds[indices + 1]


def _shingle_spans(
    first: np.ndarray, stop: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle starts, ends and counts for the word ranges `first:stop`.

    A range shorter than `width` produces a single shingle.
    """
    counts = np.maximum(stop - first - width + 1, 1)
    starts = concat_ranges(first, first + counts)
    return starts, np.minimum(starts + width, np.repeat(stop, counts)), counts


def _compute_minhash_bands(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each paragraph's span, `size` in shingles, MinHash `bands` and word hash `node`."""
    num_bands, rows_per_band = similarity.banding()
    width = similarity.shingle_words
    multipliers = (
        mix64(np.arange(1, num_bands * rows_per_band + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )

    def compute_band_keys(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
        keys = np.empty((len(offsets) - 1, num_bands), np.uint64)
        for band, band_multipliers in enumerate(
            multipliers.reshape(num_bands, rows_per_band)
        ):
            key = np.full(len(keys), band << 32, np.uint64)
            for multiplier in band_multipliers:
                key = mix64(
                    key + np.minimum.reduceat(shingles * multiplier, offsets[:-1])
                )
            keys[:, band] = key
        key_offsets = np.arange(len(offsets)) * num_bands
        return pa.ListArray.from_arrays(key_offsets, keys.view(np.int64).ravel())

    def hash_paragraphs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in TextBatch.of(batch["text"]).parts():
                words, hashes = hashed_words(chunk)
                start, end = _paragraph_spans(chunk, words.starts, similarity.min_words)
                first, stop = np.searchsorted(words.starts, [start, end])
                hash_words = make_span_hasher(hashes)
                shingle_starts, shingle_ends, counts = _shingle_spans(
                    first, stop, width
                )
                row = np.searchsorted(chunk.offsets, start, "right") - 1
                shingles = hash_words(shingle_starts, shingle_ends).astype(np.uint32)
                yield pa.record_batch(
                    {name: batch[name][rows].take(row) for name in DOCUMENT_KEY}
                    | {"start": start - chunk.offsets[row]}
                    | {"end": end - chunk.offsets[row]}
                    | {"size": counts, "node": hash_words(first, stop).view(np.int64)}
                    | {"bands": compute_band_keys(shingles, lengths_to_offsets(counts))}
                )

    long_fields = ", ".join(f"{name} long" for name in [*SPAN_KEY, "size", "node"])
    return texts.mapInArrow(hash_paragraphs, f"{long_fields}, bands array<long>")


@stored_step
def _find_verified_edges(
    texts: DataFrame, paragraphs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return enough edges to connect all similar paragraphs that share an LSH bucket.

    Each member is first compared with its bucket's pivot, the paragraph with the most copies. This
    resolves a large group of near duplicates in linear time. Only members that do not match the
    pivot are compared with other members, and in large buckets only with plausible candidates.
    """

    def explode_bands(batch: pa.RecordBatch) -> Entries:
        bucket = batch["bands"].flatten().to_numpy()
        row = offsets_to_segment_ids(batch["bands"].offsets.to_numpy())
        yield bucket.view(np.uint64), bucket, batch["node"].to_numpy()[row]

    first = F.min(struct(*SPAN_KEY, "size", "bands")).alias("first")
    nodes = paragraphs.groupBy("node").agg(count("*").alias("copies"), first)
    nodes = store(nodes.select("node", "copies", "first.*"))
    expected_entries = nodes.count() * similarity.banding()[0]
    column_types = {"bucket": "long", "node": "long"}
    members = find_collision_candidates(
        nodes.select("node", "bands"), explode_bands, column_types, expected_entries
    )
    members = store(members.join(nodes.select("node", "copies", "size"), "node"))
    candidates = nodes.join(members, "node", "semi")
    shingles = store(_build_shingle_sets(texts, candidates, similarity.shingle_words))

    buckets = members.groupBy("bucket").agg(
        F.max(struct("copies", "node"))["node"].alias("other"),
        count("*").alias("members"),
    )
    members = attach(members, buckets, ["bucket"]).filter("node != other")
    members = store(members)
    pairs = members.select("node", "other").distinct()
    pairs = attach(store(pairs), shingles.toDF("other", "others"), ["other"]).join(
        shingles, "node"
    )
    overlap = size(array_intersect("shingles", "others"))
    jaccard = overlap / (size("shingles") + size("others") - overlap)
    is_similar = (jaccard >= similarity.min_jaccard).alias("near")
    pivot_results = store(pairs.select("node", "other", is_similar))

    remaining = members.filter("members > 2").join(pivot_results, ["node", "other"])
    remaining = store(remaining.select("bucket", "node", "size", "near"))
    group_members = meetings(remaining, shingles, similarity.min_jaccard)
    block_edges = _find_edges_in_blocks(group_members, shingles, similarity.min_jaccard)
    return pivot_results.filter("near").drop("near").unionByName(block_edges)


def _build_shingle_sets(texts: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """Return each `node` with the distinct `shingles` in its span, as 64-bit hashes."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in TextBatch.of(batch["text"]).parts():
                spans = batch["wanted"][rows]
                node, start, end = spans.flatten().flatten()
                base = chunk.offsets[offsets_to_segment_ids(spans.offsets.to_numpy())]
                paragraphs = chunk.cut(base + start.to_numpy(), base + end.to_numpy())
                words, hashes = hashed_words(paragraphs)
                shingle_starts, shingle_ends, counts = _shingle_spans(
                    words.offsets[:-1], words.offsets[1:], width
                )
                shingles = make_span_hasher(hashes)(shingle_starts, shingle_ends).view(
                    np.int64
                )
                shingles = pa.ListArray.from_arrays(
                    lengths_to_offsets(counts), shingles
                )
                yield pa.record_batch({"node": node, "shingles": shingles})

    node_spans = collect_list(struct("node", "start", "end")).alias("wanted")
    texts_with_spans = texts.dropDuplicates(DOCUMENT_KEY).join(
        nodes.groupBy(*DOCUMENT_KEY).agg(node_spans), DOCUMENT_KEY
    )
    node_shingles = texts_with_spans.select("text", "wanted").mapInArrow(
        extract_shingles, "node long, shingles array<long>"
    )
    return node_shingles.withColumn("shingles", array_distinct("shingles"))


def _find_edges_in_blocks(
    members: DataFrame, shingles: DataFrame, min_jaccard: float
) -> DataFrame:
    """Compare probes with non-probe members in each comparison group produced by `meetings`."""

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("size"))) / SHINGLES_PER_BLOCK)

    block_counts = members.groupBy("meeting").agg(
        count_blocks(col("probe")).alias("shares"),
        count_blocks(~col("probe")).alias("blocks"),
        (F.min("node") < F.max("node")).alias("several"),
    )
    members = attach(
        members,
        block_counts.filter("several AND shares > 0 AND blocks > 0"),
        ["meeting"],
    )
    # Each tile pairs one block of probes (`share`) with one block of non-probes (`block`).
    tiles = expr("""IF(probe,
            transform(sequence(0, blocks - 1), block -> named_struct(
                'share', pmod(node, shares), 'block', block)),
            transform(sequence(0, shares - 1), share -> named_struct(
                'share', share, 'block', pmod(node, blocks))))""")

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        is_probe = tile["probe"].to_numpy()
        shingle_sets = tile["shingles"].combine_chunks()
        sizes = shingle_sets.value_lengths().to_numpy()
        offsets = lengths_to_offsets(sizes)
        codes = (
            shingle_sets.flatten()
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.intp)
        )
        block = np.flatnonzero(~is_probe)
        block_codes = codes[np.repeat(~is_probe, sizes)]
        block_offsets = lengths_to_offsets(sizes[block])[:-1]
        labels = np.arange(len(nodes))
        probe_mask = np.zeros(len(codes), np.int32)
        for probe in np.flatnonzero(is_probe):
            probe_codes = codes[offsets[probe] : offsets[probe + 1]]
            probe_mask[probe_codes] = 1
            overlap = np.add.reduceat(
                probe_mask[block_codes], block_offsets, dtype=np.int32
            )
            probe_mask[probe_codes] = 0
            similar = block[
                overlap / (sizes[block] + len(probe_codes) - overlap) >= min_jaccard
            ]
            should_merge = np.bincount(labels[similar], minlength=len(labels)) > 0
            labels[should_merge[labels]] = probe
        has_edge = nodes != nodes[labels]
        return pa.table({"node": nodes[has_edge], "other": nodes[labels[has_edge]]})

    members = members.join(shingles, "node")
    tiled = members.select("meeting", "node", "probe", "shingles", inline(tiles))
    return tiled.groupBy("meeting", "share", "block").applyInArrow(
        find_tile_edges, LINKS
    )
