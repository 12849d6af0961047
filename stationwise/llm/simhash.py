"""Near-duplicate document detection with SimHash and covering locality-sensitive hashing (LSH).

The masks follow Pagh, "Locality-sensitive hashing without false negatives" (2016).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, struct

from stationwise.llm.arrays import (
    TextBatch,
    batch_by_size,
    mix64,
    offsets_to_segment_ids,
)
from stationwise.llm.collisions import Entries, find_collision_candidates
from stationwise.llm.components import LINKS, to_star_edges, connected_components
from stationwise.llm.corpus import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    apply_text_udf,
    row_text,
    store,
    stored_step,
    unwrap_with_results,
)
from stationwise.plans.joins import attach

# Buckets with more distinct fingerprints than this are split instead of compared in one task.
BUCKET_SIZE = 8_192

_SEED = 42
_LINKS_PER_LOT = 500_000
_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for every row.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives.
    `component_id` is the smallest `doc_id` in the connected component, and is null only if all its
    ids are null. Texts without words, including nulls, have fingerprint 0 and form one group.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the row with the smallest `doc_id` in each of the `near_duplicate_groups`, unchanged.

    Exact duplicate rows are kept once. A checksum breaks ties between different texts with the same
    id and group.
    """
    grouped = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_keys = grouped.filter("id = first.id AND version = first.version").select(
        *DOCUMENT_KEY
    )
    return unwrap_with_results(
        wrap_with_document_key(docs)
        .dropDuplicates(DOCUMENT_KEY)
        .join(canonical_keys, DOCUMENT_KEY, "semi")
    )


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than `shingle_words` words is one shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return apply_text_udf(
        partial(_compute_fingerprints, shingle_words), "long", coalesce(text, lit(""))
    )


def _compute_fingerprints(shingle_words: int, texts: TextBatch) -> pa.Array:
    majority_bits = np.zeros((len(texts.offsets) - 1, 64), bool)
    for row, text in enumerate(texts.to_list()):
        words = text.lower().split()
        shingles = zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words))))
        )
        hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
        hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        # Counting the values of each byte is faster than unpacking every hash into bits.
        counts = np.bincount(
            (hash_bytes + np.arange(0, 2048, 256)).ravel(), minlength=2048
        )
        majority_bits[row] = 2 * (counts.reshape(8, 256) @ _BITS_OF_BYTE).ravel() > len(
            hash_bytes
        )
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def covering_masks(max_distance: int, parent_mask: int = 0) -> list[int]:
    """Return masks such that any `max_distance` bits outside `parent_mask` are unset in some mask.

    Each bit is labelled with a vector over GF(2) of dimension `max_distance + 1`. Each non-zero
    vector defines a mask: `parent_mask` plus the bits whose labels are not orthogonal to it. The
    labels of `max_distance` bits cannot span the space, so some vector is orthogonal to them all.
    """
    vectors = range(1, 2 << max_distance)
    # Unit vectors first, then other odd-weight ones, so even a few free bits extend every mask.
    labels = sorted(
        vectors, key=lambda label: (label.bit_count() % 2 == 0, label.bit_count())
    )
    free_bits = list(
        zip((bit for bit in range(64) if not parent_mask >> bit & 1), cycle(labels))
    )
    return [
        parent_mask
        | sum(1 << bit for bit, label in free_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


@stored_step
def fingerprint_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Compute the `connected_components` of a `fingerprint` column of distinct values.

    Fingerprints that are equal under a mask share a bucket and are compared pairwise within it.
    Members of an oversized bucket can only differ in bits outside its mask, so applying covering
    masks to those bits splits the bucket without losing any matches.
    """
    if not 0 <= max_distance <= 10:
        raise ValueError(
            "max_distance must be from 0 to 10: each further bit doubles the masks"
        )

    def assign_buckets(batch: pa.RecordBatch) -> Entries:
        values, masks = (
            batch[name].to_numpy().view(np.uint64) for name in ("fingerprint", "mask")
        )
        for parent_mask in np.unique(masks).tolist():
            group_values = values[masks == parent_mask]
            for mask in covering_masks(max_distance, parent_mask):
                bucket_ids = mix64(mix64(group_values & mask) + mask)
                yield bucket_ids, bucket_ids, group_values, np.full(
                    len(group_values), mask, np.uint64
                )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch_by_size(
                _find_close_pairs(batch["members"], max_distance), _LINKS_PER_LOT
            ):
                yield to_star_edges(*np.concatenate(chunk).T)

    column_types = {"bucket": "long", "fingerprint": "long", "mask": "long"}
    max_bucket_size = max(BUCKET_SIZE, 1 << max_distance)
    pending = store(
        fingerprints.select("fingerprint", lit(0).cast("long").alias("mask"))
    )
    finalized = []
    while True:
        bucketed = store(
            find_collision_candidates(
                pending,
                assign_buckets,
                column_types,
                pending.count() * (2 << max_distance),
            )
        )
        bucket_sizes = bucketed.groupBy("bucket").count()
        oversized = store(
            bucket_sizes.filter(col("count") > max_bucket_size).select("bucket")
        )
        if oversized.isEmpty():
            break
        finalized.append(attach(bucketed, oversized, ["bucket"], "anti"))
        pending = store(
            attach(bucketed, oversized, ["bucket"], "semi").drop("bucket").distinct()
        )
    buckets = reduce(DataFrame.unionByName, finalized, bucketed).groupBy("bucket")
    members = buckets.agg(collect_set("fingerprint").alias("members")).select("members")
    return connected_components(members.mapInArrow(build_edges, LINKS))


def _find_close_pairs(buckets: pa.ListArray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield pairs in each bucket within `max_distance` bits, comparing at increasing index gaps."""
    values = buckets.flatten().to_numpy()
    offsets = buckets.offsets.to_numpy() - buckets.offsets[0].as_py()
    bucket_ends = offsets[1:][offsets_to_segment_ids(offsets)]
    left, gap = np.arange(len(values)), 1
    while len(left := left[left + gap < bucket_ends[left]]):
        differing_bits = (values[left] ^ values[left + gap]).view(np.uint64)
        matches = left[np.bitwise_count(differing_bits) <= max_distance]
        yield np.column_stack([values[matches], values[matches + gap]])
        gap += 1


@stored_step
def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key and `fingerprint`, and its group's canonical key as `first`."""
    fingerprint_col = fingerprint(row_text(), shingle_words).alias("fingerprint")
    doc_id = col("row.doc_id").cast("long").alias("doc_id")
    fingerprinted = store(
        wrap_with_document_key(docs).select(*DOCUMENT_KEY, doc_id, fingerprint_col)
    )
    # Exact duplicates share a fingerprint, so they collapse into a single graph node.
    key_struct = struct(*DOCUMENT_KEY, "doc_id")
    nodes = store(
        fingerprinted.groupBy("fingerprint").agg(F.min(key_struct).alias("first"))
    )
    components = fingerprint_components(nodes, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    nodes = nodes.join(components, "fingerprint", "left")
    nodes = store(nodes.withColumn("component", coalesce("component", "fingerprint")))
    canonical_keys = nodes.groupBy("component").agg(F.min("first").alias("first"))
    return attach(
        fingerprinted,
        attach(nodes.drop("first"), canonical_keys, ["component"]),
        ["fingerprint"],
    )
