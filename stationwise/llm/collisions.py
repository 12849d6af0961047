"""Key collision detection for large datasets in which most keys are unique."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stationwise.llm.arrays import (
    TextBatch,
    adjacent_duplicate_mask,
    batch_by_size,
    mix64,
    run_start_mask,
)

ENTRIES_PER_BUCKET = 250_000

_NUMPY_TYPES = {"int": np.int32, "long": np.int64}

type Entries = Iterator[tuple[np.ndarray, ...]]


def find_collision_candidates(
    rows: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    columns: Mapping[str, str],
    estimated_entries: float,
) -> DataFrame:
    """Return all entries with a duplicate key, with a false positive rate of about 1 in 20,000.

    `rows` must be replayable (see `ensure_replayable`). `extract_entries` converts a batch of them
    to tuples of arrays: unsigned 64-bit keys, then the int or long `columns`. `estimated_entries`
    is only used to choose the number of buckets.

    Entries are packed into one binary value per bucket and batch, so Spark shuffles far fewer rows
    than there are entries. Each batch sends at most two entries per key to that key's bucket. The
    rest are known collisions and go to an unfiltered overflow bucket, to avoid skew from hot keys.
    """
    fields = [(name, _NUMPY_TYPES[sql_type]) for name, sql_type in columns.items()]
    record_dtype = np.dtype([("tag", np.uint32), *fields])
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(
        4 * num_partitions, math.ceil(estimated_entries / ENTRIES_PER_BUCKET)
    )

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for key, *values in extract_entries(batch):
                # The high 32 bits select the bucket; the low 32 bits fingerprint the key within it.
                address = mix64(key) % (num_buckets << 32)
                yield np.rec.fromarrays(
                    [address, *values], [("address", np.int64), *fields]
                )

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in batch_by_size(assign_buckets(batches), ENTRIES_PER_BUCKET):
            batch = np.concatenate(parts)
            order = np.argsort(batch["address"], kind="stable")
            address = batch["address"][order]
            bucket = address >> 32
            bucket[2:][address[2:] == address[:-2]] = -1 - address.sum() % num_buckets
            bucket_order = np.argsort(bucket, kind="stable")
            bucket, order = bucket[bucket_order], order[bucket_order]
            packed = np.rec.fromarrays(
                [batch[name][order] for name in batch.dtype.names], record_dtype
            )
            bucket_starts = np.flatnonzero(run_start_mask(bucket))
            offsets = np.append(bucket_starts, len(packed)) * record_dtype.itemsize
            payloads = TextBatch(np.frombuffer(packed, np.uint8), offsets)
            yield pa.record_batch(
                {"bucket": bucket[bucket_starts], "packed": payloads.to_arrow()}
            )

    def select_collisions(bucket: pa.Table) -> pa.Table:
        entries = np.frombuffer(
            TextBatch.of(bucket["packed"].combine_chunks()).data, record_dtype
        )
        if bucket["bucket"][0].as_py() >= 0:
            order = np.argsort(entries["tag"])
            entries = entries[
                order[adjacent_duplicate_mask(run_start_mask(entries["tag"][order]))]
            ]
        return pa.table({name: np.ascontiguousarray(entries[name]) for name in columns})

    schema = ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
    packed_df = rows.mapInArrow(pack_entries, "bucket long, packed binary")
    return packed_df.groupBy("bucket").applyInArrow(select_collisions, schema)
