"""Exact top-k search by inner product, with MaxScore (Turtle and Flood, 1995) on every shard.

Each dimension is treated as a term whose posting list contains the vectors that are non-zero in it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from stationwise.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from stationwise.llm.corpus import store
from stationwise.plans.scratch import compute_once

# Target number of vector components per candidate shard and query block. A task loads one of each.
VALUES_PER_SHARD = 1_000_000
VALUES_PER_BLOCK = 250_000

# The top `_SCOUTS * k` candidates by partial score are fully scored to seed the pruning threshold.
_SCOUTS = 8


def quantize(vector: Column, scale: int) -> Column:
    """Return `floor(scale * x)` for each component, or null if any is null or not finite."""
    vector = vector.cast("array<double>")
    all_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return when(all_finite, transform(vector, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = 10, skip_own: bool = True
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs need a `vec_id` and a `vector` of signed integers; other columns are ignored.
    Ties are broken by the smaller `vec_id`. With `skip_own`, a query never matches its own id.

    Rows with a null id, vector or component are dropped. Shorter vectors, including empty ones, are
    treated as zero-padded. Rows are deduplicated by id, keeping the greatest vector. Scores that
    could overflow 64 bits raise an error instead of wrapping around.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    candidates, num_shards = _partition_vectors(candidates, "shard", VALUES_PER_SHARD)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    queries, num_blocks = _partition_vectors(
        queries, "block", VALUES_PER_BLOCK, math.ceil(2 * parallelism / num_shards)
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.zeros((3, 0), np.int64)]
        if len(block) and len(shard):
            index = InvertedIndex(shard)
            for query_id, vector in zip(block["vec_id"].to_pylist(), block["vector"]):
                ids, scores = index.search(vector.values.to_numpy(), k + skip_own)
                is_eligible = (ids != query_id) | (not skip_own)
                hits.append(
                    np.stack([np.full(len(ids), query_id), ids, scores])[
                        :, is_eligible
                    ][:, :k]
                )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(hits))))

    def replicate_and_group(rows: DataFrame, name: str, num_copies: int):
        replicated = rows.withColumn(
            name, explode(sequence(lit(0), lit(num_copies - 1)))
        )
        return replicated.groupBy("block", "shard")

    cogrouped = replicate_and_group(queries, "shard", num_shards).cogroup(
        replicate_and_group(candidates, "block", num_blocks)
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    # Spark limits each query to k hits before the shuffle that merges the shards.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _partition_vectors(
    rows: DataFrame, name: str, target_size: int, min_partitions: int = 1
) -> tuple[DataFrame, int]:
    """Assign valid, deduplicated vectors to hash partitions of about `target_size` components.

    Returns the vectors with their partition id in column `name`, and the number of partitions.
    """
    rows = rows.select(col("vec_id").cast("long"), "vector")
    rows = compute_once(rows, "vector", col("vector").cast("array<long>"))
    valid_vectors = rows.filter(col("vec_id").isNotNull() & ~exists("vector", isnull))
    valid_vectors = store(
        valid_vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    total_size = valid_vectors.select(F.sum(size("vector") + 1)).first()[0] or 0
    num_partitions = max(min_partitions, math.ceil(total_size / target_size))
    return (
        valid_vectors.withColumn(name, pmod(F.hash("vec_id"), lit(num_partitions))),
        num_partitions,
    )


class InvertedIndex:
    """An inverted index over one shard. Rows are numbered in `vec_id` order."""

    def __init__(self, shard: pa.Table) -> None:
        shard = shard.sort_by("vec_id")
        self.ids = shard["vec_id"].to_numpy()
        vectors = shard["vector"].combine_chunks()
        offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        values = vectors.flatten().to_numpy()
        rows = offsets_to_segment_ids(offsets)
        terms = np.arange(len(values)) - offsets[rows]
        order = np.flatnonzero(values)
        order = order[np.argsort(terms[order], kind="stable")]
        ends = np.cumsum(np.bincount(terms[order]))
        self.rows = np.split(rows[order], ends)
        self.values = np.split(values[order], ends)
        self.lowest = np.array([values.min(initial=0) for values in self.values])
        self.highest = np.array([values.max(initial=0) for values in self.values])

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top `k` rows, in descending score order."""
        query = query[: len(self.rows)]
        term_min = self.lowest[: len(query)]
        term_max = self.highest[: len(query)]
        if (
            np.abs(query.astype(float)) @ np.maximum(-term_min.astype(float), term_max)
            >= 2.0**63
        ):
            raise OverflowError(
                "An inner product may not fit 64 bits; scale the vectors down"
            )
        # Upper bound on each term's contribution. Never negative, since a row may lack the term.
        upper_bounds = np.maximum(query * term_min, query * term_max)
        terms = np.flatnonzero((query != 0) & (term_min != term_max))
        terms = terms[np.argsort(-upper_bounds[terms])]
        # `remaining_bounds[i]` is an upper bound on the total contribution of `terms[i:]`.
        remaining_bounds = lengths_to_offsets(upper_bounds[terms][::-1])[::-1]

        scores = np.zeros(len(self.ids), np.int64)
        threshold, num_scored = np.iinfo(np.int64).min, 0
        # A term is essential if a row with none of the preceding terms could still reach the top k.
        while num_scored < len(terms) and remaining_bounds[num_scored] >= threshold:
            term = terms[num_scored]
            scores[self.rows[term]] += query[term] * self.values[term]
            num_scored += 1
            if num_scored == math.ceil(len(terms) / 4) and len(scores) > _SCOUTS * k:
                seed_rows = np.sort(
                    np.argpartition(-scores, _SCOUTS * k)[: _SCOUTS * k]
                )
                remaining_scores = sum(
                    query[term] * self._probe(term, seed_rows)
                    for term in terms[num_scored:]
                )
                threshold = np.sort(scores[seed_rows] + remaining_scores)[-k]

        rows = np.arange(len(scores))
        for term, bound in zip(terms[num_scored:], remaining_bounds[num_scored:]):
            is_competitive = scores + bound >= threshold
            rows = rows[is_competitive]
            scores = scores[is_competitive] + query[term] * self._probe(term, rows)
        rows = rows[scores >= threshold]
        scores = scores[scores >= threshold]
        top_idx = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top_idx]], scores[top_idx]

    def _probe(self, term: int, rows: np.ndarray) -> np.ndarray:
        """Binary search a term's posting list for the values of `rows`, with 0 for missing rows."""
        postings = self.rows[term]
        positions = np.minimum(np.searchsorted(postings, rows), len(postings) - 1)
        return self.values[term][positions] * (postings[positions] == rows)
