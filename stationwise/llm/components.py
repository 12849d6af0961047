"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from stationwise.llm.corpus import store, stored_step
from stationwise.plans.joins import attach

LINKS = "node long, other long"
LINKS_PER_GROUP = 1_000_000


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to a minimal set of `LINKS`, from each node to the smallest in its component."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = node_indices.reshape(2, len(left))
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[parent] != nodes
    return pa.record_batch({"node": nodes[is_child], "other": nodes[parent[is_child]]})


@stored_step
def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the smallest reachable node. Root nodes are omitted.

    Each iteration hash-partitions the edges into bounded groups by their larger endpoint, contracts
    each group to stars, then replaces each edge's smaller endpoint with its parent (pointer
    jumping). The centre of a large star is never a grouping key, and the number of iterations is
    logarithmic in the path length.
    """
    stars = store(links.mapInArrow(_contract_batches, LINKS))
    while True:
        num_groups = max(1, math.ceil(stars.count() / LINKS_PER_GROUP))
        partitioned = stars.withColumn("group", pmod(xxhash64("node"), lit(num_groups)))
        stars = partitioned.groupBy("group").applyInArrow(_contract_group, LINKS)
        if num_groups == 1:
            break
        stars = store(stars)
        parents = stars.groupBy("node").agg(F.min("other").alias("above"))
        parents = store(parents.withColumnRenamed("node", "other"))
        joined = store(attach(stars, parents, ["other"], "left"))
        if (
            parents.count() == stars.count()
            and joined.filter("above IS NOT NULL").isEmpty()
        ):
            break
        stars = store(
            joined.select("node", coalesce("above", "other").alias("other")).distinct()
        )
    return stars.withColumnRenamed("other", "component")


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in batches:
        yield to_star_edges(links["node"].to_numpy(), links["other"].to_numpy())


def _contract_group(links: pa.Table) -> pa.Table:
    return pa.table(to_star_edges(links["node"].to_numpy(), links["other"].to_numpy()))
