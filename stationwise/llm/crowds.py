"""Split oversized MinHash buckets into smaller comparison blocks without losing similar pairs.

Templated text fills a bucket with paragraphs that share most of their words but fall below the
similarity threshold. Rare shingles distinguish them, so paragraphs transitively connected by rare
shingles form a group (the `clan` column). Paragraphs in different groups share only common
shingles, whose count gives an upper bound on their similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    size,
    when,
    xxhash64,
)

from stationwise.llm.components import connected_components
from stationwise.llm.corpus import store, stored_step
from stationwise.plans.joins import attach

# A bucket is oversized if more members than this do not match its pivot, and a shingle is common
# if it occurs in more nodes than this.
FEW = 200

_SEAT = ["meeting", "node", "size", "probe"]


@stored_step
def meetings(members: DataFrame, shingles: DataFrame, min_jaccard: float) -> DataFrame:
    """Assign nodes to blocks (`meeting`) in which each `probe` is compared with each non-probe.

    `members` has a `bucket`, a `node`, its `size`, and a `near` flag for whether it matches the
    bucket's pivot. `shingles` has each node's distinct `shingles`. Any two members of a bucket with
    similarity of at least `min_jaccard` are compared, unless both match the pivot and so are
    already connected.
    """
    unmatched = ~col("near")
    bucket_flags = (
        members.filter(unmatched)
        .groupBy("bucket")
        .agg((count("*") > FEW).alias("crowded"))
    )
    members = store(attach(members, bucket_flags, ["bucket"]))
    bucket_blocks = _build_comparison_blocks(
        members.filter("NOT crowded"), lit("whole"), unmatched
    ).select(_SEAT)
    oversized = members.filter("crowded").drop("size")
    if oversized.isEmpty():
        return bucket_blocks
    oversized = store(
        oversized.join(
            _compute_pruning_stats(
                shingles.join(oversized, "node", "semi"), min_jaccard
            ),
            "node",
        )
    )
    group_blocks = _build_comparison_blocks(oversized, col("clan"), unmatched).select(
        _SEAT
    )
    return bucket_blocks.union(group_blocks).union(
        _build_cross_group_blocks(oversized).select(_SEAT)
    )


def _build_comparison_blocks(
    members: DataFrame,
    block_key: Column,
    is_probe: Column,
    is_target: Column | bool = True,
) -> DataFrame:
    """Build one block per bucket and `block_key`. A member can be both a probe and a target."""
    sides = array_compact(array(when(is_probe, True), when(lit(is_target), False)))
    block_id = xxhash64("bucket", block_key).alias("meeting")
    return members.select("*", block_id, explode(sides).alias("probe"))


@stored_step
def _compute_pruning_stats(shingles: DataFrame, min_jaccard: float) -> DataFrame:
    """Compute each node's `size`, group (`clan`) and maximum cross-group match size (`reach`).

    Sets of sizes a and b with overlap s are similar only if b <= s * (1 + 1 / min_jaccard) - a.
    """
    shingles = store(shingles)
    exploded = shingles.select("node", explode("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").agg(
        F.min("node").alias("other"), count("*").alias("count")
    )
    rare_shingles = store(counts.filter(col("count") <= FEW))
    edges = store(
        attach(exploded, rare_shingles, ["shingle"]).groupBy("node", "other").count()
    )
    groups = connected_components(edges.filter("node != other").select("node", "other"))

    nodes = shingles.select("node", size("shingles").cast("long").alias("size"))
    nodes = nodes.join(
        edges.groupBy("node").agg(F.sum("count").alias("rare")), "node", "left"
    )
    num_common = col("size") - coalesce("rare", lit(0))
    max_size = floor(F.round(num_common * (1 + 1 / min_jaccard), 6)) - col("size")
    group_id = coalesce("component", "node").alias("clan")
    return nodes.join(groups, "node", "left").select(
        "node", "size", group_id, max_size.alias("reach")
    )


def _build_cross_group_blocks(members: DataFrame) -> DataFrame:
    """Build blocks for members that could be similar based on common shingles alone.

    The smaller member of such a pair must have `size <= reach`, so two members that both exceed
    this bound are never paired here.
    """
    unmatched = ~col("near")
    within_bound = col("size") <= col("reach")
    blocks = _build_comparison_blocks(members, lit("typical"), unmatched & within_bound)
    blocks = blocks.union(
        _build_comparison_blocks(
            members,
            lit("peculiar"),
            unmatched & ~within_bound,
            ~unmatched & within_bound,
        )
    )
    opposite_side_bounds = blocks.groupBy(
        "meeting", (~col("probe")).alias("probe")
    ).agg(F.min("size").alias("least_size"), F.max("reach").alias("most_reach"))
    blocks = attach(blocks, opposite_side_bounds, ["meeting", "probe"])
    return blocks.filter("least_size <= reach AND size <= most_reach")
