"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stationwise.llm.corpus import (
    wrap_with_document_key,
    apply_text_udf,
    row_text,
    store,
    stored_step,
    unwrap_with_results,
)
from stationwise.plans.joins import attach
from stationwise.plans.ranking import assign_sequential_ids
from stationwise.plans.scratch import compute_once

# Number of bins in the rank histogram. Only the bin containing a sample's cutoff is sorted.
RANK_BINS = 4_096


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    draws: int = 8,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `weights` has `source` and `weight` columns; sources without a positive weight are excluded.
    The word budget, `budget` times the corpus word count, is split across sources by weight. Each
    source is capped at `max_copies` times its own word count, and any excess is redistributed.

    Each document gets as many full copies as its source's target allows. The remainder is sampled
    with inclusion probability proportional to size. Documents whose probability reaches 1 always
    get an extra copy. The other probabilities sum to a fixed sample size, which is filled by the
    documents with the lowest ratio of random odds to inclusion odds. Of `draws` such samples, the
    one closest to the target is used.

    Adds `size` in words, `source_size`, the source's `target`, `copies`, and `taken`, the total
    word count of those copies. A null source is treated as its own source. Texts with no words get
    only the full copies. The result is deterministic given `seed`, id and text, so duplicate rows
    get the same number of copies.
    """
    rows = _with_copies(docs, weights, budget, max_copies, seed, draws)
    metrics = {name: rows[name] for name in ("size", "source_size", "target", "copies")}
    return unwrap_with_results(rows, **metrics, taken=col("size") * col("copies"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    draws: int = 8,
) -> DataFrame:
    """Return each input row, unchanged, once per copy assigned by `allocate_copies`."""
    rows = _with_copies(docs, weights, budget, max_copies, seed, draws)
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unwrap_with_results(rows.select("row", repeats))


@stored_step
def weights_in_turn(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from `pattern` round-robin to sources in code point order, nulls last."""
    sources = (
        wrap_with_document_key(docs).select(_source_key(), "row.source").distinct()
    )
    numbered = assign_sequential_ids(store(sources), "turn", ["key"], after=-1)
    weight = lit([float(weight) for weight in pattern])[col("turn") % len(pattern)]
    return numbered.select("source", weight.alias("weight"))


def _source_key() -> Column:
    """Build a non-null join key that preserves source sort order, nulls last."""
    prefixed = concat(lit("0"), col("row.source").cast("string"))
    return coalesce(prefixed, lit("1")).alias("key")


def _inclusion_probability() -> Column:
    return col("chance_per_word") * col("size")


def _sampling_rank() -> Column:
    """Return the ratio of random to inclusion odds, mapped to [0, 1] as `ratio / (1 + ratio)`."""
    uniform = (shiftrightunsigned(xxhash64("ticket", "draw"), 12) + 0.5) / 2.0**52
    numerator = uniform * (1 - _inclusion_probability())
    denominator = (1 - uniform) * _inclusion_probability()
    return numerator / (numerator + denominator)


def _with_copies(
    docs: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    seed: int,
    draws: int,
) -> DataFrame:
    """Add `copies` by joining a small per-source sampling plan, to avoid shuffling the texts."""
    if budget < 0 or max_copies < 1 or draws < 1:
        raise ValueError(
            "budget cannot be negative, and max_copies and draws must be at least 1"
        )
    size = apply_text_udf(
        lambda texts: pa.array(np.diff(texts.words().offsets)), "long", row_text()
    )
    sampling_hash = xxhash64(lit(seed), "id", "version").alias("ticket")
    rows = wrap_with_document_key(docs).select("row", _source_key(), sampling_hash)
    plan = _build_sampling_plan(
        rows.withColumn("size", size).drop("row"), weights, budget, max_copies, draws
    )
    rows = compute_once(attach(rows, plan, ["key"]), "size", size)
    is_sampled = when(_inclusion_probability() >= 1, True).when(
        _inclusion_probability() > 0, _sampling_rank() <= col("cutoff")
    )
    return rows.withColumn("copies", col("whole") + when(is_sampled, 1).otherwise(0))


@stored_step
def _build_sampling_plan(
    rows: DataFrame, weights: DataFrame, budget: float, max_copies: int, draws: int
) -> DataFrame:
    rows = store(rows)
    sizes = store(rows.groupBy("key", "size").agg(F.sum("size").alias("words")))
    designs = store(
        _compute_sampling_designs(
            sizes, _compute_source_targets(sizes, weights, budget, max_copies)
        )
    )
    return designs.join(_compute_rank_cutoffs(rows, designs, draws), "key", "left")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute `source_size` and `target` per source, iterating until none exceeds its cap."""
    weights = weights.select(
        struct("source").alias("row"), col("weight").cast("double")
    )
    weights = (
        weights.filter("weight > 0")
        .groupBy(_source_key())
        .max("weight")
        .toDF("key", "weight")
    )
    sources = sizes.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = store(sources.join(weights, "key", "left").fillna({"weight": 0.0}))
    cap = max_copies * col("source_size")
    share, prev_num_capped = lit(0.0), -1
    while True:
        exceeds_cap = share > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.select(
            F.sum("source_size"),
            count_if(exceeds_cap),
            F.sum(when(exceeds_cap, cap).otherwise(0)),
            F.sum(when(~exceeds_cap, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "key", "source_size", least(share, cap).alias("target")
            )
        share = (
            (budget * total_words - capped_words)
            * col("weight")
            / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def _compute_sampling_designs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's `whole` copies, `chance_per_word`, `sample_size` and `sample_words`.

    Each document size is tried as the threshold above which documents are always included, giving
    a candidate per-word probability that fills the remainder. A wrong threshold overestimates the
    word count, so the correct probability is the largest candidate.
    """
    full_copies = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.withColumn("whole", full_copies)
    remainder = col("target") - col("whole") * col("source_size")
    source_window = Window.partitionBy("key")
    running_window = source_window.orderBy("size")
    words_above = col("source_size") - F.sum("words").over(running_window)
    sum_of_squares = F.sum(col("words").cast("double") * col("size")).over(
        running_window
    )
    sizes = attach(sizes, targets, ["key"])
    sizes = sizes.withColumn(
        "supposed", try_divide(remainder - words_above, sum_of_squares)
    )
    sizes = sizes.withColumn("chance_per_word", F.max("supposed").over(source_window))
    guaranteed_words = F.sum(
        when(_inclusion_probability() >= 1, col("words")).otherwise(0)
    )
    expected_docs = col("chance_per_word") * (col("source_size") - guaranteed_words)
    return sizes.groupBy(*targets.columns, "chance_per_word").agg(
        F.round(expected_docs).cast("long").alias("sample_size"),
        (remainder - guaranteed_words).alias("sample_words"),
    )


def _compute_rank_cutoffs(rows: DataFrame, designs: DataFrame, draws: int) -> DataFrame:
    """Find each source's best `draw` and its `cutoff`, the rank of the last sampled document."""
    sample_cols = ["key", "draw", "sample_size", "sample_words"]
    ranked = attach(rows, designs, ["key"]).filter(
        (_inclusion_probability() > 0) & (_inclusion_probability() < 1)
    )
    ranked = ranked.withColumn("draw", explode(lit(list(range(draws)))))
    ranked = ranked.select(*sample_cols, "size", _sampling_rank().alias("rank"))
    ranked = ranked.withColumn("bin", floor(col("rank") * RANK_BINS))

    def find_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
        """Find the `order_col` value that completes each sample, with the totals preceding it."""
        counts = rows.groupBy(
            *sample_cols, "docs_before", "words_before", order_col
        ).agg(count("*").alias("docs"), F.sum("size").alias("words"))
        window = Window.partitionBy("key", "draw").orderBy(order_col)
        prior_totals = {
            f"{name}_before": col(f"{name}_before")
            + F.sum(name).over(window)
            - col(name)
            for name in ("docs", "words")
        }
        return counts.withColumns(prior_totals).filter(
            "sample_size - docs_before BETWEEN 1 AND docs"
        )

    bins = find_cutoff(
        ranked.withColumns({"docs_before": lit(0), "words_before": lit(0)}), "bin"
    )
    bins = store(bins.select("key", "draw", "bin", "docs_before", "words_before"))
    cutoffs = find_cutoff(attach(ranked, bins, ["key", "draw", "bin"]), "rank")
    abs_error = F.abs(col("words_before") + col("words") - col("sample_words"))
    best = cutoffs.groupBy("key").agg(
        F.min(struct(abs_error, "draw", "rank")).alias("best")
    )
    return best.select("key", "best.draw", col("best.rank").alias("cutoff"))
