"""Deduplicate lines across documents, such as menus and licence notices, without Python UDFs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from stationwise.llm.arrays import WHITE_SPACE
from stationwise.llm.corpus import (
    DOCUMENT_KEY,
    wrap_with_document_key,
    row_text,
    store,
    stored_step,
    unwrap_with_results,
)
from stationwise.plans.joins import attach
from stationwise.plans.scratch import compute_once

# Use a 128-bit hash, because 64 bits would produce collisions on a large corpus.
_HASH_COLUMNS = ["high", "low"]


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 2,
    min_chars: int = 10,
    keep_first: bool = True,
) -> DataFrame:
    """Remove lines from `text` that occur in at least `min_documents` documents.

    Lines are split on \\n and compared after trimming ASCII whitespace and lowercasing A-Z. Lines
    shorter than `min_chars` after this normalization are always kept. With `keep_first`, a line is
    kept in the document with the smallest `doc_id` that contains it. Adds `n_lines`, counted before
    removal, and `n_dropped`.

    A null or empty text counts as one empty line and is left unchanged. A document with every line
    removed is kept with an empty text. Rows with the same id count as one document, as do all rows
    with a null id.
    """
    to_drop = _find_positions_to_drop(docs, min_documents, min_chars, keep_first)
    rows = compute_once(
        wrap_with_document_key(docs).join(to_drop, DOCUMENT_KEY, "left"),
        "lines",
        _split_lines(),
    )
    keep_positions = array_except(sequence(lit(0), size("lines") - 1), "positions")
    deduped_text = array_join(
        transform(keep_positions, lambda pos: get("lines", pos)), "\n"
    )
    return unwrap_with_results(
        rows,
        text=when(isnull("positions"), col("row.text")).otherwise(deduped_text),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("positions"), lit(0)).cast("long"),
    )


def _split_lines() -> Column:
    return split(row_text(), "\n")


@stored_step
def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_chars: int, keep_first: bool
) -> DataFrame:
    """Find the line `positions` to drop from each document, shuffling hashes instead of text."""
    lines = wrap_with_document_key(docs).select(
        *DOCUMENT_KEY, posexplode(_split_lines()).alias("position", "line")
    )
    stripped = btrim("line", lit(WHITE_SPACE.decode()))
    normalized = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    eligible_lines = compute_once(lines, "key", normalized).filter(
        length("key") >= min_chars
    )
    hashes = (xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS)
    hashed_lines = store(eligible_lines.select(*DOCUMENT_KEY, "position", *hashes))

    doc_frequencies = hashed_lines.groupBy(*_HASH_COLUMNS).agg(
        count_distinct("id").alias("documents"), F.min("id").alias("first")
    )
    common_lines = doc_frequencies.filter(col("documents") >= min_documents).drop(
        "documents"
    )
    to_drop = attach(hashed_lines, store(common_lines), _HASH_COLUMNS)
    if keep_first:
        to_drop = to_drop.filter("id != first")
    return to_drop.groupBy(*DOCUMENT_KEY).agg(
        collect_set("position").alias("positions")
    )
