"""Helpers to select byte spans, merge them per document and remove them from the text."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    transform,
)

from stationwise.llm.corpus import DOCUMENT_KEY, wrap_with_document_key, row_text, store
from stationwise.plans.joins import attach
from stationwise.plans.scratch import compute_once

SPAN_KEY = [*DOCUMENT_KEY, "start", "end"]


def exclude_first_document(members: DataFrame, cluster_cols: list[str]) -> DataFrame:
    """Return the cluster and span keys of members outside their cluster's `first` document."""
    id_ranges = members.groupBy(*cluster_cols).agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    multi_doc_clusters = store(id_ranges.filter("first < last").drop("last"))
    return (
        attach(members, multi_doc_clusters, cluster_cols)
        .filter("first < id")
        .select(*cluster_cols, *SPAN_KEY, "first")
    )


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans into one row of `starts` and `ends` per group.

    Starts and ends are sorted independently. A new merged span begins wherever a start is greater
    than the previous end.
    """
    packed_span = shiftleft(col("start").cast("long"), 32) + col("end")
    aggregated = spans.groupBy(*group_cols).agg(
        sort_array(collect_set(packed_span)).alias("spans"),
        *(aggregation.alias(name) for name, aggregation in aggregations.items()),
    )
    starts = transform("spans", lambda span: shiftright(span, 32))
    ends = sort_array(transform("spans", lambda span: span.bitwiseAND(2**32 - 1)))
    sorted_bounds = compute_once(
        compute_once(aggregated, "opens", starts), "shuts", ends
    )

    def has_gap(end: Column, start: Column) -> Column:
        return coalesce(end < start, lit(True))

    return sorted_bounds.select(
        *group_cols,
        F.filter("opens", lambda start, i: has_gap(get("shuts", i - 1), start)).alias(
            "starts"
        ),
        F.filter("shuts", lambda end, i: has_gap(end, get("opens", i + 1))).alias(
            "ends"
        ),
        *aggregations,
    )


def remove_spans(docs: DataFrame, merged_spans: DataFrame) -> DataFrame:
    """Remove `merged_spans` from each document's text.

    Returns the `wrap_with_document_key` rows, with the spans as `removed` and the remaining bytes
    as `kept`.
    """

    def strip_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        cleaned_texts = []
        for text, span_starts, span_ends in zip(
            texts, starts.to_pylist(), ends.to_pylist()
        ):
            text = text.as_py()
            cleaned_texts.append(
                b"".join(
                    text[a:b] for a, b in zip([0, *span_ends], [*span_starts, None])
                )
            )
        return pa.array(cleaned_texts, pa.binary())

    empty_array = array().cast("array<long>")
    keyed_docs = wrap_with_document_key(docs).join(merged_spans, DOCUMENT_KEY, "left")
    keyed_docs = keyed_docs.withColumns(
        {"start": coalesce("starts", empty_array), "end": coalesce("ends", empty_array)}
    )
    cleaned_text = arrow_udf(strip_spans, "binary")(
        row_text().cast("binary"), "start", "end"
    )
    return keyed_docs.withColumns(
        {"removed": arrays_zip("start", "end"), "kept": cleaned_text}
    )
