"""Shared Spark helpers for corpus operators: document keys, text UDFs and materialization."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import copy_context
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from stationwise.llm.arrays import PART_BYTES, TextBatch
from stationwise.plans.scratch import materialize, scratch_scope

# Sentinel value for a null `doc_id`.
MAX_DOC_ID = 2**63 - 1
# The key added by `wrap_with_document_key`, used to join results back to their source rows.
DOCUMENT_KEY = ["id", "version"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def wrap_with_document_key(docs: DataFrame) -> DataFrame:
    """Wrap each document in a `row` struct to avoid collisions with an operator's column names.

    Adds a non-null `id` and a `version` checksum that distinguishes different texts with the
    same id.
    """
    return docs.select(struct("*").alias("row")).select(
        "row",
        coalesce(col("row.doc_id").cast("long"), lit(MAX_DOC_ID)).alias("id"),
        xxhash64(row_text()).alias("version"),
    )


def row_text() -> Column:
    """Return the text of a `wrap_with_document_key` row, or an empty string if it is null."""
    return coalesce(col("row.text").cast("string"), lit(""))


def unwrap_with_results(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Unwrap the `row` struct and add `results`, replacing original columns of the same name."""
    names = rows.schema["row"].dataType.names
    original_columns = {name.lower(): rows["row"][name].alias(name) for name in names}
    result_columns = {name: column.alias(name) for name, column in results.items()}
    return rows.select(*(original_columns | result_columns).values())


def apply_text_udf(
    func: Callable[[TextBatch], pa.Array],
    return_type: str,
    text: Column,
    chunk_bytes: int = PART_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, in chunks of about `chunk_bytes`."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in TextBatch.of(texts).parts(chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(text.cast("binary"))


def total_bytes(rows: DataFrame) -> int:
    """Compute the total size of the `text` column in bytes."""
    return rows.select(F.sum(octet_length("text"))).first()[0] or 0


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and eagerly delete the shuffle files, which can exceed the corpus size."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored_step[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate `step` to materialize its result and clean up its intermediate scratch tables."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        caller_context = copy_context()
        with scratch_scope():
            return caller_context.run(store, step(*args, **kwargs))

    return wrapper


def ensure_replayable(rows: DataFrame) -> DataFrame:
    """Make row order deterministic across task retries by materializing all but plain scans.

    When a row's shuffle partition depends on adjacent rows, a different order after an executor
    failure could drop or duplicate the row.
    """
    plan = rows._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return (
        rows if plan.nodeName() in ("LogicalRelation", "LocalRelation") else store(rows)
    )
