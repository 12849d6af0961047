"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents` and `labels` tables. All stages except the last preserve their input columns.
Empty input produces empty output, and null text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from stationwise.llm import bpe, line_dedup, mixing, queries, simhash, toxicity
from stationwise.llm.corpus import (
    wrap_with_document_key,
    stored_step,
    unwrap_with_results,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a model on the labelled documents and drop rows with toxicity probability above 0.5."""
    return toxicity.drop_toxic(docs, queries.train_severity_model(spark, sf_dir))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the one with the smallest `doc_id`.

    All rows are kept, even if their text becomes empty. `n_chars` is updated for shortened text.
    """
    cleaned = line_dedup.drop_common_lines(
        wrap_with_document_key(docs).select("row", "row.doc_id", "row.text")
    )
    updated_columns = {"text": cleaned["text"]}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        new_length = when(col("n_dropped") > 0, length("text").cast(n_chars_type))
        updated_columns["n_chars"] = new_length.otherwise(col("row.n_chars"))
    return unwrap_with_results(cleaned, **updated_columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the smallest `doc_id` per group (nulls last).

    All documents with empty text form a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight."""
    weights = mixing.weights_in_turn(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, queries.MIX_BUDGET)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `packed_ids`, token count, and digests of the IDs and decoded text."""
    encoded = bpe.encode_and_decode(docs, queries.load_production_vocabulary())
    return encoded.select("doc_id", *queries.token_digests(), "packed_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to Parquet for the next stage to read."""
    docs = queries.read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored_step(stage)(spark, docs, sf_dir)
    return docs
