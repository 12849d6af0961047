"""Queries that run each operator with production settings on a directory of Parquet tables.

Each query takes `(spark, data_dir)` and reads `documents`, `labels` or `embeddings` in full. Texts
and token ids are reported as digests, which keeps results small and easy to compare between runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from stationwise.llm import bpe, mixing, simhash, top_k, toxicity
from stationwise.llm.line_dedup import drop_common_lines
from stationwise.llm.paragraph_dedup import remove_repeated_paragraphs
from stationwise.llm.personal_data import find_personal_data
from stationwise.llm.repetition import judge_repetition
from stationwise.llm.suffix_dedup import remove_repeats

# Weights are assigned to sources round-robin. The budget is a multiple of the corpus word count.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
# PII types that can be detected by their format alone.
BASE_KINDS = ("email", "ip", "card", "phone")


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def train_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a severity model (clean, mild, moderate, severe) from binary toxicity labels."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    return toxicity.fit_severity(read_table(spark, data_dir), labels, split_into=3)


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity severity of each document."""
    scored = toxicity.score_severity(
        read_table(spark, data_dir), train_severity_model(spark, data_dir)
    )
    return scored.select("doc_id", "expected_severity", "grade", "p_toxic", "toxic")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in an earlier document and report per-document stats."""
    deduplicated = remove_repeats(read_table(spark, data_dir), min_bytes=50)
    return deduplicated.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        _removed_bytes().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner products for every 100th embedding, quantized in steps of 1/1024."""
    vector = top_k.quantize(col("embedding"), 1024).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k.top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH cells AS (
    SELECT vec_id, unnest(range(len(embedding))) AS term,
           CAST(floor(1024 * CAST(unnest(embedding) AS DOUBLE)) AS BIGINT) AS value
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(sum(q.value * c.value) AS BIGINT) AS score
    FROM cells q JOIN cells c ON q.term = c.term AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY ALL
)
SELECT query_id,
       CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    docs = read_table(spark, data_dir)
    allocations = mixing.allocate_copies(
        docs, mixing.weights_in_turn(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines dropped from each document because they appear in an earlier document."""
    deduplicated = drop_common_lines(read_table(spark, data_dir))
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(range(len(lines))) AS position, unnest(lines) AS line FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def paragraph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate paragraphs and passages removed per document, and where they are kept."""
    deduplicated = remove_repeated_paragraphs(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        (size("removed") > 0).alias("has_repeats"),
        _removed_bytes().alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        col("kept_in").alias("kept_in_doc_ids"),
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short or too repetitive to keep."""
    scored = judge_repetition(read_table(spark, data_dir), min_words=5)
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & col("kept")).alias("kept"),
        *("n_repeats", "longest_repeat", "repeat_fraction"),
    )


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def token_digests() -> list[Column]:
    """Build `n_tokens`, `ids_sha256` and `decoded_sha256` from `bpe.encode_and_decode` output."""
    return [
        expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = bpe.encode_and_decode(
        read_table(spark, data_dir), load_production_vocabulary()
    )
    return encoded.select("doc_id", *token_digests())


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document, with a count for each of `BASE_KINDS`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return find_personal_data(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _removed_bytes() -> Column:
    return expr("aggregate(removed, 0L, (total, run) -> total + run.end - run.start)")
