"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

type Doc = tuple[int | None, str | None]

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "version",
        "row",
        "key",
        "size",
        "start",
        "end",
        "starts",
        "kept",
        "removed",
        "first",
    ),
    *(
        "lines",
        "positions",
        "counts",
        "spans",
        "verdict",
        "grade",
        "toxic",
        "Target",
        "copies",
    ),
    *(
        "fingerprint",
        "node",
        "col",
        "weight",
        "token_ids",
        "n_lines",
        "_salt",
        "a.b",
        "two words",
    ),
)


def make_docs_df(
    spark: SparkSession, docs: Iterable[tuple], extra_column: str = ""
) -> DataFrame:
    """Build a DataFrame with `doc_id`, `text` and an optional string column `extra_column`."""
    fields = [("doc_id", pa.int64()), ("text", pa.string())] + [
        (extra_column, pa.string())
    ] * bool(extra_column)
    schema = pa.schema(fields)
    records = [dict(zip(schema.names, doc)) for doc in docs]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_columns_preserved(rows: list, *output_columns: str) -> None:
    """Assert that all conflicting columns other than `output_columns` are unchanged."""
    for name in CONFLICTING_COLUMNS:
        assert name.lower() in output_columns or all(
            row[name] == name for row in rows
        ), name


def read_sample(data_dir: str) -> list[Doc]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return [(row["doc_id"], row["text"]) for row in table.to_pylist()]


def rank(doc_id: int | None) -> int:
    """Return a document's tie-breaking sort key: its ID, with nulls last."""
    return 2**63 - 1 if doc_id is None else doc_id


def sort_rows(rows: Iterable) -> list:
    return sorted(map(tuple, rows), key=repr)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ta",
        "mi",
        "ro",
        "Ke",
        "su",
        "ñe",
        "lo",
        "van",
        "dé",
        "pu",
        "shi",
        "or",
    ]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text: str, *indices: int, word: str = "changed") -> str:
    words = text.split(" ")
    for index in indices:
        words[index] = word
    return " ".join(words)


def make_edge_case_docs() -> list[Doc]:
    """Build documents with nulls, empty and long texts, duplicates and unusual characters."""
    shared_text = f"{generate_text(1, 70)}\n{generate_text(2, 30)}"
    return [
        (5, shared_text),
        (5, shared_text),
        (5, f"{generate_text(3, 60)}\n{generate_text(1, 70)}"),
        (-3, f"{generate_text(4, 25)}\r\n\n  {generate_text(2, 30).upper()}\t\n"),
        (7, shared_text),
        (7, shared_text),
        (None, shared_text),
        (None, generate_text(5, 80)),
        (None, generate_text(5, 80)),
        (None, None),
        (8, None),
        (9, ""),
        (10, " \n\t\x0b\x0c\r "),
        (11, "one"),
        (12, "\x00" * 70 + " 😀\xa0\u2028\u0085İß " * 20),
        (13, "\x00" * 55 + "é" * 40),
        (14, "again " * 3_000),
        (15, f"{generate_text(6, 90_000)}\n{shared_text}"),
        (2**62, f"{generate_text(7, 10)} {generate_text(6, 400)} {'again ' * 30}"),
    ]
