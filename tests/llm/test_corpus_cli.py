"""Tests for the corpus CLI. The email address and the toxic word are synthetic."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from stationwise.llm.cli import main
from tests.llm.corpora import make_docs_df, generate_text


def test_commands_chain_from_raw_documents_to_tokens(spark, folder, capsys):
    def run_cli(command):
        main(command.replace("@", folder).split())
        return spark.read.parquet(capsys.readouterr().out.split()[-1])

    docs = [(n, f"{generate_text(n, 30)}\nWrite to ann@example.org") for n in range(80)]
    docs += [(n, f"{generate_text(n, 30)} blorf blorf") for n in range(80, 90)]
    make_docs_df(spark, docs).write.parquet(f"{folder}/raw")
    spark.range(90).selectExpr("id AS doc_id", "int(id >= 80) AS rude").write.parquet(
        f"{folder}/labels"
    )
    vocab_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"

    assert run_cli("drop-toxic @/raw @/labels @/polite --grade rude").count() == 80
    unchanged_df = run_cli("line-dedup @/polite @/lines --min-documents 81")
    assert unchanged_df.filter("n_dropped > 0").isEmpty()
    run_cli("line-dedup @/polite @/lines")
    run_cli("redact @/lines @/clean")
    rows = (
        run_cli(f"tokenize @/clean {vocab_path} @/tokens").orderBy("doc_id").collect()
    )

    expected = [
        f"{generate_text(0, 30)}\nWrite to <EMAIL>",
        *(generate_text(n, 30) for n in range(1, 80)),
    ]
    assert (
        Tokenizer.from_file(vocab_path).decode_batch([row.token_ids for row in rows])
        == expected
    )


def test_missing_table_argument_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["mix", "docs", "out"])
    assert "docs weights out" in " ".join(capsys.readouterr().err.split())
