"""Corpus processing CLI: each command reads Parquet, runs one operator and writes the result."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationwise.llm import bpe, mixing, toxicity
from stationwise.llm.line_dedup import drop_common_lines
from stationwise.llm.paragraph_dedup import remove_repeated_paragraphs
from stationwise.llm.personal_data import redact
from stationwise.llm.repetition import judge_repetition
from stationwise.llm.simhash import drop_near_duplicates
from stationwise.llm.suffix_dedup import remove_repeats
from stationwise.llm.top_k import top_inner_products
from stationwise.plans.scratch import scratch_scope
from stationwise.session import get_or_create_session
from stationwise.sources.outputs import save


def _drop_toxic(
    docs: DataFrame, labels: DataFrame, grade: str = "grade", max_chance: float = 0.5
) -> DataFrame:
    """Fit a model to the labelled documents and drop documents classified as toxic."""
    model = toxicity.fit_severity(
        docs, labels.select("doc_id", col(grade).alias("grade"))
    )
    return toxicity.drop_toxic(docs, model, max_chance)


def _tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add each text's token ids, using a byte-level BPE vocabulary from a JSON file."""
    return bpe.tokenize(docs, bpe.Vocabulary.load(vocabulary))


# DataFrame parameters become path arguments; those with numeric or string defaults become options.
_COMMANDS = {
    "drop-toxic": _drop_toxic,
    "suffix-dedup": remove_repeats,
    "line-dedup": drop_common_lines,
    "paragraph-dedup": remove_repeated_paragraphs,
    "near-dedup": drop_near_duplicates,
    "judge-repetition": judge_repetition,
    "redact": redact,
    "mix": mixing.mix_sources,
    "tokenize": _tokenize,
    "search": top_inner_products,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    operator = _COMMANDS[options.pop("command")]
    output_path = options.pop("out")
    spark = get_or_create_session()
    for name, parameter in inspect.signature(
        operator, eval_str=True
    ).parameters.items():
        if parameter.annotation is DataFrame:
            options[name] = spark.read.parquet(options[name])
    with scratch_scope():
        output_df = save(operator(**options), output_path)
    print(f"Wrote {output_df.count()} rows to {output_path}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m stationwise.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, operator in _COMMANDS.items():
        docstring = inspect.getdoc(operator)
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        for parameter in inspect.signature(operator).parameters.values():
            default = parameter.default
            if default is parameter.empty:
                command.add_argument(parameter.name)
            elif type(default) in (int, float, str):
                flag = f"--{parameter.name.replace('_', '-')}"
                command.add_argument(
                    flag, type=type(default), default=default, help=f"({default})"
                )
        command.add_argument("out", help="the folder for the result")
    return parser
