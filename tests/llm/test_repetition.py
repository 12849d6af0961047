from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations
from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stationwise.llm import queries
from stationwise.llm.repetition import judge_repetition, suffix_array
from tests.llm import corpora
from tests.llm.corpora import make_docs_df, sort_rows, generate_text

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(doc_id, text):
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def reference_maximal_repeats(words):
    """Return repeated spans of five or more words that are not contained in a longer repeat."""
    starts = range(len(words))
    spans = [
        (a, a + len(commonprefix([words[a:], words[b:]])))
        for a, b in permutations(starts, 2)
    ]
    spans = {(start, end) for start, end in spans if end - start >= 5}
    return [
        span
        for span in spans
        if not any(a <= span[0] and span[1] <= b for a, b in spans - {span})
    ]


@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order, lcp = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_repeat_metrics_match_reference_for_two_word_vocabulary(spark):
    rng = random.Random(0)
    docs = [(n, " ".join(rng.choices(["a", "ñb"], k=n % 40))) for n in range(200)]
    for row in judge_repetition(make_docs_df(spark, docs)).collect():
        words = row.text.split()
        repeats = reference_maximal_repeats(words)
        repeated_positions = {i for start, end in repeats for i in range(start, end)}
        assert row.n_repeats == len(repeats)
        assert row.longest_repeat == max(
            (end - start for start, end in repeats), default=0
        )
        assert row.repeat_chars == sum(len(words[i]) for i in repeated_positions)


def test_keeps_docs_at_thresholds_and_rejects_docs_above(spark):
    def make_text_with_repeat(repeat_length, gap_length):
        words = [f"w{n:04}" for n in range(repeat_length + gap_length)]
        return " ".join(words + words[:repeat_length])

    texts = [
        make_text_with_repeat(10, 80),
        make_text_with_repeat(10, 79),
        make_text_with_repeat(100, 5_000),
        make_text_with_repeat(101, 5_000),
        generate_text(0, 99),
        None,
    ]
    rows = sorted(judge_repetition(make_docs_df(spark, enumerate(texts))).collect())
    assert [row.kept for row in rows] == [True, False, True, False, True, True]


def test_handles_edge_case_rows(spark):
    docs = [
        *corpora.make_edge_case_docs(),
        (20, "<a> & #b\n \n<a> & #b\n \n<a> & #b\r"),
    ]
    rows = judge_repetition(
        corpora.add_conflicting_columns(make_docs_df(spark, docs))
    ).collect()
    actual = ([row[name] for name in COUNT_COLUMNS] for row in rows)
    assert sort_rows(actual) == sort_rows(reference_counts(*doc) for doc in docs)
    corpora.assert_columns_preserved(rows, "kept")


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = sorted(queries.repetition_quality(spark, sample_dir).collect())
    docs = corpora.read_sample(sample_dir)
    assert [row[:6] for row in rows] == sorted(reference_counts(*doc) for doc in docs)
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
        within_limits = row.repeat_fraction <= 0.2 and row.longest_repeat <= 100
        assert row.kept == (within_limits and not row.base_failed)
