from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from stationwise.llm import mixing, queries
from stationwise.llm.mixing import allocate_copies, mix_sources, weights_in_turn
from tests.llm import corpora
from tests.llm.corpora import make_docs_df, sort_rows

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes, weights, budget):
    targets, remaining = {}, budget * sum(sizes.values())
    while pending := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        shares = {
            source: remaining * weight / sum(pending.values())
            for source, weight in pending.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in pending
            if shares[source] > 2 * sizes[source]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
    return targets


def reference_sampling_probabilities(sizes, target_words):
    """Return size-proportional probabilities, capped at 1, that sample `target_words` on average."""
    low, high = 0.0, 1.0
    for _ in range(60):
        mid = (low + high) / 2
        meets_target = sum(min(1, mid * size) * size for size in sizes) >= target_words
        low, high = (low, mid) if meets_target else (mid, high)
    return [min(1, high * size) for size in sizes]


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(
    without_broadcast, monkeypatch
):
    monkeypatch.setattr(mixing, "RANK_BINS", 8)
    sizes = random.Random(0).choices([2, 5, 11, 90], [40, 30, 25, 1], k=6_000)
    docs = [(n, "word " * size, "web") for n, size in enumerate(sizes)]
    docs_df = make_docs_df(without_broadcast, docs, "source")
    weights_df = without_broadcast.createDataFrame([("web", 1.0)], WEIGHTS_SCHEMA)
    rows = sorted(allocate_copies(docs_df, weights_df, budget=1.55).collect())
    probabilities = reference_sampling_probabilities(sizes, 0.55 * sum(sizes))
    assert sum(row.copies - 1 for row in rows) == round(sum(probabilities))
    for size, prob in set(zip(sizes, probabilities)):
        extra_copies = [row.copies - 1 for row in rows if row.size == size]
        assert sum(extra_copies) / len(extra_copies) == pytest.approx(
            prob, abs=0.035 if prob < 1 else 0
        )
    assert (
        sorted(
            allocate_copies(docs_df.repartition(7), weights_df, budget=1.55).collect()
        )
        == rows
    )


def test_handles_edge_case_rows(spark):
    sources = ["b", None, "", "é", "B"]
    docs = [
        (*doc, sources[n % 5]) for n, doc in enumerate(corpora.make_edge_case_docs())
    ] + [(30, "", "void")]
    input_df = corpora.add_conflicting_columns(make_docs_df(spark, docs, "source"))
    weights_df = weights_in_turn(input_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "void": 5,
        "é": 2,
        None: 1,
    }

    rows = allocate_copies(input_df, weights_df, budget=1.5).collect()
    assert [row.size for row in rows] == [
        len((row.text or "").encode().split()) for row in rows
    ]
    sizes = {
        source: sum(row.size for row in group)
        for source, group in group_by_source(rows).items()
    }
    targets = reference_targets(sizes, dict(weights_df.collect()), 1.5)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert len(rows) == len(docs) and {row.copies for row in rows} <= {0, 1, 2}
    corpora.assert_columns_preserved(rows, "size", "target", "copies")

    mixed_rows = mix_sources(input_df, weights_df, budget=1.5).collect()
    assert sort_rows(row[:3] for row in mixed_rows) == sort_rows(
        row[:3] for row in rows for _ in range(row.copies)
    )
    corpora.assert_columns_preserved(mixed_rows)


def test_excess_budget_caps_weighted_sources_and_excludes_unweighted(spark):
    docs_df = make_docs_df(
        spark, [(n, "two words", source) for n, source in enumerate("aabcde")], "source"
    )
    weights_df = spark.createDataFrame(
        zip("abcdx", [1.0, 0.1, 0.0, None, 9.0]), WEIGHTS_SCHEMA
    )
    mixed_df = mix_sources(docs_df, weights_df, budget=50, max_copies=3)
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 6, "b": 3}


def test_query_meets_source_targets_within_tolerance(spark, sample_dir):
    rows_by_source = group_by_source(queries.source_mix(spark, sample_dir).collect())
    sizes = {
        source: sum(row.size for row in group)
        for source, group in rows_by_source.items()
    }
    weights = {
        source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(rows_by_source))
    }
    for source, target in reference_targets(sizes, weights, 1.5).items():
        group = rows_by_source[source]
        assert all(row[2:4] == (sizes[source], pytest.approx(target)) for row in group)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in group)
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )
