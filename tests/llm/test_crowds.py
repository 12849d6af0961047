from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from stationwise.llm import crowds
from stationwise.llm.paragraph_dedup import remove_repeated_paragraphs
from tests.llm.corpora import replace_words, make_docs_df, generate_text


def collect_compared_pairs(spark, shingle_sets, near_nodes=()):
    """Return the candidate pairs generated when all shingle sets share one bucket."""
    members = [
        (0, node, len(shingles), node in near_nodes)
        for node, shingles in enumerate(shingle_sets)
    ]
    members = spark.createDataFrame(
        members, "bucket long, node long, size long, near boolean"
    )
    shingles_df = spark.createDataFrame(
        enumerate(map(list, shingle_sets)), "node long, shingles array<long>"
    )
    sides_by_group = defaultdict(lambda: ([], []))
    for row in crowds.meetings(members, shingles_df, 0.8).collect():
        sides_by_group[row.meeting][row.probe].append(row.node)
    pairs = (pair for sides in sides_by_group.values() for pair in product(*sides))
    return {(min(pair), max(pair)) for pair in pairs if pair[0] != pair[1]}


@pytest.mark.parametrize("few", [2, 12, 1_000])
def test_candidates_include_all_similar_pairs(spark, monkeypatch, few):
    monkeypatch.setattr(crowds, "FEW", few)
    rng = random.Random(few)
    shingle_sets = []
    for node in range(300):
        rare_start = 100 * rng.randint(1, 150)
        rare_shingles = range(rare_start, rare_start + rng.randint(0, 9))
        shingle_sets.append(
            {*rng.sample(range(30), rng.randint(24, 30)), *rare_shingles}
        )
    # Add a pair exactly at the Jaccard threshold that shares no rare shingles.
    shingle_sets += [set(range(24)), {*range(24), *range(-6, 0)}]
    near_nodes = set(rng.sample(range(300), 100))
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if len(shingle_sets[a] & shingle_sets[b])
        / len(shingle_sets[a] | shingle_sets[b])
        >= 0.8
        and not {a, b} <= near_nodes
    }
    assert (300, 301) in similar_pairs and len(similar_pairs) > 1_000
    assert similar_pairs <= collect_compared_pairs(spark, shingle_sets, near_nodes)


def test_candidates_exclude_pairs_sharing_only_a_template(spark):
    shingle_sets = [
        {*range(66), *range(100 * n, 100 * n + 10)} for n in range(1, 1_001)
    ]
    shingle_sets += [shingles - {3} for shingles in shingle_sets[:300]]
    assert collect_compared_pairs(spark, shingle_sets) == {
        (n, 1_000 + n) for n in range(300)
    }


def test_finds_near_duplicates_among_templated_docs(spark):
    docs = [
        (n, f"{generate_text(10**6, 70)} {generate_text(n, 12)}") for n in range(1_500)
    ]
    docs += [(2_000 + n, replace_words(text, 0)) for n, text in docs[:200]]
    rows = remove_repeated_paragraphs(
        make_docs_df(spark, docs), passage_words=None
    ).collect()
    kept_in = {row.doc_id: row.kept_in for row in rows if row.removed}
    assert kept_in == {2_000 + n: [n] for n in range(200)}
