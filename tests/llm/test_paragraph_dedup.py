from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations, groupby

import pytest

from stationwise.llm import paragraph_dedup, queries
from stationwise.llm.paragraph_dedup import SimilarityConfig, remove_repeated_paragraphs
from stationwise.plans import sizes
from tests.llm import corpora
from tests.llm.corpora import (
    replace_words,
    make_docs_df,
    sort_rows,
    generate_text,
    rank,
)
from tests.llm.graphs import find_component_roots


def reference_paragraph_dedup(docs):
    """Yield each expected (doc_id, text, kept_in), comparing all paragraphs that share a shingle."""

    def tokenize(segment):
        return tuple(segment.encode().lower().split())

    def merge_short_segments(segments, word_counts):
        for is_short, run in groupby(
            segments, lambda segment: len(tokenize(segment)) in word_counts
        ):
            yield from ["".join(run)] if is_short else run

    def split_paragraphs(text):
        """Yield (segment, words) pairs; words is empty if the segment is not a paragraph."""
        lines = re.split("(?<=\n)", text or "")
        segments = list(
            merge_short_segments(merge_short_segments(lines, range(1, 20)), range(20))
        )
        for segment, words in zip(segments, map(tokenize, segments)):
            yield segment, words if len(words) >= 20 or len(segments) == 1 else ()

    doc_ranks_by_paragraph = defaultdict(set)
    nodes_by_shingle = defaultdict(set)
    for doc_id, text in docs:
        for _, words in split_paragraphs(text):
            if words:
                doc_ranks_by_paragraph[words].add(rank(doc_id))
    node_ids = {words: node for node, words in enumerate(doc_ranks_by_paragraph)}
    shingles = [
        {words[i : i + 5] for i in range(max(len(words) - 4, 1))} for words in node_ids
    ]
    for node, node_shingles in enumerate(shingles):
        for shingle in node_shingles:
            nodes_by_shingle[shingle].add(node)
    candidate_pairs = {
        pair for group in nodes_by_shingle.values() for pair in combinations(group, 2)
    }
    roots = find_component_roots(
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    )
    doc_ranks_by_root = defaultdict(set)
    for words, node in node_ids.items():
        doc_ranks_by_root[roots.get(node, node)] |= doc_ranks_by_paragraph[words]
    min_ranks = {
        words: min(doc_ranks_by_root[roots.get(node, node)])
        for words, node in node_ids.items()
    }
    for doc_id, text in docs:
        doc_rank = rank(doc_id)
        segment_ranks = [
            (segment, min_ranks.get(words, doc_rank))
            for segment, words in split_paragraphs(text)
        ]
        kept_text = "".join(
            segment for segment, min_rank in segment_ranks if min_rank == doc_rank
        )
        yield doc_id, text and kept_text, sorted(
            {min_rank for _, min_rank in segment_ranks} - {doc_rank}
        )


def normalize_results(rows):
    return sort_rows((row.doc_id, row.text, row.kept_in) for row in rows)


def test_banding_uses_longest_bands_that_meet_target_recall():
    assert SimilarityConfig().banding() == (18, 5)
    assert SimilarityConfig(recall=0.9).banding() == (13, 8)
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityConfig(min_jaccard=0.1, max_hashes=8).banding()


def test_similarity_is_exact_at_the_threshold_and_clusters_are_transitive(spark):
    # Changing one word gives a Jaccard similarity of 40/50 for 49 words and 39/49 for 48 words.
    at_threshold = generate_text(1, 49)
    below_threshold = generate_text(2, 48)
    docs = [
        (1, f"{at_threshold}\n{below_threshold}\nA short line"),
        (
            2,
            f"{replace_words(at_threshold, 10)}\n{replace_words(below_threshold, 10)}\nA short line",
        ),
        (3, f"Title\n{replace_words(at_threshold, 10, 30)}"),
    ]
    rows = remove_repeated_paragraphs(
        make_docs_df(spark, docs), passage_words=None
    ).collect()
    assert normalize_results(rows) == [
        (1, docs[0][1], []),
        (2, f"{replace_words(below_threshold, 10)}\nA short line", [1]),
        (3, "Title\n", [1]),
    ]


def test_deduplicates_line_wrapped_text_and_short_docs(spark):
    def wrap_text(text, width, separator="\n"):
        words = text.split()
        return separator.join(
            " ".join(words[i : i + width]) for i in range(0, len(words), width)
        )

    body = generate_text(1, 49)
    items = generate_text(2, 32)
    note = generate_text(3, 19)
    unique_text = wrap_text(generate_text(4, 40), 8)
    originals = [wrap_text(body, 9), wrap_text(items, 4), note, "Title", " \n"]
    variants = [
        (
            10,
            f"Title\n\n{wrap_text(replace_words(body, 25), 7)}\n\n{unique_text}",
            f"Title\n\n\n{unique_text}",
            [0],
        ),
        (11, f"Title\n{body}", "Title\n", [0]),
        (12, wrap_text(items, 4), "", [1]),
        (13, wrap_text(items, 4, "\r\n\r\n"), "", [1]),
        (14, wrap_text(replace_words(note, -1), 5), "", [2]),
        (15, "TITLE\n", "", [3]),
        (16, "Title two", "Title two", []),
        (17, " \n", " \n", []),
    ]
    cases = [
        (doc_id, text, text, []) for doc_id, text in enumerate(originals)
    ] + variants
    rows = remove_repeated_paragraphs(
        make_docs_df(spark, [case[:2] for case in cases])
    ).collect()
    assert normalize_results(rows) == sort_rows(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )


def test_handles_edge_case_rows_and_many_near_duplicates_with_small_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(paragraph_dedup, "SHINGLES_PER_BLOCK", 1_000)
    rng = random.Random(0)
    original = generate_text(9, 60)
    docs = corpora.make_edge_case_docs() + [(900 + n, original) for n in range(5)]
    docs += [
        (100 + n, replace_words(original, *rng.sample(range(5, 55, 5), 3)))
        for n in range(120)
    ]
    input_df = corpora.add_conflicting_columns(make_docs_df(spark, docs))
    rows = remove_repeated_paragraphs(input_df, passage_words=None).collect()
    assert normalize_results(rows) == sort_rows(reference_paragraph_dedup(docs))
    corpora.assert_columns_preserved(rows, "removed")


def test_removes_duplicate_passages_and_preserves_surrounding_text(spark):
    def add_context(seed, passage):
        return f"{generate_text(1_000 + seed, 80)} {passage} {generate_text(2_000 + seed, 80)}"

    docs = {
        100 + n: add_context(n, generate_text(100 + n % 50, 50)) for n in range(100)
    }
    rows = remove_repeated_paragraphs(
        make_docs_df(spark, [*docs.items(), *corpora.make_edge_case_docs()])
    ).collect()
    assert len(rows) == len(docs) + len(corpora.make_edge_case_docs())
    for row in (row for row in rows if row.doc_id in docs):
        if row.doc_id < 150:
            assert (row.text, row.removed, row.kept_in) == (docs[row.doc_id], [], [])
        else:
            assert (row.text, row.kept_in) == (
                add_context(row.doc_id - 100, ""),
                [row.doc_id - 50],
            )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_removes_entire_duplicate_passage_at_any_position(
    spark, monkeypatch, broadcasts
):
    if not broadcasts:
        monkeypatch.setattr(sizes, "fits_broadcast", lambda rows: False)
    short_passage = generate_text(1, 64)
    long_passage = generate_text(2, 130)
    templates = {
        2: "{one} " + generate_text(12, 90),
        3: generate_text(13, 90) + " {one}",
        4: generate_text(14, 90) + " {other} between {one} " + generate_text(15, 90),
        5: generate_text(16, 90) + " {wrapped} " + generate_text(17, 90),
        None: generate_text(18, 90) + " {one} twice {one} " + generate_text(19, 90),
    }
    passages = {
        "one": short_passage,
        "other": long_passage,
        "wrapped": short_passage.replace(" ", "\n").replace("ta", "TA"),
    }
    source_doc = (1, f"{short_passage} {generate_text(11, 200)} {long_passage}")
    docs = [(doc_id, text.format(**passages)) for doc_id, text in templates.items()]
    empty_passages = dict.fromkeys(passages, "")
    expected = [
        (doc_id, text.format(**empty_passages), [1])
        for doc_id, text in templates.items()
    ]
    rows = remove_repeated_paragraphs(
        make_docs_df(spark, 2 * [source_doc, *docs])
    ).collect()
    assert normalize_results(rows) == sort_rows(2 * [(*source_doc, []), *expected])


def test_matches_reference_on_sample_data(spark, sample_dir):
    deduped_df = remove_repeated_paragraphs(
        queries.read_table(spark, sample_dir), passage_words=None
    )
    assert normalize_results(deduped_df.collect()) == sort_rows(
        reference_paragraph_dedup(corpora.read_sample(sample_dir))
    )
