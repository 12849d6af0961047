from __future__ import annotations

from collections import defaultdict

import pytest

from stationwise.llm import queries
from stationwise.llm.line_dedup import drop_common_lines
from stationwise.plans import sizes
from tests.compare import assert_matches_sql
from tests.llm import corpora
from tests.llm.corpora import make_docs_df, sort_rows, rank


def reference_line_dedup(docs, min_documents=2, keep_first=True):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ranks_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ranks_by_line[normalize(line)].add(rank(doc_id))
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10
            or len(doc_ranks_by_line[normalize(line)]) < min_documents
            or (keep_first and min(doc_ranks_by_line[normalize(line)]) == rank(doc_id))
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def test_matching_ignores_ascii_case_and_surrounding_whitespace(spark):
    docs = [
        (1, "Cookie notice\nshort one\nCookie notice\nÉTÉ À PARIS"),
        (2, "\tCOOKIE NOTICE\r\nshort one\nété à paris\ncookie  notice\n"),
        (3, "cookie notice"),
    ]
    assert sorted(drop_common_lines(make_docs_df(spark, docs)).collect()) == [
        (1, docs[0][1], 4, 0),
        (2, "short one\nété à paris\ncookie  notice\n", 5, 1),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize(("min_documents", "keep_first"), [(2, True), (3, False)])
def test_handles_edge_case_rows(spark, min_documents, keep_first):
    docs = corpora.make_edge_case_docs()
    input_df = corpora.add_conflicting_columns(make_docs_df(spark, docs))
    rows = drop_common_lines(input_df, min_documents, keep_first=keep_first).collect()
    actual = ((row.doc_id, row.text, row.n_lines, row.n_dropped) for row in rows)
    assert sort_rows(actual) == sort_rows(
        reference_line_dedup(docs, min_documents, keep_first)
    )
    corpora.assert_columns_preserved(rows, "n_lines")


def test_handles_hot_key_and_docs_with_many_lines(without_broadcast, monkeypatch):
    monkeypatch.setattr(sizes, "ROWS_PER_GROUP", 50)
    docs = [(n, f"the same footer\nthe line number {n}") for n in range(500)]
    docs += [
        (n, "\n".join(f"the line number {i}" for i in range(0, 200_000, n)))
        for n in (2, 3)
    ]
    rows = drop_common_lines(make_docs_df(without_broadcast, docs)).collect()
    assert sort_rows(rows) == sort_rows(reference_line_dedup(docs))


def test_query_matches_sql_without_python_udfs(spark, sample_dir):
    result_df = queries.line_dedup(spark, sample_dir)
    assert_matches_sql(
        result_df, sample_dir, queries.LINE_DEDUP_SQL, tables=["documents"]
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
