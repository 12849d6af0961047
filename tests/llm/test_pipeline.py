from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stationwise.llm import queries
from stationwise.llm.corpus import store
from tests.llm import corpora, test_line_dedup, test_simhash
from tests.llm.corpora import make_docs_df, sort_rows

QUERIES = (
    queries.toxicity_severity,
    queries.suffix_dedup,
    queries.nearest_vectors,
    queries.source_mix,
    queries.simhash_groups,
    queries.line_dedup,
    queries.paragraph_dedup,
    queries.repetition_quality,
    queries.bpe_round_trip,
    queries.personal_data_spans,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def no_rows_dir(tmp_path_factory, sample_dir):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), data_dir / name
        )
    return str(data_dir)


def run_pipeline_stages(spark, docs_df, data_dir):
    """Run the pipeline stages in order and return the rows collected after each one."""
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    return results


def extract_doc_texts(rows):
    return [(row.doc_id, row.text) for row in rows]


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir)
    non_toxic, line_deduped, doc_deduped, mixed, tokenized = run_pipeline_stages(
        spark, docs_df, sample_dir
    )

    labels = queries.read_table(spark, sample_dir, "labels").collect()
    kept_ids = {row.doc_id for row in non_toxic}
    scored = queries.toxicity_severity(spark, sample_dir).collect()
    assert kept_ids == {row.doc_id for row in scored if not row.toxic} and len(
        kept_ids
    ) < len(scored)
    assert kept_ids >= {row.doc_id for row in labels if not row.toxic}

    expected = (
        row[:2]
        for row in test_line_dedup.reference_line_dedup(extract_doc_texts(non_toxic))
    )
    assert sort_rows(extract_doc_texts(line_deduped)) == sort_rows(expected)
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    component_ids = {
        component_id
        for _, _, component_id in test_simhash.reference_simhash_clusters(
            extract_doc_texts(line_deduped)
        )
    }
    assert sorted(doc_deduped) == sorted(
        row for row in line_deduped if row.doc_id in component_ids
    )

    assert set(mixed) < set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(tokenized)


def test_toxicity_filter_matches_labels_with_enough_training_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    non_toxic_df = corpus_pipeline.drop_toxic(
        spark, queries.read_table(spark, data_dir), data_dir
    )
    kept_ids = {row.doc_id for row in non_toxic_df.select("doc_id").collect()}
    labels = queries.read_table(spark, data_dir, "labels").collect()
    assert sum(
        (row.doc_id in kept_ids) == bool(row.toxic) for row in labels
    ) <= 0.01 * len(labels)


def test_all_stages_handle_edge_case_rows(spark, sample_dir):
    docs = [
        (*doc, [None, "web"][n % 2])
        for n, doc in enumerate(corpora.make_edge_case_docs())
    ]
    input_df = corpora.add_conflicting_columns(make_docs_df(spark, docs, "source"))
    *_, mixed, tokenized = run_pipeline_stages(spark, input_df, sample_dir)
    assert len(tokenized) == len(mixed) > 0
    corpora.assert_columns_preserved(mixed)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []
