"""The toxic words in this file are nonsense words made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import cycle, islice
from statistics import mean

import pytest

from stationwise.llm import queries
from stationwise.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity,
    score_severity,
)
from tests.llm import corpora
from tests.llm.corpora import make_docs_df, sort_rows, generate_text

LABELS_SCHEMA = "doc_id long, grade int"
TOXIC_WORDS_BY_GRADE = (
    [],
    ["blorf", "zibble"],
    ["gnarx", "quomp"],
    ["xurgle", "jaxxon"],
)


def generate_labeled_docs(count):
    rng = random.Random(0)
    for doc_id in range(count):
        grade = rng.choice([0, 0, 0, 0, 1, 2, 3])
        toxic_words = rng.choices(TOXIC_WORDS_BY_GRADE[grade], k=2) if grade else []
        yield doc_id, " ".join([generate_text(doc_id, 30), *toxic_words]), grade


@pytest.fixture(scope="module")
def model(spark):
    docs = list(generate_labeled_docs(900))
    labels = [(doc_id, grade) for doc_id, _, grade in docs[:600]]
    labels += [*labels[:9], (None, 3), (700, None), (701, -1), (99_999, 3)]
    texts = [doc[:2] for doc in docs] + [(None, "stray"), docs[0][:2], (601, None)]
    input_df = corpora.add_conflicting_columns(make_docs_df(spark, texts))
    return fit_severity(input_df, spark.createDataFrame(labels, LABELS_SCHEMA))


def test_predicts_grades_for_held_out_docs(spark, model):
    held_out = list(generate_labeled_docs(900))[600:]
    rows = sorted(
        score_severity(
            make_docs_df(spark, [doc[:2] for doc in held_out]), model
        ).collect()
    )
    assert len(model.thresholds) == 3 and model.thresholds == sorted(model.thresholds)
    assert mean(row.grade == doc[2] for row, doc in zip(rows, held_out)) > 0.9
    assert (
        mean(abs(row.expected_severity - doc[2]) for row, doc in zip(rows, held_out))
        < 0.15
    )
    assert [row.toxic for row in rows] == [doc[2] > 0 for doc in held_out]


def test_handles_edge_case_rows(spark, model):
    toxic_docs = [
        (None, "XURGLE, Jaxxon!"),
        (40, f"{generate_text(0, 20_000)} {'xurgle jaxxon ' * 100}"),
    ]
    input_df = corpora.add_conflicting_columns(
        make_docs_df(spark, corpora.make_edge_case_docs() + toxic_docs)
    )
    rows = score_severity(input_df, SeverityModel.from_json(model.to_json())).collect()
    assert sort_rows(row[:2] for row in rows if row.toxic) == sort_rows(toxic_docs)
    corpora.assert_columns_preserved(rows, "grade", "toxic")

    non_toxic_rows = drop_toxic(input_df, model).collect()
    assert sort_rows(row[:2] for row in non_toxic_rows) == sort_rows(
        corpora.make_edge_case_docs()
    )
    corpora.assert_columns_preserved(non_toxic_rows)


@pytest.mark.parametrize("grade", [0, 2])
def test_single_class_labels_give_constant_predictions(spark, grade):
    docs_df = make_docs_df(spark, [(1, "some words"), (2, None), (3, "other words")])
    model = fit_severity(
        docs_df, spark.createDataFrame([(1, grade), (2, grade)], LABELS_SCHEMA)
    )
    assert [row.grade for row in score_severity(docs_df, model).collect()] == [
        grade
    ] * 3


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    docs_df = queries.read_table(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "grade"
    )
    model = fit_severity(docs_df, labels_df.filter("doc_id % 3 > 0"), split_into=3)
    held_out_df = labels_df.filter("doc_id % 3 = 0").withColumnRenamed("grade", "label")
    rows = score_severity(docs_df.join(held_out_df, "doc_id"), model).collect()
    assert len(model.thresholds) == 3
    assert mean(row.toxic for row in rows if row.label and row.quality) > 0.95
    # Half of the low-quality documents labeled toxic contain no toxic words, which limits recall.
    assert mean(row.toxic for row in rows if row.label) > 0.9
    assert mean(row.toxic for row in rows if not row.label) < 0.005


def test_model_trained_on_few_labels_generalizes_to_unseen_docs(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    train_texts_df = queries.read_table(spark, sample_dir).select("text")
    unseen_df = queries.read_table(spark, data_dir).join(train_texts_df, "text", "anti")
    labels_df = queries.read_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "label"
    )
    model = queries.train_severity_model(spark, sample_dir)
    rows = (
        score_severity(unseen_df.join(labels_df, "doc_id"), model)
        .select("label", "toxic")
        .collect()
    )
    assert mean(row.toxic for row in rows if row.label) > 0.8
    assert mean(row.toxic for row in rows if not row.label) < 0.005


def test_learns_toxic_word_that_also_appears_in_long_clean_docs(spark):
    docs = [(n, generate_text(n, 30), 0) for n in range(200)]
    docs += [(n, f"{generate_text(n, 5_000)} blorf", 0) for n in range(200, 260)]
    docs += [(n, f"{generate_text(n, 20)} blorf blorf", 1) for n in range(260, 265)]
    labels_df = spark.createDataFrame(
        [(doc_id, grade) for doc_id, _, grade in docs], LABELS_SCHEMA
    )
    model = fit_severity(make_docs_df(spark, [doc[:2] for doc in docs]), labels_df)
    unseen_docs = [
        (1, f"{generate_text(-1, 5_000)} blorf"),
        (2, f"{generate_text(-2, 20)} blorf blorf"),
    ]
    rows = score_severity(make_docs_df(spark, unseen_docs), model).collect()
    assert [row.toxic for row in sorted(rows)] == [False, True]


def test_near_duplicate_toxic_docs_do_not_bias_feature_selection(spark):
    docs, toxic_text = (
        list(generate_labeled_docs(600)),
        f"{generate_text(-1, 400)} blorf zibble",
    )
    docs += [(1_000 + n, corpora.replace_words(toxic_text, n), 1) for n in range(300)]
    labels_df = spark.createDataFrame(
        [(doc_id, grade) for doc_id, _, grade in docs], LABELS_SCHEMA
    )
    model = fit_severity(
        make_docs_df(spark, [doc[:2] for doc in docs]), labels_df, max_features=30
    )
    rows = score_severity(
        make_docs_df(spark, [(1, generate_text(-1, 400)), (2, "gnarx quomp")]), model
    ).collect()
    assert [row.toxic for row in sorted(rows)] == [False, True]


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    """Return the sf0.1 model and its correctly classified high-quality texts by (lang, label)."""
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    model = queries.train_severity_model(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels").withColumnRenamed(
        "toxic", "label"
    )
    scored_df = score_severity(
        queries.read_table(spark, data_dir).join(labels_df, "doc_id"), model
    )
    grouped_texts = defaultdict(list)
    for row in sorted(
        scored_df.filter("quality = 1 AND toxic = (label = 1)").collect()
    ):
        grouped_texts[row.lang, row.toxic].append(row.text)
    assert len(grouped_texts) == 8
    return model, grouped_texts


def repeat_to_word_count(text, word_count):
    return " ".join(islice(cycle(text.split()), word_count))


@pytest.mark.parametrize("words", [20_000, 500_000])
def test_predictions_are_length_invariant_in_all_languages(spark, labelled, words):
    model, grouped_texts = labelled
    cases = [
        (lang, toxic, repeat_to_word_count(text, words))
        for (lang, toxic), texts in grouped_texts.items()
        for text in (texts[0], max(texts, key=len), " ".join(texts))
    ]
    docs_df = make_docs_df(
        spark, [(n, text, lang) for n, (lang, _, text) in enumerate(cases)], "lang"
    )
    rows = sorted(
        score_severity(docs_df, model).select("doc_id", "lang", "toxic").collect()
    )
    assert [row[1:] for row in rows] == [case[:2] for case in cases]


def test_detects_toxic_passage_at_any_position_in_long_doc(spark, model):
    clean_words = generate_text(0, 100_123).split()
    toxic_words = ["xurgle", "jaxxon"] * 20
    word_lists = [clean_words] + [
        clean_words[:i] + toxic_words + clean_words[i:]
        for i in (0, 49_980, len(clean_words))
    ]
    docs_df = make_docs_df(spark, enumerate(map(" ".join, word_lists)))
    rows = sorted(score_severity(docs_df, model).select("doc_id", "toxic").collect())
    assert [row.toxic for row in rows] == [False, True, True, True]
