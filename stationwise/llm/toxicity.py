"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

A text's sparse features give one score, and `P(grade > k) = sigmoid(score - threshold[k])`. All
grades share the weights and differ only in their ordered thresholds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    make_valid_utf8,
    struct,
    try_divide,
    xxhash64,
)

from stationwise.llm.arrays import (
    TextBatch,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    make_span_hasher,
)
from stationwise.llm.corpus import (
    wrap_with_document_key,
    apply_text_udf,
    row_text,
    store,
    unwrap_with_results,
)
from stationwise.plans.scratch import compute_once, scratch_scope

# Word prefixes of these byte lengths are also features, so that inflected forms share weights.
STEM_BYTES = (4, 5, 6, 7)
# Longer texts have their counts normalized to this many words and are also scored in windows of this size.
WINDOW_WORDS = 400

_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Minimum chi-squared statistic against the toxic label for feature selection (p = 1e-5).
_MIN_CHI_SQUARED = 19.5
_MIN_EXAMPLES = 3
# Feature selection quantizes values to integers, so `_SUM_COLUMNS` do not depend on row order.
_VALUE_STEPS = 1_024
_SUM_COLUMNS = ("toxic", "toxic_value", "value", "square")
_MINHASH_SHINGLE_WORDS = 5
_TRAINING_STEPS = 400
_FEATURE_VECTOR_TYPE = "array<struct<column: int, value: float>>"


@dataclass(frozen=True)
class SeverityModel:
    """Hashed `features`, their `weights`, and one threshold per pair of adjacent grades."""

    features: list[int]
    weights: list[float]
    thresholds: list[float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> SeverityModel:
        return cls(**json.loads(text))


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.column], self.rows)


def score_severity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Score each document with `model` and add the prediction columns.

    Adds `expected_severity` (the mean grade), `grade` (the median grade), `p_toxic` (the probability
    of a grade above 0) and `toxic` (whether `p_toxic` exceeds `max_probability`). A null or empty
    text gets the same score as any text without known features.

    A long text is scored by its proportion of toxic language, regardless of length, or by the mean
    odds of its overlapping windows if those are higher, as they are when one passage is clearly toxic.
    """
    features = np.array(model.features, np.int64)
    weights = np.array(model.weights)
    thresholds = np.array(model.thresholds)

    def predict_batch(texts: TextBatch) -> pa.Array:
        exceedance_probs = _sigmoid(
            _score_texts(texts, features, weights)[:, None] - thresholds
        )
        prediction = {
            "expected_severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
            "p_toxic": exceedance_probs.max(axis=1, initial=0.0),
        }
        return pa.record_batch(prediction).to_struct_array()

    prediction = apply_text_udf(
        predict_batch,
        "expected_severity double, grade int, p_toxic double",
        _valid_text(),
    )
    scored = compute_once(wrap_with_document_key(docs), "verdict", prediction)
    results = {
        name: col("verdict")[name] for name in scored.schema["verdict"].dataType.names
    }
    return unwrap_with_results(
        scored, **results, toxic=results["p_toxic"] > max_probability
    )


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_severity` flags as toxic, leaving the rest unchanged."""
    wrapped = wrap_with_document_key(docs).select("row", "row.doc_id", "row.text")
    return unwrap_with_results(
        score_severity(wrapped, model, max_probability).where("NOT toxic")
    )


def fit_severity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    max_features: int = 2_048,
    l1_penalty: float = 0.5,
    split_into: int | None = None,
) -> SeverityModel:
    """Fit a model on the documents with a `grade` in `labels`: 0 for clean, then 1, 2 and so on.

    At most `max_examples` labels are sampled by a hash of their `doc_id`. Spark selects up to
    `max_features` features most associated with toxicity, and only those columns of the sample are
    collected to the driver. The lasso `l1_penalty` drops features that merely co-occur with toxic ones.

    For binary labels, `split_into` splits the toxic examples into that many equal-sized grades
    above 0, by quantiles of their scores from an initial binary fit.

    Labels with a null id or a null or negative grade are ignored. Examples are deduplicated by id
    and by text, including most near-duplicates, keeping the highest grade. If there are no toxic
    examples, the model flags nothing as toxic.
    """
    with scratch_scope():
        examples = _select_training_examples(docs, labels, max_examples)
        features = _select_features(examples, max_features)

        def vectorize_batch(texts: TextBatch) -> pa.Array:
            batch_matrix = _vectorize_texts(texts, features)
            entries = {
                "column": np.int32(batch_matrix.column),
                "value": np.float32(batch_matrix.value),
            }
            offsets = lengths_to_offsets(
                np.bincount(batch_matrix.row, minlength=batch_matrix.rows)
            )
            return pa.ListArray.from_arrays(
                offsets, pa.record_batch(entries).to_struct_array()
            )

        vector_col = apply_text_udf(
            vectorize_batch, _FEATURE_VECTOR_TYPE, col("text")
        ).alias("cells")
        sample = (
            examples.select("version", "grade", vector_col).toArrow().sort_by("version")
        )

    grades = sample["grade"].to_numpy()
    if not grades.any():
        return SeverityModel([], [], [])
    vectors = sample["cells"].combine_chunks()
    column, value = (field.to_numpy() for field in vectors.flatten().flatten())
    matrix = _SparseMatrix(
        offsets_to_segment_ids(vectors.offsets.to_numpy()),
        column.astype(np.intp),
        value,
        len(grades),
    )
    if split_into:
        is_toxic = grades > 0
        scores = matrix.times(
            _fit_ordinal_regression(
                matrix, is_toxic.astype(int), len(features), l1_penalty
            )[0]
        )
        bin_edges = np.unique(
            np.quantile(scores[is_toxic], np.arange(1, split_into) / split_into)
        )
        grades = is_toxic * (1 + np.searchsorted(bin_edges, scores))
    weights, thresholds = _fit_ordinal_regression(
        matrix, grades, len(features), l1_penalty
    )
    is_nonzero = weights != 0
    return SeverityModel(
        features[is_nonzero].tolist(), weights[is_nonzero].tolist(), thresholds.tolist()
    )


def _valid_text() -> Column:
    return make_valid_utf8(row_text())


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _hash_words_and_stems(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word position and hash of each lowercased word and stem, and per-text word offsets."""
    texts = TextBatch.of(pc.utf8_lower(texts.to_arrow().view(pa.string())))
    starts, ends, offsets = texts.words(_IS_WORD_BYTE)
    hash_bytes = make_span_hasher(texts.data)
    word_idx = np.arange(len(starts))
    positions = [word_idx]
    hashes = [~hash_bytes(starts, ends)]
    for length in STEM_BYTES:
        long_enough = np.flatnonzero(ends - starts >= length)
        word_idx = word_idx[long_enough]
        starts = starts[long_enough]
        ends = ends[long_enough]
        positions.append(word_idx)
        hashes.append(hash_bytes(starts, starts + length))
    return np.concatenate(positions), np.concatenate(hashes).view(np.int64), offsets


def _match_features(
    texts: TextBatch, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the position and column of each feature match in text order, and per-text word offsets."""
    positions, hashes, offsets = _hash_words_and_stems(texts)
    columns = pd.Index(features).get_indexer(hashes)
    matched = np.flatnonzero(columns >= 0)
    matched = matched[np.argsort(positions[matched], kind="stable")]
    return positions[matched], columns[matched], offsets


def _vectorize_spans(
    positions: np.ndarray, columns: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> _SparseMatrix:
    """Build one row per word span `start:end` from `_match_features` output. Spans may overlap."""
    match_starts = np.searchsorted(positions, starts)
    match_ends = np.searchsorted(positions, ends)
    rows = offsets_to_segment_ids(lengths_to_offsets(match_ends - match_starts))
    return _damped_counts(
        rows, columns[concat_ranges(match_starts, match_ends)], ends - starts
    )


def _vectorize_texts(texts: TextBatch, features: np.ndarray) -> _SparseMatrix:
    positions, columns, offsets = _match_features(texts, features)
    return _vectorize_spans(positions, columns, offsets[:-1], offsets[1:])


def _sliding_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and per-text offsets of windows covering each text with 50% overlap.

    The last window is aligned to the end of the text, so all windows are full size unless the text
    is shorter than one window, in which case it gets a single partial window.
    """
    stride = WINDOW_WORDS // 2
    last_start = np.maximum(np.diff(offsets) - WINDOW_WORDS, 0)
    window_offsets = lengths_to_offsets((last_start + stride - 1) // stride + 1)
    row = offsets_to_segment_ids(window_offsets)
    starts = offsets[row] + np.minimum(
        (np.arange(len(row)) - window_offsets[row]) * stride, last_start[row]
    )
    return starts, np.minimum(starts + WINDOW_WORDS, offsets[row + 1]), window_offsets


def _score_texts(
    texts: TextBatch, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the greater of each text's overall score and the log-mean-exp of its window scores.

    Unlike the maximum window score, neither grows with text length through chance co-occurrences.
    """
    positions, columns, offsets = _match_features(texts, features)
    text_scores = _vectorize_spans(positions, columns, offsets[:-1], offsets[1:]).times(
        weights
    )
    starts, ends, window_offsets = _sliding_windows(offsets)
    window_scores = _vectorize_spans(positions, columns, starts, ends).times(weights)
    log_sum_exp = np.logaddexp.reduceat(window_scores, window_offsets[:-1], dtype=float)
    return np.maximum(text_scores, log_sum_exp - np.log(np.diff(window_offsets)))


def _damped_counts(
    rows: np.ndarray, columns: np.ndarray, word_counts: np.ndarray
) -> _SparseMatrix:
    """Return log-scaled feature counts, down-weighted in longer texts to offset chance matches.

    Counts in texts longer than `WINDOW_WORDS` are normalized to that length, so equal relative
    frequencies give equal values.
    """
    packed_indices, counts = np.unique(rows << 32 | columns, return_counts=True)
    row = packed_indices >> 32
    column = packed_indices & (2**32 - 1)
    capped_length = np.minimum(word_counts[row], WINDOW_WORDS)
    value = np.log1p(counts * capped_length / word_counts[row]) / np.sqrt(
        1 + capped_length / 100
    )
    return _SparseMatrix(row, column, value, len(word_counts))


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels = labels.select(
        col("doc_id").cast("long").alias("id"), col("grade").cast("int")
    )
    labels = labels.where("id IS NOT NULL AND grade >= 0")
    labels = labels.groupBy("id").agg(F.max("grade").alias("grade"))
    labels = labels.join(
        wrap_with_document_key(docs).select("id").distinct(), "id", "semi"
    )
    sampled_labels = store(labels.orderBy(xxhash64("id"), "id").limit(max_examples))
    # The broadcast is limited to `max_examples` (id, grade) pairs.
    labelled = wrap_with_document_key(docs).join(broadcast(sampled_labels), "id")
    labelled = labelled.withColumn(
        "family", apply_text_udf(_compute_minhashes, "long", row_text())
    )
    example = struct("grade", "version", _valid_text().alias("text"))
    return store(
        labelled.groupBy("family").agg(F.max(example).alias("one")).select("one.*")
    )


def _compute_minhashes(texts: TextBatch) -> pa.Array:
    """Compute one MinHash per text, as a deduplication key that most of its near-duplicates share.

    Without deduplication, many near-duplicates of one toxic text would make all its words look toxic.
    """
    starts, ends, offsets = texts.words()
    row = offsets_to_segment_ids(offsets)
    last_word = (
        np.minimum(np.arange(len(row)) + _MINHASH_SHINGLE_WORDS, offsets[row + 1]) - 1
    )
    minhashes = np.full(len(offsets) - 1, np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes,
        row,
        make_span_hasher(texts.data)(starts, ends[last_word]).view(np.int64),
    )
    return pa.array(minhashes)


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features with the most significantly higher values in toxic examples, by a score test.

    Testing presence alone would let a few long, clean texts mask a word that predicts short, toxic ones.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in TextBatch.of(batch["text"]).parts():
                positions, hashes, offsets = _hash_words_and_stems(chunk)
                codes, features = pd.factorize(hashes)
                matrix = _damped_counts(
                    offsets_to_segment_ids(offsets)[positions], codes, np.diff(offsets)
                )
                is_toxic = batch["grade"].to_numpy()[rows][matrix.row] > 0
                quantized = np.ceil(matrix.value * _VALUE_STEPS)
                terms = (is_toxic, quantized * is_toxic, quantized, quantized**2)
                partial_sums = (
                    np.bincount(matrix.column, term).astype(np.int64) for term in terms
                )
                yield pa.record_batch(
                    [features, *partial_sums], ["feature", *_SUM_COLUMNS]
                )

    num_examples, num_toxic = examples.select(
        count("*"), count_if(col("grade") > 0)
    ).first()
    if num_toxic in (0, num_examples):
        return np.zeros(0, np.int64)
    sums = examples.mapInArrow(
        compute_partial_sums,
        ", ".join(f"{name} long" for name in ("feature", *_SUM_COLUMNS)),
    )
    sums = sums.groupBy("feature").agg(
        *(F.sum(name).cast("double").alias(name) for name in _SUM_COLUMNS)
    )
    toxic_rate = num_toxic / num_examples
    excess = col("toxic_value") - toxic_rate * col("value")
    variance = (
        toxic_rate
        * (1 - toxic_rate)
        * (col("square") - col("value") ** 2 / num_examples)
    )
    chi_squared = try_divide(excess * F.abs(excess), variance)
    significant = sums.where(
        (col("toxic") >= _MIN_EXAMPLES) & (chi_squared >= _MIN_CHI_SQUARED)
    )
    top_features = significant.orderBy(chi_squared.desc(), "feature").limit(
        max_features
    )
    return np.array([row.feature for row in top_features.collect()], np.int64)


def _fit_ordinal_regression(
    matrix: _SparseMatrix, grades: np.ndarray, num_features: int, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by projected Adam on the penalized likelihood.

    The parameter vector holds the weights, the first threshold and the increments between thresholds.
    """
    num_thresholds = grades.max()
    lower_bounds = np.concatenate(
        [np.zeros(num_features), [-np.inf], np.full(num_thresholds - 1, 0.01)]
    )
    params = np.concatenate([np.zeros(num_features), np.ones(num_thresholds)])
    avg_grad = np.zeros_like(params)
    avg_sq_grad = np.zeros_like(params)
    for step in range(1, _TRAINING_STEPS + 1):
        weights = params[:num_features]
        thresholds = np.cumsum(params[num_features:])
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        scores = matrix.times(weights)
        # Gradients of -log P(grade) with respect to the thresholds below and above each example's grade.
        spacing_term = 1 / np.expm1(np.minimum(np.diff(edges), 100))[grades]
        lower_grad = _sigmoid(edges[grades] - scores) + spacing_term
        upper_grad = -_sigmoid(scores - edges[grades + 1]) - spacing_term
        threshold_grad = (
            np.bincount(grades, lower_grad)[1:] + np.bincount(grades, upper_grad)[:-1]
        )
        weight_grad = np.bincount(
            matrix.column,
            matrix.value * -(lower_grad + upper_grad)[matrix.row],
            num_features,
        )
        grad = np.concatenate(
            [weight_grad + l1_penalty, np.cumsum(threshold_grad[::-1])[::-1]]
        )

        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.9 * avg_sq_grad + 0.1 * grad**2
        learning_rate = 0.3 * (1 - step / (_TRAINING_STEPS + 1))
        params = np.maximum(
            params - learning_rate * avg_grad / (np.sqrt(avg_sq_grad) + 1e-8),
            lower_bounds,
        )
    return params[:num_features], np.cumsum(params[num_features:])
