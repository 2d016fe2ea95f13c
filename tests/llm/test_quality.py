"""Tests for quality classifier convergence and accuracy on held-out labels."""

from zlib import crc32

import numpy as np
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    make_documents,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillhouse.llm.quality import (
    _sample_training_examples,
    drop_low_quality,
    fit_linear_model,
    log_count_ratios,
    ngram_indicators,
    score_quality,
    train_quality_model,
)
from tillhouse.llm.queries import quality_scores


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


def generate_spam(generator, num_words):
    """Generate synthetic low-quality text."""
    return generator.words(num_words).upper().replace(" ", "$$ ")


@pytest.fixture(scope="module")
def model(spark):
    generator = TextGenerator(1)
    rows = [
        (doc_id, generator.words(30) if doc_id % 2 else generate_spam(generator, 30))
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(60)] + [
        (0, 0),
        (1, 0),
        (None, 1),
        (2, None),
        (3, 7),
        (999, 1),
        (60, 1),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[5], (60, None), (None, "no id")])
    )
    return train_quality_model(
        docs, with_conflicting_columns(make_labels(spark, labels))
    )


def test_held_out_accuracy(spark, medium_dir):
    scores = {row.doc_id: row for row in quality_scores(spark, medium_dir).collect()}
    assert len(scores) == len(read_parquet_rows(medium_dir, "documents", "doc_id"))
    for doc_id, row in scores.items():
        assert row.held_out == (
            crc32(str(doc_id).encode()) % 5 == 0
        ) and row.predicted == (0.3 <= row.score <= 1)
    held_out = [
        pair
        for pair in read_parquet_rows(medium_dir, "labels", "doc_id", "quality")
        if scores[pair[0]].held_out
    ]
    for target_label in (0, 1):
        assert (
            np.mean(
                [
                    scores[doc_id].predicted == label
                    for doc_id, label in held_out
                    if label == target_label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    rows = read_parquet_rows(small_dir, "labels", "doc_id", "quality")
    flipped = [
        (doc_id, label if crc32(str(doc_id).encode()) % 5 else 1 - label)
        for doc_id, label in rows
    ]
    make_labels(spark, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(
        quality_scores(spark, str(tmp_path)), quality_scores(spark, small_dir)
    )


def test_log_count_ratios():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([0]), np.array([1, 2])], [1, 1, 0]
    )
    assert ratios[:4] == pytest.approx(
        [*np.log([(3 / 6) / (1 / 5), (2 / 6) / (2 / 5), (1 / 6) / (2 / 5)]), 0]
    )


def test_coordinate_descent_matches_gradient_descent_optimum():
    rng = np.random.default_rng(1)
    labels = rng.integers(2, size=80)
    examples = [
        np.flatnonzero(rng.random(12) < np.linspace(0.3, 0.7, 12)[:: 2 * label - 1])
        for label in labels
    ]
    fitted = fit_linear_model(examples, labels.tolist(), cost=1.0)
    scaled_features = np.array(
        [np.isin(np.arange(12), example) * fitted.ratios[:12] for example in examples]
    )
    signed_features = (
        np.column_stack(
            [
                scaled_features
                / np.linalg.norm(scaled_features, axis=1, keepdims=True),
                np.ones(80),
            ]
        )
        * (2 * labels - 1)[:, None]
    )

    def objective(weights):
        return (
            weights @ weights / 2 + np.maximum(0, 1 - signed_features @ weights).sum()
        )

    reference_weights = np.zeros(13)
    for step in range(1, 20_000):
        reference_weights -= (
            reference_weights
            - signed_features[signed_features @ reference_weights < 1].sum(axis=0)
        ) / step
    assert objective(np.append(fitted.weights[:12], fitted.bias)) == pytest.approx(
        objective(reference_weights), rel=0.01
    )


def test_ngrams_do_not_cross_document_boundaries():
    texts = [b"one two", b"", b"two two three", b"three"]
    features, row_indices = ngram_indicators(texts)
    for row_index, text in enumerate(texts):
        assert list(features[row_indices == row_index]) == list(
            ngram_indicators([text])[0]
        )


def test_scores_edge_case_rows_without_truncation(spark, model):
    generator = TextGenerator(2)
    long_text = generator.words(150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (5, f"{long_text} {generate_spam(generator, 50)}"),
        (None, generate_spam(generator, 20)),
    ]
    scores = {
        doc_id: score
        for doc_id, score, _ in collect_rows(
            score_quality(with_conflicting_columns(make_documents(spark, rows)), model)
        )
    }
    assert (
        0 < scores[1] == scores[2] == scores[3] < 1
        and scores[None] < 0.3 < scores[4]
        and scores[5] < scores[4]
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()


def test_filtering_preserves_columns_and_duplicate_rows(spark, model):
    high_quality_row = (1, TextGenerator(3).words(40))
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                high_quality_row,
                high_quality_row,
                (2, generate_spam(TextGenerator(4), 40)),
            ],
        )
    )
    assert_rows_equal(
        drop_low_quality(docs, model), [(*high_quality_row, *CONFLICTING_COLUMNS)] * 2
    )


def test_training_examples_are_deduplicated(spark):
    generator = TextGenerator(5)
    rows = [(1, generator.words(20), 1)] * 500 + [
        (2, generate_spam(generator, 20), 0),
        (3, "", 1),
    ]
    labelled_df = table(spark, rows, "doc_id long, text string, label int")
    assert_rows_equal(
        _sample_training_examples(
            labelled_df, max_examples=10, max_ngrams=10**6
        ).select("label"),
        [(1,), (0,), (1,)],
    )
    assert (
        _sample_training_examples(labelled_df, max_examples=2, max_ngrams=10**6).count()
        == 2
    )


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs = make_documents(spark, [(1, "one"), (2, "two")])
    assert_rows_equal(
        score_quality(docs, train_quality_model(docs, make_labels(spark, known))),
        [(1, score, 1), (2, score, 1)],
    )
