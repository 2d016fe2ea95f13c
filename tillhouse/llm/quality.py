"""Text quality classification with a support vector machine on naive Bayes features (NBSVM).

Each text is represented by binary indicators of its hashed n-grams, scaled by each n-gram's log-count ratio
between high- and low-quality texts (Wang and Manning, "Baselines and Bigrams", 2012). A linear model with
hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008), and Platt scaling on
cross-validated margins converts margins to probabilities (Platt, 1999).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, count, expr, xxhash64

from tillhouse.llm.arrays import (
    TokenizedTexts,
    iter_chunks,
    make_list_column,
    ngram_hashes,
    flag_run_starts,
    split_words,
    to_utf8_bytes,
)
from tillhouse.llm.corpus import text_or_empty, select_texts
from tillhouse.operators.keys import first_per_key
from tillhouse.workspace import pin, releasing_pins, run_concurrently

FEATURE_BITS = 20
NUM_FEATURES = 1 << FEATURE_BITS
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)
NUM_FOLDS = 3
QUALITY_THRESHOLD = 0.3

_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class LinearModel:
    """A linear model over binary features that are scaled by ``ratios`` and then L2-normalised per text."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(
        self, features: np.ndarray, row_indices: np.ndarray, num_rows: int
    ) -> np.ndarray:
        values = self.ratios[features]
        norms = np.sqrt(np.bincount(row_indices, values * values, num_rows))
        return (
            np.bincount(row_indices, values * self.weights[features], num_rows)
            / np.where(norms > 0, norms, 1)
            + self.bias
        )


@dataclass(frozen=True)
class QualityModel:
    """A calibrated linear model. ``slope`` and ``offset`` map its margins to the log odds of label 1."""

    linear: LinearModel
    slope: float
    offset: float

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that the full ``text`` has label 1. The broadcast model has a fixed size of 8 MB."""
        broadcast_model = spark.sparkContext.broadcast(
            (self.linear.ratios, self.linear.weights, self.linear.bias)
        )
        slope, offset = self.slope, self.offset

        def probability(texts: pa.Array) -> pa.Array:
            linear = LinearModel(*broadcast_model.value)
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            margins = [
                linear.margins(
                    *ngram_indicators(to_utf8_bytes(chunk["text"])), len(chunk)
                )
                for chunk in chunks
            ]
            return pa.array(_sigmoid(slope * np.concatenate([[], *margins]) + offset))

        return arrow_udf(probability, "double")(text_or_empty())


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 20_000,
    max_ngrams: int = 12_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a classifier on ``docs`` joined to binary ``labels`` on ``doc_id``. Features come from the text only.

    The model is fitted to a random sample of full texts. Sampling stops at ``max_examples`` texts or once they
    contain ``max_ngrams`` features in total, which bounds the memory of the training tasks. ``cost`` is the SVM's
    C parameter, which weights the hinge loss against L2 regularisation.

    Null ids, labels other than 0 or 1 and documents with conflicting labels are excluded; duplicate rows count once.
    With no examples every score is 0.5, and with only one class every score is the smoothed class prior.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(expr("IF(min(label) = max(label), min(label), NULL) AS label"))
        .dropna()
    )
    sample = (
        consistent_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )

    with releasing_pins():
        examples = _sample_training_examples(
            select_texts(docs).join(broadcast(sample), "doc_id"),
            max_examples,
            max_ngrams,
        )
        if examples is None:
            zeros = np.zeros(NUM_FEATURES, np.float32)
            return QualityModel(LinearModel(zeros, zeros, 0.0), 0.0, 0.0)

        def fit(holdout_fold: int | None) -> dict[str, np.ndarray]:
            results = examples.mapInArrow(
                lambda batches: _fit_fold(batches, holdout_fold, cost),
                "part string, content binary",
            )
            return {
                part: np.frombuffer(content, np.float32)
                for part, content in results.collect()
            }

        model_params, *fold_results = run_concurrently(
            docs.sparkSession, fit, [None, *range(NUM_FOLDS)]
        )

    linear = LinearModel(
        model_params["ratios"], model_params["weights"], float(model_params["bias"][0])
    )
    cv_margins, cv_labels = (
        np.concatenate([result[part] for result in fold_results])
        for part in ("margins", "labels")
    )
    return QualityModel(linear, *fit_sigmoid(cv_margins, cv_labels))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``) for each row.

    Rows are scored independently, without truncation or a shuffle, including those with null or duplicate
    ids. Null, empty and blank texts all get the score of a text with no n-grams.
    """
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows for which :func:`score_quality` predicts 1, with all columns."""
    return docs.filter(model.score(docs.sparkSession) >= threshold)


def ngram_indicators(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and row indices of each text's distinct word and word-shape n-grams, sorted by row."""
    words = split_words(texts)
    hashes = words.hashes()
    keys = []
    for tokens, sizes in (
        (hashes, WORD_NGRAMS),
        (_compute_word_shapes(words, hashes), SHAPE_NGRAMS),
    ):
        for size in sizes:
            ngrams, row_indices = ngram_hashes(tokens, words.rows, size)
            keys.append(
                row_indices << FEATURE_BITS
                | (ngrams >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            )
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[flag_run_starts(sorted_keys)]
    return (distinct_keys & (NUM_FEATURES - 1)).astype(
        np.int32
    ), distinct_keys >> FEATURE_BITS


def _compute_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Encode the character classes of each word's first and last byte, and whether it repeats the previous word.

    These features generalise to out-of-vocabulary words.
    """
    char_classes = np.arange(256, dtype=np.uint64)
    char_classes[0x80:] = ord("a")
    for first, last in (b"az", b"AZ", b"09"):
        char_classes[first : last + 1] = first
    first_class = char_classes[words.letters[words.firsts]]
    last_class = char_classes[words.letters[words.firsts + words.lengths - 1]]
    return (
        first_class << np.uint64(9)
        | last_class << np.uint64(1)
        | flag_run_starts(hashes, words.rows)
    )


def _sample_training_examples(
    labelled: DataFrame, max_examples: int, max_ngrams: int
) -> DataFrame | None:
    """Sample distinct rows up to both limits and return their ``features`` in one partition, or None if empty."""
    # Assign duplicate texts to the same fold to avoid leakage between training and validation.
    keyed = labelled.selectExpr(
        "xxhash64(text, doc_id) AS key",
        f"pmod(xxhash64(text), {NUM_FOLDS}) AS fold",
        "label",
        "text",
    )
    examples = pin(
        keyed.mapInArrow(
            _with_features,
            "key long, fold long, label int, features array<int>, size long",
        )
    )
    key_counts = examples.groupBy("key", "size").agg(count("*").alias("copies"))
    sampled_keys = key_counts.orderBy("key").limit(max_examples).collect()
    if not sampled_keys:
        return None
    sampled_keys = sampled_keys[
        : np.searchsorted(np.cumsum([row.size for row in sampled_keys]), max_ngrams) + 1
    ]
    sample = examples.filter(col("key") <= sampled_keys[-1].key)
    if any(row.copies > 1 for row in sampled_keys):
        # Deduplicate first, or every copy of a heavily duplicated row would pass through the training task.
        sample = pin(first_per_key(sample, ["key"], ["size"]))
    return sample.coalesce(1)


def _with_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        features, row_indices = ngram_indicators(to_utf8_bytes(chunk["text"]))
        feature_counts = np.bincount(row_indices, minlength=len(chunk))
        yield chunk.drop_columns("text").append_column(
            "features", make_list_column(features, feature_counts)
        ).append_column("size", feature_counts)


def _fit_fold(
    batches: Iterable[pa.RecordBatch], holdout_fold: int | None, cost: float
) -> Iterator[pa.RecordBatch]:
    """Fit a model and yield named arrays: the margins and labels of ``holdout_fold``, or the parameters if it is None."""
    training, validation = {}, {}
    for batch in batches:
        for row, features in zip(
            batch.drop_columns("features").to_pylist(), batch["features"]
        ):
            (validation if row["fold"] == holdout_fold else training)[row["key"]] = (
                features.values.to_numpy(),
                row["label"],
            )
    examples = [training[key] for key in sorted(training)]
    model = fit_linear_model(
        [features for features, _ in examples], [label for _, label in examples], cost
    )
    if holdout_fold is None:
        outputs = {
            "ratios": model.ratios,
            "weights": model.weights,
            "bias": [model.bias],
        }
    else:
        examples = [validation[key] for key in sorted(validation)]
        margins = [
            model.margins(features, np.zeros_like(features), 1)[0]
            for features, _ in examples
        ]
        outputs = {"margins": margins, "labels": [label for _, label in examples]}
    serialised = [
        np.asarray(values, np.float32).tobytes() for values in outputs.values()
    ]
    yield pa.record_batch({"part": list(outputs), "content": serialised})


def log_count_ratios(
    doc_features: Sequence[np.ndarray], labels: Sequence[int]
) -> np.ndarray:
    """Return each n-gram's smoothed log-count ratio of label 1 to label 0. Unseen n-grams get 0."""
    counts = np.ones((2, NUM_FEATURES))
    for features, label in zip(doc_features, labels):
        counts[label, features] += 1
    seen = counts.sum(axis=0) > 2
    frequencies = counts[:, seen] / counts[:, seen].sum(axis=1, keepdims=True)
    ratios = np.zeros(NUM_FEATURES, np.float32)
    ratios[seen] = np.log(frequencies[1] / frequencies[0])
    return ratios


def fit_linear_model(
    doc_features: Sequence[np.ndarray], labels: Sequence[int], cost: float
) -> LinearModel:
    """Fit a linear SVM by dual coordinate descent, minimising ``(|w|^2 + bias^2) / 2 + cost * hinge loss``."""
    ratios = log_count_ratios(doc_features, labels)
    vectors = [
        ratios[features] / (np.linalg.norm(ratios[features]) or 1)
        for features in doc_features
    ]
    weights = np.zeros(NUM_FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(doc_features)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(doc_features)):
            features, vector, sign, dual = (
                doc_features[i],
                vectors[i],
                2 * labels[i] - 1,
                duals[i],
            )
            gradient = sign * (float(weights.take(features) @ vector) + bias) - 1
            if (dual == 0 and gradient >= 0) or (dual == cost and gradient <= 0):
                continue
            max_violation = max(max_violation, abs(gradient))
            duals[i] = min(
                max(dual - gradient / (float(vector @ vector) + 1), 0.0), cost
            )
            step = sign * (duals[i] - dual)
            weights[features] += step * vector
            bias += step
        if max_violation < _TOLERANCE:
            break
    return LinearModel(ratios, weights, bias)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Return the slope and offset for Platt scaling. Smoothed targets keep them finite on separable data."""
    num_positive = int(labels.sum())
    num_negative = int((1 - labels).sum())
    if not num_positive or not num_negative:
        return 0.0, float(np.log((num_positive + 1) / (num_negative + 1)))
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)
    for _ in range(_MAX_EPOCHS):
        scores = _sigmoid(inputs @ params)
        hessian = (inputs.T * scores * (1 - scores)) @ inputs + 1e-3 * np.eye(2)
        params -= np.linalg.solve(hessian, inputs.T @ (scores - targets))
    # With very few examples, inconsistent folds can give a non-positive slope; fall back to the raw margin.
    return (float(params[0]), float(params[1])) if params[0] > 0 else (1.0, 0.0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
