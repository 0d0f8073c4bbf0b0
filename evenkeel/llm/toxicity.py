"""Multi-label toxicity classification using a chain of linear classifiers.

Each classifier is a logistic regression on the density of selected words and word stems in a span
of text, plus the predicted probabilities of earlier categories (Read et al., "Classifier chains for
multi-label classification", 2009). Classifiers are trained on out-of-fold probabilities, so the
weight given to earlier classifiers reflects their performance on unseen texts.

A text's score is the maximum over its spans: the full text and the overlapping sliding windows that
cover it. This prevents any amount of surrounding benign text from masking a toxic passage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from evenkeel.functions.columns import named
from evenkeel.llm.tasks import make_text_udf, utf8
from evenkeel.llm.training import stratified_sample
from evenkeel.llm.words import (
    Words,
    counts_to_offsets,
    hash_to_bucket,
    expand_runs,
    hash_spans,
    run_start_mask,
)

NUM_HASH_FEATURES = 1 << 20
STEM_BYTES = 6
# Smoothing term added to each span's word count, so a single word cannot dominate a short span.
PRIOR_WORDS = 100
# Windows start every STRIDE_WORDS words. WINDOW_STRIDES gives their lengths in strides.
STRIDE_WORDS = 16
WINDOW_STRIDES = (4, 16)
# A feature is selected only if its association with the category exceeds this z-score.
MIN_LEAN = 2.5
# A benign span with a predicted probability above this is used as a hard negative.
_HARD_EXAMPLE_THRESHOLD = 0.1
_TEXTS_PER_BATCH = 256


def _hash_word_features(words: Words) -> list[np.ndarray]:
    """Return two hashed features per word: the full word and its stem."""
    stem_hashes = hash_spans(
        words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )
    return [
        hash_to_bucket(words.hashes(), NUM_HASH_FEATURES),
        hash_to_bucket(~stem_hashes, NUM_HASH_FEATURES),
    ]


@dataclass(frozen=True)
class _Stretches:
    """A batch of texts split into strides: strides per text (counts), words per stride (sizes)."""

    counts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, word_counts: np.ndarray) -> "_Stretches":
        counts = np.maximum(-(-word_counts // STRIDE_WORDS), 1)
        text_idx, position = expand_runs(counts)
        return cls(
            counts,
            np.minimum(word_counts[text_idx] - STRIDE_WORDS * position, STRIDE_WORDS),
        )

    def step_of_words(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes), dtype=np.int32), self.sizes)

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and exclusive end stride index of each text."""
        offsets = counts_to_offsets(self.counts)
        return offsets[:-1], offsets[1:]

    def scale(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return the factors that normalize counts in the given spans to densities."""
        word_offsets = counts_to_offsets(self.sizes)
        return PRIOR_WORDS / (word_offsets[end] - word_offsets[start] + PRIOR_WORDS)

    def worst(
        self, stride_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the score, start and exclusive end stride of each text's highest-scoring span."""
        (text_start, text_end), text_idx = self.whole(), expand_runs(self.counts)[0]
        lengths = np.array([*WINDOW_STRIDES, len(text_idx)])[:, None]
        end = np.minimum(np.arange(len(text_idx)) + lengths, text_end[text_idx])
        start = np.maximum(end - lengths, text_start[text_idx])
        prefix_sums = np.append(0, np.cumsum(stride_scores))
        scores = (
            (prefix_sums[end] - prefix_sums[start]) * self.scale(start, end)
        ).round(6)
        max_stride = np.lexsort((-scores.max(axis=0), text_idx))[text_start]
        max_idx = scores[:, max_stride].argmax(axis=0), max_stride
        return scores[max_idx], start[max_idx], end[max_idx]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class CategoryClassifier:
    """A logistic regression model for one category."""

    features: np.ndarray
    feature_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """Return a dense weight vector indexed by hashed feature."""
        weights = np.zeros(NUM_HASH_FEATURES, np.float32)
        weights[self.features] = self.feature_weights
        return weights

    def probability(
        self, word_scores: np.ndarray, earlier_probs: np.ndarray
    ) -> np.ndarray:
        return _sigmoid(word_scores + earlier_probs @ self.earlier_weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Predict each category's probability for each text. Texts with no words get zero."""
        words = Words.folded(texts)
        features = _hash_word_features(words)
        spans = _Stretches.of(words.counts)
        stride_idx = spans.step_of_words()
        probs = np.zeros((len(texts), len(self.links)))
        for i, classifier in enumerate(self.links):
            weights = classifier.table()
            stride_scores = np.bincount(
                stride_idx, sum(map(weights.take, features)), len(spans.sizes)
            )
            scores = spans.worst(stride_scores)[0]
            probs[:, i] = classifier.probability(scores, probs[:, :i])
        return probs * (words.counts > 0)[:, None]


@dataclass(frozen=True)
class _Examples:
    """Featurized training texts: distinct ``(rows, features)`` pairs and per-word features."""

    rows: np.ndarray
    features: np.ndarray
    of_words: np.ndarray
    stretches: _Stretches

    @classmethod
    def of(cls, texts: list[bytes]) -> "_Examples":
        batches = []
        for start in range(0, len(texts) or 1, _TEXTS_PER_BATCH):
            words = Words.folded(texts[start : start + _TEXTS_PER_BATCH])
            word_features = np.stack(_hash_word_features(words))
            flat_idx = np.sort(
                word_features + expand_runs(words.counts)[0] * NUM_HASH_FEATURES,
                axis=None,
            )
            rows, features = np.divmod(
                flat_idx[run_start_mask(flat_idx)], NUM_HASH_FEATURES
            )
            columns = rows + start, features, word_features, words.counts
            batches.append([column.astype(np.int32) for column in columns])
        *columns, word_counts = map(np.hstack, zip(*batches))
        return cls(*columns, _Stretches.of(word_counts))

    def telling(
        self, labels: np.ndarray, max_features: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the features most associated with label 1 and their smoothed positive rates."""
        positives, negatives = (
            np.bincount(
                self.features[(labels == value)[self.rows]], minlength=NUM_HASH_FEATURES
            )
            for value in (1, 0)
        )
        base_rate = (positives.sum() + 1) / (positives.sum() + negatives.sum() + 2)
        z_scores = (positives - base_rate * (positives + negatives)) / np.sqrt(
            (positives + negatives + 1) * base_rate * (1 - base_rate)
        )
        top_features = np.argpartition(-z_scores, max_features)[:max_features]
        selected = np.sort(top_features[z_scores[top_features] > MIN_LEAN])
        return selected, positives[selected] / (
            positives[selected] + negatives[selected] + 2
        )


class _FeatureOccurrences:
    """Occurrences of the selected features in the training texts, indexed in the order given."""

    def __init__(self, examples: _Examples, features: np.ndarray):
        feature_to_column = np.full(NUM_HASH_FEATURES, -1, np.int16)
        feature_to_column[features] = np.arange(len(features))
        word_columns = feature_to_column.take(examples.of_words)
        self._stretches = examples.stretches
        self._width = len(features)
        self._columns = word_columns[word_columns >= 0]
        self._steps = self._stretches.step_of_words()[np.nonzero(word_columns >= 0)[1]]
        self._rows = expand_runs(self._stretches.counts)[0][self._steps]

    def densities(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a density matrix with a row for each text's given span and a column per feature."""
        in_span = (self._steps >= start[self._rows]) & (self._steps < end[self._rows])
        counts = np.zeros((len(start), self._width), np.float32)
        np.add.at(counts, (self._rows[in_span], self._columns[in_span]), 1)
        return counts * self._stretches.scale(start, end)[:, None]

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        stride_scores = np.bincount(
            self._steps, weights[self._columns], len(self._stretches.sizes)
        )
        return self._stretches.worst(stride_scores)


def _fit_logistic_regression(
    inputs: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized weights by Newton's method, halving any step that increases the loss."""

    def loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + l2_penalty * weights @ weights / 2
        )

    weights = np.zeros(inputs.shape[1], np.float32)
    for _ in range(25):
        probs = _sigmoid(inputs @ weights)
        gradient = (probs - labels) @ inputs + l2_penalty * weights
        weighted_inputs = inputs * np.sqrt(probs * (1 - probs))[:, None]
        hessian = weighted_inputs.T @ weighted_inputs + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient).astype(np.float32)
        if gradient @ step < 0.05:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _fit_category_classifier(
    examples: _Examples,
    earlier_probs: np.ndarray,
    labels: np.ndarray,
    max_features: int,
    l2_penalty: float,
) -> tuple[CategoryClassifier, np.ndarray]:
    """Fit a classifier on texts with non-NaN labels and return it with probabilities for all texts.

    The first fit uses full texts. Every span of a benign text is also benign, so the second fit
    adds each benign text's highest-scoring span as a hard negative if it exceeds the threshold.
    Features that are also common in benign texts are regularized most strongly.
    """
    if not np.any(labels == 1):
        classifier = CategoryClassifier(
            np.zeros(0, np.int64), np.zeros(0), np.zeros(earlier_probs.shape[1]), -30.0
        )
        return classifier, np.zeros(len(labels))
    features, positive_rates = examples.telling(labels, max_features)
    occurrences = _FeatureOccurrences(examples, features)
    scale = np.r_[positive_rates, np.ones(earlier_probs.shape[1] + 1)]

    def build_inputs(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        columns = [
            occurrences.densities(start, end),
            earlier_probs,
            np.ones((len(labels), 1)),
        ]
        return (np.hstack(columns) * scale).astype(np.float32)

    def fit(inputs: np.ndarray, targets: np.ndarray) -> CategoryClassifier:
        weights = (
            _fit_logistic_regression(inputs, targets.astype(np.float32), l2_penalty)
            * scale
        )
        return CategoryClassifier(
            features, weights[: len(features)], weights[len(features) : -1], weights[-1]
        )

    is_labeled = ~np.isnan(labels)
    full_text_inputs = build_inputs(*examples.stretches.whole())[is_labeled]
    classifier = fit(full_text_inputs, labels[is_labeled])
    scores, *span_bounds = occurrences.worst(classifier.feature_weights)
    hard_negatives = build_inputs(*span_bounds)[
        (labels == 0)
        & (classifier.probability(scores, earlier_probs) > _HARD_EXAMPLE_THRESHOLD)
    ]
    classifier = fit(
        np.vstack([full_text_inputs, hard_negatives]),
        np.r_[labels[is_labeled], np.zeros(len(hard_negatives))],
    )
    return classifier, classifier.probability(
        occurrences.worst(classifier.feature_weights)[0], earlier_probs
    )


def fit_chain(
    texts: list[bytes],
    labels: dict[str, np.ndarray],
    num_folds: int = 3,
    max_features: int = 512,
    l2_penalty: float = 0.005,
) -> ClassifierChain:
    """Fit one classifier per category in the given order. Labels are 0, 1 or NaN for unknown."""
    examples = _Examples.of(texts)
    fold_ids = np.arange(len(texts)) % num_folds
    classifiers = []
    out_of_fold_probs = np.zeros((len(texts), len(labels)))
    for i, category_labels in enumerate(labels.values()):
        earlier_probs = out_of_fold_probs[:, :i]
        classifiers.append(
            _fit_category_classifier(
                examples, earlier_probs, category_labels, max_features, l2_penalty
            )[0]
        )
        for holdout_fold in range(num_folds if i + 1 < len(labels) else 0):
            train_labels = np.where(fold_ids == holdout_fold, np.nan, category_labels)
            probs = _fit_category_classifier(
                examples, earlier_probs, train_labels, max_features, l2_penalty
            )[1]
            out_of_fold_probs[fold_ids == holdout_fold, i] = probs[
                fold_ids == holdout_fold
            ]
    return ClassifierChain(tuple(labels), tuple(classifiers))


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    texts_per_class: int = 2000,
    bytes_per_class: int = 6 << 20,
) -> ClassifierChain:
    """Fit a classifier chain on a bounded sample of the labeled documents.

    A null label excludes a document from that category's classifier only. Identical texts are
    deduplicated. A category with no positive examples in the sample is never predicted.

    Args:
        labels: ``doc_id`` and one column per category, containing 0, 1 or null.
        categories: the category names, in chain order.
        texts_per_class, bytes_per_class: sample limits for each combination of labels.
            Texts are sampled untruncated in random order, regardless of length, up to the limits.
    """
    label_cols = [f"label_{i}" for i in range(len(categories))]
    int_labels = labels.select(
        "doc_id",
        *(
            named(name).cast("int").alias(label_col)
            for name, label_col in zip(categories, label_cols)
        ),
    )
    sampled_labels = stratified_sample(
        int_labels, label_cols, texts_per_class, col("doc_id")
    ).toArrow()
    broadcast_labels = broadcast(
        docs.sparkSession.createDataFrame(sampled_labels, int_labels.schema)
    )
    texts = docs.select("doc_id", utf8().alias("text"))
    labeled_texts = texts.filter(length("text").between(1, bytes_per_class)).join(
        broadcast_labels, "doc_id"
    )
    deduplicated = labeled_texts.groupBy("text").agg(
        *(F.max(label_col).alias(label_col) for label_col in label_cols)
    )
    class_window = Window.partitionBy(*label_cols).orderBy(xxhash64("text"))
    within_budget = F.sum(length("text")).over(class_window) <= bytes_per_class
    capped_texts = deduplicated.withColumn("fits", within_budget).filter("fits")
    sample = (
        capped_texts.orderBy(xxhash64("text")).limit(sampled_labels.num_rows).toArrow()
    )
    label_arrays = [
        sample[label_col].to_numpy().astype(float) for label_col in label_cols
    ]
    return fit_chain(sample["text"].to_pylist(), dict(zip(categories, label_arrays)))


def category_probabilities(
    chain: ClassifierChain, text: str | Column = "text"
) -> Column:
    """Return a struct column of per-category probabilities, computed over the full text.

    A text that is null or has no words gets zero for every category.
    """

    def predict_batch(texts: list[bytes]) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(chain.predict(texts).T.copy()), chain.categories
        )

    fields = ", ".join(f"`{category}`: double" for category in chain.categories)
    return make_text_udf(predict_batch, f"struct<{fields}>")(text)


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    rejected_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows in which any of ``rejected_categories`` reaches the probability threshold.

    Other rows are unchanged. Only the text is scored, so duplicate rows are all kept or all
    dropped. No shuffle is required.
    """
    category_idx = [
        chain.categories.index(category) for category in rejected_categories
    ]

    def is_clean(texts: list[bytes]) -> np.ndarray:
        return (chain.predict(texts)[:, category_idx] < threshold).all(axis=1)

    return docs.filter(make_text_udf(is_clean, "boolean")("text"))
