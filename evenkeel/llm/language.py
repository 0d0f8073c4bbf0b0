"""Word-level language identification with a linear-chain CRF (Lafferty et al., 2001).

A word's features are its affixes, its byte trigrams and its lexicon entry. Learned transition
weights favour the same label for adjacent words unless the text really switches language. The model
is trained on monolingual documents, which are split and spliced into synthetic code-switched text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, isnotnull, lit, struct, when

from evenkeel.llm.chain import Posterior
from evenkeel.llm.tasks import SLICE_BYTES, to_struct_lists, make_text_udf, utf8
from evenkeel.llm.training import (
    SAMPLE_ROWS,
    Adagrad,
    sample_excerpt,
    stratified_sample,
)
from evenkeel.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    counts_to_offsets,
    hash_to_bucket,
    expand_runs,
    mix64,
    run_start_mask,
    sum_runs,
)

UNDETERMINED = "und"
FEATURE_SPACE = 1 << 17
AFFIX_BYTES = (1, 2, 3, 4)
# Mean number of words between splice points in the training text.
MEAN_RUN_LENGTH = 20

_BATCH_WORDS = 4096
_RESULT_SCHEMA = (
    "struct<lang: string, score: double, "
    "spans: array<struct<start: bigint, end: bigint, lang: string>>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes, each mapped to its dominant language or to a "shared" entry."""

    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(
        cls, hashes: np.ndarray, labels: np.ndarray, num_languages: int
    ) -> "Lexicon":
        """Build from words seen at least three times, so rare words train the other features."""
        unique_hashes, inverse, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        pairs, pair_counts = np.unique(
            inverse * num_languages + labels, return_counts=True
        )
        word, label = np.divmod(pairs, num_languages)
        rates = pair_counts / np.bincount(labels)[label]
        is_dominant = rates >= 0.8 * np.bincount(word, rates)[word]
        entries = np.full(len(unique_hashes), num_languages)
        entries[word[is_dominant]] = label[is_dominant]
        is_common = counts > 2
        return cls(
            np.append(unique_hashes[is_common], ~np.uint64(0)),
            np.append(entries[is_common], -1),
        )

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's entry, or -1 if it is out of vocabulary."""
        idx = np.searchsorted(self.hashes, hashes)
        return np.where(self.hashes[idx] == hashes, self.entries[idx], -1)


def _extract_features(
    words: Words, indices: np.ndarray, hashes: np.ndarray, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the selected words' affix and lexicon feature matrix, trigrams and trigram counts."""
    uint32_view = np.ndarray(len(words.data) - 3, "<u4", words.data, strides=(1,))
    starts = words.starts[indices]
    ends = words.ends[indices]
    lengths = ends - starts

    def read_ngrams(offsets: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return uint32_view[offsets] & (np.int64(1) << 8 * size) - 1

    values = [lexicon.look_up(hashes)]
    for size in (np.minimum(lengths, affix) for affix in AFFIX_BYTES):
        values += [read_ngrams(starts, size), read_ngrams(ends - size, size)]
    salts = np.arange(1, len(values) + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    word_features = hash_to_bucket(
        mix64(np.stack(values).view(np.uint64) + salts), FEATURE_SPACE
    )
    trigram_counts = np.maximum(lengths - 2, 0)
    word, offset = expand_runs(trigram_counts)
    trigrams = hash_to_bucket(
        mix64(read_ngrams(starts[word] + offset, 3).view(np.uint64)), FEATURE_SPACE
    )
    return word_features, trigrams, trigram_counts


def _emission_scores(
    weights: np.ndarray,
    word_features: np.ndarray,
    trigrams: np.ndarray,
    trigram_counts: np.ndarray,
) -> np.ndarray:
    trigram_scores = sum_runs(
        weights.take(trigrams, axis=0), counts_to_offsets(trigram_counts)
    )
    return sum(
        (weights.take(feature, axis=0) for feature in word_features), trigram_scores
    )


@dataclass(frozen=True)
class LanguageCRF:
    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def word_marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability per language, given its full text."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        unique_hashes, inverse = np.unique(words.hashes(), return_inverse=True)
        unique_idx = np.empty(len(unique_hashes), np.int64)
        unique_idx[inverse] = np.arange(len(inverse))
        scores = _emission_scores(
            self.weights,
            *_extract_features(words, unique_idx, unique_hashes, self.lexicon)
        )
        is_start = np.zeros(len(inverse) + 1, bool)
        is_start[words.bounds] = True
        return Posterior.of(
            scores.take(inverse, axis=0), self.transitions, is_start[:-1]
        ).marginals()

    def identify(self, texts: list[bytes]) -> pa.Array:
        words = Words.folded(texts, digits=False)
        marginals = self.word_marginals(words)
        expected_words = sum_runs(marginals.astype(float), words.bounds)
        fractions = expected_words / np.maximum(words.counts, 1)[:, None]
        text_idx = expand_runs(words.counts)[0]
        labels = marginals.argmax(axis=1)
        first_words = np.flatnonzero(run_start_mask(text_idx, labels))
        last_words = np.append(first_words, len(labels))[1:] - 1
        start, end = words.char_spans(text_idx[first_words], first_words, last_words)
        names = pa.array(self.languages, pa.string())
        spans = to_struct_lists(
            np.searchsorted(first_words, words.bounds),
            start=start,
            end=end,
            lang=names.take(labels[first_words]),
        )
        fields = [
            names.take(fractions.argmax(axis=1)),
            np.minimum(fractions.max(axis=1), 1),
            spans,
        ]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "spans"])


def _splice_word_runs(
    text_idx: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle words in runs of random length; return the order and a mask of sequence starts."""
    starts = np.flatnonzero(
        run_start_mask(text_idx) | (rng.random(len(text_idx)) < 1 / MEAN_RUN_LENGTH)
    )
    run_order = rng.permutation(len(starts))
    run, offset = expand_runs(np.diff(starts, append=len(text_idx))[run_order])
    return starts[run_order][run] + offset, (offset == 0) & (rng.random(len(run)) < 0.2)


def fit_language_crf(
    texts: list[bytes], langs: list[str], epochs: int = 2
) -> LanguageCRF:
    """Fit a CRF by maximizing the likelihood of spliced text with mini-batch Adagrad."""
    lang_array = np.array(langs or [UNDETERMINED], object)
    languages, text_labels = np.unique(lang_array, return_inverse=True)
    words = Words.folded(texts, digits=False)
    num_languages = len(languages)
    hashes = words.hashes()
    text_idx = expand_runs(words.counts)[0]
    labels = text_labels[text_idx]
    model = LanguageCRF(
        tuple(languages),
        Lexicon.of(hashes, labels, num_languages),
        np.zeros((FEATURE_SPACE, num_languages), np.float32),
        3 * np.eye(num_languages, dtype=np.float32),
    )
    weight_optimizer = Adagrad(model.weights, 0.2)
    transition_optimizer = Adagrad(model.transitions, 0.3)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order, sequence_starts = _splice_word_runs(text_idx, rng)
        for i in range(0, len(order), _BATCH_WORDS):
            batch_idx, is_start = (
                rows[i : i + _BATCH_WORDS] for rows in (order, sequence_starts)
            )
            is_start[0] = True
            features = _extract_features(
                words, batch_idx, hashes[batch_idx], model.lexicon
            )
            word_features, trigrams, trigram_counts = features
            scores = _emission_scores(
                model.weights, word_features, trigrams, trigram_counts
            )
            posterior = Posterior.of(scores, model.transitions, is_start)
            targets = np.eye(num_languages, dtype=np.float32)[labels[batch_idx]]
            errors = posterior.marginals() - targets
            weight_optimizer.step_features(
                np.r_[word_features.ravel(), trigrams],
                np.r_[
                    np.tile(errors, (len(word_features), 1)),
                    errors.repeat(trigram_counts, axis=0),
                ],
            )
            observed = targets[:-1][~is_start[1:]].T @ targets[1:][~is_start[1:]]
            transition_optimizer.step(posterior.expected_transitions() - observed)
    return model


def train_language_crf(
    docs: DataFrame,
    texts_per_language: int = 400,
    characters_per_text: int = 1200,
    max_texts: int = SAMPLE_ROWS,
) -> LanguageCRF:
    """Train a CRF on a bounded sample of the documents with a ``lang`` and at least one letter.

    Any number of languages is supported. The stratified sample has up to ``texts_per_language``
    documents per language and ``max_texts`` in total, using an excerpt of up to
    ``characters_per_text`` from each. Duplicates count once. With no training data, the model's
    only language is ``und``.
    """
    labelled_df = docs.filter(isnotnull("lang") & _has_letter("text"))
    excerpts_df = labelled_df.select(
        "doc_id", "lang", sample_excerpt(characters_per_text).alias("text")
    )
    key = struct("doc_id", "text")
    sample_df = stratified_sample(
        excerpts_df, ["lang"], texts_per_language, key, max_texts
    )
    pairs = sorted(
        {
            (bytes(text), lang)
            for text, lang in sample_df.select("text", "lang").collect()
        }
    )
    return fit_language_crf([text for text, _ in pairs], [lang for _, lang in pairs])


def _has_letter(text: str | Column) -> Column:
    return utf8(text).cast("string").rlike(r"\p{L}")


def identify_language(model: LanguageCRF, text: str | Column = "text") -> Column:
    """Return a struct of ``lang``, ``score`` and ``spans``, computed from the full text alone.

    ``lang`` is the language with the highest expected word count, with ties broken by name, and
    ``score`` is its fraction of the words. In scripts without spaces, each character counts as a
    word. ``spans`` are the single-language runs, with offsets in code points. Text that is null or
    has no letters gets ``und``, a score of zero and no spans.
    """
    undetermined = struct(
        lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"), array().alias("spans")
    )
    # Task memory grows with words * languages, so use smaller slices for more languages.
    identify_udf = make_text_udf(
        model.identify, _RESULT_SCHEMA, SLICE_BYTES // (1 + len(model.languages) // 8)
    )
    return when(_has_letter(text), identify_udf(text)).otherwise(undetermined)
