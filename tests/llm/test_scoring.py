import math
import random
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql.functions import col, lit

from evenkeel.llm import queries
from evenkeel.llm.automaton import Smoothing
from evenkeel.llm.scoring import score_documents
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    read_corpus,
    split_words,
)
from tests.support import assert_same_rows


class ReferenceNgramModel:
    """Recursive reference implementation of the model, backed by a dict of all n-gram counts."""

    def __init__(self, texts, order):
        self.order = order
        ngrams = [
            ngram[i:]
            for text in texts
            for ngram in self.grams(text)
            for i in range(len(ngram))
        ]
        self.counts = Counter(ngrams)
        self.histories = Counter(ngram[:-1] for ngram in ngrams)
        self.mass = (
            self.histories[()] + sum(len(ngram) == 1 for ngram in self.counts) + 1
        )

    def grams(self, text):
        tokens = ["<s> ", *split_words(lower_ascii(text)), "</s> "]
        return [
            tuple(tokens[max(end - self.order, 0) : end])
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / self.mass
        history_count = self.histories[ngram[:-1]]
        prior = Smoothing.strength * max(history_count, 1) ** Smoothing.growth
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            history_count + prior
        )

    def describe(self, text):
        ngrams = self.grams(text)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(ngram[-1:] in self.counts for ngram in ngrams),
            "train_tokens": self.histories[()],
            "base_score": math.fsum(
                math.log10(self.probability(ngram[-1:])) for ngram in ngrams
            ),
            "score": math.fsum(math.log10(self.probability(ngram)) for ngram in ngrams),
        }


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_reference_model(spark, strained, order):
    rng = random.Random(order)
    rows = [
        (n, " ".join(rng.choices("aAbcdé", k=rng.randrange(30)))) for n in range(120)
    ] + make_edge_case_rows()
    model = ReferenceNgramModel(
        [row[1] for row in rows if row[0] is not None and row[0] % 3], order
    )
    scores = score_documents(
        documents(spark, rows), col("doc_id") % 3 != 0, order, block_bytes=900
    )
    columns = [
        "doc_id",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score",
        "score",
    ]
    assert_same_rows(
        scores.select(columns), [(r[0], *model.describe(r[1]).values()) for r in rows]
    )


def test_next_word_probabilities_sum_to_one():
    model = ReferenceNgramModel(["a b a b c", "b a", ""], 3)
    for history in [("<s> ",), ("<s> ", "a"), ("a", "b"), ("c", "c"), ("new", "a")]:
        continuations = [
            (*history, word) for word in ["a", "b", "c", "</s> ", "any other"]
        ]
        assert sum(map(model.probability, continuations)) == pytest.approx(1)


def test_sample_corpus_scores_match_reference(spark, sample_dir):
    rows = [
        (r["doc_id"], crc32(str(r["doc_id"]).encode()) % 7 == 2, r["text"])
        for r in read_corpus(sample_dir)
    ]
    model = ReferenceNgramModel([text for _, held_out, text in rows if not held_out], 3)
    expected = [
        (doc_id, held_out, *model.describe(text).values())
        for doc_id, held_out, text in rows
    ]
    assert_same_rows(queries.language_model_scores(spark, sample_dir), expected)


def test_scores_are_zero_without_training_data(spark):
    scores = score_documents(documents(spark, [(1, "a b"), (2, None)]), lit(False))
    assert_same_rows(
        scores, [(1, False, 3, 0, 0.0, 0.0, 0), (2, False, 1, 0, 0.0, 0.0, 0)]
    )
