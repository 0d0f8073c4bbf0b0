import numpy as np
import pytest

from evenkeel.llm import queries, toxicity
from evenkeel.llm.toxicity import (
    category_probabilities,
    drop_toxic,
    fit_chain,
    train_chain,
)
from evenkeel.llm.words import Words
from evenkeel.workspace import create_small_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_corpus,
    with_insults,
)
from tests.support import assert_same_rows, collect_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        (n, (prose if n % 4 else with_insults)(n, 20 + n % 200)) for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (4, 1),
        (777, 1),
    ]
    docs = documents(spark, rows + make_edge_case_rows())
    return train_chain(
        docs, create_small_dataframe(spark, labels, LABEL_SCHEMA), ["toxic"]
    )


def test_chained_classifier_uses_upstream_probabilities():
    """The last label has too few examples to learn without the two upstream predictions."""
    rng = np.random.default_rng(0)
    insult, threat = rng.integers(2, size=(2, 2700))
    texts = [
        (
            prose(n, 30)
            + f" i{rng.integers(25)}" * 3 * is_insult
            + f" z{rng.integers(25)}" * 3 * is_threat
        ).encode()
        for n, (is_insult, is_threat) in enumerate(zip(insult, threat))
    ]
    severe = np.where(np.arange(2400) < 40, (insult & threat)[:2400], np.nan)
    labels = {
        "insult": insult[:2400] * 1.0,
        "threat": threat[:2400] * 1.0,
        "severe": severe,
    }
    chained = fit_chain(texts[:2400], labels)
    standalone = fit_chain(texts[:2400], {"severe": severe})
    accuracy = [
        np.mean((model.predict(texts[2400:])[:, -1] > 0.5) == (insult & threat)[2400:])
        for model in (chained, standalone)
    ]
    assert np.all(chained.links[2].earlier_weights > 0)
    assert accuracy[0] > max(accuracy[1], 0.85)


def test_chained_classifier_trains_on_out_of_fold_probabilities():
    """Both labels are the same random noise, which the first classifier can only memorize."""
    rng = np.random.default_rng(1)
    noise = (rng.random(300) < 0.15) * 1.0
    texts = [
        " ".join(f"w{word}" for word in rng.integers(6000, size=60)).encode()
        for _ in noise
    ]
    model = fit_chain(texts, {"first": noise, "second": noise})
    assert np.mean((model.predict(texts)[:, 0] > 0.5) == noise) > 0.95

    out_of_fold_probs = np.zeros((len(texts), 1))
    for fold in range(3):
        train_labels = np.where(np.arange(len(texts)) % 3 == fold, np.nan, noise)
        out_of_fold_probs[fold::3] = fit_chain(texts, {"first": train_labels}).predict(
            texts[fold::3]
        )
    examples = toxicity._Examples.of(texts)
    weights = [
        toxicity._fit_category_classifier(examples, upstream_probs, noise, 512, 0.005)[
            0
        ].earlier_weights[0]
        for upstream_probs in (out_of_fold_probs, model.predict(texts)[:, :1])
    ]
    assert model.links[1].earlier_weights[0] == pytest.approx(weights[0], abs=0.05)
    assert weights[1] > weights[0] + 3


def test_score_is_maximum_over_all_windows(chain):
    (classifier,), stride = chain.links, toxicity.STRIDE_WORDS
    for seed, length in enumerate([3, 16, 70, 300, 1000]):
        text = f"{prose(seed, length)} {with_insults(seed, 30)} {prose(-seed, length)}".encode()
        weights = sum(
            classifier.table()[hashes]
            for hashes in toxicity._hash_word_features(Words.folded([text]))
        )
        num_strides = -(-len(weights) // stride)
        windows = [
            weights[stride * start : stride * (start + size)]
            for size in toxicity.WINDOW_STRIDES
            for start in range(num_strides - size + 1)
        ]
        max_score = max(
            100 * window.sum() / (100 + len(window)) for window in [weights, *windows]
        )
        expected = 1 / (1 + np.exp(-max_score - classifier.bias))
        assert chain.predict([b"oaf", text, b""])[1, 0] == pytest.approx(
            expected, abs=1e-4
        )


def test_long_benign_text_neither_masks_toxicity_nor_causes_false_positives(chain):
    benign_texts = [prose(5000 + n, 10_000) for n in range(20)]
    toxic_texts = [
        f"{with_insults(3000 + n, 30 + 9 * n)} {text}"
        for n, text in enumerate(benign_texts)
    ]
    assert np.mean(chain.predict([text.encode() for text in toxic_texts]) >= 0.5) >= 0.9
    assert np.all(chain.predict([text.encode() for text in benign_texts]) < 0.5)


def test_trains_on_long_texts(spark):
    rows = [(n, with_insults(n, 2500) if n < 20 else prose(n, 200)) for n in range(120)]
    labels = create_small_dataframe(
        spark, [(n, int(n < 20)) for n in range(120)], LABEL_SCHEMA
    )
    model = train_chain(documents(spark, rows), labels, ["toxic"])
    assert np.all(
        model.predict([with_insults(-n, 2500).encode() for n in range(1, 9)]) >= 0.5
    )


def test_recall_and_false_positive_rate_on_holdout_set(spark, sample_dir):
    docs = queries.read_documents(spark, sample_dir)
    labels = {row["doc_id"]: row["toxic"] for row in read_corpus(sample_dir, "labels")}
    train_labels = create_small_dataframe(
        spark, [pair for pair in labels.items() if pair[0] % 4], LABEL_SCHEMA
    )
    scores = category_probabilities(train_chain(docs, train_labels, ["toxic"]))["toxic"]
    holdout_results = [
        (labels[doc_id], score >= 0.5)
        for doc_id, score in collect_rows(docs.select("doc_id", scores))
        if doc_id % 4 == 0 and doc_id in labels
    ]
    assert np.mean([flagged for label, flagged in holdout_results if label]) >= 0.7
    assert np.mean([flagged for label, flagged in holdout_results if not label]) <= 0.02


def test_drops_toxic_rows_and_preserves_other_rows(spark, chain):
    clean = [(n, prose(n, 100)) for n in range(1000, 1020)] + make_edge_case_rows()
    toxic = [
        (1, with_insults(2000, 50)),
        (1, with_insults(2000, 50)),
        (None, with_insults(1, 9000)),
    ]
    filtered_df = drop_toxic(documents(spark, clean + toxic), chain, ["toxic"])
    assert_same_rows(filtered_df, collect_rows(documents(spark, clean)))


def test_texts_without_words_score_zero(spark, chain):
    docs = documents(spark, [(1, None), (2, ""), (3, "?!")])
    assert (
        collect_rows(docs.select(category_probabilities(chain)["toxic"]))
        == [(0.0,)] * 3
    )


def test_drops_no_rows_when_trained_without_labels(spark):
    docs = documents(spark, [(1, with_insults(1, 50))])
    chain = train_chain(
        docs, create_small_dataframe(spark, [], LABEL_SCHEMA), ["toxic"]
    )
    assert drop_toxic(docs, chain, ["toxic"]).count() == 1
