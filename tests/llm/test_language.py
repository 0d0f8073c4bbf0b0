from itertools import product

import numpy as np
import pytest

from evenkeel.llm import queries
from evenkeel.llm.chain import Posterior
from evenkeel.llm.language import (
    fit_language_crf,
    identify_language,
    train_language_crf,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    prose,
    read_corpus,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def field(spark):
    rows = [
        (n, prose(n, 80, lang), lang, "web")
        for n, lang in enumerate(list(SYLLABLES) * 40)
    ]
    return train_language_crf(
        documents(spark, [*rows, (None, "12", "xx", None), (1, "ab", None, None)])
    )


def identify(spark, model, texts):
    docs = documents(spark, enumerate(texts))
    return [
        prediction
        for _, prediction in sorted(
            collect_rows(docs.select("doc_id", identify_language(model)))
        )
    ]


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(30, 5, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((30, 5, 3))
    transition_counts = np.zeros((3, 3))
    paths = np.array(list(product(range(3), repeat=5)))
    for chain in range(30):
        path_scores = scores[chain, np.arange(5), paths].sum(1) + transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        path_probs = (np.exp(path_scores) / np.exp(path_scores).sum())[:, None]
        np.add.at(marginals[chain], (np.arange(5), paths), path_probs)
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs)
    posterior = Posterior.of(
        scores.reshape(-1, 3), transitions, np.arange(150) % 5 == 0
    )
    assert posterior.marginals() == pytest.approx(marginals.reshape(-1, 3), rel=1e-3)
    assert posterior.expected_transitions() == pytest.approx(
        transition_counts, rel=1e-3
    )


def test_evidence_propagates_along_long_chain():
    scores = np.zeros((1000, 2))
    scores[0, 1] = 10
    marginals = Posterior.of(scores, 15 * np.eye(2), np.arange(1000) == 0).marginals()
    assert marginals[-1, 1] > 0.99


def test_detects_language_boundaries(spark, field):
    segments = [prose(900, 60, "de"), prose(901, 15, "fr"), prose(902, 25, "en")]
    (prediction,) = identify(spark, field, [" ".join(segments)])
    assert prediction.lang == "de" and prediction.score == pytest.approx(0.6, abs=0.03)
    assert [span.lang for span in prediction.spans] == ["de", "fr", "en"]
    assert prediction.spans[1].start == pytest.approx(len(segments[0]) + 1, abs=12)
    assert prediction.spans[2].end == len(" ".join(segments))


def test_only_texts_without_letters_are_undetermined(spark, field):
    predictions = identify(
        spark,
        field,
        [None, "", "12 + 😀", "µ", *(row[1] for row in make_edge_case_rows()[3:7])],
    )
    assert field.languages == ("de", "en", "fr")
    assert [tuple(pred) for pred in predictions[:3]] == [("und", 0.0, [])] * 3
    assert all(
        pred.lang in field.languages and 0 <= pred.score <= 1
        for pred in predictions[3:]
    )
    assert predictions[-1].lang == "en"


def test_each_character_of_unspaced_script_counts_as_a_token(spark):
    def make_chinese_text(seed: int, length: int) -> str:
        return "".join(
            map(chr, 0x4E00 + np.random.default_rng(seed).integers(300, size=length))
        )

    texts = [make_chinese_text(n, 100) for n in range(20)] + [
        prose(n, 80) for n in range(20)
    ]
    model = fit_language_crf(
        [text.encode() for text in texts], ["zh"] * 20 + ["en"] * 20
    )
    (prediction,) = identify(
        spark, model, [f"{make_chinese_text(99, 409)} {prose(99, 13)}"]
    )
    assert prediction.lang == "zh" and prediction.score == pytest.approx(
        409 / 422, abs=0.01
    )


def test_supports_three_hundred_languages(spark):
    def make_text(lang: int) -> str:
        return " ".join(
            [chr(0xAC00 + 3 * lang + offset) * 2 for offset in range(3)] * 8
        )

    rows = [(lang, make_text(lang), f"l{lang}", None) for lang in range(300)]
    predictions = identify(
        spark,
        train_language_crf(documents(spark, rows)),
        [make_text(0), make_text(299)],
    )
    assert [pred.lang for pred in predictions] == ["l0", "l299"]


def test_ties_are_broken_alphabetically(spark):
    untrained_model = fit_language_crf([b"x", b"x"], ["b", "a"], epochs=0)
    assert identify(spark, untrained_model, ["any words"])[0][:2] == ("a", 0.5)


def test_empty_training_set_predicts_undetermined(spark):
    assert (
        identify(spark, train_language_crf(documents(spark, [])), ["some words"])[
            0
        ].lang
        == "und"
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_corpus(sample_dir)}
    held_out_rows = [
        row
        for row in queries.document_languages(spark, sample_dir).collect()
        if row.held_out
    ]
    assert len(held_out_rows) > 150
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )
