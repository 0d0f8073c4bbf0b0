import base64
import math
from collections import Counter

import numpy as np
import pytest

from evenkeel.llm import digests, queries
from evenkeel.llm.digests import (
    compare_digests,
    similarity_digest,
    digest_texts,
    entropy_histogram,
    likeness,
)
from evenkeel.llm.neighbours import with_next_text
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows, collect_rows

RANKS = digests.rarity_ranks(
    np.abs(np.arange(1001) - 580).max() - np.abs(np.arange(1001) - 580)
)


def reference_entropy_score(window):
    entropy = -sum(n / 64 * math.log2(n / 64) for n in Counter(window).values())
    return 1000 * entropy / 6


def compute_entropy_scores(text):
    data = bytes(64) + text + bytes(64)
    return digests.entropy_scores(data, np.array([64, 64 + len(text)]))


def test_sliding_window_entropy_matches_reference():
    text = (prose(1, 100) + "a" * 90).encode() + bytes(range(200))
    expected = [
        reference_entropy_score(text[i : i + 64]) for i in range(len(text) - 63)
    ]
    assert compute_entropy_scores(text)[64 : 64 + len(expected)] == pytest.approx(
        expected, abs=1.1
    )


def test_selects_features_that_meet_vote_threshold():
    scores = compute_entropy_scores(prose(2, 400).encode())
    ranks = np.append(RANKS, 2000)[scores]
    votes = Counter(i + ranks[i : i + 64].argmin() for i in range(len(scores) - 63))
    expected = sorted(
        i for i, count in votes.items() if count >= 16 and ranks[i] < 2000
    )
    assert digests.select_features(scores, RANKS).tolist() == expected


def test_rare_scores_rank_first_and_low_entropy_scores_last(spark):
    texts = [prose(n, 200) for n in range(20)]
    counts = entropy_histogram(documents(spark, [*enumerate(texts), (None, None)]))
    assert counts.sum() == sum(len(text) - 63 for text in texts)
    ranks = digests.rarity_ranks(counts)
    assert ranks[990] < ranks[counts.argmax()] < ranks[50]


def test_digest_is_independent_of_batch_and_chains_bloom_filters():
    texts = [(row[1] or "").encode() for row in make_edge_case_rows()]
    batch_digests = digest_texts(texts, RANKS)
    assert batch_digests == [digest_texts([text], RANKS)[0] for text in texts]
    assert [bool(digest) for digest in batch_digests] == [bool(text) for text in texts]
    assert len(base64.b64decode(batch_digests[6])) > 10 * 256


@pytest.mark.parametrize("words", [300, 20_000])
def test_similarity_tracks_fraction_of_shared_text(words):
    text, other = (prose(seed, words)[: 5 * words] for seed in (1, 2))
    prefix_lengths = [len(text) * quarters // 4 for quarters in (4, 3, 1, 0)]
    original, *edited = digest_texts(
        [t.encode() for t in [text, *(text[:n] + other[n:] for n in prefix_lengths)]],
        RANKS,
    )
    similarities = [compare_digests(original, digest) for digest in edited]
    assert (
        similarities == pytest.approx([1, 0.75, 0.25, 0], abs=0.15)
        and similarities[0] == 1
    )
    assert compare_digests(edited[1], original) == pytest.approx(similarities[1])


def test_digest_and_similarity_columns_handle_edge_case_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    digests_df = docs.select(
        "text",
        similarity_digest("text", RANKS).alias("own"),
        similarity_digest("source", RANKS).alias("other"),
    )
    for text, self_similarity, cross_similarity in collect_rows(
        digests_df.select("text", likeness("own", "own"), likeness("own", "other"))
    ):
        assert self_similarity == 1 and (cross_similarity < 0.1 or text is None)
    assert (
        compare_digests("", "") == 1
        and compare_digests("", digest_texts([b"x"], RANKS)[0]) == 0
    )


def test_similarity_matches_all_pairs_filter_comparison(monkeypatch):
    def decode_filters(encoded: str) -> list[set[int]]:
        bits = np.unpackbits(np.frombuffer(base64.b64decode(encoded), np.uint8))
        return [set(np.flatnonzero(row)) for row in bits.reshape(-1, 2048)]

    def chance_adjusted_overlap(a: set, b: set) -> float:
        return max((len(a & b) - len(a) * len(b) / 2048) / (1 - len(b) / 2048), 0)

    monkeypatch.setattr(digests, "_COMPARED_AT_ONCE", 10)
    shared = prose(1, 5000)
    pair = digest_texts(
        [f"{prose(n, 1500 * n)} {shared}".encode() for n in (2, 3)], RANKS
    )
    chains = list(map(decode_filters, pair))
    best_overlaps = [
        max(chance_adjusted_overlap(bits, other_bits) for other_bits in other_chain)
        for chain, other_chain in (chains, chains[::-1])
        for bits in chain
    ]
    expected = sum(best_overlaps) / sum(len(bits) for chain in chains for bits in chain)
    assert len(best_overlaps) > 8 and compare_digests(*pair) == pytest.approx(expected)


def test_compares_each_row_with_its_edited_text_and_next_row(spark):
    rows = sorted(
        [(doc_id, text or "") for doc_id, text, *_ in make_edge_case_rows()],
        key=lambda row: (row[0] is not None, row[0] or 0, row[1]),
    )
    docs = documents(spark, make_edge_case_rows())
    versions = with_next_text(docs).selectExpr(
        "*", "concat(text, ' and more') AS edited"
    )
    ranks = digests.rarity_ranks(entropy_histogram(docs))
    expected = []
    for (doc_id, text), (_, next_text) in zip(rows, rows[1:] + rows[:1]):
        texts = text, f"{text} and more", next_text
        digest, *other_digests = digest_texts([t.encode() for t in texts], ranks)
        similarities = (compare_digests(digest, other) for other in other_digests)
        expected.append((doc_id, len(text), digest, other_digests[0], *similarities))
    assert_same_rows(
        queries.score_edit_similarity(docs, versions).drop("edited_sha256"), expected
    )
