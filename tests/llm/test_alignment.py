import os
import random
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm import alignment, queries
from evenkeel.llm.vocabularies import Vocabulary, encode_with_vocabularies
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_corpus,
    write_corpus,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("bare_executors")

FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u2003",
        "\x00",
        "\x1c",
        "\u2581",
        "'s",
        "'",
        ".",
    ],
    *[
        "the",
        "ing",
        "é",
        "ñ",
        "12",
        "语言",
        "😀",
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "<unk>",
    ],
]


@cache
def vocabularies() -> tuple[Vocabulary, ...]:
    return tuple(map(Vocabulary.load, queries.ALIGNED_TOKENIZERS))


@cache
def plain_tokenizers():
    path_a, path_b = (
        str(Path(os.environ["TOKENIZER_DIR"]) / name)
        for name in queries.ALIGNED_TOKENIZERS
    )
    byte_tokenizer = tokenizers.Tokenizer.from_file(path_a)
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, sentencepiece.SentencePieceProcessor(model_file=path_b)


def reference_tokens(text: str | None) -> list[list[tuple[int, int, int]]]:
    """Encode the whole text with each tokenizer and return its (id, start, end) tuples."""
    if not text:
        return [[], []]
    byte_tokenizer, sp_model = plain_tokenizers()
    encoding_a = byte_tokenizer.encode(" " + text, add_special_tokens=False)
    ids_b = sp_model.encode(text)
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )
        for token_id, piece in zip(ids_b, sp_model.id_to_piece(ids_b))
    ]
    if b"".join(pieces) != f" {text}".encode():
        return [[], []]
    return [
        [
            (token_id, *span)
            for token_id, span in zip(
                ids, pairwise(accumulate(map(len, tokens), initial=0))
            )
        ]
        for ids, tokens in ((encoding_a.ids, encoding_a.tokens), (ids_b, pieces))
    ]


def reference_alignment(rows) -> list[tuple]:
    """Compute the expected ``align`` output by mapping each byte to the two tokens covering it."""
    alignments = []
    for doc_id, text, *_ in rows:
        tokens_a, tokens_b = reference_tokens(text)
        tokens_by_byte = (
            [token for token in side for _ in range(*token[1:])]
            for side in (tokens_a, tokens_b)
        )
        overlaps = sorted(
            set(zip(*tokens_by_byte)), key=lambda pair: (pair[0][1], pair[1][1])
        )
        groups, current_group = [], []
        for left, right in overlaps:
            current_group.append((left, right))
            if left[2] == right[2]:
                ids = (
                    [token[0] for token in dict.fromkeys(side)]
                    for side in zip(*current_group)
                )
                groups.append((left[2] - 1, *ids))
                current_group = []
        alignments.append(
            (
                doc_id,
                len(tokens_a),
                len(tokens_b),
                groups,
                [(x[0], y[0]) for x, y in overlaps],
            )
        )
    counts = Counter(pair for *_, links in alignments for pair in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            *leading_fields,
            len(groups),
            len(links),
            sum(counts[pair] == max_counts[pair[1]] for pair in links),
            sum(counts[pair] for pair in links),
            groups,
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in sides)
                for _, *sides in groups
            ),
        )
        for *leading_fields, groups, links in alignments
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_whole_text_encoding(texts):
    whole_text_vocabularies = [
        replace(vocabulary, by_word=False) for vocabulary in vocabularies()
    ]
    expected = [
        [[token_id for token_id, *_ in reference_tokens(text)[side]] for text in texts]
        for side in (0, 1)
    ]
    for pair in (vocabularies(), whole_text_vocabularies):
        actual = encode_with_vocabularies([text.encode() for text in texts], *pair)
        assert [ids.to_pylist() for ids in actual] == expected


@pytest.mark.parametrize("shared_pairs", [alignment.MAX_BROADCAST_PAIRS, 40, 0])
def test_alignment_matches_reference_for_any_broadcast_limit(spark, shared_pairs):
    rng = random.Random(1)
    rows = [(n, prose(n, 30, rng.choice(["en", "de", "fr"]))) for n in range(40)]
    rows += [
        (100 + n, "".join(rng.choices(FRAGMENTS, k=9))) for n in range(60)
    ] + make_edge_case_rows()
    corpus = alignment.tokenize(documents(spark, rows), *vocabularies())
    aligned_df = alignment.align(
        corpus, alignment.count_links(corpus), shared_pairs=shared_pairs
    )
    assert_same_rows(aligned_df, reference_alignment(rows))


def test_text_that_one_tokenizer_cannot_round_trip_has_no_tokens(spark, tmp_path):
    folder = write_corpus(
        tmp_path, [(1, "a\u2581b"), (2, None), (3, ""), (4, "<|endoftext|>")]
    )
    rows = sorted(queries.token_alignment(spark, folder).collect())
    assert [tuple(row)[1:] for row in rows[:3]] == [(0, 0, 0, 0, 0, 0, "")] * 3
    assert rows[3].n_a > 2


def test_link_counts_from_another_corpus_apply_only_to_matching_pairs(spark):
    reference_corpus, new_corpus = (
        alignment.tokenize(documents(spark, [(1, text)]), *vocabularies())
        for text in ("the the the", "the of")
    )
    aligned_df = alignment.align(
        new_corpus,
        alignment.count_links(reference_corpus),
        ["n_links", "n_best", "count_sum"],
    )
    assert_same_rows(aligned_df, [(1, 2, 1, 3)])


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert queries.token_alignment(spark, write_corpus(tmp_path, [])).count() == 0


def test_sample_corpus_matches_reference(spark):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    expected = reference_alignment(
        [(row["doc_id"], row["text"]) for row in read_corpus(folder)]
    )
    assert_same_rows(
        queries.token_alignment(spark, folder),
        [
            (*leading_fields, text and sha256(text.encode()).hexdigest())
            for *leading_fields, _, text in expected
        ],
    )
