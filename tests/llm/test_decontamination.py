import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from evenkeel.llm import decontamination, queries
from evenkeel.llm.decontamination import (
    best_match,
    drop_contaminated,
    mark_contamination,
)
from evenkeel.workspace import create_small_dataframe
from tests.llm.corpus import documents, make_edge_case_rows, prose, read_corpus
from tests.support import assert_same_rows, collect_rows

ITEM_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    distances = [len(pattern)]
    for symbol in text:
        previous, column = column, [0]
        for row, expected in enumerate(pattern, 1):
            column.append(
                min(
                    previous[row] + 1,
                    column[-1] + 1,
                    previous[row - 1] + (expected != symbol),
                )
            )
        distances.append(column[-1])
    return min(distances), distances.index(min(distances))


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert best_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_bytes", [150, 1 << 20])
def test_finds_exactly_the_items_within_max_edit_distance(spark, block_bytes):
    rng = random.Random(0)
    items = [rng.choices("abcdef", k=length) for length in (3, 5, 9, 14, 26, 70)]
    texts = []
    for _ in range(150):
        mutated = list(rng.choice(items))
        for _ in range(rng.randrange(len(mutated) // 3 + 2)):
            pos = rng.randrange(len(mutated) + 1)
            mutated[pos : pos + rng.randrange(2)] = "x" * rng.randrange(2)
        texts.append(
            rng.choices("abcdef", k=rng.randrange(9))
            + mutated
            + ["y"] * rng.randrange(3)
        )
    benchmark = create_small_dataframe(
        spark, enumerate(map(" ".join, items)), ITEM_SCHEMA
    )
    docs = documents(spark, enumerate(map(" ".join, texts)))
    marked = mark_contamination(docs, benchmark, block_bytes=block_bytes).collect()
    distances = {
        (doc_id, item_id): reference_edit_distance(item, text)[0]
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    assert {
        (row.doc_id, m.item_id): m.distance for row in marked for m in row.matches
    } == {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 5
    }


@pytest.mark.parametrize("batch", [64, 1 << 18])
def test_phrase_shared_by_all_items_rarely_triggers_verification(monkeypatch, batch):
    phrase = "which of the following statements about the passage is true"
    items = [f"{phrase} {prose(n, 30)}".encode() for n in range(300)]
    quiz = " ".join(f"{phrase} {prose(-n, 30)}" for n in range(1, 20)).encode()
    verified = []

    def best_match_spy(pattern, text):
        verified.append(pattern)
        return best_match(pattern, text)

    monkeypatch.setattr(decontamination, "best_match", best_match_spy)
    monkeypatch.setattr(decontamination, "_BATCH", batch)
    index = decontamination.ItemIndex.of(pa.array(range(300)), items, 0.2)
    clean, contaminated = index.matches(
        [quiz, b" ".join([quiz, items[17], quiz])]
    ).to_pylist()
    assert clean == []
    assert [(match["item_id"], match["distance"]) for match in contaminated] == [
        (17, 0)
    ]
    # The phrase yields 39 hits per item; a few share enough words by chance to be verified.
    assert len(verified) < len(items) / 10


def test_match_ignores_case_and_punctuation_and_reports_offsets(spark):
    text = "Déjà vu: «WIE GROSS!! ist -- die\nStrasse» heute"
    items = create_small_dataframe(
        spark, [(7, "Wie groß ist die Straße?")] * 2, ITEM_SCHEMA
    )
    (match,) = mark_contamination(documents(spark, [(1, text)]), items).first().matches
    assert (match.item_id, match.distance) == (7, 0)
    assert text[match.start : match.end] == "WIE GROSS!! ist -- die\nStrasse"


def test_drops_contaminated_rows_and_preserves_edge_case_rows(spark):
    item = prose(5, 30)
    items = create_small_dataframe(
        spark, [(None, item), (2, None), (3, ""), (4, "?")], ITEM_SCHEMA
    )
    partial_rows = [(1, item[:100]), (2, item[100:])]
    contaminated_rows = [(3, f"{prose(6, 20_000)} {item}"), (None, item), (None, item)]
    docs = documents(spark, partial_rows + contaminated_rows + make_edge_case_rows())
    assert_same_rows(
        drop_contaminated(docs, items),
        collect_rows(documents(spark, partial_rows + make_edge_case_rows())),
    )
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_finds_all_verbatim_items_in_sample_corpus(spark, sample_dir):
    items = [row["text"].lower() for row in read_corpus(sample_dir, "benchmark")]
    docs = read_corpus(sample_dir)
    verbatim = {
        row["doc_id"]
        for row in docs
        if any(item in row["text"].lower() for item in items)
    }
    flagged = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir).collect()
        if row.contaminated
    }
    assert verbatim and verbatim <= flagged and len(flagged) <= len(verbatim) + 3


def test_finds_item_inside_sentence_in_unspaced_script(spark):
    item = "一列火车每小时行驶六十公里，三小时行驶多少公里？"
    texts = [
        f"老师问{item}大家回答",
        f"题目：{item.replace('六', '七').replace('，', ',')}",
        item[:9],
    ]
    items = create_small_dataframe(spark, [(7, item)], ITEM_SCHEMA)
    marked = mark_contamination(documents(spark, enumerate(texts)), items)
    span = 3, 3 + len(item) - 1
    assert_same_rows(
        marked.select("doc_id", "matches"),
        [(0, [(7, 0, *span)]), (1, [(7, 1, *span)]), (2, [])],
    )
