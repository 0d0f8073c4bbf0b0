import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from evenkeel.llm import queries
from evenkeel.llm.substrings import (
    CountMinSketch,
    find_candidate_windows,
    remove_duplicate_substrings,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    read_corpus,
    split_words,
)
from tests.support import assert_same_rows


def sliding_windows(text, width):
    words = split_words(text)
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def reference_substring_removal(rows, width):
    min_doc_ids = {}
    for doc_id, text, *_ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for window in sliding_windows(text, width):
            min_doc_ids.setdefault(window, doc_id)
    for doc_id, text, *_ in rows:
        windows = sliding_windows(text, width) if doc_id is not None else []
        removed_positions = {
            pos + n
            for pos, w in enumerate(windows)
            if min_doc_ids[w] < doc_id
            for n in range(width)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed_positions), " ".join(
            w for pos, w in enumerate(words) if pos not in removed_positions
        )


@pytest.mark.parametrize("width", [1, 4, 13])
def test_substring_removal_matches_reference(spark, strained, width):
    rng = random.Random(width)
    shared_text = prose(7, 60)
    rows = [
        (n, " ".join(rng.choices("abcA", k=rng.randrange(40)))) for n in range(100, 160)
    ]
    rows += [
        (n, f"{prose(n, 20)}\n\t{shared_text[: n * 9]}  {prose(-n, 20)}")
        for n in range(60)
    ]
    rows += [
        (9999, prose(-1, 30_000)[5000:90_000]),
        (9050, shared_text),
        (None, shared_text),
        *make_edge_case_rows(),
    ]
    actual_df = remove_duplicate_substrings(documents(spark, rows), width).drop(
        "removed"
    )
    assert_same_rows(actual_df, reference_substring_removal(rows, width))


def test_repeated_passages_matches_reference_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_corpus(sample_dir)]
    expected = [
        (*row[:3], sha256(row[3].encode()).hexdigest())
        for row in reference_substring_removal(rows, 13)
    ]
    assert_same_rows(queries.repeated_passages(spark, sample_dir), expected)


def test_prefilter_finds_all_duplicates_with_few_false_positives(spark):
    rows = [(n, f"{prose(n, 300)} {prose(n % 5 + 1000, 20)}") for n in range(100)]
    counts = Counter(window for _, text in rows for window in sliding_windows(text, 13))
    duplicates = {
        (n, pos)
        for n, text in rows
        for pos, w in enumerate(sliding_windows(text, 13))
        if counts[w] > 1
    }
    candidate_rows = find_candidate_windows(documents(spark, rows)).collect()
    candidates = {
        (row.doc_id, pos)
        for row in candidate_rows
        for run in row.runs
        for pos in range(*run)
    }
    assert (
        duplicates <= candidates
        and len(candidates - duplicates) < 0.02 * counts.total()
    )


def test_sketch_never_underestimates_under_hash_collisions():
    keys = np.random.default_rng(0).integers(3000, size=4000).astype(np.uint32)
    sketch = CountMinSketch(width=4000)
    for batch in np.split(keys, 8):
        sketch.add(batch, np.ones(len(batch), np.uint8))
    assert np.all(sketch.estimate(keys) >= np.minimum(np.bincount(keys)[keys], 2))
    assert np.any(sketch.estimate(keys) == 1)


def test_removed_ranges_are_merged(spark):
    docs = documents(spark, [(1, "a b c x d e f"), (2, "z a b c d e f z a b c")])
    removed = {
        row.doc_id: row.removed
        for row in remove_duplicate_substrings(docs, 3).collect()
    }
    assert removed == {1: [], 2: [(1, 7), (8, 11)]}
