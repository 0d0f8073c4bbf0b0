import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from evenkeel.llm import postings, queries, search
from evenkeel.llm.words import Words
from evenkeel.workspace import create_small_dataframe
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_rows,
    prose,
    read_corpus,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("bare_executors")


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))


def weight(num_docs: int, doc_freq: int) -> int:
    return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freq + 1)))


def reference_search(rows, items, k: int = 10) -> list[tuple]:
    """Return the top k BM25 results per item by exhaustively scoring every document."""
    docs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, *_ in rows
        if extract_terms(text)
    ]
    total_terms = sum(counts.total() for _, counts in docs)
    norms = [25 + 75 * counts.total() * len(docs) // total_terms for _, counts in docs]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    query_terms = defaultdict(list)
    for item_id, text in set(items):
        query_terms[item_id] += extract_terms(text)
    results = []
    for item_id, terms in query_terms.items():
        weights = [weight(len(docs), doc_freqs[term]) for term in terms]
        scores = [
            (
                sum(
                    w * (10**9 * tf[t] // (1000 * tf[t] + 8 * norm))
                    for t, w in zip(terms, weights)
                ),
                doc_id,
            )
            for (doc_id, tf), norm in zip(docs, norms)
        ]
        ranked = sorted(
            scores, key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0)
        )[:k]
        results += [
            (item_id, rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(ranked, 1)
            if score
        ]
    return results


def create_items_df(spark, items):
    rows = [(*item, "x", "x") for item in items]
    return create_small_dataframe(
        spark, rows, "item_id bigint, text string, term string, weight string"
    )


def make_zipf_text(rng: random.Random, num_words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.35)) % 5000}" for _ in range(num_words))


def build_single_shard_index(texts: list[str]) -> postings.PostingLists:
    words = Words.terms([text.encode() for text in texts])
    norms = postings.Bm25().norms(words.counts, len(texts), int(words.counts.sum()))
    return postings.PostingLists(
        pa.table(postings.build_postings(words, pa.array(range(len(texts))), norms))
    )


def test_postings_round_trip_and_block_maxima_bound_impacts():
    rng = random.Random(0)
    texts = [make_zipf_text(rng, rng.randint(1, 900)) for _ in range(400)]
    shard = build_single_shard_index(texts)
    posting_keys, impacts = shard.read(np.arange(len(shard.peaks)))
    term_ids, doc_ids = np.divmod(posting_keys, shard.documents)
    expected = {
        (term, doc_id) for doc_id, text in enumerate(texts) for term in text.split()
    }
    assert sorted(
        zip(shard.terms.take(term_ids).to_pylist(), doc_ids.tolist())
    ) == sorted(expected)
    blocks, block_maxima = shard.block_of(term_ids, doc_ids)
    assert np.all(impacts <= block_maxima) and np.all(
        block_maxima <= shard.bounds[term_ids]
    )
    assert len(set(blocks[impacts == block_maxima])) == len(shard.peaks)


def test_search_skips_most_blocks_and_block_max_pruning_skips_more():
    rng = random.Random(1)
    texts = [make_zipf_text(rng, rng.randint(5, 120)) for _ in range(20_000)]
    query = "w1 w2 w3 w5 w60 w90"
    expected = [
        row[2:] for row in reference_search(list(enumerate(texts)), [(0, query)])
    ]
    doc_freqs = [sum(term in text.split() for text in texts) for term in query.split()]
    weights = [weight(len(texts), n) for n in doc_freqs]
    query_terms = pa.table(
        {"query": [0] * len(doc_freqs), "term": query.split(), "weight": weights}
    )

    def count_blocks_read(use_block_max: bool) -> int:
        shard = build_single_shard_index(texts)
        searcher = search.MaxScore(query_terms, 10)
        if not use_block_max:
            shard.peaks[:] = shard.bounds.max()
        searcher.search(shard)
        assert [
            (row["doc_id"], row["score"]) for row in searcher.best.to_pylist()
        ] == expected
        return shard.blocks_read

    assert (
        count_blocks_read(True)
        < count_blocks_read(False)
        < sum(doc_freqs) / postings.BLOCK_POSTINGS / 2
    )


@pytest.mark.parametrize(
    "k, shard_bytes, dealing",
    [
        (10, search.SHARD_BYTES, {}),
        (3, 6000, {"shards_per_task": 4, "block_terms": 150}),
        (1, 20_000, {"shards_per_task": 100}),
    ],
)
def test_search_matches_exhaustive_scoring(spark, k, shard_bytes, dealing):
    rng = random.Random(2)
    rows = [(n, make_zipf_text(rng, rng.randint(1, 60))) for n in range(1500)]
    # Duplicate documents have equal scores, so only doc_id breaks the tie.
    rows += [
        (n, "Tied, TIED; tied") for n in rng.sample(range(2000, 3000), 200)
    ] + make_edge_case_rows()
    items = [(n, make_zipf_text(rng, rng.randint(1, 25))) for n in range(40)]
    items += [
        (50, "tied w1"),
        (51, None),
        (52, "?!"),
        (53, "unheard"),
        (54, "ÉÀ éà 😀 one"),
    ]
    items += [
        (None, prose(-2, 40)),
        (55, prose(-4, 9)),
        (55, prose(-4, 9)),
        (55, "w7 w7"),
    ]
    items += [(56, prose(-1, 400))]
    index = search.build_index(documents(spark, rows), shard_bytes=shard_bytes)
    results = search.search(index, create_items_df(spark, items), k, **dealing)
    assert_same_rows(results, reference_search(rows, items, k))


def test_ubiquitous_term_has_zero_weight(spark):
    rows = [(n, "everywhere") for n in range(600)]
    index = search.build_index(documents(spark, rows))
    assert (
        search.search(index, create_items_df(spark, [(1, "everywhere")])).count() == 0
    )


def test_reloaded_index_returns_same_results(spark, tmp_path):
    rows = [(n, prose(n, 20)) for n in range(30)]
    items = [(1, prose(3, 8))]
    search.build_index(documents(spark, rows)).save(str(tmp_path))
    results = search.search(
        search.SearchIndex.load(spark, str(tmp_path)), create_items_df(spark, items)
    )
    assert_same_rows(results, reference_search(rows, items))


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_index_or_queries_return_no_rows(spark, rows, items):
    index = search.build_index(documents(spark, rows))
    assert search.search(index, create_items_df(spark, items)).count() == 0


def test_sample_corpus_results_match_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_corpus(sample_dir)]
    items = [
        (row["item_id"], row["text"]) for row in read_corpus(sample_dir, "benchmark")
    ]
    assert_same_rows(
        queries.retrieve_top_documents(spark, sample_dir), reference_search(rows, items)
    )
