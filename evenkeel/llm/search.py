"""Exact BM25 search using Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., 2011).

The index is a table with one compressed posting list per shard and term. A search fetches the lists
for its terms and assigns each task a few shards and a block of queries. Within a task, each query's
lists are sorted by score upper bound. Lists whose combined bounds cannot reach the current k-th
best score are non-essential, and only the essential lists generate candidates. A candidate is
pruned as soon as the block maxima of the non-essential lists show it cannot reach that score, so
most of their blocks are never decompressed. Spark then merges the top-k results of all tasks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from evenkeel import filesystem
from evenkeel.llm.postings import (
    DOCUMENT_LIST_TERM,
    SCHEMA,
    Bm25,
    PostingLists,
    build_postings,
)
from evenkeel.llm.tasks import (
    repartition_and_group,
    map_text_slices,
    make_text_udf,
    settle,
)
from evenkeel.llm.words import Words, counts_to_offsets, expand_runs, run_start_mask
from evenkeel.operators.reshape import top_n_per_group
from evenkeel.operators.skew import lookup_join
from evenkeel.workspace import create_small_dataframe, store

SHARD_BYTES = 8 << 20
# Each task searches this many shards sequentially, so later shards start with a high threshold.
SHARDS_PER_TASK = 8
# Queries are hash-partitioned into blocks of roughly this many terms.
BLOCK_TERMS = 100_000

# Maximum number of (query, document) and (query term, document) pairs scored at once.
_WINDOW_CELLS = 1 << 20
_WINDOW_POSTINGS = 1 << 24
_INITIAL_WINDOW_SIZE = 64


@dataclass(frozen=True)
class SearchIndex:
    """Posting lists keyed by ``shard`` and ``term``, plus the count of documents with any terms."""

    lists: DataFrame
    documents: int
    shards: int

    def save(self, directory: str) -> None:
        store(self.lists, f"{directory}/lists", compression="zstd")
        sizes = [self.documents, self.shards]
        filesystem.write_json(self.lists.sparkSession, f"{directory}/sizes.json", sizes)

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> "SearchIndex":
        postings = spark.read.parquet(filesystem.escape_glob(f"{directory}/lists"))
        return cls(postings, *filesystem.read_json(spark, f"{directory}/sizes.json"))


def build_index(
    docs: DataFrame, bm25: Bm25 = Bm25(), shard_bytes: int = SHARD_BYTES
) -> SearchIndex:
    """Build an inverted index over the full text of each document, in two scans with no shuffle.

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    row is one document, including duplicates. Documents without terms are not counted or returned.
    """
    doc_length = make_text_udf(lambda texts: Words.terms(texts).counts, "bigint")(
        "text"
    )
    totals = docs.select(doc_length.alias("n")).agg(count_if(col("n") > 0), F.sum("n"))
    num_docs, num_terms = (total or 0 for total in totals.first())

    def build_shard(texts: list[bytes], batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.terms(texts)
        lists = build_postings(
            words, batch["doc_id"], bm25.norms(words.counts, num_docs, num_terms)
        )
        return lists.append_column("shard", pa.repeat(batch["row"][0], len(lists)))

    # A shard's ID is the ID of its first row. Materializing the index keeps these IDs stable.
    row_id = monotonically_increasing_id().alias("row")
    numbered_docs = docs.select(col("doc_id").cast("bigint"), "text", row_id)
    postings = map_text_slices(
        numbered_docs, build_shard, f"{SCHEMA}, shard bigint", shard_bytes
    )
    postings = settle(postings, compression="zstd")
    return SearchIndex(postings, num_docs, postings.filter(isnull("df")).count())


class MaxScore:
    """Tracks the running top-k documents for a batch of queries that are evaluated together.

    Args:
        entries: one row per query term, with a zero-based ``query``, a ``term`` and its ``weight``.
    """

    def __init__(self, entries: pa.Table, k: int):
        self._entries, self._k = entries, k
        self._queries = pc.max(entries["query"]).as_py() + 1
        # Minimum score needed to enter the top k. Inclusive, since ties are broken by document ID.
        self._thresholds = np.ones(self._queries, np.int64)
        self._seen = 0
        self.best = pa.table(
            dict.fromkeys(["query", "doc_id", "score"], np.empty(0, np.int64))
        )

    def search(self, shard: PostingLists) -> None:
        """Scan a shard in document windows, starting small so that thresholds rise early."""
        list_ids = pc.index_in(self._entries["term"], shard.terms)
        matched = self._entries.append_column(
            "list", list_ids.cast(pa.int64())
        ).drop_null()
        query, lists, weight = (
            matched[name].to_numpy() for name in ("query", "list", "weight")
        )
        order = np.lexsort((weight * shard.bounds[lists], query))
        query = query[order]
        lists = lists[order]
        weight = weight[order]
        starts = np.searchsorted(query, np.arange(self._queries))
        sums = counts_to_offsets(weight * shard.bounds[lists])
        plan = _ShardQueryPlan(
            shard, query, lists, weight, starts, sums[:-1] - sums[starts[query]]
        )

        max_window = (
            min(_WINDOW_CELLS // self._queries, _WINDOW_POSTINGS // (len(query) + 1))
            + 1
        )
        low = 0
        while low < shard.documents and len(query):
            high = min(
                low + min(max(self._seen, _INITIAL_WINDOW_SIZE), max_window),
                shard.documents,
            )
            self._admit(shard, *plan.winners(self._thresholds, low, high))
            self._seen, low = self._seen + high - low, high

    def _admit(
        self,
        shard: PostingLists,
        queries: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        hits = pa.table(
            {"query": queries, "doc_id": shard.doc_ids.take(docs), "score": scores}
        )
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables([self.best, hits]).combine_chunks().sort_by(sort_keys)
        query, rank = expand_runs(np.bincount(ranked["query"].to_numpy()))
        is_kth = rank == self._k - 1
        self._thresholds[query[is_kth]] = ranked["score"].to_numpy()[is_kth]
        self.best = ranked.filter(rank < self._k)


@dataclass(frozen=True)
class _ShardQueryPlan:
    """The posting lists of all queries in one shard, sorted by query and ascending upper bound.

    Attributes:
        firsts: index of each query's first entry.
        lesser: for each entry, the sum of the upper bounds of the same query's preceding entries.
    """

    shard: PostingLists
    query: np.ndarray
    lists: np.ndarray
    weight: np.ndarray
    firsts: np.ndarray
    lesser: np.ndarray

    def _candidates(self, essential: np.ndarray, low: int, high: int) -> np.ndarray:
        """Score each (query, document) pair in a window using only the essential lists."""
        shard, lists = self.shard, self.lists[essential]
        keys, impacts = shard.read(shard.blocks_between(np.unique(lists), low, high))
        start, end = (
            np.searchsorted(keys, lists * shard.documents + doc) for doc in (low, high)
        )
        scores = np.zeros((len(self.firsts), high - low), np.int64)
        split_points = np.flatnonzero(
            run_start_mask(np.cumsum(end - start) // _WINDOW_CELLS)
        )[1:]
        for batch in np.split(np.arange(len(essential)), split_points):
            run_idx, offset = expand_runs((end - start)[batch])
            entry = essential[batch][run_idx]
            posting = start[batch][run_idx] + offset
            flat_idx = (
                self.query[entry] * (high - low) + keys[posting] % shard.documents - low
            )
            np.add.at(
                scores.reshape(-1), flat_idx, self.weight[entry] * impacts[posting]
            )
        return scores

    def _gains(
        self, entry: np.ndarray, doc: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Return each entry's score contribution for its document, reading only ``blocks``."""
        keys, impacts = self.shard.read(np.unique(blocks))
        target = self.lists[entry] * self.shard.documents + doc
        idx = np.searchsorted(keys, target)
        return (
            self.weight[entry]
            * np.append(impacts, 0)[idx]
            * (np.append(keys, -1)[idx] == target)
        )

    def winners(self, thresholds: np.ndarray, low: int, high: int) -> np.ndarray:
        """Return query, document and exact score for hits in a window that meet their threshold."""
        cumulative_bound = self.lesser + self.weight * self.shard.bounds[self.lists]
        is_essential = cumulative_bound >= thresholds[self.query]
        scores = self._candidates(np.flatnonzero(is_essential), low, high)

        # Each query's non-essential lists sort first and are probed in reverse order.
        pending = np.bincount(self.query[~is_essential], minlength=len(thresholds))
        pending_bound = np.where(
            pending > 0, cumulative_bound[self.firsts + pending - 1], 0
        )
        query, idx = np.nonzero(scores >= (thresholds - pending_bound)[:, None])
        candidates = np.stack([query, low + idx, scores[query, idx], pending[query]])
        finished = []
        while True:
            is_done = candidates[3] == 0
            finished.append(candidates[:3, is_done])
            if is_done.all():
                return np.hstack(finished)
            candidates = self._consult(candidates[:, ~is_done], thresholds)

    def _consult(self, candidates: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Probe each candidate's next non-essential list and prune those that cannot qualify."""
        query, doc, score, pending = candidates
        entry = self.firsts[query] + pending - 1
        min_gain = thresholds[query] - score - self.lesser[entry]
        blocks, block_max = self.shard.block_of(self.lists[entry], doc)
        viable = np.flatnonzero(self.weight[entry] * block_max >= min_gain)
        gains = self._gains(
            entry[viable], doc[viable], blocks[viable[block_max[viable] > 0]]
        )
        updated = candidates[:, viable]
        updated[2] += gains
        updated[3] -= 1
        return updated[:, gains >= min_gain[viable]]


def _count_query_terms(items: DataFrame) -> DataFrame:
    """Return the frequency (``times``) of each ``term`` in each item."""

    def tokenize(texts: list[bytes]) -> pa.Array:
        words = Words.terms(texts)
        return pa.ListArray.from_arrays(words.bounds.astype(np.int32), words.strings())

    distinct_items = items.select(col("item_id").cast("bigint"), "text").distinct()
    term = explode(make_text_udf(tokenize, "array<string>")("text")).alias("term")
    terms = distinct_items.select("item_id", term)
    return settle(terms.groupBy("item_id", "term").agg(count("*").alias("times")))


def search(
    index: SearchIndex,
    items: DataFrame,
    k: int = 10,
    shards_per_task: int = SHARDS_PER_TASK,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return each item's top ``k`` documents: ``item_id``, 1-based ``rank``, ``doc_id``, ``score``.

    Only positive scores are returned, so an item without terms or an empty index yields no rows.
    Ties are broken by ascending ``doc_id``, nulls last. Terms are weighted by their frequency in
    the item. Rows with the same ``item_id``, including null, form one item of their distinct texts.

    Args:
        items: queries with ``item_id`` and ``text``. Never collected to the driver, so any number
            of rows is supported.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_terms = _count_query_terms(items)
    doc_list_df = create_small_dataframe(
        items.sparkSession, [(DOCUMENT_LIST_TERM,)], "term string"
    )
    required_terms = settle(query_terms.select("term").union(doc_list_df).distinct())
    postings = settle(index.lists.join(required_terms, "term", "semi"))

    idf = log((2.0 * index.documents + 2) / (2 * F.sum("df") + 1))
    weights = postings.groupBy("term").agg(floor(1000 * idf).alias("w")).filter("w > 0")
    weight = (col("w") * col("times")).alias("weight")
    entries = (
        lookup_join(query_terms, weights, ["term"])
        .select("item_id", "term", weight)
        .filter("weight > 0")
    )

    def search_shards(shards: pa.Table, entries: pa.Table) -> pa.Table:
        ids = (
            entries["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        if not len(entries):
            return pa.table(
                dict.fromkeys(["item_id", "doc_id", "score"], ids.dictionary)
            )
        top_k = MaxScore(
            entries.select(["term", "weight"]).append_column("query", ids.indices), k
        )
        for shard_id in pc.unique(shards["shard"]):
            top_k.search(
                PostingLists(shards.filter(pc.equal(shards["shard"], shard_id)))
            )
        return top_k.best.set_column(
            0, "item_id", ids.dictionary.take(top_k.best["query"])
        )

    num_groups = math.ceil(index.shards / shards_per_task) or 1
    num_blocks = math.ceil(query_terms.count() / block_terms) or 1
    group = pmod(xxhash64("shard"), num_groups)
    block = pmod(xxhash64("item_id"), num_blocks)
    # Each task handles one (shard group, query block) pair.
    shard_task_ids = sequence(group * num_blocks, group * num_blocks + num_blocks - 1)
    item_task_ids = sequence(block, lit(num_groups * num_blocks - 1), lit(num_blocks))
    grouped_postings, grouped_entries = (
        repartition_and_group(
            df.withColumn("task", explode(tasks)), "task", num_groups * num_blocks
        )
        for df, tasks in ((postings, shard_task_ids), (entries, item_task_ids))
    )
    hits = grouped_postings.cogroup(grouped_entries).applyInArrow(
        search_shards, "item_id bigint, doc_id bigint, score bigint"
    )
    order_by = [desc("score"), asc_nulls_last("doc_id")]
    return top_n_per_group(hits, ["item_id"], order_by, k, "rank").select(
        "item_id", "rank", "doc_id", "score"
    )
