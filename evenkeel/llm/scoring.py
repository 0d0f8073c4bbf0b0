"""Document scoring with a distributed n-gram language model whose size scales with the corpus.

No single machine holds the full model. Documents are stored in blocks of a few megabytes. Each
block shuffles its distinct n-grams and local counts to the partitions that aggregate them, and
receives the global counts in the same order. It then compiles only the part of the backoff
automaton that its texts can reach and scores them with it. N-grams are identified by 64-bit hashes
and are never pruned.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
)

from evenkeel.llm.automaton import BackoffAutomaton, NGramCounts, Smoothing
from evenkeel.llm.records import VARINT, RecordLayout
from evenkeel.llm.tasks import Parts, repartition_and_group, map_text_slices, settle
from evenkeel.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    counts_to_offsets,
    hash_to_bucket,
    expand_runs,
    hash_windows,
    sum_runs,
)

NGRAM_ORDER = 3
BLOCK_BYTES = 2 << 20
# Bytes of input text per n-gram aggregation task.
PART_BYTES = 12 << 20

_EOS_HASH = GOLDEN_RATIO_64
_REQUEST_LAYOUT = RecordLayout(gram="uint64", count=VARINT)
_REPLY_LAYOUT = RecordLayout(count=VARINT)
_BLOCKS_SCHEMA = (
    "doc_id array<bigint>, training array<boolean>, length array<bigint>, text binary"
)
_SCORES_SCHEMA = (
    "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, "
    "unigram_score double, score double"
)
# Multi-megabyte rows need small Parquet row groups and a size check after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "compression": "none",
}


def _pack_block(texts: list[bytes], batch: pa.RecordBatch) -> pa.RecordBatch:
    offsets = pa.array([0, len(texts)], pa.int32())
    lengths = pa.array(map(len, texts), pa.int64())
    columns = {
        "doc_id": batch["doc_id"],
        "training": batch["training"],
        "length": lengths,
    }
    compressed = pa.compress(b"".join(texts).lower(), "zstd", asbytes=True)
    return pa.record_batch(
        {
            **{
                name: pa.ListArray.from_arrays(offsets, v)
                for name, v in columns.items()
            },
            "text": [compressed],
        }
    )


@dataclass(frozen=True)
class _Stream:
    """The token stream of a block: a leading EOS token, then each text's words followed by EOS.

    Attributes:
        bounds: the index of each text's first token, followed by the total token count.
        reach: the length of the longest n-gram that ends at each token and stays within its text,
            including the preceding EOS.
        counted: whether each token contributes to the training counts.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    reach: np.ndarray
    counted: np.ndarray

    @classmethod
    def of(cls, block: dict) -> "_Stream":
        offsets = counts_to_offsets(block["length"]).tolist()
        data = pa.decompress(block["text"], offsets[-1], "zstd", asbytes=True)
        words = Words.spaced([data[start:end] for start, end in pairwise(offsets)])
        doc_idx, positions = expand_runs(words.counts + 1)
        return cls(
            tokens=np.insert(words.hashes(), words.bounds, _EOS_HASH),
            bounds=counts_to_offsets(words.counts + 1) + 1,
            reach=np.r_[1, positions + 2],
            counted=np.r_[False, np.array(block["training"], bool)[doc_idx]],
        )

    def grams(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, and each occurrence's end and hash index."""
        ends = np.flatnonzero(self.reach >= length)
        hashes = hash_windows(self.tokens, length)[ends - (length - 1)]
        distinct, inverse = np.unique(hashes, return_inverse=True)
        return distinct, ends, inverse


def _count_ngrams(blocks: DataFrame, length: int, parts: Parts) -> DataFrame:
    """Return the corpus-wide counts of each block's n-grams, with one row per block and partition.

    One row of each partition also carries that partition's ``tokens`` and ``types`` totals.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            stream = _Stream.of(block)
            distinct, ends, inverse = stream.grams(length)
            counts = np.bincount(inverse[stream.counted[ends]], minlength=len(distinct))
            rows = _REQUEST_LAYOUT.pack(
                hash_to_bucket(distinct, parts.count), gram=distinct, count=counts
            )
            yield rows.append_column("block", pa.repeat(block["block"], len(rows)))

    def aggregate_counts(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("block")
        inverse = np.unique(_REQUEST_LAYOUT.unpack(rows, "gram"), return_inverse=True)[
            1
        ]
        totals = np.bincount(inverse, _REQUEST_LAYOUT.unpack(rows, "count")).astype(
            np.int64
        )
        block_ids = np.repeat(
            rows["block"].to_numpy(), _REQUEST_LAYOUT.per_row(rows, "gram")
        )
        replies = _REPLY_LAYOUT.pack(block_ids, count=totals[inverse])
        is_first = np.arange(len(replies)) == 0
        return pa.table(
            {
                "block": replies["part"],
                "part": rows["part"],
                "count": replies["count"],
                "tokens": is_first * totals.sum(),
                "types": is_first * np.count_nonzero(totals),
            }
        )

    requests = blocks.mapInArrow(
        build_requests, f"{_REQUEST_LAYOUT.schema}, block bigint"
    )
    replies = parts.group(requests).applyInArrow(
        aggregate_counts,
        "block bigint, part bigint, count binary, tokens bigint, types bigint",
    )
    return settle(replies, compression="zstd").withColumn("length", lit(length))


def _build_ngram_levels(
    stream: _Stream, replies: pa.Table, order: int
) -> tuple[list[NGramCounts], np.ndarray]:
    """Return a block's n-grams with their global counts, and its tokens as unigram indexes."""
    replies = replies.sort_by("part")
    levels = []
    token_ids = None
    lower_order_ids = None
    for length in range(1, order + 1):
        counts = _REPLY_LAYOUT.unpack(
            replies.filter(replies["length"].to_numpy() == length), "count"
        )
        distinct, ends, inverse = stream.grams(length)
        sample_ends = np.empty(len(distinct), np.int64)
        sample_ends[inverse] = ends
        if length == 1:
            token_ids = inverse
            levels.append(NGramCounts(counts, token_ids[sample_ends]))
        else:
            levels.append(
                NGramCounts(
                    counts,
                    token_ids[sample_ends],
                    lower_order_ids[sample_ends - 1],
                    lower_order_ids[sample_ends],
                )
            )
        lower_order_ids = np.zeros(len(token_ids), np.int64)
        lower_order_ids[ends] = inverse
    return levels, token_ids


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = NGRAM_ORDER,
    smoothing: Smoothing = Smoothing(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute each text's log10 probability under a model trained on the ``training`` documents.

    Tokens are the ASCII-lowercased words plus one EOS token, so an empty text has one token. Rows
    are not deduplicated before counting or scoring. A null ``training`` is treated as false.
    Out-of-vocabulary words share the probability mass of one extra word. If there are no training
    documents, all scores are zero.

    Returns:
        ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (the number of in-vocabulary tokens),
        ``train_tokens``, ``unigram_score`` (with add-one smoothing at the root) and ``score``.
    """
    if order < 1:
        raise ValueError("order must be at least 1.")
    rows = docs.select(
        col("doc_id").cast("bigint"),
        coalesce(training, lit(False)).alias("training"),
        "text",
    )
    packed = map_text_slices(rows, _pack_block, _BLOCKS_SCHEMA, block_bytes)
    blocks = settle(
        packed.withColumn("block", monotonically_increasing_id()),
        **_LARGE_ROW_WRITE_OPTIONS,
    )
    text_bytes = blocks.select(explode("length")).groupBy().sum().first()[0] or 0
    parts = Parts.for_load(docs.sparkSession, text_bytes, PART_BYTES)

    # The longest n-grams have the largest shuffle, so count them first, while disk usage is low.
    counts = [_count_ngrams(blocks, length, parts) for length in range(order, 0, -1)]
    train_tokens, vocab_size = (
        total or 0 for total in counts[-1].groupBy().sum("tokens", "types").first()
    )

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        stream = _Stream.of(block.to_pylist()[0])
        levels, token_ids = _build_ngram_levels(stream, replies, order)
        automaton = BackoffAutomaton.compile(
            levels, token_ids[0], train_tokens + vocab_size + 1, smoothing
        )
        return pa.table(
            {
                "doc_id": block["doc_id"][0].values,
                "training": block["training"][0].values,
                "n_tokens": np.diff(stream.bounds),
                "n_known": sum_runs(
                    np.sign(levels[0].counts)[token_ids], stream.bounds
                ),
                "unigram_score": sum_runs(
                    automaton.root_weights[token_ids], stream.bounds
                ),
                "score": sum_runs(automaton.walk(token_ids), stream.bounds),
            }
        )

    replies = reduce(DataFrame.unionByName, counts).select(
        "block", "length", "part", "count"
    )
    grouped_blocks, grouped_replies = (
        repartition_and_group(df, "block", parts.tasks) for df in (blocks, replies)
    )
    scores = grouped_blocks.cogroup(grouped_replies).applyInArrow(
        score_block, _SCORES_SCHEMA
    )
    return scores.withColumn("train_tokens", lit(train_tokens).cast("bigint"))
