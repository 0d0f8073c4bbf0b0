"""Token alignment between two tokenizers, for distillation and vocabulary transfer.

Shared boundaries, the byte offsets where both an A token and a B token end, split a document into
groups. Two tokens are linked if their byte ranges overlap, and corpus-wide link counts show which
ids correspond to each other.

Tasks operate on Arrow columns throughout. Id lists are flattened along with their parent indices,
a per-document cumulative sum gives the token end offsets, and an Acero hash join on document and
end offset finds the shared boundaries. Tasks pre-aggregate link counts with ``Table.group_by``,
and Spark sums the partial counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import acero
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, shiftleft, shiftright

from evenkeel.llm.tasks import document_key, map_text_slices, settle, slice_batches
from evenkeel.llm.vocabularies import Vocabulary, encode_with_vocabularies
from evenkeel.operators.skew import lookup_join

# Each distinct word is encoded once per slice, so larger slices avoid more repeated work.
ENCODING_BYTES = 16 << 20
# Maximum number of id pairs to broadcast to every task, at 17 bytes each.
MAX_BROADCAST_PAIRS = 2_000_000

# Per-document output fields that ``align`` supports, with their Spark types.
FIELDS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "n_links": "bigint",
    "n_best": "bigint",
    "count_sum": "bigint",
    "groups": "array<struct<end: bigint, a: array<int>, b: array<int>>>",
    "notation": "string",
}
_WEIGHT_FIELDS = ("n_best", "count_sum")
_ALIGNMENT_SLICE_BYTES = 1 << 16
_PARTIAL_ROWS = 1 << 20


@dataclass(frozen=True)
class _Side:
    """Vocabulary metadata needed for alignment: the id type and each token's length in bytes."""

    id_type: pa.DataType
    widths: pa.Array

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "_Side":
        return cls(
            vocabulary.id_type, pc.binary_length(vocabulary.entries).cast(pa.int64())
        )

    @cached_property
    def labels(self) -> pa.Array:
        return pa.array(np.arange(len(self.widths))).cast(pa.string())

    def pack(self, ids: pa.ListArray) -> pa.Array:
        """Pack each id list into a binary value, which Spark transfers far faster than an array."""
        offsets = ids.offsets.to_numpy() * self.id_type.byte_width
        buffers = [None, pa.py_buffer(offsets), ids.values.buffers()[1]]
        return pa.Array.from_buffers(pa.binary(), len(ids), buffers)

    def unpack(self, packed: pa.Array) -> pa.ListArray:
        _, byte_offsets, data = pa.concat_arrays([packed.cast(pa.binary())]).buffers()
        offsets = (
            np.frombuffer(byte_offsets, np.int32, len(packed) + 1)
            // self.id_type.byte_width
        )
        ids = pa.Array.from_buffers(self.id_type, offsets[-1], [None, data])
        return pa.ListArray.from_arrays(offsets, ids)

    def tokens(self, ids: pa.ListArray) -> pa.RecordBatch:
        """Flatten id lists to one row per token: ``id``, ``doc``, ``end`` and ``key``.

        ``end`` is the byte offset within the document, and ``key`` packs ``doc`` and ``end`` into
        one ascending value.
        """
        flat_ids = pc.list_flatten(ids)
        doc = pc.list_parent_indices(ids)
        cumulative_bytes = pc.cumulative_sum(self.widths.take(flat_ids))
        end = pc.subtract(
            cumulative_bytes,
            _prepend_zero(cumulative_bytes).take(ids.offsets).take(doc),
        )
        return pa.record_batch(
            {"id": flat_ids, "doc": doc, "end": end, "key": _pack_pair(doc, end)}
        )


def _prepend_zero(end_offsets: pa.Array) -> pa.Array:
    return pa.concat_arrays([pa.array([0], end_offsets.type), end_offsets])


def _pack_pair(high: pa.Array, low: pa.Array) -> pa.Array:
    return pc.add(pc.multiply(high, 1 << 32), low)


class _SliceAlignment:
    """Token alignment for a slice of documents. Entries of ``FIELDS`` are computed on demand."""

    def __init__(self, batch: pa.RecordBatch, sides: Sequence[_Side]):
        self.rows, self._sides = batch, sides
        id_lists = [side.unpack(batch[name]) for name, side in zip("ab", sides)]
        self.n_a, self.n_b = (
            pc.list_value_length(ids).cast(pa.int64()) for ids in id_lists
        )
        self._a, self._b = (side.tokens(ids) for side, ids in zip(sides, id_lists))

    @cached_property
    def _cuts(self) -> dict[str, np.ndarray]:
        """Return, for each side, the indices of the tokens that end at a shared boundary."""

        def make_source(tokens: pa.RecordBatch, side: str) -> acero.Declaration:
            table = pa.table(
                {"key": tokens["key"], side: np.arange(len(tokens), dtype=np.int32)}
            )
            return acero.Declaration(
                "table_source", acero.TableSourceNodeOptions(table)
            )

        options = acero.HashJoinNodeOptions("inner", "key", "key", ["a"], ["b"])
        join = acero.Declaration(
            "hashjoin", options, [make_source(self._a, "a"), make_source(self._b, "b")]
        )
        joined = join.to_table(use_threads=False)
        return {side: np.sort(joined[side].to_numpy(), kind="stable") for side in "ab"}

    @cached_property
    def links(self) -> pa.Table:
        """Return the ``doc`` and ``pair`` of every link.

        Each token is linked to the token on the other side that contains its last byte. This finds
        every overlap, but would count those ending at a shared boundary twice, so B tokens that
        end at one are skipped.
        """
        a, b = self._a, self._b
        a_keys = a["key"].to_numpy()
        b_keys = b["key"].to_numpy()
        b_indices = np.searchsorted(b_keys, a_keys)
        has_unshared_end = np.ones(len(b), bool)
        has_unshared_end[b_indices[b_keys[b_indices] == a_keys]] = False
        remaining_b = b.select(["id", "doc", "key"]).filter(has_unshared_end)
        a_indices = np.searchsorted(a_keys, remaining_b["key"])
        pairs = _pack_pair(a["id"], b["id"].take(b_indices)), _pack_pair(
            a["id"].take(a_indices), remaining_b["id"]
        )
        return pa.table(
            {
                "doc": pa.concat_arrays([a["doc"], remaining_b["doc"]]),
                "pair": pa.concat_arrays(pairs),
            }
        )

    def _grouped(self, side: str, values: pa.Array) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            _prepend_zero(pa.array(self._cuts[side] + 1)), values
        )

    def _per_document(self, group_values: pa.Array) -> pa.ListArray:
        offsets = _prepend_zero(pc.cumulative_sum(self.n_groups))
        return pa.ListArray.from_arrays(offsets.cast(pa.int32()), group_values)

    @cached_property
    def n_groups(self) -> pa.Array:
        return pa.array(
            np.bincount(self._a["doc"].take(self._cuts["a"]), minlength=len(self.rows))
        )

    @property
    def n_links(self) -> pa.Array:
        return pc.subtract(pc.add(self.n_a, self.n_b), self.n_groups)

    @property
    def groups(self) -> pa.Array:
        a = self._grouped("a", self._a["id"].cast(pa.int32()))
        b = self._grouped("b", self._b["id"].cast(pa.int32()))
        end = pc.subtract(self._a["end"].take(self._cuts["a"]), 1)
        return self._per_document(
            pa.StructArray.from_arrays([end, a, b], ["end", "a", "b"])
        )

    @property
    def notation(self) -> pa.Array:
        a = pc.binary_join(
            self._grouped("a", self._sides[0].labels.take(self._a["id"])), ","
        )
        b = pc.binary_join(
            self._grouped("b", self._sides[1].labels.take(self._b["id"])), ","
        )
        return pc.binary_join(
            self._per_document(pc.binary_join_element_wise(a, b, "|")), ";"
        )

    def weights(self, lookup: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Sum ``_WEIGHT_FIELDS`` per document over the links found in the sorted ``lookup``."""
        pairs = self.links["pair"].combine_chunks().dictionary_encode()
        indices = np.searchsorted(lookup["pair"], pairs.dictionary)
        candidates = lookup.take(pa.array(indices, mask=indices == len(lookup)))
        is_match = pc.equal(candidates["pair"], pairs.dictionary).fill_null(False)
        link_weights = {
            name: pc.if_else(is_match, candidates[name], 0).take(pairs.indices)
            for name in _WEIGHT_FIELDS
        }
        by_document = pa.table({"doc": self.links["doc"], **link_weights}).group_by(
            "doc", False
        )
        sums = by_document.aggregate([(name, "sum") for name in _WEIGHT_FIELDS])
        totals = np.zeros((len(_WEIGHT_FIELDS), len(self.rows)), np.int64)
        totals[:, sums["doc"].to_numpy()] = [
            sums[f"{name}_sum"].to_numpy() for name in _WEIGHT_FIELDS
        ]
        return dict(zip(_WEIGHT_FIELDS, totals))


def _align_slices(
    batches: Iterator[pa.RecordBatch], sides: Sequence[_Side]
) -> Iterator[_SliceAlignment]:
    return (
        _SliceAlignment(batch, sides)
        for batch in slice_batches(batches, "a", _ALIGNMENT_SLICE_BYTES)
    )


@dataclass(frozen=True)
class TokenizedCorpus:
    """A materialized DataFrame of documents with their token ids in two vocabularies."""

    rows: DataFrame
    sides: tuple[_Side, _Side]


def tokenize(
    docs: DataFrame, vocab_a: Vocabulary, vocab_b: Vocabulary
) -> TokenizedCorpus:
    """Encode each full text with both vocabularies, using a prefix space and no special tokens.

    A text has no tokens if it is null or empty, or if either vocabulary cannot encode it
    losslessly. Duplicate rows are treated as separate documents, and no text is shuffled.
    """
    sides = _Side.of(vocab_a), _Side.of(vocab_b)

    def encode(texts: list[bytes], batch: pa.RecordBatch) -> pa.RecordBatch:
        packed = [
            side.pack(ids)
            for side, ids in zip(
                sides, encode_with_vocabularies(texts, vocab_a, vocab_b)
            )
        ]
        return pa.record_batch([batch["key"], *packed], ["key", "a", "b"])

    keyed_df = docs.select(document_key().alias("key"), "text")
    schema = f"key {keyed_df.schema['key'].dataType.simpleString()}, a binary, b binary"
    encoded_df = map_text_slices(keyed_df, encode, schema, ENCODING_BYTES)
    return TokenizedCorpus(settle(encoded_df, compression="zstd"), sides)


def count_links(corpus: TokenizedCorpus) -> DataFrame:
    """Count the ``links`` per ``a_id`` and ``b_id``; return no rows if the corpus has no tokens.

    ``is_best`` marks the pair with the most links for each B id, including ties.
    """
    sides = corpus.sides

    def merge_counts(partial_counts: list[pa.Table]) -> list[pa.RecordBatch]:
        by_pair = pa.concat_tables(partial_counts).group_by("pair", False)
        return by_pair.aggregate([("count_all", "sum")]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for alignment in _align_slices(batches, sides):
            partial_counts.append(
                alignment.links.group_by("pair", False).aggregate([([], "count_all")])
            )
            if sum(map(len, partial_counts)) >= _PARTIAL_ROWS:
                yield from merge_counts(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from merge_counts(partial_counts)

    partial_df = corpus.rows.drop("key").mapInArrow(
        count_partition, "pair bigint, count_all_sum bigint"
    )
    totals_df = partial_df.groupBy("pair").agg(F.sum("count_all_sum").alias("links"))
    pairs_df = totals_df.select(
        shiftright("pair", 32).cast("int").alias("a_id"),
        col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b_id"),
        "links",
    )
    # Each window partition is bounded by the size of vocabulary A.
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    return settle(pairs_df.withColumn("is_best", col("links") == max_links))


def _broadcast_count_threshold(pairs_df: DataFrame, limit: int) -> int:
    """Return a minimum count that selects at most ``limit`` pairs, or zero if all pairs fit."""
    histogram = sorted(
        pairs_df.groupBy(length(F.bin("count_sum"))).count().collect(), reverse=True
    )
    running_totals = accumulate(size for _, size in histogram)
    return next(
        (
            1 << bits
            for (bits, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        0,
    )


def _with_rare_weights(
    corpus: TokenizedCorpus, broadcast_pairs: pa.Array, rare_df: DataFrame
) -> DataFrame:
    """Add ``_WEIGHT_FIELDS`` to each document, summed over links not in ``broadcast_pairs``."""
    sides = corpus.sides

    def find_unmatched_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        padded_pairs = np.append(broadcast_pairs, -1)
        for alignment in _align_slices(batches, sides):
            pairs = alignment.links["pair"].to_numpy()
            links = alignment.links.filter(
                padded_pairs[np.searchsorted(padded_pairs[:-1], pairs)] != pairs
            )
            yield pa.record_batch(
                {
                    "key": alignment.rows["key"].take(links["doc"].combine_chunks()),
                    "pair": links["pair"].combine_chunks(),
                }
            )

    keys_df = corpus.rows.select("key")
    links_df = corpus.rows.mapInArrow(
        find_unmatched_links, f"key {keys_df.dtypes[0][1]}, pair bigint"
    )
    sums_df = (
        links_df.join(rare_df, "pair")
        .groupBy("key")
        .agg(*(F.sum(n).alias(n) for n in _WEIGHT_FIELDS))
    )
    # Duplicate rows share a key, so divide each key's totals by its row count.
    weights_df = sums_df.join(keys_df.groupBy("key").count(), "key").selectExpr(
        "key", *(f"{name} DIV count AS {name}" for name in _WEIGHT_FIELDS)
    )
    return lookup_join(corpus.rows, settle(weights_df), ["key"]).fillna(
        0, _WEIGHT_FIELDS
    )


def align(
    corpus: TokenizedCorpus,
    counts_df: DataFrame,
    fields: Sequence[str] = tuple(FIELDS),
    shared_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return ``doc_id`` and the requested ``FIELDS`` for each document.

    ``n_best`` counts the document's links whose pair is marked ``is_best``, and ``count_sum`` sums
    the pair counts of all its links; pairs missing from ``counts_df`` contribute zero. ``groups``
    holds each group's ids and its ``end`` byte offset in the text. ``notation`` formats the groups
    as ``a1,a2|b1;a3|b2,b3``. A document without tokens gets zeros and no groups.

    Args:
        counts_df: output of ``count_links``, for this corpus or another.
        shared_pairs: maximum number of most frequent pairs to broadcast to every task. Weights for
            other pairs come from a join, which gives the same result but shuffles the corpus once.
    """
    pairs_df = counts_df.select(
        (shiftleft(col("a_id").cast("bigint"), 32) + col("b_id")).alias("pair"),
        col("is_best").cast("tinyint").alias("n_best"),
        col("links").alias("count_sum"),
    )
    min_count = _broadcast_count_threshold(pairs_df, shared_pairs)
    frequent_pairs = (
        pairs_df.filter(col("count_sum") >= min_count).toArrow().sort_by("pair")
    )
    lookup = pa.record_batch(
        {name: frequent_pairs[name].combine_chunks() for name in pairs_df.columns}
    )
    docs_df, sides = corpus.rows, corpus.sides
    if min_count:
        docs_df = _with_rare_weights(
            corpus, lookup["pair"], pairs_df.filter(col("count_sum") < min_count)
        )

    def compute_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for alignment in _align_slices(batches, sides):
            weights = alignment.weights(lookup)
            if min_count:
                weights = {
                    name: partial + alignment.rows[name].to_numpy()
                    for name, partial in weights.items()
                }
            columns = {
                name: weights[name] if name in weights else getattr(alignment, name)
                for name in fields
            }
            yield pa.record_batch(
                {"doc_id": alignment.rows["key"].field("doc_id"), **columns}
            )

    schema = ", ".join(
        ["doc_id bigint", *(f"{name} {FIELDS[name]}" for name in fields)]
    )
    return docs_df.mapInArrow(compute_fields, schema)
