"""Block-compressed posting lists, written by one task and read by another.

A block holds up to ``BLOCK_POSTINGS`` postings for one term: delta-encoded document numbers and
term frequencies, stored as varints. Its header records the last document, the size in bytes and
the maximum impact score, so a search can skip the block without decompressing it.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from evenkeel.llm.records import VARINT, RecordLayout, decode_varints, encode_varints
from evenkeel.llm.words import Words, counts_to_offsets, expand_runs, run_start_mask

BLOCK_POSTINGS = 64
# Sentinel term for the row that lists a shard's documents. It never occurs in a text.
DOCUMENT_LIST_TERM = ""
SCHEMA = (
    "term string, df int, last binary, peak binary, size binary, blocks binary, "
    "doc_ids array<bigint>, norms array<bigint>"
)

_BLOCK_HEADER_LAYOUT = RecordLayout(last=VARINT, peak="int32", size=VARINT)
_DOCUMENT_COLUMNS = ("doc_ids", "norms")


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order.

    Attributes:
        k1_tenths: the term frequency saturation parameter k1, in tenths.
        b_percent: the length normalization parameter b, in percent.
    """

    k1_tenths: int = 8
    b_percent: int = 75

    def norms(self, lengths: np.ndarray, num_docs: int, total_terms: int) -> np.ndarray:
        """Return each document's length norm in thousandths.

        Uses Python integers because the intermediate product may exceed 64 bits.
        """
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * num_docs) // max(total_terms, 1)
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def impact_scores(frequencies: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Return each posting's score contribution per unit of term weight, in millionths."""
    return 1_000_000_000 * frequencies // (1000 * frequencies + norms)


def build_postings(
    words: Words, doc_ids: pa.Array, norms: np.ndarray
) -> pa.RecordBatch:
    """Build the index rows for one shard: one row per term, plus the document list row."""
    terms = words.strings().dictionary_encode()
    keys = (
        terms.indices.to_numpy().astype(np.int64) * len(doc_ids)
        + expand_runs(words.counts)[0]
    )
    keys, frequencies = np.unique(keys, return_counts=True)
    term_idx, doc_idx = np.divmod(keys, len(doc_ids))
    doc_freqs = np.bincount(term_idx)
    positions = expand_runs(doc_freqs)[1]

    gaps = np.where(positions == 0, doc_idx, np.diff(doc_idx, prepend=0))
    data, offsets = encode_varints(np.stack([gaps, frequencies], axis=1).ravel())
    block_starts = np.flatnonzero(positions % BLOCK_POSTINGS == 0)
    block_bounds = np.append(block_starts, len(doc_idx))
    headers = _BLOCK_HEADER_LAYOUT.pack(
        term_idx[block_starts],
        last=doc_idx[block_bounds[1:] - 1],
        peak=np.maximum.reduceat(
            impact_scores(frequencies, norms[doc_idx]), block_starts
        ),
        size=np.diff(offsets[2 * block_bounds]),
    )
    buffers = [
        None,
        pa.py_buffer(offsets[2 * counts_to_offsets(doc_freqs)].astype(np.int32)),
        pa.py_buffer(data),
    ]
    term_rows = pa.table(
        {
            "term": terms.dictionary,
            "df": doc_freqs.astype(np.int32),
            **{name: headers[name] for name in _BLOCK_HEADER_LAYOUT.fields},
            "blocks": pa.Array.from_buffers(pa.binary(), len(doc_freqs), buffers),
        }
    )
    doc_arrays = (
        pa.ListArray.from_arrays([0, len(norms)], column) for column in (doc_ids, norms)
    )
    doc_list_row = pa.table(
        {"term": [DOCUMENT_LIST_TERM], **dict(zip(_DOCUMENT_COLUMNS, doc_arrays))}
    )
    rows = pa.concat_tables([term_rows, doc_list_row], promote_options="default")
    return rows.combine_chunks().to_batches()[0]


class PostingLists:
    """A subset of one shard's posting lists, indexed in row order.

    A posting is identified by a composite key (a "cell"): ``list_idx * documents + doc_idx``.

    Attributes:
        peaks: the maximum impact score in each block.
        bounds: the maximum impact score in each posting list.
        blocks_read: the number of blocks decompressed so far.
    """

    def __init__(self, rows: pa.Table):
        doc_list_row = rows.filter(rows["df"].is_null())
        self.doc_ids, norms = (
            doc_list_row[name][0].values for name in _DOCUMENT_COLUMNS
        )
        self.documents = len(norms)
        self._norms = norms.to_numpy()

        term_rows = rows.filter(rows["df"].is_valid())
        self.terms = term_rows["term"].combine_chunks()
        self._owners, positions = expand_runs(
            _BLOCK_HEADER_LAYOUT.per_row(term_rows, "peak")
        )
        key_offsets = self._owners * self.documents
        self._last_cells = key_offsets + _BLOCK_HEADER_LAYOUT.unpack(term_rows, "last")
        self._bases = np.where(
            positions == 0, key_offsets, np.roll(self._last_cells, 1)
        )
        self._offsets = counts_to_offsets(
            _BLOCK_HEADER_LAYOUT.unpack(term_rows, "size")
        )
        self._data = np.frombuffer(b"".join(term_rows["blocks"].to_pylist()), np.uint8)
        self.peaks = _BLOCK_HEADER_LAYOUT.unpack(term_rows, "peak").astype(np.int64)
        self.bounds = np.maximum.reduceat(self.peaks, np.flatnonzero(positions == 0))
        self.blocks_read = 0

    def blocks_between(self, list_idx: np.ndarray, low: int, high: int) -> np.ndarray:
        """Return the blocks of the given lists that may contain documents in ``[low, high)``.

        ``list_idx`` must be distinct and sorted.
        """
        first = np.searchsorted(self._last_cells, list_idx * self.documents + low)
        last = np.searchsorted(self._last_cells, list_idx * self.documents + high - 1)
        end = np.minimum(last + 1, np.searchsorted(self._owners, list_idx, "right"))
        run_idx, positions = expand_runs(end - first)
        return first[run_idx] + positions

    def block_of(
        self, list_idx: np.ndarray, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's candidate block and its maximum impact, using only the headers.

        The impact is zero if the document is past the end of the posting list.
        """
        blocks = np.searchsorted(self._last_cells, list_idx * self.documents + doc_idx)
        in_list = (blocks < len(self.peaks)) & (
            self._owners.take(blocks, mode="clip") == list_idx
        )
        return blocks, self.peaks.take(blocks, mode="clip") * in_list

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decompress distinct, sorted blocks into sorted posting keys and their impact scores."""
        self.blocks_read += len(blocks)
        run_idx, positions = expand_runs(
            self._offsets[blocks + 1] - self._offsets[blocks]
        )
        data = self._data[self._offsets[blocks][run_idx] + positions]
        gaps, frequencies = decode_varints(data).reshape(-1, 2).T
        run_idx = run_idx[data < 128][::2]
        gap_sums = np.cumsum(gaps)
        keys = (
            gap_sums
            + (self._bases[blocks] - (gap_sums - gaps)[run_start_mask(run_idx)])[
                run_idx
            ]
        )
        return keys, impact_scores(frequencies, self._norms[keys % self.documents])
