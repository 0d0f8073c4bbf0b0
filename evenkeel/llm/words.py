"""Vectorized word tokenization and hashing for batches of texts, for use on executors."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Translation tables that map each byte to 1 if it can be part of a word, else 0.
_NON_SPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHA_TABLE = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))
_ALNUM_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Flattened [start, end) code point ranges for punctuation (Latin-1, general, CJK and full-width)
# and for scripts written without spaces (Thai to Myanmar, Khmer, kana and CJK ideographs).
_PUNCTUATION_RANGES = [
    0x80,
    0xC0,
    0x2000,
    0x2080,
    0x3000,
    0x3040,
    0xFF00,
    0xFF10,
    0xFF1A,
    0xFF21,
]
_UNSPACED_SCRIPT_RANGES = [
    *[0x0E00, 0x10A0, 0x1780, 0x1800, 0x3040, 0x3100],
    *[0x3400, 0xA000, 0xF900, 0xFB00, 0x20000, 0x40000],
]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket in ``[0, num_buckets)``, preserving hash order."""
    return (((hashes >> np.uint64(32)) * np.uint64(num_buckets)) >> np.uint64(32)).view(
        np.int64
    )


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        run_indices,
        np.arange(len(run_indices)) - counts_to_offsets(counts)[run_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each run of rows delimited by ``offsets``. Empty runs sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span. ``data`` needs 8 bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = (ends - starts).astype(np.int64, copy=False)
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        chunk_counts = (lengths[long_spans] - 1) >> 3
        span_idx, chunk_idx = expand_runs(chunk_counts)
        span_idx = long_spans[span_idx]
        offset = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[starts[span_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
        )
        salted = mix64(chunks + offset.view(np.uint64) * GOLDEN_RATIO_64)
        hashes[long_spans] += np.add.reduceat(
            salted, counts_to_offsets(chunk_counts)[:-1]
        )
    return mix64(hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive hashes, in order of start position."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    windows = hashes[:num_windows].copy()
    for shift in range(1, window_size):
        windows *= GOLDEN_RATIO_64
        windows += hashes[shift : shift + num_windows]
    return mix64(windows)


def _join(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Concatenate space-prefixed texts with trailing padding; return the buffer and text offsets."""
    return (
        b" ".join([b"", *texts, b" " * 8]),
        counts_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def _decode_non_ascii(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte offset, UTF-8 width and code point of each non-ASCII character."""
    offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[offsets] >= 0xE0) + (data[offsets] >= 0xF0)
    code_points = data[offsets] & 0x7F >> widths
    for i in range(1, 4):
        code_points = np.where(
            i < widths, code_points << 6 | data[offsets + i] & 0x3F, code_points
        )
    return offsets, widths, code_points


def _in_ranges(code_points: np.ndarray, ranges: Sequence[int]) -> np.ndarray:
    return np.searchsorted(ranges, code_points, "right") % 2 == 1


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as spans of a single byte buffer.

    Attributes:
        origins: the start offset of each text in ``data``.
        bounds: the index of each text's first word, followed by the total word count.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def _where(
        cls,
        word_mask: np.ndarray,
        data: bytes,
        text_offsets: np.ndarray,
        split_offsets: Sequence[int] = (),
    ) -> "Words":
        edges = np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1
        if len(split_offsets):
            edges = np.sort(np.r_[edges, split_offsets, split_offsets])
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def spaced(cls, texts: Sequence[bytes]) -> "Words":
        """Split on ASCII whitespace, without normalization."""
        data, text_offsets = _join(texts)
        return cls._where(
            np.frombuffer(data.translate(_NON_SPACE_TABLE), bool), data, text_offsets
        )

    @classmethod
    def folded(cls, texts: Sequence[bytes], digits: bool = True) -> "Words":
        """Split into lowercased runs of letters and, optionally, digits.

        Character positions are preserved. In scripts written without spaces, each character is a word.
        """
        lowercased = pc.utf8_lower(
            pa.array(texts, pa.large_binary()).view(pa.large_string())
        )
        data, text_offsets = _join(lowercased.view(pa.large_binary()).to_pylist())
        word_mask = np.frombuffer(
            data.translate(_ALNUM_TABLE if digits else _ALPHA_TABLE), bool
        ).copy()
        char_offsets, widths, code_points = _decode_non_ascii(
            np.frombuffer(data, np.uint8)
        )
        is_punct = _in_ranges(code_points, _PUNCTUATION_RANGES)
        is_unspaced = _in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)
        punct_idx, byte_idx = expand_runs(widths[is_punct])
        word_mask[char_offsets[is_punct][punct_idx] + byte_idx] = False
        splits = np.union1d(
            char_offsets[is_unspaced], (char_offsets + widths)[is_unspaced]
        )
        return cls._where(
            word_mask,
            data,
            text_offsets,
            splits[word_mask[splits - 1] & word_mask[splits]],
        )

    @classmethod
    def terms(cls, texts: Sequence[bytes]) -> "Words":
        """Split into runs of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
        data, text_offsets = _join(texts)
        word_mask = np.frombuffer(data.translate(_ALNUM_TABLE), bool)
        return cls._where(word_mask, data.lower(), text_offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        edges = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(self.data)]
        with_separators = pa.Array.from_buffers(pa.string(), len(edges) - 1, buffers)
        return with_separators.take(np.arange(0, len(with_separators), 2))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def char_spans(
        self, text_indices: np.ndarray, first_words: np.ndarray, last_words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word ranges within their texts, in code points."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) >> 6 == 2
        )
        text_start, start, end = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in (
                self.origins[text_indices],
                self.starts[first_words],
                self.ends[last_words],
            )
        )
        return start - text_start, end - text_start
