"""Benchmark decontamination with word-level fuzzy matching.

An item with an edit budget of k is split into k + 1 pieces. By the pigeonhole principle, any match
contains at least one piece exactly. Pieces are looked up by hash, and only the range around a hit
is verified, using the bit-parallel edit distance of Myers (1999). No match within the budget is
missed. Matching ignores case, punctuation and spacing, and in scripts written without spaces each
character counts as a word.

Items generated from the same template share pieces, so a common phrase can hit thousands of them at
once. Hits are therefore processed in bounded batches, and ranges that contain too few of the item's
words are pruned before any edit distance is computed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, concat

from evenkeel.llm.tasks import (
    to_struct_lists,
    make_text_udf,
    settle,
    temp_column_name,
    utf8,
)
from evenkeel.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    hash_to_bucket,
    expand_runs,
    hash_spans,
    hash_windows,
    run_start_mask,
)

MAX_ERROR_RATE = 0.2
BLOCK_BYTES = 16 << 20
_FILTER_CELLS = 1 << 22
# Number of hits, or words around hits, held in memory at once.
_BATCH = 1 << 18
_MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, distance: int, start: bigint, end: bigint>>"
)


def _hash_words(words: Words) -> np.ndarray:
    """Hash each word, normalizing ß to ss so that uppercased text still matches."""
    return hash_spans(words.data.replace("ß".encode(), b"ss"), words.starts, words.ends)


def _batch_ranges(sizes: np.ndarray) -> Iterator[slice]:
    """Split rows into consecutive slices, each smaller than ``_BATCH`` excluding its first row."""
    starts = np.flatnonzero(run_start_mask(np.cumsum(sizes) // _BATCH)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def _item_word_keys(items: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a composite key for each (item, word) pair."""
    return hashes + items.astype(np.uint64) * GOLDEN_RATIO_64


def best_match(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the pattern's minimum edit distance to any substring, and the earliest end offset.

    One column of the distance matrix is stored as two bit vectors, the positive and negative
    vertical deltas (``vp`` and ``vn``). Each text symbol updates them with a few bitwise operations,
    via the horizontal deltas (``hp`` and ``hn``).
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(diag_zero | vp), vp & diag_zero
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        hp, hn = hp << 1, hn << 1
        vp = (hn | ~(diag_zero | hp)) & full_mask
        vn = hp & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


@dataclass(frozen=True)
class _PieceIndex:
    """Index of all pieces of one length, sorted by hash, with each piece's item and word offset."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    offsets: np.ndarray

    def hits(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the piece indices and word positions of exact matches, in batches."""
        prefilter = np.zeros(_FILTER_CELLS, bool)
        prefilter[hash_to_bucket(self.hashes, _FILTER_CELLS)] = True
        window_hashes = hash_windows(hashes, self.length)
        positions = np.flatnonzero(
            prefilter[hash_to_bucket(window_hashes, _FILTER_CELLS)]
        )
        first_piece = np.searchsorted(self.hashes, window_hashes[positions])
        hit_counts = (
            np.searchsorted(self.hashes, window_hashes[positions], "right")
            - first_piece
        )
        for batch in _batch_ranges(hit_counts):
            hit_idx, offset = expand_runs(hit_counts[batch])
            yield first_piece[batch][hit_idx] + offset, positions[batch][hit_idx]


@dataclass(frozen=True)
class ItemIndex:
    """Search index of benchmark items, holding their word hashes, edit budgets and pieces.

    Attributes:
        vocabulary: sorted keys of all distinct (item, word) pairs.
    """

    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    budgets: np.ndarray
    pieces: list[_PieceIndex]
    vocabulary: np.ndarray

    @classmethod
    def of(
        cls, item_ids: pa.Array, texts: list[bytes], error_rate: float
    ) -> "ItemIndex":
        words = Words.folded(texts)
        hashes, lengths = _hash_words(words), words.counts
        budgets = np.floor(lengths * error_rate + 1e-9).astype(np.int64)
        items, piece_idx = expand_runs(np.where(lengths > 0, budgets + 1, 0))
        starts, ends = (
            i * lengths[items] // (budgets[items] + 1)
            for i in (piece_idx, piece_idx + 1)
        )
        pieces = []
        for length in np.unique(ends - starts).tolist():
            group = np.flatnonzero(ends - starts == length)
            keys = hash_windows(hashes, length)[
                words.bounds[items[group]] + starts[group]
            ]
            order = np.argsort(keys)
            pieces.append(
                _PieceIndex(
                    length, keys[order], items[group][order], starts[group][order]
                )
            )
        vocabulary = np.unique(_item_word_keys(expand_runs(lengths)[0], hashes))
        return cls(item_ids, hashes, words.bounds, budgets, pieces, vocabulary)

    def _surroundings(self, words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (text, item, low, high) ranges that bound any match containing a hit."""
        for piece_index in self.pieces:
            for piece, position in piece_index.hits(hashes):
                text = np.searchsorted(words.bounds, position, "right") - 1
                item = piece_index.items[piece]
                item_start = position - piece_index.offsets[piece]
                length = self.bounds[item + 1] - self.bounds[item]
                low = np.maximum(item_start - self.budgets[item], words.bounds[text])
                high = np.minimum(
                    item_start + length + self.budgets[item], words.bounds[text + 1]
                )
                ranges = np.stack([text, item, low, high])[
                    :, np.lexsort((high, low, item))
                ]
                unique_ranges = ranges[:, run_start_mask(*ranges)]
                for batch in _batch_ranges(unique_ranges[3] - unique_ranges[2]):
                    yield unique_ranges[:, batch]

    def _has_enough_words(self, ranges: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Check that each range has enough of its item's words; an edit removes at most one."""
        _, item, low, high = ranges
        range_idx, offset = expand_runs(high - low)
        keys = _item_word_keys(item[range_idx], hashes[low[range_idx] + offset])
        in_item = (
            self.vocabulary.take(np.searchsorted(self.vocabulary, keys), mode="clip")
            == keys
        )
        min_words = self.bounds[item + 1] - self.bounds[item] - self.budgets[item]
        return np.bincount(range_idx[in_item], minlength=len(item)) >= min_words

    def _candidates(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the (text, item, low, high) word ranges to verify, merging overlapping ranges."""
        candidates = [np.empty((4, 0), np.int64)]
        for ranges in self._surroundings(words, hashes):
            candidates.append(ranges[:, self._has_enough_words(ranges, hashes)])
        current = None
        for text, item, low, high in np.unique(
            np.hstack(candidates), axis=1
        ).T.tolist():
            if current and current[:2] == (text, item) and low <= current[3]:
                current = text, item, current[2], max(high, current[3])
                continue
            if current:
                yield current
            current = text, item, low, high
        if current:
            yield current

    def matches(self, texts: list[bytes]) -> pa.Array:
        """Return, per text, each item's closest match within its budget; the earliest wins ties."""
        words = Words.folded(texts)
        hashes, best = _hash_words(words), {}
        for text, item, low, high in self._candidates(words, hashes):
            pattern = self.words[self.bounds[item] : self.bounds[item + 1]].tolist()
            window = hashes[low:high].tolist()
            distance, end = best_match(pattern, window)
            if distance < best.get((text, item), [self.budgets[item] + 1])[0]:
                length = best_match(pattern[::-1], window[:end][::-1])[1]
                best[text, item] = distance, low + end - length, low + end - 1
        rows = np.array(
            [(*pair, *match) for pair, match in best.items()], np.int64
        ).reshape(-1, 5)
        text, item, distance, first_word, last_word = rows.T.copy()
        start, end = words.char_spans(text, first_word, last_word)
        return to_struct_lists(
            np.searchsorted(text, np.arange(len(texts) + 1)),
            item_id=self.item_ids.take(item),
            distance=distance,
            start=start,
            end=end,
        )


def _build_indexes(
    items: DataFrame, error_rate: float, block_bytes: int
) -> Iterator[ItemIndex]:
    """Yield indexes of at most ``block_bytes`` of text each. A larger item gets its own index."""
    distinct_items = items.select(
        col("item_id").cast("bigint"), utf8().alias("text")
    ).distinct()
    texts, item_ids, size = [], [], 0
    for item_id, text in distinct_items.toLocalIterator():
        if texts and size + len(text) > block_bytes:
            yield ItemIndex.of(pa.array(item_ids, pa.int64()), texts, error_rate)
            texts, item_ids, size = [], [], 0
        texts.append(bytes(text))
        item_ids.append(item_id)
        size += len(text) + 1
    yield ItemIndex.of(pa.array(item_ids, pa.int64()), texts, error_rate)


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = MAX_ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
    column: str = "matches",
) -> DataFrame:
    """Add or replace ``column`` with a sorted array of the benchmark items found in each text.

    Each match has ``item_id``, the edit ``distance`` in words, and ``start`` and ``end`` in code
    points. Results depend only on the row's text. Items without words never match, and duplicate
    items count once. Documents are not shuffled, and empty input gives empty output.

    Args:
        items: benchmark items, with ``item_id`` and ``text`` columns.
        error_rate: the fraction of an item's words that may be inserted, deleted or substituted.
        block_bytes: the maximum size of item text sent to the tasks at once. A larger benchmark
            requires one pass over the documents per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1.")
    temp_col = temp_column_name(docs)
    marked_df = None
    for index in _build_indexes(items, error_rate, block_bytes):
        matches = make_text_udf(index.matches, _MATCHES_SCHEMA)("text")
        if marked_df is None:
            marked_df = docs.withColumn(temp_col, matches)
        else:
            marked_df = settle(marked_df).withColumn(
                temp_col, concat(temp_col, matches)
            )
    return marked_df.withColumn(column, array_sort(temp_col)).drop(temp_col)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = MAX_ERROR_RATE
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the rest unchanged."""
    matches_col = f"{temp_column_name(docs)}_matches"
    marked_df = mark_contamination(docs, items, error_rate, column=matches_col)
    return marked_df.filter(F.size(matches_col) == 0).drop(matches_col)
