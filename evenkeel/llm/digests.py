"""Similarity digests based on statistically improbable features (Roussev, 2010).

Every 64-byte window gets an entropy score, and scores are ranked by their rarity in the corpus.
Each run of 64 windows votes for its rarest window, and windows with enough votes become the text's
features. These are inserted in order into a sequence of small Bloom filters. An edit changes only
nearby features, so the filters of similar texts share far more bits than expected by chance.
"""

import base64
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, pandas_udf

from evenkeel.functions.columns import named
from evenkeel.llm.tasks import (
    map_text_slices,
    make_text_udf,
    iter_rows,
    slice_batches,
    utf8,
)
from evenkeel.llm.words import (
    counts_to_offsets,
    expand_runs,
    hash_spans,
    run_start_mask,
)

WINDOW_BYTES = 64
MIN_VOTES = 16
# Entropy scores range from 0 to this. Windows up to the weak threshold are repeats or padding.
MAX_ENTROPY_SCORE = 1000
WEAK_SCORE_THRESHOLD = 100
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

_INVALID_WINDOW_SCORE = MAX_ENTROPY_SCORE + 1
# Sized to fit the CPU cache, since each slice is scanned many times.
_SLICE_BYTES = 1 << 17
_COMPARED_AT_ONCE = 1 << 12


def _entropy_deltas() -> np.ndarray:
    """Return the drop in 256 * score from adding a byte, indexed by its count in the window."""
    counts = np.arange(WINDOW_BYTES + 1)
    terms = (
        counts * np.log2(np.maximum(counts, 1)) / (WINDOW_BYTES * np.log2(WINDOW_BYTES))
    )
    return np.diff(np.round(256 * MAX_ENTROPY_SCORE * terms)).astype(np.int32)


def _concat_with_padding(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """Concatenate texts between margins, padding short ones to a window; also return offsets."""
    padded = [text.ljust(WINDOW_BYTES, b"\0") if text else text for text in texts]
    margin = bytes(WINDOW_BYTES)
    return (
        b"".join([margin, *padded, margin]),
        counts_to_offsets(list(map(len, padded))) + WINDOW_BYTES,
    )


def entropy_scores(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return each window's score, or ``_INVALID_WINDOW_SCORE`` if it is not inside a single text.

    Sliding the window removes one byte and adds another, and the entropy change depends only on
    how often those bytes occur in the window. Integer arithmetic avoids floating-point drift.
    """
    values = np.frombuffer(data, np.uint8)
    counts_before, counts_after = np.zeros((2, len(values)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        is_equal = (values[lag:] == values[:-lag]).view(np.uint8)
        counts_before[lag:] += is_equal
        counts_after[:-lag] += is_equal
    delta_table = _entropy_deltas()
    deltas = delta_table.take(counts_before)
    deltas[WINDOW_BYTES:] -= delta_table.take(counts_after[:-WINDOW_BYTES])
    scores = MAX_ENTROPY_SCORE - (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> 8
    )
    scores[: offsets[0]] = scores[offsets[-1] :] = _INVALID_WINDOW_SCORE
    scores[offsets[:, None] - np.arange(1, WINDOW_BYTES)] = _INVALID_WINDOW_SCORE
    return scores


def entropy_histogram(docs: DataFrame) -> np.ndarray:
    """Count the windows with each entropy score across all texts."""

    def count_scores(texts: list[bytes], _: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.zeros(_INVALID_WINDOW_SCORE + 1, np.int64)
        starts = np.flatnonzero(
            run_start_mask(np.cumsum(list(map(len, texts))) // _SLICE_BYTES)
        )
        for start, end in pairwise([*starts, len(texts)]):
            scores = entropy_scores(*_concat_with_padding(texts[start:end]))
            counts += np.bincount(scores, minlength=len(counts))
        scores = np.flatnonzero(counts[:_INVALID_WINDOW_SCORE])
        return pa.record_batch({"score": scores, "windows": counts[scores]})

    partial_df = map_text_slices(
        docs.select("text"), count_scores, "score bigint, windows bigint", 8 << 20
    )
    counts = np.zeros(MAX_ENTROPY_SCORE + 1, np.int64)
    for score, num_windows in partial_df.groupBy("score").sum("windows").collect():
        counts[score] = num_windows
    return counts


def rarity_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank the entropy scores, rarest first and weak scores last.

    Digests are only comparable if computed with the same ranks, so store the ranks alongside them.
    """
    is_weak = np.arange(len(counts)) <= WEAK_SCORE_THRESHOLD
    return np.argsort(np.lexsort((counts, is_weak)))


def select_features(scores: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return the positions of windows with at least ``MIN_VOTES`` votes; the leftmost wins ties."""
    min_keys = (np.append(ranks, _INVALID_WINDOW_SCORE).astype(np.int64) << 40).take(
        scores
    )
    min_keys += np.arange(len(scores))
    for level in range(WINDOW_BYTES.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(1 << level)], min_keys[1 << level :])
    starts = np.flatnonzero(run_start_mask(min_keys))
    positions = (
        min_keys[starts[np.diff(starts, append=len(min_keys)) >= MIN_VOTES]]
        & (1 << 40) - 1
    )
    return positions[scores[positions] != _INVALID_WINDOW_SCORE]


def digest_texts(texts: Sequence[bytes], ranks: np.ndarray) -> list[str]:
    """Return each text's Bloom filters in Base64. Features are deduplicated within a text."""
    data, offsets = _concat_with_padding(texts)
    positions = select_features(entropy_scores(data, offsets), ranks)
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    hashes = hash_spans(data, positions, positions + WINDOW_BYTES)
    unique_idx = np.sort(
        np.unique(hashes + text_idx.view(np.uint64), return_index=True)[1]
    )
    counts = np.bincount(text_idx[unique_idx], minlength=len(texts))
    filter_offsets = counts_to_offsets(-(-counts // FEATURES_PER_FILTER))
    text_idx, feature_idx = expand_runs(counts)

    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * np.uint64(
        FILTER_BITS.bit_length() - 1
    )
    bit_idx = (hashes[unique_idx, None] >> shifts).astype(np.int64) & FILTER_BITS - 1
    bits[
        (filter_offsets[text_idx] + feature_idx // FEATURES_PER_FILTER)[:, None],
        bit_idx,
    ] = True
    filters = np.packbits(bits, axis=1)
    return [
        base64.b64encode(filters[a:b].tobytes()).decode()
        for a, b in pairwise(filter_offsets)
    ]


def _decode_bloom_filters(digest: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode a digest into one row of 64-bit words per filter, and each filter's popcount."""
    filters = np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )
    return filters, np.bitwise_count(filters).sum(axis=1, dtype=np.int64)


def compare_digests(first: str, second: str) -> float:
    """Return the fraction of set bits that two digests share, corrected for chance, from 0 to 1.

    Each filter is scored against its best match in the other digest. Identical digests score 1,
    even if empty, and an empty digest scores 0 against any other.
    """
    if first == second:
        return 1.0
    if not first or not second:
        return 0.0
    (left, left_ones), (right, right_ones) = _decode_bloom_filters(
        first
    ), _decode_bloom_filters(second)
    left_total = 0.0
    right_best = np.zeros(len(right))
    batch_size = _COMPARED_AT_ONCE // len(right) + 1
    for i in range(0, len(left), batch_size):
        batch_ones = left_ones[i : i + batch_size, None]
        overlap = np.bitwise_count(left[i : i + batch_size, None] & right).sum(
            axis=2, dtype=np.int64
        )
        excess = overlap * FILTER_BITS - batch_ones * right_ones
        left_total += (excess / (FILTER_BITS - right_ones)).max(axis=1, initial=0).sum()
        right_best = np.maximum(
            right_best, (excess / (FILTER_BITS - batch_ones)).max(axis=0)
        )
    return min(
        float((left_total + right_best.sum()) / (left_ones.sum() + right_ones.sum())),
        1.0,
    )


def similarity_digest(text: str | Column, ranks: np.ndarray) -> Column:
    """Compute the digest of a full text. The digest is empty only for null or empty text.

    The digest depends only on the text, so duplicate rows get the same digest, and empty input
    gives empty output. Texts under about 150 bytes have so few features that a single edit may
    change all of them.
    """
    return make_text_udf(
        lambda texts: digest_texts(texts, ranks), "string", _SLICE_BYTES
    )(text)


def similarity_digests(ranks: np.ndarray, *texts: str | Column) -> Column:
    """Return an array of each column's ``similarity_digest``, cached across nearby rows."""

    @arrow_udf("array<string>")
    def digest_columns(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch({str(i): column for i, column in enumerate(columns)})
        results, cache = [], {}
        for batch_slice in slice_batches(
            iter([batch]), "0", _SLICE_BYTES // len(columns)
        ):
            rows = list(iter_rows(iter([batch_slice])))
            cache = {text: cache.get(text) for row in rows for text in row}
            uncached = [text for text, digest in cache.items() if digest is None]
            cache.update(zip(uncached, digest_texts(uncached, ranks)))
            results += ([cache[text] for text in row] for row in rows)
        return pa.array(results, pa.list_(pa.string()))

    return digest_columns(*map(utf8, texts))


def likeness(first: str | Column, second: str | Column) -> Column:
    """Apply ``compare_digests`` to two digest columns, treating null as empty."""

    @pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(
            map(compare_digests, left.fillna(""), right.fillna("")), dtype=float
        )

    return compare(named(first), named(second))
