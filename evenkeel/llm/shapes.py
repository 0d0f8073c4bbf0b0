"""Tokenization and segment-level feature extraction for batches of passages.

A token is a run of letters and digits, or any other single non-whitespace character. Computation is
vectorized over all tokens, and a segment's features take constant time regardless of its length.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from evenkeel.llm.words import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    expand_runs,
    hash_spans,
    mix64,
)

FEATURE_BITS = 18

_SPACE, _MARK, _DIGIT, _UPPER, _LOWER = range(5)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
# One odd hash multiplier per feature template.
_FEATURE_MULTIPLIERS = mix64(np.arange(1, 17, dtype=np.uint64)) | np.uint64(1)

# An array of token indices, or a contiguous slice of tokens.
Indexer = np.ndarray | slice


def _char_class(character: str) -> int:
    if not character.isalnum():
        return _SPACE if character.isspace() else _MARK
    return _DIGIT if character.isdigit() else _UPPER if character.isupper() else _LOWER


def _char_classes(codepoints: np.ndarray) -> np.ndarray:
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup = np.zeros(unique_codepoints[-1] + 1, np.uint8)
    lookup[unique_codepoints] = [
        _char_class(chr(codepoint)) for codepoint in unique_codepoints
    ]
    return lookup.take(codepoints)


def _hash(*values: np.ndarray) -> np.ndarray:
    acc = np.ones(len(values[0]), np.uint64)
    for value in values:
        acc = (acc + value.astype(np.uint64, copy=False)) * GOLDEN_RATIO_64
    return mix64(acc)


def _hash_features(template_offset: int, *values: np.ndarray) -> Iterator[np.ndarray]:
    for multiplier, value in zip(_FEATURE_MULTIPLIERS[template_offset:], values):
        hashed = value * multiplier
        hashed >>= np.uint64(64 - FEATURE_BITS)
        yield hashed.view(np.int64)


class TokenBatch:
    """The tokens of a batch of passages, stored in flat arrays.

    Attributes:
        bounds: index of each passage's first token, followed by the total token count.
        passage, place: each token's passage index and its position within that passage.
        starts, ends: code point offsets within the passage.
        may_open, may_close: whether a token can start or end an entity. Entities start with an
            alphanumeric token, ``+`` or ``(``, and end with an alphanumeric token.
    """

    def __init__(self, passages: Sequence[str]):
        text = " ".join(["", *passages, " " * 8])
        chars = np.frombuffer(text.encode("utf-32-le"), np.int32)
        classes = _char_classes(chars)
        continues_token = (classes[1:] >= _DIGIT) & (classes[:-1] >= _DIGIT)
        starts = np.flatnonzero((classes[1:] != _SPACE) & ~continues_token) + 1
        ends = np.flatnonzero((classes[:-1] != _SPACE) & ~continues_token) + 1
        offsets = counts_to_offsets([len(passage) + 1 for passage in passages]) + 1
        self.bounds = np.searchsorted(starts, offsets)
        self.passage, self.place = expand_runs(np.diff(self.bounds))
        self.starts, self.ends = (
            starts - offsets[self.passage],
            ends - offsets[self.passage],
        )
        self.may_close = classes[starts] >= _DIGIT
        self.may_open = (
            self.may_close | (chars[starts] == ord("+")) | (chars[starts] == ord("("))
        )

        def count_chars(char_class: int) -> np.ndarray:
            token_idx = np.searchsorted(
                ends, np.flatnonzero(classes == char_class), "right"
            )
            return np.bincount(token_idx, minlength=len(starts))

        lowered = (
            pc.utf8_lower(pa.scalar(text, pa.large_string())).as_buffer().to_pybytes()
        )
        byte_offsets = np.flatnonzero(np.frombuffer(lowered, np.uint8) >> 6 != 2)
        self._word = hash_spans(lowered, byte_offsets[starts], byte_offsets[ends])
        digits = count_chars(_DIGIT)
        length = ends - starts
        case = (classes[starts] == _UPPER) * (1 + (count_chars(_UPPER) == length))
        # Masks for punctuation, alphabetic and numeric tokens. The default is mixed alphanumeric.
        masks = [~self.may_close, digits == 0, digits == length]
        punct = 100 + chars[starts]
        mixed = 40 + length.clip(0, 40) // 8
        fine = np.select(masks, [punct, case, 10 + length.clip(0, 21)], mixed)
        coarse = np.select(
            masks, [punct, np.where(length < 24, case, 3), 10], 40 + (length >= 16)
        )
        after_space = classes[starts - 1] == _SPACE
        self._digits = counts_to_offsets(digits).view(np.uint64)
        self._describe_shapes(fine, coarse, after_space)
        self._describe_neighbours(
            2 * coarse + after_space + 1, self.may_close & (digits == 0)
        )

    def _describe_shapes(
        self, fine: np.ndarray, coarse: np.ndarray, after_space: np.ndarray
    ) -> None:
        """Precompute polynomial prefix hashes, so any run of shapes is hashed with two lookups."""
        self._exact, self._rough = _hash(fine), _hash(coarse)
        powers = np.cumprod(np.full(len(fine), GOLDEN_RATIO_64))
        self._unshift = np.cumprod(np.full(len(fine), _GOLDEN_INVERSE))
        self._running = [
            np.append(np.uint64(0), np.cumsum(_hash(shapes, after_space) * powers))
            for shapes in (fine, coarse)
        ]

    def _describe_neighbours(self, shapes: np.ndarray, is_alpha: np.ndarray) -> None:
        is_first = self.place == 0
        next_shape = np.roll(shapes * ~is_first, -1)
        self._left = _hash((np.roll(shapes, 1) + 1) // 2 * ~is_first, shapes)
        self._right = _hash(next_shape, self._rough)
        self._beyond = _hash(next_shape, np.roll(next_shape, -1) * (next_shape > 0))
        # Index of the previous alphabetic token in the passage, or -1, which maps to a sentinel.
        prev = np.roll(
            np.maximum.accumulate(np.where(is_alpha, np.arange(len(shapes)), -1)), 1
        )
        prev = np.append(
            np.where(~is_first & (prev >= self.bounds[self.passage]), prev, -1), -1
        )
        word_hashes = np.append(self._word, GOLDEN_RATIO_64)
        self._cue, self._earlier_cue = (
            word_hashes[prev[:-1]],
            word_hashes[prev[prev[:-1]]],
        )

    def opening_features(self, first: Indexer) -> Iterator[np.ndarray]:
        token_features = self._left, self._cue, self._earlier_cue, self._word
        return _hash_features(0, *(values[first] for values in token_features))

    def closing_features(self, last: Indexer) -> Iterator[np.ndarray]:
        return _hash_features(
            4, self._right[last], self._beyond[last], self._word[last]
        )

    def whole_features(self, first: Indexer, last: Indexer) -> Iterator[np.ndarray]:
        """Hash the length, shape sequences, shape-word crosses, digit count and boundary shapes."""
        inverse_power = self._unshift[first]
        fine, coarse = (
            (sums[1:][last] - sums[first]) * inverse_power for sums in self._running
        )
        digits = np.minimum(self._digits[1:][last] - self._digits[first], np.uint64(24))
        return _hash_features(
            7,
            (self.place[last] - self.place[first] + 1).view(np.uint64),
            fine,
            coarse,
            coarse + self._cue[first],
            coarse + self._word[first],
            coarse + self._word[last],
            digits + self._rough[first],
            self._exact[first] * GOLDEN_RATIO_64 + self._exact[last],
        )

    def features(self, first: Indexer, last: Indexer) -> list[np.ndarray]:
        """Return one array of hashed feature IDs per template for the given segments."""
        boundary_features = *self.opening_features(first), *self.closing_features(last)
        return [*boundary_features, *self.whole_features(first, last)]
