"""A semi-Markov conditional random field over tokens (Sarawagi and Cohen, 2004).

A labelling splits a passage into segments. Each segment is either an entity of up to
``MAX_SEGMENT_TOKENS`` tokens or a single token outside any entity. Features are computed over whole
segments, such as the shape sequence or digit count, and dynamic programming chooses boundaries and
entity types jointly.

Decoding considers every segment of a text. A segment that scores less than its tokens would when
labelled outside, even with the most favourable transitions, cannot be in an optimal labelling and
is pruned. This bound is derived from the weights alone and leaves only a few candidates for the
dynamic program without changing its result.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np

from evenkeel.llm.shapes import FEATURE_BITS, TokenBatch
from evenkeel.llm.training import Adagrad
from evenkeel.llm.words import expand_runs

MAX_SEGMENT_TOKENS = 12
FEATURE_SPACE = 1 << FEATURE_BITS
OUTSIDE_LABEL = 0

_IMPOSSIBLE_SCORE = -1e4
# Exceeds the float32 rounding error in a pruning bound.
_ROUNDING_TOLERANCE = 1e-2

# (start, end, entity type), with offsets in code points.
Span = tuple[int, int, str]


class Lattice(TokenBatch):
    """All candidate segments in a batch of short passages, by last token and length minus one."""

    def __init__(self, passages: Sequence[str]):
        super().__init__(passages)
        last, extra = expand_runs(np.minimum(self.place + 1, MAX_SEGMENT_TOKENS))
        is_entity = self.may_open[last - extra] & self.may_close[last]
        valid = is_entity | (extra == 0)
        self.last = last[valid]
        self.extra = extra[valid]
        self.may_be_entity = is_entity[valid]
        self.uses = np.stack(self.features(self.last - self.extra, self.last))
        by_position = np.argsort(self.place, kind="stable")
        self.columns = np.split(by_position, np.cumsum(np.bincount(self.place))[:-1])


def _logsumexp(values: np.ndarray, axis: int) -> np.ndarray:
    max_value = values.max(axis)
    return max_value + np.log(
        np.exp(values - np.expand_dims(max_value, axis)).sum(axis)
    )


@dataclass(frozen=True)
class SemiMarkovCRF:
    """A segment tagger where label 0 is outside and label n is the entity type ``kinds[n - 1]``."""

    kinds: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return segment scores indexed by last token, length minus one and label."""
        emissions = sum(
            self.weights.take(feature_ids, axis=0) for feature_ids in lattice.uses
        )
        emissions[lattice.extra > 0, OUTSIDE_LABEL] = emissions[
            ~lattice.may_be_entity, OUTSIDE_LABEL + 1 :
        ] = _IMPOSSIBLE_SCORE
        scores = np.full(
            (len(lattice.place), MAX_SEGMENT_TOKENS, len(self.transitions)),
            _IMPOSSIBLE_SCORE,
        )
        scores[lattice.last, lattice.extra] = emissions
        return scores

    def forward(
        self, lattice: Lattice, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward log-sums by token and label: over all prefixes before a segment that
        starts at the token, and over all prefixes including a segment that ends at it.
        """
        alpha_start, alpha_end = np.zeros((2, len(scores), len(self.transitions)))
        for pos, tokens in enumerate(lattice.columns):
            incoming = alpha_end[tokens - 1][:, :, None] + self.transitions
            alpha_start[tokens] = (
                _logsumexp(incoming, 1) if pos else self.transitions[OUTSIDE_LABEL]
            )
            offsets = np.arange(min(pos + 1, MAX_SEGMENT_TOKENS))
            path_scores = (
                alpha_start[tokens[:, None] - offsets] + scores[tokens, : len(offsets)]
            )
            alpha_end[tokens] = _logsumexp(path_scores, 1)
        return alpha_start, alpha_end

    def backward(
        self, lattice: Lattice, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return backward log-sums by token and label: over all suffixes including a segment that
        starts at the token, and over all suffixes after a segment that ends at it."""
        beta_start, beta_end = np.zeros((2, len(scores) + 1, len(self.transitions)))
        passage_last = lattice.bounds[lattice.passage + 1] - 1
        offsets = np.arange(MAX_SEGMENT_TOKENS)
        for tokens in reversed(lattice.columns):
            outgoing = _logsumexp(
                self.transitions + beta_start[tokens + 1][:, None, :], 2
            )
            beta_end[tokens] = np.where(
                (tokens == passage_last[tokens])[:, None], 0, outgoing
            )
            last = np.minimum(tokens[:, None] + offsets, passage_last[tokens, None])
            overrun_mask = (last != tokens[:, None] + offsets)[
                :, :, None
            ] * _IMPOSSIBLE_SCORE
            beta_start[tokens] = _logsumexp(
                scores[last, offsets] + beta_end[last] + overrun_mask, 1
            )
        return beta_start[:-1], beta_end[:-1]

    @cached_property
    def _bounds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pruning bounds: each feature's outside weight and maximum entity weight, and each entity
        type's maximum gain from its incoming and outgoing transitions."""
        transitions = self.transitions
        incoming = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0)
        outgoing = (transitions - transitions[OUTSIDE_LABEL]).max(axis=1, initial=0)
        max_entity_weights = np.maximum.reduce(list(self.weights.T[1:]))
        return (
            self.weights[:, OUTSIDE_LABEL].copy(),
            max_entity_weights,
            (incoming + outgoing)[1:],
        )

    def _contenders(self, tokens: TokenBatch) -> Iterable[tuple[int, int, int, float]]:
        """Return sorted (first token, last token, label, gain) tuples for entities that survive
        pruning. The gain is relative to labelling the same tokens as outside."""
        outside_weights, inside_weights, transition_bounds = self._bounds
        num_tokens = len(tokens.place)
        self_loop = self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
        all_idx = slice(0, num_tokens)
        outside = (
            sum(map(outside_weights.take, tokens.features(all_idx, all_idx)))
            + self_loop
        )
        cum_outside = np.append(0, np.cumsum(outside, dtype=float))
        opening = (
            sum(map(inside_weights.take, tokens.opening_features(all_idx)))
            + cum_outside[:-1]
        )
        closing = (
            sum(map(inside_weights.take, tokens.closing_features(all_idx)))
            - cum_outside[1:]
        )
        opening[~tokens.may_open] = closing[~tokens.may_close] = -np.inf

        candidates = []
        threshold = -self_loop - transition_bounds.max() - _ROUNDING_TOLERANCE
        for extra in range(min(MAX_SEGMENT_TOKENS, num_tokens)):
            first_slice = slice(0, num_tokens - extra)
            last_slice = slice(extra, num_tokens)
            whole = sum(
                map(inside_weights.take, tokens.whole_features(first_slice, last_slice))
            )
            may_gain = opening[first_slice] + closing[last_slice] + whole > threshold
            first = np.flatnonzero(may_gain & (tokens.place[last_slice] >= extra))
            scores = sum(
                self.weights[ids, 1:] for ids in tokens.features(first, first + extra)
            )
            gains = (
                scores
                - (cum_outside[first + extra + 1] - cum_outside[first] - self_loop)[
                    :, None
                ]
            )
            idx, type_idx = np.nonzero(gains + transition_bounds > -_ROUNDING_TOLERANCE)
            columns = first[idx], first[idx] + extra, type_idx + 1, gains[idx, type_idx]
            candidates += zip(*(column.tolist() for column in columns))
        return sorted(candidates)

    def _best_entities(
        self, candidates: Iterable[tuple], end: int
    ) -> list[tuple[int, int, int]]:
        """Run Viterbi over the candidates of the passage that ends at token ``end`` (exclusive).

        A partial labelling is represented by its gain over the all-outside labelling and the index
        of its last entity. ``best_outside`` is the best one that ends in the outside label.
        """
        transitions = (
            self.transitions - self.transitions[OUTSIDE_LABEL, OUTSIDE_LABEL]
        ).tolist()
        entities: list[tuple[int, int, int, int]] = []
        by_end, end_heap, best_outside = defaultdict(list), [], (0.0, -1)

        def best_predecessor(
            first: int, incoming: Sequence[float]
        ) -> tuple[float, int]:
            nonlocal best_outside
            while end_heap and end_heap[0] < first:
                for gain, label, idx in by_end.pop(heapq.heappop(end_heap), ()):
                    best_outside = max(
                        best_outside, (gain + transitions[label][OUTSIDE_LABEL], idx)
                    )
            adjacent = (
                (gain + incoming[label], i) for gain, label, i in by_end.get(first, ())
            )
            return max(
                [
                    (best_outside[0] + incoming[OUTSIDE_LABEL], best_outside[1]),
                    *adjacent,
                ]
            )

        incoming_by_label = list(zip(*transitions))
        for first, last, label, gain in candidates:
            prefix_gain, backpointer = best_predecessor(first, incoming_by_label[label])
            by_end[last + 1].append((prefix_gain + gain, label, len(entities)))
            heapq.heappush(end_heap, last + 1)
            entities.append((first, last, label, backpointer))
        path, entity_idx = [], best_predecessor(end, [0.0] * len(transitions))[1]
        while entity_idx >= 0:
            *entity, entity_idx = entities[entity_idx]
            path.append(entity)
        return path[::-1]

    def decode(self, passages: Sequence[str]) -> list[list[Span]]:
        """Return the entity spans in the best labelling of each passage, of any length."""
        tokens = TokenBatch(passages)
        spans = [[] for _ in passages]
        for passage, group in groupby(
            self._contenders(tokens), lambda c: tokens.passage[c[0]]
        ):
            spans[passage] = [
                (
                    int(tokens.starts[first]),
                    int(tokens.ends[last]),
                    self.kinds[label - 1],
                )
                for first, last, label in self._best_entities(
                    group, tokens.bounds[passage + 1]
                )
            ]
        return spans

    def expectations(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the label marginals of each candidate segment and expected transition counts."""
        scores = self.scores(lattice)
        alpha_start, alpha_end = self.forward(lattice, scores)
        beta_start, beta_end = self.backward(lattice, scores)
        log_z = _logsumexp(alpha_end, 1)[lattice.bounds[lattice.passage + 1] - 1, None]
        last, extra = lattice.last, lattice.extra
        probs = np.exp(
            alpha_start[last - extra] + scores[last, extra] + (beta_end - log_z)[last]
        )
        initial = np.where(
            np.arange(len(self.transitions)) == OUTSIDE_LABEL, 0, _IMPOSSIBLE_SCORE
        )
        alpha_prev = np.where(
            (lattice.place == 0)[:, None], initial, np.roll(alpha_end, 1, axis=0)
        )
        edge_log_probs = (
            alpha_prev[:, :, None] + self.transitions + (beta_start - log_z)[:, None, :]
        )
        return probs, np.exp(edge_log_probs).sum(axis=0)


def _observed_counts(
    lattice: Lattice, spans: Sequence[Sequence[Span]], entity_types: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed counterparts of ``expectations``, skipping spans not in the lattice."""
    targets = np.zeros((len(lattice.last), len(entity_types) + 1))
    targets[lattice.extra == 0, OUTSIDE_LABEL] = 1
    passage_ids = lattice.passage[lattice.last].tolist()
    keys = zip(
        passage_ids,
        lattice.starts[lattice.last - lattice.extra],
        lattice.ends[lattice.last],
    )
    candidates = {
        key: idx for idx, key in enumerate(keys) if lattice.may_be_entity[idx]
    }
    for passage, gold_spans in enumerate(spans):
        for start, end, entity_type in gold_spans:
            if (idx := candidates.get((passage, start, end))) is not None:
                last = lattice.last[idx]
                extra = lattice.extra[idx]
                targets[
                    slice(*np.searchsorted(lattice.last, [last - extra, last + 1]))
                ] = 0
                targets[idx, entity_types.index(entity_type) + 1] = 1
    gold_idx, labels = np.nonzero(targets)
    is_first = lattice.place[lattice.last[gold_idx]] == lattice.extra[gold_idx]
    transitions = np.zeros((len(entity_types) + 1, len(entity_types) + 1))
    np.add.at(
        transitions, (np.where(is_first, OUTSIDE_LABEL, np.roll(labels, 1)), labels), 1
    )
    return targets, transitions


def fit_segment_crf(
    examples: Sequence[tuple[str, Sequence[Span]]],
    entity_types: Sequence[str],
    epochs: int = 1,
) -> SemiMarkovCRF:
    """Fit a CRF to short labelled passages by maximum likelihood, using mini-batch Adagrad."""
    n_labels, batch_size = len(entity_types) + 1, 50
    crf = SemiMarkovCRF(
        tuple(entity_types),
        np.zeros((FEATURE_SPACE, n_labels), np.float32),
        np.zeros((n_labels, n_labels)),
    )
    # Bias the initial model towards labelling tokens as outside any entity.
    crf.transitions[:, OUTSIDE_LABEL + 1 :] = -3
    weight_opt = Adagrad(crf.weights, 0.8)
    transition_opt = Adagrad(crf.transitions, 0.2)
    for _ in range(epochs):
        for start in range(0, len(examples), batch_size):
            passages, spans = zip(*examples[start : start + batch_size])
            lattice = Lattice(passages)
            marginals, expected_transitions = crf.expectations(lattice)
            targets, observed_transitions = _observed_counts(
                lattice, spans, entity_types
            )
            errors = marginals - targets
            active = np.flatnonzero(np.abs(errors).max(axis=1) > 1e-4)
            features = lattice.uses[:, active]
            weight_opt.step_features(
                features.ravel(), np.tile(errors[active], (len(features), 1))
            )
            transition_opt.step(expected_transitions - observed_transitions)
    return crf
