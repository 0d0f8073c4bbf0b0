"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state is a history seen in training, and each arc is a word observed after that history. If a
word has no arc, the lookup backs off along the failure arc, which drops the history's first word,
and retries. The root is the empty history and has an arc for every word.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ROOT = 0
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating a history's counts with the lower-order estimate.

    P(w | h) = (c(hw) + a * P(w | shorter h)) / (c(h) + a), which sums to one for any a. Witten-Bell
    smoothing sets a to the number of distinct words after h. Here it is estimated with Heaps' law,
    as ``strength * c(h) ** growth``, which avoids shuffling all n-grams by history.
    """

    strength: float = 8.0
    growth: float = 0.8

    def prior(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


@dataclass(frozen=True)
class NGramCounts:
    """Distinct n-grams of a single order with their training counts.

    Attributes:
        words: the last word of each n-gram, as an index into the unigrams.
        histories, suffixes: each n-gram without its last or first word respectively, as indices
            into the (n-1)-grams. None for unigrams.
    """

    counts: np.ndarray
    words: np.ndarray
    histories: np.ndarray | None = None
    suffixes: np.ndarray | None = None


@dataclass(frozen=True)
class BackoffAutomaton:
    """Weights are log10 probabilities. Arcs are sorted by ``state * vocabulary size + word``."""

    order: int
    root_weights: np.ndarray
    root_targets: np.ndarray
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def compile(
        cls,
        levels: Sequence[NGramCounts],
        eos_id: int,
        unigram_mass: int,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the automaton from n-gram counts in ascending order, starting with unigrams.

        Args:
            eos_id: the end-of-sequence token. Its state is the start state for the next text.
            unigram_mass: the denominator of the add-one estimate at the root.
        """
        unigrams, order = levels[0], len(levels)
        state_offsets = np.cumsum([ROOT + 1, *(len(level.counts) for level in levels)])
        probability = (unigrams.counts + 1) / unigram_mass
        targets = np.where(
            (unigrams.counts > 0) & (order > 1), state_offsets[0] + unigrams.words, ROOT
        )
        root_arcs = np.log10(probability), targets
        arcs = [(np.array([np.iinfo(np.int64).max]), np.zeros(1), np.array([ROOT]))]
        failure_arcs = [(np.zeros(1), np.array([ROOT]))]
        for n, (lower_order, ngrams) in enumerate(zip(levels, levels[1:]), 2):
            prior = smoothing.prior(lower_order.counts)
            denominator = lower_order.counts + prior
            backoff_states = np.full(len(denominator), ROOT)
            if n > 2:
                backoff_states = state_offsets[n - 3] + lower_order.suffixes
            failure_arcs.append((np.log10(prior / denominator), backoff_states))

            pseudocounts = prior[ngrams.histories] * probability[ngrams.suffixes]
            probability = (ngrams.counts + pseudocounts) / denominator[ngrams.histories]
            is_state = (ngrams.counts > 0) & (ngrams.words != eos_id) & (n < order)
            state_ids = state_offsets[n - 1] + np.arange(len(ngrams.counts))
            targets = np.where(is_state, state_ids, targets[ngrams.suffixes])
            seen = np.flatnonzero(ngrams.counts)
            keys = (state_offsets[n - 2] + ngrams.histories[seen]) * len(
                root_arcs[0]
            ) + ngrams.words[seen]
            arcs.append((keys, np.log10(probability[seen]), targets[seen]))

        keys, weights, targets = map(np.concatenate, zip(*arcs))
        by_key = np.argsort(keys)
        failure_arrays = map(np.concatenate, zip(*failure_arcs))
        return cls(
            order,
            *root_arcs,
            keys[by_key],
            weights[by_key],
            targets[by_key],
            *failure_arrays
        )

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the transition weight and next state for each state and word."""
        weights = np.zeros(len(words))
        next_states = np.empty(len(words), np.int64)
        pending = np.arange(len(words))
        while len(pending):
            at_root = pending[states == ROOT]
            weights[at_root] += self.root_weights[words[at_root]]
            next_states[at_root] = self.root_targets[words[at_root]]
            pending = pending[states != ROOT]
            states = states[states != ROOT]

            keys = states * len(self.root_weights) + words[pending]
            arc_indices = np.searchsorted(self.arc_keys, keys)
            found = self.arc_keys[arc_indices] == keys
            backoff_weights = self.failure_weights[states]
            weights[pending] += np.where(
                found, self.arc_weights[arc_indices], backoff_weights
            )
            next_states[pending] = self.arc_targets[arc_indices]
            pending = pending[~found]
            states = self.failure_targets[states[~found]]
        return weights, next_states

    def walk(self, words: np.ndarray) -> np.ndarray:
        """Score each word from left to right. The first must be the end-of-sequence token.

        A state depends only on the last ``order - 1`` words. The stream is therefore split into
        fixed-length lanes that are processed in lockstep. Each lane starts ``order - 1`` words
        early to recover its initial state.
        """
        warmup = self.order - 1
        lane_starts = np.arange(0, len(words), _LANE_TOKENS)
        weights = np.empty((warmup + _LANE_TOKENS, len(lane_starts)))
        states = np.full(len(lane_starts), ROOT)
        for step in range(warmup + _LANE_TOKENS):
            next_words = words.take(lane_starts + step - warmup, mode="clip")
            weights[step], states = self.step(states, next_words)
        return weights[warmup:].T.ravel()[: len(words)]
