"""Batched forward-backward inference for linear-chain conditional random fields."""

from dataclasses import dataclass

import numpy as np

_LANE_WORDS = 64


def _forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position, up to scale. Chain starts get all ones.

    The concatenated chains are split into fixed-length lanes that are processed in lockstep,
    regardless of chain length. Each lane is initialized with the previous lane's final message
    from the last sweep. Sweeps repeat until those messages converge, which takes few iterations
    because the influence of earlier positions decays quickly.
    """
    n_positions, n_labels = potentials.shape
    padding = -n_positions % _LANE_WORDS
    padded = np.pad(potentials, ((0, padding), (0, 0)), constant_values=1)
    step_potentials = np.ascontiguousarray(
        padded.reshape(-1, _LANE_WORDS, n_labels).transpose(1, 2, 0)
    )
    reset_mask = np.pad(is_start, (0, padding)).reshape(-1, _LANE_WORDS).T.copy()
    incoming = np.empty_like(step_potentials)
    initial_messages = np.ones_like(step_potentials[0])
    while True:
        message = initial_messages
        for step in range(_LANE_WORDS):
            incoming[step] = np.where(reset_mask[step], 1, message)
            message = transitions.T @ (incoming[step] * step_potentials[step])
            message /= message.sum(axis=0)
        if np.allclose(initial_messages[:, 1:], message[:, :-1], rtol=1e-4, atol=0):
            return incoming.transpose(2, 0, 1).reshape(-1, n_labels)[:n_positions]
        initial_messages[:, 1:] = message[:, :-1]


@dataclass(frozen=True)
class Posterior:
    """The posterior distribution over label sequences for a batch of concatenated chains."""

    forward: np.ndarray
    potentials: np.ndarray
    backward: np.ndarray
    transitions: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(
        cls, scores: np.ndarray, transition_scores: np.ndarray, is_start: np.ndarray
    ) -> "Posterior":
        """Run forward-backward on per-position label scores. ``is_start`` marks chain starts."""
        max_scores = np.maximum.reduce(list(scores.T))
        potentials = np.exp(np.maximum(scores - max_scores[:, None], -30))
        transitions = np.exp(
            np.maximum(transition_scores - transition_scores.max(), -20)
        )
        forward = _forward_messages(potentials, transitions, is_start)
        backward = _forward_messages(
            potentials[::-1], transitions.T, np.roll(is_start, -1)[::-1]
        )[::-1]
        return cls(forward, potentials, backward, transitions, is_start)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self.forward * self.potentials * self.backward
        return joint / (joint @ np.ones(joint.shape[1], joint.dtype))[:, None]

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        positions = np.flatnonzero(~self.firsts)
        left = self.forward[positions - 1] * self.potentials[positions - 1]
        right = self.potentials[positions] * self.backward[positions]
        normalizers = np.einsum("ij,ij->i", left @ self.transitions, right)
        return self.transitions * ((left / normalizers[:, None]).T @ right)
