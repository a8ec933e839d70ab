"""Sparse logistic regression trained with follow-the-regularised-leader (FTRL) updates (McMahan et al., KDD 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix with no empty rows. Row ``i`` covers ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, features: np.ndarray, row_count: int
    ) -> SparseRows:
        """Build a matrix of feature counts per row."""
        cell_keys, counts = np.unique(row_indices << 32 | features, return_counts=True)
        return cls(
            np.searchsorted(cell_keys, np.arange(row_count + 1) << 32),
            cell_keys & 0xFFFFFFFF,
            counts,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        return np.add.reduceat(
            weights.take(self.features, axis=0) * self.values[:, None],
            self.offsets[:-1],
        )

    def examples(self) -> list[Example]:
        return [
            (self.features[start:stop], self.values[start:stop])
            for start, stop in pairwise(self.offsets)
        ]


def probabilities(logits: np.ndarray) -> np.ndarray:
    """Return softmax probabilities for all classes, given the other classes' log-odds relative to class 0."""
    padded = np.concatenate([np.zeros_like(logits[..., :1]), logits], axis=-1)
    odds = np.exp(padded - padded.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with per-coordinate learning rates.

    The state is two matrices of shape ``(feature_count, class_count - 1)``: the adjusted gradient sums
    and the sums of squared gradients. ``l1`` regularisation keeps weakly supported weights at zero.
    """

    rate: float
    smoothing: float
    l1: float
    l2: float

    @staticmethod
    def initial_state(feature_count: int, class_count: int) -> np.ndarray:
        return np.zeros((2, feature_count, class_count - 1), np.float32)

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, sq_grad_sums = state
        soft_thresholded = np.clip(grad_sums, -self.l1, self.l1) - grad_sums
        return soft_thresholded / (
            (self.smoothing + np.sqrt(sq_grad_sums)) / self.rate + self.l2
        )

    def learn(
        self,
        state: np.ndarray,
        examples: Sequence[Example],
        targets: np.ndarray,
        epochs: int,
    ) -> np.ndarray:
        """Train for ``epochs`` passes and return the new state. ``targets`` holds per-example class probabilities."""
        state = state.copy()
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            for index in rng.permutation(len(examples)):
                features, values = examples[index]
                grad_sums, sq_grad_sums = active_state = state.take(features, axis=1)
                weights = self.weights(active_state)
                gradient = np.outer(
                    values, (probabilities(values @ weights) - targets[index])[1:]
                )
                new_sq_grad_sums = sq_grad_sums + gradient * gradient
                state[0, features] = (
                    grad_sums
                    + gradient
                    - (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums))
                    / self.rate
                    * weights
                )
                state[1, features] = new_sq_grad_sums
        return state
