"""Sparse logistic regression by follow-the-regularised-leader updates (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np

from eventlens.llm.arrays import SparseRows


def predict_probabilities(rows: SparseRows, entry_weights: np.ndarray) -> np.ndarray:
    """Return the sigmoid of each row's dot product with the weights."""
    return 0.5 + np.tanh(rows.sums(rows.values * entry_weights) / 2) / 2


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with a learning ``rate``, ``smoothing`` for rare features and L1/L2 penalties.

    The state is two accumulators per feature: ``z``, the sum of gradients minus the proximal terms,
    and ``n``, the sum of squared gradients. The weights are derived from them in closed form.
    """

    rate: float = 3.0
    smoothing: float = 1.0
    l1: float = 0.05
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights. A weight is exactly zero unless ``|z|`` exceeds the L1 penalty."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.smoothing + np.sqrt(n)) / self.rate + self.l2)

    def update(
        self, z: np.ndarray, n: np.ndarray, rows: SparseRows, labels: np.ndarray
    ) -> None:
        """Apply one mini-batch update in place. Only features present in ``rows`` change."""
        features, inverse = np.unique(rows.features, return_inverse=True)
        old_n = n[features]
        weights = self.weights(z[features], old_n)
        errors = (predict_probabilities(rows, weights[inverse]) - labels)[rows.owners]
        gradients = np.bincount(inverse, errors * rows.values)
        n[features] = new_n = old_n + gradients**2
        z[features] += (
            gradients - (np.sqrt(new_n) - np.sqrt(old_n)) / self.rate * weights
        )
