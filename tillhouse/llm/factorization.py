"""A second-order factorisation machine for binary classification (Rendle, "Factorization Machines", 2010)."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix of `count` rows in COO format, with one (row, feature, value) per non-zero entry."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def sums(self, coefficients: np.ndarray, power: int = 1) -> np.ndarray:
        """Return the sum of `coefficients[feature] * value**power` over each row's entries."""
        return np.bincount(
            self.rows, coefficients[self.features] * self.values**power, self.count
        )


@dataclass
class FactorizationMachine:
    """Each feature has a weight and a latent vector (a column of `factors`). Interactions use their dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, rank: int) -> FactorizationMachine:
        """Return a zero-initialised model that predicts 0.5 for every row."""
        return cls(0.0, np.zeros(num_features), np.zeros((rank, num_features)))

    def probabilities(self, data: SparseRows) -> np.ndarray:
        """Return the predicted probability of class 1 for each row."""
        return self._forward(data)[0]

    def _forward(self, data: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted probabilities and per-factor sums.

        The pairwise interaction term is computed as (square of the sum - sum of the squares) / 2.
        """
        factor_sums = np.array([data.sums(factor) for factor in self.factors])
        sum_of_squares = data.sums(
            np.einsum("kf,kf->f", self.factors, self.factors), power=2
        )
        logits = (
            self.bias
            + data.sums(self.weights)
            + (np.square(factor_sums).sum(0) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def fit(
        self,
        batches: Iterable[tuple[SparseRows, np.ndarray]],
        steps: int,
        rate: float,
        decay: float,
    ) -> None:
        """Minimise logistic loss with stochastic gradient descent, taking one step per (rows, labels) batch."""
        rng = np.random.default_rng(0)
        self.factors = rng.normal(0, 0.01, self.factors.shape)
        for step, (data, labels) in zip(range(steps), batches):
            step_size = rate * (1 - step / steps)
            probabilities, factor_sums = self._forward(data)
            scaled_errors = step_size * (probabilities - labels) / data.count
            weight_updates = scaled_errors[data.rows] * data.values
            self.bias -= scaled_errors.sum()
            np.subtract.at(self.weights, data.features, weight_updates)
            for factor, factor_sum in zip(self.factors, factor_sums):
                other_feature_sums = (
                    factor_sum[data.rows] - factor[data.features] * data.values
                )
                np.subtract.at(
                    factor, data.features, weight_updates * other_feature_sums
                )
            self.weights *= 1 - step_size * decay
            self.factors *= 1 - step_size * decay
