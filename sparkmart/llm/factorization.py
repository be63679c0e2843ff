"""A factorization machine for binary classification over sparse features.

A row's log-odds are the sum of a bias, a linear term per feature, and an interaction term per
feature pair, weighted by the dot product of their factor vectors (Rendle, "Factorization Machines",
2010). The pairwise sum is (square of the sum - sum of the squares) / 2, so it takes linear time.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Adam's decay rates for the first and second moments of the gradient.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class SparseRows(NamedTuple):
    """A sparse COO matrix of `n_rows` rows, with `values[i]` at (`rows[i]`, `features[i]`)."""

    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray
    n_rows: int

    def row_sums(self, feature_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, feature_weights[self.features] * self.values, self.n_rows
        )

    def feature_sums(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        return np.bincount(
            self.features, row_weights[self.rows] * self.values, n_features
        )

    def squared(self) -> "SparseRows":
        return self._replace(values=self.values**2)

    def every(self, step: int, start: int) -> "SparseRows":
        """Return every `step`-th row, beginning at `start`."""
        mask = self.rows % step == start
        n_rows = len(range(start, self.n_rows, step))
        return SparseRows(
            self.rows[mask] // step, self.features[mask], self.values[mask], n_rows
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Penalties are in units of a single row's log loss.

    `weight_penalty` is an L1 penalty on the weights and `factor_penalty` a group lasso penalty on
    the factor vectors, so both leave most features at exactly zero. `ridge` is an L2 penalty, which
    spreads weight across co-occurring features.
    """

    factors: int = 4
    weight_penalty: float = 0.1
    factor_penalty: float = 1.0
    ridge: float = 0.05
    steps: int = 300
    learning_rate: float = 0.3
    entries_per_step: int = 250_000
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with `weights` of shape (n_features,) and `factors` of (n_factors, n_features)."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        data: SparseRows,
        labels: np.ndarray,
        n_features: int,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Minimize the regularized log loss with proximal Adam. Training is deterministic."""
        prior_odds = (labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)
        initial_factors = np.random.default_rng(config.seed).normal(
            0, 0.05, (config.factors, n_features)
        )
        model = cls(np.log([prior_odds]), np.zeros(n_features), initial_factors)
        parameters = (model.bias[None], model.weights[None], model.factors)
        penalties = (0.0, config.weight_penalty, config.factor_penalty)
        optimizers = list(map(_ProximalAdam, parameters, penalties))
        n_batches = len(data.rows) // config.entries_per_step + 1
        batches = [
            (data.every(n_batches, i), labels[i::n_batches]) for i in range(n_batches)
        ]
        for step in range(config.steps):
            progress = step / config.steps
            gradients = [
                n_batches * grad
                for grad in model._gradients(*batches[step % n_batches])
            ]
            gradients[1] += config.ridge * model.weights
            gradients[2] += config.ridge * model.factors
            for optimizer, gradient in zip(optimizers, gradients, strict=True):
                # Zero factors have no gradient, so warm up the penalty to let interactions form.
                learning_rate = config.learning_rate * (1 - progress)
                optimizer.step(
                    gradient, learning_rate, penalty_share=min(1, 5 * progress)
                )
        return model

    def probabilities(self, data: SparseRows) -> np.ndarray:
        """Return the predicted probability of label 1 for each row."""
        return self._forward(data)[0]

    def used_features(self) -> np.ndarray:
        return np.flatnonzero((self.weights != 0) | self.factors.any(axis=0))

    def restricted_to(self, features: np.ndarray) -> "FactorizationMachine":
        return FactorizationMachine(
            self.bias, self.weights[features], self.factors[:, features]
        )

    def _forward(self, data: SparseRows) -> tuple[np.ndarray, list[np.ndarray]]:
        factor_sums = [data.row_sums(factor) for factor in self.factors]
        sum_of_squares = data.squared().row_sums((self.factors**2).sum(axis=0))
        interactions = (
            sum(factor_sum**2 for factor_sum in factor_sums) - sum_of_squares
        ) / 2
        log_odds = self.bias + data.row_sums(self.weights) + interactions
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums

    def _gradients(self, data: SparseRows, labels: np.ndarray) -> list[np.ndarray]:
        probabilities, factor_sums = self._forward(data)
        errors = probabilities - labels
        n_features = len(self.weights)
        weight_grad = data.feature_sums(errors, n_features)
        factor_grad = -self.factors * data.squared().feature_sums(errors, n_features)
        for grad_row, factor_sum in zip(factor_grad, factor_sums, strict=True):
            grad_row += data.feature_sums(errors * factor_sum, n_features)
        return [
            np.full((1, 1), errors.sum()),
            weight_grad[None].astype(float),
            factor_grad,
        ]


def score_feature_interactions(
    indicators: np.ndarray, labels: np.ndarray, rows_per_block: int = 4096
) -> np.ndarray:
    """Return z-scores for the association of each feature pair's centred product with the label."""
    feature_means = indicators.mean(axis=0)
    residuals = (labels - labels.mean()).astype(np.float32)
    sums, sum_of_squares = np.zeros((2, len(feature_means), len(feature_means)))
    for start in range(0, len(labels), rows_per_block):
        block = slice(start, start + rows_per_block)
        centred = (indicators[block] - feature_means).astype(np.float32)
        weighted = centred * residuals[block, None]
        sums += weighted.T @ centred
        sum_of_squares += (weighted**2).T @ centred**2
    return sums / np.sqrt(sum_of_squares + 1e-9)


class _ProximalAdam:
    """An Adam optimizer that updates a matrix in place and soft-thresholds each column's norm."""

    def __init__(self, values: np.ndarray, penalty: float):
        self._values, self._penalty = values, penalty
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(
        self, gradient: np.ndarray, learning_rate: float, penalty_share: float
    ) -> None:
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * ((gradient**2).sum(axis=0) - self._square)
        step_sizes = learning_rate / (
            np.sqrt(self._square / (1 - _SQUARE_DECAY**self._steps)) + 1
        )
        self._values -= step_sizes * self._mean / (1 - _MEAN_DECAY**self._steps)
        norms = np.maximum(np.linalg.norm(self._values, axis=0), 1e-12)
        self._values *= np.maximum(
            1 - step_sizes * self._penalty * penalty_share / norms, 0
        )
