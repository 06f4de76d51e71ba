"""A factorization machine (Rendle 2010) for binary classification on sparse feature vectors."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

BATCH_ROWS = 64
MIN_STEPS = 200
LEARNING_RATE = 0.2
# AdaGrad epsilon. Keeps the first updates of a rare feature small to avoid overfitting to individual rows.
DAMPING = 1e-3
L2_PENALTY = 1e-3
INIT_SCALE = 0.02

# A row's distinct feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FactorizationMachine:
    """A linear weight and a latent vector per feature. Pairwise interactions are dot products of latent vectors."""

    weights: np.ndarray
    factors: np.ndarray

    def log_odds(self, row: SparseRow) -> float:
        """Return the logit, summing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        indices, values = row
        terms = self.factors[indices] * values[:, None]
        interactions = (np.square(terms.sum(axis=0)).sum() - np.square(terms).sum()) / 2
        return float(self.weights[indices] @ values + interactions)

    def probability(self, row: SparseRow) -> float:
        return (1 + math.tanh(self.log_odds(row) / 2)) / 2


def fit_factorization_machine(
    rows: Sequence[SparseRow],
    labels: Sequence[int],
    features: int,
    rank: int,
    epochs: int,
    seed: int,
) -> FactorizationMachine:
    """Minimize L2-regularized log loss with mini-batch AdaGrad. Features unseen in training get zero parameters."""
    rng = np.random.default_rng(seed)
    parameters = np.hstack(
        [np.zeros((features, 1)), rng.normal(0, INIT_SCALE, (features, rank))]
    )
    model = FactorizationMachine(parameters[:, 0], parameters[:, 1:])
    grad_sq_sum = np.zeros_like(parameters)
    gradient = np.zeros_like(parameters)
    seen = np.zeros(features, bool)
    num_epochs = (
        max(epochs, math.ceil(MIN_STEPS / math.ceil(len(rows) / BATCH_ROWS)))
        if rows
        else 0
    )
    for _ in range(num_epochs):
        for batch in batched(rng.permutation(len(rows)), BATCH_ROWS):
            in_batch = np.zeros(features, bool)
            for row_idx in batch:
                indices, values = rows[row_idx]
                terms = model.factors[indices] * values[:, None]
                logit_grad = (
                    np.hstack([np.ones((len(indices), 1)), terms.sum(axis=0) - terms])
                    * values[:, None]
                )
                gradient[indices] += (
                    (model.probability(rows[row_idx]) - labels[row_idx])
                    / len(batch)
                    * logit_grad
                )
                in_batch[indices] = True
            active = np.flatnonzero(in_batch)
            regularized_grad = gradient[active] + L2_PENALTY * parameters[active]
            grad_sq_sum[active] += np.square(regularized_grad)
            parameters[active] -= (
                LEARNING_RATE
                * regularized_grad
                / np.sqrt(grad_sq_sum[active] + DAMPING)
            )
            gradient[active], seen[active] = 0, True
    parameters[~seen] = 0
    return FactorizationMachine(model.weights.copy(), model.factors.copy())
