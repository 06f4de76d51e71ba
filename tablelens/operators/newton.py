"""L2-regularized logistic regression using Newton's method, which converges in a few scans at any feature scale.

In each scan, tasks compute partial sums of the loss, gradient and Hessian, and Spark aggregates them.
The Hessian grows quadratically with the number of coefficients, so this suits models with few coefficients.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelens.operators.geometry import as_matrix, row_outer_products, row_slices
from tablelens.workspace import cached, ship_package

log = logging.getLogger(__name__)

# Stop once the squared Newton decrement is within this fraction of the loss. That final step is still applied,
# and roughly squares the remaining error (quadratic convergence).
TOLERANCE = 1e-11
MAX_SCANS = 100


def fit_newton(
    examples: DataFrame, class_sizes: np.ndarray, means: np.ndarray, binary: bool
) -> np.ndarray:
    """Fit ``(label, features)`` and return one coefficient row per class (a single row if ``binary``), intercept last.

    Softmax probabilities are invariant to a common shift, and the penalty makes the weights sum to zero across
    classes. The model is therefore parameterized by class *contrasts*, which have a unique optimum. Features are
    centered on their ``means`` during the fit.
    """
    num_classes = len(class_sizes)
    basis = (
        np.array([[0.0], [1.0]])
        if binary
        else np.linalg.svd(np.ones((1, num_classes)))[2][1:].T
    )
    terms = np.zeros((num_classes - 1, len(means) + 1))
    terms[:, -1] = np.log(class_sizes / class_sizes[0]) @ basis
    penalty_mask = np.tile(np.append(np.ones(len(means)), 0), num_classes - 1)

    ship_package(examples.sparkSession)
    best_terms = terms.ravel()
    best_loss = np.inf
    step = np.zeros(terms.size)
    with cached(examples):
        for _ in range(MAX_SCANS):
            candidate = best_terms - step
            loss, gradient, hessian = _derivatives(
                examples, candidate.reshape(terms.shape), basis, means
            )
            loss += penalty_mask @ candidate**2 / 2
            if not (loss <= best_loss and np.isfinite(hessian).all()):
                step /= 2
                continue
            gradient, hessian = gradient + penalty_mask * candidate, hessian + np.diag(
                penalty_mask
            )
            scale = np.sqrt(np.maximum(hessian.diagonal(), np.finfo(float).tiny))
            best_terms, best_loss = candidate, loss
            step = (
                np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0]
                / scale
            )
            if step @ gradient <= TOLERANCE * loss:
                best_terms = best_terms - step
                break
        else:
            log.warning("the logistic fit has not converged in %d scans", MAX_SCANS)
    coefficients = (
        best_terms.reshape(terms.shape)
        if binary
        else basis @ best_terms.reshape(terms.shape)
    )
    coefficients[:, -1] -= coefficients[:, :-1] @ means
    return coefficients


def _derivatives(
    examples: DataFrame, terms: np.ndarray, basis: np.ndarray, means: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, its gradient and its Hessian at the coefficients ``terms``."""
    size = terms.size

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + size + size * size)
        for batch in batches:
            labels = batch["label"].to_numpy()
            features = as_matrix(batch["features"], len(means))[1]
            inputs = np.column_stack([features - means, np.ones(len(labels))])
            for row_slice in row_slices(len(labels), max(terms.shape) ** 2):
                sums += _compute_loss_and_derivatives(
                    inputs[row_slice], labels[row_slice], terms, basis
                )
        yield pa.record_batch({"place": np.arange(len(sums)), "part": sums})

    partial_sums = examples.mapInArrow(sum_partition, "place long, part double")
    sums = (
        partial_sums.groupBy("place")
        .agg(F.sum("part").alias("sum"))
        .toArrow()
        .sort_by("place")["sum"]
        .to_numpy()
    )
    return sums[0], sums[1 : 1 + size], sums[1 + size :].reshape(size, size)


def _compute_loss_and_derivatives(
    inputs: np.ndarray, labels: np.ndarray, terms: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    logits = inputs @ (basis @ terms).T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    probs = np.exp(log_probs)
    expected = probs @ basis
    covariance = probs @ row_outer_products(basis) - row_outer_products(expected)
    num_contrasts, num_inputs = terms.shape
    hessian = (
        (covariance.T @ row_outer_products(inputs))
        .reshape(num_contrasts, num_contrasts, num_inputs, num_inputs)
        .transpose(0, 2, 1, 3)
    )
    loss = -log_probs[np.arange(len(labels)), labels].sum()
    return np.concatenate(
        [[loss], ((expected - basis[labels]).T @ inputs).ravel(), hessian.ravel()]
    )
