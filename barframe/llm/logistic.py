"""Logistic regression on a sparse sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 25
_CONJUGATE_STEPS = 25


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_dense(cls, dense: np.ndarray) -> "SparseMatrix":
        """Build a sparse matrix from the non-zero entries of a 2-D array."""
        rows, columns = np.nonzero(dense)
        return cls(dense.shape, rows, columns, dense[rows, columns])

    def beside(self, other: "SparseMatrix") -> "SparseMatrix":
        """Stack this matrix and ``other`` horizontally, with ``other`` on the right."""
        return SparseMatrix(
            (self.shape[0], self.shape[1] + other.shape[1]),
            np.append(self.rows, other.rows),
            np.append(self.columns, other.columns + self.shape[1]),
            np.append(self.values, other.values),
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply this matrix by a vector."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose of this matrix by a vector."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def fit_logistic(
    features: SparseMatrix, targets: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the weights that minimise log loss plus the L2 term ``penalties @ weights**2 / 2``.

    Penalties must be positive. Each Newton step is solved by conjugate gradient, then halved until it no longer
    increases the loss (backtracking line search).
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + penalties @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(probabilities - targets) + penalties * weights
        )
        step = _solve_conjugate_gradient(
            features, probabilities * (1 - probabilities), penalties, gradient
        )
        if gradient @ step < 1e-3:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    features: SparseMatrix,
    curvature: np.ndarray,
    penalties: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``Hessian @ x = gradient`` by conjugate gradient with a Jacobi preconditioner."""
    diagonal = (
        np.bincount(
            features.columns,
            features.values**2 * curvature[features.rows],
            len(penalties),
        )
        + penalties
    )
    solution = np.zeros_like(gradient)
    residual = gradient.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(_CONJUGATE_STEPS):
        if error <= 1e-3 * initial_error:
            break
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + penalties * direction
        )
        step_size = error / (direction @ hessian_product)
        solution += step_size * direction
        residual -= step_size * hessian_product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
