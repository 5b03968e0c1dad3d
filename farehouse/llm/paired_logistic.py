"""Logistic regression with a logit pairing penalty on pairs of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from farehouse.errors import NotConverged

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 200
# A weak prior on the intercept keeps the fit finite when all labels are the same.
_INTERCEPT_PRECISION = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_arrow(cls, array: pa.Array, num_cols: int) -> SparseRows:
        """Build a matrix from the Arrow representation produced by ``to_arrow``."""
        columns, values = (field.to_numpy() for field in array.flatten().flatten())
        return cls(
            array.value_parent_indices().to_numpy(),
            columns,
            values,
            (len(array), num_cols),
        )

    def to_arrow(self) -> pa.Array:
        """Convert each row to an Arrow list of (``column``, ``value``) structs."""
        fields = [
            pa.array(self.columns, pa.int32()),
            pa.array(self.values.astype(np.float32)),
        ]
        offsets = np.searchsorted(self.rows, np.arange(self.shape[0] + 1)).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(offsets, entries)

    def __sub__(self, other: SparseRows) -> SparseRows:
        coords = np.concatenate(
            [matrix.rows << 32 | matrix.columns for matrix in (self, other)]
        )
        coords, inverse = np.unique(coords, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        coords = coords[values != 0]
        values = values[values != 0]
        return SparseRows(coords >> 32, coords & 0xFFFFFFFF, values, self.shape)

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by ``vector``."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray, power: int = 1) -> np.ndarray:
        """Multiply the transposed matrix, raised elementwise to ``power``, by ``vector``."""
        return np.bincount(
            self.columns, self.values**power * vector[self.rows], self.shape[1]
        )


def logistic(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_paired_logistic(
    features: SparseRows, labels: np.ndarray, diffs: SparseRows, precisions: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the model with Newton's method and return its weights and intercept.

    The objective sums the log loss, the pairing penalty ``0.5 * sum((diffs @ weights)**2)`` and the
    L2 penalty ``0.5 * sum(precisions * weights**2)``. Each row of ``diffs`` is the difference
    between the features of two texts that should receive the same score.
    """
    precisions = np.append(precisions, _INTERCEPT_PRECISION)

    def compute_logits(params: np.ndarray) -> np.ndarray:
        return features.times(params) + params[-1]

    def multiply_transposed(vector: np.ndarray, power: int = 1) -> np.ndarray:
        return np.append(features.transposed_times(vector, power), vector.sum())

    def compute_penalty_grad(params: np.ndarray) -> np.ndarray:
        return precisions * params + np.append(
            diffs.transposed_times(diffs.times(params)), 0
        )

    def compute_loss(params: np.ndarray) -> float:
        margins = (1 - 2 * labels) * compute_logits(params)
        return np.logaddexp(0, margins).sum() + 0.5 * params @ compute_penalty_grad(
            params
        )

    penalty_diagonal = precisions + np.append(
        diffs.transposed_times(np.ones(diffs.shape[0]), 2), 0
    )
    params = np.zeros(len(precisions))
    for _ in range(_MAX_NEWTON_STEPS):
        probs = logistic(compute_logits(params))
        gradient = multiply_transposed(probs - labels) + compute_penalty_grad(params)
        curvature = probs * (1 - probs)
        step = _conjugate_gradients(
            lambda v, weights=curvature: multiply_transposed(
                weights * compute_logits(v)
            )
            + compute_penalty_grad(v),
            gradient,
            diagonal=multiply_transposed(curvature, 2) + penalty_diagonal,
        )
        current_loss = compute_loss(params)
        if gradient @ step <= _TOLERANCE * (1 + current_loss):
            return params[:-1], float(params[-1])
        while compute_loss(params - step) > current_loss - 0.1 * (gradient @ step):
            step /= 2
        params -= step
    raise NotConverged("The toxicity classifier did not settle.")


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by preconditioned CG, accurately enough for a Newton step."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > 1e-4 * initial_norm_sq:
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        norm_sq, prev_norm_sq = residual @ (residual / diagonal), norm_sq
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    return solution
