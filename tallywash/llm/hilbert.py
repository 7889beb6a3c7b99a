"""Shifted Hilbert curves over random projections of L2-normalized vectors.

Each curve defines an ordering in which vectors at a small angle tend to be close. If one curve
separates two nearby vectors, another with a different projection and shift is unlikely to.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tallywash.llm.vectors import to_scaled_matrix

# Number of grid axes per curve, and bits of resolution per axis.
AXES, BITS = 15, 4

# Maximum shift of a curve, as a fraction of the data range on an axis.
SHIFT = 0.25

# Projections use far more memory than the input vectors, so they are computed in batches.
_PROJECTION_BATCH_ROWS = 1024


@dataclass(frozen=True)
class HilbertCurves:
    """Fitted parameters for each axis of each curve: direction, mean, standard deviation, shift."""

    directions: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, vectors: pa.ChunkedArray, num_curves: int, seed: int) -> Self:
        """Fit `num_curves` curves to a sample, with random axes orthogonal within each curve."""
        sample = _l2_normalize(vectors) if len(vectors) else np.ones((1, 1))
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        bases = np.linalg.qr(rng.normal(size=(num_curves, max(dim, AXES), AXES)))[0]
        directions = np.hstack(bases)[:dim]
        projections = sample @ directions
        shifts = rng.uniform(0, SHIFT, directions.shape[1])
        return cls(
            directions, projections.mean(axis=0), projections.std(axis=0) + 1e-9, shifts
        )

    def keys(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return a matrix of Hilbert keys with one row per vector and one column per curve."""
        dim = len(self.directions)
        num_curves = len(self.shifts) // AXES
        keys = np.empty((len(vectors), num_curves), np.int64)
        for start in range(0, len(vectors), _PROJECTION_BATCH_ROWS):
            batch = slice(start, start + _PROJECTION_BATCH_ROWS)
            projections = _l2_normalize(vectors[batch], dim)[:, :dim] @ self.directions
            # Approximate the normal CDF so that the cells along each axis are evenly populated.
            quantiles = (
                1 + np.tanh(0.85 * (projections - self.centres) / self.spreads)
            ) / 2
            cells = ((quantiles + self.shifts) * (2**BITS / (1 + SHIFT))).astype(
                np.uint8
            )
            keys[batch] = hilbert_keys(cells.reshape(-1, AXES), BITS).reshape(
                -1, num_curves
            )
        return keys


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            invert_mask = (axis >> bit & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (invert_mask ^ low_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys, parity = np.zeros(len(cells), np.int64), 0
    for bit in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ (axis >> bit & 1)
            keys = keys << 1 | parity
    return keys


def _l2_normalize(vectors: pa.Array | pa.ChunkedArray, min_dim: int = 1) -> np.ndarray:
    matrix = to_scaled_matrix(vectors, min_dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
