"""Unit vector quantization for estimating cosine similarity with a known error bound (Gao and Long 2024).

Each vector is randomly rotated and quantized to its sign bits, a hypercube vertex. The cosine between the vector and
that vertex is stored as a correction factor. The vertex's dot product with any query vector, divided by the factor,
is an unbiased estimate of their cosine similarity for any data distribution. For use as a query, each vector also
stores its coordinates quantized to four bits, with stochastic rounding to avoid adding bias.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabwright.llm.buffers import build_binary_array, flatten_bytes

_MIDDLE_LEVEL = 7.5


class Rotation:
    """A uniformly random rotation of ``width``-dimensional vectors, padded to a multiple of 64 dimensions."""

    def __init__(self, width: int, seed: int) -> None:
        rng = np.random.default_rng([seed, width])
        self.size = 64 * math.ceil(width / 64)
        q, r = np.linalg.qr(rng.normal(size=(self.size, width)))
        self.matrix = (q * np.sign(r.diagonal())).T
        self.dither = rng.random(self.size)

    def encode(self, unit_vectors: np.ndarray) -> pa.Array:
        """Quantize each row and return the codes as a binary column."""
        rotated = unit_vectors @ self.matrix
        records = np.empty(len(unit_vectors), _record_dtype(self.size))
        records["signs"] = np.packbits(rotated > 0, axis=1)
        records["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(self.size)
        records["step"] = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
        levels = np.clip(
            rotated / records["step"][:, None] + _MIDDLE_LEVEL + self.dither, 0, 15
        ).astype(np.uint8)
        records["levels"] = (
            levels[:, : self.size // 2] << 4 | levels[:, self.size // 2 :]
        )
        return build_binary_array(
            records.view(np.uint8), records.itemsize * np.arange(len(records) + 1)
        )


@dataclass(frozen=True)
class QuantizedVectors:
    """Decoded vectors of equal dimension: vertices divided by their correction factors, and dequantized coordinates."""

    corners: np.ndarray
    factors: np.ndarray
    rounded: np.ndarray
    steps: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> QuantizedVectors:
        """Decode a non-empty column produced by :meth:`Rotation.encode`."""
        data, offsets = flatten_bytes(column)
        n_dims = int(offsets[1] - _record_dtype(0).itemsize) * 8 // 5
        records = data.view(_record_dtype(n_dims))
        factors = records["factor"]
        steps = records["step"]
        signs = 2 * np.unpackbits(records["signs"], axis=1).astype(np.float32) - 1
        levels = (
            np.hstack([records["levels"] >> 4, records["levels"] & 15]).astype(
                np.float32
            )
            - _MIDDLE_LEVEL
        )
        return cls(
            signs / (math.sqrt(n_dims) * factors[:, None]),
            factors,
            levels * steps[:, None],
            steps,
        )

    def estimates(self, left: slice, right: slice) -> np.ndarray:
        """Estimate the pairwise cosine similarities between the ``left`` and ``right`` vectors."""
        return self.corners[left] @ self.rounded[right].T

    def deviations(self, left: slice, right: slice, min_cosine: float) -> np.ndarray:
        """Bound the standard deviations of :meth:`estimates` for pairs with a true cosine of at least ``min_cosine``.

        Sign quantization error only affects the component of the right vector orthogonal to the left one, so
        estimates are most accurate for similar pairs. The error is sub-Gaussian.
        """
        factors = self.factors[left, None]
        sign_variance = (
            np.maximum(1 - factors**2, 0)
            * (1 - min_cosine**2)
            / (self.corners.shape[1] - 1)
        )
        return np.sqrt(sign_variance + (self.steps[right] / 2) ** 2) / factors

    def may_reach(
        self, left: slice, right: slice, min_cosine: float, z_score: float
    ) -> np.ndarray:
        """Flag pairs whose estimates in both directions are at most ``z_score`` deviations below ``min_cosine``."""

        def flag_candidates(rows: slice, columns: slice) -> np.ndarray:
            return (
                self.estimates(rows, columns)
                + z_score * self.deviations(rows, columns, min_cosine)
                >= min_cosine
            )

        forward_mask = flag_candidates(left, right)
        return (
            forward_mask
            & (forward_mask if left == right else flag_candidates(right, left)).T
        )


def _record_dtype(n_dims: int) -> np.dtype:
    return np.dtype(
        [
            ("factor", "<f4"),
            ("step", "<f4"),
            ("signs", "u1", (n_dims // 8,)),
            ("levels", "u1", (n_dims // 2,)),
        ]
    )
