"""Geometry helpers for the subspace join: rotated blocks of integer coordinates, and a grid over one block.

Coordinates are quantized to integers once. Every task then computes identical distances and midpoints, so each pair
is assigned to exactly one task. The distance budget is padded by the worst-case rounding error.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist
from typing import Self

import numpy as np

BLOCK_DIMS = 8

# Mean-centered unit vectors have coordinates in [-2, 2], which this factor scales to the int16 range.
_QUANTIZATION_SCALE = 2**14 - 1
_ROTATION_SEED = 0


def count_blocks(n_dims: int) -> int:
    """Return the number of blocks in a vector. The last block may be zero-padded."""
    return math.ceil(n_dims / BLOCK_DIMS)


def block_distance_budget(threshold: float, n_dims: int) -> int:
    """Return the per-block squared distance budget for unit vectors with cosine similarity ``threshold``."""
    radius = math.sqrt(2 * (1 - threshold) / count_blocks(n_dims))
    return math.ceil((radius * _QUANTIZATION_SCALE + math.sqrt(BLOCK_DIMS) + 1) ** 2)


def rotation_matrix(n_dims: int) -> np.ndarray:
    """Return a seeded random rotation that preserves distances and spreads variance evenly across blocks."""
    size = count_blocks(n_dims) * BLOCK_DIMS
    q, r = np.linalg.qr(
        np.random.default_rng(_ROTATION_SEED).standard_normal((size, size))
    )
    return (q * np.sign(np.diag(r)))[:n_dims]


def quantize(rotated: np.ndarray) -> np.ndarray:
    """Quantize rotated differences of unit vectors to 16-bit integers."""
    return np.rint(rotated * _QUANTIZATION_SCALE).astype("<i2")


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between left and right points. These integers are exact in float64."""
    left = left.astype(np.float64)
    right = right.astype(np.float64)
    distances = left @ (-2 * right.T)
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


@dataclass(frozen=True)
class Grid:
    """A grid over one block, defined by per-axis bin edges. A pair is assigned to the cell containing its midpoint."""

    bounds: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, depth: int, spread: float) -> Self:
        """Build ``2 ** depth`` cells, balanced for normally distributed axes with standard deviation ``spread``."""
        normal = NormalDist(0, max(1.0, spread * _QUANTIZATION_SCALE))
        bins_per_axis = (
            2 ** ((depth + axis) // BLOCK_DIMS) for axis in range(BLOCK_DIMS)
        )
        quantiles = (
            [round(normal.inv_cdf(i / n_bins)) for i in range(1, n_bins)]
            for n_bins in bins_per_axis
        )
        return cls(
            tuple(
                np.array([-np.inf, *inner_edges, np.inf]) for inner_edges in quantiles
            )
        )

    def cells_near(
        self, points: np.ndarray, budget: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's row index with every cell that could contain its midpoint with a point within budget."""
        rows = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        slack = np.full(len(points), budget / 4)
        radius = math.sqrt(budget) / 2 + 1
        for values, bounds in zip(points.T.astype(np.float64), self.bounds):
            starts = np.searchsorted(bounds, values - radius) - 1
            stops = np.searchsorted(bounds, values + radius)
            n_bins = (stops - starts)[rows]
            source = np.repeat(np.arange(len(rows)), n_bins)
            rows = rows[source]
            bins = (
                starts[rows]
                + np.arange(len(source))
                - (np.cumsum(n_bins) - n_bins)[source]
            )
            slack = slack[source] - np.square(
                values[rows] - np.clip(values[rows], bounds[bins], bounds[bins + 1])
            )
            cells = cells[source] * (len(bounds) - 1) + bins
            rows = rows[slack >= 0]
            cells = cells[slack >= 0]
            slack = slack[slack >= 0]
        return rows, cells

    def holds_midpoints(
        self, cell: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the left-right pairs whose midpoint lies in ``cell``."""
        in_cell = np.ones((len(left), len(right)), bool)
        bins = np.unravel_index(cell, [len(bounds) - 1 for bounds in self.bounds])
        for axis, (bin_index, bounds) in enumerate(zip(bins, self.bounds)):
            if len(bounds) > 2:
                sums = left[:, axis, None].astype(np.float64) + right[:, axis]
                in_cell &= (2 * bounds[bin_index] <= sums) & (
                    sums < 2 * bounds[bin_index + 1]
                )
        return in_cell
