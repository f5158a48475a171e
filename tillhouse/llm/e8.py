"""Locality-sensitive hashing of unit vectors into cells of the E8 lattice.

Uses the decoder from Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice
Quantizers and Codes" (1982).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest lattice vectors: the offsets from a cell to the neighbours that share a face with it.
ROOTS = np.array(
    [point for point in product((-1, 0, 1), repeat=8) if point.count(0) == 6]
    + [point for point in product((-0.5, 0.5), repeat=8) if sum(point) % 2 == 0]
)
# Dot products of unit vectors on this grid are exact in double precision, regardless of summation order.
GRID_STEP = 2.0**-24


def _snap_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values / GRID_STEP) * GRID_STEP


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(-1, keepdims=True)
    return rounded + is_max_error * np.copysign(
        rounded.sum(-1, keepdims=True) % 2, error
    )


def nearest_lattice_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 lattice point to each input point. The last axis holds the eight coordinates."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    int_sq_dist, half_sq_dist = (
        np.square(points - p).sum(-1, keepdims=True) for p in (integer, half_integer)
    )
    return np.where(int_sq_dist <= half_sq_dist, integer, half_integer)


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH. Each table projects a vector to `8 * blocks` dimensions and decodes each block.

    A vector is assigned to its home cell and the `probes` nearest neighbouring cells. `spread` is the
    standard deviation, per projected coordinate, of the difference between two vectors at the distance
    threshold. Increasing `blocks` or `spread` reduces false positives; increasing `tables` or `probes`
    improves recall.
    """

    tables: int = 10
    blocks: int = 3
    probes: int = 7
    spread: float = 0.15
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray, near_distance: float) -> np.ndarray:
        """Return one row of cell ids per unit vector, concatenated in table order."""
        return np.hstack(
            [
                self.cells_in(table_idx, unit_vectors, near_distance)
                for table_idx in range(self.tables)
            ]
        )

    def cells_in(
        self, table_idx: int, unit_vectors: np.ndarray, near_distance: float
    ) -> np.ndarray:
        """Return each unit vector's home cell id in one table, followed by its probed cell ids.

        Later tables have higher ids. All matrix products are exact, so a vector's cells do not depend
        on the other vectors in the batch.
        """
        num_vectors, dimension = unit_vectors.shape
        rng = np.random.default_rng([self.seed, dimension, table_idx])
        padded_dim = max(dimension, 8 * self.blocks)
        projection, _ = np.linalg.qr(rng.standard_normal((padded_dim, 8 * self.blocks)))
        scale = np.sqrt(padded_dim) * self.spread / near_distance
        projected = (
            _snap_to_grid(unit_vectors) @ _snap_to_grid(projection[:dimension]) * scale
        )
        points = _snap_to_grid(
            projected.reshape(num_vectors, self.blocks, 8)
            + rng.uniform(0, 2, (self.blocks, 8))
        )
        nearest = nearest_lattice_points(points)
        # The hash is linear in the coordinates, so each neighbour's hash takes a single addition.
        multipliers = rng.integers(-(2**63), 2**63, (self.blocks, 8))
        home_hashes = ((2 * nearest).astype(np.int64) * multipliers).sum((1, 2))[
            :, None
        ] + rng.integers(2**63)
        hash_deltas = (multipliers @ (2 * ROOTS.T).astype(np.int64)).ravel()
        hashes = np.hstack(
            [
                home_hashes,
                home_hashes + hash_deltas[self._nearest_faces(points - nearest)],
            ]
        )
        ids_per_table = (2**63 - 1) // self.tables
        return table_idx * ids_per_table + hashes % ids_per_table

    def _nearest_faces(self, residuals: np.ndarray) -> np.ndarray:
        """Return indices of the `probes` roots, across all blocks, best aligned with each vector's residuals."""
        alignment = (residuals.reshape(-1, 8) @ ROOTS.T).reshape(len(residuals), -1)
        tie_break = np.linspace(0, GRID_STEP / 4, alignment.shape[1])
        return np.argpartition(tie_break - alignment, self.probes, axis=1)[
            :, : self.probes
        ]
