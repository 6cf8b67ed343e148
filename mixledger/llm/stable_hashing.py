"""Multi-probe locality-sensitive hashing (LSH) with Gaussian projections (Lv et al., 2007)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class HashTables(NamedTuple):
    """LSH tables in which each hash quantizes a random projection into slots.

    A bucket combines one slot from every hash in a table. Vectors are first mapped to the unit
    sphere, which reduces maximum inner product search to nearest neighbour search (Neyshabur and
    Srebro, 2015).
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    largest_norm: float

    @classmethod
    def draw(
        cls,
        num_tables: int,
        num_hashes: int,
        dimensions: int,
        slot_width: float,
        largest_norm: float,
        seed: int,
    ) -> HashTables:
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((num_tables, dimensions + 1, num_hashes)) / slot_width,
            rng.random((num_tables, num_hashes)),
            rng.integers(2**63, size=(num_tables, num_hashes)),
            largest_norm,
        )

    def coarsened(self, num_hashes: int) -> HashTables:
        """Return the tables with only their first ``num_hashes`` hashes, giving larger buckets."""
        return HashTables(
            *(array[..., :num_hashes] for array in self[:3]), self.largest_norm
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket of each vector in each table."""
        slots = np.floor(
            self._projected(project_to_unit_sphere(vectors, self.largest_norm))
        ).astype(np.int64)
        return (slots * self.multipliers).sum(axis=2)

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return the top ``count`` buckets per query and table, likeliest to hold neighbours first.

        A neighbour's projection is Gaussian around the query's, so the log-probability cost of
        moving one slot down or up is the squared distance to that slot. Costs are additive across
        hashes, so the lowest-cost perturbations can be built up one hash at a time.
        """
        projections = self._projected(project_to_unit_sphere(queries))
        slots = np.floor(projections)
        buckets = (slots.astype(np.int64) * self.multipliers).sum(axis=2, keepdims=True)
        costs = np.zeros(buckets.shape)
        for slot_offset, stride in zip(
            (projections - slots).T, self.multipliers.T, strict=True
        ):
            slot_offset = slot_offset.T[..., None]
            stride = stride[:, None]
            costs = np.dstack(
                [costs, costs + slot_offset**2, costs + (1 - slot_offset) ** 2]
            )
            buckets = np.dstack([buckets, buckets - stride, buckets + stride])
            top_indices = np.argsort(costs, axis=2, kind="stable")[..., :count]
            costs, buckets = (
                np.take_along_axis(array, top_indices, axis=2)
                for array in (costs, buckets)
            )
        return buckets

    def _projected(self, points: np.ndarray) -> np.ndarray:
        return (points @ self.directions).swapaxes(0, 1) + self.offsets


def project_to_unit_sphere(
    vectors: np.ndarray, largest_norm: float | None = None
) -> np.ndarray:
    """Divide vectors by ``largest_norm`` and append a component that makes them unit length.

    Queries omit ``largest_norm`` and are only normalised, so their extra component is zero.
    """
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = largest_norm or np.maximum(norms, np.finfo(float).tiny)
    return np.hstack(
        [vectors / scale, np.sqrt(np.maximum(0, 1 - (norms / scale) ** 2))]
    )
