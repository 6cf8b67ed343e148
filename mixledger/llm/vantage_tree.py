"""Vantage-point trees over 64-bit fingerprints (Yianilos, 1993).

Each node splits fingerprints by Hamming distance to its vantage point. Those beyond its radius go
to the outer branch. Those within the radius plus ``max_distance`` go to the inner branch, so the
branches overlap at the boundary. By the triangle inequality, two fingerprints at most
``max_distance`` apart then share a branch, so no comparisons across branches are needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BITS = 64
_MAX_LEAF_POINTS = 256
_VANTAGE_CANDIDATES = 2
_MAX_COMPARISONS_PER_BLOCK = 2**20


class VantageTree(NamedTuple):
    """A tree stored as arrays indexed by node id, with the root at 0.

    ``inner`` is -1 for leaves. ``reach`` is the ``max_distance`` the tree was built with.
    """

    vantage: np.ndarray
    radius: np.ndarray
    inner: np.ndarray
    reach: int

    def leaves_of(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of leaf ids and points. A point near a boundary maps to several leaves."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while len(points):
            is_leaf = self.inner[nodes] < 0
            yield nodes[is_leaf], points[is_leaf]
            nodes, points = nodes[~is_leaf], points[~is_leaf]
            inner_mask, outer_mask = _split_masks(
                points, self.vantage[nodes], self.radius[nodes], self.reach
            )
            nodes = np.concatenate(
                [self.inner[nodes[inner_mask]], self.inner[nodes[outer_mask]] + 1]
            )
            points = np.concatenate([points[inner_mask], points[outer_mask]])


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))


def build_tree(
    points: np.ndarray, max_distance: int, max_leaf_size: int
) -> VantageTree:
    """Build a tree with at most ``max_leaf_size`` points per leaf, unless a leaf cannot be split."""
    rng = np.random.default_rng(0)
    nodes = [(0, 0, -1)]
    stack = [(0, points)]
    while stack:
        node, node_points = stack.pop()
        if len(node_points) > max_leaf_size and (
            split := _find_best_split(node_points, max_distance, rng)
        ):
            nodes[node] = (*split, len(nodes))
            for mask in _split_masks(node_points, *split, max_distance):
                stack.append((len(nodes), node_points[mask]))
                nodes.append((0, 0, -1))
    return VantageTree(*np.array(nodes, dtype=np.int64).T, max_distance)


def find_close_pairs(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j`` of points at most ``max_distance`` apart.

    A pair may be yielded more than once. The tree is traversed depth-first as it is built, so only
    one path is held in memory.
    """
    rng = np.random.default_rng(0)
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if len(node_points) > _MAX_LEAF_POINTS and (
            split := _find_best_split(node_points, max_distance, rng)
        ):
            stack += [
                indices[mask]
                for mask in _split_masks(node_points, *split, max_distance)
            ]
            continue
        block_size = max(1, _MAX_COMPARISONS_PER_BLOCK // max(1, len(node_points)))
        for start in range(0, len(node_points), block_size):
            distances = distance(
                node_points[start : start + block_size, None], node_points[start:]
            )
            left, right = np.divmod(
                np.flatnonzero(distances <= max_distance), distances.shape[1]
            )
            if (is_ordered := left < right).any():
                yield indices[start + left[is_ordered]], indices[
                    start + right[is_ordered]
                ]


def _split_masks(
    points: np.ndarray, vantage: np.ndarray, radius: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    distances = distance(points, vantage)
    return distances <= radius + max_distance, distances > radius


def _find_best_split(
    points: np.ndarray, max_distance: int, rng: np.random.Generator
) -> tuple[int, int] | None:
    """Return the vantage point and radius that minimise comparisons, or None if no split helps.

    Random bit patterns are tried as well as sampled points, because distances to a tight cluster
    of near-duplicates vary most from a distant vantage point.
    """
    random_candidates = np.frombuffer(
        rng.bytes(8 * _VANTAGE_CANDIDATES), dtype=np.int64
    )
    candidates = np.concatenate(
        [rng.choice(points, _VANTAGE_CANDIDATES), random_candidates]
    )
    cumulative_counts = np.cumsum(
        [
            np.bincount(distance(points, vantage), minlength=BITS + 1)
            for vantage in candidates
        ],
        axis=1,
    )
    comparisons = (
        cumulative_counts[:, max_distance:] ** 2
        + (len(points) - cumulative_counts[:, : BITS + 1 - max_distance]) ** 2
    )
    best_index, radius = np.unravel_index(comparisons.argmin(), comparisons.shape)
    return (
        (candidates[best_index], radius)
        if comparisons[best_index, radius] < len(points) ** 2
        else None
    )
