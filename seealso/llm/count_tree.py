"""An R-tree over count vectors that generates candidates for set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
sum of the element-wise minima of two vectors is an upper bound on the sets' overlap. The same sum
against a bounding box's upper corner bounds every set in that box (Zhang et al., "A
Transformation-based Framework for KNN Set Similarity Search").
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

NUM_TOKEN_GROUPS = 256
_FANOUT = 8


def count_vector(tokens: np.ndarray) -> np.ndarray:
    return np.bincount(tokens % NUM_TOKEN_GROUPS, minlength=NUM_TOKEN_GROUPS).astype(
        np.int32
    )


def meets_jaccard_threshold(overlap, size_sum, threshold_percent: int):
    """Check whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
    return 100 * overlap >= threshold_percent * (size_sum - overlap)


class CountTree:
    """R-tree bulk-loaded with sort-tile-recursive: slabs by set size, tiles by widest dimension."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        points = np.stack([count_vector(tokens) for tokens in sets])
        sizes = points.sum(axis=1)
        self._order = np.argsort(sizes, kind="stable")
        for start in range(0, len(sets), _FANOUT**2):
            slab = self._order[start : start + _FANOUT**2]
            widest_dim = np.ptp(points[slab], axis=0).argmax()
            slab[:] = slab[np.argsort(points[slab, widest_dim], kind="stable")]

        # Levels are ordered root first and store each box's upper corner and minimum set size.
        self._levels = [(points[self._order], sizes[self._order])]
        while len(self._levels[0][0]) > _FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(corners), _FANOUT)
            parent_level = np.maximum.reduceat(corners, starts), np.minimum.reduceat(
                min_sizes, starts
            )
            self._levels.insert(0, parent_level)

    def candidates(self, tokens: np.ndarray, threshold_percent: int) -> np.ndarray:
        """Return the indices of sets whose Jaccard upper bound meets the threshold, highest first."""
        query = count_vector(tokens)
        nodes = np.zeros(1, np.int64)
        for corners, min_sizes in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            overlap_bounds = np.minimum(corners[nodes], query).sum(axis=1)
            size_sums = len(tokens) + min_sizes[nodes]
            is_candidate = meets_jaccard_threshold(
                overlap_bounds, size_sums, threshold_percent
            )
            nodes = nodes[is_candidate]
        return self._order[
            nodes[
                np.argsort(
                    -overlap_bounds[is_candidate] / size_sums[is_candidate],
                    kind="stable",
                )
            ]
        ]
