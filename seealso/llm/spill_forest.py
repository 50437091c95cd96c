"""A forest of random-projection trees with overlapping splits (spill trees).

Each node splits its vectors by its own random hyperplane, and vectors close to the plane are
assigned to both children (Liu, Moore, Gray and Yang, "An investigation of practical approximate
nearest neighbor algorithms"). Hyperplanes are derived from the seed and the node's path, so trees
are never stored and any task can route any vector. All planes pass through the origin, so the
probability that two vectors share a leaf depends only on their angle, not on the rest of the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from seealso.llm.batches import mix, find_run_starts

# A node ID stores the binary heap index in this many low bits and the tree index in the high bits.
_PATH_BITS = 48
_QUADRATURE_POINTS = 2_000


@dataclass(frozen=True)
class SpillForest:
    """Spill trees deep enough to average ``leaf_size`` vectors per leaf.

    ``spill`` is the fraction of vectors that a split assigns to both children. The number of trees
    is chosen so that a pair exactly at the similarity threshold is found with probability
    ``recall``; more similar pairs have a higher recall.
    """

    leaf_size: int = 256
    spill: float = 0.05
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if self.leaf_size < 1 or not 0 <= self.spill < 0.5 or not 0 < self.recall < 1:
            raise ValueError(
                f"{self} needs leaf_size >= 1, 0 <= spill < 0.5 and 0 < recall < 1"
            )

    @property
    def child_share(self) -> float:
        """The fraction of a node's vectors assigned to each child."""
        return (1 + self.spill) / 2

    def trees_by_depth(self, threshold: float, max_depth: int) -> np.ndarray:
        """Return the tree count needed for the recall at cosine ``threshold``, indexed by depth."""
        survival_prob = self._split_survival(threshold)
        miss_probs = (1 - survival_prob ** np.arange(max_depth + 1)).clip(1e-300)
        return np.ceil(math.log(1 - self.recall) / np.log(miss_probs)).astype(int)

    def descend(
        self, vectors: np.ndarray, trees: range, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Route unit vectors through ``trees`` and return each assignment's row index and leaf ID.

        Leaf IDs increase with the tree index.
        """
        margin = NormalDist().inv_cdf(self.child_share)
        rows = np.repeat(np.arange(len(vectors)), len(trees))
        roots = np.tile(np.array(trees, np.int64) << _PATH_BITS, len(vectors))
        heap_idx = np.ones(len(rows), np.int64)
        for _ in range(depth):
            nodes, node_idx = np.unique(roots + heap_idx, return_inverse=True)
            normals = self._normals(nodes, vectors.shape[1])[node_idx]
            projections = np.einsum("rd,rd->r", vectors[rows], normals)
            selected, sides = np.nonzero(
                np.column_stack([projections < margin, projections >= -margin])
            )
            rows = rows[selected]
            roots = roots[selected]
            heap_idx = 2 * heap_idx[selected] + sides
        return rows, roots + heap_idx

    def met_before(self, vectors: np.ndarray, leaf: int) -> np.ndarray:
        """Return a mask of the vector pairs in ``leaf`` that also share a leaf with a lower ID."""
        tree, heap_idx = divmod(leaf, 1 << _PATH_BITS)
        rows, leaves = self.descend(
            vectors, range(tree + 1), depth=heap_idx.bit_length() - 1
        )
        rows = rows[leaves < leaf]
        earlier_leaves, leaf_idx = np.unique(leaves[leaves < leaf], return_inverse=True)

        n_bytes = math.ceil(len(vectors) / 8)
        leaf_bitmaps = np.zeros((len(earlier_leaves), n_bytes), np.uint8)
        np.bitwise_or.at(
            leaf_bitmaps, (leaf_idx, rows // 8), (128 >> rows % 8).astype(np.uint8)
        )
        pair_bitmaps = np.zeros((len(vectors), n_bytes), np.uint8)
        starts = find_run_starts(rows)
        pair_bitmaps[rows[starts]] = np.bitwise_or.reduceat(
            leaf_bitmaps[leaf_idx], starts
        )
        return np.unpackbits(pair_bitmaps, axis=1, count=len(vectors)).view(bool)

    def _normals(self, nodes: np.ndarray, dimensions: int) -> np.ndarray:
        """Generate a standard normal vector per node from hashes, using the Box-Muller method."""
        node_seeds = mix(mix(nodes.astype(np.uint64), np.uint64(self.seed % 2**64)))
        bits = mix(mix(node_seeds[:, None] + np.arange(dimensions, dtype=np.uint64)))
        u1, u2 = ((half + 0.5) / 2**32 for half in np.divmod(bits, np.uint64(2**32)))
        return np.sqrt(-2 * np.log(u1)) * np.cos(2 * np.pi * u2)

    def _split_survival(self, cosine: float) -> float:
        """Return the probability that two vectors share at least one child after a split.

        Their projections onto the plane's normal are standard normal with correlation ``cosine``.
        They are separated if one is above ``margin`` and the other is below ``-margin``.
        """
        normal = NormalDist()
        margin = normal.inv_cdf(self.child_share)
        tail_prob = 1 - self.child_share
        conditional_std = math.sqrt(max(1 - cosine**2, 1e-30))
        quantiles = (np.arange(_QUADRATURE_POINTS) + 0.5) / _QUADRATURE_POINTS
        projections = (normal.inv_cdf(1 - tail_prob * q) for q in quantiles)
        separation_probs = [
            normal.cdf((-margin - cosine * z) / conditional_std) for z in projections
        ]
        return 1 - 2 * tail_prob * float(np.mean(separation_probs))
