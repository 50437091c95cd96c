"""A cone tree that gives upper bounds on a query's dot products with groups of vectors.

Vectors are clustered by direction, and each cluster is subdivided into leaves. Every node is
bounded by a cone around its centroid (Ram and Gray, "Maximum inner-product search using cone
trees"). An outlier widens its cluster's cone but only one of that cluster's leaves, so the leaves
prune far more candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.operators.dense import to_matrix, map_rows, sum_over_rows, normalize_rows
from seealso.sources.scratch import materialize

# Centroids are serialized with every task, so cap their number. Larger inputs get larger nodes.
MAX_CLUSTERS = 1_024
MAX_LEAF_SEEDS = 16_384
MIN_VECTORS_PER_SEED = 4
CLUSTERING_STEPS = 3

# Allows for the floating-point error of arccos at angles near zero.
_BOUND_MARGIN = 1e-6

# Maps (centroids, matrix) to the index of the centroid assigned to each row.
_AssignmentFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Cones:
    """Each node's unit centroid, maximum member angle from that centroid, and member count."""

    centres: np.ndarray
    widths: np.ndarray
    sizes: np.ndarray

    def where(self, mask: np.ndarray) -> Cones:
        return Cones(self.centres[mask], self.widths[mask], self.sizes[mask])

    def closest(self, queries: np.ndarray, wanted: int) -> np.ndarray:
        """Return a mask of each query's nearest nodes, enough to cover ``wanted`` vectors."""
        # einsum sums in a fixed order, so the mask does not depend on how queries are batched.
        similarities = np.einsum("qd,cd->qc", queries, self.centres)
        order = np.argsort(-similarities, axis=1, kind="stable")
        preceding_counts = np.cumsum(self.sizes[order], axis=1) - self.sizes[order]
        return np.take_along_axis(
            preceding_counts < wanted, np.argsort(order, axis=1), axis=1
        )

    def reaching(self, queries: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
        """Return a mask of the cones whose dot product upper bound meets each query's cutoff.

        The bound assumes that member vectors have a norm of at most one.
        """
        angles = np.arccos((normalize_rows(queries) @ self.centres.T).clip(-1, 1))
        cosines = np.cos((angles - self.widths).clip(0)).clip(0)
        upper_bounds = (
            np.linalg.norm(queries, axis=1, keepdims=True) * cosines + _BOUND_MARGIN
        )
        return upper_bounds >= cutoffs[:, None]


@dataclass(frozen=True)
class ConeTree:
    """A two-level tree of ``clusters`` and the non-empty ``leaves`` of each cluster."""

    clusters: Cones
    leaves: list[Cones]

    def reaching(self, queries: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
        """Return a mask of the clusters whose own bound and any leaf bound meet a query's cutoff."""
        mask = self.clusters.reaching(queries, cutoffs)
        for cluster in np.flatnonzero(mask.any(axis=0)):
            query_indices = np.flatnonzero(mask[:, cluster])
            leaf_mask = self.leaves[cluster].reaching(
                queries[query_indices], cutoffs[query_indices]
            )
            mask[query_indices, cluster] = leaf_mask.any(axis=1)
        return mask


def build_cone_tree(vectors: DataFrame) -> tuple[DataFrame, ConeTree]:
    """Build a cone tree and return the vectors with their ``cluster``, along with the tree.

    ``vectors`` must be non-empty and have ``id`` and ``values`` columns. Each level runs a few
    iterations of spherical k-means over all rows. Leaves are seeded from a hash-based sample of
    the vectors, so larger clusters get more leaves.
    """
    n_vectors = vectors.count()
    n_clusters = min(2 * math.isqrt(n_vectors), MAX_CLUSTERS)
    n_seeds = n_clusters + min(n_vectors // MIN_VECTORS_PER_SEED, MAX_LEAF_SEEDS)
    sample = vectors.orderBy(F.xxhash64("id")).limit(n_seeds).toArrow()["values"]
    seeds = normalize_rows(to_matrix(sample))

    centres = _run_kmeans(vectors, seeds[:n_clusters], _nearest_centroid)
    parents = np.concatenate(
        [np.arange(len(centres)), _nearest_centroid(centres, seeds[n_clusters:])]
    )
    assign_leaf = partial(_nearest_leaf, centres, parents)
    leaf_centres = _run_kmeans(
        vectors, np.vstack([centres, seeds[n_clusters:]]), assign_leaf
    )

    def assign_nodes(matrix: np.ndarray) -> np.ndarray:
        leaf = assign_leaf(leaf_centres, matrix)
        angles = _angles_to_centroids(
            matrix, centres[parents[leaf]]
        ), _angles_to_centroids(matrix, leaf_centres[leaf])
        return np.column_stack([parents[leaf], leaf, *angles])

    assignments = map_rows(vectors.withColumn("vector", F.col("values")), assign_nodes)
    node_exprs = (
        "int(values[0]) cluster",
        "int(values[1]) leaf",
        "values[2] wide",
        "values[3] narrow",
    )
    members = materialize(assignments.selectExpr("id", "vector values", *node_exprs))
    leaf_stats = np.zeros((3, len(parents)))
    leaf_stats_df = members.groupBy("leaf").agg(
        F.max("wide"), F.max("narrow"), F.count("*")
    )
    for leaf, *stats in leaf_stats_df.collect():
        leaf_stats[:, leaf] = stats

    max_cluster_angles, leaf_widths, leaf_sizes = leaf_stats
    cluster_widths = np.zeros(len(centres))
    np.maximum.at(cluster_widths, parents, max_cluster_angles)
    leaves = Cones(leaf_centres, leaf_widths, leaf_sizes.astype(int))
    tree = ConeTree(
        Cones(centres, cluster_widths, np.bincount(parents, leaf_sizes).astype(int)),
        [
            leaves.where((parents == cluster) & (leaf_sizes > 0))
            for cluster in range(len(centres))
        ],
    )
    return members.select("id", "values", "cluster"), tree


def _run_kmeans(
    vectors: DataFrame, centres: np.ndarray, assign: _AssignmentFn
) -> np.ndarray:
    for _ in range(CLUSTERING_STEPS):
        sums = sum_over_rows(
            vectors, partial(_sum_by_cluster, assign, centres), centres.shape
        )
        centres = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centres
        )
    return centres


def _sum_by_cluster(
    assign: _AssignmentFn, centres: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    sums = np.zeros(centres.shape)
    np.add.at(sums, assign(centres, matrix), normalize_rows(matrix))
    return sums


def _nearest_centroid(centres: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (matrix @ centres.T).argmax(axis=1)


def _nearest_leaf(
    centres: np.ndarray,
    parents: np.ndarray,
    leaf_centres: np.ndarray,
    matrix: np.ndarray,
) -> np.ndarray:
    """Return the index of each row's nearest leaf within its nearest cluster."""
    clusters = _nearest_centroid(centres, matrix)
    nearest_leaves = np.empty(len(matrix), int)
    for cluster in np.unique(clusters):
        row_mask = clusters == cluster
        leaf_indices = np.flatnonzero(parents == cluster)
        nearest_leaves[row_mask] = leaf_indices[
            _nearest_centroid(leaf_centres[leaf_indices], matrix[row_mask])
        ]
    return nearest_leaves


def _angles_to_centroids(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.arccos((normalize_rows(matrix) * centres).sum(axis=1).clip(-1, 1))
