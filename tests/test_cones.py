"""The cone tree prunes many clusters, but never one that contains a match."""

import numpy as np
import pyarrow as pa

from seealso.operators.cones import build_cone_tree
from seealso.operators.dense import normalize_rows


def build_cluster_tree(spark, points):
    """Build a cone tree and return each point's cluster ID along with the tree."""
    table = pa.table({"id": range(len(points)), "values": points.tolist()})
    assignments_df, tree = build_cone_tree(spark.createDataFrame(table).coalesce(2))
    return assignments_df.toArrow().sort_by("id")["cluster"].to_numpy(), tree


def test_leaf_cones_prune_most_clusters_that_pass_cluster_level_bounds(spark):
    rng = np.random.default_rng(7)
    centers = np.repeat(rng.normal(size=(150, 16)), 20, axis=0)
    points = normalize_rows(centers + rng.normal(0, 0.4, centers.shape))
    points[::50] *= 0.3
    points[::500] = 0
    cluster_ids, tree = build_cluster_tree(spark, points)
    dot_products = points @ points.T
    thresholds = np.sort(dot_products, axis=1)[:, -10]

    candidate_mask = tree.reaching(points, thresholds)
    assert candidate_mask[:, cluster_ids][dot_products >= thresholds[:, None]].all()
    assert candidate_mask.sum() < 0.5 * tree.clusters.reaching(points, thresholds).sum()
    assert (
        tree.clusters.sizes.tolist() == np.bincount(cluster_ids, minlength=108).tolist()
    )


def test_builds_tree_from_single_vector(spark):
    _, tree = build_cluster_tree(spark, np.array([[1.0, 0.0]]))
    queries = np.array([[1.0, 0], [0, 1], [-1, 0]])
    thresholds = np.array([1, 0.5, -2])
    assert tree.reaching(queries, thresholds).ravel().tolist() == [True, False, True]
