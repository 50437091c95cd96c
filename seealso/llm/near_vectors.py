"""Detect near-duplicate embeddings by cosine similarity, using a forest of spill trees.

Identical vectors are first deduplicated into one weighted *point*. Each leaf then compares its
points and counts a link only if it is the first leaf that both endpoints share. Every link is thus
counted once without materializing an edge list: a leaf emits only a count and one edge per linked
point.

A large cluster of near duplicates overflows a leaf at any depth. Points within half the threshold
angle of the same centroid, a *hub*, are all linked to each other and need no pairwise comparison.
The rest of an oversized leaf is compared in tiles of bounded size.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.llm.batches import make_list_array, lengths_to_offsets
from seealso.llm.columns import is_finite_vector
from seealso.llm.spill_forest import SpillForest
from seealso.operators.dense import to_matrix, normalize_rows
from seealso.operators.graph import connected_components
from seealso.operators.skew import skew_join_with_counts
from seealso.sources.scratch import materialize, release

# A leaf with more points than this is oversized and is split into blocks of about this size.
BLOCK_POINTS = 1_024
# Hub centroids are serialized with every task. Clusters without a hub are compared in tiles.
MAX_HUBS = 1_024
# Trees are searched in batches so that each shuffle holds about this many copies of a point.
COPIES_PER_PASS = 3

_NO_HUB = -1
_HUB_MARGIN = 1e-9
_TALLY = "node bigint, n_links bigint, root bigint"


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.93, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Two rows are linked if they have the same ``label``, share a leaf in the forest, and the cosine
    similarity of their ``embedding``, in double precision, is at least ``threshold`` (inclusive).
    In each connected component, the smallest ``vec_id`` is the component id and that row is kept.

    A row is never linked if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Vectors are not truncated, and different dimensions are never linked.
    Duplicate rows are linked to each other and get the same result. Null ids sort last.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    rows = embeddings.select(
        "vec_id", "label", "embedding", _vector_digest().alias("digest")
    )
    valid_rows = rows.where("digest IS NOT NULL")
    points = _assign_hubs(_deduplicate_vectors(valid_rows, forest), threshold, forest)
    link_counts = [_count_hub_links(points), *_search_forest(points, threshold, forest)]
    components = _assign_component_ids(
        points, reduce(DataFrame.unionByName, link_counts)
    )
    release(points, *link_counts)

    clustered = skew_join_with_counts(
        valid_rows.select("vec_id", "digest"), components, "digest", ["vec_id"]
    )
    invalid_rows = rows.where("digest IS NULL").selectExpr(
        "vec_id", "0L n_links", "vec_id component_id"
    )
    result = clustered.select(*invalid_rows.columns).unionByName(invalid_rows)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _vector_digest() -> Column:
    """Return a 128-bit hash of a row's label and vector, or null if the row cannot be linked."""
    is_valid_vector = is_finite_vector("embedding") & F.exists(
        "embedding", lambda x: x != 0
    )
    hashes = (
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    )
    return F.when(F.col("label").isNotNull() & is_valid_vector, F.struct(*hashes))


def _deduplicate_vectors(rows: DataFrame, forest: SpillForest) -> DataFrame:
    """Return one ``node`` per digest, with its row count (``weight``) and minimum id (``first_id``).

    Points with the same label and dimension form a ``group``, whose size sets its tree ``depth``.
    """
    group_key = F.struct("label", F.size("embedding").alias("length")).alias("kind")
    deduplicated = rows.groupBy("digest", group_key, "embedding").agg(
        F.count("*").alias("weight"), F.min("vec_id").alias("first_id")
    )
    deduplicated = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )
    groups = deduplicated.groupBy("kind").agg(
        F.count("*").alias("count"), F.min("node").alias("group")
    )
    n_splits = F.ceil(
        F.log(forest.leaf_size / F.col("count")) / math.log(forest.child_share)
    )
    groups = materialize(
        groups.withColumn("depth", F.greatest(n_splits, F.lit(0)).cast("int"))
    )
    points = materialize(
        skew_join_with_counts(deduplicated, groups, "kind", ["node"]).drop(
            "kind", "count"
        )
    )
    release(deduplicated, groups)
    return points


def _explode_leaves(
    forest: SpillForest, trees: range, trees_by_depth: np.ndarray | None = None
) -> Column:
    """Explode each point into one row per leaf, using only the ``trees`` its depth requires."""

    @F.arrow_udf("array<bigint>")
    def find_leaves(vectors: pa.Array, depths: pa.Array) -> pa.Array:
        shapes = np.column_stack(
            [depths.to_numpy(), vectors.value_lengths().to_numpy()]
        )
        assignments = []
        for depth, dim in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == (depth, dim)).all(axis=1))
            n_trees = trees.stop if trees_by_depth is None else trees_by_depth[depth]
            active_trees = range(trees.start, min(trees.stop, n_trees))
            rows, leaves = forest.descend(
                normalize_rows(_rescale_vectors(vectors.take(indices))),
                active_trees,
                depth,
            )
            assignments.append((indices[rows], leaves))
        rows, leaves = map(np.concatenate, zip(*assignments))
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(vectors)))
        return make_list_array(offsets, leaves[np.argsort(rows, kind="stable")])

    return F.explode(find_leaves("embedding", "depth"))


def _assign_hubs(points: DataFrame, threshold: float, forest: SpillForest) -> DataFrame:
    """Add ``hub``: the first centroid in a point's group within half the threshold angle, if any."""
    centroids = _find_largest_leaf_centroids(points, forest)
    if not centroids:
        return points.withColumn("hub", F.lit(_NO_HUB))
    min_cosine = math.cos(math.acos(threshold) / 2) + _HUB_MARGIN

    @F.arrow_udf("int")
    def find_hub(vectors: pa.Array, groups: pa.Array) -> pa.Array:
        hubs = np.full(len(vectors), _NO_HUB, np.int32)
        group_ids = groups.to_numpy()
        for group in centroids.keys() & set(group_ids):
            hub_ids, hub_vectors = map(np.array, zip(*centroids[group]))
            rows = np.flatnonzero(group_ids == group)
            is_close = (
                normalize_rows(_rescale_vectors(vectors.take(rows)))
                @ normalize_rows(hub_vectors).T
                >= min_cosine
            )
            hubs[rows] = np.where(
                is_close.any(axis=1), hub_ids[is_close.argmax(axis=1)], _NO_HUB
            )
        return pa.array(hubs)

    with_hubs = materialize(points.withColumn("hub", find_hub("embedding", "group")))
    release(points)
    return with_hubs


def _find_largest_leaf_centroids(
    points: DataFrame, forest: SpillForest
) -> dict[int, list[tuple]]:
    """Return a hub id and mean direction for each of the first tree's largest leaves, by group."""
    leaf_points = points.select(
        "group", "embedding", _explode_leaves(forest, range(1)).alias("leaf")
    )
    oversized_leaves = (
        leaf_points.groupBy("group", "leaf")
        .count()
        .where(F.col("count") > BLOCK_POINTS)
    )
    largest_leaves = materialize(
        oversized_leaves.orderBy(F.desc("count"), "group", "leaf").limit(MAX_HUBS)
    )
    if largest_leaves.isEmpty():
        return {}

    @F.arrow_udf("array<double>")
    def l2_normalize(vectors: pa.Array) -> pa.Array:
        rows = vectors.value_parent_indices().to_numpy()
        values = vectors.flatten().to_numpy()
        offsets = lengths_to_offsets(vectors.value_lengths().to_numpy())
        norms = np.hypot.reduceat(np.abs(values, dtype=float), offsets[:-1])
        return make_list_array(offsets, values / norms[rows])

    leaf_cols = ["count", "group", "leaf"]
    vector_sums = (
        leaf_points.join(F.broadcast(largest_leaves), ["group", "leaf"])
        .select(*leaf_cols, F.posexplode(l2_normalize("embedding")))
        .groupBy(*leaf_cols, "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy(*leaf_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "centre"
            )
        )
    )
    centroids = {}
    for hub_id, row in enumerate(sorted(vector_sums.collect(), reverse=True)):
        centroids.setdefault(row.group, []).append((hub_id, row.centre))
    return centroids


def _count_hub_links(points: DataFrame) -> DataFrame:
    """Count the links within each hub, using the same output schema as ``_count_tile_links``."""
    members = points.where(F.col("hub") != _NO_HUB)
    hubs = members.groupBy("hub").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    joined = members.join(F.broadcast(hubs), "hub")
    return joined.selectExpr("node", "total - weight n_links", "root")


def _search_forest(
    points: DataFrame, threshold: float, forest: SpillForest
) -> list[DataFrame]:
    """Count the links in all leaves, returning one materialized DataFrame per pass."""
    max_depth = points.agg(F.max("depth")).first()[0] or 0
    trees_by_depth = forest.trees_by_depth(threshold, max_depth)
    trees_per_pass = max(1, int(COPIES_PER_PASS / (1 + forest.spill) ** max_depth))

    def count_links(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, threshold, forest)

    link_counts = []
    for first_tree in range(0, trees_by_depth[-1], trees_per_pass):
        leaves = _explode_leaves(
            forest, range(first_tree, first_tree + trees_per_pass), trees_by_depth
        ).alias("leaf")
        leaf_points = points.select(
            "node", "weight", "hub", "embedding", "group", leaves
        )
        tiles = _lay_out_tiles(leaf_points).groupBy("group", "leaf", "tile")
        link_counts.append(materialize(tiles.applyInArrow(count_links, _TALLY)))
    return link_counts


def _lay_out_tiles(placed: DataFrame) -> DataFrame:
    """Replicate each point to every ``tile`` that pairs its ``block`` with a block of the same leaf.

    A normal leaf is a single block paired with itself. In an oversized leaf, the points of the
    largest hub go in the last blocks, which are not paired with each other.
    """
    placed = placed.withColumn("home", F.struct("group", "leaf"))
    hub_by_size = F.when(F.col("hub") != _NO_HUB, F.struct("count", "hub"))
    oversized_leaves = materialize(
        placed.groupBy("home", "hub")
        .count()
        .groupBy("home")
        .agg(F.sum("count").alias("count"), F.max(hub_by_size).alias("core"))
        .where(F.col("count") > BLOCK_POINTS)
    )
    in_largest_hub = F.col("hub").eqNullSafe(F.col("core.hub"))
    n_hub_points = F.coalesce("core.count", F.lit(0))
    n_regular_blocks = F.ceil(
        (F.coalesce("count", F.lit(1)) - n_hub_points) / BLOCK_POINTS
    ).cast("int")
    n_hub_blocks = F.ceil(n_hub_points / BLOCK_POINTS).cast("int")
    hub_block = F.when(
        in_largest_hub, n_regular_blocks + hash_bucket(n_hub_blocks, "node")
    )
    n_paired_blocks = F.when(in_largest_hub, n_regular_blocks).otherwise(
        n_regular_blocks + n_hub_blocks
    )
    return (
        skew_join_with_counts(placed, oversized_leaves, "home", ["node"], "left")
        .where(n_regular_blocks > 0)
        .withColumn("block", hub_block.otherwise(hash_bucket(n_regular_blocks, "node")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .withColumn("tile", F.sort_array(F.array("block", "other")))
        .drop("home", "count", "core", "other")
    )


def _count_tile_links(
    tile: pa.Table, threshold: float, forest: SpillForest
) -> pa.Table:
    """Return each newly linked ``node`` with its row-weighted link count and component ``root``."""
    tile = tile.sort_by("node")
    vectors = _rescale_vectors(tile["embedding"])
    nodes, weights, hubs, blocks = (
        tile[c].to_numpy() for c in ("node", "weight", "hub", "block")
    )
    first_block, second_block = tile["tile"][0].as_py()
    left = np.flatnonzero(blocks == first_block)
    right = np.flatnonzero(blocks == second_block)

    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
    left_idx, right_idx = np.nonzero(cosines >= threshold)
    x, y = left[left_idx], right[right_idx]
    should_count = ((x < y) | (blocks[x] != blocks[y])) & (
        (hubs[x] != hubs[y]) | (hubs[x] < 0)
    )
    x, y = x[should_count], y[should_count]
    if len(x):
        is_linked = np.bincount(np.append(x, y), minlength=len(nodes)) > 0
        already_compared = forest.met_before(
            normalize_rows(vectors[is_linked]), tile["leaf"][0].as_py()
        )
        linked_idx = np.cumsum(is_linked) - 1
        is_new = ~already_compared[linked_idx[x], linked_idx[y]]
        x, y = x[is_new], y[is_new]

    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, np.append(x, y), weights[np.append(y, x)])
    roots = nodes[_find_component_roots(len(nodes), x, y)]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _find_component_roots(count: int, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Run vectorized union-find: attach each root to its smallest neighbour, then compress paths."""
    roots = np.arange(count)
    while (is_unmerged := roots[x] != roots[y]).any():
        x = roots[x[is_unmerged]]
        y = roots[y[is_unmerged]]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast equal-length vectors to doubles, scaling each by a power of two to keep squares finite."""
    matrix = to_matrix(vectors).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_component_ids(points: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return the row ``count``, ``n_links`` and ``component_id`` for each ``digest``.

    Each point is first merged into its smallest root, so the iterative connected components step
    only processes the few edges between roots.
    """
    node_totals = link_counts.groupBy("node").agg(F.sum("n_links"), F.min("root"))
    node_totals = materialize(node_totals.toDF("node", "found", "parent"))
    edges = (
        link_counts.join(node_totals, "node")
        .selectExpr("parent page_id_x", "root page_id_y")
        .distinct()
    )
    components = connected_components(edges, "component", "size")
    child_counts = node_totals.groupBy("parent").count()
    parent_components = materialize(
        components.withColumnRenamed("page_id", "parent").join(child_counts, "parent")
    )
    clustered = materialize(
        points.join(
            skew_join_with_counts(
                node_totals, parent_components, "parent", ["node"], "left"
            ),
            "node",
            "left",
        ).selectExpr(
            "digest",
            "node",
            "weight",
            "first_id",
            "coalesce(found, 0) + weight - 1 n_links",
            "coalesce(component, parent, node) component",
        )
    )
    component_ids = clustered.groupBy("component").agg(
        F.count("*").alias("count"), F.min("first_id").alias("component_id")
    )
    result = skew_join_with_counts(
        clustered, materialize(component_ids), "component", ["node"]
    )
    return materialize(
        result.selectExpr("digest", "weight count", "n_links", "component_id")
    )
