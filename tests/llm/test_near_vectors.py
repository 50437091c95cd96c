"""Tests for near-duplicate embedding detection, checked against the full cosine similarity matrix."""

from collections import Counter

import numpy as np
import pytest

from seealso.llm import near_vectors
from seealso.llm.near_vectors import find_near_duplicate_vectors
from seealso.llm.spill_forest import SpillForest
from seealso.operators.dense import normalize_rows
from tests.llm.support import embeddings, with_extra_columns
from tests.support import rows

HIGH_RECALL_FOREST = SpillForest(leaf_size=100, recall=1 - 1e-6)


def random_vectors_at_cosine(unit_vectors: np.ndarray, cosines, rng) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    noise = rng.normal(size=unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_clusters(matrix: np.ndarray, labels=0) -> list[tuple]:
    unit_vectors = normalize_rows(matrix)
    labels = np.broadcast_to(labels, len(matrix))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    cluster_ids = np.arange(len(matrix))
    while (
        cluster_ids
        != (min_ids := np.where(adjacency, cluster_ids, len(cluster_ids)).min(axis=1))
    ).any():
        cluster_ids = min_ids
    return [
        (i, row.sum() - 1, cluster_ids[i], cluster_ids[i] == i)
        for i, row in enumerate(adjacency)
    ]


def get_leaves_by_row(forest, unit_vectors, n_trees, depth) -> list[set]:
    leaves_by_row = [set() for _ in unit_vectors]
    for row, leaf in zip(*forest.descend(unit_vectors, range(n_trees), depth)):
        leaves_by_row[row].add(int(leaf))
    return leaves_by_row


@pytest.mark.parametrize("depth", [4, 12, 24])
def test_pairs_at_threshold_reach_target_recall_at_any_depth(depth):
    forest = SpillForest(recall=0.95)
    rng = np.random.default_rng(depth)
    first = normalize_rows(rng.normal(size=(1_000, 32)))
    n_trees = forest.trees_by_depth(0.93, depth)[depth]
    second = random_vectors_at_cosine(first, 0.93, rng)
    leaf_sets = (
        get_leaves_by_row(forest, vectors, n_trees, depth)
        for vectors in (first, second)
    )
    assert 0.93 <= np.mean([bool(x & y) for x, y in zip(*leaf_sets)]) < 1


def test_splits_are_balanced_and_spill_configured_fraction():
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(20_000, 64)))
    row_indices, leaves = SpillForest(spill=0.1).descend(
        unit_vectors, range(1), depth=6
    )
    leaf_sizes = Counter(leaves)
    assert (
        len(leaf_sizes) == 64 and max(leaf_sizes.values()) < 4 * len(row_indices) / 64
    )
    assert len(row_indices) == pytest.approx(20_000 * 1.1**6, rel=0.05)
    assert set(row_indices) == set(range(20_000))


def test_detects_pairs_that_share_an_earlier_leaf():
    forest = SpillForest(spill=0.2)
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(150, 5)))
    leaves_by_row = get_leaves_by_row(forest, unit_vectors, 3, depth=3)
    for leaf in set().union(*leaves_by_row):
        leaf_rows = [row for row, leaves in enumerate(leaves_by_row) if leaf in leaves]
        expected = [
            [min(leaves_by_row[x] & leaves_by_row[y]) < leaf for y in leaf_rows]
            for x in leaf_rows
        ]
        assert forest.met_before(unit_vectors[leaf_rows], leaf).tolist() == expected


def test_default_forest_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    first = normalize_rows(rng.normal(size=(2_000, 64)))
    matrix = np.vstack(
        [first, random_vectors_at_cosine(first, [0.9301, 0.9299] * 1_000, rng)]
    )
    actual = rows(find_near_duplicate_vectors(embeddings(spark, matrix)))
    expected = brute_force_clusters(matrix)
    assert all(
        row in (expected_row, (row[0], 0, row[0], True))
        for row, expected_row in zip(actual, expected)
    )
    assert (
        sum(row[1] for row in actual)
        >= 0.98 * sum(row[1] for row in expected)
        == 0.98 * 2_000
    )


def test_matches_brute_force_with_chains_duplicates_and_labels(spark):
    rng = np.random.default_rng(3)
    steps = [normalize_rows(rng.normal(size=(60, 16)))]
    for _ in range(7):
        steps.append(random_vectors_at_cosine(steps[-1], rng.uniform(0.92, 1, 60), rng))
    matrix = np.vstack([*steps, steps[0], steps[0], 3 * steps[1]])
    order = rng.permutation(len(matrix))
    matrix, labels = matrix[order], (order % 2 == 0) ^ (order % 11 == 0)
    df = embeddings(spark, [(i, v, int(labels[i])) for i, v in enumerate(matrix)])
    assert rows(
        find_near_duplicate_vectors(df, forest=HIGH_RECALL_FOREST)
    ) == brute_force_clusters(matrix, labels)


@pytest.mark.parametrize("nearest", [0.995, 0.95], ids=["tight group", "loose group"])
def test_large_cluster_has_exact_counts_and_bounded_tile_size(
    spark, monkeypatch, tight_limits, nearest
):
    rng = np.random.default_rng(4)
    background = normalize_rows(rng.normal(size=(100, 32)))
    cluster = random_vectors_at_cosine(
        np.tile(background[0], (400, 1)), rng.uniform(nearest, 0.999, 400), rng
    )
    matrix = rng.permutation(
        np.vstack([background, cluster, np.tile(cluster[0], (250, 1))])
    )

    tile_sizes = []
    original_lay_out_tiles = near_vectors._lay_out_tiles

    def record_tile_sizes(assignments_df):
        tiles = original_lay_out_tiles(assignments_df)
        tile_sizes.extend(
            row[-1] for row in tiles.groupBy("leaf", "tile").count().collect()
        )
        return tiles

    monkeypatch.setattr(near_vectors, "BLOCK_POINTS", 50)
    monkeypatch.setattr(near_vectors, "COPIES_PER_PASS", 100)
    monkeypatch.setattr(near_vectors, "_lay_out_tiles", record_tile_sizes)
    result_df = find_near_duplicate_vectors(
        embeddings(spark, matrix), forest=HIGH_RECALL_FOREST
    )
    assert rows(result_df) == brute_force_clusters(matrix)
    assert max(tile_sizes) < 150
    if nearest > 0.99:
        # Points in a tight cluster are replicated to about one tile per tree, not one per block.
        assert (
            sum(tile_sizes) < 2.5 * 500 * HIGH_RECALL_FOREST.trees_by_depth(0.93, 3)[-1]
        )


def test_handles_edge_case_rows_and_extra_columns(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [np.nan, 1], [np.inf, 1]]
    singletons = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1, 0], None),
        (31, [1, 0], None),
        (32, [1, 0], 2),
        (33, [1, 0, 0], 1),
    ]
    singletons += [(34, [-1, 0], 1), (None, [0, 1], 1), (None, None, None)]
    duplicates = [
        (None, [1, 0], 1),
        (3, [1e300, -0.0], 1),
        (2, [1e-300, 0], 1),
        (2, [1e-300, 0], 1),
    ]
    at_threshold = [(5, [1, 0, 0, 0, 0], 1), (6, [93, 35, 11, 2, 1], 1)]
    high_dimensional = [(7, [1] * 20_000, 1), (8, [2] * 19_999 + [0], 1)]
    df = embeddings(spark, singletons + duplicates + at_threshold + high_dimensional)
    df = with_extra_columns(df, "digest", "node", "count", "kept", "n_links", "group")

    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    expected += [(vec_id, 3, 2, vec_id == 2) for vec_id, _, _ in duplicates]
    expected += [(5, 1, 5, True), (6, 1, 5, False), (7, 1, 7, True), (8, 1, 7, False)]
    assert Counter(rows(find_near_duplicate_vectors(df))) == Counter(expected)
    assert find_near_duplicate_vectors(df.limit(0)).collect() == []
