"""Iterative algorithms on graphs with edges directed from ``page_id_x`` to ``page_id_y``.

Every step is a join followed by an aggregation with a map-side combine, so a page's neighbours are
never collected into one list. State is materialized after each pass and released after the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seealso.operators.baskets import symmetrize_pairs
from seealso.operators.catalog import drop_self_pairs
from seealso.operators.ranking import top_per_page
from seealso.operators.skew import join_summary, repartition_by_keys
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize, release

# Number of steps that run as a single query and reuse one shuffle of the edges.
RANK_STEPS_PER_PASS = 8
HOPS_PER_PASS = 3
MIN_RANK_TOLERANCE = 1e-12


def pagerank(
    pages: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute each page's ``out_links`` and ``pagerank``, with an L1 error of at most ``tolerance``.

    Rank from teleportation and dangling nodes is redistributed uniformly, so its amount only
    scales the solution. It can therefore stay fixed for a whole pass of steps, which avoids a
    global sum per step.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    if tolerance < MIN_RANK_TOLERANCE:
        raise ValueError(f"floating-point sums cannot reach a tolerance of {tolerance}")
    edges = materialize(edges.selectExpr("page_id_x page_id", "page_id_y"))
    out_degrees = edges.groupBy("page_id").agg(F.count("*").alias("out_links"))
    nodes = materialize(
        pages.select("page_id").join(out_degrees, "page_id", "left").fillna(0)
    )
    edge_weight = (damping / F.col("out_links")).alias("share")
    weighted_edges = edges.join(nodes, "page_id").select(
        "page_id", "page_id_y", edge_weight
    )
    # Zero-weight self-loops keep pages with no incoming links in every step's result.
    transitions = materialize(
        weighted_edges.union(nodes.selectExpr("page_id", "page_id", "0D"))
    )

    # The remaining error after a pass is at most this factor times the pass's total ``change``.
    error_bound_factor = 2 / (1 - damping**RANK_STEPS_PER_PASS) - 2
    ranks = nodes.selectExpr("*", "1D rank", "double('inf') change")
    while True:
        n_pages, total_rank, dangling_rank, change = ranks.selectExpr(
            "count(*)", "sum(rank)", "sum(if(out_links = 0, rank, 0))", "sum(change)"
        ).first()
        if not n_pages or change * error_bound_factor <= tolerance * total_rank:
            normalized_rank = F.col("rank") / F.lit(total_rank).cast("double")
            return ranks.select(
                "page_id", "out_links", normalized_rank.alias("pagerank")
            )
        teleport_rank = ((1 - damping) * total_rank + damping * dangling_rank) / n_pages
        previous_ranks = ranks
        ranks = materialize(_run_pagerank_pass(ranks, transitions, teleport_rank))
        release(previous_ranks)


def _run_pagerank_pass(
    ranks: DataFrame, transitions: DataFrame, teleport_rank: float
) -> DataFrame:
    """Run one pass of PageRank steps and return each new rank with its absolute ``change``.

    The hints force sort-merge joins. Otherwise, whenever the ranks are small enough for Spark to
    broadcast, they would all be collected to the driver at every step.
    """
    current_ranks = ranks
    updated_rank = F.expr("sum(rank * share)") + teleport_rank
    for _ in range(RANK_STEPS_PER_PASS):
        contributions = join_summary(
            transitions.hint("merge"), current_ranks, "page_id"
        )
        current_ranks = (
            contributions.groupBy("page_id_y").agg(updated_rank).toDF("page_id", "rank")
        )
    joined_ranks = current_ranks.join(
        ranks.withColumnRenamed("rank", "before").hint("merge"), "page_id"
    )
    return joined_ranks.selectExpr(
        "page_id", "out_links", "rank", "abs(rank - before) change"
    )


def compute_bfs_depths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum hop count, as ``depth``, to every page reachable from ``start_nodes``.

    Both inputs have a ``graph`` column, so that several graphs are searched in the same passes.
    """
    node_keys = ["graph", "page_id"]
    edges = materialize(edges.selectExpr("graph", "page_id_x page_id", "page_id_y"))
    frontier = visited = materialize(
        start_nodes.select(*node_keys, F.lit(0).alias("depth")).distinct()
    )
    depth = 0
    while not frontier.isEmpty():
        depth_dfs = [visited]
        for _ in range(HOPS_PER_PASS):
            depth += 1
            neighbours = join_summary(edges, frontier, node_keys).selectExpr(
                "graph", "page_id_y page_id"
            )
            frontier = neighbours.distinct().join(visited, node_keys, "left_anti")
            depth_dfs.append(frontier.withColumn("depth", F.lit(depth)))
        grouped = reduce(DataFrame.unionByName, depth_dfs).groupBy(*node_keys)
        visited = materialize(grouped.agg(F.min("depth").alias("depth")))
        release(depth_dfs[0])
        frontier = visited.where(F.col("depth") == depth)
    return visited


def connected_components(
    edges: DataFrame, id_column: str, size_column: str
) -> DataFrame:
    """Label each page that has an edge with its component's smallest page id and size.

    Uses randomized contraction: each pass merges every node into whichever of itself and its
    neighbours comes first in a new pseudo-random order. This shrinks the graph by a constant
    factor regardless of topology, so even long chains take few passes (Bögeholz, Brand and Todor,
    "In-database connected component analysis").
    """
    remaining_edges = materialize(
        drop_self_pairs(
            symmetrize_pairs(edges.select(*PAIR_COLUMNS), PAIR_COLUMNS, PAIR_COLUMNS)
        )
    )
    membership = remaining_edges.selectExpr(
        "page_id_x page_id", "page_id_x node"
    ).limit(0)
    pass_no = 0
    while not remaining_edges.isEmpty():
        pass_no += 1
        candidates = remaining_edges.selectExpr(
            "page_id_x node", "explode(array(page_id_x, page_id_y)) choice"
        )
        representative = F.min_by("choice", F.xxhash64(F.lit(pass_no), "choice")).alias(
            "merged"
        )
        merges = materialize(candidates.groupBy("node").agg(representative))
        membership = (
            apply_node_merges(membership, merges)
            if pass_no > 1
            else merges.toDF("page_id", "node")
        )
        previous_edges = remaining_edges
        remaining_edges = materialize(
            drop_self_pairs(relabel_edges(remaining_edges, merges)).distinct()
        )
        release(previous_edges)
    return assign_group_ids(membership, id_column, size_column)


def apply_node_merges(membership: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace each page's ``node`` with the node it was ``merged`` into, if any."""
    joined_df = membership.join(merges, "node", "left")
    return joined_df.selectExpr("page_id", "coalesce(merged, node) node")


def relabel_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with the nodes they were merged into."""
    relabelled_df = edges
    for endpoint in PAIR_COLUMNS:
        relabelled_df = relabelled_df.join(
            merges.withColumnRenamed("node", endpoint), endpoint
        )
        relabelled_df = relabelled_df.drop(endpoint).withColumnRenamed(
            "merged", endpoint
        )
    return relabelled_df.select(*edges.columns)


def assign_group_ids(
    membership: DataFrame, id_column: str, size_column: str
) -> DataFrame:
    """Group pages by ``node`` and label each with its group's smallest page id and size."""
    membership = materialize(membership)
    groups = membership.groupBy("node").agg(
        F.min("page_id").alias(id_column), F.count("*").alias(size_column)
    )
    return join_summary(membership, groups, "node").select(
        "page_id", id_column, size_column
    )


def compute_random_walk_scores(
    edges: DataFrame, max_neighbours: int, n_steps: int
) -> DataFrame:
    """Sum the exact probabilities that a random walk from X is at Y, decayed by half per step.

    Each step follows one of a page's top ``max_neighbours`` edges by ``weight``, with probability
    proportional to that weight.
    """
    top_edges = top_per_page(edges, max_neighbours, score="weight")
    probability = F.col("weight") / F.sum("weight").over(
        Window.partitionBy("page_id_x")
    )
    transitions = materialize(
        top_edges.select(*PAIR_COLUMNS, (probability / 2).alias("score"))
    )
    next_hops = transitions.toDF("via", "page_id_y", "step")
    scores = repartition_by_keys(transitions, "page_id_x")
    for _ in range(n_steps - 1):
        extended_walks = scores.withColumnRenamed("page_id_y", "via").join(
            next_hops, "via"
        )
        walks = extended_walks.selectExpr(
            *PAIR_COLUMNS, "score * step score"
        ).unionByName(transitions)
        scores = (
            repartition_by_keys(walks, "page_id_x")
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("score").alias("score"))
        )
    return drop_self_pairs(scores)
