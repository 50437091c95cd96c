"""Community detection on a weighted graph by modularity optimization.

This is a distributed variant of the Louvain method (Blondel et al., "Fast unfolding of
communities in large networks"). Nodes move to the neighbouring community with the highest
modularity gain. Only half of them are updated at a time, so that neighbours do not oscillate.
Each community is then contracted into a node of a coarser graph, and the process repeats.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.operators.graph import apply_node_merges, relabel_edges, assign_group_ids
from seealso.operators.skew import join_summary
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize, release

log = logging.getLogger(__name__)

SWEEPS_PER_LEVEL = 3
MIN_LEVEL_GAIN = 0.01


def find_communities(edges: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return each page's ``community_id`` and ``community_size``.

    ``edges`` must contain every edge and its ``weight`` in both directions. A higher
    ``resolution`` gives more and smaller communities.
    """
    edges = materialize(edges.select(*PAIR_COLUMNS, "weight"))
    membership = materialize(
        edges.selectExpr("page_id_x page_id", "page_id_x node").distinct()
    )
    total_weight = edges.agg(F.sum("weight")).first()[0]
    modularity = _modularity(edges, total_weight, resolution) if total_weight else None
    while total_weight:
        moves = _move_nodes(edges, resolution / total_weight)
        merges = moves.selectExpr("node", "community merged")
        coarse_edges = (
            relabel_edges(edges, merges)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.sum("weight").alias("weight"))
        )
        previous_edges = edges
        edges = materialize(coarse_edges)
        release(previous_edges)
        gain = _modularity(edges, total_weight, resolution) - modularity
        if gain > 0:
            membership = apply_node_merges(membership, merges)
            modularity = modularity + gain
        if gain < MIN_LEVEL_GAIN:
            if not moves.where("moved").isEmpty():
                log.warning(
                    "the communities had not settled after %d sweeps", SWEEPS_PER_LEVEL
                )
            break
    return assign_group_ids(membership, "community_id", "community_size")


def _modularity(edges: DataFrame, total_weight: float, resolution: float) -> float:
    """Compute modularity with one community per node; self-loops hold its internal weight."""
    weight_fractions = edges.groupBy("page_id_x").agg(
        (F.expr("sum(if(page_id_x = page_id_y, weight, 0))") / total_weight).alias(
            "inside"
        ),
        (F.sum("weight") / total_weight).alias("degree"),
    )
    return weight_fractions.agg(
        F.sum(F.col("inside") - resolution * F.col("degree") ** 2)
    ).first()[0]


def _move_nodes(edges: DataFrame, penalty: float) -> DataFrame:
    """Run the local moving phase and return each ``node`` with its ``community``.

    ``moved`` flags the nodes that changed community in the last half-sweep.
    """
    degrees = edges.groupBy(F.col("page_id_x").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    nodes = materialize(degrees.withColumn("community", F.col("node")))
    neighbour_edges = edges.where("page_id_x != page_id_y").toDF(
        "node", "neighbour", "weight"
    )
    for sweep in range(SWEEPS_PER_LEVEL):
        for bucket in (0, 1):
            is_active = hash_bucket(2, F.lit(sweep), "node") == bucket
            previous_nodes = nodes
            nodes = materialize(
                _find_best_moves(nodes, neighbour_edges.where(is_active), penalty)
            )
            release(previous_nodes)
    return nodes


def _find_best_moves(nodes: DataFrame, edges: DataFrame, penalty: float) -> DataFrame:
    """Assign each node to its highest-gain community; nodes without ``edges`` do not move."""
    neighbour_communities = nodes.selectExpr("node neighbour", "community option")
    candidate_weights = (
        edges.join(neighbour_communities, "neighbour")
        .select("node", "option", "weight")
        .unionByName(nodes.selectExpr("node", "community option", "0 weight"))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight"))
    )
    volumes = nodes.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    is_current = F.col("option") == F.col("community")
    volume_without_node = F.col("volume") - F.when(
        is_current, F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - penalty * F.col("degree") * volume_without_node
    return (
        join_summary(candidate_weights, volumes, "option")
        .join(nodes, "node")
        .groupBy("node", "degree", "community")
        .agg(F.max_by("option", F.struct(gain, is_current, "option")).alias("best"))
        .selectExpr("node", "degree", "best community", "best != community moved")
    )
