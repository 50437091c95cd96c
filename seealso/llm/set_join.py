"""An exact Jaccard self-join over a forest of count-vector R-trees.

Sets are partitioned into cells of bounded volume, with similar sets usually colocated, and each
cell is indexed by one tree. A set probes its own cell, and probes another only if it shares one of
its rarest tokens with a set there. Prefix filtering guarantees that no other cell has a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.llm.batches import lengths_to_offsets
from seealso.llm.count_tree import NUM_TOKEN_GROUPS, CountTree, meets_jaccard_threshold
from seealso.operators.graph import connected_components
from seealso.operators.skew import (
    skew_join_with_counts,
    join_summary,
    salted_join,
    repartition_by_keys,
)
from seealso.sources.scratch import materialize, release

# Target number of tokens plus coordinates per cell, and per salt bucket (lane) of its probes.
CELL_VOLUME = 2**17


class SetSimilarityJoin:
    """Jaccard self-join of distinct ``sets``, with columns ``node``, sorted ``tokens`` and ``size``."""

    def __init__(self, sets: DataFrame, percent: int) -> None:
        self._sets, self._percent = sets, percent
        prefixes = materialize(self._prefixes())
        self._homes = materialize(_partition_into_cells(prefixes))
        release(prefixes)

    def links(self) -> DataFrame:
        """Return all similar pairs as ``node_x < node_y``; near-duplicate groups yield every pair."""
        assignments = self._homes.withColumn("component", F.col("node"))
        postings = _explode_postings(assignments)
        pairs = self._search(
            assignments, _route_probes(postings, postings), at_home=True, spanning=False
        )
        return pairs.toDF("node_x", "node_y").distinct()

    def components(self) -> DataFrame:
        """Return a ``component`` for at least every matched ``node``, without enumerating all pairs.

        In the first pass, each set probes its own cell and one leader cell per prefix token, which
        connects a large group in linear time. In the second, only sets outside a token's largest
        component probe that token's other cells, so an edge can be missed only within a component.
        """
        assignments = self._homes.withColumn("component", F.col("node"))
        initial_edges = self._search(
            assignments,
            _route_to_leading_cells(_explode_postings(assignments)),
            at_home=True,
        )
        assignments = materialize(_merge_components(assignments, initial_edges))

        postings = _explode_postings(assignments)
        remaining_edges = self._search(
            assignments,
            _route_probes(_filter_minority_postings(postings), postings),
            at_home=False,
        )
        return _merge_components(assignments, remaining_edges).select(
            "node", "component"
        )

    def _prefixes(self) -> DataFrame:
        """Return each set's shared prefix tokens and ``bucket``, a MinHash of all its shared tokens.

        The prefix holds a set's rarest tokens. The rarest token common to two similar sets is in
        both prefixes, and in the ``is_short`` part of the smaller set's prefix. That shorter prefix
        is sufficient for matching against sets of equal or greater size.
        """
        tokens = self._sets.select("node", "size", F.explode("tokens").alias("token"))
        token_counts = materialize(tokens.groupBy("token").count().where("count > 1"))
        tokens_with_counts = skew_join_with_counts(
            tokens, token_counts, "token", ["node"]
        )
        shared_tokens = (
            repartition_by_keys(tokens_with_counts, "node")
            .groupBy("node", "size")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("count", "token")), asc=False
                ).alias("shared"),
                F.min("token").alias("bucket"),
            )
        )
        size = F.col("size").cast("long")
        min_overlap = F.ceil(self._percent * size / 100).cast("int")
        short_prefix_overlap = F.ceil(2 * self._percent * size / (100 + self._percent))
        prefix = F.transform(
            F.slice("shared.token", min_overlap, F.col("size")),
            lambda token, i: F.struct(
                token.alias("token"),
                (i + min_overlap >= short_prefix_overlap).alias("is_short"),
            ),
        )
        return shared_tokens.where(F.size("shared") >= min_overlap).select(
            "node",
            "bucket",
            (size + NUM_TOKEN_GROUPS).alias("volume"),
            prefix.alias("prefix"),
        )

    def _search(
        self,
        assignments: DataFrame,
        routes: DataFrame,
        at_home: bool,
        spanning: bool = True,
    ) -> DataFrame:
        """Find edges between components along ``routes``, and within each cell if ``at_home``."""
        routes = materialize(routes)
        salt_counts = routes.groupBy("cell").agg(
            F.ceil(F.sum("volume") / CELL_VOLUME).alias("lanes")
        )
        salt = hash_bucket(F.col("lanes"), "cell", "node").alias("lane")
        probe_side = join_summary(routes, salt_counts, "cell").select(
            "cell", salt, "node", "component"
        )

        tasks = probe_side.select("cell", "lane")
        if at_home:
            tasks = tasks.union(assignments.select("cell", F.lit(0)))
        build_side = join_summary(assignments, tasks.distinct(), "cell").select(
            *probe_side.columns
        )
        members = probe_side.selectExpr(
            "*", "false resides", "true searches"
        ).unionByName(
            build_side.selectExpr(
                "*", "true resides", f"lane = 0 AND {at_home} searches"
            )
        )
        percent = self._percent

        def find_edges(cell: pa.Table) -> pa.Table:
            pairs = np.array(
                [*_search_cell(cell, percent, spanning)], np.int64
            ).reshape(-1, 2)
            return pa.table(
                {"page_id_x": pairs.min(axis=1), "page_id_y": pairs.max(axis=1)}
            )

        cells = repartition_by_keys(
            members.join(self._sets, "node"), "cell", "lane"
        ).groupBy("cell", "lane")
        edges = materialize(
            cells.applyInArrow(find_edges, "page_id_x bigint, page_id_y bigint")
        )
        release(routes)
        return edges


def _partition_into_cells(prefixes: DataFrame) -> DataFrame:
    """Assign sets to cells, combining small buckets and splitting large ones by volume."""
    n_cells = (prefixes.agg(F.sum("volume")).first()[0] or 0) // CELL_VOLUME + 1
    split_counts = prefixes.groupBy("bucket").agg(
        F.ceil(F.sum("volume") / CELL_VOLUME).alias("parts")
    )
    cell = hash_bucket(n_cells, "bucket", hash_bucket(F.col("parts"), "node")).alias(
        "cell"
    )
    return join_summary(prefixes, split_counts, "bucket").select(
        "node", "volume", "prefix", cell
    )


def _explode_postings(assignments: DataFrame) -> DataFrame:
    return assignments.select("node", "volume", "cell", "component", F.inline("prefix"))


def _route_to_leading_cells(postings: DataFrame) -> DataFrame:
    leader_cells = (
        postings.where("is_short").groupBy("token").agg(F.min("cell").alias("host"))
    )
    return _distinct_routes(join_summary(postings, leader_cells, "token"))


def _filter_minority_postings(postings: DataFrame) -> DataFrame:
    """Return the postings outside the component with the most postings for their token."""
    sizes = postings.groupBy("token", "component").count()
    largest = sizes.groupBy("token").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    return join_summary(postings, largest, "token").where(
        "component != largest.component"
    )


def _route_probes(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Route ``probes`` to every cell where a different component has one of their tokens."""
    target_cells = postings.groupBy("token", "cell").agg(
        F.max("is_short").alias("has_short"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
    )
    joined = _salted_token_join(probes, target_cells.withColumnRenamed("cell", "host"))
    is_candidate = (
        "(is_short OR has_short) AND (lowest != component OR highest != component)"
    )
    return _distinct_routes(joined.where(is_candidate))


def _salted_token_join(probes: DataFrame, target_cells: DataFrame) -> DataFrame:
    """Join probes to target cells on ``token``, salting tokens that have many probes."""
    probes = materialize(probes)
    probe_counts = materialize(probes.groupBy("token").count())
    targets_with_counts = skew_join_with_counts(
        target_cells, probe_counts, "token", ["host"]
    )
    probes_with_counts = skew_join_with_counts(probes, probe_counts, "token", ["node"])
    return salted_join(
        targets_with_counts, probes_with_counts, "token", "count", "node"
    )


def _distinct_routes(routes: DataFrame) -> DataFrame:
    cross_cell = routes.where("host != cell")
    return cross_cell.select(
        "node", "volume", "component", F.col("host").alias("cell")
    ).distinct()


def _merge_components(assignments: DataFrame, edges: DataFrame) -> DataFrame:
    component_mapping = connected_components(edges, "merged", "size").selectExpr(
        "page_id component", "merged"
    )
    joined = assignments.join(materialize(component_mapping), "component", "left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _search_cell(
    cell: pa.Table, percent: int, spanning: bool
) -> Iterator[tuple[int, int]]:
    """Yield verified edges between components; if ``spanning``, skip already connected pairs."""
    token_lists = cell["tokens"].combine_chunks()
    sets = np.split(
        token_lists.flatten().to_numpy(), np.cumsum(cell["size"].to_numpy())[:-1]
    )
    components = cell["component"].to_numpy().copy()
    indexed_rows = np.flatnonzero(cell["resides"].to_numpy())
    tree = CountTree([sets[i] for i in indexed_rows])

    for probe_idx in np.flatnonzero(cell["searches"].to_numpy()):
        tokens, batch_size = sets[probe_idx], 1
        candidates = indexed_rows[tree.candidates(tokens, percent)]
        # Start with small batches, because one match often prunes all remaining candidates.
        while len(
            candidates := candidates[components[candidates] != components[probe_idx]]
        ):
            batch, candidates = candidates[:batch_size], candidates[batch_size:]
            batch_size *= 8
            matches = batch[
                _verify_candidates(tokens, [sets[i] for i in batch], percent)
            ]
            for matched_component in set(components[matches].tolist()):
                yield components[probe_idx], matched_component
                if spanning:
                    low, high = sorted((components[probe_idx], matched_component))
                    components[components == high] = low


def _verify_candidates(
    tokens: np.ndarray, others: list[np.ndarray], percent: int
) -> np.ndarray:
    sizes = np.array([len(other) for other in others])
    candidate_tokens = np.concatenate(others)
    is_common = (
        tokens.take(tokens.searchsorted(candidate_tokens), mode="clip")
        == candidate_tokens
    )
    overlaps = np.add.reduceat(
        is_common, lengths_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return meets_jaccard_threshold(overlaps, len(tokens) + sizes, percent)
