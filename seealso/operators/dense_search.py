"""Exact nearest-neighbour search by dot product, pruning clusters that cannot contain a match.

The targets are indexed in a cone tree (see ``cones``). A query first searches its nearest clusters
to establish a top-k score cutoff. It is then routed only to the clusters with a leaf whose upper
bound meets that cutoff. The clusters are concatenated and split into *shards*. Each pass sends a
query to a shard at most once, with a bitmask of the clusters to search.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.operators import tiles
from seealso.operators.cones import Cones, build_cone_tree
from seealso.operators.dense import to_matrix
from seealso.operators.tiles import iter_row_slices
from seealso.sources.scratch import materialize

# Soft limit on the number of queries, and on the number of targets, held by one task.
TILE_SIDE = 200_000

_DOT_SCALE = 1e12
_LOWEST = int(-2 * _DOT_SCALE)


def nearest_by_dot_product(
    targets: DataFrame,
    length: int,
    queries: DataFrame | None = None,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``length`` ``target`` ids per ``query`` id, with ``score`` and ``rank``.

    Ties are broken by the higher id. Input rows have an ``id`` and a ``values`` vector with a norm
    of at most one. Without ``queries`` the targets are matched against each other; otherwise
    ``excluded`` may list pairs to omit.
    """
    if targets.isEmpty():
        return targets.selectExpr("id query", "id target", "0D score", "0 rank")
    if queries is None:
        queries, excluded = targets, targets.selectExpr("id query", "id target")
    members, tree = build_cone_tree(targets)
    select_nearest_clusters = partial(tree.clusters.closest, wanted=3 * length)

    def select_remaining_clusters(
        matrix: np.ndarray, cutoffs: np.ndarray
    ) -> np.ndarray:
        return tree.reaching(matrix, cutoffs) & ~select_nearest_clusters(matrix)

    def search_tiles(visits: DataFrame) -> DataFrame:
        tiled_df = _lay_out(visits, members, tree.clusters, excluded)
        return tiles.map_tiles(tiled_df, partial(_search_tile, length=length))

    first_pass = materialize(
        tiles.top_matches_per_query(
            search_tiles(
                _route_queries(queries, tree.clusters, select_nearest_clusters)
            ),
            length,
        )
    )
    queries_with_cutoffs = queries.join(
        tiles.get_top_k_cutoffs(first_pass, length), "id", "left"
    )
    cutoff = F.coalesce("floor", F.lit(_LOWEST)) / _DOT_SCALE
    second_pass = search_tiles(
        _route_queries(
            queries_with_cutoffs, tree.clusters, select_remaining_clusters, cutoff
        )
    )
    return tiles.levels_to_scores(
        tiles.top_matches_per_query(
            second_pass.unionByName(first_pass.drop("rank")), length
        ),
        _DOT_SCALE,
    )


def _route_queries(
    queries: DataFrame,
    cones: Cones,
    select_clusters: Callable[..., np.ndarray],
    *extra_columns: Column,
) -> DataFrame:
    """Add a ``clusters`` bitmask and the ``shards`` that contain those clusters.

    ``select_clusters`` computes the mask from the query vectors and ``extra_columns``.
    """
    cluster_ends = np.cumsum(cones.sizes)[:, None]
    shard_starts = np.arange(0, cones.sizes.sum(), TILE_SIDE)
    overlaps = (cluster_ends > shard_starts) & (
        cluster_ends - cones.sizes[:, None] < shard_starts + TILE_SIDE
    )

    def route_batch(*columns: pa.Array) -> pa.Array:
        mask = select_clusters(
            to_matrix(columns[0]), *(column.to_numpy() for column in columns[1:])
        )
        rows, shards = np.nonzero(mask.astype(np.float32) @ overlaps.astype(np.float32))
        bitmasks = np.packbits(mask, axis=1).view(np.int8)
        row_offsets = np.arange(len(mask) + 1)
        clusters = pa.ListArray.from_arrays(
            row_offsets * bitmasks.shape[1], bitmasks.ravel()
        )
        shards = pa.ListArray.from_arrays(
            rows.searchsorted(row_offsets), shards.astype(np.int32)
        )
        return pa.StructArray.from_arrays([clusters, shards], ["clusters", "shards"])

    route = F.arrow_udf(route_batch, "clusters array<tinyint>, shards array<int>")(
        "values", *extra_columns
    )
    return queries.select("*", F.inline(F.array(route)))


def _lay_out(
    visits: DataFrame, members: DataFrame, cones: Cones, excluded: DataFrame | None
) -> DataFrame:
    """Hash each shard's queries into buckets, forming one tile per bucket.

    The shard's targets are replicated to each of its tiles.
    """
    visits = materialize(visits).withColumn("shard", F.explode("shards")).drop("shards")
    queries_per_shard = dict(visits.groupBy("shard").count().collect())
    parallelism = visits.sparkSession.sparkContext.defaultParallelism
    bucket_size = min(TILE_SIDE, sum(queries_per_shard.values()) // parallelism + 1)
    n_shards = math.ceil(cones.sizes.sum() / TILE_SIDE)
    bucket_counts = [
        math.ceil(queries_per_shard.get(shard, 0) / bucket_size)
        for shard in range(n_shards)
    ]
    n_buckets = _lookup_by_index("shard", bucket_counts)
    first_tile = _lookup_by_index("shard", accumulate(bucket_counts, initial=0))

    def assign_tiles(df: DataFrame, side: int) -> DataFrame:
        tile = first_tile + hash_bucket(n_buckets, "id")
        return df.withColumns({"tile": tile, "side": F.lit(side)})

    cluster_start = _lookup_by_index("cluster", accumulate(cones.sizes, initial=0))
    position = cluster_start + hash_bucket(
        _lookup_by_index("cluster", cones.sizes), "id"
    )
    members = members.withColumn(
        "shard", F.floor(position / TILE_SIDE).cast("int")
    ).where(n_buckets > 0)
    replicated_targets = members.withColumn(
        "tile", F.explode(F.sequence(first_tile, first_tile + n_buckets - 1))
    )
    replicated_targets = replicated_targets.withColumn("side", F.lit(tiles.TARGET))
    tiled_df = assign_tiles(visits, tiles.QUERY).unionByName(
        replicated_targets, allowMissingColumns=True
    )
    if excluded is not None:
        exclusions = excluded.selectExpr("query id", "target banned")
        exclusions = exclusions.join(members.selectExpr("id banned", "shard"), "banned")
        tiled_df = tiled_df.unionByName(
            assign_tiles(exclusions, tiles.EXCLUDED), allowMissingColumns=True
        )
    return tiles.partition_tiles(tiled_df.drop("shard"), sum(bucket_counts))


def _lookup_by_index(index_column: str, values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[{index_column}]")


def _search_tile(tile: pa.Table, length: int) -> Iterator[pa.RecordBatch]:
    """Yield each query's top matches in its selected clusters, dropping those below its cutoff."""
    queries, targets, exclusions = tiles.split_tile(tile)
    if not len(queries) or not len(targets):
        return
    queries = queries.combine_chunks()
    candidates = []
    n_pending = 0
    for matches in _top_matches_per_cluster(queries, targets, exclusions, length):
        candidates.append(tiles.filter_by_cutoffs(matches, queries))
        if (n_pending := n_pending + len(candidates[-1])) > length * len(queries):
            candidates = _top_k_per_query(candidates, length)
            n_pending = 0
    yield from _top_k_per_query(candidates, length)


def _top_matches_per_cluster(
    queries: pa.Table, targets: pa.Table, exclusions: pa.Table, length: int
) -> Iterator[pa.RecordBatch]:
    query_matrix = to_matrix(queries["values"])
    target_matrix = to_matrix(targets["values"])
    query_ids = queries["id"].to_numpy()
    target_ids = targets["id"].to_numpy()
    bitmasks = to_matrix(queries["clusters"]).view(np.uint8)
    clusters = targets["cluster"].to_numpy()
    cutoffs = np.full(len(queries), _LOWEST)
    if "floor" in queries.column_names:
        cutoffs = queries["floor"].fill_null(_LOWEST).to_numpy()
    excluded_rows, excluded_columns = _find_excluded_cells(queries, targets, exclusions)
    excluded_clusters = clusters[excluded_columns]

    for cluster in np.unique(clusters).tolist():
        query_mask = bitmasks[:, cluster // 8] & (128 >> cluster % 8) > 0
        rows = np.flatnonzero(query_mask)
        columns = np.flatnonzero(clusters == cluster)
        cluster_exclusions = np.flatnonzero(excluded_clusters == cluster)
        cluster_exclusions = cluster_exclusions[
            query_mask[excluded_rows[cluster_exclusions]]
        ]
        local_rows = rows.searchsorted(excluded_rows[cluster_exclusions])
        local_columns = columns.searchsorted(excluded_columns[cluster_exclusions])
        cluster_matrix = target_matrix[columns].T
        for row_slice in iter_row_slices(len(rows), len(columns)):
            scaled_scores = (
                query_matrix[rows[row_slice]] * _DOT_SCALE
            ) @ cluster_matrix
            exclusion_slice = slice(
                *local_rows.searchsorted([row_slice.start, row_slice.stop])
            )
            scaled_scores[
                local_rows[exclusion_slice] - row_slice.start,
                local_columns[exclusion_slice],
            ] = (
                _LOWEST - 1
            )
            meets_cutoff = (
                np.rint(scaled_scores.max(axis=1)) >= cutoffs[rows[row_slice]]
            )
            scaled_scores = np.rint(scaled_scores[meets_cutoff]).astype(np.int64)
            ids = query_ids[rows[row_slice][meets_cutoff]]
            yield from tiles.top_k_per_row(
                scaled_scores, ids, target_ids[columns], length, _LOWEST
            )


def _find_excluded_cells(
    queries: pa.Table, targets: pa.Table, exclusions: pa.Table
) -> list[np.ndarray]:
    """Return the row and column indices of the excluded pairs, sorted by row."""
    if not len(exclusions):
        return [np.empty(0, int)] * 2
    rows = pc.index_in(exclusions["id"], queries["id"])
    columns = pc.index_in(exclusions["banned"], targets["id"])
    cells = pa.table({"row": rows, "column": columns}).drop_null().sort_by("row")
    return [indices.to_numpy() for indices in cells.columns]


def _top_k_per_query(
    matches: list[pa.RecordBatch], length: int
) -> list[pa.RecordBatch]:
    sort_keys = [
        ("query", "ascending"),
        ("level", "descending"),
        ("target", "descending"),
    ]
    ranked = (
        pa.Table.from_batches(matches, tiles.MATCH).combine_chunks().sort_by(sort_keys)
    )
    query_ids = ranked["query"].to_numpy()
    return ranked.filter(
        np.arange(len(query_ids)) - query_ids.searchsorted(query_ids) < length
    ).to_batches()
