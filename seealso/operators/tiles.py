"""Exact nearest-neighbour search using tiled matrix multiplication.

Queries and targets are split into blocks of bounded size. Each pair of blocks (a tile) is scored
with NumPy in a single task, which returns only the top-k matches per row. A window function then
selects the global top-k. Memory per task is fixed, frequent terms and large groups of duplicates
cannot cause skew, and the full cross product is never materialized.

The number of tiles grows with the product of the two input sizes. When there are many blocks, a
first pass over a few tiles gives each row a cutoff (``floor``), its k-th best score so far.
``similarity`` and ``dense_search`` then use upper bounds to prune candidates that cannot reach it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.operators.ranking import top_per_key

MAX_BLOCK_VALUES = 2_000_000
MAX_BLOCK_ROWS = 16_384
TASKS_PER_CORE = 16
STRIP_CELLS = 500_000
# Below this many blocks, pruning by cutoff saves less than the second pass costs.
TWO_PASS_BLOCKS = 16

# Values of the ``side`` column, which identifies a row's role in its ``tile``.
QUERY, TARGET, EXCLUDED = range(3)

MATCH = pa.schema(
    [("query", pa.int64()), ("target", pa.int64()), ("level", pa.int64())]
)

_COLUMNS_PER_GROUP = 16


def load() -> Column:
    """Return the fraction of a block a row uses, under the tighter of the value and row limits."""
    return F.greatest(F.size("values") / MAX_BLOCK_VALUES, F.lit(1 / MAX_BLOCK_ROWS))


def total_load(vectors: DataFrame) -> float:
    return vectors.agg(F.sum(load())).first()[0] or 0


def to_tile_rows(vectors: DataFrame) -> DataFrame:
    """Convert ``build_page_vectors`` output to tile rows, using the page id as ``home``."""
    return vectors.selectExpr(
        "bigint(page_id) id", "terms", "values", "norm", "page_id home"
    )


def partition_tiles(rows: DataFrame, n_tiles: int) -> DataFrame:
    """Assign tiles to partitions round-robin. Tile ids must start at 0."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionById(max(1, min(n_tiles, cores * TASKS_PER_CORE)), "tile")


def map_tiles(
    rows: DataFrame,
    match: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    schema: str = "query bigint, target bigint, level bigint",
) -> DataFrame:
    """Apply ``match`` to each ``tile`` and return the combined results."""

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers are reused, and NumPy cannot use memory that Arrow's pool holds from earlier steps.
        pa.default_memory_pool().release_unused()
        yield from match(pa.Table.from_batches(list(batches)))

    return rows.groupBy("tile").applyInArrow(match_tile, schema)


def top_matches_per_query(matches: DataFrame, length: int) -> DataFrame:
    """Return each query's top matches with ``rank``, breaking ties by descending target id."""
    return top_per_key(matches, ["query"], [F.desc("level"), F.desc("target")], length)


def get_top_k_cutoffs(top_matches: DataFrame, length: int) -> DataFrame:
    """Return the cutoff (``floor``, ``floor_id``) for each query ``id`` with a full top-k list."""
    kth_matches = top_matches.where(F.col("rank") == length)
    return kth_matches.selectExpr("query id", "level floor", "target floor_id")


def levels_to_scores(top_matches: DataFrame, scale: float) -> DataFrame:
    return top_matches.select(
        "query", "target", (F.col("level") / scale).alias("score"), "rank"
    )


def iter_row_slices(n_rows: int, n_cols: int) -> Iterator[slice]:
    """Yield row slices small enough to fit in the CPU cache."""
    step = max(1, STRIP_CELLS // max(n_cols, 1))
    return (slice(start, min(start + step, n_rows)) for start in range(0, n_rows, step))


def split_tile(tile: pa.Table) -> Iterator[pa.Table]:
    """Split a tile into queries, targets and excluded pairs, each sorted by ascending id."""
    sides = (QUERY, TARGET, EXCLUDED)
    return (tile.filter(pc.equal(tile["side"], side)).sort_by("id") for side in sides)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def filter_by_cutoffs(matches: pa.RecordBatch, queries: pa.Table) -> pa.RecordBatch:
    """Keep the matches that rank at or above their query's cutoff, if it has one."""
    if "floor" not in queries.column_names:
        return matches
    query_idx = queries["id"].to_numpy().searchsorted(matches["query"])
    cutoff, cutoff_id = (
        queries[name].take(query_idx).combine_chunks() for name in ("floor", "floor_id")
    )
    tie_penalty = pc.less(matches["target"], cutoff_id).cast(pa.int64())
    meets_cutoff = pc.greater_equal(pc.subtract(matches["level"], tie_penalty), cutoff)
    return matches.filter(meets_cutoff.fill_null(True))


def top_k_per_row(
    levels: np.ndarray,
    row_ids: np.ndarray,
    column_ids: np.ndarray,
    length: int,
    lowest: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each row's top-k cells. Columns must be sorted by id, as their index breaks ties."""
    n_rows, n_cols = levels.shape
    key_type = np.int32 if levels.itemsize == 1 else np.int64
    padded_width = math.ceil(n_cols / _COLUMNS_PER_GROUP) * _COLUMNS_PER_GROUP
    for row_slice in iter_row_slices(n_rows, n_cols):
        keys = np.full(
            (row_slice.stop - row_slice.start, padded_width), lowest - 1, key_type
        )
        # Copy the slice to contiguous memory first so a transposed matrix doesn't thrash the cache.
        keys[:, :n_cols] = levels[row_slice].copy(order="K")
        keys *= padded_width
        keys += np.arange(padded_width, dtype=key_type)
        top_levels, top_columns = np.divmod(_top_k_keys(keys, length), padded_width)
        rows, positions = np.nonzero(top_levels >= lowest)
        columns = top_columns[rows, positions]
        match_arrays = [
            row_ids[row_slice][rows],
            column_ids[columns],
            top_levels[rows, positions],
        ]
        yield pa.record_batch(match_arrays, schema=MATCH)


def _top_k_keys(keys: np.ndarray, count: int) -> np.ndarray:
    """Return each row's ``count`` largest keys, searching only the groups with the top maxima."""
    n_rows, n_cols = keys.shape
    if n_cols > count * _COLUMNS_PER_GROUP:
        groups = keys.reshape(n_rows, _COLUMNS_PER_GROUP, -1)
        top_groups = np.argpartition(groups.max(axis=1), -count, axis=1)[
            :, None, -count:
        ]
        keys = np.take_along_axis(groups, top_groups, axis=2).reshape(n_rows, -1)
    return np.partition(keys, -count, axis=1)[:, -count:] if n_cols > count else keys
