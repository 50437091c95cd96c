"""Vector products for a given set of page pairs, without copying the vectors for each pair.

Each pair is routed to the tile for the ``bands`` of its two pages. A task holds the tile's packed
blocks in memory and streams the pairs, so a high-degree page's pairs are spread over all bands.
A page's ``home`` must equal its ``id``, so that a pair's tile can be computed without a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seealso.functions.numeric import ROUNDING_EPSILON
from seealso.operators import tiles
from seealso.operators.bands import BandedVectors
from seealso.operators.packed import VectorBlock, BlockProduct

# Maps (batch of pairs, their block product, row indices, column indices) to output batches.
PairTransform = Callable[
    [pa.RecordBatch, BlockProduct, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]
]


def with_cosines(pairs: DataFrame, bands: BandedVectors) -> DataFrame:
    """Add the ``cosine`` similarity, keeping only pairs whose pages are both in ``bands``."""
    return _map_pairs(pairs, bands, _add_cosines, "cosine double")


def with_top_terms(
    pairs: DataFrame, bands: BandedVectors, term_type: str, count: int, places: int
) -> DataFrame:
    """Return each pair's top ``count`` terms, ranked by ``contribution`` rounded to ``places``."""
    step = partial(_add_top_terms, count=count, places=places)
    return _map_pairs(
        pairs, bands, step, f"rank int, term {term_type}, contribution double"
    )


def _map_pairs(
    pairs: DataFrame, bands: BandedVectors, step: PairTransform, extra_fields_ddl: str
) -> DataFrame:
    def get_tile_id(*block_columns: str) -> Column:
        band_ids = [F.col(column) % bands.count for column in block_columns]
        low = F.least(*band_ids)
        high = F.greatest(*band_ids)
        return (high * (high + 1) / 2 + low).cast("int")

    names = pairs.columns
    block_ids = {
        f"block_{suffix}": bands.block_of(F.col(f"page_id_{suffix}").cast("bigint"))
        for suffix in "xy"
    }
    keyed_pairs = pairs.where(
        "page_id_x IS NOT NULL AND page_id_y IS NOT NULL"
    ).withColumns(block_ids)
    keyed_pairs = keyed_pairs.selectExpr(
        *names,
        "least(block_x, block_y) block",
        "greatest(block_x, block_y) other",
        "block_x > block_y swapped",
    )
    exploded_bands = F.explode(F.sequence(F.lit(0), F.lit(bands.count - 1)))
    replicated_blocks = bands.blocks.select(
        "block", "packed", exploded_bands.alias("other")
    )
    tiled_df = keyed_pairs.unionByName(replicated_blocks, allowMissingColumns=True)
    tiled_df = tiled_df.withColumn("tile", get_tile_id("block", "other"))
    tiled_df = tiles.partition_tiles(tiled_df, math.comb(bands.count + 1, 2))
    tiled_df = tiled_df.sortWithinPartitions(
        "tile", F.isnull("packed"), "block", "other"
    )
    schema = StructType(
        [*pairs.schema, *StructType.fromDDL(extra_fields_ddl)]
    ).toNullable()
    return tiled_df.mapInArrow(partial(_stream_pairs, names=names, step=step), schema)


def _stream_pairs(
    batches: Iterator[pa.RecordBatch], names: list[str], step: PairTransform
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to each run of pairs that share the same two blocks.

    Within each tile, the input must have the blocks first, followed by the pairs sorted by block.
    """
    current_tile, packed_blocks = None, {}
    get_left_block = lru_cache(1)(lambda block_id: VectorBlock(packed_blocks[block_id]))
    get_product = lru_cache(1)(
        lambda left_id, right_id: BlockProduct(
            get_left_block(left_id), VectorBlock(packed_blocks[right_id])
        )
    )
    for batch in batches:
        is_block = batch["packed"].is_valid().cast(pa.int32())
        keys = np.column_stack(
            [batch["tile"], is_block, batch["block"], batch["other"]]
        )
        run_starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
        for start, stop in pairwise([*run_starts, len(batch)]):
            (tile, is_block_run, left_id, right_id), run = (
                keys[start].tolist(),
                batch[start:stop],
            )
            if tile != current_tile:
                current_tile = tile
                packed_blocks.clear()
            if is_block_run:
                packed_blocks[left_id] = run["packed"][0]
                continue
            if left_id not in packed_blocks or right_id not in packed_blocks:
                continue
            product = get_product(left_id, right_id)
            swapped = np.asarray(run["swapped"])
            x_ids = run["page_id_x"].to_numpy()
            y_ids = run["page_id_y"].to_numpy()
            rows = _find_row_indices(np.where(swapped, y_ids, x_ids), product.left)
            columns = _find_row_indices(np.where(swapped, x_ids, y_ids), product.right)
            if len(matched := np.flatnonzero((rows >= 0) & (columns >= 0))):
                yield from step(
                    run.select(names).take(matched),
                    product,
                    rows[matched],
                    columns[matched],
                )


def _find_row_indices(ids: np.ndarray, block: VectorBlock) -> np.ndarray:
    """Return the row index of each id in ``block``, or -1 if it is missing."""
    indices = block.ids.searchsorted(ids)
    return np.where(block.ids.take(indices, mode="clip") == ids, indices, -1)


def _add_cosines(
    pairs: pa.RecordBatch, product: BlockProduct, rows: np.ndarray, columns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    yield pairs.append_column("cosine", pa.array(product.cosines(rows, columns)))


def _add_top_terms(
    pairs: pa.RecordBatch,
    product: BlockProduct,
    rows: np.ndarray,
    columns: np.ndarray,
    count: int,
    places: int,
) -> Iterator[pa.RecordBatch]:
    for pair_indices, terms, contributions in product.shared_terms(rows, columns):
        # Each pair's terms are already in ascending order, so the stable sort breaks ties by term.
        order = np.lexsort(
            (
                -np.floor(contributions * 10.0**places + 0.5 + ROUNDING_EPSILON),
                pair_indices,
            )
        )
        ranks = (
            np.arange(len(pair_indices)) - pair_indices.searchsorted(pair_indices) + 1
        ).astype(np.int32)
        top_indices = order[ranks <= count]
        extra_columns = [
            ranks[ranks <= count],
            product.left.vocabulary.take(terms[top_indices]),
            contributions[top_indices],
        ]
        names = [*pairs.schema.names, "rank", "term", "contribution"]
        yield pa.record_batch(
            [*pairs.take(pair_indices[top_indices]).columns, *extra_columns], names
        )
