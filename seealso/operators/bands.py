"""All-pairs join of sparse vector blocks, with disk usage proportional to the input size.

Vectors are hash-partitioned by ``home`` into blocks of bounded size, and each block is serialized
to ``packed`` and materialized once. Blocks are grouped into *bands*, and each pair of bands forms a
tile, so a block is shuffled once per band instead of once per block. Tiles run in *waves*, each of
which pairs a band with only a few others. Materializing a wave's result frees its shuffle files
before the next wave starts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.operators import tiles
from seealso.operators.packed import pack_vectors
from seealso.sources.scratch import materialize

MAX_BLOCKS_PER_BAND = 16
BAND_PAIRS_PER_WAVE = 4


def choose_band_count(vectors: DataFrame, load: float) -> int:
    """Choose a band count that gives every core tiles and lets two bands fit in one task."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(load), math.isqrt(2 * cores))
    step = min(cores, MAX_BLOCKS_PER_BAND + math.isqrt(4 * cores))
    return min(n_blocks, step * math.ceil(n_blocks / step / MAX_BLOCKS_PER_BAND))


def min_band_count(vectors: DataFrame, load: float) -> int:
    """Return the fewest bands that give about one tile per core and fit two bands in one task."""
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    return max(math.isqrt(2 * cores), math.ceil(load / MAX_BLOCKS_PER_BAND))


class BandedVectors:
    """Rows of ``id``, ``terms``, ``values``, ``norm`` and ``home``, materialized as packed blocks.

    A block's band is its ID modulo ``count``. Pass the total ``load``, if known, to avoid an extra
    scan of the vectors.
    """

    def __init__(
        self, vectors: DataFrame, load: float | None = None, count: int = 0
    ) -> None:
        self.load = tiles.total_load(vectors) if load is None else load
        self.count = count or choose_band_count(vectors, self.load)
        self.n_blocks = self.count * max(1, math.ceil(self.load / self.count))
        with_block = vectors.withColumn("block", self.block_of(F.col("home"))).drop(
            "home"
        )
        blocks = with_block.repartitionById(self.n_blocks, "block").groupBy("block")
        schema = "block int, ids array<bigint>, packed binary"
        self.blocks = materialize(blocks.applyInArrow(_pack_block, schema))

    def block_of(self, partition_key: Column) -> Column:
        return hash_bucket(self.n_blocks, partition_key)

    def members(self) -> DataFrame:
        """Return the mapping from ``id`` to ``block``."""
        return self.blocks.select(F.explode("ids").alias("id"), "block")

    def rows(self, metadata: DataFrame | None = None) -> DataFrame:
        """Return the block rows, unioned with any per-ID ``metadata`` rows tagged by block."""
        if metadata is None:
            return self.blocks
        # Force a sort-merge join: Spark would estimate the size of the exploded members from the
        # few block rows and broadcast them.
        block_metadata = metadata.join(self.members().hint("merge"), "id")
        return self.blocks.unionByName(block_metadata, allowMissingColumns=True)


class TileGrid:
    """Tiles covering every query-target pair, as rows with ``tile`` and ``side`` columns.

    Without ``queries`` the grid is a self-join (``mutual``) of the targets, and each pair of bands
    appears only once. ``metadata`` rows are sent to the same tiles as the queries they describe.
    """

    def __init__(
        self, targets: BandedVectors, queries: BandedVectors | None = None
    ) -> None:
        self.targets = targets
        self.queries = queries or targets
        self.mutual = queries is None
        self._fewer, self._ring = sorted((self.queries.count, targets.count))
        self._offsets = range(self._ring // 2 + 1 if self.mutual else self._ring)

    def waves(self) -> list[range]:
        """Return each wave's range of offsets. Offset k pairs band i with band i + k (cyclic)."""
        cores = self.targets.blocks.sparkSession.sparkContext.defaultParallelism
        step = max(BAND_PAIRS_PER_WAVE, math.ceil(cores / self._fewer))
        return [self._offsets[start : start + step] for start in self._offsets[::step]]

    def tiles(
        self, wave: range | None = None, metadata: DataFrame | None = None
    ) -> DataFrame:
        """Return the tiles for ``wave``, or for all waves by default."""
        wave = wave or self._offsets
        offset_idx = F.col("turn")
        offset = F.col("turn") + wave.start

        def assign_tiles(
            df: DataFrame, query_band: Column, target_band: Column
        ) -> DataFrame:
            is_valid = (query_band < self.queries.count) & (
                target_band < self.targets.count
            )
            if self.mutual:
                is_valid &= (2 * offset != self._ring) | (query_band < target_band)
            band = query_band if self.queries.count == self._fewer else target_band
            df = df.withColumn(
                "turn", F.explode(F.sequence(F.lit(0), F.lit(len(wave) - 1)))
            )
            return (
                df.where(is_valid)
                .withColumn("tile", offset_idx * self._fewer + band)
                .drop("turn")
            )

        band = F.col("block") % self.queries.count
        query_df = assign_tiles(
            self.queries.rows(metadata), band, F.pmod(band + offset, F.lit(self._ring))
        )
        band, target_df = F.col("block") % self.targets.count, self.targets.rows()
        if self.mutual:
            target_df = self.targets.rows(metadata)
        target_df = assign_tiles(
            target_df, F.pmod(band - offset, F.lit(self._ring)), band
        )
        return _partition_by_tile(query_df, target_df, len(wave) * self._fewer)

    def early_tiles(self) -> DataFrame:
        """Pair each query block with one target block: its own ID modulo the target block count."""
        last_block = F.lit(self.queries.n_blocks - 1)
        block = F.col("block")
        query_blocks = F.explode(
            F.sequence(block, last_block, F.lit(self.targets.n_blocks))
        )
        target_df = (
            self.targets.rows()
            .where(block <= last_block)
            .withColumn("tile", query_blocks)
        )
        return _partition_by_tile(
            self.queries.rows().withColumn("tile", block),
            target_df,
            self.queries.n_blocks,
        )

    def trial_tile(self, metadata: DataFrame) -> DataFrame:
        """Pair the first query block with the last target block, as a sample to pick a strategy."""
        query_df = self.queries.rows(metadata).where("block = 0")
        target_df = self.targets.rows().where(f"block = {self.targets.n_blocks - 1}")
        return _partition_by_tile(
            query_df.withColumn("tile", F.lit(0)),
            target_df.withColumn("tile", F.lit(0)),
            1,
        )


def index_blocks_by_side(tile: pa.Table, side: int) -> dict[int, int]:
    """Map block ID to row index for the packed blocks on one side of a tile."""
    is_block = pc.and_(pc.is_valid(tile["packed"]), pc.equal(tile["side"], side))
    return {
        tile["block"][row].as_py(): row
        for row in pc.indices_nonzero(is_block).to_pylist()
    }


def _partition_by_tile(
    query_df: DataFrame, target_df: DataFrame, n_tiles: int
) -> DataFrame:
    query_df = query_df.withColumn("side", F.lit(tiles.QUERY))
    target_df = target_df.withColumn("side", F.lit(tiles.TARGET))
    return tiles.partition_tiles(
        query_df.unionByName(target_df, allowMissingColumns=True), n_tiles
    )


def _pack_block(vectors: pa.Table) -> pa.Table:
    ids = pa.ListArray.from_arrays([0, len(vectors)], np.sort(vectors["id"].to_numpy()))
    return pa.table(
        {"block": vectors["block"][:1], "ids": ids, "packed": [pack_vectors(vectors)]}
    )
