"""Count item co-occurrences within groups of any size, such as the pages of a session.

A *basket* row holds an array of distinct items from one group, along with the group's total item
count. An ordinary group is one row; a hot group has one row per item. Small baskets are expanded
into pairs without a shuffle. Larger ones are split into tiles of bounded size and distributed
across the cluster. In both cases pairs feed directly into a partial aggregation and are never
materialized or shuffled individually.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.operators.skew import (
    HotSplit,
    force_repartition,
    split_hot_keys,
    repartition_by_keys,
)
from seealso.sources.scratch import materialize

TILE_SIDE = 128


def collect_baskets(groups: HotSplit, keys: Sequence[str], **items: str) -> DataFrame:
    """Collect each group's distinct non-null items.

    ``pages="page_id"`` produces the columns ``pages`` and ``pages_total``. Multiple item columns
    must identify the same entity, such as a path and its page ID. Exactly one row per group has
    ``first_row`` set to true.
    """

    def collect_ordinary_groups(rows: DataFrame) -> DataFrame:
        item_sets = (
            F.collect_set(column).alias(name) for name, column in items.items()
        )
        totals = {f"{name}_total": F.size(name).cast("long") for name in items}
        return (
            rows.groupBy(*keys)
            .agg(*item_sets)
            .withColumns({**totals, "first_row": F.lit(True)})
        )

    def collect_hot_groups(rows: DataFrame) -> DataFrame:
        columns = sorted(set(items.values()))
        members = rows.select(*keys, *columns).distinct()
        totals = (
            F.count(column).alias(f"{name}_total") for name, column in items.items()
        )
        sizes = members.groupBy(*keys).agg(
            *totals, F.min(F.struct(*columns)).alias("first_row")
        )
        arrays = {
            name: F.array_compact(F.array(column)) for name, column in items.items()
        }
        first_row = {"first_row": F.struct(*columns) == F.col("first_row")}
        with_sizes = members.join(materialize(sizes), list(keys))
        return with_sizes.withColumns(arrays | first_row).drop(*columns)

    return groups.map(collect_ordinary_groups, collect_hot_groups).union()


def group_into_baskets(
    rows: DataFrame, keys: Sequence[str], item_col: str
) -> DataFrame:
    """Run ``collect_baskets`` on a plain DataFrame, collecting ``item_col`` into ``items``."""
    return collect_baskets(
        split_hot_groups(rows.select(*keys, item_col), keys), keys, items=item_col
    )


def split_hot_groups(rows: DataFrame, keys: Sequence[str]) -> HotSplit:
    """Separate the hot groups and repartition the rest by key across all cores."""
    groups = split_hot_keys(rows, keys)
    return HotSplit(repartition_by_keys(groups.ordinary, *keys), groups.hot)


def pair_occurrences(
    baskets: DataFrame,
    keys: Sequence[str],
    items: str,
    by: Sequence[str],
    weight: str = "1L",
) -> DataFrame:
    """Lazily generate pairs ``item_a < item_b`` with the ``by`` columns, to aggregate or filter.

    Identical tiles, such as those from repeated crawls, are deduplicated before pairing;
    ``groups`` holds the sum of their ``weight``.
    """
    baskets = baskets.where(F.col(f"{items}_total") > 1)
    is_small = _fits_single_tile(items)
    local_pairs = _explode_pairs(
        baskets.where(is_small), by, items, items, weight
    ).where("a < b")

    replicated = _replicate_to_blocks(
        baskets.where(~is_small), keys, items, partners=items
    )
    replicated = replicated.selectExpr(
        "*", "least(block, partner) low", "greatest(block, partner) high"
    )
    tile_items = replicated.selectExpr(
        *keys,
        "low",
        "high",
        "if(block = low, item, NULL) a",
        "if(block = high, item, NULL) b",
    )
    tiles = _collect_tiles(tile_items, [*keys, "low", "high"]).withColumn(
        "diagonal", F.expr("a = b")
    )
    tiled_pairs = _pair_distinct_tiles(tiles, [*by, "diagonal"], weight).where(
        "a < b OR NOT diagonal"
    )
    pairs = local_pairs.unionByName(tiled_pairs.drop("diagonal"))
    return pairs.selectExpr(
        *by, "least(a, b) item_a", "greatest(a, b) item_b", "groups"
    )


def count_pairs(
    baskets: DataFrame,
    keys: Sequence[str],
    items: str,
    by: Sequence[str] = (),
    weight: str = "1L",
) -> DataFrame:
    """Count the groups that contain each pair ``item_a < item_b``, as ``together``.

    ``by`` is the subset of ``keys`` to break the counts down by. ``weight`` may name a key column
    that holds each group's weight.
    """
    pairs = pair_occurrences(baskets, keys, items, by, weight)
    return pairs.groupBy(*by, "item_a", "item_b").agg(F.sum("groups").alias("together"))


def count_mixed_pairs(
    baskets: DataFrame, keys: Sequence[str], left: str, right: str
) -> DataFrame:
    """Like ``count_pairs``, but take ``item_a`` from ``left`` and ``item_b`` from ``right``."""
    baskets = baskets.where(f"{left}_total > 0 AND {right}_total > 0")
    is_small = _fits_single_tile(left) & _fits_single_tile(right)
    local_pairs = _explode_pairs(baskets.where(is_small), [], left, right)

    left_df = _replicate_to_blocks(baskets.where(~is_small), keys, left, partners=right)
    right_df = _replicate_to_blocks(
        baskets.where(~is_small), keys, right, partners=left
    )
    tile_items = left_df.selectExpr(
        *keys, "block block_a", "partner block_b", "item a"
    ).unionByName(
        right_df.selectExpr(*keys, "partner block_a", "block block_b", "item b"),
        allowMissingColumns=True,
    )
    tiled_pairs = _pair_distinct_tiles(
        _collect_tiles(tile_items, [*keys, "block_a", "block_b"]), []
    )
    counts = local_pairs.unionByName(tiled_pairs).groupBy("a", "b").sum("groups")
    return counts.toDF("item_a", "item_b", "together")


def symmetrize_pairs(
    pairs: DataFrame, pair_cols: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Emit both orderings of each unordered pair in ``pair_cols``, as the columns ``names``."""
    (a, b), (x, y) = pair_cols, names
    other_cols = [column for column in pairs.columns if column not in pair_cols]
    both_orderings = (
        f"inline(array(struct({a} {x}, {b} {y}), struct({b} {x}, {a} {y})))"
    )
    return pairs.selectExpr(both_orderings, *other_cols)


def _fits_single_tile(items: str) -> Column:
    total = F.col(f"{items}_total")
    return (total <= TILE_SIDE) & (F.size(items) == total)


def _replicate_to_blocks(
    baskets: DataFrame, keys: Sequence[str], items: str, partners: str
) -> DataFrame:
    """Hash each ``item`` to a ``block`` and replicate it once per ``partner`` block."""

    def count_blocks(name: str) -> Column:
        return F.ceil(F.col(f"{name}_total") / TILE_SIDE).cast("int")

    return baskets.withColumn("item", F.explode(items)).select(
        *keys,
        "item",
        hash_bucket(count_blocks(items), "item").alias("block"),
        F.explode(F.sequence(F.lit(0), count_blocks(partners) - 1)).alias("partner"),
    )


def _collect_tiles(df: DataFrame, tile: Sequence[str]) -> DataFrame:
    """Aggregate to one row per tile, with the sorted arrays ``a`` and ``b``."""
    return df.groupBy(*tile).agg(
        *(F.sort_array(F.collect_list(s)).alias(s) for s in "ab")
    )


def _pair_distinct_tiles(
    tiles: DataFrame, by: Sequence[str], weight: str = "1L"
) -> DataFrame:
    distinct = (
        tiles.groupBy(*by, "a", "b")
        .agg(F.expr(f"sum({weight}) total"))
        .where("total != 0")
    )
    return _explode_pairs(
        force_repartition(distinct, *by, "a", "b"), by, "a", "b", weight="total"
    )


def _explode_pairs(
    rows: DataFrame, by: Sequence[str], left: str, right: str, weight: str = "1L"
) -> DataFrame:
    exploded = rows.selectExpr(
        *by, f"{weight} groups", f"explode({left}) a", f"{right} others"
    )
    return exploded.selectExpr(*by, "groups", "a", "explode(others) b")
