"""Exact pair counts that avoid generating pairs for the longest groups.

A single session that views every page of the wiki yields more pairs than all other sessions
combined. Enumerating them is often unnecessary: a pair with a minimum support of five must also
occur outside the four longest sessions. Those sessions are instead encoded as one bit each in a
per-item bitmask, and the count of an itemset found elsewhere is incremented for every bit set in
all of its items' masks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.operators.baskets import count_pairs
from seealso.operators.ranking import top_per_key
from seealso.sources.scratch import materialize

MAX_SET_ASIDE = 63


@dataclass(frozen=True)
class LongGroupSplit:
    """Per-item bitmasks of the longest groups (``masks``) and the remaining baskets (``rest``)."""

    rest: DataFrame
    masks: DataFrame
    by: Sequence[str]

    def add_to(self, counts: DataFrame, *item_columns: str) -> DataFrame:
        """Increment ``together`` by the number of long groups containing all of a row's items."""
        with_masks = counts
        for column in item_columns:
            masks = self.masks.toDF(*self.by, column, f"{column}_mask")
            with_masks = with_masks.join(masks, [*self.by, column], "left")
        intersection = " & ".join(f"{column}_mask" for column in item_columns)
        total_count = F.expr(f"together + coalesce(bit_count({intersection}), 0)")
        return with_masks.withColumn("together", total_count).select(*counts.columns)


def split_longest_groups(
    baskets: DataFrame,
    keys: Sequence[str],
    items: str,
    count: int,
    by: Sequence[str] = (),
) -> LongGroupSplit:
    """Split up to ``count`` of the longest groups per ``by`` key out of materialized baskets."""
    count = max(0, min(count, MAX_SET_ASIDE))
    size_column = f"{items}_total"
    groups = baskets.where("first_row").select(*keys, size_column)
    order = [F.desc(size_column), *keys]
    longest = (
        top_per_key(groups, by, order, count)
        if by
        else groups.orderBy(*order).limit(count)
    )
    longest = materialize(
        longest.groupBy(*by)
        .agg(F.collect_list(F.struct(*keys)).alias("chosen"))
        .select(F.posexplode("chosen").alias("bit", "key"))
        .selectExpr("key.*", "shiftleft(1L, bit) mask")
    )
    group_items = baskets.join(longest, list(keys)).withColumn("item", F.explode(items))
    masks = materialize(
        group_items.groupBy(*by, "item").agg(F.bit_or("mask").alias("mask"))
    )
    return LongGroupSplit(baskets.join(longest, list(keys), "left_anti"), masks, by)


def count_frequent_pairs(
    baskets: DataFrame, keys: Sequence[str], items: str, min_count: int
) -> DataFrame:
    """Return the rows of ``count_pairs`` with a count of at least ``min_count``."""
    split = split_longest_groups(baskets, keys, items, min_count - 1)
    pairs = split.add_to(count_pairs(split.rest, keys, items), "item_a", "item_b")
    return pairs.where(F.col("together") >= min_count)


def count_candidate_pairs(
    pairs: DataFrame,
    item_columns: Sequence[str],
    baskets: DataFrame,
    keys: Sequence[str],
    items: str,
) -> DataFrame:
    """Add ``together``, the number of groups containing both distinct items in ``item_columns``."""
    split = split_longest_groups(baskets, keys, items, MAX_SET_ASIDE)
    pair_counts = (
        pairs.withColumns(
            {"item_a": F.least(*item_columns), "item_b": F.greatest(*item_columns)}
        )
        .withColumn("item_b", F.nullif("item_b", "item_a"))
        .join(
            count_pairs(split.rest, keys, items).hint("merge"),
            ["item_a", "item_b"],
            "left",
        )
        .fillna(0, ["together"])
    )
    return split.add_to(pair_counts, "item_a", "item_b").select(
        *pairs.columns, "together"
    )


def count_distinct_pairs(
    baskets: DataFrame, keys: Sequence[str], items: str, by: Sequence[str]
) -> DataFrame:
    """Return the number of rows ``count_pairs`` would produce per ``by`` key, as ``pairs``."""
    split = split_longest_groups(baskets, keys, items, 1, by)
    longest_counts = split.masks.groupBy(*by).agg(
        F.expr("count(*) * (count(*) - 1) div 2 pairs")
    )
    other_pairs = count_pairs(split.rest, keys, items, by).withColumn(
        "together", F.lit(0)
    )
    not_in_longest = split.add_to(other_pairs, "item_a", "item_b").where("together = 0")
    partial_counts = longest_counts.unionByName(
        not_in_longest.selectExpr(*by, "1L pairs")
    )
    return partial_counts.groupBy(*by).agg(F.sum("pairs").alias("pairs"))


def count_top_pair_candidates(
    baskets: DataFrame, keys: Sequence[str], items: str, partners: int
) -> DataFrame:
    """Return a subset of ``count_pairs`` sufficient to find each item's top ``partners``.

    Ties are broken by descending item. Pairs that occur only in the longest group all have a
    count of one, so only those involving that group's highest items can rank in the top.
    """
    split = split_longest_groups(baskets, keys, items, 1)
    top_items = (
        split.masks.orderBy(F.desc("item"))
        .limit(partners + 1)
        .agg(F.collect_list("item"))
    )
    padding_pairs = (
        split.masks.withColumn("highest", top_items.scalar())
        .withColumn("other", F.explode("highest"))
        .where("item < other")
        .selectExpr("item item_a", "other item_b", "0L together")
    )
    pairs = (
        count_pairs(split.rest, keys, items)
        .unionByName(padding_pairs)
        .groupBy("item_a", "item_b")
    )
    return split.add_to(
        pairs.agg(F.sum("together").alias("together")), "item_a", "item_b"
    )
