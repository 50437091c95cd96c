"""Count the groups that contain an itemset by intersecting bitmaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.operators.ranking import number_rows
from seealso.sources.scratch import materialize

# Bitmaps are stored in slices of at most this many 64-bit words, regardless of the group count.
WORDS_PER_SLICE = 32


class GroupBitmaps:
    """Bitmap index over materialized baskets: each item has a bit set per group containing it."""

    def __init__(self, baskets: DataFrame, keys: Sequence[str], items: str) -> None:
        groups = number_rows(baskets.where("first_row").select(*keys), keys, "bit")
        total_words = groups.count() // 64 + 1
        self._words = min(total_words, WORDS_PER_SLICE)
        self._is_sliced = total_words > WORDS_PER_SLICE
        word_exprs = (
            f"bit_or(if(bit div 64 % {self._words} = {word}, shiftleft(1L, int(bit % 64)), 0))"
            for word in range(self._words)
        )
        members = baskets.join(groups, list(keys)).selectExpr(
            f"explode({items}) item", f"bit div {64 * self._words} slice", "bit"
        )
        bits = F.expr(f"array({', '.join(word_exprs)})")
        self._slices = materialize(
            members.groupBy("item", "slice").agg(bits.alias("bits"))
        )

    def add_to(self, counts: DataFrame, *item_columns: str) -> DataFrame:
        """Increment ``together`` by the number of groups that contain all of a row's items.

        The rows of ``counts`` must be distinct.
        """
        joined = counts
        for column in item_columns:
            join_keys = [column, "slice"] if "slice" in joined.columns else [column]
            joined = joined.join(
                self._slices.toDF(column, "slice", f"{column}_bits"), join_keys, "left"
            )
        popcount_expr = " + ".join(
            f"bit_count({' & '.join(f'{column}_bits[{word}]' for column in item_columns)})"
            for word in range(self._words)
        )
        shared_counts = joined.selectExpr(
            *counts.columns, f"coalesce({popcount_expr}, 0) shared"
        )
        if self._is_sliced:
            shared_counts = shared_counts.groupBy(*counts.columns).agg(
                F.sum("shared").alias("shared")
            )
        return shared_counts.withColumn("together", F.expr("together + shared")).drop(
            "shared"
        )
