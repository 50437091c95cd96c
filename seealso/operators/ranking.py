"""Top-N selection and row numbering that never sort a whole table or key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seealso.operators.skew import get_parallelism
from seealso.sources.scratch import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores the per-partition row index.
_ROW_BITS = 33


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], length: int
) -> DataFrame:
    """Return the first ``length`` rows for each key, with a 1-based ``rank``.

    Spark also applies the limit before the shuffle, so a hot key is truncated on the map side.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= length)


def top_per_page(
    scores: DataFrame,
    length: int,
    by: Sequence[str] = (),
    score: Column | str = "score",
) -> DataFrame:
    """Return each source page's top recommendations, breaking ties by the higher page id."""
    return top_per_key(
        scores, ["page_id_x", *by], [F.desc(score), F.desc("page_id_y")], length
    )


def top_per_page_as_arrays(
    scored_pairs: DataFrame, length: int, by: Sequence[str] = (), **array_columns: str
) -> DataFrame:
    """Return ``top_per_page`` as one row per list; ``ids="page_id_y"`` adds an ``ids`` array."""
    entries = F.sort_array(
        F.collect_list(F.struct("rank", *array_columns.values()))
    ).alias("entries")
    top_lists = (
        top_per_page(scored_pairs, length, by).groupBy("page_id_x", *by).agg(entries)
    )
    return top_lists.selectExpr(
        "page_id_x",
        *by,
        *(f"entries.{column} {alias}" for alias, column in array_columns.items()),
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1; ``order_by`` must have no ties.

    Each range partition is numbered by its own task; only the partition sizes are collected.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        partitioned.withColumns(
            {"range_no": F.spark_partition_id(), output_column: _row_in_partition()}
        )
    )
    partition_sizes = dict(partitioned.groupBy("range_no").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    return partitioned.withColumn(
        output_column, partition_offset + F.col(output_column)
    ).drop("range_no")


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``rank`` to all rows of each key; a large key may span many tasks."""
    numbered = number_rows(df, [*keys, *order_by], "position")
    first_positions = numbered.groupBy(*keys).agg(F.min("position").alias("head"))
    rank = (F.col("position") - F.col("head") + 1).cast("int")
    return numbered.join(materialize(first_positions), list(keys)).select(
        *df.columns, rank.alias("rank")
    )


def with_unique_ids(df: DataFrame, output_column: str, above: int) -> DataFrame:
    """Add unique ids greater than ``above``, without a shuffle or a second pass.

    Ids are interleaved across partitions to keep them small. They are stable only once written.
    """
    num_partitions = get_parallelism(df)
    ids = _row_in_partition() * num_partitions + F.spark_partition_id() + above + 1
    return df.coalesce(num_partitions).withColumn(output_column, ids)


def _row_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
