"""Helpers for data skew caused by hot keys, such as a bot, a popular page or a common word."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.sources.scratch import materialize

Step = Callable[[DataFrame], DataFrame]

# A key with more rows than this is never sorted or collected in a single task.
HOT_KEY_ROWS = 10_000
# Up to this many hot keys are matched with an IN filter; above that, a join is used.
MAX_LISTED_KEYS = 10_000
ROWS_PER_LANE = 1_024
MAX_BROADCAST_BYTES = 256 * 2**20

_BYTES_PER_HASHED_ROW = 64


def get_parallelism(rows: DataFrame) -> int:
    """Return the number of tasks for a step whose cost cannot be inferred from its input size."""
    return get_session_parallelism(rows.sparkSession)


def get_session_parallelism(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` across all cores, ahead of a step that is expensive per row."""
    return rows.repartition(get_parallelism(rows), *keys)


def force_repartition(rows: DataFrame, *columns: str) -> DataFrame:
    """Force a shuffle of rows that may just have been grouped by the same ``columns``.

    With plain ``repartition_by_keys``, Spark would remove the second shuffle as redundant and
    then coalesce the small partitions.
    """
    return repartition_by_keys(rows, F.xxhash64(*columns))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores; leave larger scans unchanged."""
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores) if scan.rdd.getNumPartitions() < num_cores else scan
    )


@dataclass(frozen=True)
class HotSplit:
    """Rows split into ordinary and hot keys by the row count of each key.

    Keys in ``ordinary`` are known to be small, so one shuffle and a window or an array per key
    is enough. Keys in ``hot``, if any, need steps that distribute each key across many tasks:
    these use partial aggregation, materialize the summary and join it back. A small summary is
    broadcast, which avoids shuffling the rows; with a large one, Spark splits the skewed join.
    """

    ordinary: DataFrame
    hot: DataFrame | None

    def map(self, step: Step, hot_step: Step | None = None) -> HotSplit:
        """Apply ``step`` to both parts, using ``hot_step`` for the hot part instead if given."""
        hot = None if self.hot is None else (hot_step or step)(self.hot)
        return HotSplit(step(self.ordinary), hot)

    def union(self) -> DataFrame:
        return (
            self.ordinary if self.hot is None else self.ordinary.unionByName(self.hot)
        )


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: int | None = None
) -> HotSplit:
    """Split ``rows`` into ordinary and hot keys, reading only the key columns to count them.

    A key is hot if it has more than ``limit`` rows (default ``HOT_KEY_ROWS``). Keys are counted by
    hash; a collision is harmless, as it can only cause a small key to be treated as hot.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    key_counts = rows.groupBy(F.expr(hash_expr).alias("hot_key")).count()
    hot_keys = key_counts.where(f"count > {limit or HOT_KEY_ROWS}").select("hot_key")
    hot_key_literals = [f"{row.hot_key}L" for row in hot_keys.take(MAX_LISTED_KEYS + 1)]
    if not hot_key_literals:
        return HotSplit(rows, None)
    if len(hot_key_literals) <= MAX_LISTED_KEYS:
        is_hot = F.expr(f"{hash_expr} IN ({', '.join(hot_key_literals)})")
        return HotSplit(rows.where(~is_hot), rows.where(is_hot))
    hot_keys, join_condition = materialize(hot_keys), F.expr(f"{hash_expr} = hot_key")
    return HotSplit(
        rows.join(hot_keys, join_condition, "left_anti"),
        rows.join(hot_keys, join_condition, "left_semi"),
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its size is within ``MAX_BROADCAST_BYTES``.

    Spark's own threshold is far lower. This one is for joins that would otherwise shuffle the hit
    log or all texts. Larger tables use a shuffle join, where adaptive execution splits hot keys.
    """
    return F.broadcast(table) if fits_broadcast(table) else table


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether the estimated in-memory hash table fits within ``MAX_BROADCAST_BYTES``."""
    row_bytes_expr = " + ".join(
        f"octet_length(string({name}))" for name in table.columns
    )
    estimated_bytes = (
        table.selectExpr(f"sum({_BYTES_PER_HASHED_ROW} + {row_bytes_expr})").first()[0]
        or 0
    )
    return estimated_bytes <= MAX_BROADCAST_BYTES


def join_summary(
    rows: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate in a way that lets Spark split skewed partitions.

    Adaptive execution splits a join only if both inputs come directly from a shuffle. The summary
    is already partitioned by the key and would skip it, so ``coalesce`` discards that partitioning.
    """
    return rows.join(summary.coalesce(get_parallelism(summary)), on, how)


def skew_join_with_counts(
    rows: DataFrame,
    key_counts: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialized table that has one row per ``key`` with its row ``count``.

    A hot key's rows are bucketed by ``salt_columns`` and its ``key_counts`` row is replicated to
    each bucket, so the key is split whether or not adaptive execution detects the skew. A key is
    hot only if it has more than ``1 / MAX_LISTED_KEYS`` of all rows. For fixed-width keys, this
    bounds the size of the broadcast list of hot keys.
    """
    total_rows, max_key_rows = key_counts.agg(F.sum("count"), F.max("count")).first()
    rows_per_bucket = max(HOT_KEY_ROWS, (total_rows or 0) // MAX_LISTED_KEYS)
    if (max_key_rows or 0) <= rows_per_bucket:
        return rows.join(key_counts, key, how)

    num_buckets = F.ceil(F.col("count") / rows_per_bucket).cast("int")
    hot_keys = key_counts.where(F.col("count") > rows_per_bucket).select(
        key, num_buckets.alias("lanes")
    )
    salt_bucket = F.coalesce(hash_bucket(F.col("lanes"), *salt_columns), F.lit(0))
    salted = (
        rows.join(F.broadcast(hot_keys), key, "left")
        .withColumn("lane", salt_bucket)
        .drop("lanes")
    )
    replicated = key_counts.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [key, "lane"], how).drop("lane")


def salted_join(
    left: DataFrame, right: DataFrame, key: str, size: str, salt_column: str
) -> DataFrame:
    """Perform a salted inner join for keys that have many rows on both sides.

    Adaptive execution detects skew from a join's input size and cannot tell that a key's output
    will be huge. Both sides must have the ``size`` column, an upper bound on the key's row count
    in ``right``. Those rows are bucketed by ``salt_column``, and each ``left`` row is replicated
    to every bucket.
    """
    num_buckets = F.ceil(F.col(size) / ROWS_PER_LANE).cast("int")
    replicated_left = left.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_right = right.withColumn("lane", hash_bucket(num_buckets, salt_column)).drop(
        size
    )
    join_keys = [key, "lane"]
    return (
        repartition_by_keys(replicated_left, *join_keys)
        .join(repartition_by_keys(salted_right, *join_keys).hint("merge"), join_keys)
        .drop("lane")
    )
