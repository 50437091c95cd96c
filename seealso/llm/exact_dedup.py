"""Exact deduplication, using a three-stage salted aggregation to avoid skew from large groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.llm.columns import text_or_empty
from seealso.sources.scratch import materialize

# Number of salts (``lane`` values) for joining rows to their group; a long holds one bit per salt.
_DEFAULT_NUM_SALTS = 64


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text ``digest`` per row.

    Among identical texts, the row with the largest id is kept. Duplicates are aggregated within
    each task, then across tasks that share one of ``salts`` salt values, and finally across salts.
    Every stage groups by both digest and full text, so hash collisions never merge distinct texts.

    Null text is treated as empty, and texts of any length are compared in full. Null ids rank
    last; if a group has only null ids, its ``keep_id`` is null and its rows are kept. Duplicate
    rows are all counted and get the same result. Other columns are ignored, and empty input
    returns an empty result.
    """
    hashed_df = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "digest": digest(F.col("text")),
            "lane": hash_bucket(_DEFAULT_NUM_SALTS, "doc_id"),
        }
    )
    groups_df = _aggregate_by_text(hashed_df, salts)

    # If there are no digest collisions, leave text out of the join keys to avoid reshuffling it.
    digest_groups_df = materialize(groups_df.drop("text"))
    if digest_groups_df.groupBy("digest").count().where("count > 1").isEmpty():
        groups_df = digest_groups_df
        join_keys = ["digest", "lane"]
    else:
        join_keys = ["digest", "lane", "text"]

    join_salts = F.filter(
        F.lit(list(range(_DEFAULT_NUM_SALTS))),
        lambda salt: F.getbit("lanes", salt) == 1,
    )
    joined_df = hashed_df.join(
        groups_df.withColumn("lane", F.explode(join_salts)), join_keys
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return joined_df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _aggregate_by_text(df: DataFrame, salts: int) -> DataFrame:
    """Return one row per distinct text, with a ``lanes`` bitmask of the join salts its rows use."""
    # Each task has a single salt, so partial aggregation emits one row per text and task.
    salted_df = df.withColumn("salt", F.spark_partition_id() % salts)
    per_salt_df = salted_df.groupBy("digest", "salt", "text").agg(
        F.max("doc_id").alias("keep_id"),
        F.count("*").alias("group_size"),
        F.expr("bit_or(shiftleft(1L, lane))").alias("lanes"),
    )
    return per_salt_df.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.bit_or("lanes").alias("lanes"),
    )
