"""The recommendations table, keyed by page pair and algorithm."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.numeric import round_score
from seealso.operators.ranking import with_unique_ids
from seealso.sources.buckets import BucketedTable
from seealso.sources.schemas import PAIR_COLUMNS, RECOMMENDATION_KEY, RECOMMENDATIONS
from seealso.sources.scratch import materialize

log = logging.getLogger(__name__)

# Stored scores are rounded to two decimals, so smaller differences are treated as unchanged.
SCORE_TOLERANCE = 0.005

_MAX_KEYS_IN_ERROR = 5


@dataclass(frozen=True)
class WriteStats:
    """Input, conflict and written row counts for a batch of scores."""

    offered_rows: int
    conflict_rows: int
    written_rows: int


class DuplicateKeyError(ValueError):
    """Raised to reject an entire batch whose keys include duplicates or existing keys."""

    def __init__(self, stats: WriteStats, examples: list[tuple]) -> None:
        super().__init__(
            f"{stats.conflict_rows} of {stats.offered_rows} rows repeat a key"
            f" ({', '.join(RECOMMENDATION_KEY)}), such as {examples}; nothing was written"
        )
        self.receipt = stats
        self.examples = examples


def conform_recommendations(scores: DataFrame, last_id: int = 0) -> DataFrame:
    """Conform scores labelled with an algorithm to the table schema.

    Rounds scores to two decimals, adds a load timestamp and fails on null keys or scores. The
    table assigns IDs greater than ``last_id`` at write time.
    """
    required_columns = {
        name: F.coalesce(name, F.raise_error(f"a recommendation has no {name}"))
        for name in (*RECOMMENDATION_KEY, "score")
    }
    return scores.withColumns(required_columns).select(
        F.lit(None).cast("long").alias("rec_id"),
        *PAIR_COLUMNS,
        round_score(F.col("score"), 2).alias("score"),
        "algorithm",
        F.current_timestamp().alias("loaded_at"),
        F.lit(last_id).cast("long").alias("last_id"),
    )


def classify_score_change() -> Column:
    """Return the change type from ``old_score`` to ``new_score``, where null means absent."""
    return (
        F.when(F.col("old_score").isNull(), "insert")
        .when(F.col("new_score").isNull(), "delete")
        .when(F.abs(F.col("new_score") - F.col("old_score")) < SCORE_TOLERANCE, "keep")
        .otherwise("update")
    )


class RecommendationTable(BucketedTable):
    """Stored recommendations, partitioned by algorithm and bucketed by page pair."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, RECOMMENDATIONS, RECOMMENDATION_KEY, ["algorithm"]
        )

    def scores(self, algorithm: str | None = None) -> DataFrame:
        """Return the keys and scores, optionally filtered to one algorithm."""
        df = self.read().select(*self.key, "score")
        return df if algorithm is None else df.where(F.col("algorithm") == algorithm)

    def last_id(self, as_of: int | None = None) -> int:
        """Return the maximum ``rec_id``. New rows are assigned higher IDs."""
        return _get_max_rec_id(self.read(as_of)) if self.exists() else 0

    def add_scores(self, scores: DataFrame, tag: str | None = None) -> None:
        """Append scores whose keys are known to be new."""
        self.append(conform_recommendations(scores, self.last_id()), tag)

    def add_missing_scores(self, scores: DataFrame) -> None:
        """Append the scores whose keys are not in the table. Input keys must be unique."""
        if not self.exists():
            return self.add_scores(scores)
        with self.bucketed() as existing_df:
            self.add_scores(
                self.join_stored(self.in_buckets(scores), existing_df, "left_anti")
            )

    def replace_scores(
        self, algorithm: str, scores: DataFrame, tag: str | None = None
    ) -> None:
        """Atomically overwrite the ``algorithm`` partition with ``scores`` labelled with it."""
        conformed_df = conform_recommendations(scores, self.last_id())
        self.replace_partitions(conformed_df, [algorithm], tag=tag)

    def merge_scores(
        self, algorithm: str, scores: DataFrame, last_id: int, tag: str | None = None
    ) -> None:
        """Like ``replace_scores``, but preserve the ``rec_id`` of existing pairs.

        Pairs with an unchanged score also keep their load timestamp. New pairs are assigned IDs
        greater than ``last_id``.
        """
        source_df = self.in_buckets(
            conform_recommendations(scores, last_id).drop("rec_id")
        )
        is_unchanged = classify_score_change() == "keep"
        with self.bucketed() as existing_df:
            target_df = existing_df.where(F.col("algorithm") == algorithm).hint("merge")
            target_df = target_df.selectExpr(
                *PAIR_COLUMNS, "rec_id", "score old_score", "loaded_at old_time"
            )
            merged_df = source_df.withColumnRenamed("score", "new_score").join(
                target_df, PAIR_COLUMNS, "left"
            )
            resolved_columns = {
                "score": F.when(is_unchanged, F.col("old_score")).otherwise(
                    F.col("new_score")
                ),
                "loaded_at": F.when(is_unchanged, F.col("old_time")).otherwise(
                    F.col("loaded_at")
                ),
            }
            self.replace_partitions(
                merged_df.withColumns(resolved_columns), [algorithm], tag=tag
            )

    def rewrite(
        self, existing_df: DataFrame, retained_df: DataFrame, new_scores: DataFrame
    ) -> None:
        """Atomically overwrite the table with ``retained_df`` plus ``new_scores``.

        New scores are assigned IDs greater than any in ``existing_df``.
        """
        conformed_df = conform_recommendations(new_scores, _get_max_rec_id(existing_df))
        self.replace(retained_df.unionByName(conformed_df, allowMissingColumns=True))

    def _arrange(self, df: DataFrame, num_buckets: int) -> DataFrame:
        """Assign IDs after the final shuffle so that task retries cannot produce duplicates."""
        df = super()._arrange(df, num_buckets)
        if "last_id" not in df.columns:
            return df
        new_id = F.col("last_id") + F.col("turn")
        return with_unique_ids(df, "turn", 0).withColumn(
            "rec_id", F.coalesce("rec_id", new_id)
        )


def insert_new_recommendations(
    table: RecommendationTable, scores: DataFrame, tag: str | None = None
) -> WriteStats:
    """Append scores with new keys, keeping the highest score for each duplicated key."""
    incoming_df, stats = _compare_keys(table, scores)
    table.add_scores(incoming_df.where("NOT stored"), tag)
    log.info("inserted %d rows, skipped %d", stats.written_rows, stats.conflict_rows)
    return stats


def insert_strict_recommendations(
    table: RecommendationTable, scores: DataFrame, tag: str | None = None
) -> WriteStats:
    """Append all scores, or raise ``DuplicateKeyError`` without writing any."""
    incoming_df, stats = validate_new_keys(table, scores)
    table.add_scores(incoming_df, tag)
    log.info("inserted %d rows", stats.written_rows)
    return stats


def validate_new_keys(
    table: RecommendationTable, scores: DataFrame
) -> tuple[DataFrame, WriteStats]:
    """Return the scores and write stats; raise ``DuplicateKeyError`` on any key conflict."""
    incoming_df, stats = _compare_keys(table, scores)
    if stats.conflict_rows:
        conflicts_df = incoming_df.where("stored OR copies > 1").select(*table.key)
        examples = conflicts_df.orderBy(*table.key).take(_MAX_KEYS_IN_ERROR)
        raise DuplicateKeyError(
            replace(stats, written_rows=0), list(map(tuple, examples))
        )
    return incoming_df, stats


def _get_max_rec_id(recommendations: DataFrame) -> int:
    return recommendations.agg(F.max("rec_id")).first()[0] or 0


def _compare_keys(
    table: RecommendationTable, scores: DataFrame
) -> tuple[DataFrame, WriteStats]:
    """Return one row per input key, with a ``copies`` count and ``stored`` flag, and write stats."""
    deduplicated_df = (
        table.in_buckets(scores)
        .groupBy(*table.key)
        .agg(F.max("score").alias("score"), F.count("*").alias("copies"))
    )
    with table.bucketed() as existing_df:
        incoming_df = materialize(
            table.join_stored(deduplicated_df, existing_df, "left").fillna(
                {"stored": False}
            )
        )
    row_count, new_key_count = incoming_df.selectExpr(
        "coalesce(sum(copies), 0)", "count_if(NOT stored)"
    ).first()
    return incoming_df, WriteStats(row_count, row_count - new_key_count, new_key_count)
