"""Ranking quality, coverage and agreement metrics for recommendation lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.operators.catalog import with_link_flag, restrict_to_pages
from seealso.operators.ranking import top_per_page
from seealso.sources.schemas import PAIR_COLUMNS


def compute_ranking_metrics(
    recommendations: DataFrame,
    relevant_pairs: DataFrame,
    algorithms: Sequence[str],
    length: int,
) -> DataFrame:
    """Compute mean precision, recall and MRR at ``length`` over all pages with a relevant pair."""
    relevant_counts = relevant_pairs.groupBy("page_id_x").agg(
        F.count("*").alias("relevant")
    )
    metric_sums = (
        top_per_page(recommendations, length, by=["algorithm"])
        .join(relevant_pairs.hint("merge"), PAIR_COLUMNS, "left_semi")
        .groupBy("algorithm", "page_id_x")
        .agg(F.count("*").alias("found"), F.min("rank").alias("first"))
        .join(relevant_counts, "page_id_x")
        .groupBy("algorithm")
        .agg(
            (F.sum("found") / length).alias("precision"),
            F.expr("sum(found / relevant)").alias("recall"),
            F.expr("sum(1 / first)").alias("mrr"),
        )
    )
    algorithms_df = recommendations.sparkSession.tvf.explode(
        F.lit(list(algorithms))
    ).toDF("algorithm")
    metric_means = (
        F.try_divide(metric, "judged_pages").alias(f"{metric}_at_{length}")
        for metric in ("precision", "recall", "mrr")
    )
    return (
        algorithms_df.join(metric_sums, "algorithm", "left")
        .fillna(0)
        .withColumn("judged_pages", relevant_counts.agg(F.count("*")).scalar())
        .select("algorithm", "judged_pages", *metric_means)
    )


def compute_coverage(
    recommendations: DataFrame, whitelist: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute each algorithm's source and target whitelist coverage and share of linked pairs."""
    whitelisted_df = restrict_to_pages(recommendations, whitelist, "page_id_x")
    totals = (
        with_link_flag(whitelisted_df, whitelist, links)
        .groupBy("algorithm")
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("page_id_x").alias("source_share"),
            F.count_distinct("page_id_y").alias("target_share"),
            F.avg(F.col("linked").cast("int")).alias("linked_share"),
            F.avg("score").alias("mean_score"),
        )
    )
    n_pages = whitelist.agg(F.count("*")).scalar()
    return totals.withColumns(
        {c: F.col(c) / n_pages for c in ("source_share", "target_share")}
    )


def compute_agreement(recommendations: DataFrame) -> DataFrame:
    """Compute the overlap between every two algorithms and their score correlation on shared pairs.

    The collected arrays hold at most one entry per algorithm.
    """
    pair_counts = recommendations.groupBy("algorithm").agg(F.count("*").alias("value"))
    scores = recommendations.withColumnRenamed("score", "value")
    has_variance = "min(value_a) < max(value_a) AND min(value_b) < max(value_b)"
    pearson = "try_divide(covar_pop(value_a, value_b), stddev_pop(value_a) * stddev_pop(value_b))"
    algorithm_columns = ["algorithm_a", "algorithm_b"]
    overlap_stats = (
        _algorithm_pairs(scores, PAIR_COLUMNS)
        .groupBy(*algorithm_columns)
        .agg(
            F.count("*").alias("shared_pairs"),
            F.expr(f"if({has_variance}, {pearson}, NULL)").alias("correlation"),
        )
    )
    jaccard = "shared_pairs / (value_a + value_b - shared_pairs) jaccard"
    return (
        _algorithm_pairs(pair_counts, [])
        .join(overlap_stats, algorithm_columns, "left")
        .fillna(0, ["shared_pairs"])
        .selectExpr(*algorithm_columns, "shared_pairs", jaccard, "correlation")
    )


def compute_score_quantiles(
    recommendations: DataFrame, percentiles: Sequence[int], accuracy: int
) -> DataFrame:
    """Compute approximate score percentiles per algorithm.

    Each result is an actual score from the input, with a relative rank error of at most
    1/``accuracy``.
    """
    quantiles = F.percentile_approx(
        "score", [pct / 100 for pct in percentiles], accuracy
    )
    summaries = recommendations.groupBy("algorithm").agg(
        F.count("*").alias("row_count"), quantiles.alias("score")
    )
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "score")
    )
    return summaries.select("algorithm", "row_count", exploded_quantiles).select(
        "algorithm", "pct", "row_count", "score"
    )


def _algorithm_pairs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every unordered pair of algorithms within each key, with the ``value`` of each."""
    return (
        df.groupBy(*keys)
        .agg(F.collect_list(F.struct("algorithm", "value")).alias("entries"))
        .select("entries", F.inline("entries").alias("algorithm_a", "value_a"))
        .select(
            "algorithm_a",
            "value_a",
            F.inline("entries").alias("algorithm_b", "value_b"),
        )
        .where("algorithm_a < algorithm_b")
    )
