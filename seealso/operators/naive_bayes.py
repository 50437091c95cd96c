"""Multinomial naive Bayes with the model stored as a table, so it scales to any vocabulary size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.sources.scratch import materialize

# Per category, the row with a null term holds the log prior (evidence) and the log normalizer
# subtracted for each in-vocabulary token (word_cost). Each term seen in the category has a row
# with its smoothed log count (evidence).
MODEL_SCHEMA = "category string, term string, evidence bigint, word_cost bigint"

# Logarithms are stored in fixed point, so sums are exact and identical pages get the same result.
_LOG_SCALE = 1e6


def fit_naive_bayes(
    examples: DataFrame, term_counts: DataFrame, smoothing: float = 0.1
) -> DataFrame:
    """Fit a model that predicts the ``category`` of ``examples`` from their ``term_counts``."""
    term_freqs = term_counts.join(examples, "page_id").groupBy("category", "term")
    term_freqs = materialize(term_freqs.agg(F.sum("term_count").alias("uses")))
    vocabulary_size = term_freqs.agg(F.count_distinct("term")).scalar()
    word_totals = term_freqs.groupBy("category").agg(F.sum("uses").alias("words"))
    categories = (
        examples.groupBy("category")
        .count()
        .join(word_totals, "category", "left")
        .fillna(0)
    )
    priors = categories.select(
        "category",
        _fixed_point_log(F.col("count")).alias("evidence"),
        _fixed_point_log(F.col("words") / smoothing + vocabulary_size + 1).alias(
            "word_cost"
        ),
    )
    log_count = _fixed_point_log(F.col("uses") / smoothing + 1).alias("evidence")
    return term_freqs.select("category", "term", log_count).unionByName(
        priors, allowMissingColumns=True
    )


def predict_naive_bayes(
    model: DataFrame, pages: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Add the most likely ``predicted_category`` to ``pages``, or null if the model is empty.

    Out-of-vocabulary terms are ignored. Only the model's list of categories is collected.
    """
    prior = F.struct("category", "evidence", "word_cost")
    categories = model.where("term IS NULL").agg(F.collect_list(prior)).scalar()
    term_weights = model.dropna(subset=["term"])
    known_terms = term_counts.join(pages, "page_id", "left_semi").join(
        term_weights, "term", "left_semi"
    )
    known_terms = materialize(known_terms)

    page_lengths = known_terms.groupBy("page_id").agg(
        F.sum("term_count").alias("words")
    )
    base_scores = (
        pages.select("page_id", categories.alias("categories"))
        .join(page_lengths, "page_id", "left")
        .select("page_id", "words", F.inline("categories"))
        .selectExpr(
            "page_id", "category", "evidence - coalesce(words, 0) * word_cost points"
        )
    )
    term_scores = known_terms.join(term_weights, "term").selectExpr(
        "page_id", "category", "term_count * evidence points"
    )
    scores = (
        base_scores.unionByName(term_scores)
        .groupBy("page_id", "category")
        .sum("points")
    )
    best_category = F.min_by("category", F.struct(-F.col("sum(points)"), "category"))
    predictions = scores.groupBy("page_id").agg(
        best_category.alias("predicted_category")
    )
    return pages.join(predictions, "page_id", "left")


def _fixed_point_log(value: Column) -> Column:
    return (F.log(value) * _LOG_SCALE).cast("long")
