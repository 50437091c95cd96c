"""Jobs that evaluate and compare the recommendation algorithms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seealso.operators.evaluation import (
    compute_agreement,
    compute_coverage,
    compute_ranking_metrics,
)
from seealso.operators.hybrid import union_recommendations
from seealso.operators.navigation import coview_counts
from seealso.plans.hybrid import fresh_scores
from seealso.plans.navigation import read_visits
from seealso.plans.whitelist import get_whitelisted_pages
from seealso.settings import (
    ANALYSIS_WINDOW,
    DEFAULT_RULES,
    SESSION_GAP_MINUTES,
    DateWindow,
    WhitelistRules,
)
from seealso.sources.inputs import Inputs
from seealso.sources.scratch import materialize


def evaluate_on_later_visits(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    length: int = 10,
) -> DataFrame:
    """Compute each algorithm's ranking metrics against held-out co-views from after the window."""
    inputs = Inputs(spark, data_dir)
    whitelist = get_whitelisted_pages(inputs, rules)
    scores_by_algorithm = fresh_scores(inputs, whitelist, window, gap_minutes)
    holdout_visits = read_visits(inputs, whitelist, window.afterwards(), gap_minutes)
    relevant_pairs = materialize(coview_counts(holdout_visits))
    return compute_ranking_metrics(
        union_recommendations(scores_by_algorithm),
        relevant_pairs,
        list(scores_by_algorithm),
        length,
    )


def recommendation_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    scores_from: str | None = None,
) -> DataFrame:
    """Compute each algorithm's whitelist coverage and its overlap with existing links."""
    inputs = Inputs(spark, data_dir)
    whitelist = get_whitelisted_pages(inputs, rules)
    return compute_coverage(
        inputs.recommendations(scores_from), whitelist, inputs.read("wiki_link")
    )


def algorithm_agreement(
    spark: SparkSession, data_dir: str, *, scores_from: str | None = None
) -> DataFrame:
    """Compute the Jaccard similarity and score correlation between the stored algorithms."""
    return compute_agreement(Inputs(spark, data_dir).recommendations(scores_from))
