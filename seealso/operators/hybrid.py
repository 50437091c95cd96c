"""Combining stored lists: the content-navigation blend, and lists for single readers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import round_score
from seealso.operators.catalog import restrict_to_pages
from seealso.operators.ranking import top_per_key
from seealso.operators.skew import (
    join_summary,
    get_parallelism,
    split_hot_keys,
    repartition_by_keys,
)
from seealso.settings import CONTENT_V2, NAVIGATION
from seealso.sources.schemas import PAIR_COLUMNS

# Few enough for a task to sum the candidates of its readers in memory.
READS_PER_TASK = 50_000


def with_algorithm_label(scores: DataFrame, algorithm: str) -> DataFrame:
    """Scores in the form that the recommendations table takes."""
    return scores.select(*PAIR_COLUMNS, F.lit(algorithm).alias("algorithm"), "score")


def filter_by_algorithm(recommendations: DataFrame, algorithm: str) -> DataFrame:
    """The pairs and scores stored under exactly this label."""
    return recommendations.where(F.col("algorithm") == algorithm).select(
        *PAIR_COLUMNS, "score"
    )


def union_recommendations(scores: dict[str, DataFrame]) -> DataFrame:
    """The scores of several algorithms as one table, each under its label."""
    return reduce(
        DataFrame.unionByName,
        (with_algorithm_label(rows, label) for label, rows in scores.items()),
    )


def servable(
    recommendations: DataFrame, whitelist: DataFrame, pages: DataFrame
) -> DataFrame:
    """The recommendations from a whitelisted page to one that still exists."""
    to_existing = restrict_to_pages(recommendations, pages, "page_id_y")
    return restrict_to_pages(to_existing, whitelist, "page_id_x")


def join_navigation_scores(content: DataFrame, navigation: DataFrame) -> DataFrame:
    """Each content pair with its ``content`` score and its ``navigation`` score or null."""
    # Tables of pairs compress so well that their file size would invite a broadcast.
    return content.selectExpr(*PAIR_COLUMNS, "score content").join(
        navigation.selectExpr(*PAIR_COLUMNS, "score navigation").hint("merge"),
        PAIR_COLUMNS,
        "left",
    )


def blend_scores(content: DataFrame, navigation: DataFrame) -> DataFrame:
    """Average each content score with the pair's navigation score, where there is one."""
    blend = F.expr("coalesce((content + navigation) / 2, content)")
    return join_navigation_scores(content, navigation).select(
        *PAIR_COLUMNS, round_score(blend, 2).alias("score")
    )


def blend_stored_scores(
    recommendations: DataFrame, content_label: str = CONTENT_V2
) -> DataFrame:
    """``blend_scores`` of two algorithms in one table."""
    return blend_scores(
        *(filter_by_algorithm(recommendations, a) for a in (content_label, NAVIGATION))
    )


def rank_unread_pages(reads: DataFrame, scores: DataFrame, length: int) -> DataFrame:
    """Each reader's best unread pages, by the summed scores of the pages they have read.

    ``reads`` holds distinct ``user_id`` and ``page_id``. Sums are taken in whole hundredths, so
    that equal totals tie exactly.
    """
    offers = scores.selectExpr(
        "page_id_x page_id", "page_id_y", "bigint(round(score * 100)) cents"
    )

    def best(candidates: DataFrame) -> DataFrame:
        return top_per_key(
            candidates, ["user_id"], [F.desc("score"), F.desc("page_id")], length
        )

    lists = split_hot_keys(reads, ["user_id"]).map(
        lambda ordinary: best(_rank_candidates_locally(ordinary, offers)),
        lambda hot: best(_rank_candidates_distributed(hot, offers)),
    )
    return lists.union()


def _rank_candidates_locally(reads: DataFrame, offers: DataFrame) -> DataFrame:
    """Lists travel to their readers whole, and are opened, summed and ranked without a shuffle."""
    offer = F.struct("page_id_y", "cents")
    lists = split_hot_keys(offers, ["page_id"]).map(
        lambda short: short.groupBy("page_id").agg(F.collect_list(offer).alias("list")),
        lambda long: long.select("page_id", F.array(offer).alias("list")),
    )
    lists = lists.union().selectExpr("page_id", "list.page_id_y pages", "list.cents")
    tasks = max(get_parallelism(reads), reads.count() // READS_PER_TASK)
    received = join_summary(reads, lists, "page_id", "left").repartition(
        tasks, "user_id"
    )
    # The page that was read goes first, so that its place marks it as no candidate.
    opened = F.posexplode(F.expr("array_prepend(coalesce(pages, array()), page_id)"))
    return (
        received.select("user_id", "cents", opened.alias("place", "page_id"))
        .groupBy("user_id", "page_id")
        .agg(
            F.expr("sum(get(cents, place - 1)) / 100 score"),
            F.count("*").alias("source_pages"),
            F.min("place").alias("place"),
        )
        .where("place > 0")
        .drop("place")
    )


def _rank_candidates_distributed(reads: DataFrame, offers: DataFrame) -> DataFrame:
    """The same for readers of very many pages, each of whom is spread over all tasks."""
    return (
        repartition_by_keys(reads, "user_id", "page_id")
        .join(offers, "page_id")
        .groupBy("user_id", F.col("page_id_y").alias("page_id"))
        .agg((F.sum("cents") / 100).alias("score"), F.count("*").alias("source_pages"))
        .join(reads, ["user_id", "page_id"], "left_anti")
    )
