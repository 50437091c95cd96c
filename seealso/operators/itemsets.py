"""Frequent combinations of pages and paths, pruned before anything is paired."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.operators.baskets import count_pairs, group_into_baskets, pair_occurrences
from seealso.operators.bitmaps import GroupBitmaps
from seealso.operators.long_groups import count_frequent_pairs
from seealso.operators.navigation import Visits, segment_totals
from seealso.operators.sessions import SESSION
from seealso.sources.scratch import materialize

# A session with more popular pages than this is never expanded into triples.
LONG_SESSION_PAGES = 24

_TRIPLE = ["rarest", "item_a", "item_b"]


def mine_association_rules(visits: Visits, min_support: int) -> DataFrame:
    """For every three pages that ``min_support`` sessions view, the rules from two to the third.

    Short sessions list their triples. Long ones are bits on their pages: they add to a triple's
    count by intersection, and suggest only triples whose pairs they make frequent on their own.
    """
    popular = materialize(
        segment_totals(visits).where(F.col("sessions") >= min_support)
    )
    views = visits.baskets.where("pages_total > 1").withColumn(
        "page_id", F.explode("pages")
    )
    views = views.join(popular, "page_id", "left_semi")
    baskets = materialize(group_into_baskets(views, visits.keys, "page_id"))
    enough = F.col("together") >= min_support

    pairs = count_frequent_pairs(baskets, visits.keys, "items", min_support)
    for end in "ab":
        sessions = popular.selectExpr(f"page_id item_{end}", f"sessions sessions_{end}")
        pairs = pairs.join(sessions, f"item_{end}")
    pairs = materialize(pairs)

    is_long = F.col("items_total") > LONG_SESSION_PAGES
    crawls = GroupBitmaps(baskets.where(is_long), visits.keys, "items")
    crawled_pairs = crawls.add_to(
        pairs.withColumn("together", F.lit(0)), "item_a", "item_b"
    )
    triples = _count_triples(baskets.where(~is_long), visits.keys, pairs).unionByName(
        _generate_candidate_triples(crawled_pairs.where(enough))
    )
    rules = (
        crawls.add_to(
            triples.groupBy(*_TRIPLE).agg(F.sum("together").alias("together")), *_TRIPLE
        )
        .where(enough)
        .selectExpr("array(rarest, item_a, item_b) pages", "together support")
        .withColumn("page_id_y", F.explode("pages"))
        .withColumn("given", F.expr("array_remove(pages, page_id_y)"))
        .selectExpr(
            "array_min(given) item_a", "array_max(given) item_b", "page_id_y", "support"
        )
    )
    all_sessions = visits.baskets.where("first_row").agg(F.count("*")).scalar()
    confidence = F.col("support") / F.col("together")
    return (
        rules.join(pairs, ["item_a", "item_b"])
        .join(popular.withColumnRenamed("page_id", "page_id_y"), "page_id_y")
        .select(
            F.col("item_a").alias("page_id_a"),
            F.col("item_b").alias("page_id_b"),
            "page_id_y",
            "support",
            confidence.alias("confidence"),
            (confidence / (F.col("sessions") / all_sessions)).alias("lift"),
        )
    )


def find_most_frequent_pairs(views: DataFrame, count: int, slack: float) -> DataFrame:
    """The ``count`` pairs of paths that share the most sessions, with exact counts.

    ``views`` holds distinct sessions and paths. Pairing only the most visited paths gives a count
    that the last of the best pairs must reach, and no path with fewer sessions can be in one. A
    pair that is left out has at most ``1 + slack`` times the lowest count returned.
    """
    views = materialize(views)
    paths = materialize(views.groupBy("page_path").agg(F.count("*").alias("sessions")))

    def baskets_of(chosen: DataFrame) -> DataFrame:
        kept = views.join(chosen, "page_path", "left_semi")
        return materialize(
            group_into_baskets(kept, SESSION, "page_path").where("items_total > 1")
        )

    def best(pairs: DataFrame) -> DataFrame:
        return pairs.orderBy(F.desc("together"), "item_a", "item_b").limit(count)

    leading = baskets_of(
        paths.orderBy(F.desc("sessions"), "page_path").limit(count + 1)
    )
    first_guess = materialize(best(count_pairs(leading, SESSION, "items")))
    found, lowest = first_guess.selectExpr("count(*)", "min(together)").first()
    to_beat = math.floor(lowest * (1 + slack)) if found == count else 0
    contenders = baskets_of(paths.where(F.col("sessions") > to_beat))
    better = best(count_frequent_pairs(contenders, SESSION, "items", to_beat + 1))
    return best(better.unionByName(first_guess).distinct())


def _count_triples(
    baskets: DataFrame, keys: Sequence[str], frequent: DataFrame
) -> DataFrame:
    """Count each triple whose ``rarest`` page forms a frequent pair with both of the others.

    So a popular page has few partners to combine instead of many.
    """
    viewed = pair_occurrences(baskets.where("items_total > 2"), keys, "items", by=keys)
    stem = [*keys, "rarest"]
    stems = _group_partners_by_rarest_item(
        viewed.join(frequent, ["item_a", "item_b"]), stem
    )
    return count_pairs(stems, stem, "items", by=["rarest"])


def _generate_candidate_triples(pairs: DataFrame) -> DataFrame:
    """Each triple whose ``rarest`` page forms one of ``pairs`` with both others, uncounted."""
    stems = _group_partners_by_rarest_item(pairs, ["rarest"])
    triples = pair_occurrences(stems, ["rarest"], "items", by=["rarest"])
    return triples.selectExpr(*_TRIPLE, "0L together")


def _group_partners_by_rarest_item(pairs: DataFrame, stem: Sequence[str]) -> DataFrame:
    oriented = pairs.selectExpr(
        *stem[:-1],
        "if(sessions_a <= sessions_b, item_a, item_b) rarest",
        "if(sessions_a <= sessions_b, item_b, item_a) partner",
    )
    return group_into_baskets(materialize(oriented), stem, "partner")
