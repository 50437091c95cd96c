"""Jobs that analyze the sessions, paths and page co-occurrences in the hit log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.operators.baskets import collect_baskets, count_mixed_pairs
from seealso.operators.catalog import (
    with_link_flag,
    join_pages_by_path,
    build_path_lookup,
    with_page_title,
    resolve_page_ids,
    resolve_whitelist_keys,
)
from seealso.operators.itemsets import mine_association_rules
from seealso.operators.long_groups import count_distinct_pairs
from seealso.operators.navigation import (
    Visits,
    resolve_page_hits,
    sessionize_page_hits,
    build_visit_baskets,
)
from seealso.operators.ranking import rank_all, top_per_key
from seealso.operators.redirects import follow_redirects, extract_redirect_targets
from seealso.operators.sessions import (
    SESSION,
    label_sessions,
    extract_page_transitions,
    segment_hits,
    sessionize,
    split_hot_readers,
    summarize_sessions,
)
from seealso.operators.skew import join_summary
from seealso.operators.whitelist import (
    filter_namespace,
    get_latest_texts,
    with_whitelist_id,
)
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
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize

FEATURED_PATH = "/index.php/Velmora_Checklist"


def sessionize_hits(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Sessionize the window's hits and return each session's timestamps, hit count and path count.

    Inactivity of exactly ``gap_minutes`` does not end a session. Redelivered hits count once.
    """
    hits = Inputs(spark, data_dir).read("page_hits")
    return sessionize(hits, window, gap_minutes).map(summarize_sessions).union()


def sessions_with_page(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str = FEATURED_PATH,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Return all hits from sessions that visited ``path``."""
    hits = Inputs(spark, data_dir).read("page_hits")
    return segment_hits(sessionize(hits, window, gap_minutes), path, with_page=True)


def sessions_without_page(
    spark: SparkSession,
    data_dir: str,
    *,
    path: str = FEATURED_PATH,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Return all hits from sessions that never visited ``path``."""
    hits = Inputs(spark, data_dir).read("page_hits")
    return segment_hits(sessionize(hits, window, gap_minutes), path, with_page=False)


def page_view_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Count the sessions, hits and distinct users of each whitelisted page."""
    inputs = Inputs(spark, data_dir)
    hits = inputs.read("page_hits")

    def aggregate_by_user(sessionized_hits: DataFrame) -> DataFrame:
        per_session = sessionized_hits.dropna(subset=["page_id"]).groupBy(
            *SESSION, "page_id"
        )
        return (
            per_session.agg(F.count_distinct("hit_id").alias("hits"))
            .groupBy("user_id", "page_id")
            .agg(F.count("*").alias("sessions"), F.sum("hits").alias("hits"))
        )

    sessions = sessionize_page_hits(
        hits, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    return (
        sessions.map(aggregate_by_user)
        .union()
        .groupBy("page_id")
        .agg(
            F.sum("sessions").alias("unique_pageviews"),
            F.sum("hits").alias("hit_count"),
            F.count("*").alias("readers"),
        )
    )


def resolve_hit_paths(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Map each visited path to its title, page ID and whitelist ID, to find unmatched traffic."""
    inputs = Inputs(spark, data_dir)
    hits = inputs.read("page_hits").dropna(subset=["page_path"])
    paths = hits.groupBy("page_path").agg(F.count_distinct("hit_id").alias("hit_count"))
    pages = resolve_page_ids(with_page_title(paths), inputs.read("wiki_page"))
    whitelist = with_whitelist_id(get_whitelisted_pages(inputs, rules))
    return resolve_whitelist_keys(pages, whitelist, by="page_id").select(
        "page_path", "hit_count", "page_title", "page_id", "whitelist_id"
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final article and count the hits on the redirect's own title.

    The status is ``resolved``, ``broken`` or ``loop``. The navigation job does not attribute
    these hits to any article, so large counts show where it loses traffic.
    """
    inputs = Inputs(spark, data_dir)
    articles = filter_namespace(inputs.read("wiki_page"))
    redirects = follow_redirects(
        extract_redirect_targets(get_latest_texts(articles, inputs.wiki()), articles)
    )
    hits = join_pages_by_path(
        inputs.read("page_hits"), articles.join(redirects, "page_id", "left_semi")
    )
    counts = hits.groupBy("page_id").agg(F.count_distinct("hit_id").alias("hit_count"))
    return redirects.join(counts, "page_id", "left").fillna({"hit_count": 0})


def count_page_transitions(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    scores_from: str | None = None,
) -> DataFrame:
    """Count direct transitions between articles and flag those with a link or recommendation.

    Reloads and indirect transitions through another path are excluded. ``share`` is the fraction
    of all transitions from the source article.
    """
    inputs = Inputs(spark, data_dir)
    articles = filter_namespace(inputs.read("wiki_page"))
    lookup = build_path_lookup(articles)
    split_hits = split_hot_readers(inputs.read("page_hits"), window)
    resolved_hits = split_hits.map(lambda hits: hits.join(lookup, "page_path", "left"))
    transitions = extract_page_transitions(resolved_hits, gap_minutes)
    counts = materialize(
        transitions.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("moves"))
    )

    totals = counts.groupBy("page_id_x").agg(F.sum("moves").alias("total"))
    counts = join_summary(counts, totals, "page_id_x")
    flagged = with_link_flag(counts, articles, inputs.read("wiki_link"))
    labels = F.sort_array(F.collect_set("algorithm")).alias("labels")
    recommended_pairs = (
        inputs.recommendations(scores_from).groupBy(*PAIR_COLUMNS).agg(labels)
    )
    return flagged.join(recommended_pairs, PAIR_COLUMNS, "left").selectExpr(
        *PAIR_COLUMNS,
        "moves",
        "moves / total share",
        "linked",
        "coalesce(labels, array()) recommended_by",
    )


def rank_coviews(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    length: int | None = None,
) -> DataFrame:
    """Rank the paths viewed in each whitelisted page's sessions, most frequent first.

    Includes the page's own path and non-article paths. If ``length`` is given, only the top
    ``length`` paths per page are returned.
    """
    inputs = Inputs(spark, data_dir)
    hits = inputs.read("page_hits")
    sessions = sessionize_page_hits(
        hits, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    baskets = materialize(
        collect_baskets(sessions, SESSION, pages="page_id", paths="page_path")
    )
    counts = count_mixed_pairs(baskets, SESSION, "pages", "paths")
    counts = counts.toDF("page_id_x", "page_path", "unique_pageviews")
    order = [F.desc("unique_pageviews"), F.desc("page_path")]
    if length is None:
        return rank_all(counts, ["page_id_x"], order)
    return top_per_key(counts, ["page_id_x"], order, length)


def session_gap_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gaps: Sequence[int] = (5, 30, 120, 1440),
) -> DataFrame:
    """Compare session and co-view counts across inactivity gaps, given in minutes."""
    inputs = Inputs(spark, data_dir)
    hits = inputs.read("page_hits")
    resolved_hits = resolve_page_hits(
        hits, get_whitelisted_pages(inputs, rules), window
    )
    baskets_per_gap = (
        build_visit_baskets(label_sessions(resolved_hits, gap), SESSION).withColumn(
            "gap_minutes", F.lit(gap)
        )
        for gap in gaps
    )
    visits = Visits(
        materialize(reduce(DataFrame.unionByName, baskets_per_gap)), by=["gap_minutes"]
    )

    sessions = visits.baskets.where("first_row").groupBy("gap_minutes")
    totals = sessions.agg(
        F.count("*").alias("sessions"),
        F.sum("paths_total").alias("unique_pageviews"),
        F.expr("sum(pages_total * (pages_total - 1))").alias("coview_total"),
    )
    pair_counts = count_distinct_pairs(visits.baskets, visits.keys, "pages", visits.by)
    return (
        spark.tvf.explode(F.lit(list(gaps)))
        .toDF("gap_minutes")
        .join(totals, "gap_minutes", "left")
        .join(
            pair_counts.selectExpr("gap_minutes", "2 * pairs coview_pairs"),
            "gap_minutes",
            "left",
        )
        .select(
            "gap_minutes",
            "sessions",
            "unique_pageviews",
            "coview_pairs",
            "coview_total",
        )
        .fillna(0)
    )


def page_set_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    min_support: int = 5,
) -> DataFrame:
    """Mine association rules from two articles to a third, with support, confidence and lift."""
    inputs = Inputs(spark, data_dir)
    visits = read_visits(
        inputs, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    return mine_association_rules(visits, min_support)
