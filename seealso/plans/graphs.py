"""Jobs that run graph algorithms over links, recommendations and co-views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.operators.catalog import get_article_links, restrict_to_pages
from seealso.operators.communities import find_communities
from seealso.operators.graph import (
    connected_components,
    compute_bfs_depths,
    pagerank,
    compute_random_walk_scores,
)
from seealso.operators.hybrid import filter_by_algorithm
from seealso.operators.long_groups import count_top_pair_candidates
from seealso.operators.navigation import (
    coview_counts,
    mirror_coview_edges,
    segment_totals,
    strong_edges,
)
from seealso.operators.ranking import top_per_page
from seealso.operators.skew import join_summary
from seealso.operators.whitelist import filter_namespace
from seealso.plans.navigation import read_visits
from seealso.plans.whitelist import get_whitelisted_pages
from seealso.settings import (
    ANALYSIS_WINDOW,
    CONTENT_V2,
    DEFAULT_RULES,
    SESSION_GAP_MINUTES,
    MAX_RECOMMENDATIONS,
    DateWindow,
    WhitelistRules,
)
from seealso.sources.inputs import Inputs
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize


def link_pagerank(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute PageRank over the article link graph, as a signal for pages without traffic or text.

    The total (L1) error of the ranks is guaranteed to be below ``tolerance``.
    """
    inputs = Inputs(spark, data_dir)
    pages = inputs.read("wiki_page")
    links = get_article_links(pages, inputs.read("wiki_link"))
    return pagerank(filter_namespace(pages), links, damping, tolerance)


def click_depth(
    spark: SparkSession,
    data_dir: str,
    *,
    start_title: str = "Main_Page",
    scores_from: str | None = None,
) -> DataFrame:
    """Compute each article's click depth from the start page, with and without recommendations.

    The depth is null for unreachable articles.
    """
    inputs = Inputs(spark, data_dir)
    articles = filter_namespace(inputs.read("wiki_page"))
    graph_names = ["link_depth", "assisted_depth"]
    exploded_graph_names = F.explode(F.lit(graph_names))

    links = get_article_links(articles, inputs.read("wiki_link")).withColumn(
        "graph", exploded_graph_names
    )
    related = filter_by_algorithm(
        inputs.recommendations(scores_from), CONTENT_V2
    ).select(*PAIR_COLUMNS)
    related = restrict_to_pages(related, articles, "page_id_y")
    edges = links.unionByName(related.withColumn("graph", F.lit("assisted_depth")))
    start_nodes = articles.where(F.col("page_title") == start_title).withColumn(
        "graph", exploded_graph_names
    )

    depths = (
        compute_bfs_depths(start_nodes, edges)
        .groupBy("page_id")
        .pivot("graph", graph_names)
        .min("depth")
    )
    return articles.select("page_id").join(depths, "page_id", "left")


def coview_components(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    min_sessions: int = 3,
    min_percent: int = 10,
) -> DataFrame:
    """Group whitelisted articles into connected components of the thresholded co-view graph.

    Two pages share an edge if at least ``min_sessions`` sessions view both and the Jaccard
    similarity of their sessions is at least ``min_percent`` percent. Isolated pages are singletons.
    """
    inputs = Inputs(spark, data_dir)
    whitelist = get_whitelisted_pages(inputs, rules)
    visits = read_visits(inputs, whitelist, window, gap_minutes)
    session_counts = materialize(segment_totals(visits).select("page_id", "sessions"))
    union_size = F.expr("sessions_x + sessions_y - together")
    edges = (
        strong_edges(visits, min_sessions)
        .toDF(*PAIR_COLUMNS, "together")
        .join(session_counts.toDF("page_id_x", "sessions_x"), "page_id_x")
        .join(session_counts.toDF("page_id_y", "sessions_y"), "page_id_y")
        .where(F.col("together") * 100 >= union_size * min_percent)
    )
    components = connected_components(edges, "component_id", "component_size")
    return _fill_singleton_groups(
        whitelist, components, "component_id", "component_size"
    )


def coview_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    resolution: float = 1.0,
) -> DataFrame:
    """Detect communities in the full co-view graph, as candidates for portal pages.

    Edges are weighted by the number of sessions that view both pages. Returns one row per
    whitelisted page. A community's id is its smallest page id, and ``portal_title`` is the title
    of its most viewed page.
    """
    inputs = Inputs(spark, data_dir)
    whitelist = get_whitelisted_pages(inputs, rules)
    visits = read_visits(inputs, whitelist, window, gap_minutes)
    communities = find_communities(
        coview_counts(visits).toDF(*PAIR_COLUMNS, "weight"), resolution
    )
    members = materialize(
        _fill_singleton_groups(whitelist, communities, "community_id", "community_size")
    )

    portals = (
        members.join(whitelist, "page_id")
        .join(segment_totals(visits), "page_id", "left")
        .groupBy("community_id")
        .agg(
            F.max_by("page_title", F.struct("sessions", "page_id")).alias(
                "portal_title"
            )
        )
    )
    return join_summary(members, portals, "community_id").select(
        *members.columns, "portal_title"
    )


def random_walk_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    neighbours: int = 10,
    steps: int = 3,
    length: int = MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Extend sparse navigation recommendations using short random walks on the co-view graph."""
    inputs = Inputs(spark, data_dir)
    visits = read_visits(
        inputs, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    edges = count_top_pair_candidates(visits.baskets, visits.keys, "pages", neighbours)
    scores = compute_random_walk_scores(
        mirror_coview_edges(edges).toDF(*PAIR_COLUMNS, "weight"), neighbours, steps
    )
    # Quantize so that equal probabilities tie regardless of floating-point summation order.
    return top_per_page(scores, length, score=F.floor(F.col("score") * 1e9 + 0.501))


def _fill_singleton_groups(
    pages: DataFrame, groups: DataFrame, id_column: str, size_column: str
) -> DataFrame:
    return pages.join(groups, "page_id", "left").selectExpr(
        "page_id",
        f"coalesce({id_column}, page_id) {id_column}",
        f"coalesce({size_column}, 1) {size_column}",
    )
