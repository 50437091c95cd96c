"""Score page pairs by how often they are viewed in the same session.

A *unique pageview* is one path in one session. For pages X and Y:

====  ==============================================================  =========================
V(Y)  sessions that view Y                                            ``sessions``
U(X)  unique pageviews, of all paths, in the sessions that view X     page ``uniquepageviews_x``
N(X)  unique pageviews in all other sessions                          page ``..._not_x``
C     sessions that view both                                         pair ``uniquepageviews_x``
D     sessions that view Y but not X                                  pair ``..._not_x``
====  ==============================================================  =========================

N and D are derived by subtraction, so the sessions *without* a page are never enumerated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import divide_or_zero, round_score
from seealso.operators.baskets import (
    symmetrize_pairs,
    collect_baskets,
    count_pairs,
    split_hot_groups,
)
from seealso.operators.catalog import build_path_lookup
from seealso.operators.long_groups import count_frequent_pairs
from seealso.operators.sessions import SESSION, label_sessions, split_hot_readers
from seealso.operators.skew import HotSplit, join_summary
from seealso.settings import DateWindow
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize


@dataclass(frozen=True)
class Visits:
    """Per-session page views aggregated from the hit log; the input to all navigation counts.

    ``baskets`` has the ``by`` and ``session`` columns, the eligible ``pages``, the row's number
    of unique pageviews in ``views``, and the session's ``pages_total`` and ``paths_total``.
    Counts are grouped by the ``by`` columns.
    """

    baskets: DataFrame
    session: Sequence[str] = tuple(SESSION)
    by: Sequence[str] = ()

    @property
    def keys(self) -> list[str]:
        return [*self.by, *self.session]


def resolve_page_hits(
    hits: DataFrame, pages: DataFrame, window: DateWindow
) -> HotSplit:
    """Resolve ``split_hot_readers`` hits to a ``page_id``, or set ``other_path`` if unmatched."""
    lookup = build_path_lookup(pages)
    other_path = F.expr("if(page_id IS NULL, page_path, NULL)")
    return split_hot_readers(hits, window).map(
        lambda df: df.join(lookup, "page_path", "left").withColumn(
            "other_path", other_path
        )
    )


def sessionize_page_hits(
    hits: DataFrame,
    pages: DataFrame,
    window: DateWindow,
    gap_minutes: int,
    by: Sequence[str] = (),
) -> HotSplit:
    """Assign a session to each hit from ``resolve_page_hits``."""
    return label_sessions(resolve_page_hits(hits, pages, window), gap_minutes, by)


def build_visit_baskets(sessions: HotSplit, keys: Sequence[str]) -> DataFrame:
    """Build ``Visits.baskets``. Pages are kept as ids; other paths are only counted."""
    return collect_baskets(
        sessions, keys, pages="page_id", others="other_path"
    ).selectExpr(
        *keys,
        "first_row",
        "pages",
        "pages_total",
        "size(pages) + size(others) views",
        "pages_total + others_total paths_total",
    )


def materialize_visits(sessions: HotSplit, by: Sequence[str] = ()) -> Visits:
    """Aggregate and materialize ``sessionize_page_hits`` output for reuse by downstream counts."""
    return Visits(materialize(build_visit_baskets(sessions, [*by, *SESSION])), by=by)


def visits_from_log(views: DataFrame) -> Visits:
    """Build visits from a log with ``session_id`` and ``page_id``; every page is eligible."""
    session_keys = ["session_id"]
    valid_views = views.select(*session_keys, "page_id").dropna()
    sessions = split_hot_groups(
        valid_views.withColumn("other_path", F.lit(None).cast("string")), session_keys
    )
    return Visits(
        materialize(build_visit_baskets(sessions, session_keys)), session_keys
    )


def drop_crawlers(visits: Visits, max_paths: int) -> Visits:
    """Remove all sessions of users who viewed more than ``max_paths`` paths in any one session."""
    crawlers = (
        visits.baskets.where(F.col("paths_total") > max_paths)
        .select("user_id")
        .distinct()
    )
    return replace(
        visits, baskets=join_summary(visits.baskets, crawlers, "user_id", "left_anti")
    )


def segment_totals(visits: Visits) -> DataFrame:
    """Compute V and U for every viewed page."""
    return (
        visits.baskets.withColumn("page_id", F.explode("pages"))
        .groupBy(*visits.by, "page_id")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("paths_total").alias("uniquepageviews_x"),
        )
    )


def complement_totals(
    totals: DataFrame, views: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add N to the page ``totals``, given rows whose ``views`` sum to the site-wide total."""
    site_totals = views.groupBy(*by).agg(F.sum("views").alias("site_views"))
    totals = (
        totals.join(site_totals, list(by))
        if by
        else totals.withColumn("site_views", site_totals.scalar())
    )
    complement = F.col("site_views") - F.col("uniquepageviews_x")
    return totals.withColumn("uniquepageviews_not_x", complement).drop("site_views")


def page_counts(visits: Visits) -> DataFrame:
    """Compute V, U and N per viewed page, materialized because each pair joins to them twice."""
    return materialize(
        complement_totals(segment_totals(visits), visits.baskets, visits.by)
    )


def coview_edges(visits: Visits) -> DataFrame:
    """Compute C, as ``together``, once for each unordered page pair ``item_a < item_b``."""
    return count_pairs(visits.baskets, visits.keys, "pages", visits.by)


def strong_edges(visits: Visits, min_sessions: int) -> DataFrame:
    """Return ``coview_edges`` with C >= ``min_sessions``, for visits without ``by`` columns."""
    return count_frequent_pairs(visits.baskets, visits.keys, "pages", min_sessions)


def coview_counts(visits: Visits) -> DataFrame:
    """Compute C for every ordered pair. It is symmetric, so it is counted once and mirrored."""
    return mirror_coview_edges(coview_edges(visits))


def mirror_coview_edges(edges: DataFrame) -> DataFrame:
    """Expand undirected ``coview_edges`` into the ordered pairs of ``coview_counts``."""
    pairs = symmetrize_pairs(edges, ["item_a", "item_b"], PAIR_COLUMNS)
    return pairs.withColumnRenamed("together", "uniquepageviews_x")


def complement_coview_counts(coviews: DataFrame, totals: DataFrame) -> DataFrame:
    """Add D to the pairs of ``coview_counts``."""
    targets = totals.selectExpr("page_id page_id_y", "sessions")
    complement = F.col("sessions") - F.col("uniquepageviews_x")
    joined = coviews.join(targets, "page_id_y")
    return joined.select(*coviews.columns, complement.alias("uniquepageviews_not_x"))


def build_window_stats(
    visits: Visits, window: DateWindow
) -> tuple[DataFrame, DataFrame]:
    """Return page counts and pair counts for storage, with window dates and a load timestamp."""
    if window.start is None or window.end is None:
        raise ValueError("counts can only be stored for a window with both dates")
    metadata_columns = {
        "start_date": F.lit(window.start),
        "end_date": F.lit(window.end),
        "loaded_at": F.current_timestamp(),
    }
    pages = page_counts(visits)
    pairs = complement_coview_counts(coview_counts(visits), pages)
    return pages.withColumns(metadata_columns), pairs.withColumns(metadata_columns)


def filter_by_window(df: DataFrame, window: DateWindow) -> DataFrame:
    """Return the stored counts or reports whose start and end dates exactly match ``window``."""
    return df.where(
        (F.col("start_date") == window.start) & (F.col("end_date") == window.end)
    )


def join_pair_stats(
    pairs: DataFrame, pages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join U(X), N(X) and U(Y) to each pair's C, dropping pairs that lack any of them."""
    sources = pages.where("uniquepageviews_not_x IS NOT NULL").selectExpr(
        *by,
        "page_id page_id_x",
        "uniquepageviews_x with_x",
        "uniquepageviews_not_x without_x",
    )
    targets = pages.selectExpr(*by, "page_id page_id_y", "uniquepageviews_x with_y")
    return (
        pairs.withColumnRenamed("uniquepageviews_x", "sessions_both")
        .join(targets, ["page_id_y", *by])
        .join(sources, ["page_id_x", *by])
    )


def navigation_score(view_baseline: bool = False) -> Column:
    """Return the ratio of Y's traffic share with X to its share without X, to four decimals.

    The score is (C / U(X)) / (B / N(X)), where the baseline B is U(Y) - C, or D with
    ``view_baseline``. Expects the columns produced by ``join_pair_stats``.
    """
    baseline = F.expr(
        "uniquepageviews_not_x" if view_baseline else "with_y - sessions_both"
    )
    share_with_x = divide_or_zero("sessions_both", "with_x")
    return round_score(
        divide_or_zero(share_with_x, divide_or_zero(baseline, "without_x")), 4
    )


def score_navigation(
    pairs: DataFrame, pages: DataFrame, by: Sequence[str] = (), places: int = 4
) -> DataFrame:
    """Score pairs from pair and page counts, rounding a second time if ``places`` is below four."""
    scored = join_pair_stats(pairs, pages, by).select(
        *PAIR_COLUMNS, *by, "sessions_both", navigation_score().alias("score")
    )
    return (
        scored.withColumn("score", round_score(F.col("score"), places))
        if places < 4
        else scored
    )


def score_visits(visits: Visits, places: int = 2) -> DataFrame:
    """Score every ordered pair of pages co-viewed in at least one session."""
    return score_navigation(
        coview_counts(visits), page_counts(visits), visits.by, places
    )


def normalize_scores(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``normalized_score``: the score divided by its source page's max, or 0 if that is 0."""
    source_keys = ["page_id_x", *by]
    max_scores = scores.groupBy(*source_keys).agg(F.max("score").alias("best"))
    normalized = divide_or_zero("score", "best").alias("normalized_score")
    return join_summary(scores, max_scores, source_keys).select(
        *scores.columns, normalized
    )
