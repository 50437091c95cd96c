"""Individual scoring steps over hits, reports and texts, for tracing how a score is computed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.operators import catalog, hybrid, navigation, reports, sessions, vectors
from seealso.operators.ranking import rank_all
from seealso.plans.content import compute_content_scores, build_tfidf_vectors
from seealso.plans.corpus import load_whitelisted_corpus
from seealso.plans.hybrid import fresh_scores
from seealso.plans.navigation import read_visits
from seealso.plans.whitelist import get_whitelisted_pages
from seealso.settings import (
    ANALYSIS_WINDOW,
    CONTENT_V2,
    DEFAULT_RULES,
    SESSION_GAP_MINUTES,
    MAX_RECOMMENDATIONS,
    NAVIGATION,
    DateWindow,
)
from seealso.sources.inputs import Inputs
from seealso.sources.schemas import (
    COUNT_COLUMNS,
    PAGE_STATS_KEY,
    PAIR_COLUMNS,
    PAIR_STATS_KEY,
    PERIOD_COLUMNS,
)
from seealso.sources.scratch import materialize


def filter_date_window(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Filter the hit log to the date window."""
    return sessions.filter_date_window(
        Inputs(spark, data_dir).read("page_hits"), window
    )


def paths_to_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each visited path to its page title, or to null if it is not an article path."""
    paths = (
        Inputs(spark, data_dir)
        .read("page_hits")
        .select("page_path")
        .dropna()
        .distinct()
    )
    return catalog.with_page_title(paths)


def sessionize(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Label each distinct hit in the window with its session start time."""
    hits = Inputs(spark, data_dir).read("page_hits")
    sessionized_hits = (
        sessions.sessionize(hits, window).map(lambda df: df.distinct()).union()
    )
    return sessionized_hits.select(
        "hit_id", "user_id", "ts", "page_path", "session_start"
    )


def unique_pageviews(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """List each session's distinct paths."""
    hits = Inputs(spark, data_dir).read("page_hits")
    return sessions.sessionize(hits, window).map(sessions.unique_pageviews).union()


def segment_totals(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Count each whitelisted page's sessions and the total unique pageviews in those sessions."""
    return navigation.segment_totals(_load_visits(spark, data_dir, window))


def complement_totals(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Return each page's segment totals and the unique pageviews of sessions without the page."""
    return navigation.page_counts(_load_visits(spark, data_dir, window))


def coview_counts(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Count the sessions that view both pages, for each pair of whitelisted pages."""
    return navigation.coview_counts(_load_visits(spark, data_dir, window))


def complement_coview_counts(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Count each pair's co-view sessions and the sessions that view page Y but not page X."""
    visits = _load_visits(spark, data_dir, window)
    pair_counts = navigation.coview_counts(visits)
    page_counts = navigation.page_counts(visits)
    return navigation.complement_coview_counts(pair_counts, page_counts)


def score_navigation(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Compute navigation scores from the hit log to four decimals, before rounding for storage."""
    return navigation.score_visits(_load_visits(spark, data_dir, window), places=4)


def ingest_page_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the count from each usable totals report, including retries."""
    counts = reports.ingest_page_reports(_load_parsed_reports(Inputs(spark, data_dir)))
    return counts.withColumnRenamed("precedence", "report_id").distinct()


def ingest_pair_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the counts for other whitelisted pages from each usable per-path report."""
    inputs = Inputs(spark, data_dir)
    whitelist = get_whitelisted_pages(inputs, DEFAULT_RULES)
    counts = reports.ingest_pair_reports(_load_parsed_reports(inputs), whitelist)
    return counts.select(
        *PAIR_STATS_KEY, "with_page", "precedence.*", "reported"
    ).distinct()


def insert_new_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored page counts after inserting new keys from the reports (insert only)."""
    merged = reports.insert_new_stats(
        *_load_stored_and_reported_counts(spark, data_dir), PAGE_STATS_KEY
    )
    return merged.select(*PAGE_STATS_KEY, *COUNT_COLUMNS)


def update_complement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the stored page counts after applying reported complement counts (update only)."""
    merged = reports.update_complement_stats(
        *_load_stored_and_reported_counts(spark, data_dir), PAGE_STATS_KEY
    )
    return merged.select(*PAGE_STATS_KEY, *COUNT_COLUMNS)


def join_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored pair and page stats to get the four inputs to each navigation score."""
    inputs = Inputs(spark, data_dir)
    page_stats = catalog.restrict_to_pages(
        inputs.read("stored_page_stats"), inputs.read("wiki_page"), "page_id"
    )
    joined = navigation.join_pair_stats(
        inputs.read("stored_pair_stats"), page_stats, by=PERIOD_COLUMNS
    )
    return joined.select(
        *PAIR_STATS_KEY, "sessions_both", "with_x", "without_x", "with_y"
    )


def flag_existing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each stored co-view pair with whether page X links to page Y."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.read("stored_pair_stats")
    flagged = catalog.with_link_label(
        pairs, inputs.read("wiki_page"), inputs.read("wiki_link")
    )
    return flagged.select(*PAIR_STATS_KEY, "link")


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each page's stored navigation scores by its maximum score."""
    return navigation.normalize_scores(_load_stored_scores(spark, data_dir, NAVIGATION))


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current TF-IDF cosine similarity of each stored pair of whitelisted pages."""
    inputs = Inputs(spark, data_dir)
    pairs = (
        catalog.drop_self_pairs(inputs.read("stored_recommendations"))
        .select(*PAIR_COLUMNS)
        .distinct()
    )
    corpus = load_whitelisted_corpus(inputs, DEFAULT_RULES)
    return vectors.cosine_similarity(pairs, build_tfidf_vectors(corpus))


def round_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the current similarity of each stored pair of whitelisted pages to a content score."""
    return vectors.round_similarities(materialize(cosine_similarity(spark, data_dir)))


def drop_identical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored pairs of whitelisted pages, excluding those that are now duplicates."""
    return vectors.drop_identical_pairs(round_similarities(spark, data_dir))


def rank_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each page's stored TF-IDF recommendations by descending score."""
    scores = _load_stored_scores(spark, data_dir, CONTENT_V2)
    return rank_all(scores, ["page_id_x"], [F.desc("score"), F.desc("page_id_y")])


def top_k_similar(
    spark: SparkSession, data_dir: str, *, length: int = MAX_RECOMMENDATIONS
) -> DataFrame:
    """Rank each whitelisted page's most similar pages, excluding those with no shared terms."""
    corpus = load_whitelisted_corpus(Inputs(spark, data_dir), DEFAULT_RULES)
    return compute_content_scores(corpus, length=length, pad_zeros=False)


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend all stored content and navigation scores, whether or not their pages still exist."""
    return hybrid.blend_stored_scores(
        Inputs(spark, data_dir).read("stored_recommendations")
    )


def union_recommendations(
    spark: SparkSession, data_dir: str, *, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Preview the scores of a full refresh, labelled by algorithm, without writing any table."""
    inputs = Inputs(spark, data_dir)
    whitelist = get_whitelisted_pages(inputs, DEFAULT_RULES)
    return hybrid.union_recommendations(
        fresh_scores(inputs, whitelist, window, SESSION_GAP_MINUTES)
    )


def _load_visits(
    spark: SparkSession, data_dir: str, window: DateWindow
) -> navigation.Visits:
    inputs = Inputs(spark, data_dir)
    return read_visits(
        inputs,
        get_whitelisted_pages(inputs, DEFAULT_RULES),
        window,
        SESSION_GAP_MINUTES,
    )


def _load_parsed_reports(inputs: Inputs) -> DataFrame:
    saved_reports = inputs.read("saved_reports")
    return materialize(reports.parse_reports(saved_reports, inputs.read("wiki_page")))


def _load_stored_and_reported_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    reported_counts = reports.ingest_page_reports(_load_parsed_reports(inputs))
    return inputs.read("stored_page_stats"), reports.pivot_reported_counts(
        reported_counts, PAGE_STATS_KEY
    )


def _load_stored_scores(
    spark: SparkSession, data_dir: str, algorithm: str
) -> DataFrame:
    return hybrid.filter_by_algorithm(
        Inputs(spark, data_dir).read("stored_recommendations"), algorithm
    )
