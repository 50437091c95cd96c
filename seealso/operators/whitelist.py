"""Select the articles that get recommendations and the revision to use for each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.text import decode_text, starts_with_ignore_case
from seealso.operators.bloom import BloomFilter
from seealso.operators.ranking import number_rows
from seealso.operators.skew import fits_broadcast
from seealso.settings import ARTICLE_NAMESPACE, DEFAULT_RULES, WhitelistRules
from seealso.sources.inputs import WikiTables
from seealso.sources.scratch import materialize


def filter_namespace(pages: DataFrame, namespace: int = ARTICLE_NAMESPACE) -> DataFrame:
    """Keep the pages in the given namespace."""
    return pages.where(F.col("page_namespace") == namespace)


def exclude_titles(
    pages: DataFrame, pattern: str = DEFAULT_RULES.excluded_titles
) -> DataFrame:
    """Drop the pages whose title matches a case-sensitive LIKE pattern."""
    return pages.where(~F.col("page_title").like(pattern))


def filter_categories(
    pages: DataFrame,
    categories: DataFrame,
    names: Sequence[str] = DEFAULT_RULES.categories,
) -> DataFrame:
    """Keep the pages in at least one of the named categories, without duplicating rows."""
    member_ids = categories.where(F.col("cl_to").isin(*names)).select(
        F.col("cl_from").alias("page_id")
    )
    return pages.join(member_ids, "page_id", "left_semi")


def select_eligible_pages(
    wiki: WikiTables, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return ids and titles of the pages that pass the namespace, title and category rules."""
    pages = exclude_titles(
        filter_namespace(wiki.pages, rules.namespace), rules.excluded_titles
    )
    pages = filter_categories(pages, wiki.categories, rules.categories)
    return pages.select("page_id", "page_title")


def filter_infobox_text(
    texts: DataFrame, prefix: str = DEFAULT_RULES.text_prefix
) -> DataFrame:
    """Keep the texts that start with an infobox."""
    return texts.where(starts_with_ignore_case(F.col("old_text"), prefix))


def decode_corpus(texts: DataFrame) -> DataFrame:
    """Decode ``old_text`` from bytes to a string."""
    return texts.withColumn("old_text", decode_text(F.col("old_text")))


def join_revision_text(revisions: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the decoded ``old_text`` on ``rev_text_id``, dropping rows whose text is missing."""
    return decode_corpus(
        revisions.join(texts.withColumnRenamed("old_id", "rev_text_id"), "rev_text_id")
    )


def attach_texts(revisions: DataFrame, texts: DataFrame) -> DataFrame:
    """Apply ``join_revision_text`` to a materialized subset of revisions.

    Most texts belong to old revisions and are filtered out during the scan: with a broadcast semi
    join if the selected ids are small enough, and otherwise with a Bloom filter of bounded size.
    """
    text_ids = revisions.selectExpr("rev_text_id old_id")
    if fits_broadcast(text_ids):
        return join_revision_text(
            revisions, texts.join(F.broadcast(text_ids), "old_id", "left_semi")
        )
    return join_revision_text(
        revisions, BloomFilter(text_ids, "old_id").screen(texts, "old_id")
    )


def infobox_history(revisions: DataFrame, texts: DataFrame, prefix: str) -> DataFrame:
    """Return the infobox revisions in the schema that ``merge_histories`` expects.

    The join uses only text ids, so the revision texts are never shuffled.
    """
    infobox_ids = filter_infobox_text(texts, prefix).select(
        F.col("old_id").alias("rev_text_id")
    )
    return revisions.join(infobox_ids, "rev_text_id", "left_semi").selectExpr(
        "rev_page page_id", "rev_text_id", "rev_timestamp", "rev_timestamp last_edit"
    )


def merge_histories(histories: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each page's highest text id, that text's latest timestamp, and overall ``last_edit``.

    The merge is commutative and idempotent, so the result can be merged again with later
    revisions, in any order and any number of times.
    """
    merged = histories.groupBy("page_id").agg(
        F.max(F.struct("rev_text_id", "rev_timestamp")).alias("newest_text"),
        F.max("last_edit").alias("last_edit"),
        *extra_aggs,
    )
    return merged.select("*", "newest_text.*").drop("newest_text")


def has_consistent_latest_revision() -> Column:
    """Check whether the same revision has both the highest text id and the latest timestamp.

    They diverge after a revert, which reuses an old text, or an import, which has an old timestamp.
    """
    return F.col("rev_timestamp") == F.col("last_edit")


def latest_infobox_revision(
    revisions: DataFrame, texts: DataFrame, prefix: str = DEFAULT_RULES.text_prefix
) -> DataFrame:
    """Return each page's latest infobox revision, if text ids and timestamps agree on it."""
    merged = merge_histories(infobox_history(revisions, texts, prefix))
    return merged.where(has_consistent_latest_revision()).select(
        "page_id", "rev_text_id", "rev_timestamp"
    )


def select_listed_pages(
    wiki: WikiTables, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the whitelist without ``whitelist_id`` or text, which traffic jobs do not need."""
    latest_revisions = latest_infobox_revision(
        wiki.revisions, wiki.texts, rules.text_prefix
    )
    return select_eligible_pages(wiki, rules).join(latest_revisions, "page_id")


def select_uncategorized_pages(
    wiki: WikiTables, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the pages that ``select_listed_pages`` excludes only because of the category rule."""
    pages = exclude_titles(
        filter_namespace(wiki.pages, rules.namespace), rules.excluded_titles
    )
    uncategorized = pages.join(
        select_eligible_pages(wiki, rules), "page_id", "left_anti"
    )
    latest_revisions = latest_infobox_revision(
        wiki.revisions, wiki.texts, rules.text_prefix
    )
    return uncategorized.select("page_id", "page_title").join(
        latest_revisions, "page_id"
    )


def with_whitelist_id(pages: DataFrame) -> DataFrame:
    """Add ``whitelist_id``, a 1-based row number ordered by page id."""
    return number_rows(pages, ["page_id"], "whitelist_id")


def select_whitelist(
    wiki: WikiTables, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the whitelist in its output schema. Ids are assigned before the texts are joined."""
    articles = attach_texts(
        with_whitelist_id(select_listed_pages(wiki, rules)), wiki.texts
    )
    return articles.select("page_id", "whitelist_id", "page_title", "old_text")


def explain_whitelist(
    wiki: WikiTables, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Report the first rule that excludes each page (or ``listed``) and its revision counts."""
    categorized = filter_categories(wiki.pages, wiki.categories, rules.categories)
    revision_counts = wiki.revisions.groupBy(F.col("rev_page").alias("page_id")).agg(
        F.count("*").alias("revisions")
    )
    history = merge_histories(
        infobox_history(wiki.revisions, wiki.texts, rules.text_prefix),
        F.count("*").alias("infobox_revisions"),
    )
    outcome = (
        F.when(F.col("page_namespace") != rules.namespace, "namespace")
        .when(F.col("page_title").like(rules.excluded_titles), "title")
        .when(F.col("filed").isNull(), "category")
        .when(F.col("infobox_revisions").isNull(), "no_infobox")
        .when(~has_consistent_latest_revision(), "maxima_disagree")
        .otherwise("listed")
    )
    return (
        wiki.pages.join(
            categorized.select("page_id", F.lit(True).alias("filed")), "page_id", "left"
        )
        .join(revision_counts, "page_id", "left")
        .join(history, "page_id", "left")
        .select("page_id", outcome.alias("outcome"), "revisions", "infobox_revisions")
        .fillna(0, ["revisions", "infobox_revisions"])
    )


def compare_whitelists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each page in either whitelist as added, removed, edited or unchanged."""
    change = (
        F.when(F.col("old_text_id").isNull(), "added")
        .when(F.col("new_text_id").isNull(), "removed")
        .when(F.col("old_text_id") != F.col("new_text_id"), "edited")
        .otherwise("unchanged")
    )
    return (
        old.selectExpr("page_id", "rev_text_id old_text_id")
        .join(new.selectExpr("page_id", "rev_text_id new_text_id"), "page_id", "full")
        .select("page_id", change.alias("change"), "old_text_id", "new_text_id")
    )


def get_latest_texts(pages: DataFrame, wiki: WikiTables) -> DataFrame:
    """Return the latest available revision text for each given page, with or without an infobox."""
    available_text_ids = wiki.texts.select(F.col("old_id").alias("rev_text_id"))
    latest_revisions = (
        wiki.revisions.withColumnRenamed("rev_page", "page_id")
        .join(available_text_ids, "rev_text_id", "left_semi")
        .groupBy("page_id")
        .agg(
            F.max_by("rev_text_id", F.struct("rev_timestamp", "rev_id")).alias(
                "rev_text_id"
            )
        )
        .join(pages.select("page_id"), "page_id")
    )
    return attach_texts(materialize(latest_revisions), wiki.texts)
