"""Lookups between paths, titles, page ids, whitelist ids and links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.functions.paths import path_to_title, title_to_path
from seealso.operators.skew import broadcast_if_small
from seealso.operators.whitelist import filter_namespace
from seealso.settings import ARTICLE_NAMESPACE
from seealso.sources.schemas import PAIR_COLUMNS

# Labels indicating whether the source article already links to the recommended one.
LINKED_LABEL = "Link in article"
NOT_LINKED_LABEL = "None"

_WHITELIST_KEYS = ("page_id", "whitelist_id", "page_title")


def with_page_title(df: DataFrame) -> DataFrame:
    """Add ``page_title``, parsed from ``page_path``; null for paths elsewhere on the site."""
    return df.withColumn("page_title", path_to_title(F.col("page_path")))


def with_page_path(pages: DataFrame) -> DataFrame:
    """Add the ``page_path`` under which each page appears in the hit log."""
    return pages.withColumn("page_path", title_to_path("page_title"))


def build_path_lookup(pages: DataFrame) -> DataFrame:
    """Build a ``page_path`` to ``page_id`` lookup table, broadcast if it is small enough."""
    return broadcast_if_small(with_page_path(pages).select("page_path", "page_id"))


def join_pages_by_path(df: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``page_id`` by inner-joining to ``pages`` on an exact ``page_path`` match."""
    return df.join(build_path_lookup(pages), "page_path")


def get_article_hits(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the hits on existing articles, with their ``page_id``."""
    return join_pages_by_path(hits, filter_namespace(pages))


def get_article_reads(hits: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the distinct, non-null (``user_id``, ``page_id``) pairs among article hits."""
    return (
        get_article_hits(hits, pages).select("user_id", "page_id").dropna().distinct()
    )


def resolve_page_ids(df: DataFrame, pages: DataFrame, how: str = "left") -> DataFrame:
    """Add the article's ``page_id`` by exact ``page_title`` match; null by default if unmatched."""
    return df.join(
        filter_namespace(pages).select("page_title", "page_id"), "page_title", how
    )


def resolve_page_titles(
    df: DataFrame,
    pages: DataFrame,
    id_column: str,
    title_column: str,
    how: str = "inner",
) -> DataFrame:
    """Add the title of the page in ``id_column`` as ``title_column``, regardless of namespace."""
    return df.join(
        pages.select("page_id", "page_title").toDF(id_column, title_column),
        id_column,
        how,
    )


def resolve_whitelist_keys(df: DataFrame, whitelist: DataFrame, by: str) -> DataFrame:
    """Left-join the whitelist on ``by`` to add any missing page id, whitelist id or title column."""
    missing_keys = [key for key in _WHITELIST_KEYS if key not in df.columns]
    return df.join(whitelist.select(by, *missing_keys), by, "left")


def restrict_to_pages(df: DataFrame, pages: DataFrame, *id_columns: str) -> DataFrame:
    """Keep the rows whose ``id_columns`` all match an id in ``pages``, such as the whitelist."""
    filtered_df = df
    for column in id_columns:
        filtered_df = filtered_df.join(
            pages.select(F.col("page_id").alias(column)), column, "left_semi"
        )
    return filtered_df.select(*df.columns)


def flag_pairs_in_pages(df: DataFrame, pages: DataFrame, flag_column: str) -> DataFrame:
    """Add ``flag_column``, which is true when both pages of a pair are in ``pages``."""
    flagged_df = df
    for column in PAIR_COLUMNS:
        known_pages = pages.selectExpr(f"page_id {column}", f"true {column}_known")
        flagged_df = flagged_df.join(known_pages, column, "left")
    both_known = " AND ".join(f"{column}_known IS NOT NULL" for column in PAIR_COLUMNS)
    return flagged_df.select(*df.columns, F.expr(both_known).alias(flag_column))


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Drop the rows that pair a page with itself."""
    return pairs.where(F.col("page_id_x") != F.col("page_id_y"))


def with_link_flag(pairs: DataFrame, pages: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``title_y`` and a ``linked`` flag, true if X links to that title in any namespace.

    Pairs whose Y is not in ``pages`` are dropped.
    """
    link_targets = links.selectExpr("pl_from page_id_x", "pl_title title_y").distinct()
    return (
        resolve_page_titles(pairs, pages, "page_id_y", "title_y")
        .join(
            link_targets.withColumn("linked", F.lit(True)),
            ["page_id_x", "title_y"],
            "left",
        )
        .fillna({"linked": False})
    )


def with_link_label(pairs: DataFrame, pages: DataFrame, links: DataFrame) -> DataFrame:
    """Apply ``with_link_flag`` and replace the flag with a display label in ``link``."""
    label = F.when(F.col("linked"), LINKED_LABEL).otherwise(NOT_LINKED_LABEL)
    return with_link_flag(pairs, pages, links).withColumn("link", label).drop("linked")


def get_article_links(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the links between existing articles as page id pairs, excluding self-links."""
    links_to_articles = links.where(F.col("pl_namespace") == ARTICLE_NAMESPACE)
    resolved_links = resolve_page_ids(
        links_to_articles.withColumnRenamed("pl_title", "page_title"), pages
    )
    pairs = drop_self_pairs(
        resolved_links.select("pl_from", "page_id").toDF(*PAIR_COLUMNS)
    )
    return restrict_to_pages(pairs, filter_namespace(pages), "page_id_x")
