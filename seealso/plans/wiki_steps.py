"""Single-step jobs on the wiki tables, for inspecting the whitelist and lookup logic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.paths import title_to_path
from seealso.operators import catalog, terms, whitelist
from seealso.plans.corpus import load_whitelisted_articles
from seealso.plans.whitelist import get_whitelisted_pages
from seealso.settings import ARTICLE_NAMESPACE, DEFAULT_RULES, WhitelistRules
from seealso.sources.database import Database, read_wiki_table
from seealso.sources.inputs import Inputs
from seealso.sources.schemas import PAIR_COLUMNS, RECOMMENDATION_KEY


def scan_wiki_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "wiki_revision",
    database: Database | None = None,
) -> DataFrame:
    """Read one wiki table from the input folder or a database, after validating its schema."""
    if database:
        return read_wiki_table(spark, database, table)
    inputs = Inputs(spark, data_dir)
    inputs.check(table)
    return inputs.read(table)


def filter_namespace(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the pages in the whitelist's namespace."""
    return whitelist.filter_namespace(
        Inputs(spark, data_dir).read("wiki_page"), rules.namespace
    )


def exclude_titles(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the pages whose title does not match the exclusion pattern."""
    pages = Inputs(spark, data_dir).read("wiki_page")
    return whitelist.exclude_titles(pages, rules.excluded_titles)


def filter_categories(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the pages in at least one of the whitelist's categories."""
    wiki = Inputs(spark, data_dir).wiki()
    return whitelist.filter_categories(wiki.pages, wiki.categories, rules.categories)


def decode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored text, replacing invalid bytes."""
    return whitelist.decode_corpus(Inputs(spark, data_dir).read("wiki_text"))


def filter_infobox_text(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the stored texts that start with an infobox."""
    texts = Inputs(spark, data_dir).read("wiki_text")
    return whitelist.decode_corpus(
        whitelist.filter_infobox_text(texts, rules.text_prefix)
    )


def join_revision_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full revision history of existing pages, with titles and texts."""
    wiki = Inputs(spark, data_dir).wiki()
    revisions = wiki.revisions.withColumnRenamed("rev_page", "page_id").join(
        wiki.pages, "page_id"
    )
    return whitelist.join_revision_text(revisions, wiki.texts).select(
        "rev_id", "page_id", "page_title", "rev_text_id", "rev_timestamp", "old_text"
    )


def latest_infobox_revision(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return each page's latest infobox revision, whether or not the page is eligible."""
    wiki = Inputs(spark, data_dir).wiki()
    return whitelist.latest_infobox_revision(
        wiki.revisions, wiki.texts, rules.text_prefix
    )


def scan_whitelist(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the ids and titles of the whitelisted pages."""
    return get_whitelisted_pages(Inputs(spark, data_dir), rules).select(
        "page_id", "page_title"
    )


def number_whitelist(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Assign each whitelisted page a sequential ``whitelist_id`` from 1, in ``page_id`` order."""
    return whitelist.with_whitelist_id(scan_whitelist(spark, data_dir, rules=rules))


def scan_corpus(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    page_ids: Sequence[int] | None = None,
    decoded: bool = True,
) -> DataFrame:
    """Return the cleaned text of all or selected whitelisted pages, as a string or UTF-8 bytes."""
    articles = load_whitelisted_articles(Inputs(spark, data_dir), rules)
    if page_ids is not None:
        articles = articles.where(F.col("page_id").isin(list(page_ids)))
    texts = terms.clean_articles(articles)
    return texts if decoded else texts.withColumn("text", F.col("text").cast("binary"))


def tokenize_corpus(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per term occurrence, with its word position in the article."""
    texts = scan_corpus(spark, data_dir, rules=rules)
    return terms.tokenize_corpus(texts, Inputs(spark, data_dir).read("stop_words"))


def titles_to_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each page's URL path, as it appears in the hit log."""
    return catalog.with_page_path(Inputs(spark, data_dir).read("wiki_page"))


def resolve_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each article link's target title to a page id; broken links get a null id."""
    inputs = Inputs(spark, data_dir)
    links = inputs.read("wiki_link").where(F.col("pl_namespace") == ARTICLE_NAMESPACE)
    targets = links.selectExpr("pl_from", "pl_title page_title")
    return catalog.resolve_page_ids(targets, inputs.read("wiki_page"))


def drop_self_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links between articles as id pairs, excluding self-links."""
    inputs = Inputs(spark, data_dir)
    return catalog.get_article_links(inputs.read("wiki_page"), inputs.read("wiki_link"))


def resolve_page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and URL of each recommended page; both are null if it was deleted."""
    inputs = Inputs(spark, data_dir)
    recs = inputs.read("stored_recommendations")
    pages = inputs.read("wiki_page")
    joined = catalog.resolve_page_titles(
        recs, pages, "page_id_y", "title_y", how="left"
    )
    return joined.select(
        "rec_id", "page_id_y", "title_y", title_to_path("title_y").alias("url_y")
    )


def resolve_whitelist_keys(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Add each page's ``whitelist_id``, or null if the page is not whitelisted."""
    whitelist_ids = number_whitelist(spark, data_dir, rules=rules)
    pages = Inputs(spark, data_dir).read("wiki_page")
    return catalog.resolve_whitelist_keys(pages, whitelist_ids, by="page_id")


def restrict_to_whitelist(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return the stored recommendations whose source and target pages are both whitelisted."""
    recs = Inputs(spark, data_dir).read("stored_recommendations")
    whitelisted_pages = scan_whitelist(spark, data_dir, rules=rules)
    return catalog.restrict_to_pages(
        recs.select(*RECOMMENDATION_KEY, "score"), whitelisted_pages, *PAIR_COLUMNS
    )
