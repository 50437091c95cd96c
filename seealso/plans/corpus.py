"""Jobs that expose each stage of the text-processing pipeline for whitelisted articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.text import extract_article_body
from seealso.operators.terms import (
    Corpus,
    clean_articles,
    count_terms,
    fit_vocabulary,
    index_corpus,
    lookup_weights,
    compute_raw_tfidf,
    l2_normalize,
)
from seealso.plans.whitelist import get_whitelisted_pages, with_page_text
from seealso.settings import DEFAULT_RULES, WhitelistRules
from seealso.sources.inputs import Inputs


def clean_corpus(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return each article's body without bold markup, the infobox or the Further Reading section.

    ``legacy_text`` drops one character per missing marker, matching older stored scores.
    """
    return load_whitelisted_articles(Inputs(spark, data_dir), rules).select(
        "page_id",
        extract_article_body(F.col("old_text")).alias("clean_text"),
        extract_article_body(F.col("old_text"), legacy_trim=True).alias("legacy_text"),
    )


def term_counts(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Count terms per article after lowercasing, stripping accents and removing stop words."""
    inputs = Inputs(spark, data_dir)
    texts = clean_articles(load_whitelisted_articles(inputs, rules))
    return count_terms(texts, inputs.read("stop_words"))


def vocabulary(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Return every term in the corpus with its document frequency, total count and IDF."""
    return fit_vocabulary(load_whitelisted_corpus(Inputs(spark, data_dir), rules))


def tfidf_weights(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Compute L2-normalized TF-IDF weights for each article."""
    weights = l2_normalize(
        compute_raw_tfidf(load_whitelisted_corpus(Inputs(spark, data_dir), rules))
    )
    return weights.select("page_id", "term", "weight")


def lookup_term_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Look up term counts and weights in article bodies, by default for each article's title terms.

    ``requests`` may be any DataFrame with ``page_id`` and ``term`` columns.
    """
    inputs = Inputs(spark, data_dir)
    whitelist = get_whitelisted_pages(inputs, rules)
    if requests is None:
        titles = whitelist.select(
            "page_id", F.translate("page_title", "_", " ").alias("text")
        )
        requests = count_terms(titles, inputs.read("stop_words"))
    return lookup_weights(requests, build_corpus(inputs, whitelist))


def load_whitelisted_articles(inputs: Inputs, rules: WhitelistRules) -> DataFrame:
    """Load the whitelisted pages with their texts."""
    return with_page_text(inputs, get_whitelisted_pages(inputs, rules))


def load_whitelisted_corpus(inputs: Inputs, rules: WhitelistRules) -> Corpus:
    """Build a term-count corpus from the articles selected by ``rules``."""
    return index_articles(inputs, load_whitelisted_articles(inputs, rules))


def build_corpus(inputs: Inputs, whitelist: DataFrame) -> Corpus:
    """Build a term-count corpus from the output of ``get_whitelisted_pages``."""
    return index_articles(inputs, with_page_text(inputs, whitelist))


def index_articles(
    inputs: Inputs,
    articles: DataFrame,
    stop_words: Sequence[str] | None = None,
    legacy_trim: bool = False,
) -> Corpus:
    """Clean ``old_text`` and count its terms. ``stop_words`` overrides the stop-word input table."""
    if stop_words is None:
        stop_words_df = inputs.read("stop_words")
    else:
        stop_words_df = inputs.spark.tvf.explode(
            F.lit(list(stop_words)).cast("array<string>")
        )
    return index_corpus(
        clean_articles(articles, legacy_trim), stop_words_df.toDF("word")
    )
