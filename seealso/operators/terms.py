"""The document-term matrix, its vocabulary and its TF-IDF weights.

The matrix is stored as (page, term, value) rows, and the vocabulary is a regular DataFrame.
Neither is limited in size, and neither has to fit on one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seealso.functions.text import extract_article_body, word_counts, words
from seealso.operators.ranking import with_unique_ids
from seealso.operators.skew import repartition_by_keys
from seealso.sources.scratch import materialize


@dataclass(frozen=True)
class Corpus:
    """A corpus's term ``counts`` and the ids of all its ``pages``, including those with no terms."""

    pages: DataFrame
    counts: DataFrame


def clean_articles(articles: DataFrame, legacy_trim: bool = False) -> DataFrame:
    """Return each article's ``page_id`` and its body as ``text``."""
    return articles.select(
        "page_id", extract_article_body(F.col("old_text"), legacy_trim).alias("text")
    )


def tokenize_corpus(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Return one row per ``term`` occurrence, with its word ``position`` in the page's text."""
    tokens = F.posexplode(words("text")).alias("position", "term")
    return _remove_stop_words(
        repartition_by_keys(texts, "page_id").select("page_id", tokens), stop_words
    )


def count_terms(texts: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Count the occurrences of each term in each page's ``text``."""
    counts = repartition_by_keys(texts, "page_id").select(
        "page_id", F.inline(word_counts("text"))
    )
    return _remove_stop_words(counts, stop_words)


def index_corpus(texts: DataFrame, stop_words: DataFrame) -> Corpus:
    """Materialize the term counts of all texts, since weighting reads them several times."""
    # Add a sentinel row with a null term for each page, so that empty pages are counted too.
    entries = F.array_prepend(word_counts("text"), None)
    term_counts = repartition_by_keys(texts, "page_id").select(
        "page_id", F.inline(entries)
    )
    term_counts = materialize(_remove_stop_words(term_counts, stop_words))
    return Corpus(
        term_counts.where("term IS NULL").select("page_id"),
        term_counts.dropna(subset=["term"]),
    )


def fit_vocabulary(corpus: Corpus) -> DataFrame:
    """Compute each term's document frequency, total count and smoothed IDF."""
    num_pages = corpus.pages.agg(F.count("*")).scalar()
    term_stats = corpus.counts.groupBy("term").agg(
        F.count("*").alias("doc_freq"), F.sum("term_count").alias("total_count")
    )
    return term_stats.withColumn(
        "idf", F.log((num_pages + 1) / (F.col("doc_freq") + 1)) + 1
    )


def build_indexed_vocabulary(corpus: Corpus) -> DataFrame:
    """Materialize the vocabulary with a compact ``term_id``, for jobs that never output terms."""
    return materialize(with_unique_ids(fit_vocabulary(corpus), "term_id", above=0))


def weight_by_idf(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``doc_freq`` and the raw TF-IDF ``weight``, dropping out-of-vocabulary terms.

    If the vocabulary has a ``term_id`` column, each ``term`` is replaced by its id.
    """
    joined = counts.join(vocabulary.drop("total_count"), "term")
    if "term_id" in joined.columns:
        joined = joined.drop("term").withColumnRenamed("term_id", "term")
    return joined.withColumn("weight", F.col("term_count") * F.col("idf")).drop("idf")


def weight_by_count(counts: DataFrame) -> DataFrame:
    """Add the raw term count as ``weight``."""
    return counts.withColumn("weight", F.col("term_count").cast("double"))


def compute_raw_tfidf(corpus: Corpus) -> DataFrame:
    """Compute unnormalized TF-IDF weights using a vocabulary fitted on the same corpus."""
    return weight_by_idf(corpus.counts, materialize(fit_vocabulary(corpus)))


def l2_normalize(weights: DataFrame) -> DataFrame:
    """Scale each page's weights to unit L2 norm.

    Each new ``weight`` is the ``raw_weight`` divided by the page's ``norm``.
    """
    sum_of_squares = F.sum(F.col("weight") * F.col("weight")).over(
        Window.partitionBy("page_id")
    )
    with_norm = weights.withColumns(
        {"raw_weight": F.col("weight"), "norm": F.sqrt(sum_of_squares)}
    )
    return with_norm.withColumn("weight", F.col("raw_weight") / F.col("norm"))


def lookup_weights(requests: DataFrame, corpus: Corpus) -> DataFrame:
    """Return the count and normalized TF-IDF weight of each requested ``page_id`` and ``term``.

    Both are 0 if the page does not contain the term; out-of-vocabulary terms are omitted.
    """
    vocabulary = materialize(fit_vocabulary(corpus))
    lookup_keys = (
        requests.select("page_id", "term")
        .distinct()
        .join(vocabulary, "term", "left_semi")
    )
    lookup_keys = materialize(lookup_keys)
    page_term_counts = corpus.counts.join(lookup_keys, "page_id", "left_semi")
    return (
        lookup_keys.join(
            l2_normalize(weight_by_idf(page_term_counts, vocabulary)),
            ["page_id", "term"],
            "left",
        )
        .select("page_id", "term", "term_count", "weight")
        .fillna(0, ["term_count", "weight"])
    )


def _remove_stop_words(df: DataFrame, stop_words: DataFrame) -> DataFrame:
    return df.join(stop_words, F.col("term") == F.col("word"), "left_anti")
