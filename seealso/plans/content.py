"""Content-based recommendation jobs, which rank pages by text similarity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.operators.catalog import restrict_to_pages
from seealso.operators.graph import connected_components
from seealso.operators.hybrid import with_algorithm_label, filter_by_algorithm
from seealso.operators.prefix_join import (
    find_nearest_neighbours,
    find_duplicate_edges,
    find_similar_pairs,
)
from seealso.operators.similarity import top_k_similar
from seealso.operators.terms import (
    Corpus,
    clean_articles,
    count_terms,
    index_corpus,
    build_indexed_vocabulary,
    compute_raw_tfidf,
    weight_by_count,
    weight_by_idf,
)
from seealso.operators.vectors import top_shared_terms, build_page_vectors
from seealso.operators.whitelist import (
    compare_whitelists,
    filter_namespace,
    get_latest_texts,
    select_listed_pages,
)
from seealso.plans.corpus import build_corpus, index_articles, load_whitelisted_corpus
from seealso.plans.whitelist import (
    LAST_BUILT,
    resolve_whitelist_rules,
    get_whitelisted_pages,
    write_whitelist,
)
from seealso.settings import (
    CONTENT_V1,
    CONTENT_V2,
    DEFAULT_RULES,
    MAX_RECOMMENDATIONS,
    WhitelistRules,
)
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize

_LABELS = {"v1": CONTENT_V1, "v2": CONTENT_V2}


def recommend_by_content(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    version: str = "v2",
    length: int = MAX_RECOMMENDATIONS,
    stop_words: Sequence[str] | None = None,
    rules: WhitelistRules = DEFAULT_RULES,
    reuse_whitelist: bool = False,
    pad_zeros: bool = True,
    legacy_trim: bool = False,
) -> DataFrame:
    """Write each article's most similar articles, by term counts (``v1``) or TF-IDF (``v2``).

    An article's duplicates are never recommended for it. Existing keys are skipped, so a rerun
    inserts only the missing rows.
    """
    if version not in _LABELS:
        raise ValueError(
            f"the version must be one of {sorted(_LABELS)}, not {version!r}"
        )
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    whitelist = write_whitelist(
        inputs, outputs, resolve_whitelist_rules(rules, outputs, reuse_whitelist)
    )
    corpus = index_articles(inputs, whitelist, stop_words, legacy_trim)
    scores = with_algorithm_label(
        compute_content_scores(corpus, version, length, pad_zeros), _LABELS[version]
    )
    table = outputs.recommendations
    table.add_missing_scores(scores)
    return table.scores(_LABELS[version])


def recommend_by_tfidf(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    length: int = MAX_RECOMMENDATIONS,
    stop_words: Sequence[str] | None = None,
    rules: WhitelistRules = DEFAULT_RULES,
    reuse_whitelist: bool = False,
) -> DataFrame:
    """Run ``recommend_by_content`` with TF-IDF (``v2``, the default), which upweights rare terms."""
    return recommend_by_content(
        spark,
        data_dir,
        output_dir,
        version="v2",
        length=length,
        stop_words=stop_words,
        rules=rules,
        reuse_whitelist=reuse_whitelist,
    )


def recommend_by_term_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    length: int = MAX_RECOMMENDATIONS,
    stop_words: Sequence[str] | None = None,
    rules: WhitelistRules = DEFAULT_RULES,
    reuse_whitelist: bool = False,
) -> DataFrame:
    """Run ``recommend_by_content`` with raw term counts (``v1``)."""
    return recommend_by_content(
        spark,
        data_dir,
        output_dir,
        version="v1",
        length=length,
        stop_words=stop_words,
        rules=rules,
        reuse_whitelist=reuse_whitelist,
    )


def recommend_for_unlisted_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    length: int = MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Recommend whitelisted articles for all other articles, using the whitelist's IDF weights."""
    inputs = Inputs(spark, data_dir)
    wiki = inputs.wiki()
    whitelist = get_whitelisted_pages(inputs, rules)
    corpus = build_corpus(inputs, whitelist)
    vocabulary = build_indexed_vocabulary(corpus)

    unlisted = filter_namespace(wiki.pages, rules.namespace).join(
        whitelist, "page_id", "left_anti"
    )
    counts = count_terms(
        clean_articles(get_latest_texts(unlisted, wiki)), inputs.read("stop_words")
    )
    queries = build_page_vectors(weight_by_idf(counts, vocabulary))
    targets = build_page_vectors(weight_by_idf(corpus.counts, vocabulary))
    return top_k_similar(targets, length, queries, pad_zeros=False)


def recommend_similar_documents(
    spark: SparkSession, data_dir: str, *, length: int = MAX_RECOMMENDATIONS
) -> DataFrame:
    """Find the most similar plain-text documents, without markup cleaning or zero-score padding."""
    inputs = Inputs(spark, data_dir)
    texts = inputs.read("documents").withColumnRenamed("doc_id", "page_id")
    corpus = index_corpus(texts, inputs.read("stop_words"))
    top_matches = compute_content_scores(corpus, length=length, pad_zeros=False)
    return top_matches.toDF("doc_id_x", "doc_id_y", "score", "rank")


def refresh_content_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    since: str = LAST_BUILT,
    length: int = MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Recompute TF-IDF recommendations only for articles added or edited at or after ``since``.

    The lists of articles removed from the whitelist are deleted; all other rows are unchanged.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, output_dir).recommendations
    whitelist = materialize(select_listed_pages(inputs.wiki(), rules))
    changes = compare_whitelists(
        select_listed_pages(inputs.wiki().before(since), rules), whitelist
    )
    changed_pages = materialize(changes.where("change != 'unchanged'"))

    vectors = build_tfidf_vectors(build_corpus(inputs, whitelist))
    new_scores = top_k_similar(
        vectors, length, restrict_to_pages(vectors, changed_pages, "page_id")
    )

    refreshed_ids = changed_pages.selectExpr("page_id page_id_x", "true refreshed")
    existing = table.read_or(inputs.read("stored_recommendations"))
    stale_keys = refreshed_ids.withColumn("algorithm", F.lit(CONTENT_V2))
    retained = existing.join(stale_keys, ["page_id_x", "algorithm"], "left_anti")
    table.rewrite(existing, retained, with_algorithm_label(new_scores, CONTENT_V2))
    return (
        filter_by_algorithm(table.read(), CONTENT_V2)
        .join(refreshed_ids, "page_id_x", "left")
        .fillna(False)
    )


def explain_content_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    scores_from: str | None = None,
    terms: int = 3,
) -> DataFrame:
    """Return the shared terms that contribute most to each stored TF-IDF recommendation."""
    inputs = Inputs(spark, data_dir)
    pairs = filter_by_algorithm(inputs.recommendations(scores_from), CONTENT_V2).select(
        *PAIR_COLUMNS
    )
    vectors = build_page_vectors(
        compute_raw_tfidf(load_whitelisted_corpus(inputs, rules))
    )
    return top_shared_terms(pairs, vectors, terms)


def similar_page_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    threshold: float = 0.2,
) -> DataFrame:
    """Return all article pairs with a similarity of at least ``threshold``, flagging duplicates."""
    pairs = find_similar_pairs(
        _build_article_vectors(Inputs(spark, data_dir), rules), threshold
    )
    return pairs.withColumn("is_copy", F.col("score") == 1)


def near_copy_groups(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Group near-duplicate articles into connected components so that editors can merge them."""
    edges = find_duplicate_edges(_build_article_vectors(Inputs(spark, data_dir), rules))
    return connected_components(edges, "group_id", "group_size")


def approx_content_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    threshold: float = 0.2,
    length: int = MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Find each article's nearest neighbours on a wiki too large for the full content job.

    Returns the rows of that job that score at least ``threshold``. Omitting lower scores lets
    prefix filtering on rare terms prune most pairs; a higher threshold prunes more.
    """
    return find_nearest_neighbours(
        _build_article_vectors(Inputs(spark, data_dir), rules), threshold, length
    )


def compute_content_scores(
    corpus: Corpus,
    version: str = "v2",
    length: int = MAX_RECOMMENDATIONS,
    pad_zeros: bool = True,
) -> DataFrame:
    """Compute ranked content-based recommendations for each page in a corpus."""
    if version == "v1":
        vectors = build_page_vectors(weight_by_count(corpus.counts), corpus.pages)
    else:
        vectors = build_tfidf_vectors(corpus)
    return top_k_similar(vectors, length, pad_zeros=pad_zeros)


def build_tfidf_vectors(corpus: Corpus) -> DataFrame:
    """Build a TF-IDF vector with integer term ids for every page, fitting IDF on the same corpus."""
    return build_page_vectors(
        weight_by_idf(corpus.counts, build_indexed_vocabulary(corpus)), corpus.pages
    )


def _build_article_vectors(inputs: Inputs, rules: WhitelistRules) -> DataFrame:
    return build_tfidf_vectors(load_whitelisted_corpus(inputs, rules))
