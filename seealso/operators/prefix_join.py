"""Cosine similarity self-join that uses prefix filtering to avoid comparing all pairs.

Each page's terms are sorted by ascending document frequency. A term's *suffix norm* (the ``tail``
column) is the L2 norm of the page's unit vector from that term onwards. By the Cauchy-Schwarz
inequality, those terms contribute at most the product of two pages' suffix norms to their cosine.
Pages therefore only need to be joined on terms where that product is large, which are their rare
ones; common terms generate no candidates but still count when candidates are scored. This is
prefix filtering with L2 bounds (Anastasiu and Karypis, "L2AP", ICDE 2014).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seealso.operators.baskets import symmetrize_pairs
from seealso.operators.catalog import drop_self_pairs
from seealso.operators.ranking import top_per_page
from seealso.operators.similarity import cosines_from
from seealso.operators.skew import join_summary, salted_join, repartition_by_keys
from seealso.operators.vectors import (
    cosine_similarity,
    drop_identical_pairs,
    find_duplicate_pages,
    expand_lists_to_duplicates,
    select_canonical_vectors,
    round_similarities,
)
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize

# Fraction of the threshold that a pair's dot product over indexed terms must reach to be scored.
EVIDENCE_SHARE = 0.25
# A page with more index matches than this is hot and is scored by block multiplication instead.
# Every match is shuffled, so this keeps the shuffle size linear in the number of pages.
CROWDED_MEETINGS = 500

_ROUNDING_MARGIN = 0.005 + 1e-6
_ASCENDING = (
    "least(page_id_x, page_id_y) page_id_x",
    "greatest(page_id_x, page_id_y) page_id_y",
)


@dataclass(frozen=True)
class _DeduplicatedVectors:
    """The canonical pages' ``vectors``, and ``copies`` mapping each page to its canonical page."""

    vectors: DataFrame
    copies: DataFrame


def find_similar_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs ``page_id_x < page_id_y`` whose rounded cosine is at least ``threshold``."""
    deduped = _deduplicate_vectors(vectors)
    return _expand_duplicate_pairs(
        _find_similar_canonical_pairs(vectors, deduped, threshold), deduped.copies
    )


def find_nearest_neighbours(
    vectors: DataFrame, threshold: float, length: int
) -> DataFrame:
    """Return each page's exact top neighbours at or above ``threshold``, excluding duplicates."""
    deduped = _deduplicate_vectors(vectors)
    pairs = drop_identical_pairs(
        _find_similar_canonical_pairs(vectors, deduped, threshold)
    )
    top_neighbours = top_per_page(
        symmetrize_pairs(pairs, PAIR_COLUMNS, PAIR_COLUMNS), length
    )
    return expand_lists_to_duplicates(top_neighbours, deduped.copies, length).drop(
        "rank"
    )


def find_duplicate_edges(vectors: DataFrame) -> DataFrame:
    """Return enough edges with a score of 1.00 to connect each page to all of its duplicates.

    The pages indexed under a term are first compared with one anchor page for that term. The
    anchor's duplicates are connected through it and need no pairwise comparison, so even a very
    large group of near-duplicates costs about one comparison per page.
    """
    prefix_threshold = 1 - _ROUNDING_MARGIN
    deduped = _deduplicate_vectors(vectors)

    def verify_duplicates(pairs: DataFrame) -> DataFrame:
        candidates = drop_self_pairs(pairs).distinct()
        return (
            _score_candidates(candidates, vectors)
            .where("score >= 1")
            .select(*PAIR_COLUMNS)
        )

    index = _build_prefix_index(deduped.vectors, prefix_threshold)
    anchors = (
        index.where(_is_probe_entry(prefix_threshold))
        .groupBy("term")
        .agg(F.min_by("page_id", F.xxhash64("page_id")).alias("anchor"))
    )
    index = materialize(join_summary(index, anchors, "term"))
    anchor_edges = verify_duplicates(
        index.select("anchor", "page_id").toDF(*PAIR_COLUMNS)
    )
    unmatched = index.where("page_id != anchor").join(
        anchor_edges.toDF("anchor", "page_id"), ["anchor", "page_id"], "left_anti"
    )
    remaining_edges = verify_duplicates(
        _probe_index(unmatched, index, prefix_threshold).selectExpr(*_ASCENDING)
    )
    exact_edges = drop_self_pairs(
        deduped.copies.select("original", "page_id").toDF(*PAIR_COLUMNS)
    )
    return anchor_edges.unionByName(remaining_edges).unionByName(exact_edges)


def _find_similar_canonical_pairs(
    vectors: DataFrame, deduped: _DeduplicatedVectors, threshold: float
) -> DataFrame:
    """Return the pairs of canonical pages that score at least ``threshold``, lower id first.

    A page with few rare terms, such as one of thousands of near-duplicates, would match the same
    pages again on every term. These *hot* pages are instead scored by block matrix multiplication
    against the pages they would have matched in the index.
    """
    min_partial_score, prefix_threshold = _split_threshold(threshold)
    index = _build_prefix_index(deduped.vectors, prefix_threshold)
    hot_pages = _find_hot_pages(index, prefix_threshold)

    regular_index = index.join(hot_pages, "page_id", "left_anti")
    candidates = (
        _probe_index(
            regular_index.where(_is_probe_entry(prefix_threshold)),
            regular_index,
            prefix_threshold,
        )
        .where("tail_x > tail_y OR (tail_x = tail_y AND page_id_x < page_id_y)")
        .selectExpr(*_ASCENDING, "weight_x * weight_y product")
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("product").alias("evidence"))
        .where(F.col("evidence") >= min_partial_score)
    )
    if hot_pages.isEmpty():
        return _score_candidates(candidates, vectors).where(F.col("score") >= threshold)
    hot_vectors, regular_vectors = _split_vectors(vectors, hot_pages)
    hot_pairs = _score_hot_pages(
        hot_pages, index, hot_vectors, regular_vectors, threshold
    )
    return (
        _score_candidates(candidates, regular_vectors)
        .unionByName(hot_pairs)
        .where(F.col("score") >= threshold)
    )


def _split_threshold(threshold: float) -> tuple[float, float]:
    """Return the minimum partial score on indexed terms and the most that other terms can add."""
    if not 0.01 <= threshold <= 1:
        raise ValueError(f"the threshold must lie between 0.01 and 1, not {threshold}")
    min_cosine = threshold - _ROUNDING_MARGIN
    return min_cosine * EVIDENCE_SHARE, min_cosine * (1 - EVIDENCE_SHARE)


def _deduplicate_vectors(vectors: DataFrame) -> _DeduplicatedVectors:
    duplicates = find_duplicate_pages(vectors)
    return _DeduplicatedVectors(
        select_canonical_vectors(vectors, duplicates), duplicates
    )


def _build_prefix_index(vectors: DataFrame, prefix_threshold: float) -> DataFrame:
    """Index shared terms with ``tail >= prefix_threshold``, along with their normalized weight."""
    entries = repartition_by_keys(vectors, "page_id").select(
        "page_id", "norm", F.inline(F.arrays_zip("terms", "values", "doc_freqs"))
    )
    entries = entries.selectExpr(
        "page_id", "terms term", "doc_freqs", "values / norm weight"
    )
    suffix_window = Window.partitionBy("page_id").orderBy(
        F.desc("doc_freqs"), F.desc("term")
    )
    suffix_norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(suffix_window))
    entries = entries.withColumn("tail", suffix_norm).withColumnRenamed(
        "doc_freqs", "doc_freq"
    )
    return materialize(
        entries.where((F.col("doc_freq") > 1) & (F.col("tail") >= prefix_threshold))
    )


def _is_probe_entry(prefix_threshold: float) -> Column:
    """Check whether a suffix norm can be the larger of two whose product meets the threshold."""
    return F.col("tail") >= math.sqrt(prefix_threshold)


def _find_hot_pages(index: DataFrame, prefix_threshold: float) -> DataFrame:
    """Return the pages that would have more than ``CROWDED_MEETINGS`` index matches."""
    pages_per_term = index.groupBy("term").count()
    probes = join_summary(
        index.where(_is_probe_entry(prefix_threshold)), pages_per_term, "term"
    )
    match_counts = probes.groupBy("page_id").sum("count")
    return materialize(
        match_counts.where(F.col("sum(count)") > CROWDED_MEETINGS).select("page_id")
    )


def _split_vectors(
    vectors: DataFrame, hot_pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split vectors into hot and regular pages, so that each step shuffles only what it needs.

    Terms that occur in only one page are dropped; they contribute only to its norm.
    """
    shared_term_exprs = (
        f"filter({name}, (x, i) -> doc_freqs[i] > 1) {name}"
        for name in ("terms", "values")
    )
    hot_flags = hot_pages.withColumn("is_crowded", F.lit(True))
    flagged = vectors.selectExpr("page_id", *shared_term_exprs, "norm").join(
        hot_flags, "page_id", "left"
    )
    flagged = materialize(flagged)
    return flagged.where("is_crowded"), flagged.where("is_crowded IS NULL")


def _score_hot_pages(
    hot_pages: DataFrame,
    index: DataFrame,
    hot_vectors: DataFrame,
    others: DataFrame,
    threshold: float,
) -> DataFrame:
    """Score pairs with a hot page; ``hot_vectors`` and ``others`` come from ``_split_vectors``."""
    hot_page_terms = (
        index.join(hot_pages, "page_id", "left_semi").select("term").distinct()
    )
    regular_index = index.join(hot_pages, "page_id", "left_anti")
    matched_pages = (
        join_summary(regular_index, hot_page_terms, "term", "left_semi")
        .select("page_id")
        .distinct()
    )
    others = materialize(others.join(matched_pages, "page_id", "left_semi"))
    similarities = cosines_from(hot_vectors, others, threshold - _ROUNDING_MARGIN)
    return round_similarities(similarities.selectExpr(*_ASCENDING, "cosine"))


def _alias_index_side(index: DataFrame, end: str) -> DataFrame:
    aliased_columns = (f"{name} {name}_{end}" for name in ("page_id", "weight", "tail"))
    return index.selectExpr("term", "doc_freq", *aliased_columns)


def _probe_index(
    probes: DataFrame, index: DataFrame, prefix_threshold: float
) -> DataFrame:
    """Join probes to the index on terms where the suffix norms' product meets the threshold."""
    joined = salted_join(
        _alias_index_side(probes, "x"),
        _alias_index_side(index, "y"),
        "term",
        "doc_freq",
        "page_id_y",
    )
    return joined.where(F.col("tail_x") * F.col("tail_y") >= prefix_threshold)


def _score_candidates(candidates: DataFrame, vectors: DataFrame) -> DataFrame:
    return round_similarities(
        materialize(cosine_similarity(candidates.select(*PAIR_COLUMNS), vectors))
    )


def _expand_duplicate_pairs(
    canonical_pairs: DataFrame, duplicates: DataFrame
) -> DataFrame:
    """Expand canonical pairs to all their duplicates, including pairs within a duplicate group."""
    self_pairs = duplicates.where("page_id = original AND copies > 1").selectExpr(
        "original page_id_x", "original page_id_y", "1D cosine", "1D score"
    )
    pairs = canonical_pairs.unionByName(self_pairs).toDF(
        "original_x", "original", "cosine", "score"
    )
    group_sizes = duplicates.where("page_id = original").select("original", "copies")
    sources = repartition_by_keys(duplicates, "page_id").selectExpr(
        "original original_x", "page_id page_id_x"
    )
    left_expanded = sources.join(pairs.join(group_sizes, "original"), "original_x")
    targets = duplicates.withColumnRenamed("page_id", "page_id_y")
    return (
        salted_join(left_expanded, targets, "original", "copies", "page_id_y")
        .where("original_x != original OR page_id_x < page_id_y")
        .selectExpr(*_ASCENDING, "cosine", "score")
    )
