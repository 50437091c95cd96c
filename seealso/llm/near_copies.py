"""Detect near-duplicate documents with an exact Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from seealso.llm.batches import (
    make_list_array,
    lengths_to_offsets,
    split_batches_by_bytes,
)
from seealso.llm.columns import document_key, text_or_empty, unique_column_name
from seealso.llm.set_join import SetSimilarityJoin
from seealso.llm.shingles import iter_shingle_sets
from seealso.operators.skew import skew_join_with_counts, join_summary
from seealso.sources.scratch import materialize, release

# The prefilter samples this multiple of the fraction of a set that a match may be missing.
_PREFILTER_MARGIN = 1.5
_SLICE_BYTES = 2 * 2**20


def find_near_duplicate_groups(
    docs: DataFrame, threshold_pct: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc`` (a ``document_key``), ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two documents are linked if their shingle sets, stored as 64-bit hashes, have a Jaccard
    similarity of at least ``threshold_pct`` percent. In each connected component, the smallest
    ``doc_id`` is the component id and that document is kept. Long texts are not truncated.

    Null text is treated as empty, and texts without words are never linked. Null ids sort last.
    Duplicate rows get the same result. Other columns are ignored; empty input gives empty output.
    """
    rows, classes, shingle_sets = _deduplicate_shingle_sets(
        docs, threshold_pct, shingle_words
    )
    joined = classes.join(
        SetSimilarityJoin(shingle_sets, threshold_pct).components(), "node", "left"
    )
    clustered = materialize(
        joined.withColumn("component", F.coalesce("component", "node"))
    )
    release(classes, shingle_sets)

    canonical_docs = clustered.groupBy("component").agg(
        F.min("first")["doc"].alias("keeper")
    )
    canonical_by_digest = join_summary(clustered, canonical_docs, "component").select(
        "digest", "count", "keeper"
    )
    members = _join_class_members(rows, materialize(canonical_by_digest))
    empty_docs = rows.where("size = 0").withColumn("keeper", F.col("doc"))
    return members.unionByName(empty_docs).select(
        "doc",
        F.col("size").cast("long").alias("n_shingles"),
        F.col("keeper.id").alias("component_id"),
        (F.col("keeper") == F.col("doc")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold_pct: int = 80, shingle_words: int = 5
) -> DataFrame:
    """Return one row, with all columns, per document kept by ``find_near_duplicate_groups``."""
    join_key = unique_column_name(docs, "doc")
    kept_keys = (
        find_near_duplicate_groups(docs, threshold_pct, shingle_words)
        .where("kept")
        .selectExpr(f"doc {join_key}")
    )
    unique_docs = docs.withColumn(join_key, document_key()).dropDuplicates([join_key])
    return unique_docs.join(kept_keys.distinct(), join_key, "left_semi").drop(join_key)


def find_similar_pairs(
    docs: DataFrame, threshold_pct: int = 80, shingle_words: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest ``doc_id``. The pairs have ``class_x`` and ``class_y``, and
    the mapping has ``doc_id`` and ``class_id``. Documents without words are excluded from both.
    """
    rows, classes, shingle_sets = _deduplicate_shingle_sets(
        docs, threshold_pct, shingle_words
    )
    class_ids = classes.selectExpr("digest", "count", "node", "first.doc.id class_id")
    pairs = SetSimilarityJoin(shingle_sets, threshold_pct).links()
    for side in "xy":
        pairs = pairs.join(
            class_ids.selectExpr(f"node node_{side}", f"class_id {side}"),
            f"node_{side}",
        )
    members = _join_class_members(rows, class_ids.drop("node")).selectExpr(
        "doc.id doc_id", "class_id"
    )
    return (
        pairs.selectExpr("if(y < x, y, x) class_x", "if(y < x, x, y) class_y"),
        members,
    )


def _join_class_members(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Join each row with a non-empty shingle set to its equivalence class on ``digest``."""
    return skew_join_with_counts(
        rows.where("size > 0"), classes, "digest", ["node"]
    ).drop("count")


def _deduplicate_shingle_sets(
    docs: DataFrame, threshold_pct: int, shingle_words: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all rows with their set's ``digest``, one class per digest, and the candidate sets.

    A cheap prefilter prunes most documents with no false negatives. It computes corpus-wide
    document frequencies for the shingles in part of the hash range. A document cannot have a match
    if more of those shingles are unique to it than a match is allowed to be missing.
    """
    if not 0 < threshold_pct <= 100:
        raise ValueError(
            f"percent must be above 0 and at most 100, not {threshold_pct}"
        )
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    sample_fraction = min(1.0, _PREFILTER_MARGIN * (100 - threshold_pct) / 100)
    sampled_sets = _compute_shingle_sets(
        texts,
        "doc struct<id: bigint, text_hash: bigint>",
        shingle_words,
        sample_fraction,
    )
    sampled_sets = materialize(
        sampled_sets.withColumn("node", F.monotonically_increasing_id())
    )

    tokens = sampled_sets.select("node", F.explode("tokens").alias("token"))
    doc_freqs = tokens.groupBy("token").agg(
        F.min("node").alias("node"), F.count("*").alias("held")
    )
    unique_counts = materialize(
        doc_freqs.where("held = 1").groupBy("node").agg(F.count("*").alias("n_own"))
    )
    rows = materialize(sampled_sets.drop("tokens"))
    release(sampled_sets)

    sort_key = F.struct(F.isnull("doc.id").alias("is_nameless"), "doc")
    classes = materialize(
        rows.where("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("count"),
            F.min("node").alias("node"),
            F.min(sort_key).alias("first"),
        )
    )
    is_candidate = f"100 * (size - coalesce(n_own, 0)) >= {threshold_pct}L * size"
    candidates = (
        classes.join(unique_counts, "node", "left")
        .where(is_candidate)
        .select("node", "first.doc")
    )
    candidate_texts = texts.join(candidates, "doc").select("node", "text").distinct()
    shingle_sets = materialize(
        _compute_shingle_sets(candidate_texts, "node bigint", shingle_words, 1.0).drop(
            "digest"
        )
    )
    release(unique_counts)
    return rows, classes, shingle_sets


def _compute_shingle_sets(
    texts: DataFrame, key_schema: str, shingle_words: int, sample_fraction: float
) -> DataFrame:
    """Compute each shingle set's ``size``, ``digest`` and sampled ``tokens``.

    ``tokens`` holds only the hashes in the lowest ``sample_fraction`` of the hash range.
    """
    max_hash = max(-(2**63), int(sample_fraction * 2**64) - 2**63 - 1)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
            samples = [
                tokens[: tokens.searchsorted(max_hash, "right")]
                for tokens in shingle_sets
            ]
            yield pa.record_batch(
                {
                    batch.column_names[0]: batch[0],
                    "size": pa.array(map(len, shingle_sets), pa.int32()),
                    "digest": pa.array(
                        xxh3_128_digest(tokens.tobytes()) for tokens in shingle_sets
                    ),
                    "tokens": make_list_array(
                        lengths_to_offsets([*map(len, samples)]),
                        np.concatenate(samples),
                    ),
                }
            )

    return texts.mapInArrow(
        shingle_batches, f"{key_schema}, size int, digest binary, tokens array<bigint>"
    )
