"""Exact substring deduplication using suffix arrays.

A suffix array of the whole corpus does not fit on one machine, but only identical windows need to
be colocated. They share a minimizer, so the corpus is sharded by minimizer and each shard is
sorted independently:

1. Discard segments whose minimizer occurs once in the corpus, since they cannot repeat. This step
   shuffles keys, not text.
2. Extract the passages covered by the remaining segments. Deduplicate the passages and then their
   segments, keeping the first occurrence.
3. Re-segment hot keys, such as those in boilerplate, using longer n-grams.
4. Use each shard's suffix array to find the first occurrence of each window.
5. Mark all other windows in the passages from step 2 as duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.llm.batches import (
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_bytes,
)
from seealso.llm.columns import (
    evaluate_once,
    document_key,
    text_or_empty,
    join_document_results,
)
from seealso.llm.minimizers import compute_minimizer_segments
from seealso.llm.suffix_array import group_equal_windows
from seealso.operators.skew import (
    HotSplit,
    skew_join_with_counts,
    split_hot_keys,
    repartition_by_keys,
)
from seealso.sources.scratch import materialize, release

SEGMENTS_PER_SHARD = 4096
MAX_SEGMENTS_PER_KEY = 1024

_SLICE_BYTES = 2**20
_WINDOWS = "doc struct<id: bigint, text_hash: bigint>, start int, n_windows int"


def remove_repeated_spans(docs: DataFrame, window: int = 100) -> DataFrame:
    """Add the removed byte ``spans`` (``start``, ``end``) and remaining ``kept_bytes`` of each text.

    A byte is removed if it lies in a window of ``window`` UTF-8 bytes that also occurs earlier,
    either in the same text or in one with a smaller ``doc_id``. Windows are compared on the
    original input and never cross document boundaries. The output is binary because a span may
    end inside a multibyte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Null IDs sort
    first, and different texts with the same ID are ordered by hash. Rows with the same ID and text
    count as one document and get the same result. Other columns pass through unless an output
    column has the same name. Very long texts are searched in full. Empty input produces empty
    output.
    """
    if window < 2:
        raise ValueError(f"a window must have at least 2 bytes, not {window}")
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(document_key(), F.lit(0), text_bytes).toDF(
        "doc", "start", "bytes"
    )
    gram_size = max(1, window // 3)

    candidates = _find_repeated_key_runs(_split_into_segments(texts, window, gram_size))
    passages = materialize(
        _keep_first_occurrence(_extract_run_bytes(texts, candidates, window), "bytes")
    )
    materialized_dfs, segments = zip(
        *_iter_unskewed_segments(passages, window, gram_size)
    )
    first_occurrences = _find_first_occurrence_windows(
        reduce(DataFrame.unionByName, segments), window
    )
    edges = materialize(_compute_span_boundaries(candidates, first_occurrences, window))
    release(candidates, passages, *materialized_dfs)

    def deduplicate_text(result: Column) -> Column:
        return evaluate_once(
            text_bytes,
            lambda data: _remove_spans(data, F.coalesce(result["edges"], F.array())),
        )

    return join_document_results(docs, edges, deduplicate_text)


def _split_into_segments(
    df: DataFrame, window: int, gram_size: int, with_bytes: bool = False
) -> DataFrame:
    """Split ``bytes``, located at offset ``start`` in ``doc``, into minimizer segments."""
    # Longer n-grams produce more segments per byte, so use smaller slices.
    slice_bytes = _SLICE_BYTES * (window - gram_size + 1) // window + 1

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "bytes", slice_bytes):
            data, offsets = flatten_strings(batch["bytes"])
            segments = compute_minimizer_segments(data, offsets, window, gram_size)
            columns = {
                "doc": batch["doc"].take(segments.row),
                "start": (
                    batch["start"].to_numpy()[segments.row] + segments.start
                ).astype(np.int32),
                "n_windows": segments.n_windows.astype(np.int32),
                "key": segments.key,
            }
            if with_bytes:
                lengths = segments.n_windows + window - 1
                segment_bytes = data[
                    concat_ranges(offsets[segments.row] + segments.start, lengths)
                ]
                buffers = [
                    None,
                    *map(
                        pa.py_buffer,
                        (lengths_to_offsets(lengths).astype(np.int32), segment_bytes),
                    ),
                ]
                columns["bytes"] = pa.Array.from_buffers(
                    pa.binary(), len(lengths), buffers
                )
            yield pa.record_batch(columns)

    schema = f"{_WINDOWS}, key bigint" + ", bytes binary" * with_bytes
    return df.select("doc", "start", "bytes").mapInArrow(segment_batches, schema)


def _find_repeated_key_runs(segments: DataFrame) -> DataFrame:
    """Return the ``runs`` of windows per ``doc`` in segments whose key occurs more than once."""
    segments = materialize(segments)
    repeated_keys = materialize(segments.groupBy("key").count().where("count > 1"))
    span = F.struct("start", (F.col("start") + F.col("n_windows")).alias("end"))
    by_doc = skew_join_with_counts(
        segments, repeated_keys, "key", ["doc", "start"], "left_semi"
    ).groupBy("doc")
    runs = F.zip_with(
        F.sort_array(F.array_except("spans.start", "spans.end")),
        F.sort_array(F.array_except("spans.end", "spans.start")),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("n_windows")
        ),
    )
    spans = by_doc.agg(F.collect_set(span).alias("spans"))
    candidates = materialize(spans.select("doc", runs.alias("runs")))
    release(segments, repeated_keys)
    return candidates


def _extract_run_bytes(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return one row per run with its ``bytes``, shuffling each text once rather than per run."""

    def add_bytes(data: Column, run: Column) -> Column:
        return run.withField(
            "bytes", data.substr(run["start"] + 1, run["n_windows"] + window - 1)
        )

    passages = evaluate_once(
        F.col("bytes"),
        lambda data: F.transform("runs", lambda run: add_bytes(data, run)),
    )
    return texts.join(candidates, "doc").select("doc", F.inline(passages))


def _keep_first_occurrence(df: DataFrame, *columns: str) -> DataFrame:
    first = F.min(F.struct("doc", "start")).alias("first")
    return df.groupBy(*columns).agg(first).select(*columns, "first.*")


def _iter_unskewed_segments(
    passages: DataFrame, window: int, gram_size: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """For each n-gram size, yield the materialized distinct segments and the subset without hot keys.

    Segments with hot keys are re-segmented using a longer n-gram. Identical windows share a key
    at every size, so they stay colocated. The loop ends at the latest when the n-gram spans the
    whole window, since each key then has a single segment.
    """
    while passages is not None:
        segments = _split_into_segments(passages, window, gram_size, with_bytes=True)
        distinct_segments = materialize(
            _keep_first_occurrence(segments, "key", "bytes")
        )
        split = HotSplit(distinct_segments, None)
        if gram_size < window:
            split = split_hot_keys(distinct_segments, ["key"], MAX_SEGMENTS_PER_KEY)
        yield distinct_segments, split.ordinary
        passages = split.hot
        gram_size = window - (window - gram_size) // 4


def _find_first_occurrence_windows(segments: DataFrame, window: int) -> DataFrame:
    """Return the runs of windows that do not duplicate an earlier window."""

    def search_shard(shard: pa.Table) -> pa.Table:
        docs = shard["doc"].combine_chunks()
        starts = shard["start"].to_numpy()
        data, offsets = flatten_strings(shard["bytes"].combine_chunks())
        windows, group_starts = group_equal_windows(data, offsets, window)

        ids = pc.fill_null(docs.field("id"), np.iinfo(np.int64).min)
        doc_keys = np.stack(
            [ids.to_numpy(), docs.field("text_hash").to_numpy()], axis=1
        )
        doc_ranks = np.unique(doc_keys, axis=0, return_inverse=True)[1]
        shifts = starts - offsets[:-1]
        positions = (
            np.repeat((doc_ranks << 32) + shifts, np.diff(offsets))[windows] + windows
        )
        min_positions = np.repeat(
            np.minimum.reduceat(positions, group_starts),
            np.diff(group_starts, append=len(positions)),
        )

        is_first = np.zeros(len(data), bool)
        is_first[windows[positions == min_positions]] = True
        run_starts, run_ends = (
            np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
        )
        row_idx = offsets.searchsorted(run_starts, "right") - 1
        return pa.table(
            {
                "doc": docs.take(row_idx),
                "start": (run_starts + shifts[row_idx]).astype(np.int32),
                "n_windows": (run_ends - run_starts).astype(np.int32),
            }
        )

    n_shards = segments.count() // SEGMENTS_PER_SHARD + 1
    sharded = segments.select(
        hash_bucket(n_shards, "key").alias("shard"), "doc", "start", "bytes"
    )
    return (
        repartition_by_keys(sharded, "shard")
        .groupBy("shard")
        .applyInArrow(search_shard, _WINDOWS)
    )


def _compute_span_boundaries(
    candidates: DataFrame, first_occurrences: DataFrame, window: int
) -> DataFrame:
    """Return sorted ``edges`` per ``doc``: the alternating start and end offsets of removed spans."""

    def to_deltas(runs: DataFrame, sign: int) -> DataFrame:
        stack_expr = (
            f"stack(2, start, {sign}, start + n_windows, {-sign}) AS (edge, step)"
        )
        return runs.selectExpr("doc", stack_expr)

    deltas = to_deltas(candidates.select("doc", F.inline("runs")), 1).union(
        to_deltas(first_occurrences, -1)
    )
    net_deltas = (
        deltas.groupBy("doc", "edge").sum("step").where(F.col("sum(step)") != 0)
    )
    window_edges = net_deltas.groupBy("doc").agg(F.collect_list("edge").alias("at"))

    def merge_overlapping_spans(edges: Column) -> Column:
        def is_adjacent_to_gap(edge: Column, i: Column) -> Column:
            gap_before = edge - F.get(edges, i - 1)
            gap_after = F.get(edges, i + 1) - edge
            gap = F.when(i % 2 == 0, gap_before).otherwise(gap_after)
            return F.coalesce(gap > 0, F.lit(True))

        return F.filter(edges, is_adjacent_to_gap)

    byte_edges = F.transform(
        F.sort_array("at"), lambda edge, i: edge + i % 2 * (window - 1)
    )
    return window_edges.select(
        "doc", evaluate_once(byte_edges, merge_overlapping_spans).alias("edges")
    )


def _remove_spans(data: Column, edges: Column) -> Column:
    kept_spans = evaluate_once(
        F.concat(F.array(F.lit(0)), edges, F.array(F.octet_length(data))),
        _boundaries_to_spans,
    )
    # Casts between binary and string do not validate UTF-8, so array_join preserves the raw bytes.
    kept_chunks = F.transform(
        kept_spans,
        lambda span: data.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    kept_bytes = F.array_join(kept_chunks.cast("array<string>"), "").cast("binary")
    return F.struct(
        _boundaries_to_spans(edges).alias("spans"), kept_bytes.alias("kept_bytes")
    )


def _boundaries_to_spans(edges: Column) -> Column:
    return F.zip_with(
        F.filter(edges, lambda _, i: i % 2 == 0),
        F.filter(edges, lambda _, i: i % 2 == 1),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
