"""Pack tokenized documents into training sequences with three-dimensional best-fit bin packing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.llm.batches import (
    lengths_to_offsets,
    broadcast_per_worker,
    concat_ranges,
    split_batches_by_bytes,
)
from seealso.llm.columns import text_or_empty
from seealso.llm.encoding import cached_encoder
from seealso.llm.word_cache import SLICE_BYTES
from seealso.operators.skew import get_parallelism
from seealso.sources.scratch import materialize

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the weight of each dimension in the best-fit score.

    A piece attends only to itself, so its attention cost is its length squared. The default
    attention limit is the cost of a single piece that fills the sequence.
    """

    tokens: int = 2048
    documents: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], float
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``max_tokens``.

    Each output row has ``doc_id``, a zero-based ``piece`` index, the ``start`` and ``length`` of
    its tokens in the document, and the token ``ids`` encoded as little-endian uint32.

    Null or empty text produces one piece containing only ``end_id``. Null document IDs are
    preserved, and duplicate rows each produce their own pieces. Other columns are dropped.
    Empty input produces empty output.
    """
    get_encoder = broadcast_per_worker(
        docs.sparkSession, Path(tokenizer_path).read_text("utf-8"), cached_encoder
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            encoded = get_encoder().apply(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
                "<u4"
            )
            n_tokens = np.diff(offsets) + 1
            n_pieces = -(-n_tokens // max_tokens)
            row_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            lengths = np.minimum(n_tokens[row_idx] - piece_idx * max_tokens, max_tokens)
            byte_offsets = pa.array(
                lengths_to_offsets(lengths * ids.itemsize), pa.int32()
            )
            buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(tokenize_batches, PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 8192,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Rows are hash-partitioned into shards of about ``shard_pieces`` rows. This bounds task runtime
    and memory regardless of skew, at the cost of one partially filled sequence per shard. Each
    shard uses best-fit decreasing: among the sequences with room in every dimension, a piece goes
    to the one left with the smallest weighted norm of unused capacity. Ties go to the sequence
    opened first.

    A null length is treated as 0, and a piece that exceeds a limit gets its own sequence.
    Duplicate rows are packed individually. Other columns pass through unless an output column
    has the same name. Empty input produces empty output.
    """
    indexed = materialize(
        pieces.withColumns(
            {
                "sequence_id": F.monotonically_increasing_id(),
                "offset": F.lit(0).cast("long"),
            }
        )
    )
    n_shards = max(1, -(-indexed.count() // shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("offset", "ascending")])
        sequence_idx, offset = _pack_best_fit(
            shard["length"].fill_null(0).to_numpy(), capacity
        )
        sequence_id = sequence_idx * n_shards + shard["sequence_id"].to_numpy()
        for name, values in (("sequence_id", sequence_id), ("offset", offset)):
            shard = shard.set_column(
                shard.column_names.index(name), name, pa.array(values)
            )
        return shard

    # Until packing overwrites them, sequence_id holds the shard ID and offset the sort tiebreaker.
    shard_id = hash_bucket(n_shards, "sequence_id")
    sharded = indexed.withColumns(
        {"sequence_id": shard_id, "offset": F.col("sequence_id")}
    )
    partitioned = sharded.repartitionById(
        min(n_shards, get_parallelism(indexed)), F.col("sequence_id")
    )
    return partitioned.groupBy("sequence_id").applyInArrow(pack_shard, indexed.schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per ``sequence_id``: concatenated ``ids`` and ordered ``pieces``."""
    piece_struct = F.struct("offset", "length", "doc_id", "piece", "ids")
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece_struct)).alias("parts")
    )
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return the sequence index and offset of each."""
    limits = capacity.limits
    scale = np.array(capacity.weights) / limits**2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1
    )
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    n_closed = n_opened = 0
    for i, demand in enumerate(demands):
        residual = remaining[:, n_closed:n_opened] - demand[:, None]
        feasible = np.flatnonzero(residual.min(axis=0) >= 0)
        if len(feasible):
            best_idx = (
                n_closed + feasible[np.argmin(scale @ residual[:, feasible] ** 2)]
            )
        else:
            best_idx, n_opened = n_opened, n_opened + 1
        sequences[i], offsets[i] = best_idx, limits[0] - remaining[0, best_idx]
        remaining[:, best_idx] -= demand
        while n_closed < n_opened and (remaining[:, n_closed] < demands[-1]).any():
            n_closed += 1
    return sequences, offsets
