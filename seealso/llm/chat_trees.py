"""Format chats as prefix trees so that turns shared between conversations are trained on once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seealso.llm import chat_template
from seealso.llm.batches import broadcast_per_worker
from seealso.llm.columns import text_or_empty
from seealso.llm.encoding import cached_encoder, load_tokenizer
from seealso.llm.word_cache import WordCache

TREE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start: int, end: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: bigint, last_turn: int>>
"""
DECODED_CONVERSATION_SCHEMA = """
    conv_id bigint, formatted string, turns array<struct<role: string, text: string>>,
    loss_text string
"""
LOSS_ROLE = "assistant"

_ROWS_PER_BATCH = 256


class _TokenizedTurn(NamedTuple):
    """Token ids of a formatted turn, and the slice of them that contributes to the loss."""

    ids: np.ndarray
    learned: slice


def build_prefix_trees(
    turns: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 16_384,
    max_conversations: int = 1_024,
) -> DataFrame:
    """Merge rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one row per prefix tree.

    Conversations with a common prefix share those turns. Each tree has ``token_ids`` in depth-first
    order, ``position_ids`` relative to each token's own conversation, and a ``loss_mask`` covering
    assistant text. Each entry in ``turns`` attends causally to itself and fully to its
    ``ancestors`` intervals. ``conversations`` records the last turn of each conversation.

    Conversations that may share a prefix are range-partitioned and sorted by their turn hashes, so
    a frequent prefix is spread across tasks. A tree ends at a partition boundary or when it is
    full, and the next tree repeats the prefix. A conversation is never split, regardless of length.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by
    role and text. Duplicate rows become repeated turns, and all rows with a null id form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer = chat_template.load_chat_tokenizer(tokenizer_path)
    turn_start_ids, turn_end_ids, newline_ids = (
        np.array(tokenizer.encode(part, add_special_tokens=False).ids, np.int32)
        for part in (chat_template.TURN_START, f"{chat_template.TURN_END}\n", "\n")
    )
    get_encoder = broadcast_per_worker(
        turns.sparkSession, tokenizer.to_str(), cached_encoder
    )
    schema = to_arrow_schema(StructType.fromDDL(TREE_SCHEMA))

    def tokenize_batch(
        batch: pa.RecordBatch, cache: WordCache
    ) -> Iterator[tuple[int, list[_TokenizedTurn]]]:
        roles, texts = batch["turns"].flatten().flatten()
        tokenized_turns = []
        for role, role_ids, text_ids in zip(
            roles, cache.apply(roles), cache.apply(texts)
        ):
            ids = np.concatenate(
                [
                    turn_start_ids,
                    role_ids.values,
                    newline_ids,
                    text_ids.values,
                    turn_end_ids,
                ]
            )
            end = len(ids) - len(turn_end_ids)
            n_loss_tokens = len(text_ids) if role.as_py() == LOSS_ROLE else 0
            tokenized_turns.append(_TokenizedTurn(ids, slice(end - n_loss_tokens, end)))
        end_offsets = np.cumsum(batch["turns"].value_lengths()).tolist()
        for conv_id, start, end in zip(
            batch["conv_id"].to_pylist(), [0, *end_offsets], end_offsets
        ):
            yield conv_id, tokenized_turns[start:end]

    def build_partition_trees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        conversations = (
            conversation
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
            for conversation in tokenize_batch(
                batch.slice(offset, _ROWS_PER_BATCH), get_encoder()
            )
        )
        for rows in batched(
            _merge_into_trees(conversations, max_tokens, max_conversations),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return _sort_conversations(turns).mapInArrow(build_partition_trees, TREE_SCHEMA)


def decode_conversations(trees: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation as the model sees it, from its tree's tokens, mask and intervals.

    Returns ``conv_id``, the ``formatted`` string, the ``turns`` parsed from it, and the
    ``loss_text`` selected by the loss mask. With a byte-level tokenizer, the round trip is exact.
    """
    tokenizer_json = chat_template.load_chat_tokenizer(tokenizer_path).to_str()
    get_tokenizer = broadcast_per_worker(
        trees.sparkSession, tokenizer_json, load_tokenizer
    )
    schema = to_arrow_schema(StructType.fromDDL(DECODED_CONVERSATION_SCHEMA))

    def decode_tree(tree: pa.StructScalar) -> Iterator[dict]:
        ids, mask = (
            np.asarray(tree[name].values) for name in ("token_ids", "loss_mask")
        )
        for conversation in tree["conversations"].as_py():
            last_turn = tree["turns"][conversation["last_turn"]].as_py()
            spans = [*last_turn["ancestors"], last_turn]
            indices = np.concatenate(
                [np.arange(span["start"], span["end"]) for span in spans]
            )
            formatted, loss_text = get_tokenizer().decode_batch(
                [ids[indices].tolist(), ids[indices[mask[indices]]].tolist()],
                skip_special_tokens=False,
            )
            yield {
                "conv_id": conversation["conv_id"],
                "formatted": formatted,
                "turns": chat_template.parse_turns(formatted),
                "loss_text": chat_template.unescape(loss_text),
            }

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree_rows = (tree for batch in batches for tree in batch.to_struct_array())
        decoded = (
            conversation for tree in tree_rows for conversation in decode_tree(tree)
        )
        for rows in batched(decoded, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return trees.drop("position_ids").mapInArrow(
        decode_partition, DECODED_CONVERSATION_SCHEMA
    )


def _sort_conversations(turns: DataFrame) -> DataFrame:
    """Return one row per conversation with escaped ``turns``, keeping shared prefixes adjacent.

    A conversation whose first turn is globally unique cannot share a prefix. It skips the range
    repartition, so its text is shuffled only once.
    """
    conversations = _collect_conversations(turns)
    sort_keys = ("path", "conv_id")
    has_unique_prefix = F.array_contains("unrepeated", F.col("path")[0])
    sorted_df = (
        conversations.where(~has_unique_prefix)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    escaped = F.transform(
        "turns",
        lambda turn: F.struct(
            chat_template.escape_role(turn["role"]).alias("role"),
            chat_template.escape_text(turn["text"]).alias("text"),
        ),
    )
    return (
        conversations.where(has_unique_prefix)
        .union(sorted_df)
        .select("conv_id", escaped.alias("turns"))
    )


def _collect_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate per conversation: ``turns``, their hashes as ``path``, and ``unrepeated`` hashes."""

    def hash_turn(turn_struct: Column) -> Column:
        return F.xxhash64(turn_struct["role"], turn_struct["text"])

    turn = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turn_rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    hash_counts = turn_rows.groupBy(hash_turn(F.col("turn")).alias("digest")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("held")
    )
    combined = turn_rows.unionByName(
        hash_counts.where("held = 1").drop("held"), allowMissingColumns=True
    )
    conversations = combined.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("turn")).alias("turns"),
        F.collect_list("digest").alias("unrepeated"),
    )
    return conversations.withColumn("path", F.transform("turns", hash_turn))


def _merge_into_trees(
    conversations: Iterable[tuple[int, list[_TokenizedTurn]]],
    max_tokens: int,
    max_conversations: int,
) -> Iterator[dict]:
    """Merge sorted conversations into trees; no branch is revisited, so the order is depth-first."""
    tree = _PrefixTree()
    for conv_id, turns in conversations:
        n_shared = tree.shared_turns(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[n_shared:])
        exceeds_max_tokens = n_new_tokens and tree.n_tokens + n_new_tokens > max_tokens
        if tree.conversations and (
            not n_shared
            or exceeds_max_tokens
            or len(tree.conversations) == max_conversations
        ):
            yield tree.row()
            tree, n_shared = _PrefixTree(), 0
        tree.add(conv_id, turns, n_shared)
    if tree.conversations:
        yield tree.row()


class _PrefixTree:
    def __init__(self) -> None:
        self.n_tokens = 0
        self.conversations: list[tuple[int, int]] = []
        self._turns: list[_TokenizedTurn] = []
        self._places: list[tuple[int, int, list[tuple[int, int]]]] = []
        self._branch: list[int] = []

    def shared_turns(self, turns: list[_TokenizedTurn]) -> int:
        """Count the leading turns that a conversation shares with the current branch."""
        pairs = zip(self._branch, turns)
        matches = (np.array_equal(self._turns[i].ids, turn.ids) for i, turn in pairs)
        return sum(takewhile(bool, matches))

    def add(self, conv_id: int, turns: list[_TokenizedTurn], n_shared: int) -> None:
        del self._branch[n_shared:]
        for turn in turns[n_shared:]:
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.ids)
            self._places.append((start, self.n_tokens, self._branch_intervals()))
            self._branch.append(len(self._turns))
            self._turns.append(turn)
        self.conversations.append((conv_id, self._branch[-1]))

    def row(self) -> dict:
        positions = np.arange(self.n_tokens, dtype=np.int32)
        mask = np.zeros(self.n_tokens, bool)
        for turn, (start, end, ancestors) in zip(self._turns, self._places):
            positions[start:end] += (
                sum(span_end - span_start for span_start, span_end in ancestors) - start
            )
            mask[start:end][turn.learned] = True
        return {
            "token_ids": np.concatenate([turn.ids for turn in self._turns]),
            "position_ids": positions,
            "loss_mask": mask,
            "turns": self._places,
            "conversations": self.conversations,
        }

    def _branch_intervals(self) -> list[tuple[int, int]]:
        """Return the token intervals of the current branch, merging adjacent turns."""
        if not self._branch:
            return []
        start, end, ancestors = self._places[self._branch[-1]]
        if ancestors and ancestors[-1][1] == start:
            return [*ancestors[:-1], (ancestors[-1][0], end)]
        return [*ancestors, (start, end)]
