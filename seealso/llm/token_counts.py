"""Count the tokens produced by a unigram tokenizer without materializing them."""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seealso.llm.batches import (
    lengths_to_offsets,
    broadcast_per_worker,
    split_batches_by_bytes,
)
from seealso.llm.columns import text_or_empty
from seealso.llm.word_cache import SLICE_BYTES, WordCache

# SentencePiece encodes spaces as SPACE_MARKER and scores unknown characters UNKNOWN_PENALTY below
# the lowest-scoring piece.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

_WORD_DELIMITERS = " \n.,"


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the highest-scoring segmentation of ``text``.

    The vocabulary, scores and normalisation come from a SentencePiece model file, interpreted as a
    unigram model. As in SentencePiece, ties go to the path with the longest final piece. With byte
    fallback, an unknown character counts as one token per UTF-8 byte; otherwise consecutive unknown
    characters count as one token. Scores accumulate in double precision to avoid drift on long
    texts.

    Null and empty texts have 0 tokens. Rows are processed independently without a shuffle, so
    duplicate rows get the same count and empty input gives empty output. An existing ``n_tokens``
    column is replaced; all other columns are preserved.
    """
    get_counter = broadcast_per_worker(
        docs.sparkSession, Path(model_path).read_bytes(), UnigramCounter
    )

    @F.arrow_udf("long")
    def count_udf(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in split_batches_by_bytes(batches, "text", SLICE_BYTES):
            yield get_counter().count(batch["text"])

    return docs.withColumn("n_tokens", count_udf(text_or_empty()))


class UnigramCounter:
    """Token counter using a Viterbi search that tracks counts instead of backpointers."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(i).replace(SPACE_MARKER, " "): processor.get_score(i)
            for i in ids
            if not any(check(i) for check in (*reserved_checks, processor.is_byte))
        }
        self._has_bytes = any(map(processor.is_byte, ids))
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._matcher = ahocorasick.Automaton()

        # If two bytes are never adjacent within a piece, every segmentation splits between them.
        can_split = np.zeros((256, 256), bool)
        for delimiter in _WORD_DELIMITERS:
            if self._has_bytes or delimiter in self._alphabet:
                can_split[:, ord(delimiter)] = can_split[ord(delimiter), :] = True
        for piece, score in scores.items():
            self._matcher.add_word(piece, (len(piece), score, 1))
            piece_bytes = list(piece.encode())
            can_split[piece_bytes[:-1], piece_bytes[1:]] = False
        self._matcher.make_automaton()
        self._cache = WordCache(can_split, self._count_each)

    def count(self, texts: pa.Array) -> pa.Array:
        normalised = pa.array(
            map(self._model.normalize, texts.to_pylist()), pa.string()
        )
        counts = self._cache.apply(pc.replace_substring(normalised, SPACE_MARKER, " "))
        return pa.array(
            np.diff(
                lengths_to_offsets(counts.values.to_numpy())[counts.offsets.to_numpy()]
            )
        )

    def _count_each(self, words: list[str]) -> pa.ListArray:
        return pa.array([[self._viterbi(word)] for word in words], pa.list_(pa.int32()))

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, longest first, and only a strictly higher score
        replaces a path.
        """
        matches = self._matcher.iter(text)
        if not self._alphabet.issuperset(text):
            matches = sorted(
                [*matches, *self._unknowns(text)], key=lambda match: match[0]
            )
        # Index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = -2
        for end, (length, score, n_tokens) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                if n_tokens is None:
                    n_tokens = int(last_unknown != end - 1)
                    last_unknown = end
                best_scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[len(text) - 1]

    def _unknowns(
        self, text: str
    ) -> Iterator[tuple[int, tuple[int, float, int | None]]]:
        """Yield a match for each out-of-vocabulary character.

        A token count of None means the character can merge with a preceding unknown character.
        """
        for position, character in enumerate(text):
            if character not in self._alphabet:
                n_tokens = len(character.encode()) if self._has_bytes else None
                yield position, (1, self._unknown_score, n_tokens)
