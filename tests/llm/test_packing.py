"""Tests for tokenization, chunking and sequence packing."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from seealso.llm import word_cache
from seealso.llm.encoding import cached_encoder, resolve_tokenizer_path
from seealso.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from seealso.operators.skew import get_parallelism
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_sentence,
    with_extra_columns,
)

FRAGMENTS = [
    *"abcAB  \n\t.,'s1é漢😀Σ",
    "\u0301",
    "\xa0",
    " ",
    "\uffff",
    "<|endoftext|>",
    "the",
]


def make_edge_case_texts(count):
    rng = random.Random(3)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 60))) for _ in range(count)]


def collect_sequence_lengths(packed_df):
    """Return the piece lengths of each sequence, asserting that its offsets are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(
        packed_df.collect(), key=lambda row: (row.offset, row.length or 0)
    ):
        assert row.offset == sum(lengths_by_sequence[row.sequence_id])
        lengths_by_sequence[row.sequence_id].append(row.length or 0)
    return sorted(lengths_by_sequence.values())


def make_lengths_df(spark, lengths):
    return spark.createDataFrame([(length,) for length in lengths], "length bigint")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr(word_cache, "_MAX_CACHED_BYTES", 20_000)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = cached_encoder(Path(resolve_tokenizer_path(name)).read_text())
    texts = make_edge_case_texts(3_000)
    for batch in (texts, [text.replace("\uffff", "") for text in texts], [""], []):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert encoder.apply(pa.array(batch, pa.string())).to_pylist() == expected


def test_encodes_whole_texts_when_tokenizer_adds_prefix():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    texts = make_edge_case_texts(50)
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        cached_encoder(tokenizer.to_str()).apply(pa.array(texts)).to_pylist()
        == expected
    )


def test_packed_sequences_preserve_all_tokens(spark):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    rows = [(None, "no id"), (1, None), (2, ""), (3, "a " * 63), (4, "a " * 64)]
    rows += [(5, random_sentence(0, 20_000))]
    rows += [(6, "twice")] * 2 + list(enumerate(make_edge_case_texts(40), 10))
    docs = with_extra_columns(documents(spark, rows), "ids", "length")
    pieces = tokenize_into_pieces(docs, path, 64, 0)

    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(pieces, SequenceCapacity(64), 500)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 64
        for span in sequence.pieces:
            actual[
                span.doc_id, span.piece, *ids[span.offset : span.offset + span.length]
            ] += 1

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert actual == expected
    assert (
        pack_pieces(tokenize_into_pieces(documents(spark, []), path, 64, 0)).count()
        == 0
    )


def test_uses_best_fit_rather_than_first_fit(spark):
    packed_df = pack_pieces(make_lengths_df(spark, [2, 9, 12, 9]), SequenceCapacity(20))
    assert collect_sequence_lengths(packed_df) == [[9, 9, 2], [12]]


def test_weights_select_best_fit_dimension(spark):
    attention_weighted = SequenceCapacity(20, weights=(0, 0, 1))
    packed_df = pack_pieces(make_lengths_df(spark, [2, 9, 14, 9]), attention_weighted)
    assert collect_sequence_lengths(packed_df) == [[9, 9], [14, 2]]


def test_respects_capacity_limits_and_isolates_oversized_pieces(spark):
    lengths = random.Random(4).choices(range(1, 40), k=600) + [70, 500, None]
    pieces = with_extra_columns(
        make_lengths_df(spark, lengths), "offset", "sequence_id", "shard"
    )
    sequences = collect_sequence_lengths(
        pack_pieces(pieces, SequenceCapacity(100, documents=5, attention=2_000))
    )
    assert sequences[-2:] == [[70], [500]]
    assert sorted(sum(sequences, [])) == sorted(length or 0 for length in lengths)
    for sequence in sequences[:-2]:
        assert (
            sum(sequence) <= 100
            and len(sequence) <= 5
            and np.square(sequence).sum() <= 2_000
        )


def test_sharded_packing_is_near_optimal(spark):
    rng = random.Random(5)
    lengths = [min(2048, int(rng.lognormvariate(6, 0.9)) + 1) for _ in range(12_000)]
    sequences = collect_sequence_lengths(
        pack_pieces(make_lengths_df(spark, lengths), shard_pieces=3_000)
    )
    assert len(sequences) <= 1.003 * sum(lengths) / 2048


def test_balances_shards_across_tasks_with_single_shuffle(spark):
    n_tasks = get_parallelism(spark.range(0))
    packed_df = pack_pieces(
        make_lengths_df(spark, [1] * 100 * n_tasks), shard_pieces=50
    )
    assert get_executed_plan(packed_df).count("Exchange") == 1
    sequences = set(
        packed_df.selectExpr("spark_partition_id()", "sequence_id").collect()
    )
    assert Counter(task for task, _ in sequences) == dict.fromkeys(range(n_tasks), 2)


def reference_best_fit(lengths, capacity):
    """Pack with best-fit decreasing and return each sequence's piece lengths, in creation order."""

    def remaining_capacity(seq):
        used = (sum(seq), len(seq), sum(length**2 for length in seq))
        return [
            1 - Fraction(amount, int(limit))
            for amount, limit in zip(used, capacity.limits)
        ]

    def residual_norm(seq):
        return sum(
            Fraction(w) * remaining**2
            for w, remaining in zip(capacity.weights, remaining_capacity(seq))
        )

    sequences = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            seq for seq in sequences if min(remaining_capacity([*seq, length])) >= 0
        ]:
            min(candidates, key=lambda seq: residual_norm([*seq, length])).append(
                length
            )
        else:
            sequences.append([length])
    return sequences


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(64, 8), SequenceCapacity(64, 4, 2048, (1, 1, 1))]
)
def test_packing_matches_reference_best_fit(spark, capacity):
    lengths = random.Random(4).choices(range(1, 45), k=200)
    packed_df = pack_pieces(make_lengths_df(spark, lengths), capacity)
    assert collect_sequence_lengths(packed_df) == sorted(
        reference_best_fit(lengths, capacity)
    )


def test_breaks_ties_by_earliest_sequence(spark):
    packed_rows = pack_pieces(
        make_lengths_df(spark, [7, 7, 7, 2]), SequenceCapacity(10)
    ).collect()
    actual = sorted((row.sequence_id, row.length) for row in packed_rows)
    assert actual == [(0, 2), (0, 7), (1, 7), (2, 7)]
