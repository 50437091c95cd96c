"""Test count-only Viterbi against the SentencePiece and ``tokenizers`` unigram encoders."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from seealso.llm.encoding import resolve_tokenizer_path
from seealso.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.sentencepiece_files import UNIGRAM_TRAINER_SPEC, build_unigram_model
from tests.llm.support import documents, random_sentence, with_extra_columns

FRAGMENTS = [*"abtehin   \n.,1é漢😀▁", "ﬁ", "\U0010fffd", "the", "tion", "      "]


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def encoded_length(model_path):
    """Return a function that counts tokens by fully encoding a text with ``tokenizers``."""
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        (model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
    ]
    unigram = Unigram(pieces, model.unk_id(), byte_fallback=True)
    return lambda text: len(unigram.tokenize(model.normalize(text)))


def random_texts(fragments, count, max_fragments):
    rng = random.Random(6)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    ]


def test_counts_match_encoded_length(model_path, encoded_length):
    texts = random_texts(FRAGMENTS, 2_000, 50)
    counts = UnigramCounter(Path(model_path).read_bytes()).count(pa.array(texts))
    assert counts.to_pylist() == [encoded_length(text) for text in texts]


def test_prose_counts_match_sentencepiece(model_path):
    model = Path(model_path).read_bytes()
    unigram = SentencePieceProcessor(model_proto=model + UNIGRAM_TRAINER_SPEC)
    texts = [random_sentence(seed, 40) for seed in range(200)]
    counts = UnigramCounter(model).count(pa.array(texts))
    # Encode word by word: over a whole text, SentencePiece's float32 sums drift and can miss the best path.
    assert counts.to_pylist() == [
        sum(map(len, unigram.encode(text.split()))) for text in texts
    ]


@pytest.mark.parametrize("seed", range(5))
def test_tie_breaking_and_unknown_runs_match_sentencepiece(seed):
    # Each piece's score is its negated length, so all segmentations tie and only tie-breaking matters.
    rng = random.Random(seed)
    lengths = rng.choices([2, 3, 4], k=14)
    multichar_pieces = {
        "".join(rng.choices("ab▁c.", [5, 5, 1, 1, 1], k=length)) for length in lengths
    }
    model = build_unigram_model(
        {piece: -len(piece) for piece in sorted({*"ab▁", *multichar_pieces})}
    )
    texts = random_texts("aaabbb cd.", 500, 30)
    expected = [
        len(SentencePieceProcessor(model_proto=model).encode(text)) for text in texts
    ]
    assert UnigramCounter(model).count(pa.array(texts)).to_pylist() == expected


def test_handles_edge_case_rows_and_extra_columns(spark, model_path, encoded_length):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 100_000),
    ]
    docs = with_extra_columns(documents(spark, rows), "n_tokens", "count")
    counts_df = count_tokens(docs, model_path)
    assert [
        (row.doc_id, row.n_tokens, row["count"]) for row in counts_df.collect()
    ] == [(doc_id, encoded_length(text or ""), "extra") for doc_id, text in rows]
    assert count_tokens(documents(spark, []), model_path).collect() == []
