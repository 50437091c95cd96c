"""Decoding, body extraction and tokenization of article text."""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

# Wiki markup that delimits an article's body.
BOLD_MARKUP = "'''"
TEMPLATE_END = "}}"
CLOSING_HEADING = "== Further Reading =="

# A word is a run of two or more letters, numbers or underscores.
MIN_WORD_LENGTH = 2
SEPARATOR = re.compile(r"[^\w\n]")

# Tokenizing uses many times the input size in memory, so batches are processed in chunks.
BYTES_PER_CHUNK = 2**20

# Byte lookup table that lowercases ASCII letters and maps non-word ASCII characters to spaces.
_ASCII_FOLDING = np.arange(256, dtype=np.uint8)
_ASCII_FOLDING[:128] = list(re.sub(rb"\W", b" ", bytes(range(128)).lower()))


def decode_text(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def starts_with_ignore_case(raw: Column, prefix: str) -> Column:
    """Check whether undecoded text starts with ``prefix``, ignoring ASCII case only."""
    prefix_bytes = prefix.encode().lower()
    head = F.substring(raw.cast("binary"), 1, len(prefix_bytes)).cast("string")
    return (
        F.translate(head, string.ascii_uppercase, string.ascii_lowercase)
        == prefix_bytes.decode()
    )


def extract_article_body(text: Column, legacy_trim: bool = False) -> Column:
    """Extract the text between the first template's end and the closing heading, minus bold markup.

    If a marker is missing, that end of the text is left untrimmed. With ``legacy_trim``, one
    character is dropped from that end instead, matching how older stored scores were computed.
    """
    plain_text = F.replace(text, F.lit(BOLD_MARKUP), F.lit(""))
    template_end = F.instr(plain_text, TEMPLATE_END)
    start = F.when(template_end > 0, template_end + len(TEMPLATE_END))
    body = F.substr(plain_text, start.otherwise(2 if legacy_trim else 1))
    before_heading = F.substring_index(body, CLOSING_HEADING, 1)
    if not legacy_trim:
        return before_heading
    without_last_char = F.left(body, F.length(body) - 1)
    return F.when(body.contains(CLOSING_HEADING), before_heading).otherwise(
        without_last_char
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase, unaccented words in order; null gives an empty array."""
    return F.arrow_udf(_tokenize_batch, ArrayType(StringType()))(text)


def word_counts(text: Column | str) -> Column:
    """Return a (``term``, ``term_count``) struct for each distinct token produced by ``words``.

    Counting within each text is several times cheaper than exploding to one row per word first.
    """
    entry_schema = StructType().add("term", StringType()).add("term_count", LongType())
    return F.arrow_udf(_count_words_in_batch, ArrayType(entry_schema))(text)


def _tokenize_batch(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([*map(_tokenize_chunk, _iter_chunks(texts))])


def _count_words_in_batch(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays([*map(_count_words_in_chunk, _iter_chunks(texts))])


def _iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, copied so that each chunk's buffers hold only its own data."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // BYTES_PER_CHUNK)) + 1
    return (
        texts.take(np.arange(*bounds))
        for bounds in pairwise([0, *boundaries, len(texts)])
    )


def _tokenize_chunk(texts: pa.Array) -> pa.Array:
    row_indices, word_ids, vocabulary = _dictionary_encode_words(texts)
    return _group_by_row(row_indices, vocabulary.take(word_ids), len(texts))


def _count_words_in_chunk(texts: pa.Array) -> pa.Array:
    row_indices, word_ids, vocabulary = _dictionary_encode_words(texts)
    packed_keys, counts = np.unique(row_indices << 32 | word_ids, return_counts=True)
    fields = [vocabulary.take(packed_keys & 0xFFFFFFFF), counts]
    entries = pa.StructArray.from_arrays(fields, ["term", "term_count"])
    return _group_by_row(packed_keys >> 32, entries, len(texts))


def _group_by_row(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    return pa.ListArray.from_arrays(
        row_indices.searchsorted(np.arange(n_rows + 1)), values
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and word id of each word in order, plus the vocabulary indexed by id.

    Spark SQL has no Unicode normalization, so Arrow splits the whole batch on ASCII separators
    and Python normalizes only the distinct non-ASCII pieces, once each.
    """
    texts = texts.fill_null("")
    # Lowercasing a capital sigma depends on context outside its piece, so do it before splitting.
    texts = _transform_masked(
        texts,
        pc.match_substring(texts, "Σ"),
        lambda matches: [*map(str.lower, matches)],
    )
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer(_ASCII_FOLDING[np.frombuffer(data or b"", np.uint8)])
    texts = pa.Array.from_buffers(
        texts.type, len(texts), [None, offsets, folded], 0, texts.offset
    )
    pieces = pc.ascii_split_whitespace(texts)
    encoded_pieces = pieces.flatten().dictionary_encode()

    distinct_pieces = encoded_pieces.dictionary
    distinct_pieces = _transform_masked(
        distinct_pieces, pc.invert(pc.string_is_ascii(distinct_pieces)), _fold
    )
    tokens = pc.ascii_split_whitespace(distinct_pieces)
    encoded_tokens = tokens.flatten().dictionary_encode()
    ids_by_piece = pa.ListArray.from_arrays(
        tokens.offsets, encoded_tokens.indices
    ).take(encoded_pieces.indices)
    row_indices = (
        pieces.value_parent_indices()
        .take(ids_by_piece.value_parent_indices())
        .to_numpy()
    )
    word_ids = ids_by_piece.flatten().to_numpy()
    is_word = (pc.utf8_length(encoded_tokens.dictionary).to_numpy() >= MIN_WORD_LENGTH)[
        word_ids
    ]
    return row_indices[is_word], word_ids[is_word], encoded_tokens.dictionary


def _transform_masked(
    texts: pa.Array, mask: pa.Array, transform: Callable[[list[str]], list]
) -> pa.Array:
    if not (selected := texts.filter(mask).to_pylist()):
        return texts
    return pc.replace_with_mask(texts, mask, pa.array(transform(selected), texts.type))


def _fold(pieces: list[str]) -> list[str]:
    """Lowercase, strip accents and replace separators with spaces, on all pieces as one string."""
    decomposed = unicodedata.normalize("NFKD", "\n".join(pieces).lower())
    combining_marks = "".join(filter(unicodedata.combining, set(decomposed)))
    unaccented = (
        re.sub(f"[{combining_marks}]", "", decomposed)
        if combining_marks
        else decomposed
    )
    return SEPARATOR.sub(" ", unaccented).split("\n")
