"""Encode text as token ids using tokenizer files from the ``tokenizers`` library."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seealso.llm.batches import make_list_array
from seealso.llm.word_cache import WordCache

_LETTERS = string.ascii_letters.encode()
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
_NON_ASCII = bytes(range(0x80, 0xC0))

# Pairs of adjacent bytes that many tokenizers never merge across.
_SPLIT_RULES = (
    (_VISIBLE_ASCII, b" "),
    (_VISIBLE_ASCII, b"\n"),
    (_LETTERS, b".,"),
    (_NON_ASCII, b" "),
)
# Covers each split rule, along with the edge cases that could break it.
_PROBE_TEXT = (
    "It's one, two. Three,four.com e.g. U.S. 1 2 , 3.5 's x  y \n z.\n\nA\nb!\n"
    "é è, ΑΣ.Β ΑΣ Σ \u0301a 漢 字 \u00a0 \u00a0\u00a0 \u00a0b \u2003  \u2003c"
    "... (d) etc., -- ok"
)
# A Unicode noncharacter, reserved for internal use by applications.
_SEPARATOR = "\uffff"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled.

    Parallelism is also disabled, because Spark allocates a single core to each task.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def cached_encoder(definition: str) -> WordCache:
    """Build a caching encoder that returns the tokenizer's ids, without adding special tokens.

    Texts are split into words using only the rules that leave the encoding of a probe text
    unchanged. If no rule passes, e.g. because the tokenizer adds a prefix, texts are encoded whole.
    """
    tokenizer = load_tokenizer(definition)
    batch_tokenizer = load_tokenizer(definition)
    batch_tokenizer.add_tokens([_SEPARATOR])
    separator_id = batch_tokenizer.token_to_id(_SEPARATOR)

    def encode(texts: list[str]) -> pa.ListArray:
        encodings = (tokenizer.encode(text, add_special_tokens=False) for text in texts)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def encode_batch(words: list[str]) -> pa.ListArray:
        """Encode many words in one call, since per-call overhead costs as much as one word."""
        joined = _SEPARATOR.join(words) + _SEPARATOR
        (encoding,) = batch_tokenizer.encode_batch_fast(
            [joined], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        ends = np.flatnonzero(ids == separator_id)
        if len(ends) != len(words):
            return encode(words)
        return make_list_array(
            np.append(0, ends - np.arange(len(ends))), ids[ids != separator_id]
        )

    split_mask = np.zeros((256, 256), bool)
    for left_bytes, right_bytes in _SPLIT_RULES:
        candidate_mask = split_mask.copy()
        candidate_mask[np.ix_(list(left_bytes), list(right_bytes))] = True
        if (
            WordCache(candidate_mask, encode_batch)
            .apply(pa.array([_PROBE_TEXT]))
            .equals(encode([_PROBE_TEXT]))
        ):
            split_mask = candidate_mask
    return WordCache(split_mask, encode_batch if split_mask.any() else encode)
