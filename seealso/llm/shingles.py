"""Compute word shingle sets as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from seealso.llm.batches import mix, lengths_to_offsets, find_run_starts


def iter_shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Yield the distinct ``size``-word shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than ``size`` words has a single shingle containing all of them. A text with
    no words yields an empty array.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(token_lists.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()].tolist()
    encoded = token_lists.values.dictionary_encode()
    vocab = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    vocab_hashes = np.fromiter(map(xxh3_64_intdigest, vocab), np.uint64, len(vocab))
    word_hashes = vocab_hashes[encoded.indices.to_numpy()[is_word]]

    ngram_hashes = word_hashes
    for shift in range(1, size):
        ngram_hashes = mix(ngram_hashes[:-1], word_hashes[shift:])
    ngram_hashes = ngram_hashes.view(np.int64)

    for start, end in zip(offsets, offsets[1:]):
        if end - start >= size:
            shingles = np.sort(ngram_hashes[start : end - size + 1])
            yield shingles[find_run_starts(shingles)]
        else:
            short_text_shingles = (
                [xxh3_64_intdigest(word_hashes[start:end].tobytes())]
                if end > start
                else []
            )
            yield np.array(short_text_shingles, np.uint64).view(np.int64)
