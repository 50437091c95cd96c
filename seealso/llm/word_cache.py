"""Cache tokenizer results so they are computed per distinct word rather than per occurrence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seealso.llm.batches import flatten_strings, make_list_array

# Target number of text bytes for a task to pass to the cache per call.
SLICE_BYTES = 4 * 2**20

_MAX_CACHED_BYTES = 40 * 2**20
_WORDS_PER_CALL = 256


class WordCache:
    """Splits texts into words and memoizes ``compute``, which maps each word to a list of integers.

    Texts are split between bytes ``a`` and ``b`` wherever ``can_split[a, b]`` is true, which must
    guarantee that the concatenated results of the parts equal the result for the whole text. A
    full cache evicts its newest half, since frequent words tend to be inserted early.
    """

    def __init__(
        self, can_split: np.ndarray, compute: Callable[[list[str]], pa.ListArray]
    ) -> None:
        self._may_cut = can_split.ravel()
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = pa.array([], pa.list_(pa.int32()))

    def apply(self, texts: pa.Array) -> pa.ListArray:
        """Return the concatenated word results for each text. ``texts`` must not contain nulls."""
        data, offsets = flatten_strings(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = self._may_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_split[offsets] = True
        splits = np.flatnonzero(is_split).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
        )
        results = self._look_up(words)
        return make_list_array(
            results.offsets.to_numpy()[splits.searchsorted(offsets)], results.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._results.nbytes > _MAX_CACHED_BYTES:
            half = len(self._words) // 2
            self._words, self._results = self._words[:half], self._results[:half]
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary

        # Build the hash table on the smaller side (this batch) and probe it with the cached words.
        hits = pc.index_in(self._words, value_set=distinct_words)
        cache_idx = np.full(len(distinct_words), -1, np.int32)
        cache_idx[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._learn(distinct_words.take(misses))
        return self._results.take(cache_idx).take(encoded.indices)

    def _learn(self, words: pa.Array) -> None:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        results = [
            self._compute(word_list[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._results = pa.concat_arrays([self._results, *results])
