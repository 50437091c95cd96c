"""Tests that tokenization memory usage is bounded by chunk size, not batch size."""

import tracemalloc

import pyarrow as pa

from seealso.functions import text


def test_peak_memory_does_not_scale_with_batch_size():
    peak_bytes = []
    for n_texts in (200, 2_000):
        texts = pa.array(["ice wind " * 1_000, None] * n_texts)
        tracemalloc.start()
        counts = text._count_words_in_batch(texts)
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        expected_counts = [
            {"term": term, "term_count": 1_000} for term in ("ice", "wind")
        ]
        assert counts.to_pylist() == [expected_counts, []] * n_texts
    assert peak_bytes[1] < 1.5 * peak_bytes[0]
