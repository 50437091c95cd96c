"""Tests for suffix-array deduplication."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seealso.llm import minimizers, repeated_spans
from seealso.llm.batches import flatten_strings
from seealso.llm.repeated_spans import remove_repeated_spans
from seealso.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    random_sentence,
    with_extra_columns,
)


def reference_remove_repeats(texts, window):
    """Yield each text's removed spans and remaining bytes, using a set of all windows seen so far."""
    seen = set()
    for data in (text.encode() for text in texts):
        spans = []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                span_start = (
                    spans.pop()[0] if spans and spans[-1][1] >= start else start
                )
                spans.append((span_start, start + window))
            seen.add(data[start : start + window])
        boundaries = [0, *sum(spans, ()), len(data)]
        yield spans, b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )


def assert_matches_reference(spark, texts, window):
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, list(enumerate(texts))[::-1]), window)
    )
    for i, expected in enumerate(reference_remove_repeats(texts, window)):
        assert (
            [tuple(span) for span in actual[i].spans],
            actual[i].kept_bytes,
        ) == expected


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=60) | st.text("a", max_size=60), max_size=6))
def test_suffix_array_matches_sorted_suffixes(strings):
    data, offsets = flatten_strings(pa.array(strings, pa.string()))
    suffixes = [text[i:] for text in strings for i in range(len(text))]
    expected = sorted(range(len(data)), key=suffixes.__getitem__)
    assert build_suffix_array(data, offsets).tolist() == expected


@pytest.mark.parametrize("gram", [1, 4, 9, 12])
def test_segments_cover_each_window_once_and_equal_windows_share_a_key(
    gram, monkeypatch
):
    monkeypatch.setattr(minimizers, "_BLOCK", 50)
    rng = random.Random(gram)
    texts = ["".join(rng.choices("aaab", k=rng.randint(0, 90))) for _ in range(60)]
    key_by_window, covered = {}, []
    segments = minimizers.compute_minimizer_segments(
        *flatten_strings(pa.array(texts)), 12, gram
    )
    for row, segment_start, n_windows, key in zip(*segments):
        for start in range(segment_start, segment_start + n_windows):
            covered.append((row, start))
            assert key_by_window.setdefault(texts[row][start : start + 12], key) == key
    assert covered == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 11)
    ]


def test_handles_duplicates_shared_passages_and_periodic_texts(spark):
    passage = random_sentence(0, 60)
    long_text = random_sentence(1, 40_000)
    texts = [random_sentence(2, 30) + passage + random_sentence(3, 30), passage]
    texts += [long_text, long_text[:90_000] + "é" + long_text[90_000:]]
    texts += [
        passage[:99],
        passage[:100],
        "a" * 5_000,
        "é😀" * 200,
        "ü" + "😀é" * 30 + "😁",
        "",
    ]
    texts += [passage[:100] + passage[150:250]]
    texts += [
        random_sentence(4, 12),
        random_sentence(5, 12),
        random_sentence(4, 12) + random_sentence(5, 12),
    ]
    assert_matches_reference(spark, texts, 100)


def test_splitting_hot_keys_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "MAX_SEGMENTS_PER_KEY", 3)
    monkeypatch.setattr(repeated_spans, "SEGMENTS_PER_SHARD", 200)
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 99))) for _ in range(150)]
    assert_matches_reference(spark, texts, 16)


def test_passage_shared_by_all_documents_is_found_in_every_salt_bucket(
    spark, tight_limits
):
    assert_matches_reference(
        spark,
        [random_sentence(i, 20) + random_sentence(0, 40) for i in range(1, 50)],
        100,
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    shared_text = random_sentence(0, 30)
    other_text = random_sentence(1, 30)
    docs = documents(
        spark,
        [
            (1, shared_text),
            (None, shared_text),
            (2, other_text),
            (2, other_text),
            (3, None),
        ],
    )
    docs = with_extra_columns(docs, "spans", "doc", "bytes", "start")
    rows = remove_repeated_spans(docs).collect()
    assert Counter(
        (row.doc_id, row.kept_bytes.decode(), row.bytes) for row in rows
    ) == Counter(
        [
            (1, "", "extra"),
            (None, shared_text, "extra"),
            (3, "", "extra"),
            *[(2, other_text, "extra")] * 2,
        ]
    )
    assert remove_repeated_spans(documents(spark, [])).count() == 0
