"""Tests for fill-in-the-middle (FIM) against a string-slicing reference. All texts are synthetic."""

import hashlib
import re
from collections import Counter
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seealso.llm import fill_in_middle as infilling
from seealso.llm import queries
from seealso.llm.fill_in_middle import (
    FimConfig,
    Sentinels,
    apply_fill_in_middle,
    restore_texts,
)
from seealso.llm.tables import read_table
from tests.llm.support import (
    documents,
    get_executed_plan,
    random_sentence,
    with_extra_columns,
)
from tests.support import rows

UNIT_PATTERN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")
ALWAYS_INFILL = FimConfig(percent=100, spm_percent=50)


def reference_infill(doc_id, text, config=FimConfig()):
    units = UNIT_PATTERN.findall(text := text or "")
    digest = sha256(f"{config.seed}:{'' if doc_id is None else doc_id}")
    *split_hashes, rate_hash, order_hash = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or rate_hash % 100 >= config.percent:
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        split_hash % (len(units) + 1) for split_hash in split_hashes
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if order_hash % 100 < config.spm_percent:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=20), min_size=4, max_size=4))
def test_rotate_in_place_swaps_only_the_two_target_blocks(blocks):
    before, first, second, after = blocks
    buffer = bytearray(b"".join(blocks))
    split = len(before + first)
    with mock.patch.object(infilling, "_SWAP_BYTES", 3):
        infilling.rotate_in_place(buffer, len(before), split, split + len(second))
    assert buffer == before + second + first + after


@settings(deadline=None, database=None)
@given(st.lists(st.text("<>PSM é", max_size=6), min_size=3, max_size=3), st.booleans())
def test_partial_sentinels_at_split_points_round_trip(parts, suffix_first):
    if not re.search("<[PSM]>", "".join(parts)):
        prefix, middle, suffix = (part.encode() for part in parts)
        buffer = bytearray(prefix + middle + suffix)
        form = "spm" if suffix_first else "psm"
        infilling.encode_fim(
            buffer, (len(prefix), len(prefix + middle)), form, Sentinels()
        )
        infilling.decode_fim(buffer, form, Sentinels())
        assert buffer == prefix + middle + suffix


def test_sample_documents_match_reference_implementation(spark, site):
    expected = []
    for doc_id, text in rows(
        read_table(spark, site, "documents").select("doc_id", "text")
    ):
        *metadata, output = reference_infill(doc_id, text)
        expected.append((doc_id, *metadata, sha256(output), sha256(text)))
    examples = queries.infilling_examples(spark, site)
    assert rows(examples) == expected and "Exchange" not in get_executed_plan(examples)
    form_ratios = {
        form: n / len(expected)
        for form, n in Counter(row[2] for row in expected).items()
    }
    assert form_ratios == pytest.approx(
        {"plain": 0.5, "spm": 0.4, "psm": 0.1}, abs=0.05
    )


def test_handles_edge_case_rows_and_extra_columns(spark):
    edge_case_texts = [
        None,
        "",
        " ",
        "one",
        " \t a\x0b\x0cb \r\n",
        "a\xa0b c\x1cd \0 🚧 é",
        "a <M> b",
        "<P",
    ]
    records = [
        (doc_id, text)
        for text in edge_case_texts
        for doc_id in (None, -5, 0, 1, 1, 2, 3, 2**62)
    ]
    records += [(9, random_sentence(9, 200_000))]
    docs = with_extra_columns(
        documents(spark, records), "form", "restored", "fields", "draws"
    )
    actual = restore_texts(apply_fill_in_middle(docs, ALWAYS_INFILL)).collect()
    assert [(row.doc_id, row.text) for row in actual] == records
    for row in actual:
        assert tuple(row[name] for name in RESULT_COLUMNS) == reference_infill(
            row.doc_id, row.text, ALWAYS_INFILL
        )
        assert (row.restored, row.fields, row.draws) == (
            row.text or "",
            "extra",
            "extra",
        )
    assert (
        apply_fill_in_middle(docs, ALWAYS_INFILL, round_trip=True).collect() == actual
    )
    assert any(row.middle_chars == 0 for row in actual)
    assert restore_texts(apply_fill_in_middle(documents(spark, []))).collect() == []


def test_invalid_utf8_round_trips(spark):
    # Deliberately invalid UTF-8: a lone continuation byte and a truncated multi-byte sequence.
    docs = spark.range(20).selectExpr("id doc_id", "string(x'618020e282206220ff') text")
    restored = restore_texts(apply_fill_in_middle(docs, ALWAYS_INFILL))
    assert (
        restored.where("binary(restored) = binary(text) AND form != 'plain'").count()
        == 20
    )


def test_supports_custom_sentinels_and_seed(spark):
    sentinels = Sentinels(b"<|pre|>", "<|中|>".encode(), b"<|suffix|>")
    config = FimConfig(percent=100, seed=7, sentinels=sentinels)
    docs = documents(spark, [random_sentence(seed, 12) for seed in range(20)])
    for row in restore_texts(apply_fill_in_middle(docs, config), sentinels).collect():
        expected = reference_infill(row.doc_id, row.text, config)[-1]
        for default, custom in {
            "<P>": "<|pre|>",
            "<M>": "<|中|>",
            "<S>": "<|suffix|>",
        }.items():
            expected = expected.replace(default, custom)
        assert (row.output, row.restored) == (expected, row.text)


def test_malformed_output_restores_to_null(spark):
    malformed_rows = [
        (None, "psm"),
        ("a", None),
        ("a", "psm"),
        ("<P>a<S>b<M>c", "spm"),
        ("<S><P>", "spm"),
    ]
    examples = spark.createDataFrame(malformed_rows, "output string, form string")
    assert [row.restored for row in restore_texts(examples).collect()] == [None] * len(
        malformed_rows
    )


@pytest.mark.parametrize(
    "marks", [(b"",), (b"<M>",), (b"<<M>>",), (b"aba",), (b"[x<",)]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*marks)
