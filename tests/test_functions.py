"""Test rounding, decoding, cleaning and tokenization against hand-computed or pure Python values."""

import re
import sys
import unicodedata
from collections import Counter
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seealso.functions import text
from seealso.functions.numeric import divide_or_zero, round_score
from seealso.functions.paths import path_to_title
from seealso.functions.time import utc_date
from seealso.settings import DateWindow
from tests.sample_site import at
from tests.support import make_df


@pytest.fixture
def check(spark):
    def check_cases(data_type, column_fn, cases: dict):
        df = make_df(spark, f"n int, value {data_type}", enumerate(cases))
        results = df.select("n", column_fn(F.col("value")).alias("result")).toArrow()
        assert dict(zip(cases, results.sort_by("n")["result"].to_pylist())) == cases

    return check_cases


def test_ties_round_up_despite_floating_point_error(check):
    cases = {
        0.285: 0.29,
        0.995: 1.0,
        0.2849: 0.28,
        -0.125: -0.12,
        1e30: 1e30,
        None: None,
    }
    check("double", lambda value: round_score(value, 2), cases)


def test_division_by_zero_returns_zero(check):
    check("bigint", lambda value: divide_or_zero(F.lit(1), value), {0: 0.0, 4: 0.25})


def test_utc_date_ignores_session_time_zone(check):
    cases = {
        at("2014-04-01"): date(2014, 4, 1),
        at("1969-12-31 23:59:59.5"): date(1969, 12, 31),
    }
    check("timestamp", utc_date, cases)


def test_path_to_title_does_not_decode_or_normalize(check):
    cases = {
        "/index.php/A%20?x ": "A%20?x ",
        "/index.php/": "",
        "/INDEX.php/A": None,
        "": None,
    }
    check("string", path_to_title, cases)


def test_invalid_bytes_are_replaced_as_unicode_recommends(check):
    # Deliberately malformed UTF-8: every combination of lead bytes, continuation bytes and a letter.
    alphabet = b"A\x80\x90\xa0\xc0\xc2\xe0\xed\xf0\xf4\xff"
    byte_strings = map(bytes, product(alphabet, repeat=3))
    check(
        "binary",
        text.decode_text,
        {raw: raw.decode(errors="replace") for raw in byte_strings},
    )


def test_prefix_match_ignores_only_ascii_case(check):
    cases = {
        b"{{iNFOBOX\xff": True,
        b" {{Infobox": False,
        "{{İnfobox".encode(): False,
        b"": False,
    }
    check("binary", lambda raw: text.starts_with_ignore_case(raw, "{{Infobox"), cases)


BODIES = {
    "{{Infobox}}'''Ice''' risk== Further Reading ==x": ("Ice risk", "Ice risk"),
    "{{Infobox}}Ice risk🚧": ("Ice risk🚧", "Ice risk"),
    "Ice risk": ("Ice risk", "ce ris"),
    "{{Infobox {{a}}b}}Ice== Further Reading ==": ("b}}Ice", "b}}Ice"),
    "{{Infobox}}Ice==Further Reading==": (
        "Ice==Further Reading==",
        "Ice==Further Reading=",
    ),
    "{{Infobox== Further Reading ==}'''}a''''b": ("a'b", "a'"),
    "{{Infobox}}": ("", ""),
}


@pytest.mark.parametrize("legacy_trim", [False, True])
def test_extracts_article_body(check, legacy_trim):
    cases = {source: bodies[legacy_trim] for source, bodies in BODIES.items()}
    check(
        "string", lambda source: text.extract_article_body(source, legacy_trim), cases
    )


def test_words_are_lowercased_and_unicode_normalized(check):
    cases = {
        "Café CAFE\u0301 cafe": ["cafe"] * 3,
        "wind-radar x a_b 42": ["wind", "radar", "a_b", "42"],
        "ﬁre m² Ｖｅ Straße øl 風路🚧箱": ["fire", "m2", "ve", "straße", "øl", "風路"],
        "ΟΔΟΣ İL ™": ["οδος", "il", "TM"],
        "": [],
        None: [],
    }
    check("string", text.words, cases)


def test_word_characters_are_letters_numbers_and_underscore():
    for char in map(chr, range(sys.maxunicode + 1)):
        is_word_char = unicodedata.category(char)[0] in "LN" or char == "_"
        assert bool(text.SEPARATOR.fullmatch(char) or char == "\n") != is_word_char


def words_one_by_one(source: str | None) -> list[str]:
    decomposed = unicodedata.normalize("NFKD", (source or "").lower())
    return re.findall(
        r"\w{2,}", "".join(c for c in decomposed if not unicodedata.combining(c))
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.none() | st.text() | st.text("aB_1 .'\nΣéİ™½\u0301\xa0🚧")),
    st.integers(0, 2),
)
def test_batch_tokenization_matches_row_by_row_reference(texts, offset):
    expected = list(map(words_one_by_one, texts[offset:]))
    for arrow_type in (pa.string(), pa.large_string()):
        batch = pa.array(texts, arrow_type)[offset:]
        assert text._tokenize_batch(batch).to_pylist() == expected
        term_counts = text._count_words_in_batch(batch).to_pylist()
        assert [{e["term"]: e["term_count"] for e in row} for row in term_counts] == [
            Counter(row) for row in expected
        ]


def test_batch_normalization_matches_reference_for_every_character():
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "a".join(chars[start : start + 500]) for start in range(0, len(chars), 500)
    ]
    assert text._tokenize_batch(pa.array(texts)).to_pylist() == list(
        map(words_one_by_one, texts)
    )


def test_date_window_bounds_and_validation():
    assert DateWindow.months(date(2016, 1, 9), date(2016, 2, 3)).end == date(
        2016, 2, 29
    )
    assert DateWindow(end=date(2015, 4, 1)).afterwards() == DateWindow(date(2015, 4, 2))
    with pytest.raises(ValueError, match="after its end"):
        DateWindow(date(2015, 1, 2), date(2015, 1, 1))
