"""Tests for line-level cleaning and document quality filtering."""

import random
import re
import string
from collections import Counter
from itertools import groupby

from seealso.llm.quality import QualityRules, clean_and_evaluate
from seealso.llm.tables import read_table
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    get_executed_plan,
    random_sentence,
    with_extra_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    ]


def test_metrics_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "b",
        "ab",
        "é😀",
        "#|",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x0c",
        "\xa0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 400))) for _ in range(150)]
    # The long text has enough trigrams to cause 32-bit hash collisions.
    texts += [
        "",
        " \n",
        "a",
        "a a a",
        "a a a a",
        random_sentence(0, 200_000),
        "x " * 50_000,
    ]
    actual = collect_by_doc_id(clean_and_evaluate(documents(spark, texts)))
    for i, text in enumerate(texts):
        assert [actual[i][name] for name in METRIC_COLUMNS] == reference_metrics(
            text
        ), text[:80]


def test_each_rule_removes_only_matching_lines(spark):
    good = [random_sentence(1, 200), "", "Yes!!", "It costs $5 | £4. No more"]
    good += [random_sentence(2, 40) + " Terms of use."]
    bad = [
        "Home | News | About us",
        "Read more »",
        "All rights reserved.",
        "no end",
        "A!! B!! C!!",
    ]
    (row,) = clean_and_evaluate(
        documents(spark, ["\n".join([*bad[:2], *good, *bad[2:]])])
    ).collect()
    assert row.clean_text == "\n".join(good)
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (2, 1, 2)
    assert row.lost_chars == len("".join(bad).replace(" ", "")) and row.kept


def test_rejects_document_exceeding_max_lost_percent(spark):
    docs = documents(spark, ["abcde.\nwxyz", "abcde.\nvwxyz"])
    actual = collect_by_doc_id(
        clean_and_evaluate(docs, QualityRules(min_words=1, max_lost_percent=40))
    )
    assert actual[0].kept and not actual[1].kept and not actual[1].base_failed


def test_kept_flag_agrees_with_quality_labels(spark, site):
    evaluated_df = clean_and_evaluate(read_table(spark, site, "documents")).where(
        "n_words >= 50"
    )
    rows = evaluated_df.join(read_table(spark, site, "labels"), "doc_id").collect()
    for quality, min_accuracy in ((1, 0.99), (0, 0.95)):
        matches = [row.kept == bool(quality) for row in rows if row.quality == quality]
        assert sum(matches) >= min_accuracy * len(matches) > 0


def test_handles_edge_case_rows_and_extra_columns(spark):
    docs = documents(
        spark, [(None, None), (1, random_sentence(0, 50)), (1, random_sentence(0, 50))]
    )
    evaluated_df = clean_and_evaluate(
        with_extra_columns(docs, "kept", "fields", "n_words")
    )
    assert [
        (row.doc_id, row.n_words, row.kept, row.fields)
        for row in evaluated_df.collect()
    ] == [
        (None, 0, False, "extra"),
        (1, 50, True, "extra"),
        (1, 50, True, "extra"),
    ]
    assert clean_and_evaluate(documents(spark, [])).count() == 0


def test_filter_on_kept_avoids_shuffle_and_recomputation(spark, site):
    evaluated_df = clean_and_evaluate(read_table(spark, site, "documents"))
    plan = get_executed_plan(evaluated_df.where("kept"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("sort_array") == get_executed_plan(evaluated_df).count(
        "sort_array"
    )


def reference_first_violation(line, rules):
    """Return the first rule a line violates, using string methods instead of regexes."""
    words = line.split()
    n_separators = sum(word in ("|", ">", "›", "·", "•") for word in words[1:])
    is_short = len(words) <= rules.max_notice_words
    is_menu = n_separators >= 2 and len(
        words
    ) - n_separators <= rules.max_words_per_menu_item * (n_separators + 1)
    normalized = line.strip(string.punctuation + " »©•").lower()
    runs = (
        list(run)
        for is_mark, run in groupby(line, "!?#*$%&|<>=~^".__contains__)
        if is_mark
    )
    allowed_runs = max(1, rules.max_mark_runs_per_word * len(words))
    has_terminator = any(
        word.rstrip("\"'»)]").endswith((".", "!", "?")) for word in words
    )
    has_terminator |= line.rstrip().endswith((":", ";"))
    violated = {
        "navigation": is_menu or is_short and normalized in rules.navigation_lines,
        "boilerplate": is_short
        and any(phrase in line.lower() for phrase in rules.boilerplate_phrases),
        "punctuation": not has_terminator
        or sum(len(run) > 1 for run in runs) > allowed_runs,
    }
    return next((rule for rule in violated if words and violated[rule]), None)


def test_line_rules_and_kept_flag_match_reference(spark):
    rng = random.Random(6)
    rules = QualityRules(min_words=20)
    fragments = [
        "|",
        "|",
        "•",
        "Home",
        "»",
        "©",
        "Terms of Use",
        "$$",
        "wow!!",
        '"so."',
        "thus:",
        "x",
    ]

    def random_line():
        words = random_sentence(rng.random(), rng.choice([0, 0, 3, 30])).split()[
            : rng.choice([-1, None])
        ]
        return " ".join(words + rng.choices(fragments, k=rng.randint(0, 4)))

    texts = ["\n".join(random_line() for _ in range(6)) for _ in range(300)]
    actual = collect_by_doc_id(clean_and_evaluate(documents(spark, texts), rules))
    seen_outcomes = set()
    for doc_id, text in enumerate(texts):
        violations = [
            reference_first_violation(line, rules) for line in text.split("\n")
        ]
        clean_text = "\n".join(
            line
            for line, violation in zip(text.split("\n"), violations)
            if not violation
        )
        n_words, word_chars, _, _, n_repeated, _ = reference_metrics(text)
        passes_base_rules = n_words >= 20 and 2 * n_repeated <= n_words
        expected_kept = (
            passes_base_rules
            and 100 * reference_metrics(clean_text)[1] >= 60 * word_chars
        )
        assert (actual[doc_id].clean_text, actual[doc_id].kept) == (
            clean_text,
            expected_kept,
        )
        for rule in ("navigation", "boilerplate", "punctuation"):
            assert actual[doc_id][f"n_{rule}_lines"] == violations.count(rule)
        seen_outcomes |= {expected_kept, *violations}
    assert len(seen_outcomes) == 6
