"""Rule-based quality filtering: remove bad lines, then evaluate documents by how much they lose."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.llm.columns import (
    array_sum,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>=~^]{2,}+"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]|[:;]\s*+$"""
MENU_SEPARATOR_PATTERN = r"\s[|>›·•](?=\s|$)"

# Navigation link labels, matched against the whole line.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that mark a short line as a legal or technical notice.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_mark_runs_per_word: float = 0.3
    max_words_per_menu_item: int = 3
    navigation_lines: tuple[str, ...] = NAVIGATION_LINES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 25

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 40


def clean_and_evaluate(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    A line is removed by the first rule it violates and counted in ``n_<rule>_lines``:

    * navigation: it is a list of short menu items or a common link label;
    * boilerplate: it is short and contains a boilerplate phrase;
    * punctuation: it has no sentence-ending punctuation, or too many punctuation runs.

    A document is rejected if the removed lines (``lost_chars``) make up too much of its
    ``word_chars``, or if it is ``base_failed``: ``n_words`` is too low, or ``n_repeat_words``,
    the number of words covered by repeated trigrams, is too high. ``n_symbols`` and
    ``n_dup_lines`` are informational only. All metrics are computed on the original text.

    Rows are evaluated independently without a shuffle, so duplicate rows get the same result and
    empty input produces empty output. Null text is treated as empty, has no words and is
    rejected. A value exactly at a threshold passes. Other columns pass through unless an output
    column has the same name and overwrites them.
    """
    text = text_or_empty()
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(line.alias("text"), words(line).alias("words")),
    )
    flagged_lines = F.transform(
        lines, lambda line: line.withField("fault", _first_violated_rule(line, rules))
    )
    metrics = with_struct_fields(
        docs,
        evaluate_once(
            flagged_lines, lambda flagged: _compute_quality_metrics(text, flagged)
        ),
    )

    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeated_percent * n_words
    )
    exceeds_max_loss = 100 * F.col("lost_chars") > rules.max_lost_percent * F.col(
        "word_chars"
    )
    return metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_max_loss}
    )


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule a line violates, or null if it passes or is blank."""
    text = line["text"]
    n_words = F.size(line["words"])
    is_short = n_words <= rules.max_notice_words
    is_menu = evaluate_once(
        F.regexp_count(text, F.lit(MENU_SEPARATOR_PATTERN)),
        lambda n_seps: (n_seps >= 2)
        & (n_words - n_seps <= rules.max_words_per_menu_item * (n_seps + 1)),
    )
    is_link = is_short & text.rlike(
        rf"(?iU)^\W*+{_build_alternation_regex(rules.navigation_lines)}\W*+$"
    )
    is_boilerplate = is_short & text.rlike(
        f"(?iU){_build_alternation_regex(rules.boilerplate_phrases)}"
    )
    allowed_runs = F.greatest(F.lit(1), rules.max_mark_runs_per_word * n_words)
    has_excess_punctuation = (
        F.regexp_count(text, F.lit(PUNCTUATION_RUN_PATTERN)) > allowed_runs
    )
    return (
        F.when(n_words == 0, None)
        .when(is_menu | is_link, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~text.rlike(SENTENCE_END_PATTERN) | has_excess_punctuation, "punctuation")
    )


def _build_alternation_regex(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _compute_quality_metrics(text: Column, lines: Column) -> Column:
    def count_word_chars(subset: Column) -> Column:
        return array_sum(
            F.transform(
                subset["words"], lambda tokens: F.length(F.array_join(tokens, ""))
            )
        )

    def count_violations(rule: str) -> Column:
        return F.size(F.filter(lines["fault"], lambda violation: violation == rule))

    non_blank_lines = F.filter(lines, lambda line: F.size(line["words"]) > 0)["text"]
    counts = {
        "n_words": array_sum(F.transform(lines["words"], F.size)),
        "word_chars": count_word_chars(lines),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": evaluate_once(
            F.flatten(lines["words"]), _count_repeated_words
        ),
        "n_navigation_lines": count_violations("navigation"),
        "n_boilerplate_lines": count_violations("boilerplate"),
        "n_punctuation_lines": count_violations("punctuation"),
        "lost_chars": count_word_chars(
            F.filter(lines, lambda line: line["fault"].isNotNull())
        ),
    }
    valid_lines = F.filter(lines, lambda line: line["fault"].isNull())["text"]
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        F.array_join(valid_lines, "\n").alias("clean_text"),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting integers is much cheaper than sorting strings, so each trigram is first packed into a
    long, with its hash in the high 32 bits and its start position in the low 32 bits. Only
    trigrams with matching hashes are then compared as text.
    """

    def trigram_at(start: Column) -> Column:
        return F.slice(tokens, start, 3)

    def unpack_start(packed: Column) -> Column:
        return packed.bitwiseAND(0x7FFFFFFF).cast("int")

    packed_hashes = F.transform(
        F.sequence(F.lit(1), F.size(tokens) - 2),
        lambda start: F.shiftleft(F.hash(trigram_at(start)).cast("long"), 32).bitwiseOR(
            start
        ),
    )
    candidates = F.transform(
        _filter_duplicate_keys(packed_hashes, lambda packed: F.shiftright(packed, 32)),
        lambda packed: F.struct(
            trigram_at(unpack_start(packed)).alias("words"),
            unpack_start(packed).alias("start"),
        ),
    )
    starts = _filter_duplicate_keys(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    covered = F.flatten(F.transform(starts, lambda start: F.sequence(start, start + 2)))
    return F.when(F.size(tokens) > 3, F.size(F.array_distinct(covered))).otherwise(0)


def _filter_duplicate_keys(items: Column, key) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must order them by key."""
    return evaluate_once(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(F.get(sorted_items, i - 1)))
            | (key(item) == key(F.get(sorted_items, i + 1))),
        ),
    )
