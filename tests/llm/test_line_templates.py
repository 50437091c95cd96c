"""Tests for recurring line templates. All names and addresses used here are fictitious."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from seealso.llm.line_templates import (
    TemplateTreeConfig,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    random_sentence,
    with_extra_columns,
)

TREE = TemplateTreeConfig(leading_tokens=2, min_documents=3)


def reference_recurring_lines(texts, config):
    """Find recurring lines and their templates with a pure-Python reference implementation."""

    def mask_tokens(tokens):
        masked = [
            "<*>" if re.search(r"[0-9@]|://", token) else token for token in tokens
        ]
        return tokens if set(masked) == {"<*>"} else masked

    positions = defaultdict(set)
    for doc, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            if line:
                positions[line].add((doc, line_no))
    tokens = {line: mask_tokens(line.split()) for line in positions}
    fields = {line: set(enumerate(tokens[line])) for line in positions}
    min_constants = {
        line: math.ceil(config.min_constant_share * len(tokens[line]))
        for line in positions
    }

    def count_documents(lines):
        return len({doc for line in lines for doc, _ in positions[line]})

    def hash_line(line):
        return int.from_bytes(xxhash.xxh64_digest(line.encode(), seed=42), signed=True)

    leaves = defaultdict(set)
    similar_groups = defaultdict(set)
    template_groups = defaultdict(set)

    def match_representative(line, bucket):
        representative = min(bucket, key=hash_line)
        if len(fields[line] & fields[representative]) >= min_constants[line]:
            similar_groups[representative].add(line)

    def group_by_top_fields(group, is_leaf):
        for line in group:
            lines_by_field = {
                field: [other for other in group if field in fields[other]]
                for field in fields[line]
            }
            support = {
                field: sum(count_documents([other]) for other in lines_by_field[field])
                for field in lines_by_field
            }
            frequent_fields = [
                field
                for field in lines_by_field
                if support[field] >= config.min_documents
            ]
            frequent_fields.sort(key=lambda field: (-support[field], field))
            if len(frequent_fields) >= min_constants[line]:
                template_groups[
                    len(tokens[line]), frozenset(frequent_fields[: min_constants[line]])
                ].add(line)
            for field in frequent_fields[min_constants[line] - 1 :] if is_leaf else []:
                match_representative(line, lines_by_field[field])

    def split_segments(line):
        n = len(tokens[line])
        n_segments = len(tokens[line]) - min_constants[line] + 1
        bounds = [i * n // n_segments for i in range(n_segments + 1)]
        return [
            (n, start, *tokens[line][start:end])
            for start, end in zip(bounds, bounds[1:])
        ]

    lines_by_segment = defaultdict(list)
    for line in positions:
        for segment in split_segments(line):
            lines_by_segment[segment] += [line] * len(positions[line])
    for line in positions:
        frequent_segments = [
            segment
            for segment in split_segments(line)
            if len(lines_by_segment[segment]) >= config.min_documents
        ]
        if not frequent_segments:
            continue
        for segment in frequent_segments:
            match_representative(line, lines_by_segment[segment])
        leaves[
            max(
                frequent_segments,
                key=lambda segment: (len(lines_by_segment[segment]), segment),
            )
        ].add(line)
        path = [re.sub(r".*([0-9@]|://).*", "<*>", token) for token in tokens[line]]
        leaves[len(path), *path[: config.leading_tokens]].add(line)
    for groups in (leaves, similar_groups):
        for group in groups.values():
            group_by_top_fields(group, groups is leaves)

    candidates = defaultdict(list)
    for lines in template_groups.values():
        if count_documents(lines) >= config.min_documents:
            columns = zip(*(tokens[line] for line in lines))
            template = " ".join(
                column[0] if len(set(column)) == 1 else "<*>" for column in columns
            )
            for line in lines:
                candidates[line].append((count_documents(lines), template))
    return {
        (*position, max(candidates[line])[1])
        for line in candidates
        for position in positions[line]
    }


def brute_force_recurring_lines(texts, config):
    """Return the (doc, line_no) of every line that recurs under any choice of wildcards."""
    positions_by_template = defaultdict(set)
    for doc, text in enumerate(texts):
        for line_no, line in enumerate(text.split("\n")):
            masked = [
                "<*>" if re.search(r"[0-9@]|://", token) else token
                for token in line.split()
            ]
            tokens = line.split() if set(masked) == {"<*>"} else masked
            n_constants = math.ceil(config.min_constant_share * len(tokens))
            for constants in combinations(enumerate(tokens), n_constants or 1):
                positions_by_template[len(tokens), constants].add((doc, line_no))
    recurring = (
        positions
        for positions in positions_by_template.values()
        if len(dict(positions)) >= config.min_documents
    )
    return set().union(*recurring)


def fill_template(template, n_lines, n_values=300):
    """Generate lines by replacing each ``<*>`` with one of ``n_values`` random words."""
    rng = random.Random(template)
    values = [
        random_sentence(seed, 3).replace(" ", "")[:-1] for seed in range(n_values)
    ]
    return [
        re.sub(r"<\*>", lambda _: rng.choice(values), template) for _ in range(n_lines)
    ]


def count_lines_per_template(spark, lines):
    recurring_df = find_recurring_lines(documents(spark, lines), TemplateTreeConfig())
    return Counter(row.template for row in recurring_df.collect())


def test_templates_match_reference_and_approximate_brute_force(spark):
    rng = random.Random(2)
    tokens = [*"abcdefghij", "7", "x9"]
    weights = [30, 15, *[1] * 10]
    texts = [
        "\n".join(
            " ".join(rng.choices(tokens, weights, k=rng.randint(0, 6)))
            for _ in range(8)
        )
        for _ in range(120)
    ]
    actual = find_recurring_lines(documents(spark, texts), TREE).collect()
    expected = reference_recurring_lines(texts, TREE)
    assert {(row.doc.id, row.line_no, row.template) for row in actual} == expected
    assert 100 < len(expected) < 700

    positions = {match[:2] for match in expected}
    all_positions = brute_force_recurring_lines(texts, TREE)
    assert positions <= all_positions and len(positions) >= 0.9 * len(all_positions)


@pytest.mark.parametrize("n_documents", [100, 10_000])
def test_word_fields_remain_wildcards_as_corpus_grows(spark, n_documents):
    template = "This page was last edited by <*> in <*> for our readers."
    counts = count_lines_per_template(spark, fill_template(template, n_documents))
    assert counts.total() == n_documents
    assert set(counts) == {template}


def test_finds_rare_template_sharing_values_with_frequent_template(spark):
    expected_counts = {
        "This page was last edited by <*> in <*> for our readers.": 1_000,
        "This page was first written by <*> in <*> as a draft.": 5,
    }
    below_threshold = fill_template(
        "This page was never read by <*> in <*> or anywhere else.", 4, 30
    )
    lines = [
        line
        for template, n in expected_counts.items()
        for line in fill_template(template, n, 30)
    ]
    counts = count_lines_per_template(spark, lines + below_threshold)
    assert counts.total() == len(lines)
    assert counts == expected_counts


def test_detects_word_fields_in_leading_tokens(spark):
    names = fill_template("<*>", 1_000, 100_000)
    lines = [
        f"Posted by {name} on day {i} at {name}@example.org"
        for i, name in enumerate(names)
    ]
    lines += [f"Posted by ada on day {i} at ada@example.org" for i in range(50)]
    thanks_template = "<*> <*> <*> has read this page and left a note of thanks for <*>"
    counts = count_lines_per_template(
        spark,
        lines
        + fill_template(thanks_template, 5)
        + fill_template("<*> <*> was here", 9),
    )
    assert counts == {"Posted by <*> on day <*> at <*>": 1_050, thanks_template: 5}


def test_splits_tokens_on_ascii_whitespace(spark):
    lines = [
        "No. 1 of all",
        " No.\t22  of all\r",
        "No.\x0ba@b\x0cof \t all ",
        "No. 4 of\xa0all",
    ]
    recurring_df = find_recurring_lines(
        documents(spark, [f" \t\n{line}" for line in lines]), TREE
    )
    assert {
        (row.doc.id, row.line_no, row.template) for row in recurring_df.collect()
    } == {(doc, 1, "No. <*> of all") for doc in range(3)}


def test_masks_variable_fields_and_drops_matching_lines(spark):
    names = ["ada", "bo", "cy", "di"]
    bodies = [f"{random_sentence(i, 30)}\n{i} {i}.5 1{i}" for i in range(4)]
    bodies[0] += "\n" + "\nsame line" * 3
    texts = [
        f"Posted by {name} on day {i} at {name}@example.org\n{bodies[i]}"
        for i, name in enumerate(names)
    ]
    docs = documents(spark, texts)
    assert {row.template for row in find_recurring_lines(docs, TREE).collect()} == {
        "Posted by <*> on day <*> at <*>"
    }
    cleaned = collect_by_doc_id(drop_recurring_lines(docs, TREE))
    assert [tuple(cleaned[i]) for i in range(4)] == [
        (i, bodies[i], 1) for i in range(4)
    ]


def test_drops_hot_line_in_every_salt_bucket(spark, tight_limits):
    bodies = [random_sentence(i, 30) for i in range(60)]
    texts = [f"{text}\nPrinted on day {i} of the year" for i, text in enumerate(bodies)]
    cleaned = collect_by_doc_id(drop_recurring_lines(documents(spark, texts), TREE))
    assert [tuple(cleaned[i]) for i in range(60)] == [
        (i, bodies[i], 1) for i in range(60)
    ]


def test_keeps_duplicated_text_in_document_with_lowest_id(spark):
    text = f"{random_sentence(1, 30_000)}\n{random_sentence(2, 20)}"
    cleaned = collect_by_doc_id(
        drop_recurring_lines(documents(spark, [(i, text) for i in (7, 3, 9)]), TREE)
    )
    assert [cleaned[i].text for i in (3, 7, 9)] == [text, "", ""]


WORK = f"{random_sentence(1, 40)}\n{random_sentence(2, 40)}"
FOOTER = "All of this page is the work of its own authors."
UNIQUE_TEXTS = [
    random_sentence(10, 3),
    *(random_sentence(10 + i, 60) for i in range(1, 7)),
]
QUOTE_AND_FOOTER_TEXTS = [f"{random_sentence(3, 300)}\n{WORK}", *[WORK] * 6]
QUOTE_AND_FOOTER_TEXTS += [f"{text}\n{FOOTER}" for text in UNIQUE_TEXTS]


def test_keeps_quoted_text_once_and_drops_footer_even_from_short_page(spark):
    cleaned = collect_by_doc_id(
        drop_recurring_lines(documents(spark, QUOTE_AND_FOOTER_TEXTS))
    )
    assert [cleaned[i].text for i in range(14)] == [
        random_sentence(3, 300),
        WORK,
        *[""] * 5,
        *UNIQUE_TEXTS,
    ]


@pytest.mark.parametrize(("keep_once_from", "untouched"), [(0, {0, 7}), (None, set())])
def test_keep_once_can_apply_to_all_or_no_templates(spark, keep_once_from, untouched):
    cleaned = drop_recurring_lines(
        documents(spark, QUOTE_AND_FOOTER_TEXTS), TREE, keep_once_from
    )
    assert collect_by_doc_id(cleaned.where("n_dropped_lines = 0")).keys() == untouched


def test_handles_edge_case_rows_and_extra_columns(spark):
    footer_rows = [
        (i, f"{random_sentence(n, 9)}\nthe end") for n, i in enumerate((None, None, 2))
    ]
    docs = documents(spark, [(None, None), *[(1, "only here")] * 3, *footer_rows])
    extra_columns = "doc", "finding", "fields", "leaf", "n_dropped_lines"
    rows = drop_recurring_lines(
        with_extra_columns(docs, *extra_columns), TREE
    ).collect()
    assert Counter(
        (row.doc_id, row.text, row.n_dropped_lines) for row in rows
    ) == Counter(
        [
            (None, "", 0),
            *[(1, "only here", 0)] * 3,
            *((i, text[:-8], 1) for i, text in footer_rows),
        ]
    )
    assert {(row.doc, row.finding, row.fields, row.leaf) for row in rows} == {
        ("extra",) * 4
    }
    assert drop_recurring_lines(documents(spark, []), TREE).count() == 0
