"""Tests for near-duplicate detection using a Jaccard similarity join on word shingles."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from seealso.llm import set_join
from seealso.llm.count_tree import CountTree
from seealso.llm.near_copies import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.llm.support import documents, random_sentence, with_extra_columns


def shingles(text, size):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def linked_pairs(sets, threshold_pct):
    pairs = combinations(enumerate(sets), 2)
    return {
        (i, j)
        for (i, x), (j, y) in pairs
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def assert_matches_reference(spark, texts, threshold_pct=80, shingle_size=5):
    sets = [shingles(text, shingle_size) for text in texts]
    labels = np.arange(len(texts))
    for pair in linked_pairs(sets, threshold_pct):
        low, high = sorted(labels[list(pair)])
        labels[labels == high] = low
    actual = find_near_duplicate_groups(
        documents(spark, texts), threshold_pct, shingle_size
    ).collect()
    assert sorted(
        (row.doc.id, row.n_shingles, row.component_id, row.kept) for row in actual
    ) == [(i, len(sets[i]), label, i == label) for i, label in enumerate(labels)]
    return labels


def make_near_duplicates(count, seed):
    """Generate texts by editing a few words of earlier ones, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = [random_sentence(i, rng.randint(15, 90)).split() for i in range(6)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = [rng.choice("pqrstu")]
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_count_tree_prunes_dissimilar_sets_without_false_negatives():
    rng = np.random.default_rng(0)
    sets = [rng.integers(-(2**62), 2**62, size) for size in rng.integers(10, 600, 500)]
    tree = CountTree(sets)
    candidate_lists = [
        tree.candidates(tokens[: -(len(tokens) // 5)], 80) for tokens in sets
    ]
    assert all(i in candidates for i, candidates in enumerate(candidate_lists))
    assert sum(map(len, candidate_lists)) < 2 * len(sets)


def test_handles_threshold_letter_case_whitespace_and_short_texts(spark):
    words = random_sentence(0, 104).split()
    long_text = random_sentence(1, 60_000)
    texts = [" ".join(words[:n]) for n in (104, 84, 67)] + [
        long_text,
        long_text + " more",
        "",
        " \n",
    ]
    texts += [
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    labels = assert_matches_reference(spark, texts)
    assert labels.tolist() == [0, 0, 2, 3, 3, 5, 6, 7, 7, 9, 10, 11, 12, 13, 14, 14]


@pytest.mark.parametrize("percent, size", [(80, 5), (93, 2)])
def test_finds_groups_spanning_many_cells(spark, monkeypatch, percent, size):
    monkeypatch.setattr(set_join, "CELL_VOLUME", 2_000)
    group_sizes = Counter(
        assert_matches_reference(
            spark, make_near_duplicates(400, percent), percent, size
        )
    )
    assert len(group_sizes) > 40 and max(group_sizes.values()) > 10


def test_salted_lookup_handles_hot_duplicate_groups_and_shingles(spark, tight_limits):
    duplicate_text = random_sentence(0, 40)
    shared_prefix = random_sentence(1, 40)
    texts = [duplicate_text, ""] * 40 + [f"{shared_prefix} {i}" for i in range(40)]
    assert sorted(Counter(assert_matches_reference(spark, texts)).values()) == [
        1
    ] * 40 + [40, 40]


def test_finds_all_similar_pairs_of_distinct_sets(spark, monkeypatch):
    monkeypatch.setattr(set_join, "CELL_VOLUME", 3_000)
    texts = make_near_duplicates(200, 1)
    sets = [shingles(text, 5) for text in texts]
    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    pairs_df, members_df = find_similar_pairs(documents(spark, texts))
    expected = [
        (i, j)
        for i, j in linked_pairs(sets, 80)
        if (canonical_ids[i], canonical_ids[j]) == (i, j)
    ]
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected) != []
    assert dict(members_df.collect()) == dict(enumerate(canonical_ids))


def test_handles_edge_case_rows_and_extra_columns(spark):
    text = random_sentence(0, 50)
    other = random_sentence(1, 50)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (5, text + " x"),
        (None, other),
        (6, None),
        (7, ""),
    ]
    docs = with_extra_columns(documents(spark, rows), "doc", "kept", "node", "size")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(tuple(row)[:3] for row in deduplicated_df.collect()) == Counter(
        (*row, "extra") for row in [(4, text), (None, other), (6, None), (7, "")]
    )
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_salted_join_spreads_hot_token_across_partitions(large_cluster):
    large_cluster.conf.set("spark.sql.adaptive.enabled", False)
    probes_df = large_cluster.range(40_000).selectExpr(
        "if(id = 0, 8, 7) token", "id node"
    )
    cells_df = large_cluster.range(5).selectExpr("7 token", "id host")
    joined_rows = (
        set_join._salted_token_join(probes_df, cells_df)
        .selectExpr("node", "host", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:2] for row in joined_rows) == [
        (n, h) for n in range(1, 40_000) for h in range(5)
    ]
    assert max(Counter(row[2] for row in joined_rows).values()) < len(joined_rows) / 3
