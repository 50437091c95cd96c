"""Tests that skew-handling operators return the same results as a naive implementation."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seealso.operators import long_groups, skew
from seealso.operators.baskets import (
    collect_baskets,
    count_mixed_pairs,
    count_pairs,
    pair_occurrences,
)
from seealso.operators.ranking import number_rows, rank_all, with_unique_ids
from tests.support import make_df, rows

pytestmark = pytest.mark.usefixtures("tight_limits")

SIZES = [1, 2, 4, 5, 11, 60]
GROUPS = {size: random.Random(size).choices(range(-20, 20), k=size) for size in SIZES}
PAIRS = Counter(
    pair for items in GROUPS.values() for pair in combinations(sorted(set(items)), 2)
)


@pytest.fixture
def members(spark):
    records = [
        (g, i, i if i % 3 else None) for g, items in GROUPS.items() for i in items
    ]
    return make_df(spark, "basket bigint, item bigint, listed bigint", records)


@pytest.fixture
def baskets(members):
    return collect_baskets(
        skew.split_hot_keys(members, ["basket"]), ["basket"], items="item"
    )


@pytest.fixture
def small_partitions(spark):
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def shuffled_joins(spark, small_partitions):
    """Disable automatic broadcast joins to simulate joining two large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("listed_keys", [0, 10])
def test_split_hot_keys_isolates_only_keys_above_threshold(
    members, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    split = skew.split_hot_keys(members, ["basket"])
    assert rows(split.hot.groupBy("basket").count()) == [(60, 60)]
    assert rows(split.union()) == rows(members)


def test_counts_pairs_in_short_long_and_hot_groups(baskets):
    assert {
        (a, b): n for a, b, n in rows(count_pairs(baskets, ["basket"], "items"))
    } == PAIRS
    assert rows(baskets.where("first_row").select("basket")) == [
        (size,) for size in SIZES
    ]
    assert baskets.agg(F.max(F.size("items"))).first()[0] <= skew.HOT_KEY_ROWS


def test_long_group_pairs_are_spread_across_partitions(baskets):
    pairs_df = pair_occurrences(
        baskets.where("basket = 60"), ["basket"], "items", by=[]
    )
    assert pairs_df.select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("min_count", [1, 2, 3])
def test_frequent_pair_counts_match_brute_force(baskets, min_count):
    actual = rows(
        long_groups.count_frequent_pairs(baskets, ["basket"], "items", min_count)
    )
    assert actual == sorted((*pair, n) for pair, n in PAIRS.items() if n >= min_count)


def test_counts_candidate_pairs_in_long_and_short_groups(spark, baskets, monkeypatch):
    monkeypatch.setattr(long_groups, "MAX_SET_ASIDE", 2)
    candidates = [(x, y) for x in range(-21, 20) for y in range(-21, 20)]
    df = make_df(spark, "x bigint, y bigint", candidates)
    counts_df = long_groups.count_candidate_pairs(
        df, ["x", "y"], baskets, ["basket"], "items"
    )
    assert rows(counts_df) == [
        (x, y, PAIRS[min(x, y), max(x, y)]) for x, y in candidates
    ]


def test_top_pair_candidates_include_top_k_pairs_for_every_item(baskets):
    counts_df = long_groups.count_top_pair_candidates(
        baskets, ["basket"], "items", partners=3
    )
    actual = {(a, b): n for a, b, n in rows(counts_df)}
    assert actual.items() < PAIRS.items()
    for item in range(-20, 20):
        ranked = sorted(
            (n, sum(pair) - item, pair) for pair, n in PAIRS.items() if item in pair
        )
        assert all(pair in actual for *_, pair in ranked[-3:])


def test_mixed_pair_counts_match_brute_force(members):
    split = skew.split_hot_keys(members, ["basket"])
    baskets_df = collect_baskets(split, ["basket"], few="listed", many="item")
    item_sets = map(set, GROUPS.values())
    expected = Counter(
        (a, b) for items in item_sets for a in items if a % 3 for b in items
    )
    actual = rows(count_mixed_pairs(baskets_df, ["basket"], "few", "many"))
    assert {(a, b): n for a, b, n in actual} == expected


def test_salted_join_matches_plain_join_and_spreads_hot_key(members):
    left_df = members.selectExpr("basket", "basket size", "item a")
    right_df = members.selectExpr("basket", "basket size", "item b")
    joined_df = skew.salted_join(left_df, right_df, "basket", "size", "b")
    assert rows(joined_df) == rows(left_df.join(right_df, ["basket", "size"]))
    assert (
        joined_df.where("basket = 60").select(F.spark_partition_id()).distinct().count()
        > 4
    )


@pytest.mark.usefixtures("shuffled_joins")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_plain_join_and_spreads_only_hot_key(spark, members, how):
    counts_df = make_df(
        spark, "basket bigint, count bigint", [(size, size) for size in SIZES[1:]]
    )
    joined_df = skew.skew_join_with_counts(members, counts_df, "basket", ["item"], how)
    actual = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = members.join(counts_df, "basket", how).collect()
    assert Counter(row[:-1] for row in actual) == Counter(map(tuple, expected))
    partitions_per_key = Counter(
        basket for basket, _ in {(row.basket, row.task) for row in actual}
    )
    assert partitions_per_key.pop(60) > 2 and set(partitions_per_key.values()) == {1}


@pytest.mark.usefixtures("small_partitions")
def test_row_numbers_and_ranks_are_consecutive_across_partitions(spark):
    records = [(int(n % 10 == 0), n * n) for n in range(200)]
    df = make_df(spark, "page bigint, value bigint", records)
    assert rows(number_rows(df, ["value"], "n")) == sorted(
        (*record, n) for n, record in enumerate(records, start=1)
    )
    assert rows(rank_all(df, ["page"], [F.desc("value")])) == sorted(
        (page, value, sum(p == page and v >= value for p, v in records))
        for page, value in records
    )


def test_generated_ids_are_unique_and_bounded(spark):
    ids = [
        new_id
        for _, new_id in rows(with_unique_ids(spark.range(1000), "new", above=50))
    ]
    assert len(set(ids)) == 1000
    assert 50 < min(ids) and max(ids) < 10_000
