"""Tests that the main jobs' physical plans avoid operators that do not scale to a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from seealso.operators import audiences, skew
from seealso.operators.navigation import normalize_scores
from seealso.operators.vectors import build_page_vectors, with_pair_vectors
from seealso.plans import content, corpus, navigation, traffic, whitelist
from seealso.settings import WhitelistRules
from tests.support import (
    assert_results_equal,
    get_reference_sql,
    get_executed_plan,
    run_sql,
)

FORBIDDEN_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
BLOOM_FILTER_BROADCAST = re.compile(r"BroadcastExchange .*\n.*\n.*parquet \[bloom_row#")
WINDOW_WITHOUT_PARTITION = re.compile(
    r"Window \[.*\n.*Sort .*\n.*Exchange SinglePartition"
)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("job", [content.similar_page_pairs])
def test_no_cross_join_forced_broadcast_or_global_window(
    large_cluster, awkward_site, written_plans, job
):
    written_plans.append(get_executed_plan(job(large_cluster, awkward_site)))
    for plan in written_plans:
        assert not [node for node in FORBIDDEN_OPERATORS if node in plan]
        assert plan.count("BroadcastExchange") == len(
            BLOOM_FILTER_BROADCAST.findall(plan)
        )
        assert not WINDOW_WITHOUT_PARTITION.search(plan)


def test_sessionize_without_skew_uses_one_shuffle_and_pruned_scan(
    large_cluster, awkward_site
):
    plan = get_executed_plan(traffic.sessionize_hits(large_cluster, awkward_site))
    assert plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(ts," in plan and "LessThan(ts," in plan
    assert "received_at" not in plan


def test_lookup_is_broadcast_only_within_size_limit(large_cluster):
    df = large_cluster.range(1000)
    assert "Broadcast" in get_executed_plan(
        df.join(skew.broadcast_if_small(large_cluster.range(1)), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        df.join(skew.broadcast_if_small(df), "id")
    )


def test_normalize_scores_uses_skew_join_for_hot_page(large_cluster):
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        large_cluster.conf.set(f"spark.sql.adaptive.{setting}", "10k")
    scores_df = large_cluster.range(0, 60_000, 1, 6).selectExpr(
        "if(id % 20 = 0, id, 1) page_id_x", "double(hash(id)) score"
    )
    normalized_df = normalize_scores(scores_df)
    normalized_df.collect()
    assert "skew=true" in get_executed_plan(normalized_df)


@pytest.mark.parametrize("ends", [("0L", "id"), ("id", "0L")], ids=["source", "target"])
def test_pair_vector_join_spreads_hot_page_across_partitions(large_cluster, ends):
    large_cluster.conf.set("spark.sql.adaptive.enabled", False)
    pages_df = large_cluster.range(40_000)
    vectors_df = build_page_vectors(
        pages_df.selectExpr("id page_id", "1 term", "1D weight")
    )
    joined_df = with_pair_vectors(
        pages_df.selectExpr(*ends).toDF("page_id_x", "page_id_y"), vectors_df
    )
    for side in "xy":
        assert re.search(
            rf"Join \[page_id_{side}#\w+, lane_{side}#", get_executed_plan(joined_df)
        )
    partition_sizes = dict(joined_df.groupBy(F.spark_partition_id()).count().collect())
    assert (
        sum(partition_sizes.values()) == 40_000
        and max(partition_sizes.values()) < 14_000
    )


def test_jobs_with_stored_whitelist_do_not_read_edit_history(
    spark, awkward_site, tmp_path
):
    whitelist.build_whitelist(spark, awkward_site, str(tmp_path))
    for name in ("page_hits", "stop_words"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_site}/{name}.parquet")
    rules = WhitelistRules(whitelist_from=str(tmp_path))
    for job in (navigation.count_pair_stats, corpus.tfidf_weights):
        result_df = job(spark, str(tmp_path), rules=rules)
        assert_results_equal(result_df, run_sql(awkward_site, get_reference_sql(job)))


def test_audience_join_spreads_hot_page_across_partitions(large_cluster):
    large_cluster.conf.set("spark.sql.adaptive.enabled", False)
    reads_df = large_cluster.range(40_000).selectExpr("0L page_id", "id user_id")
    audience_sizes = ("40000L readers_a", "50000L readers_b")
    pairs_df = large_cluster.range(1, 6).selectExpr(
        "0L item_a", "id item_b", *audience_sizes
    )
    exploded_df = audiences._explode_smaller_audience(pairs_df, reads_df)
    partition_sizes = dict(
        exploded_df.groupBy(F.spark_partition_id()).count().collect()
    )
    assert exploded_df.select("page_id_y", "user_id").distinct().count() == 200_000
    assert (
        sum(partition_sizes.values()) == 200_000
        and max(partition_sizes.values()) < 70_000
    )
