"""The recommendations table is joined without a shuffle, and page lookups avoid a full scan."""

import pytest

from seealso.operators.hybrid import blend_stored_scores
from seealso.settings import CONTENT_V2, NAVIGATION
from seealso.sources import buckets
from seealso.sources.outputs import Outputs
from seealso.sources.recommendations import WriteStats, insert_new_recommendations
from seealso.sources.schemas import RECOMMENDATIONS
from tests.support import (
    assert_results_equal,
    make_df,
    sum_plan_metric,
    get_executed_plan,
)

SCORES_SCHEMA = "page_id_x bigint, page_id_y bigint, algorithm string, score double"


def make_scores_df(spark, start: int, end: int, algorithm: str, length: int = 10):
    pair_exprs = (
        f"id div {length} page_id_x",
        "pmod(xxhash64(id), 1000000000) page_id_y",
    )
    return spark.range(start, end).selectExpr(
        *pair_exprs, f"'{algorithm}' algorithm", "id % 97 / 100 score"
    )


@pytest.fixture
def table(large_cluster, tmp_path):
    return Outputs(large_cluster, tmp_path / "it's 100% odd").recommendations


def test_anti_join_and_blend_do_not_shuffle_stored_rows(large_cluster, table):
    table.add_scores(make_scores_df(large_cluster, 0, 3_000, CONTENT_V2))
    large_cluster.conf.set("spark.sql.shuffle.partitions", 53)
    table.add_scores(make_scores_df(large_cluster, 0, 500, NAVIGATION))
    table.replace_scores(
        NAVIGATION, make_scores_df(large_cluster, 2_000, 4_000, NAVIGATION)
    )
    batch_df = make_scores_df(large_cluster, 1_900, 2_100, NAVIGATION)

    with table.bucketed() as stored_df:
        assert_results_equal(stored_df, table.read())
        new_df = table.join_stored(table.in_buckets(batch_df), stored_df, "left_anti")
        assert sum_plan_metric(new_df, "Exchange", "shuffleRecordsWritten") == 200
        assert_results_equal(
            new_df, make_scores_df(large_cluster, 1_900, 2_000, NAVIGATION)
        )
        assert "Exchange" not in get_executed_plan(blend_stored_scores(stored_df))
        assert_results_equal(
            blend_stored_scores(stored_df), blend_stored_scores(table.read())
        )
    assert not large_cluster.catalog.listTables()


def test_duplicate_check_shuffles_batch_once(large_cluster, table, written_plans):
    algorithms = ["", "it's", "a/b\\c=%41 é", "X", "x"]
    table.add_scores(
        make_df(
            large_cluster, SCORES_SCHEMA, [(1, 2, name, 0.5) for name in algorithms[:4]]
        )
    )
    batch_df = make_df(
        large_cluster, SCORES_SCHEMA, [(1, 2, name, 0.25) for name in algorithms]
    )
    assert insert_new_recommendations(table, batch_df) == WriteStats(5, 4, 1)
    assert (
        "Bucketed: true" in written_plans[1] and written_plans[1].count("Exchange") == 1
    )


def test_unbucketed_table_accepts_inserts_and_is_bucketed_on_compaction(
    spark, tmp_path
):
    outputs = Outputs(spark, tmp_path)
    batch_df = make_scores_df(spark, 0, 20, "x")
    unbucketed = outputs.table(
        "recommendations", RECOMMENDATIONS, partition_by=["algorithm"]
    )
    unbucketed.replace(
        make_scores_df(spark, 0, 5, "x").selectExpr(
            "*", "page_id_y rec_id", "now() loaded_at"
        )
    )
    assert insert_new_recommendations(outputs.recommendations, batch_df) == WriteStats(
        20, 5, 15
    )
    outputs.recommendations.compact()
    with outputs.recommendations.bucketed() as stored_df:
        assert stored_df.count() == 20 and "Exchange" not in get_executed_plan(
            blend_stored_scores(stored_df)
        )


def test_page_lookup_scans_few_row_groups(large_cluster, table, monkeypatch):
    monkeypatch.setattr(buckets, "ROW_GROUP_BYTES", 32 * 2**10)
    scores_df = make_scores_df(large_cluster, 0, 200_000, "x", length=2)
    table.add_scores(scores_df)
    result_df = table.scores().where("page_id_x IN (54321)")
    assert_results_equal(result_df, scores_df.where("page_id_x = 54321"))
    assert sum_plan_metric(result_df, "Scan parquet", "numOutputRows") < 4_000


def test_skewed_page_is_distributed_evenly_across_buckets(large_cluster, table):
    table.add_scores(make_scores_df(large_cluster, 0, 20_000, "x", length=20_000))
    file_counts_df = (
        table.read().selectExpr("input_file_name() file").groupBy("file").count()
    )
    row_counts = [count for _, count in file_counts_df.collect()]
    assert len(row_counts) >= 8 and max(row_counts) < 1.3 * min(row_counts)
