"""Tests for the size-bounded Bloom filter that prunes unreferenced texts before the shuffle."""

import pytest

from seealso.operators import bloom
from seealso.operators.whitelist import attach_texts, join_revision_text
from tests.support import assert_results_equal, sum_plan_metric


@pytest.mark.parametrize(
    ("max_bytes", "most_mistakes"), [(2**20, 500), (2**11, 45_000), (8, 1e5)]
)
def test_no_false_negatives_at_any_filter_size(
    spark, monkeypatch, max_bytes, most_mistakes
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", max_bytes)
    bloom_filter = bloom.BloomFilter(spark.range(0, 100_000, 20), "id")
    filtered_df = bloom_filter.screen(
        spark.range(100_000).selectExpr("int(id) narrower"), "narrower"
    )
    true_positives, total = filtered_df.selectExpr(
        "count_if(narrower % 20 = 0)", "count(*)"
    ).first()
    assert bloom_filter.n_bytes <= max_bytes and filtered_df.columns == ["narrower"]
    assert true_positives == 5_000 and total - true_positives <= most_mistakes


def test_empty_filter_rejects_all_rows(spark):
    assert (
        bloom.BloomFilter(spark.range(0), "id").screen(spark.range(99), "id").isEmpty()
    )


def test_shuffle_size_scales_with_selected_texts_not_full_history(large_cluster):
    revisions_df = large_cluster.range(0, 1_000, 2).selectExpr(
        "id page_id", "id rev_text_id"
    )
    text_expr = "binary(array_join(transform(sequence(1, 10), n -> sha2(concat(id, '.', n), 256)), ''))"
    shuffle_bytes = []
    for n_texts in (1_000, 20_000):
        texts_df = large_cluster.range(n_texts).selectExpr(
            "id old_id", f"{text_expr} old_text"
        )
        joined_df = attach_texts(revisions_df, texts_df)
        shuffle_bytes.append(
            sum_plan_metric(joined_df, "Exchange", "shuffleBytesWritten")
        )
    assert shuffle_bytes[1] < 1.4 * shuffle_bytes[0]
    assert_results_equal(joined_df, join_revision_text(revisions_df, texts_df))
