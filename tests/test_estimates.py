"""Approximate results stay within their stated error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from seealso.operators import audiences
from seealso.plans import estimates
from seealso.plans.score_steps_sql import COVIEW_COUNTS
from seealso.plans.traffic_sql import ARTICLES, sessions
from seealso.sources.outputs import Outputs
from tests.sample_site import SiteBuilder, at, path
from tests.support import make_df, rows, run_sql


def compute_exact_overlaps(reads, threshold=0.1) -> dict[tuple, float]:
    readers_by_page = defaultdict(set)
    for user, page in reads:
        readers_by_page[page].add(user)
    pages = sorted(
        page for page, readers in readers_by_page.items() if len(readers) >= 5
    )
    overlaps = {
        (x, y): len(readers_by_page[x] & readers_by_page[y])
        / len(readers_by_page[x] | readers_by_page[y])
        for x, y in combinations(pages, 2)
    }
    return {pair: overlap for pair, overlap in overlaps.items() if overlap >= threshold}


def test_approx_reader_counts_are_within_tolerance(spark, site):
    exact_sql = f"""
        WITH {ARTICLES}, {sessions("true")}
        SELECT page_id, period, count(DISTINCT user_id)
        FROM hits JOIN articles USING (page_path), unnest([strftime(ts, '%Y-%m'), 'all']) p(period)
        GROUP BY ALL"""
    estimated = rows(estimates.approx_page_readers(spark, site))
    for actual, expected in zip(estimated, rows(run_sql(site, exact_sql)), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2] == pytest.approx(expected[2], rel=0.05, abs=2)


def test_stored_hll_sketches_merge_across_months(spark, site, tmp_path):
    estimates.approx_page_readers(spark, site, str(tmp_path))
    schema = "page_id bigint, period string, sketch binary"
    sketches_df = Outputs(spark, tmp_path).table("reader_sketches", schema).read()
    summer_by_page = sketches_df.where(
        "period BETWEEN '2014-06' AND '2014-08'"
    ).groupBy("page_id")
    exact_sql = f"""
        WITH {ARTICLES}, {sessions("true")}
        SELECT page_id, count(DISTINCT user_id) FROM hits JOIN articles USING (page_path)
        WHERE strftime(ts, '%Y-%m') BETWEEN '2014-06' AND '2014-08' GROUP BY ALL"""
    estimated = dict(
        rows(summer_by_page.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))))
    )
    assert estimated == pytest.approx(
        dict(rows(run_sql(site, exact_sql))), rel=0.05, abs=2
    )


def test_sampled_coview_counts_are_within_tolerance(spark, site):
    exact = {(x, y): count for x, y, count in rows(run_sql(site, COVIEW_COUNTS))}
    sampled = {
        (x, y): n for x, y, n in rows(estimates.sampled_coview_counts(spark, site))
    }
    assert all(n == sampled[y, x] <= 10 * exact[x, y] for (x, y), n in sampled.items())
    frequent = {pair: count for pair, count in exact.items() if count >= 50}
    outliers = [
        pair
        for pair, n in frequent.items()
        if abs(sampled.get(pair, 0) - n) > 7 * math.sqrt(n)
    ]
    assert frequent and len(outliers) <= 6 + len(frequent) / 10


def test_approx_frequent_pairs_are_close_to_exact_top_k(spark, site):
    exact_sql = f"""
        WITH {sessions()} SELECT a.page_path, b.page_path AS other, count(*)
        FROM views a JOIN views b USING (user_id, session_start)
        WHERE a.page_path < b.page_path GROUP BY ALL"""
    exact = set(rows(run_sql(site, exact_sql)))
    actual = set(rows(estimates.approx_frequent_pairs(spark, site)))
    assert len(actual) == 100 and actual < exact
    assert max(row[2] for row in exact - actual) <= 1.1 * min(row[2] for row in actual)


def test_finds_frequent_pair_of_low_traffic_paths(spark, tmp_path):
    site = SiteBuilder()
    for user, titles in enumerate(
        [["A"], ["B"], ["C"]] * 5 + [["x", "y"], ["x", "y"], ["A", "B"]]
    ):
        site.visit(user, at("2014-05-01"), titles)
    result_df = estimates.approx_frequent_pairs(spark, site.write(tmp_path), count=1)
    assert rows(result_df) == [(path("x"), path("y"), 2)]


def test_approx_score_quantiles_are_within_rank_error(spark, site):
    scores_sql = "SELECT algorithm, list(score ORDER BY score) FROM stored_recommendations GROUP BY 1"
    scores = dict(rows(run_sql(site, scores_sql)))
    quantiles = rows(estimates.approx_score_quantiles(spark, site))
    assert len(quantiles) == 7 * len(scores)
    for algorithm, pct, count, score in quantiles:
        sorted_scores = scores[algorithm]
        tolerance = 1 + count / 1000
        min_rank = bisect_left(sorted_scores, score) + 1
        max_rank = bisect_right(sorted_scores, score)
        assert count == len(sorted_scores) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_audience_overlap_has_high_recall_and_no_false_positives(spark, site):
    reads_sql = f"""
        WITH {ARTICLES} SELECT user_id, page_id FROM page_hits JOIN articles USING (page_path)
        WHERE user_id IS NOT NULL"""
    exact = compute_exact_overlaps(rows(run_sql(site, reads_sql)))
    actual = {
        (x, y): overlap
        for x, y, overlap in rows(estimates.approx_audience_overlap(spark, site))
    }
    assert actual.items() <= exact.items()
    assert len(actual) >= 0.99 * len(exact)


@pytest.mark.usefixtures("tight_limits")
def test_skipping_bots_preserves_all_overlaps(spark, monkeypatch):
    monkeypatch.setattr(audiences, "BUSY_READER_PAGES", 5)
    single_page_reads = [
        (100 * page + n, page) for page in range(1, 21) for n in range(2 + page)
    ]
    bot_reads = [(-step, page) for step in (1, 2, 3) for page in range(1, 21, step)]
    reads = [*single_page_reads, *bot_reads, (7, 9), (7, 10), (8, 9), (8, 10)]
    reads_df = make_df(spark, "user_id bigint, page_id bigint", reads)
    actual = rows(
        audiences.find_overlapping_audiences(reads_df, threshold=0.1, min_readers=5)
    )
    assert {(x, y): overlap for x, y, overlap in actual} == compute_exact_overlaps(
        reads
    )


def test_sampling_finds_overlaps_between_large_audiences(spark):
    # Each page shares 400 of its 2,200 readers with the next, a Jaccard similarity of exactly 0.1.
    reads_df = spark.range(101).selectExpr(
        "id page_id", "explode(sequence(id * 1800, id * 1800 + 2199)) user_id"
    )
    actual = rows(
        audiences.find_overlapping_audiences(reads_df, threshold=0.1, min_readers=5)
    )
    assert len(actual) >= 97 and all(
        (y - x, overlap) == (1, 0.1) for x, y, overlap in actual
    )


@pytest.mark.parametrize(("threshold", "shared"), [(0.02, 160), (0.25, 1_632)])
def test_recall_holds_for_large_audiences_at_any_threshold(
    spark, tmp_path, threshold, shared
):
    # Each page's Jaccard similarity with the next is exactly the threshold.
    site, hit_time = SiteBuilder(), at("2014-05-01")
    for page_id in range(31):
        site.article(page_id)
        first_user = page_id * (4_080 - shared)
        for user in range(first_user, first_user + 4_080):
            site.hit(user, hit_time, path(f"P{page_id}"))
    result_df = estimates.approx_audience_overlap(
        spark, site.write(tmp_path), threshold=threshold
    )
    assert rows(result_df) == [
        (page_id, page_id + 1, threshold) for page_id in range(30)
    ]
