"""Test sessionization and navigation scores on examples small enough to verify by hand."""

import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from seealso.operators import bitmaps
from seealso.plans import navigation, reports, traffic
from seealso.settings import DateWindow
from seealso.sources.outputs import Outputs
from seealso.sources.recommendations import DuplicateKeyError
from tests.sample_site import MINUTE, SiteBuilder, at, path, response
from tests.support import assert_matches_reference_sql, rows, stopped_before_writing

# Pages 1 to 4 are whitelisted; page 9 is not.
SESSIONS = [[1, 2, 1], [1, 2, 3], [1, 3, 9], [2, 3], [2], [4, 9], [1, 2]]


@pytest.fixture
def example() -> SiteBuilder:
    site = SiteBuilder()
    for page_id in (1, 2, 3, 4):
        site.article(page_id)
    for user, pages in enumerate(SESSIONS):
        site.visit(user, at("2014-05-01"), [f"P{page}" for page in pages])
    return site


def test_counts_and_scores_are_stored_once(spark, example, tmp_path):
    input_dir = example.write(tmp_path / "in")
    outputs = Outputs(spark, tmp_path / "out")
    scores_df = navigation.recommend_by_navigation(
        spark, input_dir, outputs.folder
    ).drop("algorithm")
    expected = [
        (1, 2, 0.21),
        (1, 3, 0.17),
        (2, 1, 0.21),
        (2, 3, 0.17),
        (3, 1, 0.22),
        (3, 2, 0.22),
    ]
    assert rows(scores_df) == expected
    page_stats = [row[:3] for row in rows(outputs.page_stats.read())]
    assert page_stats == [(1, 10, 5), (2, 10, 5), (3, 8, 7), (4, 2, 13)]
    pair_stats = [row[2:4] for row in rows(outputs.pair_stats.read())]
    assert pair_stats == [(3, 2), (2, 1), (3, 1), (2, 1), (2, 2), (2, 3)]

    example.visit(99, at("2014-06-01"), ["P1", "P4"])
    example.write(tmp_path / "in")
    with pytest.raises(DuplicateKeyError):
        navigation.recommend_by_navigation(
            spark, input_dir, outputs.folder, reuse_whitelist=True
        )
    assert rows(outputs.recommendations.scores().drop("algorithm")) == expected
    assert [row[:3] for row in rows(outputs.page_stats.read())] == page_stats


def test_stats_written_by_other_jobs_do_not_affect_scores(
    spark, awkward_site, tmp_path
):
    io_dirs = awkward_site, str(tmp_path)
    reports.load_page_reports(spark, *io_dirs)
    prior_year_rows = rows(
        reports.load_pair_reports(spark, *io_dirs).where("year(start_date) = 2013")
    )
    navigation.count_pair_stats(spark, *io_dirs, gap_minutes=1440)
    assert_matches_reference_sql(navigation.recommend_by_navigation, spark, *io_dirs)
    retained_df = (
        Outputs(spark, tmp_path).pair_stats.read().where("year(start_date) = 2013")
    )
    assert retained_df.count() == len(prior_year_rows) > 0


def test_new_reports_are_scored_or_rejected_without_partial_writes(
    spark, example, tmp_path
):
    def write_reports(title: str, other_title: str, total: str) -> str:
        example.report("totals", response(title, [[total]]))
        example.report("totals", response(title, [["90"]], "!="))
        example.report("paths", response(title, [[path(other_title), "2"]]))
        return example.write(tmp_path / "in")

    write_reports("P1", "P2", "10")
    io_dirs = write_reports("P2", "P1", "20"), str(tmp_path / "out")
    assert reports.recommend_from_reports(spark, *io_dirs).count() == 2
    files_before = sorted(Path(io_dirs[1]).rglob("*"))
    assert reports.recommend_from_reports(spark, *io_dirs).count() == 2

    write_reports("P3", "P1", "30")
    with pytest.raises(DuplicateKeyError):
        reports.recommend_from_reports(spark, *io_dirs)
    assert sorted(Path(io_dirs[1]).rglob("*")) == files_before
    assert_matches_reference_sql(
        reports.recommend_from_reports, spark, *io_dirs, replace_scores=True
    )


@pytest.mark.parametrize("words_per_slice", [32, 1])
def test_association_rules_match_reference_with_overlapping_crawls(
    spark, tmp_path, monkeypatch, words_per_slice
):
    monkeypatch.setattr(bitmaps, "WORDS_PER_SLICE", words_per_slice)
    site = SiteBuilder()
    rng = random.Random(1)
    titles = [f"P{page}" for page in range(150)]
    for page_id in range(150):
        site.article(page_id)
    for user in range(400):
        pages = rng.sample(titles, 30) if user < 140 else rng.sample(titles[:12], 4)
        site.visit(user, at("2014-05-01"), pages)
    assert_matches_reference_sql(traffic.page_set_rules, spark, site.write(tmp_path))


def test_baselines_rank_pages_differently(spark, example, tmp_path):
    scores = rows(navigation.recommend_by_view_baseline(spark, example.write(tmp_path)))
    assert scores[:2] == [(1, 2, 0.75, 0.2143), (1, 3, 1.0, 0.1667)]
    assert scores[-1] == (3, 2, 0.5833, 0.2188)


def test_coview_report_is_limited_to_top_n(spark, example, tmp_path):
    report = rows(traffic.rank_coviews(spark, example.write(tmp_path), length=1))
    top_coviews = [(1, "P1", 4), (2, "P2", 5), (3, "P3", 3), (4, "P9", 1)]
    assert report == [
        (page, path(title), sessions, 1) for page, title, sessions in top_coviews
    ]


def test_normalized_view_scores_can_be_stored(spark, example, tmp_path):
    options = {"view_baseline": True, "normalize": True}
    scores_df = navigation.recommend_by_navigation(
        spark, example.write(tmp_path), **options
    )
    assert [score for *_, score in rows(scores_df)] == [0.75, 1, 1, 0.67, 1, 0.67]


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("deliveries", [1, 5], ids=["ordinary reader", "hot reader"])
def test_session_splits_only_when_inactivity_exceeds_gap(spark, tmp_path, deliveries):
    site = SiteBuilder()
    start = at("1969-12-31 23:55")
    for offset in (
        0 * MINUTE,
        0 * MINUTE,
        7 * MINUTE,
        14 * MINUTE + timedelta(microseconds=1),
    ):
        site.hit(1, start + offset, "/")
    site.tables["page_hits"] *= deliveries
    input_dir = site.write(tmp_path)
    sessions_df = traffic.sessionize_hits(
        spark, input_dir, window=DateWindow(), gap_minutes=7
    )
    assert [row[3:] for row in rows(sessions_df)] == [(3, 1), (1, 1)]


def test_late_arriving_hit_decrements_count_once_despite_interruption(spark, tmp_path):
    site = SiteBuilder()
    site.article(1)
    site.article(2)
    site.visit(1, at("2014-05-01 10:00"), ["P1", "P2"])
    site.visit(1, at("2014-05-01 10:50"), ["P1", "P2"])
    site.hit(1, at("2014-05-01 10:25"), path("Other"), delay=timedelta(days=2))
    io_dirs = site.write(tmp_path / "in"), str(tmp_path / "out")

    with stopped_before_writing("coview_hits", after_writes=1):
        navigation.refresh_coviews_incrementally(spark, *io_dirs)
    counts_df = navigation.refresh_coviews_incrementally(spark, *io_dirs)
    assert rows(counts_df) == [(1, 2, 2, 1), (2, 1, 2, 1)]

    for user in (2, 3):
        site.visit(user, at("2015-03-20"), ["P1", "P2"])
    site.write(tmp_path / "in")
    counts_df = navigation.refresh_coviews_incrementally(spark, *io_dirs)
    assert rows(counts_df) == [(1, 2, 2, 3), (2, 1, 2, 3)]

    # Ingested last, although their received times predate the latest hit and the initial load.
    site.visit(4, at("2015-03-19"), ["P1", "P2"])
    site.visit(5, at("2014-07-01"), ["P1", "P2"])
    site.write(tmp_path / "in")
    counts_df = navigation.refresh_coviews_incrementally(spark, *io_dirs)
    recomputed_df = navigation.count_pair_stats(spark, io_dirs[0])
    assert rows(recomputed_df.select("uniquepageviews_x")) == [(5,)] * 2
    assert rows(counts_df.select("count_after")) == [(5,)] * 2


def test_backfill_resumes_and_overwrites_selected_months(spark, example, tmp_path):
    example.visit(50, at("2014-06-30 23:58"), ["P1", "P4", "P2", "P3"])
    io_dirs = example.write(tmp_path / "in"), str(tmp_path / "out")

    def backfill_and_count_pairs(**options) -> dict[int, int]:
        scores_df = navigation.backfill_monthly_navigation(spark, *io_dirs, **options)
        return {
            start.month: count
            for start, count in rows(scores_df.groupBy("start_date").count())
        }

    with stopped_before_writing("monthly_runs", after_writes=1):
        backfill_and_count_pairs(months_per_pass=2)
    example.visit(51, at("2014-05-09"), ["P3", "P4"])
    example.visit(51, at("2014-06-09"), ["P3", "P4"])
    example.write(tmp_path / "in")
    assert backfill_and_count_pairs() == {5: 6, 6: 2, 7: 2}

    example.tables["page_hits"] = [
        hit for hit in example.tables["page_hits"] if hit[2].month != 7
    ]
    example.write(tmp_path / "in")
    assert backfill_and_count_pairs(redo=[date(2014, 6, 15), date(2014, 7, 1)]) == {
        5: 6,
        6: 4,
    }
