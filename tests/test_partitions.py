"""Tests that a job for one date window or algorithm does not touch other partitions."""

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seealso.plans import navigation, reports
from seealso.settings import DateWindow
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import PAGE_HITS
from seealso.streaming.hits import stream_land_hits
from tests.sample_site import (
    LOADED_AT,
    WINDOW,
    PREVIOUS_YEAR,
    SiteBuilder,
    at,
    response,
)
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    make_df,
    rows,
    stopped_before_writing,
    unreadable,
)

SCHEMA = "name string, amount bigint"
MAY, JUNE = (DateWindow.months(*[date(2014, month, 1)] * 2) for month in (5, 6))


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, tmp_path / "out")


def list_partition_files(outputs: Outputs, partition: str) -> set[Path]:
    return set(Path(outputs.folder).glob(f"*/*/{partition}/**/*.parquet"))


def test_replace_partitions_overwrites_or_clears_only_target_partitions(spark, outputs):
    table = outputs.table("t", SCHEMA, partition_by=["name"])
    special_name = "a/b=%: c"
    table.replace(
        make_df(spark, SCHEMA, [("a", 1), (special_name, 2), ("", 3), ("z", 4)]),
        "first",
    )
    table.append(make_df(spark, SCHEMA, [("a", 5), ("z", 6)]))
    previous_version = table.version()
    with stopped_before_writing("t"):
        table.replace_partitions(make_df(spark, SCHEMA, []), ["z"])
    table.replace_partitions(
        make_df(spark, SCHEMA, [("a", 7)]), [special_name], tag="second"
    )
    table.append(make_df(spark, SCHEMA, [("a", 8)]))

    assert rows(table.read()) == [("", 3), ("a", 7), ("a", 8), ("z", 4), ("z", 6)]
    assert rows(table.read_partitions(["a"], [special_name], [""])) == [
        ("", 3),
        ("a", 7),
        ("a", 8),
    ]
    assert table.read(as_of=previous_version).count() == 6
    assert table.has("second") and not table.has("first")
    assert [path.split("commit=00000000")[1] for path in table.obsolete_folders()] == [
        "1-full-first/name=a",
        "1-full-first/name=a%2Fb%3D%25%3A c",
        "2-add/name=a",
        "3-parts",
    ]


def test_pair_stats_are_computed_once_and_only_for_target_window(
    spark, tmp_path, outputs, monkeypatch
):
    site = SiteBuilder()
    for page_id in range(1, 5):
        site.article(page_id)
    site.visit(1, at("2014-05-02"), ["P1", "P2"])
    site.visit(1, at("2014-06-02"), ["P3", "P4"])
    input_dir = site.write(tmp_path / "in")
    calls = []
    read_visits = navigation.read_visits
    monkeypatch.setattr(
        navigation, "read_visits", lambda *a: calls.append(a) or read_visits(*a)
    )

    def run_job(window: DateWindow, **options) -> list[tuple]:
        job = navigation.recommend_by_navigation
        scores_df = job(spark, input_dir, outputs.folder, window=window, **options)
        return [row[:2] for row in rows(scores_df)]

    run_job(MAY)
    may_counts = rows(outputs.pair_stats.read())
    may_files = list_partition_files(outputs, "*=2014-05-01")
    with unreadable(may_files):
        with stopped_before_writing("out/pair_stats"):
            run_job(JUNE)
        assert run_job(JUNE) == [(3, 4), (4, 3)] and len(calls) == 3
    assert outputs.pair_stats.read().count() == 4

    site.tables["page_hits"].pop()
    site.write(tmp_path / "in")
    with unreadable(may_files):
        assert run_job(JUNE, replace_scores=True) == []
    assert rows(outputs.pair_stats.read()) == may_counts
    assert list_partition_files(outputs, "*=2014-05-01") == may_files


def test_new_reports_rewrite_only_their_own_window(spark, tmp_path, outputs):
    site = SiteBuilder()
    site.article(1)
    site.tables["stored_page_stats"] = [
        (1, 5, None, *w, LOADED_AT) for w in (PREVIOUS_YEAR, WINDOW)
    ]
    reports.load_page_reports(spark, site.write(tmp_path / "in"), outputs.folder)

    site.report("totals", response("P1", [["9"]], "!="))
    with unreadable(list_partition_files(outputs, f"start_date={PREVIOUS_YEAR[0]}")):
        merged_df = reports.load_page_reports(
            spark, site.write(tmp_path / "in"), outputs.folder
        )
    assert rows(merged_df) == [(1, *PREVIOUS_YEAR, 5, None), (1, *WINDOW, 5, 9)]


def test_missing_landed_hits_table_raises(spark, awkward_site, outputs):
    with pytest.raises(LookupError, match="landed_hits"):
        navigation.count_page_stats(spark, awkward_site, hits_from=outputs.folder)


def test_restart_after_second_delivery_preserves_first_run(
    spark, awkward_site, outputs
):
    job = navigation.recommend_from_landed_hits
    with stopped_before_writing("pair_stats", after_writes=1):
        job(spark, awkward_site, outputs.folder)
    assert_matches_reference_sql(job, spark, awkward_site, outputs.folder)
    landed_df = outputs.landed_hits.read()
    assert landed_df.count() == landed_df.select("hit_id").distinct().count()
    assert (
        len(list(Path(outputs.path("runs")).glob("*/recommendations/*/_SUCCESS"))) == 2
    )


def test_incremental_coview_refresh_reads_only_new_log_files(spark, tmp_path, outputs):
    site = SiteBuilder()
    log_dir = tmp_path / "in" / "page_hits.parquet"
    log_dir.mkdir(parents=True)
    site.article(1)
    site.article(2)

    def refresh_after_visit(user_id: int, day: str) -> list[tuple]:
        site.visit(user_id, at(day), ["P1", "P2"])
        hits_with_duplicate = make_arrow_table(PAGE_HITS, site.tables["page_hits"][-3:])
        pq.write_table(hits_with_duplicate, log_dir / f"{day}.parquet")
        input_dir = site.write(log_dir.parent)
        return rows(
            navigation.refresh_coviews_incrementally(spark, input_dir, outputs.folder)
        )

    assert refresh_after_visit(1, "2014-05-01") == [(1, 2, 1, 1), (2, 1, 1, 1)]
    with unreadable(log_dir.iterdir()):
        assert refresh_after_visit(2, "2014-04-20") == [(1, 2, 1, 2), (2, 1, 1, 2)]
