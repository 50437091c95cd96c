"""The cost of an edit or report batch scales with its changes, not history. Data is synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seealso.sources import id_lookup
from seealso.sources.id_lookup import prefilter_by_id_ranges
from seealso.sources.schemas import INPUT_TABLES
from seealso.streaming import edits, reports
from seealso.streaming.feed import TriggerOptions
from tests.support import (
    make_arrow_table,
    assert_results_equal,
    get_reference_sql,
    make_df,
    link_inputs,
    sum_plan_metric,
    rows,
    run_sql,
    unreadable,
    write_inputs,
)

SINGLE_BATCH = TriggerOptions(batches=1)
N_PAGES = 12


@pytest.fixture
def wiki(tmp_path) -> Path:
    """Create an input directory with whitelist-eligible pages and no revisions."""
    for name in ("wiki_revision", "wiki_text"):
        (tmp_path / "in" / f"{name}.parquet").mkdir(parents=True)
    pages = [(page, 0, f"Page_{page}") for page in range(N_PAGES)]
    category_links = [(page, "Glossary") for page in range(N_PAGES)]
    return Path(
        write_inputs(tmp_path / "in", wiki_page=pages, wiki_category=category_links)
    )


def save(wiki_dir: Path, table: str, records, filename: str = "") -> None:
    pq.write_table(
        make_arrow_table(INPUT_TABLES[table], records),
        wiki_dir / f"{table}.parquet" / filename,
    )


def save_edits(wiki_dir: Path, day: int, pages: range, body: str | None) -> None:
    """Write a revision per page with ``body`` as its text, or revert to day 1 if none is given."""
    text_ids = {page: 10_000 * (day if body else 1) + page for page in pages}
    tables = {
        "wiki_text": [
            (text_ids[page], f"{{{{Infobox}}}} {body}".encode())
            for page in pages
            if body
        ],
        "wiki_revision": [
            (100 * day + p, p, text_ids[p], f"2015010{day}000000") for p in pages
        ],
    }
    for name, records in tables.items():
        save(wiki_dir, name, records, f"{day}.parquet")


def test_edits_are_applied_without_reading_stored_vocabulary(spark, wiki, tmp_path):
    output_dir = tmp_path / "out"
    save_edits(wiki, 1, range(N_PAGES), "glider glider runway")
    edits.stream_vocabulary(spark, wiki, output_dir, pace=SINGLE_BATCH)

    save_edits(wiki, 2, range(5), "runway tower")
    save_edits(wiki, 3, range(2), None)
    save(wiki, "stop_words", [("glider",)])
    with unreadable([*output_dir.glob("*/commit=*/part=*/*.parquet")]):
        result_df = edits.stream_vocabulary(spark, wiki, output_dir, pace=SINGLE_BATCH)
    assert rows(result_df) == [("glider", 7, 14), ("runway", 10, 10), ("tower", 3, 3)]

    # Delete the day 1 texts from the source, so their terms must come from the stored counts.
    save(wiki, "wiki_text", [], "1.parquet")
    save_edits(wiki, 4, range(N_PAGES), "hangar")
    assert rows(
        edits.stream_vocabulary(spark, wiki, output_dir, pace=SINGLE_BATCH)
    ) == [("hangar", 12, 12)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (edits.stream_whitelist, "wiki_revision"),
        (reports.stream_page_reports, "saved_reports"),
    ],
)
def test_batch_with_redelivered_rows_does_not_read_earlier_output(
    spark, awkward_site, tmp_path, job, table
):
    source_dir = link_inputs(awkward_site, tmp_path / "in", but=table)
    output_dir = tmp_path / "out"
    source_dir.mkdir()
    records = pq.read_table(Path(awkward_site, source_dir.name))
    pq.write_table(records[len(records) // 2 :], source_dir / "first.parquet")
    job(spark, source_dir.parent, output_dir, pace=SINGLE_BATCH)

    pq.write_table(records[: 3 * len(records) // 4], source_dir / "second.parquet")
    with unreadable(
        [
            *output_dir.glob("live_*/**/*.parquet"),
            *output_dir.glob("state/**/*.parquet"),
        ]
    ):
        result_df = job(spark, source_dir.parent, output_dir, pace=SINGLE_BATCH)
    assert_results_equal(result_df, run_sql(awkward_site, get_reference_sql(job)))


def test_polling_stream_terminates_when_one_query_is_stopped(spark, wiki, tmp_path):
    save_edits(wiki, 1, range(N_PAGES), "glider")
    output_dir = tmp_path / "out"
    trigger = TriggerOptions(poll_seconds=1)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            edits.stream_whitelist, spark, wiki, output_dir, pace=trigger
        )
        deadline = time.monotonic() + 120
        while not (output_dir / "checkpoints/whitelist/commits/0").exists():
            if future.done() or time.monotonic() > deadline:
                break
            time.sleep(0.2)
        for query in spark.streams.active[:1]:
            query.stop()
    assert future.result().count() == N_PAGES and not spark.streams.active


def test_outlier_id_scans_only_one_extra_row_group(spark, tmp_path, monkeypatch):
    ids = [(n,) for n in range(-50_000, 50_000)]
    pq.write_table(
        make_arrow_table("id bigint", ids), tmp_path / "ids.parquet", row_group_size=500
    )
    stored_df = spark.read.parquet(str(tmp_path / "ids.parquet"))

    lookup_df = make_df(spark, "id bigint", [ids[7], (None,), *ids[-400:]])
    assert (
        sum_plan_metric(
            prefilter_by_id_ranges(stored_df, lookup_df, "id"),
            "Scan parquet",
            "numOutputRows",
        )
        == 1_000
    )
    assert prefilter_by_id_ranges(
        stored_df, lookup_df.where("id IS NULL"), "id"
    ).isEmpty()

    monkeypatch.setattr(id_lookup, "MIN_GAP", 2)
    sparse_ids = {ids[n * n] for n in range(300)}
    actual = set(
        rows(
            prefilter_by_id_ranges(
                stored_df, make_df(spark, "id bigint", sparse_ids), "id"
            )
        )
    )
    assert sparse_ids < actual and len(actual) < len(ids) / 3
