"""Tests that streams match batch results after out-of-order input and a failed micro-batch."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seealso.streaming import edits, hits, reports
from seealso.streaming.feed import TriggerOptions
from tests.support import (
    assert_matches_reference_sql,
    link_inputs,
    stopped_before_writing,
)

# (streaming job, source table, last table written by each micro-batch)
STREAMS = [
    (hits.stream_land_hits, "page_hits", "landed_ids"),
    (hits.stream_sessions, "page_hits", "session_hits"),
    (hits.stream_navigation_scores, "page_hits", "coview_hits"),
    (hits.stream_weekly_top_pages, "page_hits", "weekly_reads"),
    (hits.stream_serve_recommendations, "page_hits", "served_hits"),
    (edits.stream_whitelist, "wiki_revision", "live_whitelist"),
    (edits.stream_vocabulary, "wiki_revision", "term_counts"),
    (reports.stream_page_reports, "saved_reports", "live_page_stats"),
]


@pytest.mark.parametrize(("job", "table", "state"), STREAMS)
def test_stream_resumes_with_out_of_order_rows_and_new_files(
    spark, awkward_site, tmp_path, job, table, state
):
    source_dir = link_inputs(awkward_site, tmp_path / "in", but=table)
    source_dir.mkdir()
    records = pq.read_table(Path(awkward_site, source_dir.name))
    shuffled_indices = random.Random(5).sample(range(len(records)), len(records))
    job_dirs = (str(source_dir.parent), str(tmp_path / "out"))
    trigger = TriggerOptions(files_per_batch=1)

    pq.write_table(records.take(shuffled_indices[::2]), source_dir / "first.parquet")
    # The first write to live_page_stats is the initial snapshot, not part of a micro-batch.
    with stopped_before_writing(state, after_writes=int(state == "live_page_stats")):
        job(spark, *job_dirs, pace=trigger)
    pq.write_table(records.take(shuffled_indices[1::2]), source_dir / "second.parquet")
    assert_matches_reference_sql(job, spark, *job_dirs, pace=trigger)
