"""Test the tables that jobs write, and how the jobs behave when interrupted or rerun."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seealso.plans import maintenance, maintenance_sql, reports, whitelist
from seealso.settings import NAVIGATION, WhitelistRules
from seealso.sources.inputs import Inputs, SchemaError
from seealso.sources.outputs import Outputs
from tests.sample_site import SiteBuilder
from tests.support import (
    assert_matches_reference_sql,
    assert_results_equal,
    make_df,
    rows,
    run_sql,
    stopped_before_writing,
)


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, tmp_path / "out")


@pytest.fixture
def stored(spark, awkward_site) -> list[tuple]:
    return rows(Inputs(spark, awkward_site).read("stored_recommendations"))


def assert_unique_and_non_null(table) -> None:
    """Assert that IDs and natural keys are unique and that no value is null."""
    records = rows(table.read())
    assert (
        len(records)
        == len({r[0] for r in records})
        == len({(*r[1:3], r[4]) for r in records})
    )
    assert all(None not in record for record in records)


@pytest.mark.parametrize("job", [whitelist.snapshot_wiki_tables])
@pytest.mark.parametrize(
    "columns", [{"cl_from": [1]}, {"cl_from": ["1"], "cl_to": ["Glossary"]}]
)
def test_schema_mismatch_fails_job_before_writing(
    spark, tmp_path, outputs, job, columns
):
    input_dir = SiteBuilder().write(tmp_path / "in")
    pq.write_table(pa.table(columns), f"{input_dir}/wiki_category.parquet")
    with pytest.raises(SchemaError, match="wiki_category: cl_"):
        job(spark, input_dir, outputs.folder)
    assert not Path(outputs.folder).exists()


def test_snapshot_is_readable_as_input_and_preserves_bytes(
    spark, awkward_site, outputs
):
    whitelist.snapshot_wiki_tables(spark, awkward_site, outputs.folder)
    assert_matches_reference_sql(
        whitelist.snapshot_wiki_tables, spark, awkward_site, outputs.folder
    )
    assert_results_equal(
        *(Inputs(spark, f).read("wiki_text") for f in (outputs.folder, awkward_site))
    )


def test_rebuild_with_different_rules_overwrites_whitelist(
    spark, awkward_site, outputs
):
    whitelist.build_whitelist(spark, awkward_site, outputs.folder)
    rules = WhitelistRules(namespace=1, excluded_titles="%?", text_prefix="{{info")
    whitelist_df = whitelist.build_whitelist(
        spark, awkward_site, outputs.folder, rules=rules
    )
    assert rows(whitelist_df) == [(50, 1, "P2", "{{Infobox}}talk runway")]


def test_whitelist_refresh_is_idempotent(spark, awkward_site, outputs):
    whitelist.refresh_whitelist(spark, awkward_site, outputs.folder)
    assert_matches_reference_sql(
        whitelist.refresh_whitelist, spark, awkward_site, outputs.folder
    )


def test_reports_are_loaded_and_quarantined_once_despite_interruption(
    spark, awkward_site, outputs
):
    with stopped_before_writing("recommendations"):
        reports.recommend_from_reports(spark, awkward_site, outputs.folder)
    tables = (outputs.page_stats, outputs.pair_stats, outputs.report_quarantine)
    loaded = [rows(table.read()) for table in tables]

    assert_matches_reference_sql(
        reports.recommend_from_reports, spark, awkward_site, outputs.folder
    )
    assert [rows(table.read()) for table in tables] == loaded
    quarantined = {(row[-1], row[-2]) for row in loaded[-1]}
    assert {("failed", None), ("malformed", "[]"), ("bad_segment", "{}")} < quarantined


def test_append_preserves_existing_rows_and_is_idempotent(
    spark, awkward_site, outputs, stored
):
    result_df = maintenance.append_new_recommendations(
        spark, awkward_site, outputs.folder
    )
    assert_results_equal(
        result_df.withColumn("rec_id", F.expr("if(is_new, NULL, rec_id)")),
        run_sql(awkward_site, maintenance_sql.APPENDED_RECOMMENDATIONS_WITHOUT_NEW_IDS),
    )
    assert_unique_and_non_null(outputs.recommendations)
    appended = rows(outputs.recommendations.read())
    assert appended[: len(stored)] == stored

    maintenance.append_new_recommendations(spark, awkward_site, outputs.folder)
    assert rows(outputs.recommendations.read()) == appended


def test_rejected_batch_is_logged_and_does_not_block_later_batches(spark, outputs):
    schema = "page_id_x bigint, page_id_y bigint, algorithm string, score double"
    targets = [[2], [2, 3], [], [3]]
    batches = [
        make_df(spark, schema, [(1, y, "x", 0.5) for y in batch]) for batch in targets
    ]
    log_df = maintenance.append_batches_strictly(outputs.recommendations, batches)
    assert rows(log_df) == [
        (1, 1, 0, 1, 1),
        (2, 2, 1, 0, 1),
        (3, 0, 0, 0, 1),
        (4, 1, 0, 1, 2),
    ]


def test_merge_preserves_ids_and_other_algorithms(spark, awkward_site, outputs, stored):
    maintenance.replace_navigation_recommendations(spark, awkward_site, outputs.folder)
    merged = rows(outputs.recommendations.read())
    assert_unique_and_non_null(outputs.recommendations)
    assert [r for r in merged if r[4] != NAVIGATION] == [
        r for r in stored if r[4] != NAVIGATION
    ]
    old_ids = {row[1:3]: row[0] for row in stored if row[4] == NAVIGATION}
    for row in (row for row in merged if row[4] == NAVIGATION):
        assert (
            row[0] == old_ids[row[1:3]]
            if row[1:3] in old_ids
            else row[0] > stored[-1][0]
        )

    rerun_df = maintenance.replace_navigation_recommendations(
        spark, awkward_site, outputs.folder
    )
    assert rows(rerun_df.select("action").distinct()) == [("keep",)]


def test_prune_deletes_only_returned_rows_and_is_idempotent(
    spark, awkward_site, outputs, stored
):
    pruned_df = maintenance.prune_stale_recommendations(
        spark, awkward_site, outputs.folder
    )
    pruned_ids = {row[0] for row in rows(pruned_df)}
    assert rows(outputs.recommendations.read()) == [
        row for row in stored if row[0] not in pruned_ids
    ]
    assert maintenance.prune_stale_recommendations(
        spark, awkward_site, outputs.folder
    ).isEmpty()
