"""Tests for the job that keeps the live recommendations table up to date."""

from seealso.plans.maintenance import maintain_recommendations
from seealso.settings import CONTENT_V2, HYBRID
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from tests.support import (
    assert_results_equal,
    get_reference_sql,
    rows,
    run_sql,
    stopped_before_writing,
)


def collect_by_key(df) -> dict[tuple, tuple]:
    return {
        (x, y, algorithm): (rec_id, loaded_at)
        for rec_id, x, y, _, algorithm, loaded_at in rows(df)
    }


def test_interrupted_run_resumes_and_rerun_is_idempotent(spark, awkward_site, tmp_path):
    table = Outputs(spark, tmp_path).recommendations
    output_dir = str(tmp_path)
    before = collect_by_key(Inputs(spark, awkward_site).recommendations())
    with stopped_before_writing("recommendations", after_writes=3):
        maintain_recommendations(spark, awkward_site, output_dir)
    assert table.read().count() and table.version() == 3

    changes_df = maintain_recommendations(spark, awkward_site, output_dir)
    assert_results_equal(
        changes_df, run_sql(awkward_site, get_reference_sql(maintain_recommendations))
    )
    after = collect_by_key(table.read())
    actions = {row[:3]: row[3] for row in rows(changes_df)}
    assert table.version() == 6 and len(set(actions.values())) == 4
    assert (
        len({rec_id for rec_id, _ in after.values()})
        == len(after)
        == table.read().count()
    )
    for key, (rec_id, loaded_at) in after.items():
        if actions[key] == "insert":
            assert rec_id > max(before.values())[0]
        else:
            assert rec_id == before[key][0] and (loaded_at == before[key][1]) == (
                actions[key] == "keep"
            )
    assert {k[:2] for k in after if k[2] == HYBRID} == {
        k[:2] for k in after if k[2] == CONTENT_V2
    }

    rerun_df = maintain_recommendations(spark, awkward_site, output_dir)
    assert rows(rerun_df.select("action").distinct()) == [("keep",)]
    assert collect_by_key(table.read()) == after
