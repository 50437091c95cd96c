"""Tests for output tables, scratch space and the recommendations table's unique key."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from seealso.sources import scratch
from seealso.sources.outputs import Outputs
from seealso.sources.recommendations import (
    DuplicateKeyError,
    WriteStats,
    insert_new_recommendations,
    insert_strict_recommendations,
)
from tests.support import make_df, rows, stopped_before_writing

SCHEMA = "name string, amount bigint"
SCORES_SCHEMA = "page_id_x bigint, page_id_y bigint, algorithm string, score double"


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, tmp_path)


@pytest.fixture
def amounts(spark):
    return lambda **values: make_df(spark, SCHEMA, values.items())


def test_append_replace_and_commit_tags(outputs, amounts):
    table = outputs.table("t", SCHEMA)
    assert rows(table.read()) == []
    table.append(amounts(a=1), "first")
    table.append(amounts(a=2), "first")
    table.append(amounts(b=3))
    assert rows(table.read()) == [("a", 1), ("b", 3)]
    assert rows(table.read(as_of="first")) == [("a", 1)]

    table.replace(table.read().where("name = 'b'"))
    assert rows(table.read()) == [("b", 3)]
    assert (len(table.current_folders()), len(table.obsolete_folders())) == (1, 2)
    with pytest.raises(LookupError):
        table.read(as_of="never")
    with pytest.raises(ValueError, match="tag"):
        table.append(amounts(c=1), "../elsewhere")


def test_compaction_preserves_rows_and_latest_tag(outputs, amounts):
    table = outputs.table("t", SCHEMA)
    table.append(amounts(a=1), "batch-0")
    table.append(amounts(b=2), "batch-1")
    table.compact()
    table.append(amounts(b=2), "batch-1")
    assert (rows(table.read()), len(table.current_folders())) == (
        [("a", 1), ("b", 2)],
        1,
    )


def test_uncommitted_write_is_not_visible(outputs, amounts):
    table = outputs.table("t", SCHEMA)
    table.replace(amounts(a=1))
    with stopped_before_writing("t"):
        table.replace(amounts(b=2), "new")
    assert rows(table.read()) == [("a", 1)]
    table.replace(amounts(c=3), "new")
    assert rows(table.read()) == [("c", 3)]


@pytest.mark.usefixtures("tight_limits")
def test_counters_accumulate_idempotently_across_compactions(outputs, amounts):
    table = outputs.counters("t", ["name"], SCHEMA)
    for batch_id, delta in enumerate(
        [dict(a=1, b=2), dict(a=-1), dict(b=3, c=1), dict(c=-1, a=4)]
    ):
        table.add(amounts(**delta), f"batch-{batch_id}")
        table.add(amounts(**delta), f"batch-{batch_id}")
    assert rows(table.read()) == [("a", 4), ("b", 5)]
    assert rows(table.read(as_of="batch-1")) == [("b", 2)]
    assert any(folder.endswith("-parts") for folder in table.current_folders())

    table.add(amounts(a=1, b=2), "batch-0")
    assert rows(table.read()) == [("a", 4), ("b", 5)]


@pytest.mark.usefixtures("tight_limits")
def test_merge_keeps_latest_write_per_key(outputs, amounts):
    table = outputs.keyed("t", ["name"], SCHEMA)
    table.start_from(amounts(a=1, b=2, c=3))
    table.merge(amounts(a=None), deletes=amounts(a=0, b=0))
    table.merge(amounts(b=5), deletes=amounts(c=0))
    assert rows(table.read()) == [("a", None), ("b", 5)]
    assert rows(table.lookup(amounts(b=0, c=0).select("name"))) == [("b", 5)]


@pytest.mark.usefixtures("tight_limits")
def test_state_table_reads_and_rewrites_only_affected_partition(outputs, amounts):
    table = outputs.counters("t", ["name"], SCHEMA)
    table.add(amounts(**{f"key{n}": 1 for n in range(200)}))
    for _ in range(3):
        table.add(amounts(key0=1))
    (commit,) = (name for name in table.folder.names() if name.endswith("-parts"))
    (partition,) = (
        name for name in table.folder.child(commit).names() if name.startswith("part=")
    )

    result_df = table.lookup(amounts(key0=0).select("name"))
    assert rows(result_df) == [("key0", 4)] and table.read().count() == 200
    assert all(f"/{partition}/" in file for file in result_df.inputFiles())
    plan = table.lookup(amounts(key1=0).select("name"))._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(part" in plan


def test_insert_new_recommendations_skips_existing_keys(spark, outputs):
    table = outputs.recommendations
    table.add_scores(make_df(spark, SCORES_SCHEMA, [(1, 2, "x", 0.125)]))
    batch_df = make_df(
        spark, SCORES_SCHEMA, [(1, 2, "x", 0.9), (1, 2, "y", 0.2), (1, 2, "y", 0.3)]
    )
    assert insert_new_recommendations(table, batch_df) == WriteStats(3, 2, 1)
    assert insert_new_recommendations(table, batch_df) == WriteStats(3, 3, 0)
    assert [row[1:5] for row in rows(table.read())] == [
        (1, 2, 0.13, "x"),
        (1, 2, 0.3, "y"),
    ]


@pytest.mark.parametrize(
    "repeated", [(1, 2, "x"), (3, 4, "x")], ids=["stored", "within the batch"]
)
def test_strict_insert_rejects_entire_batch_on_duplicate_key(spark, outputs, repeated):
    table = outputs.recommendations
    table.add_scores(make_df(spark, SCORES_SCHEMA, [(1, 2, "x", 0.1)]))
    batch_df = make_df(spark, SCORES_SCHEMA, [(3, 4, "x", 0.2), (*repeated, 0.3)])
    with pytest.raises(DuplicateKeyError) as exc_info:
        insert_strict_recommendations(table, batch_df)
    assert (exc_info.value.receipt, exc_info.value.examples) == (
        WriteStats(2, 1, 0),
        [repeated],
    )
    assert rows(table.scores()) == [(1, 2, "x", 0.1)]


def test_retried_tasks_write_each_row_exactly_once(spark, outputs):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    ids_df = spark.range(0, 100_000, 1, 4).mapInArrow(
        fail_at_end_of_first_attempt, "id bigint"
    )
    table = outputs.recommendations
    table.add_scores(
        ids_df.selectExpr("id page_id_x", "0L page_id_y", "'x' algorithm", "0D score")
    )
    count_exprs = ("count(*)", "count(DISTINCT rec_id)", "count(DISTINCT page_id_x)")
    assert rows(table.read().selectExpr(*count_exprs)) == [(100_000,) * 3]


def test_null_scores_are_rejected(spark, outputs):
    with pytest.raises(Exception, match="has no score"):
        outputs.recommendations.add_scores(
            make_df(spark, SCORES_SCHEMA, [(1, 2, "x", None)])
        )
    assert not outputs.recommendations.exists()


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    fake_spark = SimpleNamespace(sparkContext=fake_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch._shared_root(fake_spark)
    fake_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert scratch._shared_root(fake_spark) == "hdfs:///shared"


def test_scratch_scope_cleans_up_only_its_own_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_root", lambda _: str(tmp_path))
    (tmp_path / "other.txt").touch()
    with scratch.scratch_scope(spark):
        assert str(tmp_path) in scratch.materialize(spark.range(3)).inputFiles()[0]
    assert list(tmp_path.iterdir()) == [Path(tmp_path, "other.txt")]
