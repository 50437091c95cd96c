"""Test helpers for building input folders and comparing results with their reference SQL."""

import importlib
import importlib.util
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from seealso.jobs import Job
from seealso.operators import baskets, itemsets, prefix_join, skew, tiles
from seealso.sources import changelog
from seealso.sources.schemas import INPUT_TABLES
from seealso.sources.tables import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, records) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    row_dicts = [
        dict(zip(arrow_schema.names, record, strict=True)) for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema: str, records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def write_inputs(folder: Path, **tables) -> str:
    """Write an input folder from lists of tuples; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        if not (folder / f"{name}.parquet").is_dir():
            pq.write_table(
                make_arrow_table(schema, tables.get(name, [])),
                folder / f"{name}.parquet",
            )
    return str(folder)


def link_inputs(source: str, folder: Path, but: str) -> Path:
    """Symlink every input table except ``but`` into ``folder`` and return the excluded table's path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES.keys() - {but}:
        (folder / f"{name}.parquet").symlink_to(Path(source, f"{name}.parquet"))
    return folder / f"{but}.parquet"


def tighten_limits(monkeypatch) -> None:
    """Lower the size thresholds so that small inputs exercise the skew-handling code paths."""
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 3)
    monkeypatch.setattr(baskets, "TILE_SIDE", 4)
    monkeypatch.setattr(itemsets, "LONG_SESSION_PAGES", 3)
    monkeypatch.setattr(tiles, "MAX_BLOCK_VALUES", 60)
    monkeypatch.setattr(tiles, "STRIP_CELLS", 20)
    monkeypatch.setattr(tiles, "TWO_PASS_BLOCKS", 9)
    monkeypatch.setattr(prefix_join, "CROWDED_MEETINGS", 40)
    monkeypatch.setattr(changelog, "UPDATES_PER_REWRITE", 2)


@contextmanager
def stopped_before_writing(table_name: str, after_writes: int = 0):
    """Fail a write to the given table, leaving an uncommitted folder, and assert that the block raises."""
    original_write = Table._write
    write_counter = count()

    def failing_write(table, *args):
        original_write(table, *args)
        if (
            table.folder.path.endswith(table_name)
            and next(write_counter) == after_writes
        ):
            Path(table.folder.path, table.folder.names()[-1], "_SUCCESS").unlink()
            raise InterruptedError("stopped by the test")

    with mock.patch.object(Table, "_write", failing_write):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute a DataFrame and sum a metric over the plan nodes whose names start with ``node_prefix``."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith(node_prefix):
            total += node.metrics().apply(metric).value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


@contextmanager
def unreadable(files):
    """Temporarily zero out the given Parquet files so that reading them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def get_reference_sql(job: Job) -> str | None:
    """Return a job's reference SQL from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(folder) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path}{'/*.parquet' * path.is_dir()}'"
            )
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float columns first, with timestamps as naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = zip(
        *(
            [_normalize_value(value) for value in column.to_pylist()]
            for column in table.columns
        )
    )
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    return sorted(
        records, key=lambda row: [(row[i] is None, row[i]) for i in sort_columns]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, within floating-point tolerance."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert _columns(actual) == _columns(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def assert_matches_reference_sql(job: Job, spark, folder: str, *args, **kwargs) -> None:
    assert_results_equal(
        job(spark, folder, *args, **kwargs), run_sql(folder, get_reference_sql(job))
    )


def _columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
