"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from seealso.sources.folders import TemporaryFolder

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[tuple[str, str], str] = {}
_materialized_tables: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads it.

    Unlike caching, this survives executor loss, truncates the lineage of iterative jobs and gives
    the planner accurate size statistics. Upstream shuffle files are cleaned up immediately.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, _scope.get() or _get_application_folder(spark))
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    with _shuffle_file_cleanup(spark):
        writer.parquet(folder.path, mode="append")
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _materialized_tables[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _materialized_tables.pop(df, None):
            folder.remove()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that all executors can access, valid until the application exits."""
    return f"{_scope.get() or _get_application_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not leak storage."""
    folder = TemporaryFolder(spark, _shared_root(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def _shuffle_file_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup within the block.

    When blocks overlap across threads, only a block that enabled the setting disables it.
    """
    was_disabled = spark.conf.get(_DROP_SHUFFLE_FILES) == "false"
    if was_disabled:
        spark.conf.set(_DROP_SHUFFLE_FILES, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_DROP_SHUFFLE_FILES, "false")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_application_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = TemporaryFolder(spark, root)
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]
