"""Helpers for reading an input table as a file stream."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seealso.sources.folders import Folder
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import INPUT_TABLES
from seealso.sources.scratch import materialize, scratch_scope
from seealso.sources.tables import Table

# Sort columns that define each table's arrival order.
ARRIVAL_ORDER = {
    "page_hits": ("received_at", "hit_id"),
    "wiki_revision": ("rev_id",),
    "saved_reports": ("fetched_at", "report_id"),
}
# By default, Spark ignores files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"
_REPLAYED_FILES_PER_BATCH = 6


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and micro-batch size settings for a file stream.

    The initial backlog is split into ``batches`` micro-batches, unless ``files_per_batch`` is
    set. The stream then stops, or keeps polling for new files if ``poll_seconds`` is set.
    """

    batches: int = 3
    files_per_batch: int | None = None
    poll_seconds: int | None = None


DEFAULT_TRIGGER_OPTIONS = TriggerOptions()


def consume_input_stream(
    inputs: Inputs,
    table_name: str,
    outputs: Outputs,
    stream_name: str,
    process_batch: Callable[[DataFrame, str], None],
    pace: TriggerOptions,
) -> None:
    """Call ``process_batch`` with each micro-batch of an input table and its commit tag."""
    stream_df = read_input_stream(inputs, table_name, outputs, pace)
    start_foreach_batch(
        stream_df, outputs, stream_name, process_batch, pace
    ).awaitTermination()


def read_input_stream(
    inputs: Inputs, table_name: str, outputs: Outputs, pace: TriggerOptions
) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    folder = _prepare_source_folder(inputs, table_name, outputs, pace.batches)
    return read_parquet_stream(inputs.spark, folder, INPUT_TABLES[table_name], pace)


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, pace: TriggerOptions
) -> DataFrame:
    """Read a directory of Parquet files as a streaming DataFrame."""
    num_files = len(spark.read.schema(schema).parquet(folder).inputFiles())
    files_per_batch = pace.files_per_batch or max(
        1, math.ceil(num_files / pace.batches)
    )
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def start_foreach_batch(
    stream_df: DataFrame,
    outputs: Outputs,
    stream_name: str,
    process_batch: Callable[[DataFrame, str], None],
    pace: TriggerOptions,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its tag to ``process_batch``."""

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(outputs.spark):
            process_batch(batch_df, f"{stream_name}-{batch_id}")

    writer = stream_df.writeStream.outputMode("update").foreachBatch(handle_batch)
    writer = writer.option(
        "checkpointLocation", outputs.path(f"checkpoints/{stream_name}")
    )
    if pace.poll_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=f"{pace.poll_seconds} seconds").start()


def filter_to_batch_range(
    existing_df: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Filter ``existing_df`` to the batch's min/max range of ``column``.

    Literal bounds can be pushed down, letting the scan skip older files by their statistics.
    """
    min_value, max_value = batch_df.agg(F.min(column), F.max(column)).first()
    return existing_df.where(F.col(column).between(min_value, max_value))


def filter_unseen_rows(rows: DataFrame, seen: Table) -> DataFrame:
    """Return distinct rows whose keys are not in ``seen``, scanning only the batch's key range."""
    if not seen.exists():
        return rows.distinct()
    return rows.distinct().join(
        filter_to_batch_range(seen.read(), rows, seen.key[0]), seen.key, "left_anti"
    )


@contextmanager
def first_arrivals(rows: DataFrame, seen: Table, tag: str) -> Iterator[DataFrame]:
    """Yield ``rows`` deduplicated against earlier batches, then record their keys in ``seen``."""
    new_df = materialize(filter_unseen_rows(rows, seen))
    yield new_df
    seen.append(new_df, tag)


def _prepare_source_folder(
    inputs: Inputs, table_name: str, outputs: Outputs, num_batches: int
) -> str:
    """Return the directory to stream from.

    A directory is streamed in place. A single file is split into multiple files for replay.
    """
    source = Folder(inputs.spark, inputs.path(table_name))
    if source.exists():
        return source.path
    replay_table = outputs.table(f"replays/{table_name}", INPUT_TABLES[table_name])
    num_files = num_batches * _REPLAYED_FILES_PER_BATCH
    replay_table.start_from(
        inputs.read(table_name).repartitionByRange(
            num_files, *ARRIVAL_ORDER[table_name]
        )
    )
    return replay_table.current_folders()[0]
