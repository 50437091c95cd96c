"""Base class for streams that keep a small per-key aggregate in Spark's state store.

Each stream runs two queries. The first reduces every input micro-batch to *facts* (partial
aggregates per key). It handles the batch as a static DataFrame, so it can read only the ids it
needs from other tables; a stream-static join would scan them in full on every batch. The second
merges the facts into the state and emits only the affected keys. Neither query reads the tables
written by earlier batches.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seealso.sources.folders import Folder
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.scratch import new_scratch_path
from seealso.streaming.feed import (
    TriggerOptions,
    read_input_stream,
    read_parquet_stream,
    start_foreach_batch,
)

_UNLIMITED_FILES = 2**31 - 1


class StatefulStream(ABC):
    """A stateful pipeline, identified by ``name``, from the input table ``source`` to its outputs."""

    name: str
    source: str
    facts_schema: str

    def __init__(self, inputs: Inputs, outputs: Outputs) -> None:
        self._inputs, self._outputs = inputs, outputs
        self._facts = Folder(outputs.spark, outputs.path(f"state/{self.name}_facts"))

    @abstractmethod
    def extract(self, batch_df: DataFrame, tag: str) -> DataFrame:
        """Return a micro-batch's facts, pre-aggregated so that each key has only a few rows."""

    @abstractmethod
    def fold(self, facts: DataFrame) -> DataFrame:
        """Merge facts into the state. They arrive in any order and may repeat after a restart."""

    @abstractmethod
    def store(self, updates: DataFrame, tag: str) -> None:
        """Write one micro-batch of ``fold`` output. The same batch may be replayed after a restart."""

    def run(self, pace: TriggerOptions) -> None:
        """Process all available input, or poll for more until either query stops or fails."""
        self._facts.make()
        with ExitStack() as stack:
            queries = []
            for start_query in (self._start_extracting, self._start_folding):
                queries.append(query := start_query(pace))
                stack.callback(query.stop)
                if pace.poll_seconds is None:
                    query.awaitTermination()
            while not any(query.awaitTermination(timeout=1) for query in queries):
                pass

    def _start_extracting(self, pace: TriggerOptions) -> StreamingQuery:
        columns = StructType.fromDDL(self.facts_schema).names

        def write_facts(batch_df: DataFrame, tag: str) -> None:
            self.extract(batch_df, tag).select(*columns).write.parquet(
                self._facts.path, mode="append"
            )

        input_stream = read_input_stream(self._inputs, self.source, self._outputs, pace)
        return start_foreach_batch(
            input_stream, self._outputs, f"{self.name}-facts", write_facts, pace
        )

    def _start_folding(self, pace: TriggerOptions) -> StreamingQuery:
        spark = self._outputs.spark

        def write_updates(updates: DataFrame, tag: str) -> None:
            # State is committed only if the batch is fully computed. Reading it back also moves it
            # out of the stateful query's session, where adaptive query execution is disabled.
            path = new_scratch_path(spark)
            updates.write.parquet(path)
            self.store(spark.read.schema(updates.schema).parquet(path), tag)

        # One input file can produce many fact files, so reusing the input's file limit would cause lag.
        facts_trigger = TriggerOptions(
            pace.batches, None if pace.poll_seconds is None else _UNLIMITED_FILES
        )
        facts = read_parquet_stream(
            spark, self._facts.path, self.facts_schema, facts_trigger
        )
        return start_foreach_batch(
            self.fold(facts), self._outputs, self.name, write_updates, pace
        )
