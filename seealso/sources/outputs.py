"""Access to the tables that jobs write to the output directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from seealso.sources import schemas
from seealso.sources.changelog import CounterTable, KeyedTable
from seealso.sources.recommendations import RecommendationTable
from seealso.sources.scratch import new_scratch_path
from seealso.sources.tables import Table


class Outputs:
    """Catalog of the output tables shared between jobs.

    If no directory is given, the job is a dry run: its tables are written to a new scratch
    directory that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else new_scratch_path(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: str, **table_options) -> Table:
        return Table(self.spark, self.path(name), schema, **table_options)

    def keyed(
        self, name: str, key: Sequence[str], schema: str, append_only: bool = False
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key, append_only)

    def counters(
        self, name: str, key: Sequence[str], schema: str, append_only: bool = False
    ) -> CounterTable:
        return CounterTable(self.spark, self.path(name), schema, key, append_only)

    def store(self, name: str, schema: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(name, schema)
        table.replace(df)
        return table.read()

    @property
    def whitelist(self) -> Table:
        return self.table("whitelist", schemas.WHITELIST)

    @property
    def landed_hits(self) -> Table:
        schema = f"{schemas.PAGE_HITS}, {schemas.HIT_DATE} date"
        return self.table("landed_hits", schema, partition_by=[schemas.HIT_DATE])

    @property
    def page_stats(self) -> Table:
        key = schemas.PAGE_STATS_KEY
        return self.table(
            "page_stats",
            schemas.PAGE_STATS,
            key=key,
            partition_by=schemas.PERIOD_COLUMNS,
        )

    @property
    def pair_stats(self) -> Table:
        key = schemas.PAIR_STATS_KEY
        return self.table(
            "pair_stats",
            schemas.PAIR_STATS,
            key=key,
            partition_by=schemas.PERIOD_COLUMNS,
        )

    @property
    def report_quarantine(self) -> Table:
        schema = f"{schemas.SAVED_REPORTS}, status string"
        return self.table("report_quarantine", schema, key=["report_id"])

    @property
    def recommendations(self) -> RecommendationTable:
        return RecommendationTable(self.spark, self.path("recommendations"))
