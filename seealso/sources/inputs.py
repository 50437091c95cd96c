"""Readers for the input directory.

Each table is stored either as ``<name>.parquet`` (a single file or a directory of files) or as
``<name>``, in the layout written by the snapshot job.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seealso.sources.folders import Folder
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import INPUT_TABLES
from seealso.sources.tables import Table


class SchemaError(ValueError):
    """Raised when an input table is missing a declared column or has a type mismatch."""


@dataclass(frozen=True)
class WikiTables:
    """The four tables that determine article eligibility and article text."""

    pages: DataFrame
    revisions: DataFrame
    texts: DataFrame
    categories: DataFrame

    def before(self, edit_time: str) -> WikiTables:
        """Return a copy containing only the revisions made before ``edit_time``."""
        return replace(
            self, revisions=self.revisions[self.revisions.rev_timestamp < edit_time]
        )


@dataclass(frozen=True)
class Inputs:
    """Reads the tables of an input directory with their declared schemas.

    If ``hits_from`` is set to an output directory, its landed hits are used as ``page_hits``.
    """

    spark: SparkSession
    folder: str
    hits_from: str | None = None

    def path(self, name: str) -> str:
        if landed_table := self._landed(name):
            return landed_table.folder.path
        folder = Folder(self.spark, self.folder)
        if not folder.holds(f"{name}.parquet"):
            snapshot = Table(self.spark, f"{folder.path}/{name}", INPUT_TABLES[name])
            if snapshot.exists():
                return snapshot.current_folders()[0]
        return f"{folder.path}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if landed_table := self._landed(name):
            return landed_table.read_existing()
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    def wiki(self) -> WikiTables:
        return WikiTables(
            *map(
                self.read, ("wiki_page", "wiki_revision", "wiki_text", "wiki_category")
            )
        )

    def recommendations(self, output_dir: str | None = None) -> DataFrame:
        """Read recommendations from ``output_dir`` if given, otherwise from the input directory."""
        if output_dir is None:
            return self.read("stored_recommendations")
        return Outputs(self.spark, output_dir).recommendations.read_existing()

    def signature(self, *names: str) -> list[tuple[int, int, int]]:
        """Return a fingerprint that changes whenever the named tables' files change."""
        return [Folder(self.spark, self.path(name)).signature() for name in names]

    def check(self, *names: str) -> None:
        """Validate the files' schemas, since a plain read fills missing columns with nulls."""
        for name in filterfalse(self._landed, names):
            actual_schema = (
                self.spark.read.option("mergeSchema", True)
                .parquet(self.path(name))
                .schema
            )
            check_schema(name, actual_schema)

    def _landed(self, name: str) -> Table | None:
        if name == "page_hits" and self.hits_from:
            return Outputs(self.spark, self.hits_from).landed_hits
        return None


def check_schema(name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaError`` on missing or mistyped columns. Extra columns are allowed."""
    # Timestamps without a time zone are read as UTC.
    actual_types = {
        f.name.lower(): f.dataType.simpleString().removesuffix("_ntz")
        for f in actual_schema
    }
    errors = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(INPUT_TABLES[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
