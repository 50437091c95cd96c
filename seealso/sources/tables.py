"""Output tables with atomic writes.

Each write goes to a new numbered subdirectory and is committed once Spark adds ``_SUCCESS``::

    pair_stats/commit=000000001-full/
    pair_stats/commit=000000002-add-batch-7/
    pair_stats/commit=000000003-parts/start_date=2014-04-01/end_date=2015-04-01/

A table consists of its latest ``full`` commit and all later commits. An ``add`` commit appends
rows, and a ``parts`` commit replaces only the partitions it contains. Files are immutable, so an
interrupted job leaves the table unchanged, and a job can overwrite a table that it is reading.
Writes can be tagged to make them idempotent: repeating a tagged write is a no-op, which lets jobs
and streams resume. Concurrent writers are not supported.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seealso.sources.folders import Folder

MARK_SUCCESS_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# The values of a table's partition columns.
Partition = Sequence[object]

_COMMIT_DIR_PATTERN = re.compile(
    r"commit=(?P<number>\d+)-(?P<kind>full|add|parts)(?:\.(?P<buckets>\d+))?(?:-(?P<tag>[\w-]+))?"
)


def compute_tag(*values: object) -> str:
    """Hash the given settings or input signatures into a short commit tag."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:10]


class Table:
    """A directory of Parquet (or JSON) files that supports overwrites and appends."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._partition_by = list(partition_by)
        self._format = file_format

    def exists(self) -> bool:
        return bool(self._commits())

    def has(self, tag: str) -> bool:
        """Return whether a commit with this tag exists and only appends have followed it."""
        for commit in self._commits():
            if commit["tag"] == tag or commit["kind"] != "add":
                return commit["tag"] == tag
        return False

    def version(self) -> int:
        """Return the latest commit number, which can be passed to ``read`` for time travel."""
        return next((int(commit["number"]) for commit in self._commits()), 0)

    def last_tag(self) -> str | None:
        """Return the tag of the latest commit."""
        return next((commit["tag"] for commit in self._commits()), None)

    def read(self, as_of: str | int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot at the commit tag or number ``as_of``."""
        return self._scan(self._live_folders(self._commits(as_of))).drop("commit")

    def read_partitions(self, *partitions: Partition) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        requested_partitions = set(map(self._folder_name, partitions))
        folders = self._partition_folders(self._commits())
        return self._scan(
            [f for f in folders if f.split("/", 1)[1] in requested_partitions]
        ).drop("commit")

    def read_existing(self) -> DataFrame:
        """Read the table, raising if it is missing so a wrong path is not mistaken for no data."""
        if not self.exists():
            raise LookupError(f"no job has stored {self.folder.path}")
        return self.read()

    def last_written(self, tag: str | None = None) -> DataFrame:
        """Read the rows written by the latest commit, or by the latest commit with ``tag``."""
        return self._scan([commit.string for commit in self._commits(tag)[:1]]).drop(
            "commit"
        )

    def read_or(self, fallback: DataFrame) -> DataFrame:
        """Read the table, or return ``fallback`` if it does not exist yet."""
        return self.read() if self.exists() else fallback

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        if not (tag and self.has(tag)):
            self._write(df, "full", tag)

    def replace_partitions(
        self, df: DataFrame, *partitions: Partition, tag: str | None = None
    ) -> None:
        """Atomically overwrite the partitions present in ``df``, without reading the others.

        Explicitly listed ``partitions`` are overwritten even if ``df`` has no rows for them.
        """
        if not (tag and self.has(tag)):
            kind = "parts" if self.exists() else "full"
            self._write(df, kind, tag, *map(self._folder_name, partitions))

    def take_over(self, source: Table) -> None:
        """Atomically overwrite partitions with copies of all those in ``source``, even if empty."""
        partitions = {
            name.split("/", 1)[1]
            for name in source._partition_folders(source._commits())
        }
        self._write(
            source.read(), "parts" if self.exists() else "full", None, *partitions
        )

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        if not (tag and self.has(tag)):
            self._write(df, "add", tag)

    def compact(self) -> None:
        """Compact the table into one commit, preserving the last tag so streams can resume."""
        self._write(self.read(), "full", self.last_tag())

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table from ``df`` if it does not exist yet."""
        if not self.exists():
            self.replace(df)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        if not self.exists():
            return df
        return df.join(self.read().hint("merge"), self.key, "left_anti")

    def current_folders(self) -> list[str]:
        """Return the directories of the current snapshot, for external readers."""
        return [
            f"{self.folder.path}/{name}" for name in self._live_folders(self._commits())
        ]

    def obsolete_folders(self) -> list[str]:
        """Return superseded and uncommitted directories, to be deleted only while no job runs."""
        live_dirs = {
            path.removeprefix(f"{self.folder.path}/") for path in self.current_folders()
        }
        all_dirs = set(filter(_COMMIT_DIR_PATTERN.fullmatch, self.folder.names()))
        for commit_dir in {name.split("/")[0] for name in live_dirs} - live_dirs:
            all_dirs.remove(commit_dir)
            all_dirs.update(
                f"{commit_dir}/{name}" for name in self._partitions_in(commit_dir)
            )
        return [f"{self.folder.path}/{name}" for name in sorted(all_dirs - live_dirs)]

    def _history(self) -> list[re.Match[str]]:
        """Return all successful commits, newest first."""
        names = reversed(self.folder.names(holding="_SUCCESS"))
        return list(filter(None, map(_COMMIT_DIR_PATTERN.fullmatch, names)))

    def _commits(self, as_of: str | int | None = None) -> list[re.Match[str]]:
        """Return the commits that make up the snapshot, newest first."""
        commits = []
        for commit in self._history():
            if (
                commits
                or as_of is None
                or as_of in (commit["tag"], int(commit["number"]))
            ):
                commits.append(commit)
                if commit["kind"] == "full":
                    break
        if as_of and not commits:
            raise LookupError(f"{self.folder.path} has no write {as_of!r}")
        return commits

    def _live_folders(self, commits: list[re.Match[str]]) -> list[str]:
        """Return the sorted relative paths of the live data.

        These are commit directories, or partition directories if any partition was overwritten.
        """
        if any(commit["kind"] == "parts" for commit in commits):
            return self._partition_folders(commits)
        return sorted(commit.string for commit in commits)

    def _partition_folders(self, commits: list[re.Match[str]]) -> list[str]:
        """Return the sorted relative paths of partitions not overwritten by a later commit."""
        folders, overwritten = [], set()
        for commit in commits:
            commit_partitions = set(self._partitions_in(commit.string))
            folders += (
                f"{commit.string}/{name}" for name in commit_partitions - overwritten
            )
            if commit["kind"] == "parts":
                overwritten |= commit_partitions
        return sorted(folders)

    def _partitions_in(self, commit_dir: str) -> list[str]:
        return self.folder.child(commit_dir).partitions(self._partition_by)

    def _folder_name(self, partition: Partition) -> str:
        catalog_utils = (
            self.spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        partition_spec = zip(self._partition_by, map(str, partition), strict=True)
        return "/".join(
            catalog_utils.getPartitionPathString(*column_value)
            for column_value in partition_spec
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("commit", StringType())])
        if not folders:
            empty_df = (
                self.spark.range(1)
                .limit(0)
                .select(F.lit(None).cast(schema).alias("row"))
            )
            return empty_df.select("row.*")
        reader = self.spark.read.format(self._format).schema(schema)
        paths = [f"{self.folder.path}/{name}" for name in folders]
        df = (
            reader.option("basePath", self.folder.path)
            .load(paths)
            .select(*schema.names)
        )
        # Spark reads empty-string partition values back as null.
        return df.fillna("", self._partition_by) if self._partition_by else df

    def _write(
        self, df: DataFrame, kind: str, tag: str | None, *partitions: str
    ) -> None:
        attempted_commits = filter(
            None, map(_COMMIT_DIR_PATTERN.fullmatch, self.folder.names())
        )
        next_version = (
            max((int(commit["number"]) for commit in attempted_commits), default=0) + 1
        )
        num_buckets = self._buckets(kind)
        layout = f"{kind}.{num_buckets}" if num_buckets else kind
        commit_dir = "-".join(filter(None, (f"commit={next_version:09d}", layout, tag)))
        if not _COMMIT_DIR_PATTERN.fullmatch(commit_dir):
            raise ValueError(
                f"a tag may hold only letters, digits, '_' and '-', not {tag!r}"
            )
        for partition in partitions:
            self.folder.child(f"{commit_dir}/{partition}").make()
        self._save(df, f"{self.folder.path}/{commit_dir}", num_buckets)

    def _buckets(self, kind: str) -> int | None:
        """Return the bucket count for the next commit of this kind, or ``None`` if unbucketed."""
        return None

    def _save(self, df: DataFrame, path: str, num_buckets: int | None) -> None:
        writer = df.select(*self.schema.names).write.option(MARK_SUCCESS_KEY, True)
        writer.partitionBy(*self._partition_by).save(path, self._format, mode="append")
