"""Merge-on-read tables for incremental updates.

An update writes only the changed keys, and reads merge those changes. Rows are hash-partitioned
by the first key column. A lookup scans only the partitions that contain its keys, and each
partition is compacted only after it has accumulated many updates. A table that its writer never
looks up can be ``append_only``, in which case it is compacted only by ``compact``.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.sources.tables import Table

# The partition count is part of the storage layout: changing it requires rebuilding existing tables.
PARTS = 64
UPDATES_PER_REWRITE = 16

_PART = re.compile(r"part=(\d+)")


class _ChangeLog(Table, ABC):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        append_only: bool,
    ) -> None:
        super().__init__(spark, path, f"{schema}, part int", key, partition_by=["part"])
        self._append_only = append_only
        self._listed_parts: dict[str, list[int]] = {}

    def has(self, tag: str) -> bool:
        """Return whether the tagged update was applied, even if it has since been compacted."""
        return any(commit["tag"] == tag for commit in self._history())

    def read(self, as_of: str | None = None) -> DataFrame:
        return self._fold(self._scan_parts(range(PARTS), as_of))

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """Return the rows that match ``wanted``, which must include the first key column."""
        partitions = {
            part for (part,) in wanted.select(self._part()).distinct().collect()
        }
        return self._fold(
            self._scan_parts(partitions).join(wanted, wanted.columns, "left_semi")
        )

    def current_folders(self) -> list[str]:
        active_commits = {
            commit.string
            for commits in self._commits_by_part().values()
            for commit in commits
        }
        return [f"{self.folder.path}/{name}" for name in sorted(active_commits)]

    def obsolete_folders(self) -> list[str]:
        """Return obsolete folders, except the latest tagged commit, which a stream needs to resume."""
        last_tagged = next(
            (commit.string for commit in self._history() if commit["tag"]), None
        )
        return [
            path
            for path in super().obsolete_folders()
            if path.split("/")[-1] != last_tagged
        ]

    def _record(self, changes: DataFrame, tag: str | None) -> None:
        self.append(changes, tag)
        if not self._append_only and len(self._commits()) > UPDATES_PER_REWRITE:
            commits_by_part = self._commits_by_part()
            if to_compact := [
                part
                for part in commits_by_part
                if len(commits_by_part[part]) > UPDATES_PER_REWRITE
            ]:
                self._write(self._fold(self._scan_parts(to_compact)), "parts", None)

    def _write(self, rows: DataFrame, kind: str, tag: str | None) -> None:
        super()._write(
            rows.withColumn("part", self._part()).hint("rebalance", "part"), kind, tag
        )

    def _part(self) -> Column:
        hash_cols = [
            F.col(name).cast(self.schema[name].dataType) for name in self.key[:1]
        ]
        return hash_bucket(PARTS, *hash_cols) if hash_cols else F.lit(0)

    def _commits_by_part(
        self, as_of: str | None = None
    ) -> dict[int, list[re.Match[str]]]:
        """Return each partition's commits, newest first, back to its latest full rewrite."""
        commits_by_part = defaultdict(list)
        for commit in self._commits(as_of):
            for part in self._parts_in(commit.string):
                if (
                    not commits_by_part[part]
                    or commits_by_part[part][-1]["kind"] == "add"
                ):
                    commits_by_part[part].append(commit)
        return commits_by_part

    def _parts_in(self, commit: str) -> list[int]:
        """Return a commit's partitions. The listing is cached because commits are immutable."""
        if commit not in self._listed_parts:
            matches = map(_PART.fullmatch, self.folder.child(commit).names())
            self._listed_parts[commit] = [int(match[1]) for match in matches if match]
        return self._listed_parts[commit]

    def _scan_parts(
        self, partitions: Collection[int], as_of: str | None = None
    ) -> DataFrame:
        """Read the changes in the given partitions; partition pruning skips all other files."""
        commits_by_part = self._commits_by_part(as_of)
        commits = {
            commit.string for part in partitions for commit in commits_by_part[part]
        }
        parts_by_base_commit = defaultdict(list)
        for part in filter(commits_by_part.get, partitions):
            parts_by_base_commit[commits_by_part[part][-1]["number"]].append(str(part))
        predicates = (
            f"part IN ({', '.join(ids)}) AND commit >= '{n}'"
            for n, ids in parts_by_base_commit.items()
        )
        return self._scan(sorted(commits)).where(" OR ".join(predicates) or "false")

    def _values(self) -> list[str]:
        return [name for name in self.schema.names if name not in (*self.key, "part")]

    @abstractmethod
    def _fold(self, changes: DataFrame) -> DataFrame:
        """Merge changes into one row per key. The ``commit`` column sorts in write order."""


class CounterTable(_ChangeLog):
    """Additive counters by key. Keys whose counts all sum to zero are dropped."""

    def add(self, deltas: DataFrame, tag: str | None = None) -> None:
        """Apply positive or negative deltas to the counts. Duplicate keys are summed."""
        self._record(self._fold(deltas), tag)

    def _fold(self, changes: DataFrame) -> DataFrame:
        totals = changes.groupBy(*self.key).agg(
            *(F.sum(c).alias(c) for c in self._values())
        )
        return totals.where(" OR ".join(f"{name} != 0" for name in self._values()))


class KeyedTable(_ChangeLog):
    """A keyed table with last-write-wins semantics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        append_only: bool,
    ) -> None:
        super().__init__(spark, path, f"{schema}, present boolean", key, append_only)

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        tag: str | None = None,
    ) -> None:
        """Delete the keys in ``deletes``, then insert or overwrite the rows in ``upserts``."""
        changes = upserts.withColumn("present", F.lit(True)).select(
            *self.key, *self._values()
        )
        if deletes is not None:
            tombstones = deletes.select(*self.key, F.lit(False).alias("present"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._record(changes, tag)

    def _write(self, rows: DataFrame, kind: str, tag: str | None) -> None:
        flagged_rows = (
            rows
            if "present" in rows.columns
            else rows.withColumn("present", F.lit(True))
        )
        super()._write(flagged_rows, kind, tag)

    def _fold(self, changes: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*self._values()), F.struct("commit", "present"))
        rows = (
            changes.groupBy(*self.key)
            .agg(latest.alias("row"))
            .select(*self.key, "row.*")
        )
        return rows.where("present").select(*self.schema.names[:-2])
