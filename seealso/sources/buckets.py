"""Output tables bucketed by key, so that joins do not need to shuffle them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.operators.skew import get_session_parallelism
from seealso.sources.tables import MARK_SUCCESS_KEY, Table

ROW_GROUP_BYTES = 8 * 2**20


class BucketedTable(Table):
    """A partitioned table, bucketed and sorted by its non-partition key columns.

    Hashing the whole key avoids skew, even for the page with the longest list. A lookup by the
    first key column still reads at most one row group per file, because the files are sorted, and
    each row group's Bloom filter lets it skip those that do not contain the value.

    A full write sets the bucket count to the session's number of shuffle partitions, and later
    writes keep that count. Spark only reads bucketing metadata from its catalog, so the table is
    registered there for the duration of each write and each ``bucketed`` block.
    """

    @contextmanager
    def bucketed(self) -> Iterator[DataFrame]:
        """Yield the table as a bucket-aware DataFrame that is valid only inside the block."""
        commits = self._commits()
        bucket_counts = {commit["buckets"] for commit in commits}
        if len(bucket_counts) != 1 or None in bucket_counts:
            yield self.read()
            return
        partition_cols = ["commit", *self._partition_by]
        with self._in_catalog(
            self.folder.path, partition_cols, int(bucket_counts.pop())
        ) as table_name:
            if folders := self._partition_folders(commits):
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD {' '.join(map(self._declare, folders))}"
                )
            yield self.spark.table(table_name).select(*self.schema.names).fillna(
                "", self._partition_by
            )

    def in_buckets(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` to match the table's bucketing."""
        return rows.repartition(self._buckets("add"), *self._hashed)

    def join_stored(self, rows: DataFrame, stored: DataFrame, how: str) -> DataFrame:
        """Join by key to the ``bucketed`` DataFrame without shuffling it, adding a ``stored`` flag."""
        aliased_keys = [F.col(name).alias(f"stored_{name}") for name in self.key]
        stored_keys = stored.select(*aliased_keys, F.lit(True).alias("stored")).hint(
            "merge"
        )
        conditions = [F.expr(f"{name} = stored_{name}") for name in self._hashed]
        # Use >= and <= because an equality would add a join key that is not a bucket column.
        conditions += [
            F.expr(f"{c} >= stored_{c} AND {c} <= stored_{c}")
            for c in self._partition_by
        ]
        return rows.join(stored_keys, conditions, how).drop(*stored_keys.columns[:-1])

    @property
    def _hashed(self) -> list[str]:
        return [name for name in self.key if name not in self._partition_by]

    def _buckets(self, kind: str) -> int:
        prior_commit = None if kind == "full" else next(iter(self._commits()), None)
        return int(
            prior_commit
            and prior_commit["buckets"]
            or get_session_parallelism(self.spark)
        )

    def _arrange(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        return rows.repartition(num_buckets, *self._hashed)

    def _save(self, rows: DataFrame, path: str, num_buckets: int) -> None:
        data_cols = [
            name for name in self.schema.names if name not in self._partition_by
        ]
        with self._in_catalog(path, self._partition_by, num_buckets) as table_name:
            self._arrange(rows, num_buckets).select(
                *data_cols, *self._partition_by
            ).write.insertInto(table_name)

    @contextmanager
    def _in_catalog(
        self, path: str, partition_cols: Sequence[str], num_buckets: int
    ) -> Iterator[str]:
        """Temporarily register ``path`` as an external table; dropping it keeps the files."""
        table_name = f"seealso_{uuid.uuid4().hex}"
        bucket_cols = ", ".join(self._hashed)
        column_types = dict.fromkeys(partition_cols, "string")
        column_types |= {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        self.spark.sql(
            f"""CREATE TABLE {table_name} ({", ".join(f"`{c}` {dtype}" for c, dtype in column_types.items())})
            USING parquet
            OPTIONS (
                '{MARK_SUCCESS_KEY}' 'true',
                'parquet.block.size' '{ROW_GROUP_BYTES}',
                'parquet.bloom.filter.enabled#{self._hashed[0]}' 'true',
                'parquet.bloom.filter.adaptive.enabled' 'true')
            PARTITIONED BY ({", ".join(f"`{c}`" for c in partition_cols)})
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {num_buckets} BUCKETS
            LOCATION {_quote_sql_string(self.folder.qualify(path))}"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _declare(self, folder: str) -> str:
        partition_values = (segment.split("=", 1) for segment in folder.split("/"))
        spec = ", ".join(
            f"`{name}` = {_quote_sql_string(unquote(value))}"
            for name, value in partition_values
        )
        location = self.folder.qualify(f"{self.folder.path}/{folder}")
        return f"PARTITION ({spec}) LOCATION {_quote_sql_string(location)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
