"""Incremental sessionization: find the sessions that a batch of hits starts, extends or merges."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.functions.time import MICROS_PER_MINUTE, time_bucket_start
from seealso.operators.sessions import SESSION, sessionize
from seealso.operators.skew import join_summary
from seealso.sources.outputs import Outputs
from seealso.sources.scratch import materialize
from seealso.streaming.feed import filter_to_batch_range

_HIT_COLUMNS = ["hit_id", "user_id", "ts", "page_path"]
_SCHEMA = (
    "hit_id bigint, user_id bigint, ts timestamp, page_path string, session_start timestamp,"
    " slot bigint, start_slot bigint"
)


class SessionLog:
    """Append-only log of all processed hits and their session assignments.

    When a session's start time changes, its hits are appended again with the new start. A start
    can only move earlier, so the old value is never reused by another session, and a hit's
    current session is the one with the earliest start logged for it.
    """

    def __init__(self, outputs: Outputs, name: str, gap_minutes: int) -> None:
        self.table = outputs.table(f"state/{name}", _SCHEMA)
        self._gap_minutes = gap_minutes

    @contextmanager
    def absorbing(self, hits: DataFrame, tag: str) -> Iterator[DataFrame]:
        """Yield the deduplicated hits of all sessions affected by the usable ``hits``.

        Each row has its ``session_start`` and its ``previous_start``, which is null for a new hit.
        New and reassigned hits are appended to the log when the block exits without an error.
        """
        candidate_hits = hits.select(
            *_HIT_COLUMNS, F.lit(None).cast("timestamp").alias("previous_start")
        )
        if self.table.exists():
            candidate_hits = candidate_hits.unionByName(
                materialize(self._sessions_near(hits))
            )

        def deduplicate_hits(sessionized_hits: DataFrame) -> DataFrame:
            by_hit = sessionized_hits.groupBy(*_HIT_COLUMNS, "session_start")
            return by_hit.agg(F.min("previous_start").alias("previous_start"))

        sessions = sessionize(candidate_hits, gap_minutes=self._gap_minutes)
        affected_hits = materialize(sessions.map(deduplicate_hits).union())
        yield affected_hits
        changed_hits = affected_hits.where("NOT session_start <=> previous_start")
        bucket_columns = {"slot": "ts", "start_slot": "session_start"}
        self.table.append(
            changed_hits.withColumns(
                {
                    name: time_bucket_start(ts_col, self._gap_minutes)
                    for name, ts_col in bucket_columns.items()
                }
            ),
            tag,
        )

    def _sessions_near(self, hits: DataFrame) -> DataFrame:
        """Return the logged hits of every session with a hit in or adjacent to a new hit's time bucket."""
        bucket = time_bucket_start("ts", self._gap_minutes)
        bucket_micros = self._gap_minutes * MICROS_PER_MINUTE
        nearby_buckets = F.explode(
            F.array(bucket - bucket_micros, bucket, bucket + bucket_micros)
        ).alias("slot")
        user_buckets = hits.select("user_id", nearby_buckets)
        logged_hits = self.table.read()
        hits_in_range = filter_to_batch_range(logged_hits, user_buckets, "slot")
        nearby_hits = join_summary(
            hits_in_range, user_buckets.distinct(), ["user_id", "slot"], "left_semi"
        )
        sessions = materialize(nearby_hits.select(*SESSION, "start_slot").distinct())
        session_hits = filter_to_batch_range(logged_hits, sessions, "start_slot").join(
            sessions, SESSION, "left_semi"
        )
        return session_hits.select(
            *_HIT_COLUMNS, F.col("session_start").alias("previous_start")
        )
