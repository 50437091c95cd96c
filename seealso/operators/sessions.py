"""Sessionization of page hits.

A session is a sequence of one user's hits with no period of inactivity longer than the session
gap. It is keyed by the user and the timestamp of its first hit.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seealso.functions.time import (
    more_than_minutes_apart,
    time_bucket_start,
    utc_midnight,
)
from seealso.operators.ranking import number_rows
from seealso.operators.skew import HotSplit, split_hot_keys, repartition_by_keys
from seealso.settings import ALL_TIME, SESSION_GAP_MINUTES, DateWindow
from seealso.sources.schemas import HIT_DATE
from seealso.sources.scratch import materialize

SESSION = ["user_id", "session_start"]


def filter_date_window(hits: DataFrame, window: DateWindow) -> DataFrame:
    """Return the hits whose ``ts`` falls within the date window.

    If the log is partitioned by date, partitions outside the window are pruned.
    """
    is_date_partitioned = HIT_DATE in hits.columns
    if window.start:
        hits = hits.where(F.col("ts") >= utc_midnight(window.start))
        hits = (
            hits.where(F.col(HIT_DATE) >= window.start) if is_date_partitioned else hits
        )
    if window.end:
        hits = hits.where(F.col("ts") < utc_midnight(window.end + timedelta(days=1)))
        hits = (
            hits.where(F.col(HIT_DATE) <= window.end) if is_date_partitioned else hits
        )
    return hits.drop(HIT_DATE)


def is_complete_hit() -> Column:
    """Check whether a hit has a non-null user, timestamp and page path."""
    return F.expr("user_id IS NOT NULL AND ts IS NOT NULL AND page_path IS NOT NULL")


def usable_hits(hits: DataFrame, window: DateWindow = ALL_TIME) -> DataFrame:
    """Return the window's complete hits. Redelivered rows are kept; they cannot alter a session."""
    return filter_date_window(hits, window).where(is_complete_hit()).drop("received_at")


def split_hot_readers(hits: DataFrame, window: DateWindow) -> HotSplit:
    """Split the usable hits into ordinary users and hot users with too many hits for one task.

    Hits are counted before paths are checked, so that pass does not read the widest column.
    """
    hits_with_user = filter_date_window(hits, window).where("user_id IS NOT NULL")
    return split_hot_keys(hits_with_user, ["user_id"]).map(usable_hits)


def label_sessions(
    split_hits: HotSplit, gap_minutes: int = SESSION_GAP_MINUTES, by: Sequence[str] = ()
) -> HotSplit:
    """Add ``session_start`` to each hit. No session spans two values of the ``by`` columns.

    An ordinary user's hits are sorted in one partition, which later per-session steps reuse. A hot
    user's hits are first aggregated into time buckets as wide as the gap. A session boundary cannot
    fall inside a bucket, and the bucket count is bounded by the time range, not the hit count.
    """
    if gap_minutes <= 0:
        raise ValueError(f"the session gap must be positive, not {gap_minutes}")
    user_keys = [*by, "user_id"]

    def get_session_start(start_column: str, end_column: str) -> Column:
        user_window = Window.partitionBy(*user_keys).orderBy(start_column)
        exceeds_gap = more_than_minutes_apart(
            F.lag(end_column).over(user_window), start_column, gap_minutes
        )
        new_session_ts = F.when(
            F.coalesce(exceeds_gap, F.lit(True)), F.col(start_column)
        )
        return F.max(new_session_ts).over(user_window).alias("session_start")

    def label_by_hit(hits: DataFrame) -> DataFrame:
        return repartition_by_keys(hits, *user_keys).select(
            "*", get_session_start("ts", "ts")
        )

    def label_by_bucket(hits: DataFrame) -> DataFrame:
        bucket_keys = [*user_keys, "gap_slot"]
        bucketed = hits.withColumn("gap_slot", time_bucket_start("ts", gap_minutes))
        bucket_bounds = bucketed.groupBy(*bucket_keys).agg(
            F.min("ts").alias("first"), F.max("ts").alias("last")
        )
        session_starts = bucket_bounds.select(
            *bucket_keys, get_session_start("first", "last")
        )
        return bucketed.join(materialize(session_starts), bucket_keys).drop("gap_slot")

    return split_hits.map(label_by_hit, label_by_bucket)


def sessionize(
    hits: DataFrame,
    window: DateWindow = ALL_TIME,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> HotSplit:
    """Label the usable hits in a date window with their session."""
    return label_sessions(split_hot_readers(hits, window), gap_minutes)


def extract_page_transitions(
    split_hits: HotSplit, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return each transition between consecutive hits on different pages within a session.

    A redelivered hit follows its own duplicate, so it adds no transition. A hot user's hits are
    numbered across many tasks and joined to their successors instead of being sorted in one task.
    """
    order_by = ["user_id", "ts", "hit_id"]
    hit_struct = F.struct("user_id", "ts", "page_id")

    def pair_by_window(hits: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy(*order_by)
        return hits.select(
            hit_struct.alias("here"), F.lead(hit_struct).over(user_window).alias("next")
        )

    def pair_by_row_number(hits: DataFrame) -> DataFrame:
        numbered = number_rows(
            hits.select(*order_by, "page_id").distinct(), order_by, "position"
        )
        next_hits = numbered.select(
            (F.col("position") - 1).alias("position"), hit_struct.alias("next")
        )
        return numbered.join(next_hits, "position").select(
            hit_struct.alias("here"), "next"
        )

    exceeds_gap = more_than_minutes_apart("here.ts", "next.ts", gap_minutes)
    consecutive_hits = (
        split_hits.map(pair_by_window, pair_by_row_number).union().where(~exceeds_gap)
    )
    transitions = consecutive_hits.where(
        "here.user_id = next.user_id AND here.page_id != next.page_id"
    )
    return transitions.selectExpr("here.page_id page_id_x", "next.page_id page_id_y")


def summarize_sessions(labelled: DataFrame) -> DataFrame:
    """Return one row per session with its end time and distinct hit and path counts."""
    per_path = labelled.groupBy(*SESSION, "page_path").agg(
        F.max("ts").alias("last"), F.count_distinct("hit_id").alias("hits")
    )
    return per_path.groupBy(*SESSION).agg(
        F.max("last").alias("session_end"),
        F.sum("hits").alias("hit_count"),
        F.count("*").alias("unique_pageviews"),
    )


def unique_pageviews(labelled: DataFrame) -> DataFrame:
    """Return one row per session and path, so repeat views within a session count once."""
    return labelled.select(*SESSION, "page_path").distinct()


def segment_hits(sessions: HotSplit, path: str, with_page: bool) -> DataFrame:
    """Return the distinct hits of sessions that visited ``path``, or of those that did not."""
    matches_path = F.col("page_path") == path

    def filter_by_window(hits: DataFrame) -> DataFrame:
        visited = F.bool_or(matches_path).over(Window.partitionBy(*SESSION))
        flagged = hits.withColumn("visited", visited)
        return flagged.where(F.col("visited") == with_page).drop("visited").distinct()

    def filter_by_join(hits: DataFrame) -> DataFrame:
        matching_sessions = materialize(
            hits.where(matches_path).select(*SESSION).distinct()
        )
        return hits.distinct().join(
            matching_sessions, SESSION, "left_semi" if with_page else "left_anti"
        )

    return (
        sessions.map(filter_by_window, filter_by_join)
        .union()
        .select("hit_id", *SESSION, "ts", "page_path")
    )
