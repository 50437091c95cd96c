"""Streaming jobs over the hit log. Results do not depend on batch boundaries or arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.time import more_than_minutes_apart, utc_date
from seealso.operators.baskets import split_hot_groups
from seealso.operators.catalog import (
    build_path_lookup,
    restrict_to_pages,
    with_page_path,
)
from seealso.operators.hybrid import filter_by_algorithm
from seealso.operators.ranking import top_per_page_as_arrays, top_per_key
from seealso.operators.sessions import (
    SESSION,
    is_complete_hit,
    summarize_sessions,
    usable_hits,
)
from seealso.operators.skew import broadcast_if_small
from seealso.operators.whitelist import filter_namespace
from seealso.settings import (
    ANALYSIS_WINDOW,
    CONTENT_V2,
    DEFAULT_RULES,
    SESSION_GAP_MINUTES,
    ALLOWED_LATENESS_MINUTES,
    DateWindow,
    WhitelistRules,
)
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.scratch import materialize
from seealso.streaming.feed import (
    DEFAULT_TRIGGER_OPTIONS,
    TriggerOptions,
    first_arrivals,
    consume_input_stream,
    filter_unseen_rows,
)
from seealso.streaming.landing import LandingZone
from seealso.streaming.live_coviews import LiveCoviews
from seealso.streaming.session_log import SessionLog

_SESSIONS_SCHEMA = (
    "user_id bigint, session_start timestamp, session_end timestamp, hit_count bigint,"
    " unique_pageviews bigint"
)
_WEEK_PAGE_SCHEMA = "week_start date, page_id bigint"


def stream_land_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER_OPTIONS,
) -> DataFrame:
    """Ingest deduplicated hits, partitioned by event date, and quarantine incomplete ones.

    Returns the accepted, quarantined and late hit counts per received date.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    landing_zone = LandingZone(outputs)
    consume_input_stream(
        inputs, "page_hits", outputs, "landing", landing_zone.absorb, pace
    )
    is_complete = is_complete_hit()
    is_late = more_than_minutes_apart("ts", "received_at", ALLOWED_LATENESS_MINUTES)
    return (
        landing_zone.accepted.read()
        .unionByName(landing_zone.quarantine.read(), allowMissingColumns=True)
        .groupBy(utc_date("received_at").alias("received_date"))
        .agg(
            F.count_if(is_complete).alias("accepted_hits"),
            F.count_if(~is_complete).alias("quarantined_hits"),
            F.count_if(is_complete & is_late).alias("late_hits"),
        )
    )


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    gap_minutes: int = SESSION_GAP_MINUTES,
    pace: TriggerOptions = DEFAULT_TRIGGER_OPTIONS,
) -> DataFrame:
    """Incrementally update the sessions table. A late hit can extend a session or merge two."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    session_log = SessionLog(outputs, "session_hits", gap_minutes)
    sessions_table = outputs.keyed("sessions", SESSION, _SESSIONS_SCHEMA)

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        with session_log.absorbing(usable_hits(batch_df), tag) as affected_hits:
            reassigned_hits = affected_hits.where("session_start != previous_start")
            stale_keys = (
                reassigned_hits.select("user_id", "previous_start")
                .distinct()
                .toDF(*SESSION)
            )
            summaries = (
                split_hot_groups(affected_hits, SESSION).map(summarize_sessions).union()
            )
            sessions_table.merge(summaries, deletes=stale_keys, tag=tag)

    consume_input_stream(inputs, "page_hits", outputs, "sessions", process_batch, pace)
    return sessions_table.read()


def stream_navigation_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    pace: TriggerOptions = DEFAULT_TRIGGER_OPTIONS,
) -> DataFrame:
    """Incrementally update page and pair counts, and return the resulting navigation scores."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    coviews = LiveCoviews(outputs, inputs.wiki(), rules, window, gap_minutes)
    consume_input_stream(inputs, "page_hits", outputs, "coviews", coviews.absorb, pace)
    return coviews.scores()


def stream_weekly_top_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    length: int = 10,
    pace: TriggerOptions = DEFAULT_TRIGGER_OPTIONS,
) -> DataFrame:
    """Incrementally update each week's top articles by distinct reader count."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    key = ["week_start", "page_id"]
    seen_table = outputs.table(
        "state/weekly_reads",
        f"{_WEEK_PAGE_SCHEMA}, user_id bigint",
        key=[*key, "user_id"],
    )
    readers_table = outputs.counters(
        "weekly_readers", key, f"{_WEEK_PAGE_SCHEMA}, readers bigint"
    )
    top_pages_table = outputs.table(
        "weekly_top_pages", f"{_WEEK_PAGE_SCHEMA}, readers bigint, rank int"
    )
    path_lookup = build_path_lookup(filter_namespace(inputs.read("wiki_page")))

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        week_start = F.trunc(utc_date("ts"), "week").alias("week_start")
        hits = usable_hits(batch_df).join(path_lookup, "page_path")
        with first_arrivals(
            hits.select(week_start, "page_id", "user_id"), seen_table, tag
        ) as new_views:
            readers_table.add(new_views.withColumn("readers", F.lit(1)), tag)
            # Counts only increase, so only the previous top N and the updated pages need ranking.
            updated_counts = readers_table.lookup(new_views.select(*key).distinct())
            candidates = updated_counts.unionByName(
                top_pages_table.read().drop("rank")
            ).groupBy(*key)
            candidates = candidates.agg(F.max("readers").alias("readers"))
            order_by = [F.desc("readers"), F.desc("page_id")]
            top_pages_table.replace(
                top_per_key(candidates, ["week_start"], order_by, length), tag
            )

    consume_input_stream(inputs, "page_hits", outputs, "weekly", process_batch, pace)
    return top_pages_table.read()


def stream_serve_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scores_from: str | None = None,
    algorithm: str = CONTENT_V2,
    length: int = 5,
    pace: TriggerOptions = DEFAULT_TRIGGER_OPTIONS,
) -> DataFrame:
    """Serve the top stored recommendations exactly once for each article view."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    pages = inputs.read("wiki_page")
    recommendations = filter_by_algorithm(
        inputs.recommendations(scores_from), algorithm
    )
    recommendations = restrict_to_pages(recommendations, pages, "page_id_y")
    top_related = top_per_page_as_arrays(recommendations, length, ids="page_id_y").toDF(
        "page_id", "ids"
    )
    related_lookup = with_page_path(filter_namespace(pages)).join(
        top_related, "page_id", "left"
    )
    related_lookup = related_lookup.selectExpr(
        "page_path", "page_id", "coalesce(ids, array()) related_ids"
    )
    related_lookup = broadcast_if_small(materialize(related_lookup))
    served_table = outputs.table(
        "served_hits",
        "hit_id bigint, page_id bigint, related_ids array<bigint>",
        key=["hit_id"],
    )

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        new_views = filter_unseen_rows(
            batch_df.select("hit_id", "page_path"), served_table
        )
        served_table.append(new_views.join(related_lookup, "page_path"), tag)

    consume_input_stream(inputs, "page_hits", outputs, "serving", process_batch, pace)
    return served_table.read()
