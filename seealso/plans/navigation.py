"""Jobs that recommend pages based on co-views within a session.

``hits_from`` is the output directory of ``stream_land_hits``. When it is set, a job reads the
landed daily partitions for its window instead of the input directory's ``page_hits``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.time import more_than_minutes_apart, utc_date, utc_midnight
from seealso.operators.catalog import (
    with_link_label,
    with_link_flag,
    resolve_page_titles,
    restrict_to_pages,
)
from seealso.operators.hybrid import with_algorithm_label
from seealso.operators.navigation import (
    Visits,
    complement_coview_counts,
    coview_counts,
    drop_crawlers,
    join_pair_stats,
    navigation_score,
    normalize_scores,
    mirror_coview_edges,
    page_counts,
    sessionize_page_hits,
    score_navigation,
    score_visits,
    materialize_visits,
    strong_edges,
    visits_from_log,
    build_window_stats,
)
from seealso.operators.ranking import top_per_page
from seealso.plans.whitelist import (
    resolve_whitelist_rules,
    get_whitelisted_pages,
    write_whitelist,
)
from seealso.settings import (
    ANALYSIS_WINDOW,
    DEFAULT_RULES,
    SESSION_GAP_MINUTES,
    ALLOWED_LATENESS_MINUTES,
    NAVIGATION,
    DateWindow,
    WhitelistRules,
)
from seealso.sources.folders import Folder
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.recommendations import validate_new_keys
from seealso.sources.schemas import (
    COUNT_COLUMNS,
    PAGE_HITS,
    PAIR_COLUMNS,
    PAIR_STATS_KEY,
    PERIOD_COLUMNS,
)
from seealso.sources.scratch import materialize
from seealso.sources.tables import Table
from seealso.streaming.feed import TriggerOptions, consume_input_stream
from seealso.streaming.landing import LandingZone
from seealso.streaming.live_coviews import LiveCoviews

_MONTHLY_SCORES = (
    "page_id_x bigint, page_id_y bigint, start_date date, end_date date, sessions_both bigint,"
    " score double, run_id string"
)


def count_page_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    hits_from: str | None = None,
) -> DataFrame:
    """Store unique pageview counts for the sessions with and without each whitelisted page.

    Existing counts for the window are left unchanged.
    """
    inputs = Inputs(spark, data_dir, hits_from)
    table = Outputs(spark, output_dir).page_stats
    visits = read_visits(
        inputs, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    page_stats, _ = build_window_stats(visits, window)
    return _store_counts(table, page_stats, window)


def count_pair_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    hits_from: str | None = None,
) -> DataFrame:
    """Store, per co-viewed pair, the counts of sessions with both pages and with only the second.

    Existing counts for the window are left unchanged.
    """
    inputs = Inputs(spark, data_dir, hits_from)
    table = Outputs(spark, output_dir).pair_stats
    visits = read_visits(
        inputs, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    _, pair_stats = build_window_stats(visits, window)
    return _store_counts(table, pair_stats, window)


def recommend_by_navigation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    reuse_whitelist: bool = False,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    hits_from: str | None = None,
    view_baseline: bool = False,
    normalize: bool = False,
    replace_scores: bool = False,
) -> DataFrame:
    """Score page pairs from raw hits by how much more often Y is viewed with X than without it.

    Writes the whitelist and the scores, and overwrites the window's partition of both count
    tables; other windows are neither read nor written. If a pair already has a navigation score,
    ``DuplicateKeyError`` is raised and no table is written, unless ``replace_scores`` is set.
    ``view_baseline`` selects the alternative score described in ``recommend_by_view_baseline``;
    ``normalize`` divides each page's scores by their maximum.
    """
    inputs = Inputs(spark, data_dir, hits_from)
    outputs = Outputs(spark, output_dir)
    rules = resolve_whitelist_rules(rules, outputs, reuse_whitelist)

    def count_and_score(target: Outputs) -> DataFrame:
        visits = read_visits(
            inputs, write_whitelist(inputs, target, rules), window, gap_minutes
        )
        store_window_stats(target, visits, window)
        scores = score_window(target, window, view_baseline)
        if normalize:
            return normalize_scores(scores).withColumn(
                "score", F.col("normalized_score")
            )
        return scores

    return store_navigation(outputs, count_and_score, replace_scores)


def recommend_from_landed_hits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    starts: Sequence[date] = (ANALYSIS_WINDOW.start, date(2014, 6, 1)),
    ends: Sequence[date] = (ANALYSIS_WINDOW.end, date(2015, 5, 31)),
    gap_minutes: int = SESSION_GAP_MINUTES,
    pace: TriggerOptions = TriggerOptions(batches=1),
) -> DataFrame:
    """Ingest the hit log in one increment per window and run the navigation job after each.

    ``starts`` and ``ends`` define the windows. Each increment covers the hits received by the end
    of its window's last day, and the final one covers all remaining hits. The runs share both
    count tables. Each run writes its scores to its own directory under ``runs`` and is never
    recomputed, so late hits do not change its rows. Returns the pairs, counts and scores of all
    runs.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    landing_zone = LandingZone(outputs)
    landed_inputs = Inputs(spark, data_dir, outputs.folder)
    landing_zone.accepted.start_from(landing_zone.accepted.read())
    whitelist = write_whitelist(inputs, outputs, rules)
    windows = [DateWindow(*dates) for dates in zip(starts, ends, strict=True)]

    def ingest_hits(run_name: str, predicate: Column) -> None:
        def process_batch(batch: DataFrame, tag: str) -> None:
            landing_zone.absorb(batch.where(predicate), tag)

        consume_input_stream(
            inputs, "page_hits", outputs, f"landing-{run_name}", process_batch, pace
        )

    results, already_ingested = [], F.lit(False)
    for window in windows:
        run_name = f"{window.start}_{window.end}"
        before_cutoff = F.col("received_at") < utc_midnight(window.afterwards().start)
        is_eligible = F.lit(True) if window is windows[-1] else before_cutoff
        scores_table = Outputs(spark, outputs.path(f"runs/{run_name}")).recommendations
        if not scores_table.exists():
            ingest_hits(run_name, is_eligible & ~already_ingested)
            store_window_stats(
                outputs,
                read_visits(landed_inputs, whitelist, window, gap_minutes),
                window,
            )
            scores_table.add_scores(score_window(outputs, window))
        results.append(
            _read_window_counts(outputs, window).join(
                scores_table.scores().hint("merge"), PAIR_COLUMNS
            )
        )
        already_ingested |= is_eligible

    count_exprs = (
        "sessions_both",
        "with_x uniquepageviews_x",
        "without_x uniquepageviews_not_x",
    )
    return reduce(DataFrame.union, results).selectExpr(
        *PAIR_STATS_KEY, *count_exprs, "score"
    )


def recommend_by_view_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Return the default score alongside one whose baseline is the sessions that view Y but not X.

    The default baseline counts all traffic in Y's sessions, which favours pages that are viewed in
    short sessions.
    """
    inputs = Inputs(spark, data_dir)
    visits = read_visits(
        inputs, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    page_stats = page_counts(visits)
    return join_pair_stats(
        complement_coview_counts(coview_counts(visits), page_stats), page_stats
    ).select(
        *PAIR_COLUMNS,
        navigation_score(view_baseline=True).alias("views_score"),
        navigation_score().alias("segment_score"),
    )


def recommend_from_given_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "lineitem",
    session_column: str = "l_orderkey",
    item_column: str = "l_partkey",
) -> DataFrame:
    """Score item pairs in an already sessionized log, by default parts bought in the same order."""
    events = spark.read.parquet(Inputs(spark, data_dir).path(table))
    views = events.select(session_column, item_column).toDF("session_id", "page_id")
    return score_visits(visits_from_log(views), places=4)


def recommend_without_crawlers(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    max_paths: int = 50,
) -> DataFrame:
    """Compute navigation scores, excluding users with over ``max_paths`` paths in any session."""
    inputs = Inputs(spark, data_dir)
    visits = read_visits(
        inputs, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    return score_visits(drop_crawlers(visits, max_paths))


def suggest_missing_links(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    min_sessions: int = 3,
    length: int = 5,
) -> DataFrame:
    """Suggest links for editors to add between articles that are co-viewed but not yet linked."""
    inputs = Inputs(spark, data_dir)
    whitelist = get_whitelisted_pages(inputs, rules)
    visits = read_visits(inputs, whitelist, window, gap_minutes)
    pairs = mirror_coview_edges(strong_edges(visits, min_sessions))
    scores = score_navigation(pairs, page_counts(visits), places=2)
    unlinked = with_link_flag(scores, whitelist, inputs.read("wiki_link")).where(
        "NOT linked"
    )
    top_suggestions = top_per_page(unlinked, length)
    return top_suggestions.select(
        *PAIR_COLUMNS, "title_y", "sessions_both", "score", "rank"
    )


def score_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored counts of every window, adding both page titles and any existing link."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.read("wiki_page")
    scores_with_titles = resolve_page_titles(
        compute_stored_count_scores(inputs), pages, "page_id_x", "title_x"
    )
    return with_link_label(scores_with_titles, pages, inputs.read("wiki_link")).select(
        *PAIR_STATS_KEY, "title_x", "title_y", "score", "link"
    )


def normalize_navigation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize scores by the maximum per page and window, so they are comparable across pages."""
    scores = compute_stored_count_scores(Inputs(spark, data_dir)).drop("sessions_both")
    return normalize_scores(scores, by=PERIOD_COLUMNS)


def refresh_coviews_incrementally(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    first_load_until: date = date(2015, 3, 1),
) -> DataFrame:
    """Apply new and late hits to the stored co-view counts and return the counts before and after.

    The initial load covers hits received on time before ``first_load_until``. An incremental
    update covers every hit whose id has not been processed, regardless of arrival order, and
    recomputes only the affected sessions. A hit can merge two sessions, so counts can also
    decrease. If the log is a directory, an update reads only the files not yet processed.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    hits = inputs.read("page_hits")
    in_initial_load = (F.col("received_at") < utc_midnight(first_load_until)) & (
        ~more_than_minutes_apart("ts", "received_at", ALLOWED_LATENESS_MINUTES)
    )
    coview_state = LiveCoviews(outputs, inputs.wiki(), rules, window, gap_minutes)
    initial_load_tag = f"until-{first_load_until}"
    if not coview_state.has_absorbed(initial_load_tag):
        coview_state.absorb(hits.where(in_initial_load), initial_load_tag)

    if Folder(spark, inputs.path("page_hits")).exists():

        def process_batch(batch: DataFrame, tag: str) -> None:
            coview_state.absorb(materialize(coview_state.uncounted(batch)), tag)

        consume_input_stream(
            inputs,
            "page_hits",
            outputs,
            "coview-updates",
            process_batch,
            TriggerOptions(batches=1),
        )
    else:
        # Stage the update first, so that an interrupted run resumes with exactly the same hits.
        staging_table = outputs.table("state/coview_update", PAGE_HITS)
        if staging_table.exists() and not coview_state.has_absorbed(
            staging_table.last_tag()
        ):
            coview_state.absorb(staging_table.read(), staging_table.last_tag())
        staging_table.replace(coview_state.uncounted(hits), tag=uuid.uuid4().hex)
        coview_state.absorb(staging_table.read(), staging_table.last_tag())

    counts_before = coview_state.coviews(as_of=initial_load_tag).toDF(
        *PAIR_COLUMNS, "count_before"
    )
    return counts_before.join(
        coview_state.coviews().toDF(*PAIR_COLUMNS, "count_after"), PAIR_COLUMNS, "full"
    ).fillna(0)


def backfill_monthly_navigation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    gap_minutes: int = SESSION_GAP_MINUTES,
    redo: Sequence[date] = (),
    months_per_pass: int = 12,
) -> DataFrame:
    """Backfill navigation scores independently for each calendar month of the hit log.

    Completed months are skipped unless they contain a date in ``redo``. A month is complete once
    ``monthly_runs`` records the run that wrote its scores.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    scores_table = outputs.table(
        "monthly_scores", _MONTHLY_SCORES, partition_by=PERIOD_COLUMNS
    )
    month_key = ["start_date"]
    runs_table = outputs.keyed(
        "monthly_runs", month_key, "start_date date, run_id string"
    )
    hits = inputs.read("page_hits").withColumn(
        "start_date", F.trunc(utc_date("ts"), "month")
    )
    months = hits.select(*month_key).dropna().distinct()
    missing_months = [
        row.start_date
        for row in months.join(runs_table.read(), month_key, "left_anti").collect()
    ]
    pending_months = sorted({day.replace(day=1) for day in (*missing_months, *redo)})

    whitelist = get_whitelisted_pages(inputs, rules)
    for month_starts in batched(pending_months, months_per_pass):
        batch_hits = hits.where(F.col("start_date").isin(*month_starts))
        batch_window = DateWindow.months(month_starts[0], month_starts[-1])
        visits = materialize_visits(
            sessionize_page_hits(
                batch_hits, whitelist, batch_window, gap_minutes, month_key
            ),
            month_key,
        )
        run_columns = {
            "run_id": F.lit(uuid.uuid4().hex),
            "end_date": F.last_day("start_date"),
        }
        scores_table.append(score_visits(visits).withColumns(run_columns))
        runs_table.merge(
            spark.tvf.explode(F.lit(list(month_starts)))
            .toDF("start_date")
            .withColumns(run_columns)
        )

    current_scores = scores_table.read().join(
        runs_table.read(), ["start_date", "run_id"], "left_semi"
    )
    return current_scores.select(*PAIR_STATS_KEY, "sessions_both", "score")


def read_visits(
    inputs: Inputs, whitelist: DataFrame, window: DateWindow, gap_minutes: int
) -> Visits:
    """Sessionize the window's hits and return each session with the whitelisted pages it viewed."""
    hits = inputs.read("page_hits")
    return materialize_visits(
        sessionize_page_hits(hits, whitelist, window, gap_minutes)
    )


def store_window_stats(outputs: Outputs, visits: Visits, window: DateWindow) -> None:
    """Overwrite the window's partition in both count tables."""
    page_stats, pair_stats = build_window_stats(visits, window)
    outputs.page_stats.replace_partitions(page_stats, window.dates)
    outputs.pair_stats.replace_partitions(pair_stats, window.dates)


def score_window(
    outputs: Outputs, window: DateWindow, view_baseline: bool = False
) -> DataFrame:
    """Compute labelled navigation scores from the window's counts in the output directory."""
    scores = _read_window_counts(outputs, window).withColumn(
        "score", navigation_score(view_baseline)
    )
    return with_algorithm_label(scores, NAVIGATION)


def store_navigation(
    outputs: Outputs,
    count_and_score: Callable[[Outputs], DataFrame],
    replace_scores: bool,
    tag: str | None = None,
) -> DataFrame:
    """Run ``count_and_score``, which writes the count tables, and store the scores it returns.

    If a key conflict is possible, the tables are written to a staging directory and promoted only
    after the keys are validated as new, so a rejected run leaves the outputs unchanged.
    """
    table = outputs.recommendations
    if replace_scores:
        table.replace_scores(NAVIGATION, count_and_score(outputs), tag)
    elif table.exists() and not table.scores(NAVIGATION).isEmpty():
        staging = Outputs(outputs.spark)
        scores, _ = validate_new_keys(table, count_and_score(staging))
        _promote_staged_tables(staging, outputs)
        table.add_scores(scores, tag)
    else:
        table.add_scores(count_and_score(outputs), tag)
    return select_navigation_rows(table.last_written())


def select_navigation_rows(recommendations: DataFrame) -> DataFrame:
    """Return the keys and scores of the navigation algorithm's rows."""
    return with_algorithm_label(
        recommendations.where(F.col("algorithm") == NAVIGATION), NAVIGATION
    )


def compute_stored_count_scores(inputs: Inputs) -> DataFrame:
    """Score the counts stored by earlier runs to four decimals, for pages that still exist."""
    page_stats = restrict_to_pages(
        inputs.read("stored_page_stats"), inputs.read("wiki_page"), "page_id"
    )
    return score_navigation(
        inputs.read("stored_pair_stats"), page_stats, by=PERIOD_COLUMNS
    )


def _read_window_counts(outputs: Outputs, window: DateWindow) -> DataFrame:
    tables = (outputs.pair_stats, outputs.page_stats)
    return join_pair_stats(*(table.read_partitions(window.dates) for table in tables))


def _store_counts(table: Table, counts: DataFrame, window: DateWindow) -> DataFrame:
    stored = table.read_partitions(window.dates)
    table.append(counts.join(stored.hint("merge"), table.key, "left_anti"))
    return table.read_partitions(window.dates).select(*table.key, *COUNT_COLUMNS)


def _promote_staged_tables(staging: Outputs, outputs: Outputs) -> None:
    outputs.whitelist.replace(staging.whitelist.read_existing())
    if staging.report_quarantine.exists():
        quarantine = outputs.report_quarantine
        quarantine.append(quarantine.unseen(staging.report_quarantine.read()))
    outputs.page_stats.take_over(staging.page_stats)
    outputs.pair_stats.take_over(staging.pair_stats)
