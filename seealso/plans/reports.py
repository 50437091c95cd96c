"""Jobs for sites whose traffic data comes from saved analytics reports instead of raw hits."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.operators.hybrid import servable
from seealso.operators.navigation import filter_by_window
from seealso.operators.reports import (
    PATHS,
    TOTALS,
    audit_pair_stats,
    ingest_page_reports,
    ingest_pair_reports,
    is_usable,
    merge_stats,
    find_missing_reports,
    parse_reports,
    pivot_reported_counts,
    get_unusable_reports,
)
from seealso.operators.skew import repartition_small_scan
from seealso.plans.navigation import (
    select_navigation_rows,
    score_window,
    store_navigation,
)
from seealso.plans.whitelist import (
    resolve_whitelist_rules,
    get_whitelisted_pages,
    write_whitelist,
)
from seealso.settings import ANALYSIS_WINDOW, DEFAULT_RULES, DateWindow, WhitelistRules
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import COUNT_COLUMNS, PERIOD_COLUMNS
from seealso.sources.scratch import materialize
from seealso.sources.tables import Table, compute_tag

_SCORING_INPUTS = (
    "wiki_page",
    "saved_reports",
    "stored_page_stats",
    "stored_pair_stats",
)


def validate_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each saved response to its page and quarantine unusable responses.

    The status is ``failed``, ``malformed``, ``bad_segment``, ``no_rows``, ``unknown_page`` or
    ``ok``, whichever applies first.
    """
    parsed = _parse_and_quarantine_reports(
        Inputs(spark, data_dir), Outputs(spark, output_dir)
    )
    row_count = F.array_size("rows").alias("row_count")
    return parsed.select(
        "report_id", "status", "page_id", "with_page", row_count
    ).distinct()


def load_page_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the totals reports into the stored page counts.

    The count for sessions with a page is inserted once and never overwritten; the complement
    count (sessions without the page) is taken from the latest report. The load is idempotent.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    parsed = _parse_and_quarantine_reports(inputs, outputs, TOTALS)
    table = outputs.page_stats
    _merge_reported_counts(
        table, table, inputs.read("stored_page_stats"), parsed, ingest_page_reports
    )
    return table.read().select(*table.key, *COUNT_COLUMNS)


def load_pair_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge the per-path reports into the stored pair counts.

    Uses the merge rules of ``load_page_reports``. Only paths of other whitelisted pages are kept.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    parsed = _parse_and_quarantine_reports(inputs, outputs, PATHS)
    table = outputs.pair_stats
    ingest = partial(
        ingest_pair_reports, whitelist=get_whitelisted_pages(inputs, rules)
    )
    _merge_reported_counts(
        table, table, inputs.read("stored_pair_stats"), parsed, ingest
    )
    return table.read().select(*table.key, *COUNT_COLUMNS)


def recommend_from_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    reuse_whitelist: bool = False,
    window: DateWindow = ANALYSIS_WINDOW,
    replace_scores: bool = False,
) -> DataFrame:
    """Load all saved reports, then score and store the navigation pairs of one window.

    Rerunning with the same inputs and settings is idempotent. Any other run raises
    ``DuplicateKeyError`` and writes nothing if a pair already has a navigation score, so set
    ``replace_scores`` after new reports have arrived.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    rules = resolve_whitelist_rules(rules, outputs, reuse_whitelist)
    whitelist = get_whitelisted_pages(inputs, rules)
    whitelist_hash = whitelist.agg(
        F.bit_xor(F.xxhash64("page_id", "page_title"))
    ).first()[0]
    tag = f"reports-{compute_tag(window, whitelist_hash, inputs.signature(*_SCORING_INPUTS))}"
    if outputs.recommendations.has(tag):
        return select_navigation_rows(outputs.recommendations.last_written(tag))

    def load_and_score(target: Outputs) -> DataFrame:
        write_whitelist(inputs, target, rules, whitelist)
        parsed = _parse_and_quarantine_reports(inputs, target)
        page_stats = inputs.read("stored_page_stats")
        pair_stats = inputs.read("stored_pair_stats")
        ingest_pairs = partial(ingest_pair_reports, whitelist=whitelist)
        merge = partial(_merge_reported_counts, parsed=parsed, scored=window)
        merge(
            outputs.page_stats,
            target.page_stats,
            page_stats,
            ingest=ingest_page_reports,
        )
        merge(outputs.pair_stats, target.pair_stats, pair_stats, ingest=ingest_pairs)
        return servable(
            score_window(target, window), whitelist, inputs.read("wiki_page")
        )

    return store_navigation(outputs, load_and_score, replace_scores, tag)


def report_retry_list(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
) -> DataFrame:
    """List the requests that have no usable response, so an interrupted download can resume."""
    inputs = Inputs(spark, data_dir)
    reports = filter_by_window(inputs.read("saved_reports"), window)
    parsed = parse_reports(repartition_small_scan(reports), inputs.read("wiki_page"))
    return find_missing_reports(
        materialize(parsed.drop("rows")), get_whitelisted_pages(inputs, rules)
    )


def audit_stored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored pair counts that are incomplete or inconsistent."""
    inputs = Inputs(spark, data_dir)
    return audit_pair_stats(
        inputs.read("stored_pair_stats"),
        inputs.read("stored_page_stats"),
        inputs.read("wiki_page"),
    )


def _parse_and_quarantine_reports(
    inputs: Inputs, outputs: Outputs, report_kind: str | None = None
) -> DataFrame:
    """Parse the saved reports, optionally filtered by kind, and quarantine the unusable ones."""
    reports = inputs.read("saved_reports")
    if report_kind:
        reports = reports.where(F.col("report_kind") == report_kind)
    parsed = materialize(
        parse_reports(repartition_small_scan(reports), inputs.read("wiki_page"))
    )
    quarantine = outputs.report_quarantine
    quarantine.append(quarantine.unseen(get_unusable_reports(parsed)))
    return parsed


def _merge_reported_counts(
    source: Table,
    target: Table,
    earlier: DataFrame,
    parsed: DataFrame,
    ingest: Callable[[DataFrame], DataFrame],
    scored: DateWindow | None = None,
) -> None:
    """Merge the reported counts with ``source`` and write the result to ``target``.

    Only the partitions that have usable reports or match the ``scored`` window are overwritten.
    If ``source`` does not exist yet, the whole table is seeded from ``earlier``, the counts
    stored by previous runs.
    """
    counts = pivot_reported_counts(ingest(parsed), source.key)
    if not source.exists():
        return target.replace(merge_stats(earlier, counts, source.key))
    windows = parsed.where(is_usable()).select(*PERIOD_COLUMNS).distinct().collect()
    stored = source.read_partitions(*windows, *([scored.dates] if scored else []))
    target.replace_partitions(merge_stats(stored, counts, source.key))
