"""Streaming ingestion of analytics responses. Results are independent of batching and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seealso.operators.reports import (
    ingest_page_reports,
    merge_stats,
    parse_reports,
    pivot_reported_counts,
    get_unusable_reports,
    deduplicate_reports,
)
from seealso.sources.id_lookup import prefilter_by_id_ranges
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import COUNT_COLUMNS, PAGE_STATS, PAGE_STATS_KEY
from seealso.sources.scratch import materialize
from seealso.streaming.feed import (
    DEFAULT_TRIGGER_OPTIONS,
    TriggerOptions,
    filter_unseen_rows,
)
from seealso.streaming.keyed_state import StatefulStream

_WINNING_REPORTS_SCHEMA = (
    "page_id bigint, start_date date, end_date date, with_page boolean, precedence bigint,"
    " reported bigint"
)


def stream_page_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerOptions = DEFAULT_TRIGGER_OPTIONS,
) -> DataFrame:
    """Merge totals reports into the page counts as they arrive, quarantining unusable ones.

    The state holds the highest-precedence report of each type per key. An earlier report that
    arrives late therefore still sets the count, and a complement report that arrives first is
    retained until its row exists.
    """
    stream = PageReportStream(Inputs(spark, data_dir), Outputs(spark, output_dir))
    stream.run(pace)
    return stream.stats.read().select(*PAGE_STATS_KEY, *COUNT_COLUMNS)


class PageReportStream(StatefulStream):
    """Selects the highest-precedence reports per key with a streaming aggregation."""

    name = "reports"
    source = "saved_reports"
    facts_schema = _WINNING_REPORTS_SCHEMA

    def __init__(self, inputs: Inputs, outputs: Outputs) -> None:
        super().__init__(inputs, outputs)
        self._earlier = inputs.read("stored_page_stats")
        self.stats = outputs.keyed(
            "live_page_stats", PAGE_STATS_KEY, PAGE_STATS, append_only=True
        )
        self.stats.start_from(self._earlier)

    def extract(self, batch_df: DataFrame, tag: str) -> DataFrame:
        parsed_reports = materialize(
            parse_reports(batch_df, self._inputs.read("wiki_page"))
        )
        quarantine = self._outputs.report_quarantine
        quarantine.append(
            filter_unseen_rows(get_unusable_reports(parsed_reports), quarantine), tag
        )
        return deduplicate_reports(ingest_page_reports(parsed_reports), PAGE_STATS_KEY)

    def fold(self, facts: DataFrame) -> DataFrame:
        return pivot_reported_counts(facts, PAGE_STATS_KEY)

    def store(self, updates: DataFrame, tag: str) -> None:
        key = PAGE_STATS_KEY
        existing_stats = prefilter_by_id_ranges(self._earlier, updates, "page_id").join(
            updates, key, "left_semi"
        )
        self.stats.merge(merge_stats(existing_stats, updates, key), tag=tag)
