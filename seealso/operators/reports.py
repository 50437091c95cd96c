"""Parsing of saved analytics service responses into page and pair counts.

A response echoes the requested segment (sessions with or without a given page) and contains
either a single total or a count per path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.functions.paths import strip_prefix
from seealso.operators.catalog import (
    drop_self_pairs,
    flag_pairs_in_pages,
    join_pages_by_path,
    resolve_page_ids,
)
from seealso.settings import PATH_PREFIX
from seealso.sources.schemas import PAGE_STATS_KEY, PAIR_STATS_KEY, PERIOD_COLUMNS

# Report kinds, and the service's formats for responses, segments and counts.
TOTALS = "totals"
PATHS = "paths"
RESPONSE_SCHEMA = "query struct<segment: string>, rows array<array<string>>"
SEGMENT_WITH_PAGE = f"sessions::condition::ga:pagePath=={PATH_PREFIX}"
SEGMENT_WITHOUT_PAGE = f"sessions::condition::ga:pagePath!={PATH_PREFIX}"
ESCAPED_COMMA = "\\,"
COUNT_PATTERN = r"\A[0-9]{1,18}\z"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_reports(reports: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each report's ``status`` and, if it is ``ok``, its ``page_id``, ``with_page``, ``rows``.

    The raw response is kept only for unusable reports, which may need manual inspection.
    """
    segment = F.col("response.query.segment")
    escaped_title = F.coalesce(
        strip_prefix(segment, SEGMENT_WITH_PAGE),
        strip_prefix(segment, SEGMENT_WITHOUT_PAGE),
    )
    response = F.from_json("response_json", RESPONSE_SCHEMA, _STRICT_JSON)
    parsed = reports.withColumn("response", response).select(
        *reports.columns,
        _is_json_object(F.col("response_json")).alias("well_formed"),
        F.replace(escaped_title, F.lit(ESCAPED_COMMA), F.lit(",")).alias("page_title"),
        segment.startswith(SEGMENT_WITH_PAGE).alias("with_page"),
        "response.rows",
    )
    status = (
        F.when(F.expr("NOT http_status <=> 200 OR response_json IS NULL"), "failed")
        .when(~F.col("well_formed"), "malformed")
        .when(F.col("page_title").isNull(), "bad_segment")
        .when(
            F.expr("rows IS NULL OR size(rows) = 0 OR exists(rows, r -> r IS NULL)"),
            "no_rows",
        )
        .when(F.col("page_id").isNull(), "unknown_page")
        .otherwise("ok")
    )
    validated = resolve_page_ids(parsed, pages).withColumn("status", status)
    parsed_columns = {
        name: F.when(is_usable(), F.col(name))
        for name in ("page_id", "with_page", "rows")
    }
    raw_columns = {"response_json": F.when(~is_usable(), F.col("response_json"))}
    return validated.withColumns(parsed_columns | raw_columns).drop(
        "well_formed", "page_title"
    )


def is_usable() -> Column:
    """Check whether a parsed report contains data for a known page."""
    return F.col("status") == "ok"


def get_unusable_reports(parsed: DataFrame) -> DataFrame:
    """Return the distinct reports that failed validation."""
    return parsed.where(~is_usable()).drop("page_id", "with_page", "rows").distinct()


def ingest_page_reports(parsed: DataFrame) -> DataFrame:
    """Extract the ``reported`` count and ``precedence`` of each usable totals report."""
    counts = parsed.where(is_usable() & (F.col("report_kind") == TOTALS)).select(
        *PAGE_STATS_KEY,
        "with_page",
        F.col("report_id").alias("precedence"),
        _parse_count(F.expr("get(get(rows, 0), 0)")).alias("reported"),
    )
    return counts.dropna(subset=["reported"])


def ingest_pair_reports(parsed: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Extract the ``reported`` counts of other whitelisted pages from usable per-path reports."""
    path_counts = (
        parsed.where(is_usable() & (F.col("report_kind") == PATHS))
        .select("*", F.posexplode("rows").alias("row_no", "cells"))
        .select(
            F.col("page_id").alias("page_id_x"),
            *PERIOD_COLUMNS,
            "with_page",
            F.struct("report_id", "row_no").alias("precedence"),
            F.get("cells", 0).alias("page_path"),
            _parse_count(F.get("cells", 1)).alias("reported"),
        )
        .dropna(subset=["reported"])
    )
    pairs = join_pages_by_path(path_counts, whitelist).withColumnRenamed(
        "page_id", "page_id_y"
    )
    return drop_self_pairs(pairs).select(
        *PAIR_STATS_KEY, "with_page", "precedence", "reported"
    )


def deduplicate_reports(
    reported_counts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Keep the first count with the page and the last count without it for each key.

    The output schema matches the input, so it can be combined with later reports in any order.
    """
    record = F.struct("precedence", "reported")
    selected_record = (
        F.when(F.col("with_page"), F.min(record))
        .otherwise(F.max(record))
        .alias("winner")
    )
    return (
        reported_counts.groupBy(*key_columns, "with_page")
        .agg(selected_record)
        .select(*key_columns, "with_page", "winner.*")
    )


def pivot_reported_counts(
    reported_counts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Pivot the two counts that ``deduplicate_reports`` keeps into columns, null if missing."""
    with_page = F.col("with_page")
    first_with_page = F.min_by("reported", F.when(with_page, F.col("precedence")))
    last_without_page = F.max_by("reported", F.when(~with_page, F.col("precedence")))
    return reported_counts.groupBy(*key_columns).agg(
        first_with_page.alias("uniquepageviews_x"),
        last_without_page.alias("uniquepageviews_not_x"),
    )


def merge_stats(
    existing: DataFrame, counts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``counts`` in a single join: insert new keys, then overwrite complement counts.

    An existing ``uniquepageviews_x`` never changes, and a complement alone never creates a row.
    """
    incoming = counts.selectExpr(
        *key_columns, "uniquepageviews_x new_x", "uniquepageviews_not_x new_not_x"
    )
    merged = existing.join(incoming, list(key_columns), "full").selectExpr(
        *key_columns,
        "coalesce(uniquepageviews_x, new_x) uniquepageviews_x",
        "coalesce(new_not_x, uniquepageviews_not_x) uniquepageviews_not_x",
        "coalesce(loaded_at, current_timestamp()) loaded_at",
    )
    return merged.dropna(subset=["uniquepageviews_x"])


def insert_new_stats(
    existing: DataFrame, counts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Run only the insert step of ``merge_stats``: add new keys with null complements."""
    inserts = counts.withColumn("uniquepageviews_not_x", F.lit(None).cast("long"))
    return merge_stats(existing, inserts, key_columns)


def update_complement_stats(
    existing: DataFrame, counts: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Run only the update step of ``merge_stats``: overwrite the complements of existing keys."""
    updates = counts.withColumn("uniquepageviews_x", F.lit(None).cast("long"))
    return merge_stats(existing, updates, key_columns)


def find_missing_reports(parsed: DataFrame, whitelist: DataFrame) -> DataFrame:
    """Return the expected reports (four per whitelisted page) that have no usable response."""
    join_keys = ["page_id", "report_kind", "with_page"]
    expected = (
        whitelist.withColumn("report_kind", F.explode(F.lit([TOTALS, PATHS])))
        .withColumn("with_page", F.explode(F.lit([True, False])))
        .select(*join_keys, "page_title")
    )
    return expected.join(parsed.select(*join_keys).distinct(), join_keys, "left_anti")


def audit_pair_stats(
    pair_stats: DataFrame, page_stats: DataFrame, pages: DataFrame
) -> DataFrame:
    """Return one row per stored pair and failed completeness or consistency check."""
    reversed_pairs = pair_stats.selectExpr(
        "page_id_y page_id_x",
        "page_id_x page_id_y",
        *PERIOD_COLUMNS,
        "uniquepageviews_x mirrored",
    )
    enriched = pair_stats.join(reversed_pairs.hint("merge"), PAIR_STATS_KEY, "left")
    for side in "xy":
        totals = page_stats.selectExpr(
            f"page_id page_id_{side}",
            *PERIOD_COLUMNS,
            f"uniquepageviews_x total_{side}",
        )
        enriched = enriched.join(totals, [f"page_id_{side}", *PERIOD_COLUMNS], "left")
    checks = {
        "missing_page": "NOT pages_exist",
        "missing_totals": "total_x IS NULL OR total_y IS NULL",
        "no_complement": "uniquepageviews_not_x IS NULL",
        "no_mirror": "mirrored IS NULL",
        "asymmetric": "mirrored != uniquepageviews_x",
        "exceeds_total": "uniquepageviews_x > least(total_x, total_y)",
    }
    failed_checks = F.array_compact(
        F.array(
            *(F.when(F.expr(condition), name) for name, condition in checks.items())
        )
    )
    enriched = flag_pairs_in_pages(enriched, pages, "pages_exist")
    return enriched.select(*PAIR_STATS_KEY, F.explode(failed_checks).alias("problem"))


def _is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the
    text is wrapped in an array with its own digest as a sentinel, which is parsed as the second
    element only if nothing follows the object.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    second_element = F.get(F.from_json(wrapped, "array<string>", _STRICT_JSON), 1)
    return text.rlike(r"\A\s*\{") & second_element.eqNullSafe(digest)


def _parse_count(cell: Column) -> Column:
    return F.when(cell.rlike(COUNT_PATTERN), cell.try_cast("long"))
