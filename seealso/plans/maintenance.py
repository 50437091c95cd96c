"""Jobs that update the stored recommendations.

The input table is never modified. The first run in an output directory starts from a copy of it,
and later runs update that copy.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.operators.catalog import flag_pairs_in_pages, restrict_to_pages
from seealso.operators.hybrid import (
    blend_stored_scores,
    with_algorithm_label,
    filter_by_algorithm,
)
from seealso.operators.navigation import filter_by_window, score_visits
from seealso.operators.similarity import top_k_similar
from seealso.operators.whitelist import compare_whitelists, select_listed_pages
from seealso.plans.content import build_tfidf_vectors
from seealso.plans.corpus import build_corpus
from seealso.plans.navigation import read_visits, compute_stored_count_scores
from seealso.plans.whitelist import LAST_BUILT, get_whitelisted_pages
from seealso.settings import (
    ANALYSIS_WINDOW,
    CONTENT_V2,
    DEFAULT_RULES,
    SESSION_GAP_MINUTES,
    HYBRID,
    MAX_RECOMMENDATIONS,
    NAVIGATION,
    DateWindow,
    WhitelistRules,
)
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.recommendations import (
    DuplicateKeyError,
    RecommendationTable,
    insert_new_recommendations,
    insert_strict_recommendations,
    classify_score_change,
)
from seealso.sources.schemas import PAIR_COLUMNS, RECOMMENDATION_KEY
from seealso.sources.scratch import materialize
from seealso.sources.tables import compute_tag

log = logging.getLogger(__name__)

_BATCH_LOG_SCHEMA = (
    "batch_no int, offered_rows bigint, conflict_rows bigint, written_rows bigint,"
    " table_rows bigint"
)
# Commit tag of a maintenance stage: table version before the run, settings hash, stage number.
_STAGE_TAG = re.compile(r"maintain-(?P<start>\d+)-(?P<settings>\w+)-(?P<stage>\d)")


def append_new_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window: DateWindow = ANALYSIS_WINDOW,
) -> DataFrame:
    """Append scores computed from a window's stored counts, skipping existing keys."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, output_dir).recommendations
    table.start_from(inputs.read("stored_recommendations"))
    is_new = F.col("rec_id") > table.last_id()
    scores = with_algorithm_label(
        filter_by_window(compute_stored_count_scores(inputs), window), NAVIGATION
    )
    insert_new_recommendations(table, scores)
    return table.read().select(
        *RECOMMENDATION_KEY, "score", "rec_id", is_new.alias("is_new")
    )


def append_batches_strictly(
    table: RecommendationTable, batches: Iterable[DataFrame]
) -> DataFrame:
    """Insert score batches in order and return an audit log with one row per batch.

    A batch that contains any duplicate key is rejected entirely.
    """
    log_rows = []
    for batch_no, batch in enumerate(batches, start=1):
        try:
            result = insert_strict_recommendations(table, batch)
        except DuplicateKeyError as exc:
            log.warning("batch %d was refused: %s", batch_no, exc)
            result = exc.receipt
        counts = (result.offered_rows, result.conflict_rows, result.written_rows)
        log_rows.append((batch_no, *counts, table.read().count()))
    return table.spark.createDataFrame(log_rows, _BATCH_LOG_SCHEMA)


def replace_navigation_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """Merge recomputed navigation scores into the stored table and return the change log.

    Retained pairs keep their ``rec_id``. Readers see the old table until the new one is committed.
    """
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, output_dir).recommendations
    stored = table.read_or(inputs.read("stored_recommendations"))
    is_navigation = F.col("algorithm") == NAVIGATION
    visits = read_visits(
        inputs, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )

    old_scores = stored.where(is_navigation).selectExpr(
        *PAIR_COLUMNS, "rec_id", "loaded_at", "score old_score"
    )
    new_scores = score_visits(visits).selectExpr(*PAIR_COLUMNS, "score new_score")
    changes = materialize(
        old_scores.join(new_scores, PAIR_COLUMNS, "full").withColumn(
            "action", classify_score_change()
        )
    )

    merged = changes.withColumns(
        {
            "algorithm": F.lit(NAVIGATION),
            "score": F.expr("if(action = 'keep', old_score, new_score)"),
            "loaded_at": F.expr("if(action = 'keep', loaded_at, current_timestamp())"),
        }
    )
    matched_rows = merged.where("action IN ('keep', 'update')").select(*stored.columns)
    retained_rows = stored.where(~is_navigation).unionByName(matched_rows)
    table.rewrite(stored, retained_rows, merged.where("action = 'insert'"))
    return changes.select(*PAIR_COLUMNS, "action", "old_score", "new_score")


def prune_stale_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
) -> DataFrame:
    """Delete and return the recommendations that reference deleted or non-whitelisted pages."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, output_dir).recommendations
    stored = table.read_or(inputs.read("stored_recommendations"))
    whitelist = get_whitelisted_pages(inputs, rules)
    table.replace(restrict_to_pages(stored, whitelist, *PAIR_COLUMNS))

    stale = flag_pairs_in_pages(stored, whitelist, "listed").where("NOT listed")
    return flag_pairs_in_pages(
        stale, inputs.read("wiki_page"), "pages_exist"
    ).selectExpr(
        "rec_id",
        *RECOMMENDATION_KEY,
        "if(pages_exist, 'not_whitelisted', 'deleted_page') reason",
    )


def maintain_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    hits_from: str | None = None,
    since: str = LAST_BUILT,
    length: int = MAX_RECOMMENDATIONS,
) -> DataFrame:
    """Update the live table incrementally and return a row-level change log.

    Four stages run in order: delete the rows of non-whitelisted pages, refresh the navigation
    scores, recompute TF-IDF recommendations for articles that have none or were added or edited
    on or after ``since``, and refresh the hybrid scores. Retained rows keep their ``rec_id``, and
    only changed rows get a new ``loaded_at``. The table stays readable between stages, and an
    interrupted run resumes after its last completed stage.
    """
    inputs = Inputs(spark, data_dir, hits_from)
    table = Outputs(spark, output_dir).recommendations
    if not table.exists():
        table.replace(inputs.recommendations())
    whitelist = materialize(select_listed_pages(inputs.wiki(), rules))

    def merge_scores(algorithm: str, scores: DataFrame, tag: str) -> None:
        # Never reuse an id, even one from a row deleted earlier in this run.
        last_id = max(table.last_id(), table.last_id(as_of=start_version))
        table.merge_scores(
            algorithm, with_algorithm_label(scores, algorithm), last_id, tag
        )

    def prune_stale(tag: str) -> None:
        table.replace(restrict_to_pages(table.read(), whitelist, *PAIR_COLUMNS), tag)

    def refresh_navigation(tag: str) -> None:
        merge_scores(
            NAVIGATION,
            score_visits(read_visits(inputs, whitelist, window, gap_minutes)),
            tag,
        )

    def refresh_content(tag: str) -> None:
        changes = compare_whitelists(
            select_listed_pages(inputs.wiki().before(since), rules), whitelist
        )
        unchanged = changes.where("change = 'unchanged'")
        retained_scores = restrict_to_pages(
            filter_by_algorithm(table.read(), CONTENT_V2), unchanged, "page_id_x"
        )
        up_to_date_pages = retained_scores.selectExpr("page_id_x page_id").distinct()
        vectors = build_tfidf_vectors(build_corpus(inputs, whitelist))
        query_vectors = materialize(
            vectors.join(up_to_date_pages, "page_id", "left_anti")
        )
        merge_scores(
            CONTENT_V2,
            retained_scores.unionByName(
                top_k_similar(vectors, length, query_vectors).drop("rank")
            ),
            tag,
        )

    def refresh_hybrid(tag: str) -> None:
        with table.bucketed() as stored:
            merge_scores(HYBRID, blend_stored_scores(stored), tag)

    stages = (prune_stale, refresh_navigation, refresh_content, refresh_hybrid)
    settings_hash = compute_tag(rules, window, gap_minutes, since, length)
    start_version, n_completed = _get_run_progress(table, settings_hash, len(stages))
    for stage_no, stage in enumerate(stages[n_completed:], n_completed + 1):
        stage(f"maintain-{start_version}-{settings_hash}-{stage_no}")

    old_scores = table.read(as_of=start_version).selectExpr(
        *RECOMMENDATION_KEY, "score old_score"
    )
    new_scores = table.read().selectExpr(*RECOMMENDATION_KEY, "score new_score")
    changes = old_scores.join(new_scores, RECOMMENDATION_KEY, "full").withColumn(
        "action", classify_score_change()
    )
    return changes.select(*RECOMMENDATION_KEY, "action", "old_score", "new_score")


def _get_run_progress(
    table: RecommendationTable, settings_hash: str, n_stages: int
) -> tuple[int, int]:
    """Return the starting table version and completed stage count of a new or resumed run."""
    tag_match = _STAGE_TAG.fullmatch(table.last_tag() or "")
    if not tag_match or int(tag_match["stage"]) == n_stages:
        return table.version(), 0
    return int(tag_match["start"]), (
        int(tag_match["stage"]) if tag_match["settings"] == settings_hash else 0
    )
