"""Redirect extraction and redirect chain resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.sources.scratch import materialize, release

# Matches redirect markup and captures the target.
REDIRECT = r"(?is)^#REDIRECT *\[\[(.*?)\]\]"


def extract_redirect_targets(texts: DataFrame, articles: DataFrame) -> DataFrame:
    """Return each redirect's ``page_id`` and ``target_id``, which is null for an unknown target."""
    target_title = F.regexp_extract(
        F.regexp_extract("old_text", REDIRECT, 1), "^[^#|]*", 0
    )
    redirects = texts.where(F.col("old_text").rlike(REDIRECT))
    redirect_targets = redirects.select(
        "page_id", F.translate(target_title, " ", "_").alias("page_title")
    )
    title_lookup = articles.selectExpr("page_title", "page_id target_id")
    return redirect_targets.join(title_lookup, "page_title", "left").select(
        "page_id", "target_id"
    )


def follow_redirects(redirects: DataFrame) -> DataFrame:
    """Return each redirect's ``status`` and, if resolved, its final ``target_id`` and ``hops``.

    Uses pointer jumping: each iteration points an unresolved redirect at its target's target, so
    a chain of length n takes O(log n) iterations. When an iteration resolves none, the remaining
    redirects all lead into cycles.
    """
    chains = materialize(
        redirects.selectExpr("*", "1L hops", "target_id IS NOT NULL is_open")
    )
    previous_count = None
    while (unresolved_count := chains.where("is_open").count()) not in (
        0,
        previous_count,
    ):
        next_hops = chains.selectExpr(
            "page_id via", "struct(target_id, hops, is_open) next"
        )
        extended = (
            chains.where("is_open")
            .join(next_hops, F.expr("target_id = via"), "left")
            .selectExpr(
                "page_id",
                "if(via IS NULL, target_id, next.target_id) target_id",
                "hops + coalesce(next.hops, 0) hops",
                "coalesce(next.is_open, false) is_open",
            )
        )
        previous_chains = chains
        chains = materialize(extended.unionByName(chains.where("NOT is_open")))
        release(previous_chains)
        previous_count = unresolved_count
    status = "if(is_open, 'loop', if(target_id IS NULL, 'broken', 'resolved')) status"
    return chains.selectExpr("*", status).selectExpr(
        "page_id",
        "status",
        "if(status = 'resolved', target_id, NULL) target_id",
        "int(if(status = 'resolved', hops, NULL)) hops",
    )
