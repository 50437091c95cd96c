"""Approximate jobs that trade a documented error for much lower compute cost."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket
from seealso.functions.time import utc_date
from seealso.operators.audiences import find_overlapping_audiences
from seealso.operators.catalog import get_article_hits, get_article_reads
from seealso.operators.evaluation import compute_score_quantiles
from seealso.operators.itemsets import find_most_frequent_pairs
from seealso.operators.navigation import (
    coview_counts,
    sessionize_page_hits,
    materialize_visits,
)
from seealso.operators.sessions import (
    SESSION,
    sessionize,
    unique_pageviews,
    usable_hits,
)
from seealso.plans.whitelist import get_whitelisted_pages
from seealso.settings import (
    ANALYSIS_WINDOW,
    DEFAULT_RULES,
    SESSION_GAP_MINUTES,
    DateWindow,
    WhitelistRules,
)
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import PAIR_COLUMNS


def approx_page_readers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sketch_bits: int = 13,
) -> DataFrame:
    """Estimate each article's distinct readers per month and overall (period ``all``).

    The monthly HyperLogLog sketches are stored in ``reader_sketches`` and can be merged over any
    range of months with ``hll_union_agg``. With 13 bits a sketch takes at most about 4 KB and has
    a standard error near 1%.
    """
    inputs = Inputs(spark, data_dir)
    hits = get_article_hits(
        usable_hits(inputs.read("page_hits")), inputs.read("wiki_page")
    )
    month = F.date_format(utc_date("ts"), "yyyy-MM").alias("period")
    sketch = F.hll_sketch_agg("user_id", sketch_bits).alias("sketch")
    monthly = Outputs(spark, output_dir).store(
        "reader_sketches",
        "page_id bigint, period string, sketch binary",
        hits.groupBy("page_id", month).agg(sketch),
    )
    overall = monthly.groupBy("page_id", F.lit("all").alias("period")).agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    readers = F.hll_sketch_estimate("sketch").alias("readers")
    return monthly.unionByName(overall).select("page_id", "period", readers)


def sampled_coview_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    one_in: int = 10,
) -> DataFrame:
    """Estimate co-view counts from a deterministic, hash-based sample of whole sessions."""
    inputs = Inputs(spark, data_dir)
    hits = inputs.read("page_hits")
    sessions = sessionize_page_hits(
        hits, get_whitelisted_pages(inputs, rules), window, gap_minutes
    )
    sampled_sessions = sessions.map(
        lambda df: df.where(hash_bucket(one_in, *SESSION) == 0)
    )
    counts = coview_counts(materialize_visits(sampled_sessions))
    return counts.select(
        *PAIR_COLUMNS, (F.col("uniquepageviews_x") * one_in).alias("estimated_sessions")
    )


def approx_frequent_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    window: DateWindow = ANALYSIS_WINDOW,
    gap_minutes: int = SESSION_GAP_MINUTES,
    count: int = 100,
    slack: float = 0.1,
) -> DataFrame:
    """Find the pairs of paths that co-occur in the most sessions, across the whole site.

    Counts are exact, but a pair may be missed if its count exceeds the lowest returned count by no
    more than the tolerance ``slack``.
    """
    hits = Inputs(spark, data_dir).read("page_hits")
    views = sessionize(hits, window, gap_minutes).map(unique_pageviews).union()
    return find_most_frequent_pairs(views, count, slack).toDF(
        "path_a", "path_b", "estimated_sessions"
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate score quantiles per algorithm, to choose display thresholds and compare scales."""
    recommendations = Inputs(spark, data_dir).read("stored_recommendations")
    return compute_score_quantiles(recommendations, percents, accuracy)


def approx_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.1,
    min_readers: int = 5,
    recall: float = 0.99,
) -> DataFrame:
    """Find article pairs with a high audience overlap, even if read in separate sessions.

    Overlap is the Jaccard similarity of the two reader sets. Each pair that reaches ``threshold``
    is found with probability at least ``recall``.
    """
    inputs = Inputs(spark, data_dir)
    reads = get_article_reads(inputs.read("page_hits"), inputs.read("wiki_page"))
    overlaps = find_overlapping_audiences(reads, threshold, min_readers, recall)
    return overlaps.toDF(*PAIR_COLUMNS, "estimated_overlap")
