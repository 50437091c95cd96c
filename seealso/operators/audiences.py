"""Find pairs of pages with overlapping audiences."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seealso.operators.baskets import count_pairs, group_into_baskets
from seealso.operators.skew import skew_join_with_counts, salted_join
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize

# Readers with more pages than this are pruned from candidate generation where no pair is lost.
BUSY_READER_PAGES = 256

# A sampled pair must reach this fraction of its expected shared-reader count. By the Chernoff
# bound, the probability that it falls short is at most exp(-_MISS_EXPONENT * expected).
_EVIDENCE_SHARE = 1 / 3
_MISS_EXPONENT = 1 - _EVIDENCE_SHARE + _EVIDENCE_SHARE * math.log(_EVIDENCE_SHARE)


def find_overlapping_audiences(
    reads: DataFrame, threshold: float, min_readers: int, recall: float = 0.99
) -> DataFrame:
    """Return page pairs whose audiences have a Jaccard similarity of at least ``threshold``.

    ``reads`` must contain distinct (``page_id``, ``user_id``) rows. Each qualifying pair is found
    with probability at least ``recall``, for any threshold and audience size. Each audience is
    sampled at the lowest rate that guarantees this, leaving about 7 ln(1 / (1 - recall)) /
    threshold readers per page. A recall of 1 disables sampling. Candidates with enough shared
    readers in the sample are verified against the full audiences, so ``overlap`` is exact.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError("threshold and recall must be above 0 and at most 1")
    min_expected = -math.log(1 - recall) / _MISS_EXPONENT if recall < 1 else math.inf
    min_shared_ratio = threshold / (1 + threshold)

    reads = materialize(reads)
    min_partner_size = F.greatest(F.lit(min_readers), F.col("readers") * threshold)
    sizes = materialize(
        reads.groupBy("page_id")
        .agg(F.count("*").alias("readers"))
        .where(F.col("readers") >= min_readers)
        .withColumn("needed", (F.col("readers") + min_partner_size) * min_shared_ratio)
        .withColumn("rate", F.least(F.lit(1.0), 2 * min_expected / F.col("needed")))
    )

    retained_reads, skip_counts = _prune_heavy_readers(reads, sizes, min_expected)
    sampled = retained_reads.where("xxhash64(user_id) / power(2, 64) + 0.5 <= rate")
    sketches = materialize(sampled.select("page_id", "user_id"))
    baskets = group_into_baskets(sketches, ["user_id"], "page_id")
    candidates = count_pairs(baskets, ["user_id"], "items")
    page_stats = materialize(
        sizes.drop("needed").join(skip_counts, "page_id", "left").fillna(0)
    )
    for side in "ab":
        side_stats = page_stats.toDF(
            f"item_{side}", f"readers_{side}", f"rate_{side}", f"skipped_{side}"
        )
        candidates = candidates.join(side_stats, f"item_{side}")

    min_shared = F.expr("readers_a + readers_b") * min_shared_ratio
    rate = F.least("rate_a", "rate_b")
    sampling_factor = F.when(rate < 1, rate * _EVIDENCE_SHARE).otherwise(1)
    meets_bound = (
        F.col("together") + 1e-9
        >= (min_shared - F.greatest("skipped_a", "skipped_b")) * sampling_factor
    )
    overlaps = _compute_overlaps(materialize(candidates.where(meets_bound)), reads)
    return overlaps.where(F.col("overlap") >= threshold)


def _prune_heavy_readers(
    reads: DataFrame, sizes: DataFrame, min_expected: float
) -> tuple[DataFrame, DataFrame]:
    """Return the reads left after pruning and the number of readers ``skipped`` per page.

    Each page drops its heaviest readers while their count stays below ``needed``, the minimum
    number of shared readers for a match. This stops a bot from generating pairs for every page it
    fetched. A page drops more than ``min_expected`` readers only up to half of ``needed``, so the
    sample is still expected to contain ``min_expected`` shared readers.
    """
    heavy_readers = (
        reads.groupBy("user_id").count().where(F.col("count") > BUSY_READER_PAGES)
    )
    heavy_readers = materialize(
        heavy_readers.select("user_id", F.floor(F.log2("count")).alias("load"))
    )
    enriched_reads = reads.join(sizes, "page_id").join(heavy_readers, "user_id", "left")

    load_window = Window.partitionBy("page_id").orderBy(F.desc("load"))
    skip_limit = F.least("needed", F.greatest(F.col("needed") / 2, F.lit(min_expected)))
    pruned_buckets = materialize(
        enriched_reads.dropna(subset=["load"])
        .groupBy("page_id", "needed", "load")
        .count()
        .withColumn("skipped", F.sum("count").over(load_window))
        .where(F.col("skipped") + 1e-9 < skip_limit)
    )
    retained_reads = enriched_reads.join(
        pruned_buckets, ["page_id", "load"], "left_anti"
    )
    return retained_reads, pruned_buckets.groupBy("page_id").agg(
        F.max("skipped").alias("skipped")
    )


def _compute_overlaps(candidates: DataFrame, reads: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity by semi-joining the smaller audience with the larger."""
    return (
        _explode_smaller_audience(candidates, reads)
        .join(
            reads.withColumnRenamed("page_id", "larger"),
            ["larger", "user_id"],
            "left_semi",
        )
        .groupBy(*PAIR_COLUMNS, "readers")
        .count()
        .selectExpr(*PAIR_COLUMNS, "count / (readers - count) overlap")
    )


def _explode_smaller_audience(candidates: DataFrame, reads: DataFrame) -> DataFrame:
    """Expand each pair to one row per reader of its smaller audience, using a salted join."""
    probes = candidates.selectExpr(
        "item_a page_id_x",
        "item_b page_id_y",
        "readers_a + readers_b readers",
        "if(readers_a <= readers_b, item_a, item_b) page_id",
        "if(readers_a <= readers_b, item_b, item_a) larger",
        "least(readers_a, readers_b) audience",
    )
    probes = materialize(probes)
    audience_sizes = materialize(
        probes.selectExpr("page_id", "audience count").distinct()
    )
    members = skew_join_with_counts(reads, audience_sizes, "page_id", ["user_id"])
    members = members.withColumnRenamed("count", "audience")
    return salted_join(probes, members, "page_id", "audience", "user_id")
