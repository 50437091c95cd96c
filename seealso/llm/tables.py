"""Read and sample the corpus tables, each stored as ``<name>.parquet`` in an input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket

LOW_QUALITY = "low_quality"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``domain`` for a deterministic sample of up to ``max_examples`` labels.

    ``domain`` is the language for documents labelled as good and ``LOW_QUALITY`` for the rest.
    Capping the sample size makes it safe to broadcast in the join with ``docs``.
    """
    valid_labels = labels.where("quality IS NOT NULL").select("doc_id", "quality")
    n_buckets = max(1, valid_labels.count() // max_examples)
    downsampled = valid_labels.where(hash_bucket(n_buckets, "doc_id") == 0)
    sample = downsampled.orderBy(F.hash("doc_id"), "doc_id", "quality").limit(
        max_examples
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).otherwise(F.col("lang"))
    examples = docs.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id")
    return examples.select("text", domain.alias("domain"))
