"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input directory. Every stage except
the last preserves its input columns, updating ``n_chars`` where the text changed. Extra columns are
passed through regardless of name, texts are never truncated, and empty input produces empty
output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.llm import queries
from seealso.llm.line_templates import drop_recurring_lines
from seealso.llm.mixing import fit_sampling_rates, resample
from seealso.llm.near_copies import drop_near_duplicates
from seealso.llm.packing import pack_pieces
from seealso.llm.quality import QualityRules, clean_and_evaluate
from seealso.llm.tables import read_table
from seealso.sources.scratch import materialize, release

QUALITY_RULES = QualityRules()


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a quality rule, then drop rejected or too-short documents.

    Null and empty texts are rejected, and long texts are evaluated in full. Thresholds are
    inclusive. Rows are evaluated independently, so duplicates get the same result.
    """
    evaluated = clean_and_evaluate(_pack_passthrough_columns(docs), QUALITY_RULES)
    return _unpack_passthrough_columns(
        evaluated.where(F.col("kept") & _has_min_words("clean_text")), "clean_text"
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines and drop documents with too little text remaining.

    Documents that lose lines are rechecked against the inclusive length and loss thresholds. As a
    result, a group of near-duplicates yields one intact document instead of a few distinct lines
    from each. Null texts become empty, and empty texts are kept. Long texts are parsed in full,
    and duplicate rows get the same result.
    """
    cleaned = drop_recurring_lines(
        _pack_passthrough_columns(docs).withColumn("n_bytes", F.octet_length("text"))
    )
    within_loss_limit = F.expr(
        f"100L * octet_length(text) >= {100 - QUALITY_RULES.max_lost_percent}L * n_bytes"
    )
    should_keep = (F.col("n_dropped_lines") == 0) | within_loss_limit & _has_min_words(
        "text"
    )
    return _unpack_passthrough_columns(cleaned.where(should_keep), "text")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near-duplicate documents, keeping the smallest id in each group.

    Texts with no words, including nulls, never match other texts. Long texts are compared in full.
    Duplicate rows are reduced to one, and ties on id are broken by text hash.
    """
    return drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each language reaches its target share of tokens.

    The language classifier is trained on the labelled documents in ``sf_dir``. Null and empty texts
    get uniform posteriors, and long texts are counted in full. Documents with equal posteriors
    share a rate but are sampled independently; duplicate rows are kept or dropped together.
    """
    classifier = queries.train_language_classifier(spark, sf_dir)
    return resample(
        docs, fit_sampling_rates(docs, classifier, queries.LANGUAGE_MIXTURE)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    Null and empty texts become a single end-of-document token, long texts are split into pieces,
    and duplicate rows are all packed. If sequences tie for a piece, it goes to the oldest.
    """
    return pack_pieces(queries.build_checksummed_pieces(docs), queries.SEQUENCE)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def _has_min_words(text_col: str) -> Column:
    """Check that a text meets the minimum word count, scanning no further than needed."""
    return F.col(text_col).rlike(rf"\A(?:\s*+\S++){{{QUALITY_RULES.min_words}}}")


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Nest the pass-through columns in a struct so that operator outputs cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_passthrough_columns(docs: DataFrame, text_col: str) -> DataFrame:
    row = F.col("row").withField("text", F.col(text_col))
    if "n_chars" in docs.schema["row"].dataType.names:
        row = row.withField("n_chars", F.length(text_col).cast("long"))
    return docs.select(row.alias("row")).select("row.*")
