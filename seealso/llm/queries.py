"""Queries that run each operator with its production settings on a full input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.llm.chat_trees import build_prefix_trees, decode_conversations
from seealso.llm.columns import text_or_empty
from seealso.llm.domains import DomainClassifier, train_domain_classifier
from seealso.llm.encoding import resolve_tokenizer_path
from seealso.llm.exact_dedup import find_exact_duplicates
from seealso.llm.fill_in_middle import apply_fill_in_middle
from seealso.llm.html_text import extract_main_text
from seealso.llm.line_templates import drop_recurring_lines
from seealso.llm.mixing import Mixture, fit_sampling_rates
from seealso.llm.near_copies import find_near_duplicate_groups
from seealso.llm.near_vectors import find_near_duplicate_vectors
from seealso.llm.packing import SequenceCapacity, tokenize_into_pieces, pack_pieces
from seealso.llm.quality import clean_and_evaluate
from seealso.llm.repeated_spans import remove_repeated_spans
from seealso.llm.tables import sample_labelled_examples, read_table
from seealso.llm.token_counts import count_tokens
from seealso.llm.whitening import fit_whitening, identity_error, whiten
from seealso.sources.scratch import materialize, release

LANGUAGE_MIXTURE = Mixture({"en": 0.45, "de": 0.20, "fr": 0.20, "es": 0.15})
MAX_LABELLED_EXAMPLES = 10_000

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
SEQUENCE = SequenceCapacity(tokens=2048)

CHAT_TOKENIZER = "byte_bpe_50k.json"
COUNTING_MODEL = "piece_bpe_32k.model"

WHITENED_COMPONENTS = 8


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long")
    return extracted.select("page_id", "url", "text", n_chars.alias("n_chars"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document domain posteriors, sampling rate and copy count for the language mix."""
    docs = read_table(spark, data_dir, "documents")
    rates = fit_sampling_rates(
        docs, train_language_classifier(spark, data_dir), LANGUAGE_MIXTURE
    )
    return rates.select(
        F.col("doc.id").alias("doc_id"), "n_tokens", "posteriors", "rate", "copies"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repeated-span statistics and a digest of the remaining bytes."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the ID of the document to keep."""
    duplicates = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return duplicates.withColumnRenamed("digest", "text_sha256")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, without the token IDs."""
    pieces = build_checksummed_pieces(read_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("ids"), SEQUENCE)


def texts_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with recurring template lines removed."""
    docs = read_table(spark, data_dir, "documents")
    return drop_recurring_lines(docs.select("doc_id", "text"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest ID in its near-duplicate component."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(F.col("doc.id").alias("doc_id"), "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read_table(spark, data_dir, "documents")
    return clean_and_evaluate(docs).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept"),
        *(
            "n_navigation_lines",
            "n_boilerplate_lines",
            "n_punctuation_lines",
            "lost_chars",
        ),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of unigram tokens in each document."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(COUNTING_MODEL)).select(
        "doc_id", "n_tokens"
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and digests of the output and restored text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_fill_in_middle(docs, round_trip=True).select(
        "doc_id",
        F.col("n_units").alias("n"),
        *("form", "prefix_chars", "middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )


def near_vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and the smallest ID in its connected component."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def train_language_classifier(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_LABELLED_EXAMPLES
) -> DomainClassifier:
    """Train a classifier for languages and junk text on at most ``max_examples`` labelled texts."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_domain_classifier(sample_labelled_examples(docs, labels, max_examples))


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence and add a CRC32 checksum to each."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE.tokens, END_OF_DOCUMENT
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Round-trip chats through prefix trees and return each conversation's lengths and digests."""
    tokenizer_path = resolve_tokenizer_path(CHAT_TOKENIZER)
    chats = decode_conversations(
        build_prefix_trees(turns, tokenizer_path), tokenizer_path
    )
    lines = F.expr(
        r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    )
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def build_whitening_report(
    embeddings: DataFrame, components: int = WHITENED_COMPONENTS
) -> DataFrame:
    """Whiten integer vectors and return each vector's coordinate along each ``component``.

    Each row also has the number of fitted vectors ``n``, the component's ``explained`` variance
    ratio and the measured ``identity_error`` of the output. ``deviation`` is the vector's exact
    squared distance from the mean multiplied by n squared, or null on 64-bit overflow.
    """
    vectors = materialize(embeddings.select("vec_id", "embedding"))
    whitening = fit_whitening(vectors, components)
    n = F.lit(whitening.moments.count).cast("long")
    sums = F.lit(whitening.moments.sums).try_cast("array<bigint>")
    scaled_diffs = F.zip_with(
        "embedding", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s)
    )
    deviation = F.aggregate(
        scaled_diffs,
        F.lit(0).cast("long"),
        lambda acc, d: F.try_add(acc, F.try_multiply(d, d)),
    )
    whitened = whiten(vectors, whitening).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    whitened = materialize(whitened)
    release(vectors)
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.lit(whitening.explained)[F.col("pos")].alias("explained"),
        F.lit(identity_error(whitened, whitening)).alias("identity_error"),
    )
