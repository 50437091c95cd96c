"""Tests for exact deduplication."""

from collections import Counter

from pyspark.sql import functions as F

from seealso.llm.exact_dedup import find_exact_duplicates
from tests.llm.support import documents, random_sentence, with_extra_columns


def count_dedup_results(docs, **options):
    return Counter(
        tuple(row)[:4] for row in find_exact_duplicates(docs, **options).collect()
    )


def test_keeps_largest_id_without_normalising_text(spark):
    long_text = random_sentence(0, 200_000)
    docs = documents(
        spark,
        ["a b", "a b", "a  b", "A b", None, "", long_text, long_text, long_text + "!"],
    )
    assert count_dedup_results(
        with_extra_columns(docs, "digest", "salt", "lane", "kept")
    ) == Counter(
        [
            (0, 1, 2, False),
            (1, 1, 2, True),
            (2, 2, 1, True),
            (3, 3, 1, True),
            (4, 5, 2, False),
        ]
        + [(5, 5, 2, True), (6, 7, 2, False), (7, 7, 2, True), (8, 8, 1, True)]
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(spark, ["ab", "cd", "ab", "ef"])
    assert count_dedup_results(docs, digest=F.length) == Counter(
        [(0, 2, 2, False), (1, 1, 1, True), (2, 2, 2, True), (3, 3, 1, True)]
    )


def test_counts_skewed_group_across_salts(spark):
    docs = spark.range(0, 9_000, numPartitions=12).selectExpr(
        "id doc_id", "if(id % 3 = 0, 'hot', string(id)) text"
    )
    actual = count_dedup_results(docs, salts=5)
    assert actual == Counter(
        (i, i, 1, True) if i % 3 else (i, 8_997, 3_000, i == 8_997)
        for i in range(9_000)
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs = documents(spark, [(None, "a"), (1, "a"), (1, "a"), (None, "b")])
    assert count_dedup_results(docs) == {
        (None, 1, 3, False): 1,
        (1, 1, 3, True): 2,
        (None, None, 1, True): 1,
    }
    assert not count_dedup_results(documents(spark, []))
