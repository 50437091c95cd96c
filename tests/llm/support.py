"""Helpers for building small test corpora. All texts are synthetic."""

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def random_sentence(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a sentence of random words. Sentences from different seeds share no passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(words) + "."


def documents(spark, rows, partitions: int = 3):
    """Create a DataFrame from ``(doc_id, text)`` tuples, or from texts with ids assigned from 0."""
    records = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(partitions)


def embeddings(spark, rows, partitions: int = 3):
    """Create a DataFrame from ``(vec_id, vector, label)`` tuples, or from vectors with ids assigned from 0."""
    records = [
        row if isinstance(row, tuple) else (i, row, 0) for i, row in enumerate(rows)
    ]
    float_records = [
        (
            vec_id,
            None if vector is None else [x if x is None else float(x) for x in vector],
            label,
        )
        for vec_id, vector, label in records
    ]
    return spark.createDataFrame(float_records, EMBEDDINGS_SCHEMA).coalesce(partitions)


def with_extra_columns(df, *names: str):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))


def collect_by_doc_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
