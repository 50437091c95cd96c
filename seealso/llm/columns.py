"""Column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s"), "")


def is_finite_vector(name: str) -> Column:
    """Check that an array is non-empty and finite; a null element gives null instead of true."""
    is_finite = F.forall(name, lambda x: F.abs(x.cast("double")) < float("inf"))
    return (F.size(name) > 0) & is_finite


def document_key() -> Column:
    """Build a composite key that identifies a document even if ``doc_id`` is null or not unique.

    Keys sort by id, nulls first, and are null-safe when used as join keys.
    Rows with the same id and text share a key and count as duplicates of one document.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise the optimizer may inline an expensive expression into a higher-order function,
    where it would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct goes through ``explode`` so that filter pushdown cannot evaluate it twice.
    """
    temp_col = unique_column_name(df, "fields")
    with_struct = df.select("*", F.explode(F.array(fields)).alias(temp_col))
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``results`` to ``docs`` on its ``doc`` key and add columns derived from the match.

    ``build_fields`` takes the matched row as a struct (null if unmatched) and returns a struct of
    the new columns.
    """
    temp_col = unique_column_name(docs, "finding")
    packed = results.select(F.struct(*results.columns).alias(temp_col))
    joined = docs.join(packed, document_key() == F.col(temp_col)["doc"], "left")
    return with_struct_fields(joined, build_fields(F.col(temp_col))).drop(temp_col)
