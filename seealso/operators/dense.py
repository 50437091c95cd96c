"""Linear algebra on tall-and-skinny matrices, stored as one array per row in a ``values`` column.

Tasks process batches of rows with NumPy. The size of any result collected to the driver depends
only on the vector dimension, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

MatrixTransform = Callable[[np.ndarray], np.ndarray]


def to_matrix(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a NumPy matrix."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def map_rows(df: DataFrame, step: MatrixTransform) -> DataFrame:
    """Replace ``values`` with the result of ``step``, which must transform rows independently."""

    def transform_batch(values: pa.Array) -> pa.Array:
        result = step(to_matrix(values))
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.astype(float).ravel())

    return df.withColumn(
        "values", F.arrow_udf(transform_batch, ArrayType(DoubleType()))("values")
    )


def sum_over_rows(
    df: DataFrame, aggregate_fn: MatrixTransform, shape: tuple[int, ...]
) -> np.ndarray:
    """Apply ``aggregate_fn`` to each batch of rows and sum the resulting arrays of ``shape``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (aggregate_fn(to_matrix(batch["values"])) for batch in batches),
            np.zeros(shape),
        )
        yield pa.record_batch({"cell": np.arange(total.size), "amount": total.ravel()})

    partial_sums = df.select("values").mapInArrow(
        sum_partition, "cell bigint, amount double"
    )
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["amount"].to_numpy()
    return total


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize along the last axis, leaving zero vectors unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
