"""PCA whitening: project embeddings onto their principal axes and scale them to unit variance.

Spark aggregates the mean and then the centred outer products over all rows. Only the covariance
matrix, whose size depends solely on the dimensionality, is decomposed on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.llm.batches import make_list_array
from seealso.llm.columns import is_finite_vector
from seealso.llm.eigen_refinement import compute_eigenpairs
from seealso.operators.dense import to_matrix, sum_over_rows

# Components with less than this fraction of the largest variance contain only rounding noise.
MIN_VARIANCE_RATIO = 1e-12


@dataclass(frozen=True)
class Moments:
    """The count, sum and population covariance (divisor ``count``) of a set of vectors."""

    count: int
    sums: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class WhiteningModel:
    """Principal ``axes``, stored as columns and sorted by descending ``variances``."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The fraction of the total variance explained by each component."""
        return self.variances / self.moments.covariance.trace()


def fit_whitening(
    df: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``components`` principal components (all by default) on the valid vectors.

    A vector is invalid if it is null or empty, contains a null or non-finite element, or does not
    have the most common length (ties go to the greater length). Rows are not deduplicated.
    Zero-variance components cannot be scaled and are dropped, so fewer than two distinct vectors
    yield no components. Tied variances get an arbitrary orthonormal basis of their eigenspace.
    Other columns are ignored.
    """
    moments = compute_moments(df, column, _most_common_length(df, column))
    if not moments.count:
        return WhiteningModel(moments, np.zeros(0), np.zeros((0, 0)))
    variances, axes = compute_eigenpairs(moments.covariance)
    # Centring leaves rounding error in the mean's last digit, which must not count as variance.
    noise_floor = np.sum(np.spacing(moments.sums / moments.count) ** 2)
    selected = np.flatnonzero(
        variances > max(MIN_VARIANCE_RATIO * variances[0], noise_floor)
    )[:components]
    return WhiteningModel(moments, variances[selected], axes[:, selected])


def whiten(
    df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``, each vector's coordinates on the axes in standard deviations from the mean.

    Rows are dropped if their vector is invalid or differs in length from the fitted vectors. The
    rest are processed independently without a shuffle, so duplicate rows get the same result and
    empty input gives empty output. An existing ``whitened`` column is replaced; all other columns
    are preserved, including their nulls.
    """
    mean = model.moments.sums / max(model.moments.count, 1)
    projection = model.axes / np.sqrt(model.variances)

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coords = (to_matrix(vectors) - mean) @ projection
        return make_list_array(
            np.arange(len(coords) + 1) * coords.shape[1], coords.ravel()
        )

    return _filter_valid_vectors(df, column, len(mean)).withColumn(
        "whitened", project(column)
    )


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    n_components = len(model.variances)
    covariance = compute_moments(whitened, "whitened", n_components).covariance
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def compute_moments(df: DataFrame, column: str, length: int) -> Moments:
    """Compute the moments of finite vectors of the given length, centring before multiplying."""
    vectors = _filter_valid_vectors(df, column, length).select(
        F.col(column).alias("values")
    )

    def count_and_sum(matrix: np.ndarray) -> np.ndarray:
        return np.append(len(matrix), matrix.sum(axis=0, dtype=float))

    totals = sum_over_rows(vectors, count_and_sum, (length + 1,))
    count, sums = int(totals[0]), totals[1:]
    if not count:
        return Moments(0, sums, np.zeros((length, length)))

    def compute_centred_sums(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - sums / count
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    means = sum_over_rows(vectors, compute_centred_sums, (length + 1, length)) / count
    mean_residual, products = means[0], means[1:]
    return Moments(count, sums, products - np.outer(mean_residual, mean_residual))


def _filter_valid_vectors(df: DataFrame, column: str, length: int) -> DataFrame:
    return df.where((F.size(column) == length) & is_finite_vector(column))


def _most_common_length(df: DataFrame, column: str) -> int:
    lengths = (
        df.where(is_finite_vector(column))
        .groupBy(F.size(column).alias("length"))
        .count()
    )
    return lengths.agg(F.max(F.struct("count", "length"))["length"]).first()[0] or 0
