"""Test whitening and eigendecomposition against dense double-precision linear algebra."""

import numpy as np
import pytest

from seealso.llm import eigen_refinement, queries
from seealso.llm.eigen_refinement import (
    compute_eigenpairs,
    refine_eigenpairs,
    compute_float32_eigenvectors,
)
from seealso.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.support import embeddings, get_executed_plan, with_extra_columns
from tests.support import rows

SPECTRA = {
    "well apart": np.linspace(1, 2, 40),
    "closer than floats can tell": np.r_[
        1 + 1e-9 * np.arange(6), np.linspace(2, 3, 20)
    ],
    "clusters within clusters": 1
    + np.r_[0, 1e-14, 1e-11, 2e-11, 1e-8, 1e-5, 1.1e-5, 1e-2, 1],
    "one cluster": 5 + 1e-10 * np.arange(30),
    "exact ties": np.repeat([3.0, 2.0, 0.0], 12),
    "falling steeply": 10.0 ** -np.arange(25),
    "beyond the range of floats": 1e200 * np.linspace(1, 2, 10),
    "many dimensions": 1 / np.arange(1, 301),
    "zero": np.zeros(4),
    "one dimension": np.array([7.0]),
}


def make_matrix_with_spectrum(
    eigenvalues: np.ndarray, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues),) * 2)
    ).Q
    matrix = eigenvectors * eigenvalues @ eigenvectors.T
    return (matrix + matrix.T) / 2, eigenvectors


def distance_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> float:
    return np.abs(actual * np.sign((actual * expected).sum(axis=0)) - expected).max()


def reference_whiten(
    matrix: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    explained = singular_values**2 / np.sum(singular_values**2)
    return left_vectors[:, :components] * np.sqrt(len(matrix)), explained[:components]


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_eigenpairs_reach_double_precision(spectrum):
    expected = np.sort(SPECTRA[spectrum])[::-1]
    for seed in range(5):
        matrix, _ = make_matrix_with_spectrum(expected, seed)
        values, vectors = compute_eigenpairs(matrix)
        assert np.abs(values - expected).max() <= 1e-13 * expected[0]
        assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * expected[0]
        assert np.abs(vectors.T @ vectors - np.eye(len(matrix))).max() <= 1e-13


def test_refinement_improves_float32_eigenvectors_to_double_precision():
    matrix, expected_vectors = make_matrix_with_spectrum(SPECTRA["well apart"])
    initial_vectors = compute_float32_eigenvectors(matrix)
    assert (
        initial_vectors.dtype == np.float32
        and distance_up_to_sign(initial_vectors, expected_vectors) > 1e-8
    )
    assert (
        distance_up_to_sign(
            refine_eigenpairs(matrix, initial_vectors)[1], expected_vectors
        )
        < 1e-13
    )


def test_clustered_eigenvalues_require_subspace_solve(monkeypatch):
    matrix, expected_vectors = make_matrix_with_spectrum(
        SPECTRA["closer than floats can tell"]
    )
    initial_vectors = compute_float32_eigenvectors(matrix)
    assert distance_up_to_sign(initial_vectors, expected_vectors) > 0.1
    assert (
        distance_up_to_sign(compute_eigenpairs(matrix)[1], expected_vectors[:, ::-1])
        < 1e-5
    )

    monkeypatch.setattr(eigen_refinement, "_untangle", lambda matrix, basis, *_: basis)
    with pytest.raises(np.linalg.LinAlgError, match="did not settle"):
        refine_eigenpairs(matrix, initial_vectors)


@pytest.mark.parametrize("offset", [0, 1e8])
def test_whitening_matches_dense_svd_regardless_of_mean_offset(spark, offset):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + offset
    df = embeddings(spark, matrix)
    whitening = fit_whitening(df, components=5)
    whitened_df = whiten(df, whitening)
    actual = np.array(
        [vector for _, vector in rows(whitened_df.select("vec_id", "whitened"))]
    )

    expected, explained = reference_whiten(matrix - offset, 5)
    assert distance_up_to_sign(actual, expected) < (1e-7 if offset else 1e-12)
    assert whitening.explained == pytest.approx(explained, rel=1e-12)
    assert identity_error(whitened_df, whitening) < 1e-12
    assert identity_error(whitened_df.where("whitened[0] > 0"), whitening) > 0.5
    assert "Exchange" not in get_executed_plan(whitened_df)


def test_report_is_exact_for_integer_embeddings(spark):
    matrix = np.random.default_rng(2).integers(-400, 400, (300, 10)) + 10**6
    df = embeddings(spark, matrix).selectExpr(
        "vec_id", "embedding::array<bigint> embedding"
    )
    report = (
        queries.build_whitening_report(df, 3)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    expected, explained = reference_whiten(matrix, 3)
    deviations = ((300 * matrix - matrix.sum(axis=0)) ** 2).sum(axis=1)

    assert report.component.tolist() == [1, 2, 3] * 300 and set(report.n) == {300}
    assert report.deviation.tolist() == deviations.repeat(3).tolist()
    assert (
        distance_up_to_sign(report.whitened.to_numpy().reshape(-1, 3), expected) < 1e-10
    )
    assert report.explained.tolist() == pytest.approx([*explained] * 300, rel=1e-12)
    assert report.identity_error.nunique() == 1 and report.identity_error.max() < 1e-12


def test_report_handles_deviation_overflow_and_empty_input(spark):
    df = spark.range(3).selectExpr("id vec_id", "array(id * 10000000000) embedding")
    assert [row[3] for row in rows(queries.build_whitening_report(df))] == [
        None,
        0,
        None,
    ]
    assert queries.build_whitening_report(df.limit(0)).collect() == []


def test_handles_edge_case_rows_and_extra_columns(spark):
    # The corners of a square in a plane: two equal variances, and zero variance in the third dimension.
    square = [(None, [0, 0, 5]), (1, [0, 2, 5]), (2, [2, 0, 5]), (3, [2, 2, 5])] * 2
    invalid_vectors = [
        None,
        [],
        [1, None, 5],
        [np.nan, 0, 5],
        [0, -np.inf, 5],
        [1, 2],
        [1] * 50_000,
    ]
    df = embeddings(
        spark, [(*row, None) for row in square] + [(9, v, 1) for v in invalid_vectors]
    )
    df = with_extra_columns(df, "values", "whitened", "length", "count")
    whitening = fit_whitening(df)
    assert whitening.moments.count == 8 and whitening.variances == pytest.approx([1, 1])

    actual = whiten(df, whitening).collect()
    assert [(row.vec_id, row["values"], row.length) for row in actual] == [
        (vec_id, "extra", "extra") for vec_id, _ in square
    ]
    vectors = np.array([row.whitened for row in actual])
    assert vectors.T @ vectors / 8 == pytest.approx(np.eye(2))
    assert vectors[:4].tolist() == vectors[4:].tolist()


@pytest.mark.parametrize("n_rows", [0, 1, 7])
def test_zero_variance_vectors_have_no_components(spark, n_rows):
    df = embeddings(spark, np.tile([0.1, 0.7, 1e9 / 3], (n_rows, 1)))
    actual = whiten(df, fit_whitening(df)).collect()
    assert [row.whitened for row in actual] == [[]] * n_rows
