"""Evaluate the trained models on held-out data or against a dense reference computation."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from seealso.operators.logistic import fit_logistic
from seealso.plans import corpus_sql
from seealso.plans.evaluation_sql import LATER_PAIRS
from seealso.plans.score_steps_sql import COVIEW_COUNTS
from seealso.plans.whitelist_sql import CATEGORIES, WHITELIST
from seealso.sources.outputs import Outputs
from tests.support import rows, run_sql


@pytest.fixture(scope="module")
def tfidf(site) -> tuple[list, list, np.ndarray]:
    """Return the IDs of pages that have terms, the vocabulary, and the dense TF-IDF matrix."""
    page_ids, terms, weights = zip(*rows(run_sql(site, corpus_sql.TFIDF_WEIGHTS)))
    pages, row_indices = np.unique(page_ids, return_inverse=True)
    vocabulary, col_indices = np.unique(terms, return_inverse=True)
    matrix = np.zeros((len(pages), len(vocabulary)))
    matrix[row_indices, col_indices] = weights
    return pages.tolist(), vocabulary.tolist(), matrix


@pytest.fixture(scope="module")
def later_pairs(site) -> set[tuple]:
    return set(rows(run_sql(site, f"WITH {WHITELIST}, {LATER_PAIRS} FROM later_pairs")))


@pytest.fixture(scope="module")
def filed(site) -> dict[int, str]:
    """Map page ID to category for whitelisted pages that have exactly one category."""
    single_category_sql = f"""
        WITH {WHITELIST} SELECT page_id, min(cl_to) FROM whitelist JOIN wiki_category
        ON cl_from = page_id AND cl_to IN {CATEGORIES} GROUP BY page_id HAVING count(*) = 1"""
    return dict(rows(run_sql(site, single_category_sql)))


def compute_cohesion(matrix: np.ndarray, groups: list) -> float:
    """Return the mean within-group cosine similarity divided by the mean over all pairs."""
    cosines = matrix @ matrix.T
    off_diagonal = ~np.eye(len(matrix), dtype=bool)
    return (
        cosines[np.equal.outer(groups, groups) & off_diagonal].mean()
        / cosines[off_diagonal].mean()
    )


def read_stored_vectors(spark, output_dir, table_name: str, id_field: str) -> dict:
    table = Outputs(spark, output_dir).table(
        table_name, f"{id_field}, vector array<double>"
    )
    return dict(rows(table.read()))


@pytest.mark.parametrize("label", [False, True])
def test_constant_label_yields_probability_zero_or_one(spark, label):
    train_df = spark.range(3).selectExpr("double(id) size", f"{label} outcome")
    model = fit_logistic(train_df, ["size"], "outcome", penalty=0.1)
    assert rows(train_df.select(model.probability())) == [(float(label),)] * 3
