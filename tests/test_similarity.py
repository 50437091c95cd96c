"""Tests for content similarity against a worked example and a brute-force cosine matrix."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from seealso.operators import dense_search, prefix_join, tiles
from seealso.operators.graph import connected_components
from seealso.operators.vectors import cosine_similarity, build_page_vectors
from seealso.plans import content, corpus, wiki_steps
from seealso.sources.outputs import Outputs
from tests.sample_site import SiteBuilder
from tests.support import assert_results_equal, make_df, rows

TEXTS = [
    "Runway runway ice",
    "The runway, ice and wind",
    "wind-radar x",
    "runway RUNWAY ice",
    "Café",
    "the and",
]


@pytest.fixture
def example(tmp_path) -> str:
    site = SiteBuilder()
    for page_id, body in enumerate(TEXTS, start=1):
        site.article(page_id, body)
    return site.write(tmp_path / "in")


@pytest.fixture(scope="module")
def matrix() -> np.ndarray:
    """Return random page-term counts: a third are exact or near duplicates, and one is empty."""
    rng = np.random.default_rng(1)
    counts = rng.poisson(2 / np.arange(1, 121), (90, 120)).astype(float)
    counts[:30] = counts[0] * 3
    counts[10:30] += rng.poisson(0.015, (20, 120))
    counts[-1] = 0
    return counts


@pytest.fixture(scope="module")
def cents(matrix) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(1)
    return np.floor(100 * unit_vectors @ unit_vectors.T + 0.5 + 1e-9).astype(int)


@pytest.fixture(scope="module")
def vectors(spark, matrix):
    doc_freq = (matrix > 0).sum(axis=0)
    records = [
        (p, f"t{t}", matrix[p, t], doc_freq[t]) for p, t in zip(*matrix.nonzero())
    ]
    weights_df = make_df(
        spark, "page_id bigint, term string, weight double, doc_freq bigint", records
    )
    return build_page_vectors(weights_df, spark.range(len(matrix)).toDF("page_id"))


def reference_top_k(scores_pct: np.ndarray, length: int, lowest: int) -> list[tuple]:
    neighbours = []
    for x, scores in enumerate(scores_pct):
        candidates = [
            (score, y)
            for y, score in enumerate(scores)
            if y != x and lowest <= score < 100
        ]
        top_k = enumerate(sorted(candidates, reverse=True)[:length], start=1)
        neighbours += [(x, y, score / 100, rank) for rank, (score, y) in top_k]
    return sorted(neighbours)


@pytest.mark.parametrize(("version", "close"), [("v1", 0.77), ("v2", 0.73)])
def test_scores_match_worked_example(spark, example, version, close):
    scores_df = content.recommend_by_content(spark, example, version=version, length=3)
    neighbours = {}
    for x, y, _, score in rows(scores_df):
        neighbours.setdefault(x, {})[y] = score
    assert neighbours[1] == neighbours[4] == {2: close, 6: 0, 5: 0}
    assert neighbours[2] == {4: close, 1: close, 3: 0.41}
    assert neighbours[6] == {5: 0, 4: 0, 3: 0}


def test_rerun_inserts_only_missing_rows(spark, example, tmp_path):
    outputs = Outputs(spark, tmp_path / "out")
    content.recommend_by_content(
        spark, example, outputs.folder, length=1, stop_words=[]
    )
    first = rows(outputs.recommendations.read())
    assert [row[2] for row in first if row[1] == 6] == [2]

    content.recommend_by_content(spark, example, outputs.folder, reuse_whitelist=True)
    second = rows(outputs.recommendations.read())
    assert set(first) < set(second)
    assert (
        len(second)
        == len({row[0] for row in second})
        == len({row[1:3] for row in second})
        == 28
    )


def test_scan_corpus_returns_raw_bytes_for_selected_pages(spark, example):
    texts_df = wiki_steps.scan_corpus(spark, example, page_ids=[5, 99], decoded=False)
    assert rows(texts_df) == [(5, "Café".encode())]


def test_term_lookup_handles_duplicate_absent_and_unknown_terms(spark, example):
    lookup_keys = [(5, "cafe"), (5, "cafe"), (5, "ice"), (5, "nowhere")]
    requests_df = make_df(spark, "page_id bigint, term string", lookup_keys)
    weights_df = corpus.lookup_term_weights(spark, example, requests=requests_df)
    assert rows(weights_df) == [(5, "cafe", 1, 1.0), (5, "ice", 0, 0.0)]


def test_cosine_similarity_is_not_quadratic_in_term_count(spark):
    weights_df = spark.range(400_000).selectExpr(
        "id % 2 page_id", "id div 2 term", "1D weight"
    )
    vectors_df = build_page_vectors(weights_df)
    start_time = time.monotonic()
    pair_df = make_df(spark, "page_id_x bigint, page_id_y bigint", [(0, 1)])
    assert rows(cosine_similarity(pair_df, vectors_df)) == [(0, 1, pytest.approx(1))]
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize(
    ("threshold", "crowded_from"), [(1, 10**9), (30, 60), (75, 10**9)]
)
def test_similarity_join_matches_brute_force(
    vectors, cents, monkeypatch, threshold, crowded_from
):
    monkeypatch.setattr(prefix_join, "CROWDED_MEETINGS", crowded_from)
    pairs_df = prefix_join.find_similar_pairs(vectors, threshold / 100).drop("cosine")
    expected_pairs = zip(*np.triu(cents >= threshold, 1).nonzero())
    assert rows(pairs_df) == [(x, y, cents[x, y] / 100) for x, y in expected_pairs]


def test_duplicate_edges_give_same_components_as_all_duplicate_pairs(vectors, cents):
    reachable = np.linalg.matrix_power(cents == 100, len(cents))
    expected = [
        (p, row.argmax(), row.sum()) for p, row in enumerate(reachable) if row.sum() > 1
    ]
    assert (
        rows(
            connected_components(
                prefix_join.find_duplicate_edges(vectors), "id", "size"
            )
        )
        == expected
    )


@pytest.mark.parametrize(("threshold", "crowded_from"), [(5, 10**9), (40, 60)])
def test_nearest_neighbours_match_brute_force(
    vectors, cents, monkeypatch, threshold, crowded_from
):
    monkeypatch.setattr(prefix_join, "CROWDED_MEETINGS", crowded_from)
    actual = rows(prefix_join.find_nearest_neighbours(vectors, threshold / 100, 5))
    assert actual == [row[:3] for row in reference_top_k(cents, 5, lowest=threshold)]


def test_approx_neighbours_match_exact_results_above_threshold(spark, tmp_path):
    # One term dominates over 600 pages, and their nearest neighbours are spread across that set.
    site, rng = SiteBuilder(), random.Random(3)
    for page_id in range(900):
        words = [f"w{rng.randrange(400)}" for _ in range(6)]
        site.article(page_id, " ".join(words + ["hub"] * (page_id % 4) * 3))
    input_dir = site.write(tmp_path)
    exact_df = content.recommend_by_tfidf(spark, input_dir).drop("algorithm")
    for threshold in (0.1, 0.4):
        approx_df = content.approx_content_neighbours(
            spark, input_dir, threshold=threshold
        )
        assert_results_equal(approx_df, exact_df.where(exact_df.score >= threshold))


def test_dense_search_prunes_most_clusters_without_changing_results(spark, monkeypatch):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(20, 8)), 30, axis=0) + rng.normal(
        0, 0.2, (600, 8)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    probe_counts, lay_out = [], dense_search._lay_out
    monkeypatch.setattr(
        dense_search,
        "_lay_out",
        lambda *args: probe_counts.append(args[0].count()) or lay_out(*args),
    )
    df = spark.createDataFrame(pa.table({"id": range(600), "values": points.tolist()}))
    actual = rows(
        dense_search.nearest_by_dot_product(df, 5).select("query", "rank", "target")
    )
    expected = np.argsort(-points @ points.T, axis=1)[:, 1:6]
    assert [target for _, _, target in actual] == expected.ravel().tolist()
    assert sum(probe_counts) < 0.2 * 600 * 48


def test_dense_neighbours_skip_excluded_pairs(spark, monkeypatch):
    monkeypatch.setattr(dense_search, "TILE_SIDE", 4)
    rng = random.Random(2)
    points = {n: [rng.randint(-4, 4) / 8 for _ in range(3)] for n in range(40)}
    excluded = {(rng.randrange(45), rng.randrange(45)) for _ in range(300)}
    df = spark.createDataFrame(
        pa.table({"id": list(points), "values": list(points.values())})
    )
    excluded_df = make_df(spark, "query bigint, target bigint", excluded)

    expected = []
    for x in points:
        candidates = [
            (np.dot(points[x], points[y]), y) for y in points if (x, y) not in excluded
        ]
        top_k = enumerate(sorted(candidates, reverse=True)[:4], start=1)
        expected += [(x, y, score, rank) for rank, (score, y) in top_k]
    assert rows(dense_search.nearest_by_dot_product(df, 4, df, excluded_df)) == sorted(
        expected
    )


TILE_SHAPES = st.tuples(st.integers(1, 3), st.integers(1, 120))


@settings(deadline=None, database=None)
@given(arrays(np.int8, TILE_SHAPES, elements=st.integers(-1, 99)), st.integers(1, 5))
def test_top_k_per_row_selects_highest_scores_and_breaks_ties_by_last_column(
    scores, length
):
    row_ids, column_ids = map(np.arange, scores.shape)
    batches = tiles.top_k_per_row(scores, row_ids, column_ids, length, lowest=0)
    expected = [
        (row, column, score)
        for row in row_ids
        for score, column in sorted(zip(scores[row], column_ids))[-length:]
        if score >= 0
    ]
    assert rows(pa.Table.from_batches(list(batches))) == sorted(expected)
