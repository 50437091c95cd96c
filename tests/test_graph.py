"""Test the iterative graph algorithms on graphs with known results."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from seealso.operators.communities import find_communities
from seealso.operators.graph import connected_components, compute_bfs_depths, pagerank
from seealso.plans import graphs, graphs_sql
from tests.support import make_df, rows, run_sql

EDGES_SCHEMA = "page_id_x bigint, page_id_y bigint"


def test_pagerank_matches_closed_form_solution(spark, awkward_site):
    ranks = rows(graphs.link_pagerank(spark, awkward_site))
    page_index = {row[0]: n for n, row in enumerate(ranks)}
    n_pages = len(ranks)
    adjacency = np.zeros((n_pages, n_pages))
    for source, target in rows(
        run_sql(awkward_site, f"WITH {graphs_sql.LINKS} FROM links")
    ):
        adjacency[page_index[target], page_index[source]] = 1
    out_degrees = adjacency.sum(axis=0)
    transitions = np.where(
        out_degrees > 0, adjacency / out_degrees.clip(1), 1 / n_pages
    )
    expected = np.linalg.solve(
        np.eye(n_pages) - 0.85 * transitions, np.full(n_pages, 0.15 / n_pages)
    )

    assert [row[1] for row in ranks] == list(out_degrees)
    assert np.abs([row[2] for row in ranks] - expected).sum() < 1e-8


def test_long_chain_is_one_connected_component(spark):
    chain = random.Random(1).sample(range(-100, 200), 300)
    edges_df = make_df(
        spark, EDGES_SCHEMA, [*pairwise(chain), (500, 501), (501, 500), (600, 600)]
    )
    expected = [(page, -100, 300) for page in sorted(chain)] + [
        (500, 500, 2),
        (501, 500, 2),
    ]
    assert rows(connected_components(edges_df, "id", "size")) == expected


def test_bfs_depths_follow_shortest_directed_paths(spark):
    ring = [(n, (n + 1) % 11) for n in range(11)] + [(99, 0)]
    edges = [("plain", *edge) for edge in ring] + [
        ("cut", *edge) for edge in [*ring, (1, 8)]
    ]
    sources_df = make_df(
        spark, "graph string, page_id bigint", [("plain", 0), ("cut", 0)]
    )
    depths = rows(
        compute_bfs_depths(
            sources_df, make_df(spark, f"graph string, {EDGES_SCHEMA}", edges)
        )
    )
    assert [depth for *_, depth in depths] == [*range(8), 2, 3, 4, *range(11)]


def test_hub_node_does_not_merge_communities(spark):
    cliques = [range(start, start + 12) for start in (0, 20, 40, 60)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(99, page, 2) for clique in cliques for page in clique]
    edges_df = make_df(
        spark,
        f"{EDGES_SCHEMA}, weight bigint",
        edges + [(y, x, w) for x, y, w in edges],
    )
    community_by_page = {
        page: community for page, community, _ in rows(find_communities(edges_df))
    }
    assert all(
        community_by_page[page] == clique[0] for clique in cliques for page in clique
    )


def test_every_page_is_assigned_to_exactly_one_community(spark, awkward_site):
    assignments = rows(graphs.coview_communities(spark, awkward_site))
    components = rows(run_sql(awkward_site, graphs_sql.COVIEW_COMPONENTS))
    assert [row[0] for row in assignments] == [row[0] for row in components]
    for _, community, size, portal in assignments:
        member_ids = [
            row[0] for row in assignments if row[1] == community and row[3] == portal
        ]
        assert (community, size) == (min(member_ids), len(member_ids))


@pytest.mark.parametrize(("setting", "value"), [("damping", 1), ("tolerance", 0)])
def test_pagerank_rejects_settings_that_prevent_convergence(
    spark, awkward_site, setting, value
):
    with pytest.raises(ValueError, match=setting):
        graphs.link_pagerank(spark, awkward_site, **{setting: value})


def test_pagerank_iterations_do_not_broadcast_ranks(spark, written_plans):
    edges_df = make_df(spark, EDGES_SCHEMA, [(0, 1), (1, 2), (2, 1)])
    pagerank(spark.range(4).toDF("page_id"), edges_df, damping=0.5, tolerance=1e-2)
    iteration_plans = [plan for plan in written_plans if "AS change#" in plan]
    assert iteration_plans and not [
        plan for plan in iteration_plans if "Broadcast" in plan
    ]
