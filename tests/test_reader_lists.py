"""Tests for per-user recommendations against a pure-Python reference implementation."""

import random
from collections import defaultdict

from seealso.operators.hybrid import rank_unread_pages
from tests.support import make_df, get_executed_plan, rows

READS = "user_id bigint, page_id bigint"
SCORES = "page_id_x bigint, page_id_y bigint, score double"


def test_candidates_are_aggregated_and_ranked_without_shuffle(large_cluster):
    reads_df = make_df(large_cluster, READS, [(1, 1)])
    scores_df = make_df(large_cluster, SCORES, [(1, 2, 1)])
    downstream_plan, generate_node, _ = get_executed_plan(
        rank_unread_pages(reads_df, scores_df, 3)
    ).partition("Generate")
    assert generate_node and "Exchange" not in downstream_plan


def test_ranking_matches_reference_with_hot_user_and_hot_page(spark, tight_limits):
    rng = random.Random(1)
    reads = {(rng.randrange(20), rng.randrange(45)) for _ in range(90)}
    reads |= {(0, page) for page in range(30)}
    scores_pct = {
        (rng.randrange(35), rng.randrange(40)): rng.randrange(4) for _ in range(150)
    }
    scores_pct |= {(1, page): 1 for page in range(40)}
    candidates = defaultdict(lambda: defaultdict(list))
    for user, page in reads:
        for (x, y), score in scores_pct.items():
            if x == page and (user, y) not in reads:
                candidates[user][y].append(score)
    expected = []
    for user, pages in candidates.items():
        top_k = sorted(
            ((sum(scores), y, len(scores)) for y, scores in pages.items()), reverse=True
        )[:3]
        expected += [
            (user, y, total / 100, n, rank)
            for rank, (total, y, n) in enumerate(top_k, 1)
        ]
    scores_df = make_df(
        spark, SCORES, [(*pair, score / 100) for pair, score in scores_pct.items()]
    )
    assert rows(
        rank_unread_pages(make_df(spark, READS, reads), scores_df, 3)
    ) == sorted(expected)
