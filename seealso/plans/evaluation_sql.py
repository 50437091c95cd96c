"""DuckDB SQL reference queries for the evaluation jobs."""

from seealso.plans.hybrid_sql import FULL_REFRESH
from seealso.plans.navigation_sql import LINK_EXISTS
from seealso.plans.traffic_sql import AFTER_WINDOW_PREDICATE, COUNTS, sessions
from seealso.plans.whitelist_sql import WHITELIST

LATER_PAIRS = f"""
later_pairs AS MATERIALIZED (
    WITH {sessions(AFTER_WINDOW_PREDICATE)}, {COUNTS} SELECT page_id_x, page_id_y FROM pair_counts
)"""

EVALUATE_ON_LATER_VISITS = f"""
WITH {FULL_REFRESH}, {LATER_PAIRS},
listed AS (
    SELECT *, row_number() OVER (
        PARTITION BY algorithm, page_id_x ORDER BY score DESC, page_id_y DESC) AS place
    FROM recommendations QUALIFY place <= 10
),
algorithms AS (SELECT unnest(['user-navigation-based', 'content-based-v2', 'hybrid']) algorithm),
judged AS (
    SELECT algorithm, page_id_x, count(place) AS found, count(*) AS relevant,
        coalesce(1 / min(place), 0) AS reciprocal
    FROM (FROM algorithms, later_pairs) LEFT JOIN listed USING (algorithm, page_id_x, page_id_y)
    GROUP BY ALL
)
SELECT algorithm, count(page_id_x) AS judged_pages, avg(found / 10) AS precision_at_10,
    avg(found / relevant) AS recall_at_10, avg(reciprocal) AS mrr_at_10
FROM algorithms LEFT JOIN judged USING (algorithm) GROUP BY ALL"""

RECOMMENDATION_COVERAGE = f"""
WITH {WHITELIST}
SELECT algorithm, count(*) AS pairs,
    count(DISTINCT page_id_x) / (SELECT count(*) FROM whitelist) AS source_share,
    count(DISTINCT page_id_y) / (SELECT count(*) FROM whitelist) AS target_share,
    avg(({LINK_EXISTS})::INT) AS linked_share, avg(score) AS mean_score
FROM stored_recommendations
JOIN whitelist x ON x.page_id = page_id_x JOIN whitelist y ON y.page_id = page_id_y
GROUP BY algorithm"""

ALGORITHM_AGREEMENT = """
WITH sizes AS (SELECT algorithm, count(*) AS pairs FROM stored_recommendations GROUP BY ALL),
shared AS (
    SELECT a.algorithm AS algorithm_a, b.algorithm AS algorithm_b, count(*) AS common,
        CASE WHEN count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1
            THEN corr(a.score, b.score) END AS correlation
    FROM stored_recommendations a JOIN stored_recommendations b USING (page_id_x, page_id_y)
    GROUP BY 1, 2
)
SELECT a.algorithm AS algorithm_a, b.algorithm AS algorithm_b, coalesce(common, 0) AS shared_pairs,
    shared_pairs / (a.pairs + b.pairs - shared_pairs) AS jaccard, correlation
FROM sizes a JOIN sizes b ON a.algorithm < b.algorithm
LEFT JOIN shared ON algorithm_a = a.algorithm AND algorithm_b = b.algorithm"""
