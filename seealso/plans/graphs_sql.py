"""DuckDB SQL reference queries for the graph jobs."""

from seealso.plans.traffic_sql import ARTICLES, WINDOW_COUNTS

LINKS = f"""{ARTICLES},
links AS MATERIALIZED (
    SELECT x.page_id AS page_id_x, y.page_id AS page_id_y FROM wiki_link
    JOIN articles x ON x.page_id = pl_from JOIN articles y ON y.page_title = pl_title
    WHERE pl_namespace = 0 AND x.page_id <> y.page_id
)"""


def components(pages_query: str) -> str:
    """Build a subquery for the smallest page id and the size of each page's connected component.

    Requires a symmetric ``edges`` relation in the enclosing query.
    """
    return f"""(
    WITH RECURSIVE reach AS (
        SELECT page_id, page_id AS other FROM ({pages_query})
        UNION SELECT page_id, page_id_y FROM reach JOIN edges ON page_id_x = other
    )
    SELECT page_id, min(other) AS root, count(*) AS size FROM reach GROUP BY page_id)"""


def _bfs_depths(edges_table: str) -> str:
    return f"""(
    WITH RECURSIVE reached(page_id, depth) USING KEY (page_id) AS (
        SELECT page_id, 0 FROM articles WHERE page_title = 'Main_Page'
        UNION ALL
        SELECT DISTINCT page_id_y, depth + 1 FROM reached JOIN {edges_table} ON page_id_x = page_id
        WHERE page_id_y NOT IN (SELECT page_id FROM recurring.reached)
    ) FROM reached)"""


CLICK_DEPTH = f"""
WITH {LINKS}, steps AS MATERIALIZED (
    FROM links UNION
    SELECT page_id_x, page_id_y FROM stored_recommendations
    WHERE algorithm = 'content-based-v2' AND page_id_y IN (SELECT page_id FROM articles)
)
SELECT page_id, linked.depth AS link_depth, assisted.depth AS assisted_depth
FROM articles
LEFT JOIN {_bfs_depths("links")} linked USING (page_id)
LEFT JOIN {_bfs_depths("steps")} assisted USING (page_id)"""

COVIEW_COMPONENTS = f"""
WITH {WINDOW_COUNTS}, edges AS MATERIALIZED (
    SELECT page_id_x, page_id_y FROM pair_counts
    JOIN page_counts x ON x.page_id = page_id_x JOIN page_counts y ON y.page_id = page_id_y
    WHERE c >= 3 AND 10 * c >= x.v + y.v - c
)
SELECT page_id, root AS component_id, size AS component_size FROM {components("FROM whitelist")}"""

RANDOM_WALK_RECOMMENDATIONS = f"""
WITH {WINDOW_COUNTS}, step AS MATERIALIZED (
    SELECT page_id_x AS x, page_id_y AS y, c / sum(c) OVER (PARTITION BY page_id_x) AS p
    FROM (
        FROM pair_counts
        QUALIFY row_number() OVER (PARTITION BY page_id_x ORDER BY c DESC, page_id_y DESC) <= 10
    )
),
two AS (SELECT a.x, b.y, sum(a.p * b.p) AS p FROM step a JOIN step b ON a.y = b.x GROUP BY ALL),
three AS (SELECT a.x, b.y, sum(a.p * b.p) AS p FROM two a JOIN step b ON a.y = b.x GROUP BY ALL)
SELECT x AS page_id_x, y AS page_id_y, sum(p) AS score,
    row_number() OVER (PARTITION BY x ORDER BY floor(sum(p) * 1e9 + 0.501) DESC, y DESC)::INT rank
FROM (
    SELECT x, y, p / 2 AS p FROM step
    UNION ALL SELECT x, y, p / 4 FROM two UNION ALL SELECT x, y, p / 8 FROM three
) WHERE x <> y GROUP BY x, y QUALIFY rank <= 30"""
