"""DuckDB SQL reference queries for the maintenance jobs."""

from seealso.plans.hybrid_sql import FULL_REFRESH, blend
from seealso.plans.navigation_sql import WINDOW_FILTER, STORED_SCORES, WINDOW_SCORES
from seealso.plans.whitelist_sql import WHITELIST, WHITELIST_CHANGES

INCOMING_SCORES = f"""{STORED_SCORES},
incoming AS (
    SELECT page_id_x, page_id_y, 'user-navigation-based' AS algorithm, score
    FROM scores WHERE {WINDOW_FILTER}
)"""

# New rows are assigned ids in an unspecified order, so their ``rec_id`` is null here.
APPENDED_RECOMMENDATIONS_WITHOUT_NEW_IDS = f"""
WITH {INCOMING_SCORES}
SELECT page_id_x, page_id_y, algorithm, score, rec_id, false AS is_new FROM stored_recommendations
UNION ALL
SELECT *, NULL, true
FROM incoming ANTI JOIN stored_recommendations USING (page_id_x, page_id_y, algorithm)"""

REPLACE_NAVIGATION_RECOMMENDATIONS = f"""
WITH {WINDOW_SCORES}
SELECT page_id_x, page_id_y,
    CASE WHEN stored.score IS NULL THEN 'insert' WHEN scores.score IS NULL THEN 'delete'
        WHEN abs(stored.score - scores.score) < 0.005 THEN 'keep' ELSE 'update' END AS action,
    stored.score AS old_score, scores.score AS new_score
FROM (FROM stored_recommendations WHERE algorithm = 'user-navigation-based') AS "stored"
FULL JOIN scores USING (page_id_x, page_id_y)"""

PRUNE_STALE_RECOMMENDATIONS = f"""
WITH {WHITELIST},
listed AS (SELECT page_id FROM whitelist), known AS (SELECT page_id FROM wiki_page)
SELECT rec_id, page_id_x, page_id_y, algorithm,
    if(page_id_x IN (FROM known) AND page_id_y IN (FROM known), 'not_whitelisted', 'deleted_page')
        AS reason
FROM stored_recommendations WHERE page_id_x NOT IN (FROM listed) OR page_id_y NOT IN (FROM listed)
"""


def maintenance_changes(source_table: str) -> str:
    """Build a query for the row-level change log of a maintenance run on ``source_table``."""
    return f"""
WITH {FULL_REFRESH}, {WHITELIST_CHANGES},
starting AS MATERIALIZED (SELECT page_id_x, page_id_y, algorithm, score FROM {source_table}),
pruned AS MATERIALIZED (
    FROM starting
    WHERE page_id_x IN (SELECT page_id FROM whitelist)
        AND page_id_y IN (SELECT page_id FROM whitelist)
),
kept_lists AS (
    FROM pruned
    WHERE algorithm = 'content-based-v2'
        AND page_id_x IN (SELECT page_id FROM changes WHERE change = 'unchanged')
),
renewed AS MATERIALIZED (
    FROM pruned WHERE algorithm NOT IN ('user-navigation-based', 'content-based-v2', 'hybrid')
    UNION ALL FROM kept_lists
    UNION ALL FROM fresh ANTI JOIN kept_lists USING (page_id_x, algorithm)
),
ending AS (FROM renewed UNION ALL FROM {blend("renewed")})
SELECT page_id_x, page_id_y, algorithm,
    CASE WHEN starting.score IS NULL THEN 'insert' WHEN ending.score IS NULL THEN 'delete'
        WHEN abs(starting.score - ending.score) < 0.005 THEN 'keep' ELSE 'update' END AS action,
    starting.score AS old_score, ending.score AS new_score
FROM starting FULL JOIN ending USING (page_id_x, page_id_y, algorithm)"""


MAINTAIN_RECOMMENDATIONS = maintenance_changes("stored_recommendations")
