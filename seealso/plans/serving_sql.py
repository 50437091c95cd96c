"""DuckDB SQL equivalents of the serving jobs."""

from seealso.plans.hybrid_sql import RECOMMEND_ALL
from seealso.plans.navigation_sql import LINK_LABEL

_FROM_EXISTING_PAGE_PAIRS = """
FROM stored_recommendations
JOIN wiki_page x ON x.page_id = page_id_x JOIN wiki_page y ON y.page_id = page_id_y"""

READ_RECOMMENDATIONS = f"""
SELECT page_id_x, page_id_y, algorithm, score, {LINK_LABEL} AS link {_FROM_EXISTING_PAGE_PAIRS}"""

EXPORT_RELATED_LISTS = f"""
SELECT page_id_x, algorithm, '/index.php/' || x.page_title AS page_url,
    list(page_id_y ORDER BY score DESC, page_id_y DESC)[:30] AS related_ids,
    list('/index.php/' || y.page_title ORDER BY score DESC, page_id_y DESC)[:30] AS related_urls,
    list(score ORDER BY score DESC, page_id_y DESC)[:30] AS scores
{_FROM_EXISTING_PAGE_PAIRS}
GROUP BY 1, 2, 3"""

PUBLISH_RECOMMENDATIONS_TO_DATABASE = """
SELECT rec_id, page_id_x, page_id_y, algorithm, score::DECIMAL(10, 2) AS score,
    make_timestamp(epoch_us(loaded_at)) AS loaded_at
FROM stored_recommendations"""

SERVE_FRESH_RECOMMENDATIONS = f"""
WITH wiki_revision AS (FROM main.wiki_revision WHERE rev_timestamp < '20150402000000'),
stored_recommendations AS ({RECOMMEND_ALL})
SELECT page_id_x, page_id_y, algorithm, score, {LINK_LABEL} AS link,
    CASE WHEN row_number() OVER list <= 30 THEN row_number() OVER list::INT END AS list_position,
    CASE WHEN list_position IS NOT NULL THEN '/index.php/' || y.page_title END AS url_y
{_FROM_EXISTING_PAGE_PAIRS}
WINDOW list AS (PARTITION BY page_id_x, algorithm ORDER BY score DESC, page_id_y DESC)"""

# A site table seeded with the stored recommendations, after a refresh published on 2015-06-01.
REFRESHED_SITE_TABLE_WITHOUT_NEW_IDS = f"""
WITH compared AS (
    SELECT page_id_x, page_id_y, algorithm, rec_id, make_timestamp(epoch_us(loaded_at)) AS loaded,
        site.score::DECIMAL(10, 2) AS old_score, fresh.score::DECIMAL(10, 2) AS new_score,
        CASE WHEN rec_id IS NULL THEN 'insert' WHEN old_score <> new_score THEN 'update'
            ELSE 'keep' END AS action
    FROM stored_recommendations site
    FULL JOIN ({RECOMMEND_ALL}) fresh USING (page_id_x, page_id_y, algorithm)
)
SELECT page_id_x, page_id_y, algorithm, coalesce(new_score, old_score) AS score, rec_id,
    CASE WHEN action = 'keep' THEN loaded ELSE TIMESTAMP '2015-06-01' END AS loaded_at, action
FROM compared
WHERE new_score IS NOT NULL
    OR algorithm NOT IN ('user-navigation-based', 'content-based-v2', 'hybrid')"""
