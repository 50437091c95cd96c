"""DuckDB SQL reference queries for the hybrid jobs."""

from seealso.plans.content_sql import padded_lists
from seealso.plans.corpus_sql import CORPUS
from seealso.plans.navigation_sql import RANK, SCORES, rounded
from seealso.plans.traffic_sql import ARTICLES, COUNTS, sessions
from seealso.plans.whitelist_sql import WHITELIST


def blend(source_table: str, navigation_score: str = "score") -> str:
    """Build a subquery that blends a table's content and navigation scores into hybrid scores."""
    return f"""(
    SELECT page_id_x, page_id_y, 'hybrid' AS algorithm,
        {rounded("coalesce((score + navigation) / 2, score)", 2)} AS score
    FROM (FROM {source_table} WHERE algorithm = 'content-based-v2')
    LEFT JOIN (
        SELECT page_id_x, page_id_y, {navigation_score} AS navigation
        FROM {source_table} WHERE algorithm = 'user-navigation-based'
    ) USING (page_id_x, page_id_y))"""


NORMALIZED_SCORE = (
    "coalesce(score / nullif(max(score) OVER (PARTITION BY page_id_x), 0), 0)"
)

STORED_BLEND = f"""{WHITELIST},
servable AS (
    FROM stored_recommendations
    WHERE page_id_x IN (SELECT page_id FROM whitelist)
        AND page_id_y IN (SELECT page_id FROM wiki_page)
),
hybrid AS {blend("servable")}"""

FULL_REFRESH = f"""{CORPUS}, {sessions()}, {COUNTS}, {SCORES},
fresh AS MATERIALIZED (
    SELECT page_id_x, page_id_y, 'user-navigation-based' AS algorithm, score FROM scores
    UNION ALL SELECT page_id_x, page_id_y, 'content-based-v2', score FROM {padded_lists()}
),
recommendations AS (FROM fresh UNION ALL FROM {blend("fresh")})"""

RECOMMEND_ALL = f"WITH {FULL_REFRESH} SELECT * FROM recommendations"

RECOMMEND_HYBRID = f"WITH {STORED_BLEND} SELECT * FROM hybrid"

RECOMMEND_HYBRID_NORMALIZED = f"""
WITH {STORED_BLEND}
SELECT page_id_x, page_id_y, score, {RANK} AS rank FROM {blend("servable", NORMALIZED_SCORE)}"""

RECOMMEND_FOR_READERS = f"""
WITH {STORED_BLEND}, {ARTICLES}, reads AS (
    SELECT DISTINCT user_id, page_id FROM page_hits JOIN articles USING (page_path)
    WHERE user_id IS NOT NULL
)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, page_id DESC)::INT AS rank
FROM (
    SELECT user_id, page_id_y AS page_id, sum(score::DECIMAL(18, 2))::DOUBLE AS score,
        count(*) AS source_pages
    FROM reads JOIN hybrid ON page_id_x = reads.page_id GROUP BY user_id, page_id_y
) ANTI JOIN reads USING (user_id, page_id)
QUALIFY rank <= 10"""
