"""DuckDB reference queries for the hit streams' output after all hits are processed."""

from seealso.plans.navigation_sql import WINDOW_SCORES
from seealso.plans.traffic_sql import ARTICLES, SESSION_SUMMARIES, sessions

STREAM_LAND_HITS = """
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_date,
    count(*) FILTER (complete) AS accepted_hits,
    count(*) FILTER (NOT complete) AS quarantined_hits,
    count(*) FILTER (complete AND epoch_us(received_at) - epoch_us(ts) > 1800000000) AS late_hits
FROM (
    SELECT DISTINCT *, user_id IS NOT NULL AND ts IS NOT NULL AND page_path IS NOT NULL AS complete
    FROM page_hits
) GROUP BY ALL"""

STREAM_SESSIONS = f"WITH {sessions('true')} {SESSION_SUMMARIES}"

STREAM_NAVIGATION_SCORES = f"""
WITH {WINDOW_SCORES} SELECT page_id_x, page_id_y, c AS sessions_both, score FROM scores"""

STREAM_WEEKLY_TOP_PAGES = f"""
WITH {ARTICLES}, {sessions("true")}, weekly AS (
    SELECT date_trunc('week', ts)::DATE AS week_start, page_id, count(DISTINCT user_id) AS readers
    FROM hits JOIN articles USING (page_path) GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY week_start ORDER BY readers DESC, page_id DESC)::INT AS rank
FROM weekly QUALIFY rank <= 10"""

STREAM_SERVE_RECOMMENDATIONS = f"""
WITH {ARTICLES}, offers AS (
    SELECT page_id_x AS page_id, list(page_id_y ORDER BY score DESC, page_id_y DESC)[:5] AS ids
    FROM stored_recommendations
    WHERE algorithm = 'content-based-v2' AND page_id_y IN (SELECT page_id FROM wiki_page)
    GROUP BY page_id_x
)
SELECT DISTINCT hit_id, page_id, coalesce(ids, []) AS related_ids
FROM page_hits JOIN articles USING (page_path) LEFT JOIN offers USING (page_id)"""
