"""DuckDB SQL equivalents of the individual scoring steps."""

from seealso.plans.content_sql import cosines, unpadded_lists
from seealso.plans.corpus_sql import CORPUS
from seealso.plans.hybrid_sql import NORMALIZED_SCORE, RECOMMEND_ALL, blend
from seealso.plans.navigation_sql import LINK_LABEL, RANK, STORED_SCORES, WINDOW_SCORES
from seealso.plans.reports_sql import (
    PAGE_KEY,
    PAGE_REPORTS,
    PAIR_KEY,
    PAIR_REPORTS,
    REPORTS,
    merged,
)
from seealso.plans.traffic_sql import IN_WINDOW_PREDICATE, WINDOW_COUNTS, sessions
from seealso.plans.whitelist_sql import WHITELIST

FILTER_DATE_WINDOW = f"""
SELECT hit_id, user_id, make_timestamp(epoch_us(ts)) AS ts, page_path,
    make_timestamp(epoch_us(received_at)) AS received_at
FROM (FROM page_hits WHERE {IN_WINDOW_PREDICATE})"""

PATHS_TO_TITLES = """
SELECT DISTINCT page_path,
    CASE WHEN starts_with(page_path, '/index.php/') THEN page_path[12:] END AS page_title
FROM page_hits WHERE page_path IS NOT NULL"""

SESSIONIZE = f"WITH {sessions()} SELECT * EXCLUDE (period) FROM labelled"

UNIQUE_PAGEVIEWS = f"WITH {sessions()} SELECT * EXCLUDE (period) FROM views"

SEGMENT_TOTALS = f"""
WITH {WINDOW_COUNTS} SELECT page_id, v AS sessions, u AS uniquepageviews_x FROM page_counts"""

COMPLEMENT_TOTALS = f"""
WITH {WINDOW_COUNTS}
SELECT page_id, v AS sessions, u AS uniquepageviews_x, n AS uniquepageviews_not_x
FROM page_counts"""

COVIEW_COUNTS = f"""
WITH {WINDOW_COUNTS} SELECT page_id_x, page_id_y, c AS uniquepageviews_x FROM pair_counts"""

COMPLEMENT_COVIEW_COUNTS = f"""
WITH {WINDOW_COUNTS}
SELECT page_id_x, page_id_y, c AS uniquepageviews_x, v - c AS uniquepageviews_not_x
FROM pair_counts JOIN page_counts ON page_id = page_id_y"""

SCORE_NAVIGATION = f"""
WITH {WINDOW_SCORES}
SELECT page_id_x, page_id_y, c AS sessions_both, fine_score AS score FROM scores"""

INGEST_PAGE_REPORTS = (
    f"WITH {REPORTS}, {PAGE_REPORTS} SELECT * EXCLUDE (row_no) FROM page_reports"
)

INGEST_PAIR_REPORTS = (
    f"WITH {WHITELIST}, {REPORTS}, {PAIR_REPORTS} SELECT * FROM pair_reports"
)

INSERT_NEW_STATS = f"""
WITH {REPORTS}, {PAGE_REPORTS}
{merged(PAGE_KEY, "stored_page_stats", "(FROM page_reports WHERE with_page)")}"""

UPDATE_COMPLEMENT_STATS = f"""
WITH {REPORTS}, {PAGE_REPORTS}
{merged(PAGE_KEY, "stored_page_stats", "(FROM page_reports WHERE NOT with_page)")}"""

JOIN_PAIR_STATS = f"""
WITH {STORED_SCORES} SELECT {PAIR_KEY}, c AS sessions_both, with_x, without_x, with_y FROM scores"""

FLAG_EXISTING_LINKS = f"""
SELECT {PAIR_KEY}, {LINK_LABEL} AS link
FROM stored_pair_stats JOIN wiki_page y ON page_id = page_id_y"""

NORMALIZE_SCORES = f"""
SELECT page_id_x, page_id_y, score, {NORMALIZED_SCORE} AS normalized_score
FROM stored_recommendations WHERE algorithm = 'user-navigation-based'"""

ROUND_SIMILARITIES = f"""
WITH {CORPUS}, listed AS (SELECT page_id FROM whitelist)
SELECT DISTINCT page_id_x, page_id_y, coalesce(cosine, 0) cosine, coalesce(today.score, 0) score
FROM stored_recommendations LEFT JOIN {cosines()} today USING (page_id_x, page_id_y)
WHERE page_id_x IN (FROM listed) AND page_id_y IN (FROM listed) AND page_id_x <> page_id_y"""

COSINE_SIMILARITY = f"SELECT * EXCLUDE (score) FROM ({ROUND_SIMILARITIES})"

DROP_IDENTICAL_PAIRS = f"SELECT * FROM ({ROUND_SIMILARITIES}) WHERE score < 1"

RANK_SIMILARITIES = f"""
SELECT page_id_x, page_id_y, score, {RANK} AS rank
FROM stored_recommendations WHERE algorithm = 'content-based-v2'"""

TOP_K_SIMILAR = f"WITH {CORPUS} SELECT * FROM {unpadded_lists()}"

BLEND_SCORES = (
    f"SELECT page_id_x, page_id_y, score FROM {blend('stored_recommendations')}"
)

UNION_RECOMMENDATIONS = RECOMMEND_ALL
