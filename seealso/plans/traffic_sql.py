"""DuckDB SQL equivalents of the traffic jobs."""

from seealso.plans.whitelist_sql import TEXTS, WHITELIST

IN_WINDOW_PREDICATE = """
    ts >= TIMESTAMPTZ '2014-04-01 00:00:00+00' AND ts < TIMESTAMPTZ '2015-04-02 00:00:00+00'"""
AFTER_WINDOW_PREDICATE = "ts >= TIMESTAMPTZ '2015-04-02 00:00:00+00'"

ARTICLES = """
articles AS (
    SELECT page_id, page_title, '/index.php/' || page_title AS page_path
    FROM wiki_page WHERE page_namespace = 0
)"""


def sessions(
    hit_filter: str = IN_WINDOW_PREDICATE, gap_minutes: int = 30, period: str = "0"
) -> str:
    """Build CTEs that sessionize the filtered hits into ``labelled``, separately per period."""
    return f"""
hits AS (
    SELECT DISTINCT hit_id, user_id, make_timestamp(epoch_us(ts)) AS ts, page_path
    FROM (FROM page_hits WHERE {hit_filter})
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND page_path IS NOT NULL
),
paused AS (
    SELECT *, {period} AS period,
        lag(ts) OVER (PARTITION BY user_id, {period} ORDER BY ts, hit_id) AS previous
    FROM hits
),
labelled AS MATERIALIZED (
    SELECT period, hit_id, user_id, ts, page_path,
        max(ts) FILTER (previous IS NULL OR ts > previous + INTERVAL {gap_minutes} MINUTE)
            OVER (PARTITION BY user_id, period ORDER BY ts, hit_id) AS session_start
    FROM paused
),
views AS (SELECT DISTINCT period, user_id, session_start, page_path FROM labelled)"""


# Depends on the ``whitelist`` and ``views`` CTEs.
COUNTS = """
page_views AS (
    SELECT period, user_id, session_start, page_id FROM views JOIN whitelist USING (page_path)
),
page_counts AS (
    SELECT period, page_id, count(DISTINCT (user_id, session_start)) AS v, count(*) AS u,
        (SELECT count(*) FROM views site WHERE site.period = page_views.period) - count(*) AS n
    FROM page_views JOIN views USING (period, user_id, session_start)
    GROUP BY page_views.period, page_id
),
pair_counts AS (
    SELECT period, x.page_id AS page_id_x, y.page_id AS page_id_y, count(*) AS c
    FROM page_views x JOIN page_views y USING (period, user_id, session_start)
    WHERE x.page_id <> y.page_id GROUP BY ALL
)"""

WINDOW_COUNTS = f"{WHITELIST}, {sessions()}, {COUNTS}"

SESSION_SUMMARIES = """
SELECT user_id, session_start, max(ts) AS session_end, count(*) AS hit_count,
    count(DISTINCT page_path) AS unique_pageviews
FROM labelled GROUP BY ALL"""

SESSIONIZE_HITS = f"WITH {sessions()} {SESSION_SUMMARIES}"

_SEGMENT = f"""
WITH {sessions()}
SELECT hit_id, user_id, session_start, ts, page_path FROM labelled
QUALIFY bool_or(page_path = '/index.php/Velmora_Checklist')
    OVER (PARTITION BY user_id, session_start)"""
SESSIONS_WITH_PAGE = f"{_SEGMENT} = true"
SESSIONS_WITHOUT_PAGE = f"{_SEGMENT} = false"

PAGE_VIEW_COUNTS = f"""
WITH {WHITELIST}, {sessions()}
SELECT page_id, count(DISTINCT (user_id, session_start)) AS unique_pageviews,
    count(*) AS hit_count, count(DISTINCT user_id) AS readers
FROM labelled JOIN whitelist USING (page_path) GROUP BY ALL"""

RESOLVE_HIT_PATHS = f"""
WITH {WHITELIST}, {ARTICLES}, paths AS (
    SELECT page_path, count(DISTINCT hit_id) AS hit_count,
        CASE WHEN starts_with(page_path, '/index.php/') THEN page_path[12:] END AS page_title
    FROM page_hits WHERE page_path IS NOT NULL GROUP BY page_path
)
SELECT paths.*, articles.page_id, whitelist_id
FROM paths LEFT JOIN articles USING (page_path) LEFT JOIN whitelist USING (page_id)"""

RANK_COVIEWS = f"""
WITH {WINDOW_COUNTS}
SELECT page_id AS page_id_x, page_path, count(*) AS unique_pageviews,
    row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, page_path DESC)::INT AS rank
FROM page_views JOIN views USING (user_id, session_start) GROUP BY page_id, page_path"""

SESSION_GAP_SWEEP = f"WITH {WHITELIST}" + " UNION ALL ".join(f"""(
    WITH {sessions(gap_minutes=gap)}, {COUNTS}
    SELECT {gap} AS gap_minutes, count(DISTINCT (user_id, session_start)) AS sessions,
        count(*) AS unique_pageviews, (SELECT count(*) FROM pair_counts) AS coview_pairs,
        (SELECT coalesce(sum(c), 0)::BIGINT FROM pair_counts) AS coview_total
    FROM views)""" for gap in (5, 30, 120, 1440))

PAGE_SET_RULES = f"""
WITH {WINDOW_COUNTS}, frequent_views AS (
    SELECT user_id, session_start, page_id_x, page_id_y, c
    FROM page_views x JOIN page_views y USING (user_id, session_start)
    JOIN pair_counts ON page_id_x = x.page_id AND page_id_y = y.page_id AND c >= 5
)
SELECT page_id_x AS page_id_a, b.page_id_y AS page_id_b, y.page_id_y, count(*) AS support,
    count(*) / b.c AS confidence,
    confidence / (v / (SELECT count(DISTINCT (user_id, session_start)) FROM views)) AS lift
FROM frequent_views b JOIN frequent_views y USING (user_id, session_start, page_id_x)
JOIN page_counts ON page_id = y.page_id_y
WHERE page_id_x < b.page_id_y AND y.page_id_y <> b.page_id_y
GROUP BY page_id_x, b.page_id_y, y.page_id_y, b.c, v HAVING count(*) >= 5"""

COUNT_PAGE_TRANSITIONS = f"""
WITH {ARTICLES}, {sessions()}, steps AS (
    SELECT page_id AS page_id_x,
        lead(page_id) OVER (PARTITION BY user_id, session_start ORDER BY ts, hit_id) AS page_id_y
    FROM labelled LEFT JOIN articles USING (page_path)
),
counted AS (SELECT *, count(*) AS moves FROM steps WHERE page_id_x <> page_id_y GROUP BY ALL)
SELECT c.*, moves / sum(moves) OVER (PARTITION BY page_id_x) AS share,
    EXISTS (FROM wiki_link WHERE pl_from = page_id_x AND pl_title = page_title) AS linked,
    coalesce((
        SELECT list(algorithm ORDER BY algorithm) FROM stored_recommendations s
        WHERE s.page_id_x = c.page_id_x AND s.page_id_y = c.page_id_y
    ), []) AS recommended_by
FROM counted c JOIN articles ON page_id = page_id_y"""

_REDIRECT = r"'(?s)^#[Rr][Ee][Dd][Ii][Rr][Ee][Cc][Tt] *\[\[(.*?)\]\]'"

RESOLVE_REDIRECTS = f"""
WITH RECURSIVE {ARTICLES}, {TEXTS}, latest AS (
    SELECT page_id, old_text FROM articles
    JOIN wiki_revision ON rev_page = page_id JOIN texts ON old_id = rev_text_id
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY rev_timestamp DESC, rev_id DESC) = 1
),
redirects AS MATERIALIZED (
    SELECT latest.page_id AS source, articles.page_id AS target
    FROM latest LEFT JOIN articles ON page_title = replace(
        regexp_extract(regexp_extract(old_text, {_REDIRECT}, 1), '^[^#|]*'), ' ', '_')
    WHERE regexp_matches(old_text, {_REDIRECT})
),
walks(page_id, reached, seen) AS (
    SELECT source, target, [source] FROM redirects
    UNION ALL
    SELECT page_id, target, seen || [source] FROM walks JOIN redirects ON source = reached
    WHERE NOT list_contains(seen, source)
),
ends AS (FROM walks ANTI JOIN redirects ON source = reached)
SELECT source AS page_id,
    CASE WHEN seen IS NULL THEN 'loop' WHEN reached IS NULL THEN 'broken'
        ELSE 'resolved' END AS status,
    reached AS target_id, CASE WHEN reached IS NOT NULL THEN len(seen)::INT END AS hops,
    (SELECT count(DISTINCT hit_id) FROM page_hits h WHERE h.page_path = a.page_path) AS hit_count
FROM redirects JOIN articles a ON a.page_id = source LEFT JOIN ends ON ends.page_id = source"""
