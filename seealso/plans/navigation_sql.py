"""DuckDB SQL equivalents of the navigation jobs."""

from seealso.plans.traffic_sql import (
    COUNTS,
    IN_WINDOW_PREDICATE,
    WINDOW_COUNTS,
    sessions,
)
from seealso.plans.whitelist_sql import WHITELIST


def rounded(value: str, places: int) -> str:
    return f"(floor(({value}) * 1e{places} + 0.5 + 1e-9) / 1e{places})"


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def _score_ratio(baseline: str) -> str:
    return rounded(
        _safe_divide(_safe_divide("c", "x.u"), _safe_divide(baseline, "x.n")), 4
    )


# Requires the ``pair_counts`` and ``page_counts`` CTEs.
SCORES = f"""
scores AS (
    SELECT pair_counts.*, x.u AS with_x, x.n AS without_x, y.u AS with_y,
        {_score_ratio("y.u - c")} AS fine_score, {rounded("fine_score", 2)} AS score
    FROM pair_counts
    JOIN page_counts x ON x.page_id = page_id_x AND x.period = pair_counts.period
    JOIN page_counts y ON y.page_id = page_id_y AND y.period = pair_counts.period
    WHERE x.n IS NOT NULL
)"""


def scores_from_stats(pair_stats: str, page_stats: str) -> str:
    """Build the CTEs that compute ``scores`` from the stats tables, for existing pages only."""
    return f"""
pair_counts AS (
    SELECT [start_date, end_date] AS period, start_date, end_date, page_id_x, page_id_y,
        uniquepageviews_x AS c
    FROM {pair_stats}
),
page_counts AS (
    SELECT [start_date, end_date] AS period, page_id, uniquepageviews_x AS u,
        uniquepageviews_not_x AS n
    FROM {page_stats} WHERE page_id IN (SELECT page_id FROM wiki_page)
), {SCORES}"""


STORED_SCORES = scores_from_stats("stored_pair_stats", "stored_page_stats")
WINDOW_SCORES = f"{WINDOW_COUNTS}, {SCORES}"
WINDOW_FILTER = "start_date = DATE '2014-04-01' AND end_date = DATE '2015-04-01'"
LINK_EXISTS = (
    "EXISTS (FROM wiki_link WHERE pl_from = page_id_x AND pl_title = y.page_title)"
)
LINK_LABEL = f"CASE WHEN {LINK_EXISTS} THEN 'Link in article' ELSE 'None' END"
RANK = "row_number() OVER (PARTITION BY page_id_x ORDER BY score DESC, page_id_y DESC)::INT"

_WINDOW_DATE_COLUMNS = "DATE '2014-04-01' AS start_date, DATE '2015-04-01' AS end_date"

COUNT_PAGE_STATS = f"""
WITH {WINDOW_COUNTS}
SELECT page_id, {_WINDOW_DATE_COLUMNS}, u AS uniquepageviews_x, n AS uniquepageviews_not_x FROM page_counts"""

COUNT_PAIR_STATS = f"""
WITH {WINDOW_COUNTS}
SELECT page_id_x, page_id_y, {_WINDOW_DATE_COLUMNS}, c AS uniquepageviews_x, v - c AS uniquepageviews_not_x
FROM pair_counts JOIN page_counts ON page_id = page_id_y"""

RECOMMEND_BY_NAVIGATION = f"""
WITH {WINDOW_SCORES}
SELECT page_id_x, page_id_y, 'user-navigation-based' AS algorithm, score FROM scores"""

RECOMMEND_BY_VIEW_BASELINE = f"""
WITH {WINDOW_SCORES}
SELECT page_id_x, page_id_y, {_score_ratio("y.v - c")} AS views_score, fine_score AS segment_score
FROM scores
JOIN page_counts x ON x.page_id = page_id_x JOIN page_counts y ON y.page_id = page_id_y"""

RECOMMEND_FROM_GIVEN_SESSIONS = f"""
WITH views AS (
    SELECT DISTINCT 0 AS period, l_orderkey AS user_id, 0 AS session_start, l_partkey AS page_path
    FROM lineitem WHERE l_partkey IS NOT NULL
),
whitelist AS (SELECT DISTINCT page_path, page_path AS page_id FROM views), {COUNTS}, {SCORES}
SELECT page_id_x, page_id_y, c AS sessions_both, fine_score AS score FROM scores"""

RECOMMEND_WITHOUT_CRAWLERS = f"""
WITH {WHITELIST}, crawlers AS (
    WITH {sessions()} SELECT user_id FROM views GROUP BY user_id, session_start HAVING count(*) > 50
), {sessions(f"{IN_WINDOW_PREDICATE} AND user_id NOT IN (FROM crawlers)")}, {COUNTS}, {SCORES}
SELECT page_id_x, page_id_y, c AS sessions_both, score FROM scores"""

SUGGEST_MISSING_LINKS = f"""
WITH {WINDOW_SCORES}
SELECT page_id_x, page_id_y, page_title AS title_y, c AS sessions_both, score, {RANK} AS rank
FROM scores JOIN wiki_page y ON page_id = page_id_y
WHERE c >= 3 AND NOT {LINK_EXISTS} QUALIFY rank <= 5"""

SCORE_STORED_COUNTS = f"""
WITH {STORED_SCORES}
SELECT page_id_x, page_id_y, start_date, end_date, x.page_title AS title_x,
    y.page_title AS title_y, fine_score AS score, {LINK_LABEL} AS link
FROM scores JOIN wiki_page x ON x.page_id = page_id_x JOIN wiki_page y ON y.page_id = page_id_y"""

NORMALIZE_NAVIGATION_SCORES = f"""
WITH {STORED_SCORES}
SELECT page_id_x, page_id_y, start_date, end_date, fine_score AS score,
    {_safe_divide("fine_score", "max(fine_score) OVER (PARTITION BY page_id_x, period)")}
        AS normalized_score
FROM scores"""

_FIRST_LOAD_FILTER = f"""{IN_WINDOW_PREDICATE}
    AND received_at < TIMESTAMPTZ '2015-03-01 00:00:00+00'
    AND epoch_us(received_at) - epoch_us(ts) <= 1800000000"""

REFRESH_COVIEWS_INCREMENTALLY = f"""
WITH {WHITELIST},
first_load AS (WITH {sessions(_FIRST_LOAD_FILTER)}, {COUNTS} FROM pair_counts),
both_loads AS (WITH {sessions()}, {COUNTS} FROM pair_counts)
SELECT page_id_x, page_id_y, coalesce(first_load.c, 0) AS count_before,
    coalesce(both_loads.c, 0) AS count_after
FROM first_load FULL JOIN both_loads USING (page_id_x, page_id_y)"""

BACKFILL_MONTHLY_NAVIGATION = f"""
WITH {WHITELIST}, {sessions("true", period="date_trunc('month', ts)::DATE")}, {COUNTS}, {SCORES}
SELECT page_id_x, page_id_y, period AS start_date, last_day(period) AS end_date,
    c AS sessions_both, score
FROM scores"""


def _landed_run_scores(start: str, end: str, received_filter: str) -> str:
    date_filter = (
        f"make_timestamp(epoch_us(ts))::DATE BETWEEN DATE '{start}' AND DATE '{end}'"
    )
    return f"""(
    WITH {sessions(f"{date_filter} AND {received_filter}")}, {COUNTS}, {SCORES}
    SELECT page_id_x, page_id_y, DATE '{start}' AS start_date, DATE '{end}' AS end_date,
        c AS sessions_both, with_x AS uniquepageviews_x, without_x AS uniquepageviews_not_x, score
    FROM scores)"""


RECOMMEND_FROM_LANDED_HITS = f"""
WITH {WHITELIST}
FROM {_landed_run_scores("2014-04-01", "2015-04-01", "received_at < TIMESTAMPTZ '2015-04-02 00:00:00+00'")}
UNION ALL FROM {_landed_run_scores("2014-06-01", "2015-05-31", "true")}"""
