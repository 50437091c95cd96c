"""DuckDB SQL equivalents of the report jobs."""

from seealso.plans.navigation_sql import WINDOW_FILTER, scores_from_stats
from seealso.plans.whitelist_sql import WHITELIST

REPORTS = r"""
responses AS (
    SELECT DISTINCT *, CASE WHEN json_valid(response_json) THEN response_json END AS body
    FROM saved_reports
),
segments AS (
    SELECT *, regexp_extract(
        body ->> '$.query.segment',
        '(?s)^sessions::condition::ga:pagePath(==|!=)/index\.php/(.*)$', ['operator', 'title']
    ) AS segment
    FROM responses
),
reports AS MATERIALIZED (
    SELECT report_id, report_kind, start_date, end_date, page_id,
        segment.operator = '==' AS with_page, body -> '$.rows[*]' AS report_rows,
        CASE WHEN http_status IS DISTINCT FROM 200 OR response_json IS NULL THEN 'failed'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN coalesce(segment.operator, '') = '' THEN 'bad_segment'
            WHEN list_distinct(json_type(body, '$.rows[*]')) <> ['ARRAY'] THEN 'no_rows'
            WHEN page_id IS NULL THEN 'unknown_page' ELSE 'ok' END AS status
    FROM segments
    LEFT JOIN wiki_page ON page_namespace = 0 AND page_title = replace(segment.title, '\,', ',')
)"""

PAGE_REPORTS = """
page_reports AS (
    SELECT page_id, start_date, end_date, with_page, report_id, 0 AS row_no,
        try_cast(report_rows[1] ->> 0 AS BIGINT) AS reported
    FROM reports
    WHERE status = 'ok' AND report_kind = 'totals'
        AND regexp_full_match(report_rows[1] ->> 0, '[0-9]{1,18}')
)"""

PAIR_REPORTS = """
pair_reports AS (
    SELECT x.page_id AS page_id_x, y.page_id AS page_id_y, start_date, end_date, with_page,
        report_id, (place - 1)::INT AS row_no, try_cast(cells ->> 1 AS BIGINT) AS reported
    FROM (
        SELECT *, unnest(report_rows) AS cells, generate_subscripts(report_rows, 1) AS place
        FROM reports WHERE status = 'ok' AND report_kind = 'paths'
    ) x JOIN whitelist y ON y.page_path = (cells ->> 0) AND y.page_id <> x.page_id
    WHERE regexp_full_match(cells ->> 1, '[0-9]{1,18}')
)"""


def merged(key: str, stored: str, reported: str) -> str:
    """Build a query that upserts reported counts: insert new keys, then update complements."""
    return f"""
    SELECT {key}, uniquepageviews_x, coalesce(latest, uniquepageviews_not_x) uniquepageviews_not_x
    FROM (
        SELECT {key}, uniquepageviews_x, uniquepageviews_not_x FROM {stored}
        UNION ALL
        SELECT {key}, first(reported ORDER BY report_id, row_no), NULL
        FROM {reported} ANTI JOIN {stored} USING ({key}) WHERE with_page GROUP BY {key}
    ) LEFT JOIN (
        SELECT {key}, last(reported ORDER BY report_id, row_no) AS latest
        FROM {reported} WHERE NOT with_page GROUP BY {key}
    ) USING ({key})"""


PAGE_KEY = "page_id, start_date, end_date"
PAIR_KEY = "page_id_x, page_id_y, start_date, end_date"
_MERGED_PAGES = merged(PAGE_KEY, "stored_page_stats", "page_reports")
_MERGED_PAIRS = merged(PAIR_KEY, "stored_pair_stats", "pair_reports")

VALIDATE_REPORTS = f"""
WITH {REPORTS}
SELECT report_id, status, if(status = 'ok', page_id, NULL) AS page_id,
    if(status = 'ok', with_page, NULL) AS with_page,
    if(status = 'ok', len(report_rows), NULL)::INT AS row_count
FROM reports"""

LOAD_PAGE_REPORTS = f"WITH {REPORTS}, {PAGE_REPORTS} {_MERGED_PAGES}"

LOAD_PAIR_REPORTS = f"WITH {WHITELIST}, {REPORTS}, {PAIR_REPORTS} {_MERGED_PAIRS}"

RECOMMEND_FROM_REPORTS = f"""
WITH {WHITELIST}, {REPORTS}, {PAGE_REPORTS}, {PAIR_REPORTS},
page_stats AS ({_MERGED_PAGES}), pair_stats AS ({_MERGED_PAIRS}),
{scores_from_stats("pair_stats", "page_stats")}
SELECT page_id_x, page_id_y, 'user-navigation-based' AS algorithm, score
FROM scores WHERE {WINDOW_FILTER} AND page_id_x IN (SELECT page_id FROM whitelist)"""

REPORT_RETRY_LIST = f"""
WITH {WHITELIST}, {REPORTS}
SELECT page_id, report_kind, with_page, page_title
FROM (
    FROM whitelist, unnest(['totals', 'paths']) k(report_kind), unnest([true, false]) w(with_page)
)
ANTI JOIN (FROM reports WHERE status = 'ok' AND {WINDOW_FILTER})
    USING (page_id, report_kind, with_page)"""

AUDIT_STORED_COUNTS = """
FROM (
    SELECT p.page_id_x, p.page_id_y, p.start_date, p.end_date, unnest([
        CASE WHEN p.page_id_x NOT IN (SELECT page_id FROM wiki_page)
            OR p.page_id_y NOT IN (SELECT page_id FROM wiki_page) THEN 'missing_page' END,
        CASE WHEN x.page_id IS NULL OR y.page_id IS NULL THEN 'missing_totals' END,
        CASE WHEN p.uniquepageviews_not_x IS NULL THEN 'no_complement' END,
        CASE WHEN m.page_id_x IS NULL THEN 'no_mirror' END,
        CASE WHEN m.uniquepageviews_x <> p.uniquepageviews_x THEN 'asymmetric' END,
        CASE WHEN p.uniquepageviews_x > x.uniquepageviews_x
            OR p.uniquepageviews_x > y.uniquepageviews_x THEN 'exceeds_total' END
    ]) AS problem
    FROM stored_pair_stats p
    LEFT JOIN stored_pair_stats m ON m.page_id_x = p.page_id_y AND m.page_id_y = p.page_id_x
        AND m.start_date = p.start_date AND m.end_date = p.end_date
    LEFT JOIN stored_page_stats x ON x.page_id = p.page_id_x
        AND x.start_date = p.start_date AND x.end_date = p.end_date
    LEFT JOIN stored_page_stats y ON y.page_id = p.page_id_y
        AND y.start_date = p.start_date AND y.end_date = p.end_date
) WHERE problem IS NOT NULL"""
