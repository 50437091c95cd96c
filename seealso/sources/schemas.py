"""Declared schemas and keys of the tables that the jobs read and write."""

PAIR_COLUMNS = ["page_id_x", "page_id_y"]
PERIOD_COLUMNS = ["start_date", "end_date"]
PAGE_STATS_KEY = ["page_id", *PERIOD_COLUMNS]
PAIR_STATS_KEY = [*PAIR_COLUMNS, *PERIOD_COLUMNS]
RECOMMENDATION_KEY = [*PAIR_COLUMNS, "algorithm"]
COUNT_COLUMNS = ["uniquepageviews_x", "uniquepageviews_not_x"]

WHITELIST = "page_id bigint, whitelist_id bigint, page_title string, old_text string"
_STATS_FIELDS = (
    "uniquepageviews_x bigint, uniquepageviews_not_x bigint,"
    " start_date date, end_date date, loaded_at timestamp"
)
PAGE_STATS = f"page_id bigint, {_STATS_FIELDS}"
PAIR_STATS = f"page_id_x bigint, page_id_y bigint, {_STATS_FIELDS}"
RECOMMENDATIONS = (
    "rec_id bigint, page_id_x bigint, page_id_y bigint, score double, algorithm string,"
    " loaded_at timestamp"
)
PAGE_HITS = "hit_id bigint, user_id bigint, ts timestamp, page_path string, received_at timestamp"
# Partition column for landed hits: the UTC date of ``ts``.
HIT_DATE = "hit_date"
SAVED_REPORTS = (
    "report_id bigint, report_kind string, start_date date, end_date date, fetched_at timestamp,"
    " http_status int, response_json string"
)

WIKI_TABLES = {
    "wiki_page": "page_id bigint, page_namespace int, page_title string",
    "wiki_revision": "rev_id bigint, rev_page bigint, rev_text_id bigint, rev_timestamp string",
    "wiki_text": "old_id bigint, old_text binary",
    "wiki_category": "cl_from bigint, cl_to string",
    "wiki_link": "pl_from bigint, pl_namespace int, pl_title string",
}

INPUT_TABLES = {
    **WIKI_TABLES,
    "page_hits": PAGE_HITS,
    "saved_reports": SAVED_REPORTS,
    "stored_page_stats": PAGE_STATS,
    "stored_pair_stats": PAIR_STATS,
    "stored_recommendations": RECOMMENDATIONS,
    "stop_words": "word string",
    "documents": "doc_id bigint, text string",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
}
