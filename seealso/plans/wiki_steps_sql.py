"""DuckDB SQL equivalents of the single-step jobs on the wiki tables."""

from seealso.plans.corpus_sql import BODIES, tokens
from seealso.plans.graphs_sql import LINKS
from seealso.plans.whitelist_sql import TEXTS, WHITELIST

SCAN_WIKI_TABLE = (
    "SELECT rev_id, rev_page, rev_text_id, rev_timestamp FROM wiki_revision"
)

FILTER_NAMESPACE = "SELECT * FROM wiki_page WHERE page_namespace = 0"

EXCLUDE_TITLES = "SELECT * FROM wiki_page WHERE NOT contains(page_title, '(Nano)')"

FILTER_CATEGORIES = (
    f"WITH {WHITELIST} SELECT * FROM wiki_page WHERE page_id IN (FROM filed)"
)

DECODE_CORPUS = f"WITH {TEXTS} SELECT * FROM texts"

FILTER_INFOBOX_TEXT = f"WITH {TEXTS} SELECT * FROM infobox_texts"

JOIN_REVISION_TEXT = f"""
WITH {TEXTS}
SELECT rev_id, page_id, page_title, rev_text_id, rev_timestamp, old_text
FROM wiki_page JOIN wiki_revision ON rev_page = page_id JOIN texts ON old_id = rev_text_id"""

LATEST_INFOBOX_REVISION = f"WITH {WHITELIST} SELECT * FROM chosen"

SCAN_WHITELIST = f"WITH {WHITELIST} SELECT page_id, page_title FROM whitelist"

NUMBER_WHITELIST = (
    f"WITH {WHITELIST} SELECT page_id, page_title, whitelist_id FROM whitelist"
)

SCAN_CORPUS = f"WITH {BODIES} SELECT * FROM bodies"

TOKENIZE_CORPUS = f"WITH {BODIES} SELECT * FROM {tokens('bodies')}"

TITLES_TO_PATHS = "SELECT *, '/index.php/' || page_title AS page_path FROM wiki_page"

RESOLVE_PAGE_IDS = """
SELECT pl_title AS page_title, pl_from, page_id
FROM wiki_link LEFT JOIN wiki_page ON page_title = pl_title AND page_namespace = 0
WHERE pl_namespace = 0"""

DROP_SELF_PAIRS = f"WITH {LINKS} SELECT * FROM links"

RESOLVE_PAGE_TITLES = """
SELECT rec_id, page_id_y, page_title AS title_y, '/index.php/' || page_title AS url_y
FROM stored_recommendations LEFT JOIN wiki_page ON page_id = page_id_y"""

RESOLVE_WHITELIST_KEYS = f"""
WITH {WHITELIST}
SELECT wiki_page.*, whitelist_id FROM wiki_page LEFT JOIN whitelist USING (page_id)"""

RESTRICT_TO_WHITELIST = f"""
WITH {WHITELIST}, listed AS (SELECT page_id FROM whitelist)
SELECT page_id_x, page_id_y, algorithm, score FROM stored_recommendations
WHERE page_id_x IN (FROM listed) AND page_id_y IN (FROM listed)"""
