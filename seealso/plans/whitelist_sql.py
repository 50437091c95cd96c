"""DuckDB SQL equivalents of the whitelist jobs."""

# Regexes over hex-encoded bytes: a valid UTF-8 character, and the longest prefix of a truncated one.
_UTF8_CONTINUATION_BYTE = "(?:[89AB].)"
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9A-CEF]{_UTF8_CONTINUATION_BYTE}|ED[89].)"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.)"
_UTF8_VALID_CHAR = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_UTF8_INVALID_SEQUENCE = (
    f"{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}?|{_UTF8_THREE_BYTE_PREFIX}|.."
)

TEXTS = f"""
texts AS (
    SELECT old_id, coalesce(try(decode(old_text)), array_to_string([
        coalesce(try(decode(unhex(piece))), chr(65533))
        FOR piece IN regexp_extract_all(hex(old_text), '(?:{_UTF8_VALID_CHAR})+|{_UTF8_INVALID_SEQUENCE}')
    ], '')) AS old_text
    FROM wiki_text
),
infobox_texts AS (
    SELECT * FROM texts WHERE regexp_matches(old_text, '^[{{][{{][Ii][Nn][Ff][Oo][Bb][Oo][Xx]')
)"""

CATEGORIES = (
    "('Operational_Issues', 'Human_Performance', 'Accidents_and_Incidents', 'Glossary')"
)

_IS_LATEST_REVISION = """
    rev_text_id = max(rev_text_id) OVER (PARTITION BY rev_page)
    AND rev_timestamp = max(rev_timestamp) OVER (PARTITION BY rev_page)"""

WHITELIST = f"""{TEXTS},
infobox_revisions AS (
    SELECT * FROM wiki_revision WHERE rev_text_id IN (SELECT old_id FROM infobox_texts)
),
chosen AS (
    SELECT DISTINCT rev_page AS page_id, rev_text_id, rev_timestamp
    FROM infobox_revisions QUALIFY {_IS_LATEST_REVISION}
),
filed AS (SELECT cl_from FROM wiki_category WHERE cl_to IN {CATEGORIES}),
eligible AS (
    SELECT page_id, page_title FROM wiki_page
    WHERE page_namespace = 0 AND NOT contains(page_title, '(Nano)') AND page_id IN (FROM filed)
),
whitelist AS MATERIALIZED (
    SELECT page_id, row_number() OVER (ORDER BY page_id) AS whitelist_id, page_title, old_text,
        rev_text_id, rev_timestamp, '/index.php/' || page_title AS page_path
    FROM eligible JOIN chosen USING (page_id) JOIN texts ON old_id = rev_text_id
)"""

WHITELIST_CHANGES = f"""
old_choice AS (
    SELECT DISTINCT rev_page AS page_id, rev_text_id AS old_text_id FROM infobox_revisions
    WHERE rev_timestamp < '20150402000000' AND rev_page IN (SELECT page_id FROM eligible)
    QUALIFY {_IS_LATEST_REVISION}
),
changes AS (
    SELECT page_id,
        CASE WHEN old_text_id IS NULL THEN 'added' WHEN rev_text_id IS NULL THEN 'removed'
            WHEN old_text_id <> rev_text_id THEN 'edited' ELSE 'unchanged' END AS change,
        old_text_id, rev_text_id AS new_text_id
    FROM old_choice FULL JOIN whitelist USING (page_id)
)"""

BUILD_WHITELIST = f"""
WITH {WHITELIST} SELECT page_id, whitelist_id, page_title, old_text FROM whitelist"""

WHITELIST_EXCLUSION_REASONS = f"""
WITH {WHITELIST}
SELECT page_id,
    CASE WHEN page_namespace <> 0 THEN 'namespace'
        WHEN contains(page_title, '(Nano)') THEN 'title'
        WHEN page_id NOT IN (FROM filed) THEN 'category'
        WHEN page_id NOT IN (SELECT rev_page FROM infobox_revisions) THEN 'no_infobox'
        WHEN page_id NOT IN (SELECT page_id FROM chosen) THEN 'maxima_disagree'
        ELSE 'listed' END AS outcome,
    (SELECT count(*) FROM wiki_revision WHERE rev_page = page_id) AS revisions,
    (SELECT count(*) FROM infobox_revisions WHERE rev_page = page_id) AS infobox_revisions
FROM wiki_page"""

REFRESH_WHITELIST = f"WITH {WHITELIST}, {WHITELIST_CHANGES} SELECT * FROM changes"

SNAPSHOT_WIKI_TABLES = """
SELECT 'wiki_page' AS table_name, count(*) AS row_count,
    count(*) FILTER (page_id NOT IN (SELECT rev_page FROM wiki_revision)) AS orphan_rows
FROM wiki_page
UNION ALL
SELECT 'wiki_revision', count(*), count(*) FILTER (
    rev_page NOT IN (SELECT page_id FROM wiki_page)
    OR rev_text_id NOT IN (SELECT old_id FROM wiki_text))
FROM wiki_revision
UNION ALL
SELECT 'wiki_text', count(*),
    count(*) FILTER (old_id NOT IN (SELECT rev_text_id FROM wiki_revision))
FROM wiki_text
UNION ALL
SELECT 'wiki_category', count(*), count(*) FILTER (cl_from NOT IN (SELECT page_id FROM wiki_page))
FROM wiki_category
UNION ALL
SELECT 'wiki_link', count(*), count(*) FILTER (pl_from NOT IN (SELECT page_id FROM wiki_page))
FROM wiki_link"""
