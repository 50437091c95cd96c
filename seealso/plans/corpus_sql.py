"""DuckDB SQL reference implementations of the corpus jobs.

DuckDB has no Unicode compatibility decomposition, so these queries handle the common cases
explicitly: full-width letters and digits, superscript digits and two ligatures.
"""

import string

from seealso.plans.whitelist_sql import WHITELIST

_ASCII_ALPHANUMERIC = string.digits + string.ascii_lowercase
_FULL_WIDTH = "".join(chr(ord(char) + 0xFEE0) for char in _ASCII_ALPHANUMERIC)

BODIES = f"""{WHITELIST},
unbolded AS (SELECT page_id, replace(old_text, repeat(chr(39), 3), '') AS text FROM whitelist),
opened AS (
    SELECT page_id, contains(text, '}}}}') AS had_infobox,
        regexp_replace(text, '(?s)^.*?}}}}', '') AS text
    FROM unbolded
),
bodies AS (SELECT page_id, split_part(text, '== Further Reading ==', 1) AS text FROM opened)"""


def tokens(texts: str) -> str:
    """Return SQL that tokenizes a table of ``page_id`` and ``text``, one row per term occurrence."""
    translated = (
        f"translate(lower(text), '{_FULL_WIDTH}¹²³', '{_ASCII_ALPHANUMERIC}123')"
    )
    normalized = f"strip_accents(replace(replace({translated}, 'ﬁ', 'fi'), 'ﬂ', 'fl'))"
    return rf"""(
    FROM (
        SELECT page_id, generate_subscripts(words, 1)::INT - 1 AS position, unnest(words) AS term
        FROM (SELECT page_id, regexp_extract_all({normalized}, '[\pL\pN_]{{2,}}') words FROM {texts})
    ) WHERE term NOT IN (SELECT word FROM stop_words))"""


def counts(texts: str) -> str:
    return f"(SELECT page_id, term, count(*) AS term_count FROM {tokens(texts)} GROUP BY ALL)"


def l2_normalized_weights(term_counts: str, weight: str = "term_count * idf") -> str:
    return f"""(
    SELECT page_id, term, term_count,
        {weight} / sqrt(sum(({weight}) ** 2) OVER (PARTITION BY page_id)) AS weight
    FROM {term_counts} JOIN vocabulary USING (term))"""


# Requires a ``bodies`` CTE.
MATRIX = f"""
term_counts AS MATERIALIZED {counts("bodies")},
vocabulary AS (
    SELECT term, count(*) AS doc_freq, sum(term_count)::BIGINT AS total_count,
        ln((1 + (SELECT count(*) FROM bodies)) / (1 + count(*))) + 1 AS idf
    FROM term_counts GROUP BY term
),
weights AS MATERIALIZED {l2_normalized_weights("term_counts")}"""

CORPUS = f"{BODIES}, {MATRIX}"

CLEAN_CORPUS = f"""
WITH {BODIES}
SELECT page_id, bodies.text AS clean_text,
    if(contains(rest, '== Further Reading =='), split_part(rest, '== Further Reading ==', 1),
        left(rest, -1)) AS legacy_text
FROM bodies JOIN (SELECT page_id, if(had_infobox, text, text[2:]) AS rest FROM opened)
    USING (page_id)"""

TERM_COUNTS = f"WITH {CORPUS} SELECT * FROM term_counts"

VOCABULARY = f"WITH {CORPUS} SELECT * FROM vocabulary"

TFIDF_WEIGHTS = f"WITH {CORPUS} SELECT page_id, term, weight FROM weights"

LOOKUP_TERM_WEIGHTS = f"""
WITH {CORPUS}, titles AS (SELECT page_id, replace(page_title, '_', ' ') AS text FROM whitelist)
SELECT page_id, term, coalesce(weights.term_count, 0) AS term_count, coalesce(weight, 0) AS weight
FROM {counts("titles")} JOIN vocabulary USING (term) LEFT JOIN weights USING (page_id, term)"""
