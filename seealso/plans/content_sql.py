"""DuckDB SQL reference implementations of the content jobs."""

from seealso.plans.corpus_sql import CORPUS, MATRIX, counts, l2_normalized_weights
from seealso.plans.graphs_sql import components
from seealso.plans.navigation_sql import RANK, rounded
from seealso.plans.whitelist_sql import WHITELIST_CHANGES


def cosines(sources: str = "weights", targets: str = "weights") -> str:
    """Return SQL for the cosine and score of each pair of distinct pages that share a term."""
    return f"""(
    SELECT x.page_id AS page_id_x, y.page_id AS page_id_y, sum(x.weight * y.weight) AS cosine,
        {rounded("cosine", 2)} AS score
    FROM {sources} x JOIN {targets} y USING (term) WHERE x.page_id <> y.page_id GROUP BY 1, 2)"""


def padded_lists(weights: str = "weights") -> str:
    """Return SQL for each whitelisted page's top 30 matches, including zero scores."""
    return f"""(
    FROM (
        SELECT page_id_x, page_id_y, coalesce(score, 0) AS score
        FROM (SELECT x.page_id AS page_id_x, y.page_id AS page_id_y FROM whitelist x, whitelist y)
        LEFT JOIN {cosines(weights, weights)} USING (page_id_x, page_id_y)
    ) WHERE page_id_x <> page_id_y AND score < 1 QUALIFY {RANK} <= 30)"""


def unpadded_lists(sources: str = "weights") -> str:
    """Return SQL for each source page's top 30 matches, excluding zero scores."""
    return f"""(
    SELECT page_id_x, page_id_y, score, {RANK} AS rank FROM {cosines(sources)}
    WHERE score > 0 AND score < 1 QUALIFY rank <= 30)"""


_STORED = "(FROM stored_recommendations WHERE algorithm = 'content-based-v2')"

RECOMMEND_BY_TFIDF = f"""
WITH {CORPUS}
SELECT page_id_x, page_id_y, 'content-based-v2' AS algorithm, score FROM {padded_lists()}"""

RECOMMEND_BY_TERM_COUNTS = f"""
WITH {CORPUS}, plain AS {l2_normalized_weights("term_counts", weight="term_count")}
SELECT page_id_x, page_id_y, 'content-based-v1' AS algorithm, score FROM {padded_lists("plain")}"""

RECOMMEND_FOR_UNLISTED_PAGES = f"""
WITH {CORPUS}, unlisted AS (
    SELECT page_id, split_part(
        regexp_replace(replace(old_text, repeat(chr(39), 3), ''), '(?s)^.*?}}}}', ''),
        '== Further Reading ==', 1) AS text
    FROM wiki_page JOIN wiki_revision ON rev_page = page_id JOIN texts ON old_id = rev_text_id
    WHERE page_namespace = 0 AND page_id NOT IN (SELECT page_id FROM whitelist)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY rev_timestamp DESC, rev_id DESC) = 1
)
SELECT * FROM {unpadded_lists(l2_normalized_weights(counts("unlisted")))}"""

RECOMMEND_SIMILAR_DOCUMENTS = f"""
WITH bodies AS (SELECT doc_id AS page_id, text FROM documents), {MATRIX}
SELECT page_id_x AS doc_id_x, page_id_y AS doc_id_y, score, rank FROM {unpadded_lists()}"""

REFRESH_CONTENT_RECOMMENDATIONS = f"""
WITH {CORPUS}, {WHITELIST_CHANGES},
changed AS (SELECT page_id FROM changes WHERE change <> 'unchanged')
SELECT page_id_x, page_id_y, score, true AS refreshed
FROM {padded_lists()} WHERE page_id_x IN (FROM changed)
UNION ALL
SELECT page_id_x, page_id_y, score, false FROM {_STORED} WHERE page_id_x NOT IN (FROM changed)"""

EXPLAIN_CONTENT_RECOMMENDATIONS = f"""
WITH {CORPUS}
SELECT page_id_x, page_id_y, row_number() OVER (
        PARTITION BY page_id_x, page_id_y ORDER BY round(x.weight * y.weight, 9) DESC, x.term
    )::INT AS rank, x.term, x.weight * y.weight AS contribution
FROM {_STORED}
JOIN weights x ON x.page_id = page_id_x JOIN weights y ON y.page_id = page_id_y AND y.term = x.term
QUALIFY rank <= 3"""

SIMILAR_PAGE_PAIRS = f"""
WITH {CORPUS}
SELECT *, score = 1 AS is_copy FROM {cosines()} WHERE page_id_x < page_id_y AND score >= 0.2"""

NEAR_COPY_GROUPS = f"""
WITH {CORPUS}, edges AS MATERIALIZED (FROM {cosines()} WHERE score = 1)
SELECT page_id, root AS group_id, size AS group_size
FROM {components("SELECT page_id_x AS page_id FROM edges")}"""
