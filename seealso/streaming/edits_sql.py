"""DuckDB reference queries for the edit streams' output after all revisions are processed."""

from seealso.plans.corpus_sql import CORPUS
from seealso.plans.whitelist_sql import WHITELIST

STREAM_WHITELIST = f"""
WITH {WHITELIST} SELECT page_id, page_title, rev_text_id, rev_timestamp FROM whitelist"""

STREAM_VOCABULARY = f"WITH {CORPUS} SELECT term, doc_freq, total_count FROM vocabulary"
