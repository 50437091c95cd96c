"""Term counts for whitelisted texts, updated incrementally as edits arrive."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from seealso.operators.terms import clean_articles, count_terms
from seealso.operators.whitelist import join_revision_text
from seealso.settings import WhitelistRules
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import INPUT_TABLES
from seealso.sources.scratch import materialize
from seealso.streaming.live_whitelist import EditStream, prefilter_revision_texts

_TERM_COUNTS_SCHEMA = "page_id bigint, term string, term_count bigint"
_VOCABULARY_SCHEMA = "term string, doc_freq bigint, total_count bigint"
_STATE_SCHEMA = "rev_text_id bigint, rev_timestamp string, last_edit string"
_TEXT_CHANGES_SCHEMA = "page_id bigint, rev_text_id bigint, enters boolean"


class VocabularyStream(EditStream):
    """Adds term counts for texts added to the whitelist and retracts them for removed texts.

    The state records each page's previous text id, and that text is recounted for the retraction.
    Stored counts are therefore looked up only if the text has since been purged from the wiki.
    Stop words are snapshotted on the first run, so that a retraction removes exactly the terms
    that were added.
    """

    name = "vocabulary"

    def __init__(self, inputs: Inputs, outputs: Outputs, rules: WhitelistRules) -> None:
        super().__init__(inputs, outputs, rules)
        key = ["page_id", "term"]
        self.counts = outputs.counters(
            "term_counts", key, _TERM_COUNTS_SCHEMA, append_only=True
        )
        self.vocabulary = outputs.counters(
            "vocabulary", ["term"], _VOCABULARY_SCHEMA, append_only=True
        )
        self._stop_words = outputs.table("state/stop_words", INPUT_TABLES["stop_words"])
        self._stop_words.start_from(inputs.read("stop_words"))

    def fold(self, facts: DataFrame) -> DataFrame:
        return facts.groupBy("page_id").applyInPandasWithState(
            _update_page_state,
            _TEXT_CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def store(self, updates: DataFrame, tag: str) -> None:
        texts = materialize(
            join_revision_text(updates, prefilter_revision_texts(updates, self._wiki))
        )
        added_terms, removed_terms = (
            count_terms(clean_articles(texts.where(condition)), self._stop_words.read())
            for condition in ("enters", "NOT enters")
        )
        purged_texts = updates.where("NOT enters").join(
            texts, updates.columns, "left_anti"
        )
        if not purged_texts.isEmpty():
            removed_terms = removed_terms.unionByName(
                self.counts.lookup(purged_texts.select("page_id"))
            )

        removed_terms = removed_terms.selectExpr(
            "page_id", "term", "-term_count term_count"
        )
        deltas = materialize(added_terms.unionByName(removed_terms))
        vocabulary_exprs = (
            "term",
            "if(term_count > 0, 1, -1) doc_freq",
            "term_count total_count",
        )
        self.vocabulary.add(deltas.selectExpr(*vocabulary_exprs), tag)
        self.counts.add(deltas, tag)


class _PageHistory(NamedTuple):
    """One page's row in the output of ``merge_histories``."""

    rev_text_id: int
    rev_timestamp: str
    last_edit: str

    def listed_texts(self) -> set[int]:
        return {self.rev_text_id} if self.rev_timestamp == self.last_edit else set()


def _update_page_state(
    key: tuple[int], facts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a page's new facts into its state and yield the added and removed text ids."""
    histories = [_PageHistory(*state.get)] if state.exists else []
    previous_text_ids = histories[0].listed_texts() if histories else set()
    for pdf in facts:
        histories += map(
            _PageHistory, *(pdf[name].tolist() for name in _PageHistory._fields)
        )
    merged = max(histories)._replace(
        last_edit=max(history.last_edit for history in histories)
    )
    state.update(tuple(merged))

    current_text_ids = merged.listed_texts()
    if changes := [
        (int(key[0]), text_id, text_id in current_text_ids)
        for text_id in previous_text_ids ^ current_text_ids
    ]:
        yield pd.DataFrame(changes, columns=["page_id", "rev_text_id", "enters"])
