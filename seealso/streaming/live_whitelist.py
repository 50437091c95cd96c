"""The page whitelist, updated incrementally as edits arrive instead of being rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seealso.operators.whitelist import (
    select_eligible_pages,
    infobox_history,
    join_revision_text,
    has_consistent_latest_revision,
    merge_histories,
)
from seealso.settings import WhitelistRules
from seealso.sources.changelog import KeyedTable
from seealso.sources.id_lookup import prefilter_by_id_ranges
from seealso.sources.inputs import Inputs, WikiTables
from seealso.sources.outputs import Outputs
from seealso.sources.scratch import materialize
from seealso.streaming.keyed_state import StatefulStream

_SELECTED_REVISION_SCHEMA = "page_id bigint, rev_text_id bigint, rev_timestamp string"
_HISTORY_SCHEMA = f"{_SELECTED_REVISION_SCHEMA}, last_edit string"


class EditStream(StatefulStream):
    """A revision stream whose facts are the three history fields that decide if a page is whitelisted."""

    source = "wiki_revision"
    facts_schema = _HISTORY_SCHEMA

    def __init__(self, inputs: Inputs, outputs: Outputs, rules: WhitelistRules) -> None:
        super().__init__(inputs, outputs)
        self._wiki, self._rules = inputs.wiki(), rules

    def extract(self, batch_df: DataFrame, tag: str) -> DataFrame:
        return self._with_titles(
            _build_page_histories(batch_df, self._wiki, self._rules)
        )

    def _with_titles(self, pages: DataFrame) -> DataFrame:
        """Filter to eligible pages and add their titles."""
        eligible_pages = prefilter_by_id_ranges(
            select_eligible_pages(self._wiki, self._rules), pages, "page_id"
        )
        return pages.join(eligible_pages, "page_id")


class WhitelistStream(EditStream):
    """Merges each page's history with a streaming aggregation and updates the whitelist from it."""

    name = "whitelist"

    def __init__(self, inputs: Inputs, outputs: Outputs, rules: WhitelistRules) -> None:
        super().__init__(inputs, outputs, rules)
        self.table = _get_whitelist_table(outputs, append_only=True)

    def fold(self, facts: DataFrame) -> DataFrame:
        return merge_histories(facts)

    def store(self, updates: DataFrame, tag: str) -> None:
        _apply_whitelist_changes(
            self.table, materialize(self._with_titles(updates)), self._wiki, tag
        )


class LiveWhitelist:
    """Batch counterpart of ``WhitelistStream`` that stores page histories in a table."""

    def __init__(
        self, outputs: Outputs, wiki: WikiTables, rules: WhitelistRules
    ) -> None:
        self._log = outputs.keyed("state/whitelist_edits", ["page_id"], _HISTORY_SCHEMA)
        self._table = _get_whitelist_table(outputs, append_only=False)
        self._wiki, self._rules = wiki, rules

    def has_absorbed(self, tag: str) -> bool:
        return self._log.has(tag)

    def absorb(self, revisions: DataFrame, tag: str | None = None) -> None:
        """Upsert and delete pages based on ``revisions``. Already processed revisions have no effect."""
        incoming_histories = _build_page_histories(revisions, self._wiki, self._rules)
        stored_histories = self._log.lookup(incoming_histories.select("page_id"))
        changed_pages = materialize(
            merge_histories(stored_histories.unionByName(incoming_histories))
            .join(stored_histories, stored_histories.columns, "left_anti")
            .join(select_eligible_pages(self._wiki, self._rules), "page_id")
        )
        _apply_whitelist_changes(self._table, changed_pages, self._wiki, tag)
        self._log.merge(changed_pages, tag=tag)

    def read(self, as_of: str | None = None) -> DataFrame:
        return self._table.read(as_of)


def prefilter_revision_texts(revisions: DataFrame, wiki: WikiTables) -> DataFrame:
    """Filter the text table to the id ranges that cover the texts of ``revisions``."""
    return prefilter_by_id_ranges(
        wiki.texts, revisions.selectExpr("rev_text_id old_id"), "old_id"
    )


def _build_page_histories(
    revisions: DataFrame, wiki: WikiTables, rules: WhitelistRules
) -> DataFrame:
    history = infobox_history(
        revisions, prefilter_revision_texts(revisions, wiki), rules.text_prefix
    )
    return materialize(merge_histories(history))


def _apply_whitelist_changes(
    table: KeyedTable, changed_pages: DataFrame, wiki: WikiTables, tag: str | None
) -> None:
    """Upsert the changed pages that qualify for the whitelist, with their texts, and delete the rest."""
    listed_pages = changed_pages.where(has_consistent_latest_revision())
    table.merge(
        join_revision_text(listed_pages, prefilter_revision_texts(listed_pages, wiki)),
        deletes=changed_pages,
        tag=tag,
    )


def _get_whitelist_table(outputs: Outputs, append_only: bool) -> KeyedTable:
    schema = f"{_SELECTED_REVISION_SCHEMA}, page_title string, old_text string"
    return outputs.keyed("live_whitelist", ["page_id"], schema, append_only)
