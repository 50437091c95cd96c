"""Navigation counts, updated incrementally as hits arrive instead of being recomputed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.operators.baskets import count_pairs
from seealso.operators.navigation import (
    Visits,
    complement_totals,
    mirror_coview_edges,
    resolve_page_hits,
    score_navigation,
    segment_totals,
    build_visit_baskets,
)
from seealso.operators.sessions import (
    SESSION,
    filter_date_window,
    is_complete_hit,
    usable_hits,
)
from seealso.operators.whitelist import select_listed_pages
from seealso.settings import DateWindow, WhitelistRules
from seealso.sources.inputs import WikiTables
from seealso.sources.outputs import Outputs
from seealso.sources.scratch import materialize
from seealso.streaming.feed import filter_to_batch_range
from seealso.streaming.session_log import SessionLog


class LiveCoviews:
    """Persisted page, pair and site counts for one date window.

    Each batch retracts the previous contribution of the affected sessions and adds their current
    one. The whitelist is snapshotted when the counts are created, so that retractions match what
    was originally added.
    """

    def __init__(
        self,
        outputs: Outputs,
        wiki: WikiTables,
        rules: WhitelistRules,
        window: DateWindow,
        gap_minutes: int,
    ) -> None:
        self._window = window
        self._log = SessionLog(outputs, "coview_hits", gap_minutes)
        self._whitelist = outputs.table(
            "state/coview_pages", "page_id bigint, page_title string"
        )
        self._whitelist.start_from(select_listed_pages(wiki, rules))
        self._site = outputs.counters("live_site_counts", [], "views bigint")
        self._pages = outputs.counters(
            "live_page_counts",
            ["page_id"],
            "page_id bigint, sessions bigint, uniquepageviews_x bigint",
        )
        self._pairs = outputs.counters(
            "live_pair_counts",
            ["item_a", "item_b"],
            "item_a bigint, item_b bigint, together bigint",
        )

    def has_absorbed(self, tag: str) -> bool:
        return self._log.table.has(tag)

    def uncounted(self, hits: DataFrame) -> DataFrame:
        """Return the complete raw hits in the date window that have not been ingested yet."""
        eligible_hits = filter_date_window(hits, self._window).where(is_complete_hit())
        return eligible_hits.join(
            filter_to_batch_range(self._log.table.read(), eligible_hits, "hit_id"),
            "hit_id",
            "left_anti",
        )

    def absorb(self, hits: DataFrame, tag: str) -> None:
        """Update the counts from a batch of raw hits. Already processed hits have no effect."""
        with self._log.absorbing(usable_hits(hits, self._window), tag) as affected_hits:
            visits = self._signed_visits(affected_hits)
            self._site.add(_apply_sign(visits.baskets, "views"), tag)
            self._pages.add(
                _apply_sign(segment_totals(visits), "sessions", "uniquepageviews_x"),
                tag,
            )
            # The unchanged parts of a long session cancel out before pairs are generated.
            self._pairs.add(
                count_pairs(visits.baskets, visits.keys, "pages", weight="sign"), tag
            )

    def coviews(self, as_of: str | None = None) -> DataFrame:
        """Return the co-view count C per ordered pair at batch ``as_of`` (default: last committed)."""
        return mirror_coview_edges(
            self._pairs.read(as_of or self._log.table.last_tag())
        )

    def scores(self) -> DataFrame:
        """Return navigation scores, to two decimal places, as of the last committed batch."""
        last_tag = self._log.table.last_tag()
        page_totals = complement_totals(
            self._pages.read(last_tag), self._site.read(last_tag)
        )
        return score_navigation(
            self.coviews(last_tag), materialize(page_totals), places=2
        )

    def _signed_visits(self, affected_hits: DataFrame) -> Visits:
        """Return the current (``sign`` 1) and previous (``sign`` -1) versions of the affected sessions."""
        versions = F.stack(
            F.lit(2), F.lit(1), "session_start", F.lit(-1), "previous_start"
        )

        def stack_versions(hits: DataFrame) -> DataFrame:
            signed_hits = hits.select(
                "user_id",
                "page_id",
                "other_path",
                versions.alias("sign", "session_start"),
            )
            return signed_hits.dropna(subset=["session_start"])

        sessions = resolve_page_hits(
            affected_hits, self._whitelist.read(), self._window
        ).map(stack_versions)
        return Visits(
            materialize(build_visit_baskets(sessions, ["sign", *SESSION])), by=["sign"]
        )


def _apply_sign(counts: DataFrame, *columns: str) -> DataFrame:
    return counts.withColumns({name: F.col(name) * F.col("sign") for name in columns})
