"""Landing zone for the hit log: complete hits, deduplicated and partitioned by view date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seealso.functions.time import utc_date
from seealso.operators.sessions import is_complete_hit
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import HIT_DATE, PAGE_HITS
from seealso.streaming.feed import first_arrivals


class LandingZone:
    """Routes complete hits to the ``accepted`` table and incomplete hits to ``quarantine``."""

    def __init__(self, outputs: Outputs) -> None:
        self.accepted = outputs.landed_hits
        self.quarantine = outputs.table("hit_quarantine", PAGE_HITS)
        self._seen = outputs.table("state/landed_ids", "hit_id bigint", key=["hit_id"])

    def absorb(self, batch_df: DataFrame, tag: str) -> None:
        """Ingest a batch of raw hits, skipping any that were already processed."""
        with first_arrivals(batch_df, self._seen, tag) as new_hits:
            complete_hits = new_hits.where(is_complete_hit()).withColumn(
                HIT_DATE, utc_date("ts")
            )
            self.accepted.append(complete_hits.hint("rebalance", HIT_DATE), tag)
            self.quarantine.append(new_hits.where(~is_complete_hit()), tag)
