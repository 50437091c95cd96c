"""Streaming jobs over wiki edits. Results do not depend on batch boundaries or arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seealso.settings import DEFAULT_RULES, WhitelistRules
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.streaming.feed import DEFAULT_TRIGGER_OPTIONS, TriggerOptions
from seealso.streaming.live_vocabulary import VocabularyStream
from seealso.streaming.live_whitelist import WhitelistStream


def stream_whitelist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    pace: TriggerOptions = DEFAULT_TRIGGER_OPTIONS,
) -> DataFrame:
    """Incrementally update the whitelist. An edit can insert, update or delete a page."""
    stream = WhitelistStream(Inputs(spark, data_dir), Outputs(spark, output_dir), rules)
    stream.run(pace)
    return stream.table.read().select(
        "page_id", "page_title", "rev_text_id", "rev_timestamp"
    )


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    pace: TriggerOptions = DEFAULT_TRIGGER_OPTIONS,
) -> DataFrame:
    """Incrementally update the per-article term counts and the vocabulary.

    Only edited pages are reprocessed, and their previous term counts are subtracted.
    """
    stream = VocabularyStream(
        Inputs(spark, data_dir), Outputs(spark, output_dir), rules
    )
    stream.run(pace)
    return stream.vocabulary.read()
