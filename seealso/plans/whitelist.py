"""Jobs that snapshot the wiki tables and maintain the whitelist of eligible articles."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seealso.operators.skew import join_summary
from seealso.operators.whitelist import (
    attach_texts,
    compare_whitelists,
    explain_whitelist,
    select_listed_pages,
    with_whitelist_id,
    select_whitelist,
)
from seealso.settings import DEFAULT_RULES, WhitelistRules
from seealso.sources.database import Database, read_wiki_table
from seealso.sources.inputs import Inputs
from seealso.sources.outputs import Outputs
from seealso.sources.schemas import WIKI_TABLES
from seealso.sources.scratch import materialize
from seealso.streaming.live_whitelist import LiveWhitelist

# Revision cutoff of the stored lists, in the wiki's timestamp format (yyyyMMddHHmmss).
LAST_BUILT = "20150402000000"


def build_whitelist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    before: str | None = None,
) -> DataFrame:
    """Write the articles eligible for recommendations, each with its latest infobox text.

    If ``before`` is set, only earlier revisions are used. A rerun overwrites the whitelist.
    """
    wiki = Inputs(spark, data_dir).wiki()
    table = Outputs(spark, output_dir).whitelist
    table.replace(select_whitelist(wiki.before(before) if before else wiki, rules))
    return table.read()


def whitelist_exclusion_reasons(
    spark: SparkSession, data_dir: str, *, rules: WhitelistRules = DEFAULT_RULES
) -> DataFrame:
    """Report for editors whether each page is whitelisted or which rule excludes it."""
    return explain_whitelist(Inputs(spark, data_dir).wiki(), rules)


def refresh_whitelist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: WhitelistRules = DEFAULT_RULES,
    since: str = LAST_BUILT,
) -> DataFrame:
    """Merge revisions at or after ``since`` into the whitelist and return the per-page diff.

    A baseline built from the earlier revisions is written first, unless it already exists.
    """
    wiki = Inputs(spark, data_dir).wiki()
    whitelist = LiveWhitelist(Outputs(spark, output_dir), wiki, rules)
    is_before_cutoff = F.col("rev_timestamp") < since
    baseline_tag = f"before-{since}"
    if not whitelist.has_absorbed(baseline_tag):
        whitelist.absorb(wiki.revisions.where(is_before_cutoff), baseline_tag)
    whitelist.absorb(wiki.revisions.where(~is_before_cutoff))
    return compare_whitelists(whitelist.read(as_of=baseline_tag), whitelist.read())


def snapshot_wiki_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: Database | None = None,
) -> DataFrame:
    """Copy the five wiki tables unchanged and return their total and orphan row counts.

    The source is the input folder, or ``database`` if one is given. Nothing is written unless
    every table matches its declared schema. The output folder can then serve as an input folder.
    """
    if database is None:
        inputs = Inputs(spark, data_dir)
        inputs.check(*WIKI_TABLES)
        source_dfs = {name: inputs.read(name) for name in WIKI_TABLES}
    else:
        source_dfs = {
            name: read_wiki_table(spark, database, name) for name in WIKI_TABLES
        }

    outputs = Outputs(spark, output_dir)
    for name, df in source_dfs.items():
        outputs.table(name, WIKI_TABLES[name]).replace(df)
    return _count_orphans(Inputs(spark, outputs.folder))


def resolve_whitelist_rules(
    rules: WhitelistRules, outputs: Outputs, reuse: bool
) -> WhitelistRules:
    """Return rules that use the output folder's whitelist if ``reuse`` is set and it exists."""
    if reuse and outputs.whitelist.exists():
        return replace(rules, whitelist_from=outputs.folder)
    return rules


def write_whitelist(
    inputs: Inputs,
    outputs: Outputs,
    rules: WhitelistRules,
    pages: DataFrame | None = None,
    tag: str | None = None,
) -> DataFrame:
    """Write the whitelist, reusing ``pages`` from ``get_whitelisted_pages`` if provided.

    A whitelist read from the same output folder is rewritten only to apply a ``tag``.
    """
    if not rules.whitelist_from:
        pages = select_listed_pages(inputs.wiki(), rules) if pages is None else pages
        outputs.whitelist.replace(with_page_text(inputs, with_whitelist_id(pages)), tag)
    elif tag or rules.whitelist_from != outputs.folder:
        outputs.whitelist.replace(_read_stored_whitelist(inputs, rules), tag)
    return outputs.whitelist.read_existing()


def get_whitelisted_pages(inputs: Inputs, rules: WhitelistRules) -> DataFrame:
    """Return whitelisted ids and titles, computed once, for jobs that do not write the whitelist."""
    if rules.whitelist_from:
        return _read_stored_whitelist(inputs, rules).drop("whitelist_id")
    return materialize(select_listed_pages(inputs.wiki(), rules))


def with_page_text(inputs: Inputs, whitelist: DataFrame) -> DataFrame:
    """Add ``old_text`` to a ``get_whitelisted_pages`` result; a stored whitelist already has it."""
    if "old_text" in whitelist.columns:
        return whitelist
    return attach_texts(whitelist, inputs.read("wiki_text"))


def _read_stored_whitelist(inputs: Inputs, rules: WhitelistRules) -> DataFrame:
    return Outputs(inputs.spark, rules.whitelist_from).whitelist.read_existing()


# Table name -> {foreign key column: (referenced table, referenced column)}.
_FOREIGN_KEYS = {
    "wiki_page": {"page_id": ("wiki_revision", "rev_page")},
    "wiki_revision": {
        "rev_page": ("wiki_page", "page_id"),
        "rev_text_id": ("wiki_text", "old_id"),
    },
    "wiki_text": {"old_id": ("wiki_revision", "rev_text_id")},
    "wiki_category": {"cl_from": ("wiki_page", "page_id")},
    "wiki_link": {"pl_from": ("wiki_page", "page_id")},
}


def _count_orphans(snapshot: Inputs) -> DataFrame:
    summaries = []
    for name, foreign_keys in _FOREIGN_KEYS.items():
        key_counts = snapshot.read(name).groupBy(*foreign_keys).count()
        for column, (ref_table, ref_column) in foreign_keys.items():
            ref_keys = (
                snapshot.read(ref_table).selectExpr(f"{ref_column} {column}").distinct()
            )
            ref_keys = ref_keys.withColumn(f"{column}_known", F.lit(True))
            key_counts = join_summary(key_counts, ref_keys, column, "left")
        is_orphan = " OR ".join(f"{column}_known IS NULL" for column in foreign_keys)
        summaries.append(
            key_counts.selectExpr(
                f"'{name}' table_name",
                "coalesce(sum(count), 0) row_count",
                f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) orphan_rows",
            )
        )
    return reduce(DataFrame.unionByName, summaries)
