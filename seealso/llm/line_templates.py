"""Detect recurring lines by mining templates with a fixed-depth parse tree.

The tree follows log parsers (He, Zhu, Zheng and Lyu, "Drain"): a line's token count and leading
tokens select a leaf, and the lines in each leaf are merged into templates whose variable fields are
wildcards. Here variable fields are identified by frequency, so results do not depend on row order.
Because a leading token may itself be variable, each line is also routed to a wildcard branch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.llm.columns import (
    array_sum,
    evaluate_once,
    document_key,
    text_or_empty,
    join_document_results,
)
from seealso.operators.bloom import BloomFilter
from seealso.operators.skew import skew_join_with_counts
from seealso.sources.scratch import materialize, release

WILDCARD = "<*>"
# Numbers, email addresses and URLs are treated as variable at any position.
VARIABLE_CHARACTERS = "0123456789@"
LINK_MARK = "://"

_OTHER_WHITESPACE = r"\t\x0B\f\r"
_LINE_KEY = ("doc", "line_no")


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for assigning lines to leaves and deciding when a template is recurring."""

    leading_tokens: int = 3
    min_documents: int = 5
    min_constant_share: float = 0.7


def find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Return one row per line whose template occurs in at least ``min_documents`` documents.

    The columns are ``doc`` (a ``document_key``), the zero-based ``line_no``, ``template``, the
    template's ``n_documents``, and ``share``, the line's fraction of its document.

    A line's core is the ``min_constant_share`` of its tokens that are most frequent at their
    positions among similar lines. Lines with the same core share a template, with wildcards where
    they differ. A line that matches several templates gets the one found in the most documents.
    Lines containing only numbers or URLs, such as table rows, are compared without masking.
    Lines, leaves, fields and templates are counted by their 64-bit hashes.
    """
    all_lines = _lines(docs)
    candidates = _find_candidate_lines(all_lines, config)
    lines = materialize(BloomFilter(candidates, "line_id").screen(all_lines, "line_id"))
    templates = _extract_templates(lines, candidates, config)
    occurrences = lines.select(*_LINE_KEY, "line_id", "share")
    matched = skew_join_with_counts(occurrences, templates, "line_id", _LINE_KEY).drop(
        "line_id", "count"
    )
    matched = materialize(matched)
    release(candidates, lines, templates)
    return matched


def drop_recurring_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_one_threshold: float | None = 0.5,
) -> DataFrame:
    """Remove lines matching recurring templates from ``text`` and add ``n_dropped_lines``.

    Boilerplate appears alongside original text, whereas copies of a widely duplicated work consist
    entirely of recurring lines. To avoid losing such a work, a template is kept in one document if
    recurring lines make up, on average, at least ``keep_one_threshold`` of the documents containing
    it. It is kept in the first document by ``doc_id`` that meets the threshold. Use 0 to keep one
    copy of every template, or ``None`` to keep none.

    All rows are returned. Blank lines and lines that repeat within only one document are kept.
    Null text becomes empty, and long lines are not truncated. Rows with the same id and text count
    as one document and get the same result. Null ids sort first, and ties on id are broken by text
    hash. Other columns pass through unless an output column has the same name. Empty input
    produces empty output.
    """
    lines_to_drop = find_recurring_lines(docs, config)
    if keep_one_threshold is not None:
        lines_to_drop = _select_lines_to_drop(lines_to_drop, keep_one_threshold)
    drops_by_doc = lines_to_drop.groupBy("doc").agg(
        F.collect_list("line_no").alias("line_nos")
    )
    return join_document_results(
        docs,
        materialize(drops_by_doc),
        lambda result: _remove_lines(result["line_nos"]),
    )


def _select_lines_to_drop(recurring: DataFrame, keep_one_threshold: float) -> DataFrame:
    """Return the ``doc`` and ``line_no`` of recurring lines, excluding the retained copies."""
    occurrence = F.struct("line_no", F.xxhash64("template").alias("digest"))
    doc_stats = materialize(
        recurring.groupBy("doc").agg(
            F.round(F.sum("share"), 9).alias("share"),
            F.collect_list(occurrence).alias("places"),
        )
    )
    doc_templates = doc_stats.select(
        "*", F.explode(F.array_distinct("places.digest")).alias("digest")
    )
    first_copy = F.min(F.when(F.col("share") >= keep_one_threshold, F.col("doc")))
    retained_doc = F.when(F.round(F.avg("share"), 9) >= keep_one_threshold, first_copy)
    retained = doc_templates.groupBy("digest").agg(
        F.count("*").alias("count"), retained_doc.alias("keeper")
    )
    occurrences = doc_stats.select("doc", F.inline("places"))
    return skew_join_with_counts(
        occurrences, materialize(retained), "digest", _LINE_KEY
    ).where("NOT doc <=> keeper")


def _mask_variable_tokens(line: Column) -> Column:
    variable_token = rf"(?<!\S)\S*?(?:[{VARIABLE_CHARACTERS}]|{LINK_MARK})\S*+"
    return F.regexp_replace(line, variable_token, WILDCARD)


def _normalize_whitespace(line: Column) -> Column:
    return F.trim(F.regexp_replace(line, f"[ {_OTHER_WHITESPACE}]+", " "))


def _tokenize_line() -> Column:
    """Tokenize ``line``, masking variable tokens with wildcards unless every token is variable."""
    line = F.trim("line")
    # An anchored match is a single scan; an unanchored search would restart at every character.
    needs_cleanup = ~line.rlike(rf"\A[^{VARIABLE_CHARACTERS}{_OTHER_WHITESPACE}]*\z")
    needs_cleanup |= line.contains(LINK_MARK) | line.contains("  ")
    masked = _mask_variable_tokens(_normalize_whitespace(line))
    has_words = F.trim(F.replace(masked, F.lit(WILDCARD))) != ""
    return F.split(
        F.when(~needs_cleanup, line)
        .when(has_words, masked)
        .otherwise(_normalize_whitespace(line)),
        " ",
    )


def _core_size(n_tokens: Column, config: TemplateTreeConfig) -> Column:
    return F.greatest(
        F.ceil(config.min_constant_share * n_tokens).cast("int"), F.lit(1)
    )


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-empty ``line`` with its ``line_id`` and its ``share`` of the document."""
    texts = docs.select(
        document_key().alias("doc"), "text", F.octet_length("text").alias("size")
    )
    exploded_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = texts.select("doc", "size", exploded_lines).where("line != ''")
    share = (F.octet_length("line") + 1) / (F.col("size") + 1)
    return lines.select(
        *_LINE_KEY, "line", F.xxhash64("line").alias("line_id"), share.alias("share")
    )


def _split_into_token_runs(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Split each line into k + 1 token runs, where k is its maximum number of variable words."""
    n_tokens = F.size("tokens").cast("long")
    tokenized = lines.select("line_id", _tokenize_line().alias("tokens")).withColumns(
        {"n_tokens": n_tokens, "n_runs": n_tokens - _core_size(n_tokens, config) + 1}
    )
    runs = tokenized.withColumn(
        "run_no", F.explode(F.sequence(F.lit(0), F.col("n_runs") - 1))
    )
    start, end = (
        F.expr(f"int((run_no + {offset}) * n_tokens div n_runs)") for offset in (0, 1)
    )
    run_hash = F.xxhash64(
        "n_tokens", "run_no", F.slice("tokens", start + 1, end - start)
    )
    has_tokens = F.col("tokens")[start] != ""
    return runs.where(has_tokens).select("line_id", "run_no", run_hash.alias("run"))


def _find_candidate_lines(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return each ``line_id`` that could match a recurring template, with its row ``count``.

    A template's variable fields always leave at least one run intact, so a line with no frequent
    run has no template. ``branch`` identifies the wildcard path by the line's most frequent run,
    and ``models`` holds the smallest ``line_id`` of each frequent run. Nearly all runs are rare, so
    they are shuffled only once, for counting; a Bloom filter of the frequent runs excludes them
    from the join.
    """
    runs = materialize(_split_into_token_runs(lines, config))
    frequent_runs = materialize(
        runs.groupBy("run").count().where(F.col("count") >= config.min_documents)
    )
    line_runs = (
        BloomFilter(frequent_runs, "run").screen(runs, "run").groupBy(*runs.columns)
    )
    line_runs = materialize(line_runs.agg(F.count("*").alias("n_places")))
    models = materialize(
        line_runs.groupBy("run")
        .agg(F.min("line_id").alias("model"))
        .join(frequent_runs, "run")
    )
    release(runs, frequent_runs)

    most_frequent_run = F.max(F.struct("count", "run_no", "run"))["run"].alias("branch")
    candidates = materialize(
        skew_join_with_counts(line_runs, models, "run", ["line_id"])
        .groupBy("line_id")
        .agg(
            most_frequent_run,
            F.collect_set("model").alias("models"),
            F.max("n_places").alias("count"),
        )
    )
    release(line_runs, models)
    return candidates


def _extract_templates(
    lines: DataFrame, candidates: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return each recurring ``line_id`` with its ``count``, ``template`` and ``n_documents``."""
    unique_lines = _count_rows_and_documents(lines, "line_id", "line").join(
        candidates.drop("count"), "line_id"
    )
    prefix = _mask_variable_tokens(
        F.array_join(F.slice("tokens", 1, config.leading_tokens), " ")
    )
    leaves = F.array(F.xxhash64(F.size("tokens"), prefix), "branch")
    unique_lines = unique_lines.withColumn("tokens", _tokenize_line()).withColumn(
        "leaves", leaves
    )
    unique_lines = materialize(unique_lines.drop("line", "branch"))
    line_cores = _with_cores(unique_lines, config)
    core = F.explode("cores").alias("core")
    doc_cores = skew_join_with_counts(lines, line_cores, "line_id", _LINE_KEY).select(
        "doc", core
    )
    recurring = _count_rows_and_documents(doc_cores, "core").where(
        F.col("n_documents") >= config.min_documents
    )
    recurring = materialize(recurring)

    members = line_cores.select(
        "line_id", F.col("count").alias("n_places"), "tokens", core
    )
    core_templates = _build_core_templates(
        skew_join_with_counts(members, recurring, "core", ["line_id"], "left_semi")
    )
    templates = materialize(recurring.join(core_templates, "core"))
    best_templates = materialize(
        skew_join_with_counts(members, templates, "core", ["line_id"])
        .groupBy("line_id", "n_places")
        .agg(F.max(F.struct("n_documents", "template")).alias("best"))
        .select(
            "line_id",
            F.col("n_places").alias("count"),
            "best.template",
            "best.n_documents",
        )
    )
    release(unique_lines, line_cores, recurring, templates)
    return best_templates


def _with_cores(unique_lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the lines that have ``cores``, one per leaf or similarity group they belong to.

    Within a leaf, the variable values of a common template can outnumber the constants of a rare
    one, so fields are ranked again among lines similar to the same representative line (``model``).
    """
    leaf_lines = unique_lines.withColumn("group", F.explode("leaves"))
    leaves = materialize(_select_groups_to_rank(leaf_lines, config))
    leaf_cores = _rank_fields(leaf_lines, leaves, config)
    line_models = leaf_cores.select("line_id", "models").union(
        unique_lines.select("line_id", "models")
    )
    similar_lines = _group_by_similar_model(unique_lines, line_models, config)
    groups = materialize(
        _select_groups_to_rank(similar_lines, config).join(
            leaves, "members", "left_anti"
        )
    )
    group_cores = _rank_fields(similar_lines, groups, config)
    cores = (
        leaf_cores.union(group_cores)
        .groupBy("line_id")
        .agg(F.collect_set("core").alias("cores"))
    )
    line_cores = materialize(
        unique_lines.select("line_id", "count", "tokens").join(cores, "line_id")
    )
    release(leaves, leaf_cores, similar_lines, groups, group_cores)
    return line_cores


def _select_groups_to_rank(
    grouped_lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return one ``group`` and line ``count`` per set of ``members`` found in enough documents.

    Groups are deduplicated because a ranking depends only on the group's lines, and a template's
    lines often appear together in several groups.
    """
    groups = grouped_lines.groupBy("group").agg(
        F.bit_xor("line_id").alias("members"),
        F.count("*").alias("count"),
        F.sum("n_documents").alias("weight"),
    )
    frequent_groups = groups.where(F.col("weight") >= config.min_documents)
    return frequent_groups.groupBy("members", "count").agg(
        F.min("group").alias("group")
    )


def _rank_fields(
    grouped_lines: DataFrame, groups: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Rank fields by frequency to get each line's ``core`` and candidate ``models`` per group.

    A field is a token at a position, and its model is the line with the smallest ``line_id`` that
    contains it. A template's rarest constant ranks last in the core or later, so only fields from
    that rank onward contribute models.
    """
    selected_lines = skew_join_with_counts(
        grouped_lines.drop("count"), groups, "group", ["line_id"], "left_semi"
    )
    with_lengths = selected_lines.withColumn("n_tokens", F.size("tokens"))
    fields = with_lengths.select("*", F.posexplode("tokens").alias("position", "token"))
    fields = fields.withColumn("mark", F.xxhash64("position", "token"))
    fields = fields.withColumn("field", F.xxhash64("group", "mark"))
    field_counts = fields.groupBy("field").agg(
        F.count("*").alias("count"),
        F.sum("n_documents").alias("weight"),
        F.min("line_id").alias("model"),
    )
    frequent_fields = materialize(
        field_counts.where(F.col("weight") >= config.min_documents)
    )

    line_aggs = [F.min(name).alias(name) for name in ("line_id", "n_tokens")]
    rank_entry = F.struct(-F.col("weight"), "position", "mark", "model")
    core_size = _core_size(F.col("n_tokens"), config)
    core = F.xxhash64("n_tokens", F.sort_array(F.slice("ranked.mark", 1, core_size)))
    models = F.array_distinct(F.slice("ranked.model", core_size, F.col("n_tokens")))
    ranked = materialize(
        skew_join_with_counts(fields, frequent_fields, "field", ["line_id"])
        # Spark sorts rows for collect_list, and only uses radix sort for a single numeric key.
        .groupBy(F.xxhash64("group", "line_id"))
        .agg(*line_aggs, F.sort_array(F.collect_list(rank_entry)).alias("ranked"))
        .where(F.size("ranked") >= core_size)
        .select("line_id", core.alias("core"), models.alias("models"))
    )
    release(frequent_fields)
    return ranked


def _group_by_similar_model(
    unique_lines: DataFrame, line_models: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Assign each line to the ``group`` of each of its ``models`` that matches enough tokens."""
    pairs = line_models.select("line_id", F.explode("models").alias("group")).distinct()
    models = unique_lines.select(
        F.col("line_id").alias("group"), F.col("tokens").alias("model")
    )
    models = materialize(models.join(pairs.groupBy("group").count(), "group"))
    candidates = unique_lines.select("line_id", "n_documents", "tokens").join(
        pairs, "line_id"
    )
    n_equal = array_sum(
        F.zip_with("tokens", "model", lambda a, b: (a == b).cast("int"))
    )
    similar_lines = materialize(
        skew_join_with_counts(candidates, models, "group", ["line_id"])
        .where(n_equal >= _core_size(F.size("tokens"), config))
        .select(*candidates.columns)
    )
    release(models)
    return similar_lines


def _build_core_templates(members: DataFrame) -> DataFrame:
    """Build the ``template`` for each ``core``, with a wildcard wherever its lines differ."""
    tokens = members.select("core", F.posexplode("tokens").alias("position", "token"))
    token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(WILDCARD)
    template_tokens = tokens.groupBy("core", "position").agg(token.alias("token"))
    sorted_tokens = F.sort_array(F.collect_list(F.struct("position", "token")))
    return template_tokens.groupBy("core").agg(
        F.array_join(sorted_tokens["token"], " ").alias("template")
    )


def _count_rows_and_documents(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows (``count``) and distinct documents (``n_documents``) per key."""
    n_documents = F.count_distinct(F.xxhash64("doc")).alias("n_documents")
    return df.groupBy(*keys).agg(F.count("*").alias("count"), n_documents)


def _remove_lines(line_nos: Column) -> Column:
    """Return a struct of ``text`` with the given lines, if any, removed and ``n_dropped_lines``."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = text_or_empty()
    cleaned_text = evaluate_once(F.split(text, "\n"), join_remaining_lines)
    return F.struct(
        F.when(line_nos.isNull(), text).otherwise(cleaned_text).alias("text"),
        F.coalesce(F.array_size(line_nos), F.lit(0))
        .cast("long")
        .alias("n_dropped_lines"),
    )
