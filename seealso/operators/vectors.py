"""Build sparse term vectors for pages and compute similarity metrics for given page pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seealso.functions.numeric import hash_bucket, round_score
from seealso.operators import given_pairs, skew, tiles
from seealso.operators.bands import BandedVectors, min_band_count
from seealso.operators.ranking import top_per_page, top_per_key, with_unique_ids
from seealso.sources.schemas import PAIR_COLUMNS
from seealso.sources.scratch import materialize

# Approximate size ratio of a vector shuffled as a row to the same vector in packed form.
PACKING_GAIN = 4

_CONTRIBUTION_PLACES = 9
_PRODUCTS = "map_zip_with(vector_x, vector_y, (term, x, y) -> x * y)"


def build_page_vectors(weights: DataFrame, pages: DataFrame | None = None) -> DataFrame:
    """Materialize one row per page with sorted ``terms``, their weights (``values``) and ``norm``.

    Pages in ``pages`` that have no terms get empty arrays. If ``weights`` has a ``doc_freq`` column,
    it is collected into ``doc_freqs``. Sorting gives duplicate pages bit-identical vectors.
    """
    fields = {"term": "terms", "weight": "values", "doc_freq": "doc_freqs"}
    fields = {field: name for field, name in fields.items() if field in weights.columns}
    if pages is not None:
        weights = weights.unionByName(pages.select("page_id"), allowMissingColumns=True)
    entry = F.when(F.col("term").isNotNull(), F.struct(*fields))
    entries = weights.groupBy("page_id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries")
    )
    return materialize(
        entries.selectExpr(
            "page_id",
            *(f"entries.{field} AS {name}" for field, name in fields.items()),
            "sqrt(aggregate(entries.weight, 0D, (total, w) -> total + w * w)) AS norm",
        )
    )


def with_term_ids(vectors: DataFrame) -> DataFrame:
    """Replace terms with compact integer ids and add ``doc_freqs``."""
    entries = vectors.select("page_id", F.inline(F.arrays_zip("terms", "values")))
    vocabulary = materialize(
        with_unique_ids(entries.groupBy("terms").count(), "term", above=0)
    )
    weights = skew.skew_join_with_counts(entries, vocabulary, "terms", ["page_id"])
    weights = weights.selectExpr("page_id", "term", "values weight", "count doc_freq")
    return build_page_vectors(weights, vectors)


def cosine_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the exact ``cosine`` to each distinct pair whose pages are both in ``vectors``."""
    pairs = materialize(pairs)
    if bands := _build_bands_if_cheaper(pairs, vectors):
        return given_pairs.with_cosines(pairs, bands)
    cosine = f"aggregate(map_values({_PRODUCTS}), 0D, (total, part) -> total + coalesce(part, 0))"
    return with_pair_vectors(pairs, vectors).selectExpr(
        *pairs.columns, f"{cosine} cosine"
    )


def round_similarities(pairs: DataFrame) -> DataFrame:
    """Add ``score``, the cosine rounded to two decimals, used to rank and truncate lists."""
    return pairs.withColumn("score", round_score(F.col("cosine"), 2))


def drop_identical_pairs(pairs: DataFrame) -> DataFrame:
    """Drop pairs that score 1.00, since a duplicate article is not a useful recommendation."""
    return pairs.where(F.col("score") < 1)


def top_shared_terms(pairs: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
    """Return the top terms contributing to each pair's cosine, with ``rank`` and ``contribution``."""
    pairs = materialize(pairs)
    if bands := _build_bands_if_cheaper(pairs, vectors):
        term_type = vectors.schema["terms"].dataType.elementType.simpleString()
        return given_pairs.with_top_terms(
            pairs, bands, term_type, count, _CONTRIBUTION_PLACES
        )
    shared_terms = F.transform(
        F.expr(f"filter(map_entries({_PRODUCTS}), entry -> entry.value IS NOT NULL)"),
        lambda entry: F.struct(
            (-round_score(entry["value"], _CONTRIBUTION_PLACES)).alias("order"),
            entry["key"].alias("term"),
            entry["value"].alias("contribution"),
        ),
    )
    top_terms = F.posexplode(F.slice(F.sort_array(shared_terms), 1, count)).alias(
        "place", "entry"
    )
    ranked = with_pair_vectors(pairs, vectors).select(*pairs.columns, top_terms)
    return ranked.selectExpr(
        *pairs.columns, "place + 1 rank", "entry.term", "entry.contribution"
    )


def with_pair_vectors(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add ``vector_x`` and ``vector_y`` (term to L2-normalized weight) to materialized pairs.

    The join is salted to avoid skew. Each page's pairs are hashed into buckets of bounded size and
    its vector is replicated per bucket, so a hot page that appears in a third of all pairs is
    spread over a third of all tasks.
    """
    salted = pairs
    for side in "xy":
        pair_counts = pairs.groupBy(f"page_id_{side}").count()
        salt = hash_bucket(F.ceil(F.col("count") / skew.ROWS_PER_LANE), *PAIR_COLUMNS)
        salted = skew.join_summary(salted, pair_counts, f"page_id_{side}")
        salted = salted.withColumn(f"lane_{side}", salt).drop("count")
    salted = materialize(salted)

    joined = skew.force_repartition(salted, *PAIR_COLUMNS)
    unit_vector = "map_from_arrays(terms, transform(values, weight -> weight / norm))"
    for side in "yx":
        join_keys = [f"page_id_{side}", f"lane_{side}"]
        side_vectors = vectors.selectExpr(
            f"page_id page_id_{side}", f"{unit_vector} vector_{side}"
        )
        joined = joined.join(
            skew.join_summary(
                side_vectors, salted.select(*join_keys).distinct(), join_keys[0]
            ),
            join_keys,
        )
    return joined


def find_duplicate_pages(vectors: DataFrame) -> DataFrame:
    """Group pages with identical vectors.

    Each ``page_id`` gets its group's size as ``copies`` and its group's highest (canonical) id as
    ``original``. Pages without terms are never treated as duplicates.
    """
    digest = "struct(xxhash64(terms, values), if(norm > 0, xxhash64(values, terms), page_id))"
    pages = vectors.selectExpr("page_id", f"{digest} digest")
    groups = pages.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    return materialize(skew.join_summary(pages, groups, "digest").drop("digest"))


def select_canonical_vectors(vectors: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Deduplicate vectors, keeping the canonical page of each ``find_duplicate_pages`` group."""
    return vectors.join(duplicates.where("page_id = original"), "page_id", "left_semi")


def expand_lists_to_duplicates(
    scores: DataFrame, duplicates: DataFrame, length: int
) -> DataFrame:
    """Expand the top-k lists of canonical pages into top-k lists of all pages, with ``rank``.

    A canonical page has the highest id in its duplicate group and so wins ties. Every top-k page
    therefore belongs to the group of a top-k canonical page.
    """
    top_duplicates = top_per_key(duplicates, ["original"], [F.desc("page_id")], length)
    candidates = scores.selectExpr("page_id_x", "page_id_y original", "score").join(
        top_duplicates.selectExpr("original", "page_id page_id_y"), "original"
    )
    top_matches = top_per_page(candidates.drop("original"), length).withColumnRenamed(
        PAIR_COLUMNS[0], "original"
    )
    return skew.join_summary(duplicates, top_matches, "original").selectExpr(
        "page_id page_id_x", "page_id_y", "score", "rank"
    )


def _build_bands_if_cheaper(
    pairs: DataFrame, vectors: DataFrame
) -> BandedVectors | None:
    """Return packed vectors, or None if there are so few pairs that a per-pair join is cheaper."""
    n_pages, load = vectors.agg(F.count("*"), F.sum(tiles.load())).first()
    # Every block is shuffled once per band.
    n_bands = min_band_count(vectors, load or 0)
    if not n_pages or pairs.count() * PACKING_GAIN < n_pages * n_bands:
        return None
    return BandedVectors(
        tiles.to_tile_rows(vectors).withColumn("home", F.col("id")), load, n_bands
    )
