"""Data skipping for id lookups on tables sorted by id, using range predicate pushdown."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 128
# Smaller gaps between ids are not worth an extra range predicate.
MIN_GAP = 1_024

_MAX_CELLS = 16_384

_IdRange = tuple[int, int]


def prefilter_by_id_ranges(
    stored: DataFrame, wanted: DataFrame, column: str
) -> DataFrame:
    """Return a superset of the ``stored`` rows whose integer ``column`` appears in ``wanted``.

    The ids are covered by at most ``MAX_RANGES`` ranges, split at the widest gaps. The bounds are
    literals, so the scan can skip Parquet row groups and pages using min/max statistics. One old
    id among many new ones therefore reads one extra page rather than everything written since.
    """
    ranges = _compute_covering_ranges(wanted.dropna(subset=[column]), column)
    return stored.where(_build_range_predicate(column, ranges) if ranges else "false")


def _compute_covering_ranges(wanted: DataFrame, column: str) -> list[_IdRange]:
    bounds = F.min(column), F.max(column)
    min_id, max_id = wanted.agg(*bounds).first()
    if min_id is None:
        return []
    if max_id - min_id < MIN_GAP:
        return [(min_id, max_id)]

    bin_id = F.expr(f"{column} div {max((max_id - min_id) // _MAX_CELLS, MIN_GAP)}")
    bins = sorted(row[1:] for row in wanted.groupBy(bin_id).agg(*bounds).collect())
    gaps = sorted((bins[i][0] - bins[i - 1][1], i) for i in range(1, len(bins)))
    split_points = sorted(
        i for gap, i in gaps[::-1][: MAX_RANGES - 1] if gap >= MIN_GAP
    )
    return [
        (bins[start][0], bins[end - 1][1])
        for start, end in pairwise([0, *split_points, len(bins)])
    ]


def _build_range_predicate(column: str, ranges: list[_IdRange]) -> str:
    """Build the predicate as a balanced OR tree, since the planner and reader recurse over it."""
    if mid := len(ranges) // 2:
        return f"({_build_range_predicate(column, ranges[:mid])} OR {_build_range_predicate(column, ranges[mid:])})"
    ((low, high),) = ranges
    return f"{column} >= {low} AND {column} <= {high}"
