"""Split byte strings into segments so that identical windows always get the same key.

A window's minimizer is its n-gram with the smallest hash. Adjacent windows usually share a
minimizer, so a run of them can be shuffled as one segment (Roberts et al., "Reducing storage
requirements for biological sequence comparison").
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from seealso.llm.batches import sliding_uint64, mix, concat_ranges, find_run_starts

# Number of windows hashed per block, chosen so the working arrays fit in the CPU cache.
_BLOCK = 2**14


class Segments(NamedTuple):
    """Per-segment string index, start offset in that string, window count and minimizer hash."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    key: np.ndarray


def compute_minimizer_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, ngram_size: int
) -> Segments:
    """Split each string's windows into runs that share the same minimizer occurrence."""
    rows = np.flatnonzero(np.diff(offsets) >= window)
    if not len(rows):
        return Segments(rows, rows, rows, rows)
    blocks = [
        _find_minimizer_runs(data, pos, window, ngram_size)
        for pos in range(0, len(data) - window + 1, _BLOCK)
    ]
    starts, minimizers, keys = map(np.concatenate, zip(*blocks))
    merged_runs = find_run_starts(minimizers)
    starts = np.append(starts[merged_runs], len(data))
    keys = keys[merged_runs]

    # Runs were computed over the concatenated strings, so clip them to string boundaries.
    row_starts = offsets[:-1]
    row_ends = offsets[1:] - window + 1
    first_runs = starts.searchsorted(row_starts[rows], "right") - 1
    run_counts = starts.searchsorted(row_ends[rows]) - first_runs
    row = np.repeat(rows, run_counts)
    run = concat_ranges(first_runs, run_counts)
    start = np.maximum(starts[run], row_starts[row])
    n_windows = np.minimum(starts[run + 1], row_ends[row]) - start
    return Segments(row, start - row_starts[row], n_windows, keys[run].view(np.int64))


def _find_minimizer_runs(
    data: np.ndarray, offset: int, window: int, ngram_size: int
) -> tuple[np.ndarray, ...]:
    """Return the start, minimizer position and minimizer hash of each run in a block of windows."""
    hashes = _hash_ngrams(data[offset : offset + _BLOCK + window - 1], ngram_size)
    # Pack the position into the low bits so that ties resolve to the leftmost n-gram.
    position_mask = np.uint64(2 ** (_BLOCK + window).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    minima = _widen_by_doubling(minima, 1, window - ngram_size + 1, np.minimum)
    starts = find_run_starts(minima)
    positions = (minima[starts] & position_mask).astype(np.int64)
    return offset + starts, offset + positions, hashes[positions]


def _hash_ngrams(block: np.ndarray, ngram_size: int) -> np.ndarray:
    width = min(ngram_size, 8)
    words = sliding_uint64(block)[: len(block) - width + 1] >> np.uint64(64 - 8 * width)
    return _widen_by_doubling(mix(words), width, ngram_size, mix)


def _widen_by_doubling(
    values: np.ndarray, span: int, wanted: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from width ``span`` to ``wanted`` by repeated doubling."""
    while span < wanted:
        step = min(span, wanted - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
