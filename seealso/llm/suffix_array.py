"""Suffix array construction by bucket-pointer refinement, for one shard of short byte strings.

Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction".
"""

from __future__ import annotations

import numpy as np

from seealso.llm.batches import sliding_uint64, concat_ranges, find_run_starts

# Seven bytes plus a length byte fit in one 64-bit sort key.
_QGRAM_SIZE = 7
# Buckets are refined in batches so that each batch can use the pointers updated by earlier ones.
_NUM_BATCHES = 16


def build_suffix_array(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return all positions sorted by suffix, where each suffix stops at the end of its string.

    Suffixes are first bucketed by their leading q-gram, and each holds a pointer to its bucket's
    first slot. A bucket is refined by sorting on the pointers one q-gram ahead, then two, and so
    on. Pointers are updated immediately, so later buckets benefit from earlier refinements. Equal
    suffixes are ordered by position.
    """
    size = len(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    qgram_lengths = np.minimum(ends - np.arange(size), _QGRAM_SIZE).astype(np.uint64)
    unused_bits = 64 - 8 * qgram_lengths
    qgrams = sliding_uint64(data) >> unused_bits << unused_bits | qgram_lengths

    order = np.argsort(qgrams)
    bucket_starts = find_run_starts(qgrams[order])
    bucket_sizes = np.diff(bucket_starts, append=size)
    pointers = np.empty(size, np.int64)
    pointers[order] = np.repeat(bucket_starts, bucket_sizes)

    for batch in np.array_split(np.flatnonzero(bucket_sizes > 1), _NUM_BATCHES):
        slots = concat_ranges(bucket_starts[batch], bucket_sizes[batch])
        offset = _QGRAM_SIZE
        while len(slots):
            slots = _refine_buckets(order, pointers, ends, slots, offset)
            offset += _QGRAM_SIZE
    return order


def _refine_buckets(
    order: np.ndarray,
    pointers: np.ndarray,
    ends: np.ndarray,
    slots: np.ndarray,
    offset: int,
) -> np.ndarray:
    """Split the buckets in ``slots`` in place, and return the slots that still share a bucket."""
    size, suffixes = len(order), order[slots]
    shifted = suffixes + offset
    keys = np.where(
        shifted < ends[suffixes], size + pointers.take(shifted, mode="clip"), suffixes
    )
    keys += pointers[suffixes] * (2 * size)
    sort_idx = np.argsort(keys)
    order[slots] = suffixes = suffixes[sort_idx]
    bucket_starts = find_run_starts(keys[sort_idx])
    bucket_sizes = np.diff(bucket_starts, append=len(slots))
    pointers[suffixes] = np.repeat(slots[bucket_starts], bucket_sizes)
    return slots[np.repeat(bucket_sizes > 1, bucket_sizes)]


def group_equal_windows(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return full-length window positions sorted by content, and the start of each equal run."""
    order = build_suffix_array(data, offsets)
    has_full_window = (
        np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data)) >= window
    )
    starts = order[has_full_window[order]]

    width = min(window, 8)
    words = sliding_uint64(data) >> np.uint64(64 - 8 * width)
    duplicates = np.arange(1, len(starts))
    for offset in (window - width, *range(0, window - width, width)):
        is_equal = (
            words[starts[duplicates] + offset] == words[starts[duplicates - 1] + offset]
        )
        duplicates = duplicates[is_equal]
    return starts, np.delete(np.arange(len(starts)), duplicates)
