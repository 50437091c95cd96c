"""Compressed serialization of sparse vector blocks, and cosine similarity between two blocks.

A weight is mostly determined by its term and a small count, so a block has few distinct entries.
Dictionary encoding them losslessly reduces each entry to about two bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seealso.operators import tiles

# A term shared by more than this fraction of all pairs is cheaper to multiply densely.
DENSE_TERM_SHARE = 1 / 400

_ROWS_PER_PRODUCT = 256
_POSTINGS_PER_CHUNK = 32
# Partial products per batch, sized so that they and their cell indices fit in the CPU cache.
_PARTS_PER_STEP = 32_768


def pack(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize flat arrays of arbitrary lengths into one compressed Arrow IPC stream."""
    columns = {
        name: pa.ListArray.from_arrays([0, len(arr)], arr)
        for name, arr in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack(packed: pa.BinaryScalar, *names: str) -> dict[str, pa.Array]:
    """Deserialize the arrays in ``names`` (default: all) without decompressing the others."""
    schema = pa.ipc.open_stream(packed.as_buffer()).schema
    fields = sorted(map(schema.get_field_index, names))
    options = pa.ipc.IpcReadOptions(use_threads=False, included_fields=fields)
    batch = pa.ipc.open_stream(packed.as_buffer(), options=options).read_next_batch()
    return {name: batch[name].flatten() for name in batch.schema.names}


def dictionary_encode_sorted(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the indices and the dictionary in ascending order."""
    encoded = values.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.argsort(order).astype(np.int32)
    return ranks[encoded.indices.to_numpy()], encoded.dictionary.take(order)


def pack_vectors(vectors: pa.Table) -> bytes:
    """Serialize rows of ``id``, sorted ``terms``, ``values`` and ``norm`` for ``VectorBlock``."""
    vectors = vectors.sort_by("id").combine_chunks().to_batches()[0]
    term_codes, vocabulary = dictionary_encode_sorted(vectors["terms"].flatten())
    weight_codes, weights = dictionary_encode_sorted(vectors["values"].flatten())
    entry_codes, distinct_entries = dictionary_encode_sorted(
        pa.array(term_codes.astype(np.int64) << 32 | weight_codes)
    )
    distinct_entries = distinct_entries.to_numpy()
    return pack(
        ids=vectors["id"],
        norms=vectors["norm"],
        sizes=vectors["terms"].value_lengths(),
        vocabulary=vocabulary,
        weights=weights,
        term_steps=np.diff(distinct_entries >> 32, prepend=0).astype(np.int8),
        weight_numbers=distinct_entries.astype(np.int32),
        entry_steps=np.diff(entry_codes, prepend=np.int32(0)),
    )


class VectorBlock:
    """Sparse vectors sorted by ``ids``, in COO form: ``rows``, ``terms``, normalized ``weights``.

    Each term is an index into the block's sorted ``vocabulary``.
    """

    def __init__(self, packed: pa.BinaryScalar) -> None:
        arrays = unpack(packed)
        self.vocabulary = arrays.pop("vocabulary")
        arrays = {name: arr.to_numpy() for name, arr in arrays.items()}
        self.ids = arrays["ids"]
        self.sizes = arrays["sizes"]
        self.starts = np.append(0, np.cumsum(self.sizes))
        self.rows = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)
        entry_codes = np.cumsum(arrays["entry_steps"], dtype=np.int32)
        self.terms = np.cumsum(arrays["term_steps"], dtype=np.int32)[entry_codes]
        self.weights = arrays["weights"][arrays["weight_numbers"]].astype(float)[
            entry_codes
        ]
        self.weights /= arrays["norms"][self.rows]
        self.is_signed = bool((arrays["weights"] < 0).any())

    @cached_property
    def errors(self) -> np.ndarray:
        """Per-row upper bound on the rounding error of a single-precision cosine."""
        return (self.sizes + 4) * float(np.finfo(np.float32).eps)


class _Postings:
    """Inverted index of a block's terms with nonzero ``doc_freqs``, stored in chunks of ``size``.

    Looking up and copying a whole chunk is much cheaper than doing so for each entry. Each
    term's last chunk is padded with zero weights.
    """

    def __init__(self, block: VectorBlock, doc_freqs: np.ndarray, size: int) -> None:
        self._counts = -(-doc_freqs // size)
        self._firsts = np.cumsum(self._counts) - self._counts
        entries = np.flatnonzero((doc_freqs > 0)[block.terms])
        entries = (
            np.sort(block.terms[entries].astype(np.int64) << 32 | entries) & 0xFFFFFFFF
        )
        positions = tiles.runs(self._firsts * size, doc_freqs)
        shape = (self._counts.sum(), size)
        self._columns = np.zeros(shape, np.intp)
        self._weights = np.zeros(shape, np.float32)
        self._columns.ravel()[positions] = block.rows[entries]
        self._weights.ravel()[positions] = block.weights[entries]

    def add_products(
        self,
        cosines: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Multiply each entry by its term's postings and accumulate into ``cosines`` in place."""
        chunk_counts = self._counts[terms]
        chunks = tiles.runs(self._firsts[terms], chunk_counts)
        row_offsets = np.repeat(rows.astype(np.intp) * cosines.shape[1], chunk_counts)[
            :, None
        ]
        factors = np.repeat(weights.astype(np.float32), chunk_counts)[:, None]
        batch_size = _PARTS_PER_STEP // self._columns.shape[1]
        for start in range(0, len(chunks), batch_size):
            batch = slice(start, start + batch_size)
            cells = self._columns.take(chunks[batch], axis=0)
            cells += row_offsets[batch]
            products = self._weights.take(chunks[batch], axis=0)
            products *= factors[batch]
            np.add.at(cosines.ravel(), cells.ravel(), products.ravel())


class BlockProduct:
    """Cosine similarity matrix between the ``left`` (rows) and ``right`` (columns) blocks."""

    def __init__(self, left: VectorBlock, right: VectorBlock) -> None:
        self.left, self.right = left, right
        # Reserve one extra index for all terms missing from the right block's vocabulary.
        self._term_count = len(right.vocabulary) + 1
        right_indices = pc.index_in(left.vocabulary, right.vocabulary)
        self._translated = right_indices.fill_null(self._term_count - 1).to_numpy()

    def rough_strips(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield all cosines in single precision, in row slices from last to first.

        The few common terms use a dense matrix product; the many rare ones use an inverted index.
        """
        left, right = self.left, self.right
        num_rows = len(left.ids)
        num_columns = len(right.ids)
        query_terms = self._translated[left.terms]
        doc_freqs = np.bincount(right.terms, minlength=self._term_count)
        pairs_per_term = (
            np.bincount(query_terms, minlength=self._term_count) * doc_freqs
        )
        is_dense = pairs_per_term > DENSE_TERM_SHARE * num_rows * num_columns
        dense_index = np.cumsum(is_dense, dtype=np.int32) - 1
        dense_right = np.zeros((is_dense.sum(), num_columns), np.float32)
        mask = is_dense[right.terms]
        dense_right[dense_index[right.terms[mask]], right.rows[mask]] = right.weights[
            mask
        ]

        doc_freqs[is_dense | (pairs_per_term == 0)] = 0
        is_long = 2 * doc_freqs >= _POSTINGS_PER_CHUNK
        long_postings = _Postings(right, doc_freqs * is_long, _POSTINGS_PER_CHUNK)
        short_postings = _Postings(right, doc_freqs * ~is_long, 1)

        for start in reversed(range(0, num_rows, _ROWS_PER_PRODUCT)):
            stop = min(start + _ROWS_PER_PRODUCT, num_rows)
            idx = np.arange(left.starts[start], left.starts[stop])
            idx = idx[is_dense[query_terms[idx]]]
            dense_left = np.zeros((stop - start, len(dense_right)), np.float32)
            dense_left[left.rows[idx] - start, dense_index[query_terms[idx]]] = (
                left.weights[idx]
            )
            cosines = dense_left @ dense_right
            for strip in reversed([*tiles.iter_row_slices(stop - start, num_columns)]):
                idx = slice(
                    left.starts[start + strip.start], left.starts[start + strip.stop]
                )
                entries = left.rows[idx] - start, query_terms[idx], left.weights[idx]
                long_postings.add_products(cosines, *entries)
                short_postings.add_products(cosines, *entries)
                yield slice(start + strip.start, start + strip.stop), cosines[strip]

    def errors(
        self, rows: np.ndarray, columns: np.ndarray, approx_cosines: np.ndarray
    ) -> np.ndarray:
        """Return tighter per-cell error bounds, scaled by the cosine if no weight is negative."""
        errors = np.minimum(self.left.errors[rows], self.right.errors[columns])
        return (
            errors
            if self.left.is_signed or self.right.is_signed
            else errors * approx_cosines
        )

    def cosines(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute the cosines of the given cells in double precision, summing in term order."""
        totals = np.zeros(len(rows))
        for cells, _, products in self.shared_terms(rows, columns):
            np.add.at(totals, cells, products)
        return totals

    def shared_terms(
        self, rows: np.ndarray, columns: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (cell index, left term index, weight product) for all shared terms."""
        left, sizes = self.left, self.left.sizes[rows]
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(sizes) // tiles.STRIP_CELLS)) + 1
        )
        for batch in np.split(np.arange(len(rows)), split_points):
            entries = tiles.runs(left.starts[rows[batch]], sizes[batch])
            cells = np.repeat(batch, sizes[batch])
            terms = left.terms[entries]
            lookup_keys = columns[cells] * self._term_count + self._translated[terms]
            positions = self._right_keys.searchsorted(lookup_keys)
            matches = np.flatnonzero(self._right_keys[positions] == lookup_keys)
            products = (
                left.weights[entries[matches]] * self.right.weights[positions[matches]]
            )
            yield cells[matches], terms[matches], products

    @cached_property
    def _right_keys(self) -> np.ndarray:
        """Sorted (row, term) key of each right entry, plus a sentinel to keep lookups in bounds."""
        keys = np.append(self.right.rows, np.int64(len(self.right.ids)))
        keys *= self._term_count
        keys[:-1] += self.right.terms
        return keys
