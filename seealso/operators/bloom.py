"""Bloom filter for dropping rows with no matching join key before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seealso.sources.scratch import materialize

MAX_FILTER_BYTES = 256 * 2**20
BITS_PER_KEY = 16

_WORDS_PER_ROW_BITS = 6
# The low 32 bits of a key's hash fit this many 6-bit positions within a word.
_MAX_PROBES = 5


class BloomFilter:
    """A blocked Bloom filter of at most ``MAX_FILTER_BYTES``.

    Each key sets several bits of one 64-bit word (Putze, Sanders and Singler, "Cache-, hash- and
    space-efficient Bloom filters"). The words are aggregated into a table and probed with a
    broadcast join. Exceeding the capacity raises the false positive rate, which costs time but
    never drops a matching row.
    """

    def __init__(self, keys: DataFrame, column: str) -> None:
        n_keys = max(keys.count(), 1)
        self._type = keys.schema[column].dataType
        target_log2_words = math.ceil(math.log2(n_keys * BITS_PER_KEY / 64))
        max_log2_words = math.floor(math.log2(MAX_FILTER_BYTES / 8))
        self._n_words = 2 ** max(min(target_log2_words, max_log2_words), 0)
        self._probes = min(
            max(round(0.4 * 64 * self._n_words / n_keys), 1), _MAX_PROBES
        )

        digest = F.xxhash64(column)
        key_masks = keys.select(
            self._word(digest).alias("word"), self._mask(digest).alias("bits")
        )
        zero_words = keys.sparkSession.range(self._n_words).selectExpr("id", "0L")
        words = (
            key_masks.union(zero_words)
            .groupBy("word")
            .agg(F.bit_or("bits").alias("bits"))
        )
        grouped = words.groupBy(
            F.shiftright("word", _WORDS_PER_ROW_BITS).alias("bloom_row")
        )
        sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
        self._table = materialize(grouped.agg(sorted_words.alias("bloom_words")))

    @property
    def n_bytes(self) -> int:
        return 8 * self._n_words

    def screen(self, rows: DataFrame, column: str) -> DataFrame:
        """Keep rows whose ``column`` matches a key, plus false positives, without a shuffle."""
        hashed = rows.withColumn(
            "bloom_hash", F.xxhash64(F.col(column).try_cast(self._type))
        )
        word = self._word(F.col("bloom_hash"))
        mask = self._mask(F.col("bloom_hash"))
        bits = F.get(
            "bloom_words", word.bitwiseAND(2**_WORDS_PER_ROW_BITS - 1).cast("int")
        )
        row_matches = F.shiftright(word, _WORDS_PER_ROW_BITS) == F.col("bloom_row")
        filtered = hashed.join(
            F.broadcast(self._table), row_matches & (bits.bitwiseAND(mask) == mask)
        )
        return filtered.drop("bloom_hash", *self._table.columns)

    def _word(self, digest: Column) -> Column:
        return F.shiftrightunsigned(digest, 32).bitwiseAND(self._n_words - 1)

    def _mask(self, digest: Column) -> Column:
        mask = F.lit(0).cast("long")
        for probe in range(self._probes):
            position = (
                F.shiftrightunsigned(digest, 6 * probe).bitwiseAND(63).cast("int")
            )
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), position)
            )
        return mask
