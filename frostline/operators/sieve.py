"""Semi and anti joins that shuffle only the rows which may have a match.

The join keys are added to a Bloom filter, which Spark builds as a table and broadcasts. A row that
the filter rejects definitely has no match and is never shuffled. The remaining rows are joined on
their actual keys, so the result is exact.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.operators.joins import (
    get_broadcast_threshold,
    can_broadcast,
    join_lookup,
)
from frostline.sources.scratch import materialize

# The filter is stored in pages of 64 words of 64 bits. A key sets three bits of one word.
_WORDS_PER_PAGE = 64
_BYTES_PER_PAGE = 600
# At 16 bits per key, the false positive rate is about 1%.
_KEYS_PER_PAGE = 256


@dataclass(frozen=True)
class Sieve:
    """Splits a large table by whether its rows match one of the ``keys``.

    The Bloom filter never exceeds ``spark.sql.autoBroadcastJoinThreshold``. Too many keys for that
    size raise the false positive rate, and with broadcasts disabled no rows are pre-filtered.
    """

    keys: DataFrame
    are_few: bool
    pages: DataFrame | None = None
    page_count: int = 0

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build a filter from ``keys``, which is read several times and should be materialized."""
        is_broadcastable = can_broadcast(keys)
        max_pages = get_broadcast_threshold(keys.sparkSession) // _BYTES_PER_PAGE
        if is_broadcastable or max_pages < 1:
            return cls(keys, is_broadcastable)
        page_count = min(keys.count() // _KEYS_PER_PAGE + 1, max_pages)
        page_index, word_index, bitmask = _bloom_filter_position(keys, page_count)
        words = keys.groupBy(page_index.alias("_page"), word_index.alias("word")).agg(
            F.bit_or(bitmask).alias("bits")
        )
        sparse_words = F.map_from_entries(
            F.collect_list(F.struct("word", "bits"))
        ).alias("filled")
        dense_words = F.transform(
            F.sequence(F.lit(0), F.lit(_WORDS_PER_PAGE - 1)),
            lambda index: F.coalesce(F.try_element_at("filled", index), F.lit(0)),
        )
        pages = (
            words.groupBy("_page")
            .agg(sparse_words)
            .select("_page", dense_words.alias("_words"))
        )
        return cls(keys, is_broadcastable, materialize(pages, "sieve"), page_count)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that match a key, using a semi join on the key columns' names."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return unmatched rows, including those with null keys. ``df`` may be read twice."""
        unmatched = self._join(df, "left_anti")
        if self.pages is None:
            return unmatched
        return self._sift(df, "left_anti").unionByName(unmatched)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self.are_few:
            return df.join(F.broadcast(self.keys), self.keys.columns, how)
        if self.pages is not None:
            df = self._sift(df, "left_semi")
        return join_lookup(df, self.keys, self.keys.columns, how)

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        page_index, word_index, bitmask = _bloom_filter_position(
            self.keys, self.page_count
        )
        might_contain = (page_index == F.col("_page")) & (
            F.col("_words")[word_index].bitwiseAND(bitmask) == bitmask
        )
        return df.join(F.broadcast(self.pages), might_contain, how)


def _bloom_filter_position(
    keys: DataFrame, page_count: int
) -> tuple[Column, Column, Column]:
    """Return a key's page index, its word index within that page, and its bitmask."""
    # Equal keys hash to the same value only if they have the same data type.
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in keys.schema)
    )
    word_index, *bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(4)
    )
    first_bit, second_bit, third_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    page_index = F.shiftrightunsigned(key_hash, 24) % page_count
    return page_index, word_index, first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
