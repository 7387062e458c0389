"""A size-bounded Bloom filter, built and probed using only Spark SQL functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, col, expr, get, pmod, shiftright

from quantloom.llm.expressions import long_array

MAX_BITS = 1 << 25


def bit_filter(
    hashes: DataFrame, bits_per_hash: int, max_bits: int = MAX_BITS
) -> Callable[[Column], Column]:
    """Build a Bloom filter from a single-column DataFrame of 64-bit hashes and return its membership predicate.

    There are no false negatives. The false positive rate is about ``1 / bits_per_hash``, and rises once the filter
    reaches ``max_bits``. ``hashes`` is scanned twice.
    """
    n_words = max(1, min(hashes.count() * bits_per_hash, max_bits) // 64)

    def word_index(key: Column) -> Column:
        return pmod(shiftright(key, 6), n_words).cast("int")

    bitmask = expr("bit_or(shiftleft(1L, int(key & 63)))")
    words_by_index = dict(
        hashes.toDF("key").groupBy(word_index(col("key"))).agg(bitmask).collect()
    )
    bit_set = long_array(words_by_index.get(index, 0) for index in range(n_words))
    return (
        lambda key: bit_get(
            get(bit_set, word_index(key)), key.bitwiseAND(63).cast("int")
        )
        == 1
    )
