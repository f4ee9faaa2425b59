"""A Bloom filter stored as a table, so that both building and probing it are distributed.

Each value sets a few bits within one 64-bit word, which makes a lookup a join on the word index.
At 32 bits per value the false positive rate is about 1 in 3,000.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, lit, pmod, xxhash64

from meterlink.functions.text import quoted

BITS_PER_VALUE = 32
_NUM_HASHES = 8


def build_bloom_filter(
    df: DataFrame, column: str, bits_per_value: int = BITS_PER_VALUE
) -> DataFrame:
    """Build a column's Bloom filter: ``word`` and ``bits`` per non-zero word, plus the word count."""
    num_words = df.count() * bits_per_value // 64 + 1
    return (
        df.groupBy(_word_index(column, num_words).alias("word"))
        .agg(bit_or(_bit_mask(column)).alias("bits"))
        .withColumn("words", lit(num_words).cast("bigint"))
    )


def might_contain(
    bloom_filter: DataFrame, df: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Add a boolean ``output_column`` that is false only for values never added to the filter."""
    (num_words,) = bloom_filter.select("words").first() or (1,)
    mask = _bit_mask(column)
    return (
        df.join(bloom_filter, _word_index(column, num_words) == col("word"), "left")
        .withColumn(output_column, col("bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop(*bloom_filter.columns)
    )


def _word_index(column: str, num_words: int) -> Column:
    return pmod(xxhash64(column), lit(num_words))


def _bit_mask(column: str) -> Column:
    """Build a mask whose bit positions come from successive six-bit slices of a second hash."""
    positions = (
        f"shiftright(xxhash64({quoted(column)}, 1), {6 * i}) & 63"
        for i in range(_NUM_HASHES)
    )
    return expr(" | ".join(f"shiftleft(1L, int({position}))" for position in positions))
