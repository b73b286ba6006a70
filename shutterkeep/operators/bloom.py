"""A split-block Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

A value hashes to one block of eight 64-bit words and sets one bit in each of them. See Putze,
Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shutterkeep.functions.columns import is_true
from shutterkeep.operators.keyed import get_max_value

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
# Gives a false positive rate of about 0.7%, at a sixth of the size of the raw 64-bit ids.
BITS_PER_VALUE = 11


def build_bloom_filter(
    df: DataFrame, column: str, bits_per_value: int = BITS_PER_VALUE
) -> DataFrame:
    """Build a Bloom filter over a bigint column, with one row per non-empty ``block``.

    The ``blocks`` column holds the total number of blocks.
    """
    distinct_count = df.agg(F.approx_count_distinct(column)).first()[0]
    num_blocks = max(
        1, math.ceil(distinct_count * bits_per_value / (64 * len(_WORD_COLUMNS)))
    )
    return (
        df.groupBy(_block_index(column, num_blocks).alias("block"))
        .agg(*(F.bit_or(_bit_mask(column, word)).alias(word) for word in _WORD_COLUMNS))
        .withColumn("blocks", F.lit(num_blocks).cast("bigint"))
    )


def with_bloom_test(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, which is false if the value is definitely not in the set.

    The values in ``column`` are expected to be distinct.
    """
    num_blocks = get_max_value(bloom_filter, "blocks", default=1)
    all_bits_set = reduce(
        and_,
        (
            F.col(word).bitwiseAND(_bit_mask(column, word)) != 0
            for word in _WORD_COLUMNS
        ),
    )
    return (
        df.withColumn("block", _block_index(column, num_blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, is_true(all_bits_set).alias(output_col))
    )


def _block_index(column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_blocks))


def _bit_mask(column: str, word: str) -> Column:
    bit_offset = F.xxhash64(column, F.lit(word)).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
