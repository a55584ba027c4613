"""Bloom filter that separates out rows with no matching join key, without shuffling them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.scratch import materialize

_KEYS_PER_WORD = 4
_FEWEST_WORDS, _MOST_WORDS = 1 << 10, 1 << 20


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that might match ``keys`` and rows that definitely do not. Matching is null-safe.

    The filter is sized from the approximate ``key_count``, within fixed bounds. Each key sets three bits of a 64-bit
    word, and the words are broadcast. False positives are possible, but rows with the same key stay together.
    """
    num_words = min(max(key_count // _KEYS_PER_WORD, _FEWEST_WORDS), _MOST_WORDS)
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in keys.columns)
    )
    word_index = F.pmod(key_hash, F.lit(num_words)).alias("_word")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(_bit_mask, bit_positions)
    )

    bloom_df = materialize(
        keys.groupBy(word_index).agg(F.bit_or(key_mask).alias("_bits"))
    )
    joined_df = df.select("*", word_index).join(F.broadcast(bloom_df), "_word", "left")
    might_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined_df.filter(might_match).select(df.columns), joined_df.filter(
        ~might_match
    ).select(df.columns)


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)
