"""Bloom filtering of a large table by another table's keys, without shuffling the large table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 21


def bloom_filter_by_key(
    df: DataFrame,
    keys_df: DataFrame,
    *key_cols: Column | str,
    words: int = BITMAP_WORDS,
) -> DataFrame:
    """Return all rows of `df` whose key is in `keys_df`, plus possible false positives. Matching is null-safe.

    Broadcasts a bitmap of at most `words` 64-bit words. Saturating it only raises the false positive rate.
    """
    word_index = F.pmod(F.xxhash64(*key_cols), F.lit(words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(*key_cols), F.lit(64))
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
