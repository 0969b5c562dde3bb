"""Bloom filtering to drop non-matching rows before a shuffle join when the key set is too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, lit, pmod, shiftright, xxhash64

from ledgerloom.functions.integers import bit_mask
from ledgerloom.plans.broadcast import SizedDataFrame, get_broadcast_limit, measure
from ledgerloom.plans.sizes import ceil_div

# These settings give a false positive rate of about 4%.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4

# Broadcast size of one word and its index.
_WORD_BYTES = 24


def build_bloom_filter(
    keys: SizedDataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter function that keeps every row matching `keys` in the `on` columns, plus a few false positives.

    The Bloom filter is a broadcast table of 64-bit words. Keys are hashed, so column types must match on both sides.
    The table is capped at the broadcast limit; beyond that, more keys raise the false positive rate.
    """
    word_count = min(
        ceil_div(keys.row_count, _KEYS_PER_WORD),
        get_broadcast_limit(keys.rows.sparkSession) // _WORD_BYTES,
    )
    if word_count < 1:
        return lambda df: df
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(word_count))
    bit_masks = (bit_mask(shiftright(key_hash, 6 * i)) for i in range(_BITS_PER_KEY))
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    words = measure(
        keys.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(key_mask).alias("_bits")
        )
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return lambda df: df.join(words.join_side(), might_contain, "left_semi")
