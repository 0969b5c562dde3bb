"""Many-to-one joins that tolerate skewed join keys on the many side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from ledgerloom.plans.broadcast import SizedDataFrame


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, allowing Spark to split hot keys across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Grouping by the join key just before the join breaks the
    first condition and grouping by it afterwards breaks the second, silently leaving a hot key in one task.
    Adding a hash of the key to the join keys forces a dedicated shuffle without changing the result.

    A lookup table measured as small is broadcast instead, so `df` is not shuffled.
    """
    if isinstance(lookup, SizedDataFrame):
        if lookup.is_small:
            return df.join(lookup.join_side(), list(keys), how)
        lookup = lookup.join_side()
    key_hash = xxhash64(*keys)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")
