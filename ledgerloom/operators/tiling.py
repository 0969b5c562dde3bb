"""Partition a table into evenly sized tiles that each cover a narrow range of several columns.

Rows are split into equal-sized ranges on the first column, each range is split independently on the second, and so on
(Leutenegger et al., "STR: A Simple and Efficient Algorithm for R-Tree Packing", 1997). With k splits per column, rows
with a given value share a tile with other rows in at most two of every k adjacent tiles, regardless of skew or
correlation. A space-filling curve gives no such bound, since a file boundary can fall anywhere on it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lit,
    ntile,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.lineage import checkpoint

# Rows sampled per split to estimate its boundaries, giving a size error of about 3%.
SAMPLES_PER_SPLIT = 1024


def assign_tiles(
    df: DataFrame,
    columns: Sequence[str],
    key_columns: Sequence[str],
    row_count: int,
    tiles: int,
) -> DataFrame:
    """Add a `tile` column in [0, `tiles`). `row_count` is the number of distinct keys; duplicates get the same tile.

    Nulls sort first. A value with too many rows for one range is split on the remaining columns and finally on a hash
    of the key. Boundaries come from a sample selected by that hash, so they are deterministic. The input is not shuffled.
    """

    def in_sample(num_splits: int) -> Column:
        return pmod("_lot", lit(max(row_count, 1))) < SAMPLES_PER_SPLIT * num_splits

    tiled_df = df.withColumns({"_lot": xxhash64(*key_columns), "tile": lit(0)})
    sample_df = checkpoint(
        tiled_df.filter(in_sample(tiles)).select(*columns, "_lot", "tile").distinct()
    )
    split_counts = splits_per_column(tiles, len(columns))
    for level, num_splits in enumerate(split_counts):
        sort_key = struct(*columns[level:], "_lot")
        boundaries = _cuts(
            sample_df.filter(in_sample(math.prod(split_counts[: level + 1]))),
            sort_key,
            num_splits,
        )
        sample_df, tiled_df = (
            _assign_subtiles(frame, boundaries, sort_key, num_splits)
            for frame in (sample_df, tiled_df)
        )
    return tiled_df.select(*df.columns, "tile")


def splits_per_column(tiles: int, num_columns: int) -> list[int]:
    """Return nearly equal split counts, one per column, whose product is close to `tiles`."""
    counts = [1] * num_columns
    while math.prod(counts) // min(counts) * (min(counts) + 1) <= tiles:
        counts[counts.index(min(counts))] += 1
    return counts


def _cuts(sample_df: DataFrame, sort_key: Column, num_splits: int) -> SizedDataFrame:
    """For each current `tile`, return the sorted lower bounds of all but the first of its `num_splits` subtiles."""
    bucketed_df = sample_df.withColumn(
        "_part", ntile(num_splits).over(Window.partitionBy("tile").orderBy(sort_key))
    )
    lower_bounds = (
        bucketed_df.filter("_part > 1")
        .groupBy("tile", "_part")
        .agg(F.min(sort_key).alias("first"))
    )
    boundaries = measure(lower_bounds.select("tile", "first.*"))
    return boundaries.narrowed(
        boundaries.rows.groupBy("tile").agg(
            sort_array(collect_list(sort_key)).alias("_cuts")
        )
    )


def _assign_subtiles(
    df: DataFrame, boundaries: SizedDataFrame, sort_key: Column, num_splits: int
) -> DataFrame:
    """Assign each row to a subtile of its current tile by binary search over the boundaries."""
    df = lookup_join(df, boundaries, ["tile"], "left").withColumn("_part", lit(0))
    subtile = col("_part")
    for bit in reversed(range((num_splits - 1).bit_length())):
        candidate = subtile + (1 << bit)
        df = df.withColumn(
            "_part",
            when(get("_cuts", candidate - 1) <= sort_key, candidate).otherwise(subtile),
        )
    return df.withColumn("tile", col("tile") * num_splits + subtile).drop(
        "_cuts", "_part"
    )
