"""Unions, deduplication and per-key row selection that reduce rows before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import first, lit, max_by, min_by, row_number, struct

from ledgerloom.functions.columns import ColumnOrName


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each one's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs_by_name.items()
    )


def sorted_distinct(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate rows and sort each partition by `order`. Input partitioned by a column is not shuffled.

    The same sort makes duplicates adjacent, whereas `distinct` would need two additional hash tables.
    """
    dedup_window = Window.partitionBy(*dict.fromkeys([*order, *df.columns])).orderBy(
        lit(0)
    )
    deduplicated = (
        df.withColumn("_copy", row_number().over(dedup_window))
        .filter("_copy = 1")
        .drop("_copy")
    )
    return deduplicated.sortWithinPartitions(*order)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one of each key's identical rows, partitioned by key. Much faster than `dropDuplicates` on wide rows."""
    return _select_row_per_key(df, keys, first)


def min_row_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order`. Unlike a ranking window, this never sends all of a key's rows to one task."""
    return _select_row_per_key(df, keys, lambda row: min_by(row, struct(*order)))


def max_row_by(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key by `order`. See `min_row_by`."""
    return _select_row_per_key(df, keys, lambda row: max_by(row, struct(*order)))


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(agg_func(value_struct).alias("_row"))
        .select(*keys, "_row.*")
    )
