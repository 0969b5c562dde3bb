"""Split a sequence into segments by recursively bisecting any segment that exceeds a weight limit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    when,
)

from ledgerloom.functions.columns import alias_columns, record


def build_bisection_tree(
    items: DataFrame, count: int, **aggregates: Column
) -> DataFrame:
    """Aggregate every segment in the bisection tree of `count` items with a zero-based `position`.

    A segment of n items splits into its first n // 2 and the rest, so the shape of the tree depends only on
    `count`. Each item's ancestors can therefore be computed locally, and one aggregation replaces a job per level.
    Each segment has a `length` and a `node` ID: 1 for the root, 2k and 2k + 1 for the children of k.
    """

    def descend(segment: Column, _level: Column) -> Column:
        node = segment["node"]
        length = segment["length"]
        offset = segment["offset"]
        half = shiftright(length, 1)
        left = record(node=node * 2, length=half, offset=offset)
        right = record(node=node * 2 + 1, length=length - half, offset=offset - half)
        return when(length == 1, segment).when(offset < half, left).otherwise(right)

    root = record(
        node=lit(1).cast("long"), length=lit(count).cast("long"), offset="position"
    )
    levels = sequence(lit(0), lit(count.bit_length()))
    leaves = items.withColumn("leaf", aggregate(levels, root, descend)["node"])
    ancestors = leaves.withColumn("up", explode(levels)).withColumn(
        "node", expr("shiftright(leaf, up)")
    )
    return (
        ancestors.filter("node > 0")
        .groupBy("node")
        .agg(*alias_columns(length=F.count("*"), **aggregates))
    )


def select_leaf_segments(
    tree: DataFrame, weight_col: str, max_weight: Column, keys: Sequence[str] = ()
) -> DataFrame:
    """Return segments that fit `max_weight` or hold a single item, and whose parent, if any, exceeds the limit."""
    sibling_window = Window.partitionBy(*keys, shiftright("node", 1))
    is_reachable = (col("node") == 1) | (
        F.sum(weight_col).over(sibling_window) > max_weight
    )
    is_leaf = (col("length") == 1) | (col(weight_col) <= max_weight)
    return (
        tree.withColumn("_final", is_reachable & is_leaf)
        .filter("_final")
        .drop("_final", "node")
    )
