"""Running sums, minima and maxima over ordered data too large for one task.

A standard window sends all rows of a key, or of the whole table, to one task. This module splits the sort range
into buckets. Each bucket is aggregated to one row, those rows are accumulated into a starting offset per bucket,
and each bucket is then processed independently from its offset.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    col,
    desc,
    lit,
    shiftright,
    spark_partition_id,
)

from ledgerloom.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    coalesce_zero,
)
from ledgerloom.operators.grouping import union_all
from ledgerloom.plans.lineage import checkpoint_with_metrics

BUCKET_BITS = 14


@dataclass(frozen=True)
class RunningAggregate:
    """A running `combine` (`F.sum`, `F.min` or `F.max`) of `value`, including the current row if `inclusive`."""

    combine: Callable[[ColumnOrName], Column]
    value: ColumnOrName
    inclusive: bool = True


def bucket_by_number(column: ColumnOrName) -> Column:
    """Bucket a unique integer sort key into ranges of up to 2^14 rows. 2^18 buckets cover all block heights."""
    return shiftright(column, BUCKET_BITS)


def add_running_aggregates(
    rows: DataFrame,
    *,
    keys: Sequence[str] = (),
    order: Sequence[ColumnOrName],
    bucket: Column | None,
    bucket_count: int | None = None,
    descending: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a running aggregate column for each of `aggregates`, partitioned by `keys` and sorted by `order`.

    `bucket` must be non-decreasing in `order`. Passing None uses a standard window, so do that only when each
    key is known to have few rows. Bucketing reads the input twice, so checkpoint expensive inputs first.
    If buckets are numbered from 0, pass `bucket_count` to give each bucket its own partition.
    """
    direction = desc if descending else asc
    sort_cols = [direction(column) for column in order]
    input_cols = {name: f"_term_{name}" for name in aggregates}
    prepared = rows.withColumns(
        {input_cols[name]: as_column(agg.value) for name, agg in aggregates.items()}
    )

    def apply_window(df: DataFrame, window: WindowSpec) -> DataFrame:
        frames = {
            name: window.rowsBetween(
                Window.unboundedPreceding, 0 if agg.inclusive else -1
            )
            for name, agg in aggregates.items()
        }
        columns = {
            name: agg.combine(input_cols[name]).over(frames[name])
            for name, agg in aggregates.items()
        }
        return df.withColumns(columns).drop(*input_cols.values())

    if bucket is None:
        return apply_window(prepared, Window.partitionBy(*keys).orderBy(*sort_cols))

    bucketed = prepared.withColumns({"_bucket": bucket, "_real": lit(True)})
    agg_exprs = {
        input_cols[name]: agg.combine(input_cols[name])
        for name, agg in aggregates.items()
    }
    with_offsets = union_all(
        [bucketed, _bucket_offsets(bucketed, keys, direction("_bucket"), agg_exprs)]
    )
    if bucket_count is not None:
        with_offsets = with_offsets.repartitionById(bucket_count, "_bucket")
    offset_first_window = Window.partitionBy(*keys, "_bucket").orderBy(
        asc_nulls_first("_real"), *sort_cols
    )
    return (
        apply_window(with_offsets, offset_first_window)
        .filter("_real")
        .drop("_real", "_bucket")
    )


def _bucket_offsets(
    bucketed: DataFrame,
    keys: Sequence[str],
    order: Column,
    agg_exprs: dict[str, Column],
) -> DataFrame:
    """Return one offset row per key and bucket, aggregating all preceding buckets."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = bucketed.groupBy(*keys, "_bucket").agg(*alias_columns(**agg_exprs))
    return per_bucket.withColumns(
        {name: expr.over(preceding_window) for name, expr in agg_exprs.items()}
    )


def add_global_running_aggregates(
    rows: DataFrame, *, order: Sequence[str], **aggregates: RunningAggregate
) -> DataFrame:
    """Apply `add_running_aggregates` to the whole table when the sort key has no natural bounded-size buckets.

    Range partitions serve as the buckets, so they are balanced regardless of the value distribution. Their
    boundaries are sampled, so a checkpoint fixes them before anything depends on them.
    """
    partitioned = rows.repartitionByRange(*order).withColumn(
        "_slice", spark_partition_id()
    )
    checkpointed, metrics = checkpoint_with_metrics(
        partitioned, last=coalesce_zero(F.max("_slice"))
    )
    accumulated = add_running_aggregates(
        checkpointed,
        order=order,
        bucket=col("_slice"),
        bucket_count=metrics["last"] + 1,
        **aggregates,
    )
    return accumulated.drop("_slice")


def add_row_numbers(
    rows: DataFrame, output_col: str, *, order: Sequence[ColumnOrName], bucket: Column
) -> DataFrame:
    """Add a global zero-based row number, ordered by `order`."""
    numbered = add_running_aggregates(
        rows,
        order=order,
        bucket=bucket,
        **{output_col: RunningAggregate(F.sum, lit(1), inclusive=False)},
    )
    return numbered.withColumn(output_col, coalesce_zero(output_col))
