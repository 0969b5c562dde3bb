"""Exports that enforce a file size limit using either estimated or measured sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    isnull,
    lit,
    octet_length,
    row_number,
    when,
)

from ledgerloom.functions.columns import (
    alias_columns,
    coalesce_zero,
    map_values_by_lookup,
    record,
)
from ledgerloom.lake.export import build_ranged_tables
from ledgerloom.lake.ranges import RANGE_COLUMNS, RangeGrid, iter_range_groups
from ledgerloom.lake.rows import lake_rows
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import StagedRanges, Lake
from ledgerloom.operators import unnest
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.halving import select_leaf_segments, build_bisection_tree
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_row_numbers,
    add_running_aggregates,
)
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint, checkpoint_with_metrics
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.plans.sizes import MAX_FILE_BYTES, usual_file_bytes
from ledgerloom.sources.heights import HeightRange

# Estimated bytes per row for the fixed-size columns. The variable-length payload column is added separately.
ESTIMATED_ROW_BYTES = {"blocks": 300, "transactions": 200, "receipts": 100}

# Expected number of files per range after bisection, used to decide how many ranges to process at once.
_SPLITS_PER_RANGE = 16


def estimate_block_sizes(blocks: DataFrame) -> DataFrame:
    """Return each table's row count (`TABLE_rows`) and estimated size (`TABLE_bytes`) per `height`."""
    payload_sizes = {
        "blocks": blocks.select("height", lit(0)),
        "transactions": unnest.transactions(blocks, "raw_payload").select(
            "block_height", octet_length("raw_payload")
        ),
        "receipts": unnest.receipts(blocks).select(
            "block_height", octet_length("data")
        ),
    }
    row_sizes = union_all(
        df.toDF("height", "payload").select(
            "height",
            (coalesce_zero("payload") + ESTIMATED_ROW_BYTES[table]).alias(table),
        )
        for table, df in payload_sizes.items()
    )
    return row_sizes.groupBy("height").agg(
        *(count(table).alias(f"{table}_rows") for table in TABLES),
        *(coalesce_zero(F.sum(table)).alias(f"{table}_bytes") for table in TABLES),
    )


def export_by_estimated_size(
    blocks: DataFrame,
    lake: Lake,
    get_size_limit: Callable[[int], int] = usual_file_bytes,
) -> DataFrame:
    """Write each table in splits, bisecting any block range whose estimated size exceeds the limit.

    `get_size_limit` derives a table's limit from its estimated total size. Tables are split independently, and a
    single block is never split. Returns one row per table and split; `oversize` flags blocks that exceed the limit.
    Splits are written and published in groups of bounded size, in ascending height order.
    """
    block_sizes, totals = checkpoint_with_metrics(
        estimate_block_sizes(blocks),
        **{table: coalesce_zero(F.sum(f"{table}_bytes")) for table in TABLES},
        count=count("*"),
    )
    limit = map_values_by_lookup(
        "table_name", {table: get_size_limit(totals[table]) for table in TABLES}
    )
    splits = checkpoint(_compute_splits(block_sizes, totals["count"], limit))
    range_lookup = measure(_assign_heights_to_ranges(block_sizes, splits))

    def export_table(table: str) -> None:
        table_filter = col("table_name") == table
        height_column = TABLES[table].height
        for group in iter_range_groups(
            splits.filter(table_filter)
            .select("first_height", "last_height")
            .toDF(*RANGE_COLUMNS)
        ):
            table_ranges = _filter_to_range_group(
                range_lookup.rows.filter(table_filter), group
            ).select(col("height").alias(height_column), *RANGE_COLUMNS)
            rows_with_ranges = lookup_join(
                lake_rows(_filter_to_range_group(blocks, group))[table],
                range_lookup.narrowed(table_ranges),
                [height_column],
            )
            lake.write_ranges(table, rows_with_ranges, group)

    run_in_parallel(lake.spark, export_table, TABLES)
    return splits


def _filter_to_range_group(df: DataFrame, group: Sequence[HeightRange]) -> DataFrame:
    return df.filter(col("height").between(group[0].first, group[-1].last))


def _compute_splits(
    block_sizes: DataFrame, block_count: int, limit: Column
) -> DataFrame:
    numbered = add_row_numbers(
        block_sizes, "position", order=["height"], bucket=bucket_by_number("height")
    )
    tree = build_bisection_tree(
        numbered,
        block_count,
        first_height=F.min("height"),
        last_height=F.max("height"),
        **{name: F.sum(name) for name in block_sizes.columns if name != "height"},
    )
    table_stats = [
        record(table_name=lit(t), row_count=f"{t}_rows", size_bytes=f"{t}_bytes")
        for t in TABLES
    ]
    by_table = tree.select(
        "node", "length", "first_height", "last_height", inline(array(*table_stats))
    )
    return select_leaf_segments(
        by_table, "size_bytes", limit, keys=["table_name"]
    ).select(
        "table_name",
        "first_height",
        "last_height",
        col("length").alias("block_count"),
        "row_count",
        "size_bytes",
        (col("size_bytes") > limit).alias("oversize"),
    )


def _assign_heights_to_ranges(block_sizes: DataFrame, splits: DataFrame) -> DataFrame:
    """Assign each height to the last split starting at or below it, using a running max to avoid a range join."""
    heights = block_sizes.select(
        "height", explode(lit(list(TABLES))).alias("table_name")
    )
    split_starts = splits.select(
        "table_name",
        "first_height",
        "last_height",
        *alias_columns(height="first_height"),
    )
    forward_filled = add_running_aggregates(
        union_all([heights, split_starts]),
        keys=["table_name"],
        order=["height", isnull("first_height")],
        bucket=bucket_by_number("height"),
        range_start=RunningAggregate(F.max, "first_height"),
        range_end=RunningAggregate(F.max, "last_height"),
    )
    return forward_filled.filter(isnull("first_height")).select(
        "table_name", "height", "range_start", "range_end"
    )


def export_by_file_size(
    blocks: DataFrame, lake: Lake, grid: RangeGrid, limit: int = MAX_FILE_BYTES
) -> None:
    """Write the grid's ranges, then repeatedly bisect any whose compressed size exceeds the limit.

    Compressed size is unpredictable, so it is measured after writing, and only oversized ranges are reread. Ranges are
    processed in bounded groups, each published once all its ranges fit. A single block is never split, even if oversized.
    """
    non_empty_ranges = grid.assign(blocks, "height").select(*RANGE_COLUMNS).distinct()
    for group in iter_range_groups(checkpoint(non_empty_ranges), _SPLITS_PER_RANGE):
        _export_within_size_limit(
            _filter_to_range_group(blocks, group), lake, grid, limit
        )


def _export_within_size_limit(
    blocks: DataFrame, lake: Lake, grid: RangeGrid, limit: int
) -> None:
    with lake.staging() as staging:
        staged_tables = lake.draft_all(build_ranged_tables(blocks, grid), staging)

        def split_oversized_ranges(table: str) -> StagedRanges:
            height_column = TABLES[table].height
            finalized, pending = {}, staged_tables[table]
            block_ranges = grid.assign(
                blocks.select(col("height").alias(height_column)), height_column
            )
            while (
                oversized := measure(
                    lake.draft_sizes(pending).filter(col("size_bytes") > limit)
                )
            ).row_count:
                halves = measure(
                    _bisect_ranges(
                        lookup_join(
                            block_ranges, oversized, RANGE_COLUMNS, "left_semi"
                        ),
                        height_column,
                    )
                )
                ranges_to_split = {
                    height_range: pending.pop(height_range)
                    for height_range in _collect_ranges(halves.rows)
                }
                finalized |= pending
                new_bounds = {
                    "range_start": col("half_start"),
                    "range_end": col("half_end"),
                }
                staged_rows = lake.read_drafts(table, ranges_to_split)
                reassigned_rows = (
                    lookup_join(staged_rows, halves, [height_column, *RANGE_COLUMNS])
                    .withColumns(new_bounds)
                    .select(*staged_rows.columns)
                )
                block_ranges = halves.rows.withColumns(new_bounds)
                pending = lake.covering(
                    table,
                    lake.draft(table, reassigned_rows, staging),
                    _collect_ranges(block_ranges),
                    staging,
                )
            return finalized | pending

        lake.publish(
            dict(
                zip(TABLES, run_in_parallel(lake.spark, split_oversized_ranges, TABLES))
            )
        )


def _bisect_ranges(block_ranges: DataFrame, height_column: str) -> DataFrame:
    """Assign each block in a range of n > 1 blocks to the lower half (the first n // 2 blocks) or the upper half."""
    range_window = Window.partitionBy(*RANGE_COLUMNS)
    numbered = block_ranges.withColumns(
        {
            "blocks": count("*").over(range_window),
            "before": row_number().over(range_window.orderBy(height_column)) - 1,
        }
    )
    split_height = F.min(when(expr("before >= blocks DIV 2"), col(height_column))).over(
        range_window
    )
    is_lower = col(height_column) < split_height
    half_bounds = alias_columns(
        half_start=when(is_lower, col("range_start")).otherwise(split_height),
        half_end=when(is_lower, split_height - 1).otherwise(col("range_end")),
    )
    return numbered.filter("blocks > 1").select(
        height_column, *RANGE_COLUMNS, *half_bounds
    )


def _collect_ranges(df: DataFrame) -> list[HeightRange]:
    return [HeightRange(*row) for row in df.select(*RANGE_COLUMNS).distinct().collect()]
