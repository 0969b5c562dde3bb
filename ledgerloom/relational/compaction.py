"""Compact the receipts into evenly sized files, deduplicated and sorted in canonical order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct

from ledgerloom.functions.columns import alias_columns, coalesce_zero
from ledgerloom.functions.cursors import cursor
from ledgerloom.operators.grouping import deduplicate_by_key
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
    add_global_running_aggregates,
)
from ledgerloom.plans.lineage import checkpoint, checkpoint_with_metrics
from ledgerloom.plans.sizes import usual_file_bytes
from ledgerloom.sources.history import PLACES, TABLES, History

# Estimated size of a receipt in bytes, excluding its `data`.
ROW_OVERHEAD_BYTES = 200

_POSITION_COLUMNS = PLACES["receipts"]
_SORT_COLUMNS = (*_POSITION_COLUMNS, "tx_id")


def _estimate_receipt_bytes() -> Column:
    return ROW_OVERHEAD_BYTES + coalesce_zero(length("data"))


def compact_receipts(
    history: History,
    folder: str,
    target_size_fn: Callable[[int], int] = usual_file_bytes,
) -> DataFrame:
    """Write the deduplicated receipts to a new `folder`, partitioned by `file_number`, and return the written rows.

    `target_size_fn` maps the total size to a target file size. A new file starts whenever the cumulative estimated
    size crosses a multiple of that target. The running sum uses only the key columns; full rows are joined afterwards.
    """
    table = TABLES["receipts"]
    receipts_df = history.stored("receipts")
    row_sizes_df = table.once(
        receipts_df.withColumn("weight", _estimate_receipt_bytes()),
        *_POSITION_COLUMNS,
        "weight",
    )
    checkpointed_df, metrics = checkpoint_with_metrics(
        row_sizes_df, total=coalesce_zero(F.sum("weight"))
    )
    target_bytes = max(1, target_size_fn(metrics["total"]))
    offsets_df = add_global_running_aggregates(
        checkpointed_df,
        order=_SORT_COLUMNS,
        before=RunningAggregate(F.sum, "weight", inclusive=False),
    )
    file_numbers_df = offsets_df.selectExpr(
        *table.key, f"coalesce(before, 0) div {target_bytes} AS file_number"
    )

    joined_df = deduplicate_by_key(receipts_df, table.key).join(
        file_numbers_df, list(table.key)
    )
    # Files are evenly sized, so assigning them round-robin balances tasks better than hash partitioning.
    num_partitions = int(
        receipts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = joined_df.repartitionById(
        num_partitions, col("file_number").cast("int")
    )
    sorted_df = repartitioned_df.sortWithinPartitions("file_number", *_SORT_COLUMNS)
    sorted_df.write.partitionBy("file_number").parquet(folder)
    return receipts_df.sparkSession.read.schema(sorted_df.schema).parquet(folder)


def describe_files(compacted_receipts: DataFrame) -> DataFrame:
    """Return one row per `file_number` with its global row offset, row count, estimated size and cursor range."""
    position = struct(*_POSITION_COLUMNS)
    file_stats_df = compacted_receipts.groupBy("file_number").agg(
        *alias_columns(
            row_count=count("*"),
            size_bytes=F.sum(_estimate_receipt_bytes()),
            first=F.min(position),
            last=F.max(position),
        )
    )
    offsets_df = add_running_aggregates(
        checkpoint(file_stats_df),
        order=["file_number"],
        bucket=bucket_by_number("file_number"),
        first_row=RunningAggregate(F.sum, "row_count", inclusive=False),
    )
    cursors = {
        f"{bound}_cursor": cursor(*(f"{bound}.{name}" for name in _POSITION_COLUMNS))
        for bound in ("first", "last")
    }
    return offsets_df.select(
        "file_number",
        coalesce_zero("first_row").alias("first_row"),
        "row_count",
        "size_bytes",
        *alias_columns(**cursors),
    )
