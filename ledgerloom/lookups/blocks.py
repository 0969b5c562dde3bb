"""Lookups by block height: the chain tip, the latest blocks and block ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    first,
    lit,
    row_number,
    sort_array,
    struct,
)

from ledgerloom.functions.columns import (
    array_join_or_empty,
    array_size_or_zero,
    alias_columns,
    coalesce_zero,
)
from ledgerloom.functions.times import seconds_between
from ledgerloom.operators.grouping import union_with_label
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.history import TABLES, History

# Number of most recent block heights visible to a role with limited history access.
HISTORY_LIMIT = 600


def tip_height(history: History) -> int | None:
    """Return the maximum stored block height, or None if there are no blocks."""
    return history.stored("blocks").agg(F.max("block_height")).first()[0]


def table_heights(history: History) -> DataFrame:
    """Return each table's height range, row count and block time at its last height, and lag behind `blocks`."""
    aggs = alias_columns(
        first_height=F.min("block_height"),
        last_height=F.max("block_height"),
        last_loaded_at=F.max("created_at"),
    )
    bounds = checkpoint(
        union_with_label(
            {name: history.stored(name).agg(*aggs) for name in TABLES}, "table_name"
        )
    )
    last_heights = dict(bounds.select("table_name", "last_height").collect())
    latest_rows = {
        name: history.rows(name, "block_height", "block_time").filter(
            col("block_height") == lit(height)
        )
        for name, height in last_heights.items()
    }
    grouped = union_with_label(latest_rows, "table_name").groupBy("table_name")
    return bounds.join(
        grouped.agg(
            *alias_columns(last_rows=count("*"), last_block_time=F.max("block_time"))
        ),
        "table_name",
        "left",
    ).select(
        "table_name",
        "first_height",
        "last_height",
        coalesce_zero("last_rows").alias("last_rows"),
        "last_block_time",
        "last_loaded_at",
        (lit(last_heights["blocks"]) - col("last_height")).alias("lag_blocks"),
    )


def get_latest_blocks(history: History, num_heights: int = HISTORY_LIMIT) -> DataFrame:
    """Return the stored blocks in the latest `num_heights` heights, ranked by `recency`, with transaction counts."""
    is_recent = col("block_height") > (tip_height(history) or 0) - num_heights
    tx_counts = (
        history.rows("transactions", "block_height", "status")
        .filter(is_recent)
        .groupBy("block_height")
        .agg(
            *alias_columns(
                transactions=count("*"), failures=count_if(col("status") == "failed")
            )
        )
    )
    # This unpartitioned window runs in a single task, but over at most `num_heights` rows.
    recency_window = Window.orderBy(desc("block_height"))
    blocks = history.rows("blocks", "producer_address", "block_time").filter(is_recent)
    return blocks.join(tx_counts, "block_height", "left").select(
        "block_height",
        row_number().over(recency_window).alias("recency"),
        "producer_address",
        "block_time",
        *alias_columns(
            transaction_count=coalesce_zero("transactions"),
            failed_count=coalesce_zero("failures"),
            age_seconds=seconds_between(
                "block_time", first("block_time").over(recency_window)
            ),
        ),
    )


def blocks_in_range(history: History, start_height: int, end_height: int) -> DataFrame:
    """Return the stored blocks in an inclusive height range, each with its ordered transaction ids and types."""
    in_range = col("block_height").between(start_height, end_height)
    transactions_by_block = (
        history.stored("transactions")
        .filter(in_range)
        .groupBy("block_height")
        .agg(
            sort_array(collect_set(struct("tx_index", "tx_id", "type"))).alias(
                "transactions"
            )
        )
    )
    blocks = history.rows("blocks", "producer_address", "block_time").filter(in_range)
    return blocks.join(transactions_by_block, "block_height", "left").select(
        *blocks.columns,
        *alias_columns(
            transaction_count=array_size_or_zero("transactions").cast("long"),
            tx_ids=array_join_or_empty("transactions.tx_id"),
            tx_types=array_join_or_empty("transactions.type"),
        ),
    )
