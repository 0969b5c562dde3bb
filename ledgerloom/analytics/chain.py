"""Daily chain-wide activity and block producer statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_diff, lag, lit, when

from ledgerloom.functions.columns import all_not_null, alias_columns, coalesce_zero
from ledgerloom.functions.integers import total, unsigned
from ledgerloom.functions.times import millis_between, seconds_between, to_utc_date
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.quantiles import exact_percentiles
from ledgerloom.sources.history import History


def activity_date() -> Column:
    """Return the UTC date of `block_time`."""
    return to_utc_date("block_time").alias("activity_date")


def compute_daily_activity(history: History) -> DataFrame:
    """Compute daily totals of blocks, user transactions, fees, gas, and active, new and returning addresses."""
    is_user_tx = col("type") != "mint"
    coin_inputs = history.stored_typed("inputs", "coin").filter(
        all_not_null("owner_id")
    )
    # Each address has at most one row per day here, so high-volume addresses do not skew the window.
    prev_active_date = lag("activity_date").over(
        Window.partitionBy("owner_id").orderBy("activity_date")
    )
    metric_rows = union_all(
        [
            history.rows("blocks", "block_time").select(
                activity_date(), lit(1).alias("block_count")
            ),
            history.rows(
                "transactions", "type", "status", "mint_amount", "block_time"
            ).select(
                activity_date(),
                when(is_user_tx, 1).alias("user_transactions"),
                when(is_user_tx & (col("status") == "failed"), 1).alias(
                    "failed_transactions"
                ),
                when(~is_user_tx, unsigned("mint_amount")).alias("fees"),
            ),
            history.typed("receipts", "script_result", "gas_used", "block_time").select(
                activity_date(), unsigned("gas_used").alias("gas_used")
            ),
            coin_inputs.select("owner_id", activity_date())
            .distinct()
            .select(
                "activity_date",
                lit(1).alias("active_addresses"),
                when(prev_active_date.isNull(), 1).alias("new_addresses"),
                when(date_diff("activity_date", prev_active_date) == 1, 1).alias(
                    "returning_addresses"
                ),
            ),
            # Include days that only have other input or receipt types.
            *(
                history.stored(table).select(activity_date()).distinct()
                for table in ("inputs", "receipts")
            ),
        ]
    )
    aggregates = [
        (
            total(name) if name in ("fees", "gas_used") else coalesce_zero(F.sum(name))
        ).alias(name)
        for name in metric_rows.columns[1:]
    ]
    return metric_rows.groupBy("activity_date").agg(*aggregates)


def compute_producer_stats(history: History) -> DataFrame:
    """Compute block count, mean block interval and propagation delay to the store per producer and day."""
    group_keys = ("producer_address", "activity_date")
    blocks = history.rows("blocks", "producer_address", "block_time", "created_at")
    prev_blocks = blocks.select(
        *alias_columns(block_height=col("block_height") + 1, previous_time="block_time")
    )
    producer_blocks = blocks.filter(all_not_null("producer_address")).select(
        "*", activity_date()
    )
    interval = seconds_between("previous_time", "block_time")
    interval_stats = (
        producer_blocks.join(prev_blocks, "block_height", "left")
        .groupBy(*group_keys)
        .agg(
            *alias_columns(block_count=count("*"), mean_interval_seconds=avg(interval))
        )
    )
    delays = producer_blocks.withColumn(
        "delay", millis_between("block_time", "created_at")
    )
    propagation_stats = exact_percentiles(
        delays,
        group_keys,
        "delay",
        median_propagation_ms=50,
        p95_propagation_ms=95,
        max_propagation_ms=100,
    )
    return interval_stats.join(propagation_stats, list(group_keys))
