"""Approximate aggregations using bounded-size sketches that can be merged across tasks and days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    split,
    unix_date,
    xxhash64,
)

from ledgerloom.analytics.chain import activity_date
from ledgerloom.functions.columns import all_not_null, alias_columns
from ledgerloom.lookups.summaries import first_called_contract, script_result_field
from ledgerloom.operators.grouping import union_all
from ledgerloom.sources.history import History
from ledgerloom.vocabulary import LOG_RECEIPT_TYPES

# 2^14 registers: at most 16 kB per day and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Frequent-items sketch counters per requested item. Keeps the count error below 4% of the requested share.
COUNTERS_PER_ITEM = 100

_DAYS_PER_WEEK = 7
_NUM_MERGE_GROUPS = 256


def build_daily_address_sketches(history: History) -> DataFrame:
    """Build a daily HyperLogLog `sketch` of spending and receiving addresses. Duplicates do not affect it."""
    addresses_df = union_all(
        # Hash the address because the sketch ignores empty strings.
        history.stored(table)
        .filter(all_not_null(column))
        .select(activity_date(), xxhash64(column).alias("address"))
        for table, column in (("inputs", "owner_id"), ("outputs", "to_address"))
    )
    return addresses_df.groupBy("activity_date").agg(
        hll_sketch_agg("address", HLL_LG_CONFIG_K).alias("sketch")
    )


def active_addresses(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct address counts from daily sketches."""
    date_window = Window.orderBy(unix_date("activity_date"))
    merged_sketch = hll_union_agg("sketch")
    estimates = alias_columns(
        daily_addresses=hll_sketch_estimate("sketch"),
        weekly_addresses=hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(1 - _DAYS_PER_WEEK, 0))
        ),
        total_addresses=hll_sketch_estimate(merged_sketch.over(date_window)),
    )
    return sketches_df.select("activity_date", *estimates)


def estimate_gas_quantiles(history: History) -> DataFrame:
    """Return the transaction count, maximum gas and approximate gas percentiles per first-called contract."""
    tx_gas_df = (
        history.stored_typed("receipts", ("call", "script_result"))
        .groupBy("tx_id")
        .agg(
            *alias_columns(
                contract_id=first_called_contract(), gas=script_result_field("gas_used")
            )
        )
        .filter("contract_id IS NOT NULL AND gas >= 0")
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "gas", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return tx_gas_df.groupBy("contract_id").agg(
        *alias_columns(transaction_count=count("*"), max_gas=F.max("gas")),
        *(
            quantiles[i].alias(f"p{percentile}_gas")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_frequent_events(history: History, min_share: float = 0.01) -> DataFrame:
    """Return contract events that make up at least `min_share` of all logs. May include events just below it."""
    logs_df = history.typed("receipts", LOG_RECEIPT_TYPES, "contract_id", "rb").filter(
        all_not_null("contract_id", "rb")
    )
    # Lower the threshold by more than the sketch's error bound to avoid false negatives.
    threshold = 0.9 * min_share
    top_events_df = _approx_top_k(
        logs_df, concat_ws(":", "rb", "contract_id"), int(1 / threshold) + 1
    )
    key_parts = split("item", ":", 2)
    columns = alias_columns(
        contract_id=key_parts[1],
        event_id=key_parts[0].cast("long"),
        estimated_count="count",
        total_logs="total",
    )
    return top_events_df.filter(col("count") >= threshold * col("total")).select(
        *columns
    )


def _approx_top_k(df: DataFrame, item: Column, k: int) -> DataFrame:
    """Return the `k` most frequent values of `item` with their estimated `count` and the exact row `total`.

    Each task builds one sketch. Sketches are merged in two stages so that no single task reads them all.
    """
    max_items_tracked = lit(COUNTERS_PER_ITEM * k)
    sketches_df = (
        df.withColumn("group", spark_partition_id() % _NUM_MERGE_GROUPS)
        .groupBy("group")
        .agg(
            *alias_columns(
                sketch=call_function(
                    "approx_top_k_accumulate", item, max_items_tracked
                ),
                rows=count("*"),
            )
        )
    )
    # Spark cannot combine zero sketches; a constant grouping key makes it skip empty partitions.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        *alias_columns(
            sketch=call_function("approx_top_k_combine", "sketch", max_items_tracked),
            total=F.sum("rows"),
        )
    )
    return merged_df.select(
        inline(call_function("approx_top_k_estimate", "sketch", lit(k))), "total"
    )
