"""Coin (UTXO) analytics: lifetimes, top holders and balances over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from ledgerloom.functions.binary import utxo_id
from ledgerloom.functions.columns import all_not_null, alias_columns, record
from ledgerloom.functions.integers import total, unsigned
from ledgerloom.functions.times import seconds_between, to_utc_date
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.history import PLACES, History
from ledgerloom.vocabulary import COIN_OUTPUT_TYPES

_BALANCE_KEYS = ("address", "asset_id")


def select_coin_outputs(outputs: DataFrame) -> DataFrame:
    """Select outputs that create a coin, with their `utxo_id` and unsigned `amount`. Duplicates are kept."""
    return outputs.filter(col("type").isin(*COIN_OUTPUT_TYPES)).select(
        utxo_id("tx_id", "output_index").alias("utxo_id"),
        "to_address",
        "asset_id",
        *alias_columns(
            amount=unsigned("amount"),
            created_height="block_height",
            created_time="block_time",
        ),
    )


def _coins(history: History) -> DataFrame:
    """Return deduplicated coins, already partitioned by `utxo_id`, the join key for spends."""
    return select_coin_outputs(history.stored("outputs")).dropDuplicates(["utxo_id"])


def _get_owned_coins(history: History) -> DataFrame:
    """Like `_coins`, but only return coins with a non-null `address`, asset and amount."""
    outputs = history.stored("outputs").filter(
        all_not_null("to_address", "asset_id", "amount")
    )
    return (
        select_coin_outputs(outputs)
        .dropDuplicates(["utxo_id"])
        .withColumnRenamed("to_address", "address")
    )


def compute_coin_lifetimes(history: History) -> DataFrame:
    """Return each coin with its first spending input, if any, and its age when spent in blocks and seconds."""
    first_spends = (
        history.stored_typed("inputs", "coin")
        .groupBy("utxo_id")
        .agg(F.min(struct(*PLACES["inputs"], "tx_id", "block_time")).alias("spend"))
    )
    columns = alias_columns(
        status=when(isnull("spend"), "unspent").otherwise("spent"),
        spent_tx_id="spend.tx_id",
        spent_height="spend.block_height",
        age_blocks=col("spend.block_height") - col("created_height"),
        age_seconds=seconds_between("created_time", "spend.block_time"),
    )
    return (
        _coins(history)
        .join(first_spends, "utxo_id", "left")
        .select("*", *columns)
        .drop("spend", "created_time")
    )


def compute_balances(history: History) -> DataFrame:
    """Sum unspent coins into an exact `balance` per address and asset, keeping only positive balances."""
    spent_ids = history.stored_typed("inputs", "coin").select("utxo_id").distinct()
    aggregates = alias_columns(
        balance=F.sum("amount"),
        coin_count=count("*"),
        largest_coin=F.max("amount"),
        oldest_height=F.min("created_height"),
    )
    unspent_coins = _get_owned_coins(history).join(spent_ids, "utxo_id", "left_anti")
    return unspent_coins.groupBy(*_BALANCE_KEYS).agg(*aggregates).filter("balance > 0")


def get_top_holders(history: History, top_n: int = 10) -> DataFrame:
    """Return the `top_n` largest holders of each asset, with their share of total holdings."""
    holders = checkpoint(compute_balances(history).select(*_BALANCE_KEYS, "balance"))
    totals = holders.groupBy("asset_id").agg(
        *alias_columns(holder_count=count("*"), total_held=F.sum("balance"))
    )
    # Spark applies the row_number limit before the shuffle, so no task processes all holders of an asset.
    rank_window = Window.partitionBy("asset_id").orderBy(desc("balance"), "address")
    ranked = holders.withColumn("holder_rank", row_number().over(rank_window)).filter(
        col("holder_rank") <= top_n
    )
    ranked = ranked.withColumn(
        "held_so_far",
        F.sum("balance").over(Window.partitionBy("asset_id").orderBy("holder_rank")),
    )
    total_held = col("total_held").cast("double")
    shares = alias_columns(
        share=col("balance") / total_held,
        cumulative_share=col("held_so_far") / total_held,
    )
    return ranked.join(totals, "asset_id").select(
        "asset_id",
        "holder_rank",
        "address",
        "balance",
        "holder_count",
        "total_held",
        *shares,
    )


def compute_daily_balances(history: History) -> DataFrame:
    """Compute the amounts received and spent and the closing balance per address, asset and day with activity."""
    spends = (
        history.stored_typed("inputs", "coin")
        .groupBy("utxo_id")
        .agg(F.min("block_time").alias("spent_time"))
    )
    coin_events = array(
        record(activity_date=to_utc_date("created_time"), is_spend=lit(False)),
        record(activity_date=to_utc_date("spent_time"), is_spend=lit(True)),
    )
    daily = (
        _get_owned_coins(history)
        .join(spends, "utxo_id", "left")
        .select(*_BALANCE_KEYS, "amount", inline(coin_events))
        .dropna(subset="activity_date")
        .groupBy(*_BALANCE_KEYS, "activity_date")
        .agg(
            *alias_columns(
                received=total("amount", ~col("is_spend")),
                spent=total("amount", col("is_spend")),
            )
        )
    )
    # Each address has at most one row per asset and day here, so high-volume addresses do not skew the window.
    running_window = Window.partitionBy(*_BALANCE_KEYS).orderBy("activity_date")
    return daily.withColumn(
        "closing_balance", F.sum(col("received") - col("spent")).over(running_window)
    )
