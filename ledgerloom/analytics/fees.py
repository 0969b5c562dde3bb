"""Compute transaction fees and reconcile them against the amount collected by each block's mint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, expr, isnull, when

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.integers import AMOUNT_TYPE, total, unsigned
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.relational.by_transaction import TransactionStore
from ledgerloom.vocabulary import BASE_ASSET_HEX, ZERO_ID_HEX


def compute_transaction_fees(store: TransactionStore) -> DataFrame:
    """Compute each transaction's `fee` in the base asset as `paid_in - paid_out - forwarded`.

    `paid_in` sums message and coin inputs; a coin's missing amount or asset is filled from the output it spends.
    `paid_out` sums coin and change outputs. `forwarded` sums what a script sends over the bridge or out of its own
    call frame, and only counts if the script succeeded. The bucketed tables are aggregated and joined without a
    shuffle. Only incomplete coins are shuffled, from their outputs' buckets to their transactions' buckets.
    """
    amount = unsigned("amount")
    row_type = col("type")
    is_base_asset = col("asset_id") == BASE_ASSET_HEX
    incomplete_coins = store.spends().filter(
        (row_type == "coin") & (isnull("amount") | isnull("asset_id"))
    )
    filled_coins = incomplete_coins.withColumns(
        {name: coalesce(name, f"output.{name}") for name in ("amount", "asset_id")}
    )
    is_forwarded = (row_type == "message_out") | (
        is_base_asset & (col("from_contract_id") == ZERO_ID_HEX)
    )
    is_success = (row_type == "script_result") & (col("result") == "success")
    fee_components = {
        "stated_in": (
            store.read("inputs").filter(
                (row_type == "message") | ((row_type == "coin") & is_base_asset)
            ),
            total(amount),
        ),
        "completed_in": (
            store.aligned(filled_coins.filter(is_base_asset)),
            total(amount),
        ),
        "paid_out": (
            store.read("outputs").filter(
                row_type.isin("coin", "change") & is_base_asset
            ),
            total(amount),
        ),
        "forwarded": (
            store.read("receipts").filter(is_forwarded | is_success),
            when(bool_or(is_success), total(amount, is_forwarded)),
        ),
    }
    joined = store.read("transactions").select(
        "tx_id", "block_height", "type", "mint_amount"
    )
    for name, (df, aggregate) in fee_components.items():
        tx_totals = df.groupBy("tx_id").agg(aggregate.alias(name))
        joined = joined.join(tx_totals, "tx_id", "left").withColumn(
            name, coalesce_zero(name).cast(AMOUNT_TYPE)
        )
    with_paid_in = joined.withColumn("paid_in", expr("stated_in + completed_in")).drop(
        "stated_in", "completed_in"
    )
    return with_paid_in.withColumn("fee", expr("paid_in - paid_out - forwarded"))


def reconcile_fees(store: TransactionStore) -> DataFrame:
    """Return the non-mint rows of `compute_transaction_fees` with their block's `block_difference`.

    The difference is the block's fees minus its mint amounts: 0 if they reconcile, null if the block has no mint.
    """
    fees = checkpoint(compute_transaction_fees(store))
    is_mint = col("type") == "mint"
    difference = when(
        bool_or(is_mint),
        total("fee", ~is_mint) - total(unsigned("mint_amount"), is_mint),
    )
    block_differences = fees.groupBy("block_height").agg(
        difference.alias("block_difference")
    )
    return lookup_join(
        fees.filter(~is_mint), block_differences, ["block_height"]
    ).select(
        "tx_id",
        "block_height",
        "paid_in",
        "paid_out",
        "forwarded",
        "fee",
        "block_difference",
    )
