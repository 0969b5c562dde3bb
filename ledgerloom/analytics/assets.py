"""Asset analytics: token supply, contract flows and bridge flows.

Failed transactions still have receipts but no effect, so only receipts from successful transactions are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
)

from ledgerloom.functions.columns import all_not_null, alias_columns, record
from ledgerloom.functions.integers import total, unsigned
from ledgerloom.functions.times import to_utc_date
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
)
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.history import History
from ledgerloom.vocabulary import TRANSFER_RECEIPT_TYPES, ZERO_ID_HEX


def _filter_successful_receipts(receipts: DataFrame, history: History) -> DataFrame:
    return lookup_join(receipts, history.tx_ids("success"), ["tx_id"], "left_semi")


def compute_token_supply(history: History) -> DataFrame:
    """Compute minted and burned amounts, net `supply` and its running peak per token and block with a mint or burn."""
    token_keys = ("contract_id", "sub_id")
    receipts = history.typed(
        "receipts", ("mint", "burn"), "type", *token_keys, "val", "block_height"
    )
    is_mint = col("type") == "mint"
    amount = unsigned("val")
    block_totals = (
        _filter_successful_receipts(
            receipts.filter(all_not_null(*token_keys, "val")), history
        )
        .groupBy(*token_keys, "block_height")
        .agg(
            *alias_columns(
                minted=total(amount, is_mint), burned=total(amount, ~is_mint)
            )
        )
    )

    def accumulate_by_height(
        df: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        bucket = bucket_by_number("block_height")
        return add_running_aggregates(
            checkpoint(df),
            keys=token_keys,
            order=["block_height"],
            bucket=bucket,
            **aggregates,
        )

    with_supply = accumulate_by_height(
        block_totals, supply=RunningAggregate(F.sum, col("minted") - col("burned"))
    )
    return accumulate_by_height(
        with_supply, peak_supply=RunningAggregate(F.max, "supply")
    )


def compute_contract_flows(history: History) -> DataFrame:
    """Sum call and transfer inflows, outflows and payments to addresses per contract and asset."""
    endpoint_cols = ("from_contract_id", "to_contract_id")
    receipts = history.typed(
        "receipts", TRANSFER_RECEIPT_TYPES, "type", *endpoint_cols, "asset_id", "amount"
    )
    endpoints = array(
        *(
            record(contract_id=name, arrives=lit(name == "to_contract_id"))
            for name in endpoint_cols
        )
    )
    flows = (
        _filter_successful_receipts(
            receipts.filter("asset_id IS NOT NULL AND amount != 0"), history
        )
        .select(
            "tx_id",
            "type",
            "asset_id",
            unsigned("amount").alias("amount"),
            inline(endpoints),
        )
        .filter(col("contract_id") != ZERO_ID_HEX)
    )
    inflow = total("amount", col("arrives"))
    outflow = total("amount", ~col("arrives"))
    aggregates = alias_columns(
        inflow=inflow,
        outflow=outflow,
        net_flow=inflow - outflow,
        paid_to_addresses=total(
            "amount", ~col("arrives") & (col("type") == "transfer_out")
        ),
        transaction_count=count_distinct("tx_id"),
    )
    return flows.groupBy("contract_id", "asset_id").agg(*aggregates)


def compute_bridge_flows(history: History) -> DataFrame:
    """Compute daily deposits, withdrawals, unclaimed deposits and the cumulative net amount bridged."""
    claims = (
        history.stored_typed("messages", "consumed")
        .select("nonce", lit(True).alias("claimed"))
        .distinct()
    )
    imported_messages = history.typed(
        "messages", "imported", "nonce", "amount", "block_time"
    )
    deposits = lookup_join(imported_messages, claims, ["nonce"], "left").withColumn(
        "is_deposit", lit(True)
    )
    withdrawals = _filter_successful_receipts(
        history.typed("receipts", "message_out", "amount", "block_time"), history
    )

    is_deposit = isnotnull("is_deposit")
    amount = unsigned("amount")
    aggregates = alias_columns(
        deposit_count=count_if(is_deposit),
        withdrawal_count=count_if(~is_deposit),
        deposited=total(amount, is_deposit),
        withdrawn=total(amount, ~is_deposit),
        unclaimed=total(amount, is_deposit & isnull("claimed")),
    )
    daily = (
        union_all([deposits, withdrawals])
        .groupBy(to_utc_date("block_time").alias("activity_date"))
        .agg(*aggregates)
    )
    # An unpartitioned window is safe here because there is only one row per day.
    net_bridged = F.sum(col("deposited") - col("withdrawn")).over(
        Window.orderBy("activity_date")
    )
    return daily.withColumn("net_bridged", net_bridged)
