"""Per-transaction and per-address summaries, as shown in a block explorer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    max_by,
    min_by,
    when,
)

from ledgerloom.functions.columns import alias_columns, coalesce_zero
from ledgerloom.functions.integers import total, unsigned
from ledgerloom.operators.grouping import union_with_label
from ledgerloom.sources.history import PLACES, History
from ledgerloom.vocabulary import BASE_ASSET_HEX, COIN_OUTPUT_TYPES

# Columns that contain an address, by table.
ADDRESS_COLUMNS = {
    "inputs": ("owner_id", "sender_address", "recipient_address"),
    "outputs": ("to_address",),
    "receipts": ("to_address", "sender_address", "recipient_address"),
    "messages": ("sender", "recipient"),
}


def payer() -> Column:
    """Return an aggregate for the owner or recipient of the first transaction input that has either."""
    address = coalesce("owner_id", "recipient_address")
    return min_by(address, when(address.isNotNull(), col("input_index")))


def first_called_contract() -> Column:
    """Return an aggregate for the target contract of a transaction's first call receipt."""
    return min_by("to_contract_id", when(col("type") == "call", col("receipt_index")))


def script_result_field(column: str) -> Column:
    """Return an aggregate for `column` of a transaction's last script result receipt."""
    return max_by(column, when(col("type") == "script_result", col("receipt_index")))


def transaction_summaries(history: History) -> DataFrame:
    """Summarize each transaction with its child row counts, payer, result and base asset totals."""
    row_type = col("type")
    amount = unsigned("amount")
    is_base_asset = col("asset_id") == BASE_ASSET_HEX
    inputs = history.rows(
        "inputs", "type", "owner_id", "recipient_address", "amount", "asset_id"
    ).groupBy("tx_id")
    outputs = history.rows("outputs", "type", "amount", "asset_id").groupBy("tx_id")
    receipts = history.rows(
        "receipts", "type", "to_contract_id", "result", "gas_used"
    ).groupBy("tx_id")
    child_summaries = (
        inputs.agg(
            count("*").alias("input_rows"),
            payer().alias("payer"),
            total(
                amount, (row_type == "message") | (row_type == "coin") & is_base_asset
            ).alias("base_in"),
        ),
        outputs.agg(
            count("*").alias("output_rows"),
            total(amount, row_type.isin(*COIN_OUTPUT_TYPES) & is_base_asset).alias(
                "base_out"
            ),
        ),
        receipts.agg(
            count("*").alias("receipt_rows"),
            first_called_contract().alias("first_contract"),
            *(script_result_field(name).alias(name) for name in ("result", "gas_used")),
        ),
    )
    summaries = history.rows("transactions", "block_height", "type", "status")
    for child_summary in child_summaries:
        summaries = summaries.join(child_summary, "tx_id", "left")
    count_cols = ("input_rows", "output_rows", "receipt_rows")
    sum_cols = ("base_in", "base_out")
    return summaries.withColumns(
        {name: coalesce_zero(name) for name in count_cols + sum_cols}
    ).select(
        "tx_id",
        "block_height",
        "type",
        "status",
        *count_cols,
        "payer",
        "first_contract",
        "result",
        "gas_used",
        *sum_cols,
    )


def summarize_addresses(history: History) -> DataFrame:
    """Summarize each address with its row count per table, transaction count and block height range."""

    def explode_addresses(table: str) -> DataFrame:
        addresses = explode(array(*ADDRESS_COLUMNS[table])).alias("address")
        tx_cols = () if table == "messages" else ("tx_id",)
        row_index = col(PLACES[table][-1]).alias("own_index")
        return history.stored(table).select(
            *tx_cols, "block_height", row_index, addresses
        )

    # A single `distinct` removes both duplicate rows and repeated addresses within a row.
    address_refs = union_with_label(
        {table: explode_addresses(table) for table in ADDRESS_COLUMNS}, "source"
    )
    address_refs = address_refs.dropna(subset="address").distinct()
    return address_refs.groupBy("address").agg(
        *(
            count_if(col("source") == table).alias(f"{table[:-1]}_rows")
            for table in ADDRESS_COLUMNS
        ),
        *alias_columns(
            transaction_count=count_distinct("tx_id"),
            first_height=F.min("block_height"),
            last_height=F.max("block_height"),
        ),
    )
