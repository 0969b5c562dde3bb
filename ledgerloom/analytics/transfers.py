"""Unified transfers table: coin payments, contract transfers, bridge deposits and withdrawals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, min_by, when

from ledgerloom.functions.columns import (
    ColumnOrName,
    alias_columns,
    map_values_by_lookup,
)
from ledgerloom.functions.integers import unsigned
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.history import TABLES, History
from ledgerloom.vocabulary import BASE_ASSET_HEX, TRANSFER_RECEIPT_TYPES, ZERO_ID_HEX


def extract_transfers(history: History) -> DataFrame:
    """Return all settled transfers with a positive amount, identified by `kind` and `source_key`.

    Coin outputs and receipts from a script's own frame do not record a payer, so the payer is inferred as
    the owner of the transaction's first input in the same asset.
    """
    is_withdrawal = col("type") == "message_out"
    is_from_script = ~is_withdrawal & (col("from_contract_id") == ZERO_ID_HEX)
    recipient_by_type = {
        "transfer_out": col("to_address"),
        "message_out": col("recipient_address"),
    }
    payments_df = _select_movements(
        history,
        "outputs",
        ("coin",),
        to_party="to_address",
        asset_id="asset_id",
        by_payer=lit(True),
    )
    receipts_df = _select_movements(
        history,
        "receipts",
        (*TRANSFER_RECEIPT_TYPES, "message_out"),
        from_party=when(is_withdrawal, col("sender_address")).otherwise(
            col("from_contract_id")
        ),
        to_party=map_values_by_lookup("type", recipient_by_type).otherwise(
            col("to_contract_id")
        ),
        asset_id=_resolve_asset_id(is_withdrawal),
        by_payer=is_from_script,
    )
    deposits_df = _select_movements(
        history,
        "messages",
        ("imported",),
        from_party="sender",
        to_party="recipient",
        asset_id=lit(BASE_ASSET_HEX),
    )

    settled_df = union_all(
        [
            payments_df,
            lookup_join(receipts_df, history.tx_ids("success"), ["tx_id"], "left_semi"),
        ]
    )
    sender = when(col("by_payer"), col("payer")).otherwise(col("from_party"))
    attributed_df = lookup_join(
        settled_df, _get_payers(history), ["tx_id", "asset_id"], "left"
    ).withColumn("from_party", sender)
    return union_all([deposits_df, attributed_df]).select(
        "kind",
        "source_key",
        "block_height",
        "block_time",
        "from_party",
        "to_party",
        "asset_id",
        "amount",
    )


def _resolve_asset_id(is_message: Column) -> Column:
    return when(is_message, BASE_ASSET_HEX).otherwise(col("asset_id"))


def _select_movements(
    history: History, table: str, types: tuple[str, ...], **extra_columns: ColumnOrName
) -> DataFrame:
    key_columns = TABLES[table].key
    columns = alias_columns(
        kind="type",
        source_key=concat_ws("-", *key_columns),
        amount=unsigned("amount"),
        **extra_columns,
    )
    nonzero_df = history.stored_typed(table, types).filter("amount != 0")
    return nonzero_df.select(
        *dict.fromkeys([key_columns[0], "block_height"]), "block_time", *columns
    ).distinct()


def _get_payers(history: History) -> DataFrame:
    is_message = col("type") == "message"
    owner = when(is_message, col("recipient_address")).otherwise(col("owner_id"))
    grouped_inputs = history.stored_typed("inputs", ("coin", "message")).groupBy(
        "tx_id", _resolve_asset_id(is_message).alias("asset_id")
    )
    return grouped_inputs.agg(min_by(owner, "input_index").alias("payer"))
