"""Build the eight child tables for a transaction's array and struct fields from deduplicated blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    octet_length,
    sort_array,
)

from ledgerloom.functions.binary import format_utxo_id
from ledgerloom.functions.columns import ColumnOrName, alias_columns
from ledgerloom.functions.cursors import format_tx_pointer
from ledgerloom.operators import unnest
from ledgerloom.relational.rows import to_history_rows


def _build_entry_rows(
    transactions: DataFrame, array_col: ColumnOrName, **columns: ColumnOrName
) -> DataFrame:
    exploded_df = unnest.explode_elements(transactions, array_col, "entry_index")
    return to_history_rows(
        exploded_df,
        "block_height",
        "tx_index",
        "entry_index",
        "tx_id",
        *alias_columns(**columns),
    )


def _build_detail_rows(transactions: DataFrame, **columns: ColumnOrName) -> DataFrame:
    return to_history_rows(
        transactions, "block_height", "tx_index", "tx_id", *alias_columns(**columns)
    )


def _mint_transactions(blocks: DataFrame, field: str) -> DataFrame:
    return unnest.transactions(blocks, "type", field).filter("type = 'mint'")


def _non_mint_transactions(blocks: DataFrame, field: str) -> DataFrame:
    return unnest.transactions(blocks, "type", field).filter("type != 'mint'")


def input_asset_ids(blocks: DataFrame) -> DataFrame:
    """Return the asset id of every coin and message input, preserving input order and duplicates."""
    return _build_entry_rows(
        _non_mint_transactions(blocks, "inputs"),
        unnest.input_asset_ids(),
        asset_id="element",
    )


def input_contracts(blocks: DataFrame) -> DataFrame:
    """Return the distinct contract ids of each transaction's inputs, in ascending order."""
    contract_ids = sort_array(
        array_distinct(array_compact(unnest.input_contract_ids()))
    )
    return _build_entry_rows(
        _non_mint_transactions(blocks, "inputs"), contract_ids, contract_id="element"
    )


def witnesses(blocks: DataFrame) -> DataFrame:
    """Return one row per witness, with its length in bytes."""
    tx_df = unnest.transactions(blocks, "witnesses")
    return _build_entry_rows(
        tx_df,
        "witnesses",
        witness_data="element",
        witness_data_length=octet_length("element"),
    )


def storage_slots(blocks: DataFrame) -> DataFrame:
    """Return the initial storage slots of created contracts. Slot keys are not necessarily unique."""
    tx_df = unnest.transactions(blocks, "storage_slots")
    return _build_entry_rows(
        tx_df, "storage_slots", key="element.slot_key", value="element.slot_value"
    )


def proof_set(blocks: DataFrame) -> DataFrame:
    """Return the proof hashes that verify an uploaded section belongs to its bytecode."""
    return _build_entry_rows(
        unnest.transactions(blocks, "proof_set"), "proof_set", proof_hash="element"
    )


def mint_input_contract(blocks: DataFrame) -> DataFrame:
    """Return the state before each mint of the contract that receives the block's fees."""
    return _build_detail_rows(
        _mint_transactions(blocks, "input_contract"),
        contract_id="input_contract.contract_id",
        utxo_id=format_utxo_id(col("input_contract.utxo_id")),
        tx_pointer=format_tx_pointer(col("input_contract.tx_pointer")),
        balance_root="input_contract.balance_root",
        state_root="input_contract.state_root",
    )


def mint_output_contract(blocks: DataFrame) -> DataFrame:
    """Return the state after each mint of the contract that receives the block's fees."""
    fields = {
        name: f"output_contract.{name}"
        for name in ("input_index", "balance_root", "state_root")
    }
    return _build_detail_rows(_mint_transactions(blocks, "output_contract"), **fields)


def policies(blocks: DataFrame) -> DataFrame:
    """Return the fee and maturity policies of every non-mint transaction, including those with none set."""
    return _build_detail_rows(
        _non_mint_transactions(blocks, "policies"), **unnest.policy_fields()
    )


# Tables with one row per array element, keyed by `tx_id` and `entry_index`.
LIST_TABLE_BUILDERS = {
    "transaction_input_asset_ids": input_asset_ids,
    "transaction_input_contracts": input_contracts,
    "transaction_witnesses": witnesses,
    "transaction_storage_slots": storage_slots,
    "transaction_proof_set": proof_set,
}
# Tables with at most one row per transaction, keyed by `tx_id`.
DETAIL_TABLE_BUILDERS = {
    "transaction_input_contract": mint_input_contract,
    "transaction_output_contract": mint_output_contract,
    "transaction_policies": policies,
}
