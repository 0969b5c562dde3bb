"""Flatten deduplicated blocks into the six main history tables. None of these transformations shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, octet_length, timestamp_seconds, when

from ledgerloom.functions.binary import hex_encode_binary_columns
from ledgerloom.functions.columns import (
    ColumnOrName,
    array_size_or_zero,
    alias_columns,
    map_values_by_lookup,
)
from ledgerloom.functions.cursors import cursor, format_tx_pointer
from ledgerloom.functions.integers import wrap_u32, wrap_u64
from ledgerloom.functions.names import format_script_result
from ledgerloom.functions.times import millis_between, tai64_to_unix
from ledgerloom.operators import unnest
from ledgerloom.sources.history import PLACES
from ledgerloom.vocabulary import (
    CONSENSUS_TYPES,
    TRANSACTION_TYPES,
    TRANSFER_RECEIPT_TYPES,
)

_HEADER_FIELDS = (
    "application_hash",
    "event_inbox_root",
    "message_outbox_root",
    "prev_root",
    "transactions_root",
    "consensus_parameters_version",
    "state_transition_bytecode_version",
    "message_receipt_count",
    "transactions_count",
    "da_height",
    "version",
)
_CONSENSUS_FIELDS = {
    "Genesis": (
        "chain_config_hash",
        "coins_root",
        "contracts_root",
        "messages_root",
        "transactions_root",
    ),
    "PoAConsensus": ("signature",),
}


def to_history_rows(df: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `columns` from unnested rows in the history format: binary hex-encoded, and `block_time` last."""
    return hex_encode_binary_columns(
        df.select(*columns, timestamp_seconds("block_seconds").alias("block_time"))
    )


def position_columns(table: str) -> list[ColumnOrName]:
    """Return the leading columns of a transaction or child row: its chain position, `tx_id` and `cursor`."""
    return [*PLACES[table], "tx_id", cursor(*PLACES[table]).alias("cursor")]


def _wrapped_u64_columns(*names: str) -> list[Column]:
    return [wrap_u64(name).alias(name) for name in names]


def _length_columns(*names: str) -> list[Column]:
    return [octet_length(name).alias(f"{name}_length") for name in names]


def block_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per block, including its consensus details and propagation delay."""
    block_time = timestamp_seconds(tai64_to_unix("header.tai64"))
    columns = alias_columns(
        block_height="height",
        block_da_height="header.da_height",
        version="header.version",
        producer_address="producer",
        **{f"header_{name}": f"header.{name}" for name in _HEADER_FIELDS},
        header_time=block_time,
        consensus_type=map_values_by_lookup(
            "consensus.type", {tag: name for name, tag in CONSENSUS_TYPES.items()}
        ),
        **{
            f"consensus_{name}": when(
                col("consensus.type") == tag, col(f"consensus.{name}")
            )
            for tag, names in _CONSENSUS_FIELDS.items()
            for name in names
        },
        block_time=block_time,
        created_at="received_at",
        block_propagation_ms=millis_between(block_time, "received_at"),
    )
    return hex_encode_binary_columns(blocks.select(*columns))


def transaction_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per transaction that has a status. Array fields go to the tables in `relational.children`."""
    transactions = unnest.transactions(
        blocks, *unnest.PLAIN_FIELDS, "tx_pointer", "upgrade_purpose"
    )
    purpose_columns = {
        "ConsensusParameters": col("upgrade_purpose.checksum"),
        "StateTransition": col("upgrade_purpose.root"),
    }
    policies = unnest.policy_fields()
    return to_history_rows(
        transactions,
        *position_columns("transactions"),
        "type",
        lower("result").alias("status"),
        "blob_id",
        "bytecode_root",
        unnest.upload_witness_index().alias("bytecode_witness_index"),
        *_wrapped_u64_columns("mint_amount"),
        "mint_asset_id",
        *_wrapped_u64_columns("mint_gas_price"),
        "receipts_root",
        "salt",
        *_wrapped_u64_columns("script_gas_limit"),
        "subsection_index",
        "subsections_number",
        format_tx_pointer(col("tx_pointer")).alias("tx_pointer"),
        map_values_by_lookup("upgrade_purpose.type", purpose_columns).alias(
            "upgrade_purpose"
        ),
        unnest.effective_maturity().alias("maturity"),
        *_length_columns("script", "script_data"),
        *(
            array_size_or_zero(name).alias(f"{name}_count")
            for name in unnest.TRANSACTION_ARRAY_FIELDS
        ),
        "raw_payload",
        "script",
        "script_data",
        *alias_columns(tip=policies["tip"], max_fee=policies["max_fee"]),
        *(
            (col("type") == tx_type).alias(f"is_{tx_type}")
            for tx_type in TRANSACTION_TYPES
        ),
    )


def input_rows(blocks: DataFrame) -> DataFrame:
    """Return one wide row per input. Columns that belong to other input types are null."""
    return to_history_rows(
        unnest.inputs(blocks),
        *position_columns("inputs"),
        "type",
        "utxo_id",
        "amount",
        "asset_id",
        col("owner").alias("owner_id"),
        "balance_root",
        "contract_id",
        "state_root",
        format_tx_pointer(col("tx_pointer")).alias("tx_pointer"),
        *alias_columns(sender_address="sender", recipient_address="recipient"),
        "nonce",
        "data",
        *_length_columns("data"),
        "witness_index",
        "predicate_gas_used",
        "predicate",
        "predicate_data",
        *_length_columns("predicate", "predicate_data"),
    )


def output_rows(blocks: DataFrame) -> DataFrame:
    """Return one wide row per output. Columns that belong to other output types are null."""
    return to_history_rows(
        unnest.outputs(blocks),
        *position_columns("outputs"),
        "type",
        *_wrapped_u64_columns("amount"),
        "asset_id",
        col("to_id").alias("to_address"),
        "state_root",
        "balance_root",
        "input_index",
        "contract_id",
    )


def receipt_rows(blocks: DataFrame) -> DataFrame:
    """Return one wide row per receipt. Receipts that transfer an asset store their contract in `from_contract_id`."""
    is_asset_transfer = col("type").isin(*TRANSFER_RECEIPT_TYPES)
    is_transfer_out = col("type") == "transfer_out"
    return to_history_rows(
        unnest.receipts(blocks),
        *position_columns("receipts"),
        "type",
        *alias_columns(
            from_contract_id=when(is_asset_transfer, col("id")),
            to_contract_id=when(~is_transfer_out, col("to_id")),
            contract_id=when(~is_asset_transfer, unnest.executing_contract_id()),
            to_address=when(is_transfer_out, col("to_id")),
        ),
        *_wrapped_u64_columns("amount"),
        "asset_id",
        *_wrapped_u64_columns(
            "gas", "param1", "param2", "pc", "instr_start", "val", "ptr", "len"
        ),
        "digest",
        "data",
        *_wrapped_u64_columns("ra", "rb", "rc", "rd"),
        *alias_columns(
            panic_reason="reason",
            panic_instruction=wrap_u32("instruction"),
            result=format_script_result("result", "failure_code"),
        ),
        *_wrapped_u64_columns("gas_used"),
        *alias_columns(sender_address="sender", recipient_address="recipient"),
        "nonce",
        "sub_id",
    )


def message_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per imported or consumed bridge message."""
    return to_history_rows(
        unnest.messages(blocks),
        *PLACES["messages"],
        cursor(*PLACES["messages"]).alias("cursor"),
        "type",
        "sender",
        "recipient",
        "nonce",
        *_wrapped_u64_columns("amount"),
        "data",
        *_wrapped_u64_columns("da_height"),
    )
