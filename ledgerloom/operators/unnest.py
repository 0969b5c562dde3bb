"""Flatten nested blocks into one row per transaction, input, output, receipt or message.

All functions expect deduplicated blocks and run without a shuffle. Output rows include
their block's `block_height`, `block_seconds`, `block_id`, `block_version` and `block_producer`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    least,
    lit,
    posexplode,
    substring_index,
    transform,
    when,
)

from ledgerloom.functions.binary import format_utxo_id
from ledgerloom.functions.columns import (
    ColumnOrName,
    as_column,
    array_size_or_zero,
    alias_columns,
    coalesce_empty_array,
    coalesce_zero,
    map_values_by_lookup,
)
from ledgerloom.functions.integers import low_u32, wrap_u64
from ledgerloom.functions.times import tai64_to_unix
from ledgerloom.vocabulary import BASE_ASSET

BLOCK_COLUMNS = (
    "block_height",
    "block_seconds",
    "block_id",
    "block_version",
    "block_producer",
)
TRANSACTION_COLUMNS = (*BLOCK_COLUMNS, "tx_index", "tx_id")

# Transaction fields grouped by type, followed by all source fields for a stored transaction's scalar columns.
TRANSACTION_BINARY_FIELDS = (
    "bytecode_root",
    "blob_id",
    "mint_asset_id",
    "receipts_root",
    "salt",
    "raw_payload",
    "script",
    "script_data",
)
TRANSACTION_UNSIGNED_FIELDS = ("mint_amount", "mint_gas_price", "script_gas_limit")
TRANSACTION_SECTION_FIELDS = ("subsection_index", "subsections_number")
TRANSACTION_ARRAY_FIELDS = (
    "storage_slots",
    "proof_set",
    "witnesses",
    "inputs",
    "outputs",
)
PLAIN_FIELDS = (
    "type",
    "result",
    "policies",
    "bytecode_witness_index",
    *TRANSACTION_BINARY_FIELDS,
    *TRANSACTION_UNSIGNED_FIELDS,
    *TRANSACTION_SECTION_FIELDS,
    *TRANSACTION_ARRAY_FIELDS,
)

# Transaction fields sourced from the matching status.
_STATUS_FIELDS = {
    "tx_id": "statuses.id",
    "result": "statuses.result",
    "receipts": "statuses.receipts",
}
# Maps each bridge message event kind to its message type.
MESSAGE_EVENT_TYPES = {"message_imported": "imported", "message_consumed": "consumed"}


def _explode_block_array(
    blocks: DataFrame, array_column: ColumnOrName, index_name: str, element_name: str
) -> DataFrame:
    """Explode a block-level array. Header fields are projected first to avoid reading the whole header struct."""
    block_columns = alias_columns(
        block_height="height",
        block_seconds=tai64_to_unix("header.tai64"),
        block_id="header.id",
        block_version="header.version",
        block_producer="producer",
    )
    return blocks.select("*", *block_columns).select(
        *BLOCK_COLUMNS, posexplode(array_column).alias(index_name, element_name)
    )


def transactions(blocks: DataFrame, *fields: str) -> DataFrame:
    """Return one row per transaction that has a status at the same index, with `tx_index`, `tx_id` and `fields`.

    Only the requested fields are read. The transaction and status arrays are truncated to the shorter of the two.
    """
    arrays = {
        name: _STATUS_FIELDS.get(name, f"transactions.{name}")
        for name in ("tx_id", *fields)
    }
    pair_count = least(
        array_size_or_zero("transactions.type"), array_size_or_zero("statuses.id")
    )
    pairs = F.slice(arrays_zip(*alias_columns(**arrays)), 1, pair_count)
    return _explode_block_array(blocks, pairs, "tx_index", "pair").select(
        *BLOCK_COLUMNS, "tx_index", "pair.*"
    )


def explode_elements(
    transactions_df: DataFrame, array_column: ColumnOrName, index_name: str
) -> DataFrame:
    """Explode a transaction-level array into one row per `element`, with its position in `index_name`."""
    return transactions_df.select(
        *TRANSACTION_COLUMNS, posexplode(array_column).alias(index_name, "element")
    )


def _explode_children(blocks: DataFrame, field: str, index_name: str) -> DataFrame:
    return explode_elements(transactions(blocks, field), field, index_name).select(
        *TRANSACTION_COLUMNS, index_name, "element.*"
    )


def inputs(blocks: DataFrame) -> DataFrame:
    """Return one row per input, with `input_index` and the columns from `input_fields`."""
    exploded_df = explode_elements(
        transactions(blocks, "inputs"), "inputs", "input_index"
    )
    return exploded_df.select(
        *TRANSACTION_COLUMNS,
        "input_index",
        *alias_columns(**input_fields(col("element"))),
    )


def outputs(blocks: DataFrame) -> DataFrame:
    """Return one row per output, with `output_index` and the feed's fields."""
    return _explode_children(blocks, "outputs", "output_index")


def receipts(blocks: DataFrame) -> DataFrame:
    """Return one row per receipt, with `receipt_index` and the feed's fields."""
    return _explode_children(blocks, "receipts", "receipt_index")


def messages(blocks: DataFrame) -> DataFrame:
    """Return one row per imported or consumed bridge message. `message_index` is its index among all block events."""
    events = _explode_block_array(blocks, "events", "message_index", "event")
    typed_events = events.select(
        *BLOCK_COLUMNS,
        "message_index",
        map_values_by_lookup("event.kind", MESSAGE_EVENT_TYPES).alias("type"),
        "event.*",
    )
    return typed_events.filter(col("type").isNotNull())


def input_type(item: Column) -> Column:
    """Return the base type of an input variant: contract, coin or message."""
    return substring_index(item["type"], "_", 1)


def input_fields(item: Column) -> dict[str, Column]:
    """Normalize any of the seven input variants to the fields of the three input types.

    Signed inputs get an empty predicate, and messages without data get empty data. Only signed coins
    and signed data messages keep their witness index.
    """
    variant = item["type"]
    is_signed = variant.endswith("_signed")
    empty_bytes = lit(b"")
    passthrough_fields = (
        "tx_pointer",
        "owner",
        "asset_id",
        "contract_id",
        "balance_root",
        "state_root",
    )
    return {
        "type": input_type(item),
        "utxo_id": format_utxo_id(item["utxo_id"]),
        "amount": wrap_u64(item["amount"]),
        **{
            name: item[name]
            for name in (*passthrough_fields, "sender", "recipient", "nonce")
        },
        "data": when(variant.startswith("message_coin"), empty_bytes).otherwise(
            item["data"]
        ),
        "predicate": when(is_signed, empty_bytes).otherwise(item["predicate"]),
        "predicate_data": when(is_signed, empty_bytes).otherwise(
            item["predicate_data"]
        ),
        "predicate_gas_used": when(is_signed, 0).otherwise(
            wrap_u64(item["predicate_gas_used"])
        ),
        "witness_index": when(
            variant.isin("coin_signed", "message_data_signed"), item["witness_index"]
        ).when(variant != "contract", 0),
    }


def inputs_of_type(*types: str, among: ColumnOrName = "inputs") -> Column:
    """Filter a transaction's inputs to the given types, preserving order. Returns an empty array rather than null."""
    return F.filter(
        coalesce_empty_array(among), lambda item: input_type(item).isin(*types)
    )


def input_contract_ids(inputs_column: ColumnOrName = "inputs") -> Column:
    """Return the contract ID of each contract input in a transaction, preserving order and duplicates."""
    return inputs_of_type("contract", among=inputs_column)["contract_id"]


def spent_asset_id(type_column: Column, asset_id: Column) -> Column:
    """Return the asset an input spends: the coin's asset, or the base asset for a message."""
    return when(type_column == "message", lit(BASE_ASSET)).otherwise(asset_id)


def input_asset_ids(
    tx_type: ColumnOrName = "type", inputs_column: ColumnOrName = "inputs"
) -> Column:
    """Return the asset ID of each coin and message input, in order, or null for a mint transaction."""
    asset_ids = transform(
        inputs_of_type("coin", "message", among=inputs_column),
        lambda item: spent_asset_id(input_type(item), item["asset_id"]),
    )
    return when(as_column(tx_type) != "mint", asset_ids)


def policy_fields() -> dict[str, Column]:
    """Return a transaction's four policies, each null if unset. Maturity is a block height, truncated to 32 bits."""
    return {
        "tip": wrap_u64("policies.tip"),
        "maturity": low_u32("policies.maturity"),
        "witness_limit": wrap_u64("policies.witness_limit"),
        "max_fee": wrap_u64("policies.max_fee"),
    }


def effective_maturity() -> Column:
    """Return the height at which a transaction becomes valid: 0 if maturity is unset, and null for a mint."""
    return when(col("type") != "mint", coalesce_zero(low_u32("policies.maturity")))


def upload_witness_index() -> Column:
    """Return the witness index of an upload's section. Create transactions also have one, but it is not stored."""
    return when(col("type") == "upload", col("bytecode_witness_index"))


def executing_contract_id() -> Column:
    """Return the contract whose call frame emitted a receipt. A panic's own `contract_id` identifies its cause instead."""
    return when(col("type").isin("mint", "burn"), col("contract_id")).otherwise(
        col("id")
    )
