"""Specs for each JSON record type, declaring its keys and their parsers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from ledgerloom.functions.columns import or_empty_text
from ledgerloom.ingest import values
from ledgerloom.ingest.values import JsonValue, ValueParser
from ledgerloom.vocabulary import TRANSACTION_STATUSES, TRANSACTION_TYPES


class Variant(NamedTuple):
    """One variant of a tagged union: its stored `type` value and its keys."""

    name: str
    keys: tuple[str, ...]


@dataclass(frozen=True)
class RecordSpec:
    """Schema of a JSON record, with `fields` in column order. Undeclared keys do not affect validation.

    If `variants` is set, an exact match on the `type` key selects the applicable fields. `optional` maps a key
    to a predicate that checks whether it is unset; every other field must be present and well formed.
    Each column is named after its JSON key unless overridden in `renamed`.
    """

    fields: Mapping[str, ValueParser]
    variants: Mapping[str, Variant] = field(default_factory=dict)
    optional: Mapping[str, Callable[[JsonValue], Column]] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)


def _is_null_or_missing(value: JsonValue) -> Column:
    return value.text.isNull()


def _is_null_missing_or_empty(value: JsonValue) -> Column:
    return or_empty_text(value.text) == ""


def _is_omitted_by_panic(value: JsonValue) -> Column:
    return (col("type") == "panic") & _is_null_or_missing(value)


HEADER_SPEC = RecordSpec(
    {
        "id": values.id_bytes,
        "application_hash": values.id_bytes,
        "event_inbox_root": values.id_bytes,
        "message_outbox_root": values.id_bytes,
        "prev_root": values.id_bytes,
        "transactions_root": values.id_bytes,
        "height": values.u32,
        "da_height": values.u64,
        "message_receipt_count": values.u32,
        "consensus_parameters_version": values.u32,
        "state_transition_bytecode_version": values.u32,
        "transactions_count": values.parse_json_u16,
        "time": values.block_time,
        "version": values.block_version,
    }
)

TRANSACTION_SPEC = RecordSpec(
    {
        "id": values.id_bytes,
        "type": values.make_enum_parser(TRANSACTION_TYPES),
        "status": values.make_enum_parser(TRANSACTION_STATUSES),
        "is_script": values.flag,
        "is_mint": values.flag,
        "script_gas_limit": values.u64,
        "blob_id": values.id_bytes,
    },
    optional={
        "script_gas_limit": _is_null_or_missing,
        "blob_id": _is_null_missing_or_empty,
    },
    renamed={"id": "tx_id"},
)

INPUT_SPEC = RecordSpec(
    {
        "amount": values.u64,
        "asset_id": values.id_bytes,
        "owner": values.id_bytes,
        "contract_id": values.id_bytes,
        "recipient": values.id_bytes,
        "nonce": values.id_bytes,
        "predicate": values.any_bytes,
        "utxo_id": values.coin_id,
    },
    variants={
        "Coin": Variant(
            "coin", ("amount", "asset_id", "owner", "predicate", "utxo_id")
        ),
        "Contract": Variant("contract", ("contract_id", "utxo_id")),
        "Message": Variant("message", ("amount", "recipient", "nonce", "predicate")),
    },
)

OUTPUT_SPEC = RecordSpec(
    {
        "amount": values.u64,
        "asset_id": values.id_bytes,
        "to": values.id_bytes,
        "balance_root": values.id_bytes,
        "input_index": values.parse_json_u16,
        "state_root": values.id_bytes,
        "contract_id": values.id_bytes,
    },
    variants={
        "Coin": Variant("coin", ("amount", "asset_id", "to")),
        "Change": Variant("change", ("amount", "asset_id", "to")),
        "Variable": Variant("variable", ("amount", "asset_id", "to")),
        "Contract": Variant("contract", ("balance_root", "input_index", "state_root")),
        "ContractCreated": Variant("contract_created", ("contract_id", "state_root")),
    },
    renamed={"to": "to_address"},
)

_GENESIS_KEYS = (
    "chain_config_hash",
    "coins_root",
    "contracts_root",
    "messages_root",
    "transactions_root",
)
CONSENSUS_SPEC = RecordSpec(
    {
        **dict.fromkeys(_GENESIS_KEYS, values.id_bytes),
        "signature": values.signature_bytes,
    },
    variants={
        "Genesis": Variant("genesis", _GENESIS_KEYS),
        "PoAConsensus": Variant("poa_consensus", ("signature",)),
    },
)

# The keys of each receipt type, in serialization order.
_RECEIPT_KEYS = {
    "call": ("id", "to", "amount", "asset_id", "gas", "param1", "param2", "pc", "is"),
    "return": ("id", "val", "pc", "is"),
    "return_data": ("id", "ptr", "len", "digest", "pc", "is", "data"),
    "panic": ("id", "reason", "pc", "is", "contract_id"),
    "revert": ("id", "ra", "pc", "is"),
    "log": ("id", "ra", "rb", "rc", "rd", "pc", "is"),
    "log_data": ("id", "ra", "rb", "ptr", "len", "digest", "pc", "is", "data"),
    "transfer": ("id", "to", "amount", "asset_id", "pc", "is"),
    "transfer_out": ("id", "to", "amount", "asset_id", "pc", "is"),
    "script_result": ("result", "gas_used"),
    "message_out": ("sender", "recipient", "amount", "nonce", "len", "digest", "data"),
    "mint": ("sub_id", "contract_id", "val", "pc", "is"),
    "burn": ("sub_id", "contract_id", "val", "pc", "is"),
}
_RECEIPT_ID_FIELDS = (
    "id",
    "to",
    "asset_id",
    "contract_id",
    "sub_id",
    "sender",
    "recipient",
    "nonce",
    "digest",
)
_RECEIPT_NUMERIC_FIELDS = (
    "amount gas param1 param2 pc is val ptr len ra rb rc rd gas_used".split()
)
RECEIPT_SPEC = RecordSpec(
    {
        **dict.fromkeys(_RECEIPT_ID_FIELDS, values.id_bytes),
        "data": values.any_bytes,
        **dict.fromkeys(_RECEIPT_NUMERIC_FIELDS, values.u64),
        "reason": values.panic_cause,
        "result": values.script_outcome,
    },
    variants={name: Variant(name, keys) for name, keys in _RECEIPT_KEYS.items()},
    optional={"data": _is_null_or_missing, "contract_id": _is_omitted_by_panic},
    renamed={
        "to": "to_id",
        "is": "instr_start",
        "reason": "cause",
        "result": "outcome",
    },
)

# Specs keyed by the `entity` column of a raw record.
RECORD_SPECS = {
    "header": HEADER_SPEC,
    "consensus": CONSENSUS_SPEC,
    "transaction": TRANSACTION_SPEC,
    "input": INPUT_SPEC,
    "output": OUTPUT_SPEC,
    "receipt": RECEIPT_SPEC,
}
