"""Synthetic JSON records, most deliberately malformed, and a pure-Python reference decoder."""

from __future__ import annotations

import json
import re

ID = "0x" + "ab" * 32
TAI64_EPOCH = 2**62 + 10

_ROOT_FIELDS = (
    "id",
    "application_hash",
    "event_inbox_root",
    "message_outbox_root",
    "prev_root",
    "transactions_root",
)
_COUNTER_FIELDS = (
    "height",
    "message_receipt_count",
    "consensus_parameters_version",
    "state_transition_bytecode_version",
)
_HEADER = {**dict.fromkeys(_ROOT_FIELDS, ID), **dict.fromkeys(_COUNTER_FIELDS, 1)}
_FLAGS = {"is_script": True, "is_mint": "Bool(false)"}
_UTXO = {"tx_id": ID, "output_index": 258}
_COIN = {"amount": "5", "asset_id": ID, "to": ID}

VALID_RECORDS = [
    (
        "header",
        _HEADER
        | {
            "da_height": "2",
            "transactions_count": 3,
            "time": 1614556800,
            "version": "V1",
        },
    ),
    (
        "transaction",
        {
            "id": ID,
            "type": "Script",
            "status": "failed",
            "script_gas_limit": 5,
            "blob_id": None,
        }
        | _FLAGS,
    ),
    (
        "input",
        {
            "type": "Coin",
            "amount": 5,
            "asset_id": ID,
            "owner": ID,
            "predicate": "0x",
            "utxo_id": _UTXO,
        },
    ),
    (
        "input",
        {"type": "Contract", "contract_id": ID, "utxo_id": _UTXO, "amount": "unread"},
    ),
    (
        "input",
        {
            "type": "Message",
            "amount": None,
            "recipient": ID,
            "nonce": ID,
            "predicate": [1, 255],
        },
    ),
    ("output", {"type": "Coin", **_COIN}),
    (
        "output",
        {"type": "Contract", "balance_root": ID, "input_index": 0, "state_root": ID},
    ),
    ("output", {"type": "ContractCreated", "contract_id": ID, "state_root": ID}),
]

_FRAME = {"id": ID, "pc": "8", "is": None}
VALID_RECEIPTS = [
    (
        "receipt",
        {
            "type": "panic",
            **_FRAME,
            "reason": {"reason": 255, "instruction": 2**32 - 1},
            "contract_id": ID,
        },
    ),
    (
        "receipt",
        {
            "type": "return_data",
            **_FRAME,
            "ptr": 1,
            "len": 2,
            "digest": ID,
            "data": "0x0aFF",
        },
    ),
    (
        "receipt",
        {
            "type": "script_result",
            "result": {"GenericFailure": 2**64 - 1},
            "gas_used": 5,
        },
    ),
    ("receipt", {"type": "script_result", "result": "Unknown", "gas_used": 5}),
    ("consensus", {"type": "PoAConsensus", "signature": "AB" * 64}),
]

_BOUNDARY_NUMBERS = [
    0,
    -1,
    65535,
    65536,
    2**32 - 1,
    2**32,
    2**63,
    2**64 - 1,
    2**64,
    int("1" * 64),
    1.0,
    1e3,
]
_EDGE_CASE_VALUES = [
    *_BOUNDARY_NUMBERS,
    *map(str, _BOUNDARY_NUMBERS),
    *(
        None,
        True,
        False,
        "true",
        "Bool(true)",
        "Bool(maybe)",
        "",
        " 5",
        "5\n",
        "+5",
        "0" * 50 + "7",
        "٥",
    ),
    *(
        ID.upper(),
        "0x" + "AB" * 32,
        ID[2:],
        ID[:-1],
        ID[:-2],
        ID + "\n",
        "0x0x" + "ab" * 31,
        "0x" + "zz" * 32,
    ),
    *(
        [],
        [0],
        [256],
        [-1],
        [1.0],
        ["1"],
        [None],
        [[1]],
        "[1]",
        [2**70],
        [1] * 9,
        [255] * 8,
        [171] * 32,
    ),
    list((TAI64_EPOCH + 1614556800).to_bytes(8, "big")),
    *(
        {},
        json.dumps(_UTXO),
        {"tx_id": ID},
        _UTXO | {"output_index": "1"},
        _UTXO | {"output_index": 65536},
    ),
    *(
        _UTXO | {"tx_id": ID[2:].upper(), "extra": 1},
        "v1",
        "V2",
        "coin",
        "Change",
        "Variable",
        "MINT",
        " mint",
    ),
    *(
        "PreConfirmationFailed",
        "squeezed-out",
        "SQUEEZED OUT",
        "squeezed__out",
        "PreconfirmationFailed",
    ),
]


def generate_edge_case_payloads(records) -> list[tuple[str, str | None]]:
    """Return (entity, payload) pairs: each valid record, with each field dropped or replaced, and as malformed JSON."""
    payloads = []
    for entity, valid_record in records:
        variations = [
            valid_record,
            valid_record | {"Zone": None, "é": "✓", "a.b": {"id": 1}, "ID": 5},
        ]
        for key in valid_record:
            variations.append(
                {name: value for name, value in valid_record.items() if name != key}
            )
            variations += [valid_record | {key: value} for value in _EDGE_CASE_VALUES]
        text = json.dumps(valid_record)
        suffixes = (
            " ",
            " x",
            "{}",
            ",1",
            "]",
            "}",
            ',"complete":true}',
            "],[1",
            ',"other":1',
        )
        texts = [
            None,
            "",
            "null",
            "[]",
            "5",
            f"[{text}]",
            text[:-1],
            text.replace('"', "'"),
            json.dumps(text),
        ]
        texts += [
            json.dumps(valid_record, indent=1),
            *(text + suffix for suffix in suffixes),
            *map(json.dumps, variations),
        ]
        extra_fields = (
            '"x":{"a":1,"a":2}',
            '"x":1,"x":"s"',
            r'"\"s":"\\"',
            '"x":{"a":}',
            '"x":[1}',
            '"x":tru',
        )
        texts += [f"{{{field},{text[1:]}" for field in extra_fields]
        payloads += [(entity, payload) for payload in texts]
    return payloads


def _require_well_formed(condition) -> None:
    if not condition:
        raise ValueError("malformed")


def _parse_hex(value, digits="{64}"):
    _require_well_formed(
        isinstance(value, str) and re.fullmatch(f"(0x)?[0-9a-fA-F]{digits}", value)
    )
    return "0x" + bytes.fromhex(value.removeprefix("0x")).hex()


def _parse_integer(value, bits):
    _require_well_formed(type(value) is int and 0 <= value < 2**bits)
    return value


def _parse_integer_or_zero(value, bits=64):
    if isinstance(value, str) and re.fullmatch("[0-9]+", value):
        value = int(value)
    return 0 if value is None else _parse_integer(value, bits)


def _bytes(value):
    if isinstance(value, list):
        return "0x" + bytes(_parse_integer(byte, 8) for byte in value).hex()
    return "0x" + "00" * 32 if value is None else _parse_hex(value, "*")


def _time(value):
    if isinstance(value, list):
        _require_well_formed(len(value) == 8)
        value = int(_bytes(value), 16) - TAI64_EPOCH
    elif isinstance(value, str) and re.fullmatch("[+-]?[0-9]+", value):
        value = int(value)
    _require_well_formed(type(value) is int and -(2**63) <= value < 2**63)
    return value


def _parse_enum(value, allowed):
    name = re.sub("([a-z])([A-Z])", r"\1_\2", re.sub("[ -]", "_", value)).lower()
    _require_well_formed(name in allowed.split())
    return name


def _parse_bool(value):
    return (
        value
        if isinstance(value, bool)
        else {"Bool(true)": True, "Bool(false)": False}[value]
    )


def _decode_header(record):
    for name in _ROOT_FIELDS:
        _parse_hex(record[name])
    for name in _COUNTER_FIELDS:
        _parse_integer_or_zero(record[name], 32)
    _require_well_formed(record["version"] in ("V1", "v1"))
    return {
        "id": _parse_hex(record["id"]),
        "prevRoot": _parse_hex(record["prev_root"]),
        "height": _parse_integer_or_zero(record["height"]),
        "daHeight": (_parse_integer_or_zero(record["da_height"]) + 2**63) % 2**64
        - 2**63,
        "blockTime": _time(record["time"]),
        "transactionsCount": _parse_integer(record["transactions_count"], 16),
        "version": "V1",
        "rescuedKeys": ",".join(sorted(record.keys() - VALID_RECORDS[0][1].keys()))
        or None,
    }


def _decode_transaction(record):
    statuses = "success failed submitted squeezed_out pre_confirmation_success pre_confirmation_failed"
    gas_limit = record.get("script_gas_limit")
    blob_id = record.get("blob_id")
    return {
        "tx_id": _parse_hex(record["id"]),
        "type": _parse_enum(record["type"], "script create mint upgrade upload blob"),
        "status": _parse_enum(record["status"], statuses),
        "is_script": _parse_bool(record["is_script"]),
        "is_mint": _parse_bool(record["is_mint"]),
        "script_gas_limit": (
            None if gas_limit is None else _parse_integer_or_zero(gas_limit)
        ),
        "blob_id": None if blob_id in (None, "") else _parse_hex(blob_id),
    }


def _make_variant_decoder(fields_by_type):
    parsers = {
        "amount": _parse_integer_or_zero,
        "predicate": _bytes,
        "input_index": lambda value: _parse_integer(value, 16),
        "utxo_id": lambda value: _parse_hex(value["tx_id"])
        + f"{_parse_integer(value['output_index'], 16):04x}",
    }

    def decode(record):
        keys = fields_by_type[record["type"]].split()
        fields = {
            "to_address" if key == "to" else key: parsers.get(key, _parse_hex)(
                record[key]
            )
            for key in keys
        }
        return {"type": record["type"].replace("tC", "t_C").lower(), **fields}

    return decode


def _decode_receipt(record):
    fields_by_type = {
        "script_result": "result gas_used",
        "message_out": "sender recipient amount nonce len digest data",
        **dict.fromkeys(("mint", "burn"), "pc is sub_id contract_id val"),
        **dict.fromkeys(("transfer", "transfer_out"), "pc is id to amount asset_id"),
        "call": "pc is id to amount asset_id gas param1 param2",
        "return": "pc is id val",
        "return_data": "pc is id ptr len digest data",
        "log_data": "pc is id ptr len digest data ra rb",
        "log": "pc is id ra rb rc rd",
        "revert": "pc is id ra",
        "panic": "pc is id contract_id reason",
    }
    fields = {"type": record["type"]}
    for key in fields_by_type[record["type"]].split():
        if record.get(key) is None and (
            key == "data" or (record["type"], key) == ("panic", "contract_id")
        ):
            continue
        value = record[key]
        column = {"to": "to_id", "is": "instr_start"}.get(key, key)
        if key == "reason":
            fields |= {
                "reason": _parse_integer(value["reason"], 8),
                "instruction": _parse_integer(value["instruction"], 32),
            }
        elif key == "result" and value in ("Success", "Revert", "Panic", "Unknown"):
            fields["result"] = value
        elif key == "result":
            fields |= {
                "result": "GenericFailure",
                "failure_code": _parse_integer(value["GenericFailure"], 64),
            }
        elif column.endswith(("id", "sender", "recipient", "nonce", "digest")):
            fields[column] = _parse_hex(value)
        else:
            fields[column] = (
                _bytes(value) if key == "data" else _parse_integer_or_zero(value)
            )
    return fields


def _decode_consensus(record):
    if record["type"] == "PoAConsensus":
        return {
            "type": "PoAConsensus",
            "signature": _parse_hex(record["signature"], "{128}"),
        }
    _require_well_formed(record["type"] == "Genesis")
    root_fields = (
        "chain_config_hash coins_root contracts_root messages_root transactions_root"
    )
    return {
        "type": "Genesis",
        **{key: _parse_hex(record[key]) for key in root_fields.split()},
    }


_DECODERS = {
    "receipt": _decode_receipt,
    "consensus": _decode_consensus,
    "header": _decode_header,
    "transaction": _decode_transaction,
    "input": _make_variant_decoder(
        {
            "Coin": "amount asset_id owner predicate utxo_id",
            "Contract": "contract_id utxo_id",
            "Message": "amount recipient nonce predicate",
        }
    ),
    "output": _make_variant_decoder(
        {
            **dict.fromkeys(("Coin", "Change", "Variable"), "amount asset_id to"),
            "Contract": "balance_root input_index state_root",
            "ContractCreated": "contract_id state_root",
        }
    ),
}


def reference_decode(entity: str, payload: str | None) -> dict:
    """Return a `valid` flag for the payload, plus its decoded fields if it is valid."""
    try:
        record = json.loads(payload)
        _require_well_formed(isinstance(record, dict))
        return {"valid": True, **_DECODERS[entity](record)}
    except (KeyError, TypeError, ValueError):
        return {"valid": False}
