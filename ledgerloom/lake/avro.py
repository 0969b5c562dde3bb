"""Avro writer and reader schemas for the lake's tables."""

from __future__ import annotations

import json
from functools import cache

from pyspark.sql.types import ArrayType, DataType, StructType

from ledgerloom.lake.schema import INPUT_LIST_FIELDS, OUTPUT_LIST_FIELDS, TABLES

NAMESPACE = "ledgerloom.lake"

# Avro record name for each table and each struct or array-of-struct field.
RECORD_NAMES = {
    "blocks": "BlockRow",
    "transactions": "TransactionRow",
    "receipts": "ReceiptRow",
    "txPointer": "ChainPosition",
    "policies": "PolicySet",
    "storageSlots": "Slot",
    "upgradePurpose": "Purpose",
    "inputs": "InputLists",
    "inputContract": "ContractInput",
    "contractInputs": "ContractInput",
    "coinInputs": "CoinInput",
    "messageInputs": "MessageInput",
    "outputs": "OutputLists",
    "outputContract": "ContractOutput",
    "contractOutputs": "ContractOutput",
    "coinOutputs": "CoinOutput",
    "changeOutputs": "CoinOutput",
    "variableOutputs": "CoinOutput",
    "contractCreatedOutputs": "CreatedContract",
}

# Non-nullable fields. A null in any of them fails the write.
REQUIRED_FIELDS = {
    "inputs",
    "inputTypes",
    *INPUT_LIST_FIELDS.values(),
    "outputs",
    "outputTypes",
    *OUTPUT_LIST_FIELDS.values(),
}

# Column names used by earlier schema versions of each table.
FIELD_ALIASES = {"transactions": {"id": ["txId"]}}

_PRIMITIVE_TYPES = {
    "bigint": "long",
    "int": "int",
    "boolean": "boolean",
    "string": "string",
    "binary": "bytes",
}


@cache
def avro_schema(table: str) -> str:
    """Return a table's Avro schema as JSON, exactly as it appears in its file headers."""
    defined_records = set()

    def to_avro_fields(struct: StructType) -> list[dict]:
        return [
            (
                {"name": name, "type": avro_type}
                if name in REQUIRED_FIELDS
                else _nullable_field(name, avro_type)
            )
            for name, avro_type in (
                (field.name, to_avro_type(field.name, field.dataType))
                for field in struct
            )
        ]

    def to_avro_type(name: str, data_type: DataType) -> str | dict:
        if isinstance(data_type, ArrayType):
            item_type = to_avro_type(name, data_type.elementType)
            return {
                "type": "array",
                "items": item_type if name in RECORD_NAMES else ["null", item_type],
            }
        if not isinstance(data_type, StructType):
            return _PRIMITIVE_TYPES[data_type.simpleString()]
        if RECORD_NAMES[name] in defined_records:
            return RECORD_NAMES[name]
        defined_records.add(RECORD_NAMES[name])
        return {
            "type": "record",
            "name": RECORD_NAMES[name],
            "fields": to_avro_fields(data_type),
        }

    fields = to_avro_fields(StructType.fromDDL(TABLES[table].schema))
    record = {
        "type": "record",
        "name": RECORD_NAMES[table],
        "namespace": NAMESPACE,
        "fields": fields,
    }
    return json.dumps(record, separators=(",", ":"))


@cache
def reader_schema(table: str) -> str:
    """Return `avro_schema` with former column names as aliases, for reading files of any schema version."""
    record = json.loads(avro_schema(table))
    aliases = FIELD_ALIASES.get(table, {})
    record["fields"] = [
        field | {"aliases": aliases.get(field["name"], [])}
        for field in record["fields"]
    ]
    return json.dumps(record)


def _nullable_field(name: str, avro_type: str | dict) -> dict:
    return {"name": name, "type": ["null", avro_type], "default": None}
