"""Build the JSON documents published to subscribers: full transactions, blocks and bridge messages."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    initcap,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    sort_array,
    transform,
    when,
)

from ledgerloom.functions.columns import (
    array_size_or_zero,
    alias_columns,
    coalesce_empty_array,
    coalesce_zero,
    map_values_by_lookup,
    record,
)
from ledgerloom.functions.integers import low_u32
from ledgerloom.functions.times import tai64_to_unix
from ledgerloom.ingest import shapes
from ledgerloom.ingest.forms import (
    BYTES_CODEC,
    TEXT_CODEC,
    JsonCodec,
    scalar_codec,
    integer_string_codec,
    struct_codec,
    array_codec,
    tagged_union_codec,
)
from ledgerloom.operators import unnest
from ledgerloom.sources.schemas import U64
from ledgerloom.vocabulary import BASE_ASSET, POLICY_TYPES, TRANSACTION_TYPES

_WORD = integer_string_codec(U64)
_HEIGHT = integer_string_codec("BIGINT")
_INDEX = scalar_codec("INT")

# A script result is serialized as its name, except for GenericFailure, which is an object containing the failure code.
_SCRIPT_RESULT_CODEC = JsonCodec(
    f"STRUCT<name: STRING, code: {U64}>",
    "STRING",
    lambda result: f"""if({result}.name = 'GenericFailure',
        concat('{{"GenericFailure":', coalesce(cast({result}.code AS STRING), 'null'), '}}'),
        {TEXT_CODEC.write(f"{result}.name")})""",
    lambda text: f"""if({text} IS NULL, NULL, named_struct(
        'name', if(startswith({text}, '{{'), 'GenericFailure', {text}),
        'code', try_cast(regexp_extract({text}, ':([0-9]+)') AS {U64})))""",
)

# Codecs by JSON key. Unlisted keys default to an integer or bytes depending on their suffix (see `_get_field_codec`).
_FIELD_CODECS = {
    **dict.fromkeys(("type", "status", "version"), TEXT_CODEC),
    **dict.fromkeys(
        ("amount", "val", "gas", "gas_used", "predicate_gas_used", "script_gas_limit"),
        _WORD,
    ),
    **dict.fromkeys(("mint_amount", "mint_gas_price", "da_height"), _WORD),
    **dict.fromkeys(
        ("param1", "param2", "pc", "is", "ptr", "len", "ra", "rb", "rc", "rd"), _WORD
    ),
    **dict.fromkeys(
        ("height", "block_height", "maturity", "chain_id", "message_receipt_count"),
        _HEIGHT,
    ),
    **dict.fromkeys(
        ("consensus_parameters_version", "state_transition_bytecode_version"), _HEIGHT
    ),
    **{f"is_{tx_type}": scalar_codec("BOOLEAN") for tx_type in TRANSACTION_TYPES},
    **dict.fromkeys(
        ("input_asset_ids", "input_contracts", "proof_set", "witnesses"),
        array_codec(BYTES_CODEC),
    ),
    "time": scalar_codec("BIGINT"),
    "result": _SCRIPT_RESULT_CODEC,
    "reason": struct_codec({"reason": _INDEX, "instruction": scalar_codec("BIGINT")}),
    "tx_pointer": struct_codec({"block_height": _HEIGHT, "tx_index": _INDEX}),
    "utxo_id": struct_codec({"tx_id": BYTES_CODEC, "output_index": _INDEX}),
    "policies": struct_codec(dict.fromkeys(POLICY_TYPES, _WORD)),
    "storage_slots": array_codec(
        struct_codec({"slot_key": BYTES_CODEC, "slot_value": BYTES_CODEC})
    ),
}

# The keys of each tagged variant, in serialization order.
_INPUT_KEYS = {
    "Contract": "balance_root contract_id state_root tx_pointer utxo_id".split(),
    "Coin": """amount asset_id owner predicate predicate_data predicate_gas_used tx_pointer utxo_id
        witness_index""".split(),
    "Message": """amount data nonce predicate predicate_length predicate_data predicate_gas_used
        predicate_data_length recipient sender witness_index""".split(),
}
_PURPOSE_KEYS = {
    "ConsensusParameters": ("witness_index", "checksum"),
    "StateTransition": ("root",),
}
_MESSAGE_KEYS = ("sender", "recipient", "nonce", "amount", "data", "da_height")
_HEADER_KEYS = """application_hash consensus_parameters_version da_height event_inbox_root id height
    message_outbox_root message_receipt_count prev_root state_transition_bytecode_version time transactions_count
    transactions_root version""".split()


def _get_field_codec(key: str) -> JsonCodec:
    return _FIELD_CODECS.get(
        key,
        (
            _INDEX
            if key.endswith(("_index", "_length", "_count", "_number"))
            else BYTES_CODEC
        ),
    )


def _fields(*keys: str) -> dict[str, JsonCodec]:
    return {key: _get_field_codec(key) for key in keys}


def _build_variant_codec(spec: shapes.RecordSpec) -> JsonCodec:
    return tagged_union_codec(
        {tag: variant.keys for tag, variant in spec.variants.items()}, _get_field_codec
    )


_CONSENSUS_CODEC = _build_variant_codec(shapes.CONSENSUS_SPEC)

TRANSACTION_CODEC = struct_codec(
    {
        **_fields(
            "id", "type", "status", *(f"is_{tx_type}" for tx_type in TRANSACTION_TYPES)
        ),
        **_fields(
            *unnest.TRANSACTION_BINARY_FIELDS,
            *unnest.TRANSACTION_UNSIGNED_FIELDS,
            *unnest.TRANSACTION_SECTION_FIELDS,
        ),
        **_fields("bytecode_witness_index", "tx_pointer", "policies", "maturity"),
        "upgrade_purpose": tagged_union_codec(_PURPOSE_KEYS, _get_field_codec),
        "input_contract": struct_codec(_fields(*_INPUT_KEYS["Contract"])),
        "output_contract": struct_codec(
            _fields(*shapes.OUTPUT_SPEC.variants["Contract"].keys)
        ),
        **_fields(
            "script_length",
            "script_data_length",
            *(f"{name}_count" for name in unnest.TRANSACTION_ARRAY_FIELDS),
        ),
        **_fields(
            "input_asset_ids",
            "input_contracts",
            "storage_slots",
            "proof_set",
            "witnesses",
        ),
        "inputs": array_codec(tagged_union_codec(_INPUT_KEYS, _get_field_codec)),
        "outputs": array_codec(_build_variant_codec(shapes.OUTPUT_SPEC)),
        "receipts": array_codec(_build_variant_codec(shapes.RECEIPT_SPEC)),
    }
)
MESSAGE_CODEC = struct_codec(
    _fields("type", *_MESSAGE_KEYS, "block_height", "message_index")
)
ENVELOPE_CODEC = struct_codec(
    {
        "block": struct_codec(
            {
                "consensus": _CONSENSUS_CODEC,
                "header": struct_codec(_fields(*_HEADER_KEYS)),
                **_fields("height", "id", "transaction_count", "version", "producer"),
            }
        ),
        "transactions": array_codec(TRANSACTION_CODEC),
        "metadata": struct_codec(
            {
                **_fields(
                    "chain_id", "base_asset_id", "block_producer", "block_height"
                ),
                "consensus": _CONSENSUS_CODEC,
            }
        ),
        "namespace": TEXT_CODEC,
        "events": array_codec(
            tagged_union_codec(
                dict.fromkeys(unnest.MESSAGE_EVENT_TYPES, _MESSAGE_KEYS),
                _get_field_codec,
                tag="kind",
            )
        ),
    }
)


def transactions(blocks_df: DataFrame) -> DataFrame:
    """Return the `block_height`, `tx_index` and `TRANSACTION_CODEC` document of each transaction that has a status."""
    pairs_df = blocks_df.select(
        col("height").alias("block_height"),
        posexplode(_pairs()).alias("tx_index", "pair"),
    )
    return pairs_df.select(
        "block_height",
        "tx_index",
        _build_transaction_document(col("pair")).alias("document"),
    )


def messages(blocks_df: DataFrame) -> DataFrame:
    """Return a `MESSAGE_CODEC` document for each imported or consumed bridge message."""
    return unnest.messages(blocks_df).select(F.struct("*").alias("document"))


def envelopes(blocks_df: DataFrame, chain_id: int, namespace: str | None) -> DataFrame:
    """Return an `ENVELOPE_CODEC` document for each block."""
    block = record(
        consensus="consensus",
        header=_with_fields(
            col("header"),
            {"height": col("height"), "time": tai64_to_unix("header.tai64")},
        ),
        height="height",
        id="header.id",
        transaction_count=array_size_or_zero("transactions"),
        version="header.version",
        producer="producer",
    )
    metadata = record(
        chain_id=lit(chain_id),
        base_asset_id=lit(BASE_ASSET),
        block_producer="producer",
        block_height="height",
        consensus="consensus",
    )
    tx_documents = transform(_pairs(), _build_transaction_document)
    columns = alias_columns(
        block=block,
        transactions=tx_documents,
        metadata=metadata,
        namespace=lit(namespace).cast("string"),
    )
    return blocks_df.select(F.struct(*columns, "events").alias("document"))


def _pairs() -> Column:
    pair_count = least(
        array_size_or_zero("transactions"), array_size_or_zero("statuses")
    )
    return F.slice(arrays_zip("transactions", "statuses"), 1, pair_count)


def _with_fields(struct: Column, fields: Mapping[str, Column]) -> Column:
    for name, value in fields.items():
        struct = struct.withField(name, value)
    return struct


def _transform_structs(
    items: Column, derive_fields: Callable[[Column], Mapping[str, Column]]
) -> Column:
    return transform(
        coalesce_empty_array(items),
        lambda item: _with_fields(item, derive_fields(item)),
    )


def _build_transaction_document(pair: Column) -> Column:
    """Enrich a feed transaction with its status and the fields that consumers would otherwise have to derive."""
    tx = pair["transactions"]
    status = pair["statuses"]
    is_chargeable = tx["type"] != "mint"
    inputs = tx["inputs"]
    derived_fields = {
        "id": status["id"],
        "status": lower(status["result"]),
        **{f"is_{tx_type}": tx["type"] == tx_type for tx_type in TRANSACTION_TYPES},
        **{
            f"{name}_count": array_size_or_zero(tx[name])
            for name in unnest.TRANSACTION_ARRAY_FIELDS
        },
        **{
            f"{name}_length": octet_length(tx[name])
            for name in ("script", "script_data")
        },
        "maturity": when(
            is_chargeable, coalesce_zero(low_u32(tx["policies"]["maturity"]))
        ),
        "input_asset_ids": unnest.input_asset_ids(tx["type"], inputs),
        "input_contracts": when(
            is_chargeable, sort_array(array_distinct(unnest.input_contract_ids(inputs)))
        ),
        "inputs": _transform_structs(inputs, _derive_input_fields),
        "outputs": _transform_structs(tx["outputs"], _derive_output_fields),
        "receipts": _transform_structs(status["receipts"], _derive_receipt_fields),
    }
    return _with_fields(tx, derived_fields)


def _derive_input_fields(item: Column) -> dict[str, Column]:
    normalized = unnest.input_fields(item)
    predicate_fields = ("predicate", "predicate_data")
    return {
        **{
            name: normalized[name]
            for name in ("data", *predicate_fields, "witness_index")
        },
        **{
            f"{name}_length": when(
                normalized["type"] == "message", octet_length(normalized[name])
            )
            for name in predicate_fields
        },
        "predicate_gas_used": when(item["type"].endswith("_signed"), 0).otherwise(
            item["predicate_gas_used"]
        ),
        "type": initcap(normalized["type"]),
    }


def _derive_output_fields(item: Column) -> dict[str, Column]:
    tag_by_type = {
        variant.name: tag for tag, variant in shapes.OUTPUT_SPEC.variants.items()
    }
    return {
        "type": map_values_by_lookup(item["type"], tag_by_type),
        "to": item["to_id"],
    }


def _derive_receipt_fields(item: Column) -> dict[str, Column]:
    return {
        "to": item["to_id"],
        "is": item["instr_start"],
        "reason": when(
            item["type"] == "panic",
            record(reason=item["reason"], instruction=item["instruction"]),
        ),
        "result": when(
            item["result"].isNotNull(),
            record(name=item["result"], code=item["failure_code"]),
        ),
    }
