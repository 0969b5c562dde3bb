"""Transform deduplicated blocks into lake table rows without a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, octet_length, transform, when

from ledgerloom.functions.binary import to_hex, format_utxo_id
from ledgerloom.functions.columns import (
    ColumnOrName,
    camel_case_keys,
    array_size_or_zero,
    alias_columns,
    coalesce_empty_array,
    record,
)
from ledgerloom.functions.integers import wrap_u64
from ledgerloom.functions.names import encode_script_result
from ledgerloom.functions.times import tai64_to_unix
from ledgerloom.lake.schema import INPUT_LIST_FIELDS, OUTPUT_LIST_FIELDS, TABLES
from ledgerloom.operators import unnest
from ledgerloom.sources.tables import conform_to_schema
from ledgerloom.vocabulary import TRANSACTION_TYPES

_HEADER_PASSTHROUGH_FIELDS = (
    "id",
    "version",
    "application_hash",
    "event_inbox_root",
    "message_outbox_root",
    "prev_root",
    "transactions_root",
    "consensus_parameters_version",
    "state_transition_bytecode_version",
    "message_receipt_count",
    "da_height",
)

# Feed fields required by `nested_columns`.
NESTED_FIELDS = (
    "type",
    "policies",
    "tx_pointer",
    "upgrade_purpose",
    "input_contract",
    "output_contract",
    *unnest.TRANSACTION_ARRAY_FIELDS,
)

_RECEIPT_BINARY_FIELDS = (
    "asset_id",
    "digest",
    "nonce",
    "recipient",
    "sender",
    "sub_id",
)
_RECEIPT_NUMERIC_FIELDS = (
    "amount",
    "gas",
    "gas_used",
    "param1",
    "param2",
    "val",
    "ptr",
    "len",
    "ra",
    "rb",
    "rc",
    "rd",
)


def block_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per block. The transaction count comes from the transactions array, not the header."""
    return conform_to_schema(blocks.select(*_block_columns()), TABLES["blocks"].schema)


def transaction_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per transaction that has a status, with the block metadata columns first."""
    transactions = unnest.transactions(blocks, *unnest.PLAIN_FIELDS, *NESTED_FIELDS)
    return conform_to_schema(
        transactions.select(*_transaction_columns()), TABLES["transactions"].schema
    )


def receipt_rows(blocks: DataFrame) -> DataFrame:
    """Return one row per receipt, with block metadata. An unknown script result fails the job."""
    return conform_to_schema(
        unnest.receipts(blocks).select(*_receipt_columns()), TABLES["receipts"].schema
    )


def lake_rows(blocks: DataFrame) -> dict[str, DataFrame]:
    """Return all three tables, keyed by name. Each reads its own columns from `blocks`, so nothing is cached."""
    return {
        "blocks": block_rows(blocks),
        "transactions": transaction_rows(blocks),
        "receipts": receipt_rows(blocks),
    }


# Building these wide projections takes longer than writing a small batch, so memoize them across micro-batches.
@cache
def _block_columns() -> list[Column]:
    return alias_columns(
        height="height",
        time=tai64_to_unix("header.tai64"),
        **camel_case_keys(
            {name: f"header.{name}" for name in _HEADER_PASSTHROUGH_FIELDS}
        ),
        transactionsCount=array_size_or_zero("transactions.type"),
        consensusType="consensus.type",
        poaConsensusDataSignature=when(
            col("consensus.type") != "Genesis", col("consensus.signature")
        ),
        producer="producer",
    )


@cache
def _transaction_columns() -> list[Column]:
    return alias_columns(
        **scalar_columns(),
        **nested_columns(),
        inputs=build_typed_inputs(),
        outputs=build_typed_outputs(),
    )


@cache
def _receipt_columns() -> list[Column]:
    receipt_type = col("type")
    return alias_columns(
        blockTime="block_seconds",
        blockHeight="block_height",
        blockVersion="block_version",
        blockProducer="block_producer",
        transactionId="tx_id",
        txIndex="tx_index",
        receiptIndex="receipt_index",
        receiptType=receipt_type,
        contractId=unnest.executing_contract_id(),
        id=to_hex("id"),
        data=to_hex("data"),
        to=when(receipt_type.isin("call", "transfer"), col("to_id")),
        toAddress=when(receipt_type == "transfer_out", to_hex("to_id")),
        reasonReason="reason",
        reasonInstruction="instruction",
        result=when(
            receipt_type == "script_result",
            encode_script_result("result", "failure_code"),
        ),
        **camel_case_keys({name: name for name in _RECEIPT_BINARY_FIELDS}),
        **camel_case_keys({name: wrap_u64(name) for name in _RECEIPT_NUMERIC_FIELDS}),
        **{"is": wrap_u64("instr_start")},
    )


def scalar_columns() -> dict[str, ColumnOrName]:
    """Return the scalar column expressions for the transactions table."""
    return camel_case_keys(
        {
            "block_height": "block_height",
            "tx_index": "tx_index",
            "block_time": "block_seconds",
            **{
                name: name
                for name in ("block_id", "block_version", "block_producer", "type")
            },
            "id": "tx_id",
            "status": lower("result"),
            "bytecode_witness_index": unnest.upload_witness_index().cast("long"),
            "maturity": unnest.effective_maturity(),
            **{name: name for name in unnest.TRANSACTION_BINARY_FIELDS},
            **{name: wrap_u64(name) for name in unnest.TRANSACTION_UNSIGNED_FIELDS},
            **{
                name: col(name).cast("long")
                for name in unnest.TRANSACTION_SECTION_FIELDS
            },
            **{
                f"{name}_length": octet_length(name).cast("long")
                for name in ("script", "script_data")
            },
            **{
                f"{name}_count": array_size_or_zero(name).cast("long")
                for name in unnest.TRANSACTION_ARRAY_FIELDS
            },
            **{
                f"is_{tx_type}": col("type") == tx_type for tx_type in TRANSACTION_TYPES
            },
        }
    )


def nested_columns() -> dict[str, ColumnOrName]:
    """Return the array and struct column expressions for transactions, excluding typed inputs and outputs."""
    policies = unnest.policy_fields()
    mint_input = col("input_contract")
    mint_output = col("output_contract")
    purpose = record(
        purposeType="upgrade_purpose.type",
        witnessIndex=col("upgrade_purpose.witness_index").cast("long"),
        checksum="upgrade_purpose.checksum",
        root="upgrade_purpose.root",
    )
    return {
        "txPointer": _build_tx_pointer(col("tx_pointer")),
        "inputAssetIds": unnest.input_asset_ids(),
        "inputContracts": when(
            array_size_or_zero("inputs") > 0, unnest.input_contract_ids()
        ),
        "witnesses": "witnesses",
        "proofSet": "proof_set",
        "storageSlots": transform(
            "storage_slots",
            lambda slot: record(key=slot["slot_key"], value=slot["slot_value"]),
        ),
        "policies": when(
            col("type") != "mint",
            record(**camel_case_keys(dict(sorted(policies.items())))),
        ),
        "upgradePurpose": when(col("upgrade_purpose").isNotNull(), purpose),
        "inputContract": when(
            mint_input.isNotNull(), _build_contract_input(mint_input)
        ),
        "outputContract": when(
            mint_output.isNotNull(), _build_contract_output(mint_output)
        ),
    }


def build_input_types() -> Column:
    """Build the array of input types, used to recover the original order across the typed arrays."""
    return transform(coalesce_empty_array("inputs"), unnest.input_type)


def output_types() -> Column:
    """Build the array of output types, used to recover the original order across the typed arrays."""
    return coalesce_empty_array("outputs.type")


def build_typed_inputs() -> Column:
    """Build a struct of three typed input arrays plus `inputTypes`. The arrays are never null."""
    builders = {
        "contract": _build_contract_input,
        "coin": _build_coin_input,
        "message": _build_message_input,
    }
    arrays = {
        name: transform(unnest.inputs_of_type(input_type), builders[input_type])
        for input_type, name in INPUT_LIST_FIELDS.items()
    }
    return record(**arrays, inputTypes=build_input_types())


def build_typed_outputs() -> Column:
    """Build a struct of five typed output arrays plus `outputTypes`. The arrays are never null."""

    def build_array(output_type: str, builder: Callable[[Column], Column]) -> Column:
        return transform(
            F.filter(
                coalesce_empty_array("outputs"),
                lambda item: item["type"] == output_type,
            ),
            builder,
        )

    builders = {
        "contract": _build_contract_output,
        "contract_created": _build_created_contract_output,
    }
    arrays = {
        name: build_array(output_type, builders.get(output_type, _build_coin_output))
        for output_type, name in OUTPUT_LIST_FIELDS.items()
    }
    return record(**arrays, outputTypes=output_types())


def _build_tx_pointer(pointer: Column) -> Column:
    return when(
        pointer.isNotNull(),
        record(blockHeight=pointer["block_height"], txIndex=pointer["tx_index"]),
    )


def _build_contract_input(item: Column) -> Column:
    return record(
        balanceRoot=item["balance_root"],
        contractId=item["contract_id"],
        stateRoot=item["state_root"],
        txPointer=_build_tx_pointer(item["tx_pointer"]),
        utxoId=format_utxo_id(item["utxo_id"]),
    )


def _build_coin_input(item: Column) -> Column:
    fields = unnest.input_fields(item)
    return record(
        amount=fields["amount"],
        assetId=fields["asset_id"],
        owner=fields["owner"],
        predicate=fields["predicate"],
        predicateData=fields["predicate_data"],
        predicateGasUsed=fields["predicate_gas_used"],
        txPointer=_build_tx_pointer(fields["tx_pointer"]),
        utxoId=fields["utxo_id"],
        witnessIndex=fields["witness_index"].cast("long"),
    )


def _build_message_input(item: Column) -> Column:
    fields = unnest.input_fields(item)
    return record(
        amount=fields["amount"],
        data=fields["data"],
        nonce=fields["nonce"],
        predicate=fields["predicate"],
        predicateLength=octet_length(fields["predicate"]).cast("long"),
        predicateData=fields["predicate_data"],
        predicateGasUsed=fields["predicate_gas_used"],
        predicateDataLength=octet_length(fields["predicate_data"]).cast("long"),
        recipient=fields["recipient"],
        sender=fields["sender"],
        witnessIndex=fields["witness_index"].cast("long"),
    )


def _build_coin_output(item: Column) -> Column:
    return record(
        amount=wrap_u64(item["amount"]), assetId=item["asset_id"], to=item["to_id"]
    )


def _build_contract_output(item: Column) -> Column:
    return record(
        balanceRoot=item["balance_root"],
        inputIndex=item["input_index"].cast("long"),
        stateRoot=item["state_root"],
    )


def _build_created_contract_output(item: Column) -> Column:
    return record(contractId=item["contract_id"], stateRoot=item["state_root"])
