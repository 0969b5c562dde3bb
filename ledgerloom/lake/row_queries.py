"""Flattened views of the lake tables, with binary columns hex-encoded and arrays joined or exploded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    concat,
    inline,
    lit,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from ledgerloom.functions.binary import to_hex, hex_encode_binary_columns
from ledgerloom.functions.columns import alias_columns, record
from ledgerloom.lake import rows
from ledgerloom.lake.schema import INPUT_LIST_FIELDS, OUTPUT_LIST_FIELDS, TABLES
from ledgerloom.operators import unnest
from ledgerloom.sources.feed import read_blocks

_INPUT_ENTRY_SCHEMA = """
    utxoId STRING, txPointer STRUCT<blockHeight BIGINT, txIndex INT>, contractId BINARY, balanceRoot BINARY,
    stateRoot BINARY, amount BIGINT, assetId BINARY, owner BINARY, sender BINARY, recipient BINARY,
    nonce BINARY, data BINARY, predicate BINARY, predicateData BINARY, predicateGasUsed BIGINT,
    predicateLength BIGINT, predicateDataLength BIGINT, witnessIndex BIGINT"""
_OUTPUT_ENTRY_SCHEMA = """
    outputIndex INT, amount BIGINT, assetId BINARY, `to` BINARY, inputIndex BIGINT, balanceRoot BINARY,
    stateRoot BINARY, contractId BINARY"""


def lake_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's block rows, one per height in the feed."""
    return hex_encode_binary_columns(rows.block_rows(read_blocks(spark, data_dir)))


def lake_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scalar columns of the lake's transactions table."""
    scalars = rows.scalar_columns()
    column_order = [
        "blockHeight",
        "txIndex",
        *StructType.fromDDL(TABLES["transactions"].schema).names,
    ]
    transactions = unnest.transactions(
        read_blocks(spark, data_dir), *unnest.PLAIN_FIELDS
    )
    return hex_encode_binary_columns(
        transactions.select(
            *alias_columns(
                **{name: scalars[name] for name in column_order if name in scalars}
            )
        )
    )


def lake_transaction_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested transaction columns, formatting arrays as comma-separated strings."""
    transactions = _select_transactions(
        spark,
        data_dir,
        rows.NESTED_FIELDS,
        inputTypes=rows.build_input_types(),
        outputTypes=rows.output_types(),
        **rows.nested_columns(),
    )
    array_columns = {
        "inputTypes": "inputTypes",
        "outputTypes": "outputTypes",
        **{
            name: transform(name, to_hex)
            for name in ("inputContracts", "inputAssetIds", "witnesses", "proofSet")
        },
        "storageSlots": transform(
            "storageSlots",
            lambda slot: concat(to_hex(slot["key"]), lit(":"), to_hex(slot["value"])),
        ),
    }
    columns = alias_columns(
        **{name: array_join(values, ",") for name, values in array_columns.items()},
        tip="policies.tip",
        witnessLimit="policies.witnessLimit",
        maxFee="policies.maxFee",
        policyMaturity="policies.maturity",
        purposeType="upgradePurpose.purposeType",
        purposeWitnessIndex="upgradePurpose.witnessIndex",
        purposeChecksum=to_hex("upgradePurpose.checksum"),
        purposeRoot=to_hex("upgradePurpose.root"),
        txPointer=_format_pointer(),
    )
    return transactions.select("blockHeight", "txIndex", *columns)


def lake_transaction_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each transaction's three typed input arrays into one row per input."""
    transactions = _select_transactions(
        spark, data_dir, ("inputs",), inputs=rows.build_typed_inputs()
    )
    input_arrays = transactions.select(
        "blockHeight",
        "txIndex",
        *(f"inputs.{name}" for name in INPUT_LIST_FIELDS.values()),
    )
    return hex_encode_binary_columns(
        _explode_typed_lists(input_arrays, _INPUT_ENTRY_SCHEMA).withColumn(
            "txPointer", _format_pointer()
        )
    )


def lake_transaction_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the five typed output arrays into one row per output, recovering its index from `outputTypes`."""

    def add_output_index(output_type: str, name: str) -> Column:
        indexes = array_compact(
            transform("outputs.outputTypes", lambda x, i: when(x == output_type, i))
        )
        return zip_with(
            f"outputs.{name}", indexes, lambda item, i: item.withField("outputIndex", i)
        ).alias(name)

    transactions = _select_transactions(
        spark, data_dir, ("outputs",), outputs=rows.build_typed_outputs()
    )
    output_arrays = transactions.select(
        "blockHeight",
        "txIndex",
        *(add_output_index(*pair) for pair in OUTPUT_LIST_FIELDS.items()),
    )
    return hex_encode_binary_columns(
        _explode_typed_lists(output_arrays, _OUTPUT_ENTRY_SCHEMA).withColumnRenamed(
            "to", "toAddress"
        )
    )


def lake_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake's receipt rows, with `is` renamed to `instrStart` and `to` to `toContract`."""
    receipts = rows.receipt_rows(read_blocks(spark, data_dir))
    metadata_columns = (
        "blockTime",
        "blockVersion",
        "blockProducer",
        "transactionId",
        "receiptType",
    )
    reordered = receipts.select(
        *dict.fromkeys(
            [*TABLES["receipts"].order, *metadata_columns, *receipts.columns]
        )
    )
    return hex_encode_binary_columns(
        reordered.withColumnsRenamed({"is": "instrStart", "to": "toContract"})
    )


def _select_transactions(
    spark: SparkSession, data_dir: str, fields: tuple[str, ...], **columns: Column
) -> DataFrame:
    transactions = unnest.transactions(read_blocks(spark, data_dir), *fields)
    return transactions.select(
        *alias_columns(blockHeight="block_height", txIndex="tx_index", **columns)
    )


def _format_pointer() -> Column:
    height, index = (
        col(f"txPointer.{name}").cast("string") for name in ("blockHeight", "txIndex")
    )
    return concat(height, lit("-"), index)


def _explode_typed_lists(df: DataFrame, entry_schema: str) -> DataFrame:
    """Explode arrays of different struct types into rows with a common schema, in a single pass."""
    target_schema = StructType.fromDDL(entry_schema)

    def conform_array(name: str) -> Column:
        source_fields = df.schema[name].dataType.elementType.names

        def conform_element(item: Column, index: Column) -> Column:
            fields = {
                f.name: (
                    item[f.name]
                    if f.name in source_fields
                    else lit(None).cast(f.dataType)
                )
                for f in target_schema
            }
            return record(listName=lit(name), listIndex=index, **fields)

        return transform(name, conform_element)

    key_columns = df.columns[:2]
    array_columns = df.columns[2:]
    return df.select(*key_columns, inline(concat(*map(conform_array, array_columns))))
