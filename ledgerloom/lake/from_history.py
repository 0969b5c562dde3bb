"""Migrate the relational history to the lake. Lake columns that the history lacks are left null."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_set,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sort_array,
    unix_seconds,
    upper,
    when,
)

from ledgerloom.functions.binary import from_hex, to_hex
from ledgerloom.functions.columns import (
    alias_columns,
    collect_true_names,
    coalesce_empty_array,
    map_values_by_lookup,
    record,
)
from ledgerloom.functions.integers import low_u32
from ledgerloom.functions.names import parse_enum_name, parse_script_result
from ledgerloom.lake.ranges import BATCH_SIZE, RangeGrid
from ledgerloom.lake.schema import INPUT_LIST_FIELDS, OUTPUT_LIST_FIELDS, TABLES
from ledgerloom.lake.store import Lake
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure
from ledgerloom.sources.heights import get_height_range
from ledgerloom.sources.history import TRANSACTION_CHILD_TABLES, History, hex_size
from ledgerloom.sources.tables import conform_to_schema, save_tables
from ledgerloom.vocabulary import CONSENSUS_TYPES, TRANSACTION_TYPES

_TYPED_LIST_FIELDS = {"inputs": INPUT_LIST_FIELDS, "outputs": OUTPUT_LIST_FIELDS}
_VARIABLE_LENGTH_HEX_COLUMNS = ("script", "script_data", "predicate", "data")


def export_history(
    history: History, lake: Lake, quarantine_path: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Write blocks, transactions and receipts in ranges of `batch_size` heights, starting at the lowest block.

    Rows with a missing parent block or transaction, and inputs and outputs of an unknown type, are excluded.
    Malformed hex becomes null in the lake's binary columns. All affected rows are copied unchanged, with a `reason`,
    to new tables under `quarantine_path`. Returns the lake's receipts with their source `tx_id`.
    """
    sources = _join_parents(history)
    save_tables(
        quarantine_path,
        **{
            table: _find_invalid_rows(table, df, history)
            for table, df in sources.items()
        },
    )

    valid_tables = {
        table: df.filter(isnull("missing")).distinct() for table, df in sources.items()
    }
    inputs_and_outputs = [
        _collect_inputs(sources["inputs"]),
        _collect_outputs(sources["outputs"]),
    ]
    tables = {
        "blocks": _build_block_rows(valid_tables["blocks"]),
        "transactions": _build_transaction_rows(
            valid_tables["transactions"], *inputs_and_outputs
        ),
        "receipts": _build_receipt_rows(valid_tables["receipts"]),
    }
    grid = RangeGrid(
        get_height_range(history.stored("blocks"), "block_height").first, batch_size
    )
    lake.write(
        {
            name: grid.assign(conform_to_schema(tables[name], spec.schema), spec.height)
            for name, spec in TABLES.items()
        }
    )
    return tables["receipts"]


def _join_parents(history: History) -> dict[str, DataFrame]:
    """Label each stored row with its `missing` parent, if any, and add block details to transactions and receipts.

    Missing and orphaned transactions are found by ID alone. They are usually few enough to broadcast, which
    avoids shuffling full receipt rows by transaction.
    """
    block_columns = alias_columns(
        blockTime=unix_seconds("block_time"),
        blockVersion=upper("version"),
        blockProducer=_bytes("producer_address"),
    )
    blocks = measure(
        history.stored("blocks").select("block_height", *block_columns).distinct()
    )
    missing_block = when(isnull("blockTime"), "block")
    transactions = lookup_join(
        history.stored("transactions"), blocks, ["block_height"], "left"
    )

    referenced_tx_ids = union_all(
        history.stored(table).select("tx_id") for table in TRANSACTION_CHILD_TABLES
    ).distinct()
    parents = referenced_tx_ids.join(
        transactions.select("tx_id", "block_height", "blockTime").distinct(),
        "tx_id",
        "left",
    )
    missing_parent = (
        when(isnull("block_height"), "transaction").otherwise("block").alias("missing")
    )
    orphaned_tx_ids = measure(
        parents.filter(isnull("blockTime")).select("tx_id", missing_parent)
    )
    children = {
        table: lookup_join(history.stored(table), orphaned_tx_ids, ["tx_id"], "left")
        for table in TRANSACTION_CHILD_TABLES
    }

    # Receipts are standalone rows in the lake, so each needs its own block rather than its transaction's block.
    receipts = lookup_join(children["receipts"], blocks, ["block_height"], "left")
    return children | {
        "blocks": history.stored("blocks").withColumn(
            "missing", lit(None).cast("string")
        ),
        "transactions": transactions.withColumn("missing", missing_block),
        "receipts": receipts.withColumn(
            "missing",
            missing_block.when(col("missing") == "transaction", "transaction"),
        ),
    }


def _find_invalid_rows(table: str, df: DataFrame, history: History) -> DataFrame:
    columns = history.stored(table).columns
    hex_columns = [
        name
        for name in columns
        if hex_size(name) or name in _VARIABLE_LENGTH_HEX_COLUMNS
    ]
    violations = {
        **{
            f"missing {parent}": col("missing") == parent
            for parent in ("block", "transaction")
        },
        "unknown type": (
            parse_enum_name("type", _TYPED_LIST_FIELDS[table]).isNull()
            if table in _TYPED_LIST_FIELDS
            else lit(False)
        ),
        **{
            f"malformed {name}": isnotnull(name) & _bytes(name).isNull()
            for name in hex_columns
        },
    }
    reason = array_join(collect_true_names(violations), ", ").alias("reason")
    return df.select(*columns, reason).filter("reason != ''").distinct()


def _bytes(column: str) -> Column:
    return from_hex(column, hex_size(column))


def _collect_inputs(inputs: DataFrame) -> DataFrame:
    entry = record(
        index="input_index",
        type=parse_enum_name("type", INPUT_LIST_FIELDS),
        amount="amount",
        assetId=_bytes("asset_id"),
        owner=_bytes("owner_id"),
        contractId=_bytes("contract_id"),
        utxoId=to_hex(_bytes("utxo_id")),
        sender=_bytes("sender_address"),
        recipient=_bytes("recipient_address"),
        nonce=_bytes("nonce"),
        predicate=_bytes("predicate"),
        predicateLength=octet_length(_bytes("predicate")),
        predicateGasUsed="predicate_gas_used",
        witnessIndex="witness_index",
    )
    return inputs.groupBy("tx_id").agg(sort_array(collect_set(entry)).alias("inputs"))


def _collect_outputs(outputs: DataFrame) -> DataFrame:
    entry = record(
        index="output_index",
        type=parse_enum_name("type", OUTPUT_LIST_FIELDS),
        amount="amount",
        assetId=_bytes("asset_id"),
        to=_bytes("to_address"),
        inputIndex="input_index",
        contractId=_bytes("contract_id"),
        stateRoot=_bytes("state_root"),
    )
    return outputs.groupBy("tx_id").agg(sort_array(collect_set(entry)).alias("outputs"))


def _split_by_type(
    array_column: str, fields_by_type: Mapping[str, str], types_field: str
) -> Column:
    """Split entries into per-type arrays and list their types. `conform_to_schema` later drops other types' fields."""

    def filter_by_type(entry_type: str) -> Column:
        return F.filter(
            coalesce_empty_array(array_column),
            lambda entry: entry["type"] == entry_type,
        )

    known_types = array_compact(coalesce_empty_array(f"{array_column}.type"))
    return record(
        **{
            name: filter_by_type(entry_type)
            for entry_type, name in fields_by_type.items()
        },
        **{types_field: known_types},
    )


def _build_block_rows(blocks: DataFrame) -> DataFrame:
    columns = alias_columns(
        height="block_height",
        time=unix_seconds("block_time"),
        transactionsCount="header_transactions_count",
        transactionsRoot=_bytes("header_transactions_root"),
        applicationHash=_bytes("header_application_hash"),
        daHeight="block_da_height",
        messageReceiptCount="header_message_receipt_count",
        prevRoot=_bytes("header_prev_root"),
        version=upper("version"),
        consensusType=map_values_by_lookup(
            parse_enum_name("consensus_type", CONSENSUS_TYPES), CONSENSUS_TYPES
        ),
        poaConsensusDataSignature=_bytes("consensus_signature"),
        producer=_bytes("producer_address"),
    )
    return blocks.select(*columns)


def _build_transaction_rows(
    transactions: DataFrame, inputs: DataFrame, outputs: DataFrame
) -> DataFrame:
    null_long = lit(None).cast("long")
    policies = record(
        maturity=null_long, maxFee="max_fee", tip="tip", witnessLimit=null_long
    )
    columns = alias_columns(
        blockHeight="block_height",
        txIndex="tx_index",
        id=_bytes("tx_id"),
        bytecodeRoot=_bytes("bytecode_root"),
        blobId=_bytes("blob_id"),
        mintAmount="mint_amount",
        mintAssetId=_bytes("mint_asset_id"),
        mintGasPrice="mint_gas_price",
        scriptGasLimit="script_gas_limit",
        subsectionIndex="subsection_index",
        subsectionsNumber="subsections_number",
        policies=when(col("type") != "mint", policies),
        script=_bytes("script"),
        scriptData=_bytes("script_data"),
        witnessesCount="witnesses_count",
        inputsCount="inputs_count",
        outputsCount="outputs_count",
        inputs=_split_by_type("inputs", INPUT_LIST_FIELDS, "inputTypes"),
        outputs=_split_by_type("outputs", OUTPUT_LIST_FIELDS, "outputTypes"),
        **{
            f"is{tx_type.capitalize()}": col("type") == tx_type
            for tx_type in TRANSACTION_TYPES
        },
    )
    joined = transactions.join(inputs, "tx_id", "left").join(outputs, "tx_id", "left")
    return joined.select(
        "blockTime", "blockVersion", "blockProducer", "status", "type", *columns
    ).withColumns(
        {
            "scriptLength": octet_length("script"),
            "scriptDataLength": octet_length("scriptData"),
        }
    )


def _build_receipt_rows(receipts: DataFrame) -> DataFrame:
    contract_id = coalesce("contract_id", "from_contract_id")
    columns = alias_columns(
        blockHeight="block_height",
        txIndex="tx_index",
        receiptIndex="receipt_index",
        transactionId=_bytes("tx_id"),
        receiptType="type",
        contractId=from_hex(contract_id, hex_size("contract_id")),
        id=when(~col("type").isin("mint", "burn"), contract_id),
        to=_bytes("to_contract_id"),
        toAddress="to_address",
        assetId=_bytes("asset_id"),
        digest=_bytes("digest"),
        nonce=_bytes("nonce"),
        sender=_bytes("sender_address"),
        recipient=_bytes("recipient_address"),
        subId=_bytes("sub_id"),
        gasUsed="gas_used",
        reasonReason="panic_reason",
        reasonInstruction=low_u32("panic_instruction"),
        result=parse_script_result("result"),
        **{"is": "instr_start"},
    )
    passthrough_columns = (
        "amount",
        "data",
        "gas",
        "len",
        "param1",
        "param2",
        "ptr",
        "ra",
        "rb",
        "rc",
        "rd",
        "val",
    )
    return receipts.select(
        "tx_id",
        "blockTime",
        "blockVersion",
        "blockProducer",
        *passthrough_columns,
        *columns,
    )
