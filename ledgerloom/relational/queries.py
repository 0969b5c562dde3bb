"""Relational jobs that run against a data directory. Any tables they write go to the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null

from ledgerloom.functions.columns import alias_columns
from ledgerloom.operators.grouping import deduplicate_by_key, union_with_label
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.lineage import scratch_folder
from ledgerloom.plans.sizes import spread_file_bytes
from ledgerloom.relational import predicates, rows
from ledgerloom.relational.children import (
    DETAIL_TABLE_BUILDERS,
    LIST_TABLE_BUILDERS,
    policies,
)
from ledgerloom.relational.compaction import compact_receipts, describe_files
from ledgerloom.relational.statuses import write_merged_statuses
from ledgerloom.relational.store import HistoryStore
from ledgerloom.relational.utxos import ORIGIN_COLUMNS, UtxoTable
from ledgerloom.sources.feed import read_blocks, read_both_feeds
from ledgerloom.sources.history import PLACES, History
from ledgerloom.sources.tables import STATUS_UPDATES, save_tables
from ledgerloom.vocabulary import TRANSACTION_TYPES

_ENTRY_COLUMNS = ("table_name", "block_height", "tx_index", "entry_index", "tx_id")


def relational_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's blocks as relational rows, without the header columns that duplicate block columns."""
    return rows.block_rows(read_blocks(spark, data_dir)).drop(
        "header_da_height", "header_version", "header_time"
    )


def relational_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's transactions as relational rows, without payloads, policies and type flags."""
    flag_cols = (f"is_{tx_type}" for tx_type in TRANSACTION_TYPES)
    transactions_df = rows.transaction_rows(read_blocks(spark, data_dir))
    return transactions_df.drop(
        "raw_payload", "script", "script_data", "tip", "max_fee", *flag_cols
    )


def relational_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's inputs as relational rows."""
    return rows.input_rows(read_blocks(spark, data_dir))


def relational_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's outputs as relational rows."""
    return rows.output_rows(read_blocks(spark, data_dir))


def relational_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's receipts as relational rows."""
    return rows.receipt_rows(read_blocks(spark, data_dir))


def relational_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's bridge messages as relational rows."""
    return rows.message_rows(read_blocks(spark, data_dir))


def relational_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policies of the feed's transactions."""
    return policies(read_blocks(spark, data_dir))


def relational_input_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the input asset and input contract child tables and return the union of their rows."""
    tables = _write_child_tables(
        spark, data_dir, "transaction_input_asset_ids", "transaction_input_contracts"
    )
    renames = dict.fromkeys(("asset_id", "contract_id"), "entry_id")
    return union_with_label(
        {name: df.withColumnsRenamed(renames) for name, df in tables.items()},
        "table_name",
    )


def relational_byte_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the witness, storage slot and proof hash child tables and return the union of their rows."""
    tables = _write_child_tables(
        spark,
        data_dir,
        "transaction_witnesses",
        "transaction_storage_slots",
        "transaction_proof_set",
    )
    renames = {
        **dict.fromkeys(("witness_data", "key", "proof_hash"), "entry_data"),
        "value": "slot_value",
    }
    entries_df = union_with_label(
        {name: df.withColumnsRenamed(renames) for name, df in tables.items()},
        "table_name",
    )
    return entries_df.select(
        *_ENTRY_COLUMNS, "entry_data", "slot_value", "witness_data_length", "block_time"
    )


def relational_mint_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mint input and output contract child tables and join them into one row per mint."""
    tables = _write_child_tables(
        spark, data_dir, "transaction_input_contract", "transaction_output_contract"
    )
    input_contract_df, output_contract_df = (
        tables[f"transaction_{side}_contract"].withColumnsRenamed(
            {root: f"{side}_{root}" for root in ("balance_root", "state_root")}
        )
        for side in ("input", "output")
    )
    return input_contract_df.drop("block_time").join(
        output_contract_df.drop("tx_id"), list(PLACES["transactions"])
    )


def relational_predicate_uses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predicates and predicate-to-input link tables, and return the links joined to their predicates."""
    tables = predicates.write_predicate_tables(
        read_blocks(spark, data_dir), scratch_folder(spark, "predicates")
    )
    predicates_df = tables["predicates"].drop("block_time")
    return lookup_join(
        tables["predicate_transactions"], predicates_df, ["predicate_id"], "left"
    ).select(
        *PLACES["inputs"],
        "predicate_id",
        "predicate_address",
        "tx_id",
        "cursor",
        "asset_id",
        "bytecode",
        "first_height",
        "block_time",
    )


def predicate_blob_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each predicate from both feeds with its blob id and upload transaction, if any."""
    return predicates.predicate_blobs(read_both_feeds(spark, data_dir))


def predicate_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the predicate registry from the history and upsert the feed into it."""
    registry = predicates.PredicateRegistry(
        spark, scratch_folder(spark, "predicate-register")
    )
    registry.merge(History.read(spark, data_dir).stored("inputs"), initial=True)
    registry.merge(rows.input_rows(read_blocks(spark, data_dir)))
    return registry.read()


def history_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the history's inputs into a store, load the feed and return the predicate-to-input links."""
    store = HistoryStore(spark, scratch_folder(spark, "history"))
    store.import_history(History.read(spark, data_dir), tables=("inputs",))
    store.load(read_blocks(spark, data_dir))
    predicates_df = store.predicates().select(
        "predicate_id", "predicate_address", "first_height"
    )
    detail_cols = (
        "predicate_id",
        "predicate_address",
        "cursor",
        "asset_id",
        "bytecode",
        "first_height",
        "imported",
    )
    links_df = lookup_join(
        store.read("predicate_transactions"), predicates_df, ["predicate_id"]
    )
    return links_df.select("tx_id", "input_index", *detail_cols)


def utxo_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the UTXO state table from the history and upsert the feed into it."""
    history = History.read(spark, data_dir)
    blocks_df = read_blocks(spark, data_dir)
    table = UtxoTable(spark, scratch_folder(spark, "utxos"))
    table.merge(history.stored("inputs"), history.stored("outputs"))
    table.merge(rows.input_rows(blocks_df), rows.output_rows(blocks_df))
    return table.read().drop(*ORIGIN_COLUMNS)


def status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the status updates into the stored transactions and return each one's old and new status."""
    transactions_df = deduplicate_by_key(
        History.read(spark, data_dir).stored("transactions"), ["tx_id"]
    )
    updates_df = STATUS_UPDATES.read(spark, data_dir)
    merged_df = write_merged_statuses(
        transactions_df, updates_df, scratch_folder(spark, "statuses")
    )
    status_cols = alias_columns(
        old_status="previous_status",
        new_status="status",
        update_id="status_report.update_id",
        changed=~equal_null("previous_status", "status"),
    )
    return merged_df.select("tx_id", *status_cols)


def receipts_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the stored receipts and return statistics for each output file."""
    history = History.read(spark, data_dir)
    return describe_files(
        compact_receipts(history, scratch_folder(spark, "receipts"), spread_file_bytes)
    )


def _write_child_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> dict[str, DataFrame]:
    blocks_df = read_blocks(spark, data_dir)
    builders = LIST_TABLE_BUILDERS | DETAIL_TABLE_BUILDERS
    return save_tables(
        scratch_folder(spark, "children"),
        **{name: builders[name](blocks_df) for name in table_names},
    )
