"""Entry points that run the lookup queries against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft

from ledgerloom.functions.columns import alias_columns
from ledgerloom.functions.times import is_within_days
from ledgerloom.lookups import blocks, envelopes, requests, summaries
from ledgerloom.lookups.by_id import resolve_lookups
from ledgerloom.lookups.find import find_rows
from ledgerloom.lookups.index import INDEX_KEY, INDEXED_FIELDS, KeyCounts
from ledgerloom.lookups.newest import get_latest_by_key
from ledgerloom.lookups.paging import BUCKET_BITS
from ledgerloom.lookups.search import SEARCH_COLUMNS, SearchLayout
from ledgerloom.operators.grouping import union_all, union_with_label
from ledgerloom.plans.lineage import scratch_folder
from ledgerloom.relational.by_transaction import TransactionStore
from ledgerloom.relational.store import HistoryStore, build_history
from ledgerloom.relational.utxos import UtxoTable
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.heights import get_height_range
from ledgerloom.sources.history import PLACES, TRANSACTION_CHILD_TABLES, History
from ledgerloom.sources.tables import (
    BLOCK_FEED,
    LOOKUP_REQUESTS,
    STATUS_UPDATES,
    save_tables,
)
from ledgerloom.streaming.history_load import start_history_stream


def latest_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored height of each history table and its lag behind the blocks table."""
    return blocks.table_heights(History.read(spark, data_dir))


def latest_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks visible to a role with limited history access, with their transaction counts."""
    return blocks.get_latest_blocks(History.read(spark, data_dir))


def blocks_with_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blocks in the middle half of the stored height range, with their transactions in order."""
    history = History.read(spark, data_dir)
    height_range = get_height_range(history.stored("blocks"), "block_height")
    return blocks.blocks_in_range(history, *height_range.middle_half())


def block_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each stored block as one nested row to the shared scratch folder and summarize the output."""
    envelopes_df = envelopes.assemble_envelopes(History.read(spark, data_dir))
    saved_tables = save_tables(
        scratch_folder(spark, "envelopes"), envelopes=envelopes_df
    )
    return envelopes.summarize_envelopes(saved_tables["envelopes"])


def transaction_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the inputs, outputs and receipts of each transaction."""
    return summaries.transaction_summaries(History.read(spark, data_dir))


def address_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all activity involving each address."""
    return summaries.summarize_addresses(History.read(spark, data_dir))


def block_time_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocks matching the time filter of each block request."""
    block_requests = LOOKUP_REQUESTS.read(spark, data_dir).filter("entity = 'blocks'")
    return requests.time_filter_counts(block_requests, History.read(spark, data_dir))


def transaction_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of each request for transactions by type or status."""
    return _fetch_pages(spark, data_dir, "transactions").drop("entity")


def entity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of each request for inputs, outputs or receipts by address, contract or asset."""
    return _fetch_pages(spark, data_dir, *TRANSACTION_CHILD_TABLES)


def message_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of each request for bridge messages by sender or recipient."""
    return _fetch_pages(spark, data_dir, "messages").drop("entity", "tx_id")


def utxo_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history's coins and the feed into a store, then return the next page of UTXOs per address request."""
    store = HistoryStore(spark, scratch_folder(spark, "history"))
    store.import_history(History.read(spark, data_dir), tables=())
    store.load(read_blocks(spark, data_dir))
    tip = blocks.tip_height(store.history())
    return requests.coin_pages(
        LOOKUP_REQUESTS.read(spark, data_dir), store.utxos.read(), tip
    )


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest receipts and predicate uses for each panic reason, party, predicate and asset."""
    return get_latest_by_key(History.read(spark, data_dir))


def recent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of failed transactions from the history's last week, newest first."""
    history = History.read(spark, data_dir)
    in_last_week = is_within_days(
        "block_time", 7, history.stored("blocks").agg(F.max("block_time")).scalar()
    )
    failed_transactions = find_rows(
        history,
        "transactions",
        in_last_week,
        status="failed",
        newest_first=True,
        limit=requests.MAX_PAGE_SIZE,
    )
    return failed_transactions.select("cursor", "tx_id", "type", "block_time")


def lookup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each paginated request and count the rows it has left to replay."""
    paginated_requests = LOOKUP_REQUESTS.read(spark, data_dir).filter(
        "entity != 'blocks'"
    )
    return requests.backlog(paginated_requests, History.read(spark, data_dir))


def history_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, store and return the row counts per key and height bucket."""
    history, counts = _build_key_counts(spark, data_dir)
    stored_counts = union_all(
        counts.read(table, history.stored(table)) for table in INDEXED_FIELDS
    )
    bucket_columns = alias_columns(
        bucket_start=shiftleft("bucket", BUCKET_BITS),
        row_count="rows",
        last_height="highest",
    )
    return stored_counts.select(*INDEX_KEY, *bucket_columns)


def pages_from_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of each request for any indexed table, using precomputed key counts."""
    history, counts = _build_key_counts(spark, data_dir)
    return requests.pages(LOOKUP_REQUESTS.read(spark, data_dir), history, counts=counts)


def transaction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transaction store, then look up every transaction ID with a status update and every blob ID."""
    history = History.read(spark, data_dir)
    store = TransactionStore(spark, scratch_folder(spark, "by-transaction"))
    store.write(history)
    sources = {
        "tx_id": STATUS_UPDATES.read(spark, data_dir),
        "blob_id": history.stored("transactions"),
    }
    ids_by_field = {
        field: df.select(col(field).alias("field_value")).dropna()
        for field, df in sources.items()
    }
    return resolve_lookups(union_with_label(ids_by_field, "field_name"), store)


def transaction_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a transaction store, stream the feed into it and look up the IDs from the status updates and the feed."""
    store = TransactionStore(spark, scratch_folder(spark, "by-transaction"))
    store.write(History.read(spark, data_dir))
    start_history_stream(BLOCK_FEED.path(data_dir), store).awaitTermination()
    sources = STATUS_UPDATES.read(spark, data_dir), build_history(
        read_blocks(spark, data_dir)
    ).stored("transactions")
    ids = union_all(
        df.select(*alias_columns(field_name=lit("tx_id"), field_value="tx_id"))
        for df in sources
    )
    return resolve_lookups(ids.dropna(), store)


def history_search_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster inputs, outputs and receipts by party, asset and height, and return each row's file number."""
    return _row_file_assignments(_build_search_layout(spark, data_dir))


def search_layout_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search layout, stream the feed into it and return the file number of each existing and new row."""
    layout = _build_search_layout(spark, data_dir)
    start_history_stream(BLOCK_FEED.path(data_dir), layout).awaitTermination()
    return _row_file_assignments(layout)


def coin_search_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the history's UTXOs for searches by address and asset, and return each UTXO's file number."""
    history = History.read(spark, data_dir)
    folder = scratch_folder(spark, "coin-layout")
    utxo_table = UtxoTable(spark, f"{folder}/utxos")
    layout = SearchLayout(spark, folder)
    utxo_table.merge(history.stored("inputs"), history.stored("outputs"))
    layout.write_coins(utxo_table.read().filter("status = 'unspent'"))
    return layout.read("coins").select("utxo_id", *SEARCH_COLUMNS, "file_number")


def history_search_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search layout and measure how much data a search by party, asset or height scans."""
    return _build_search_layout(spark, data_dir).costs()


def _build_key_counts(spark: SparkSession, data_dir: str) -> tuple[History, KeyCounts]:
    history = History.read(spark, data_dir)
    counts = KeyCounts(spark, scratch_folder(spark, "key-counts"))
    counts.refresh(history)
    return history, counts


def _row_file_assignments(layout: SearchLayout) -> DataFrame:
    def read_assignments(table: str) -> DataFrame:
        return layout.read(table).select(
            "tx_id",
            col(PLACES[table][-1]).alias("row_index"),
            *SEARCH_COLUMNS,
            "file_number",
        )

    return union_with_label(
        {table: read_assignments(table) for table in TRANSACTION_CHILD_TABLES}, "entity"
    )


def _build_search_layout(spark: SparkSession, data_dir: str) -> SearchLayout:
    layout = SearchLayout(spark, scratch_folder(spark, "search-layout"))
    layout.write(History.read(spark, data_dir))
    return layout


def _fetch_pages(spark: SparkSession, data_dir: str, *entities: str) -> DataFrame:
    return requests.pages(
        LOOKUP_REQUESTS.read(spark, data_dir), History.read(spark, data_dir), entities
    )
