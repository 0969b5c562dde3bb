"""The latest rows for each value of the lookup columns used by explorers and alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, row_number

from ledgerloom.functions.cursors import cursor
from ledgerloom.lookups.index import INDEX_KEY, build_index_entries
from ledgerloom.lookups.paging import POSITION_COLUMNS
from ledgerloom.lookups.requests import MAX_PAGE_SIZE
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.relational.predicates import extract_stored_uses
from ledgerloom.sources.history import PLACES, History

RECEIPT_FIELDS = (
    "panic_reason",
    "sender_address",
    "recipient_address",
    "from_contract_id",
    "asset_id",
)
PREDICATE_FIELDS = ("predicate_address", "asset_id")


def get_latest_by_key(history: History, limit: int = MAX_PAGE_SIZE) -> DataFrame:
    """Return up to `limit` receipts or predicate uses per field value, newest first, with the total `match_count`.

    Each task shuffles only its local top N rows per value, so no single task has to sort all rows of the base asset.
    """
    receipts = _entries(
        history.stored("receipts"), "receipts", PLACES["receipts"], RECEIPT_FIELDS
    )
    predicates = _entries(
        extract_stored_uses(history.stored("inputs")),
        "predicate_uses",
        PLACES["inputs"],
        PREDICATE_FIELDS,
    )
    entries = checkpoint(receipts.union(predicates))

    newest_first_window = Window.partitionBy(*INDEX_KEY).orderBy(
        *map(desc, (*POSITION_COLUMNS, "row_id"))
    )
    ranked_entries = entries.withColumn(
        "page_position", row_number().over(newest_first_window)
    )
    match_counts = entries.groupBy(*INDEX_KEY).agg(count("*").alias("match_count"))
    output_columns = (
        col("row_id").alias("tx_id"),
        cursor(*POSITION_COLUMNS).alias("cursor"),
        "block_time",
    )
    latest_with_counts = lookup_join(
        ranked_entries.filter(col("page_position") <= limit), match_counts, INDEX_KEY
    )
    return latest_with_counts.select(
        *INDEX_KEY, "page_position", *output_columns, "match_count"
    )


def _entries(
    df: DataFrame, entity: str, position_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Deduplicate rows before exploding them into index entries."""
    deduplicated_df = (
        df.select("tx_id", *position_columns, *fields, "block_time")
        .dropna("all", subset=list(fields))
        .distinct()
    )
    return build_index_entries(
        deduplicated_df, entity, position_columns, fields, "block_time"
    )
