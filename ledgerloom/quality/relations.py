"""Cross-row checks: key uniqueness, referential integrity and declared counts. A valid history returns no rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from ledgerloom.functions.columns import (
    array_size_or_zero,
    alias_columns,
    coalesce_zero,
)
from ledgerloom.operators.grouping import union_all, union_with_label
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure
from ledgerloom.sources.history import TABLES, TRANSACTION_CHILD_TABLES, History

# Maps each parent table to the child tables that reference its key.
_CHILD_TABLES = {
    "blocks": ("transactions", *TRANSACTION_CHILD_TABLES, "messages"),
    "transactions": TRANSACTION_CHILD_TABLES,
}
_PRECISE_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def find_duplicate_keys(history: History) -> DataFrame:
    """Return all duplicate keys. A `distinct_rows` of 1 indicates a replayed load; more indicates a conflict.

    Keys are counted using only the key columns. Full rows are then compared only for duplicate candidates.
    """
    sources = {
        name: (history.stored(name), table.key) for name, table in TABLES.items()
    }
    sources["spent_coins"] = (
        history.stored_typed("inputs", "coin").dropna(subset="utxo_id"),
        ("utxo_id",),
    )
    # Count hashes to reduce shuffle size. A collision only adds false candidates, which the second pass drops.
    hashed_dfs = {
        name: df.withColumn("key_hash", xxhash64(lit(name), *key))
        for name, (df, key) in sources.items()
    }
    hash_counts = (
        union_all(df.select("key_hash") for df in hashed_dfs.values())
        .groupBy("key_hash")
        .count()
    )
    duplicate_hashes = measure(hash_counts.filter("count > 1").drop("count"))

    row_hash = unhex(sha2(to_json(struct("*"), _PRECISE_TIMESTAMP_OPTIONS), 256))
    candidate_dfs = {
        name: lookup_join(
            hashed_dfs[name], duplicate_hashes, ["key_hash"], "left_semi"
        ).select(
            *alias_columns(key_text=concat_ws("-", *key), content=row_hash),
            "block_height",
        )
        for name, (_, key) in sources.items()
    }
    aggregates = alias_columns(
        row_count=count("*"),
        distinct_rows=count_distinct("content"),
        first_height=F.min("block_height"),
    )
    grouped_by_key = union_with_label(candidate_dfs, "check_name").groupBy(
        "check_name", "key_text"
    )
    return grouped_by_key.agg(*aggregates).filter("row_count > 1")


def summarize_key_uniqueness(df: DataFrame, *key_columns: str) -> DataFrame:
    """Return one row with `key_columns`, `row_count`, and the `distinct_keys` and `repeated_keys` counts."""
    aggregates = alias_columns(
        row_count=coalesce_zero(F.sum("count")),
        distinct_keys=count("*"),
        repeated_keys=count_if(col("count") > 1),
    )
    return (
        df.groupBy(*key_columns)
        .count()
        .agg(lit(",".join(key_columns)).alias("key_columns"), *aggregates)
    )


def orphans(history: History) -> DataFrame:
    """Return the block heights and transaction IDs that child tables reference but parent tables lack."""

    def find_missing_parents(parent_table: str) -> DataFrame:
        (join_key,) = TABLES[parent_table].key
        child_dfs = {
            table: history.rows(table, "block_height")
            for table in _CHILD_TABLES[parent_table]
        }
        grouped_references = union_with_label(child_dfs, "child_table").groupBy(
            "child_table", join_key
        )
        return (
            grouped_references.agg(
                *alias_columns(
                    orphan_rows=count("*"), first_height=F.min("block_height")
                )
            )
            .join(history.rows(parent_table, join_key), join_key, "left_anti")
            .select(
                "child_table",
                *alias_columns(
                    parent_table=lit(parent_table),
                    parent_key=col(join_key).cast("string"),
                ),
                "orphan_rows",
                "first_height",
            )
        )

    return union_all(map(find_missing_parents, _CHILD_TABLES))


def find_feed_count_mismatches(deliveries: DataFrame) -> DataFrame:
    """Return blocks whose header, transactions and statuses disagree on the transaction count."""
    lengths = alias_columns(
        transactions=array_size_or_zero("transactions.type"),
        statuses=array_size_or_zero("statuses.result"),
    )
    blocks = deliveries.select(
        col("height").alias("block_height"), "header.transactions_count", *lengths
    )
    checks = {
        "feed_header": _filter_mismatches(
            blocks, "block_height", col("transactions_count"), col("transactions")
        ),
        "feed_statuses": _filter_mismatches(
            blocks, "block_height", col("transactions"), col("statuses")
        ),
    }
    return union_with_label(checks, "check_name").distinct()


def find_history_count_mismatches(history: History) -> DataFrame:
    """Return blocks and transactions whose declared child count differs from the number of stored child rows."""
    blocks = history.rows(
        "blocks", "header_transactions_count", "header_message_receipt_count"
    )
    transactions = history.rows(
        "transactions", "block_height", "inputs_count", "outputs_count"
    )

    def compare_counts(
        parent_df: DataFrame, count_column: str, child_df: DataFrame
    ) -> DataFrame:
        join_key = parent_df.columns[0]
        counts_df = parent_df.join(
            child_df.groupBy(join_key).count(), join_key, "left"
        ).fillna({"count": 0})
        return _filter_mismatches(counts_df, join_key, col(count_column), col("count"))

    withdrawals = history.typed("receipts", "message_out", "block_height")
    checks = {
        "block_transactions": compare_counts(
            blocks, "header_transactions_count", transactions
        ),
        "block_messages": compare_counts(
            blocks, "header_message_receipt_count", withdrawals
        ),
        "transaction_inputs": compare_counts(
            transactions, "inputs_count", history.rows("inputs", "tx_id")
        ),
        "transaction_outputs": compare_counts(
            transactions, "outputs_count", history.rows("outputs", "tx_id")
        ),
    }
    return union_with_label(checks, "check_name")


def _filter_mismatches(
    df: DataFrame, key_column: str, declared_count: Column, actual_count: Column
) -> DataFrame:
    columns = alias_columns(
        item=col(key_column).cast("string"),
        block_height="block_height",
        declared_count=declared_count.cast("long"),
        found_count=actual_count.cast("long"),
    )
    return df.filter(declared_count != actual_count).select(*columns)
