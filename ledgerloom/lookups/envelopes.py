"""Denormalize the flat history tables into one nested message per block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from ledgerloom.functions.columns import (
    array_join_or_empty,
    alias_columns,
    coalesce_empty_array,
    record,
)
from ledgerloom.operators.grouping import deduplicate_by_key, union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure, estimate_row_bytes
from ledgerloom.sources.history import PLACES, TABLES, TRANSACTION_CHILD_TABLES, History
from ledgerloom.vocabulary import BASE_ASSET_HEX

# Half of Spark's maximum row size.
MAX_ENVELOPE_BYTES = 2**30


def assemble_envelopes(
    history: History,
    chain_id: int = 0,
    namespace: str | None = None,
    max_bytes: int = MAX_ENVELOPE_BYTES,
) -> DataFrame:
    """Build one row per stored block: `block`, its `transactions` with their children, `messages` and `metadata`.

    Arrays are in chain order and never null. Orphan rows, whose block or transaction is missing, are dropped.
    Blocks are never split, so one whose rows exceed `max_bytes` raises a ValueError reporting its height.
    """
    _validate_block_sizes(history, max_bytes)
    transactions = deduplicate_by_key(history.stored("transactions"), ["tx_id"])
    for table in TRANSACTION_CHILD_TABLES:
        transactions = _nest_children(
            transactions,
            history.stored(table),
            "tx_id",
            table,
            order=PLACES[table][-1:],
        )

    blocks = deduplicate_by_key(history.stored("blocks"), ["block_height"])
    envelopes = blocks.select("block_height", struct("*").alias("block"))
    envelopes = _nest_children(
        envelopes,
        transactions,
        "block_height",
        "transactions",
        order=("tx_index", "tx_id"),
    )
    envelopes = _nest_children(
        envelopes,
        history.stored("messages"),
        "block_height",
        "messages",
        order=("message_index",),
    )
    metadata = record(
        chain_id=lit(chain_id).cast("long"),
        base_asset_id=lit(BASE_ASSET_HEX),
        block_producer="block.producer_address",
        block_height="block_height",
        consensus=record(
            type="block.consensus_type", signature="block.consensus_signature"
        ),
    )
    return envelopes.withColumns(
        {"metadata": metadata, "namespace": lit(namespace).cast("string")}
    )


def _validate_block_sizes(history: History, max_bytes: int) -> None:
    """Raise if a block exceeds `max_bytes`.

    The first pass shuffles only totals but counts duplicates. Only the blocks it flags are deduplicated and rechecked.
    """

    def find_oversized_blocks(tables: Sequence[DataFrame]) -> DataFrame:
        sizes = union_all(
            df.select("block_height", estimate_row_bytes(df).alias("size"))
            for df in tables
        )
        return (
            sizes.groupBy("block_height")
            .agg(F.sum("size").alias("size"))
            .filter(col("size") > max_bytes)
        )

    raw_tables = list(map(history.stored, TABLES))
    candidates = measure(find_oversized_blocks(raw_tables))
    if candidates.row_count:
        deduplicated = [
            lookup_join(df, candidates, ["block_height"], "left_semi").distinct()
            for df in raw_tables
        ]
        if block := find_oversized_blocks(deduplicated).orderBy("block_height").first():
            raise ValueError(
                f"block {block.block_height} takes {block.size} bytes, too many for one envelope"
            )


def _nest_children(
    parents: DataFrame,
    children: DataFrame,
    join_key: str,
    output_col: str,
    order: Sequence[str],
) -> DataFrame:
    """Add each parent's children as the array `output_col`. `collect_set` deduplicates without an extra shuffle."""
    child_struct = struct(*dict.fromkeys([*order, *children.columns]))
    child_arrays = children.groupBy(join_key).agg(
        sort_array(collect_set(child_struct)).alias(output_col)
    )
    return parents.join(child_arrays, join_key, "left").withColumn(
        output_col, coalesce_empty_array(output_col)
    )


def summarize_envelopes(envelopes: DataFrame) -> DataFrame:
    """Return each block's counts and an `outline` of its structure, such as `script(coin|change|script_result)`."""

    def format_outline(transaction: Column) -> Column:
        child_types = (
            array_join_or_empty(transaction[table]["type"])
            for table in TRANSACTION_CHILD_TABLES
        )
        return concat(
            transaction["type"], lit("("), concat_ws("|", *child_types), lit(")")
        )

    columns = alias_columns(
        transaction_count=size("transactions").cast("long"),
        **{
            f"{table[:-1]}_count": size(flatten(f"transactions.{table}")).cast("long")
            for table in TRANSACTION_CHILD_TABLES
        },
        message_count=size("messages").cast("long"),
        outline=array_join_or_empty(transform("transactions", format_outline), ";"),
        message_types=array_join_or_empty("messages.type"),
    )
    return envelopes.select(
        "block_height", "block.producer_address", "block.block_time", *columns
    )
