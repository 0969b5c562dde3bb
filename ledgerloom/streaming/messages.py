"""Track each bridge message from import to consumption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import all_not_null, alias_columns
from ledgerloom.functions.integers import unsigned
from ledgerloom.operators.grouping import union_all
from ledgerloom.relational.rows import message_rows
from ledgerloom.sources.history import PLACES, TABLES
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import BLOCK_FEED
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_upsert_stream,
)
from ledgerloom.vocabulary import MESSAGE_TYPES

_MESSAGE_RECORD_TYPE = (
    "STRUCT<block_height BIGINT, message_index INT, recipient STRING, amount BIGINT>"
)


class BridgeMessages:
    """Maintains the earliest import and earliest consumption of each nonce in `folder`.

    A message can stay unconsumed indefinitely, so its single state row never expires. The state holds only
    `min` aggregates, so it is unaffected by duplicates or arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark,
            folder,
            f"nonce STRING, imported {_MESSAGE_RECORD_TYPE}, consumed {_MESSAGE_RECORD_TYPE}",
            ("nonce",),
        )

    def follow(
        self,
        history_source: str,
        blocks_source: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start a stream that backfills from the historical messages table and ingests blocks from `blocks_source`.

        The checkpoint also tracks the history files, so they are not reprocessed on restart.
        """
        spark = self._table.spark
        history_messages = TABLES["messages"].stream(
            spark, history_source, trigger.limits
        )
        feed_messages = message_rows(
            BLOCK_FEED.stream(spark, blocks_source, trigger.limits)
        )
        valid_messages = union_all([history_messages, feed_messages]).filter(
            all_not_null("nonce") & col("type").isin(*MESSAGE_TYPES)
        )
        message_record = struct(*PLACES["messages"], "recipient", "amount")
        earliest_by_type = [
            F.min(when(col("type") == message_type, message_record)).alias(message_type)
            for message_type in MESSAGE_TYPES
        ]
        return start_upsert_stream(
            self._table, valid_messages.groupBy("nonce").agg(*earliest_by_type), trigger
        )

    def read(self) -> DataFrame:
        """Return one row per nonce: `pending` if only imported, `consumed` if also consumed, `unmatched` if not imported."""
        message_record = coalesce("imported", "consumed")
        columns = alias_columns(
            state=when(isnull("imported"), "unmatched")
            .when(isnull("consumed"), "pending")
            .otherwise("consumed"),
            recipient=message_record["recipient"],
            amount=unsigned(message_record["amount"]),
            imported_height="imported.block_height",
            consumed_height="consumed.block_height",
            wait_blocks=col("consumed.block_height") - col("imported.block_height"),
        )
        return self._table.read().select("nonce", *columns)
