"""Stream blocks into the relational history or one of its lookup-optimized copies."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sources.feed import (
    arrivals,
    read_blocks_from_files,
    get_file_height_ranges,
)
from ledgerloom.sources.tables import BLOCK_FEED
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)


class BlockStore(Protocol):
    """Sink interface implemented by `HistoryStore`, `TransactionStore` and `SearchLayout`."""

    spark: SparkSession
    folder: str

    def load(self, blocks: DataFrame) -> None:
        """Write the rows of deduplicated blocks. Reloading a block is idempotent, even after a failure."""


def start_history_stream(
    source: str, store: BlockStore, *, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start loading blocks from `source`, tolerating out-of-order arrival, gaps and duplicates."""

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        if files := get_file_height_ranges(batch_df):
            store.load(read_blocks_from_files(store.spark, files))

    writer = arrivals(
        BLOCK_FEED.stream(store.spark, source, pace.limits)
    ).writeStream.foreachBatch(load_batch)
    return start(store.spark, writer, checkpoint_path(store.folder), pace)
