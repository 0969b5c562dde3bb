"""Shared configuration and helpers for starting streaming queries."""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerloom.session import defaults
from ledgerloom.sources.keyed_table import KeyedTable

# RocksDB keeps state on executor disks instead of the heap; changelog checkpointing uploads only each batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_settings_lock = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and micro-batch size limits for a streaming query.

    Without an `interval` such as "30 seconds", the query processes all available input and then stops.
    Each micro-batch is limited to `max_files` files if set, and otherwise to roughly `max_bytes` of input.
    Remaining files are deferred to later micro-batches.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 64 * 1024**3

    @property
    def limits(self) -> dict[str, int]:
        """File source options that limit the size of each micro-batch."""
        return (
            {"maxFilesPerTrigger": self.max_files}
            if self.max_files
            else {"maxBytesPerTrigger": self.max_bytes}
        )


AVAILABLE_NOW = TriggerConfig()


def checkpoint_path(output_dir: str) -> str:
    """Return the checkpoint location, nested in `output_dir` so that it is moved or deleted along with the output."""
    return f"{output_dir}/_checkpoint"


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint."""
    trigger_options = (
        {"availableNow": True}
        if trigger.interval is None
        else {"processingTime": trigger.interval}
    )
    # The query snapshots the session config at startup.
    with _settings_lock, defaults(spark, STATE_STORE_SETTINGS):
        return (
            writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger_options)
            .start()
        )


def start_upsert_stream(
    table: KeyedTable, aggregated_df: DataFrame, trigger: TriggerConfig
) -> StreamingQuery:
    """Start a streaming aggregation that upserts each micro-batch's updated rows into `table`."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Spark ignores rebalance hints in stateful streams, so each state partition writes its own files.
        table.upsert(batch_df, grouped=True)

    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(table.spark, writer, checkpoint_path(table.folder), trigger)
