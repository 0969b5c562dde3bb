"""Streaming ingestion of JSON records."""

from __future__ import annotations

from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.ingest.landing import RecordStore
from ledgerloom.sources.tables import JSON_RECORDS
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)


def start_records_stream(
    source: str, store: RecordStore, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start routing records from `source` to the store's typed table or its quarantine.

    The store handles duplicates and replays by deduplicating on its keys, so the stream is stateless.
    """
    records = JSON_RECORDS.stream(store.spark, source, trigger.limits).filter(
        col("entity") == store.entity
    )
    writer = records.writeStream.foreachBatch(
        lambda batch_df, _: store.ingest(batch_df)
    )
    return start(store.spark, writer, checkpoint_path(store.folder), trigger)
