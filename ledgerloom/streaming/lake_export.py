"""Stream blocks into the lake as consecutive full batches with no gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.lake.export import export_landed_files
from ledgerloom.lake.ranges import BATCH_SIZE
from ledgerloom.lake.store import Lake
from ledgerloom.lake.watch import ExportMonitor
from ledgerloom.sources.feed import arrivals, get_file_height_ranges
from ledgerloom.sources.tables import BLOCK_FEED
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)


def start_lake_export_stream(
    source: str,
    lake: Lake,
    starting_height: int,
    batch_size: int = BATCH_SIZE,
    *,
    checkpoint: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    watched: bool = False,
) -> StreamingQuery:
    """Start exporting blocks from `source` after the saved height, or after `starting_height` if none is saved.

    Blocks may be late, duplicated or out of order. Use `lake.await_height` to wait for the export. If `watched`
    is set, `ExportMonitor(lake)` reports gaps and progress.

    Starting the stream fences any running exporter, which can no longer write and fails with
    `WriterFencedError`. `checkpoint` defaults to a location inside the lake. Give a standby its own checkpoint:
    all the state it needs is in the lake, so a new checkpoint only costs a rescan of the source's heights.
    """

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        owned_lake.storage.check()
        if watched:
            monitor.enter(batch_df)
        export_landed_files(
            get_file_height_ranges(batch_df), owned_lake, starting_height, batch_size
        )
        if watched:
            monitor.note_progress(owned_lake.storage.epoch, batch_id)

    # Fail fast on an unreadable marker or a missing source, before fencing a running exporter.
    lake.saved_height()
    writer = arrivals(
        BLOCK_FEED.stream(lake.spark, source, pace.limits)
    ).writeStream.foreachBatch(export_batch)
    owned_lake = lake.take_over()
    if watched:
        monitor = ExportMonitor(owned_lake)
        monitor.begin(starting_height)
    return start(lake.spark, writer, checkpoint or checkpoint_path(lake.folder), pace)
