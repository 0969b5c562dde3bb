"""Test export gap and progress monitoring, writer failover and fencing."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import groupby
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.lake import watch
from ledgerloom.lake.export import export_complete_batches, lost_heights
from ledgerloom.lake.store import Lake
from ledgerloom.lake.watch import ExportMonitor
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.fence import FencedFileSystem, WriterFencedError
from ledgerloom.streaming.lake_export import start_lake_export_stream
from ledgerloom.streaming.runner import TriggerConfig
from tests.support.compare import collect_rows
from tests.support.folders import corrupt_files, land, drop_last_commit
from tests.support.rows import timestamp_at, block


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def arrivals(spark, seconds_by_height):
    rows = [(height, timestamp_at(seconds)) for height, seconds in seconds_by_height]
    return spark.createDataFrame(rows, "height BIGINT, received_at TIMESTAMP")


def get_export_gaps(lake):
    return sorted(
        tuple(row.values()) for row in collect_rows(ExportMonitor(lake).holes())
    )


def reference_export_gaps(arrival_times, after_height):
    def is_missing_or_late(height):
        return height not in arrival_times or any(
            other > height and arrival_times[other] < arrival_times[height]
            for other in arrival_times
        )

    for is_gap, group in groupby(
        range(after_height + 1, max(arrival_times) + 1), is_missing_or_late
    ):
        if is_gap:
            heights = list(group)
            late_times = [
                arrival_times[height] for height in heights if height in arrival_times
            ]
            closed_at = (
                timestamp_at(max(late_times))
                if len(late_times) == len(heights)
                else None
            )
            yield heights[0], heights[-1] + 1, timestamp_at(
                arrival_times[heights[-1] + 1]
            ), closed_at, len(late_times), len(heights) - len(late_times)


@pytest.mark.parametrize("order", ["as received", "shuffled"])
def test_gaps_match_reference_after_each_micro_batch(spark, lake, monkeypatch, order):
    monkeypatch.setattr(watch, "SEGMENT_BITS", 4)
    rng = random.Random(4)
    events = [
        (height, height // 2 + rng.choices([0, 2, 30], [20, 3, 1])[0])
        for height in range(2**14 - 70, 2**14 + 70)
    ]
    events = sorted(
        rng.sample(events, 130),
        key=lambda event: rng.random() if order == "shuffled" else event[1],
    )
    monitor = ExportMonitor(lake)
    monitor.begin(2**14 - 72)

    for end_offset in (30, 65, 100, 130):
        monitor.enter(arrivals(spark, events[max(end_offset - 40, 0) : end_offset]))

        assert get_export_gaps(lake) == list(
            reference_export_gaps(dict(events[:end_offset]), 2**14 - 72)
        )


def test_recording_new_blocks_skips_old_arrival_buckets(spark, lake):
    monitor = ExportMonitor(lake)
    distant_height = 2**20
    monitor.begin(0)
    monitor.enter(arrivals(spark, [(1, 1), (distant_height, 2)]))
    corrupt_files(Path(lake.folder).glob("_watch/arrivals/*/bucket=0/part-*"))

    monitor.enter(arrivals(spark, [(distant_height + 2, 3)]))

    assert get_export_gaps(lake) == [
        (2, distant_height, timestamp_at(2), None, 0, distant_height - 2),
        (distant_height + 1, distant_height + 2, timestamp_at(3), None, 0, 1),
    ]


def test_reports_open_gap_and_does_not_double_count_progress(lake, tmp_path, caplog):
    def land_and_export(*batches):
        for batch in batches:
            source = land(tmp_path / "landing", "block_feed", batch)
        start_lake_export_stream(
            source, lake, starting_height=10, batch_size=2, watched=True
        ).awaitTermination()

    land_and_export([block(11), block(12)], [block(14), block(15), block(15)])
    assert get_export_gaps(lake) == [(13, 14, timestamp_at(14.5), None, 0, 1)]
    assert "expects height 13 but has received 14" in caplog.text
    drop_last_commit(lake.folder)
    land_and_export([block(13, received_at=timestamp_at(60)), block(12)])

    assert get_export_gaps(lake) == [
        (13, 14, timestamp_at(14.5), timestamp_at(60), 1, 0)
    ]
    progress_df = (
        ExportMonitor(lake)
        .progress()
        .orderBy("writer", "portion")
        .drop("noted_at", "lost_heights")
    )
    assert [tuple(row.values()) for row in collect_rows(progress_df)] == [
        (1, 0, 4, 2, 2, 12, 15, timestamp_at(14.5)),
        (2, 0, 4, 2, 2, 12, 15, timestamp_at(14.5)),
        (2, 1, 5, 4, 1, 14, 15, timestamp_at(15.5)),
    ]


def test_export_reports_expired_file_and_resumes_after_redelivery(lake, tmp_path):
    def land_and_export(folder, *heights):
        land(tmp_path / "landing" / folder, "block_feed", map(block, heights))
        start_lake_export_stream(
            f"{tmp_path}/landing/*", lake, 0, batch_size=2, watched=True
        ).awaitTermination()
        return lake.saved_height(), lost_heights(lake)

    assert land_and_export("first", 3, 4) == (None, [])
    (tmp_path / "landing/first/0000.parquet").unlink()

    assert land_and_export("second", 1, 2) == (2, [(3, 4)])
    assert land_and_export("third", 3, 4) == (4, [])
    assert [
        row.lost_heights
        for row in ExportMonitor(lake).progress().orderBy("writer").collect()
    ] == [0, 2, 0]


def test_standby_resumes_from_lake_state_and_fences_primary(lake, tmp_path):
    source = land(tmp_path / "landing", "block_feed", map(block, (1, 2, 4)))
    primary = start_lake_export_stream(
        source,
        lake,
        0,
        batch_size=2,
        pace=TriggerConfig("200 milliseconds"),
        watched=True,
    )
    try:
        primary.processAllAvailable()
        standby_source = land(
            tmp_path / "elsewhere",
            "block_feed",
            [block(3, received_at=timestamp_at(9))],
        )
        standby = start_lake_export_stream(
            standby_source,
            lake,
            99,
            batch_size=2,
            checkpoint=str(tmp_path / "own"),
            watched=True,
        )
        standby.awaitTermination()
        land(tmp_path / "landing", "block_feed", map(block, (5, 6, 9)))
        with pytest.raises(
            StreamingQueryException, match="writer 1 .* has been replaced"
        ):
            primary.awaitTermination(120)
    finally:
        primary.stop()

    assert (lake.saved_height(), lake.read("receipts").count()) == (4, 4)
    assert get_export_gaps(lake) == [(3, 4, timestamp_at(4.5), timestamp_at(9), 1, 0)]


@pytest.mark.parametrize(
    "stalls",
    [False, True],
    ids=["replaced before", "replaced between its check and its rename"],
)
@pytest.mark.parametrize("write", ["height", "range"])
def test_fenced_writer_cannot_publish_range_or_save_height(
    spark, folder_of, lake, write, stalls
):
    blocks_df = read_blocks(spark, folder_of(block_feed=[block(8)]))
    stale_writer = lake.take_over()
    stale_writer.save_height(7)
    original_guard = stale_writer.storage._while_current

    class FailoverAfterFenceCheck:
        def __enter__(self):
            self.checked = original_guard()
            self.checked.__enter__()
            lake.take_over()

        def __exit__(self, *exc_info):
            return self.checked.__exit__(*exc_info)

    if stalls:
        stale_writer.storage._while_current = FailoverAfterFenceCheck
    else:
        lake.take_over()
    with pytest.raises(WriterFencedError):
        (
            stale_writer.save_height(3)
            if write == "height"
            else export_complete_batches(blocks_df, stale_writer, 0, batch_size=1)
        )

    assert (lake.saved_height(), lake.contents().count()) == (7, 0)


def test_exactly_one_concurrent_writer_remains_active(spark, tmp_path):
    def start_writer(_):
        try:
            return FencedFileSystem(spark, str(tmp_path))
        except WriterFencedError:
            return None

    def try_write(writer):
        try:
            writer.write_small(f"{tmp_path}/marker", b"%d" % writer.epoch)
        except WriterFencedError:
            return False
        return True

    with ThreadPoolExecutor(8) as pool:
        writers = list(filter(None, pool.map(start_writer, range(8))))

    assert [writer.epoch for writer in writers if try_write(writer)] == [8]
    assert (tmp_path / "marker").read_text() == "8"
