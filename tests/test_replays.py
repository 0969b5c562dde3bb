"""Tests for exactly-once writes from an at-least-once stream, using bounded deduplication state."""

from __future__ import annotations

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from ledgerloom.sources.history import TABLES
from ledgerloom.streaming.replays import StreamDeduplicator
from ledgerloom.streaming.runner import TriggerConfig, checkpoint_path
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import (
    corrupt_files,
    read_distinct_rows,
    land,
    drop_last_commit,
    read_stored_rows,
)
from tests.support.plans import capture_write_plans
from tests.support.rows import START_EPOCH_SECONDS, stored
from tests.support.settings import settings

HOUR, DAY = 3600, 86_400


@pytest.fixture
def filter_with(spark, tmp_path):
    table_dir = f"{tmp_path}/table"
    receipts = TABLES["receipts"]
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield lambda hours: StreamDeduplicator(
            spark, table_dir, receipts.schema, receipts.key, timedelta(hours=hours)
        )


@pytest.fixture
def deliver(tmp_path):
    return lambda rows: land(tmp_path / "landed receipts", "hist_receipts", rows)


def make_receipts_at(*seconds):
    return [
        stored(second, tx_id=f"0x{second}", receipt_index=0, type="log")
        for second in seconds
    ]


def process_all_available(query):
    # The first call may return based on a directory listing that started before the last file arrived.
    query.processAllAvailable()
    query.processAllAvailable()


def collect_stored_seconds(job):
    return sorted(row.block_height for row in job.read().collect())


def test_output_is_independent_of_order_watermark_restarts_and_checkpoint_loss(
    awkward_dir, filter_with, deliver
):
    rows = read_stored_rows(awkward_dir, "hist_receipts")
    random.Random(8).shuffle(rows)
    chunk_size = len(rows) // 3
    deliver(rows[:chunk_size])
    filter_with(0).follow(
        deliver(rows[chunk_size // 2 : chunk_size + 9]), TriggerConfig(max_files=1)
    ).awaitTermination()
    drop_last_commit(filter_with(0).folder)
    filter_with(10_000).follow(deliver(rows[: 2 * chunk_size])).awaitTermination()
    shutil.rmtree(checkpoint_path(filter_with(0).folder))

    filter_with(2).follow(deliver(rows)).awaitTermination()

    assert_same_rows(
        collect_rows(filter_with(2).read()),
        read_distinct_rows(awkward_dir, "hist_receipts"),
    )


def test_watermark_bounds_state_and_late_rows_are_stored_once(filter_with, deliver):
    job = filter_with(2)
    query = job.follow(
        deliver(make_receipts_at(*range(50))), TriggerConfig("100 milliseconds")
    )

    def ingest_and_count_state_rows(*seconds):
        deliver(make_receipts_at(*seconds))
        process_all_available(query)
        return query.lastProgress.stateOperators[0].numRowsTotal

    try:
        assert ingest_and_count_state_rows(49, 50) == 51
        ingest_and_count_state_rows(8 * HOUR + 1, 10 * HOUR)
        assert (
            ingest_and_count_state_rows(
                10 * HOUR, 8 * HOUR + 1, 8 * HOUR, 8 * HOUR, 3, 51, 51
            )
            == 2
        )
        assert ingest_and_count_state_rows(8 * HOUR, 51) == 2
        assert len(query.lastProgress.sources) == 1
    finally:
        query.stop()

    assert collect_stored_seconds(job) == [
        *range(52),
        8 * HOUR,
        8 * HOUR + 1,
        10 * HOUR,
    ]


def test_on_time_rows_skip_table_reads_and_late_rows_read_only_their_day_partition(
    filter_with, deliver
):
    job = filter_with(2)
    query = job.follow(
        deliver(make_receipts_at(0, DAY, 2 * DAY)), TriggerConfig("100 milliseconds")
    )
    try:
        query.processAllAvailable()
        files = Path(job.folder).glob("day=*/*/part-*")
        other_day_files = {
            path: path.read_bytes()
            for path in files
            if f"day={START_EPOCH_SECONDS // DAY}" not in path.parts
        }
        corrupt_files(other_day_files)
        deliver(make_receipts_at(0, 1, 2 * DAY - 5, 2 * DAY, 2 * DAY + 5))
        process_all_available(query)
    finally:
        query.stop()

    for path, content in other_day_files.items():
        path.write_bytes(content)
    assert collect_stored_seconds(job) == [0, 1, DAY, 2 * DAY - 5, 2 * DAY, 2 * DAY + 5]


def test_rows_with_null_keys_or_null_or_pre_epoch_timestamps_are_stored_once(
    filter_with, deliver
):
    edge_case_rows = [
        stored(1, tx_id="0x1", receipt_index=0, block_time=None),
        stored(2),
        *make_receipts_at(-START_EPOCH_SECONDS - DAY, -START_EPOCH_SECONDS),
    ]

    for _ in range(2):
        filter_with(2).follow(deliver(edge_case_rows * 2)).awaitTermination()

    assert collect_stored_seconds(filter_with(2)) == [
        -START_EPOCH_SECONDS - DAY,
        -START_EPOCH_SECONDS,
        1,
        2,
    ]


def test_late_rows_are_not_reread_or_shuffled_to_state_store_after_restart(
    filter_with, deliver, monkeypatch
):
    filter_with(2).follow(deliver(make_receipts_at(0, 1, DAY))).awaitTermination()
    plans = capture_write_plans(monkeypatch)

    query = filter_with(2).follow(
        deliver(make_receipts_at(0, 2, 2, DAY - 1, DAY, DAY + 1, DAY + 1))
    )
    query.awaitTermination()

    (plan,) = plans.values()
    assert plan.count("FileScan") == 1
    state_metrics = query.recentProgress[0].stateOperators[0]
    assert (state_metrics.numRowsDroppedByWatermark, state_metrics.numRowsUpdated) == (
        0,
        1,
    )
    assert collect_stored_seconds(filter_with(2)) == [0, 1, 2, DAY - 1, DAY, DAY + 1]


def test_empty_files_and_duplicate_only_batches_add_no_rows(filter_with, deliver):
    rows = [
        *make_receipts_at(0, DAY),
        stored(DAY + 1),
        stored(5, tx_id="0x5", block_time=None),
    ]
    for batch in ([], rows, make_receipts_at(DAY), [], rows):
        source = deliver(batch)

    filter_with(2).follow(source, TriggerConfig(max_files=1)).awaitTermination()

    assert collect_stored_seconds(filter_with(2)) == [0, 5, DAY, DAY + 1]
