"""Tests for streaming jobs across restarts, with late, duplicate and out-of-order rows."""

from __future__ import annotations

import random
from pathlib import Path

import pytest

from ledgerloom.ingest.landing import RecordStore
from ledgerloom.lake.export import get_pending_files
from ledgerloom.lake.store import HEIGHT_MARKER_PATH, Lake, LakeError
from ledgerloom.relational.store import HistoryStore
from ledgerloom.streaming import queries
from ledgerloom.streaming.activity import ContractWindows, QuickSpends
from ledgerloom.streaming.alerts import AlertStore
from ledgerloom.streaming.gauges import LatestGauges
from ledgerloom.streaming.history_load import start_history_stream
from ledgerloom.streaming.json_records import start_records_stream
from ledgerloom.streaming.lake_export import start_lake_export_stream
from ledgerloom.streaming.messages import BridgeMessages
from ledgerloom.streaming.runner import STATE_STORE_SETTINGS, TriggerConfig
from ledgerloom.streaming.statuses import StatusLifecycles
from tests.support.compare import assert_matches_sql, collect_rows
from tests.support.folders import (
    corrupt_files,
    land,
    drop_last_commit,
    read_stored_rows,
)
from tests.support.rows import START_EPOCH_SECONDS, timestamp_at, block, sample, stored


def split_into_overlapping_batches(data_dir, table):
    """Return a table's rows in random order, split into two overlapping batches."""
    rows = read_stored_rows(data_dir, table)
    random.Random(6).shuffle(rows)
    return rows[: len(rows) // 2], rows[len(rows) // 3 :]


@pytest.mark.parametrize(
    ("job", "table", "query"),
    [
        (LatestGauges, "metric_samples", queries.stream_current_gauges),
        (AlertStore, "metric_samples", queries.stream_alerts),
        (StatusLifecycles, "status_updates", queries.stream_status_lifecycle),
        (ContractWindows, "hist_receipts", queries.stream_contract_windows),
    ],
)
def test_job_output_matches_sql_after_crash_recovery(
    spark, awkward_dir, tmp_path, job, table, query
):
    output_dir = str(tmp_path / "table")

    for rows in split_into_overlapping_batches(awkward_dir, table):
        job(spark, output_dir).follow(
            land(tmp_path / "landing", table, rows)
        ).awaitTermination()
        drop_last_commit(output_dir)

    assert_matches_sql(job(spark, output_dir).read(), query, awkward_dir)
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


@pytest.mark.parametrize(
    ("job", "tables", "query"),
    [
        (QuickSpends, ("hist_outputs", "hist_inputs"), queries.stream_quick_spends),
        (
            BridgeMessages,
            ("hist_messages", "block_feed"),
            queries.stream_message_matching,
        ),
    ],
)
def test_two_streams_join_regardless_of_arrival_order(
    spark, sample_dir, tmp_path, job, tables, query
):
    output_dir = str(tmp_path / "table")

    for batches in zip(
        *(split_into_overlapping_batches(sample_dir, table) for table in tables)
    ):
        sources = [
            land(tmp_path / table, table, rows) for table, rows in zip(tables, batches)
        ]
        job(spark, output_dir).follow(*sources).awaitTermination()
        drop_last_commit(output_dir)

    assert_matches_sql(job(spark, output_dir).read(), query, sample_dir)


@pytest.mark.parametrize(
    ("job", "rows", "column", "expected"),
    [
        (
            ContractWindows,
            {
                "hist_receipts": lambda second: stored(
                    second,
                    tx_id=f"0x{second}",
                    receipt_index=0,
                    contract_id="c",
                    type="log",
                )
            },
            "receipt_count",
            [2] * 4,
        ),
        (
            QuickSpends,
            {
                "hist_outputs": lambda second: stored(
                    second, tx_id=f"0x{second}", output_index=0, type="coin"
                ),
                "hist_inputs": lambda second: stored(
                    second,
                    tx_id=f"0x{second}",
                    input_index=0,
                    type="coin",
                    utxo_id="0x90000000",
                ),
            },
            "held_seconds",
            [0, 120],
        ),
        (
            AlertStore,
            {"metric_samples": lambda second: sample("up", second, 0)},
            "sample_count",
            [2],
        ),
    ],
)
def test_late_row_is_processed_without_state_or_reading_other_day_partitions(
    spark, tmp_path, job, rows, column, expected
):
    streaming_job = job(spark, str(tmp_path / "table"))

    def ingest(*seconds):
        query = streaming_job.follow(
            *(
                land(tmp_path / table, table, map(make_row, seconds))
                for table, make_row in rows.items()
            )
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators

    ingest(-400_000, 9120)
    other_day_files = {
        path: path.read_bytes()
        for path in tmp_path.glob(
            f"table/*/*/bucket={START_EPOCH_SECONDS // 86_400 - 5}/part-*"
        )
    }
    corrupt_files(other_day_files)
    ingest(9000)

    for path, content in other_day_files.items():
        path.write_bytes(content)
    assert (
        sorted(row[column] for row in streaming_job.read().collect())[-len(expected) :]
        == expected
    )


def test_late_sample_can_fire_and_retract_alert(spark, tmp_path):
    alerts = AlertStore(spark, str(tmp_path / "table"))

    def ingest(*samples):
        alerts.follow(
            land(tmp_path / "landing", "metric_samples", samples)
        ).awaitTermination()
        return [
            (row["pending_at"], row["firing_at"]) for row in collect_rows(alerts.read())
        ]

    assert ingest(sample("up", 3590, 0), sample("up", 3660, 0)) == []
    assert ingest(sample("up", 3540, 0)) == [(timestamp_at(3540), timestamp_at(3660))]
    assert ingest(sample("up", 3600, 1)) == []


def test_alerts_spanning_multiple_micro_batches_and_hours_are_not_split(
    spark, folder_of, tmp_path
):
    rng = random.Random(9)
    samples = [
        sample("up", second, 0, instance="always down")
        for second in range(0, 15_000, 290)
    ]
    samples += [
        sample("up", second, rng.choice([0, 0, 0, 1]))
        for second in range(0, 15_000, 50)
    ]
    samples += [
        sample("up", second, value, instance="silent")
        for second, value in ((0, 0), (200, 0), (14_000, 1))
    ]
    samples_by_arrival = sorted(
        samples,
        key=lambda row: row["ts"].timestamp()
        + rng.choices([0, 500, 6000], [80, 9, 1])[0],
    )
    for start in range(0, len(samples), 75):
        source = land(
            tmp_path / "landing",
            "metric_samples",
            samples_by_arrival[start : start + 75],
        )
    alerts = AlertStore(spark, str(tmp_path / "table"))

    alerts.follow(source, TriggerConfig(max_files=1)).awaitTermination()

    assert_matches_sql(
        alerts.read(), queries.stream_alerts, folder_of(metric_samples=samples)
    )


def test_records_are_ingested_once_across_restarts(spark, sample_dir, tmp_path):
    store = RecordStore(spark, str(tmp_path / "table"), "output")

    for rows in split_into_overlapping_batches(sample_dir, "json_records"):
        start_records_stream(
            land(tmp_path / "landing", "json_records", rows), store
        ).awaitTermination()
        drop_last_commit(store.folder)

    expected = {
        row["record_id"]
        for row in read_stored_rows(sample_dir, "json_records")
        if row["entity"] == "output"
    }
    assert sorted(row.record_id for row in store.verdicts().collect()) == sorted(
        expected
    )


def test_pending_blocks_persist_across_restarts_until_batch_is_complete(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))

    def ingest(*heights):
        source = land(tmp_path / "landed blocks", "block_feed", map(block, heights))
        start_lake_export_stream(
            source, lake, starting_height=10, batch_size=3
        ).awaitTermination()
        return lake.saved_height()

    assert ingest(9, 13, 11, 15) is None
    assert list(get_pending_files(lake).values()) == [(9, 15)]
    assert ingest(12, 11, 16, 17) == 13
    drop_last_commit(lake.folder)
    assert ingest(14, 12, 15) == 16
    assert (ingest(18, 19), get_pending_files(lake)) == (19, {})
    assert sorted(row.blockHeight for row in lake.read("receipts").collect()) == list(
        range(11, 20)
    )


def test_running_export_reaches_awaited_height_and_clears_pending_files(
    spark, tmp_path
):
    lake = Lake(spark, str(tmp_path / "lake"))
    source = land(tmp_path / "landing", "block_feed", [block(2)])
    query = start_lake_export_stream(
        source,
        lake,
        starting_height=0,
        batch_size=2,
        pace=TriggerConfig("1 second", max_files=1),
    )
    try:
        query.processAllAvailable()
        land(tmp_path / "landing", "block_feed", [block(1)])
        assert lake.await_height(2, timeout=120) == 2
        query.processAllAvailable()
    finally:
        query.stop()

    assert not get_pending_files(lake)


def test_export_fails_to_start_with_invalid_height_marker(spark, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    Path(lake.folder, HEIGHT_MARKER_PATH).parent.mkdir(parents=True)
    Path(lake.folder, HEIGHT_MARKER_PATH).write_text("soon")

    with pytest.raises(LakeError):
        start_lake_export_stream(
            land(tmp_path / "landing", "block_feed", [block(1)]),
            lake,
            starting_height=0,
        )


def test_history_load_resumes_without_duplicating_rows(spark, tmp_path):
    store = HistoryStore(spark, str(tmp_path / "store"))

    for heights in ((3, 1, 1), (2, 3)):
        start_history_stream(
            land(tmp_path / "landing", "block_feed", map(block, heights)), store
        ).awaitTermination()

    row_counts = {row.table_name: row.row_count for row in store.sizes().collect()}
    assert row_counts == {
        "blocks": 3,
        "transactions": 3,
        "inputs": 0,
        "outputs": 0,
        "receipts": 3,
        "messages": 0,
    }
