"""Tests for the bridge message stream: micro-batch file layout and edge-case rows across restarts."""

from __future__ import annotations

from collections import Counter

from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.streaming.messages import BridgeMessages
from tests.support.folders import land
from tests.support.plans import capture_write_plans, shuffles
from tests.support.rows import block, raw_id, stored, text_id
from tests.support.settings import settings

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def message(height, message_type, nonce, **fields):
    return stored(height, message_index=0, type=message_type, nonce=nonce, **fields)


def deliver(spark, base_dir, history_rows=(), blocks=()):
    """Write the rows to the source directories, run the stream until it catches up, and return the sorted table rows."""
    messages = BridgeMessages(spark, str(base_dir / "table"))
    sources = land(base_dir / "history", "hist_messages", history_rows), land(
        base_dir / "feed", "block_feed", blocks
    )
    messages.follow(*sources).awaitTermination()
    return sorted(messages.read().collect())


def count_files_per_bucket(base_dir):
    return list(
        Counter(
            path.parent for path in base_dir.glob("table/update-*/bucket=*/part-*")
        ).values()
    )


def test_micro_batch_writes_one_file_per_bucket_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = capture_write_plans(monkeypatch)

    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "5"}):
        rows = deliver(
            spark,
            tmp_path,
            [message(height, "imported", text_id(height)) for height in range(200)],
        )

    assert len(rows) == 200
    assert count_files_per_bucket(tmp_path) == [1] * 5
    assert [shuffles(plan) for plan in plans.values()] == [0]


def test_restart_with_different_shuffle_partitions_preserves_nonce_buckets(
    spark, tmp_path
):
    for num_partitions, message_type, start_height in (
        ("5", "imported", 0),
        ("3", "consumed", 1000),
    ):
        with settings(spark, {SHUFFLE_PARTITIONS_KEY: num_partitions}):
            rows = deliver(
                spark,
                tmp_path,
                [
                    message(start_height + offset, message_type, text_id(offset))
                    for offset in range(200)
                ],
            )

    assert [(row.state, row.wait_blocks) for row in rows] == [("consumed", 1000)] * 200
    assert count_files_per_bucket(tmp_path) == [1] * 10


def test_grouped_upsert_replaces_rows_from_ungrouped_upsert(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, count BIGINT", ("id",))
    table.upsert(spark.range(50).selectExpr("id", "0L AS count"))

    table.upsert(spark.range(50).groupBy("id").count(), grouped=True)

    assert sorted(table.read().collect()) == [(key, 1) for key in range(50)]


def test_empty_batches_nulls_and_duplicates_yield_one_row_per_nonce(spark, tmp_path):
    history_rows = [
        message(1, "imported", None, amount=1),
        message(2, None, "untyped"),
        message(3, "Imported", "miscased"),
        message(4, "imported", "", recipient="r", amount=-1),
        message(5, "consumed", "twice"),
        message(6, "consumed", "twice", recipient="later", amount=6),
        message(9, "consumed", text_id("late"), recipient="consumer", amount=9),
    ]
    events = [
        None,
        {"kind": "message_imported"},
        {"kind": "message_imported", "nonce": raw_id("late"), "amount": 7},
    ]

    assert deliver(spark, tmp_path) == []
    deliver(spark, tmp_path, history_rows * 2)

    assert deliver(
        spark,
        tmp_path,
        history_rows,
        [block(7, events=events), block(8, events=None)] * 2,
    ) == [
        ("", "pending", "r", 2**64 - 1, 4, None, None),
        (text_id("late"), "consumed", None, 7, 7, 9, 2),
        ("twice", "unmatched", None, None, None, 5, None),
    ]
