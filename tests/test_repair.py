"""Tests that history repair shuffles wide rows once, even when the parent keys exceed the broadcast limit."""

from __future__ import annotations

from ledgerloom.plans.broadcast import BROADCAST_LIMIT_KEY
from ledgerloom.quality.repair import repair_history
from ledgerloom.sources.history import History
from tests.support.plans import capture_write_plans, shuffles
from tests.support.rows import ZERO_ID, stored, text_id
from tests.support.settings import settings


def test_repair_shuffles_child_rows_once(spark, folder_of, tmp_path, monkeypatch):
    id_columns = (
        "producer_address",
        "header_application_hash",
        "header_prev_root",
        "header_transactions_root",
    )
    numeric_columns = (
        "block_da_height",
        "header_transactions_count",
        "header_message_receipt_count",
    )
    header = {
        **dict.fromkeys(id_columns, ZERO_ID),
        **dict.fromkeys(numeric_columns, 0),
        "version": "V1",
        "consensus_type": "genesis",
    }
    heights = range(-2, 130)
    missing_heights = (-1, 31, 64, 127)
    present_heights = [height for height in heights if height not in missing_heights]
    source_dir = folder_of(
        hist_blocks=[stored(height, **header) for height in present_heights],
        hist_transactions=[
            stored(0, tx_id=text_id(height), type="script", status="success")
            for height in heights
        ],
        hist_outputs=[
            stored(height, tx_id=text_id(height), output_index=0, type="coin")
            for height in heights
        ]
        * 2,
    )
    history = History.read(spark, source_dir)
    plans = capture_write_plans(monkeypatch)

    with settings(
        spark,
        {BROADCAST_LIMIT_KEY: "200", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        outcomes = repair_history(history, str(tmp_path))

    assert sorted(outcomes.filter("table_name = 'outputs'").collect()) == [
        ("outputs", height, "orphan" if height in missing_heights else "sound", 1)
        for height in heights
    ]
    repaired_df = spark.read.parquet(f"{tmp_path}/hist_outputs.parquet")
    assert repaired_df.schema == history.stored("outputs").schema
    assert sorted(row.block_height for row in repaired_df.collect()) == present_heights
    # The second shuffle is for the transaction IDs.
    assert max(shuffles(plan) for plan in plans.values() if "output_index" in plan) == 2
    assert not list(tmp_path.glob("_draft*"))
