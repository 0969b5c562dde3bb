"""Tests for single lookups and nested block envelopes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

from ledgerloom.functions.times import is_between
from ledgerloom.lookups.envelopes import assemble_envelopes
from ledgerloom.lookups.find import find_rows
from ledgerloom.sources.history import History
from ledgerloom.sources.tables import save_tables
from tests.support.compare import collect_rows
from tests.support.rows import BASE_ASSET, timestamp_at, stored


@pytest.fixture
def history(spark, folder_of):
    outputs = [
        stored(
            height,
            tx_id=f"0x{height:02x}",
            output_index=index,
            type="coin",
            to_address="ab"[index % 2],
        )
        for height in (9, 10, 11)
        for index in (1, 2, 10)
    ]
    folder = folder_of(
        hist_blocks=[
            stored(height, consensus_type="genesis", producer_address="0x0a")
            for height in (9, 12)
        ],
        hist_transactions=[stored(9, tx_id="0x09", type="script")],
        hist_outputs=outputs[::-1] + outputs,
    )
    return History.read(spark, folder)


def collect_cursors(df):
    return [row.cursor for row in df.collect()]


def test_cursors_compare_numerically(history):
    assert collect_cursors(find_rows(history, "outputs", after="9-0-2", limit=3)) == [
        "9-0-10",
        "10-0-1",
        "10-0-2",
    ]
    assert collect_cursors(
        find_rows(history, "outputs", before="10-0-2", newest_first=True, limit=2)
    ) == ["10-0-1", "9-0-10"]
    assert collect_cursors(find_rows(history, "outputs", after="9", before="11")) == [
        "10-0-1",
        "10-0-2",
        "10-0-10",
    ]


def test_combines_time_height_and_field_filters(history):
    time_filter = is_between(
        "block_time", lit(timestamp_at(9)), lit(timestamp_at(12)), strict=True
    )

    assert collect_cursors(
        find_rows(history, "outputs", time_filter, heights=(0, 10), to_address="a")
    ) == ["10-0-2", "10-0-10"]


@pytest.mark.parametrize("cursor", ["", "1-2-3", "1--2", "latest"])
def test_rejects_malformed_cursor(history, cursor):
    with pytest.raises(ValueError, match="not a cursor"):
        find_rows(history, "transactions", after=cursor)


def test_envelope_contains_complete_ordered_children_and_metadata(history):
    populated, empty = (
        assemble_envelopes(history, chain_id=7).orderBy("block_height").collect()
    )

    (transaction,) = populated.transactions
    assert [output.output_index for output in transaction.outputs] == [1, 2, 10]
    assert set(transaction.outputs[0].asDict()) == set(
        history.stored("outputs").columns
    )
    assert populated.metadata == (7, BASE_ASSET, "0x0a", 9, ("genesis", None))
    assert (transaction.inputs, empty.transactions, empty.messages) == ([], [], [])


def test_large_transaction_is_not_truncated_and_oversized_block_is_reported(
    spark, folder_of, tmp_path
):
    folder = folder_of(
        hist_blocks=[stored(5), *[stored(6)] * 40_000],
        hist_transactions=[stored(5, tx_id="0x05", type="script")],
        hist_receipts=[
            stored(5, tx_id="0x05", receipt_index=index, type="log")
            for index in range(8193)
        ],
    )

    envelopes_df = assemble_envelopes(History.read(spark, folder), max_bytes=3_000_000)

    envelope, _ = collect_rows(
        save_tables(str(tmp_path), envelopes=envelopes_df)["envelopes"].orderBy(
            "block_height"
        )
    )
    (transaction,) = envelope["transactions"]
    assert [receipt["receipt_index"] for receipt in transaction["receipts"]] == list(
        range(8193)
    )
    with pytest.raises(ValueError, match="block 5 takes"):
        assemble_envelopes(History.read(spark, folder), max_bytes=100_000)
