"""Test that history loads read only the required data from the block feed and the stored tables."""

from __future__ import annotations

import re

import pytest

from ledgerloom.relational.store import HistoryStore
from ledgerloom.sources.feed import read_blocks
from tests.support.plans import capture_write_plans
from tests.support.rows import block, raw_id
from tests.support.settings import LARGE_CLUSTER_CONF, settings


def test_load_prunes_columns_per_table_for_new_and_replayed_blocks(
    spark, folder_of, tmp_path, monkeypatch
):
    store = HistoryStore(spark, str(tmp_path))
    plans = capture_write_plans(monkeypatch)

    def get_tables_reading(field):
        return {
            path.rpartition("/")[2]
            for path, plan in plans.items()
            if re.search(f"ReadSchema: .*{field}:", plan)
        }

    for heights, expected_joins in (((1, 1, 3), 1), ((3, 4, 4), 1), ((1, 2, 2, 4), 2)):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "100000"}):
            store.load(read_blocks(spark, folder_of(block_feed=map(block, heights))))

        assert (
            get_tables_reading("raw_payload"),
            get_tables_reading("failure_code"),
        ) == ({"transactions"}, {"receipts"})
        assert plans[f"{tmp_path}/receipts"].count("Join ") == expected_joins
    assert sorted(row.block_height for row in store.read("receipts").collect()) == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("heights", "session"),
    [((2, 2), {}), ((1, 2, 2), {}), ((1, 2, 2), LARGE_CLUSTER_CONF)],
)
def test_load_skips_only_fully_loaded_blocks(
    spark, folder_of, tmp_path, heights, session
):
    # Synthetic edge cases: a block with a null height, and an already loaded height with a different transaction id.
    null_height_block = block(7) | {"height": None}
    altered_block = block(3)
    altered_block["statuses"][0]["id"] = raw_id("another")
    store = HistoryStore(spark, str(tmp_path))

    with settings(spark, session):
        for batch in (
            [],
            [block(1), block(3)],
            [*map(block, heights), altered_block, null_height_block],
            [altered_block],
        ):
            store.load(read_blocks(spark, folder_of(block_feed=batch)))

    for table in ("blocks", "transactions"):
        assert [
            row.block_height
            for row in store.read(table).orderBy("block_height").collect()
        ] == [None, 1, 2, 3]
