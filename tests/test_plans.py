"""Tests for the physical plan properties that determine how jobs scale."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest

from ledgerloom.analytics import queries as analytics
from ledgerloom.lake import row_queries
from ledgerloom.lookups import queries as lookups
from ledgerloom.lookups.find import find_rows
from ledgerloom.lookups.paging import Paginator
from ledgerloom.plans.lineage import get_checkpoint_dir
from ledgerloom.relational import queries as relational
from ledgerloom.sources.feed import deduplicate_blocks, read_deliveries
from ledgerloom.sources.history import History
from ledgerloom.sources.tables import BLOCK_FEED
from tests.support.awkward import FEED_HEIGHTS
from tests.support.plans import get_physical_plan, shuffles
from tests.support.rows import timestamp_at, stored


@pytest.mark.parametrize(
    ("query", "unread"),
    [
        (row_queries.lake_blocks, "raw_payload"),
        (row_queries.lake_receipts, "raw_payload"),
        (row_queries.lake_transactions, "gas_used:decimal(20,0),failure_code"),
        (row_queries.lake_transaction_inputs, "outputs"),
        (relational.relational_outputs, "inputs"),
        (relational.relational_messages, "transactions"),
    ],
)
def test_flattening_avoids_shuffles_and_prunes_unused_fields(
    spark, sample_dir, query, unread
):
    plan = get_physical_plan(query(spark, sample_dir))

    assert shuffles(plan) == 0
    assert unread not in re.search("ReadSchema: .*", plan)[0]


def test_deduplication_falls_back_to_shuffle_above_broadcast_limit(
    spark, awkward_dir, large_cluster
):
    blocks = deduplicate_blocks(read_deliveries(spark, BLOCK_FEED.path(awkward_dir)))

    assert "Broadcast" not in get_physical_plan(blocks)
    assert (
        sorted(row.height for row in blocks.select("height").collect()) == FEED_HEIGHTS
    )


def test_lookup_pushes_down_filters_and_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(
        find_rows(
            History.read(spark, sample_dir),
            "receipts",
            after="5-0-0",
            limit=10,
            sub_id="0x01",
        )
    )

    assert "EqualTo(sub_id,0x01)" in plan
    assert "GreaterThanOrEqual(block_height,5)" in plan
    assert "TakeOrderedAndProject" in plan


def test_pagination_rescans_only_page_height_ranges(spark, folder_of, monkeypatch):
    receipts = [
        stored(n << 20, tx_id=f"0x{n}", receipt_index=0, type="log", sub_id="0x01")
        for n in range(1, 9)
    ]
    request = {
        "api_role": "ADMIN",
        "entity": "receipts",
        "field_name": "sub_id",
        "field_value": "0x01",
    }
    request |= {
        "request_id": 1,
        "after_cursor": f"{(3 << 20) - 1}-0-0",
        "page_size": 1,
        "requested_at": timestamp_at(0),
    }
    plans, original_ranked = [], Paginator._ranked
    monkeypatch.setattr(
        Paginator,
        "_ranked",
        lambda paginator, df: plans.append(get_physical_plan(df))
        or original_ranked(paginator, df),
    )

    pages = lookups.entity_pages(
        spark, folder_of(hist_receipts=receipts, lookup_requests=[request])
    )

    assert [row.tx_id for row in pages.collect()] == ["0x3"]
    (scan,) = re.findall("FileScan .*hist_receipts.*", plans[0])
    assert (
        f"GreaterThanOrEqual(block_height,{3 << 20}), LessThanOrEqual(block_height,{(3 << 20) + 1023})"
        in scan
    )


def test_top_holders_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .*Partial",
        get_physical_plan(analytics.top_holders(spark, sample_dir)),
    )


def test_call_traces_shuffle_once_after_deduplication(spark, sample_dir):
    assert shuffles(get_physical_plan(analytics.call_traces(spark, sample_dir))) == 2


def test_oversized_transaction_does_not_change_trace_plan_for_other_transactions(
    spark, folder_of
):
    calls = [
        stored(tx_id=tx_id, receipt_index=index, type="call")
        for tx_id, index in (("small", 0), ("huge", 2**20))
    ]

    plan = get_physical_plan(
        analytics.call_traces(spark, folder_of(hist_receipts=calls))
    )

    regular_plan, scan_marker, _oversized_plan = plan.partition("FileScan")
    assert (
        scan_marker
        and shuffles(regular_plan) == 2
        and "ExistingRDD" not in regular_plan
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
