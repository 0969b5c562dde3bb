"""Test that appends to the history's lookup copies are idempotent and atomic, and never rewrite existing files."""

from __future__ import annotations

import pytest

from ledgerloom.cli import main
from ledgerloom.lookups import queries
from ledgerloom.lookups.search import SearchLayout
from ledgerloom.relational.by_transaction import TransactionStore
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.history import History
from ledgerloom.sql import load_expected_sql
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.folders import corrupt_files, land, drop_last_commit
from tests.support.plans import capture_write_plans
from tests.support.rows import block, stored, text_id


@pytest.fixture
def outputs_at(spark, folder_of):
    def make_history(heights):
        rows = [
            stored(
                height,
                tx_id=text_id(height),
                output_index=0,
                type="coin",
                to_address=f"p{height % 7}",
                asset_id=f"a{height % 5}",
            )
            for height in heights
        ]
        return History.read(spark, folder_of(hist_outputs=rows))

    return make_history


@pytest.fixture
def layout(spark, tmp_path, outputs_at):
    search_layout = SearchLayout(spark, str(tmp_path / "layout"))
    search_layout.write(outputs_at(range(200)))
    return search_layout


def collect_block_heights(df):
    return sorted(row.block_height for row in df.select("block_height").collect())


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.search_layout_append, "searched_rows_with_feed"),
        (queries.coin_search_layout, "searched_unspent_coins"),
    ],
)
def test_each_row_is_assigned_to_exactly_one_file(spark, data_dir, query, statement):
    actual_df = query(spark, data_dir)
    expected = run_sql(load_expected_sql(query, statement), data_dir)

    assert expected
    assert_same_rows(collect_rows(actual_df.drop("file_number")), expected)


def test_append_skips_duplicates_and_prunes_files_by_height(
    layout, outputs_at, tmp_path
):
    prunable_files = (
        layout.bounds("outputs")
        .filter("least.block_height > 3 AND greatest.block_height < 190")
        .collect()
    )
    rows_dir = tmp_path / "layout" / "outputs" / "rows"
    corrupt_files(
        path
        for file in prunable_files
        for path in rows_dir.glob(f"file_number={file.file_number}/part-*")
    )
    new_heights = range(100_000, 100_800)

    for _ in range(2):
        layout.add(outputs_at([3, *new_heights, *new_heights[:9]]), rows_per_file=100)

    bounds = layout.bounds("outputs").collect()
    assert (len(bounds), sum(file.row_count for file in bounds)) == (64 + 8, 1000)
    matches_df = layout.search(
        "outputs", party="p0", heights=(new_heights[0], new_heights[-1])
    )
    assert collect_block_heights(matches_df) == [
        height for height in new_heights if height % 7 == 0
    ]
    assert len(matches_df.inputFiles()) <= 4


def test_failed_append_commits_nothing_and_can_be_retried(
    spark, layout, outputs_at, monkeypatch, tmp_path
):
    def simulate_outage(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(FileSystemClient, "put", simulate_outage)
        layout.add(outputs_at(range(190, 260)))
    assert collect_block_heights(layout.read("outputs")) == list(range(200))

    layout.add(outputs_at(range(190, 260)))
    assert collect_block_heights(layout.read("outputs")) == list(range(260))

    rebalanced = SearchLayout(spark, str(tmp_path / "evened"))
    rebalanced.write(layout.history())
    assert collect_block_heights(rebalanced.read("outputs")) == list(range(260))
    assert rebalanced.bounds("outputs").count() == 64


@pytest.mark.parametrize(
    ("kind", "copy"),
    [("by-transaction", TransactionStore), ("search-layout", SearchLayout)],
)
def test_follow_copy_writes_no_duplicates_after_replays_and_lost_commit(
    spark, folder_of, tmp_path, kind, copy
):
    folder = str(tmp_path / "copy")
    copy(spark, folder).write(History.read(spark, folder_of()))
    follow_args = [
        "follow-copy",
        kind,
        folder,
        "--source",
        land(tmp_path / "landing", "block_feed", map(block, (1, 3, 3))),
    ]
    main(follow_args)
    drop_last_commit(folder)
    land(tmp_path / "landing", "block_feed", map(block, (2, 3, 4)))

    main(follow_args)

    assert collect_block_heights(copy(spark, folder).read("receipts")) == [1, 2, 3, 4]


def test_append_plan_has_one_sort_and_no_aggregate(layout, outputs_at, monkeypatch):
    plans = capture_write_plans(monkeypatch)

    layout.add(outputs_at([*range(190, 260), 250]))

    plan = plans[f"{layout.folder}/outputs/rows"]
    assert (plan.count("Sort ["), plan.count("Aggregate")) == (1, 0)
    appended_df = (
        layout.read("outputs")
        .filter("file_number = 64")
        .select("party", "block_height")
    )
    assert appended_df.collect() == sorted(
        (f"p{height % 7}", height) for height in range(200, 260)
    )
