"""Tests that precomputed key counts preserve results, handle late rows and avoid a full history scan."""

from __future__ import annotations

from functools import partial

import pytest

from ledgerloom.cli import main
from ledgerloom.lookups import paging, queries, requests
from ledgerloom.lookups.index import SEGMENT_BITS, KeyCounts
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.history import TABLES, History
from ledgerloom.sources.tables import LOOKUP_REQUESTS, literal_dataframe, read_or_empty
from tests.support.compare import assert_matches_sql
from tests.support.folders import land
from tests.support.plans import get_physical_plan
from tests.support.rows import stored

SEGMENT_SIZE = 1 << SEGMENT_BITS


def output(height, address="a"):
    return stored(
        height, tx_id=f"0x{height:x}", output_index=0, type="coin", to_address=address
    )


def make_lookup_request(spark, after_cursor=None, page_size=100):
    lookup_key = {"entity": "outputs", "field_name": "to_address", "field_value": "a"}
    request = {
        "request_id": 1,
        "api_role": "ADMIN",
        "after_cursor": after_cursor,
        "page_size": page_size,
        **lookup_key,
    }
    return literal_dataframe(spark, LOOKUP_REQUESTS.schema, [request])


def page(request_df, history, counts):
    page_df = requests.pages(request_df, history, ["outputs"], counts).orderBy(
        "page_position"
    )
    return [int(row.cursor.partition("-")[0]) for row in page_df.collect()]


@pytest.fixture
def add_outputs(tmp_path):
    return partial(land, tmp_path / "outputs", "hist_outputs")


@pytest.fixture
def history(spark, tmp_path):
    return History(
        lambda table: read_or_empty(spark, str(tmp_path / table), TABLES[table].schema)
    )


@pytest.fixture
def counts(spark, tmp_path):
    return KeyCounts(spark, str(tmp_path / "counts"))


def test_cli_backlog_with_counts_matches_reference_sql(spark, data_dir, tmp_path):
    common_args = [data_dir, "--counts", str(tmp_path / "counts")]

    main(["count-keys", *common_args])
    main(
        [
            "answer-requests",
            *common_args,
            "--backlog",
            "--output",
            str(tmp_path / "backlog"),
        ]
    )

    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "backlog")), queries.lookup_backlog, data_dir
    )


def test_late_and_new_rows_are_served_immediately_and_refresh_is_incremental(
    spark, history, counts, add_outputs
):
    add_outputs(
        [
            output(5),
            output(5),
            output(SEGMENT_SIZE - 1),
            output(SEGMENT_SIZE),
            output(2 * SEGMENT_SIZE, None),
        ]
    )
    assert counts.refresh(history)["outputs"] == [0, 1, 2]
    add_outputs([output(3000), output(5), output(7 * SEGMENT_SIZE)])

    assert page(make_lookup_request(spark, "5-0-0"), history, counts) == [
        3000,
        SEGMENT_SIZE - 1,
        SEGMENT_SIZE,
        7 * SEGMENT_SIZE,
    ]
    assert counts.refresh(history)["outputs"] == [0, 7]
    assert not any(counts.refresh(history).values())
    assert (
        sum(
            row.rows
            for row in counts.read("outputs", history.stored("outputs")).collect()
        )
        == 5
    )


def test_page_bounds_are_computed_from_counts_only(
    spark, history, counts, add_outputs, monkeypatch
):
    add_outputs(output(height) for height in range(0, 3 * SEGMENT_SIZE, 500))
    counts.refresh(history)
    plans = []

    def with_plan_capture(func):
        return lambda df, *args, **kwargs: plans.append(get_physical_plan(df)) or func(
            df, *args, **kwargs
        )

    for name in ("measure", "rank_among"):
        monkeypatch.setattr(paging, name, with_plan_capture(getattr(paging, name)))

    assert page(
        make_lookup_request(spark, "2000-0-0", page_size=2), history, counts
    ) == [2500, 3000]

    _, bounds_plan, ranking_plan = plans
    assert "to_address#" not in bounds_plan
    assert "EqualTo(field_value,a)" in bounds_plan
    assert (
        "GreaterThanOrEqual(block_height,1024), LessThanOrEqual(block_height,3071)"
        in ranking_plan
    )


def test_failed_refresh_preserves_published_segments(
    spark, history, counts, add_outputs, monkeypatch
):
    add_outputs([output(1), output(SEGMENT_SIZE)])
    original_move = FileSystemClient.move_folder

    def failing_move(fs, folder, target):
        if folder.endswith("segment=1"):
            raise OSError("made-up outage")
        original_move(fs, folder, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(FileSystemClient, "move_folder", failing_move)
        counts.refresh(history)

    assert page(make_lookup_request(spark), history, counts) == [1, SEGMENT_SIZE]
    assert counts.refresh(history)["outputs"] == [1]
