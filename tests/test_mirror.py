"""Tests for lake digests and digest-based mirror synchronization."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from ledgerloom.lake import ranges
from ledgerloom.lake.digests import EMPTY_DIGEST, digests
from ledgerloom.lake.export import backfill, export_complete_batches
from ledgerloom.lake.mirror import synchronize
from ledgerloom.lake.ranges import RANGE_NAME_FORMAT, RANGE_COLUMNS
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import Lake, LakeError
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.heights import HeightRange
from tests.support.rows import block, script


@pytest.fixture
def blocks(spark, folder_of):
    """Return five ranges of two blocks each. The last range has no transactions."""
    transactions = [script(outputs=[{"type": "coin", "amount": 5}])]
    return read_blocks(
        spark,
        folder_of(
            block_feed=[
                block(height, transactions if height < 9 else [])
                for height in range(1, 11)
            ]
        ),
    )


@pytest.fixture
def lake(spark, blocks, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    export_complete_batches(blocks, lake, 0, batch_size=2)
    return lake


@pytest.fixture
def mirror(spark, tmp_path):
    return Lake(spark, str(tmp_path / "mirror"), file_format="parquet")


def contents(lake):
    return {
        table: lake.read(table).orderBy(*spec.order).collect()
        for table, spec in TABLES.items()
    }


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def rewrite_range(lake, table, start_height, transform):
    heights = HeightRange(start_height, start_height + 1)
    lake.write_ranges(table, transform(lake.read(table, heights)), [heights])


def spy_on_reads(monkeypatch, lake):
    reads, read_ranges = set(), lake.read_ranges

    def record_read(table, height_ranges):
        reads.update((table, heights.first) for heights in height_ranges)
        return read_ranges(table, height_ranges)

    monkeypatch.setattr(lake, "read_ranges", record_read)
    return reads


def test_first_sync_copies_all_ranges_and_second_is_noop(
    lake, mirror, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGES_AT_ONCE", 3)
    assert synchronize(lake, mirror).groupBy("action").count().collect() == [
        ("copied", 15)
    ]
    assert (contents(mirror), mirror.saved_height(), mirror.contents().count()) == (
        contents(lake),
        10,
        15,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    reads = [spy_on_reads(monkeypatch, store) for store in (lake, mirror)]

    second_report = synchronize(lake, mirror)

    assert (
        second_report.filter("action = 'kept' AND lake_digest = digest_before").count()
        == 15
    )
    assert (get_file_mtimes(tmp_path), reads) == (mtimes_before, [set(), set()])
    stored_digests = [
        Path(store.folder, "_summaries/digests/receipts/_table.sha256").read_text()
        for store in (lake, mirror)
    ]
    assert stored_digests == [digests(lake, "receipts").table] * 2


def test_sync_compares_and_rewrites_only_mismatched_ranges(
    spark, folder_of, blocks, lake, mirror, monkeypatch
):
    backfill(blocks, mirror, 0, 10, batch_size=2)
    backfill(read_blocks(spark, folder_of(block_feed=[block(11, [])])), mirror, 10, 12)
    rewrite_range(mirror, "receipts", 1, lambda df: df.limit(0))
    rewrite_range(mirror, "transactions", 3, lambda df: df.union(df).union(df))
    coins = F.transform(
        "outputs.coinOutputs", lambda coin: coin.withField("amount", col("blockHeight"))
    )
    modified_outputs = col("outputs").withField("coinOutputs", coins)
    rewrite_range(
        mirror, "transactions", 5, lambda df: df.withColumn("outputs", modified_outputs)
    )
    for table in TABLES:
        digests(lake, table)
    unchanged_mtimes = get_file_mtimes(
        f"{mirror.folder}/transactions/{RANGE_NAME_FORMAT % (7, 8)}"
    )
    reads = spy_on_reads(monkeypatch, lake)

    report = (
        synchronize(lake, mirror)
        .filter("action != 'kept'")
        .drop("lake_digest", "digest_before")
    )

    assert sorted(report.collect()) == [
        ("blocks", 11, "withdrawn", 0, 1, 0, 0, 1),
        ("receipts", 1, "copied", 2, 0, 2, 2, 0),
        ("receipts", 11, "withdrawn", 0, 0, 0, 0, 0),
        ("transactions", 3, "replaced", 2, 6, 2, 0, 4),
        ("transactions", 5, "replaced", 2, 2, 2, 1, 1),
        ("transactions", 11, "withdrawn", 0, 0, 0, 0, 0),
    ]
    assert reads == {("receipts", 1), ("transactions", 3), ("transactions", 5)}
    assert (
        unchanged_mtimes
        and unchanged_mtimes.items() <= get_file_mtimes(mirror.folder).items()
    )
    assert contents(mirror) == contents(lake)


def test_digest_ignores_row_order_file_layout_and_format(lake, mirror):
    reordered_df = (
        lake.read("transactions", HeightRange(1, 2))
        .drop(*RANGE_COLUMNS)
        .orderBy(desc("blockHeight"))
    )
    reordered_df.write.parquet(
        f"{mirror.folder}/transactions/{RANGE_NAME_FORMAT % (1, 2)}"
    )

    lake_digests, mirror_digests = (
        dict(
            digests(store, "transactions")
            .ranges.select("range_start", "digest")
            .collect()
        )
        for store in (lake, mirror)
    )

    assert (mirror_digests, lake_digests[9], len(set(lake_digests.values()))) == (
        {1: lake_digests[1]},
        EMPTY_DIGEST,
        5,
    )


@pytest.mark.parametrize(("failing_move", "rows_left"), [(1, 1), (2, 1), (3, 2)])
def test_range_replacement_is_atomic_on_failure(
    lake, mirror, monkeypatch, failing_move, rows_left
):
    mirror.write({table: lake.read(table) for table in TABLES})
    rewrite_range(mirror, "receipts", 3, lambda df: df.filter("blockHeight = 3"))
    moves = []
    move_folder = mirror.storage.move_folder

    def move_or_fail(source, target):
        moves.append(target)
        if len(moves) == failing_move:
            raise OSError("made-up outage")
        move_folder(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(mirror.storage, "move_folder", move_or_fail)
        synchronize(lake, mirror)

    assert mirror.read("receipts", HeightRange(3, 4)).count() == rows_left
    assert (mirror.read("receipts").count(), mirror.saved_height()) == (
        6 + rows_left,
        None,
    )
    synchronize(lake, mirror)
    rewrite_range(mirror, "receipts", 3, lambda df: df)
    assert contents(mirror) == contents(lake)


def test_sync_rejects_misaligned_ranges_and_preserves_mirror_rows(blocks, lake, mirror):
    backfill(blocks, mirror, 0, 10, batch_size=5)

    with pytest.raises(LakeError, match="overlaps"):
        synchronize(lake, mirror)

    assert mirror.read("blocks").count() == 10
