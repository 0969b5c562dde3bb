"""Test the history bucketed by transaction: data skipping in id lookups and shuffle-free joins."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lpad, raise_error

from ledgerloom.analytics.fees import compute_transaction_fees
from ledgerloom.lookups.find import find_rows
from ledgerloom.lookups.summaries import transaction_summaries
from ledgerloom.plans.broadcast import measure
from ledgerloom.relational.by_transaction import ENTITIES, TransactionStore
from ledgerloom.relational.store import HistoryStore, build_history
from ledgerloom.sources import bucketed
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.history import TABLES, TRANSACTION_CHILD_TABLES, History
from ledgerloom.sources.tables import conform_to_schema
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import corrupt_files, read_distinct_rows
from tests.support.plans import get_physical_plan, count_scanned_rows, shuffles
from tests.support.rows import block, script, stored
from tests.support.settings import settings

LARGE_ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, tmp_path_factory):
    store = TransactionStore(
        spark, str(tmp_path_factory.mktemp("it's stored") / "store")
    )
    store.write(History.read(spark, awkward_dir), buckets=5)
    return store


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Build a store of synthetic transactions with even ids, each with a blob and one row per child table."""
    id_columns = {
        name: lpad((2 * col("id")).cast("string"), 64, "0")
        for name in ("tx_id", "blob_id")
    }
    df = spark.range(LARGE_ROW_COUNT).withColumns(id_columns)
    store = TransactionStore(spark, str(tmp_path_factory.mktemp("large") / "store"))
    store.write(
        History(lambda table: conform_to_schema(df, TABLES[table].schema)),
        buckets=4,
        row_group_bytes=64 * 1024,
    )
    return store


def expected_rows(data_dir, field, ids):
    tables = {name: read_distinct_rows(data_dir, f"hist_{name}") for name in ENTITIES}
    tx_ids = {row["tx_id"] for row in tables["transactions"] if row[field] in ids}
    return {
        name: [row for row in rows if row["tx_id"] in tx_ids]
        for name, rows in tables.items()
    }


@pytest.mark.parametrize("pushed", [200, 0])
@pytest.mark.parametrize("field", ["tx_id", "blob_id"])
def test_lookup_matches_full_scan(awkward, awkward_dir, monkeypatch, field, pushed):
    monkeypatch.setattr(bucketed, "MAX_PUSHED_KEYS", pushed)
    known_ids = sorted(
        {row[field] for row in read_distinct_rows(awkward_dir, "hist_transactions")}
        - {None}
    )
    orphan_id = awkward.orphans("receipts").first().tx_id
    ids = [*known_ids[:3], known_ids[0], orphan_id, "unknown"]

    fetched = awkward.fetch(ids, by=field)

    for name, rows in expected_rows(awkward_dir, field, ids).items():
        assert_same_rows(collect_rows(fetched[name]), rows)
    assert not fetched["transactions"].isEmpty()


def test_point_lookup_scans_one_row_group_per_table(large):
    fetched = large.fetch(f"{4000:064d}")

    assert [df.count() for df in fetched.values()] == [1] * 4
    assert all(
        0 < count_scanned_rows(df) < LARGE_ROW_COUNT / 30 for df in fetched.values()
    )


def test_bloom_filter_rejects_missing_id_within_min_max_range(spark, large):
    known, unknown = (
        measure(spark.sql(f"SELECT '{number:064d}' AS blob_id"))
        for number in (4000, 4001)
    )

    assert [count_scanned_rows(df) for df in large.fetch(f"{4001:064d}").values()] == [
        0
    ] * 4
    assert count_scanned_rows(large.carriers(unknown)) == 0
    assert 0 < count_scanned_rows(large.carriers(known)) < LARGE_ROW_COUNT / 30


@pytest.mark.parametrize("pushed", [200, 0])
def test_lookup_prunes_buckets_without_requested_ids(
    spark, folder_of, tmp_path, monkeypatch, pushed
):
    monkeypatch.setattr(bucketed, "MAX_PUSHED_KEYS", pushed)
    rows = [
        stored(tx_id=str(number), receipt_index=0, type="script")
        for number in range(100)
    ]
    store = TransactionStore(spark, str(tmp_path / "store"))
    store.write(
        History.read(spark, folder_of(hist_transactions=rows, hist_receipts=rows)),
        buckets=16,
    )
    files = [
        path
        for name in ("transactions", "receipts")
        for path in Path(store.folder, name).glob("*.parquet")
    ]
    corrupt_files(
        path
        for path in files
        if not {"7", "8"} & set(pq.read_table(path)["tx_id"].to_pylist())
    )

    fetched = TransactionStore(spark.newSession(), store.folder).fetch(["7", "8"])

    assert sorted(row.tx_id for row in fetched["receipts"].collect()) == ["7", "8"]


def test_child_tables_and_spends_join_without_shuffle(
    spark, awkward, awkward_dir, large_cluster
):
    history = History.read(spark, awkward_dir)
    outputs = {
        f"{row['tx_id']}{row['output_index']:04x}": row
        for row in read_distinct_rows(awkward_dir, "hist_outputs")
    }

    for table in TRANSACTION_CHILD_TABLES:
        baseline_df = history.rows(table).join(
            history.stored("transactions"), "tx_id", "left_anti"
        )
        assert (
            shuffles(get_physical_plan(awkward.orphans(table))),
            shuffles(get_physical_plan(baseline_df)) > 0,
        ) == (0, True)
        assert_same_rows(
            collect_rows(awkward.orphans(table)), collect_rows(baseline_df)
        )
    assert shuffles(get_physical_plan(awkward.spends())) == 0
    assert {
        (row.tx_id, row.input_index): row.output and row.output.tx_id
        for row in awkward.spends().collect()
    } == {
        (row["tx_id"], row["input_index"]): outputs.get(row["utxo_id"], {}).get("tx_id")
        for row in read_distinct_rows(awkward_dir, "hist_inputs")
        if row["utxo_id"] is not None
    }


def test_fees_shuffle_only_enriched_coins(awkward, large_cluster):
    assert shuffles(get_physical_plan(compute_transaction_fees(awkward))) == 1


def test_store_history_gives_same_summaries_with_fewer_shuffles(
    spark, awkward, awkward_dir, large_cluster
):
    store_df, baseline_df = map(
        transaction_summaries, (awkward.history(), History.read(spark, awkward_dir))
    )

    assert shuffles(get_physical_plan(store_df)) < shuffles(
        get_physical_plan(baseline_df)
    )
    assert_same_rows(collect_rows(store_df), collect_rows(baseline_df))


def test_union_of_bucketed_tables_deduplicates_across_both(
    awkward, awkward_dir, large_cluster
):
    ids_df = (
        awkward.read("inputs")
        .select("tx_id")
        .union(awkward.read("outputs").select("tx_id"))
        .distinct()
    )

    expected = {
        row["tx_id"]
        for name in ("hist_inputs", "hist_outputs")
        for row in read_distinct_rows(awkward_dir, name)
    }
    assert sorted(row.tx_id for row in ids_df.collect()) == sorted(expected)


def test_overlapping_appends_match_full_load(
    spark, awkward, awkward_dir, tmp_path, monkeypatch
):
    history = History.read(spark, awkward_dir)
    incremental_store = TransactionStore(spark, str(tmp_path / "store"))
    incremental_store.write(
        History(lambda table: history.stored(table).filter("block_height % 2 = 0")),
        buckets=3,
    )

    def get_plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    plans = []
    original_write = bucketed.BucketedTable.write
    monkeypatch.setattr(
        bucketed.BucketedTable,
        "write",
        lambda *args: plans.append(get_plan(args[1])) or original_write(*args),
    )

    incremental_store.add(history)
    incremental_store.add(history)

    def read_tables(store):
        return (
            *map(store.read, ENTITIES),
            store.fetch(history.stored("transactions"), by="blob_id")["inputs"],
        )

    for actual_df, expected_df in zip(
        read_tables(incremental_store), read_tables(awkward)
    ):
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))
    assert incremental_store.spends().count() == awkward.spends().count()
    assert set(map(shuffles, plans)) == {1}


def test_history_store_skips_row_groups_without_requested_id(
    spark, folder_of, tmp_path
):
    receipts = [
        stored(i % 4 << 20, tx_id=f"0x{i:04d}", receipt_index=0)
        for i in range(0, 2000, 3)
    ]
    store = HistoryStore(spark, str(tmp_path))
    store.import_history(
        History.read(spark, folder_of(hist_receipts=receipts)), tables=["receipts"]
    )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scanned = [
            count_scanned_rows(
                find_rows(store.history(), "receipts", tx_id=tx_id, limit=9)
            )
            for tx_id in ("0x0999", "0x1000")
        ]

    assert scanned == [167, 0]


def test_store_write_is_atomic_and_never_overwrites(
    spark, awkward, awkward_dir, tmp_path
):
    history = History.read(spark, awkward_dir)
    error_column = raise_error("made-up failure").cast("string")
    failing_history = History(
        lambda table: history.stored(table).withColumn("type", error_column)
    )

    with pytest.raises(Exception, match="made-up failure"):
        TransactionStore(spark, str(tmp_path / "store")).write(failing_history)
    with pytest.raises(FileExistsError):
        awkward.write(history)
    with pytest.raises(ValueError, match="not by status"):
        awkward.fetch("failed", by="status")
    assert not list(tmp_path.iterdir())


def test_load_shuffles_new_rows_once_without_shuffling_stored_keys(
    spark, folder_of, tmp_path, monkeypatch
):
    folder = folder_of(
        block_feed=[
            block(height, [script(outputs=[{"type": "coin"}])]) for height in (1, 2)
        ]
    )
    store = TransactionStore(spark, str(tmp_path / "store"))
    blocks_df = read_blocks(spark, folder)
    store.write(build_history(blocks_df.filter("height = 1")), buckets=3)
    plans = []
    original_write = bucketed.BucketedTable.write

    def capture_plan_and_write(table, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(table, df, *args)

    monkeypatch.setattr(bucketed.BucketedTable, "write", capture_plan_and_write)

    store.load(blocks_df)

    assert list(map(shuffles, plans)) == [1] * 6
    assert [store.read(table).count() for table in ENTITIES] == [2, 0, 2, 2]


def test_duplicate_transaction_id_keeps_earliest_row_per_key(spark, folder_of):
    duplicate_tx_block = block(2, receipts=[{"type": "return"}] * 2)
    duplicate_tx_block["statuses"][0]["id"] = block(1)["statuses"][0]["id"]

    receipts_df = build_history(
        read_blocks(
            spark, folder_of(block_feed=[duplicate_tx_block, block(1), block(3)])
        )
    ).stored("receipts")

    assert sorted(receipts_df.select("block_height", "receipt_index").collect()) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]
