"""Tests for the lake's file layout, resume marker and batch exports."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerloom.lake import catalog, queries, ranges
from ledgerloom.lake.audit import audit_lake, audit_schemas
from ledgerloom.lake.export import (
    backfill,
    export_complete_batches,
    build_ranged_tables,
)
from ledgerloom.lake.from_history import export_history
from ledgerloom.lake.hourly import HourlyLake
from ledgerloom.lake.ranges import RANGE_COLUMNS, RangeGrid
from ledgerloom.lake.rows import lake_rows, receipt_rows, transaction_rows
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.sizing import export_by_estimated_size, export_by_file_size
from ledgerloom.lake.store import HEIGHT_MARKER_PATH, Lake, LakeError
from ledgerloom.relational.store import HistoryStore
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.heights import HeightRange
from ledgerloom.sources.history import History
from tests.support.awkward import FEED_HEIGHTS
from tests.support.folders import corrupt_files
from tests.support.rows import block, raw_id, script, stored, text_id
from tests.support.settings import settings


@pytest.fixture
def blocks_of(spark, folder_of):
    return lambda rows: read_blocks(spark, folder_of(block_feed=rows))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def list_file_names(lake, table):
    return sorted(path.name for path in Path(lake.folder, table).glob("[!.]*"))


def parts(lake, table, range_glob="*"):
    return sorted(Path(lake.folder, table).glob(f"{range_glob}/part-*"))


def collect_sorted(df, table):
    return df.drop(*RANGE_COLUMNS).orderBy(*TABLES[table].order).collect()


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [
        (1, 3000, [(1, 1000), (1001, 2000), (2001, 3000)]),
        (1000, 3500, [(1000, 1833), (1834, 2667), (2668, 3500)]),
        (2**32 - 1, 2**32 - 1, [(2**32 - 1, 2**32 - 1)]),
    ],
)
def test_bounded_range_is_split_evenly(spark, first, last, expected):
    assigned_df = (
        RangeGrid(first, 1000, last).evened().assign(spark.range(first, last + 1), "id")
    )

    assert sorted(assigned_df.select(*RANGE_COLUMNS).distinct().collect()) == expected


def test_backfill_rejects_descending_range(blocks_of, lake):
    with pytest.raises(ValueError, match="descending"):
        backfill(blocks_of([block(1)]), lake, starting_block=2, last_block=1)


@pytest.mark.parametrize(
    ("file_format", "magic"), [(None, b"Obj\x01"), ("parquet", b"PAR1")]
)
def test_all_variants_round_trip_through_lake_files(
    spark, awkward_dir, tmp_path, file_format, magic
):
    lake = Lake(spark, str(tmp_path), file_format=file_format)
    blocks_df = read_blocks(spark, awkward_dir)
    grid = RangeGrid(FEED_HEIGHTS[0], 5)
    tables = build_ranged_tables(blocks_df, grid)

    lake.write(tables)

    for table, df in tables.items():
        assert collect_sorted(lake.read(table), table) == collect_sorted(df, table)
        assert list_file_names(lake, table) == list_file_names(lake, "blocks")
        assert {path.read_bytes()[:4] for path in parts(lake, table)} == {magic}
    assert (
        audit_lake(blocks_df, lake, grid)
        .filter("missing_rows + extra_rows + outside_rows > 0")
        .isEmpty()
    )
    assert sorted(path.name for path in Path(lake.folder).iterdir()) == sorted(TABLES)


def test_mint_row_has_contract_fields_and_empty_lists(blocks_of):
    input_contract = {
        "utxo_id": {"tx_id": b"\xab", "output_index": 1},
        "tx_pointer": {"block_height": 4, "tx_index": 2},
    }
    mint = {
        "type": "mint",
        "input_contract": input_contract,
        "output_contract": {"input_index": 0, "state_root": b"\x01"},
    }

    row = transaction_rows(blocks_of([block(5, [mint])])).first()

    assert (row.inputContract.utxoId, row.inputContract.txPointer) == (
        "0xab0001",
        (4, 2),
    )
    assert row.outputContract == (None, 0, b"\x01")
    assert (list(row.inputs), list(row.outputs)) == ([[]] * 4, [[]] * 6)
    assert (
        row.policies,
        row.inputContracts,
        row.inputAssetIds,
        row.upgradePurpose,
    ) == (None,) * 4


def test_export_fails_on_unknown_script_result(blocks_of):
    blocks_df = blocks_of(
        [block(1, receipts=[{"type": "script_result", "result": "Unknown"}])]
    )

    with pytest.raises(Exception, match="invalid script result"):
        receipt_rows(blocks_df).collect()


def test_backfill_rerun_overwrites_only_target_ranges(blocks_of, lake):
    backfill(
        blocks_of([block(height) for height in (1, 2, 3)]), lake, 0, 4, batch_size=2
    )
    (untouched_file,) = parts(lake, "receipts", "0000000001-0000000002")
    original_mtime = untouched_file.stat().st_mtime_ns

    backfill(
        blocks_of([block(height) for height in (4, 3, 4)]), lake, 2, 4, batch_size=2
    )

    assert [
        row.blockHeight for row in lake.read("receipts", HeightRange(3, 4)).collect()
    ] == [3, 4]
    assert untouched_file.stat().st_mtime_ns == original_mtime
    assert b"deflate" in untouched_file.read_bytes()
    with pytest.raises(LakeError, match="overlaps"):
        backfill(blocks_of([block(4), block(5)]), lake, 3, 5)
    assert lake.read("blocks").count() == 4


def test_range_read_opens_only_overlapping_files(blocks_of, lake):
    backfill(
        blocks_of([block(height) for height in range(1, 7)]), lake, 0, 6, batch_size=2
    )
    temp_file = Path(lake.folder, "blocks", "0000000001-0000000002", "part-1.avro.tmp")
    corrupt_files([temp_file, *parts(lake, "blocks", "0000000005-0000000006")])

    assert sorted(
        row.height for row in lake.read("blocks", HeightRange(2, 4)).collect()
    ) == [2, 3, 4]


@pytest.mark.parametrize(
    ("network", "folder"),
    [("testnet", "testnet"), ("staging", "devnet"), ("mine", "local")],
)
def test_missing_network_reads_as_empty(spark, tmp_path, network, folder):
    lake = Lake(spark, str(tmp_path), "v2", network)

    assert lake.folder == f"{tmp_path}/v2/{folder}"
    assert lake.read("receipts", HeightRange(0, 9)).isEmpty()
    assert lake.contents().isEmpty()
    assert lake.saved_height() is None


def test_resume_marker_stores_single_valid_height(lake):
    for height in (7, 2**32 - 1):
        lake.save_height(height)

    assert Path(lake.folder, HEIGHT_MARKER_PATH).read_text() == "4294967295"
    assert lake.await_height(100, timeout=0) == 2**32 - 1
    with pytest.raises(ValueError, match="not a block height"):
        lake.save_height(2**32)


@pytest.mark.parametrize("body", ["", "12\n", "-1", "4294967296"])
def test_malformed_resume_marker_raises(lake, body):
    Path(lake.folder, HEIGHT_MARKER_PATH).parent.mkdir(parents=True)
    Path(lake.folder, HEIGHT_MARKER_PATH).write_text(body)

    with pytest.raises(LakeError, match="holds no height"):
        lake.saved_height()


def test_await_height_times_out(lake):
    with pytest.raises(TimeoutError):
        lake.await_height(1, timeout=0.05, poll=0.01)


def test_late_block_unblocks_subsequent_batches(blocks_of, lake):
    initial_blocks = [block(height) for height in (1, 2, 4, 5, 6, 7)]

    assert (
        export_complete_batches(blocks_of(initial_blocks), lake, 0, batch_size=2) == 2
    )
    assert (
        export_complete_batches(
            blocks_of([*initial_blocks, block(3)]), lake, 0, batch_size=2
        )
        == 6
    )
    assert sorted(row.height for row in lake.read("blocks").collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_large_range_writes_multiple_parts_and_can_be_rerun_after_gap_is_filled(
    spark, blocks_of, lake
):
    random_bytes = random.Random(1).randbytes
    large_blocks = {
        height: block(height, [script(raw_payload=random_bytes(2000))] * 9)
        for height in range(1, 9)
    }

    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        for heights in (large_blocks.keys() - {4}, large_blocks):
            blocks_df = blocks_of(
                [large_blocks[height] for height in heights]
            ).repartition(4)
            backfill(blocks_df, lake, 0, 8)

    assert list_file_names(lake, "transactions") == ["0000000001-0000000008"]
    assert len(parts(lake, "transactions")) > 1
    assert (
        audit_lake(blocks_df, lake, RangeGrid(1, 8))
        .filter("missing_rows + extra_rows + outside_rows > 0")
        .isEmpty()
    )


def test_backfill_rejects_overlap_with_range_starting_much_earlier(blocks_of, lake):
    backfill(blocks_of([block(7)]), lake, 0, 2_000_000, batch_size=2_000_000)

    with pytest.raises(LakeError, match="overlaps"):
        backfill(blocks_of([block(1_999_999)]), lake, 1_999_998, 1_999_999)


def test_every_reported_location_exists(spark, awkward_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))

    locations = {
        tmp_path / row.location
        for row in queries.lake_export_stream(spark, awkward_dir).collect()
    }

    assert locations and locations == {
        path.parent for path in tmp_path.glob("v1/mainnet/*/*/part-*.avro")
    }


def test_failed_export_resumes_from_last_committed_batch(blocks_of, lake, monkeypatch):
    blocks_df = blocks_of([block(height) for height in range(1, 11)])
    original_publish = lake.publish_range

    def failing_publish(table, height_range, staged):
        if (table, height_range.first) == ("receipts", 5):
            raise OSError("made-up outage")
        original_publish(table, height_range, staged)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(lake, "publish_range", failing_publish)
        export_complete_batches(blocks_df, lake, 0, batch_size=2)

    assert (
        lake.saved_height(),
        [len(list_file_names(lake, table)) for table in TABLES],
    ) == (4, [3, 3, 2])
    assert export_complete_batches(blocks_df, lake, 0, batch_size=2) == 10
    assert [lake.read(table).count() for table in TABLES] == [10, 10, 10]


def test_avro_schema_has_named_records_and_required_inputs_and_outputs(blocks_of, lake):
    blocks_df = blocks_of([block(1), block(2, [])])
    backfill(blocks_df, lake, 0, 2, batch_size=1)

    for path in parts(lake, "transactions"):
        content = path.read_bytes().decode("latin-1")
        schema, _ = json.JSONDecoder().raw_decode(
            content, content.index('{"type":"record"')
        )
        field_types = {field["name"]: field["type"] for field in schema["fields"]}
        assert (schema["name"], field_types["id"]) == (
            "TransactionRow",
            ["null", "bytes"],
        )
        assert (field_types["inputs"]["name"], field_types["outputs"]["name"]) == (
            "InputLists",
            "OutputLists",
        )
    df = build_ranged_tables(blocks_df, RangeGrid(1, 1))["transactions"]
    with pytest.raises(Exception, match="inputs"):
        lake.write(
            {
                "transactions": df.withColumn(
                    "inputs", when(col("blockHeight") < 0, col("inputs"))
                )
            }
        )


def test_schema_audit_detects_files_without_declared_schema(spark, blocks_of, lake):
    backfill(blocks_of([block(1)]), lake, 0, 1)
    default_schema_writer = (
        lake.read("blocks").drop(*RANGE_COLUMNS).write.format(lake.format.source)
    )
    default_schema_writer.save(str(parts(lake, "blocks")[0].parent), mode="append")

    assert sorted(audit_schemas(lake).collect()) == [
        ("blocks", 1, 1, "ledgerloom.lake.BlockRow", 2, 1, 2),
        ("receipts", 1, 1, "ledgerloom.lake.ReceiptRow", 1, 1, 1),
        ("transactions", 1, 1, "ledgerloom.lake.TransactionRow", 1, 1, 1),
    ]


def test_export_by_estimated_size_summary_matches_lake_contents(
    spark, awkward_dir, lake
):
    summary_df = export_by_estimated_size(
        read_blocks(spark, awkward_dir), lake, lambda total: total // 30
    )

    expected = summary_df.select(
        "table_name", "first_height", "last_height", "row_count"
    ).collect()
    assert any(row.row_count == 0 for row in expected)
    assert sorted(lake.contents().drop("size_bytes").collect()) == sorted(expected)


@pytest.mark.parametrize("measured", [False, True])
def test_size_based_export_publishes_ranges_in_bounded_batches(
    blocks_of, lake, monkeypatch, measured
):
    monkeypatch.setattr(ranges, "RANGES_AT_ONCE", 3)
    blocks_df = blocks_of([block(height) for height in (1, 2, 3, 900)])
    batch_sizes = []
    original_publish = lake.publish
    monkeypatch.setattr(
        lake,
        "publish",
        lambda staged: batch_sizes.extend(map(len, staged.values()))
        or original_publish(staged),
    )

    if measured:
        export_by_file_size(blocks_df, lake, RangeGrid(1, 1))
    else:
        export_by_estimated_size(blocks_df, lake, lambda _total: 1)

    assert max(batch_sizes) <= 3
    assert lake.contents().groupBy("row_count").count().collect() == [(1, 12)]


def test_ranges_are_bisected_until_files_fit_size_limit(
    spark, blocks_of, lake, tmp_path
):
    random_bytes = random.Random(5).randbytes
    payload_sizes = {**dict.fromkeys(range(1, 9), 8_000), 16: 60_000}
    txs_by_height = {
        height: [script(raw_payload=random_bytes(size))]
        for height, size in payload_sizes.items()
    }
    blocks_df = blocks_of(
        [block(height, txs_by_height.get(height, [])) for height in range(1, 17)]
    )

    export_by_file_size(blocks_df, lake, RangeGrid(1, 16), limit=30_000)

    range_sizes = sorted(
        lake.contents()
        .filter("table_name = 'transactions'")
        .select(*RANGE_COLUMNS, "size_bytes")
        .collect()
    )
    assert [row.range_end for row in range_sizes] == [2, 4, 6, 8, 12, 14, 15, 16]
    assert [row[:2] for row in range_sizes if row.size_bytes > 30_000] == [(16, 16)]
    assert len(list_file_names(lake, "blocks")) == 1
    assert collect_sorted(lake.read("transactions"), "transactions") == collect_sorted(
        transaction_rows(blocks_df), "transactions"
    )
    assert catalog.coverage_problems(
        catalog.build_catalog(spark, str(tmp_path))
    ).isEmpty()


def test_file_limit_export_includes_all_feed_rows(spark, sample_dir):
    by_table = queries.lake_export_file_limit(spark, sample_dir).groupBy("table_name")
    summary_df = by_table.agg(F.sum("row_count"), F.max("oversize"))

    expected = [
        (table, df.count(), False)
        for table, df in lake_rows(read_blocks(spark, sample_dir)).items()
    ]
    assert sorted(summary_df.collect()) == sorted(expected)


def test_catalog_height_matches_resume_marker(spark, blocks_of, lake, tmp_path):
    export_complete_batches(blocks_of([block(1), block(2, [])]), lake, 0, batch_size=1)

    catalog_df = catalog.build_catalog(spark, str(tmp_path))

    assert catalog.resume_heights(catalog_df).collect() == [
        ("v1", "mainnet", 2, 2, "ok")
    ]


def test_hourly_upsert_preserves_other_blocks_in_partition(spark, blocks_of, tmp_path):
    hourly_lake = HourlyLake(spark, str(tmp_path))
    hourly_lake.write(blocks_of([block(1), block(2), block(9, seconds=3600)]))

    hourly_lake.write(blocks_of([block(2, [script(), script()]), block(3)]))

    assert sorted(
        row.blockHeight for row in hourly_lake.read("transactions").collect()
    ) == [1, 2, 2, 3, 9]
    assert (tmp_path / "receipts/year=2025/month=03/day=01/hour=01").is_dir()


def test_history_export_populates_nested_lists_and_quarantines_invalid_rows(
    spark, folder_of, lake, tmp_path
):
    first_tx, second_tx, orphan_tx, missing_tx = map(text_id, range(4))
    transactions = ((1, 0, first_tx), (1, 1, second_tx), (2, 0, orphan_tx))
    receipts = ((1, first_tx, "0xzz"), (2, orphan_tx, None), (1, missing_tx, None))
    inputs = (
        (2, "coin", 7),
        (0, "Coin", 5),
        (0, "Coin", 5),
        (1, "contract", None),
        (3, "voucher", 1),
    )
    folder = folder_of(
        hist_blocks=[
            stored(
                1,
                version="v1",
                producer_address=text_id("producer")[2:],
                consensus_type="Genesis",
            )
        ],
        hist_transactions=[
            stored(height, tx_index=index, tx_id=tx, type="script")
            for height, index, tx in transactions
        ],
        hist_receipts=[
            stored(height, tx_id=tx, receipt_index=0, type="log", asset_id=asset)
            for height, tx, asset in receipts
        ],
        hist_inputs=[
            stored(1, tx_id=first_tx, input_index=index, type=input_type, amount=amount)
            for index, input_type, amount in inputs
        ],
        hist_outputs=[
            stored(1, tx_id=tx, output_index=0, type="change", amount=9)
            for tx in (first_tx, missing_tx)
        ],
    )

    export_history(History.read(spark, folder), lake, str(tmp_path / "aside"))

    def read_quarantine(table, column="tx_id"):
        return {
            row.reason: row[column]
            for row in spark.read.parquet(f"{tmp_path}/aside/{table}").collect()
        }

    populated, empty = collect_sorted(lake.read("transactions"), "transactions")
    assert (populated.id, populated.blockVersion, populated.blockProducer) == (
        raw_id(0),
        "V1",
        raw_id("producer"),
    )
    assert populated.inputs.inputTypes == ["coin", "contract", "coin"]
    assert [
        coin.amount
        for coin in populated.inputs.coinInputs + populated.outputs.changeOutputs
    ] == [5, 7, 9]
    assert (list(empty.inputs), list(empty.outputs)) == ([[]] * 4, [[]] * 6)
    assert [row.assetId for row in lake.read("receipts").collect()] == [None]
    assert read_quarantine("transactions") == {"missing block": orphan_tx}
    assert (
        read_quarantine("receipts").items()
        > {"missing block": orphan_tx, "missing transaction": missing_tx}.items()
    )
    assert read_quarantine("receipts", "asset_id")["malformed asset_id"] == "0xzz"
    assert (read_quarantine("inputs"), read_quarantine("outputs")) == (
        {"unknown type": first_tx},
        {"missing transaction": missing_tx},
    )


def test_receipts_exported_from_history_match_feed(spark, awkward_dir, lake, tmp_path):
    blocks_df = read_blocks(spark, awkward_dir)
    store = HistoryStore(spark, str(tmp_path / "history"))
    store.load(blocks_df)

    export_history(store.history(), lake, str(tmp_path / "aside"))

    assert collect_sorted(lake.read("receipts"), "receipts") == collect_sorted(
        receipt_rows(blocks_df), "receipts"
    )
