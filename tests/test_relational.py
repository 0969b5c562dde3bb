"""Tests for the stored relational tables: loading, merge idempotency and merge order independence."""

from __future__ import annotations

import hashlib
import shutil
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnotnull, lit

from ledgerloom.plans.broadcast import measure
from ledgerloom.relational import queries, rows
from ledgerloom.relational.compaction import compact_receipts
from ledgerloom.relational.predicates import PredicateRegistry
from ledgerloom.relational.statuses import merge_statuses, write_merged_statuses
from ledgerloom.relational.store import HistoryStore
from ledgerloom.relational.utxos import ORIGIN_COLUMNS, UtxoTable
from ledgerloom.sources import keyed_table
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.heights import HeightRange
from ledgerloom.sources.history import History
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import STATUS_UPDATES
from ledgerloom.sql import load_expected_sql
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.folders import corrupt_files, read_distinct_rows
from tests.support.rows import BASE_ASSET, block, raw_id, script, stored, text_id


def list_parquet_files(directory):
    return sorted(Path(directory).rglob("*.parquet"))


def make_predicate_coin(owner, bytecode):
    return {
        "type": "coin_predicate",
        "owner": raw_id(owner),
        "asset_id": raw_id("asset"),
        "predicate": bytecode,
    }


def test_keyed_table_keeps_latest_row_across_bucket_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AT", 3)
    table = KeyedTable(
        spark, str(tmp_path), "id BIGINT, version INT", ("id",), col("id") % 2
    )
    expected = {}
    assert table.read().isEmpty()

    for version in range(6):
        table.upsert(
            spark.range(version, version + 3, numPartitions=1).withColumn(
                "version", lit(version)
            )
        )
        expected.update(dict.fromkeys(range(version, version + 3), version))
        assert sorted(table.read().collect()) == sorted(expected.items())

    assert (
        len(list(tmp_path.glob("update-*/bucket=*"))) - len(table.superseded_folders())
        == 2 * 2
    )


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, gone BOOLEAN", ("id",))
    table.upsert(spark.range(200_000).withColumn("gone", lit(False)))

    for start in range(0, 700, 50):
        table.upsert(
            spark.range(start, start + 50).withColumn("gone", lit(True)),
            live=~col("gone"),
        )

    assert (
        sum(pq.read_metadata(path).num_rows for path in list_parquet_files(tmp_path))
        <= 200_000 + 3 * 700
    )
    assert table.read().filter("NOT gone").count() == 200_000 - 700


def test_merge_reads_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, total BIGINT", ("id",))
    table.upsert(spark.range(100).withColumn("total", lit(1)))
    corrupt_files(
        path
        for path in list_parquet_files(tmp_path)
        if 7 not in pq.read_table(path)["id"].to_pylist()
    )
    updates_df = spark.range(7, 8).withColumn("total", lit(2))

    table.merge(
        updates_df,
        lambda combined_df: combined_df.groupBy("id").agg(
            F.sum("total").alias("total")
        ),
    )

    assert table.matching(measure(updates_df)).collect() == [(7, 3)]


def test_failed_upsert_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT", ("id",))
    table.upsert(spark.range(2))

    with pytest.raises(Exception, match="made-up failure"):
        table.upsert(
            spark.range(9).filter(
                assert_true(col("id") < 8, "made-up failure").isNull()
            )
        )

    assert table.read().count() == 2


def test_utxo_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    history = History.read(spark, awkward_dir)
    blocks = read_blocks(spark, awkward_dir)
    table = UtxoTable(spark, str(tmp_path))
    table.merge(rows.input_rows(blocks), rows.output_rows(blocks))
    table.merge(history.stored("inputs"), history.stored("outputs"))
    files_before = list_parquet_files(tmp_path)

    table.merge(rows.input_rows(blocks), rows.output_rows(blocks))

    assert list_parquet_files(tmp_path) == files_before
    assert_matches_sql(
        table.read().drop(*ORIGIN_COLUMNS), queries.utxo_upsert, awkward_dir
    )


def test_predicate_registry_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    feed_inputs = rows.input_rows(read_blocks(spark, awkward_dir))
    registry = PredicateRegistry(spark, str(tmp_path))
    registry.merge(feed_inputs)
    registry.merge(History.read(spark, awkward_dir).stored("inputs"), initial=True)
    files_before = list_parquet_files(tmp_path)

    registry.merge(feed_inputs)

    assert list_parquet_files(tmp_path) == files_before
    assert_matches_sql(registry.read(), queries.predicate_upsert, awkward_dir)


def test_predicate_uses_match_python_reference(spark, data_dir):
    uses = [
        {
            "block_height": feed_block["height"],
            "tx_index": tx_index,
            "input_index": input_index,
            "predicate_address": "0x"
            + (tx_input["owner"] or tx_input["recipient"]).hex(),
            "tx_id": "0x" + status["id"].hex(),
            "cursor": f"{feed_block['height']}-{tx_index}-{input_index}",
            "asset_id": (
                "0x" + tx_input["asset_id"].hex()
                if tx_input["asset_id"]
                else BASE_ASSET
            ),
            "bytecode": "0x" + tx_input["predicate"].hex(),
        }
        for feed_block in read_distinct_rows(data_dir, "block_feed")
        for tx_index, (transaction, status) in enumerate(
            zip(feed_block["transactions"], feed_block["statuses"])
        )
        for input_index, tx_input in enumerate(transaction["inputs"] or [])
        if tx_input["predicate"]
    ]
    heights_by_address = defaultdict(list)
    for use in uses:
        heights_by_address[use["predicate_address"]].append(use["block_height"])

    result = queries.relational_predicate_uses(spark, data_dir)

    expected = [
        use | {"first_height": min(heights_by_address[use["predicate_address"]])}
        for use in uses
    ]
    assert_same_rows(collect_rows(result.drop("predicate_id", "block_time")), expected)
    ids = result.select("predicate_id", "predicate_address").distinct().collect()
    assert sorted(row.predicate_id for row in ids) == list(
        range(1, len(heights_by_address) + 1)
    )


def test_predicates_link_only_to_blobs_with_uploaded_code(spark, folder_of):
    code, other_code = b"\x01" * 48, b"\x02" * 8
    code_id, other_id = (
        hashlib.sha256(bytecode).digest() for bytecode in (code, other_code)
    )
    predicates = (
        code,
        bytes(48) + code_id + b"settings",
        bytes(52) + code_id,
        bytes(48) + code_id[:31],
        other_code,
    )
    upload = script(type="blob", blob_id=code_id, witnesses=[other_code, code])
    feed = [
        block(
            1,
            [
                upload,
                script(
                    inputs=[
                        make_predicate_coin(*args) for args in enumerate(predicates)
                    ]
                    * 2
                ),
            ],
        ),
        block(
            2,
            [
                upload,
                script(type="blob", blob_id=other_id, witnesses=[other_code[:-1]]),
            ],
        ),
        block(3, [upload]),
    ]
    feed[0]["statuses"][0]["result"] = "Failed"

    result = queries.predicate_blob_ids(
        spark, folder_of(block_feed=feed[:1], blob_feed=feed[1:])
    )

    links = [
        ("0x" + code_id.hex(), link_type, text_id("tx", 2, 0), 2)
        for link_type in ("code", "loader")
    ] + [(None,) * 4] * 3
    assert sorted(result.collect()) == sorted(
        (
            text_id(owner),
            1,
            len(bytecode),
            "0x" + hashlib.sha256(bytecode).hexdigest(),
            *links[owner],
        )
        for owner, bytecode in enumerate(predicates)
    )


def test_incremental_load_marks_utxo_spent_and_backfills_predicate_blob_id(
    spark, folder_of, tmp_path
):
    code_id = hashlib.sha256(b"code").digest()
    spend_input = {
        "type": "coin_signed",
        "utxo_id": {"tx_id": raw_id("tx", 1, 0), "output_index": 1},
    }
    first_tx = script(
        inputs=[make_predicate_coin("owner", b"code")],
        outputs=[{"type": "coin"}, {"type": "change"}],
    )
    second_tx = script(
        type="blob", blob_id=code_id, witnesses=[b"code"], inputs=[spend_input]
    )
    store = HistoryStore(spark, str(tmp_path))
    blob_ids = []

    for feed_block in (block(1, [first_tx]), block(2, [second_tx])):
        store.load(read_blocks(spark, folder_of(block_feed=[feed_block])))
        blob_ids += store.predicates().select("predicate_id", "blob_id").collect()

    assert blob_ids == [(1, None), (1, "0x" + code_id.hex())]
    assert sorted(store.utxos.read().select("cursor", "status").collect()) == [
        ("1-0-0", "unspent"),
        ("2-0-0", "spent"),
    ]


def test_imported_and_loaded_predicate_uses_share_one_registry(spark, data_dir):
    links = queries.history_predicates(spark, data_dir)

    expected = run_sql(
        load_expected_sql(queries.history_predicates, "history_predicate_links"),
        data_dir,
    )
    assert {row["imported"] for row in expected} == {True, False}
    assert_same_rows(collect_rows(links.drop("predicate_id")), expected)
    address_by_id = dict(
        links.select("predicate_id", "predicate_address").distinct().collect()
    )
    assert sorted(address_by_id.values()) == sorted(
        {row["predicate_address"] for row in expected}
    )


def test_load_preserves_predicate_ids_quarantines_invalid_uses_and_is_idempotent(
    spark, folder_of, tmp_path
):
    def make_predicate_input(height, tx_id, **fields):
        return (
            stored(height, tx_id=tx_id, input_index=0, type="coin", predicate="0x01")
            | fields
        )

    imported_inputs = [
        make_predicate_input(5, "0x05", owner_id=text_id("a"), asset_id="0x"),
        make_predicate_input(
            6, text_id("tx", 8, 0), type="message_coin", recipient_address=text_id("b")
        ),
        *[make_predicate_input(7, "0x07")] * 2,
    ]
    block_without_tx_id = block(9, [script(inputs=[make_predicate_coin("d", b"\x01")])])
    block_without_tx_id["statuses"][0]["id"] = None
    feed = [
        block(height, [script(inputs=[make_predicate_coin(owner, b"\x02")])])
        for height, owner in ((1, "a"), (2, "c"), (8, "e"))
    ]
    source_dir = folder_of(
        hist_inputs=imported_inputs, block_feed=[*feed, block_without_tx_id]
    )
    store = HistoryStore(spark, str(tmp_path))

    def snapshot_tables():
        related_tables = (
            store.read(name).orderBy("cursor")
            for name in ("predicate_transactions", "predicate_quarantine")
        )
        return store.predicates().orderBy("first_height").collect(), *(
            table.collect() for table in related_tables
        )

    store.import_history(History.read(spark, source_dir))
    imported_predicates = [
        (row.predicate_id, row.created_at) for row in snapshot_tables()[0]
    ]
    store.load(read_blocks(spark, source_dir))
    registry, links, quarantine = snapshot = snapshot_tables()

    assert [(row.predicate_address, row.first_height) for row in registry] == list(
        zip(map(text_id, "acb"), (1, 2, 6))
    )
    assert [
        (row.predicate_id, row.created_at) for row in registry[::2]
    ] == imported_predicates
    assert [(row.block_height, row.imported) for row in links] == [
        (1, False),
        (2, False),
        (5, True),
        (6, True),
    ]
    assert all(row.block_time and row.created_at for row in registry + links)
    assert [(row.cursor, row.reason) for row in quarantine] == [
        ("7-0-0", "no predicate_address, no asset_id"),
        ("9-0-0", "no tx_id"),
    ]
    # Deleting the blocks table makes the load look incomplete, which forces a full reload.
    shutil.rmtree(tmp_path / "blocks")
    store.import_history(History.read(spark, source_dir))
    store.load(read_blocks(spark, source_dir))
    assert snapshot_tables() == snapshot


def test_status_merge_is_idempotent_and_ignores_stale_updates(
    spark, awkward_dir, tmp_path
):
    transactions = History.read(spark, awkward_dir).rows("transactions")
    updates_df = STATUS_UPDATES.read(spark, awkward_dir)
    merged_df = write_merged_statuses(transactions, updates_df, str(tmp_path))

    for replayed_df in (updates_df, updates_df.filter("update_id < 200")):
        remerged_df = merge_statuses(merged_df, replayed_df)
        assert_same_rows(
            collect_rows(remerged_df.select(transactions.columns)),
            collect_rows(merged_df.select(transactions.columns)),
        )
    assert_same_rows(
        collect_rows(merged_df.select(transactions.columns).drop("status")),
        collect_rows(transactions.drop("status")),
    )
    invalid_df = spark.read.parquet(str(tmp_path / "invalid_updates"))
    assert {row.status_text for row in invalid_df.collect()} == {"", "None", None}


def test_compaction_writes_every_receipt_once_and_in_order(
    spark, awkward_dir, tmp_path
):
    output_dir = tmp_path / "receipts"
    compacted_df = compact_receipts(
        History.read(spark, awkward_dir), str(output_dir), lambda total: total // 5
    )

    files = sorted(
        list_parquet_files(output_dir),
        key=lambda path: int(path.parent.name.partition("=")[2]),
    )
    sort_columns = ["block_height", "tx_index", "receipt_index", "tx_id"]
    sort_keys = [
        tuple(row.values())
        for path in files
        for row in pq.read_table(path, columns=sort_columns).to_pylist()
    ]
    assert len(files) == len({path.parent for path in files}) > 1
    assert sort_keys == sorted(sort_keys)
    assert_same_rows(
        collect_rows(compacted_df.drop("file_number")),
        read_distinct_rows(awkward_dir, "hist_receipts"),
    )


def test_blocks_are_written_last_and_failed_load_recovers_on_retry(
    spark, folder_of, tmp_path
):
    def make_transactions(*owners):
        return [
            script(
                inputs=[make_predicate_coin(owner, b"\x01") for owner in owners],
                witnesses=[b"", b""],
            )
        ]

    store = HistoryStore(spark, str(tmp_path))
    first_batch = read_blocks(
        spark, folder_of(block_feed=[block(1, make_transactions("a", "b"))])
    )
    # A dangling symlink in place of the table directory makes that table's write fail.
    (tmp_path / "outputs").symlink_to(tmp_path / "missing" / "outputs")
    with pytest.raises(Exception, match="outputs"):
        store.load(first_batch)
    assert (store.read("blocks").count(), store.read("inputs").count()) == (0, 2)
    (tmp_path / "missing" / "outputs").mkdir(parents=True)

    store.load(
        read_blocks(
            spark,
            folder_of(
                block_feed=[
                    block(1, make_transactions("a", "b")),
                    block(2, make_transactions("b", "c")),
                ]
            ),
        )
    )

    expected = {
        "blocks": 2,
        "inputs": 4,
        "transaction_witnesses": 4,
        "transaction_policies": 2,
    }
    assert {table: store.read(table).count() for table in expected} == expected
    assert store.predicates().count() == 3
    assert [
        row.cursor
        for row in store.history(HeightRange(2, 2**20)).rows("transactions").collect()
    ] == ["2-0"]
    links = (
        store.read("predicate_transactions")
        .join(store.predicates(), "predicate_id")
        .orderBy("cursor")
    )
    assert [row.predicate_address for row in links.collect()] == [
        text_id(owner) for owner in "abbc"
    ]


@pytest.mark.parametrize("stored_height", [5, 2**20])
def test_load_does_not_overwrite_existing_keys(
    spark, folder_of, tmp_path, stored_height
):
    existing_tx = stored(
        stored_height, tx_id=text_id("tx", 5, 0), type="script", status="submitted"
    )
    source_dir = folder_of(
        hist_transactions=[existing_tx, existing_tx],
        block_feed=[block(5, [script(), script()])],
    )
    store = HistoryStore(spark, str(tmp_path))
    store.import_history(History.read(spark, source_dir))

    store.load(read_blocks(spark, source_dir))

    transactions = (
        store.read("transactions")
        .orderBy("tx_index")
        .select("cursor", "status", isnotnull("created_at"))
    )
    assert transactions.collect() == [
        (f"{stored_height}-0", "submitted", True),
        ("5-1", "success", True),
    ]
    assert store.read("receipts").count() == 2
