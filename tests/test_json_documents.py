"""Tests for exporting complete transactions and blocks as JSON documents."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql.functions import length, lit, replace

from ledgerloom.cli import main
from ledgerloom.ingest import documents, queries
from ledgerloom.ingest.forms import encode_json_lines, write_json_lines
from ledgerloom.sources.feed import read_blocks
from ledgerloom.streaming.envelopes import EnvelopePublisher
from ledgerloom.vocabulary import TRANSACTION_TYPES
from tests.support.folders import read_distinct_rows, land, drop_last_commit
from tests.support.rows import BASE_ASSET, block, text_id

INPUT_KEYS = {
    "contract": "balance_root contract_id state_root tx_pointer utxo_id",
    "coin": "amount asset_id owner predicate predicate_data predicate_gas_used tx_pointer utxo_id witness_index",
    "message": """amount data nonce predicate predicate_length predicate_data predicate_gas_used
        predicate_data_length recipient sender witness_index""",
}
DEPOSIT = {
    "kind": "message_imported",
    "sender": b"\x01",
    "data": b"",
    "amount": Decimal(2**64 - 1),
}


def to_json_value(value, key=None):
    if isinstance(value, dict):
        return {name: to_json_value(item, name) for name, item in value.items()}
    if isinstance(value, list):
        return [to_json_value(item) for item in value]
    if isinstance(value, bytes):
        return "0x" + value.hex()
    return (
        str(value)
        if value is not None and (isinstance(value, Decimal) or key == "block_height")
        else value
    )


def expected_input_document(tx_input):
    variant = tx_input["type"]
    base_type = tx_input["type"].partition("_")[0]
    if variant.endswith("signed"):
        tx_input = tx_input | {
            "predicate": b"",
            "predicate_data": b"",
            "predicate_gas_used": Decimal(0),
        }
    if variant not in ("coin_signed", "message_data_signed"):
        tx_input = tx_input | {"witness_index": 0}
    if base_type == "message":
        tx_input = tx_input | {
            f"{name}_length": len(tx_input[name])
            for name in ("predicate", "predicate_data")
        }
        tx_input |= {"data": b""} if "coin" in variant else {}
    return {
        "type": base_type.capitalize(),
        **{key: to_json_value(tx_input[key]) for key in INPUT_KEYS[base_type].split()},
    }


def test_all_transaction_types_are_exported_with_all_fields(spark, data_dir):
    rows_by_key = {
        row[:2]: row
        for row in queries.json_transaction_export(spark, data_dir).collect()
    }

    seen_types = set()
    for feed_block in read_distinct_rows(data_dir, "block_feed"):
        for tx_index, (transaction, status) in enumerate(
            zip(feed_block["transactions"], feed_block["statuses"])
        ):
            row = rows_by_key.pop((feed_block["height"], tx_index))
            payload = json.loads(row.payload)
            expected_inputs = [
                expected_input_document(item) for item in transaction["inputs"] or []
            ]
            assert row.inputs_json == json.dumps(expected_inputs, separators=(",", ":"))
            assert row.output_types == ",".join(
                item["type"] for item in transaction["outputs"] or []
            )
            assert row.receipt_types == ",".join(
                item["type"] for item in status["receipts"] or []
            )
            assert (row.tx_id, payload["status"]) == (
                to_json_value(status["id"]),
                status["result"].lower(),
            )
            for key in transaction.keys() - {"inputs", "outputs", "upgrade_purpose"}:
                assert payload[key] == to_json_value(transaction[key])
            assert payload[f"is_{transaction['type']}"] and payload[
                "inputs_count"
            ] == len(expected_inputs)
            seen_types.add(transaction["type"])
    assert not rows_by_key and seen_types == set(TRANSACTION_TYPES)


def test_write_json_lines_rejects_round_trip_mismatch(spark, folder_of, tmp_path):
    blocks_df = read_blocks(spark, folder_of(block_feed=[block(1, events=[DEPOSIT])]))
    encoded_df = encode_json_lines(
        documents.messages(blocks_df), documents.MESSAGE_CODEC
    )
    corrupted_df = encoded_df.withColumn(
        "payload", replace("payload", lit("0x01"), lit("0x02"))
    )

    with pytest.raises(ValueError, match="2 records"):
        write_json_lines(corrupted_df, documents.MESSAGE_CODEC, str(tmp_path / "lines"))


def test_blocks_are_published_exactly_once_despite_failures_and_duplicates(
    spark, tmp_path
):
    target = str(tmp_path / "published")
    first_block = block(1, events=[{"kind": "coin_created"}, DEPOSIT])

    for blocks in ([first_block, first_block], [first_block, block(3, [])]):
        source = land(tmp_path / "landing", "block_feed", blocks)
        main(
            [
                "publish-json",
                "--source",
                source,
                "--target",
                target,
                "--chain-id",
                "9",
                "--namespace",
                'a "b"',
            ]
        )
        drop_last_commit(target)

    publisher = EnvelopePublisher(spark, target)
    empty, populated = (
        json.loads(row.payload)
        for row in publisher.read().orderBy(length("payload")).collect()
    )
    assert list(populated) == [
        "block",
        "transactions",
        "metadata",
        "namespace",
        "events",
    ]
    assert (
        populated["namespace"],
        empty["block"]["height"],
        empty["transactions"],
    ) == ('a "b"', "3", [])
    assert list(populated["metadata"].values())[:4] == [
        "9",
        BASE_ASSET,
        text_id("producer"),
        "1",
    ]
    assert populated["transactions"][0]["receipts"] == [
        {"type": "script_result", "result": "Success", "gas_used": "5"}
    ]
    assert populated["events"][0] == {"kind": "coin_created"}
    assert [row.payload for row in publisher.read("messages").collect()] == [
        '{"type":"imported","sender":"0x01","recipient":null,"nonce":null,"amount":"18446744073709551615",'
        '"data":"0x","da_height":null,"block_height":"1","message_index":1}'
    ]
