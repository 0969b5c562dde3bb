"""Tests for decoding, quarantining and publishing JSON records."""

from __future__ import annotations

import json

import pytest
from pyspark.sql.functions import lit

from ledgerloom.ingest import queries
from ledgerloom.ingest.decode import Decoder
from ledgerloom.ingest.encode import (
    encode_outputs,
    encode_receipts,
    write_output_records,
)
from ledgerloom.ingest.landing import RecordStore
from ledgerloom.ingest.shapes import OUTPUT_SPEC, RECEIPT_SPEC
from ledgerloom.operators import unnest
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.history import History
from ledgerloom.sources.tables import JSON_RECORDS
from ledgerloom.streaming.queries import json_output_ingest_stream
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import read_distinct_rows
from tests.support.payloads import ID, VALID_RECORDS, reference_decode
from tests.support.rows import START_EPOCH_SECONDS, timestamp_at, stored

INGEST_QUERIES = {
    "header": queries.json_header_ingest,
    "transaction": queries.json_transaction_ingest,
    "input": queries.json_input_ingest,
    "output": json_output_ingest_stream,
}


@pytest.fixture
def landed(spark, folder_of):
    def make_records_df(entity, *payloads):
        rows = [
            {
                "record_id": record_id,
                "entity": entity,
                "payload": payload,
                "source_file": "a.json",
                "landed_at": timestamp_at(1.9),
            }
            for record_id, payload in enumerate(payloads)
        ]
        return JSON_RECORDS.read(spark, folder_of(json_records=rows))

    return make_records_df


@pytest.mark.parametrize("entity", INGEST_QUERIES)
def test_ingest_matches_reference_decoder(spark, data_dir, entity):
    def build_expected_row(record):
        lineage = {
            "sourceFilePath": record["source_file"],
            "ingestedAt": int(record["landed_at"].timestamp()),
        }
        fields = reference_decode(entity, record["payload"]) | (
            lineage if entity == "header" else {}
        )
        return {
            "record_id": record["record_id"],
            "payload": record["payload"],
            **fields,
        }

    result_df = INGEST_QUERIES[entity](spark, data_dir)
    records = [
        row
        for row in read_distinct_rows(data_dir, "json_records")
        if row["entity"] == entity
    ]
    payloads = {row["record_id"]: row["payload"] for row in records}
    expected = [
        dict.fromkeys(result_df.columns) | build_expected_row(record)
        for record in records
    ]

    assert {row["valid"] for row in expected} == {True, False}
    assert_same_rows(
        [
            row | {"payload": payloads[row["record_id"]]}
            for row in collect_rows(result_df)
        ],
        expected,
    )


def test_receipt_ingest_matches_reference_decoder(spark, data_dir):
    result_df = queries.json_receipt_ingest(spark, data_dir)
    null_row = dict.fromkeys(result_df.columns)
    expected = [
        null_row
        | {"record_id": row["record_id"]}
        | reference_decode(row["entity"], row["payload"])
        for row in read_distinct_rows(data_dir, "json_receipts")
    ]

    assert {row["valid"] for row in expected} == {True, False}
    assert_same_rows(collect_rows(result_df), expected)


def test_duplicate_keys_are_rejected_only_for_declared_fields(landed):
    valid_suffix = json.dumps({"type": "Coin", "amount": 1, "asset_id": ID, "to": ID})[
        1:
    ]
    payloads = [
        '{"x":{"a":1,"a":2},"x":3,' + valid_suffix,
        '{"amount":2,' + valid_suffix,
    ]

    decoded_df = Decoder(OUTPUT_SPEC).decode(landed("output", *payloads))

    assert [row.reason for row in decoded_df.collect()] == [
        None,
        "a declared key is repeated",
    ]


def test_headers_are_stored_with_rescued_data_and_lineage(spark, landed, tmp_path):
    extra_fields = {"relay": {"hops": 2}, "note": "é"}
    store = RecordStore(spark, str(tmp_path), "header")

    store.ingest(landed("header", json.dumps(VALID_RECORDS[0][1] | extra_fields)))

    (header,) = collect_rows(store.records.read())
    assert len(header) == 1 + 14 + 4
    assert header["applicationHash"] == bytes.fromhex(ID[2:])
    assert json.loads(header["rescuedData"]) == extra_fields
    assert (header["ingestedAt"], header["sourceFilePath"]) == (
        START_EPOCH_SECONDS + 1,
        "a.json",
    )
    assert header["updatedAt"] > START_EPOCH_SECONDS


def test_quarantine_records_reason_and_is_idempotent(spark, landed, tmp_path):
    invalid_payloads = [
        '{"type": "Coin"',
        '{"type": "coin"}',
        json.dumps({"type": "Coin", "amount": 1, "to": ID}),
    ]
    store = RecordStore(spark, str(tmp_path), "output")

    for _ in range(2):
        store.ingest(landed("output", *invalid_payloads))

    assert store.records.read().isEmpty()
    assert store.quarantine.read().orderBy("record_id").select(
        "payload", "reason"
    ).collect() == [
        (invalid_payloads[0], "not a JSON object"),
        (invalid_payloads[1], "type is missing or malformed"),
        (invalid_payloads[2], "asset_id is missing or malformed"),
    ]


def test_consensus_variant_is_selected_by_type_tag(spark, landed, tmp_path):
    poa_record = {"type": "PoAConsensus", "signature": "AB" * 64}
    store = RecordStore(spark, str(tmp_path), "consensus")

    store.ingest(
        landed(
            "consensus",
            json.dumps(poa_record),
            json.dumps(poa_record | {"type": "Genesis"}),
        )
    )

    (record,) = store.records.read().collect()
    assert (record.type, record.signature, record.coins_root) == (
        "poa_consensus",
        b"\xab" * 64,
        None,
    )
    assert (
        store.quarantine.read().first().reason
        == "chain_config_hash is missing or malformed"
    )


def test_all_receipt_types_round_trip(spark, awkward_dir):
    key_columns = ["block_height", "tx_index", "receipt_index"]
    receipts_df = unnest.receipts(read_blocks(spark, awkward_dir))

    decoded_df = Decoder(RECEIPT_SPEC).decode(
        encode_receipts(receipts_df).select(*key_columns, "payload")
    )

    assert {row[:] for row in decoded_df.select("reason", "rescued").collect()} == {
        (None, None)
    }
    flattened_df = (
        decoded_df.drop("payload", "reason", "rescued")
        .select("*", "cause.*", "outcome.*")
        .drop("cause", "outcome")
    )
    assert len(flattened_df.columns) == len(key_columns) + 29
    assert_same_rows(
        collect_rows(flattened_df),
        collect_rows(receipts_df.select(flattened_df.columns)),
    )


def test_published_outputs_are_one_payload_per_line(spark, awkward_dir, tmp_path):
    encoded_df = encode_outputs(History.read(spark, awkward_dir).rows("outputs"))
    write_output_records(encoded_df, str(tmp_path / "out"))

    lines = [
        line
        for part_file in (tmp_path / "out").glob("part-*")
        for line in part_file.read_text("utf-8").splitlines()
    ]

    assert sorted(lines) == sorted(row.payload for row in encoded_df.collect())


def test_round_trip_mismatch_aborts_write(spark, awkward_dir, tmp_path):
    encoded_df = encode_outputs(History.read(spark, awkward_dir).rows("outputs"))

    with pytest.raises(Exception, match="does not decode to its row"):
        write_output_records(
            encoded_df.withColumn("amount", lit(12345678)), str(tmp_path / "out")
        )

    assert not list((tmp_path / "out").glob("part-*"))


def test_valid_outputs_can_be_reingested(spark, folder_of):
    values = {
        "asset_id": ID,
        "to_address": ID,
        "contract_id": ID,
        "state_root": ID,
        "amount": -1,
        "input_index": 0,
    }
    outputs = [
        stored(tx_id=tag, output_index=0, type=variant.name, **values)
        for tag, variant in OUTPUT_SPEC.variants.items()
    ]
    encoded_df = encode_outputs(
        History.read(spark, folder_of(hist_outputs=outputs)).stored("outputs")
    )

    assert [
        row.reason
        for row in Decoder(OUTPUT_SPEC).decode(encoded_df.select("payload")).collect()
    ] == [None] * 5
