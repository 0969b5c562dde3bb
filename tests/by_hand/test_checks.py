"""Tests for the data quality checks and history repair."""

from __future__ import annotations

from ledgerloom.quality import queries
from ledgerloom.quality.repair import repair_history
from ledgerloom.sources.history import History
from tests.by_hand.rows import (
    MAX_U64,
    claim,
    coin,
    message,
    output,
    receipt,
    transaction,
)
from tests.support.rows import (
    BASE_ASSET,
    timestamp_at,
    block,
    raw_id,
    script,
    stored,
    text_id,
)

ID = text_id("any")


def test_unique_keys_check_distinguishes_duplicates_from_conflicts(run):
    blocks = [
        stored(1),
        stored(1),
        stored(2),
        stored(3),
        stored(3, created_at=timestamp_at(4.000001)),
    ]
    inputs = [
        claim("a", "u", 7),
        claim("b", "u", 5),
        claim("c", "u", kind="contract"),
        claim("d"),
        claim("e"),
    ]

    assert run(
        queries.check_unique_keys,
        blocks=blocks,
        inputs=inputs,
        messages=[message(4)] * 3,
    ) == [
        ("blocks", "1", 2, 1, 1),
        ("blocks", "3", 2, 2, 3),
        ("messages", "4-0", 3, 1, 4),
        ("spent_coins", "u", 2, 2, 5),
    ]


def test_predicate_keys_are_duplicated_only_when_tx_id_repeats(run):
    transactions = [
        script(
            inputs=[
                {
                    "type": "coin_predicate",
                    "owner": raw_id("owner"),
                    "predicate": b"\x01",
                }
            ]
            * 2
        )
    ]
    feed = [
        block(1, transactions),
        block(1, transactions),
        block(2, transactions, statuses=block(1)["statuses"]),
    ]

    assert run(
        queries.check_predicate_keys,
        block_feed=feed,
        blob_feed=[block(3, transactions)],
    ) == [
        ("predicate_transactions", "predicate_id,tx_id,input_index", 6, 4, 2),
        ("predicates", "predicate_address", 1, 1, 0),
    ]


def test_required_values_depend_on_type_and_allow_empty_strings(run):
    inputs = [
        claim("a", "", 9, amount=1),
        *[claim("b", None, 4, amount=1)] * 2,
        claim("c", None, 1, kind="message"),
    ]

    rows = run(queries.check_required_values, inputs=inputs)

    assert len(rows) == 23
    assert [row[1:] for row in rows if row[2]] == [
        ("amount", 2, 0, None),
        ("asset_id", 2, 2, 4),
        ("owner_id", 2, 2, 4),
        ("utxo_id", 2, 1, 4),
    ]


def test_enum_values_are_normalized_but_message_types_only_lowercased(run):
    statuses = [" Squeezed--Out", " Squeezed--Out", "none", None, "failed"]
    transactions = [
        transaction(str(height), height, status)
        for height, status in enumerate(statuses)
    ]
    messages = [message(1, "IMPORTED"), message(2, " imported")]

    assert run(
        queries.check_enum_values, transactions=transactions * 2, messages=messages
    ) == [
        ("messages", "type", " imported", 1, 2, None),
        ("messages", "type", "IMPORTED", 1, 1, "imported"),
        ("transactions", "status", " Squeezed--Out", 2, 0, "squeezed_out"),
        ("transactions", "status", "none", 1, 2, None),
    ]


def test_hex_values_are_classified_by_first_matching_rule(run):
    senders = [
        ID,
        "0X" + ID[2:],
        "0x" + "z" * 63,
        "0x" + "Z" * 64,
        ID[2:],
        "0x" + "AB" * 32,
        None,
    ]

    assert run(
        queries.check_hex_values,
        messages=[
            message(height, sender=sender) for height, sender in enumerate(senders)
        ],
    ) == [
        ("messages", "sender", "bad_digit", 1, 3),
        ("messages", "sender", "bad_length", 2, 1),
        ("messages", "sender", "not_canonical", 2, 4),
        ("messages", "sender", "ok", 1, 0),
    ]


def test_orphans_check_reports_both_missing_parents(run):
    outputs = [output("a"), output("b", 0, 3), output("b", 0, 3), output("b", 1, 1)]

    assert run(
        queries.check_orphans,
        blocks=[stored(1)],
        transactions=[transaction("a")],
        outputs=outputs,
    ) == [
        ("outputs", "blocks", "3", 1, 3),
        ("outputs", "transactions", "b", 2, 1),
    ]


def test_declared_counts_check_skips_nulls_and_counts_missing_rows_as_zero(run):
    assert run(
        queries.check_declared_counts,
        block_feed=[block(9, statuses=[], header={"transactions_count": 3})] * 2,
        blocks=[
            stored(1, header_transactions_count=1, header_message_receipt_count=0),
            stored(2),
        ],
        transactions=[transaction("a", inputs_count=2, outputs_count=1)] * 2,
        outputs=[output("a")] * 2,
        receipts=[receipt("a", 0, "message_out"), receipt("a", 1, "log")],
    ) == [
        ("block_messages", "1", 1, 0, 1),
        ("feed_header", "9", 9, 3, 1),
        ("feed_statuses", "9", 9, 1, 0),
        ("transaction_inputs", "a", 1, 2, 0),
    ]


def test_height_gaps_span_history_and_feed(run):
    rows = run(
        queries.check_height_gaps,
        blocks=map(stored, (3, 4, 4, 8, 9)),
        block_feed=map(block, (9, 10, 12)),
    )

    assert rows == [(5, 7, 3, 2, 1, "history"), (11, 11, 1, 3, 2, "feed")]


def test_feed_order_check_treats_tied_arrivals_as_in_order(run):
    feed = [
        block(height, received_at=timestamp_at(second))
        for height, second in ((1, 1), (2, 5.0019), (3, 2), (3, 2), (5, 2))
    ]

    assert run(queries.check_feed_order, block_feed=feed) == [
        (1, 1, 0, False, True, timestamp_at(1), 0),
        (2, 1, 3, True, True, timestamp_at(5.0019), 0),
        (3, 2, 0, False, True, timestamp_at(5.0019), 3001),
        (5, 1, 0, False, False, None, None),
    ]


def test_spends_check_reports_multiple_violations_per_input(run):
    matching_fields = {"owner_id": "p", "amount": 5, "asset_id": "x"}
    inputs = [
        claim("c", "a0000", 2, **matching_fields),
        claim("d", "a0000", 3, owner_id="p", asset_id="x"),
    ]
    inputs += [claim("e", "b0000", 1, **matching_fields), claim("f"), claim("g")]

    assert run(
        queries.check_spends,
        outputs=[coin("a", "p", 5), coin("b", "p", 5)],
        inputs=inputs * 2,
    ) == [
        ("d", 0, "double_spend", 3, "a0000"),
        ("d", 0, "mismatch", 3, "a0000"),
        ("e", 0, "spent_early", 1, "b0000"),
        ("f", 0, "unknown_coin", 2, None),
        ("g", 0, "unknown_coin", 2, None),
    ]


def test_value_balance_includes_messages_and_excludes_variable_outputs(run):
    inputs = [claim("a", kind="message", amount=5), claim("b", asset_id="x", amount=9)]
    outputs = [
        coin("a", "p", 5, asset=BASE_ASSET),
        coin("a", "p", 7, index=1, kind="variable"),
        coin("b", "p", -1),
    ]

    assert run(queries.check_value_balance, inputs=inputs, outputs=outputs) == [
        ("b", "x", 1, 9, MAX_U64)
    ]


def test_block_time_may_decrease_only_at_genesis_block(run):
    block_specs = (
        (1, 1, "poa_consensus"),
        (2, 0, "poa_consensus"),
        (3, -5, "genesis"),
        (4, -5, "poa_consensus"),
    )
    blocks = [
        stored(height, block_time=timestamp_at(second), consensus_type=consensus_type)
        for height, second, consensus_type in block_specs
    ]

    assert run(
        queries.check_block_times,
        blocks=blocks,
        messages=[message(1, created_at=timestamp_at(0.9)), message(2)],
    ) == [
        ("blocks", 2, "steps_back", 1),
        ("messages", 1, "loaded_early", 1),
        ("messages", 2, "differs_from_block", 1),
    ]


def test_byte_lengths_check_skips_nulls(run):
    rows = run(
        queries.check_byte_lengths,
        block_feed=[block(1), block(2, producer=b""), block(3, producer=None)],
    )

    assert [row for row in rows if row[3]] == [("blocks", "producer", 2, 1, 2)]


def test_repair_fixes_or_quarantines_invalid_rows_and_is_idempotent(
    spark, folder_of, tmp_path
):
    id_columns = (
        "producer_address",
        "header_application_hash",
        "header_prev_root",
        "header_transactions_root",
    )
    numeric_columns = (
        "block_da_height",
        "header_transactions_count",
        "header_message_receipt_count",
    )
    header = {
        **dict.fromkeys(id_columns, ID),
        **dict.fromkeys(numeric_columns, 0),
        "version": "V1",
        "consensus_type": "genesis",
    }
    repairable_tx_id = text_id("kept")
    invalid_status_tx_id = text_id("unnamed")
    data_dir = folder_of(
        hist_blocks=[stored(1, **header)] * 2
        + [stored(2, **header | {"version": None, "consensus_type": "odd"})],
        hist_transactions=[
            transaction(repairable_tx_id, 1, "SUCCESS"),
            transaction(invalid_status_tx_id, 1, "none"),
            transaction(ID[2:], 2),
        ],
        hist_outputs=[
            output(repairable_tx_id, to_address=ID[2:].upper()),
            output(repairable_tx_id, 1, 2),
            output(invalid_status_tx_id),
        ],
        hist_inputs=[
            claim(repairable_tx_id, ID, 1),
            claim(repairable_tx_id, ID + "0001", 1, 1),
        ],
    )

    outcomes = repair_history(History.read(spark, data_dir), str(tmp_path / "once"))

    assert sorted(outcomes.collect()) == [
        ("blocks", 1, "sound", 1),
        ("blocks", 2, "missing", 1),
        ("inputs", 1, "bad_hex", 1),
        ("inputs", 1, "sound", 1),
        ("outputs", 1, "orphan", 1),
        ("outputs", 1, "repaired", 1),
        ("outputs", 2, "orphan", 1),
        ("transactions", 1, "bad_name", 1),
        ("transactions", 1, "repaired", 1),
        ("transactions", 2, "bad_hex", 1),
    ]
    repaired = History.read(spark, str(tmp_path / "once"))
    assert repaired.stored("outputs").first().to_address == ID
    assert repaired.stored("transactions").first().status == "success"
    assert (
        spark.read.parquet(f"{tmp_path}/once/inputs_quarantine").first().utxo_id == ID
    )
    rerun_outcomes = repair_history(repaired, str(tmp_path / "twice"))
    assert [row.outcome for row in rerun_outcomes.collect()] == ["sound"] * 4
