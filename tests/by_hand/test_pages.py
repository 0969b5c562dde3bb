"""Tests for paginated lookups."""

from __future__ import annotations

from ledgerloom.lookups import paging, queries
from ledgerloom.operators.ranking import rank_among
from tests.by_hand.rows import (
    SECONDS_PER_DAY,
    MAX_U64,
    claim,
    coin,
    message,
    receipt,
    transaction,
)
from tests.support.rows import BASE_ASSET, timestamp_at, block, script, stored, text_id


def make_requests(entity, field, value, *overrides):
    defaults = {
        "api_role": "ADMIN",
        "entity": entity,
        "field_name": field,
        "field_value": value,
        "requested_at": timestamp_at(0),
    }
    return [
        defaults | {"request_id": request_id} | override
        for request_id, override in enumerate(overrides)
    ]


def test_transaction_pages_respect_cursor_page_size_and_role(run):
    requests = make_requests(
        "transactions",
        "status",
        "success",
        {"after_cursor": "9-0", "page_size": 2},
        {"api_role": "BUILDER"},
        {"api_role": "WEB_CLIENT"},
        {"page_size": 0},
        {"after_cursor": "9-0-0"},
        {"after_cursor": "5000-0"},
    )
    transactions = [
        transaction(f"t{height}", height) for height in (9, 10, 10, 4400, 4401)
    ]

    assert run(
        queries.transaction_pages,
        lookup_requests=requests,
        transactions=transactions,
        blocks=[stored(5000)],
    ) == [
        (0, 1, "t10", "10-0"),
        (0, 2, "t4400", "4400-0"),
        (1, 1, "t4401", "4401-0"),
    ]


def test_hot_key_returns_full_page_and_ranks_only_required_buckets(run, monkeypatch):
    ranking_inputs = []

    def spy_rank_among(rows, probes, order, ties):
        ranking_inputs.append(rows)
        return rank_among(rows, probes, order, ties)

    monkeypatch.setattr(paging, "rank_among", spy_rank_among)
    outputs = [coin(f"t{index}", "p", 1, index * 32) for index in range(20_000)]
    requests = make_requests(
        "outputs", "to_address", "p", {"after_cursor": "32000-0-0", "page_size": 5000}
    )

    rows = run(
        queries.entity_pages,
        lookup_requests=requests,
        outputs=outputs + outputs[1001:1040] * 50,
    )

    assert rows == [
        (0, rank, "outputs", f"t{1000 + rank}", f"{32 * (1000 + rank)}-0-0")
        for rank in range(1, 101)
    ]
    assert ranking_inputs[0].distinct().count() < 250


def test_message_pages_use_two_part_cursors(run):
    messages = [
        message(height, sender=sender)
        for height, sender in ((1, "s"), (2, "s"), (3, "S"))
    ]
    requests = make_requests(
        "messages", "sender", "s", {"after_cursor": "1-0"}, {"field_name": "nonce"}
    )

    assert run(queries.message_pages, lookup_requests=requests, messages=messages) == [
        (0, 1, "2-0")
    ]


def test_backlog_classifies_requests_by_first_matching_rule(run):
    requests = make_requests(
        "messages",
        "sender",
        "s",
        {"after_cursor": "1-0", "page_size": 0},
        {"after_cursor": "9000-0"},
        {"api_role": "WEB_CLIENT", "field_value": None},
        {"field_value": None, "after_cursor": "x"},
        {"after_cursor": "1" * 19 + "-0"},
        {"after_cursor": "3000-0"},
    )
    messages = [message(height, sender="s") for height in (1, 2, 2, 5000, 9000)]

    assert run(queries.lookup_backlog, lookup_requests=requests, messages=messages) == [
        (0, "ok", 3, 2, 9000),
        (1, "ok", 0, None, None),
        (2, "forbidden", None, None, None),
        (3, "bad_field", None, None, None),
        (4, "bad_cursor", None, None, None),
        (5, "ok", 2, 5000, 9000),
    ]


def test_utxo_pages_exclude_coins_spent_in_history_or_feed(run):
    feed_input = {
        "type": "coin_signed",
        "utxo_id": {"tx_id": b"\xbb", "output_index": 0},
    }
    feed = [
        block(
            700,
            [
                script(
                    inputs=[feed_input], outputs=[{"type": "change", "to_id": b"\x0a"}]
                )
            ],
        )
    ]
    outputs = [
        coin("0xaa", "0x0a", -1, 100),
        coin("0xbb", "0x0a", 2, 200),
        coin("0xcc", "0x0a", 3, 300),
    ]
    requests = make_requests(
        "outputs",
        "to_address",
        "0x0a",
        {},
        {"api_role": "BUILDER"},
        {"field_name": "asset_id"},
    )
    inputs = [claim("0xdd", "0xcc0000", kind="contract")]
    change_utxo_id = text_id("tx", 700, 0) + "0000"

    assert run(
        queries.utxo_pages,
        lookup_requests=requests,
        outputs=outputs,
        inputs=inputs,
        block_feed=feed,
    ) == [
        (0, 1, "0xaa0000", "100-0-0", "x", MAX_U64),
        (0, 2, change_utxo_id, "700-0-0", None, None),
        (1, 1, change_utxo_id, "700-0-0", None, None),
    ]


def test_latest_by_key_returns_latest_100_rows_with_total_count(run):
    receipts = [receipt("t", index, "panic", panic_reason=7) for index in range(102)]
    inputs = [
        claim("u", kind="message", recipient_address="r", predicate="0x01"),
        claim("v", predicate="0x"),
    ]

    assert run(queries.latest_by_key, receipts=receipts * 2, inputs=inputs) == [
        ("predicate_uses", "asset_id", BASE_ASSET, 1, "u", "2-0-0", timestamp_at(2), 1),
        (
            "predicate_uses",
            "predicate_address",
            "r",
            1,
            "u",
            "2-0-0",
            timestamp_at(2),
            1,
        ),
        *(
            (
                "receipts",
                "panic_reason",
                "7",
                rank,
                "t",
                f"1-0-{102 - rank}",
                timestamp_at(1),
                102,
            )
            for rank in range(1, 101)
        ),
    ]


def test_recent_failures_lookback_is_exactly_one_week(run):
    transactions = [
        transaction("old", 4, "failed"),
        transaction("new", 5, "failed"),
        transaction("fine", 6),
    ]

    rows = run(
        queries.recent_failures,
        blocks=[stored(7 * SECONDS_PER_DAY + 5)],
        transactions=transactions,
    )

    assert rows == [("5-0", "new", "script", timestamp_at(5))]
