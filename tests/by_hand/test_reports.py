"""Tests for the coin, asset, contract and chain reports."""

from __future__ import annotations

from ledgerloom.analytics import queries
from tests.by_hand.rows import (
    SECONDS_PER_DAY,
    MARCH,
    MAX_U64,
    claim,
    coin,
    message,
    output,
    receipt,
    transaction,
)
from tests.support.rows import BASE_ASSET, ZERO_ID, timestamp_at, stored, text_id

OUTCOME_TRANSACTIONS = [transaction("ok"), transaction("bad", status="failed")]


def make_transfer_receipt(
    tx_id, index, kind, source, target=None, amount=None, height=1, **fields
):
    contract_ids = {"from_contract_id": source, "to_contract_id": target}
    return receipt(
        tx_id,
        index,
        kind,
        height,
        amount=amount,
        asset_id="x",
        **contract_ids,
        **fields,
    )


def test_coin_lifetime_ends_at_first_spend(run):
    outputs = [coin("a", "p", -1, 5), coin("b", "p", None, 5)]
    inputs = [
        claim("late", "a0000", 9),
        claim("early", "a0000", 3),
        claim("c", "b0000", kind="contract"),
    ]

    assert run(queries.coin_lifetimes, outputs=outputs, inputs=inputs) == [
        ("a0000", "p", "x", MAX_U64, 5, "spent", "early", 3, -2, -2),
        ("b0000", "p", "x", None, 5, "unspent", None, None, None, None),
    ]


def test_address_balances_are_exact_and_count_zero_amount_coins(run):
    outputs = [
        coin("a", "p", -1, 4),
        coin("b", "p", -1, 5),
        coin("c", "p", 0, 3),
        coin("d", "p", 8),
        coin("e", "q", 0),
    ]

    rows = run(
        queries.address_balances,
        outputs=outputs * 2,
        inputs=[claim("s", "d0000"), claim("t", "d0000")],
    )

    assert rows == [("p", "x", 2 * MAX_U64, 3, MAX_U64, 3)]


def test_top_holders_break_ties_by_address_and_report_share_of_total(run):
    outputs = [coin(address, address, 1) for address in "lkjihgfedcba"] + [
        coin("z", "z", 4)
    ]

    assert run(queries.top_holders, outputs=outputs) == [
        ("x", 1, "z", 4, 13, 16, 0.25, 0.25),
        *(
            ("x", rank, address, 1, 13, 16, 1 / 16, (3 + rank) / 16)
            for rank, address in enumerate("abcdefghi", start=2)
        ),
    ]


def test_balance_history_debits_coin_at_earliest_spend(run):
    outputs = [
        coin("a", "p", 5, SECONDS_PER_DAY - 1),
        coin("b", "p", 7, 2 * SECONDS_PER_DAY),
    ]
    inputs = [
        claim("s", "b0000", SECONDS_PER_DAY),
        claim("t", "b0000", 3 * SECONDS_PER_DAY),
        claim("u", "unknown"),
    ]

    assert run(queries.balance_history, outputs=outputs, inputs=inputs) == [
        ("p", "x", MARCH[1], 5, 0, 5),
        ("p", "x", MARCH[2], 0, 7, -2),
        ("p", "x", MARCH[3], 7, 0, 5),
    ]


def test_supply_ignores_failed_transactions_and_may_start_negative(run):
    changes = (
        ("ok", "burn", 3),
        ("ok", "mint", -1),
        ("bad", "mint", 9),
        ("ok", "burn", 1),
    )
    receipts = [
        receipt(tx_id, height, kind, height, contract_id="c", sub_id="s", val=value)
        for height, (tx_id, kind, value) in enumerate(changes)
    ]

    assert run(
        queries.asset_supply, transactions=OUTCOME_TRANSACTIONS, receipts=receipts
    ) == [
        ("c", "s", 0, 0, 3, -3, -3),
        ("c", "s", 1, MAX_U64, 0, MAX_U64 - 3, MAX_U64 - 3),
        ("c", "s", 3, 0, 1, MAX_U64 - 4, MAX_U64 - 3),
    ]


def test_contract_flows_exclude_scripts_and_count_self_transfers_in_both_directions(
    run,
):
    receipts = [
        make_transfer_receipt("ok", 0, "call", ZERO_ID, "c", 10),
        make_transfer_receipt("ok", 1, "transfer", "c", "c", 2),
    ]
    receipts += [
        make_transfer_receipt("ok", 2, "transfer_out", "c", None, 3),
        make_transfer_receipt("ok", 3, "call", "c", "d", 0),
    ]
    receipts += [make_transfer_receipt("bad", 0, "call", "c", "d", 99)]

    assert run(
        queries.contract_asset_flows,
        transactions=OUTCOME_TRANSACTIONS,
        receipts=receipts,
    ) == [("c", "x", 12, 5, 7, 3, 1)]


def test_bridge_deposit_counts_as_claimed_regardless_of_consumption_date(run):
    messages = [
        message(1, nonce="n", amount=5),
        message(2, amount=2),
        message(3, nonce="m"),
    ]
    messages += [message(3 * SECONDS_PER_DAY, "consumed", nonce="n")]
    receipts = [
        receipt(tx_id, 0, "message_out", SECONDS_PER_DAY, amount=9)
        for tx_id in ("ok", "bad")
    ]

    assert run(
        queries.bridge_flows_daily,
        transactions=OUTCOME_TRANSACTIONS,
        messages=messages,
        receipts=receipts,
    ) == [
        (MARCH[1], 3, 0, 7, 0, 2, 7),
        (MARCH[2], 0, 1, 0, 9, 0, -2),
    ]


def test_address_counts_as_returning_only_if_active_on_previous_day(run):
    assert run(
        queries.chain_activity_daily,
        blocks=[stored(1), stored(1)],
        transactions=[
            *OUTCOME_TRANSACTIONS,
            transaction("fee", status="failed", kind="mint", mint_amount=-1),
        ],
        receipts=[
            receipt("ok", 0, "script_result", gas_used=4),
            receipt("ok", 1, "log", gas_used=100),
        ],
        inputs=[
            claim(str(day), height=day * SECONDS_PER_DAY, owner_id="p")
            for day in (0, 1, 3)
        ],
    ) == [
        (MARCH[1], 1, 2, 1, MAX_U64, 4, 1, 1, 0),
        (MARCH[2], 0, 0, 0, 0, 0, 1, 0, 1),
        (MARCH[4], 0, 0, 0, 0, 0, 1, 0, 0),
    ]


def test_block_interval_uses_previous_height_regardless_of_producer(run):
    block_specs = (
        (1, None, 10, 0),
        (2, "p", 17, 0.0019),
        (3, "p", 15, 3),
        (5, "p", 99, 2),
        (7, "q", 99, 1),
    )
    blocks = [
        stored(
            height,
            producer_address=producer,
            block_time=timestamp_at(second),
            created_at=timestamp_at(second + delay),
        )
        for height, producer, second, delay in block_specs
    ]

    assert run(queries.producer_stats, blocks=blocks) == [
        ("p", MARCH[1], 3, 2.5, 2000, 3000, 3000),
        ("q", MARCH[1], 1, None, 1000, 1000, 1000),
    ]


def test_contract_activity_ranks_ties_equally_and_counts_distinct_users(run):
    receipts = [
        make_transfer_receipt("bad", 0, "call", ZERO_ID, "c"),
        make_transfer_receipt("lost", 0, "call", "d", "c"),
    ]
    receipts += [
        make_transfer_receipt("ok", index, "call", "c", target)
        for index, target in enumerate(("d", "d", "e", None))
    ]
    owners = (("bad", "p"), ("bad", "q"), ("lost", "q"), ("lost", "r"), ("lost", None))
    inputs = [
        claim(tx_id, index=index, owner_id=owner)
        for index, (tx_id, owner) in enumerate(owners)
    ]

    assert run(
        queries.contract_activity_daily,
        transactions=OUTCOME_TRANSACTIONS,
        receipts=receipts,
        inputs=inputs,
    ) == [
        ("c", MARCH[1], 2, 1, 2, 1, 3, 1),
        ("d", MARCH[1], 2, 0, 1, 0, 0, 1),
        ("e", MARCH[1], 1, 0, 1, 0, 0, 3),
    ]


def test_deployer_is_first_input_with_an_address(run):
    deployments = (("b", "c", 9), ("a", "c", 5), ("x", "d", 6))
    outputs = [
        output(tx_id, 0, height, "contract_created", contract_id=contract_id)
        for tx_id, contract_id, height in deployments
    ]
    inputs = [
        claim("a"),
        claim("a", index=1, recipient_address="r"),
        claim("a", index=2, owner_id="p"),
    ]
    receipts = [
        make_transfer_receipt("t", height, "call", ZERO_ID, "c", height=height)
        for height in (3, 8)
    ]

    assert run(
        queries.contract_deployments, outputs=outputs, inputs=inputs, receipts=receipts
    ) == [
        ("c", "a", 5, timestamp_at(5), "r", 2, 3, 8, -2),
        ("d", "x", 6, timestamp_at(6), None, 0, None, None, None),
    ]


def test_wasted_gas_is_counted_once_per_transaction_and_reason(run):
    receipts = [
        receipt("a", index, "revert", index, contract_id="c", ra=-1)
        for index in range(3)
    ]
    receipts += [
        receipt("a", 3, "script_result", gas_used=6),
        receipt("b", 1, "panic", contract_id="c"),
    ]
    receipts += [receipt("b", 0, "panic", contract_id="c", panic_reason=4)]

    assert run(queries.failure_reasons, receipts=receipts) == [
        ("c", "panic", 4, 1, 0.25, 1, 0),
        ("c", "revert", MAX_U64, 3, 0.75, 2, 6),
    ]


def test_upload_completes_when_last_missing_subsection_arrives(run):
    subsections = (
        ("a", 1, 2),
        ("a", 0, 2),
        ("a", 1, 2),
        ("b", 0, 1),
        ("b", 2, 3),
        ("b", 3, 3),
    )
    uploads = [
        transaction(
            str(height),
            height,
            kind="upload",
            bytecode_root=root,
            subsection_index=index,
            subsections_number=count,
        )
        for height, (root, index, count) in enumerate(subsections)
    ]
    uploads.append(
        uploads[-1] | {"tx_id": "failed", "status": "failed", "subsection_index": 1}
    )

    rows = run(queries.upload_progress, transactions=uploads)

    assert rows == [("a", 2, 3, 2, None, True, 1), ("b", 3, 3, 2, 1, False, None)]


def test_payer_is_first_input_with_same_asset(run):
    inputs = [
        claim("ok", kind="message", recipient_address="r"),
        claim("ok", index=2, asset_id="x", owner_id="late"),
    ]
    inputs += [claim("ok", index=1, asset_id="x", owner_id="p")]
    outputs = [
        coin("ok", "q", -1, asset=BASE_ASSET),
        coin("ok", "q", 0, index=1),
        coin("bad", "q", 2),
    ]
    receipts = [
        make_transfer_receipt(
            tx_id, 0, "transfer_out", ZERO_ID, None, 3, to_address="t"
        )
        for tx_id in ("ok", "bad")
    ]
    receipts += [
        receipt(
            "ok", 1, "message_out", amount=4, sender_address="s", recipient_address="u"
        )
    ]
    tables = {
        "inputs": inputs,
        "outputs": outputs,
        "receipts": receipts,
        "messages": [message(1, amount=5)],
    }

    assert run(
        queries.asset_transfers, transactions=OUTCOME_TRANSACTIONS, **tables
    ) == [
        ("coin", "bad-0", 1, timestamp_at(1), None, "q", "x", 2),
        ("coin", "ok-0", 1, timestamp_at(1), "r", "q", BASE_ASSET, MAX_U64),
        ("imported", "1-0", 1, timestamp_at(1), None, None, BASE_ASSET, 5),
        ("message_out", "ok-1", 1, timestamp_at(1), "s", "u", BASE_ASSET, 4),
        ("transfer_out", "ok-0", 1, timestamp_at(1), "p", "t", "x", 3),
    ]


def test_contract_state_links_only_to_previous_version(run):
    a, b, c, d = map(text_id, "abcd")
    updates = (
        (b, 5, a[2:].upper() + "000A"),
        (c, 40_000, a + "000a"),
        (d, 40_001, "0x"),
    )
    outputs = [
        output(a, index, 1, "contract_created", contract_id="c") for index in (2, 10)
    ]
    outputs += [
        output(tx_id, 0, height, "contract", input_index=0)
        for tx_id, height, _ in updates
    ]
    inputs = [
        claim(tx_id, utxo_id, kind="contract", contract_id="c")
        for tx_id, _, utxo_id in updates
    ]

    assert run(queries.contract_state_history, inputs=inputs, outputs=outputs) == [
        ("c", 1, a, 10, None, 1, 5, None, None, "first"),
        ("c", 2, b, 0, None, 5, 40_000, a, 10, "linked"),
        ("c", 3, c, 0, None, 40_000, 40_001, a, 10, "broken"),
        ("c", 4, d, 0, None, 40_001, None, None, None, "unknown"),
    ]
