"""Test analytics that SQL cannot express, using brute-force references, error bounds and holdout accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from ledgerloom.analytics import queries
from ledgerloom.analytics.traces import build_call_frames
from ledgerloom.sources.history import History
from tests.support import plain
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import read_distinct_rows
from tests.support.rows import ZERO_ID, stored


def typed(data_dir, table, *types):
    return [
        row
        for row in read_distinct_rows(data_dir, f"hist_{table}")
        if row["type"] in types
    ]


def group_receipts_by_transaction(data_dir):
    grouped = defaultdict(list)
    for row in sorted(
        read_distinct_rows(data_dir, "hist_receipts"),
        key=lambda row: row["receipt_index"],
    ):
        grouped[row["tx_id"]].append(row)
    return grouped


def values(receipts, receipt_type, column):
    return [row[column] for row in receipts if row["type"] == receipt_type]


def get_address_activity(data_dir):
    """Return a (table, address, UTC date) tuple for each input and output that has an address."""
    return [
        (table, row[column], row["block_time"].date())
        for table, column in (("inputs", "owner_id"), ("outputs", "to_address"))
        for row in read_distinct_rows(data_dir, f"hist_{table}")
        if row[column] is not None
    ]


def reference_call_frames(data_dir):
    frames = []
    for receipts in group_receipts_by_transaction(data_dir).values():
        stack = []
        for row in receipts:
            if row["type"] == "call":
                contract = row["to_contract_id"]
                frame = {
                    **{
                        name: row[name]
                        for name in ("tx_id", "receipt_index", "to_contract_id")
                    },
                    "depth": len(stack) + 1,
                    "parent_index": stack[-1]["receipt_index"] if stack else None,
                    "end_index": None,
                    "reentrant": contract is not None
                    and any(outer["to_contract_id"] == contract for outer in stack),
                }
                stack.append(frame)
                frames.append(frame)
            elif row["type"] in ("return", "return_data") and stack:
                stack.pop()["end_index"] = row["receipt_index"]
    return frames


def test_call_traces(spark, data_dir):
    assert_same_rows(
        collect_rows(queries.call_traces(spark, data_dir)),
        reference_call_frames(data_dir),
    )


def test_large_transaction_is_traced_across_buckets(spark, folder_of):
    rng = np.random.default_rng(4)
    receipt_types = rng.choice(["call", "return", "log"], 900)
    contracts = rng.choice(["a", "b", "c", None], 900)
    receipts = [
        stored(
            tx_id="0x01",
            receipt_index=index * 500,
            type=str(receipt_type),
            to_contract_id=contract,
        )
        for index, (receipt_type, contract) in enumerate(zip(receipt_types, contracts))
    ]
    folder = folder_of(hist_receipts=receipts)

    assert_same_rows(
        collect_rows(build_call_frames(History.read(spark, folder))),
        reference_call_frames(folder),
    )


def test_address_clusters(spark, data_dir):
    spends = [
        row for row in typed(data_dir, "inputs", "coin") if row["owner_id"] is not None
    ]
    owner_by_tx = {row["tx_id"]: row["owner_id"] for row in spends}
    clusters = plain.components(
        [(row["owner_id"], owner_by_tx[row["tx_id"]]) for row in spends]
    )
    sizes = Counter(clusters.values())

    result = queries.address_clusters(spark, data_dir).collect()

    assert sorted(result) == sorted(
        (address, cluster, sizes[cluster]) for address, cluster in clusters.items()
    )


def test_deposit_trace(spark, data_dir):
    coins = typed(data_dir, "outputs", "coin", "change", "variable")
    source_tx_by_utxo = {
        f"{row['tx_id']}{row['output_index']:04x}": row["tx_id"] for row in coins
    }
    spends = typed(data_dir, "inputs", "coin")
    edges = [
        (source_tx_by_utxo[row["utxo_id"]], row["tx_id"])
        for row in spends
        if row["utxo_id"] in source_tx_by_utxo
    ]
    expected = plain.nearest(
        edges, {row["tx_id"] for row in typed(data_dir, "inputs", "message")}
    )

    result = queries.deposit_trace(spark, data_dir).collect()

    assert sorted(result) == sorted(
        (tx_id, *label) for tx_id, label in expected.items()
    )


def test_contract_rank(spark, data_dir):
    calls = [
        (row["from_contract_id"], row["to_contract_id"])
        for row in typed(data_dir, "receipts", "call")
    ]
    weights = Counter(edge for edge in calls if len(set(edge) - {None, ZERO_ID}) == 2)
    callee_counts, caller_counts = (Counter(endpoints) for endpoints in zip(*weights))
    expected = [
        {
            "contract_id": node,
            "score": score,
            "caller_count": caller_counts[node],
            "callee_count": callee_counts[node],
        }
        for node, score in plain.page_rank(weights, 20).items()
    ]

    assert_same_rows(collect_rows(queries.contract_rank(spark, data_dir)), expected)


def test_address_segments_have_low_within_cluster_variance(spark, data_dir):
    activity = get_address_activity(data_dir)
    counts = Counter((table, address) for table, address, _ in activity)
    active_days = Counter(
        address for address, _ in {(address, day) for _, address, day in activity}
    )

    result = queries.address_segments(spark, data_dir).collect()

    assert sorted(row[:4] for row in result) == sorted(
        (address, counts["outputs", address], counts["inputs", address], days)
        for address, days in active_days.items()
    )
    assert len({row[1:] for row in result}) == len({row[1:4] for row in result})
    points = np.log1p([row[1:4] for row in result])
    segments = np.array([row.segment for row in result])
    inertia = sum(
        points[segments == label].var(axis=0).sum() * (segments == label).sum()
        for label in set(segments)
    )
    assert set(segments) <= set(range(5))
    assert inertia <= 0.3 * points.var(axis=0).sum() * len(points)


def test_approx_active_addresses_are_within_tolerance(spark, data_dir):
    activity = get_address_activity(data_dir)

    result = queries.approx_active_addresses(spark, data_dir).collect()

    assert sorted(row.activity_date for row in result) == sorted(
        {day for *_, day in activity}
    )
    for end_date, *estimates in result:
        for estimate, window_days in zip(estimates, (1, 7, 10_000)):
            exact = len(
                {
                    address
                    for _, address, day in activity
                    if end_date - timedelta(window_days) < day <= end_date
                }
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_gas_quantiles_are_within_rank_bounds(spark, data_dir):
    gas_by_contract = defaultdict(list)
    for receipts in group_receipts_by_transaction(data_dir).values():
        contract = [*values(receipts, "call", "to_contract_id"), None][0]
        gas = [None, *values(receipts, "script_result", "gas_used")][-1]
        if contract is not None and gas is not None and gas >= 0:
            gas_by_contract[contract].append(gas)

    result = queries.approx_gas_quantiles(spark, data_dir).collect()

    assert sorted(row[:3] for row in result) == sorted(
        (contract, len(gas), max(gas)) for contract, gas in gas_by_contract.items()
    )
    for contract, count, _, *estimates in result:
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            min_rank = max(1, math.floor((quantile - 0.01) * count))
            max_rank = math.ceil((quantile + 0.01) * count)
            assert (
                estimate in sorted(gas_by_contract[contract])[min_rank - 1 : max_rank]
            )


def assert_hot_events_found(spark, data_dir):
    logs = [
        (row["contract_id"], row["rb"])
        for row in typed(data_dir, "receipts", "log", "log_data")
    ]
    counts = Counter(event for event in logs if None not in event)
    total = counts.total()

    hot_events = {
        row[:2]: row[2:] for row in queries.approx_hot_events(spark, data_dir).collect()
    }

    assert hot_events.keys() >= {
        event for event, count in counts.items() if count >= 0.01 * total
    }
    for event, (estimate, total_logs) in hot_events.items():
        assert counts[event] >= 0.008 * total
        assert abs(estimate - counts[event]) <= 0.002 * total
        assert total_logs == total


def test_hot_events(spark, data_dir):
    assert_hot_events_found(spark, data_dir)


def test_hot_events_when_cardinality_exceeds_sketch_capacity(spark, folder_of):
    events = [
        number if number % 100 > 1 else -(number % 100) for number in range(60_000)
    ]
    log = stored(tx_id="0x01", type="log", contract_id="a:b")
    logs = [
        log | {"receipt_index": index, "rb": event}
        for index, event in enumerate(events)
    ]

    assert_hot_events_found(spark, folder_of(hist_receipts=logs))


def held_out(tx_id):
    return tx_id[-1] in "0123"


def test_failure_model_ranks_failures_higher_without_label_leakage(
    spark, sample_dir, folder_of
):
    scripts = [
        row
        for row in typed(sample_dir, "transactions", "script")
        if row["status"] in ("success", "failed")
    ]
    relabelled = [
        row | {"status": "failed"} if held_out(row["tx_id"]) else row for row in scripts
    ]
    relabelled_dir = folder_of(
        hist_transactions=relabelled,
        hist_inputs=read_distinct_rows(sample_dir, "hist_inputs"),
    )

    result, relabelled_result = (
        sorted(queries.failure_model(spark, folder).collect())
        for folder in (sample_dir, relabelled_dir)
    )

    assert [row[:2] for row in result] == sorted(
        (row["tx_id"], row["status"] == "failed")
        for row in scripts
        if held_out(row["tx_id"])
    )
    failed, succeeded = (
        np.array([row.score for row in result if row.failed == label])
        for label in (True, False)
    )
    assert (np.sign(failed[:, None] - succeeded).mean() + 1) / 2 >= 0.68
    assert [row.score for row in relabelled_result] == pytest.approx(
        [row.score for row in result], abs=1e-6
    )


def test_gas_model_halves_median_baseline_error(spark, sample_dir):
    receipts = group_receipts_by_transaction(sample_dir)
    gas_by_tx = {
        row["tx_id"]: gas_used
        for row in typed(sample_dir, "transactions", "script")
        for gas_used in values(receipts[row["tx_id"]], "script_result", "gas_used")[-1:]
        if row["status"] == "success" and (gas_used or 0) > 0
    }
    median = np.median(
        [gas_used for tx_id, gas_used in gas_by_tx.items() if not held_out(tx_id)]
    )

    result = queries.gas_model(spark, sample_dir).collect()

    assert sorted(row[:2] for row in result) == sorted(
        item for item in gas_by_tx.items() if held_out(item[0])
    )
    error = np.mean([abs(math.log(row.predicted_gas / row.gas_used)) for row in result])
    assert error <= 0.5 * np.mean(
        [abs(math.log(median / row.gas_used)) for row in result]
    )


@pytest.mark.parametrize(
    ("query", "highest"), [(queries.failure_model, 1), (queries.gas_model, 2**64)]
)
def test_predictions_are_in_range_for_edge_case_transactions(
    spark, awkward_dir, query, highest
):
    predictions = [row[-1] for row in query(spark, awkward_dir).collect()]

    assert predictions
    assert all(0 <= prediction <= highest for prediction in predictions)
