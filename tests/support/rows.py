"""Builders for minimal valid synthetic rows."""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone

from ledgerloom.functions.times import TAI64_EPOCH

# 2025-03-01T00:00:00Z
START_EPOCH_SECONDS = 1_740_787_200
BASE_ASSET = "0x" + "ba" * 32
ZERO_ID = "0x" + "00" * 32


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `START_EPOCH_SECONDS`."""
    return datetime.fromtimestamp(START_EPOCH_SECONDS, timezone.utc) + timedelta(
        seconds=seconds
    )


def raw_id(*name) -> bytes:
    """Hash `name` to a deterministic 32-byte ID."""
    return hashlib.sha256(repr(name).encode()).digest()


def text_id(*name) -> str:
    """Return `raw_id` in the 0x-prefixed hex format used by the history tables."""
    return "0x" + raw_id(*name).hex()


def script(**fields) -> dict:
    """Build a script transaction for the block feed."""
    return {
        "type": "script",
        "inputs": [],
        "outputs": [],
        "witnesses": [],
        "policies": {},
        **fields,
    }


def block(
    height: int, transactions=None, receipts=None, seconds: int | None = None, **fields
) -> dict:
    """Build a block feed row. Defaults to one transaction and one receipt per transaction."""
    transactions = (
        [script(raw_payload=b"\x01")] if transactions is None else transactions
    )
    receipts = (
        [{"type": "script_result", "result": "Success", "gas_used": 5}]
        if receipts is None
        else receipts
    )
    seconds = height if seconds is None else seconds
    return {
        "height": height,
        "received_at": timestamp_at(seconds + 0.5),
        "header": {
            "id": raw_id("block", height),
            "tai64": TAI64_EPOCH + START_EPOCH_SECONDS + seconds,
            "version": "V1",
        },
        "consensus": {"type": "PoAConsensus", "signature": raw_id("signature") * 2},
        "producer": raw_id("producer"),
        "transactions": transactions,
        "statuses": [
            {
                "id": raw_id("tx", height, index),
                "result": "Success",
                "receipts": receipts,
            }
            for index in range(len(transactions))
        ],
        "events": [],
        **fields,
    }


def stored(height: int = 1, **fields) -> dict:
    """Build a row for any history table."""
    return {
        "block_height": height,
        "tx_index": 0,
        "block_time": timestamp_at(height),
        "created_at": timestamp_at(height + 1),
        **fields,
    }


def sample(
    metric: str,
    seconds: float,
    value: float | None,
    labels: str = "",
    instance: str = "a",
) -> dict:
    """Build a metric sample row."""
    return {
        "metric": metric,
        "instance": instance,
        "labels": labels,
        "ts": timestamp_at(seconds),
        "sample_value": value,
    }
