"""Factories for synthetic history rows with short IDs."""

from __future__ import annotations

from datetime import date

from tests.support.rows import stored

# A row's block time is midnight plus `height` seconds, so this is also the first height of the next day.
SECONDS_PER_DAY = 86_400
MARCH = {day: date(2025, 3, day) for day in (1, 2, 3, 4)}
MAX_U64 = 2**64 - 1


def transaction(tx_id, height=1, status="success", kind="script", **fields):
    return stored(height, tx_id=tx_id, type=kind, status=status, **fields)


def output(tx_id, index=0, height=1, kind="coin", **fields):
    return stored(height, tx_id=tx_id, output_index=index, type=kind, **fields)


def coin(tx_id, address, amount, height=1, asset="x", **fields):
    return output(
        tx_id,
        height=height,
        to_address=address,
        amount=amount,
        asset_id=asset,
        **fields,
    )


def claim(tx_id, utxo_id=None, height=2, index=0, kind="coin", **fields):
    return stored(
        height, tx_id=tx_id, input_index=index, type=kind, utxo_id=utxo_id, **fields
    )


def receipt(tx_id, index, kind, height=1, **fields):
    return stored(height, tx_id=tx_id, receipt_index=index, type=kind, **fields)


def message(height, kind="imported", **fields):
    return stored(height, message_index=0, type=kind, **fields)
