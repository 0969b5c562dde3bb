"""Helpers for unsigned integers, which Spark does not support natively.

Block events represent them as decimals. Stored tables keep their bit pattern in a signed column of the same
width, so the upper half of the range reads as negative until `unsigned` restores it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when

from ledgerloom.functions.columns import (
    ColumnOrName,
    as_column,
    regex_full_match,
    coalesce_zero,
)

# Wide enough for the exact sum of 10^18 unsigned 64-bit amounts.
AMOUNT_TYPE = "decimal(38,0)"


def wrap_u64(value: ColumnOrName) -> Column:
    """Convert an unsigned 64-bit integer to the BIGINT with the same bit pattern."""
    value = as_column(value)
    return (
        when(value >= Decimal(2**63), value - Decimal(2**64))
        .otherwise(value)
        .cast("long")
    )


def wrap_u32(value: ColumnOrName) -> Column:
    """Convert an unsigned 32-bit integer to the INT with the same bit pattern."""
    value = as_column(value)
    return when(value >= 2**31, value - 2**32).otherwise(value).cast("int")


def low_u32(value: ColumnOrName) -> Column:
    """Return the low 32 bits as a non-negative BIGINT. Inverse of `wrap_u32`."""
    return pmod(value, lit(2**32)).cast("long")


def unsigned(stored: ColumnOrName) -> Column:
    """Convert a stored BIGINT bit pattern to its unsigned decimal value. Inverse of `wrap_u64`."""
    stored = as_column(stored)
    amount = stored.cast(AMOUNT_TYPE)
    return when(stored < 0, amount + Decimal(2**64)).otherwise(amount)


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Return the exact sum of the amounts matching `where`, or 0 if there are none."""
    filtered_amount = amount if where is None else when(where, as_column(amount))
    return coalesce_zero(F.sum(filtered_amount)).cast(AMOUNT_TYPE)


def parse_unsigned(text: ColumnOrName, bits: int = 64) -> Column:
    """Parse a digits-only string as an unsigned integer; null unless it fits in `bits` bits."""
    number = when(
        regex_full_match(text, "[0-9]++"), as_column(text).try_cast(AMOUNT_TYPE)
    )
    return when(number < Decimal(2**bits), number)


def parse_signed(text: ColumnOrName) -> Column:
    """Parse a string of digits with an optional sign as a BIGINT."""
    return when(
        regex_full_match(text, "[+-]?[0-9]++"), as_column(text).try_cast("long")
    )


def bit_mask(position: ColumnOrName) -> Column:
    """Return a 64-bit mask with only the bit at `position` modulo 64 set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(position).bitwiseAND(63).cast("int")
    )
