"""Encode and decode hex strings and UTXO IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    lit,
    lower,
    lpad,
    octet_length,
    substr,
    substring,
    unhex,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, as_column, record
from ledgerloom.vocabulary import ID_BYTES, UTXO_ID_BYTES


def to_hex(value: ColumnOrName) -> Column:
    """Encode bytes as a canonical hex string: lowercase with a `0x` prefix."""
    return concat(lit("0x"), lower(F.hex(value)))


def hex_encode_binary_columns(df: DataFrame) -> DataFrame:
    """Encode every top-level binary column as a canonical hex string."""
    return df.withColumns(
        {name: to_hex(name) for name, dtype in df.dtypes if dtype == "binary"}
    )


def strip_hex_prefix(text: ColumnOrName) -> Column:
    """Remove a single leading `0x`, if present."""
    text = as_column(text)
    return when(text.startswith("0x"), substr(text, lit(3))).otherwise(text)


def from_hex(text: ColumnOrName, size: int | None = None) -> Column:
    """Decode case-insensitive hex with an optional `0x`; null if malformed or not `size` bytes (when given)."""
    digits = strip_hex_prefix(text)
    length = octet_length(digits)
    has_valid_length = length % 2 == 0 if size is None else length == 2 * size
    return when(has_valid_length, unhex(digits))


def utxo_id(tx_id: ColumnOrName, output_index: ColumnOrName) -> Column:
    """Build a UTXO ID string: the transaction ID followed by the output index as four hex digits."""
    return concat(tx_id, lpad(lower(F.hex(output_index)), 4, "0"))


def format_utxo_id(utxo: Column) -> Column:
    """Format a `struct<tx_id binary, output_index>` as a hex string."""
    return to_hex(encode_utxo_id(utxo))


def encode_utxo_id(utxo: Column) -> Column:
    """Encode a `struct<tx_id binary, output_index>` as 34 bytes; the index is big-endian."""
    return concat(utxo["tx_id"], unhex(lpad(F.hex(utxo["output_index"]), 4, "0")))


def parse_utxo_id(text: ColumnOrName) -> Column:
    """Parse a UTXO ID string into a `struct<tx_id binary, output_index>`."""
    raw_bytes = from_hex(text, UTXO_ID_BYTES)
    index = conv(F.hex(substring(raw_bytes, ID_BYTES + 1, 2)), 16, 10).cast("int")
    return when(
        raw_bytes.isNotNull(),
        record(tx_id=substring(raw_bytes, 1, ID_BYTES), output_index=index),
    )
