"""Cursors: strings that encode a row's position in the chain, such as `1042-3-0`.

The components are not zero-padded, so cursors must be parsed before they are compared.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, split, when

from ledgerloom.functions.columns import ColumnOrName, regex_full_match


def cursor(*components: ColumnOrName) -> Column:
    """Build a cursor from a block height and the indexes within that block."""
    return concat_ws("-", *components)


def parse_cursor(text: ColumnOrName) -> Column:
    """Parse a cursor into an array of up to three numbers; null unless each has 1 to 18 digits."""
    is_valid = regex_full_match(text, "[0-9]{1,18}(?:-[0-9]{1,18}){0,2}")
    return when(is_valid, split(text, "-").cast("array<long>"))


def format_tx_pointer(pointer: Column) -> Column:
    """Format a `struct<block_height, tx_index>` as `height-index`; null if either field is null."""
    return concat(
        pointer["block_height"].cast("string"),
        lit("-"),
        pointer["tx_index"].cast("string"),
    )
