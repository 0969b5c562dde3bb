"""Column functions for text processing."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

from ledgerloom.functions.columns import ColumnOrName, or_empty_text

# Java regexes treat only the space character and \x09 to \x0D as whitespace.
WORD_PATTERN = r"\S+"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged. Null becomes ''."""
    text = or_empty_text(text)
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: ColumnOrName) -> Column:
    """Split the text into words on ASCII whitespace. Null becomes an empty array."""
    return regexp_extract_all(or_empty_text(text), lit(WORD_PATTERN), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in the text, as split by `words`."""
    return array_size(words(text)).cast("long")
