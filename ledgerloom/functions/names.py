"""Parse and normalize the type, status and result names used by different producers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    translate,
    try_element_at,
    upper,
    when,
)

from ledgerloom.functions.columns import (
    ColumnOrName,
    as_column,
    failure,
    map_values_by_lookup,
)
from ledgerloom.functions.integers import parse_unsigned, wrap_u64
from ledgerloom.vocabulary import BLOCK_VERSIONS, MESSAGE_TYPES, SCRIPT_RESULT_CODES

# Maps executor, node and client statuses (lowercase, without separators) to their canonical names.
REPORTED_STATUS_MAP = {
    "submitted": "submitted",
    "success": "success",
    "failed": "failed",
    "failure": "failed",
    "squeezedout": "squeezed_out",
    "preconfirmationsuccess": "pre_confirmation_success",
    "preconfirmationfailed": "pre_confirmation_failed",
    "preconfirmationfailure": "pre_confirmation_failed",
}


def null_unless_allowed(name: Column, allowed: Collection[str]) -> Column:
    """Return the name if it is in `allowed`, otherwise null."""
    return when(name.isin(*allowed), name)


def to_snake_case(text: ColumnOrName) -> Column:
    """Convert a name to snake_case, with an underscore for every space, hyphen and camelCase boundary."""
    return lower(regexp_replace(text, "[ -]|(?<=[a-z])(?=[A-Z])", "_"))


def parse_enum_name(text: ColumnOrName, allowed: Collection[str]) -> Column:
    """Normalize a string to an allowed enum name, accepting any case style, padding and repeated separators."""
    return null_unless_allowed(
        btrim(regexp_replace(to_snake_case(text), "_+", "_"), lit("_")), allowed
    )


def parse_message_type(text: ColumnOrName) -> Column:
    """Parse a message type case-insensitively. Padded values are rejected."""
    return null_unless_allowed(lower(text), MESSAGE_TYPES)


def parse_block_version(text: ColumnOrName) -> Column:
    """Parse a block version case-insensitively."""
    return null_unless_allowed(upper(text), BLOCK_VERSIONS)


def parse_reported_status(text: ColumnOrName) -> Column:
    """Normalize a transaction status reported by an executor, node or client."""
    status_map = create_map(
        *(lit(name) for pair in REPORTED_STATUS_MAP.items() for name in pair)
    )
    return try_element_at(status_map, translate(lower(text), " -_", ""))


def encode_script_result(result: ColumnOrName, failure_code: ColumnOrName) -> Column:
    """Encode a block event's script result as a numeric code. An unknown result fails the job."""
    codes = {**SCRIPT_RESULT_CODES, "GenericFailure": wrap_u64(failure_code)}
    return map_values_by_lookup(result, codes).when(
        isnotnull(result), failure("script result", result)
    )


def format_script_result(result: ColumnOrName, failure_code: ColumnOrName) -> Column:
    """A block event's script result as the history spells it, such as `generic_failure(7)`."""
    generic_failure = concat(
        lit("generic_failure("), as_column(failure_code).cast("string"), lit(")")
    )
    return map_values_by_lookup(
        result,
        {
            **{name: name.lower() for name in SCRIPT_RESULT_CODES},
            "GenericFailure": generic_failure,
        },
    )


def parse_script_result(text: ColumnOrName) -> Column:
    """Parse a script result string from the history tables into its numeric code."""
    failure_code = regexp_extract(text, r"\Ageneric_failure\(([0-9]+)\)\z", 1)
    codes = {name.lower(): code for name, code in SCRIPT_RESULT_CODES.items()}
    return coalesce(
        map_values_by_lookup(text, codes), wrap_u64(parse_unsigned(failure_code))
    )
