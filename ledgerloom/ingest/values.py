"""Parsers for the field values of a JSON record.

Producers encode the same value in several ways, and some encodings differ only in their JSON type: `true` is a
boolean and `"true"` is not. Each parser therefore receives both a value's text and its type. It returns the typed
value, or null if the value is missing or malformed.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    concat,
    conv,
    forall,
    from_json,
    get,
    lit,
    lpad,
    map_keys,
    octet_length,
    regexp_replace,
    transform,
    unhex,
    when,
)

from ledgerloom.functions.binary import from_hex, to_hex, utxo_id
from ledgerloom.functions.columns import (
    evaluate_once,
    regex_full_match,
    map_values_by_lookup,
    record,
)
from ledgerloom.functions.integers import AMOUNT_TYPE, parse_signed, parse_unsigned
from ledgerloom.functions.names import (
    null_unless_allowed,
    parse_block_version,
    to_snake_case,
)
from ledgerloom.functions.times import tai64_to_unix
from ledgerloom.vocabulary import ID_BYTES, SCRIPT_RESULT_CODES, SIGNATURE_BYTES

_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
# Prefix that identifies strings: no other JSON value can start with this character.
_STRING_MARKER = "s"


class JsonValue:
    """A JSON field value and its type. `text` holds the content of a string, or the JSON text of any other value."""

    def __init__(self, member_col: Column) -> None:
        """Wrap a column returned by `member`."""
        self.text = member_col["text"]
        self.is_null = member_col["is_null"]
        self.string = when(member_col["is_string"], self.text)
        self.unquoted = when(~member_col["is_string"], self.text)

    def read(self, parser: Callable[[Callable[[str], JsonValue]], Column]) -> Column:
        """Parse this value as a nested object, passing `parser` a function that looks up its fields by key."""

        def apply_parser(parsed: Column) -> Column:
            return parser(lambda key: JsonValue(member(parsed, lit(key))))

        return evaluate_once(
            parse_object(when(self.unquoted.startswith("{"), self.text)), apply_parser
        )


def parse_object(text: Column) -> Column:
    """Parse the top level of a JSON object for `member` and `is_object`. Nested values only need to be valid JSON.

    Parsing into a string map drops the quotes, so the object is parsed again with a marker prefixed to every string.
    Spark's parser ignores trailing text, but no trailing text is valid in both the object wrapper and the array wrapper.
    """
    marked_text = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"')
    status_ddl = "complete BOOLEAN, corrupt STRING"
    plain_json = concat(lit('{"texts":'), text, lit(',"complete":true}'))
    marked_json = concat(lit('{"texts":['), marked_text, lit('],"complete":true}'))
    return record(
        plain=from_json(
            plain_json, f"texts MAP<STRING, STRING>, {status_ddl}", _STRICT_JSON_OPTIONS
        ),
        marked=from_json(
            marked_json,
            f"texts ARRAY<MAP<STRING, STRING>>, {status_ddl}",
            _STRICT_JSON_OPTIONS,
        ),
    )


def is_object(parsed: Column) -> Column:
    """Check whether the parsed text was exactly one JSON object."""
    plain, marked = parsed["plain"], parsed["marked"]
    is_well_formed = (
        plain["complete"]
        & marked["complete"]
        & coalesce(plain["corrupt"], marked["corrupt"]).isNull()
    )
    return is_well_formed & plain["texts"].isNotNull()


def get_object_keys(parsed: Column) -> Column:
    """Return the keys of a parsed object, including duplicates."""
    return map_keys(parsed["plain"]["texts"])


def member(parsed: Column, key: Column) -> Column:
    """Return the text and type flags of the value at `key` in a parsed object."""
    text = parsed["plain"]["texts"][key]
    marked_text = get(parsed["marked"]["texts"], 0)[concat(lit(_STRING_MARKER), key)]
    is_null = text.isNull() & array_contains(get_object_keys(parsed), key)
    return record(
        text=text, is_string=marked_text.startswith(_STRING_MARKER), is_null=is_null
    )


ValueParser = Callable[[JsonValue], Column]


def id_bytes(value: JsonValue) -> Column:
    """Parse an ID, address or root from case-insensitive hex with an optional `0x` prefix."""
    return from_hex(value.string, ID_BYTES)


def signature_bytes(value: JsonValue) -> Column:
    """Parse a signature from case-insensitive hex with an optional `0x` prefix."""
    return from_hex(value.string, SIGNATURE_BYTES)


def any_bytes(value: JsonValue) -> Column:
    """Parse variable-length binary from a hex string or a byte array. JSON null maps to 32 zero bytes."""
    return coalesce(
        from_hex(value.string),
        _parse_byte_array(value),
        when(value.is_null, lit(bytes(ID_BYTES))),
    )


def _parse_byte_array(value: JsonValue) -> Column:
    def to_binary(byte_values: Column) -> Column:
        hex_string = array_join(
            transform(byte_values, lambda byte: lpad(F.hex(byte), 2, "0")), ""
        )
        return when(forall(byte_values, lambda byte: byte <= 255), unhex(hex_string))

    return when(
        regex_full_match(value.unquoted, r"\[[0-9,\s]*+\]"),
        evaluate_once(from_json(value.text, "array<long>"), to_binary),
    )


def u64(value: JsonValue) -> Column:
    """Parse an unsigned 64-bit integer from a JSON number or a decimal string. JSON null maps to 0."""
    return when(value.is_null, 0).otherwise(parse_unsigned(value.text))


def u32(value: JsonValue) -> Column:
    """Parse an unsigned 32-bit integer using the same rules as `u64`."""
    return (
        when(value.is_null, 0)
        .otherwise(parse_unsigned(value.text, bits=32))
        .cast("long")
    )


def make_unsigned_parser(bits: int, dtype: str) -> ValueParser:
    """Build a parser for an unsigned JSON integer that fits in `bits` bits, cast to the Spark type `dtype`."""
    return lambda value: parse_unsigned(value.unquoted, bits).cast(dtype)


parse_json_u16 = make_unsigned_parser(16, "int")


def block_time(value: JsonValue) -> Column:
    """Parse Unix seconds from a JSON number, a string, or the eight big-endian bytes of a TAI64 label."""
    tai64_label = evaluate_once(
        _parse_byte_array(value),
        lambda raw: when(octet_length(raw) == 8, conv(F.hex(raw), 16, 10)),
    )
    return coalesce(
        parse_signed(value.text),
        tai64_to_unix(tai64_label.cast(AMOUNT_TYPE)).try_cast("long"),
    )


def block_version(value: JsonValue) -> Column:
    """Parse a block version, ignoring case."""
    return parse_block_version(value.text)


def flag(value: JsonValue) -> Column:
    """Parse a JSON boolean or its debug representation, `Bool(true)` or `Bool(false)`."""
    return coalesce(
        map_values_by_lookup(value.unquoted, {"true": True, "false": False}),
        map_values_by_lookup(value.text, {"Bool(true)": True, "Bool(false)": False}),
    )


def make_enum_parser(allowed: Collection[str]) -> ValueParser:
    """Build a parser that normalizes a name to snake_case and returns null unless it is in `allowed`."""
    return lambda value: null_unless_allowed(to_snake_case(value.text), allowed)


def coin_id(value: JsonValue) -> Column:
    """Parse an object with `tx_id` and `output_index` into a UTXO ID string."""
    return value.read(
        lambda get_field: utxo_id(
            to_hex(id_bytes(get_field("tx_id"))),
            parse_json_u16(get_field("output_index")),
        )
    )


def panic_cause(value: JsonValue) -> Column:
    """Parse a script's panic cause from an object with a one-byte `reason` and a 32-bit `instruction`."""

    def parse_cause(get_field: Callable[[str], JsonValue]) -> Column:
        reason = make_unsigned_parser(8, "int")(get_field("reason"))
        instruction = make_unsigned_parser(32, "long")(get_field("instruction"))
        return when(
            reason.isNotNull() & instruction.isNotNull(),
            record(reason=reason, instruction=instruction),
        )

    return value.read(parse_cause)


def script_outcome(value: JsonValue) -> Column:
    """Parse a script's `result` and `failure_code` from a name or an object such as `{"GenericFailure": 7}`."""

    def build_outcome(failure_code: Column) -> Column:
        name = null_unless_allowed(value.text, [*SCRIPT_RESULT_CODES, "Unknown"])
        result = when(failure_code.isNotNull(), "GenericFailure").otherwise(name)
        return when(
            result.isNotNull(), record(result=result, failure_code=failure_code)
        )

    return evaluate_once(
        value.read(
            lambda get_field: make_unsigned_parser(64, AMOUNT_TYPE)(
                get_field("GenericFailure")
            )
        ),
        build_outcome,
    )
