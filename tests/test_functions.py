"""Test the column functions against hand-computed expected values."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, timestamp_seconds, transform, unix_seconds

from ledgerloom import vocabulary
from ledgerloom.functions import binary, columns, cursors, integers, names, times
from tests.support.settings import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def evaluate(spark, request):
    with settings(
        spark,
        {
            "spark.sql.ansi.enabled": request.param,
            "spark.sql.session.timeZone": "America/New_York",
        },
    ):
        yield lambda *expressions: list(
            spark.range(1, numPartitions=1).select(*expressions).first()
        )


@pytest.fixture
def check(evaluate):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(function, cases):
        assert (
            dict(zip(cases, evaluate(*(function(lit(value)) for value in cases))))
            == cases
        )

    return assert_cases


def second(epoch_seconds):
    return timestamp_seconds(lit(epoch_seconds))


def test_hex_encoding_and_decoding(check):
    check(binary.to_hex, {b"": "0x", b"\x0a\xff": "0x0aff", None: None})
    check(
        binary.from_hex,
        {
            "0x": b"",
            "0AfF": b"\x0a\xff",
            "0xabc": None,
            "0Xab": None,
            "0xzz": None,
            "a\n": None,
        },
    )
    check(
        lambda text: binary.from_hex(text, 32),
        {"ab" * 32: b"\xab" * 32, "ab" * 31: None, "ab" * 33: None},
    )


def test_utxo_id_round_trip(evaluate):
    text = "0x" + "ab" * 32 + "ff02"
    parsed_id = binary.parse_utxo_id(lit(text))

    assert evaluate(
        parsed_id["output_index"],
        binary.format_utxo_id(parsed_id),
        binary.encode_utxo_id(parsed_id),
    ) == [
        0xFF02,
        text,
        bytes.fromhex(text[2:]),
    ]
    assert evaluate(binary.parse_utxo_id(lit(text[:-2]))) == [None]


def test_unsigned_conversions_preserve_bits(check):
    wrapped = {0: 0, 2**63 - 1: 2**63 - 1, 2**63: -(2**63), 2**64 - 1: -1}
    check(integers.wrap_u64, {Decimal(value): bits for value, bits in wrapped.items()})
    check(integers.unsigned, {bits: value for value, bits in wrapped.items()})
    check(integers.wrap_u32, {2**31 - 1: 2**31 - 1, 2**31: -(2**31), 2**32 - 1: -1})
    check(
        integers.low_u32, {-1: 2**32 - 1, Decimal(2**64 - 1): 2**32 - 1, 2**32 + 5: 5}
    )


def test_integers_are_parsed_strictly(check):
    check(
        integers.parse_unsigned,
        {"007": 7, str(2**64 - 1): 2**64 - 1, str(2**64): None, "9" * 50: None},
    )
    check(
        integers.parse_unsigned,
        dict.fromkeys(("", "-1", "+1", " 1", "1\n", "1.0", "1e3")),
    )
    check(
        lambda text: integers.parse_unsigned(text, 32),
        {"4294967295": 2**32 - 1, "4294967296": None},
    )
    check(integers.parse_signed, {"-5": -5, "+5": 5, str(2**63): None, "5 ": None})


def test_time_conversions(check):
    check(times.tai64_to_unix, {2**62 + 10: 0, 2**62 + 10 + 1614556800: 1614556800})
    check(
        lambda text: times.to_utc_date(times.parse_unix_timestamp(text)),
        {
            "1614556800": date(2021, 3, 1),
            "1614556799": date(2021, 2, 28),
            "-1": date(1969, 12, 31),
            str(2**62): None,
        },
    )


def test_time_arithmetic(evaluate):
    offsets = [(5, "seconds"), (5, "minutes"), (-1, "hours"), (1, "days")]
    shifted = [
        unix_seconds(times.shift_timestamp(second(1000.9), *offset))
        for offset in offsets
    ]

    assert evaluate(*shifted) == [1005, 1300, -2600, 87400]
    assert evaluate(times.seconds_between(second(1.9), second(3.1))) == [2]
    assert evaluate(times.millis_between(second(3), second(1.5))) == [-1500]
    with pytest.raises(Exception, match="invalid unix time"):
        evaluate(times.shift_timestamp(second(0), 2**62, "days"))


def test_time_filters(check):
    check(
        lambda ts: times.is_between(second(ts), second(1), second(3)),
        {0: False, 1: True, 3: True, 4: False},
    )
    check(
        lambda ts: times.is_between(second(ts), second(1), second(3), strict=True),
        {1: False, 2: True, 3: False},
    )
    check(
        lambda ts: times.is_within_days(second(ts), 1, second(100_000)),
        {13_599: False, 13_600: True, 10**6: True},
    )


def test_query_parameters(check):
    cases = {
        "a=1&timestamp=5": "5",
        "timestamp=1&timestamp=": "",
        "max_timestamp=1": None,
        "timestamp": None,
    }
    check(
        lambda text: times.extract_query_parameter(text, "timestamp"),
        cases | {None: None},
    )


@pytest.mark.parametrize(
    "allowed",
    [
        vocabulary.TRANSACTION_TYPES,
        vocabulary.TRANSACTION_STATUSES,
        vocabulary.INPUT_TYPES,
        vocabulary.OUTPUT_TYPES,
        vocabulary.RECEIPT_TYPES,
        vocabulary.CONSENSUS_TYPES,
        vocabulary.POLICY_TYPES,
        vocabulary.UTXO_TYPES,
        vocabulary.UTXO_STATUSES,
    ],
)
def test_enum_names_are_parsed_in_any_case_style(evaluate, allowed):
    styles = (
        str,
        str.upper,
        lambda name: name.title().replace("_", ""),
        lambda name: f" {name.replace('_', '--')} ",
    )
    cases = {style(name): name for name in allowed for style in styles} | {
        "": None,
        "invalid": None,
    }
    parsed = transform(
        lit(list(cases)), lambda text: names.parse_enum_name(text, allowed)
    )

    assert evaluate(parsed) == [list(cases.values())]


def test_enum_names_with_custom_parsing_rules(check):
    check(names.parse_message_type, {"IMPORTED": "imported", " imported": None})
    check(names.parse_block_version, {"v1": "V1", "V2": None})
    check(
        names.parse_reported_status,
        {
            "Failure": "failed",
            " Squeezed-Out": "squeezed_out",
            "None": None,
            None: None,
        },
    )


def test_script_results(check, evaluate):
    code = lit(Decimal(2**64 - 1))
    codes = {"Success": 0, "Revert": 1, "Panic": 2, "GenericFailure": -1, None: None}

    check(lambda result: names.encode_script_result(result, code), codes)
    check(
        lambda result: names.parse_script_result(
            names.format_script_result(result, code)
        ),
        codes,
    )
    with pytest.raises(Exception, match="invalid script result: Unknown"):
        evaluate(names.encode_script_result(lit("Unknown"), code))


def test_cursors(check, evaluate):
    assert evaluate(cursors.cursor(lit(1042), lit(3), lit(0))) == ["1042-3-0"]
    check(
        cursors.parse_cursor,
        {
            "10-02": [10, 2],
            "9" * 18: [10**18 - 1],
            "9" * 19: None,
            "1-": None,
            "1-2-3-4": None,
        },
    )


def test_empty_string_and_null_conversions(check):
    check(columns.empty_to_null, {"": None, " ": " "})
    check(columns.or_empty_text, {None: "", "a": "a"})
