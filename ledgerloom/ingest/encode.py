"""Export stored rows as compact JSON Lines records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    raise_error,
    struct,
    to_json,
    to_variant_object,
    when,
)

from ledgerloom.functions.binary import to_hex
from ledgerloom.functions.columns import map_values_by_lookup, record
from ledgerloom.functions.integers import AMOUNT_TYPE, unsigned, wrap_u64
from ledgerloom.ingest.shapes import OUTPUT_SPEC, RECEIPT_SPEC
from ledgerloom.vocabulary import ZERO_ID_HEX

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Maps each JSON key of an output record to its source column.
_OUTPUT_COLUMNS = {
    "amount": "amount",
    "asset_id": "asset_id",
    "to": "to_address",
    "input_index": "input_index",
    "state_root": "state_root",
    "contract_id": "contract_id",
}
_OUTPUT_RECORD_SCHEMA = """
    type STRING, amount STRING, asset_id STRING, `to` STRING, input_index INT, state_root STRING,
    contract_id STRING"""


def encode_receipts(receipts_df: DataFrame) -> DataFrame:
    """Add a tagged JSON `payload` to each unnested feed receipt, encoding 64-bit integers as strings."""
    string_columns = {
        name: to_hex(name) if dtype == "binary" else col(name).cast("string")
        for name, dtype in receipts_df.dtypes
    }
    failure = to_variant_object(record(GenericFailure="failure_code"))
    values = string_columns | {
        "cause": struct("reason", "instruction"),
        "outcome": when(col("result") == "GenericFailure", failure).otherwise(
            col("result").cast("variant")
        ),
    }

    def build_payload(tag: str) -> Column:
        fields = {
            key: values[RECEIPT_SPEC.renamed.get(key, key)]
            for key in RECEIPT_SPEC.variants[tag].keys
        }
        return to_json(record(type=lit(tag), **fields), _KEEP_NULLS_OPTIONS)

    return receipts_df.withColumn(
        "payload",
        map_values_by_lookup(
            "type", {tag: build_payload(tag) for tag in RECEIPT_SPEC.variants}
        ),
    )


def encode_outputs(outputs_df: DataFrame) -> DataFrame:
    """Add a tagged JSON `payload` to each output, dropping rows of an unknown type.

    Amounts are written as strings because many JSON parsers lose precision above 2^53. The history does not
    store `balance_root`, so contract outputs use the default value and can be ingested like any other output.
    """

    def build_payload(tag: str) -> Column:
        defaults = dict.fromkeys(OUTPUT_SPEC.variants[tag].keys, lit(ZERO_ID_HEX))
        fields = defaults | {
            key: col(column) for key, column in _get_key_column_map(tag).items()
        }
        if "amount" in fields:
            fields["amount"] = unsigned("amount").cast("string")
        return to_json(record(type=lit(tag), **fields), _KEEP_NULLS_OPTIONS)

    payload_by_type = {
        variant.name: build_payload(tag)
        for tag, variant in OUTPUT_SPEC.variants.items()
    }
    return outputs_df.filter(col("type").isin(*payload_by_type)).withColumn(
        "payload", map_values_by_lookup("type", payload_by_type)
    )


def write_output_records(encoded_df: DataFrame, output_dir: str) -> None:
    """Write encoded outputs as text files to `output_dir`, which must not already exist.

    Each payload is round-trip validated during the write. If any does not match its source row, nothing is committed.
    """
    decoded_df = encoded_df.withColumn(
        "decoded", from_json("payload", _OUTPUT_RECORD_SCHEMA)
    )

    def matches_source_row(tag: str) -> Column:
        matches = col("decoded.type") == tag
        for key, column in _get_key_column_map(tag).items():
            value = col("decoded")[key]
            matches &= (
                wrap_u64(value.cast(AMOUNT_TYPE)) if key == "amount" else value
            ).eqNullSafe(col(column))
        return matches

    is_valid = map_values_by_lookup(
        "type",
        {
            variant.name: matches_source_row(tag)
            for tag, variant in OUTPUT_SPEC.variants.items()
        },
    )
    error = raise_error(concat(lit("payload does not decode to its row: "), "payload"))
    decoded_df.select(when(is_valid, col("payload")).otherwise(error)).write.text(
        output_dir
    )


def _get_key_column_map(tag: str) -> dict[str, str]:
    return {
        key: _OUTPUT_COLUMNS[key]
        for key in OUTPUT_SPEC.variants[tag].keys
        if key in _OUTPUT_COLUMNS
    }
