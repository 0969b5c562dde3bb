"""Column-level data quality checks: not-null constraints, enum domains and hex format.

Each check projects rows to its results before deduplicating, so only keys and flags are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    when,
)

from ledgerloom import vocabulary
from ledgerloom.functions.binary import strip_hex_prefix
from ledgerloom.functions.columns import regex_full_match, alias_columns, record
from ledgerloom.functions.names import parse_message_type, parse_enum_name
from ledgerloom.lake import schema as lake_schema
from ledgerloom.operators.grouping import union_all, union_with_label
from ledgerloom.sources.history import TABLES, History
from ledgerloom.vocabulary import ID_BYTES, SIGNATURE_BYTES, UTXO_ID_BYTES


class NotNullRule(NamedTuple):
    """Columns that must not be null, optionally restricted to rows of the given `types`."""

    columns: tuple[str, ...]
    types: tuple[str, ...] | None = None


NOT_NULL_RULES = {
    "blocks": NotNullRule(
        (
            "version",
            "producer_address",
            "header_application_hash",
            "header_prev_root",
            "header_transactions_root",
        )
    ),
    "transactions": NotNullRule(("status",)),
    "inputs": NotNullRule(("utxo_id", "amount", "asset_id", "owner_id"), ("coin",)),
    "outputs": NotNullRule(
        ("amount", "asset_id", "to_address"), vocabulary.COIN_OUTPUT_TYPES
    ),
    "receipts": NotNullRule(
        ("from_contract_id", "to_contract_id", "amount", "asset_id"),
        ("call", "transfer"),
    ),
    "messages": NotNullRule(
        ("sender", "recipient", "nonce", "amount", "data", "da_height")
    ),
}

ENUM_DOMAINS = {
    ("blocks", "consensus_type"): vocabulary.CONSENSUS_TYPES,
    ("transactions", "type"): vocabulary.TRANSACTION_TYPES,
    ("transactions", "status"): vocabulary.TRANSACTION_STATUSES,
    ("inputs", "type"): vocabulary.INPUT_TYPES,
    ("outputs", "type"): vocabulary.OUTPUT_TYPES,
    ("receipts", "type"): vocabulary.RECEIPT_TYPES,
    ("messages", "type"): vocabulary.MESSAGE_TYPES,
}

# Expected decoded length of each hex column, in bytes.
HEX_SIZES = {
    "blocks": {
        "producer_address": ID_BYTES,
        "header_prev_root": ID_BYTES,
        "consensus_signature": SIGNATURE_BYTES,
    },
    "transactions": {"tx_id": ID_BYTES},
    "inputs": {"utxo_id": UTXO_ID_BYTES, "owner_id": ID_BYTES},
    "outputs": {"to_address": ID_BYTES, "asset_id": ID_BYTES},
    "receipts": {"contract_id": ID_BYTES, "to_contract_id": ID_BYTES},
    "messages": {"sender": ID_BYTES, "nonce": ID_BYTES},
}

# Expected byte length of the lake's binary columns. The files themselves do not enforce a length.
BYTE_SIZES = {
    "blocks": {
        **dict.fromkeys(
            ("id", "producer", "applicationHash", "prevRoot", "transactionsRoot"),
            ID_BYTES,
        ),
        **dict.fromkeys(("eventInboxRoot", "messageOutboxRoot"), ID_BYTES),
        "poaConsensusDataSignature": SIGNATURE_BYTES,
    },
    "transactions": dict.fromkeys(
        ("id", "bytecodeRoot", "blobId", "mintAssetId", "receiptsRoot", "salt"),
        ID_BYTES,
    ),
    "receipts": dict.fromkeys(
        (
            "assetId",
            "contractId",
            "digest",
            "nonce",
            "recipient",
            "sender",
            "subId",
            "to",
        ),
        ID_BYTES,
    ),
}


def _aggregate_to_rows(df: DataFrame, agg_structs: list[Column]) -> DataFrame:
    """Evaluate structs of aggregates in one pass and return one row per struct, even for an empty table."""
    return df.agg(array(*agg_structs).alias("findings")).select(inline("findings"))


def _summary_aggregates() -> list[Column]:
    return alias_columns(row_count=count("*"), first_height=F.min("block_height"))


def required_values(history: History) -> DataFrame:
    """Count the checked rows and the null values for each required column."""

    def check_table(table: str, rule: NotNullRule) -> DataFrame:
        in_scope_df = (
            history.stored(table)
            if rule.types is None
            else history.stored_typed(table, rule.types)
        )
        null_flags_df = in_scope_df.withColumns(
            {name: isnull(name) for name in rule.columns}
        )
        metrics = [
            record(
                column_name=lit(name),
                checked_rows=count("*"),
                null_rows=count_if(name),
                first_height=F.min(when(col(name), col("block_height"))),
            )
            for name in rule.columns
        ]
        return _aggregate_to_rows(
            TABLES[table].once(null_flags_df, "block_height", *rule.columns), metrics
        )

    return union_with_label(
        {table: check_table(table, rule) for table, rule in NOT_NULL_RULES.items()},
        "table_name",
    )


def normalize_enum(table: str, column: str) -> Column:
    """Normalize a type or status to its canonical enum value, or null if it is not recognized."""
    return (
        parse_message_type(column)
        if table == "messages"
        else parse_enum_name(column, ENUM_DOMAINS[table, column])
    )


def enum_values(history: History) -> DataFrame:
    """Report each type or status outside its enum domain, with its normalized value if there is one."""

    def check_column(table: str, column: str) -> DataFrame:
        normalized = normalize_enum(table, column)
        invalid_df = history.rows(table, "block_height", column).filter(
            ~col(column).isin(*ENUM_DOMAINS[table, column])
        )
        labels = alias_columns(
            table_name=lit(table),
            column_name=lit(column),
            bad_value=column,
            repaired=normalized,
        )
        return invalid_df.select(*labels, "block_height")

    group_keys = ("table_name", "column_name", "bad_value")
    counts_df = (
        union_all(check_column(*enum_key) for enum_key in ENUM_DOMAINS)
        .groupBy(*group_keys, "repaired")
        .agg(*_summary_aggregates())
    )
    return counts_df.select(*group_keys, "row_count", "first_height", "repaired")


def classify_hex(column: str, num_bytes: int) -> Column:
    """Classify a hex string as `bad_length`, `bad_digit`, `not_canonical` or `ok` (first match); null stays null."""
    digits = strip_hex_prefix(column)
    return (
        when(regex_full_match(column, f"0x[0-9a-f]{{{2 * num_bytes}}}"), "ok")
        .when(length(digits) != 2 * num_bytes, "bad_length")
        .when(~regex_full_match(digits, "[0-9a-fA-F]*"), "bad_digit")
        .when(isnotnull(column), "not_canonical")
    )


def hex_values(history: History) -> DataFrame:
    """Count the values in each id, address and signature column by `classify_hex` result."""

    def check_table(table: str, sizes: dict[str, int]) -> DataFrame:
        verdict_cols = {
            f"{name}_verdict": classify_hex(name, size) for name, size in sizes.items()
        }
        deduped_df = TABLES[table].once(
            history.stored(table).withColumns(verdict_cols),
            "block_height",
            *verdict_cols,
        )
        verdict_structs = [
            record(column_name=lit(name), verdict=f"{name}_verdict") for name in sizes
        ]
        return deduped_df.select(
            inline(array(*verdict_structs)), "block_height"
        ).dropna(subset="verdict")

    verdicts_df = union_with_label(
        {table: check_table(table, sizes) for table, sizes in HEX_SIZES.items()},
        "table_name",
    )
    return verdicts_df.groupBy("table_name", "column_name", "verdict").agg(
        *_summary_aggregates()
    )


def byte_lengths(lake_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the non-null and wrong-length values in each fixed-size binary column of the lake tables."""

    def check_table(table: str, sizes: dict[str, int]) -> DataFrame:
        def build_metrics(name: str) -> Column:
            is_invalid = octet_length(name) != sizes[name]
            min_height = F.min(when(is_invalid, col(lake_schema.TABLES[table].height)))
            return record(
                column_name=lit(name),
                checked_rows=count(name),
                wrong_rows=count_if(is_invalid),
                first_height=min_height,
            )

        return _aggregate_to_rows(lake_tables[table], list(map(build_metrics, sizes)))

    return union_with_label(
        {table: check_table(table, sizes) for table, sizes in BYTE_SIZES.items()},
        "table_name",
    )
