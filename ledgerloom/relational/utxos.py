"""The UTXO state table: one current row per unspent or spent transaction output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    unix_micros,
)

from ledgerloom.functions.binary import utxo_id
from ledgerloom.functions.columns import alias_columns
from ledgerloom.functions.cursors import cursor
from ledgerloom.operators.grouping import max_row_by, union_all
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.vocabulary import COIN_OUTPUT_TYPES

# No current input or output type populates `from_address` or `nonce`; they are reserved for message coins.
_SCHEMA = """
    utxo_id STRING, status STRING, type STRING, tx_id STRING, block_height BIGINT, tx_index INT, amount BIGINT,
    asset_id STRING, to_address STRING, contract_id STRING, from_address STRING, nonce STRING, input_index INT,
    output_index INT, cursor STRING, block_time TIMESTAMP, created_at TIMESTAMP"""

# Provenance columns, which describe the source of a row rather than the UTXO itself.
ORIGIN_COLUMNS = (
    "from_address",
    "nonce",
    "input_index",
    "output_index",
    "cursor",
    "block_time",
    "created_at",
)


def build_utxo_records(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Build UTXO records from relational rows: an output creates a UTXO and an input spends one.

    Message inputs and contract outputs are excluded because they have no UTXO of their own.
    """
    common_columns = (
        "tx_id",
        "block_height",
        "tx_index",
        "amount",
        "asset_id",
        "block_time",
    )
    created_df = outputs.filter(col("type").isin(*COIN_OUTPUT_TYPES)).select(
        *common_columns,
        "to_address",
        "output_index",
        *alias_columns(
            utxo_id=utxo_id("tx_id", "output_index"),
            status=lit("unspent"),
            type=concat(lit("output_"), "type"),
        ),
    )
    spent_df = inputs.filter(col("type").isin("coin", "contract")).select(
        *common_columns,
        "utxo_id",
        "contract_id",
        "input_index",
        *alias_columns(
            status=lit("spent"),
            type=concat(lit("input_"), "type"),
            to_address="owner_id",
        ),
    )
    metadata_columns = {
        "cursor": cursor("block_height", "tx_index", _input_or_output_index()),
        "created_at": current_timestamp(),
    }
    return (
        union_all([created_df, spent_df])
        .dropna(subset="utxo_id")
        .withColumns(metadata_columns)
    )


def current_states(records: DataFrame) -> DataFrame:
    """Return one record per UTXO, preferring spent, then the latest chain position, then the earliest load time."""
    chain_order = ["block_height", "tx_index", _input_or_output_index(), "tx_id"]
    return max_row_by(
        records,
        ["utxo_id"],
        [col("status") == "spent", *chain_order, -unix_micros("created_at")],
    )


def _input_or_output_index() -> Column:
    return coalesce("input_index", "output_index")


class UtxoTable:
    """The UTXO states stored in `folder`. Merges are idempotent and can be applied in any order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, ("utxo_id",))

    def read(self) -> DataFrame:
        """Read the current state of every UTXO, with the `cursor` of the input or output that set it."""
        return self._table.read()

    def merge(self, inputs: DataFrame, outputs: DataFrame) -> None:
        """Upsert the UTXOs created by `outputs` and spent by `inputs`."""
        self._table.merge(build_utxo_records(inputs, outputs), current_states)
