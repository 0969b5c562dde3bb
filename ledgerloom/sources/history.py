"""The relational history: six flat tables with at-least-once loading and no enforced constraints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom.sources import schemas
from ledgerloom.sources.tables import Table
from ledgerloom.vocabulary import ID_BYTES, SIGNATURE_BYTES, UTXO_ID_BYTES

TABLES = {
    "blocks": Table("hist_blocks", schemas.HISTORY_BLOCKS, ("block_height",)),
    "transactions": Table(
        "hist_transactions", schemas.HISTORY_TRANSACTIONS, ("tx_id",)
    ),
    "inputs": Table("hist_inputs", schemas.HISTORY_INPUTS, ("tx_id", "input_index")),
    "outputs": Table(
        "hist_outputs", schemas.HISTORY_OUTPUTS, ("tx_id", "output_index")
    ),
    "receipts": Table(
        "hist_receipts", schemas.HISTORY_RECEIPTS, ("tx_id", "receipt_index")
    ),
    "messages": Table(
        "hist_messages", schemas.HISTORY_MESSAGES, ("block_height", "message_index")
    ),
}

# The columns that identify a row's position in the chain. They define the canonical sort order and cursors.
PLACES = {
    "blocks": ("block_height",),
    "transactions": ("block_height", "tx_index"),
    "inputs": ("block_height", "tx_index", "input_index"),
    "outputs": ("block_height", "tx_index", "output_index"),
    "receipts": ("block_height", "tx_index", "receipt_index"),
    "messages": ("block_height", "message_index"),
}

TRANSACTION_CHILD_TABLES = ("inputs", "outputs", "receipts")

# ID columns that can be used to look up a transaction.
ID_FIELDS = ("tx_id", "blob_id")

_ID_SUFFIXES = (
    "_id",
    "_address",
    "_root",
    "_hash",
    "_signature",
    "sender",
    "recipient",
    "nonce",
    "digest",
)


def hex_size(column: str) -> int | None:
    """Return the expected decoded byte length of a hex ID, address, root, hash or signature column, else None."""
    if column.endswith(_ID_SUFFIXES):
        return {"utxo_id": UTXO_ID_BYTES, "consensus_signature": SIGNATURE_BYTES}.get(
            column, ID_BYTES
        )
    return None


@dataclass(frozen=True)
class History:
    """Reader for the six history tables. `stored` maps a table name to its raw rows, including duplicates."""

    stored: Callable[[str], DataFrame]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> History:
        """Create a history backed by the `hist_*` tables in `data_dir`."""
        return cls(lambda table: TABLES[table].read(spark, data_dir))

    def rows(self, table: str, *columns: str) -> DataFrame:
        """Return a table's deduplicated rows, selecting the key and `columns` (all by default)."""
        return TABLES[table].once(self.stored(table), *columns)

    def stored_typed(self, table: str, types: str | tuple[str, ...]) -> DataFrame:
        """Filter a table by type without deduplicating, for aggregations that duplicates do not affect."""
        type_names = [types] if isinstance(types, str) else types
        return self.stored(table).filter(col("type").isin(*type_names))

    def typed(
        self, table: str, types: str | tuple[str, ...], *columns: str
    ) -> DataFrame:
        """Like `rows`, but filtered to the given type or types."""
        return TABLES[table].once(self.stored_typed(table, types), *columns)

    def tx_ids(self, status: str) -> DataFrame:
        """Return the distinct IDs of transactions with the given status."""
        return (
            self.stored("transactions")
            .filter(col("status") == status)
            .select("tx_id")
            .distinct()
        )
