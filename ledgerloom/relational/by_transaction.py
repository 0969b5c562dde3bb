"""A copy of the history bucketed by transaction id, for point lookups and shuffle-free joins.

Transactions, inputs, outputs and receipts are co-bucketed and sorted by `tx_id`, so transactions join to their
child rows bucket by bucket and a lookup opens one file per table. Within that file, the sort order prunes the scan
to one row group and to the pages containing the id. The row group's Bloom filter rules out ids that are absent.

Three narrow tables index the other keys: `spends` and `coins` are bucketed by `utxo_id`, while `blobs` is sorted by
`blob_id` so that the rows of a frequently uploaded blob are spread across files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct

from ledgerloom.functions.binary import utxo_id
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.plans.sizes import ceil_div
from ledgerloom.relational.store import build_history
from ledgerloom.session import defaults
from ledgerloom.sources.bucketed import (
    MAX_BUCKETS,
    PARTIAL_KEY_JOIN_SETTINGS,
    BucketedTable,
    key_pushdown_filter,
    default_bucket_count,
)
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.history import (
    ID_FIELDS,
    PLACES,
    TABLES,
    TRANSACTION_CHILD_TABLES,
    History,
)
from ledgerloom.sources.tables import (
    HEX_COMPRESSION,
    bloom_filter_options,
    literal_dataframe,
)

ENTITIES = ("transactions", *TRANSACTION_CHILD_TABLES)

ROWS_PER_BUCKET = 4_000_000
ROW_GROUP_BYTES = 32 * 1024 * 1024

# Each table's primary key, which is also the sort order of its files. The first column is the lookup key.
_TABLE_KEYS = {
    **{table: TABLES[table].key for table in ENTITIES},
    "spends": ("utxo_id", *TABLES["inputs"].key),
    "coins": ("utxo_id",),
    "blobs": ("blob_id", "tx_id"),
}
_COIN_COLUMNS = ("tx_id", "type", "amount", "asset_id", "block_time")


class TransactionStore:
    """The transaction tables under `folder`. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._tables = {
            name: BucketedTable(spark, f"{self.folder}/{name}")
            for name in (*ENTITIES, "spends", "coins")
        }

    def write(
        self,
        history: History,
        buckets: int | None = None,
        row_group_bytes: int = ROW_GROUP_BYTES,
    ) -> None:
        """Write the deduplicated rows with all their columns to a new folder, which appears only once complete.

        `buckets` defaults to one per `ROWS_PER_BUCKET` rows of the largest table, and at least one per shuffle
        partition of the session.
        """
        fs = FileSystemClient(self.spark)
        if fs.exists(self.folder):
            raise FileExistsError(f"{self.folder} exists already")
        if buckets is None:
            max_rows = max(
                run_in_parallel(
                    self.spark, lambda table: history.stored(table).count(), ENTITIES
                )
            )
            buckets = min(
                MAX_BUCKETS,
                max(
                    default_bucket_count(self.spark),
                    ceil_div(max_rows, ROWS_PER_BUCKET),
                ),
            )
        table_dfs = _build_tables(history)

        def write_table(name: str) -> None:
            if name == "blobs":
                _write_blobs(table_dfs[name], f"{staging_dir}/store", row_group_bytes)
                return
            table, (bucket_key, *sort_cols) = (
                BucketedTable(self.spark, f"{staging_dir}/store/{name}"),
                _TABLE_KEYS[name],
            )
            table.write(
                table_dfs[name],
                bucket_key,
                buckets,
                sort_cols,
                _writer_options(name, row_group_bytes),
            )

        with fs.temporary_folder(
            fs.qualified(self.folder).rpartition("/")[0], "_draft"
        ) as staging_dir:
            run_in_parallel(self.spark, write_table, table_dfs)
            fs.move_folder(f"{staging_dir}/store", self.folder)

    def add(self, history: History, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
        """Append rows, such as those from new block heights, skipping keys that already exist.

        Existing keys are scanned but not shuffled. Transactions are written last, so a lookup never returns one
        without its child rows. A failed append can be completed by retrying it.
        """
        table_dfs = _build_tables(history)

        def append_table(name: str) -> None:
            if name == "blobs":
                _write_blobs(
                    table_dfs[name].subtract(self._blobs()),
                    self.folder,
                    row_group_bytes,
                )
            else:
                self._tables[name].add(
                    table_dfs[name], _writer_options(name, row_group_bytes)
                )

        with defaults(self.spark, PARTIAL_KEY_JOIN_SETTINGS):
            run_in_parallel(
                self.spark, append_table, table_dfs.keys() - {"transactions"}
            )
            append_table("transactions")

    def load(self, blocks: DataFrame) -> None:
        """Append the rows of a batch of deduplicated blocks, as supplied by `start_history_stream`, using `add`."""
        self.add(build_history(blocks))

    def read(self, table: str) -> DataFrame:
        """Read one of the `ENTITIES` tables. Joining or grouping it by `tx_id` needs no shuffle."""
        return self._tables[table].rows

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition `df` by `tx_id` to match the store's bucketing, so joins and aggregations share one shuffle."""
        return self._tables["transactions"].aligned(df)

    def history(self) -> History:
        """Expose the four entity tables as a `History` for lookups, checks and analytics that need no other tables."""
        return History(self.read)

    def orphans(self, table: str) -> DataFrame:
        """Return the inputs, outputs or receipts that have no parent transaction, without a shuffle."""
        return self.read(table).join(self.read("transactions"), "tx_id", "left_anti")

    def spends(self) -> DataFrame:
        """Left-join each input that has a `utxo_id` to the `output` it spends. Neither side is shuffled."""
        coins_df = self._tables["coins"].rows
        outputs_df = coins_df.select(
            "utxo_id", struct(*coins_df.columns[1:]).alias("output")
        )
        return self._tables["spends"].rows.join(outputs_df, "utxo_id", "left")

    def fetch(
        self, ids: str | Iterable[str] | DataFrame, by: str = "tx_id"
    ) -> dict[str, DataFrame]:
        """Look up transactions by one or more ids and return their full rows and child rows, keyed by entity.

        `by` must be one of `ID_FIELDS` and names the id column when `ids` is a DataFrame. An id with no matching
        transaction returns no rows, even if child rows reference it.
        """
        if by not in ID_FIELDS:
            raise ValueError(
                f"transactions are found by {' or '.join(ID_FIELDS)}, not by {by}"
            )
        if not isinstance(ids, DataFrame):
            id_values = [ids] if isinstance(ids, str) else ids
            ids = literal_dataframe(
                self.spark, f"{by} STRING", [{by: id_value} for id_value in id_values]
            )
        if by == "blob_id":
            ids = self.carriers(measure(ids.select(by)))
        transactions_df = self._tables["transactions"].matching(
            measure(ids.select("tx_id"))
        )
        matched_ids = measure(transactions_df.select("tx_id"))
        return {"transactions": transactions_df} | {
            name: self._tables[name].matching(matched_ids) for name in ENTITIES[1:]
        }

    def carriers(self, blob_ids: SizedDataFrame) -> DataFrame:
        """Return the `blob_id` and `tx_id` of every transaction whose blob is in `blob_ids`."""
        pushdown = key_pushdown_filter(blob_ids, "blob_id")
        return (
            lookup_join(self._blobs(), blob_ids, ["blob_id"], "left_semi")
            if pushdown is None
            else self._blobs().filter(pushdown)
        )

    def _blobs(self) -> DataFrame:
        return self.spark.read.schema("blob_id STRING, tx_id STRING").parquet(
            f"{self.folder}/blobs"
        )


def _build_tables(history: History) -> dict[str, DataFrame]:
    """Build a DataFrame for each of the store's tables, without deduplicating."""
    spends_df = history.stored("inputs").filter(isnotnull("utxo_id"))
    coins_df = history.stored("outputs").withColumn(
        "utxo_id", utxo_id("tx_id", "output_index")
    )
    return {
        **{table: history.stored(table) for table in ENTITIES},
        "spends": spends_df.select(
            "utxo_id", *PLACES["inputs"], *_COIN_COLUMNS, "owner_id"
        ),
        "coins": coins_df.select(
            "utxo_id", *PLACES["outputs"], *_COIN_COLUMNS, "to_address"
        ),
        "blobs": history.stored("transactions")
        .filter(isnotnull("blob_id"))
        .select(*_TABLE_KEYS["blobs"]),
    }


def _writer_options(table: str, row_group_bytes: int) -> dict[str, object]:
    lookup_key = _TABLE_KEYS[table][0]
    lookup_options = (
        {"parquet.block.size": row_group_bytes, **bloom_filter_options(lookup_key)}
        if lookup_key in ID_FIELDS
        else {}
    )
    return HEX_COMPRESSION | lookup_options


def _write_blobs(df: DataFrame, folder: str, row_group_bytes: int) -> None:
    writer = (
        df.distinct()
        .orderBy(*_TABLE_KEYS["blobs"])
        .write.options(**_writer_options("blobs", row_group_bytes))
    )
    writer.parquet(f"{folder}/blobs", mode="append")
