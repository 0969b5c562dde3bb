"""Store the relational history as Parquet tables with unique keys, appending whole blocks at a time."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
    xxhash64,
)

from ledgerloom.functions.binary import to_hex
from ledgerloom.functions.cursors import cursor
from ledgerloom.operators import unnest
from ledgerloom.operators.grouping import (
    min_row_by,
    sorted_distinct,
    union_all,
    union_with_label,
)
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.lineage import checkpoint, checkpoint_with_metrics
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.relational import children, predicates, rows
from ledgerloom.relational.blobs import blob_uploads
from ledgerloom.relational.utxos import UtxoTable
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.heights import HeightRange, get_height_range
from ledgerloom.sources.history import ID_FIELDS, PLACES, TABLES, History
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import (
    BLOCK_FEED,
    HEX_COMPRESSION,
    bloom_filter_options,
    conform_to_schema,
    empty_dataframe,
    read_or_empty,
)

# Tables are partitioned into segments of 2^16 heights.
SEGMENT_BITS = 16

# All other key columns are integer indexes.
_KEY_TYPES = {"tx_id": "STRING", "block_height": "BIGINT"}

# Valid predicate uses go to the link table, invalid ones to the quarantine table.
_LINKS = "predicate_transactions"
_QUARANTINE = "predicate_quarantine"
_USE_TABLE_SCHEMAS = {
    _LINKS: predicates.LINKS_SCHEMA,
    _QUARANTINE: predicates.QUARANTINE_SCHEMA,
}


class _TableSpec(NamedTuple):
    """A table's row builder, its key columns, and the position columns that sort it in chain order."""

    build: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    place: tuple[str, ...]

    @classmethod
    def child(
        cls, build: Callable[[DataFrame], DataFrame], *index_columns: str
    ) -> _TableSpec:
        """Create the spec for a table keyed by transaction and, optionally, by `index_columns` within it."""
        return cls(
            build, ("tx_id", *index_columns), (*PLACES["transactions"], *index_columns)
        )


_MAIN_BUILDERS = {
    "blocks": lambda blocks: rows.block_rows(blocks).withColumn(
        "loaded_whole", lit(True)
    ),
    "transactions": rows.transaction_rows,
    "inputs": rows.input_rows,
    "outputs": rows.output_rows,
    "receipts": rows.receipt_rows,
    "messages": rows.message_rows,
}


def build_history(blocks: DataFrame) -> History:
    """Build history tables from deduplicated blocks, conformed to their schemas and keeping the first row per key.

    A transaction's rows can have duplicate keys only if its id is duplicated. Such ids are detected from their hashes
    alone, and as long as they can be broadcast, the rows of all other transactions are not shuffled.
    """
    id_hash = xxhash64("tx_id")

    @cache
    def find_duplicate_hashes() -> SizedDataFrame:
        tx_ids = unnest.transactions(blocks).withColumn("tx_id", to_hex("tx_id"))
        return measure(
            tx_ids.groupBy(id_hash.alias("id_hash"))
            .count()
            .filter("count > 1")
            .drop("count")
        )

    def build_table(table: str) -> DataFrame:
        df = conform_to_schema(
            _with_load_time(_MAIN_BUILDERS[table](blocks)), TABLES[table].schema
        )
        key = TABLES[table].key
        if key[0] != "tx_id" or not find_duplicate_hashes().is_small:
            return min_row_by(df, key, PLACES[table]).select(*df.columns)
        if not find_duplicate_hashes().row_count:
            return df
        duplicate_hashes = find_duplicate_hashes().join_side()
        join_condition = id_hash == col("id_hash")
        unique_df, duplicate_df = (
            df.join(duplicate_hashes, join_condition, how)
            for how in ("left_anti", "left_semi")
        )
        return unique_df.unionByName(min_row_by(duplicate_df, key, PLACES[table]))

    return History(build_table)


class HistoryStore:
    """The tables in `folder`: six main tables, eight child tables, UTXOs, blobs, and three predicate tables.

    The predicate tables are `predicates`, the link table `predicate_transactions`, and `predicate_quarantine` for
    uses that are missing a transaction id, address or asset.

    Rows whose key already exists at any height are skipped, so loads are idempotent, even after a partial failure.
    A compact id index, written before the data, maps each transaction to the segments that contain its rows.
    A load therefore scans only the segments that may contain its keys, which is usually none.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.utxos = UtxoTable(spark, f"{self.folder}/utxos")
        self._ids = KeyedTable(
            spark,
            f"{self.folder}/_ids",
            "id_hash BIGINT, segment BIGINT",
            ("id_hash", "segment"),
        )
        self._predicates = KeyedTable(
            spark,
            f"{self.folder}/predicates",
            predicates.PREDICATES_SCHEMA,
            ("predicate_address",),
        )
        self._files = FileSystemClient(spark)
        self._tables = {
            **dict.fromkeys(
                _USE_TABLE_SCHEMAS,
                _TableSpec.child(predicates.predicate_uses, "input_index"),
            ),
            "blobs": _TableSpec.child(blob_uploads),
            **{
                name: _TableSpec(build, TABLES[name].key, PLACES[name])
                for name, build in _MAIN_BUILDERS.items()
            },
            **{
                name: _TableSpec.child(build, "entry_index")
                for name, build in children.LIST_TABLE_BUILDERS.items()
            },
            **{
                name: _TableSpec.child(build)
                for name, build in children.DETAIL_TABLE_BUILDERS.items()
            },
        }

    def read(self, table: str, heights: HeightRange | None = None) -> DataFrame:
        """Read a table, optionally limited to a height range. Columns missing from an imported history are null."""
        if table in _USE_TABLE_SCHEMAS:
            return self._between(table, _USE_TABLE_SCHEMAS[table], heights)
        empty_df = _with_load_time(
            self._tables[table].build(empty_dataframe(self.spark, BLOCK_FEED.schema))
        )
        return self._between(table, empty_df.schema.toNullable().toDDL(), heights)

    def predicates(self) -> DataFrame:
        """Read the predicate addresses that `predicate_transactions` references by id, with `blob_id` if known."""
        return self._predicates.read()

    def history(self, heights: HeightRange | None = None) -> History:
        """Expose the store as a `History` for lookups, checks and analytics, optionally limited to a height range."""
        return History(lambda table: self.read(table, heights))

    def sizes(self) -> DataFrame:
        """Return the `row_count` and `max_height` of each main table, by `table_name`."""
        aggregations = (
            count("*").alias("row_count"),
            F.max("block_height").alias("max_height"),
        )
        return union_with_label(
            {table: self._keys(table).agg(*aggregations) for table in TABLES},
            "table_name",
        )

    def import_history(
        self, source: History, tables: Collection[str] = tuple(TABLES)
    ) -> None:
        """Copy tables from an existing history into the store, dropping duplicates, and merge its UTXOs.

        Importing the inputs also imports their predicates and predicate links.
        """
        if tx_tables := [table for table in tables if TABLES[table].key[0] == "tx_id"]:
            self._ids.upsert(
                union_all(
                    _build_id_index(source.stored(table)) for table in tx_tables
                ).distinct()
            )

        def import_table(table: str) -> None:
            if table == "utxos":
                self.utxos.merge(source.stored("inputs"), source.stored("outputs"))
                return
            if table == _LINKS:
                self._add_uses(
                    predicates.extract_imported_uses(source.stored("inputs")),
                    segments=None,
                    imported=True,
                )
                return
            missing_df = self._missing(table, source.stored(table), segments=None)
            # Duplicates have the same position, so the shuffle into chain order also co-locates them.
            partitioned_df = _with_segment(
                missing_df.repartitionByRange(*PLACES[table])
            )
            deduplicated_df = sorted_distinct(
                partitioned_df, ["segment", *PLACES[table]]
            )
            if table != "blocks":
                deduplicated_df = deduplicated_df.withColumn(
                    "cursor", cursor(*PLACES[table])
                )
            self._append(table, deduplicated_df)

        self._blocks_last(
            import_table, ["utxos", *([_LINKS] if "inputs" in tables else []), *tables]
        )

    def load(self, blocks: DataFrame) -> None:
        """Load deduplicated blocks into all tables.

        A block's own row is written last, so its `loaded_whole` flag acts as a commit marker and the block
        can be skipped on redelivery. The blocks are re-read for every table, so cache them unless they come
        directly from files.
        """
        heights = get_height_range(blocks)
        if (pending_blocks := self._unfinished(blocks, heights)) is None:
            return
        segments_by_key = {
            "tx_id": self._enter_ids(pending_blocks),
            "block_height": _segment_range(heights),
        }

        def load_table(table: str) -> None:
            if table == "utxos":
                self.utxos.merge(
                    rows.input_rows(pending_blocks), rows.output_rows(pending_blocks)
                )
                return
            build, key, position = self._tables[table]
            if table == _LINKS:
                load_table("blobs")
                self._add_uses(
                    build(pending_blocks), segments_by_key["tx_id"], imported=False
                )
                return
            df = _with_load_time(build(pending_blocks))
            if segments := segments_by_key[key[0]]:
                self._append_missing(table, min_row_by(df, key, position), segments)
            else:
                self._append(table, _with_segment(df))

        self._blocks_last(
            load_table,
            [
                "utxos",
                *(
                    table
                    for table in self._tables
                    if table not in ("blobs", _QUARANTINE)
                ),
            ],
        )

    def _unfinished(self, blocks: DataFrame, heights: HeightRange) -> DataFrame | None:
        """Return the blocks not yet fully loaded, or None if there are none. Preserves nested column pruning."""
        stored_blocks = self._between(
            "blocks", "block_height BIGINT, loaded_whole BOOLEAN", heights
        )
        loaded_blocks = measure(
            stored_blocks.filter("loaded_whole")
            .withColumnRenamed("block_height", "height")
            .distinct()
        )
        loaded_range = get_height_range(loaded_blocks.rows)
        if loaded_range.size == loaded_blocks.row_count:
            # An empty or contiguous range of loaded heights needs no join: the filter is pushed down to the scans.
            pending_blocks = blocks.filter(
                isnull("height") | ~col("height").between(*loaded_range)
            )
        else:
            # Spark cannot prune nested fields through two consecutive anti joins; `deduplicate_blocks` ends with one.
            pending_blocks = (
                lookup_join(blocks, loaded_blocks, ["height"], "left")
                .filter(isnull("loaded_whole"))
                .drop("loaded_whole")
            )
        # If the ranges differ, the lowest or highest block is pending, so the emptiness check can be skipped.
        return (
            None
            if loaded_range == heights and pending_blocks.isEmpty()
            else pending_blocks
        )

    def _blocks_last(
        self, write_table: Callable[[str], None], tables: Collection[str]
    ) -> None:
        run_in_parallel(
            self.spark, write_table, [table for table in tables if table != "blocks"]
        )
        if "blocks" in tables:
            write_table("blocks")

    def _enter_ids(self, blocks: DataFrame) -> set[int]:
        """Index the blocks' transaction ids and return the segments where any already exists or is duplicated."""
        entries = measure(
            _build_id_index(
                unnest.transactions(blocks).withColumn("tx_id", to_hex("tx_id"))
            )
        )
        hash_counts = entries.rows.groupBy("id_hash").agg(
            F.min("segment").alias("segment"), count("*").alias("count")
        )
        conflicts = union_all(
            [self._ids.matching(entries, ["id_hash"]), hash_counts.filter("count > 1")]
        )
        segments = {
            row.segment for row in conflicts.select("segment").distinct().collect()
        }
        self._ids.upsert(entries.rows.distinct())
        return segments

    def _scan(
        self, table: str, schema: str, segments: Iterable[int] | None
    ) -> DataFrame:
        """Read the columns in `schema`. If `segments` is given, files in other partitions are not listed or read."""
        folder = f"{self.folder}/{table}"
        if segments is None:
            return read_or_empty(self.spark, folder, schema).drop("segment")
        partitions = {f"segment={segment}" for segment in segments} & set(
            self._files.names(folder)
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{folder}/{partition}" for partition in partitions)
        )

    def _between(
        self, table: str, schema: str, heights: HeightRange | None
    ) -> DataFrame:
        if heights is None:
            return self._scan(table, schema, None)
        return self._scan(table, schema, _segment_range(heights)).filter(
            col("block_height").between(*heights)
        )

    def _keys(self, table: str, segments: Iterable[int] | None = None) -> DataFrame:
        columns = dict.fromkeys([*self._tables[table].key, "block_height"])
        return self._scan(
            table,
            ", ".join(f"{name} {_KEY_TYPES.get(name, 'INT')}" for name in columns),
            segments,
        )

    def _missing(
        self, table: str, candidates: DataFrame, segments: Iterable[int] | None
    ) -> DataFrame:
        return candidates.join(
            self._keys(table, segments), list(self._tables[table].key), "left_anti"
        )

    def _append_missing(
        self, table: str, candidates: DataFrame, segments: Iterable[int]
    ) -> None:
        missing_df = self._missing(table, candidates, segments)
        # The rows were shuffled by key. Rebalance by segment to avoid every task writing to every segment.
        self._append(table, _with_segment(missing_df).hint("rebalance", "segment"))

    def _append(self, table: str, segmented_df: DataFrame) -> None:
        sorted_df = segmented_df.sortWithinPartitions(
            "segment", *self._tables[table].place
        )
        writer = sorted_df.write.options(
            **bloom_filter_options(*ID_FIELDS), **HEX_COMPRESSION
        )
        writer.parquet(f"{self.folder}/{table}", mode="append", partitionBy="segment")

    def _add_uses(
        self, uses: DataFrame, segments: Collection[int] | None, *, imported: bool
    ) -> None:
        """Append links for inputs with none in `segments`, upserting predicates first. Quarantine invalid uses."""
        is_invalid = isnotnull("reason")
        invalid_height = when(is_invalid, col("block_height"))
        validated_df, invalid_bounds = checkpoint_with_metrics(
            predicates.validate_uses(uses, imported),
            first=F.min(invalid_height),
            last=F.max(invalid_height),
        )
        if invalid_bounds["first"] is not None:
            quarantined_df = self.read(_QUARANTINE, HeightRange(**invalid_bounds))
            new_invalid_df = (
                validated_df.filter(is_invalid)
                .drop("created_at")
                .subtract(quarantined_df.drop("created_at"))
            )
            self._append(_QUARANTINE, _with_segment(_with_load_time(new_invalid_df)))

        links, (_, key, position) = (
            validated_df.filter(~is_invalid).drop("reason"),
            self._tables[_LINKS],
        )
        if segments is None or segments:
            links = checkpoint(
                min_row_by(links, key, position).join(
                    self._keys(_LINKS, segments), list(key), "left_anti"
                )
            )
        self._predicates.upsert(
            predicates.find_changed_predicates(
                links, self.predicates(), self.read("blobs")
            )
        )
        self._append(
            _LINKS,
            _with_segment(predicates.link_uses(links, self.predicates())).hint(
                "rebalance", "segment"
            ),
        )


def _with_load_time(df: DataFrame) -> DataFrame:
    return (
        df
        if "created_at" in df.columns
        else df.withColumn("created_at", current_timestamp())
    )


def _with_segment(df: DataFrame) -> DataFrame:
    return df.withColumn("segment", shiftright("block_height", SEGMENT_BITS))


def _segment_range(heights: HeightRange) -> range:
    return range(heights.first >> SEGMENT_BITS, (heights.last >> SEGMENT_BITS) + 1)


def _build_id_index(df: DataFrame) -> DataFrame:
    """Map id hashes to segments. Hashing keeps the index compact; a collision only costs an extra segment scan."""
    return _with_segment(df).select(xxhash64("tx_id").alias("id_hash"), "segment")
