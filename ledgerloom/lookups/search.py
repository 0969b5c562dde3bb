"""A single copy of the inputs, outputs and receipts, clustered for data skipping by party, asset and height.

A row's *party* is the owner of an input, the recipient of an output or coin, or the contract that emitted a receipt.
Each file is a tile covering a narrow range of all three columns, and a small metadata table holds its min/max bounds.
A file becomes visible to readers only once its bounds are recorded there, which makes appends atomic.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
)

from ledgerloom.functions.columns import alias_columns, record
from ledgerloom.operators.grouping import sorted_distinct, union_all, union_with_label
from ledgerloom.operators.ranking import rank_among
from ledgerloom.operators.tiling import assign_tiles
from ledgerloom.plans.lineage import checkpoint_with_metrics
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.plans.sizes import ceil_div
from ledgerloom.relational.store import build_history
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.heights import HeightSet
from ledgerloom.sources.history import PLACES, TABLES, History
from ledgerloom.sources.tables import conform_to_schema, empty_dataframe

# The columns that identify the party in each table. The first non-null value is used.
PARTY_COLUMNS = {
    "inputs": ("owner_id",),
    "outputs": ("to_address",),
    "receipts": ("contract_id", "from_contract_id"),
}
SEARCH_COLUMNS = ("party", "asset_id", "block_height")

ROWS_PER_FILE = 1_000_000
# Four ranges for each of the three search columns (4^3).
MIN_FILES = 64
# Tiles share a task only when they have fewer rows than this.
ROWS_PER_TASK = 100_000

# The duplicate check on append scans one height range per segment of 2^16 heights, so at most 2^16 ranges.
_SEGMENT_BITS = 16


class SearchLayout:
    """Clustered search tables stored in `folder`. Supports one writer at a time and any number of readers.

    Of F files written together, a search on one column scans about F^(2/3), and a search on two about F^(1/3).
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystemClient(spark)

    def write(self, history: History, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Write the deduplicated rows, with all their columns plus `party`, to a new folder. Rows are shuffled once."""

        def write_table(table: str) -> None:
            self._write(
                table, _with_party(history, table), TABLES[table].key, rows_per_file
            )

        run_in_parallel(self.spark, write_table, PARTY_COLUMNS)

    def write_coins(self, coins: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Write the `coins` table from the rows of a `UtxoTable`, whose own layout is optimized for updates by coin."""
        self._write(
            "coins",
            coins.withColumn("party", col("to_address")),
            ["utxo_id"],
            rows_per_file,
        )

    def add(self, history: History, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Append rows, such as those at new heights, as new clustered files without rewriting existing ones.

        Rows that are already stored are skipped; this check scans only files with overlapping heights. The append
        is atomic per table and can safely be retried after a failure.
        """

        def append_table(table: str) -> None:
            missing_df = self._missing(table, _with_party(history, table))
            new_df, metrics = checkpoint_with_metrics(missing_df, row_count=count("*"))
            if metrics["row_count"]:
                self._append(table, new_df, metrics["row_count"], rows_per_file)

        run_in_parallel(self.spark, append_table, PARTY_COLUMNS)

    def load(self, blocks: DataFrame) -> None:
        """Append the rows from a batch of deduplicated blocks, as supplied by `start_history_stream`."""
        self.add(build_history(blocks))

    def read(self, table: str) -> DataFrame:
        """Read all rows of a table, with their `file_number`."""
        return self._opened(table, self.bounds(table))

    def history(self) -> History:
        """Return the three tables as a `History`. After many appends, write it to a new layout to rebalance the tiles."""
        return History(lambda table: self.read(table).drop("party", "file_number"))

    def bounds(self, table: str) -> DataFrame:
        """Read the stats per `file_number`: its `row_count` and each search column's min (`least`) and max (`greatest`)."""
        return self.spark.read.parquet(f"{self._finished(table)}/bounds")

    def search(
        self,
        table: str,
        *,
        party: str | None = None,
        asset_id: str | None = None,
        heights: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Return the rows matching all given filters. The `heights` range is inclusive. Pruned files are never listed.

        Rows are sorted by party within each file, so a party filter skips most Parquet pages.
        """
        column_ranges = zip(
            SEARCH_COLUMNS,
            ((party, party), (asset_id, asset_id), heights or (None, None)),
        )
        candidate_files = self.bounds(table)
        row_filter = lit(True)
        for column, (low, high) in column_ranges:
            if low is not None:
                candidate_files = candidate_files.filter(
                    (col(f"least.{column}") <= high)
                    & (col(f"greatest.{column}") >= low)
                )
                row_filter &= col(column).between(low, high)
        return self._opened(table, candidate_files).filter(row_filter)

    def costs(self) -> DataFrame:
        """Return the distinct `value_count` and the average point lookup cost per `entity` and `searched` column.

        The cost is `files_opened` out of all `files`, and the `row_share` of the table scanned. A file is opened for
        each value within its bounds. Counting those as a difference of two ranks avoids a range join of values to files.
        """

        def unpivot_bounds(table: str) -> DataFrame:
            return union_all(
                self.bounds(table).select(
                    "file_number",
                    "row_count",
                    lit(sign).alias("sign"),
                    _unpivot_search_columns(prefix),
                )
                for prefix, sign in (("least.", -1), ("greatest.", 1))
            )

        has_value = isnotnull("text") | isnotnull("height")
        values = union_with_label(
            {
                table: self.read(table).select(_unpivot_search_columns())
                for table in PARTY_COLUMNS
            },
            "entity",
        )
        bounds = union_with_label(
            {table: unpivot_bounds(table) for table in PARTY_COLUMNS}, "entity"
        )
        sort_columns = ["entity", "searched", "text", "height"]
        ranked_df = rank_among(
            values.filter(has_value).distinct(),
            bounds,
            sort_columns,
            ties=["file_number"],
        )
        signed_rank = when(has_value, col("sign") * col("rank") + 0.5)
        value_count = count_if(~col("is_probe"))
        aggregations = alias_columns(
            value_count=value_count,
            files=count_if(col("sign") > 0),
            files_opened=try_divide(F.sum(signed_rank), value_count),
            row_share=try_divide(
                F.sum(signed_rank * col("row_count")),
                F.sum("row_count") / 2 * value_count,
            ),
        )
        return ranked_df.groupBy("entity", "searched").agg(*aggregations)

    def _opened(self, table: str, bounds: DataFrame) -> DataFrame:
        """Read the files listed in `bounds`."""
        base_path = f"{self.folder}/{table}/rows"
        schema = self._schema(table)
        if not (
            partition_paths := [
                f"{base_path}/file_number={row[0]}"
                for row in bounds.select("file_number").collect()
            ]
        ):
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
        )

    def _missing(self, table: str, df: DataFrame) -> DataFrame:
        """Return the distinct rows whose key is not yet stored at their height, conformed to the table's schema."""
        incoming_df = conform_to_schema(df, self._schema(table)).drop("file_number")
        segments = incoming_df.groupBy(shiftright("block_height", _SEGMENT_BITS))
        height_ranges = segments.agg(
            F.min("block_height"), F.max("block_height")
        ).collect()
        heights = HeightSet((first, last) for _, first, last in height_ranges)
        overlapping_files = self.bounds(table).filter(
            heights.may_meet("least.block_height", "greatest.block_height")
        )
        existing_df = self._opened(table, overlapping_files).filter(
            heights.may_hold("block_height")
        )
        missing_df = incoming_df.join(
            existing_df, [*TABLES[table].key, "block_height"], "left_anti"
        )
        return missing_df.select(*incoming_df.columns).distinct()

    def _write(
        self, table: str, df: DataFrame, key: Sequence[str], rows_per_file: int
    ) -> None:
        folder = f"{self.folder}/{table}"
        row_count = df.select(*key).distinct().count()
        clustered_df = _assign_file_numbers(
            df, key, row_count, rows_per_file, MIN_FILES
        )
        clustered_df.write.parquet(f"{folder}/rows", partitionBy="file_number")
        _compute_file_stats(
            self.spark.read.schema(clustered_df.schema).parquet(f"{folder}/rows")
        ).write.parquet(f"{folder}/bounds")
        self._files.write_small(
            f"{folder}/schema.txt", clustered_df.schema.toNullable().toDDL().encode()
        )

    def _append(
        self, table: str, df: DataFrame, row_count: int, rows_per_file: int
    ) -> None:
        """Append files numbered after all existing ones, including any uncommitted files left by a failed append."""
        folder = f"{self.folder}/{table}"
        first_number = max(self._file_numbers(table), default=-1) + 1
        clustered_df = _assign_file_numbers(
            df,
            TABLES[table].key,
            row_count,
            rows_per_file,
            least_files=1,
            first_number=first_number,
        )
        clustered_df.write.parquet(
            f"{folder}/rows", mode="append", partitionBy="file_number"
        )

        new_paths = [
            f"{folder}/rows/file_number={number}"
            for number in self._file_numbers(table)
            if number >= first_number
        ]
        written_df = (
            self.spark.read.schema(clustered_df.schema)
            .option("basePath", f"{folder}/rows")
            .parquet(*new_paths)
        )
        with self._files.temporary_folder(folder, "_draft") as staging_dir:
            # The bounds have only one row per file. Write them to a single file so that one rename commits them.
            _compute_file_stats(written_df).repartition(1).write.parquet(
                f"{staging_dir}/bounds"
            )
            (part_file,) = self._files.names(f"{staging_dir}/bounds", "part-*")
            self._files.put(
                f"{staging_dir}/bounds/{part_file}",
                f"{folder}/bounds/part-{uuid.uuid4().hex}.parquet",
            )

    def _file_numbers(self, table: str) -> list[int]:
        partition_names = self._files.names(
            f"{self.folder}/{table}/rows", "file_number=*"
        )
        return [int(name.removeprefix("file_number=")) for name in partition_names]

    def _schema(self, table: str) -> str:
        return self._files.read_small(f"{self._finished(table)}/schema.txt").decode()

    def _finished(self, table: str) -> str:
        """Return a table's folder, or raise if it is incomplete. The schema file is written last as a success marker."""
        if not self._files.exists(f"{self.folder}/{table}/schema.txt"):
            raise FileNotFoundError(f"{self.folder} holds no finished table of {table}")
        return f"{self.folder}/{table}"


def _with_party(history: History, table: str) -> DataFrame:
    return history.stored(table).withColumn("party", coalesce(*PARTY_COLUMNS[table]))


def _assign_file_numbers(
    df: DataFrame,
    key: Sequence[str],
    row_count: int,
    rows_per_file: int,
    least_files: int,
    first_number: int = 0,
) -> DataFrame:
    """Assign each row its tile's `file_number`, and repartition, deduplicate and sort the rows for writing."""
    num_files = max(least_files, ceil_div(row_count, rows_per_file))
    # Spark would optimize a literal 0 out of the sort order, then add a second sort for the writer.
    single_tile_id = pmod(F.hash(*key), lit(1))
    tiled_df = (
        assign_tiles(df, SEARCH_COLUMNS, key, row_count, num_files)
        if num_files > 1
        else df.withColumn("tile", single_tile_id)
    )

    # Partitioning by tile colocates duplicates. Small tiles share a task, but no tile is split across tasks.
    num_partitions = min(
        num_files,
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            ceil_div(row_count, ROWS_PER_TASK),
        ),
    )
    repartitioned_df = tiled_df.withColumn(
        "_task", col("tile") % num_partitions
    ).repartitionById(num_partitions, "_task")
    numbered_df = repartitioned_df.select(
        *df.columns,
        (col("tile").cast("long") + first_number).alias("file_number"),
        "_task",
    )
    return sorted_distinct(
        numbered_df, ["file_number", "party", *PLACES["transactions"], *key]
    ).drop("_task")


def _compute_file_stats(df: DataFrame) -> DataFrame:
    min_values, max_values = (
        struct(*(agg_func(name).alias(name) for name in SEARCH_COLUMNS))
        for agg_func in (F.min, F.max)
    )
    return df.groupBy("file_number").agg(
        *alias_columns(row_count=count("*"), least=min_values, greatest=max_values)
    )


def _unpivot_search_columns(prefix: str = "") -> Column:
    """Generate one row per search column, with its name in `searched` and its value in `text` or `height`."""

    def build_struct(name: str) -> Column:
        null_fields = {
            "text": lit(None).cast("string"),
            "height": lit(None).cast("long"),
        }
        return record(
            searched=lit(name),
            **null_fields
            | {"height" if name == "block_height" else "text": prefix + name},
        )

    return inline(array(*map(build_struct, SEARCH_COLUMNS)))
