"""Lake storage for one network: `ROOT/PREFIX/NETWORK/TABLE/START-END/part-*` files and a resume marker."""

from __future__ import annotations

import copy
import re
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, substring, substring_index, when

from ledgerloom.functions.columns import regex_full_match, coalesce_zero
from ledgerloom.lake import formats
from ledgerloom.lake.ranges import (
    RANGE_NAME_FORMAT,
    RANGE_NAME_PATTERN,
    RANGE_COLUMNS,
    parse_ranges,
    format_range_name,
)
from ledgerloom.lake.schema import TABLES
from ledgerloom.operators.grouping import union_all
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.fence import FencedFileSystem
from ledgerloom.sources.files import FileSystemClient, TemporaryFolder
from ledgerloom.sources.heights import HeightRange, HeightSet
from ledgerloom.sources.tables import empty_dataframe
from ledgerloom.vocabulary import MAX_HEIGHT

# Network folder names, their aliases, and the path of the resume marker within each folder.
NETWORKS = ("mainnet", "testnet", "devnet", "local")
NETWORK_ALIASES = {"staging": "devnet"}
HEIGHT_MARKER_PATH = "metadata/latest_block_height.txt"

# Name of each table's row count column in reports.
ROW_COUNT_COLUMNS = {
    "blocks": "block_rows",
    "transactions": "transaction_rows",
    "receipts": "receipt_rows",
}
_REPLACING_DIR = "_replacing"
_RANGE_SCHEMA = "range_start BIGINT, range_end BIGINT"
_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT"

# Maps each range that is written but not yet published to its staging folder.
StagedRanges = dict[HeightRange, str]


class LakeError(Exception):
    """Raised when the lake is in a state that requires manual intervention."""


def resolve_network_folder(network: str) -> str:
    """Return the folder name for a network, defaulting to `local` for unknown names."""
    network = NETWORK_ALIASES.get(network, network)
    return network if network in NETWORKS else "local"


def sum_rows_per_table() -> list[Column]:
    """Return aggregate expressions that sum `row_count` into one column per `table_name`."""
    return [
        coalesce_zero(F.sum(when(col("table_name") == table, col("row_count")))).alias(
            name
        )
        for table, name in ROW_COUNT_COLUMNS.items()
    ]


class Lake:
    """Reads and writes the tables of one network.

    Each range is stored in a folder named only by its heights, so rewriting it overwrites the old data and replays
    after a failure are idempotent. One Spark job writes all ranges of a table, splitting large ones across tasks,
    and each range is then published with a single rename. The previous version stays readable under `_replacing`
    until the new one is in place, so a failure never loses a range. It is then archived under `_replaced`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "v1",
        network: str = "mainnet",
        file_format: str | None = None,
    ) -> None:
        self.spark = spark
        self.prefix = prefix
        self.network = resolve_network_folder(network)
        self.folder = f"{root.rstrip('/')}/{prefix}/{self.network}"
        self.format = formats.file_format(spark, file_format)
        self.storage = FileSystemClient(spark)

    def take_over(self) -> Lake:
        """Return an exclusive writer for this lake. Its writes raise `WriterFencedError` once another takes over."""
        fenced_lake = copy.copy(self)
        fenced_lake.storage = FencedFileSystem(self.spark, self.folder)
        return fenced_lake

    def read(self, table: str, height_range: HeightRange | None = None) -> DataFrame:
        """Read a table, adding each folder's `range_start` and `range_end`. A missing table reads as empty.

        If `height_range` is given, folders outside it are pruned by name and never opened.
        """
        if height_range is None:
            return self.read_paths(table, self._folders(table))
        return self.read_ranges(table, [height_range]).filter(
            col(TABLES[table].height).between(*height_range)
        )

    def read_ranges(self, table: str, ranges: Sequence[HeightRange]) -> DataFrame:
        """Read all rows of the stored ranges that overlap any of `ranges`. All other ranges are pruned."""
        return self.read_paths(table, self._folders(table, ranges))

    def read_paths(self, table: str, paths: Sequence[str]) -> DataFrame:
        """Read the given files or folders of a table, adding the range columns."""
        return self._load(
            paths, self.format.reader(self.spark, table), TABLES[table].schema
        )

    def files(self, table: str, height_range: HeightRange | None = None) -> DataFrame:
        """List the range, `path`, `modificationTime` and `length` of a table's files without opening them."""
        return self._listing(
            self._folders(table, None if height_range is None else [height_range])
        )

    def contents(self) -> DataFrame:
        """Return the `table_name`, range, `row_count` and `size_bytes` of every stored range."""
        combined_df = union_all(
            df.withColumn("table_name", lit(table))
            for table in TABLES
            for df in (
                self.files(table).select(*RANGE_COLUMNS, "length"),
                self.read(table).select(*RANGE_COLUMNS, lit(1).alias("row")),
            )
        )
        by_range = combined_df.groupBy("table_name", *RANGE_COLUMNS)
        return by_range.agg(
            count("row").alias("row_count"), F.sum("length").alias("size_bytes")
        )

    def saved_height(self) -> int | None:
        """Return the height through which every table is complete, or None before the first batch."""
        content = self.storage.read_small(f"{self.folder}/{HEIGHT_MARKER_PATH}")
        if content is None:
            return None
        if not re.fullmatch(rb"\+?[0-9]+", content) or int(content) > MAX_HEIGHT:
            raise LakeError(
                f"the resume marker of {self.folder} holds no height: {content!r}"
            )
        return int(content)

    def save_height(self, height: int) -> None:
        """Update the resume marker to record that every table is complete through `height`."""
        if not 0 <= height <= MAX_HEIGHT:
            raise ValueError(f"{height} is not a block height")
        self.storage.write_small(
            f"{self.folder}/{HEIGHT_MARKER_PATH}", str(height).encode()
        )

    def await_height(self, height: int, timeout: float, poll: float = 0.5) -> int:
        """Poll until an export in any process has saved at least `height`, then return the saved height."""
        deadline = time.monotonic() + timeout
        while (saved_height := self.saved_height()) is None or saved_height < height:
            if time.monotonic() >= deadline:
                raise TimeoutError(
                    f"{self.folder} is at height {saved_height}, not yet at {height}"
                )
            time.sleep(poll)
        return saved_height

    def write(
        self, tables: Mapping[str, DataFrame], *, save_heights: bool = False
    ) -> None:
        """Write each table partitioned by `range_start` and `range_end`. All tables get the same set of ranges."""
        with self.staging() as staging_dir:
            self.publish(self.draft_all(tables, staging_dir), save_heights=save_heights)

    def write_ranges(
        self, table: str, df: DataFrame, ranges: Iterable[HeightRange]
    ) -> None:
        """Write one table partitioned by range, with an empty partition for any of `ranges` that has no rows."""
        with self.staging() as staging_dir:
            self.publish(
                {
                    table: self.covering(
                        table, self.draft(table, df, staging_dir), ranges, staging_dir
                    )
                }
            )

    def staging(self) -> TemporaryFolder:
        """Return a hidden staging folder on the lake's own file system, so that publishing is only a rename."""
        return self.storage.temporary_folder(self.folder, "_staging")

    def draft(self, table: str, df: DataFrame, staging_dir: str) -> StagedRanges:
        """Stage `df` as one folder per range, with each file sorted in the table's canonical order."""
        folder = f"{staging_dir}/{table}-{uuid.uuid4().hex}"
        labelled_df = df.withColumn("range", format_range_name(*RANGE_COLUMNS)).drop(
            *RANGE_COLUMNS
        )
        sorted_df = labelled_df.hint("rebalance", "range").sortWithinPartitions(
            "range", *TABLES[table].order
        )
        self.format.writer(sorted_df, table).partitionBy("range").save(folder)
        ranges = parse_ranges(
            name.removeprefix("range=") for name in self.storage.names(folder)
        )
        return {
            height_range: f"{folder}/range={RANGE_NAME_FORMAT % height_range}"
            for height_range in ranges
        }

    def draft_all(
        self, tables: Mapping[str, DataFrame], staging_dir: str
    ) -> dict[str, StagedRanges]:
        """Stage several tables in parallel, padding each with empty partitions so that all have the same ranges."""
        staged_tables = run_in_parallel(
            self.spark,
            lambda table: self.draft(table, tables[table], staging_dir),
            tables,
        )
        ranges = set().union(*staged_tables)
        return {
            table: self.covering(table, staged, ranges, staging_dir)
            for table, staged in zip(tables, staged_tables)
        }

    def covering(
        self,
        table: str,
        staged: StagedRanges,
        ranges: Iterable[HeightRange],
        staging_dir: str,
    ) -> StagedRanges:
        """Return `staged` plus an empty partition per missing range, so folder names alone show what is exported."""
        folder = f"{staging_dir}/{table}-{uuid.uuid4().hex}"
        empty_ranges = {
            height_range: f"{folder}/{RANGE_NAME_FORMAT % height_range}"
            for height_range in ranges
            if height_range not in staged
        }
        if empty_ranges:
            self.format.writer(
                empty_dataframe(self.spark, TABLES[table].schema), table
            ).save(folder)
            (file_name,) = self.storage.names(folder, "part-*")
            content = self.storage.read_small(f"{folder}/{file_name}")
            run_in_parallel(
                self.spark,
                lambda path: self.storage.write_small(f"{path}/{file_name}", content),
                empty_ranges.values(),
            )
        return staged | empty_ranges

    def read_drafts(self, table: str, staged: StagedRanges) -> DataFrame:
        """Read the rows of the staged ranges, adding the range columns."""
        return self.read_paths(table, list(staged.values()))

    def draft_sizes(self, staged: StagedRanges) -> DataFrame:
        """Return the range columns and `size_bytes` of each staged range."""
        return (
            self._listing(list(staged.values()))
            .groupBy(*RANGE_COLUMNS)
            .agg(F.sum("length").alias("size_bytes"))
        )

    def publish(
        self, staged_by_table: Mapping[str, StagedRanges], *, save_heights: bool = False
    ) -> None:
        """Publish each staged range: blocks, transactions, receipts and then, optionally, the resume marker.

        With `save_heights`, ranges are published in height order. Otherwise they are independent and run in parallel.
        """

        def publish_tables(height_range: HeightRange) -> None:
            for table in TABLES:
                if staged_path := staged_by_table.get(table, {}).get(height_range):
                    self.publish_range(table, height_range, staged_path)

        for table in staged_by_table:
            self._refuse_overlaps(table, sorted(staged_by_table[table]))
        ranges = sorted(set().union(*staged_by_table.values()))
        if not save_heights:
            run_in_parallel(self.spark, publish_tables, ranges)
            return
        for height_range in ranges:
            publish_tables(height_range)
            self.save_height(height_range.last)

    def publish_range(
        self, table: str, height_range: HeightRange, staged_path: str
    ) -> None:
        """Rename a staged range to its final path. This also completes any interrupted replacement of the range."""
        relative_path = f"{table}/{RANGE_NAME_FORMAT % height_range}"
        if self.storage.exists(f"{self.folder}/{relative_path}"):
            self._retire(f"{_REPLACING_DIR}/{relative_path}", relative_path)
            self.storage.move_folder(
                f"{self.folder}/{relative_path}",
                f"{self.folder}/{_REPLACING_DIR}/{relative_path}",
            )
        self.storage.move_folder(staged_path, f"{self.folder}/{relative_path}")
        self._retire(f"{_REPLACING_DIR}/{relative_path}", relative_path)

    def withdraw_range(self, table: str, height_range: HeightRange) -> None:
        """Remove a range from a table, archiving its files under `_replaced`."""
        relative_path = f"{table}/{RANGE_NAME_FORMAT % height_range}"
        self._retire(f"{_REPLACING_DIR}/{relative_path}", relative_path)
        self._retire(relative_path, relative_path)

    def _retire(self, source_path: str, archive_prefix: str) -> None:
        if self.storage.exists(f"{self.folder}/{source_path}"):
            self.storage.move_folder(
                f"{self.folder}/{source_path}",
                f"{self.folder}/_replaced/{archive_prefix}-{uuid.uuid4().hex}",
            )

    def _folders(
        self, table: str, ranges: Sequence[HeightRange] | None = None
    ) -> list[str]:
        if ranges is not None:
            return list(self._overlapping(table, ranges).values())
        table_dir = f"{self.folder}/{table}"
        return (
            [table_dir, *self._displaced(table).values()]
            if self.storage.exists(table_dir)
            else []
        )

    def _displaced(self, table: str) -> dict[HeightRange, str]:
        """Return the path to the previous version of each range whose replacement is not yet published."""
        table_dir = f"{self.folder}/{table}"
        replacing_dir = f"{self.folder}/{_REPLACING_DIR}/{table}"
        names = [
            name
            for name in self.storage.names(replacing_dir)
            if not self.storage.exists(f"{table_dir}/{name}")
        ]
        return {
            height_range: f"{replacing_dir}/{RANGE_NAME_FORMAT % height_range}"
            for height_range in parse_ranges(names)
        }

    def _listing(self, folders: Sequence[str]) -> DataFrame:
        return self._load(
            folders, self.spark.read.format("binaryFile"), _FILE_SCHEMA
        ).drop("content")

    def _load(
        self, paths: Sequence[str], reader: DataFrameReader, schema: str
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, f"{schema}, {_RANGE_SCHEMA}")
        df = reader.options(
            recursiveFileLookup=True, pathGlobFilter=f"part-*.{self.format.extension}"
        ).load(paths)
        parent_dir = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        bounds = {
            name: substring(parent_dir, offset, 10).try_cast("long")
            for name, offset in zip(RANGE_COLUMNS, (-21, -10))
        }
        return df.filter(
            regex_full_match(parent_dir, f"(?:range=)?{RANGE_NAME_PATTERN}")
        ).withColumns(bounds)

    def _overlapping(
        self, table: str, ranges: Sequence[HeightRange]
    ) -> dict[HeightRange, str]:
        """Return the folder of each stored range that overlaps any of `ranges`.

        Stored ranges never overlap each other, so only folders matching the requested heights' common prefix are
        listed. The prefix is shortened until the listing includes a range starting at or below the lowest height.
        """
        if not ranges:
            return {}
        heights = HeightSet(ranges)
        table_dir = f"{self.folder}/{table}"
        name_prefix = commonprefix([f"{height:010d}" for height in heights.span])
        for length in range(len(name_prefix), -1, -1):
            candidates = parse_ranges(
                self.storage.names(table_dir, f"{name_prefix[:length]}*")
            )
            if candidates and candidates[0].first <= heights.span.first:
                break
        paths = {
            stored: f"{table_dir}/{RANGE_NAME_FORMAT % stored}" for stored in candidates
        } | self._displaced(table)
        return {
            stored: path for stored, path in paths.items() if heights.overlaps(stored)
        }

    def _refuse_overlaps(self, table: str, ranges: Sequence[HeightRange]) -> None:
        """Raise if a new range overlaps a stored range with different bounds, which would duplicate rows."""
        if conflicts := self._overlapping(table, ranges).keys() - set(ranges):
            raise LakeError(
                f"a new range overlaps {self.folder}/{table}/{RANGE_NAME_FORMAT % min(conflicts)}"
            )
