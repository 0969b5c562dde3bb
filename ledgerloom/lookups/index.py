"""Index keys for history lookups, and precomputed row counts for each key."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, shiftright

from ledgerloom.functions.columns import record
from ledgerloom.lookups.paging import POSITION_COLUMNS, bucket_counts
from ledgerloom.operators.grouping import union_all
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.heights import HeightSet
from ledgerloom.sources.history import PLACES, History
from ledgerloom.sources.tables import conform_to_schema, empty_dataframe

# The fields that each table can be queried by.
INDEXED_FIELDS = {
    "transactions": ("type", "status"),
    "inputs": ("owner_id", "contract_id", "asset_id"),
    "outputs": ("to_address", "asset_id"),
    "receipts": ("contract_id", "to_contract_id", "to_address", "sub_id"),
    "messages": ("sender", "recipient"),
}
INDEX_KEY = ("entity", "field_name", "field_value")

# Counts are stored and refreshed in segments of 2^16 heights, so a table has at most 2^16 segments.
SEGMENT_BITS = 16

_COUNTS_SCHEMA = "entity STRING, field_name STRING, field_value STRING, bucket BIGINT, rows BIGINT, highest BIGINT"


def build_index_entries(
    df: DataFrame,
    entity: str,
    position_columns: Sequence[str],
    fields: Sequence[str],
    *extra_columns: str,
) -> DataFrame:
    """Unpivot `fields` into one index entry per row and non-null field.

    Each entry has the `INDEX_KEY`, `POSITION_COLUMNS` and `extra_columns`, with `tx_id` (if present) as its `row_id`.
    """
    field_structs = [
        record(field_name=lit(name), field_value=col(name).cast("string"))
        for name in fields
    ]
    return df.select(
        lit(entity).alias("entity"),
        inline(array(*field_structs)),
        *(
            column.cast("long").alias(name)
            for name, column in zip(
                POSITION_COLUMNS, [*map(col, position_columns), lit(None)]
            )
        ),
        (col("tx_id") if "tx_id" in df.columns else lit(None).cast("string")).alias(
            "row_id"
        ),
        *extra_columns,
    ).dropna(subset="field_value")


def build_table_entries(df: DataFrame, table: str) -> DataFrame:
    """Build the index entries for all `INDEXED_FIELDS` of a history table."""
    return build_index_entries(df, table, PLACES[table], INDEXED_FIELDS[table])


class KeyCounts:
    """Distinct row counts per key and height bucket for one history, stored in `folder`. Supports one writer at a time.

    The counts let a batch of requests scan only the buckets that its pages need, and reduce a backlog query to a sum.

    A history is append-only, so each segment's counts are versioned by its source row count and stay valid until that
    changes. Checking this reads only the height column. A segment with new or late-arriving rows is recounted on read
    until the next `refresh`. After rewriting a history, rebuild its counts in a new folder.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystemClient(spark)

    def refresh(self, history: History) -> dict[str, list[int]]:
        """Recompute the counts for new or stale segments and return the refreshed segment numbers by table.

        Each segment is published by a single rename alongside its older versions, so readers are not interrupted
        and a failed run keeps the segments it has already published.
        """
        refreshed_segments = run_in_parallel(
            self.spark,
            lambda table: self._refresh(table, history.stored(table)),
            INDEXED_FIELDS,
        )
        return dict(zip(INDEXED_FIELDS, refreshed_segments))

    def read(self, table: str, df: DataFrame) -> DataFrame:
        """Return exact `bucket_counts` for the table's current rows in `df`, reusing stored counts that are up to date."""
        current_paths, stale_paths = self._survey(table, df)
        count_dfs = [empty_dataframe(self.spark, _COUNTS_SCHEMA)]
        if current_paths:
            count_dfs.append(
                self.spark.read.schema(_COUNTS_SCHEMA).parquet(*current_paths.values())
            )
        if stale_paths:
            count_dfs.append(_count_segment_keys(table, df, stale_paths))
        return union_all(count_dfs)

    def _refresh(self, table: str, df: DataFrame) -> list[int]:
        _, stale_paths = self._survey(table, df)
        if not stale_paths:
            return []
        counts = _count_segment_keys(table, df, stale_paths).withColumn(
            "segment", _height_segment("highest")
        )
        sorted_counts = counts.hint("rebalance", "segment").sortWithinPartitions(
            "segment", "field_value", "bucket"
        )

        def publish_segment(segment: int) -> None:
            # A segment whose indexed fields are all null gets an empty folder to mark it as counted.
            self._files.make_folder(f"{staging_dir}/counts/segment={segment}")
            self._files.move_folder(
                f"{staging_dir}/counts/segment={segment}", stale_paths[segment]
            )

        with self._files.temporary_folder(self.folder, "_draft") as staging_dir:
            sorted_counts.write.parquet(f"{staging_dir}/counts", partitionBy="segment")
            run_in_parallel(self.spark, publish_segment, stale_paths)
        return sorted(stale_paths)

    def _survey(
        self, table: str, df: DataFrame
    ) -> tuple[dict[int, str], dict[int, str]]:
        """Map each segment to the folder for its current row count, split into existing and missing folders."""
        stored_names = set(self._files.names(f"{self.folder}/{table}"))
        current_paths = {}
        stale_paths = {}
        for segment, row_count in (
            df.groupBy(_height_segment("block_height")).count().collect()
        ):
            name = f"segment-{segment}-of-{row_count}-rows"
            (current_paths if name in stored_names else stale_paths)[
                segment
            ] = f"{self.folder}/{table}/{name}"
        return current_paths, stale_paths


def _height_segment(height_column: str) -> Column:
    return shiftright(height_column, SEGMENT_BITS)


def _count_segment_keys(
    table: str, df: DataFrame, segments: Collection[int]
) -> DataFrame:
    heights = HeightSet(
        (segment << SEGMENT_BITS, ((segment + 1) << SEGMENT_BITS) - 1)
        for segment in segments
    )
    segment_rows = df.filter(
        heights.may_hold("block_height")
        & _height_segment("block_height").isin(*segments)
    )
    return conform_to_schema(
        bucket_counts(build_table_entries(segment_rows, table), INDEX_KEY),
        _COUNTS_SCHEMA,
    )
