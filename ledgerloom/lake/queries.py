"""Data lake jobs that run against a data directory.

Each export writes a new lake in the shared scratch directory and reports its contents. Batch and
file sizes are scaled down for small feeds so that the output still spans multiple files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    lit,
    unix_seconds,
)

from ledgerloom.functions.binary import hex_encode_binary_columns
from ledgerloom.functions.columns import alias_columns
from ledgerloom.functions.times import SECONDS_PER_UNIT
from ledgerloom.lake import catalog
from ledgerloom.lake.audit import audit_schemas
from ledgerloom.lake.export import backfill, build_ranged_tables
from ledgerloom.lake.from_history import export_history
from ledgerloom.lake.hourly import HourlyLake
from ledgerloom.lake.ranges import BATCH_SIZE, RangeGrid, format_range_name
from ledgerloom.lake.sizing import export_by_estimated_size, export_by_file_size
from ledgerloom.lake.store import Lake, sum_rows_per_table
from ledgerloom.lake.times import count_rows_per_window
from ledgerloom.lookups.requests import parse_request_timestamp
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.lineage import scratch_folder
from ledgerloom.plans.sizes import MAX_FILE_BYTES, ceil_div, spread_file_bytes
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.heights import HeightRange, get_height_range
from ledgerloom.sources.history import History
from ledgerloom.sources.tables import BLOCK_FEED, LAKE_OBJECTS, LOOKUP_REQUESTS
from ledgerloom.streaming.lake_export import start_lake_export_stream


def build_feed_grid(spark: SparkSession, data_dir: str) -> RangeGrid:
    """Build a grid starting at the feed's minimum height, with at most a tenth of its blocks per batch."""
    return _build_batch_grid(BLOCK_FEED.read(spark, data_dir), "height")


def lake_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a lake and return the written ranges with the saved height."""
    grid = build_feed_grid(spark, data_dir)
    lake = Lake(spark, scratch_folder(spark, "lake"))
    start_lake_export_stream(
        BLOCK_FEED.path(data_dir), lake, grid.first - 1, grid.width
    ).awaitTermination()
    base_path = lit(f"{lake.prefix}/{lake.network}")
    columns = alias_columns(
        batch_start="range_start",
        batch_end="range_end",
        location=concat_ws(
            "/", base_path, "table_name", format_range_name("range_start", "range_end")
        ),
        row_count="row_count",
        saved_height=lit(lake.saved_height()).cast("long"),
    )
    return lake.contents().select("table_name", *columns)


def lake_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all blocks above the feed's minimum height and count rows and missing heights per range."""
    min_height, max_height = get_height_range(BLOCK_FEED.read(spark, data_dir))
    lake = Lake(spark, scratch_folder(spark, "lake"))
    if max_height > min_height:
        batch_size = min(BATCH_SIZE, ceil_div(3 * (max_height - min_height), 10))
        backfill(read_blocks(spark, data_dir), lake, min_height, max_height, batch_size)
    ranges = (
        lake.contents().groupBy("range_start", "range_end").agg(*sum_rows_per_table())
    )
    return ranges.withColumn(
        "missing_heights", expr("range_end - range_start + 1 - block_rows")
    )


def lake_export_size_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed in splits bounded by estimated size and return the splits."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    return export_by_estimated_size(
        read_blocks(spark, data_dir), lake, spread_file_bytes
    )


def lake_export_file_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed with a 100 MiB on-disk file size limit and list the files with their actual sizes."""
    height_range = get_height_range(BLOCK_FEED.read(spark, data_dir))
    lake = Lake(spark, scratch_folder(spark, "lake"))
    export_by_file_size(
        read_blocks(spark, data_dir), lake, RangeGrid.over(height_range)
    )
    return lake.contents().withColumn("oversize", col("size_bytes") > MAX_FILE_BYTES)


def lake_export_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed into hourly partitions and list them."""
    lake = HourlyLake(spark, scratch_folder(spark, "hourly-lake"))
    lake.write(read_blocks(spark, data_dir))
    return lake.contents()


def lake_export_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the relational history to a lake and return the exported receipts with block metadata."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    receipts = export_history(
        History.read(spark, data_dir), lake, scratch_folder(spark, "set-aside")
    )
    key_columns = (col("tx_id").alias("transactionId"), "receiptIndex", "blockHeight")
    detail_columns = (
        "blockTime",
        "blockVersion",
        "blockProducer",
        "receiptType",
        "contractId",
        "amount",
        "assetId",
    )
    return hex_encode_binary_columns(
        receipts.select(*key_columns, *detail_columns, "result", "gasUsed")
    )


def lake_avro_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed as Avro, then validate each file's header and rows against the declared schemas."""
    lake = Lake(spark, scratch_folder(spark, "lake"), file_format="avro")
    lake.write(
        build_ranged_tables(
            read_blocks(spark, data_dir), build_feed_grid(spark, data_dir)
        )
    )
    return audit_schemas(lake)


def lake_read_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to a staging lake, read the middle half back and count receipts by block and type."""
    height_range = get_height_range(BLOCK_FEED.read(spark, data_dir))
    grid = build_feed_grid(spark, data_dir)
    lake = Lake(spark, scratch_folder(spark, "lake"), network="staging")
    lake.write(build_ranged_tables(read_blocks(spark, data_dir), grid))
    receipts = lake.read("receipts", height_range.middle_half())
    source_columns = alias_columns(network=lit(lake.network), batch_start="range_start")
    by_type = receipts.groupBy(
        "blockHeight", "receiptType", *source_columns, "blockTime"
    )
    return by_type.agg(
        *alias_columns(
            receipt_count=count("*"), transaction_count=count_distinct("transactionId")
        )
    )


def lake_read_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the history to a lake and count the rows in each block request's one-hour window."""
    history = History.read(spark, data_dir)
    lake = Lake(spark, scratch_folder(spark, "lake"))
    batch_size = _build_batch_grid(history.stored("blocks"), "block_height").width
    export_history(history, lake, scratch_folder(spark, "set-aside"), batch_size)
    block_requests = LOOKUP_REQUESTS.read(spark, data_dir).filter("entity = 'blocks'")
    request_times = block_requests.select(
        "request_id", unix_seconds(parse_request_timestamp()).alias("second")
    ).dropna()
    return lookup_join(
        request_times,
        count_rows_per_window(lake, request_times, SECONDS_PER_UNIT["hours"]),
        ["second"],
    ).drop("second")


def lake_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a bucket listing and flag the staging network's receipt files for heights 3600 to 20000."""
    is_selected = catalog.is_needed_for_range(
        "v1", "staging", "receipts", HeightRange(3600, 20000)
    )
    return (
        _load_catalog(spark, data_dir)
        .withColumn("selected", is_selected)
        .drop("size_bytes", "modified_at", "body")
    )


def lake_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps and overlaps in the height coverage of each cataloged lake table."""
    return catalog.coverage_problems(_load_catalog(spark, data_dir))


def lake_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan evenly sized files to fill every coverage gap in the cataloged lakes."""
    return catalog.plan_repair_ranges(lake_coverage_gaps(spark, data_dir))


def lake_resume_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each cataloged lake's saved height is consistent with its files."""
    return catalog.resume_heights(_load_catalog(spark, data_dir))


def _build_batch_grid(blocks: DataFrame, height: str) -> RangeGrid:
    min_height, block_count = blocks.agg(F.min(height), count_distinct(height)).first()
    return RangeGrid(
        min_height or 0, min(BATCH_SIZE, max(1, ceil_div(block_count, 10)))
    )


def _load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.classify_objects(LAKE_OBJECTS.read(spark, data_dir))
