"""Read the block feed, which has one nested row per delivery of a finalized block."""

from __future__ import annotations

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from ledgerloom.plans.broadcast import measure
from ledgerloom.sources.files import literal_path
from ledgerloom.sources.heights import HeightRange
from ledgerloom.sources.tables import BLOB_FEED, BLOCK_FEED


def read_deliveries(spark: SparkSession, *paths: str) -> DataFrame:
    """Read all deliveries from the given files or folders, adding a `delivery_id` to distinguish duplicates."""
    deliveries = spark.read.schema(BLOCK_FEED.schema).parquet(*paths)
    return deliveries.withColumn(
        "delivery_id", xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def arrivals(deliveries: DataFrame) -> DataFrame:
    """Select the `height`, `received_at` and source `file` of each delivery.

    Block streams carry only this metadata and then read the files directly. This lets each table prune nested
    columns independently and avoids caching micro-batches.
    """
    return deliveries.select(
        "height", "received_at", col("_metadata.file_path").alias("file")
    )


def get_file_height_ranges(arrivals_df: DataFrame) -> dict[str, HeightRange]:
    """Return the height range of each file in the output of `arrivals`."""
    ranges_df = arrivals_df.groupBy("file").agg(F.min("height"), F.max("height"))
    return {
        unquote(file): HeightRange(first, last)
        for file, first, last in ranges_df.collect()
    }


def read_blocks_from_files(spark: SparkSession, files: Iterable[str]) -> DataFrame:
    """Read and deduplicate the blocks in one or more files. Paths are treated as literals, not glob patterns."""
    return deduplicate_blocks(read_deliveries(spark, *map(literal_path, files)))


def deduplicate_blocks(deliveries: DataFrame) -> DataFrame:
    """Keep one delivery per height.

    Blocks are large and rarely redelivered, so duplicates are detected from the heights alone and removed with
    an anti join. The blocks themselves are shuffled only if there are too many duplicate heights to broadcast.
    Unlike `dropDuplicates`, this preserves nested column pruning in the scan.
    """
    duplicate_heights = measure(
        deliveries.groupBy(col("height").alias("repeated_height"))
        .agg(F.min("delivery_id").alias("kept_id"), count("*").alias("deliveries"))
        .filter("deliveries > 1")
        .drop("deliveries")
    )
    is_duplicate = expr("height = repeated_height AND delivery_id != kept_id")
    return deliveries.join(
        duplicate_heights.join_side(), is_duplicate, "left_anti"
    ).drop("delivery_id")


def read_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the block feed in `data_dir`."""
    return deduplicate_blocks(read_deliveries(spark, BLOCK_FEED.path(data_dir)))


def read_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `read_blocks`, but also read the blob feed, which covers a later, blob-heavy range of the chain."""
    return deduplicate_blocks(
        read_deliveries(spark, BLOCK_FEED.path(data_dir), BLOB_FEED.path(data_dir))
    )
