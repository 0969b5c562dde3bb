"""Intermediate Parquet tables in shared storage.

Unlike checkpoints, these tables support column pruning and give the planner accurate size statistics.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.lineage import get_checkpoint_dir
from ledgerloom.session import defaults
from ledgerloom.sources.files import FileSystemClient

Store = Callable[[DataFrame], DataFrame]

# Rows may be megabytes wide, and both writer and reader hold a row group in memory.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 4,
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet table at `path` and return a DataFrame that reads from it."""
    df.write.options(**_ROW_GROUP_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_if_absent(
    spark: SparkSession, compute: Callable[[], DataFrame], base_dir: str, name: str
) -> DataFrame:
    """Read the table `name` from `base_dir`, computing it first if it does not exist.

    The table is written to a temporary directory and moved into place only once it is complete.
    """
    fs = FileSystemClient(spark)
    if not fs.exists(f"{base_dir}/{name}"):
        with fs.temporary_folder(base_dir, "_draft") as temp_dir:
            compute().write.options(**_ROW_GROUP_OPTIONS).parquet(f"{temp_dir}/{name}")
            fs.move_folder(f"{temp_dir}/{name}", f"{base_dir}/{name}")
    return spark.read.parquet(f"{base_dir}/{name}")


@contextmanager
def staging(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as temporary tables, which are deleted on exit.

    Checkpoint any result that must outlive the context. Every step inside it ends in a materialized result,
    so its shuffle files are cleaned up immediately instead of accumulating.
    """
    table_ids = itertools.count()
    with defaults(spark, _SHUFFLE_CLEANUP_CONF), FileSystemClient(
        spark
    ).temporary_folder(get_checkpoint_dir(spark), "staging") as staging_dir:
        yield lambda df: materialize(df, f"{staging_dir}/{next(table_ids)}")
