"""Bucketed, sorted Parquet tables that can be joined and grouped on their bucket key without a shuffle."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, regexp_extract

from ledgerloom.plans.broadcast import SizedDataFrame
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.tables import conform_to_schema

# Lets a sort-merge join use the sort order of a bucket's file instead of sorting it again.
SORTED_SCAN_SETTINGS = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}

# Lets a join use the bucketing even when the bucket key is only a subset of the join keys.
PARTIAL_KEY_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

# Maximum number of keys pushed down to the scan as literals. Parquet tests each of them against every row group.
MAX_PUSHED_KEYS = 200

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Spark suffixes each file name with its bucket id.
_BUCKET_ID_PATTERN = r"_([0-9]+)\.[^_]*$"


class _BucketSpec(NamedTuple):
    """The metadata Spark needs to read the files as a bucketed table."""

    schema: str
    key: str
    order: list[str]
    buckets: int


def default_bucket_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned to the data volume."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def key_pushdown_filter(keys: SizedDataFrame, column: str) -> Column | None:
    """Build an IN filter on `column` that can be pushed down to the scan, or return None if there are too many keys."""
    if keys.row_count > MAX_PUSHED_KEYS:
        return None
    return col(column).isin([key for (key,) in keys.rows.select(column).collect()])


class BucketedTable:
    """A bucketed table stored in `folder`. Supports one writer at a time.

    Spark reads bucketing metadata only from a catalog. This table stores it in the folder instead, and is registered
    in the session catalog only while being written or opened, so any session can use it, with or without a metastore.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._files = FileSystemClient(spark)

    def write(
        self,
        rows: DataFrame,
        key: str,
        buckets: int,
        order: Sequence[str] = (),
        options: Mapping | None = None,
    ) -> None:
        """Write the distinct rows as one file per bucket, sorted by `key` and then by `order`.

        Duplicates hash to the same bucket, so deduplication needs no extra shuffle.
        """
        if self._files.exists(self.folder):
            raise FileExistsError(f"{self.folder} exists already")
        writer = (
            rows.repartition(buckets, key)
            .distinct()
            .write.bucketBy(buckets, key)
            .sortBy(key, *order)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(
                table_name,
                format="parquet",
                path=self._files.qualified(self.folder),
                **(options or {}),
            )
        layout = _BucketSpec(
            rows.schema.toNullable().toDDL(), key, list(order), buckets
        )
        self._files.write_small(
            f"{self.folder}/_layout.json", json.dumps(layout._asdict()).encode()
        )

    def add(self, rows: DataFrame, options: Mapping | None = None) -> None:
        """Append rows whose combination of key and `order` values is new, adding one file per affected bucket.

        If the table has `order` columns, `PARTIAL_KEY_JOIN_SETTINGS` is needed to avoid shuffling the existing rows.
        """
        schema, key, order, buckets = self._layout
        existing_keys = self.rows.select(key, *order, lit(True).alias("_stored")).hint(
            "merge"
        )
        # Spark would push an anti join below the repartition, and might then shuffle the existing rows too.
        joined_df = self.aligned(conform_to_schema(rows, schema)).join(
            existing_keys, [key, *order], "left"
        )
        new_df = joined_df.filter(isnull("_stored")).drop("_stored")
        with self._files.temporary_folder(self.folder, "_draft") as staging_dir:
            BucketedTable(self.spark, f"{staging_dir}/rows").write(
                new_df, key, buckets, order, options
            )
            file_names = self._files.names(f"{staging_dir}/rows", "part-*_*")
            run_in_parallel(
                self.spark,
                lambda name: self._files.put(
                    f"{staging_dir}/rows/{name}", f"{self.folder}/{name}"
                ),
                file_names,
            )
        del self.rows

    @cached_property
    def rows(self) -> DataFrame:
        """A snapshot of the table at first access, partitioned by the key. Filters on the key use bucket pruning."""
        schema, key, order, buckets = self._layout
        location = (
            self._files.qualified(self.folder).replace("\\", "\\\\").replace("'", "\\'")
        )
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({key}) "
                f"SORTED BY ({', '.join([key, *order])}) INTO {buckets} BUCKETS LOCATION '{location}'"
            )
            # Spark 4.1 assumes a union of bare bucketed scans preserves bucketing, but loses it at execution and
            # then groups incorrectly. This always-true filter forces a row-based union, which does preserve it.
            return self.spark.table(table_name).filter(isnull(key) | isnotnull(key))

    def aligned(self, df: DataFrame) -> DataFrame:
        """Co-partition `df` with the table, so it can be grouped and joined on the key without another shuffle."""
        return df.repartition(self._layout.buckets, self._layout.key)

    def matching(self, keys: SizedDataFrame) -> DataFrame:
        """Return the rows whose key appears in the same-named column of `keys`, without shuffling the table.

        Small key sets are pushed down to the Parquet reader, which skips row groups and pages using min/max statistics
        and Bloom filters. Larger sets use a semi join that reads only the buckets those keys hash to.
        """
        key = self._layout.key
        buckets = self._layout.buckets
        if (key_filter := key_pushdown_filter(keys, key)) is not None:
            return self.rows.filter(key_filter)
        matching_buckets = (
            keys.rows.select(pmod(F.hash(key), lit(buckets))).distinct().collect()
        )
        file_bucket = regexp_extract(
            self.rows.metadataColumn("_metadata")["file_name"], _BUCKET_ID_PATTERN, 1
        )
        pruned_df = self.rows.filter(
            file_bucket.cast("int").isin(
                [bucket_id for (bucket_id,) in matching_buckets]
            )
        )
        return pruned_df.join(keys.join_side(), key, "left_semi").select(
            *self.rows.columns
        )

    @cached_property
    def _layout(self) -> _BucketSpec:
        layout_json = self._files.read_small(f"{self.folder}/_layout.json")
        if layout_json is None:
            raise FileNotFoundError(f"{self.folder} holds no finished table")
        return _BucketSpec(**json.loads(layout_json))

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop it on exit. Its files and existing plans stay valid."""
        table_name = f"ledgerloom_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
