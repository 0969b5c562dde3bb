"""A Parquet table with one current row per key, in buckets that are read and compacted independently."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Container, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from ledgerloom.operators.grouping import max_row_by
from ledgerloom.operators.sieve import build_bloom_filter
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.tables import (
    HEX_COMPRESSION,
    conform_to_schema,
    empty_dataframe,
)

# Once a bucket has this many versions, its most recent ones are compacted into one.
COMPACT_AT = 8


class _Manifest(NamedTuple):
    """The latest version number and the directories that make up each bucket, oldest first.

    If `shuffle_hashed` is set, the buckets match Spark's hash partitioning on the key.
    """

    hash_buckets: int
    version: int
    folders: dict[str, list[str]]
    shuffle_hashed: bool = False


class KeyedTable:
    """A single-writer, merge-on-read table stored in `folder`. Key columns must not be null.

    `bucket` is either an integer expression derived from the key, such as its day, or the name of a key column to
    hash (the first by default). The hash bucket count is the session's shuffle partition count at the first write.

    An update writes only its own rows, sorted by key. It is committed once `_current.json` lists its directory,
    so updates are atomic and safe to retry. Small versions are compacted together; a large one is rewritten
    only when the combined size of the newer versions reaches its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        bucket: Column | str | None = None,
        storage: FileSystemClient | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self._bucket = key[0] if bucket is None else bucket
        self._files = storage or FileSystemClient(spark)

    def read(self, buckets: Container[int] | None = None) -> DataFrame:
        """Return the latest row for each key. If `buckets` is given, only those buckets are scanned."""
        return self._newest_rows(self._versions(buckets))

    def matching(
        self, keys: SizedDataFrame, on: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest rows matching `keys` on the full key, or on a subset that determines the bucket."""
        buckets = {
            row[0]
            for row in keys.rows.select(self._bucket_number(self._listing()))
            .distinct()
            .collect()
        }
        keys_df, on, versions = (
            keys.join_side(),
            list(on or self.key),
            self._versions(buckets),
        )
        if keys.is_small or not versions:
            return self._newest_rows(
                versions, lambda rows: rows.join(keys_df, on, "left_semi")
            )
        bloom_filter = build_bloom_filter(
            keys.narrowed(conform_to_schema(keys.rows.select(on), self.schema)), on
        )
        return self._newest_rows(
            versions, lambda rows: bloom_filter(rows).join(keys_df, on, "left_semi")
        )

    def upsert(
        self, rows: DataFrame, live: Column | None = None, *, grouped: bool = False
    ) -> set[int]:
        """Upsert rows, which must be unique by key, and return the affected buckets.

        Rows that are not `live` are tombstones, and are dropped when their entire bucket is compacted.
        If the first write was just `grouped` by a single-column hashed key, its partitions become the buckets.
        """
        return self._update(self._listing(), rows, live, grouped)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
    ) -> None:
        """Merge incoming rows with existing rows by key, writing only those that are new or changed.

        `combine` reduces rows in the table's schema to one per key. The default only removes exact duplicates,
        so rows that share a key must then be identical.
        """
        manifest = self._listing()
        combined_df = conform_to_schema(combine(rows), self.schema)
        if not manifest.folders:
            self._update(manifest, combined_df, grouped=True)
            return
        incoming = measure(combined_df, *self.key)
        stored_df = checkpoint(self.matching(incoming))
        merged_df = conform_to_schema(
            combine(stored_df.unionByName(incoming.rows)), self.schema
        )
        row_struct = struct(*stored_df.columns)
        # Joining on the key reuses the partitioning from `combine`, so the merged rows are not shuffled again.
        joined_df = merged_df.join(
            stored_df.select(*self.key, row_struct.alias("_stored")), self.key, "left"
        )
        self._update(
            manifest,
            joined_df.filter(~row_struct.eqNullSafe(col("_stored"))),
            grouped=True,
        )

    def superseded_folders(self) -> list[str]:
        """List directories that the manifest does not reference. They can be expired once running jobs finish."""
        active_dirs = self._listing().folders
        return [
            f"{self.folder}/{name}/bucket={bucket}"
            for name in self._files.names(self.folder, "update-*")
            for bucket in self._buckets_in(name)
            if name not in active_dirs.get(bucket, [])
        ]

    def _listing(self) -> _Manifest:
        manifest_json = self._files.read_small(f"{self.folder}/_current.json")
        if manifest_json is None:
            return _Manifest(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")), 0, {}
            )
        return _Manifest(**json.loads(manifest_json))

    def _bucket_number(self, manifest: _Manifest) -> Column:
        if isinstance(self._bucket, str):
            hash_fn = F.hash if manifest.shuffle_hashed else xxhash64
            return pmod(hash_fn(self._bucket), lit(manifest.hash_buckets))
        return self._bucket

    def _buckets_in(self, name: str) -> list[str]:
        return [
            entry.removeprefix("bucket=")
            for entry in self._files.names(f"{self.folder}/{name}", "bucket=*")
        ]

    def _update(
        self,
        manifest: _Manifest,
        rows: DataFrame,
        live: Column | None = None,
        grouped: bool = False,
    ) -> set[int]:
        if grouped and not manifest.folders:
            hashed_by_full_key = isinstance(self._bucket, str) and self.key == [
                self._bucket
            ]
            manifest = manifest._replace(shuffle_hashed=hashed_by_full_key)
        manifest, affected_buckets = self._write(manifest, rows, grouped)
        if buckets_to_compact := [
            str(bucket)
            for bucket in affected_buckets
            if len(manifest.folders[str(bucket)]) >= COMPACT_AT
        ]:
            self._compact(
                manifest, buckets_to_compact, lit(True) if live is None else live
            )
        return affected_buckets

    def _write(
        self, manifest: _Manifest, rows: DataFrame, grouped: bool = False
    ) -> tuple[_Manifest, set[int]]:
        """Write the rows as the next version and commit the updated manifest.

        Rows that were just `grouped` by the key may already be partitioned by bucket; Spark then skips the shuffle.
        """
        version = manifest.version + 1
        name = f"update-{uuid.uuid4().hex}"
        metadata_cols = {
            "_version": lit(version).cast("long"),
            "bucket": self._bucket_number(manifest),
        }
        output_df = conform_to_schema(rows, self.schema).withColumns(metadata_cols)
        if grouped and manifest.shuffle_hashed:
            output_df = output_df.repartition(manifest.hash_buckets, *self.key)
        else:
            output_df = output_df.hint("rebalance", "bucket")
        writer = output_df.sortWithinPartitions("bucket", *self.key).write.options(
            **HEX_COMPRESSION
        )
        writer.parquet(f"{self.folder}/{name}", partitionBy="bucket")
        updated_dirs = {
            bucket: [*manifest.folders.get(bucket, []), name]
            for bucket in self._buckets_in(name)
        }
        new_manifest = manifest._replace(
            version=version, folders=manifest.folders | updated_dirs
        )
        self._files.write_small(
            f"{self.folder}/_current.json", json.dumps(new_manifest._asdict()).encode()
        )
        return new_manifest, set(map(int, updated_dirs))

    def _compact(
        self, manifest: _Manifest, buckets: Sequence[str], live: Column
    ) -> None:
        """Compact each bucket, starting at the oldest version that is no larger than all newer ones combined.

        At least the two latest versions are always compacted.
        """

        def get_retained_versions(bucket: str) -> list[str]:
            names = manifest.folders[bucket]
            sizes = [
                self._files.size(f"{self.folder}/{name}/bucket={bucket}")
                for name in names
            ]
            start_candidates = (
                i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])
            )
            return names[: next(start_candidates, -2)]

        retained = dict(
            zip(buckets, run_in_parallel(self.spark, get_retained_versions, buckets))
        )
        merged_df = self._newest_rows(
            {
                bucket: manifest.folders[bucket][len(names) :]
                for bucket, names in retained.items()
            }
        )
        has_older_versions = self._bucket_number(manifest).isin(
            [int(bucket) for bucket, names in retained.items() if names]
        )
        remaining_dirs = {
            bucket: names
            for bucket, names in (manifest.folders | retained).items()
            if names
        }
        self._write(
            manifest._replace(folders=remaining_dirs),
            merged_df.filter(live | has_older_versions),
        )

    def _versions(self, buckets: Container[int] | None) -> dict[str, list[str]]:
        active_dirs = self._listing().folders
        return {
            bucket: names
            for bucket, names in active_dirs.items()
            if buckets is None or int(bucket) in buckets
        }

    def _newest_rows(
        self,
        versions: Mapping[str, list[str]],
        prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> DataFrame:
        """Return the latest row for each key, skipping deduplication for buckets with a single version."""
        single_version_paths, multi_version_paths = [], []
        for bucket, names in versions.items():
            paths = single_version_paths if len(names) == 1 else multi_version_paths
            paths += [f"{self.folder}/{name}/bucket={bucket}" for name in names]
        rows = empty_dataframe(self.spark, self.schema)
        if single_version_paths:
            rows = rows.unionByName(
                prefilter(
                    self.spark.read.schema(self.schema).parquet(*single_version_paths)
                )
            )
        if multi_version_paths:
            versions = prefilter(
                self.spark.read.schema(f"{self.schema}, _version BIGINT").parquet(
                    *multi_version_paths
                )
            )
            rows = rows.unionByName(
                max_row_by(versions, self.key, ["_version"]).drop("_version")
            )
        return rows
