"""Deduplicate an at-least-once stream so each row is written exactly once, keeping only recent keys in state.

Spark deduplicates recent rows and evicts a key once the watermark passes its event time. However, it also drops
every row that arrives behind the watermark, duplicate or not. The unfiltered stream is therefore passed to the
sink as well, where its late rows are deduplicated against the target table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.functions.times import to_epoch_day, micros
from ledgerloom.operators.grouping import union_with_label
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import cached
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.tables import Table, empty_dataframe
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)

DEFAULT_WATERMARK_DELAY = timedelta(hours=2)


class StreamDeduplicator:
    """Writes rows of `schema` to the table in `folder`, deduplicated by `key`. Only one stream may write at a time.

    A row is late if its `time` is null or at least `horizon` behind the maximum event time seen so far. A late row
    only costs a key lookup in its day partition, so `horizon` trades state size against those lookups. The output
    is unaffected by the horizon, arrival order, restarts or a lost checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        horizon: timedelta = DEFAULT_WATERMARK_DELAY,
        time: str = "block_time",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._table = Table(folder, schema, tuple(key))
        # Spark tracks watermarks with millisecond precision.
        self._horizon_millis = micros(horizon) // 1000
        self._time = time
        self._micros = coalesce_zero(unix_micros(time))
        self._day = coalesce_zero(to_epoch_day(time))
        self._files = FileSystemClient(spark)

    def read(self) -> DataFrame:
        """Return all rows in the table."""
        return self._stored(self._days())

    def follow(
        self, source: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start appending rows from `source` that are not already in the table."""
        # A previous run may have written rows not recorded in its checkpoint, so treat all stored event times as late.
        watermark_micros = max(
            0,
            self._stored(self._days()[-1:])
            .agg(coalesce_zero(F.max(self._micros)))
            .first()[0],
        )

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            nonlocal watermark_micros
            is_late = self._micros <= watermark_micros
            matches_route = col("_route") == when(is_late, "unfiltered").otherwise(
                "first"
            )
            with cached(batch_df.filter(matches_route).drop("_route")) as df:
                max_event_micros, late_days = df.agg(
                    coalesce_zero(F.max(self._micros)),
                    collect_set(when(is_late, self._day)),
                ).first()
                new_df = df.filter(~is_late)
                if late_days:
                    new_df = new_df.unionByName(
                        self._not_stored(df.filter(is_late), late_days)
                    )
                if late_days or max_event_micros:
                    self._append(new_df)
            watermark_micros = max(
                watermark_micros, max_event_micros - 1000 * self._horizon_millis
            )

        stream_df = self._table.stream(self.spark, source, trigger.limits)
        # Rows that are already late at startup can bypass the shuffle and the state store.
        on_time_df = stream_df.filter(
            col(self._time) > timestamp_micros(lit(watermark_micros))
        )
        watermarked_df = on_time_df.withWatermark(
            self._time, f"{self._horizon_millis} milliseconds"
        )
        deduplicated_df = watermarked_df.dropDuplicates([*self._table.key, self._time])
        combined_df = union_with_label(
            {"first": deduplicated_df, "unfiltered": stream_df}, "_route"
        )
        return start(
            self.spark,
            combined_df.writeStream.foreachBatch(write_batch),
            checkpoint_path(self.folder),
            trigger,
        )

    def _not_stored(self, late_df: DataFrame, days: Iterable[int]) -> DataFrame:
        """Return distinct late rows missing from their day partitions, shuffling only stored keys with a matching hash."""
        key_columns = self._table.key
        key_hash = xxhash64(*key_columns).alias("_hash")
        stored_keys = self._stored(set(days) & set(self._days())).select(
            *key_columns, key_hash
        )
        candidate_keys = lookup_join(
            stored_keys,
            measure(late_df.select(key_hash).distinct()),
            ["_hash"],
            "left_semi",
        )
        return late_df.join(
            candidate_keys,
            [late_df[name].eqNullSafe(candidate_keys[name]) for name in key_columns],
            "left_anti",
        ).distinct()

    def _append(self, df: DataFrame) -> None:
        """Commit each day's new files with a single rename. A plain append could commit files left by a failed job."""
        partitioned_df = (
            df.withColumn("_day", self._day)
            .hint("rebalance", "_day")
            .sortWithinPartitions("_day", self._time)
        )
        with self._files.temporary_folder(self.folder, "_draft") as staging_dir:
            partitioned_df.write.parquet(f"{staging_dir}/rows", partitionBy="_day")
            for name in self._files.names(f"{staging_dir}/rows", "_day=*"):
                self._files.move_folder(
                    f"{staging_dir}/rows/{name}",
                    f"{self.folder}/{name[1:]}/{uuid.uuid4().hex}",
                )

    def _days(self) -> list[int]:
        partition_names = self._files.names(self.folder, "day=*")
        return sorted(int(name.removeprefix("day=")) for name in partition_names)

    def _stored(self, days: Iterable[int]) -> DataFrame:
        if not (partition_dirs := [f"{self.folder}/day={day}" for day in days]):
            return empty_dataframe(self.spark, self._table.schema)
        return self.spark.read.schema(self._table.schema).parquet(
            *partition_dirs, recursiveFileLookup=True
        )
