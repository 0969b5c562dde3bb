"""Stream status updates into a table with one row per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import all_not_null, alias_columns
from ledgerloom.functions.times import millis_between
from ledgerloom.plans.broadcast import measure
from ledgerloom.relational.statuses import with_parsed_status
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import STATUS_UPDATES
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)
from ledgerloom.vocabulary import FINAL_STATUSES

_UPDATE_SCHEMA = "tx_id STRING, update_id BIGINT, status STRING, status_time TIMESTAMP"
_LIFECYCLE_SCHEMA = "tx_id STRING, status STRING, update_count BIGINT, submitted_at TIMESTAMP, confirmed_at TIMESTAMP"


class StatusLifecycles:
    """Maintains each transaction's latest status and confirmation latency in `folder`.

    The stream is stateless. Updates are bucketed by transaction, and each micro-batch recomputes only the
    affected transactions, reading only their buckets.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._updates = KeyedTable(
            spark, f"{folder}/updates", _UPDATE_SCHEMA, ("tx_id", "update_id")
        )
        self._lifecycles = KeyedTable(
            spark, f"{folder}/lifecycles", _LIFECYCLE_SCHEMA, ("tx_id",)
        )

    def follow(
        self, source: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start ingesting valid status updates from `source`."""
        valid_updates = with_parsed_status(
            STATUS_UPDATES.stream(self._spark, source, trigger.limits)
        ).filter(all_not_null("status"))
        writer = valid_updates.select(
            *self._updates.key, "status", "status_time"
        ).writeStream.foreachBatch(self._update)
        return start(self._spark, writer, checkpoint_path(self._folder), trigger)

    def read(self) -> DataFrame:
        """Return one row per transaction that has at least one valid update."""
        return self._lifecycles.read().withColumn(
            "latency_ms", millis_between("submitted_at", "confirmed_at")
        )

    def _update(self, batch_df: DataFrame, _batch_id: int) -> None:
        distinct_updates = measure(batch_df.distinct(), "tx_id")
        self._updates.upsert(distinct_updates.rows)
        aggregations = alias_columns(
            status=max_by("status", struct("status_time", "update_id")),
            update_count=count("*"),
            submitted_at=F.min(when(col("status") == "submitted", col("status_time"))),
            confirmed_at=F.min(
                when(col("status").isin(*FINAL_STATUSES), col("status_time"))
            ),
        )
        self._lifecycles.upsert(
            self._updates.matching(distinct_updates, ["tx_id"])
            .groupBy("tx_id")
            .agg(*aggregations)
        )
