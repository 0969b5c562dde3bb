"""Stream metric samples into a table of current gauge values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, unix_micros
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import alias_columns
from ledgerloom.monitoring.panels import GAUGE_METRICS
from ledgerloom.monitoring.series import (
    LOOKBACK_MINUTES,
    SERIES_KEY,
    filter_valid_samples,
)
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import METRIC_SAMPLES
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    start_upsert_stream,
)


class LatestGauges:
    """Maintains the latest sample of each gauge in `folder`. State is one row per series."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "metric STRING, instance STRING, labels STRING, last_ts TIMESTAMP, current_value DOUBLE"
        self._table = KeyedTable(spark, folder, schema, SERIES_KEY)

    def follow(
        self, source: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start upserting gauge samples from `source`. A late sample never overwrites a newer one."""
        samples = filter_valid_samples(
            METRIC_SAMPLES.stream(self._table.spark, source, trigger.limits),
            *GAUGE_METRICS,
        )
        aggregations = alias_columns(
            last_ts=F.max("ts"), current_value=max_by("sample_value", "ts")
        )
        return start_upsert_stream(
            self._table, samples.groupBy(*SERIES_KEY).agg(*aggregations), trigger
        )

    def read(self) -> DataFrame:
        """Return all gauges, flagging as `stale` those that lag the latest sample by five minutes or more."""
        gauges = self._table.read()
        lag_micros = unix_micros(gauges.agg(F.max("last_ts")).scalar()) - unix_micros(
            "last_ts"
        )
        return gauges.withColumn("stale", lag_micros >= LOOKBACK_MINUTES * 60_000_000)
