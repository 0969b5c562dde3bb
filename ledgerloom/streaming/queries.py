"""Queries that run the streaming jobs over all available input in a data directory.

Each query writes to the shared scratch directory and returns its output table once the stream terminates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ingest.landing import RecordStore
from ledgerloom.ingest.queries import format_validation_results
from ledgerloom.plans.lineage import scratch_folder
from ledgerloom.sources.history import TABLES
from ledgerloom.sources.tables import (
    BLOCK_FEED,
    JSON_RECORDS,
    METRIC_SAMPLES,
    STATUS_UPDATES,
)
from ledgerloom.streaming.activity import ContractWindows, QuickSpends
from ledgerloom.streaming.alerts import AlertStore
from ledgerloom.streaming.gauges import LatestGauges
from ledgerloom.streaming.json_records import start_records_stream
from ledgerloom.streaming.messages import BridgeMessages
from ledgerloom.streaming.statuses import StatusLifecycles


def json_output_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest JSON output records as a stream and return each record's validation result and fields."""
    store = RecordStore(spark, scratch_folder(spark, "json-output"), "output")
    start_records_stream(JSON_RECORDS.path(data_dir), store).awaitTermination()
    return format_validation_results(store)


def stream_current_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of each gauge."""
    gauges = LatestGauges(spark, scratch_folder(spark, "gauges"))
    gauges.follow(METRIC_SAMPLES.path(data_dir)).awaitTermination()
    return gauges.read()


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service-down and high-load alerts that have fired."""
    alerts = AlertStore(spark, scratch_folder(spark, "alerts"))
    alerts.follow(METRIC_SAMPLES.path(data_dir)).awaitTermination()
    return alerts.read()


def stream_status_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's latest status and confirmation latency."""
    lifecycles = StatusLifecycles(spark, scratch_folder(spark, "lifecycles"))
    lifecycles.follow(STATUS_UPDATES.path(data_dir)).awaitTermination()
    return lifecycles.read()


def stream_message_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match bridge message imports to their consumptions across the history and the feed."""
    messages = BridgeMessages(spark, scratch_folder(spark, "messages"))
    messages.follow(
        TABLES["messages"].path(data_dir), BLOCK_FEED.path(data_dir)
    ).awaitTermination()
    return messages.read()


def stream_contract_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each contract's logs and failures over a one-hour sliding window."""
    windows = ContractWindows(spark, scratch_folder(spark, "windows"))
    windows.follow(TABLES["receipts"].path(data_dir)).awaitTermination()
    return windows.read()


def stream_quick_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coins spent within an hour of their creation."""
    spends = QuickSpends(spark, scratch_folder(spark, "quick-spends"))
    spends.follow(
        TABLES["outputs"].path(data_dir), TABLES["inputs"].path(data_dir)
    ).awaitTermination()
    return spends.read()
