"""Dashboard panel queries that read metric samples from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.monitoring import panels
from ledgerloom.sources.tables import METRIC_SAMPLES


def metric_average_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average processing time, packet count, message size and connection duration for each minute."""
    return panels.panel_averages(METRIC_SAMPLES.read(spark, data_dir))


def metric_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum processing time per action and minute."""
    return panels.max_durations(METRIC_SAMPLES.read(spark, data_dir))


def metric_min_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum positive duration bucket count per action and minute."""
    return panels.min_bucket_counts(METRIC_SAMPLES.read(spark, data_dir))


def metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published and failed message totals at each minute."""
    return panels.message_totals(METRIC_SAMPLES.read(spark, data_dir))


def metric_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return publishing errors per second by subject and minute."""
    return panels.error_rates(METRIC_SAMPLES.read(spark, data_dir))


def metric_user_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of active subscriptions per user and minute."""
    return panels.user_subscriptions(METRIC_SAMPLES.read(spark, data_dir))
