"""Dashboard panel aggregations, with one row per minute and plotted series."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, try_divide, when

from ledgerloom.functions.columns import (
    all_not_null,
    alias_columns,
    or_empty_text,
    map_values_by_lookup,
)
from ledgerloom.monitoring.series import (
    counter_increases,
    label,
    latest_values,
    filter_valid_samples,
)

# Metric names as reported by the services.
DURATION_BUCKET_METRIC = "consumer_metrics_duration_milliseconds_bucket"
PUBLISHED_METRIC = "publisher_metrics_messages_throughput"
ERROR_METRIC = "publisher_metrics_error_rates"
USER_SUBSCRIPTIONS_METRIC = "ws_user_active_subscriptions"
GAUGE_METRICS = (
    "ws_streamer_metrics_total_subscriptions",
    USER_SUBSCRIPTIONS_METRIC,
    "up",
    "node_load1",
)


class RateWindows(NamedTuple):
    """Rate window lengths, in minutes, for an average panel's `_sum` and `_count` metrics."""

    sum: int
    count: int


# The dashboards' average panels. Three of them use a shorter window for the count than for the sum.
AVERAGE_PANELS = {
    "consumer_metrics_duration_milliseconds": RateWindows(sum=5, count=1),
    "consumer_metrics_packets": RateWindows(sum=5, count=1),
    "publisher_metrics_message_size_bytes": RateWindows(sum=5, count=1),
    "ws_connection_duration_seconds": RateWindows(sum=5, count=5),
}


def panel_averages(
    samples: DataFrame, panels: Mapping[str, RateWindows] = AVERAGE_PANELS
) -> DataFrame:
    """Compute the sum rate, the count rate and their ratio for each panel and series."""
    window_minutes = {
        f"{panel}_{suffix}": minutes
        for panel, windows in panels.items()
        for suffix, minutes in windows._asdict().items()
    }
    rates = counter_increases(
        filter_valid_samples(samples, *window_minutes),
        map_values_by_lookup("metric", window_minutes),
    )
    panel = map_values_by_lookup(
        "metric", {metric: metric.rpartition("_")[0] for metric in window_minutes}
    )
    rate_cols = [
        F.max(when(col("metric").endswith(f"_{suffix}"), col("rate"))).alias(
            f"{suffix}_rate"
        )
        for suffix in RateWindows._fields
    ]
    pivoted = rates.groupBy(
        panel.alias("panel"), "instance", "labels", "eval_time"
    ).agg(*rate_cols)
    return pivoted.filter(all_not_null("sum_rate", "count_rate")).withColumn(
        "average", try_divide("sum_rate", "count_rate")
    )


def max_durations(samples: DataFrame, window_minutes: int = 1) -> DataFrame:
    """Return the upper bound of the highest histogram bucket with an observation on any instance, per action.

    Observations above the largest finite bound are capped at that bound.
    """
    histogram_keys = ("action_type", "eval_time", "instance")
    buckets = counter_increases(
        filter_valid_samples(samples, DURATION_BUCKET_METRIC), window_minutes
    )
    buckets = buckets.withColumns({name: label(name) for name in ("action_type", "le")})
    observation_count = F.max(when(col("le") == "+Inf", col("increase"))).over(
        Window.partitionBy(*histogram_keys)
    )
    upper_bound = col("le").try_cast("double")
    covering_bound = when(col("increase") >= col("observed"), upper_bound)
    return (
        buckets.filter(all_not_null("action_type"))
        .withColumn("observed", observation_count)
        .filter((col("observed") > 0) & (F.abs(upper_bound) < float("inf")))
        .groupBy(*histogram_keys)
        .agg(coalesce(F.min(covering_bound), F.max(upper_bound)).alias("longest"))
        .groupBy("action_type", "eval_time")
        .agg(
            *alias_columns(
                max_duration_ms=F.max("longest"), instance_count=F.count("*")
            )
        )
    )


def min_bucket_counts(samples: DataFrame) -> DataFrame:
    """Return the minimum positive duration bucket count per action, excluding the bucket with upper bound 0."""
    buckets = filter_valid_samples(samples, DURATION_BUCKET_METRIC)
    return (
        latest_values(buckets)
        .filter((col("value") > 0) & ~label("le").eqNullSafe("0"))
        .groupBy(or_empty_text(label("action_type")).alias("action_type"), "eval_time")
        .agg(*alias_columns(min_value=F.min("value"), series_count=F.count("*")))
    )


def message_totals(samples: DataFrame) -> DataFrame:
    """Sum the published and failed message counters across publishers. Totals drop when a publisher restarts."""
    values = latest_values(
        filter_valid_samples(samples, PUBLISHED_METRIC, ERROR_METRIC)
    )
    return values.groupBy("metric", "eval_time").agg(
        *alias_columns(total=F.sum("value"), series_count=F.count("*"))
    )


def error_rates(samples: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute publishing errors per second by subject, across all publishers and error types."""
    return (
        counter_increases(filter_valid_samples(samples, ERROR_METRIC), window_minutes)
        .groupBy(or_empty_text(label("subject")).alias("subject"), "eval_time")
        .agg(*alias_columns(errors_per_second=F.sum("rate"), series_count=F.count("*")))
    )


def user_subscriptions(samples: DataFrame) -> DataFrame:
    """Average each user's active subscription count across the servers that report it."""
    return (
        latest_values(filter_valid_samples(samples, USER_SUBSCRIPTIONS_METRIC))
        .groupBy(or_empty_text(label("user_name")).alias("user_name"), "eval_time")
        .agg(
            *alias_columns(
                average_subscriptions=avg("value"), series_count=F.count("*")
            )
        )
    )
