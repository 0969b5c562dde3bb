"""Fire alerts when a condition holds on a series for a minimum duration.

Samples are first aggregated within each hour into segments: contiguous intervals in which the condition stays
true or stays false. Consecutive segments are then merged into runs. A late-arriving sample therefore only
affects the segments of its own hour, and no task processes more than one hour of a series.
"""

from __future__ import annotations

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnotnull,
    lag,
    struct,
    unix_micros,
    when,
)

from ledgerloom.functions.columns import alias_columns, map_values_by_lookup, record
from ledgerloom.functions.times import SECONDS_PER_UNIT, micros, to_epoch_period
from ledgerloom.monitoring.series import filter_valid_samples
from ledgerloom.operators.running import RunningAggregate, add_running_aggregates
from ledgerloom.plans.lineage import checkpoint


class AlertRule(NamedTuple):
    """An alert's name and its SQL condition on `sample_value`."""

    name: str
    condition: str


# Keyed by the monitored metric.
ALERT_RULES = {
    "up": AlertRule("service_down", "sample_value = 0"),
    "node_load1": AlertRule("high_load", "sample_value > 0.5"),
}
# How long a condition must hold before it fires, and the maximum gap between samples within a run.
PENDING_DURATION = timedelta(minutes=2)
MAX_SAMPLE_GAP = timedelta(minutes=5)

ALERT_KEY = ("alert_name", "instance", "labels")


def evaluate_alert_conditions(samples: DataFrame) -> DataFrame:
    """Return the samples of monitored metrics with their `alert_name`, condition result (`met`) and `hour`."""
    columns = alias_columns(
        alert_name=map_values_by_lookup(
            "metric", {metric: rule.name for metric, rule in ALERT_RULES.items()}
        ),
        instance="instance",
        labels="labels",
        ts="ts",
        met=map_values_by_lookup(
            "metric",
            {metric: expr(rule.condition) for metric, rule in ALERT_RULES.items()},
        ),
        hour=to_epoch_period("ts", SECONDS_PER_UNIT["hours"]),
    )
    return filter_valid_samples(samples, *ALERT_RULES).select(*columns)


def _continues_run(previous: Column, start_col: str) -> Column:
    """Check whether the row starting at `start_col` is in the same run as `previous`, a struct of `ts` and `met`."""
    within_max_gap = unix_micros(start_col) - unix_micros(previous["ts"]) <= micros(
        MAX_SAMPLE_GAP
    )
    return (within_max_gap & (previous["met"] == col("met"))).eqNullSafe(True)


def _pending_duration_elapsed(ts: Column, start_col: str) -> Column:
    return unix_micros(ts) - unix_micros(start_col) >= micros(PENDING_DURATION)


def stretches(evaluated_samples: DataFrame) -> DataFrame:
    """Aggregate full hours of `evaluate_alert_conditions` output into segments. `early` lists candidate firing times."""
    hour_window = Window.partitionBy(*ALERT_KEY, "hour").orderBy("ts")
    previous = col("previous")
    with_segment_start = (
        evaluated_samples.distinct()
        .withColumn("previous", lag(struct("ts", "met")).over(hour_window))
        .withColumn(
            "first_at",
            F.max(when(~_continues_run(previous, "ts"), col("ts"))).over(hour_window),
        )
    )
    is_firing_candidate = col("met") & ~_pending_duration_elapsed(
        previous["ts"], "first_at"
    ).eqNullSafe(True)
    return with_segment_start.groupBy(*ALERT_KEY, "hour", "first_at", "met").agg(
        *alias_columns(
            last_at=F.max("ts"),
            samples=count("*"),
            early=collect_list(when(is_firing_candidate, col("ts"))),
        )
    )


def fired_alerts(segments: DataFrame) -> DataFrame:
    """Return one row per run that fired, with its pending, firing, last-seen and (if ended) resolved times."""

    def accumulate_per_alert(
        df: DataFrame, descending: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        return add_running_aggregates(
            df,
            keys=ALERT_KEY,
            order=["first_at"],
            bucket=col("hour"),
            descending=descending,
            **aggregates,
        )

    with_previous = accumulate_per_alert(
        segments,
        previous=RunningAggregate(
            F.max, record(ts="last_at", met="met"), inclusive=False
        ),
    )
    run_start = when(~_continues_run(col("previous"), "first_at"), col("first_at"))
    with_runs = accumulate_per_alert(
        checkpoint(with_previous),
        run=RunningAggregate(F.max, run_start),
        previous_run=RunningAggregate(F.max, run_start, inclusive=False),
    )
    # Each segment contributes to its own run. A run's first segment also supplies the previous run's resolved time.
    is_current_run = col("pending_at") == col("run")
    is_active = is_current_run & col("met")
    firing_at = array_min(
        F.filter("early", lambda ts: _pending_duration_elapsed(ts, "run"))
    )
    run_aggregates = alias_columns(
        firing_at=F.min(when(is_active, firing_at)),
        last_at=F.max(when(is_active, col("last_at"))),
        resolved_at=F.min(when(~is_current_run, col("first_at"))),
        sample_count=F.sum(when(is_active, col("samples"))),
    )
    run_segments = with_runs.withColumn(
        "pending_at", explode(array_distinct(array("run", "previous_run")))
    )
    return (
        run_segments.groupBy(*ALERT_KEY, "pending_at")
        .agg(*run_aggregates)
        .filter(isnotnull("firing_at"))
    )
