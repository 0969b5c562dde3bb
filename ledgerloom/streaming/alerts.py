"""Maintain an alerts table from a stream of metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.columns import alias_columns
from ledgerloom.functions.times import (
    SECONDS_PER_UNIT,
    to_epoch_day,
    subtract_duration,
    to_epoch_period,
)
from ledgerloom.monitoring.alerts import (
    PENDING_DURATION,
    MAX_SAMPLE_GAP,
    ALERT_KEY,
    evaluate_alert_conditions,
    fired_alerts,
    stretches,
)
from ledgerloom.operators.grouping import min_row_by, union_all, union_with_label
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import METRIC_SAMPLES
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)

_ALERTS_SCHEMA = """
    alert_name STRING, instance STRING, labels STRING, pending_at TIMESTAMP, firing_at TIMESTAMP,
    last_at TIMESTAMP, resolved_at TIMESTAMP, sample_count BIGINT, withdrawn BOOLEAN, end_day BIGINT"""
_SAMPLES_SCHEMA = "alert_name STRING, instance STRING, labels STRING, ts TIMESTAMP, met BOOLEAN, hour BIGINT"
_HOURS_SCHEMA = """
    alert_name STRING, instance STRING, labels STRING, hour BIGINT, stretches ARRAY<STRUCT<
        first_at TIMESTAMP, met BOOLEAN, last_at TIMESTAMP, samples BIGINT, early ARRAY<TIMESTAMP>>>"""

# Sentinel `end_day` for unresolved alerts.
_OPEN_ENDED = 2**31


class AlertStore:
    """Fired alerts, stored in `output_dir`.

    A late sample can extend, split or retract an alert of any age, so no watermark would be safe. Samples and
    hourly summaries are kept in tables instead of streaming state. Each micro-batch re-aggregates the affected
    hours and re-evaluates each of its series only from the earliest time the result could change. Samples and
    summaries are bucketed by day, and alerts by end day, so older days are not scanned.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._folder = output_dir
        day_bucket = floor(col("hour") / 24)
        hourly_key = ("hour", *ALERT_KEY)
        self._samples = KeyedTable(
            spark,
            f"{output_dir}/samples",
            _SAMPLES_SCHEMA,
            (*hourly_key, "ts"),
            day_bucket,
        )
        self._hours = KeyedTable(
            spark, f"{output_dir}/hours", _HOURS_SCHEMA, hourly_key, day_bucket
        )
        self._alerts = KeyedTable(
            spark,
            f"{output_dir}/alerts",
            _ALERTS_SCHEMA,
            (*ALERT_KEY, "pending_at", "end_day"),
            col("end_day"),
        )

    def follow(
        self, source_path: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a streaming query that ingests metric samples from `source_path`."""
        evaluated_df = evaluate_alert_conditions(
            METRIC_SAMPLES.stream(self._spark, source_path, trigger.limits)
        )
        return start(
            self._spark,
            evaluated_df.writeStream.foreachBatch(self._update),
            checkpoint_path(self._folder),
            trigger,
        )

    def read(self) -> DataFrame:
        """Return one row per run of samples that fired an alert."""
        return self._not_ended_before(-_OPEN_ENDED)

    def _not_ended_before(self, day: int) -> DataFrame:
        return (
            self._alerts.read(range(day, _OPEN_ENDED + 1))
            .filter("NOT withdrawn")
            .drop("withdrawn", "end_day")
        )

    def _update(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Process a micro-batch idempotently: samples are upserted by key, and everything else derives from them."""
        samples_df = checkpoint(batch_df.distinct())
        if days := self._samples.upsert(samples_df):
            self._condense(samples_df, days)
            self._evaluate(self._horizons(samples_df, min(days)))

    def _condense(self, samples_df: DataFrame, days: set[int]) -> None:
        """Recompute and upsert the run summaries for hours with new samples."""
        key = self._hours.key
        runs_df = stretches(
            lookup_join(
                self._samples.read(days),
                samples_df.select(key).distinct(),
                key,
                "left_semi",
            )
        )
        run_struct = struct(*runs_df.drop(*key).columns)
        self._hours.upsert(
            runs_df.groupBy(*key).agg(collect_list(run_struct).alias("stretches"))
        )

    def _horizons(self, samples_df: DataFrame, first_day: int) -> SizedDataFrame:
        """Return each series' cutoff, `since`: the earliest possible start of a run affected by the new samples.

        Such a run is either an alert that was not resolved before those samples, or a run too short to fire.
        """
        earliest_df = samples_df.groupBy(*ALERT_KEY).agg(F.min("ts").alias("earliest"))
        recent_alerts_df = lookup_join(
            self._not_ended_before(first_day), earliest_df, ALERT_KEY
        )
        unresolved_df = recent_alerts_df.filter(
            "resolved_at IS NULL OR resolved_at >= earliest"
        )
        lookback_df = earliest_df.withColumn(
            "pending_at",
            subtract_duration("earliest", PENDING_DURATION + MAX_SAMPLE_GAP),
        )
        return measure(
            union_all([unresolved_df, lookback_df])
            .groupBy(*ALERT_KEY)
            .agg(F.min("pending_at").alias("since"))
        )

    def _evaluate(self, cutoffs: SizedDataFrame) -> None:
        """Upsert new or changed alerts from each series' cutoff onward, and retract those that no longer fire."""
        # Look back an extra MAX_SAMPLE_GAP to tell whether a run starts at the cutoff or continues an earlier one.
        first_hour = to_epoch_period(
            subtract_duration("since", MAX_SAMPLE_GAP), SECONDS_PER_UNIT["hours"]
        )
        first_day = cutoffs.rows.agg(F.min(first_hour)).first()[0] // 24
        recent_hours_df = self._hours.read(range(first_day, _OPEN_ENDED))
        summaries_df = lookup_join(recent_hours_df, cutoffs, ALERT_KEY).filter(
            col("hour") >= first_hour
        )
        fired_df = fired_alerts(
            summaries_df.select(*self._hours.key, inline("stretches"))
        )

        combined_df = union_with_label(
            {"fired": fired_df, "stored": self._not_ended_before(first_day)}, "side"
        )
        grouped_alerts = (
            lookup_join(combined_df, cutoffs, ALERT_KEY)
            .filter("pending_at >= since")
            .groupBy(*fired_df.columns)
        )
        diff_df = grouped_alerts.agg(
            *alias_columns(withdrawn=F.min("side") == "stored", sides=count("*"))
        ).filter("sides = 1")
        updates_df = diff_df.withColumn(
            "end_day", coalesce(to_epoch_day("resolved_at"), lit(_OPEN_ENDED))
        )
        self._alerts.upsert(
            min_row_by(updates_df, self._alerts.key, ["withdrawn"]),
            live=~col("withdrawn"),
        )
