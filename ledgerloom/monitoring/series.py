"""Evaluate metric series at each UTC minute boundary. A series is identified by metric, instance and labels."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    isnan,
    isnotnull,
    lag,
    least,
    lit,
    max_by,
    pmod,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from ledgerloom.functions.columns import alias_columns

SERIES_KEY = ("metric", "instance", "labels")

# How long a sample is forward-filled when its series has no newer sample.
LOOKBACK_MINUTES = 5

_MINUTE_MICROS = 60_000_000
# Series are partitioned into spans of 2^6 minutes to distribute long series across tasks.
_SPAN_BITS = 6


def filter_valid_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return samples of the given metrics, excluding null and NaN values. Duplicates are kept."""
    return samples.filter(
        col("metric").isin(*metrics)
        & isnotnull("sample_value")
        & ~isnan("sample_value")
    )


def label(name: str) -> Column:
    """Extract a label's value, or null if it is missing. Label-like text inside a quoted value is ignored."""
    pattern = rf'\A(?:[^"]*+"[^"]*+",)*?{re.escape(name)}="([^"]*+)"'
    return get(regexp_extract_all("labels", lit(pattern)), 0)


def _ceil_epoch_minute() -> Column:
    """Convert the sample timestamp to minutes since the epoch, rounding up."""
    micros = unix_micros("ts")
    return ((micros + pmod(-micros, lit(_MINUTE_MICROS))) / _MINUTE_MICROS).cast("long")


def _eval_time() -> Column:
    return timestamp_seconds(col("minute") * 60).alias("eval_time")


def latest_values(
    samples: DataFrame, lookback_minutes: int = LOOKBACK_MINUTES
) -> DataFrame:
    """Return each series' latest `value` at every `eval_time` that has a sample in its lookback window."""
    latest_per_minute = samples.groupBy(
        *SERIES_KEY, _ceil_epoch_minute().alias("taken")
    ).agg(max_by("sample_value", "ts").alias("value"))
    forward_filled = latest_per_minute.withColumn(
        "minute", explode(sequence("taken", col("taken") + (lookback_minutes - 1)))
    )
    return forward_filled.groupBy(*SERIES_KEY, _eval_time()).agg(
        max_by("value", "taken").alias("value")
    )


def counter_increases(samples: DataFrame, window_minutes: Column | int) -> DataFrame:
    """Compute each counter's `increase` and per-second `rate` over a sliding window ending at each `eval_time`.

    A window needs at least two samples. A decrease is a counter reset, so the new value is the increase. The
    rate is computed between the first and last samples and is not extrapolated to the window boundaries.

    A sample is replicated to every span in which one of its windows ends: its own and, near a boundary, the next.
    Within a span, the delta between two consecutive samples is added to every window that contains both.
    """
    first_minute = _ceil_epoch_minute()
    with_eval_range = samples.distinct().withColumns(
        {"first": first_minute, "last": first_minute + (window_minutes - 1)}
    )
    spans = sequence(shiftright("first", _SPAN_BITS), shiftright("last", _SPAN_BITS))
    previous_sample = lag(struct("ts", "sample_value", "last")).over(
        Window.partitionBy(*SERIES_KEY, "span").orderBy("ts")
    )
    sample_pairs = (
        with_eval_range.withColumn("span", explode(spans))
        .withColumn("before", previous_sample)
        .filter(isnotnull("before"))
    )

    value = col("sample_value")
    previous_value = col("before.sample_value")
    start_minute = greatest("first", shiftleft("span", _SPAN_BITS))
    end_minute = least("before.last", shiftleft(col("span") + 1, _SPAN_BITS) - 1)
    increase = F.sum(
        when(value < previous_value, value).otherwise(value - previous_value)
    )
    elapsed_seconds = (
        unix_micros(F.max("ts")) - unix_micros(F.min("before.ts"))
    ) / 1_000_000
    return (
        sample_pairs.filter(start_minute <= end_minute)
        .withColumn("minute", explode(sequence(start_minute, end_minute)))
        .groupBy(*SERIES_KEY, "span", _eval_time())
        .agg(*alias_columns(increase=increase, rate=increase / elapsed_seconds))
        .drop("span")
    )
