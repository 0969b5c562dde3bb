"""Time-based queries over a lake that is partitioned by height.

Block times can repeat or decrease, so a timestamp cannot be located by binary search over heights. Instead, the lake
stores each range's minimum and maximum block time and skips ranges that do not overlap the requested window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
)

from ledgerloom.functions.columns import alias_columns, coalesce_zero, record
from ledgerloom.lake.ranges import RANGE_COLUMNS, iter_range_groups
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import ROW_COUNT_COLUMNS, Lake
from ledgerloom.lake.summaries import RangeSummary
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
)
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.heights import HeightSet

_TIME_SPAN_SUMMARY = RangeSummary(
    "times",
    "least_time BIGINT, greatest_time BIGINT",
    lambda blocks_df: blocks_df.groupBy(*RANGE_COLUMNS).agg(
        *alias_columns(least_time=F.min("time"), greatest_time=F.max("time"))
    ),
)


def get_time_spans(lake: Lake) -> DataFrame:
    """Refresh and return the `least_time` and `greatest_time` of each block range, in Unix seconds."""
    return _TIME_SPAN_SUMMARY.renewed(lake, "blocks").filter(isnotnull("least_time"))


def read_time_range(
    lake: Lake, table: str, start: datetime | int, end: datetime | int
) -> DataFrame:
    """Read the rows with a block time from `start` to `end` inclusive, given as datetimes or Unix seconds."""
    start_time = math.ceil(_to_unix_seconds(start))
    end_time = math.floor(_to_unix_seconds(end))
    overlapping_df = get_time_spans(lake).filter(
        (col("least_time") <= end_time) & (col("greatest_time") >= start_time)
    )
    return lake.read_ranges(table, _heights(overlapping_df).runs).filter(
        col(TABLES[table].time).between(start_time, end_time)
    )


def count_rows_per_window(
    lake: Lake, starts_df: DataFrame, window_seconds: int
) -> DataFrame:
    """Count rows in the window `[second, second + window_seconds]` for each distinct `second` in `starts_df`.

    Returns each window's `ranges_opened`, row count per table, and the `first_height` and `last_height` of its
    blocks. Each range is read once however many windows overlap it, and no range join is needed.
    """
    windows_df = checkpoint(starts_df.select("second").distinct())
    overlaps_df = checkpoint(
        _compute_window_overlaps(get_time_spans(lake), windows_df, window_seconds)
    )
    window_count = F.sum(
        when(col("change") < 0, col("asked_before")).otherwise(-col("asked_before"))
    )
    bounds_df = overlaps_df.select(
        inline("bounds"), coalesce_zero("asked_before").alias("asked_before")
    )
    heights_to_read = _heights(
        bounds_df.groupBy(*RANGE_COLUMNS)
        .agg(window_count.alias("windows"))
        .filter("windows > 0")
    )

    def aggregate_per_second(table: str) -> DataFrame:
        height_aggs = (
            alias_columns(first_height=F.min("height"), last_height=F.max("height"))
            if table == "blocks"
            else []
        )
        by_second = lake.read_ranges(table, heights_to_read.runs).groupBy(
            col(TABLES[table].time).alias("second")
        )
        return by_second.agg(count("*").alias(ROW_COUNT_COLUMNS[table]), *height_aggs)

    agg_funcs = dict.fromkeys(ROW_COUNT_COLUMNS.values(), F.sum) | {
        "first_height": F.min,
        "last_height": F.max,
    }
    range_counts_df = overlaps_df.filter("asked > 0").select(
        "second", coalesce_zero("ranges_opened").alias("ranges_opened")
    )
    result_df = range_counts_df.join(
        _aggregate_sliding_windows(
            union_all(map(aggregate_per_second, TABLES)),
            windows_df,
            window_seconds + 1,
            agg_funcs,
        ),
        "second",
    )
    return result_df.withColumns(
        {name: coalesce_zero(name) for name in ROW_COUNT_COLUMNS.values()}
    )


def _compute_window_overlaps(
    spans_df: DataFrame, windows_df: DataFrame, window_seconds: int
) -> DataFrame:
    """Run a sweep line over the window starts and the seconds at which windows start or stop overlapping a range.

    Each row has that second's range boundary events (`bounds`), the number of ranges overlapping a window that
    starts there (`ranges_opened`), and the number of requested windows that start earlier (`asked_before`).
    """
    start_event = record(second=col("least_time") - window_seconds, change=lit(1))
    end_event = record(second=col("greatest_time") + 1, change=lit(-1))
    boundary = when(isnotnull("change"), struct(*RANGE_COLUMNS, "change"))
    events_by_second = union_all(
        [
            spans_df.select(*RANGE_COLUMNS, inline(array(start_event, end_event))),
            windows_df,
        ]
    ).groupBy("second")
    return add_running_aggregates(
        events_by_second.agg(
            *alias_columns(
                bounds=collect_list(boundary),
                net=F.sum("change"),
                asked=count_if(isnull("change")),
            )
        ),
        order=["second"],
        bucket=bucket_by_number("second"),
        ranges_opened=RunningAggregate(F.sum, "net"),
        asked_before=RunningAggregate(F.sum, "asked", inclusive=False),
    )


def _aggregate_sliding_windows(
    values_df: DataFrame,
    windows_df: DataFrame,
    window_size: int,
    agg_funcs: Mapping[str, Callable],
) -> DataFrame:
    """Apply `agg_funcs` to `values_df` over the `window_size` seconds starting at each `second` in `windows_df`.

    Time is split into periods of `window_size`, so each window is a suffix of one period plus a prefix of the next.
    Backward and forward running aggregates within each period give both parts. This works for min/max as well as sums.
    """
    second = col("second")
    period = second - pmod(second, lit(window_size))
    suffix_key = record(period=period, forwards=lit(False), step=-second)
    value_prefix_key = record(
        period=period - window_size, forwards=lit(True), step=second
    )
    window_prefix_key = record(
        period=period, forwards=lit(True), step=second + (window_size - 1)
    )
    events_df = union_all(
        [
            values_df.select(*agg_funcs, inline(array(suffix_key, value_prefix_key))),
            windows_df.select("second", inline(array(suffix_key, window_prefix_key))),
        ]
    )
    window_spec = Window.partitionBy("period", "forwards").orderBy("step")
    running_df = events_df.withColumns(
        {name: agg_func(name).over(window_spec) for name, agg_func in agg_funcs.items()}
    )
    partials_by_window = running_df.filter(isnotnull("second")).groupBy("second")
    return partials_by_window.agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )


def _heights(ranges_df: DataFrame) -> HeightSet:
    """Collect ranges into a `HeightSet`, merging adjacent ones while fetching so a long window stays one interval."""
    return HeightSet(
        interval
        for group in iter_range_groups(ranges_df)
        for interval in HeightSet(group).runs
    )


def _to_unix_seconds(instant: datetime | int) -> float:
    return instant.timestamp() if isinstance(instant, datetime) else instant
