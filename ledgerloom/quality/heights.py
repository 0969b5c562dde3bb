"""Block sequence checks: height gaps, arrival order and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from ledgerloom.functions.columns import alias_columns, collect_true_names, record
from ledgerloom.operators.grouping import union_all, union_with_label
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
    add_global_running_aggregates,
)
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.history import TABLES, History


def find_height_gaps(history: History, deliveries: DataFrame) -> DataFrame:
    """Return the height ranges missing from both the history and the feed, between their minimum and maximum.

    A single aggregation finds the boundaries of contiguous ranges: present heights whose predecessor is missing,
    and missing heights whose predecessor is present. Only these boundaries, two per gap, are sorted.
    """
    heights = union_all(
        [
            history.stored("blocks").select(
                *alias_columns(stored="block_height", in_feed=lit(False))
            ),
            deliveries.select(*alias_columns(stored="height", in_feed=lit(True))),
        ]
    )
    markers = array(
        record(height="stored", present=lit(True), after_feed=lit(False)),
        record(height=col("stored") + 1, present=lit(False), after_feed="in_feed"),
    )
    boundaries = (
        heights.select(inline(markers))
        .groupBy("height")
        .agg(
            *alias_columns(
                opens=bool_and("present"),
                closes=~bool_or("present"),
                after_feed=bool_or("after_feed"),
            )
        )
        .filter("opens OR closes")
    )
    running_stats = add_running_aggregates(
        checkpoint(boundaries),
        order=["height"],
        bucket=bucket_by_number("height"),
        gap=RunningAggregate(
            F.max, when(col("closes"), struct("height", "after_feed"))
        ),
        gap_number=RunningAggregate(F.sum, col("closes").cast("long")),
        run_start=RunningAggregate(
            F.max, when(col("opens"), col("height")), inclusive=False
        ),
    )
    return running_stats.filter("opens AND gap IS NOT NULL").selectExpr(
        "gap.height AS gap_start",
        "height - 1 AS gap_end",
        "height - gap.height AS missing_heights",
        "gap.height - run_start AS run_before",
        "gap_number",
        "if(gap.after_feed, 'feed', 'history') AS found_in",
    )


def summarize_arrival_order(deliveries: DataFrame) -> DataFrame:
    """Return each height's delivery count, arrival lag and buffering time for an in-order consumer."""
    blocks = deliveries.groupBy("height").agg(
        *alias_columns(deliveries=count("*"), received_at=F.min("received_at"))
    )
    # Break ties by height so that blocks received at the same time do not count as out of order.
    with_max_height = add_global_running_aggregates(
        blocks,
        order=["received_at", "height"],
        highest=RunningAggregate(F.max, "height"),
    )
    running_stats = add_running_aggregates(
        checkpoint(with_max_height),
        order=["height"],
        bucket=bucket_by_number("height"),
        lowest=RunningAggregate(F.min, "height"),
        present=RunningAggregate(F.sum, lit(1)),
        all_arrived=RunningAggregate(F.max, "received_at"),
    )
    is_contiguous = col("present") == col("height") - col("lowest") + 1
    releasable_at = when(is_contiguous, col("all_arrived"))
    columns = alias_columns(
        heights_behind=col("highest") - col("height"),
        out_of_order=col("highest") > col("height"),
        contiguous=is_contiguous,
        releasable_at=releasable_at,
        wait_ms=floor((unix_micros(releasable_at) - unix_micros("received_at")) / 1000),
    )
    return running_stats.select("height", "deliveries", *columns)


def find_timestamp_anomalies(history: History) -> DataFrame:
    """Count rows with inconsistent timestamps by table, height and problem.

    `steps_back`: a non-genesis block has an earlier timestamp than its predecessor.
    `differs_from_block`: a row's block time does not match its block's. `loaded_early`: a row was loaded before
    its own block time.
    """
    tables = {
        table: history.rows(table, "block_height", "block_time", "created_at")
        for table in TABLES
    }
    combined_df = union_with_label(tables, "table_name").withColumn(
        "early", expr("created_at < block_time")
    )
    timestamp_counts = combined_df.groupBy(
        "table_name", "block_height", "block_time", "early"
    ).count()
    blocks = history.rows("blocks", "block_time", "consensus_type")
    previous_times = blocks.selectExpr(
        "block_height + 1 AS block_height", "block_time AS previous_time"
    )
    block_times = blocks.withColumnRenamed("block_time", "own_time").join(
        previous_times, "block_height", "left"
    )
    checks = {
        "steps_back": expr(
            "table_name = 'blocks' AND consensus_type != 'genesis' AND own_time < previous_time"
        ),
        "differs_from_block": expr("block_time != own_time"),
        "loaded_early": col("early"),
    }
    anomalies = timestamp_counts.join(block_times, "block_height", "left").withColumn(
        "problem", explode(collect_true_names(checks))
    )
    return anomalies.groupBy("table_name", "block_height", "problem").agg(
        F.sum("count").alias("row_count")
    )
