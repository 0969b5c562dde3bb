"""Exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
)
from ledgerloom.plans.lineage import checkpoint


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Compute nearest-rank percentiles per non-null key: the integer at rank ceil(p * n / 100) of n sorted values.

    Spark's built-in exact percentile holds all of a group's values in one task. This builds a histogram instead
    and computes its cumulative counts in buckets.
    """
    histogram = checkpoint(df.groupBy(*keys, value_col).count())
    group_sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("size"))
    ranked = add_running_aggregates(
        histogram,
        keys=keys,
        order=[value_col],
        bucket=bucket_by_number(value_col),
        rank=RunningAggregate(F.sum, "count"),
    )
    rank_conditions = {
        name: col("rank") * 100 >= col("size") * percent
        for name, percent in percentiles.items()
    }
    percentile_cols = [
        F.min(when(condition, col(value_col))).alias(name)
        for name, condition in rank_conditions.items()
    ]
    return lookup_join(ranked, group_sizes, keys).groupBy(*keys).agg(*percentile_cols)
