"""Batch rank lookups against a large ordered dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.running import RunningAggregate, add_global_running_aggregates


def rank_among(
    df: DataFrame, probes: DataFrame, order: Sequence[str], ties: Sequence[str]
) -> DataFrame:
    """Union `df` with `probes`, flagged by `is_probe`, and add `rank`, the running count of non-probe rows.

    For a data row this is its 1-based row number; for a probe, the number of data rows at or before it in `order`.
    This avoids an inequality join, which would pair every probe with all rows on one side of it.
    `ties` lists tie-breaker columns, which also spread large groups of equal probes or rows across tasks.
    """
    combined = union_all(
        [
            df.withColumn("is_probe", lit(False)),
            probes.withColumn("is_probe", lit(True)),
        ]
    )
    running_count = RunningAggregate(F.sum, (~col("is_probe")).cast("long"))
    return add_global_running_aggregates(
        combined, order=[*order, "is_probe", *ties], rank=running_count
    )
