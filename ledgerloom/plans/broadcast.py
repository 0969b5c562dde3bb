"""Broadcast hints based on measured DataFrame size. No other module in the library requests a broadcast."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, lit, octet_length

from ledgerloom.functions.columns import coalesce_zero
from ledgerloom.plans.lineage import checkpoint_with_metrics

# Session config key and default for the maximum broadcast size, in bytes.
BROADCAST_LIMIT_KEY = "spark.ledgerloom.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_FIELD_BYTES = 8


class SizedDataFrame(NamedTuple):
    """A materialized DataFrame with a known row count and size."""

    rows: DataFrame
    row_count: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame fits within the broadcast limit."""
        return self.size_bytes <= get_broadcast_limit(self.rows.sparkSession)

    def join_side(self) -> DataFrame:
        """Return the DataFrame with a broadcast hint if it is small, or a sort-merge join hint otherwise."""
        return broadcast(self.rows) if self.is_small else self.rows.hint("merge")

    def narrowed(self, subset_df: DataFrame) -> SizedDataFrame:
        """Wrap a subset of the rows or columns, keeping the current size metrics as upper bounds."""
        return self._replace(rows=subset_df)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the library's maximum broadcast size for this session, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)))


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's broadcast size in bytes. Nested columns are not supported."""
    nested_columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    ]
    if nested_columns:
        raise ValueError(f"cannot measure the nested columns {nested_columns}")
    lengths = [
        coalesce_zero(octet_length(name))
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    ]
    return sum(lengths, lit(_FIELD_BYTES * (1 + len(df.columns))).cast("long"))


def size_metrics(df: DataFrame) -> dict[str, Column]:
    """Return the aggregate expressions for a `SizedDataFrame`'s row count and size."""
    return {
        "row_count": count("*"),
        "size_bytes": coalesce_zero(F.sum(estimate_row_bytes(df))),
    }


def measure(df: DataFrame, *columns: str) -> SizedDataFrame:
    """Checkpoint a DataFrame and measure its size in one pass. Specify `columns` if a join will need only those."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, **size_metrics(df.select(*columns) if columns else df)
    )
    return SizedDataFrame(checkpointed_df, **metrics)
