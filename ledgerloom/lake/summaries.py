"""Per-range aggregates, cached in the lake to avoid rescanning unchanged ranges."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, shiftright, substring_index, xxhash64

from ledgerloom.lake.ranges import RANGE_COLUMNS, iter_range_groups
from ledgerloom.lake.store import Lake
from ledgerloom.operators.grouping import union_all
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import empty_dataframe

# Summaries are partitioned by `range_start` into segments of 2^24 heights.
_SEGMENT_BITS = 24


class RangeSummary(NamedTuple):
    """An aggregate cached under `name`. `summarise` returns one row per range: the range columns, then `columns`.

    Each summary is stored with a fingerprint of its source files' names, sizes and modification times. Rewriting a
    range therefore invalidates its summary atomically, so a failure cannot leave a stale summary in use.
    """

    name: str
    columns: str
    summarise: Callable[[DataFrame], DataFrame]

    def folder(self, lake: Lake, table: str) -> str:
        """Return the folder that stores a table's summaries."""
        return f"{lake.folder}/_summaries/{self.name}/{table}"

    def renewed(self, lake: Lake, table: str, *, reread: bool = False) -> DataFrame:
        """Refresh and return the summary of every range in the table. Aggregates are null for an empty range.

        Only new or rewritten ranges are scanned, unless `reread` forces a full refresh.
        """
        schema = f"range_start BIGINT, range_end BIGINT, edition BIGINT, {self.columns}"
        segment = shiftright("range_start", _SEGMENT_BITS)
        summary_table = KeyedTable(
            lake.spark, self.folder(lake, table), schema, RANGE_COLUMNS, segment
        )
        fingerprint = bit_xor(
            xxhash64(substring_index("path", "/", -1), "length", "modificationTime")
        )
        fingerprints_df = checkpoint(
            lake.files(table).groupBy(*RANGE_COLUMNS).agg(fingerprint.alias("edition"))
        )

        cached_df = (
            empty_dataframe(lake.spark, schema) if reread else summary_table.read()
        )
        stale_df = fingerprints_df.join(cached_df, fingerprints_df.columns, "left_anti")
        valid_dfs = [
            cached_df.join(fingerprints_df, fingerprints_df.columns, "left_semi")
        ]
        for ranges in iter_range_groups(stale_df):
            batch_df = stale_df.filter(
                col("range_start").between(ranges[0].first, ranges[-1].first)
            )
            summaries_df = self.summarise(lake.read_ranges(table, ranges))
            # Another reader may be refreshing concurrently, so build the result without reading the upsert back.
            valid_dfs.append(
                checkpoint(batch_df.join(summaries_df, list(RANGE_COLUMNS), "left"))
            )
            summary_table.upsert(valid_dfs[-1])
        return union_all(valid_dfs).drop("edition")
