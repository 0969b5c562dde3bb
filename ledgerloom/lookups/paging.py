"""Keyset pagination for a batch of requests, without joining requests to rows by key.

Hot keys are also requested most often, so that join would cause a many-to-many row explosion, and sorting all rows of
a hot key to return a hundred would waste most of the work. Instead, rows are first counted per key and height bucket.
Only the buckets that a page needs are reread and ranked, each request looks up the rank at its cursor,
and pages are fetched by rank. Precomputed counts, when available, replace the first scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
)

from ledgerloom.functions.columns import alias_columns, coalesce_zero
from ledgerloom.functions.cursors import cursor
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.ranking import rank_among
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.bucketed import key_pushdown_filter
from ledgerloom.sources.heights import HeightSet

# A row's position in the chain. `minor` is null for two-part positions.
POSITION_COLUMNS = ("height", "major", "minor")

# A bucket spans 2^10 heights, so a key has at most 2^22 buckets.
BUCKET_BITS = 10

# The scan filter covers the first to last required bucket in each group of 2^6, so it has at most 2^16 ranges.
_GROUP_BITS = 6

_BUCKET_KEY = ("key_id", "bucket")


def bucket_counts(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the distinct row count (`rows`) and maximum height (`highest`) for each key and non-empty `bucket`."""
    buckets = entries.distinct().groupBy(
        *key, shiftright("height", BUCKET_BITS).alias("bucket")
    )
    return buckets.agg(*alias_columns(rows=count("*"), highest=F.max("height")))


class Paginator:
    """Paginates the `entries` that match each request on the `key` columns.

    A request has a `request_id`, an `entity`, a `page_size` and a `start` array holding its exclusive start position.
    An entry has the `POSITION_COLUMNS` and a `row_id` tiebreaker. Duplicate entries and extra columns are allowed.
    `counts` optionally supplies the entries' precomputed `bucket_counts`, ideally sorted by the last key column.
    """

    def __init__(
        self,
        requests: DataFrame,
        entries: DataFrame,
        key: Sequence[str],
        counts: DataFrame | None = None,
    ) -> None:
        request_keys = measure(
            requests.select(*key)
            .distinct()
            .withColumn("key_id", monotonically_increasing_id())
        )
        start_columns = [
            get("start", index).alias(name)
            for index, name in enumerate(POSITION_COLUMNS)
        ]
        probes = lookup_join(requests, request_keys, key).select(
            "request_id", "entity", "page_size", "key_id", *start_columns
        )
        bucket = shiftright("height", BUCKET_BITS)
        self._probes = probes.withColumn("bucket", bucket)
        self._entries = (
            lookup_join(entries, request_keys, key)
            .drop(*key)
            .withColumn("bucket", bucket)
        )
        self._counts = None
        if counts is not None:
            key_filter = key_pushdown_filter(request_keys, key[-1])
            self._counts = lookup_join(
                counts if key_filter is None else counts.filter(key_filter),
                request_keys,
                key,
            ).drop(*key)

    def pages(self) -> DataFrame:
        """Return each request's next page: one row per 1-based `page_position`, with the entry's `cursor` and columns."""
        # Each distinct row sets at most one bit, so the bit count is a lower bound that needs no deduplication shuffle.
        row_bitmap = bit_or(
            call_function(
                "shiftleft", lit(1).cast("long"), F.hash(*POSITION_COLUMNS, "row_id")
            )
        )
        lower_bound_counts = self._entries.groupBy(*_BUCKET_KEY).agg(
            bit_count(row_bitmap).alias("rows")
        )
        buckets = lower_bound_counts if self._counts is None else self._counts
        entries, start_ranks = self._ranked(self._reached(buckets, F.max("page_size")))
        page_ranks = (
            start_ranks.filter("page_size >= 1")
            .withColumn("page_position", explode(sequence(lit(1), "page_size")))
            .withColumn("rank", col("rank") + col("page_position"))
        )
        return lookup_join(page_ranks, entries, ["rank", "key_id"]).withColumn(
            "cursor", cursor(*POSITION_COLUMNS)
        )

    def remainders(self) -> DataFrame:
        """Return the `remaining` count and the first and last height for each request with entries after its start."""
        buckets = checkpoint(
            bucket_counts(self._entries, ["key_id"])
            if self._counts is None
            else self._counts
        )
        entries, start_ranks = self._ranked(self._reached(buckets, lit(1)))

        descending_window = Window.partitionBy("key_id").orderBy(desc("bucket"))
        cumulative_columns = alias_columns(
            rows_onwards=F.sum("rows").over(descending_window),
            last_height=F.max("highest").over(descending_window),
        )
        first_ranks = entries.groupBy(*_BUCKET_KEY).agg(
            F.min("rank").alias("first_rank")
        )
        bucket_stats = buckets.select(*_BUCKET_KEY, *cumulative_columns).join(
            first_ranks, list(_BUCKET_KEY)
        )
        next_rows = lookup_join(
            start_ranks.withColumn("rank", col("rank") + 1), entries, ["rank", "key_id"]
        )
        output_columns = alias_columns(
            remaining=expr("rows_onwards - (rank - first_rank)"), first_height="height"
        )
        return lookup_join(next_rows, bucket_stats, _BUCKET_KEY).select(
            "request_id", *output_columns, "last_height"
        )

    def _reached(self, buckets: DataFrame, required_row_count: Column) -> DataFrame:
        """Prune entries to each request's starting bucket and enough later buckets to cover `required_row_count`.

        The `rows` column of `buckets` must not exceed the true distinct row count.
        """
        start_buckets = self._probes.groupBy(*_BUCKET_KEY).agg(
            required_row_count.alias("needed")
        )
        ascending_window = Window.partitionBy("key_id").orderBy("bucket")
        cumulative_counts = (
            buckets.join(start_buckets, list(_BUCKET_KEY), "full")
            .withColumn("through", F.sum(coalesce_zero("rows")).over(ascending_window))
            .withColumn(
                "reach", F.max(col("through") + col("needed")).over(ascending_window)
            )
        )
        required_buckets = measure(
            cumulative_counts.filter("through - rows < reach").select(*_BUCKET_KEY)
        )
        bucket_ranges = required_buckets.rows.groupBy(
            shiftright("bucket", _GROUP_BITS)
        ).agg(F.min("bucket"), F.max("bucket") + 1)
        heights = HeightSet(
            (start << BUCKET_BITS, (end << BUCKET_BITS) - 1)
            for _, start, end in bucket_ranges.collect()
        )
        return lookup_join(
            self._entries.filter(heights.may_hold("height")),
            required_buckets,
            _BUCKET_KEY,
            "left_semi",
        )

    def _ranked(self, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the deduplicated entries with their ranks, and the requests with the ranks at their start positions."""
        ranked_df = rank_among(
            entries.distinct(),
            self._probes,
            ["key_id", *POSITION_COLUMNS],
            ties=["row_id", "request_id"],
        )
        checkpointed_df = checkpoint(ranked_df)
        return (
            checkpointed_df.filter("NOT is_probe").select(*entries.columns, "rank"),
            checkpointed_df.filter("is_probe").select(
                "request_id", "entity", "page_size", "key_id", "rank"
            ),
        )
