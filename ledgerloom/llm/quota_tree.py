"""Allocate source blocks to shards as a global random shuffle would, without performing the shuffle.

When a uniformly shuffled sequence of blocks is split in two, the per-source counts in the left part follow the
multivariate hypergeometric distribution. Sampling that vector and recursing into both parts gives each shard's
block count per source (Sanders et al., "Efficient Parallel Random Sampling", 2018). Quotas are met exactly,
shard sizes differ by at most one block, and each node's sample depends only on the seed and the node, so
tasks compute their subtrees independently and task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm import ragged
from ledgerloom.llm.tasks import Columns, map_batches
from ledgerloom.plans.sizes import ceil_div

# NumPy's hypergeometric sampler requires a population below one billion.
MAX_BLOCKS = 900_000_000

SHARDS_PER_TASK = 256


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to each (`source_number`, `block`) pair. Blocks are numbered from 0 to quota - 1."""
    broadcast_quotas = spark.sparkContext.broadcast(np.array(quotas, np.int64))

    def generate_assignments(batch: pa.RecordBatch) -> Iterator[Columns]:
        for first_shard in batch["id"].to_pylist():
            for shard, starts, counts in iter_shard_allocations(
                broadcast_quotas.value,
                shards,
                seed,
                range(first_shard, first_shard + SHARDS_PER_TASK),
            ):
                source_ids = ragged.segment_ids(counts)
                yield {
                    "source_number": source_ids,
                    "block": ragged.concat_ranges(starts, counts),
                    "shard": [shard] * len(source_ids),
                }

    subtrees_df = spark.range(
        0, shards, SHARDS_PER_TASK, numPartitions=ceil_div(shards, SHARDS_PER_TASK)
    )
    return map_batches(
        subtrees_df,
        generate_assignments,
        "source_number BIGINT, block BIGINT, shard INT",
    )


def iter_shard_allocations(
    quotas: np.ndarray, shards: int, seed: int, shard_range: range
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard in `shard_range` with its first block index and block count for every source."""

    def split(
        low: int, high: int, starts: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple]:
        if high <= shard_range.start or shard_range.stop <= low:
            return
        if high - low == 1:
            yield low, starts, counts
            return
        middle = (low + high) // 2
        left_size = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        yield from split(low, middle, starts, left_counts)
        yield from split(middle, high, starts + left_counts, counts - left_counts)

    total_blocks = int(quotas.sum())
    return split(0, shards, np.zeros_like(quotas), quotas)
