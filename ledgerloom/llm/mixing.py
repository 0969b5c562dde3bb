"""Sample the sources of a corpus by target weight into shuffled, evenly sized shards.

Each source's documents get a seeded random permutation per epoch and are concatenated while they fit within the
source's target; short documents fill the remaining gap. This stream is split into blocks of equal word count,
`quota_tree` assigns the blocks to shards, and each shard is shuffled independently. Planning uses only ids and
sizes; texts are joined last.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    input_file_name,
    lit,
    log2,
    pmod,
    regexp_extract,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from ledgerloom.functions.columns import (
    array_size_or_zero,
    alias_columns,
    coalesce_empty_array,
    coalesce_zero,
    record,
)
from ledgerloom.llm.quota_tree import MAX_BLOCKS, assign_blocks_to_shards
from ledgerloom.llm.tables import deduplicate_by_id
from ledgerloom.llm.text import word_count
from ledgerloom.operators.joins import lookup_join
from ledgerloom.operators.running import RunningAggregate, add_running_aggregates
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint

# Maps all source names, sorted by code point with null last, to their weights.
Weights = Callable[[Sequence[str | None]], Sequence[float]]

BLOCKS_PER_SHARD = 256


def named_weights(weights: Mapping[str | None, float], default: float = 0) -> Weights:
    """Return a weight function that looks up each source by name, falling back to `default`."""
    return lambda sources: [weights.get(source, default) for source in sources]


def repeating_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through `pattern` over the sorted sources."""
    return lambda sources: [pattern[i % len(pattern)] for i in range(len(sources))]


@dataclass(frozen=True)
class MixConfig:
    """Configuration of a data mix. Sizes are in words.

    A budget of `scale` times the corpus size is split across the sources by weight. Each source is capped at
    `max_epochs` times its own size, and the excess is redistributed to the others. There are at least `min_shards`
    shards, and more if they would exceed `shard_words`. One row per source is broadcast to every executor, so a
    corpus with more than `max_sources` sources is rejected.
    """

    weights: Weights
    scale: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0
    min_shards: int = 64
    shard_words: int = 1 << 25
    max_sources: int = 1_000_000


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the documents, their `sizes`, and one row in `draws` per sampled copy of a document."""

    docs: DataFrame
    sizes: DataFrame
    draws: DataFrame
    shards: int

    def report(self) -> DataFrame:
        """Return each document's `size`, `source_size`, `target`, sampled word count (`taken`) and number of `copies`.

        `places` lists the `shard` and zero-based `position` of each copy, matching the output of `rows`.
        """
        position = (
            row_number().over(Window.partitionBy("shard").orderBy("turn", "doc_id")) - 1
        )
        with_position = self.draws.repartitionById(self.shards, "shard").withColumn(
            "position", position
        )
        placements_by_doc = with_position.groupBy("doc_id").agg(
            collect_list(struct("shard", "position")).alias("places")
        )
        num_copies = array_size_or_zero("places").cast("long")
        placements = sort_array(coalesce_empty_array("places"))
        report_columns = alias_columns(
            taken=col("size") * num_copies,
            copies=num_copies,
            source="source",
            places=placements,
        )
        return self.sizes.join(placements_by_doc, "doc_id", "left").select(
            "doc_id", "size", "source_size", "target", *report_columns
        )

    def rows(self, shard_column: str | None = None) -> DataFrame:
        """Return the sampled documents with all their columns, in one shuffled partition per shard.

        A document sampled more than once yields identical rows. If `shard_column` is set, the shard number is added
        under that name, overwriting any existing column.
        """
        sampled = self.docs.select("doc_id", struct("*").alias("row")).join(
            measure(self.draws).join_side(), "doc_id"
        )
        shuffled = sampled.repartitionById(self.shards, "shard").sortWithinPartitions(
            "turn", "doc_id"
        )
        row = (
            col("row").withField(shard_column, col("shard"))
            if shard_column
            else col("row")
        )
        return shuffled.select(row.alias("row")).select("row.*")


def shard_from_file_name() -> Column:
    """Extract the shard number from each row's input file name when reading a saved mix; null if it does not match.

    Each shard is one partition and Spark numbers part files by partition, so no shard column needs to be stored.
    """
    return regexp_extract(input_file_name(), "/part-([0-9]+)-[^/]*$", 1).try_cast("int")


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan how many times each document is sampled and into which shards. The mix is deterministic for a config.

    Documents are never split, so a source misses its target by at most half a document, or half a short document
    if enough of those are left over. A null `source` is treated as a regular source. Texts with no words are never
    sampled. Rows with a null id are dropped, and duplicate ids resolve to the row with the greatest text and
    source.
    """
    docs = deduplicate_by_id(docs, "doc_id", ["text", "source"])
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources = _collect_sources(doc_sizes, config.max_sources)
    weights = config.weights([source.source for source in sources])
    targets = compute_capped_targets(
        [source.source_size for source in sources],
        weights,
        config.scale,
        config.max_epochs,
    )
    sizes = _join_targets(doc_sizes, sources, targets)

    num_shards = max(config.min_shards, math.ceil(sum(targets) / config.shard_words))
    block_words = max(
        1, math.ceil(sum(targets) / min(num_shards * BLOCKS_PER_SHARD, MAX_BLOCKS))
    )
    quotas = [math.ceil(target / block_words) for target in targets]
    # Force a sort-merge join: the planner would estimate only one row per subtree and broadcast the assignments.
    block_assignments = assign_blocks_to_shards(
        docs.sparkSession, quotas, num_shards, config.seed
    ).hint("merge")
    sampled = _fill_to_targets(checkpoint(_shuffle_epochs(sizes, config.seed)))
    with_block = sampled.withColumn("block", expr(f"start DIV {block_words}"))
    sort_key = xxhash64(lit(config.seed), "shard", "doc_id", "epoch").alias("turn")
    return MixPlan(
        docs,
        sizes,
        with_block.join(block_assignments, ["source_number", "block"]).select(
            "doc_id", "shard", sort_key
        ),
        num_shards,
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_epochs: float
) -> list[Fraction]:
    """Allocate `scale` times the total size by weight, redistributing any excess over a source's `max_epochs` cap."""
    if len(weights) != len(sizes) or min(scale, max_epochs, *weights) < 0:
        raise ValueError("every source needs a weight, and nothing may be negative")
    caps = [Fraction(max_epochs) * size for size in sizes]
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    budget = Fraction(scale) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for source in sorted(nonzero_weights, key=lambda i: caps[i] / nonzero_weights[i]):
        targets[source] = min(
            caps[source], budget * nonzero_weights[source] / remaining_weight
        )
        budget -= targets[source]
        remaining_weight -= nonzero_weights[source]
    return targets


def _collect_sources(doc_sizes: DataFrame, max_sources: int) -> list[Row]:
    totals = doc_sizes.groupBy("source").agg(
        *alias_columns(source_size=F.sum("size"), source_docs=count("*"))
    )
    sources = totals.take(max_sources + 1)
    if len(sources) > max_sources:
        raise ValueError(
            f"the corpus has more than {max_sources} sources; group them or raise max_sources"
        )
    return sorted(sources, key=lambda row: (row.source is None, row.source or ""))


def _join_targets(
    doc_sizes: DataFrame, sources: list[Row], targets: list[Fraction]
) -> DataFrame:
    columns = {
        "name": pa.array([source.source for source in sources], pa.string()),
        "source_number": pa.array(range(len(sources)), pa.int64()),
        "source_size": pa.array([source.source_size for source in sources], pa.int64()),
        "source_docs": pa.array([source.source_docs for source in sources], pa.int64()),
        "target": pa.array(map(float, targets), pa.float64()),
    }
    source_lookup = broadcast(doc_sizes.sparkSession.createDataFrame(pa.table(columns)))
    return doc_sizes.join(source_lookup, col("source").eqNullSafe(col("name"))).drop(
        "name"
    )


def _shuffle_epochs(sizes: DataFrame, seed: int) -> DataFrame:
    """Shuffle each epoch and compute each document's `start` word offset in its source's concatenated epochs.

    The running sum over an epoch of n documents uses sqrt(n) random buckets, so no task holds an entire large source.
    """
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")) - 1)
    copies = sizes.filter("size > 0 AND target > 0").withColumn(
        "epoch", explode(epochs)
    )
    sort_key = xxhash64(lit(seed), "epoch", "doc_id")
    permuted = copies.withColumns(
        {"pile": pmod(sort_key, ceil(sqrt("source_docs"))), "lot": sort_key}
    )
    with_offsets = _assign_start_offsets(
        permuted, col("pile"), col("epoch") * col("source_size")
    )
    return with_offsets.drop("source", "source_size", "source_docs")


def _fill_to_targets(with_offsets: DataFrame) -> DataFrame:
    """Select the documents that end within their source's target, then the shortest others that reduce the gap.

    The first document that overflows may be huge, so either including or excluding it could miss the target widely.
    Its replacements total roughly its length at most, so the bias toward short texts does not grow with source size.
    """
    within_target = col("start") + col("size") <= col("target")
    reduces_gap = col("start") + col("size") / 2 <= col("target")
    overflow = with_offsets.filter(~within_target)
    gap_starts = measure(
        overflow.groupBy("source_number").agg(F.min("start").alias("start"))
    )
    candidates = lookup_join(
        overflow.drop("start"), gap_starts, ["source_number"]
    ).filter(reduces_gap)
    size_bucket = record(magnitude=floor(log2("size")), pile="pile")
    return with_offsets.filter(within_target).unionByName(
        _assign_start_offsets(candidates, size_bucket, col("start")).filter(reduces_gap)
    )


def _assign_start_offsets(
    copies: DataFrame, bucket: Column, base_offset: Column
) -> DataFrame:
    """Set `start` to `base_offset` plus the preceding sizes per source and epoch, ordered by bucket and random key."""
    with_running_sum = add_running_aggregates(
        copies,
        keys=["source_number", "epoch"],
        order=[bucket, "lot", "doc_id"],
        bucket=bucket,
        before=RunningAggregate(F.sum, "size", inclusive=False),
    )
    return with_running_sum.withColumn(
        "start", base_offset + coalesce_zero("before")
    ).drop("before")
