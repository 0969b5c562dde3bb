"""Candidate generation for the pigeonhole join, using document blocks to avoid expanding groups into all pairs.

A bucket holds the sketches that match on a segment. Buckets with the same most central sketch form one *cell*, so
near-duplicates are compared in a few cells rather than once per shared segment. Each sketch is assigned an `anchor`,
the most central of its cells. Sketches with the same anchor are split into size-bounded *blocks*, numbered by `part`,
with the anchor itself in part 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import alias_columns
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join

# The estimated size in bytes (`weight`) comes first so that blocks sort by size.
BLOCK_KEY = ("weight", "band", "anchor", "part")

# Each text counts as at least this many bytes, which bounds the number of documents per block.
_MIN_DOC_BYTES = 1024
_TIE_BITS = 32


def filter_candidate_sketches(sketches: DataFrame) -> DataFrame:
    """Return the `sketch_id`s that could have a match: those with at most `allowance` unshared screened segments.

    Sketches with the fewest unshared segments get the lowest `centrality`.
    """
    by_segment = (
        _explode_segments(sketches)
        .filter("place < screened AND segment != 0")
        .groupBy("key")
    )
    unshared = by_segment.agg(
        *alias_columns(sketch_id=F.min("sketch_id"), last=F.max("sketch_id"))
    ).filter("sketch_id = last")
    by_sketch = union_all(
        [sketches.select("sketch_id", "allowance"), unshared.select("sketch_id")]
    ).groupBy("sketch_id")
    unshared_counts = by_sketch.agg(
        *alias_columns(allowance=F.max("allowance"), own=count_if(isnull("allowance")))
    )
    centrality = shiftleft("own", _TIE_BITS) + shiftrightunsigned(
        xxhash64("sketch_id"), 64 - _TIE_BITS
    )
    return unshared_counts.filter("own <= allowance").select(
        "sketch_id", centrality.alias("centrality")
    )


def build_cell_entries(candidates: DataFrame) -> DataFrame:
    """Return the `cell`s of each sketch's `allowance + 1` rarest segments, along with its `anchor`.

    One row per sketch is flagged `is_first`.

    This is prefix filtering: matching sketches differ in at most `allowance` segments, so under any global order
    their first shared segment is within the first `allowance + 1` of both. Ordering rarest first keeps boilerplate
    out of the buckets.
    """
    segments = _explode_segments(candidates).select("key", "sketch_id", "centrality")
    buckets = (
        segments.groupBy("key")
        .agg(*alias_columns(size=count("*"), cell=F.min("centrality")))
        .filter("size > 1")
    )
    shared_counts = (
        lookup_join(segments.drop("centrality"), buckets, ["key"])
        .groupBy("sketch_id", "size", "cell")
        .count()
    )
    metadata_cols = (
        "sketch_id",
        "doc_id",
        "text_bytes",
        "band",
        "is_home",
        "allowance",
        "centrality",
    )
    metadata = candidates.select(*metadata_cols, size("sketch").alias("length"))

    sketch_window = Window.partitionBy("sketch_id")
    frequency_window = sketch_window.orderBy("size", "cell")
    num_rarer = (
        col("length")
        - F.sum("count").over(sketch_window)
        + F.sum("count").over(frequency_window)
        - col("count")
    )
    ranked = shared_counts.join(metadata, "sketch_id").withColumns(
        {"rarer": num_rarer, "rank": row_number().over(frequency_window)}
    )
    cells = (
        ranked.filter("rarer <= allowance")
        .groupBy("cell", *metadata.columns)
        .agg(F.min("rank").alias("rank"))
    )
    entries = cells.withColumn("anchor", F.min("cell").over(sketch_window))
    flags = alias_columns(
        is_first=col("rank") == 1, is_anchor=col("centrality") == col("anchor")
    )
    return entries.select(
        "cell", "sketch_id", "doc_id", "text_bytes", "band", "is_home", "anchor", *flags
    )


def assign_blocks(entries: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each sketch in `entries` to a block holding about `block_bytes` of text.

    Return the `sketch_id`, `doc_id` and `BLOCK_KEY` columns.
    """
    members = entries.filter("is_first")
    total_bytes = F.sum(greatest("text_bytes", lit(_MIN_DOC_BYTES)))
    group_sizes = members.groupBy("band", "anchor").agg(
        *alias_columns(total=total_bytes, parts=ceil(total_bytes / block_bytes))
    )
    part = when(col("is_anchor"), 0).otherwise(pmod(xxhash64("doc_id"), col("parts")))
    assignments = lookup_join(members, group_sizes, ["band", "anchor"]).withColumns(
        {"part": part, "weight": expr("total DIV parts")}
    )
    return assignments.select("sketch_id", "doc_id", *BLOCK_KEY)


def anchor_block(block_col: str) -> Column:
    """Return the key of the block that contains the given block's anchor (part 0)."""
    return col(block_col).withField("part", lit(0).cast("long"))


def _explode_segments(sketches: DataFrame) -> DataFrame:
    """Explode sketches into one row per `segment`, with its position (`place`) and a hash `key` of both and the band."""
    exploded = sketches.select("*", posexplode("sketch").alias("place", "segment"))
    return exploded.withColumn("key", xxhash64("band", "place", "segment"))
