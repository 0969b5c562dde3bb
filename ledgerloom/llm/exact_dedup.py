"""Exact deduplication with deterministic block ids, using only DataFrame operations.

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id (`name`).
Adjacent ids are then paired and each distinct pair gets a new id, until each document is reduced to a single id
(Karp, Miller and Rosenberg, 1972). Hashes are only used for partitioning. Equality is always checked on bytes or
ids, so different texts never collide. Every byte is shuffled once, and no shuffled row is larger than a block,
regardless of text length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    sqrt,
    substring,
    transform,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import (
    ColumnOrName,
    evaluate_once,
    alias_columns,
    or_empty_text,
    record,
)
from ledgerloom.llm.staging import Store, staging
from ledgerloom.llm.tables import deduplicate_by_id, exclude_doc_ids
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint

BLOCK_BYTES = 4096

# Blocks that occur more often than this are salted to avoid skew in the sort.
HOT_BLOCK_THRESHOLD = 256

_PAIR_PADDING = -1


def drop_exact_duplicates(
    docs: DataFrame, text: ColumnOrName = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate by text, returning the rows that `exact_groups` marks as `kept` with all their columns."""
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    return exclude_doc_ids(
        docs,
        _group_by_text_identity(
            _compute_text_identities(docs, text, block_bytes)
        ).filter("NOT kept"),
    )


def exact_groups(
    docs: DataFrame, text: ColumnOrName = "text", block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each `doc_id` with the largest id in its duplicate group (`keep_id`), the `group_size` and a `kept` flag.

    `text` may be an expression that normalises the text. Null and empty texts form one group. Rows with a
    null id are dropped, and rows that share an id are treated as one document, using the maximum text.
    """
    return _group_by_text_identity(
        _compute_text_identities(
            deduplicate_by_id(docs, "doc_id", ["text"]), text, block_bytes
        )
    )


def _group_by_text_identity(identities: DataFrame) -> DataFrame:
    groups = identities.groupBy("level", "name").agg(
        *alias_columns(keep_id=F.max("doc_id"), group_size=count("*"))
    )
    is_canonical = col("doc_id") == col("keep_id")
    return lookup_join(identities, groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", is_canonical.alias("kept")
    )


def _compute_text_identities(
    docs: DataFrame, text: ColumnOrName, block_bytes: int
) -> DataFrame:
    """Return each document's final id (`name`) and pairing `level`, which together uniquely identify its text."""
    with staging(docs.sparkSession) as store:
        levels = [store(_assign_block_ids(_blocks(docs, text, block_bytes), store))]
        max_blocks = levels[0].agg(F.max("width")).first()[0] or 1
        for _ in range((max_blocks - 1).bit_length()):
            levels.append(store(_assign_pair_ids(levels[-1].filter("width > 1"))))
        final_ids = (
            ids.filter("width = 1").withColumn("level", lit(level))
            for level, ids in enumerate(levels)
        )
        return checkpoint(union_all(final_ids).select("doc_id", "level", "name"))


def _blocks(docs: DataFrame, text: ColumnOrName, block_bytes: int) -> DataFrame:
    """Return one row per `block`, with its index (`place`) and its document's block count (`width`).

    An empty text produces one empty block.
    """

    def split_into_blocks(content: Column) -> Column:
        num_blocks = greatest(ceil(octet_length(content) / block_bytes), lit(1)).cast(
            "int"
        )
        return transform(
            sequence(lit(0), num_blocks - 1),
            lambda i: record(
                width=num_blocks,
                place=i,
                block=substring(content, i * block_bytes + 1, block_bytes),
            ),
        )

    blocks = docs.select(
        "doc_id",
        inline(evaluate_once(or_empty_text(text).cast("binary"), split_into_blocks)),
    )
    return blocks.withColumn("route", _route("block"))


def _route(block: str) -> Column:
    return xxhash64(block)


def _assign_block_ids(blocks: DataFrame, store: Store) -> DataFrame:
    """Assign each block an id: the lowest sort rank among blocks with the same bytes.

    The n occurrences of a hot block are salted into about sqrt(n) buckets. The first row of each bucket keeps
    its bytes as a representative (`witness`), and buckets with equal representatives then take their minimum id.
    """
    hot_keys = (
        blocks.groupBy("route").count().filter(col("count") > HOT_BLOCK_THRESHOLD)
    )
    salt_counts = measure(hot_keys.select("route", ceil(sqrt("count")).alias("runs")))
    salt = pmod(xxhash64("doc_id", "place"), col("runs"))
    salted = lookup_join(blocks, salt_counts, ["route"], "left").withColumn(
        "salt", salt
    )

    bucket_keys = ("route", "salt", "block")
    ranked = salted.repartition("route", "salt").sortWithinPartitions(*bucket_keys)
    ranked = ranked.withColumn("rank", monotonically_increasing_id())
    ranked = ranked.withColumn(
        "name", F.min("rank").over(Window.partitionBy(*bucket_keys))
    )
    representative = when(
        isnotnull("salt") & (col("rank") == col("name")), col("block")
    )
    salted_ids = store(
        ranked.select(
            "doc_id", "width", "place", "name", representative.alias("witness")
        )
    )

    representatives = salted_ids.filter("witness IS NOT NULL").select("name", "witness")
    id_mapping = lookup_join(
        representatives,
        representatives.groupBy("witness").agg(F.min("name").alias("least")),
        ["witness"],
    )
    remapped = lookup_join(
        salted_ids, id_mapping.select("name", "least"), ["name"], "left"
    )
    return remapped.select(
        "doc_id", "width", "place", coalesce("least", "name").alias("name")
    )


def _assign_pair_ids(ids: DataFrame) -> DataFrame:
    """Halve each document's id sequence by replacing each adjacent pair with its rank among the distinct pairs."""
    is_left = col("place") % 2 == 0
    next_level_cols = alias_columns(
        width=shiftright(col("width") + 1, 1), place=shiftright("place", 1)
    )
    pairs = ids.groupBy("doc_id", *next_level_cols).agg(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(is_left, _PAIR_PADDING).otherwise(col("name"))).alias("right"),
    )
    # The sort defines a total order, so a retried task assigns the same ids.
    distinct_pairs = (
        pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
    )
    pair_ids = distinct_pairs.withColumn("name", monotonically_increasing_id())
    return lookup_join(pairs, pair_ids, ["left", "right"]).select(
        "doc_id", "width", "place", "name"
    )
