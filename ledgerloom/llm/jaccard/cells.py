"""Generate candidate pairs that could merge two clusters from parity bits, then verify only those against the texts.

Every similar pair shares a cell. Two members can skip comparison in that cell if they belong to the same *class*:

- members with the same `label` are already connected;
- members that share an `anchor` other than this cell's are compared in that anchor's cell;
- members outside their home band are compared in the band of the larger set;
- `settled` members have already had all their pairs verified.

A cell whose members all share one class therefore needs no more work. Other cells are split into partitions of
bounded size, and each pair of partitions is compared in a task unless both belong to the cell's largest class.
Only the parity bits of the sketches are shuffled with a partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    nullif,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import alias_columns, record
from ledgerloom.llm.jaccard.sketches import Similarity
from ledgerloom.llm.tasks import Columns, map_batches
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure

# Partition size in blocks. Each sketch counts as at least `_MIN_SKETCH_BYTES`, which bounds the number of pairs.
_BLOCKS_PER_PART = 2
_MIN_SKETCH_BYTES = 256
# Minimum partition size, even when only a few members need to be compared with all the others.
_MIN_MEMBERS = 32

_CANDIDATE_COLUMNS = ("label", "distance", "doc_id", "partner", "tile")
_PAIR_COLUMNS = ("left_id", "right_id", "n_shared", "n_union")


def find_mixed_cells(members: DataFrame) -> SizedDataFrame:
    """Return each `cell` that has members outside its largest class.

    `kind` and `value` identify that class, `together` is its size, and `apart` counts the remaining members.
    """
    classes = members.select(
        "cell", posexplode(_member_classes()).alias("kind", "value")
    ).dropna()
    class_sizes = classes.groupBy("cell", "kind", "value").agg(
        count("*").alias("together")
    )
    # Every member has a label (kind 0), so the sizes of those classes sum to the cell size.
    cell_size = F.sum(when(col("kind") == 0, col("together")))
    aggregations = alias_columns(
        largest=F.max(struct("together", "kind", "value")),
        apart=cell_size - F.max("together"),
    )
    return measure(
        class_sizes.groupBy("cell")
        .agg(*aggregations)
        .filter("apart > 0")
        .select("cell", "apart", "largest.*")
    )


def find_candidate_pairs(
    members: DataFrame,
    sketches: DataFrame,
    similarity: Similarity,
    block_bytes: int,
    top_k: int | None = None,
) -> DataFrame:
    """Return (`doc_id`, `partner`) pairs that share a cell, differ in label and pass the Hamming `distance` filter.

    `members` must include the columns from `find_mixed_cells`. If `top_k` is set, only that many pairs are kept
    per label, ordered by `rank`. A pair's `tile` identifies the blocks of its two documents.
    """

    def compare_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for group in batch["members"]:
            yield from (
                dict(zip(_CANDIDATE_COLUMNS, chunk))
                for chunk in _find_candidates_in_group(group.values, similarity, top_k)
            )

    pairs = map_batches(
        _build_comparison_groups(members, sketches, block_bytes),
        compare_batch,
        ", ".join(f"{n} BIGINT" for n in _CANDIDATE_COLUMNS),
    )
    if top_k is None:
        return pairs
    rank = dense_rank().over(
        Window.partitionBy("label").orderBy("distance", "doc_id", "partner")
    )
    return pairs.withColumn("rank", rank).filter(col("rank") <= top_k)


def verified(pairs: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the pairs from `find_candidate_pairs` whose exact Jaccard similarity meets the threshold.

    Each row has `left_id` < `right_id` and the shingle counts `n_shared` and `n_union`. Only texts that appear
    in a pair are fetched, once per tile, so all pairs between two blocks reuse the same texts.
    """

    def verify_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for tile in batch["texts"].to_pylist():
            yield dict(
                zip(
                    _PAIR_COLUMNS,
                    np.array(list(_verify_tile_pairs(tile, similarity)), np.int64)
                    .reshape(-1, len(_PAIR_COLUMNS))
                    .T,
                )
            )

    endpoints = array(
        struct("doc_id", "partner"),
        record(doc_id="partner", partner=lit(None).cast("long")),
    )
    required_docs = measure(pairs.select("tile", inline(endpoints)))
    partners = required_docs.narrowed(
        required_docs.rows.groupBy("tile", "doc_id").agg(
            collect_set("partner").alias("partners")
        )
    )
    texts = docs.select(
        *alias_columns(
            doc_id=col("doc_id").cast("long"),
            text=make_valid_utf8("text").cast("binary"),
        )
    )
    texts_agg = collect_list(struct("doc_id", "partners", "text")).alias("texts")
    tiles = lookup_join(texts, partners, ["doc_id"]).groupBy("tile").agg(texts_agg)
    return map_batches(
        tiles, verify_batch, ", ".join(f"{name} BIGINT" for name in _PAIR_COLUMNS)
    )


def _member_classes() -> Column:
    """Return an array of a member's class for each kind, with null where it has none."""
    return array(
        "label",
        nullif("anchor", "cell"),
        when(~col("is_home"), 0),
        when(col("settled"), 0),
    )


def _build_comparison_groups(
    members: DataFrame, sketches: DataFrame, block_bytes: int
) -> DataFrame:
    """Collect the `members` of each partition pair to compare. Partitions outside the largest class are numbered first."""
    parity_bits = transform(
        "sketch", lambda segment: shiftright(shiftleft(segment, 32), 32).cast("int")
    )
    with_parities = members.join(
        sketches.select("sketch_id", "n_shingles", parity_bits.alias("parities")),
        "sketch_id",
    )

    max_part_size = ceil(
        _BLOCKS_PER_PART
        * block_bytes
        / greatest(4 * size("parities"), lit(_MIN_SKETCH_BYTES))
    )
    part_size = least(max_part_size, greatest("apart", lit(_MIN_MEMBERS)))
    n_other_parts = ceil(col("apart") / part_size)
    n_largest_parts = ceil(col("together") / part_size)
    doc_hash = xxhash64("doc_id")
    in_largest_class = get(_member_classes(), "kind") == col("value")
    part_id = when(
        in_largest_class, n_other_parts + pmod(doc_hash, n_largest_parts)
    ).otherwise(pmod(doc_hash, n_other_parts))
    partitioned = with_parities.withColumn("part", part_id)
    parts_to_compare = sequence(
        lit(0),
        when(col("part") < n_other_parts, n_other_parts + n_largest_parts).otherwise(
            n_other_parts
        )
        - 1,
    )
    member = record(
        is_first=col("part") <= col("met"),
        is_second=col("part") >= col("met"),
        block=xxhash64("block"),
        **{name: name for name in ("doc_id", "label", "n_shingles", "parities")},
    )
    # Different bands can share a cell only through a hash collision.
    group_keys = ("block.band", "cell", least("part", "met"), greatest("part", "met"))
    return (
        partitioned.withColumn("met", explode(parts_to_compare))
        .groupBy(*group_keys)
        .agg(collect_list(member).alias("members"))
    )


def _find_candidates_in_group(
    members: pa.StructArray, similarity: Similarity, top_k: int | None
) -> Iterator[np.ndarray]:
    """Yield a comparison group's candidate pairs as bounded-size matrices whose rows are the `_CANDIDATE_COLUMNS`."""
    members = members.sort(by="is_second")
    is_first, is_second, blocks, ids, labels, sizes = (
        members.field(i).to_numpy(zero_copy_only=False)
        for i in range(members.type.num_fields - 1)
    )
    parity_bits = (
        members.field("parities").flatten().to_numpy().reshape(len(members), -1)
    )
    parities = np.pad(parity_bits, ((0, 0), (0, parity_bits.shape[1] % 2))).view(
        np.uint64
    )
    second_start = np.count_nonzero(~is_second)
    buffer = []
    n_buffered = 0
    for i in np.flatnonzero(is_first).tolist():
        start = max(i + 1, second_start)
        distances = np.bitwise_count(parities[start:] ^ parities[i]).sum(
            axis=1, dtype=np.int32
        )
        is_candidate = (distances <= similarity.allowance(sizes[i], sizes[start:])) & (
            labels[start:] != labels[i]
        )
        if len(matches := np.flatnonzero(is_candidate)):
            matches = matches[np.argsort(distances[matches])[:top_k]]
            columns = (
                labels[i],
                distances[matches],
                ids[i],
                ids[start + matches],
                blocks[start + matches] + blocks[i],
            )
            buffer.append(np.stack(np.broadcast_arrays(*columns)))
            if (n_buffered := n_buffered + len(matches)) >= len(members):
                yield np.concatenate(buffer, axis=1)
                buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


def _verify_tile_pairs(
    tile: list[dict], similarity: Similarity
) -> Iterator[tuple[int, ...]]:
    texts = {doc["doc_id"]: doc["text"] for doc in tile}
    get_shingles = cache(lambda doc_id: similarity.shingles(texts[doc_id]))
    for pair in {
        tuple(sorted((doc["doc_id"], partner)))
        for doc in tile
        for partner in doc["partners"]
    }:
        if sizes := similarity.overlap(*map(get_shingles, pair)):
            yield *pair, *sizes
