"""Mine (anchor, positive, negative) triplets in which the negative scores almost as high as the positive.

Anchors are hash-partitioned by id into blocks, and all rows into shards, both of bounded size, so frequent labels
or vectors cannot cause skew. Each (block, shard) pair forms one *tile*, which returns only the top-k rows per
search. The first pass finds the positives, and the second finds the negatives for each positive.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from ledgerloom.functions.columns import all_not_null, alias_columns, record
from ledgerloom.llm import ragged
from ledgerloom.llm.negatives.lists import (
    MAX_SCORE,
    SearchHits,
    SearchBatch,
    ShardSearcher,
    VectorBatch,
    cluster_anchors,
)
from ledgerloom.llm.staging import staging
from ledgerloom.llm.tables import deduplicate_by_id
from ledgerloom.llm.tasks import prepare_executors
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.plans.sizes import ceil_div

# Embedding components must be finite in single precision.
_FLOAT32_MAX = float(np.finfo(np.float32).max)
_HIT_COLUMNS = ("anchor_id", "search_id", "search_score", "found_id", "found_score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining limits: up to `positives` same-label rows per anchor, and up to `negatives` other-label rows per positive.

    A negative scores between `low_percent` and `high_percent` of its positive's score: high enough to be hard, but
    not so high that it is likely mislabelled. A score is the inner product after quantizing each component x to
    floor(`scale` * x).
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.low_percent <= self.high_percent <= 100
        ):
            raise ValueError(
                "the counts must be positive, and the percentages ascending from 0 to 100"
            )


@dataclass(frozen=True)
class TilingConfig:
    """Target anchors per block and per cluster, and vector components per shard. These do not affect the results."""

    block_anchors: int = 8192
    cluster_anchors: int = 64
    shard_components: int = 2**22


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return triplets as `anchor_id`, `positive_id`, one-based `rank`, `negative_id`, `positive_score`, `negative_score`.

    Input rows have a `vec_id`, an `embedding` and an integer `label`; rows matching `is_anchor` are the anchors.
    The search is exact. Hits are ranked by descending score, with ties broken by smaller id. An anchor is never its
    own positive, and a positive with no negatives produces no row. Scores are clipped to fit in 64 bits.

    Rows with a null id, label, vector or component, or with a non-finite component, are dropped. Duplicate ids
    resolve to the row with the greatest vector and label. Shorter vectors, including empty ones, are zero-padded.
    Other columns are ignored, and empty input returns no rows.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) <= _FLOAT32_MAX, lit(False))
    )
    columns = alias_columns(
        vec_id=col("vec_id").cast("long"),
        label=col("label").cast("long"),
        is_anchor=is_anchor,
    )
    valid_rows = embeddings.filter(all_not_null("label") & is_finite).select(
        *columns, "embedding"
    )
    rows = deduplicate_by_id(valid_rows, "vec_id", ["embedding", "label"])
    prepare_executors(rows.sparkSession)

    with staging(rows.sparkSession) as stage:
        grid = _TileGrid(rows, config.scale, tiling)
        anchors = stage(grid.clustered(rows.filter("is_anchor")))
        unbounded_search = record(
            search_id="vec_id",
            search_score=lit(0),
            low=lit(-MAX_SCORE),
            high=lit(MAX_SCORE),
        )
        positives = grid.best(
            anchors.withColumn("searches", array(unbounded_search)),
            config.positives,
            same_label=True,
        )
        anchors_with_ranges = anchors.join(
            stage(_negative_score_ranges(positives, config)), "vec_id"
        )
        triplet_columns = alias_columns(
            anchor_id="anchor_id",
            positive_id="search_id",
            rank="rank",
            negative_id="found_id",
            positive_score="search_score",
            negative_score="found_score",
        )
        return checkpoint(
            grid.best(anchors_with_ranges, config.negatives, same_label=False).select(
                *triplet_columns
            )
        )


def _negative_score_ranges(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Build each anchor's `searches`: the integer score range for each positive's negatives, skipping empty ranges."""
    score = col("found_score").cast("decimal(19,0)")
    low = ceil(score * config.low_percent / 100)
    high = floor(score * config.high_percent / 100)
    search = record(
        search_id="found_id",
        search_score="found_score",
        low=low.cast("long"),
        high=high.cast("long"),
    )
    by_anchor = positives.filter(low <= high).groupBy(col("anchor_id").alias("vec_id"))
    return by_anchor.agg(collect_list(search).alias("searches"))


class _TileGrid:
    """A grid of (block, shard) tiles, with enough shards to bound the shard size and give every core a tile."""

    def __init__(self, rows: DataFrame, scale: int, tiling: TilingConfig) -> None:
        num_rows, num_anchors, dim = rows.agg(
            F.count("*"), count_if("is_anchor"), F.max(size("embedding"))
        ).first()
        self._rows = rows.drop("is_anchor")
        self._scale = scale
        self._cluster_anchors = tiling.cluster_anchors
        self._width = dim or 1
        self._blocks = max(1, ceil_div(num_anchors, tiling.block_anchors))
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        self._shards = max(
            ceil_div(num_rows * self._width, tiling.shard_components),
            ceil_div(num_cores, self._blocks),
        )

    def clustered(self, anchors: DataFrame) -> DataFrame:
        """Assign each anchor a `block` and a `cluster` within that block."""
        scale = self._scale
        dim = self._width
        cluster_size = self._cluster_anchors

        def assign_clusters(block: pa.Table) -> pa.Table:
            return block.append_column(
                "cluster",
                pa.array(
                    cluster_anchors(
                        _to_vector_batch(block, scale, dim).matrix, cluster_size
                    )
                ),
            )

        with_block = anchors.drop("is_anchor").withColumn(
            "block", _hash_partition_id(self._blocks)
        )
        return with_block.groupBy("block").applyInArrow(
            assign_clusters, f"{with_block.schema.toNullable().toDDL()}, cluster BIGINT"
        )

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top `count` hits for each of the anchors' `searches`, as `_HIT_COLUMNS` plus `rank`."""
        scale, dim = self._scale, self._width

        def search(block: pa.Table, shard: pa.Table) -> pa.Table:
            hit_matrices = [
                np.empty((len(_HIT_COLUMNS), 0), np.int64),
                *_search_tile(block, shard, scale, dim, count, same_label),
            ]
            return pa.table(
                dict(zip(_HIT_COLUMNS, np.concatenate(hit_matrices, axis=1)))
            )

        blocks = self._in_tiles(
            anchors.withColumn("shard", _explode_partition_ids(self._shards))
        )
        shards = self._in_tiles(
            self._rows.withColumns(
                {
                    "shard": _hash_partition_id(self._shards),
                    "block": _explode_partition_ids(self._blocks),
                }
            )
        )
        hits = blocks.cogroup(shards).applyInArrow(
            search, ", ".join(f"{name} BIGINT" for name in _HIT_COLUMNS)
        )
        rank_window = Window.partitionBy("anchor_id", "search_id").orderBy(
            desc("found_score"), "found_id"
        )
        return hits.withColumn("rank", row_number().over(rank_window)).filter(
            col("rank") <= count
        )

    def _in_tiles(self, rows: DataFrame) -> GroupedData:
        """Group rows by tile, assigning tiles to tasks round-robin. Hashing could put several large tiles in one task."""
        with_tile = rows.withColumn(
            "tile", col("block") * self._shards + col("shard")
        ).drop("block", "shard")
        num_tasks = min(
            self._blocks * self._shards,
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        with_task = with_tile.withColumn("task", (col("tile") % num_tasks).cast("int"))
        return with_task.repartitionById(num_tasks, "task").groupBy("task", "tile")


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_partitions - 1)))


def _search_tile(
    block: pa.Table, shard: pa.Table, scale: int, dim: int, count: int, same_label: bool
) -> Iterator[np.ndarray]:
    """Yield one matrix of hits per cluster in the block, with one row for each of `_HIT_COLUMNS`."""
    if not len(block) or not len(shard):
        return
    anchors = _to_vector_batch(block, scale, dim)
    search_lists = block["searches"].combine_chunks()
    search_id, search_score, low, high = (
        field.to_numpy() for field in search_lists.flatten().flatten()
    )
    searches = SearchBatch(
        ragged.segment_ids(search_lists.value_lengths().to_numpy()), low, high
    )

    def to_hit_matrix(hits: SearchHits) -> np.ndarray:
        idx = hits.search
        return np.stack(
            [
                anchors.ids[searches.anchor[idx]],
                search_id[idx],
                search_score[idx],
                hits.ids,
                hits.scores,
            ]
        )

    searcher = ShardSearcher(_to_vector_batch(shard, scale, dim))
    yield from map(
        to_hit_matrix,
        searcher.search(
            anchors, block["cluster"].to_numpy(), searches, count, same_label
        ),
    )


def _to_vector_batch(rows: pa.Table, scale: int, dim: int) -> VectorBatch:
    embeddings = rows["embedding"].combine_chunks()
    matrix = np.zeros((len(rows), dim))
    value_mask = np.arange(dim) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = np.floor(
        embeddings.flatten().to_numpy().astype(np.float64) * scale
    )
    return VectorBatch(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), matrix)
