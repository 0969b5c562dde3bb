"""Compare each block with its anchor block in a *tile*: filter by Hamming distance, then verify on exact shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_list,
    make_valid_utf8,
    sort_array,
    struct,
)

from ledgerloom.functions.columns import alias_columns, record
from ledgerloom.llm import ragged
from ledgerloom.llm.jaccard.candidates import BLOCK_KEY, anchor_block
from ledgerloom.llm.jaccard.sketches import PARITY_BITS, Similarity
from ledgerloom.llm.tasks import Columns, map_batches
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame

_MEMBERSHIP_SCHEMA = (
    "src BIGINT, dst BIGINT, label BIGINT, sketch_id BIGINT, is_right BOOLEAN, "
    "block STRUCT<weight: BIGINT, band: INT, anchor: BIGINT, part: BIGINT>"
)


def collect_block_contents(
    docs: DataFrame, sketches: DataFrame, block_assignments: SizedDataFrame
) -> DataFrame:
    """Return one row per `block`, with its members' sketches and texts in `content`."""
    member = struct("doc_id", "sketch_id", "n_shingles", "sketch").alias("member")
    text = record(doc_id="doc_id", text=make_valid_utf8("text").cast("binary")).alias(
        "text"
    )
    members = lookup_join(
        sketches.drop("doc_id", "band"), block_assignments, ["sketch_id"]
    ).select(*BLOCK_KEY, member)
    texts = lookup_join(
        docs.select("doc_id", "text"), block_assignments, ["doc_id"]
    ).select(*BLOCK_KEY, text)
    content = record(
        members=sort_array(collect_list("member")), texts=collect_list("text")
    )
    return (
        union_all([members, texts])
        .groupBy(struct(*BLOCK_KEY).alias("block"))
        .agg(content.alias("content"))
    )


def build_anchor_tiles(contents: DataFrame) -> DataFrame:
    """Pair each block with its anchor block. This small set of tiles connects most near-duplicate clusters."""
    first_blocks = contents.filter("block.part = 0")
    other_blocks = contents.filter("block.part > 0")
    anchors = first_blocks.select(*alias_columns(left="block", left_content="content"))
    paired = lookup_join(
        other_blocks.withColumn("left", anchor_block("block")),
        anchors,
        ["left"],
        "left",
    )
    tile_contents = array_compact(array("left_content", "content"))
    return union_all([paired, first_blocks]).select(
        *alias_columns(right="block", contents=tile_contents)
    )


def memberships(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each document `src` in each tile to `dst`, the minimum id of its connected component within the tile.

    Documents in the right block are compared with each other and with those in the left block, if present.
    `label` is the component's first document in tile order. The left block comes first, so documents connected
    to the same anchor block documents get the same label. `block` is the tile's right block.
    """

    def cluster_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        results = [
            _Tile(list(contents.values), similarity).memberships()
            for contents in batch["contents"]
        ]
        blocks = batch["right"].take(
            ragged.segment_ids([len(result["src"]) for result in results])
        )
        yield {
            "block": blocks,
            **{
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            },
        }

    return map_batches(tiles, cluster_batch, _MEMBERSHIP_SCHEMA)


class _Tile:
    """The documents of a tile's blocks, indexed in block order. The last block is the right side of the comparison."""

    def __init__(self, blocks: list[pa.StructScalar], similarity: Similarity) -> None:
        self._blocks = blocks
        self._similarity = similarity
        members = self._listed("members")
        texts = self._listed("texts")
        self._right = range(len(members) - len(blocks[-1]["members"]), len(members))
        self._ids, self._sketch_ids, self._sizes = (
            members.field(name).to_numpy()
            for name in ("doc_id", "sketch_id", "n_shingles")
        )
        sketches = (
            members.field("sketch").flatten().to_numpy().reshape(len(members), -1)
        )
        self._parities = (sketches & PARITY_BITS).astype(np.uint32)
        index_by_id = dict(zip(texts.field("doc_id").to_numpy().tolist(), count()))
        text_values = texts.field("text")
        self._shingles = cache(
            lambda doc_id: similarity.shingles(text_values[index_by_id[doc_id]].as_py())
        )

    def memberships(self) -> Columns:
        roots = self._connect()
        min_ids = self._ids.copy()
        np.minimum.at(min_ids, roots, self._ids)
        return {
            "src": self._ids,
            "dst": min_ids[roots],
            "label": self._ids[roots],
            "sketch_id": self._sketch_ids,
            "is_right": np.arange(len(roots)) >= self._right.start,
        }

    def _listed(self, field_name: str) -> pa.Array:
        return pa.concat_arrays([block[field_name].values for block in self._blocks])

    def _connect(self) -> np.ndarray:
        """Return the lowest index in each document's connected component.

        Pairs that are already connected are skipped, so n duplicates need only about n verifications.
        """
        roots = np.arange(len(self._ids))
        for index in self._right:
            candidates = self._close(index)
            while len(candidates := candidates[roots[candidates] != roots[index]]):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._similarity.overlap(
                    self._shingles(self._ids[index]),
                    self._shingles(self._ids[candidate]),
                ):
                    low, high = sorted(roots[[index, candidate]])
                    roots[roots == high] = low
        return roots

    def _close(self, index: int) -> np.ndarray:
        """Return the indices of the documents before `index` that pass the Hamming distance filter."""
        distances = np.bitwise_count(
            self._parities[:index] ^ self._parities[index]
        ).sum(axis=1, dtype=np.int64)
        return np.flatnonzero(
            distances
            <= self._similarity.allowance(self._sizes[index], self._sizes[:index])
        )
