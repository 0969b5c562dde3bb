"""Find near-duplicate clusters and similar pairs in a corpus.

There are no false negatives: sketches only prune pairs that cannot be similar, and bucket sizes are not capped.
Documents with identical shingle sets are represented by their minimum id, and every other edge is verified
against the actual words. In all three jobs, a null text has no shingles, rows with a null id are dropped, and
rows that share an id are deduplicated by keeping the maximum text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from ledgerloom.functions.columns import alias_columns
from ledgerloom.llm.jaccard import candidates, cells, tiles
from ledgerloom.llm.jaccard.sketches import Similarity, sketch_documents
from ledgerloom.llm.staging import Store, staging
from ledgerloom.llm.tables import deduplicate_by_id, exclude_doc_ids
from ledgerloom.operators.components import connected_components
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import SizedDataFrame, measure
from ledgerloom.plans.lineage import checkpoint

BLOCK_BYTES = 512 * 1024

# Pairs verified per cluster in the first round, and the growth factor per round while candidates remain.
FIRST_PAIRS = 4
PAIRS_GROWTH = 16


class SimilarPairs(NamedTuple):
    """Similar `pairs` of representatives, plus `members`, which maps each document to its `representative`."""

    pairs: DataFrame
    members: DataFrame


class _PreparedInputs(NamedTuple):
    """Document representatives, candidate sketches, and the sketches' cell entries and block assignments."""

    members: DataFrame
    suspects: DataFrame
    entries: DataFrame
    placed: SizedDataFrame


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each `doc_id` with its `n_shingles` and `component_id`, the minimum id in its near-duplicate cluster."""
    return _cluster_documents(
        deduplicate_by_id(docs, "doc_id", ["text"]), similarity, block_bytes
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", ["text"])
    return exclude_doc_ids(
        docs,
        _cluster_documents(docs, similarity, block_bytes).filter(
            "doc_id != component_id"
        ),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, with `left_id` < `right_id`, `n_shared` and `n_union`.

    A cluster of n near-duplicates has up to n * (n - 1) / 2 pairs; `near_duplicate_groups` avoids that cost.
    """
    with staging(docs.sparkSession) as store:
        docs = deduplicate_by_id(docs, "doc_id", ["text"])
        members, candidate_sketches, entries, block_assignments = _prepare_inputs(
            docs, similarity, block_bytes, store
        )
        singleton_labels = block_assignments.rows.select(
            "sketch_id",
            *alias_columns(label="doc_id", block=struct(*candidates.BLOCK_KEY)),
        )
        labelled = entries.join(singleton_labels, "sketch_id")
        mixed_members = lookup_join(
            labelled, cells.find_mixed_cells(labelled), ["cell"]
        )
        pairs = cells.verified(
            cells.find_candidate_pairs(
                mixed_members, candidate_sketches, similarity, block_bytes
            ),
            docs,
            similarity,
        )
        return SimilarPairs(checkpoint(pairs.distinct()), checkpoint(members))


def _cluster_documents(
    docs: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Build initial clusters from the anchor tiles, then search the cells that still span multiple clusters.

    One edge is enough to merge two clusters, so each round verifies only the top-k closest pairs per cluster.
    Clusters that reach the limit continue to the next round. Iteration stops once no candidates are truncated.
    """
    with staging(docs.sparkSession) as store:
        members, candidate_sketches, entries, block_assignments = _prepare_inputs(
            docs, similarity, block_bytes, store
        )
        contents = checkpoint(
            tiles.collect_block_contents(docs, candidate_sketches, block_assignments)
        ).hint("merge")
        tile_memberships = store(
            tiles.memberships(tiles.build_anchor_tiles(contents), similarity)
        )
        labelled = store(
            entries.join(
                tile_memberships.filter("is_right").select(
                    "sketch_id", "label", "block"
                ),
                "sketch_id",
            )
        )
        edges, top_k = tile_memberships.select("src", "dst"), FIRST_PAIRS
        while (mixed_cells := cells.find_mixed_cells(labelled)).row_count:
            mixed_members = lookup_join(labelled, mixed_cells, ["cell"])
            candidate_pairs = store(
                cells.find_candidate_pairs(
                    mixed_members, candidate_sketches, similarity, block_bytes, top_k
                )
            )
            edges = edges.union(
                store(
                    cells.verified(candidate_pairs, docs, similarity).select(
                        "left_id", "right_id"
                    )
                )
            )
            truncated_labels = candidate_pairs.filter(col("rank") == top_k).select(
                "label", lit(False).alias("settled")
            )
            if truncated_labels.isEmpty():
                break
            remaining = lookup_join(
                mixed_members.drop("settled"),
                truncated_labels.distinct(),
                ["label"],
                "left",
            ).fillna(True, "settled")
            edges, top_k = (
                connected_components(edges).toDF("src", "dst"),
                top_k * PAIRS_GROWTH,
            )
            labelled = store(
                _relabel_by_component(
                    remaining.select(*labelled.columns), "label", edges
                )
            )
        clusters = _relabel_by_component(
            members, "representative", connected_components(edges)
        )
        return checkpoint(
            clusters.select(
                "doc_id", "n_shingles", col("representative").alias("component_id")
            )
        )


def _relabel_by_component(
    rows: DataFrame, column: str, components: DataFrame
) -> DataFrame:
    """Replace each document id in `column` with the minimum id of its connected component."""
    labelled = lookup_join(rows, components.toDF(column, "component"), [column], "left")
    return labelled.withColumn(column, coalesce("component", column)).drop("component")


def _prepare_inputs(
    docs: DataFrame, similarity: Similarity, block_bytes: int, store: Store
) -> _PreparedInputs:
    sketches = store(sketch_documents(docs, similarity))
    home_sketches = sketches.filter("is_home")
    duplicates = measure(
        _find_duplicate_sets(
            home_sketches.filter("n_shingles > 0").select("doc_id", "set_digest")
        )
    )
    representative = coalesce("least", "doc_id").alias("representative")
    members = lookup_join(home_sketches, duplicates, ["doc_id"], "left").select(
        "doc_id", "n_shingles", representative
    )

    deduplicated = lookup_join(
        sketches.filter("n_shingles > 0"), duplicates, ["doc_id"], "left_anti"
    )
    candidate_sketches = store(
        lookup_join(
            sketches,
            measure(candidates.filter_candidate_sketches(deduplicated)),
            ["sketch_id"],
        )
    )
    entries = store(candidates.build_cell_entries(candidate_sketches))
    block_assignments = measure(candidates.assign_blocks(entries, block_bytes))
    cell_members = entries.select(
        "cell", "sketch_id", "doc_id", "anchor", "is_home", lit(False).alias("settled")
    )
    return _PreparedInputs(members, candidate_sketches, cell_members, block_assignments)


def _find_duplicate_sets(digests: DataFrame) -> DataFrame:
    """Return each `doc_id` that duplicates a lower id's shingle set, with the minimum such id as `least`."""
    groups = digests.groupBy("set_digest").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    return (
        lookup_join(digests, groups.filter("size > 1"), ["set_digest"])
        .filter("doc_id != least")
        .select("doc_id", "least")
    )
