"""Exact maximum inner product search (MIPS), using one sorted candidate list per cluster of anchors.

If every member of a cluster is within angle s of its centroid, and a candidate c is at angle t from the centroid,
then no member a can score more than |a| * |c| * cos(max(t - s, 0)) with c. The candidates are sorted by the last two
factors once per cluster. Each member scans that list and stops early once the upper bound falls below the lowest
score it would still accept, which guarantees that no remaining candidate is better. This is the index from Abuzaid
et al., "To Index or Not to Index: Optimizing Exact Maximum Inner Product Search" (ICDE 2019), with score ranges.

Vector components are integers stored as doubles.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

MAX_SCORE = 2**63 - 1

# Safety margin added to bounds and angles, far larger than their rounding errors.
_TOLERANCE = 1e-6
# A scan starts with small chunks, while few candidates can be pruned, and then increases the chunk size.
_FIRST_STEP, _LONGEST_STEP = 128, 2048
_CLUSTERING_ROUNDS = 4


class VectorBatch(NamedTuple):
    """A matrix of row vectors with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray


class SearchBatch(NamedTuple):
    """The anchor row index and inclusive score range of each search."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SearchHits(NamedTuple):
    """Matching candidates, ordered by search and then by descending score."""

    search: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def inner_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products exactly, clipping their magnitude to `MAX_SCORE`."""
    if (
        np.abs(anchors).sum(axis=1).max(initial=0) * np.abs(candidates).max(initial=0)
        < 2**53
    ):
        return (anchors @ candidates.T).astype(np.int64)
    to_python_int = np.frompyfunc(int, 1, 1)
    return (
        (to_python_int(anchors) @ to_python_int(candidates).T)
        .clip(-MAX_SCORE, MAX_SCORE)
        .astype(np.int64)
    )


def cluster_anchors(matrix: np.ndarray, cluster_size: int) -> np.ndarray:
    """Assign each row to a cluster with a few iterations of spherical k-means, seeded from evenly spaced rows."""
    unit_vectors = _directions(matrix)
    centroids = unit_vectors[::cluster_size]
    for _ in range(_CLUSTERING_ROUNDS):
        assignments = (unit_vectors @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, unit_vectors)
        centroids = _directions(sums)
    return assignments


class ShardSearcher:
    """Top-k search over one shard of candidates. `compared` counts the inner products computed so far."""

    def __init__(self, candidates: VectorBatch) -> None:
        self.compared = 0
        self._candidates = candidates
        self._norms = np.linalg.norm(candidates.matrix, axis=1)
        self._directions = _directions(candidates.matrix)

    def search(
        self,
        anchors: VectorBatch,
        clusters: np.ndarray,
        searches: SearchBatch,
        count: int,
        same_label: bool,
    ) -> Iterator[SearchHits]:
        """Yield the top `count` hits of each search by score, breaking ties by smaller id and excluding the anchor.

        Hits have the anchor's label if `same_label` is true, and a different label otherwise.
        """
        for cluster in np.unique(clusters[searches.anchor]):
            search_indices = np.flatnonzero(clusters[searches.anchor] == cluster)
            hits = self._walk(
                anchors,
                SearchBatch(*(column[search_indices] for column in searches)),
                count,
                same_label,
            )
            yield hits._replace(search=search_indices[hits.search])

    def bounds(self, members: np.ndarray) -> np.ndarray:
        """Return an upper bound on each candidate's score with any cluster member, per unit of that member's norm."""
        unit_vectors = _directions(members)
        centroid = _directions(unit_vectors.sum(axis=0, keepdims=True))[0]
        max_angle = _angles_to_centroid(unit_vectors, centroid).max() + _TOLERANCE
        return self._norms * (
            np.cos(
                np.maximum(
                    _angles_to_centroid(self._directions, centroid) - max_angle, 0
                )
            )
            + _TOLERANCE
        )

    def _walk(
        self, anchors: VectorBatch, searches: SearchBatch, count: int, same_label: bool
    ) -> SearchHits:
        bounds = self.bounds(anchors.matrix[np.unique(searches.anchor)])
        order = np.argsort(-bounds)
        norms = np.linalg.norm(anchors.matrix[searches.anchor], axis=1)
        # The score and id that a candidate has to beat. These thresholds tighten once a search has `count` hits.
        threshold_score = searches.low.copy()
        threshold_id = np.full(len(norms), MAX_SCORE)
        top_hits = SearchHits(*np.empty((3, 0), np.int64))
        start, chunk_size = 0, _FIRST_STEP
        while start < len(order) and len(
            active := np.flatnonzero(norms * bounds[order[start]] >= threshold_score)
        ):
            ids, labels, matrix = (
                column[order[start : start + chunk_size]] for column in self._candidates
            )
            unique_anchors, inverse = np.unique(
                searches.anchor[active], return_inverse=True
            )
            self.compared += len(unique_anchors) * len(ids)
            scores = inner_products(anchors.matrix[unique_anchors], matrix)[inverse]
            row_idx, col_idx = np.nonzero(
                (scores >= threshold_score[active, None])
                & (scores <= searches.high[active, None])
            )
            new_hits, anchor_idx = (
                SearchHits(active[row_idx], ids[col_idx], scores[row_idx, col_idx]),
                searches.anchor[active[row_idx]],
            )
            eligible = (
                (labels[col_idx] == anchors.labels[anchor_idx]) == same_label
            ) & (new_hits.ids != anchors.ids[anchor_idx])
            beats_threshold = (new_hits.scores > threshold_score[new_hits.search]) | (
                new_hits.ids <= threshold_id[new_hits.search]
            )
            merged = SearchHits(
                *(
                    np.concatenate([old, new[eligible & beats_threshold]])
                    for old, new in zip(top_hits, new_hits)
                )
            )
            top_hits, kth_hits = _top_k_hits(merged, count)
            threshold_score[kth_hits.search], threshold_id[kth_hits.search] = (
                kth_hits.scores,
                kth_hits.ids,
            )
            start, chunk_size = start + chunk_size, min(2 * chunk_size, _LONGEST_STEP)
        return top_hits


def _top_k_hits(hits: SearchHits, count: int) -> tuple[SearchHits, SearchHits]:
    """Return the top `count` hits of each search, and the `count`-th hit of each search that has that many."""
    order = np.lexsort((hits.ids, -hits.scores, hits.search))
    searches = hits.search[order]
    rank = np.arange(len(order)) - np.searchsorted(searches, searches)
    return tuple(
        SearchHits(*(column[order[mask]] for column in hits))
        for mask in (rank < count, rank == count - 1)
    )


def _directions(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. A zero vector stays zero, so it is orthogonal to every vector."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _angles_to_centroid(unit_vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return np.arccos((unit_vectors @ centroid).clip(-1, 1))
