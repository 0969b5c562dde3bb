"""Mined hard-negative triplets match a brute-force comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgerloom.llm.negatives.lists import (
    MAX_SCORE,
    SearchBatch,
    ShardSearcher,
    VectorBatch,
    cluster_anchors,
    inner_products,
)
from ledgerloom.llm.negatives.mining import (
    MiningConfig,
    TilingConfig,
    mine_hard_negatives,
)
from tests.llm.support import with_conflicting_columns, stored, table

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def reference_triplets(rows, anchor_modulus, config):
    valid_vectors = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triplets = []
    for anchor, (vector, label) in valid_vectors.items():
        if anchor % anchor_modulus:
            continue
        scores = {
            candidate: sum(x * y for x, y in zip(vector, valid_vectors[candidate][0]))
            for candidate in valid_vectors
            if candidate != anchor
        }
        ranked = sorted(scores, key=lambda candidate: (-scores[candidate], candidate))
        for positive in [
            candidate for candidate in ranked if valid_vectors[candidate][1] == label
        ][: config.positives]:
            low, high = (
                config.low_percent * scores[positive],
                config.high_percent * scores[positive],
            )
            negatives = [
                candidate
                for candidate in ranked
                if valid_vectors[candidate][1] != label
                and low <= 100 * scores[candidate] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], start=1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def make_clustered_vectors(seed, count, width=8, noise=0.3):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(12, width))
    return centroids[rng.integers(12, size=count)] + noise * rng.normal(
        size=(count, width)
    )


@pytest.mark.parametrize(
    "hardness, tiling",
    [
        (MiningConfig(), TilingConfig()),
        (MiningConfig(2, 3, 0, 100, scale=2), TilingConfig(20, 4, 2000)),
    ],
)
def test_edge_case_rows_match_reference(spark, large_cluster, hardness, tiling):
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [1.0, None],
        [math.nan] * 8,
        [math.inf],
        [1.5, -2.0],
        [3e13, 1.0],
        [0.5] * 11,
    ]
    vectors = [*make_clustered_vectors(1, 600).tolist(), *[[0.7] * 8] * 300]
    rows = [
        (i - 50, vector, None if i % 41 == 0 else i % 7 % 4)
        for i, vector in enumerate(vectors)
    ]
    rows += [(1001 + 10 * i, vector, 1) for i, vector in enumerate(edge_cases)]
    rows += [(2000 + 10 * i, vector, 2) for i, vector in enumerate(edge_cases[:7])]
    rows += [*rows[:70], (None, [1.0] * 8, 1), (3000, [1.0] * 8, 99)]
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows),
        "is_anchor",
        "block",
        "shard",
        "tile",
        "cluster",
        "rank",
    )

    triplets_df = mine_hard_negatives(
        embeddings_df, col("vec_id") % 10 == 0, hardness, tiling
    )

    assert sorted(map(tuple, triplets_df.collect())) == reference_triplets(
        rows, 10, hardness
    )


def test_sample_data_matches_reference(spark, sample_dir):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in stored(sample_dir, "embeddings")
    ]

    triplets_df = mine_hard_negatives(
        spark.read.parquet(f"{sample_dir}/embeddings.parquet"), col("vec_id") % 100 == 0
    )

    assert (
        sorted(map(tuple, triplets_df.collect()))
        == reference_triplets(rows, 100, MiningConfig())
        != []
    )


def test_negative_score_bounds_are_inclusive(spark):
    rows = [
        (0, [1.0], 0),
        (1, [10.0], 0),
        *((score + 10, [float(score)], 1) for score in range(12)),
    ]

    triplets_df = mine_hard_negatives(
        table(spark, EMBEDDINGS_SCHEMA, rows), col("vec_id") == 0, MiningConfig(scale=1)
    )

    assert [row.negative_score for row in triplets_df.orderBy("rank").collect()] == [
        9,
        8,
        7,
        6,
        5,
        4,
        3,
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 1)]])
def test_returns_no_rows_without_anchors(spark, rows):
    assert (
        mine_hard_negatives(
            table(spark, EMBEDDINGS_SCHEMA, rows), col("vec_id") == 0
        ).count()
        == 0
    )


@pytest.mark.parametrize("noise", [0, 0.05, 3])
def test_cluster_member_scores_do_not_exceed_upper_bound(noise):
    matrix = np.floor(256 * make_clustered_vectors(2, 2000, noise=noise))
    matrix[::97] = 0
    searcher = ShardSearcher(VectorBatch(np.arange(2000), np.zeros(2000), matrix))
    anchors = matrix[:200]
    clusters = cluster_anchors(anchors, 10)

    for members in (anchors[clusters == cluster] for cluster in np.unique(clusters)):
        upper_bounds = np.outer(
            np.linalg.norm(members, axis=1), searcher.bounds(members)
        )
        assert (inner_products(members, matrix) <= upper_bounds).all()


def test_search_terminates_early_with_full_recall_on_tight_clusters():
    matrix = np.floor(256 * make_clustered_vectors(3, 20_000, width=32, noise=0.05))
    vectors = VectorBatch(np.arange(20_000), np.zeros(20_000), matrix)
    anchors = VectorBatch(*(column[:240] for column in vectors))
    searcher = ShardSearcher(vectors)
    searches = SearchBatch(
        np.arange(240), np.full(240, -MAX_SCORE), np.full(240, MAX_SCORE)
    )

    hits = list(
        searcher.search(
            anchors, cluster_anchors(anchors.matrix, 4), searches, 1, same_label=True
        )
    )

    scores = inner_products(anchors.matrix, matrix)
    np.fill_diagonal(scores, -MAX_SCORE)
    assert {
        i: vec_id for batch in hits for i, vec_id in zip(batch.search, batch.ids)
    } == dict(enumerate(scores.argmax(1)))
    assert searcher.compared < scores.size / 5
