"""Tests for the parity-sketch Jaccard join against a brute-force all-pairs reference."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.jaccard import cells, join
from ledgerloom.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from ledgerloom.llm.jaccard.sketches import PARITY_BITS, Similarity, parity_sketch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    apply_random_edits,
    reference_components,
    reference_similar_pairs,
    reference_shingles,
    random_text,
    stored,
)


def make_edge_case_texts():
    """Build texts covering near-threshold groups, chains across size bands, boilerplate and very short documents."""
    rng = random.Random(4)
    base_text = random_text(1, 150)
    boilerplate = random_text(2, 90)
    return [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base_text, seed, 1 + seed % 4) for seed in range(60)),
        *(
            " ".join(random_text(3, 400).split()[:length])
            for length in range(1, 400, 7)
        ),
        *(f"{boilerplate} {random_text(seed, seed % 25)}" for seed in range(100, 160)),
        *(" ".join(rng.choices("aAb", k=rng.randrange(40))) for _ in range(80)),
        *(apply_random_edits(random_text(5, 20_000), seed, 170) for seed in range(3)),
        base_text,
    ]


def assert_groups(df, texts, similarity):
    shingle_sets = {
        doc_id: reference_shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    components = reference_components(shingle_sets, similarity.percent)
    assert sorted(df.collect()) == [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def test_sketches_never_overestimate_symmetric_difference():
    hashes = np.random.default_rng(1).integers(0, 1 << 64, 500, np.uint64)

    for num_dropped in range(60):
        sketch_xor = parity_sketch(hashes[num_dropped:], 40) ^ parity_sketch(
            hashes[: 500 - num_dropped], 40
        )
        assert (
            1.6 * num_dropped
            <= np.bitwise_count(sketch_xor & PARITY_BITS).sum()
            <= 2 * num_dropped
        )
        assert np.count_nonzero(sketch_xor) <= 2 * num_dropped


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_candidate_pairs_share_a_band_with_enough_segments(percent):
    similarity = Similarity(percent=percent)

    for size in range(1, 200):
        for larger_size in range(size, similarity.largest_partner(size) + 1):
            band = similarity.bands(larger_size).start
            assert band in similarity.bands(size)
            assert similarity.segments(band) > similarity.allowance(size, larger_size)


def test_query_matches_reference_groups_on_sample_data(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sample_dir, "documents")}

    assert_groups(queries.near_duplicates(spark, sample_dir), texts, Similarity(3, 90))


@pytest.mark.parametrize("similarity", [Similarity(3, 90), Similarity(5, 80)])
def test_groups_are_exact_when_spread_over_many_blocks(
    spark, large_cluster, similarity
):
    texts = dict(enumerate(make_edge_case_texts()))

    assert_groups(
        near_duplicate_groups(documents(spark, texts.items()), similarity, 4096),
        texts,
        similarity,
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    shingle_sets = {
        doc_id: reference_shingles(text, 5)
        for doc_id, text in enumerate(make_edge_case_texts())
    }
    min_id_by_set = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }

    pairs, members = find_similar_pairs(
        documents(spark, enumerate(make_edge_case_texts())), block_bytes=4096
    )

    expected = reference_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_set.items()}, 80
    )
    assert sorted(pairs.collect()) == sorted(
        (*pair, *sizes) for pair, sizes in expected.items()
    )
    assert sorted(members.collect()) == [
        (doc_id, len(shingles), min_id_by_set.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]


@pytest.fixture
def verified_counts(monkeypatch):
    """Record the number of distinct pairs whose texts are fetched in each verification round."""
    counts, original_verified = [], cells.verified

    def verified_spy(pairs, *args):
        counts.append(
            len(
                {
                    frozenset(pair)
                    for pair in pairs.select("doc_id", "partner").collect()
                }
            )
        )
        return original_verified(pairs, *args)

    monkeypatch.setattr(cells, "verified", verified_spy)
    return counts


def test_large_near_duplicate_group_is_connected_with_few_verifications(
    spark, verified_counts
):
    docs = documents(
        spark,
        [
            (seed, apply_random_edits(random_text(1, 130), seed, 1))
            for seed in range(1000)
        ],
    )

    groups = near_duplicate_groups(docs, block_bytes=10 * 1024)

    assert {row.component_id for row in groups.collect()} == {0}
    assert sum(verified_counts) < 100


def test_templated_pages_fetch_texts_only_for_close_pairs(spark, verified_counts):
    rng = random.Random(6)
    template = random_text(1, 300).split()
    variants = (
        {i: f"other{i}-{rng.randrange(3)}" for i in rng.sample(range(300), 5)}
        for _ in range(800)
    )
    texts = dict(
        enumerate(
            " ".join(edits.get(*indexed_word) for indexed_word in enumerate(template))
            for edits in variants
        )
    )

    groups = near_duplicate_groups(
        documents(spark, texts.items()), Similarity(3, 90), 32 * 1024
    )

    assert_groups(groups, texts, Similarity(3, 90))
    assert 0 < sum(verified_counts) < len(texts) / 5


def test_deferred_pairs_are_verified_in_later_rounds(
    spark, verified_counts, monkeypatch
):
    monkeypatch.setattr(join, "FIRST_PAIRS", 1)
    words = random_text(7, 400).split()
    texts = dict(
        enumerate(" ".join(words[5 * (i // 2) + i % 2 :][:44]) for i in range(120))
    )

    assert_groups(
        near_duplicate_groups(documents(spark, texts.items()), block_bytes=1024),
        texts,
        Similarity(),
    )
    assert len(verified_counts) > 1


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (5, nine_words),
        (5, nine_words),
        (3, f"{nine_words} j"),
        (4, "a b c d e f g h"),
        (None, nine_words),
        (7, None),
        (8, " "),
        (9, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "component_id", "sketch_id", "block"
    )

    deduped_df = drop_near_duplicates(docs, Similarity(1, 90))

    assert deduped_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 4, 7, 8, 9]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
