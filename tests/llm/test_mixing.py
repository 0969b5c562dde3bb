"""Tests for source mixing targets, the quota tree and shard assignment."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    named_weights,
    plan_mix,
    repeating_weights,
)
from ledgerloom.llm.quota_tree import assign_blocks_to_shards, iter_shard_allocations
from tests.llm.support import (
    collect_by_id,
    with_conflicting_columns,
    reference_words,
    random_text,
    stored,
    table,
)


def make_source_docs_df(spark, rows):
    return table(spark, "doc_id BIGINT, text STRING, source STRING", rows)


def reference_targets(sizes, weights):
    capped = set()
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(2 * sizes[source] for source in capped)
        uncapped_weight = sum(weights[source] for source in sizes.keys() - capped)
        targets = {
            source: (
                2 * sizes[source]
                if source in capped
                else budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        ([100, 100], [3, 2], [180, 120]),
        ([10, 30, 160], [5, 2, 1], [20, 60, 220]),
        ([0, 100], [5, 1], [0, 150]),
        ([10, 90], [1, 0], [20, 0]),
        ([], [], []),
    ],
)
def test_redistributes_excess_budget_from_capped_sources(sizes, weights, targets):
    assert compute_capped_targets(sizes, weights, scale=1.5, max_epochs=2) == targets


def test_assigns_each_block_once_to_balanced_shards(spark):
    quotas = [2000, 0, 7, 995]

    assignments = assign_blocks_to_shards(spark, quotas, shards=600, seed=1).collect()

    blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == blocks
    assert Counter(Counter(row.shard for row in assignments).values()) == {5: 598, 6: 2}


def test_shard_allocation_has_hypergeometric_mean_and_variance():
    samples = [
        next(iter_shard_allocations(np.array([30, 70]), 5, seed, range(3, 4)))[2][0]
        for seed in range(3000)
    ]

    assert np.mean(samples) == pytest.approx(20 * 0.3, rel=0.02)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.1)


def test_query_meets_each_target_within_half_a_document(spark, sample_dir):
    doc_sizes_by_source = defaultdict(dict)
    for doc in stored(sample_dir, "documents"):
        doc_sizes_by_source[doc["source"]][doc["doc_id"]] = len(
            reference_words(doc["text"])
        )
    sizes = {
        source: sum(doc_sizes.values())
        for source, doc_sizes in doc_sizes_by_source.items()
    }
    targets = reference_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    )

    rows = collect_by_id(queries.source_mix(spark, sample_dir))

    for source, doc_sizes in doc_sizes_by_source.items():
        assert (
            abs(sum(rows[doc_id]["taken"] for doc_id in doc_sizes) - targets[source])
            <= max(doc_sizes.values()) / 2
        )
        for doc_id, size in doc_sizes.items():
            row = rows[doc_id]
            assert (row["size"], row["source_size"]) == (size, sizes[source])
            assert row["target"] == pytest.approx(targets[source])
            assert row["taken"] in (0, size, 2 * size)
    placements = [
        placement
        for row in rows.values()
        for placement in zip(row["shards"].split(","), row["positions"].split(","))
    ]
    shard_sizes = Counter(int(shard) for shard, _ in placements if shard)
    assert sorted(shard_sizes) == list(range(64)) and shard_sizes.total() == sum(
        row["copies"] for row in rows.values()
    )
    assert set(placements) - {("", "")} == {
        (str(shard), str(i)) for shard in shard_sizes for i in range(shard_sizes[shard])
    }


def test_report_placements_match_quota_tree_allocations(spark):
    docs = make_source_docs_df(
        spark, [(i, "word", "ab"[i % 3 > 0]) for i in range(900)]
    )
    mix = plan_mix(
        docs,
        MixConfig(named_weights({"a": 1, "b": 1}), max_epochs=2, seed=5, min_shards=4),
    )

    placements = sorted(
        mix.report().select(inline("places"), "doc_id", "source").collect()
    )

    allocations = iter_shard_allocations(np.array([450, 450]), 4, 5, range(4))
    quotas = {
        (shard, source): count
        for shard, _, counts in allocations
        for source, count in zip("ab", counts)
    }
    assert Counter((row.shard, row.source) for row in placements) == quotas
    assert [(row.doc_id, row.shard) for row in placements] == mix.rows("shard").select(
        "doc_id", "shard"
    ).collect()


def test_short_documents_fill_target_when_oversized_document_is_skipped(spark):
    sizes = [3000, *[10] * 200]
    rows = [
        (1000 * source_id + i, "a " * size, f"s{source_id}")
        for source_id in range(4)
        for i, size in enumerate(sizes)
    ]

    mix = plan_mix(
        make_source_docs_df(spark, rows),
        MixConfig(repeating_weights(1), scale=0.375, min_shards=4),
    )

    totals_df = (
        mix.report()
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.max("copies"))
        .drop("source")
    )
    assert totals_df.collect() == [(1875, 1880, 1)] * 4


def test_shards_are_balanced_interleaved_and_deterministic(spark, large_cluster):
    docs = with_conflicting_columns(
        make_source_docs_df(spark, [(i, "a b c", "ab"[i % 3 > 0]) for i in range(900)]),
        "shard",
        "turn",
    )
    config = MixConfig(
        named_weights({"a": 1, "b": 1}), scale=1, max_epochs=2, min_shards=4
    )

    rows = plan_mix(docs, config).rows("bucket").collect()

    assert rows == plan_mix(docs.repartition(5), config).rows("bucket").collect()
    assert list(rows[0].asDict()) == [*docs.columns, "bucket"]
    assert Counter(row.source for row in rows) == {"a": 450, "b": 450}
    assert Counter(
        Counter(row.doc_id for row in rows if row.source == "a").values()
    ) == {1: 150, 2: 150}
    assert Counter(row.bucket for row in rows) == dict.fromkeys(range(4), 225)
    assert all(
        {row.source for row in rows[start : start + 30]} == {"a", "b"}
        for start in range(0, 900, 30)
    )


def test_edge_case_rows_get_expected_targets(spark):
    rows = [
        (1, "a b", "Z"),
        (1, "a b", "Z"),
        (2, None, "a"),
        (3, "", "é"),
        (None, "x", "y"),
    ]
    rows.append((4, random_text(1, 50_000), None))
    config = MixConfig(
        repeating_weights(1, 1, 1, 7), scale=2, max_epochs=2, min_shards=2
    )

    report_df = (
        plan_mix(make_source_docs_df(spark, rows), config)
        .report()
        .select("doc_id", "size", "target", "taken")
    )

    assert sorted(report_df.collect()) == [
        (1, 2, 4, 4),
        (2, 0, 0, 0),
        (3, 0, 0, 0),
        (4, 50_000, 100_000, 100_000),
    ]
    with pytest.raises(ValueError, match="more than 3 sources"):
        plan_mix(make_source_docs_df(spark, rows), replace(config, max_sources=3))


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(make_source_docs_df(spark, []), queries.MIX_CONFIG)

    assert mix.report().isEmpty() and mix.rows().isEmpty()
