"""Tests for exact deduplication based on assigning IDs to text blocks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgerloom.llm import exact_dedup, queries
from ledgerloom.llm.exact_dedup import drop_exact_duplicates, exact_groups
from ledgerloom.llm.text import ascii_lower
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    run_expected_sql,
)
from tests.support.compare import assert_same_rows, collect_rows


def reference_duplicate_groups(texts):
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault((text or "").encode().lower(), []).append(doc_id)
    return sorted(
        (doc_id, group[-1], len(group), doc_id == group[-1])
        for group in ids_by_text.values()
        for doc_id in group
    )


def test_query_matches_reference_sql(spark, sample_dir):
    query = queries.exact_duplicates

    assert_same_rows(
        collect_rows(query(spark, sample_dir)), run_expected_sql(query, sample_dir)
    )


def test_edge_case_and_long_texts_are_compared_bytewise(spark):
    long_text = "ab" * 40_000
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "é",
        "É",
        "Éa",
        "ÉA",
        long_text,
        long_text.upper(),
        long_text + "a",
        long_text[:-1] + "c",
        long_text[:4096],
    ]

    groups = exact_groups(documents(spark, enumerate(texts)), ascii_lower("text"))

    assert sorted(groups.collect()) == reference_duplicate_groups(texts)


@pytest.mark.parametrize("routes", [1, 1 << 60])
def test_hash_collisions_and_skewed_blocks_do_not_affect_groups(
    spark, large_cluster, monkeypatch, routes
):
    monkeypatch.setattr(
        exact_dedup, "_route", lambda block: pmod(xxhash64(block), lit(routes))
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices("aä", k=rng.randrange(7))) for _ in range(600)] + [
        "aäaäa"
    ] * 300

    groups = exact_groups(documents(spark, enumerate(texts)), block_bytes=2)

    assert sorted(groups.collect()) == reference_duplicate_groups(texts)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (None, "c"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "name", "block")

    deduped_df = drop_exact_duplicates(docs)

    assert deduped_df.columns == docs.columns
    assert sorted(
        deduped_df.filter("kept = 'mine'").select("doc_id", "text").collect()
    ) == [(2, "a"), (3, "b"), (5, "")]


def test_empty_input_returns_no_groups(spark):
    assert exact_groups(documents(spark, [])).isEmpty()
