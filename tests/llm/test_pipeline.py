"""Tests for the corpus pipeline, from raw documents to training sequences."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from ledgerloom.llm.mixing import plan_mix
from ledgerloom.llm.queries import MIX_CONFIG
from ledgerloom.llm.staging import materialize
from ledgerloom.llm.tables import DOCUMENTS
from tests.llm.support import (
    with_conflicting_columns,
    reference_components,
    reference_token_ids,
    reference_shingles,
    stored,
    table,
)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    first_doc = stored(sample_dir, "documents")[0]
    edge_cases = [
        first_doc.values(),
        (None, first_doc["text"]),
        (-1, None),
        (-2, ""),
        (-3, first_doc["text"] + " more"),
    ]
    docs = with_conflicting_columns(
        DOCUMENTS.read(spark, sample_dir).union(
            table(spark, DOCUMENTS.schema, edge_cases)
        ),
        "kept",
        "size",
    )
    columns, results = docs.columns, []

    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir), str(tmp_path / name))
        results.append(docs.collect())

    filtered, exact_deduped, near_deduped, mixed, pieces = results
    low_quality_ids = {
        label["doc_id"]
        for label in stored(sample_dir, "labels")
        if label["quality"] == 0
    }
    assert len(filtered) > 800 and (low_quality_ids | {-1, -2}).isdisjoint(
        row.doc_id for row in filtered
    )
    canonical_by_text = {
        row.text.encode().lower(): row
        for row in sorted(row for row in filtered if row.doc_id is not None)
    }
    assert sorted(exact_deduped) == sorted(canonical_by_text.values())
    components = reference_components(
        {row.doc_id: reference_shingles(row.text, 5) for row in exact_deduped}, 80
    )
    assert sorted(near_deduped) == sorted(
        row for row in exact_deduped if components[row.doc_id] == row.doc_id
    )
    assert (
        len(near_deduped) < len(exact_deduped)
        and set(mixed) < set(near_deduped)
        and max(Counter(mixed).values()) == 2
    )
    packed_lengths = Counter()
    expected_lengths = Counter()
    for piece in pieces:
        packed_lengths[piece.doc_id] += piece.length
    for row in mixed:
        expected_lengths[row.doc_id] += len(reference_token_ids(row.text))
    assert packed_lengths == expected_lengths
    sorted_pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    sampled_df = plan_mix(
        spark.read.parquet(str(tmp_path / "near_duplicates")), MIX_CONFIG
    ).draws.select("shard", "doc_id")
    packed_docs = [
        (piece.shard, piece.doc_id) for piece in sorted_pieces if piece.start == 0
    ]
    assert sorted(packed_docs) == sorted(
        sampled_df.collect()
    ) and packed_docs == sorted(packed_docs, key=lambda pair: pair[0])


@pytest.mark.parametrize("name", ["exact_dedup", "near_duplicates", "source_mixing"])
def test_tie_break_for_same_id_and_text_is_order_independent(spark, name):
    rows = [
        (1, "one", "en", "books"),
        (1, "one", "en", "web"),
        (2, "two", "en", "web"),
        (2, "two", "en", "books"),
    ]

    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, DOCUMENTS.schema, rows), ""
    )

    assert {(row.doc_id, row.source) for row in result_df.collect()} == {
        (1, "web"),
        (2, "web"),
    }


def test_rerun_resumes_from_failed_stage(spark, sample_dir, tmp_path, monkeypatch):
    calls = []

    def filter_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("last")
        return (
            docs
            if calls.count("last") > 1
            else docs.filter(raise_error("made-up outage").isNull())
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("last", fail_once)]
    )
    with pytest.raises(Exception, match="made-up outage"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["even"]

    resumed_df = corpus_pipeline.run(spark, sample_dir, str(tmp_path))

    assert calls == ["even", "last", "last"]
    assert resumed_df.count() == sum(
        doc["doc_id"] % 2 == 0 for doc in stored(sample_dir, "documents")
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    table(spark, DOCUMENTS.schema, []).write.parquet(DOCUMENTS.path(str(tmp_path)))

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
