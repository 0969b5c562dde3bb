"""Tests for the Hilbert index and sequence packing in Hilbert curve order."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, nullifzero

from ledgerloom.llm import queries
from ledgerloom.llm.hilbert import hilbert_index
from ledgerloom.llm.packing import ID_TYPE, assemble_sequences, pack_pieces
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    documents,
    reference_token_ids,
    random_text,
    stored,
)


def sort_in_stream_order(pieces_df, capacity):
    """Collect pieces sorted by sequence and offset, asserting that they fill the sequences without gaps."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, capacity)
        assert 0 < piece.length <= capacity - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))

    index = hilbert_index(cells.T, bits)

    assert sorted(index) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1)) == {1}


def test_query_packs_each_token_once_and_groups_similar_documents(spark, sample_dir):
    docs = {doc["doc_id"]: doc for doc in stored(sample_dir, "documents")}
    token_ids = {
        doc_id: np.array(reference_token_ids(doc["text"]), ID_TYPE)
        for doc_id, doc in docs.items()
    }

    packed_lengths = {}
    for piece in sort_in_stream_order(queries.packed_pieces(spark, sample_dir), 4096):
        assert (piece.start, piece.doc_tokens) == (
            packed_lengths.get(piece.doc_id, 0),
            len(token_ids[piece.doc_id]),
        )
        packed_lengths[piece.doc_id] = piece.start + piece.length
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : packed_lengths[piece.doc_id]]
        )

    assert packed_lengths == {doc_id: len(ids) for doc_id, ids in token_ids.items()}
    assert (
        np.mean(
            [
                docs[prev_id]["lang"] == docs[next_id]["lang"]
                for prev_id, next_id in itertools.pairwise(packed_lengths)
            ]
        )
        > 0.75
    )


def test_edge_case_and_duplicate_rows_pack_identically_after_repartition(
    spark, large_cluster
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (20, "a b"),
        (20, "b a"),
        (20, "a b"),
        (21, random_text(1, 5000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "ids", "position")
    vocabulary = queries.training_vocabulary()

    pieces = sort_in_stream_order(pack_pieces(docs, vocabulary, 64), 64)

    reconstructed = []
    for piece in pieces:
        reconstructed += [(piece.doc_id, [])] * (piece.start == 0)
        reconstructed[-1][1].extend(np.frombuffer(piece.ids, ID_TYPE).tolist())
    assert sorted(reconstructed, key=repr) == sorted(
        ((doc_id, reference_token_ids(text)) for doc_id, text in rows), key=repr
    )
    assert pieces == sort_in_stream_order(
        pack_pieces(docs.repartition(5), vocabulary, 64), 64
    )


def test_duplicate_rows_are_packed_in_later_passes(spark):
    rows = [(doc_id, random_text(doc_id, 3)) for doc_id in range(30)]

    pieces_df = pack_pieces(
        documents(spark, rows + rows[:20] + rows[:10]),
        queries.training_vocabulary(),
        64,
    )

    doc_order = [
        piece.doc_id
        for piece in sort_in_stream_order(pieces_df, 64)
        if piece.start == 0
    ]
    assert sorted(doc_order[:30]) == list(range(30))
    assert doc_order[30:] == [
        doc_id
        for n_duplicates in (20, 10)
        for doc_id in doc_order[:30]
        if doc_id < n_duplicates
    ]


def test_pieces_are_ordered_by_shard_then_curve_key(spark):
    docs = documents(spark, [(i, random_text(i, 3)) for i in range(30)])
    shard_col = nullifzero(col("doc_id") % 3)

    pieces = sort_in_stream_order(
        pack_pieces(docs, queries.training_vocabulary(), 64, shard_col), 64
    )

    sort_keys = [(piece.shard, piece.curve_key) for piece in pieces]
    assert sort_keys == sorted(sort_keys) and all(
        piece.shard == piece.doc_id % 3 for piece in pieces
    )


def collect_sequences(spark, capacity):
    pieces_df = pack_pieces(
        documents(spark, [(2, "a b"), (1, "a b")]),
        queries.training_vocabulary(),
        capacity,
    )
    sequences = sorted(assemble_sequences(pieces_df, capacity, pad_id=9).collect())
    return [(*row[:4], np.frombuffer(row.ids, ID_TYPE).tolist()) for row in sequences]


def test_sequences_are_right_padded(spark):
    a, b, eos = reference_token_ids("a b")

    assert collect_sequences(spark, 8) == [
        (0, 6, [1, 2], [0, 3], [a, b, eos, a, b, eos, 9, 9])
    ]


def test_sequences_with_power_of_two_length_are_not_padded(spark):
    a, b, eos = reference_token_ids("a b")

    assert collect_sequences(spark, 4) == [
        (0, 4, [1, 2], [0, 3], [a, b, eos, a]),
        (1, 2, [2], [0], [b, eos]),
    ]


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(documents(spark, []), queries.training_vocabulary(), 8).isEmpty()
