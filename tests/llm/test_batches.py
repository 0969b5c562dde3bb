"""Tests for the Arrow batch helpers shared by all Python stages."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ledgerloom.llm import ragged, tasks
from ledgerloom.llm.words import Words
from tests.llm.support import EDGE_CASE_TEXTS, reference_words


def test_batch_slices_are_size_bounded_and_round_trip(monkeypatch):
    monkeypatch.setattr(tasks, "BATCH_BYTES", 8)
    payloads = [b"abcd", b"", b"efghij", b"k" * 40, b"lm", b""]

    chunks = [
        batch["run"]
        for batch in tasks.split_batch_by_bytes(
            pa.record_batch({"run": payloads}), "run"
        )
    ]

    assert [chunk.to_pylist() for chunk in chunks] == [
        payloads[:3],
        payloads[3:4],
        payloads[4:],
    ]
    for chunk in chunks:
        values, offsets = ragged.from_binary_array(chunk, np.dtype("<u2"))
        assert ragged.to_binary_array(values, offsets).to_pylist() == chunk.to_pylist()


def test_words_are_split_on_ascii_whitespace_only():
    words = Words.of(pa.array(["skipped", *EDGE_CASE_TEXTS[1:]]).slice(1))

    actual = [
        words.distinct.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.offsets)
    ]

    assert actual == [reference_words(text) for text in EDGE_CASE_TEXTS[1:]]
