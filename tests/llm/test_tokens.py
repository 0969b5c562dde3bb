"""Tests for tokenization and the statistics derived from the token length histogram."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest

from ledgerloom.llm import queries, tokenizer
from ledgerloom.llm.token_counts import LengthHistogram
from ledgerloom.llm.tokenizer import Vocabulary
from ledgerloom.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    measure_peak_memory_mb,
    reference_token_ids,
    random_text,
    stored,
    table,
)


def encode(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts), Words.of(pa.array(texts)))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(5)
    alphabets = ("".join(map(chr, range(0x180))), "aaab. ", "thesingÉß!?1' ", "=-*")
    random_texts = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(40)))
        for _ in range(5000)
    ]

    for batch in (
        [*EDGE_CASE_TEXTS[1:], *random_texts, *alphabets[0], random_text(1, 3000, 900)],
        [""],
        ["\u00a0"],
        ["a"],
    ):
        assert encode(queries.training_vocabulary(), batch) == [
            reference_token_ids(text) for text in batch
        ]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    name = "byte_bpe_50k.json"

    assert encode(Vocabulary.load(name), EDGE_CASE_TEXTS[1:]) == [
        reference_token_ids(text, name, ()) for text in EDGE_CASE_TEXTS[1:]
    ]
    with pytest.raises(ValueError, match="marks word ends"):
        encode(Vocabulary.load(name, by_word=True), ["a"])


@pytest.mark.parametrize(
    ("name", "by_word"),
    [
        ("word_bpe_49k.json", True),
        ("word_bpe_49k.json", False),
        ("byte_bpe_50k.json", False),
    ],
)
def test_windowed_encoding_matches_full_text_encoding(monkeypatch, name, by_word):
    monkeypatch.setattr(tokenizer, "WINDOW", 1500)
    rng = random.Random(2)
    alphabets = (
        "x",
        "ab",
        "0123456789",
        "=-",
        "thesing",
        "ABCDEFGHabcdefgh0123+/",
        "日本語のテキスト。😀",
        "e\u0301\u0323İΣ각\u1100\u1161\u11a8",
        "\u0301\u0323",
        " \n",
        ["<|endoftext|>", "'s", "'", "ll", "!", " ", "  ", "word"],
    )
    texts = ["".join(rng.choices(alphabet, k=6001)) for alphabet in alphabets]

    assert encode(Vocabulary.load(name, by_word=by_word), texts) == [
        reference_token_ids(text, name, ()) for text in texts
    ]


def test_encoding_large_text_without_whitespace_uses_bounded_memory():
    code = (
        "from ledgerloom.llm import queries, words",
        "queries.training_vocabulary().encode(texts, words.Words.of(texts))",
    )

    assert measure_peak_memory_mb(code) < 500


def test_profile_matches_per_document_token_counts(spark, sample_dir):
    lengths = [
        len(reference_token_ids(doc["text"])) for doc in stored(sample_dir, "documents")
    ]

    rows = collect_by_id(queries.token_length_profile(spark, sample_dir), "n_tokens")

    assert {length: row["documents"] for length, row in rows.items()} == Counter(
        lengths
    )
    for limit, row in rows.items():
        assert (
            row["kept_tokens"]
            == sum(min(length, limit) for length in lengths)
            == sum(lengths) - row["lost_tokens"]
        )
        assert row["quantile"] == sum(length <= limit for length in lengths) / len(
            lengths
        )
        assert (row["total_documents"], row["total_tokens"]) == (
            len(lengths),
            sum(lengths),
        )


def test_truncation_stats_and_quantiles_are_exact(spark):
    lengths = [0, 3, 3, 3, 7, 20_000, 20_000, 70_000, 70_001, 5_000_000_000]
    histogram = LengthHistogram.of_lengths(
        table(spark, "n_tokens BIGINT", zip(lengths))
    )
    limits = [0, 1, 3, 4, 19_999, 70_000, 2**40]
    deciles = range(11)

    kept_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert sorted(histogram.truncation(limits).collect()) == [
        (
            limit,
            kept_tokens[limit],
            sum(lengths) - kept_tokens[limit],
            sum(length > limit for length in lengths),
        )
        for limit in limits
    ]
    assert sorted(
        histogram.quantiles([decile / 10 for decile in deciles]).collect()
    ) == [(decile / 10, lengths[max(decile - 1, 0)]) for decile in deciles]
    with pytest.raises(ValueError, match="from 0 to 1"):
        histogram.quantiles([math.pi])


def test_histogram_counts_rows_with_duplicate_or_null_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (1, "a b"), (None, None), (2, "")]),
        "n_tokens",
        "documents",
    )

    histogram = LengthHistogram.of(docs, queries.training_vocabulary())

    assert sorted(histogram.rows.select("n_tokens", "documents").collect()) == [
        (1, 2),
        (3, 2),
    ]


def test_empty_input_returns_empty_histogram(spark):
    histogram = LengthHistogram.of(documents(spark, []), queries.training_vocabulary())

    assert (histogram.total_documents, histogram.total_tokens) == (0, 0)
    assert histogram.profile().isEmpty()
