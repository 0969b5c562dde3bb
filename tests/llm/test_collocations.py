"""Tests for collocation mining against a brute-force n-gram counting reference."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerloom.llm import collocations, queries
from ledgerloom.llm.collocations import (
    CollocationConfig,
    mine_collocations,
    build_padded_windows,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    run_expected_sql,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def reference_collocations(rows, config):
    counts_by_lang = {}
    for _, text, lang in rows:
        ngram_counts = counts_by_lang.setdefault(
            "und" if lang is None else lang, Counter()
        )
        for segment in re.split(rb"[.,;:!?\n-\r]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^ \t]+", segment))
            for size in range(1, config.max_words + 1):
                ngram_counts.update(
                    words[i : i + size] for i in range(len(words) - size + 1)
                )
    results = []
    for lang, freq in counts_by_lang.items():
        candidates = {
            b" ".join(words): words
            for words in freq
            if len(words) > 1 and freq[words] >= config.min_count
        }
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        ranked = []
        for phrase, words in candidates.items():
            containing_ngrams = [
                ngram
                for text, ngram in candidates.items()
                if b" %b " % phrase in b" %b " % text
            ]
            if not any(
                100 * freq[ngram] >= config.absorbed_percent * freq[words]
                for ngram in containing_ngrams
                if ngram != words
            ):
                splits = [
                    (split, freq[words[:split]], freq[words[split:]])
                    for split in range(1, len(words))
                ]
                score, _, left_count, right_count = min(
                    (10**6 * freq[words] ** 2 // (x * y), split, x, y)
                    for split, x, y in splits
                )
                ranked.append((-score, -freq[words], phrase, left_count, right_count))
        for rank, (neg_score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(ranked)[: config.top], start=1
        ):
            values = (
                lang,
                rank,
                phrase.decode(),
                -neg_count,
                left_count,
                right_count,
                total_words,
                -neg_score,
            )
            results.append(
                dict(
                    zip(("lang", "rank", "phrase", "a", "l", "r", "n", "score"), values)
                )
            )
    return results


def random_phrase_text(seed, num_phrases):
    rng = random.Random(seed)
    phrases = [
        "New York",
        "new york city",
        "a",
        "a a a",
        "É",
        "é",
        "of the",
        "the",
        "z\xa0z",
        "😀",
        "�",
        "x y z w",
    ]
    separators = [" "] * 6 + ["\t", "  ", ". ", "\n", "\x0b", "?!"]
    return "".join(
        rng.choice(phrases) + rng.choice(separators) for _ in range(num_phrases)
    )


@pytest.mark.parametrize(
    "rules, passes",
    [
        (CollocationConfig(), 2),
        (CollocationConfig(2, 1, 50, 7), 1),
        (CollocationConfig(4, 3, 30, 40), 3),
        (CollocationConfig(3, 4, 0, 99), 1),
    ],
)
def test_edge_case_texts_match_reference(spark, large_cluster, rules, passes):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_phrase_text(seed, 150) for seed in range(12)),
        "long piece without an end " * 20_000,
    ]
    rows = [
        (i % 5 or None, text, ["en", None, "und", "", "de"][i % 5])
        for i, text in enumerate(texts)
    ]
    rows += rows[9:12]
    docs = with_conflicting_columns(
        table(spark, DOCS_SCHEMA, rows),
        "piece",
        "words",
        "word_0",
        "window",
        "phrase",
        "rank",
        "n",
    )

    assert_same_rows(
        collect_rows(mine_collocations(docs, rules, passes)),
        reference_collocations(rows, rules),
    )


def test_matches_hand_computed_example(spark):
    docs = table(
        spark,
        DOCS_SCHEMA,
        [(1, "San Luis Obispo. " * 3 + "san luis, " * 4 + "luis", "es")],
    )

    actual = (
        mine_collocations(docs, CollocationConfig(min_count=3))
        .orderBy("rank")
        .drop("lang")
        .collect()
    )

    # "luis obispo" occurs only within the longer phrase and is dropped; "san luis" mostly occurs on its own.
    assert [tuple(row) for row in actual] == [
        (1, "san luis", 7, 7, 8, 18, 875_000),
        (2, "san luis obispo", 3, 7, 3, 18, 428_571),
    ]


def test_builds_one_padded_window_per_word(spark):
    windows = build_padded_windows(
        table(spark, DOCS_SCHEMA, [(1, "a b c d. e", None)]), CollocationConfig()
    ).drop("lang")

    expected = [
        ("a", "b", "c"),
        ("b", "c", "d"),
        ("c", "d", None),
        ("d", None, None),
        ("e", None, None),
    ]
    assert [tuple(row) for row in windows.collect()] == expected


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**15
    left_count = 10**15 + 1
    right_count = 10**15
    rows = [
        ("en", [], 5 * phrase_count),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
        ("en", ["x", "y"], phrase_count),
    ]
    counts = table(spark, "lang STRING, words ARRAY<STRING>, count BIGINT", rows)
    monkeypatch.setattr(collocations, "phrase_counts", lambda *_: counts)

    assert mine_collocations(table(spark, DOCS_SCHEMA, [])).first().score == 999_999


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "", "en"), (3, "too rare", "en")]]
)
def test_returns_no_rows_without_candidates(spark, rows):
    assert mine_collocations(table(spark, DOCS_SCHEMA, rows)).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_expected_sql(queries.top_collocations, sample_dir)

    assert expected
    assert_same_rows(
        collect_rows(queries.top_collocations(spark, sample_dir)), expected
    )
