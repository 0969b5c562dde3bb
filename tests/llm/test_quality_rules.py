"""Tests for document quality metrics and their thresholds."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.quality_rules import Threshold, assess_quality, keep_passing
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    reference_words,
    random_text,
    stored,
)

CLEAN_TEXT = (
    "The river rose during the night, and by morning the lower fields were under water.\n"
    "Farmers moved their sheep to the ridge while a ferry carried children to school.\n"
    "Nobody in the village could remember a wetter spring, although old diaries mention one.\n"
    "When the sun returned, everyone helped with repairing fences and clearing mud from cellars."
)


def reference_metrics(text):
    words = reference_words(text)
    lines = [line for line in (text or "").split("\n") if reference_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_for_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(2)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "#b\r\n", "A "]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 100_000, 12),
        *("".join(rng.choices(fragments, k=size)) for size in range(120)),
    ]

    rows = collect_by_id(assess_quality(documents(spark, enumerate(texts))))

    for doc_id, text in enumerate(texts):
        assert reference_metrics(text).items() <= rows[doc_id].items()


def test_query_rejects_low_quality_and_keeps_clean_documents(spark, sample_dir):
    rows = collect_by_id(queries.quality_verdicts(spark, sample_dir))

    for doc in stored(sample_dir, "documents"):
        expected = reference_metrics(doc["text"])
        expected["base_failed"] = (
            expected["n_words"] < 10
            or 5 * expected["n_repeat_words"] > expected["n_words"]
        )
        assert expected.items() <= rows[doc["doc_id"]].items()
    for label in stored(sample_dir, "labels"):
        row = rows[label["doc_id"]]
        assert row["kept"] == (label["quality"] == 1 and not row["base_failed"])


def test_each_rule_flags_only_its_own_violation(spark):
    words = CLEAN_TEXT.split()
    failing_text_by_rule = {
        "too_short": "The river rose.",
        "repeated_phrases": CLEAN_TEXT + " " + CLEAN_TEXT.replace("\n", " "),
        "odd_word_length": " ".join(word * 4 for word in words[:30]),
        "many_symbols": " | ".join(words),
        "few_letters": " ".join(f"{word} {10**6 + i}" for i, word in enumerate(words)),
        "shouting": CLEAN_TEXT.upper(),
        "few_stop_words": " ".join(f"x{word}" for word in words),
        "repeated_lines": "\nAdvertisement\n".join(words),
        "bullet_lines": "\n".join(f"- {word} {i}" for i, word in enumerate(words)),
        "ellipsis_lines": CLEAN_TEXT.replace(".", "... "),
    }

    rows = collect_by_id(
        assess_quality(
            documents(spark, enumerate([CLEAN_TEXT, *failing_text_by_rule.values()]))
        )
    )

    assert [rows[doc_id]["failed_rules"] for doc_id in sorted(rows)] == [
        [],
        *([name] for name in failing_text_by_rule),
    ]


def test_bounds_are_inclusive_and_exact(spark):
    rule = Threshold(
        "symbols", "n_symbols", per="n_words", at_least=0.1, at_most=0.3, from_words=10
    )
    texts = ["#" * n_symbols + "w " * 10 for n_symbols in (0, 1, 3, 4)] + ["#### w"]

    rows = collect_by_id(assess_quality(documents(spark, enumerate(texts)), [rule]))

    assert [rows[doc_id]["kept"] for doc_id in range(5)] == [
        False,
        True,
        True,
        False,
        True,
    ]
    with pytest.raises(ValueError, match="distinct names"):
        assess_quality(documents(spark, []), [rule, rule])


def test_filter_preserves_passing_rows_and_input_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, CLEAN_TEXT), (2, None)]
        ),
        "kept",
        "report",
        "n_words",
    )

    assert keep_passing(docs).collect() == docs.filter("text IS NOT NULL").collect()
    assert [row.kept for row in assess_quality(docs).collect()] == [
        True,
        True,
        True,
        False,
    ]
    assert keep_passing(documents(spark, [])).isEmpty()


def test_query_plan_is_a_projection_that_splits_each_text_once(
    spark, sample_dir, capsys
):
    queries.quality_verdicts(spark, sample_dir).explain()

    plan = capsys.readouterr().out
    assert plan.count("regexp_extract_all") == 1
    assert not [
        node for node in ("Exchange", "Python", "Arrow", "Generate") if node in plan
    ]
