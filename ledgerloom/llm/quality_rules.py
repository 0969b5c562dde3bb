"""Heuristic quality rules: a table of thresholds, compiled into a single projection of built-in functions.

No shuffles or UDFs are needed. The ratios follow Rae et al., "Scaling Language Models" (2021).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_size,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    shiftleft,
    shiftright,
    sort_array,
    split,
    transform,
    xxhash64,
)

from ledgerloom.functions.columns import (
    evaluate_once,
    collect_true_names,
    or_empty_text,
    record,
)
from ledgerloom.functions.integers import low_u32
from ledgerloom.llm.text import WORD_PATTERN, words

REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be at by this are from have or not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch
    de la le et les un du une que est pour qui dans par pas au sur plus en
    el y los del se las por con no una su para es al lo
    """.split())


class Threshold(NamedTuple):
    """A quality rule requiring the metric `count`, optionally divided by the metric `per`, to be within bounds.

    Bounds are inclusive and compared exactly. Ratios are unreliable for short texts, so a rule applies only to
    documents with at least `from_words` words. A ratio of 0/0 passes.
    """

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None
    from_words: int = 0


BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", at_least=10),
    Threshold("repeated_phrases", "n_repeat_words", per="n_words", at_most=0.2),
)
PROSE_THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold(
        "odd_word_length",
        "word_chars",
        per="n_words",
        at_least=2,
        at_most=12,
        from_words=20,
    ),
    Threshold("many_symbols", "n_symbols", per="word_chars", at_most=0.05),
    Threshold(
        "few_letters", "n_letters", per="word_chars", at_least=0.5, from_words=20
    ),
    Threshold("shouting", "n_capitals", per="n_letters", at_most=0.6),
    Threshold(
        "few_stop_words", "n_stop_words", per="n_words", at_least=0.02, from_words=50
    ),
    Threshold("repeated_lines", "dup_line_chars", per="line_chars", at_most=0.3),
    Threshold(
        "bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9, from_words=50
    ),
    Threshold(
        "ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3, from_words=50
    ),
)


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the `doc_id`, text metrics, `failed_rules` names and `kept` flag for each row.

    Rows are evaluated independently, so duplicates and null ids are preserved. Null text has zero words.
    """
    report_df = docs.select(
        "doc_id", _build_quality_report(thresholds, stop_words).alias("report")
    )
    return report_df.select(
        "doc_id",
        "report.measures.*",
        "report.failed_rules",
        _passes_all_rules(col("report")).alias("kept"),
    )


def keep_passing(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = PROSE_THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Filter to the rows that `assess_quality` marks as `kept`, preserving all input columns."""
    return docs.filter(_passes_all_rules(_build_quality_report(thresholds, stop_words)))


def _passes_all_rules(report: Column) -> Column:
    return array_size(report["failed_rules"]) == 0


def _build_quality_report(
    thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    if len({rule.name for rule in thresholds}) < len(thresholds):
        raise ValueError("thresholds need distinct names")

    def evaluate_rules(metrics: Column) -> Column:
        failed_rules = collect_true_names(
            {rule.name: _violates_threshold(rule, metrics) for rule in thresholds}
        )
        return record(measures=metrics, failed_rules=failed_rules.cast("array<string>"))

    return evaluate_once(
        _compute_text_metrics(or_empty_text("text"), stop_words), evaluate_rules
    )


def _violates_threshold(rule: Threshold, metrics: Column) -> Column:
    def compare_to_bound(bound: float) -> Column:
        ratio = Fraction(bound).limit_denominator()
        return metrics[rule.count] * ratio.denominator - ratio.numerator * (
            metrics[rule.per] if rule.per else 1
        )

    too_low = (
        lit(False) if rule.at_least is None else compare_to_bound(rule.at_least) < 0
    )
    too_high = (
        lit(False) if rule.at_most is None else compare_to_bound(rule.at_most) > 0
    )
    return (metrics["n_words"] >= rule.from_words) & (too_low | too_high)


def _compute_text_metrics(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct of all metrics a threshold can reference. Lines without any words are ignored."""

    def count_matching_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{pattern}+", ""))

    def build_metrics(parts: Column) -> Column:
        all_words, lines = parts["words"], parts["lines"]
        metrics = {
            "n_words": array_size(all_words),
            "word_chars": _total_length(all_words),
            "n_symbols": count_matching_chars(SYMBOL_PATTERN),
            "n_letters": count_matching_chars(r"\p{L}"),
            "n_capitals": count_matching_chars(r"\p{Lu}"),
            "n_stop_words": array_size(
                F.filter(all_words, lambda word: lower(word).isin(sorted(stop_words)))
            ),
            "n_repeat_words": _count_words_in_repeats(all_words),
            "n_lines": array_size(lines),
            "line_chars": _total_length(lines),
            "n_dup_lines": array_size(lines) - array_size(array_distinct(lines)),
            "dup_line_chars": _total_length(lines)
            - _total_length(array_distinct(lines)),
            "n_bullet_lines": array_size(
                F.filter(lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": array_size(F.filter(lines, _ends_in_ellipsis)),
        }
        return record(**{name: value.cast("long") for name, value in metrics.items()})

    return evaluate_once(
        record(
            words=words(text),
            lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        ),
        build_metrics,
    )


def _total_length(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_words_in_repeats(all_words: Column) -> Column:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once.

    Sorting makes duplicate n-grams adjacent. Integers sort much faster than strings, so each n-gram's hash and
    start index are first packed into one long, and only n-grams with equal hashes are then compared as strings.
    """

    # `slice` would copy the whole array for every n-gram.
    def get_ngram(start: Column) -> list[Column]:
        return [get(all_words, start + offset) for offset in range(REPEAT_WINDOW)]

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    start_words = F.slice(
        all_words, 1, greatest(array_size(all_words) - (REPEAT_WINDOW - 1), lit(0))
    )
    packed = transform(
        start_words, lambda _, start: shiftleft(xxhash64(*get_ngram(start)), 32) + start
    )
    candidates = _filter_duplicate_prefixes(packed, lambda x: shiftright(x, 32))
    starts = transform(candidates, lambda x: low_u32(x).cast("int"))
    ngrams = transform(
        starts,
        lambda start: record(text=concat_ws(" ", *get_ngram(start)), start=start),
    )
    return evaluate_once(
        sort_array(
            _filter_duplicate_prefixes(ngrams, lambda ngram: ngram["text"])["start"]
        ),
        count_covered_words,
    )


def _filter_duplicate_prefixes(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the values whose prefix occurs more than once. `get_prefix` must extract their leading sort key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def has_duplicate_prefix(value: Column, i: Column) -> Column:
            return get_prefix(value).isin(
                get_prefix(get(sorted_values, i - 1)),
                get_prefix(get(sorted_values, i + 1)),
            )

        return F.filter(sorted_values, has_duplicate_prefix)

    return evaluate_once(sort_array(values), filter_sorted)
