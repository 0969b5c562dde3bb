"""Collocation mining: find phrases that occur more often than the frequencies of their parts would suggest.

Only maximum-length n-grams are counted, using a sliding window that starts at every word and is padded at the end
of its text segment. Each occurrence of a shorter phrase is a prefix of one window, so a ROLLUP gives all other counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    substring_index,
    when,
    xxhash64,
)

from ledgerloom.functions.columns import alias_columns, or_empty_text
from ledgerloom.llm import ragged
from ledgerloom.llm.staging import Store, staging
from ledgerloom.llm.tasks import Columns, split_batch_by_bytes, map_batches
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.lineage import checkpoint

# Words are split on spaces and tabs, and phrases never cross a segment delimiter.
WORD_SEPARATORS = b" \t"
SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
MAX_SCORE = 1_000_000

_BLANK, _END, _IN_WORD = range(3)
_BYTE_CLASSES = bytes(
    (
        _BLANK
        if byte in WORD_SEPARATORS
        else _END if byte in SEGMENT_DELIMITERS else _IN_WORD
    )
    for byte in range(256)
)
_WINDOW_BATCH_SIZE = 2**16

_BINS_PER_DOUBLING = 16
# Phrases are first ranked within this many hash buckets, which bounds the final ranking even if a score bin is skewed.
_NUM_FREQUENCY_LEVELS = 256


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates have two to `max_words` words and occur at least `min_count` times in their language. A candidate
    is dropped if a longer one containing it accounts for at least `absorbed_percent` of its occurrences. The
    `top` highest-scoring remaining candidates are kept per language.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                "a phrase has at least two words, and the least count and the top must be positive"
            )

    @property
    def places(self) -> list[str]:
        """Column names for the word positions in a window."""
        return [f"word_{position}" for position in range(self.max_words)]


def mine_collocations(
    docs: DataFrame, rules: CollocationConfig = CollocationConfig(), num_passes: int = 2
) -> DataFrame:
    """Return the top phrases per `lang`, with 1-based `rank`, `phrase`, counts `a`, `l`, `r` and `n`, and `score`.

    Splitting a phrase with count `a` into parts with counts `l` and `r` gives the score floor(10^6 * a * a / (l * r)).
    The lowest-scoring split is used, or the first on a tie. Arithmetic is exact for counts below 10^16. Equal scores
    are ordered by `a` descending, then by the phrase's bytes. `n` is the total word count for the language.

    A-Z are lowercased and words are split on spaces and tabs. A null `lang` becomes 'und'. Null and empty texts have
    no words, and invalid UTF-8 becomes U+FFFD. A long text is held in memory with its word offsets, while its windows
    are generated in batches. All rows are counted, including duplicates; ids and other columns are ignored. The
    result is empty if there are no candidates.

    Nearly every window is unique, so counting them shuffles several times the corpus size. Each of the `num_passes`
    scans all texts but counts only one shard of the windows, keyed by first word, which reduces peak disk usage.
    """
    with staging(docs.sparkSession) as store:
        counts = phrase_counts(docs, rules, num_passes, store)
        word_totals = measure(
            counts.filter("size(words) <= 1")
            .groupBy("lang")
            .agg(F.sum("count").alias("n"))
        )
        phrases = counts.filter("size(words) > 0").withColumn(
            "phrase", array_join("words", " ")
        )
        top_phrases = _select_top_phrases(
            store(_score_candidates(_drop_subsumed_phrases(phrases, rules), phrases)),
            rules.top,
        )
        return checkpoint(
            lookup_join(top_phrases, word_totals, ["lang"]).select(
                "lang", "rank", "phrase", "a", "l", "r", "n", "score"
            )
        )


def build_padded_windows(
    docs: DataFrame, rules: CollocationConfig, share: int = 0, shares: int = 1
) -> DataFrame:
    """Return `lang` and the window starting at each word, in the `places` columns, null-padded past the segment end.

    Windows are hash-partitioned by first word into `shares` shards, and only shard `share` is returned.
    """
    word_cols = rules.places

    def generate_windows(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in split_batch_by_bytes(batch, "text"):
            yield from _compute_lead_columns(chunk, word_cols, share, shares)

    terminated_text = concat(make_valid_utf8(or_empty_text("text")), lit("\n"))
    texts = docs.select(
        *alias_columns(
            lang=coalesce("lang", lit(UNKNOWN_LANGUAGE)), text=terminated_text
        )
    )
    return map_batches(
        texts,
        generate_windows,
        ", ".join(f"{name} STRING" for name in ["lang", *word_cols]),
    )


def _compute_lead_columns(
    texts: pa.RecordBatch, places: list[str], share: int, shares: int
) -> Iterator[Columns]:
    """Emulate the `lead` window function over words, without a shuffle or sort. Texts must end in a segment delimiter."""
    content, offsets = ragged.from_binary_array(texts["text"], np.dtype(np.uint8))
    lowered = content.tobytes().lower()
    content, byte_classes = (
        np.frombuffer(buffer, np.uint8)
        for buffer in (lowered, lowered.translate(_BYTE_CLASSES))
    )
    in_word = byte_classes == _IN_WORD
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    words = ragged.to_binary_array(
        content[in_word], ragged.lengths_to_offsets(ends - starts)
    ).view(pa.large_string())

    segment_ends = np.searchsorted(starts, np.flatnonzero(byte_classes == _END))
    segment_end_by_word = np.repeat(segment_ends, np.diff(segment_ends, prepend=0))
    text_indices = ragged.segment_ids(np.diff(np.searchsorted(starts, offsets)))
    shard_positions = np.flatnonzero(
        (((ends - starts) * 31 + content[starts]) * 31 + content[ends - 1]) % shares
        == share
    )
    for batch_start in range(0, len(shard_positions), _WINDOW_BATCH_SIZE):
        positions = shard_positions[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        leads = (
            pa.array(
                positions + lead,
                mask=positions + lead >= segment_end_by_word[positions],
            )
            for lead in range(len(places))
        )
        yield {
            "lang": texts["lang"].take(text_indices[positions]),
            **dict(zip(places, map(words.take, leads))),
        }


def phrase_counts(
    docs: DataFrame, rules: CollocationConfig, num_passes: int, store: Store
) -> DataFrame:
    """Count the n-grams (`words`) that reach `min_count` per `lang`. Rarer unigrams get an empty `words` array."""
    return union_all(
        store(
            _prefix_counts(build_padded_windows(docs, rules, shard, num_passes), rules)
        )
        for shard in range(num_passes)
    )


def _prefix_counts(windows: DataFrame, rules: CollocationConfig) -> DataFrame:
    """Count the windows and roll the counts up to each shorter prefix.

    Windows are padded with empty strings here, so that null only marks a position aggregated by the ROLLUP.
    """
    first_col, *rollup_cols = rules.places
    is_frequent = col("count") >= rules.min_count
    # A window concatenated into one string is hashed in one step and is a third smaller in the shuffle.
    window_counts = windows.groupBy(
        "lang", concat_ws(" ", *map(or_empty_text, rules.places)).alias("window")
    ).count()
    prefixes = (
        substring_index("window", " ", position + 1)
        for position in range(rules.max_words)
    )
    *leading_words, last_word = (
        substring_index(prefix, " ", -1) for prefix in prefixes
    )
    # A rare window only contributes to prefix counts. Drop its last word to avoid shuffling it again.
    word_exprs = dict(
        zip(rules.places, [*leading_words, when(is_frequent, last_word).otherwise("")])
    )
    rollup_counts = windows.sparkSession.sql(
        f"SELECT lang, {', '.join(rules.places)}, sum(count) AS count FROM {{counted}} "
        f"GROUP BY lang, {first_col}, ROLLUP({', '.join(rollup_cols)})",
        counted=window_counts.select("lang", "count", *alias_columns(**word_exprs)),
    )
    for col_name in rollup_cols:
        rollup_counts = rollup_counts.filter(~col(col_name).eqNullSafe(""))
    word_array = array_compact(
        array(*(when(is_frequent, col(col_name)) for col_name in rules.places))
    )
    return rollup_counts.filter(is_frequent | isnull(rollup_cols[0])).select(
        "lang", word_array.alias("words"), "count"
    )


def _part(first: Column | int, length: Column) -> Column:
    return array_join(F.slice("words", first, length), " ")


def _drop_subsumed_phrases(phrases: DataFrame, rules: CollocationConfig) -> DataFrame:
    """Drop phrases for which a longer phrase accounts for at least `absorbed_percent` of the occurrences.

    Extending a phrase never increases its count, so only one-word extensions need to be checked.
    """
    subphrase_length = size("words") - 1
    subphrase = explode(
        array(_part(1, subphrase_length), _part(2, subphrase_length))
    ).alias("phrase")
    extension_counts = phrases.filter("size(words) > 2").select(
        "lang", subphrase, "count"
    )
    max_extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer")
    )
    candidates = phrases.filter("size(words) > 1").join(
        max_extension_counts, ["lang", "phrase"], "left"
    )
    return candidates.filter(
        isnull("longer") | (100 * col("longer") < rules.absorbed_percent * col("count"))
    )


def _score_candidates(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    Both parts are at least as frequent as the candidate, so they are always present in `phrases`.
    """
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size("words") - 1)))
    parts = alias_columns(
        head=_part(1, col("cut")), tail=_part(col("cut") + 1, size("words"))
    )
    splits = splits.select("lang", "phrase", col("count").alias("a"), "cut", *parts)
    for part_col, count_col in (("head", "l"), ("tail", "r")):
        splits = lookup_join(
            splits,
            phrases.select(
                "lang", *alias_columns(**{part_col: "phrase", count_col: "count"})
            ),
            ["lang", part_col],
        )
    decimal_type = "DECIMAL(38, 0)"
    score = expr(
        f"(CAST(a AS {decimal_type}) * a * {MAX_SCORE}) DIV (CAST(l AS {decimal_type}) * r)"
    ).alias("score")
    min_scores = splits.groupBy("lang", "phrase", "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("weakest")
    )
    return min_scores.select("lang", "phrase", "a", "weakest.*")


def _select_top_phrases(scored: DataFrame, top: int) -> DataFrame:
    """Return the `top` phrases per language, using a score histogram to prune low-scoring bins before ranking."""

    def select_top_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*group_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn(
            "rank", row_number().over(rank_window).cast("long")
        ).filter(col("rank") <= top)

    binned = scored.withColumn(
        "grade", floor(_BINS_PER_DOUBLING * log2(col("score") + 1))
    )
    count_above = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("grade"))
    ) - col("count")
    top_bins = (
        binned.groupBy("lang", "grade")
        .count()
        .withColumn("better", count_above)
        .filter(col("better") < top)
    )
    candidates = lookup_join(binned, measure(top_bins), ["lang", "grade"], "left_semi")
    salted = candidates.withColumn(
        "heat", pmod(xxhash64("phrase"), lit(_NUM_FREQUENCY_LEVELS))
    )
    return select_top_per_group(select_top_per_group(salted, "lang", "heat"), "lang")
