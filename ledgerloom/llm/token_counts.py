"""Token statistics from an exact histogram of document lengths.

The corpus is tokenized once. N tokens allow at most sqrt(2N) + 1 distinct lengths, so the histogram stays
small, and its suffix sums give exact totals, quantiles and truncation statistics for any context limit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, least, lit, when

from ledgerloom.functions.columns import alias_columns, coalesce_zero, record
from ledgerloom.llm.tasks import Columns, map_texts
from ledgerloom.llm.tokenizer import Vocabulary
from ledgerloom.llm.words import Words
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
)
from ledgerloom.plans.lineage import checkpoint_with_metrics


def token_lengths(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and `n_tokens` for each row. Null or empty text has only the end-of-document token, if any.

    Texts are tokenized in full, using about ten times their size in memory; see `Vocabulary.encode`.
    """
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_tokens(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        _, offsets = broadcast_vocabulary.value.encode(texts, Words.of(texts))
        return {"doc_id": doc_ids, "n_tokens": np.diff(offsets)}

    return map_texts(docs, count_tokens, "doc_id BIGINT, n_tokens BIGINT")


@dataclass(frozen=True)
class LengthHistogram:
    """Corpus totals and a histogram with one row per distinct document length `n_tokens`.

    `documents` counts the documents of exactly that length. `documents_from` counts those of at least that
    length, and `tokens_from` is their total token count. `shorter` is the next smaller observed length, or -1.
    """

    rows: DataFrame
    total_documents: int
    total_tokens: int

    @classmethod
    def of(cls, docs: DataFrame, vocabulary: Vocabulary) -> LengthHistogram:
        """Build the histogram from all rows regardless of id, including duplicates. Empty input gives totals of 0."""
        return cls.of_lengths(token_lengths(docs, vocabulary))

    @classmethod
    def of_lengths(cls, lengths_df: DataFrame) -> LengthHistogram:
        """Build the histogram from the `n_tokens` column of `lengths_df`."""
        token_count = col("n_tokens") * col("documents")
        counts_df, totals = checkpoint_with_metrics(
            lengths_df.groupBy("n_tokens").agg(count("*").alias("documents")),
            total_documents=coalesce_zero(F.sum("documents")),
            total_tokens=coalesce_zero(F.sum(token_count)),
        )
        window_kwargs = {"order": ["n_tokens"], "bucket": bucket_by_number("n_tokens")}
        lagged_df = add_running_aggregates(
            counts_df,
            **window_kwargs,
            shorter=RunningAggregate(F.max, "n_tokens", inclusive=False),
        ).fillna({"shorter": -1})
        suffix_sums = {
            "documents_from": RunningAggregate(F.sum, "documents"),
            "tokens_from": RunningAggregate(F.sum, token_count),
        }
        return cls(
            add_running_aggregates(
                lagged_df, **window_kwargs, descending=True, **suffix_sums
            ),
            **totals,
        )

    def profile(self) -> DataFrame:
        """Return the histogram with the cumulative fraction of documents and truncation statistics at each length."""
        cumulative_docs = (
            self.total_documents - col("documents_from") + col("documents")
        )
        total_cols = alias_columns(
            total_documents=_long_literal(self.total_documents),
            total_tokens=_long_literal(self.total_tokens),
        )
        return self.rows.drop("shorter").select(
            "*",
            (cumulative_docs / self.total_documents).alias("quantile"),
            *self._cut_at(col("n_tokens")),
            *total_cols,
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return the exact length quantile for each probability in [0, 1].

        `n_tokens` is the smallest length whose cumulative fraction of documents reaches the probability `share`.
        """
        if not probabilities or not all(0 <= p <= 1 for p in probabilities):
            raise ValueError("name at least one share, and only such from 0 to 1")
        ranks = {
            p: max(1, math.ceil(Fraction(str(p)) * self.total_documents))
            for p in probabilities
        }
        targets = array(
            *(
                record(share=lit(float(p)), rank=_long_literal(rank))
                for p, rank in ranks.items()
            )
        )
        n_shorter_docs = self.total_documents - col("documents_from")
        matching_targets = F.filter(
            targets,
            lambda target: target["rank"].between(
                n_shorter_docs + 1, n_shorter_docs + col("documents")
            ),
        )
        return self.rows.select(
            explode(matching_targets["share"]).alias("share"), "n_tokens"
        )

    def truncation(self, limits: Sequence[int]) -> DataFrame:
        """Return the `kept_tokens`, `lost_tokens` and `cut_documents` counts for each `context_limit`."""
        is_longest = col("documents") == col("documents_from")
        matching_limits = F.filter(
            array(*map(_long_literal, dict.fromkeys(limits))),
            lambda limit: (limit > col("shorter"))
            & ((limit <= col("n_tokens")) | is_longest),
        )
        limits_df = self.rows.withColumn("context_limit", explode(matching_limits))
        return limits_df.select(
            "context_limit", *self._cut_at(least("context_limit", "n_tokens"))
        )

    def _cut_at(self, limit: Column) -> list[Column]:
        """Return corpus-wide truncation statistics. Each row must satisfy `shorter` < `limit` <= `n_tokens`."""
        lost_tokens = col("tokens_from") - limit * col("documents_from")
        n_docs_at_limit = when(limit == col("n_tokens"), col("documents")).otherwise(0)
        return alias_columns(
            kept_tokens=self.total_tokens - lost_tokens,
            lost_tokens=lost_tokens,
            cut_documents=col("documents_from") - n_docs_at_limit,
        )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
