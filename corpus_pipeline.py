"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last
return the `documents` columns and pass through any extra columns, regardless of name. Every stage processes each
text whole, using roughly 10-30x its size in memory, and returns no rows for empty input. Ties between rows with the
same id and text go to the row with the greatest JSON representation. Cheap filters run first to reduce join input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.exact_dedup import drop_exact_duplicates
from ledgerloom.llm.jaccard.join import drop_near_duplicates
from ledgerloom.llm.jaccard.sketches import Similarity
from ledgerloom.llm.mixing import plan_mix, shard_from_file_name
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.quality_rules import keep_passing
from ledgerloom.llm.queries import (
    MIX_CONFIG,
    SEQUENCE_TOKENS,
    piece_checksums,
    training_vocabulary,
)
from ledgerloom.llm.staging import materialize_if_absent
from ledgerloom.llm.tables import DOCUMENTS
from ledgerloom.llm.text import ascii_lower
from ledgerloom.plans.lineage import scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule.

    Null and empty texts count as too short. Rows are checked independently, so duplicates and null ids may remain.
    """
    return keep_passing(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the document with the largest id.

    Null text is treated as empty. Rows with a null id are dropped; for duplicate ids, the greatest text is used.
    """
    return drop_exact_duplicates(docs, ascii_lower("text"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Near-duplicates have a Jaccard similarity of at least 80% over five-word shingles. Texts that are null or have
    no words never match and are kept. Null and duplicate ids are handled as in `remove_exact_copies`.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources to their target weights, in shuffled shards. A document sampled twice yields two identical rows.

    A null source is treated like any other. Rows with a null id, null text or no words are never sampled, and
    rows with the same id count as one document.
    """
    return plan_mix(docs, MIX_CONFIG).rows()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return the pieces of the training sequences with their shard and token ids.

    Each shard is packed independently, so any range of sequences preserves the source proportions. Null or empty
    text encodes to just the end-of-text token, and null ids are preserved. Within a shard, repeated rows are packed
    after all first occurrences, so that copies are not adjacent in the same context window.
    """
    return piece_checksums(
        pack_pieces(
            docs, training_vocabulary(), SEQUENCE_TOKENS, shard_from_file_name()
        ),
        "shard",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet under its stage name.

    Results are written to `output`, which defaults to a new directory in the shared scratch folder. Reusing an
    `output` resumes after the last completed stage, so use a new directory for different input documents.
    """
    output_dir = output or scratch_folder(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_if_absent(
            spark, partial(stage, spark, docs, sf_dir), output_dir, name
        )
    return docs
