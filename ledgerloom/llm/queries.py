"""Queries that run the corpus operators on a full data directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
)

from ledgerloom.functions.columns import array_join_or_empty, alias_columns
from ledgerloom.llm import classifier, quality_rules
from ledgerloom.llm.collocations import mine_collocations
from ledgerloom.llm.exact_dedup import exact_groups
from ledgerloom.llm.jaccard.join import near_duplicate_groups
from ledgerloom.llm.jaccard.sketches import Similarity
from ledgerloom.llm.licenses.catalog import BASE_NOTICES
from ledgerloom.llm.licenses.scan import scan_licenses
from ledgerloom.llm.line_dedup import remove_repeated_lines
from ledgerloom.llm.mixing import MixConfig, plan_mix, repeating_weights
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.tables import DOCUMENTS, LABELS, PAGES, deduplicate_by_id
from ledgerloom.llm.text import ascii_lower
from ledgerloom.llm.token_counts import LengthHistogram
from ledgerloom.llm.tokenizer import Vocabulary
from ledgerloom.llm.url_filter import UrlRule, RuleTrie, classify_urls
from ledgerloom.llm.warc.read import read_records, resolve_revisits
from ledgerloom.llm.warc.write import write_archives
from ledgerloom.plans.lineage import scratch_folder

SEQUENCE_TOKENS = 4096
QUALITY_CUTOFF = 0.3
HELD_OUT_FOLDS = 5
MIX_CONFIG = MixConfig(repeating_weights(5, 2, 1), scale=1.5, max_epochs=2)
URL_RULES = (
    "allow org/",
    "block example.org/es/",
    "block example.org/en/1",
    "allow com/fr/",
    "block com/de/",
)


def training_vocabulary() -> Vocabulary:
    """Load the vocabulary used for token counting and sequence packing from TOKENIZER_DIR."""
    return Vocabulary.load("word_bpe_49k.json", end_id=2, by_word=True)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back and return each page's record metadata."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(PAGES.read(spark, data_dir), archive_dir)
    records_df = read_records(spark, archive_dir).withColumn(
        "payload_bytes", octet_length("payload").cast("long")
    )
    pages_df = resolve_revisits(records_df, "payload_bytes", "payload_digest")
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, quantile and truncation statistics for each document length in tokens."""
    return LengthHistogram.of(
        DOCUMENTS.read(spark, data_dir), training_vocabulary()
    ).profile()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return piece_checksums(
        pack_pieces(
            DOCUMENTS.read(spark, data_dir), training_vocabulary(), SEQUENCE_TOKENS
        )
    )


def piece_checksums(pieces_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each piece's position and a checksum of its token ids, followed by `extra_cols`."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and score, and the position range of the four most common notices."""
    scanned_df = scan_licenses(DOCUMENTS.read(spark, data_dir))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    summary_cols = alias_columns(
        n_base=array_size("base").cast("long"),
        first_word=array_min("base.word"),
        last_word=array_max("base.word"),
        base_labels=array_join_or_empty(sort_array(array_distinct("base.label"))),
        labels=array_join_or_empty("labels"),
    )
    return scanned_df.withColumn("base", base_notices).select(
        "doc_id", "n_words", *summary_cols, "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, whether it is too short or repetitive, and whether it passes all rules."""
    base_rules = lit([rule.name for rule in quality_rules.BASE_THRESHOLDS])
    result_cols = alias_columns(
        base_failed=arrays_overlap("failed_rules", base_rules),
        kept="kept",
        failed_rules=array_join_or_empty("failed_rules"),
    )
    quality_df = quality_rules.assess_quality(DOCUMENTS.read(spark, data_dir))
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        *result_cols,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and the shard and position of each copy."""
    report_df = plan_mix(DOCUMENTS.read(spark, data_dir), MIX_CONFIG).report()
    placement_cols = {
        f"{name}s": array_join_or_empty(col(f"places.{name}").cast("array<string>"))
        for name in ("shard", "position")
    }
    return report_df.withColumns(placement_cols).drop("places")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed and which rule matched. Unmatched URLs are allowed."""
    classified_df = classify_urls(
        PAGES.read(spark, data_dir), RuleTrie(map(UrlRule.parse, URL_RULES))
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a fifth of the labels from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    train_labels_df = (
        LABELS.read(spark, data_dir)
        .filter(~is_held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    score = col("probabilities")[1]
    prediction_cols = alias_columns(
        held_out=is_held_out,
        score=score,
        predicted=(score >= QUALITY_CUTOFF).cast("int"),
    )
    return (
        classifier.fit(docs, train_labels_df)
        .score(docs)
        .select("doc_id", *prediction_cols)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a 90% Jaccard similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        DOCUMENTS.read(spark, data_dir), Similarity(shingle_words=3, percent=90)
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and add a digest of the normalized text."""
    docs = DOCUMENTS.read(spark, data_dir)
    normalized_text = ascii_lower("text")
    digests_df = deduplicate_by_id(docs, "doc_id", ["text"]).select(
        "doc_id", sha2(normalized_text, 256).alias("text_sha256")
    )
    return exact_groups(docs, normalized_text).join(digests_df, "doc_id")


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2,000 most strongly associated bigrams and trigrams for each language."""
    return mine_collocations(DOCUMENTS.read(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by three or more documents and return line counts and a digest of each cleaned text."""
    cleaned_df = remove_repeated_lines(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text")
    )
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )
