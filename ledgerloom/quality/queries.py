"""Entry points for running data quality checks on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.lake.rows import lake_rows
from ledgerloom.operators.grouping import union_with_label
from ledgerloom.plans.lineage import scratch_folder
from ledgerloom.quality import heights, relations, spends, values
from ledgerloom.quality.repair import repair_history
from ledgerloom.relational.predicates import write_predicate_tables
from ledgerloom.sources.feed import read_blocks, read_both_feeds
from ledgerloom.sources.history import History
from ledgerloom.sources.tables import BLOCK_FEED


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the history."""
    return relations.find_duplicate_keys(History.read(spark, data_dir))


def check_predicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the predicate tables from both feeds and check each for key uniqueness."""
    tables = write_predicate_tables(
        read_both_feeds(spark, data_dir), scratch_folder(spark, "predicates")
    )
    keys = {
        "predicates": ["predicate_address"],
        "predicate_transactions": ["predicate_id", "tx_id", "input_index"],
    }
    return union_with_label(
        {
            name: relations.summarize_key_uniqueness(tables[name], *keys[name])
            for name in keys
        },
        "table_name",
    )


def history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history with enums and hex normalized and invalid rows quarantined; count each outcome by height."""
    return repair_history(
        History.read(spark, data_dir), scratch_folder(spark, "repaired")
    )


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blocks and transactions that are referenced but missing."""
    return relations.orphans(History.read(spark, data_dir))


def check_declared_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between declared and actual counts in the feed and the history."""
    feed_mismatches = relations.find_feed_count_mismatches(
        BLOCK_FEED.read(spark, data_dir)
    )
    return feed_mismatches.unionByName(
        relations.find_history_count_mismatches(History.read(spark, data_dir))
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in the history's required columns."""
    return values.required_values(History.read(spark, data_dir))


def check_enum_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find types and statuses that are not valid enum values."""
    return values.enum_values(History.read(spark, data_dir))


def check_hex_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that IDs, addresses and signatures are canonical hex of the expected length."""
    return values.hex_values(History.read(spark, data_dir))


def check_height_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing height ranges that need to be backfilled."""
    return heights.find_height_gaps(
        History.read(spark, data_dir), BLOCK_FEED.read(spark, data_dir)
    )


def check_feed_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and duplicate deliveries, and how long each block waited for its predecessors."""
    return heights.summarize_arrival_order(BLOCK_FEED.read(spark, data_dir))


def check_spends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coin inputs that are inconsistent with the UTXOs they spend."""
    return spends.find_invalid_spends(History.read(spark, data_dir))


def check_value_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose outputs exceed their stored inputs for an asset."""
    return spends.find_unfunded_outputs(History.read(spark, data_dir))


def check_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find block times that decrease, differ between a row and its block, or are later than the load time."""
    return heights.find_timestamp_anomalies(History.read(spark, data_dir))


def check_byte_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the byte lengths of the IDs, roots and signatures that would be loaded from the feed into the lake."""
    return values.byte_lengths(lake_rows(read_blocks(spark, data_dir)))
