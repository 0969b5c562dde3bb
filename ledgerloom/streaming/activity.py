"""Streaming views of on-chain activity: hourly contract activity and coins spent soon after creation.

Arbitrarily late rows must be counted, so no watermark could evict streaming state. These jobs keep none. They store
only the required columns, bucketed by block day, and each micro-batch reads back only the time range it affects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.analytics.coins import select_coin_outputs
from ledgerloom.functions.columns import all_not_null, alias_columns
from ledgerloom.functions.times import to_epoch_day, seconds_between, shift_timestamp
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.history import TABLES
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    checkpoint_path,
    start,
)
from ledgerloom.vocabulary import FAILURE_RECEIPT_TYPES, LOG_RECEIPT_TYPES, ZERO_ID_HEX

_RECEIPT_SCHEMA = "block_time TIMESTAMP, tx_id STRING, receipt_index INT, contract_id STRING, type STRING, block_height BIGINT"
_WINDOW_SCHEMA = """
    contract_id STRING, window_start TIMESTAMP, receipt_count BIGINT, log_count BIGINT, failure_count BIGINT,
    last_height BIGINT"""
_SPEND_SCHEMA = "tx_id STRING, input_index INT, utxo_id STRING"
_COIN_VALUE_SCHEMA = "to_address STRING, asset_id STRING, amount DECIMAL(38,0)"


class ContractWindows:
    """Receipt, log and failure counts per contract and sliding window of block time, stored in `output_dir`."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ) -> None:
        self._folder = output_dir
        self._receipts = _create_daily_table(
            spark,
            f"{output_dir}/receipts",
            _RECEIPT_SCHEMA,
            "block_time",
            *TABLES["receipts"].key,
        )
        self._windows = _create_daily_table(
            spark,
            f"{output_dir}/windows",
            _WINDOW_SCHEMA,
            "window_start",
            "contract_id",
        )
        self._window = window("block_time", length, slide)

    def follow(
        self, source_path: str, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start a streaming query that ingests receipts from `source_path`."""
        spark = self._windows.spark
        receipts_df = (
            TABLES["receipts"]
            .stream(spark, source_path, trigger.limits)
            .filter(col("contract_id") != ZERO_ID_HEX)
        )
        projected_df = receipts_df.select(
            *self._receipts.key, "contract_id", "type", "block_height"
        )
        return start(
            spark,
            projected_df.writeStream.foreachBatch(self._update),
            checkpoint_path(self._folder),
            trigger,
        )

    def read(self) -> DataFrame:
        """Return one row per contract and window with at least one receipt."""
        return self._windows.read()

    def _update(self, batch_df: DataFrame, _batch_id: int) -> None:
        batch_df = checkpoint(batch_df.distinct())
        self._receipts.upsert(batch_df)
        affected_keys_df = batch_df.select("contract_id", self._window).distinct()
        aggregations = alias_columns(
            receipt_count=count("*"),
            log_count=count_if(col("type").isin(*LOG_RECEIPT_TYPES)),
            failure_count=count_if(col("type").isin(*FAILURE_RECEIPT_TYPES)),
            last_height=F.max("block_height"),
        )
        receipts_df = _read_periods(
            self._receipts, affected_keys_df, col("window.start"), col("window.end")
        )
        windows_df = receipts_df.groupBy("contract_id", self._window).agg(*aggregations)
        updates_df = windows_df.join(
            affected_keys_df, affected_keys_df.columns, "left_semi"
        )
        self._windows.upsert(updates_df.withColumn("window_start", col("window.start")))


class QuickSpends:
    """Inputs that spend a coin at most `within_seconds` after its creation, each appended once to `output_dir`."""

    def __init__(
        self, spark: SparkSession, output_dir: str, within_seconds: int = 3600
    ) -> None:
        key = ("block_time", *TABLES["inputs"].key)
        match_schema = f"{_SPEND_SCHEMA}, {_COIN_VALUE_SCHEMA}, held_seconds BIGINT, block_time TIMESTAMP"
        self._folder = output_dir
        self._within_seconds = within_seconds
        self._matches = _create_daily_table(
            spark, f"{output_dir}/matches", match_schema, *key
        )
        self._claims = _create_daily_table(
            spark,
            f"{output_dir}/claims",
            f"{_SPEND_SCHEMA}, block_time TIMESTAMP",
            *key,
        )
        self._coins = _create_daily_table(
            spark,
            f"{output_dir}/coins",
            f"utxo_id STRING, {_COIN_VALUE_SCHEMA}, created_time TIMESTAMP",
            "created_time",
            "utxo_id",
        )

    def follow(
        self,
        outputs_source: str,
        inputs_source: str,
        trigger: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        """Start a streaming query that joins coin outputs to their spending inputs. Either side may arrive first."""
        spark = self._matches.spark
        coins_df = select_coin_outputs(
            TABLES["outputs"].stream(spark, outputs_source, trigger.limits)
        ).drop("created_height")
        inputs_df = TABLES["inputs"].stream(spark, inputs_source, trigger.limits)
        spends_df = inputs_df.filter(
            (col("type") == "coin") & all_not_null("utxo_id")
        ).select(*self._claims.key, "utxo_id")
        writer = union_all([coins_df, spends_df]).writeStream.foreachBatch(self._update)
        return start(spark, writer, checkpoint_path(self._folder), trigger)

    def read(self) -> DataFrame:
        """Return the spends matched so far."""
        return self._matches.read().drop("block_time")

    def _update(self, batch_df: DataFrame, _batch_id: int) -> None:
        batch_df, tables = checkpoint(batch_df.distinct()), (self._claims, self._coins)
        run_in_parallel(
            self._matches.spark,
            lambda table: table.upsert(batch_df.filter(all_not_null(*table.key))),
            tables,
        )

        spent_at = col("block_time")
        created_at = col("created_time")
        within_seconds = self._within_seconds
        time_bounds = [
            shift_timestamp(coalesce(spent_at, created_at), seconds)
            for seconds in (-within_seconds, within_seconds + 1)
        ]
        spends_df, coins_df = (
            _read_periods(table, batch_df, *time_bounds) for table in tables
        )
        is_quick_spend = (unix_micros(spent_at) - unix_micros(created_at)).between(
            0, within_seconds * 1_000_000
        )
        matches_df = lookup_join(spends_df, coins_df, ["utxo_id"]).filter(
            is_quick_spend
        )
        self._matches.merge(
            matches_df.withColumn("held_seconds", seconds_between(created_at, spent_at))
        )


def _create_daily_table(
    spark: SparkSession, path: str, schema: str, time_col: str, *id_cols: str
) -> KeyedTable:
    """Create a keyed table that is bucketed by day and sorted by `time_col` within each file."""
    return KeyedTable(spark, path, schema, (time_col, *id_cols), to_epoch_day(time_col))


def _read_periods(
    table: KeyedTable, periods_df: DataFrame, start_time: Column, end_time: Column
) -> DataFrame:
    """Read a superset of a daily table's rows in the given periods, scanning only the days they overlap."""
    days_df = periods_df.withColumn(
        "day", explode(sequence(to_epoch_day(start_time), to_epoch_day(end_time)))
    )
    days, *bounds_micros = days_df.agg(
        collect_set("day"), unix_micros(F.min(start_time)), unix_micros(F.max(end_time))
    ).first()
    min_time, max_time = (
        timestamp_micros(lit(micros).cast("long")) for micros in bounds_micros
    )
    return table.read(set(days)).filter(col(table.key[0]).between(min_time, max_time))
