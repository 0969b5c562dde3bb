"""Route raw JSON records to a typed table or a quarantine table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    unix_seconds,
    when,
)

from ledgerloom.functions.columns import camel_case_keys, alias_columns
from ledgerloom.functions.integers import wrap_u64
from ledgerloom.ingest.decode import Decoder
from ledgerloom.ingest.shapes import HEADER_SPEC, RECORD_SPECS
from ledgerloom.operators.grouping import union_all
from ledgerloom.plans.lineage import cached
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.keyed_table import KeyedTable
from ledgerloom.sources.tables import JSON_RECORDS, empty_dataframe

_QUARANTINE_SCHEMA = "record_id BIGINT, reason STRING, payload STRING, source_file STRING, landed_at TIMESTAMP"


class RecordStore:
    """Stores one entity's typed `records` table and its `quarantine` table of invalid payloads under `folder`.

    Both tables are keyed by `record_id`, so replayed or late-arriving records do not create duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str, entity: str) -> None:
        self.spark = spark
        self.folder = folder
        self.entity = entity
        self._decoder = Decoder(RECORD_SPECS[entity])
        records_schema = (
            self._valid(self._decoded(empty_dataframe(spark, JSON_RECORDS.schema)))
            .schema.toNullable()
            .toDDL()
        )
        self.records = KeyedTable(
            spark, f"{folder}/records", records_schema, JSON_RECORDS.key
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/quarantine", _QUARANTINE_SCHEMA, JSON_RECORDS.key
        )

    def ingest(self, raw_df: DataFrame) -> None:
        """Decode this entity's raw records, upserting valid ones into `records` and the rest into `quarantine`."""
        with cached(
            self._decoded(
                JSON_RECORDS.once(raw_df.filter(col("entity") == self.entity))
            )
        ) as decoded_df:
            df_by_table = {
                self.records: self._valid(decoded_df),
                self.quarantine: decoded_df.filter(isnotnull("reason")),
            }
            run_in_parallel(
                self.spark, lambda table: table.upsert(df_by_table[table]), df_by_table
            )

    def verdicts(self) -> DataFrame:
        """Return one row per record with a `valid` flag, lineage columns and, for valid records, the typed columns."""
        records_df = self.records.read()
        valid_df = records_df.select(
            "record_id", lit(True).alias("valid"), *records_df.columns[1:]
        )
        lineage_columns = (
            _lineage_columns()
            if self.entity == "header"
            else ("source_file", "landed_at")
        )
        return union_all(
            [
                valid_df,
                self.quarantine.read().select(
                    "record_id", lit(False).alias("valid"), *lineage_columns
                ),
            ]
        )

    def _decoded(self, raw_df: DataFrame) -> DataFrame:
        """Decode records, retaining `payload` only for invalid records and `rescued` only for headers."""
        decoded_df = self._decoder.decode(raw_df.drop("entity"))
        decoded_df = decoded_df.withColumn(
            "payload", when(isnotnull("reason"), col("payload"))
        )
        return decoded_df if self.entity == "header" else decoded_df.drop("rescued")

    def _valid(self, decoded_df: DataFrame) -> DataFrame:
        valid_df = decoded_df.filter(isnull("reason")).drop("reason", "payload")
        return _to_lake_headers(valid_df) if self.entity == "header" else valid_df


def _to_lake_headers(headers_df: DataFrame) -> DataFrame:
    """Convert headers to the data lake's column names and types, including lineage columns."""
    fields = {name: name for name in HEADER_SPEC.fields}
    fields.update(
        da_height=wrap_u64("da_height"),
        transactions_count=col("transactions_count").cast("long"),
    )
    columns = alias_columns(
        **camel_case_keys(fields),
        rescuedData="rescued",
        updatedAt=unix_seconds(current_timestamp()),
    )
    return headers_df.select("record_id", *columns, *_lineage_columns())


def _lineage_columns() -> list[Column]:
    return alias_columns(
        ingestedAt=unix_seconds("landed_at"), sourceFilePath="source_file"
    )
