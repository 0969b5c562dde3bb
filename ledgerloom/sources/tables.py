"""Input table definitions and their batch and streaming readers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType

from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources import schemas
from ledgerloom.sources.files import FileSystemClient

# Parquet writer option for tables of mostly hex strings, which Snappy leaves at twice their binary size.
HEX_COMPRESSION = {"compression": "zstd"}


@dataclass(frozen=True)
class Table:
    """A Parquet input with at-least-once delivery: rows with the same `key` are duplicates."""

    name: str
    schema: str
    key: tuple[str, ...]

    def path(self, data_dir: str) -> str:
        """Return the path of the table's file or directory under `data_dir`."""
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows, including duplicates."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, source_path: str, rate_limits: Mapping[str, int]
    ) -> DataFrame:
        """Stream the files that arrive in `source_path`, or replay it if it is a single file."""
        reader = spark.readStream.schema(self.schema).options(**rate_limits)
        if FileSystemClient(spark).is_file(source_path):
            # The file stream source only accepts directories and globs, so express the file path as a glob.
            source_path = f"{source_path[:-1]}[{source_path[-1]}]"
        return reader.parquet(source_path)

    def once(self, df: DataFrame, *columns: str) -> DataFrame:
        """Select the key and `columns` (all by default) and deduplicate the rows.

        Grouping by all selected columns allows predicate pushdown and removes duplicates before the shuffle.
        """
        return (
            df.select(*dict.fromkeys(self.key + columns)) if columns else df
        ).distinct()


BLOCK_FEED = Table("block_feed", schemas.BLOCK_FEED, ("height",))
BLOB_FEED = Table("blob_feed", schemas.BLOCK_FEED, ("height",))
STATUS_UPDATES = Table("status_updates", schemas.STATUS_UPDATES, ("update_id",))
LOOKUP_REQUESTS = Table("lookup_requests", schemas.LOOKUP_REQUESTS, ("request_id",))
JSON_RECORDS = Table("json_records", schemas.JSON_RECORDS, ("record_id",))
JSON_RECEIPTS = Table("json_receipts", schemas.JSON_RECORDS, ("record_id",))
METRIC_SAMPLES = Table(
    "metric_samples", schemas.METRIC_SAMPLES, ("metric", "instance", "labels", "ts")
)
LAKE_OBJECTS = Table("lake_objects", schemas.LAKE_OBJECTS, ("object_key",))


def literal_dataframe(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Build a small DataFrame from JSON-compatible rows as a plan literal, so no Python worker is needed."""
    parsed = from_json(lit(json.dumps(list(rows))), f"ARRAY<STRUCT<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer prunes from unions and joins."""
    return literal_dataframe(spark, schema, []).limit(0)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match the schema exactly, filling missing columns with nulls."""
    target_schema = StructType.fromDDL(schema)
    existing_cols = set(df.columns)
    missing_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in target_schema
        if field.name not in existing_cols
    }
    return df.withColumns(missing_cols).to(target_schema)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if FileSystemClient(spark).exists(path)
        else empty_dataframe(spark, schema)
    )


def bloom_filter_options(*columns: str) -> dict[str, str]:
    """Return Parquet writer options that enable Bloom filters, so point lookups on `columns` can skip row groups.

    Parquet writes no Bloom filter for dictionary-encoded columns. Adaptive filters are sized per row group.
    """
    column_options = {
        "enable.dictionary": "false",
        "bloom.filter.enabled": "true",
        "bloom.filter.candidates.number": "10",
    }
    options = {
        f"parquet.{name}#{column}": value
        for column in columns
        for name, value in column_options.items()
    }
    return options | {"parquet.bloom.filter.adaptive.enabled": "true"}


def save_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each DataFrame as a new Parquet table at `output_dir/<name>` and return the tables read back."""
    spark = next(iter(tables.values())).sparkSession

    def save_table(name: str) -> DataFrame:
        tables[name].write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(tables[name].schema).parquet(f"{output_dir}/{name}")

    return dict(zip(tables, run_in_parallel(spark, save_table, tables)))
