"""Audit a lake's rows against the source blocks, and its files against their declared schemas."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, unhex

from ledgerloom.functions.columns import alias_columns, coalesce_zero
from ledgerloom.lake.avro import NAMESPACE, RECORD_NAMES, avro_schema
from ledgerloom.lake.digests import fingerprint
from ledgerloom.lake.export import build_ranged_tables
from ledgerloom.lake.ranges import RANGE_COLUMNS, RangeGrid
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import Lake
from ledgerloom.lake.versions import read_writer_schemas
from ledgerloom.operators.grouping import union_all
from ledgerloom.sources.tables import literal_dataframe


def audit_lake(blocks: DataFrame, lake: Lake, grid: RangeGrid) -> DataFrame:
    """Count missing, extra and out-of-range rows per table and `batch_start`.

    Rows are matched one-to-one on all columns, so a modified row counts as both missing and extra. They are
    compared by SHA-256 hash, so the shuffle carries 32 bytes instead of each full row.
    """
    expected_tables = build_ranged_tables(blocks, grid)
    fingerprints = union_all(
        _fingerprint_rows(table, df, is_stored)
        for table in TABLES
        for df, is_stored in ((expected_tables[table], False), (lake.read(table), True))
    )
    fingerprint_counts = fingerprints.groupBy(
        "table_name", "batch_start", "fingerprint"
    ).agg(
        *alias_columns(
            expected=count_if(~col("is_stored")),
            stored=count_if("is_stored"),
            outside=count_if("outside"),
        )
    )
    count_diff = col("stored") - col("expected")
    return fingerprint_counts.groupBy("table_name", "batch_start").agg(
        *alias_columns(
            expected_rows=F.sum("expected"),
            stored_rows=F.sum("stored"),
            outside_rows=F.sum("outside"),
            missing_rows=F.sum(greatest(-count_diff, lit(0))),
            extra_rows=F.sum(greatest(count_diff, lit(0))),
        )
    )


def audit_schemas(lake: Lake) -> DataFrame:
    """Count files, files written with the declared schema, and rows per table and range of an Avro lake.

    Every row is decoded against the declared schema, so an incompatible file fails the audit.
    """

    def audit_table(table: str) -> DataFrame:
        declared_schema = avro_schema(table)
        mismatch_counts = Counter(
            file[:2]
            for file, writer_schema in read_writer_schemas(lake, table)
            if writer_schema != declared_schema
        )
        mismatch_rows = [
            dict(zip(RANGE_COLUMNS, heights), other_files=count)
            for heights, count in mismatch_counts.items()
        ]
        mismatches = literal_dataframe(
            lake.spark,
            "range_start BIGINT, range_end BIGINT, other_files BIGINT",
            mismatch_rows,
        )
        files = lake.files(table).select(*RANGE_COLUMNS, lit(1).alias("file"))
        rows = lake.read(table).select(*RANGE_COLUMNS, lit(1).alias("row"))
        labels = {
            "table_name": lit(table),
            "record_name": lit(f"{NAMESPACE}.{RECORD_NAMES[table]}"),
        }
        return union_all([files, mismatches, rows]).withColumns(labels)

    declared_files = F.count("file") - coalesce_zero(F.sum("other_files"))
    aggregates = alias_columns(
        file_count=F.count("file"),
        declared_files=declared_files,
        row_count=F.count("row"),
    )
    return (
        union_all(map(audit_table, TABLES))
        .groupBy("table_name", *RANGE_COLUMNS, "record_name")
        .agg(*aggregates)
    )


def _fingerprint_rows(table: str, df: DataFrame, is_stored: bool) -> DataFrame:
    return df.select(
        *alias_columns(
            table_name=lit(table),
            batch_start="range_start",
            fingerprint=unhex(fingerprint(df)),
            is_stored=lit(is_stored),
            outside=~col(TABLES[table].height).between(
                col("range_start"), col("range_end")
            ),
        )
    )
