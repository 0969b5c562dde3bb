"""Lake tables partitioned as `TABLE/year=YYYY/month=MM/day=DD/hour=HH` for time-based partition pruning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    lit,
    lpad,
    make_timestamp,
    pmod,
    substring,
    timestamp_seconds,
    unix_seconds,
)

from ledgerloom.functions.times import SECONDS_PER_UNIT, to_epoch_period, to_utc_date
from ledgerloom.lake import formats
from ledgerloom.lake.rows import lake_rows
from ledgerloom.lake.schema import TABLES
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.tables import empty_dataframe

HOUR_PARTITION_COLUMNS = ("year", "month", "day", "hour")

_PARTITION_PATH_FORMAT = "%s/year=%s/month=%s/day=%s/hour=%s"


def _derive_hour_partitions(epoch_seconds_column: str) -> dict[str, Column]:
    timestamp = timestamp_seconds(epoch_seconds_column)
    date = to_utc_date(timestamp).cast("string")
    hour = pmod(to_epoch_period(timestamp, SECONDS_PER_UNIT["hours"]), lit(24))
    return {
        "year": substring(date, 1, 4),
        "month": substring(date, 6, 2),
        "day": substring(date, 9, 2),
        "hour": lpad(hour.cast("string"), 2, "0"),
    }


def _hour_start() -> Column:
    year, month, day, hour = (col(name).cast("int") for name in HOUR_PARTITION_COLUMNS)
    return make_timestamp(year, month, day, hour, lit(0), lit(0), lit("UTC"))


class HourlyLake:
    """The three lake tables under `folder`, partitioned by the UTC hour of each row's block time."""

    def __init__(
        self, spark: SparkSession, folder: str, file_format: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.format = formats.file_format(spark, file_format)
        self._files = FileSystemClient(spark)

    def write(self, blocks: DataFrame) -> None:
        """Append the blocks' rows that are not yet stored, so writes are idempotent and safe to retry after a failure.

        Output is rebalanced: small hourly partitions share a task, and large ones are split across tasks.
        """
        tables = lake_rows(blocks)

        def write_table(table: str) -> None:
            spec, df = TABLES[table], tables[table]
            if self._exists(table):
                df = lookup_join(
                    df,
                    measure(self._stored_places(table, tables["blocks"])),
                    spec.order,
                    "left_anti",
                )
            rebalanced = df.withColumns(_derive_hour_partitions(spec.time)).hint(
                "rebalance", *HOUR_PARTITION_COLUMNS
            )
            writer = self.format.writer(
                rebalanced.sortWithinPartitions(*HOUR_PARTITION_COLUMNS, *spec.order),
                table,
            )
            writer.partitionBy(*HOUR_PARTITION_COLUMNS).save(
                f"{self.folder}/{table}", mode="append"
            )

        run_in_parallel(self.spark, write_table, TABLES)

    def read(self, table: str) -> DataFrame:
        """Read a table with its zero-padded `year`, `month`, `day` and `hour` partition columns."""
        if not self._exists(table):
            return empty_dataframe(self.spark, TABLES[table].schema).withColumns(
                _derive_hour_partitions(TABLES[table].time)
            )
        return self.format.reader(self.spark, table, *HOUR_PARTITION_COLUMNS).load(
            f"{self.folder}/{table}"
        )

    def contents(self) -> DataFrame:
        """Return the row count and height range for each table and hourly partition."""
        rows = union_all(
            self.read(table).select(
                lit(table).alias("table_name"),
                *HOUR_PARTITION_COLUMNS,
                col(spec.height).alias("height"),
            )
            for table, spec in TABLES.items()
        )
        partition_stats = rows.groupBy("table_name", *HOUR_PARTITION_COLUMNS).agg(
            count("*").alias("row_count"),
            F.min("height").alias("min_height"),
            F.max("height").alias("max_height"),
        )
        return partition_stats.select(
            "table_name",
            _hour_start().alias("hour_start"),
            format_string(
                _PARTITION_PATH_FORMAT, "table_name", *HOUR_PARTITION_COLUMNS
            ).alias("location"),
            "row_count",
            "min_height",
            "max_height",
        )

    def _exists(self, table: str) -> bool:
        return self._files.exists(f"{self.folder}/{table}")

    def _stored_places(self, table: str, block_rows: DataFrame) -> DataFrame:
        """Return the keys of existing rows in the hourly partitions spanned by `block_rows`."""
        min_time, max_time = block_rows.agg(F.min("time"), F.max("time")).first()
        partition_filter = unix_seconds(_hour_start()).between(
            lit(min_time) - SECONDS_PER_UNIT["hours"], lit(max_time)
        )
        return self.read(table).filter(partition_filter).select(*TABLES[table].order)
