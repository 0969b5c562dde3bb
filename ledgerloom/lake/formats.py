"""Supported file formats for lake storage."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from ledgerloom.lake.avro import avro_schema, reader_schema
from ledgerloom.lake.schema import TABLES


class FileFormat(NamedTuple):
    """A Spark data source with the compression codec and file extension the lake uses for it."""

    source: str
    compression: str
    extension: str

    def reader(
        self, spark: SparkSession, table: str, *partition_columns: str
    ) -> DataFrameReader:
        """Return a reader for a table's declared schema, plus `partition_columns` as strings."""
        schema = ", ".join(
            [TABLES[table].schema, *(f"`{name}` STRING" for name in partition_columns)]
        )
        return (
            spark.read.format(self.source)
            .schema(schema)
            .options(**self._under(reader_schema(table)))
        )

    def writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        """Return a writer that produces compressed files with a table's declared schema."""
        return df.write.format(self.source).options(
            compression=self.compression, **self._under(avro_schema(table))
        )

    def _under(self, schema_json: str) -> dict[str, str]:
        return {"avroSchema": schema_json} if self.extension == "avro" else {}


# Use the full class name: Spark 4.1 ships the class, but only the separate Avro package registers the short name.
AVRO = FileFormat("org.apache.spark.sql.avro.AvroFileFormat", "deflate", "avro")
PARQUET = FileFormat("parquet", "zstd", "parquet")
FORMATS = {"avro": AVRO, "parquet": PARQUET}


def file_format(spark: SparkSession, name: str | None = None) -> FileFormat:
    """Return the named format, defaulting to deflate-compressed Avro if Spark can write it and Parquet otherwise."""
    if name is not None:
        return FORMATS[name]
    class_loader = (
        spark.sparkContext._jvm.java.lang.Thread.currentThread().getContextClassLoader()
    )
    return (
        AVRO
        if class_loader.getResource(f"{AVRO.source.replace('.', '/')}.class")
        else PARQUET
    )
