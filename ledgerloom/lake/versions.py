"""Schema evolution for Avro lakes whose files were written with different schema versions.

Each file header contains its writer schema, which Avro resolves against the current reader schema: renamed fields
match by alias, numeric types are promoted, removed fields are skipped and added fields are null. A single
incompatible file would fail the whole read, so headers are validated first. Like file listing, this runs on the
Spark driver with bounded concurrency, and it reads only the header of each file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import islice
from typing import NamedTuple

from py4j.java_gateway import JavaObject, JavaPackage, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from ledgerloom.lake.avro import reader_schema
from ledgerloom.lake.ranges import RANGE_COLUMNS
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import Lake
from ledgerloom.plans.parallel import run_in_parallel
from ledgerloom.sources.files import literal_path
from ledgerloom.sources.heights import HeightRange
from ledgerloom.sources.tables import literal_dataframe

_HEADER_BATCH_SIZE = 4096
_INCOMPATIBLE_FILES_SCHEMA = (
    "range_start BIGINT, range_end BIGINT, path STRING, field STRING, reason STRING"
)
# Exceptions that indicate an invalid Avro header rather than a storage failure.
_INVALID_HEADER_EXCEPTIONS = (
    "org.apache.avro.InvalidAvroMagicException",
    "org.apache.avro.AvroRuntimeException",
    "java.io.EOFException",
)


class SchemaResolutionResult(NamedTuple):
    """The `rows` in the current schema, plus the range, `path`, `field` and `reason` of each `incompatible` file."""

    rows: DataFrame
    incompatible: DataFrame


class _Incompatibility(NamedTuple):
    field: str | None
    reason: str


def read_all_versions(
    lake: Lake, table: str, height_range: HeightRange | None = None
) -> SchemaResolutionResult:
    """Read like `Lake.read`, but skip and report files incompatible with the current schema. Nothing is written."""
    avro = _get_avro_package(lake)
    find_incompatibility = cache(
        partial(_find_incompatibility, avro, reader_schema(table))
    )
    compatible_paths, incompatible_files = [], []
    for file, writer_schema in read_writer_schemas(lake, table, height_range):
        if incompatibility := find_incompatibility(writer_schema):
            incompatible_files.append(file.asDict() | incompatibility._asdict())
        else:
            compatible_paths.append(literal_path(file.path))
    df = lake.read_paths(table, compatible_paths)
    in_range = (
        lit(True)
        if height_range is None
        else col(TABLES[table].height).between(*height_range)
    )
    return SchemaResolutionResult(
        df.filter(in_range),
        literal_dataframe(lake.spark, _INCOMPATIBLE_FILES_SCHEMA, incompatible_files),
    )


def read_writer_schemas(
    lake: Lake, table: str, height_range: HeightRange | None = None
) -> Iterator[tuple[Row, str | None]]:
    """Yield each file's range and `path` with its writer schema, which is None if the file has no valid header."""
    if lake.format.extension != "avro":
        raise ValueError("only Avro files declare their schema by name")
    gateway = lake.spark.sparkContext._gateway
    avro = _get_avro_package(lake)
    file_stream_cls = avro.file.DataFileStream
    datum_reader_cls = avro.generic.GenericDatumReader

    def read_header_schema(file: Row) -> str | None:
        with lake.storage.opened(file.path) as stream:
            try:
                return file_stream_cls(stream, datum_reader_cls()).getMetaString(
                    "avro.schema"
                )
            except Py4JJavaError as error:
                causes = [error.java_exception, error.java_exception.getCause()]
                if any(
                    is_instance_of(gateway, cause, class_name)
                    for cause in causes
                    if cause
                    for class_name in _INVALID_HEADER_EXCEPTIONS
                ):
                    return None
                raise

    files = (
        lake.files(table, height_range)
        .select(*RANGE_COLUMNS, "path")
        .hint("rebalance")
        .toLocalIterator()
    )
    while batch := list(islice(files, _HEADER_BATCH_SIZE)):
        yield from zip(batch, run_in_parallel(lake.spark, read_header_schema, batch))


def _get_avro_package(lake: Lake) -> JavaPackage:
    return lake.spark.sparkContext._jvm.org.apache.avro


def _find_incompatibility(
    avro: JavaPackage, current: str, declared: str | None
) -> _Incompatibility | None:
    if declared is None:
        return _Incompatibility(None, "not an Avro file")
    return _find_record_incompatibility(
        avro.SchemaCompatibility,
        *(
            avro.Schema.Parser().parse(schema_json)
            for schema_json in (current, declared)
        ),
    )


def _find_record_incompatibility(
    checker: JavaObject, current: JavaObject, declared: JavaObject
) -> _Incompatibility | None:
    """Return the first incompatibility between the reader (`current`) and writer (`declared`) schemas, if any.

    Avro's reported location stops at an optional field, so nested records are checked recursively.
    """
    incompatibilities = (
        checker.checkReaderWriterCompatibility(current, declared)
        .getResult()
        .getIncompatibilities()
    )
    if not incompatibilities:
        return None
    if not (
        field_match := re.match("/fields/([0-9]+)", incompatibilities[0].getLocation())
    ):
        return _Incompatibility(
            None, f"holds {declared.getName()} in place of {current.getName()}"
        )
    reader_field = current.getFields()[int(field_match[1])]
    if not (writer_field := checker.lookupWriterField(declared, reader_field)):
        return _Incompatibility(reader_field.name(), "is required but missing")
    nested = _find_record_incompatibility(
        checker,
        _unwrap_value_type(reader_field.schema()),
        _unwrap_value_type(writer_field.schema()),
    )
    nested = nested or _Incompatibility(None, "differs in being optional or a list")
    return nested._replace(
        field=".".join(filter(None, (reader_field.name(), nested.field)))
    )


def _unwrap_value_type(schema: JavaObject) -> JavaObject:
    """Return the underlying type after unwrapping any arrays and nullable unions."""
    if schema.isUnion():
        return _unwrap_value_type(
            min(schema.getTypes(), key=lambda branch: branch.getName() == "null")
        )
    return (
        _unwrap_value_type(schema.getElementType())
        if schema.getType().name() == "ARRAY"
        else schema
    )
