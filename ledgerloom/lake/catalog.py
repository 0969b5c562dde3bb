"""Catalog the lakes in a bucket from its object listing, without reading any data files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    get,
    inline,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    split,
    substr,
    when,
)

from ledgerloom.functions.columns import (
    empty_to_null,
    regex_full_match,
    alias_columns,
    record,
)
from ledgerloom.functions.integers import parse_unsigned
from ledgerloom.lake.ranges import BATCH_SIZE, RANGE_NAME_PATTERN
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import HEIGHT_MARKER_PATH, NETWORKS, resolve_network_folder
from ledgerloom.operators.grouping import union_all
from ledgerloom.operators.running import (
    RunningAggregate,
    bucket_by_number,
    add_running_aggregates,
)
from ledgerloom.plans.lineage import checkpoint
from ledgerloom.sources.files import FileSystemClient
from ledgerloom.sources.heights import HeightRange

_LAKE_KEYS = ("prefix", "network")
_LAKE_TABLE_KEYS = (*_LAKE_KEYS, "table_name")
_LAKE_PATTERN = f"[^/]+/(?:{'|'.join(NETWORKS)})"


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """List and classify the objects under `root`, treating each range folder as one. Only marker files are read."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    key = substr(
        "path", lit(len(FileSystemClient(spark).qualified(root).rstrip("/")) + 2)
    )
    columns = alias_columns(
        object_key=regexp_replace(key, r"/part-[^/]*\z", "/"), size_bytes="length"
    )
    is_marker = col("_metadata.file_name") == HEIGHT_MARKER_PATH.rpartition("/")[2]
    markers = files.filter(is_marker).select(
        *columns, col("content").cast("string").alias("body")
    )
    non_markers = (
        files.filter(~is_marker)
        .select(*columns)
        .groupBy("object_key")
        .agg(F.sum("size_bytes").alias("size_bytes"))
    )
    return classify_objects(union_all([markers, non_markers]), ending="/")


def classify_objects(objects: DataFrame, ending: str = ".avro") -> DataFrame:
    """Add each object's `kind` (`data`, `marker` or `stray`) and the key components that apply to that kind.

    `ending` is the suffix after the range in a data key. The default suits buckets with one file per range.
    """
    key, kind = col("object_key"), col("kind")
    data_key_pattern = f"{_LAKE_PATTERN}/(?:{'|'.join(TABLES)})/{RANGE_NAME_PATTERN}{re.escape(ending)}"
    start, end = (
        empty_to_null(regexp_extract(key, rf"\A{data_key_pattern}\z", group)).cast(
            "long"
        )
        for group in (1, 2)
    )
    is_marker = regex_full_match(
        key, f"{_LAKE_PATTERN}/{re.escape(HEIGHT_MARKER_PATH)}"
    )
    key_parts = split(key, "/")
    return objects.withColumn(
        "kind", when(start <= end, "data").when(is_marker, "marker").otherwise("stray")
    ).withColumns(
        {
            "prefix": when(kind != "stray", get(key_parts, 0)),
            "network": when(kind != "stray", get(key_parts, 1)),
            "table_name": when(kind == "data", get(key_parts, 2)),
            "start_height": when(kind == "data", start),
            "end_height": when(kind == "data", end),
        }
    )


def _is_nonempty_data_file() -> Column:
    return (col("kind") == "data") & (col("size_bytes") > 0)


def is_needed_for_range(
    prefix: str, network: str, table: str, heights: HeightRange
) -> Column:
    """Return a predicate matching the classified objects needed to read a table's height range."""
    return (
        _is_nonempty_data_file()
        & (col("prefix") == prefix)
        & (col("network") == resolve_network_folder(network))
        & (col("table_name") == table)
        & (col("start_height") <= heights.last)
        & (col("end_height") >= heights.first)
    )


def _compute_coverage(catalog: DataFrame) -> DataFrame:
    """Run a sweep line over file boundaries to count a table's covering files (`depth`) from each `height` on.

    `change` is the depth delta at that height. Every table also gets a boundary at its lake's first height (`opens`)
    and one just past its last (`closes`). Cost scales with the number of files, not the number of heights.
    """
    files = catalog.filter(_is_nonempty_data_file())
    end_exclusive = col("end_height") + 1
    depth_deltas = array(
        record(height="start_height", change=lit(1)),
        record(height=end_exclusive, change=lit(-1)),
    )
    lake_bounds = array(
        record(height="start_height", edge=lit(1)),
        record(height=end_exclusive, edge=lit(-1)),
    )
    lake_spans = (
        files.groupBy(*_LAKE_KEYS)
        .agg(
            F.min("start_height").alias("start_height"),
            F.max("end_height").alias("end_height"),
        )
        .withColumn("table_name", explode(lit(list(TABLES))))
    )
    boundaries = (
        union_all(
            [
                files.select(*_LAKE_TABLE_KEYS, inline(depth_deltas)),
                lake_spans.select(
                    *_LAKE_TABLE_KEYS, inline(lake_bounds), lit(0).alias("change")
                ),
            ]
        )
        .groupBy(*_LAKE_TABLE_KEYS, "height")
        .agg(
            F.sum("change").alias("change"),
            F.max("edge").eqNullSafe(1).alias("opens"),
            F.max("edge").eqNullSafe(-1).alias("closes"),
        )
    )
    return add_running_aggregates(
        checkpoint(boundaries),
        keys=_LAKE_TABLE_KEYS,
        order=["height"],
        bucket=bucket_by_number("height"),
        depth=RunningAggregate(F.sum, "change"),
    )


def coverage_problems(catalog: DataFrame) -> DataFrame:
    """Find each table's missing (`gap`) and duplicated (`overlap`) height ranges within its lake's span."""

    def coverage_status(depth: Column) -> Column:
        return when(depth == 0, "gap").when(depth > 1, "overlap").otherwise("covered")

    depth = col("depth")
    transitions = _compute_coverage(catalog).filter(
        col("opens")
        | col("closes")
        | (coverage_status(depth) != coverage_status(depth - col("change")))
    )
    intervals = add_running_aggregates(
        checkpoint(transitions),
        keys=_LAKE_TABLE_KEYS,
        order=["height"],
        bucket=bucket_by_number("height"),
        descending=True,
        next_turn=RunningAggregate(F.min, "height", inclusive=False),
    )
    return intervals.filter(~col("closes") & (depth != 1)).select(
        *_LAKE_TABLE_KEYS,
        *alias_columns(
            first_height="height",
            last_height=col("next_turn") - 1,
            problem=coverage_status(depth),
            height_count=col("next_turn") - col("height"),
        ),
    )


def plan_repair_ranges(problems: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Split the gaps from `coverage_problems` into the ranges that a backfill would write."""
    range_count = ceil(col("height_count") / batch_size)
    gaps = problems.filter("problem = 'gap'").withColumn(
        "width", ceil(col("height_count") / range_count)
    )
    range_starts = gaps.withColumn(
        "range_start", explode(sequence("first_height", "last_height", "width"))
    )
    return range_starts.selectExpr(
        *_LAKE_TABLE_KEYS,
        "range_start",
        "least(range_start + width - 1, last_height) AS range_end",
    )


def resume_heights(catalog: DataFrame) -> DataFrame:
    """Compare each lake's `saved_height` with the `safe_height` through which all three tables have files.

    A marker that is `ahead` would make a restart skip heights; one that is `behind` only repeats work.
    """
    uncovered = (
        _compute_coverage(catalog)
        .filter("depth = 0")
        .select(*_LAKE_KEYS, "height", "opens")
    )
    markers = catalog.filter(col("kind") == "marker").select(
        *_LAKE_KEYS,
        lit(True).alias("has_marker"),
        parse_unsigned(regexp_replace("body", r"\A\+", ""), bits=32)
        .cast("long")
        .alias("saved_height"),
    )
    lakes = (
        union_all([uncovered, markers])
        .groupBy(*_LAKE_KEYS)
        .agg(
            F.max("has_marker").alias("has_marker"),
            F.max("saved_height").alias("saved_height"),
            when(~F.max("opens"), F.min("height") - 1).alias("safe_height"),
        )
    )
    saved_height = col("saved_height")
    safe_height = col("safe_height")
    marker_status = (
        when(isnull("has_marker"), "no_marker")
        .when(saved_height.isNull(), "unreadable")
        .when(safe_height.isNull() | (safe_height < saved_height), "ahead")
        .when(safe_height > saved_height, "behind")
        .otherwise("ok")
    )
    return lakes.select(
        *_LAKE_KEYS, saved_height, safe_height, marker_status.alias("verdict")
    )
