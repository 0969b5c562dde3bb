"""Tests for time-range reads and schema evolution in the lake."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit, struct

from ledgerloom.lake import ranges
from ledgerloom.lake.avro import avro_schema
from ledgerloom.lake.export import backfill
from ledgerloom.lake.ranges import RANGE_NAME_FORMAT, RANGE_COLUMNS
from ledgerloom.lake.rows import transaction_rows
from ledgerloom.lake.store import Lake
from ledgerloom.lake.times import count_rows_per_window, read_time_range, get_time_spans
from ledgerloom.lake.versions import read_writer_schemas, read_all_versions
from ledgerloom.sources.feed import read_blocks
from ledgerloom.sources.heights import HeightRange
from tests.support.folders import corrupt_files
from tests.support.rows import START_EPOCH_SECONDS, timestamp_at, block, raw_id, script


@pytest.fixture
def blocks_of(spark, folder_of):
    return lambda rows: read_blocks(spark, folder_of(block_feed=rows))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "my lake"))


def heights(rows):
    return sorted(row.blockHeight for row in rows.collect())


def test_time_range_read_prunes_ranges_with_out_of_order_timestamps(blocks_of, lake):
    block_times = {1: 10, 2: 20, 3: 100, 4: 110, 5: 120, 6: 15, 9: 20, 10: 20}
    backfill(
        blocks_of(
            [block(height, seconds=block_times[height]) for height in block_times]
        ),
        lake,
        0,
        10,
        batch_size=2,
    )
    spans = [
        (
            row.range_start,
            row.least_time - START_EPOCH_SECONDS,
            row.greatest_time - START_EPOCH_SECONDS,
        )
        for row in get_time_spans(lake).collect()
    ]
    assert sorted(spans) == [(1, 10, 20), (3, 100, 110), (5, 15, 120), (9, 20, 20)]
    corrupt_files(Path(lake.folder).glob("receipts/0000000003-*/part-*"))

    result_df = read_time_range(lake, "receipts", timestamp_at(10.5), timestamp_at(20))

    assert heights(result_df) == [2, 6, 9, 10]
    assert result_df.columns == lake.read("receipts").columns
    assert (
        len(
            read_time_range(
                lake, "blocks", START_EPOCH_SECONDS + 21, START_EPOCH_SECONDS + 99
            ).inputFiles()
        )
        == 1
    )
    assert (
        read_time_range(lake, "transactions", 0, START_EPOCH_SECONDS).inputFiles() == []
    )


def test_time_spans_are_refreshed_only_for_rewritten_ranges(
    blocks_of, lake, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGES_AT_ONCE", 2)
    backfill(
        blocks_of([block(height) for height in range(1, 7)]), lake, 0, 6, batch_size=2
    )
    assert heights(
        read_time_range(lake, "receipts", timestamp_at(2), timestamp_at(5))
    ) == [2, 3, 4, 5]
    read_calls = []
    original_read_ranges = lake.read_ranges
    monkeypatch.setattr(
        lake,
        "read_ranges",
        lambda *args: read_calls.append(args) or original_read_ranges(*args),
    )

    backfill(
        blocks_of([block(3, seconds=500), block(4, seconds=600)]),
        lake,
        2,
        4,
        batch_size=2,
    )

    assert heights(
        read_time_range(lake, "receipts", timestamp_at(400), timestamp_at(550))
    ) == [3]
    assert heights(
        read_time_range(lake, "receipts", timestamp_at(2), timestamp_at(5))
    ) == [2, 5]
    assert read_calls == [
        ("blocks", [(3, 4)]),
        ("receipts", [(3, 4)]),
        ("receipts", [(1, 2), (5, 6)]),
    ]


def test_window_counts_match_full_scan(spark, blocks_of, lake):
    rng = random.Random(2)
    block_times = {
        height: 9 * height - rng.choice([0, 0, 0, 5, 150]) for height in range(1, 61)
    }
    block_times |= {height: 100_000 for height in range(61, 66)}
    backfill(
        blocks_of(
            [
                block(h, [script()] * (h % 3), seconds=block_times[h])
                for h in block_times
            ]
        ),
        lake,
        0,
        65,
        batch_size=5,
    )
    corrupt_files(Path(lake.folder).glob("transactions/0000000061-*/part-*"))
    window_starts = range(-200, 600, 3)

    counts_df = count_rows_per_window(
        lake,
        spark.createDataFrame(
            [(START_EPOCH_SECONDS + offset,) for offset in window_starts] * 2,
            "second LONG",
        ),
        30,
    )

    def build_expected_row(start):
        window_heights = [
            height
            for height, seconds in block_times.items()
            if start <= seconds <= start + 30
        ]
        spans = [
            [block_times[range_start + offset] for offset in range(5)]
            for range_start in range(1, 66, 5)
        ]
        range_count = sum(
            min(span) <= start + 30 and max(span) >= start for span in spans
        )
        row_count = sum(h % 3 for h in window_heights)
        return (
            START_EPOCH_SECONDS + start,
            range_count,
            len(window_heights),
            row_count,
            row_count,
            min(window_heights, default=None),
            max(window_heights, default=None),
        )

    assert sorted(counts_df.collect()) == list(map(build_expected_row, window_starts))


def write_with_modified_schema(lake, rows, height, **changed):
    """Write a range using the current Avro schema with the field types in `changed`; None drops a field."""
    base_schema = json.loads(avro_schema("transactions"))
    fields = {field["name"]: field for field in base_schema["fields"]}
    for name, avro_type in changed.items():
        fields[name] = avro_type and {"name": name, "type": avro_type}
    schema = json.dumps(base_schema | {"fields": list(filter(None, fields.values()))})
    folder = f"{lake.folder}/transactions/{RANGE_NAME_FORMAT % (height, height)}"
    lake.format.writer(rows.coalesce(1), "transactions").option(
        "avroSchema", schema
    ).save(folder, mode="append")


def make_policy_avro_type(**field_types):
    fields = [
        {"name": name, "type": ["null", avro_type]}
        for name, avro_type in field_types.items()
    ]
    return ["null", {"type": "record", "name": "PolicySet", "fields": fields}]


def test_reads_older_schema_with_renamed_widened_dropped_and_added_fields(
    blocks_of, lake
):
    transaction = script(
        script_gas_limit=9,
        policies={"tip": 2, "max_fee": 2**64 - 1},
        inputs=[{"type": "contract"}],
    )
    backfill(blocks_of([block(2, [transaction])]), lake, 1, 2)
    legacy_df = (
        transaction_rows(blocks_of([block(1, [transaction])]))
        .withColumnRenamed("id", "txId")
        .drop("scriptGasLimit")
    )
    legacy_columns = {
        "inputsCount": col("inputsCount").cast("int"),
        "policies": struct("policies.maxFee"),
    }
    legacy_types = {
        "txId": "bytes",
        "inputsCount": "int",
        "policies": make_policy_avro_type(maxFee="long"),
        "note": "string",
    }
    write_with_modified_schema(
        lake,
        legacy_df.withColumns(legacy_columns | {"note": lit("")}),
        1,
        id=None,
        scriptGasLimit=None,
        **legacy_types,
    )
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(lake.folder).rglob("*")
    }

    result_df, incompatible_df = read_all_versions(lake, "transactions")

    columns = ("id", "inputsCount", "scriptGasLimit", "policies.tip", "policies.maxFee")
    assert result_df.orderBy("blockHeight").select(*columns).collect() == [
        (raw_id("tx", 1, 0), 1, None, None, -1),
        (raw_id("tx", 2, 0), 1, 9, 2, -1),
    ]
    assert incompatible_df.isEmpty() and sorted(result_df.collect()) == sorted(
        lake.read("transactions").collect()
    )
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in Path(lake.folder).rglob("*")
    }


def test_reports_incompatible_files_by_field_and_reads_compatible_files(
    blocks_of, lake
):
    backfill(
        blocks_of([block(height) for height in range(1, 7)]), lake, 0, 6, batch_size=1
    )
    df = lake.read("transactions", HeightRange(6, 6)).drop(*RANGE_COLUMNS)
    write_with_modified_schema(
        lake, df.withColumn("blockHeight", lit("1")), 1, blockHeight="string"
    )
    string_tip_df = df.withColumn("policies", expr("struct('2' AS tip)"))
    write_with_modified_schema(
        lake, string_tip_df, 2, policies=make_policy_avro_type(tip="string")
    )
    write_with_modified_schema(lake, df.drop("outputs"), 3, outputs=None)
    write_with_modified_schema(
        lake, df.withColumn("txIndex", lit(2**40)), 4, txIndex="long"
    )
    corrupt_files(
        [
            Path(
                lake.folder,
                "transactions",
                RANGE_NAME_FORMAT % (5, 5),
                "part-junk.avro",
            )
        ]
    )

    result_df, incompatible_df = read_all_versions(lake, "transactions")

    assert heights(result_df) == [1, 2, 3, 4, 5, 6]
    assert sorted(
        incompatible_df.select("range_start", "field", "reason").collect()
    ) == [
        (1, "blockHeight", "holds string in place of long"),
        (2, "policies.tip", "holds string in place of long"),
        (3, "outputs", "is required but missing"),
        (4, "txIndex", "holds long in place of int"),
        (5, None, "not an Avro file"),
    ]
    assert all(
        Path(row.path.removeprefix("file:")).is_file()
        for row in incompatible_df.collect()
    )
    range_df, range_incompatible_df = read_all_versions(
        lake, "transactions", HeightRange(4, 4)
    )
    assert (heights(range_df), range_incompatible_df.count()) == ([4], 1)


def test_read_writer_schemas_reads_only_file_header(blocks_of, lake):
    backfill(blocks_of([block(1)]), lake, 0, 1)
    (part_file,) = Path(lake.folder).glob("blocks/*/part-*")
    # Extend it to a sparse file too large for Spark to load as a single value.
    with part_file.open("ab") as handle:
        handle.truncate(3 * 1024**3)

    assert [schema for _, schema in read_writer_schemas(lake, "blocks")] == [
        avro_schema("blocks")
    ]
    with part_file.open("ab") as truncated_handle:
        truncated_handle.truncate(100)
    assert [schema for _, schema in read_writer_schemas(lake, "blocks")] == [None]
