"""Tests for the search layout by party, asset and height: balanced file sizes, clustering and data skipping."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from ledgerloom.lookups import queries
from ledgerloom.lookups.search import (
    PARTY_COLUMNS,
    ROWS_PER_FILE,
    SEARCH_COLUMNS,
    SearchLayout,
    _assign_file_numbers,
)
from ledgerloom.operators.tiling import assign_tiles, splits_per_column
from ledgerloom.relational.utxos import current_states, build_utxo_records
from ledgerloom.sources.history import PLACES, History
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import read_distinct_rows
from tests.support.plans import get_physical_plan, capture_write_plans, shuffles
from tests.support.rows import stored


def mean_false_positive_rows(rows, file_column, column):
    """Return the number of non-matching rows scanned after min/max pruning, averaged over the column's distinct values."""
    values_by_file = defaultdict(list)
    file_sizes = Counter(row[file_column] for row in rows)
    for row in rows:
        if row[column] is not None:
            values_by_file[row[file_column]].append(row[column])
    rank = {
        value: i
        for i, value in enumerate(
            sorted({value for values in values_by_file.values() for value in values})
        )
    }
    false_positives = sum(
        file_sizes[file] * (rank[max(values)] - rank[min(values)] + 1) - len(values)
        for file, values in values_by_file.items()
    )
    return false_positives / max(len(rank), 1)


def assert_balanced_and_clustered(rows, file_column, columns, files=64):
    file_sizes = Counter(row[file_column] for row in rows)
    assert file_sizes.keys() <= set(range(files))
    assert max(file_sizes.values()) <= 2 * math.ceil(len(rows) / files)
    assert (
        max(mean_false_positive_rows(rows, file_column, column) for column in columns)
        <= len(rows) / 2
    )


def read_rows_with_party(data_dir, table):
    return [
        row
        | {
            "party": next(
                (row[name] for name in PARTY_COLUMNS[table] if row[name] is not None),
                None,
            )
        }
        for row in read_distinct_rows(data_dir, f"hist_{table}")
    ]


def test_layout_writes_each_row_once_to_balanced_clustered_files(spark, data_dir):
    layout_df = queries.history_search_layout(spark, data_dir)

    layout_rows = collect_rows(layout_df)
    assert len(layout_df.inputFiles()) == len(
        {(row["entity"], row["file_number"]) for row in layout_rows}
    )
    for table in PARTY_COLUMNS:
        table_rows = [row for row in layout_rows if row["entity"] == table]
        assert_balanced_and_clustered(table_rows, "file_number", SEARCH_COLUMNS)
        assert Counter(
            tuple(row[name] for name in ("tx_id", "row_index", *SEARCH_COLUMNS))
            for row in table_rows
        ) == Counter(
            tuple(row[name] for name in ("tx_id", PLACES[table][-1], *SEARCH_COLUMNS))
            for row in read_rows_with_party(data_dir, table)
        )


def test_search_costs_match_brute_force_calculation(spark, awkward_dir):
    layout_rows = collect_rows(queries.history_search_layout(spark, awkward_dir))

    def compute_expected_cost(table, column):
        values_by_file = defaultdict(list)
        for row in layout_rows:
            if row["entity"] == table:
                values_by_file[row["file_number"]].append(row[column])
        file_stats = [
            (set(values) - {None}, len(values)) for values in values_by_file.values()
        ]
        distinct_values = set().union(*(values for values, _ in file_stats))
        scanned_sizes = [
            size
            for value in distinct_values
            for values, size in file_stats
            if values and min(values) <= value <= max(values)
        ]
        row_share = (
            sum(scanned_sizes)
            / len(distinct_values)
            / sum(size for _, size in file_stats)
        )
        counts = {
            "value_count": len(distinct_values),
            "files": len(values_by_file),
            "files_opened": len(scanned_sizes) / len(distinct_values),
        }
        return {"entity": table, "searched": column, **counts, "row_share": row_share}

    expected = [
        compute_expected_cost(table, column)
        for table in PARTY_COLUMNS
        for column in SEARCH_COLUMNS
    ]
    assert_same_rows(
        collect_rows(queries.history_search_costs(spark, awkward_dir)), expected
    )


DATA_DISTRIBUTIONS = {
    "independent": lambda rng, i: (rng.randrange(5000), rng.randrange(40), i // 7),
    "all related": lambda rng, i: (i, -i, i),
    "one hot value, few assets": lambda rng, i: (
        rng.choice([7, 7, i]),
        rng.choice([1] * 9 + [2]),
        i,
    ),
    "mostly null": lambda rng, i: (
        i if i % 50 == 0 else None,
        rng.choice([None, 1]),
        i % 3,
    ),
    "all equal": lambda rng, i: (1, None, 1),
}


@pytest.mark.parametrize(
    ("shape", "size"),
    [*((name, 90_000) for name in DATA_DISTRIBUTIONS), ("independent", 97)],
)
def test_tiles_are_balanced_and_clustered_across_distributions(spark, shape, size):
    rng = random.Random(3)
    df = spark.createDataFrame(
        [(i, *DATA_DISTRIBUTIONS[shape](rng, i)) for i in range(size)],
        "id INT, a INT, b INT, c INT",
    )

    tiled_df = assign_tiles(df, ["a", "b", "c"], ["id"], size, tiles=79)

    assert_balanced_and_clustered(collect_rows(tiled_df), "tile", "abc", files=79)


def test_assigning_tiles_does_not_shuffle_input_rows(spark):
    df = spark.range(1000).withColumn("other", col("id") % 10)

    main_branch_plan = get_physical_plan(
        assign_tiles(df, ["id", "other"], ["id"], 1000, tiles=16)
    ).partition("Range (")[0]

    assert shuffles(main_branch_plan) == 0


def test_splits_per_column_uses_nearly_all_tiles():
    assert [
        splits_per_column(num_tiles, 3) for num_tiles in (1, 64, 79, 80, 100_000)
    ] == [
        [1, 1, 1],
        [4, 4, 4],
        [4, 4, 4],
        [5, 4, 4],
        [47, 46, 46],
    ]


def test_search_prunes_files_and_matches_full_scan(spark, sample_dir, tmp_path):
    SearchLayout(spark, str(tmp_path)).write(History.read(spark, sample_dir))
    layout = SearchLayout(spark, str(tmp_path))
    receipts = read_rows_with_party(sample_dir, "receipts")
    asset_counts = Counter(row["asset_id"] for row in receipts)
    example = min(
        filter(lambda row: row["party"], receipts),
        key=lambda row: asset_counts[row["asset_id"]],
    )
    party = {"party": example["party"]}
    asset = {"asset_id": example["asset_id"]}
    heights = {"heights": (example["block_height"], example["block_height"] + 3)}
    searches = [
        (party, 32),
        (asset, 32),
        (heights, 24),
        (party | heights, 12),
        (party | asset | heights, 4),
    ]

    for filters, max_files in searches:
        result_df = layout.search("receipts", **filters)

        low, high = filters.get("heights", (0, 2**32))
        equality_filters = {
            name: value for name, value in filters.items() if name != "heights"
        }
        expected = [
            row
            for row in receipts
            if equality_filters.items() <= row.items()
            and low <= row["block_height"] <= high
        ]
        assert_same_rows(collect_rows(result_df.drop("file_number")), expected)
        assert 0 < len(result_df.inputFiles()) <= max_files
    assert len(layout.read("receipts").inputFiles()) == 64
    assert layout.search("receipts", party="no such party").inputFiles() == []
    assert layout.search("receipts").count() == len(receipts)


def test_coin_search_by_address_prunes_files(spark, sample_dir, tmp_path):
    history = History.read(spark, sample_dir)
    layout = SearchLayout(spark, str(tmp_path))
    coins_df = current_states(
        build_utxo_records(history.stored("inputs"), history.stored("outputs"))
    ).drop("created_at")
    layout.write_coins(coins_df)
    address = coins_df.dropna(subset="to_address").first().to_address

    result_df = layout.search("coins", party=address)

    assert_same_rows(
        collect_rows(result_df.select(coins_df.columns)),
        collect_rows(coins_df.filter(col("to_address") == address)),
    )
    assert len(result_df.inputFiles()) <= 32


def test_reading_incomplete_layout_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SearchLayout(spark, str(tmp_path)).read("inputs")


def test_large_table_has_one_tile_per_partition(spark):
    # These rows simulate a table 100 times larger.
    columns = ("tx_id", "tx_index", *SEARCH_COLUMNS)
    df = spark.range(100_000).select(
        *(xxhash64("id", lit(name)).alias(name) for name in columns)
    )

    assigned_df = _assign_file_numbers(
        df, ["tx_id"], 10_000_000, ROWS_PER_FILE, least_files=64
    )

    files_per_partition = Counter(
        partition
        for partition, _ in assigned_df.select(spark_partition_id(), "file_number")
        .distinct()
        .collect()
    )
    assert (len(files_per_partition), set(files_per_partition.values())) == (64, {1})


def test_write_removes_only_exact_duplicates_with_single_sort(
    spark, folder_of, tmp_path, monkeypatch
):
    rows = [
        stored(tx_id=tx_id, output_index=0, amount=amount)
        for tx_id in ("a", None)
        for amount in (1, 2, None)
    ]
    layout = SearchLayout(spark, str(tmp_path))
    plans = capture_write_plans(monkeypatch)

    layout.write(History.read(spark, folder_of(hist_outputs=rows * 3)))

    written_rows = layout.read("outputs").select("tx_id", "amount").collect()
    assert Counter(map(tuple, written_rows)) == Counter(
        (row["tx_id"], row["amount"]) for row in rows
    )
    last_stage = plans[f"{tmp_path}/outputs/rows"].partition("Exchange ")[0]
    assert (last_stage.count("Sort ["), last_stage.count("Aggregate")) == (1, 0)
