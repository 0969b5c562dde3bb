"""The command line, from landed blocks to a queried result."""

from __future__ import annotations

import pytest

from ledgerloom.catalog import discover_queries
from ledgerloom.cli import main
from ledgerloom.relational.store import HistoryStore
from tests.support.folders import land
from tests.support.rows import START_EPOCH_SECONDS, block, stored


def test_export_backfill_and_inspect(spark, tmp_path, capsys):
    source_args = [
        "--source",
        land(tmp_path / "landing", "block_feed", map(block, (1, 2, 3, 5, 6))),
    ]
    lake_args = ["--lake", str(tmp_path / "lake"), "--network", "staging"]

    main(
        [
            "export",
            *source_args,
            *lake_args,
            "--starting-block",
            "0",
            "--batch-size",
            "2",
        ]
    )
    main(
        [
            "backfill",
            *source_args,
            *lake_args,
            "--starting-block",
            "4",
            "--last-block",
            "6",
        ]
    )
    main(["await-height", "2", *lake_args])
    main(["inspect", *lake_args])

    stdout = capsys.readouterr().out.replace(" ", "")
    assert stdout.count("savedheight:2") == 2
    assert "|v1|devnet|2|2|ok|" in stdout
    assert "|v1|devnet|receipts|3|4|gap|2|" in stdout
    with pytest.raises(SystemExit, match="overlaps"):
        main(
            [
                "backfill",
                *source_args,
                *lake_args,
                "--starting-block",
                "1",
                "--last-block",
                "3",
            ]
        )


def test_status_mirror_and_read_commands_on_exported_lake(spark, tmp_path, capsys):
    source_args = [
        "--source",
        land(tmp_path / "landing", "block_feed", map(block, (1, 2, 5))),
    ]
    lake_args = ["--lake", str(tmp_path / "lake")]
    mirror_dir = str(tmp_path / "mirror")
    main(
        [
            "export",
            *source_args,
            *lake_args,
            "--starting-block",
            "0",
            "--batch-size",
            "2",
        ]
    )

    main(["status", *lake_args])
    main(["mirror", *lake_args, "--mirror", mirror_dir])
    main(
        [
            "check-schemas",
            "--lake",
            mirror_dir,
            "--output",
            str(tmp_path / "incompatible"),
        ]
    )
    main(
        [
            "read-by-time",
            "blocks",
            str(START_EPOCH_SECONDS + 2),
            str(START_EPOCH_SECONDS + 9),
            "--lake",
            mirror_dir,
            "--output",
            f"{tmp_path}/read",
        ]
    )

    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|3|5|2025-03-0100:00:" in stdout and "|receipts|1|copied|2|0|2|2|0|" in stdout
    )
    assert spark.read.parquet(str(tmp_path / "incompatible")).isEmpty()
    assert [
        row.height for row in spark.read.parquet(str(tmp_path / "read")).collect()
    ] == [2]


def test_fetch_and_search_on_history_copies(spark, folder_of, tmp_path, capsys):
    receipts = [
        stored(
            height,
            tx_id=f"0x{height}",
            receipt_index=0,
            type="log",
            contract_id=f"c{height}",
        )
        for height in (1, 2, 2)
    ]
    folder = folder_of(
        hist_transactions=[stored(2, tx_id="0x2", blob_id="0xb")],
        hist_receipts=receipts,
    )
    store_dir, layout_dir, deduplicated_dir = (
        str(tmp_path / name) for name in ("store", "layout", "once")
    )

    main(["store-by-transaction", folder, "--output", store_dir])
    main(["fetch", store_dir, "0xb", "--by", "blob_id"])
    main(["lay-out", folder, "--output", layout_dir])
    main(["search", layout_dir, "receipts", "--party", "c2", "--heights", "1", "2"])
    main(
        [
            "drop-replays",
            "receipts",
            "--source",
            f"{folder}/hist_receipts.parquet",
            "--target",
            deduplicated_dir,
        ]
    )

    stdout = capsys.readouterr().out.replace(" ", "")
    assert (stdout.count("|0x2|0|2|0|log|c2|"), stdout.count("|c1|")) == (2, 0)
    assert spark.read.parquet(deduplicated_dir, recursiveFileLookup=True).count() == 2


def test_load_history_deduplicates_transaction_id_across_distant_heights(
    spark, tmp_path
):
    for feed_block in (block(1), block(2**20, statuses=block(1)["statuses"])):
        source = land(tmp_path / "landing", "block_feed", [feed_block])
        main(["load-history", "--source", source, "--store", str(tmp_path / "store")])

    row_counts = {
        row.table_name: row.row_count
        for row in HistoryStore(spark, str(tmp_path / "store")).sizes().collect()
    }
    assert (
        row_counts["blocks"],
        row_counts["transactions"],
        row_counts["receipts"],
    ) == (2, 1, 1)


def test_named_query_writes_parquet(spark, sample_dir, tmp_path):
    main(["query", "latest_heights", sample_dir, "--output", str(tmp_path / "result")])

    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_list_prints_every_query_with_description(capsys):
    main(["list"])

    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(discover_queries())
