"""Batch exports of blocks to the lake: backfills and resumable incremental exports of complete batches."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerloom.lake.ranges import BATCH_SIZE, RangeGrid
from ledgerloom.lake.rows import lake_rows
from ledgerloom.lake.schema import TABLES
from ledgerloom.lake.store import Lake
from ledgerloom.sources.feed import read_blocks_from_files
from ledgerloom.sources.heights import HeightRange, HeightSet

_PENDING_MANIFEST = "_waiting.json"
_LOST_MANIFEST = "_lost.json"

_log = logging.getLogger(__name__)


def build_ranged_tables(blocks: DataFrame, grid: RangeGrid) -> dict[str, DataFrame]:
    """Build all three lake tables and assign each row to its height range."""
    return {
        table: grid.assign(df, TABLES[table].height)
        for table, df in lake_rows(blocks).items()
    }


def backfill(
    blocks: DataFrame,
    lake: Lake,
    starting_block: int,
    last_block: int,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Export the heights after `starting_block` through `last_block` in evenly sized ranges of at most `batch_size`.

    A backfill tolerates gaps, so it does not update the resume height. A rerun overwrites the same ranges.
    """
    grid = RangeGrid(starting_block + 1, batch_size, last_block).evened()
    lake.write(
        build_ranged_tables(
            blocks.filter(col("height").between(grid.first, last_block)), grid
        )
    )


def get_resume_height(lake: Lake, starting_height: int) -> int:
    """Return the height to resume after: the saved height, or `starting_height` on the first run."""
    saved_height = lake.saved_height()
    return starting_height if saved_height is None else saved_height


def find_last_complete_height(
    blocks: DataFrame, resume_height: int, batch_size: int
) -> int:
    """Return the last height of the contiguous full batches after `resume_height`, or `resume_height` if none."""
    full_batches = (
        RangeGrid(resume_height + 1, batch_size)
        .assign(blocks.filter(col("height") > resume_height), "height")
        .groupBy("range_end")
        .count()
        .filter(col("count") == batch_size)
    )
    candidate_ends = full_batches.select("range_end").union(
        blocks.sparkSession.range(resume_height, resume_height + 1, numPartitions=1)
    )
    predecessor_ends = full_batches.select(
        (col("range_end") - batch_size).alias("range_end")
    )
    return (
        candidate_ends.join(predecessor_ends, "range_end", "left_anti")
        .agg(F.min("range_end"))
        .first()[0]
    )


def export_complete_batches(
    blocks: DataFrame, lake: Lake, starting_height: int, batch_size: int = BATCH_SIZE
) -> int:
    """Export the complete batches after the saved height and return the new resume height.

    A batch is written only when it and all earlier batches have no gaps. Batches are staged by one Spark job
    per table, then committed one at a time by publishing all three tables and saving the batch's last height.
    To recover from a failure mid-commit, rerun the export, which overwrites the partially published batch.
    """
    resume_height = get_resume_height(lake, starting_height)
    last_complete_height = find_last_complete_height(blocks, resume_height, batch_size)
    if last_complete_height > resume_height:
        blocks_to_export = blocks.filter(
            col("height").between(resume_height + 1, last_complete_height)
        )
        lake.write(
            build_ranged_tables(
                blocks_to_export, RangeGrid(resume_height + 1, batch_size)
            ),
            save_heights=True,
        )
    return last_complete_height


def export_landed_files(
    landed_files: Mapping[str, HeightRange],
    lake: Lake,
    starting_height: int,
    batch_size: int = BATCH_SIZE,
) -> int:
    """Export the batches completed by `landed_files`, as one scheduled run or one streaming micro-batch.

    Pending blocks are not copied. A manifest tracks their source files, so retain each landed file until
    the saved height has passed its blocks. Files after a gap are not read until the gap is filled, and the
    gap is logged as a warning. If a file is missing when it is needed, its heights are recorded in `lost_heights`
    and the export resumes once they are redelivered.
    """
    resume_height = get_resume_height(lake, starting_height)
    candidates = {
        path: heights
        for path, heights in {**get_pending_files(lake), **landed_files}.items()
        if heights.last > resume_height
    }
    contiguous_paths = []
    expired_ranges = []
    covered_height = resume_height
    for path in sorted(candidates, key=candidates.get):
        if candidates[path].first > covered_height + 1:
            _log.warning(
                "%s expects height %d but has received %d",
                lake.folder,
                covered_height + 1,
                candidates[path].first,
            )
            break
        if path in landed_files or lake.storage.exists(path):
            contiguous_paths.append(path)
            covered_height = max(covered_height, candidates[path].last)
        else:
            _log.warning(
                "%s is gone with heights %d to %d, before they were exported",
                path,
                *candidates[path],
            )
            expired_ranges.append(candidates.pop(path))
    if covered_height >= resume_height + batch_size:
        resume_height = export_complete_batches(
            read_blocks_from_files(lake.spark, contiguous_paths),
            lake,
            starting_height,
            batch_size,
        )

    if lost_ranges := [*lost_heights(lake), *expired_ranges]:
        available_heights = HeightSet(
            [
                (0, resume_height),
                *map(candidates.get, contiguous_paths),
                *landed_files.values(),
            ]
        )
        _write_manifest(
            lake, _LOST_MANIFEST, HeightSet(lost_ranges).without(available_heights).runs
        )
    _write_manifest(
        lake,
        _PENDING_MANIFEST,
        {
            path: heights
            for path, heights in candidates.items()
            if heights.last > resume_height
        },
    )
    return resume_height


def get_pending_files(lake: Lake) -> dict[str, HeightRange]:
    """Return the height range of each landed file that still has blocks to export, keyed by path."""
    return {
        path: HeightRange(*heights)
        for path, heights in (_read_manifest(lake, _PENDING_MANIFEST) or {}).items()
    }


def lost_heights(lake: Lake) -> list[HeightRange]:
    """Return the height ranges that need redelivery because their landed files expired before export."""
    return [
        HeightRange(*heights) for heights in _read_manifest(lake, _LOST_MANIFEST) or []
    ]


def _write_manifest(lake: Lake, name: str, content: dict | list) -> None:
    lake.storage.write_small(f"{lake.folder}/{name}", json.dumps(content).encode())


def _read_manifest(lake: Lake, name: str) -> dict | list | None:
    return json.loads(lake.storage.read_small(f"{lake.folder}/{name}") or "null")
