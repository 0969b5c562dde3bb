"""Write and read the input tables without running Spark jobs."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.sources import history, tables
from ledgerloom.streaming.runner import checkpoint_path

INPUT_TABLES = {
    table.name: table
    for table in (
        tables.BLOCK_FEED,
        tables.BLOB_FEED,
        tables.STATUS_UPDATES,
        tables.LOOKUP_REQUESTS,
        tables.JSON_RECORDS,
        tables.JSON_RECEIPTS,
        tables.METRIC_SAMPLES,
        tables.LAKE_OBJECTS,
        *history.TABLES.values(),
    )
}


def _write(path: Path, table: str, rows) -> None:
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table].schema))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_data_folder(folder: Path, **rows_by_table) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns are null."""
    assert rows_by_table.keys() <= INPUT_TABLES.keys()
    for table in INPUT_TABLES:
        _write(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def land(folder: Path, table: str, rows) -> str:
    """Add one Parquet file to a landing directory."""
    folder.mkdir(parents=True, exist_ok=True)
    filename = f"{len(list(folder.iterdir())):04d}.parquet"
    # Write to a hidden file and rename it so a running stream never reads a partial file.
    _write(folder / f"_{filename}", table, rows)
    (folder / f"_{filename}").rename(folder / filename)
    return str(folder)


def corrupt_files(files) -> None:
    """Overwrite files with invalid content so that a job reading any of them fails."""
    files = list(files)
    assert files
    for path in files:
        path.write_text("made-up damage")


def drop_last_commit(folder):
    """Delete the latest checkpoint commit to simulate a crash between writing output and committing the batch."""
    commits_dir = Path(checkpoint_path(str(folder)), "commits")
    latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
    latest_commit.unlink()
    (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows, including duplicates."""
    return pq.read_table(INPUT_TABLES[table].path(data_dir)).to_pylist()


def read_distinct_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table's rows, deduplicated by its key columns."""
    key_columns = INPUT_TABLES[table].key
    return list(
        {
            tuple(row[name] for name in key_columns): row
            for row in read_stored_rows(data_dir, table)
        }.values()
    )
