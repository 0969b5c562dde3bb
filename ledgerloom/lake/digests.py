"""Content digests for lake tables, independent of row order, file layout and file format.

A row's fingerprint is the SHA-256 of all its columns. A range's digest hashes the count and sum of its
fingerprints, so duplicate rows affect the result. A table's digest is derived from its range digests in the
same way. Digests detect accidental corruption; they do not protect against rows crafted to match a sum.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    conv,
    count,
    sha2,
    struct,
    substring,
    to_json,
)

from ledgerloom.functions.columns import alias_columns
from ledgerloom.lake.ranges import RANGE_COLUMNS
from ledgerloom.lake.store import Lake
from ledgerloom.lake.summaries import RangeSummary

# Digest of an empty set of rows.
EMPTY_DIGEST = hashlib.sha256(b"0").hexdigest()

# Fingerprints are summed in chunks of this many hex digits, which keeps the sums exact for 10^18 rows.
_HEX_DIGITS_PER_CHUNK = 16


class TableDigests(NamedTuple):
    """A table-level digest (`table`), and the `row_count` and `digest` of each range (`ranges`)."""

    table: str
    ranges: DataFrame


def fingerprint(rows: DataFrame) -> Column:
    """Return the hex-encoded SHA-256 of a lake row, excluding its range columns."""
    return sha2(
        to_json(struct(*(name for name in rows.columns if name not in RANGE_COLUMNS))),
        256,
    )


def digests(lake: Lake, table: str, *, reread: bool = False) -> TableDigests:
    """Refresh and return a table's stored digests. Set `reread` to also detect files corrupted in place."""
    range_digests = _DIGEST_SUMMARY.renewed(lake, table, reread=reread).fillna(
        {"row_count": 0, "digest": EMPTY_DIGEST}
    )
    range_fingerprints = range_digests.select(
        sha2(concat_ws("-", *RANGE_COLUMNS, "digest"), 256).alias("fingerprint")
    )
    (table_digest,) = range_fingerprints.agg(_aggregate_digest()).first()
    path = f"{_DIGEST_SUMMARY.folder(lake, table)}/_table.sha256"
    if lake.storage.read_small(path) != table_digest.encode():
        lake.storage.write_small(path, table_digest.encode())
    return TableDigests(table_digest, range_digests)


def _aggregate_digest() -> Column:
    chunks = (
        conv(substring("fingerprint", offset + 1, _HEX_DIGITS_PER_CHUNK), 16, 10)
        for offset in range(0, 64, _HEX_DIGITS_PER_CHUNK)
    )
    return sha2(
        concat_ws(
            "-", count("*"), *(F.sum(chunk.cast("decimal(38,0)")) for chunk in chunks)
        ),
        256,
    )


def _compute_range_digests(rows: DataFrame) -> DataFrame:
    by_range = rows.select(
        *RANGE_COLUMNS, fingerprint(rows).alias("fingerprint")
    ).groupBy(*RANGE_COLUMNS)
    return by_range.agg(
        *alias_columns(row_count=count("*"), digest=_aggregate_digest())
    )


_DIGEST_SUMMARY = RangeSummary(
    "digests", "row_count BIGINT, digest STRING", _compute_range_digests
)
