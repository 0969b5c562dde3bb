"""Find record boundaries in archives that are read in independent byte ranges.

Within a single range, a record is indistinguishable from payload bytes that look like one, such as a nested
archive. Each range therefore reports every candidate record offset along with the offset of its successor. The
actual records are those on the chain that starts at byte 0. Pointer jumping follows that chain at two levels:
within a range, it maps each candidate to the offset where its chain exits the range, and across a file, it
follows those exit offsets, of which there is about one per range.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    ceil,
    coalesce,
    col,
    explode,
    get,
    lit,
    sequence,
)

from ledgerloom.functions.columns import alias_columns, coalesce_zero
from ledgerloom.llm.tasks import Columns, map_batches
from ledgerloom.llm.warc.records import detect_framing
from ledgerloom.llm.warc.storage import ArchiveStore
from ledgerloom.plans.lineage import checkpoint, checkpoint_with_metrics

# Read past the end of a range so that its last record is usually buffered too.
LOOKAHEAD_BYTES = 256 * 1024

_CANDIDATES_SCHEMA = "path STRING, file_bytes BIGINT, start BIGINT, offsets ARRAY<BIGINT>, successors ARRAY<BIGINT>, exits ARRAY<BIGINT>"


class CorruptArchiveError(ValueError):
    """Raised when the record chain does not reach the end of a file."""


def find_record_spans(
    spark: SparkSession, store: ArchiveStore, range_bytes: int, strict: bool
) -> DataFrame:
    """Return the `path`, candidates and first actual record offset (`entry`) of each range where a record starts.

    The result has as many partitions as there are ranges, because each row represents a large read.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(store.location)
    )
    files, metrics = checkpoint_with_metrics(
        listing.filter("length > 0").select("path", col("length").alias("file_bytes")),
        ranges=coalesce_zero(F.sum(ceil(col("file_bytes") / range_bytes))),
    )
    num_partitions = max(metrics["ranges"], 1)
    starts = sequence(lit(0), col("file_bytes") - 1, lit(range_bytes))
    ranges = files.withColumn("start", explode(starts)).repartition(num_partitions)

    def scan_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (
            _scan(store, **row, range_bytes=range_bytes) for row in batch.to_pylist()
        )

    # The size estimate comes from the file listing, so the candidates would look small enough to broadcast.
    candidates = checkpoint(map_batches(ranges, scan_batch, _CANDIDATES_SCHEMA)).hint(
        "merge"
    )
    entries = _entries(files, candidates, range_bytes, strict)
    spans = candidates.join(entries, ["path", "start"])
    return spans.select("path", "entry", "offsets", "successors").repartition(
        num_partitions
    )


def reachable_mask(
    offsets: np.ndarray, successors: np.ndarray, entry: int
) -> np.ndarray:
    """Return a mask of the ascending `offsets` reachable from `entry`. Each pass doubles the distance covered."""
    jump = _successor_indexes(offsets, successors)
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[jump[reachable]] = True
        jump = jump[jump]
    return reachable


def find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """For each of the ascending `offsets`, return the first successor on its chain that is not in `offsets`."""
    jump = _successor_indexes(offsets, successors)
    for _ in range(len(offsets).bit_length()):
        jump = jump[jump]
    return successors[jump]


def _successor_indexes(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Return each successor's index in `offsets`. The last node of a chain points to itself."""
    indexes = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    return np.where(offsets[indexes] == successors, indexes, np.arange(len(offsets)))


def _scan(
    store: ArchiveStore, path: str, file_bytes: int, start: int, range_bytes: int
) -> Columns:
    framing = detect_framing(path)
    links, find_record_end = {}, framing.scanner()
    with store.open(
        path, min(range_bytes + LOOKAHEAD_BYTES, file_bytes - start)
    ) as stream:
        stream.seek(start)
        content = stream.read(
            min(range_bytes + len(framing.magic) - 1, file_bytes - start)
        )
        for match in re.finditer(re.escape(framing.magic), content):
            offset = stream.seek(start + match.start())
            if (successor := find_record_end(stream, file_bytes)) is not None:
                links[offset] = successor
    offsets = np.array(list(links), np.int64)
    successors = np.array(list(links.values()), np.int64)
    candidates = {
        "offsets": [offsets],
        "successors": [successors],
        "exits": [find_chain_ends(offsets, successors)],
    }
    return {"path": [path], "file_bytes": [file_bytes], "start": [start], **candidates}


def _entries(
    files: DataFrame, candidates: DataFrame, range_bytes: int, strict: bool
) -> DataFrame:
    """Return the entry offset of each range visited by the record chain that starts at byte 0."""
    exits = candidates.select(
        "path", "file_bytes", explode(array_distinct("exits")).alias("entry")
    )
    entries = (
        files.withColumn("entry", lit(0))
        .unionByName(exits)
        .filter("entry < file_bytes")
        .distinct()
    )
    range_entries = entries.withColumn(
        "start", col("entry") - col("entry") % range_bytes
    )
    exit_offset = get(
        "exits", (array_position("offsets", col("entry")) - 1).cast("int")
    )
    edges = range_entries.join(candidates.drop("file_bytes"), ["path", "start"]).select(
        "path", "start", "entry", *alias_columns(exit=coalesce(exit_offset, lit(-1)))
    )

    def follow_chain(file_edges: pa.Table) -> pa.Table:
        ordered = file_edges.sort_by("entry")
        chain = ordered.filter(
            reachable_mask(ordered["entry"].to_numpy(), ordered["exit"].to_numpy(), 0)
        )
        (last_edge,) = chain.slice(len(chain) - 1).to_pylist()
        if last_edge["exit"] < 0 and strict:
            raise CorruptArchiveError(
                f"{last_edge['path']} has no whole record at byte {last_edge['entry']}"
            )
        return chain

    return (
        edges.groupBy("path")
        .applyInArrow(follow_chain, edges.schema)
        .filter("exit >= 0")
        .drop("exit")
    )
