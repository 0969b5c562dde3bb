"""Read WARC archives into DataFrames."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from ledgerloom.functions.columns import alias_columns
from ledgerloom.llm.tasks import BATCH_BYTES, Columns, map_batches
from ledgerloom.llm.warc.chain import (
    CorruptArchiveError,
    reachable_mask,
    find_record_spans,
)
from ledgerloom.llm.warc.records import (
    BLANK_LINE,
    detect_framing,
    payload_digest,
    read_header,
)
from ledgerloom.llm.warc.storage import ArchiveStore
from ledgerloom.llm.warc.write import PAGE_ID_FIELD
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.lineage import checkpoint

RANGE_BYTES = 32 * 1024 * 1024

_RECORD_SCHEMA = "path STRING, offset BIGINT, headers MAP<STRING, STRING>, payload BINARY, payload_digest STRING"


def read_records(
    spark: SparkSession,
    source: str,
    range_bytes: int = RANGE_BYTES,
    strict: bool = True,
) -> DataFrame:
    """Read all records from the `.warc` and `.warc.gz` files in `source`, a directory or glob pattern.

    Each row has the record's `path` and `offset`, its `headers` keyed by lowercase name, its `payload` without
    HTTP headers, and the `payload_digest` of the bytes read. Records nested in a payload are treated as payload.
    Empty files and directories produce no rows. A truncated or corrupt file fails the job with an error naming
    the file; if `strict` is false, the records preceding the corruption are returned.
    """
    store = ArchiveStore(spark, source)

    def read_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for path, entry, offsets, successors in map(dict.values, batch.to_pylist()):
            yield from _read_range(
                store, path, entry, np.array(offsets), np.array(successors)
            )

    return map_batches(
        find_record_spans(spark, store, range_bytes, strict), read_batch, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *content_cols: str) -> DataFrame:
    """Return one row per response or revisit, filling each revisit's `content_cols` from the response it refers to.

    The other columns are `page_id`, `url`, `record_type`, and `refers_to` (the response's page id). A revisit
    whose response is missing from `records` has null content. Pass only the content columns you need, because
    they are checkpointed before the join.
    """
    headers = col("headers")
    metadata_cols = alias_columns(
        page_id=headers[PAGE_ID_FIELD.lower()].try_cast("long"),
        url=headers["warc-target-uri"],
        record_type=headers["warc-type"],
        response=coalesce(headers["warc-refers-to"], headers["warc-record-id"]),
    )
    captures = checkpoint(records.select(*metadata_cols, *content_cols))
    responses = captures.filter("record_type = 'response'")
    originals = responses.select(
        "response", col("page_id").alias("refers_to"), *content_cols
    ).hint("merge")
    revisits = lookup_join(
        captures.filter("record_type = 'revisit'").drop(*content_cols),
        originals,
        ["response"],
        "left",
    )
    return responses.unionByName(revisits, allowMissingColumns=True).drop("response")


def _read_range(
    store: ArchiveStore,
    path: str,
    entry: int,
    offsets: np.ndarray,
    successors: np.ndarray,
) -> Iterator[Columns]:
    is_record = reachable_mask(offsets, successors, entry)
    unwrap = detect_framing(path).unwrap
    rows, buffered_bytes = [], 0
    with store.open(path, BATCH_BYTES) as stream:
        stream.seek(entry)
        for offset, successor in zip(
            offsets[is_record].tolist(), successors[is_record].tolist()
        ):
            if buffered_bytes >= BATCH_BYTES:
                yield _rows_to_columns(rows)
                rows, buffered_bytes = [], 0
            record = unwrap(stream.read(successor - offset))
            rows.append(_parse_record(record, path, offset))
            buffered_bytes += len(record)
    yield _rows_to_columns(rows)


def _parse_record(record: bytes, path: str, offset: int) -> dict[str, object]:
    stream = io.BytesIO(record)
    headers = read_header(stream)
    block = stream.read(int(headers["content-length"])) if headers else b""
    if not headers or stream.read() != BLANK_LINE:
        raise CorruptArchiveError(
            f"the gzip member at byte {offset} of {path} is not exactly one record"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    return {
        "path": path,
        "offset": offset,
        "headers": headers,
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }


def _rows_to_columns(rows: list[dict[str, object]]) -> Columns:
    return {name: [row[name] for row in rows] for name in rows[0]}
