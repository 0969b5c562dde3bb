"""Write pages to WARC archives with payload deduplication."""

from __future__ import annotations

import itertools
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, octet_length, sha2, unhex

from ledgerloom.functions.columns import alias_columns, or_empty_text, coalesce_zero
from ledgerloom.llm.tables import deduplicate_by_id
from ledgerloom.llm.tasks import split_batch_by_bytes, prepare_executors
from ledgerloom.llm.warc.records import GZIP, Framing, build_record, payload_digest
from ledgerloom.llm.warc.storage import ArchiveStore
from ledgerloom.operators.joins import lookup_join
from ledgerloom.plans.broadcast import measure
from ledgerloom.sources.files import FileSystemClient

PAGE_ID_FIELD = "Page-ID"
PLACEHOLDER_URL = "about:blank"

_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The standard WARC profile for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]+")


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    revisit_from_bytes: int = 0,
    framing: Framing = GZIP,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new directory and return the record count.

    Among pages with identical payloads of at least `revisit_from_bytes`, the one with the largest id becomes the
    response and the rest become revisits. Null html becomes an empty payload and a null url becomes
    `PLACEHOLDER_URL`. Spaces and control characters in URLs are percent-encoded. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the maximum by html and url. Other columns are ignored.

    Each partition is written to one file, which a retried task overwrites in full. `_SUCCESS` is written last.
    """
    spark = pages.sparkSession
    fs_client = FileSystemClient(spark)
    store = ArchiveStore(spark, output_dir)
    if fs_client.names(output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    fs_client.make_folder(output_dir)
    prepare_executors(spark)
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    writer = _ArchiveWriter(store, framing, warc_date, uuid.uuid4())

    payload = or_empty_text("html").cast("binary").alias("payload")
    payloads = deduplicate_by_id(
        pages.select("page_id", "url", payload), "page_id", ["payload", "url"]
    )
    joined = lookup_join(
        payloads,
        measure(_find_revisits(payloads, revisit_from_bytes)),
        ["page_id"],
        "left",
    )
    record_count = (
        joined.mapInArrow(writer.write_partition, "records BIGINT")
        .agg(coalesce_zero(F.sum("records")))
        .first()[0]
    )
    fs_client.write_small(f"{output_dir}/_SUCCESS", b"")
    return record_count


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages that duplicate another page's payload. Compares by SHA-256 because SHA-1 has known collisions."""
    eligible = payloads.filter(octet_length("payload") >= min_bytes)
    digests = eligible.select(
        "page_id", "url", unhex(sha2("payload", 256)).alias("digest")
    )
    responses = digests.groupBy("digest").agg(
        *alias_columns(
            response_id=F.max("page_id"),
            response_url=max_by("url", "page_id"),
            pages=count("*"),
        )
    )
    matched = lookup_join(
        digests.drop("url"), responses.filter("pages > 1"), ["digest"]
    )
    return matched.filter("page_id != response_id").select(
        "page_id", "response_id", "response_url"
    )


@dataclass(frozen=True)
class _ArchiveWriter:
    store: ArchiveStore
    framing: Framing
    date: str
    namespace: uuid.UUID

    def write_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in split_batch_by_bytes(batch, "payload")
        )
        if (first := next(chunks, None)) is None:
            return
        record_count = 0
        with self.store.create(
            f"part-{TaskContext.get().partitionId():05d}{self.framing.suffix}"
        ) as archive:
            for chunk in itertools.chain([first], chunks):
                archive.write(
                    b"".join(
                        self.framing.wrap(self._record(**page))
                        for page in chunk.to_pylist()
                    )
                )
                record_count += len(chunk)
        yield pa.record_batch({"records": [record_count]})

    def _record(
        self,
        page_id: int,
        url: str | None,
        payload: bytes,
        response_id: int | None,
        response_url: str | None,
    ) -> bytes:
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(page_id),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_target_uri(url),
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
            PAGE_ID_FIELD: page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        if response_id is None:
            return build_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": self._record_id(response_id),
            "WARC-Refers-To-Target-URI": _encode_target_uri(response_url),
            "WARC-Refers-To-Date": self.date,
        }
        return build_record(
            fields | revisit_fields, _HTTP_HEADER_TEMPLATE % len(payload)
        )

    def _record_id(self, page_id: int) -> str:
        return f"<{uuid.uuid5(self.namespace, str(page_id)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    return _UNSAFE_HEADER_CHARS.sub(
        lambda match: quote(match[0]), url or PLACEHOLDER_URL
    )
