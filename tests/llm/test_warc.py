"""Tests for writing WARC archives and reading their records from byte-range splits."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re

import numpy as np
import pytest

from ledgerloom.llm import queries
from ledgerloom.llm.warc.chain import find_chain_ends, reachable_mask
from ledgerloom.llm.warc.read import read_records, resolve_revisits
from ledgerloom.llm.warc.records import GZIP, PLAIN
from ledgerloom.llm.warc.storage import ArchiveStore
from ledgerloom.llm.warc.write import write_archives
from tests.llm.support import with_conflicting_columns, random_text, stored, table
from tests.support.settings import settings


def make_pages_df(spark, rows):
    return table(spark, "page_id BIGINT, url STRING, html STRING", rows)


def resource(block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def uncompressed_member(block):
    return gzip.compress(resource(block), compresslevel=0)


def test_pointer_jumping_keeps_only_offsets_reachable_from_entry():
    offsets = np.arange(1000)
    successors = offsets + np.where(offsets % 3 == 1, 2, 3)

    assert offsets[reachable_mask(offsets, successors, 0)].tolist() == list(
        range(0, 1000, 3)
    )
    assert find_chain_ends(offsets, successors)[:3].tolist() == [1002, 1002, 1001]


def test_archived_pages_returns_every_page(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode() for page in stored(sample_dir, "pages")
    }

    assert sorted(queries.archived_pages(spark, sample_dir).collect()) == [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in sorted(payloads.items())
    ]


@pytest.mark.parametrize("framing", [PLAIN, GZIP], ids=["plain", "gzip"])
def test_edge_case_pages_round_trip(spark, large_cluster, tmp_path, framing):
    long_html = "é " + random_text(1, 30_000)
    nested_record = resource(b"inner").decode()
    output_dir = str(tmp_path / "new archives")
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a/\r\nX: é", long_html),
        *[(4, "http://b/", long_html)] * 2,
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(
            spark, [*rows, (-5, "http://c/", nested_record), (None, "http://d/", "x")]
        ),
        "payload",
    )

    assert write_archives(pages_df, output_dir, framing=framing) == 5

    records_df = resolve_revisits(
        read_records(spark, output_dir, range_bytes=50_000), "payload"
    )
    assert sorted(records_df.collect()) == [
        (-5, "http://c/", "response", nested_record.encode(), None),
        (1, "about:blank", "revisit", b"", 2),
        (2, "about:blank", "response", b"", None),
        (3, "http://a/%0D%0AX:%20é", "revisit", long_html.encode(), 4),
        (4, "http://b/", "response", long_html.encode(), None),
    ]
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir)


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages_df = make_pages_df(
        spark,
        [
            (page_id, "http://a/", html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc", "abc"])
        ],
    )

    write_archives(pages_df, str(tmp_path), revisit_from_bytes=3)

    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 2)
    assert content.count(b"\r\n\r\nabc\r\n\r\n") == 1


@pytest.mark.parametrize(
    ("name", "record"), [("a.warc", resource), ("a.warc.gz", uncompressed_member)]
)
def test_embedded_records_are_ignored_regardless_of_split_boundaries(
    spark, tmp_path, name, record
):
    # The first embedded record ends at the same offset as its enclosing record, so their chains merge.
    blocks = [resource(b"joins")[:-4], record(b"a") + record(record(b"b")) * 3, b""]
    blocks += [b"WARC/1.0\r\n\x1f\x8b\x08" * 9, b"z"]
    (tmp_path / name).write_bytes(b"".join(map(record, blocks)))
    (tmp_path / f"empty-{name}").touch()

    for range_bytes in (len(record(blocks[0])) + 1, 10_000):
        rows = (
            read_records(spark, str(tmp_path), range_bytes)
            .select("offset", "payload")
            .collect()
        )
        assert [payload for _, payload in sorted(rows)] == blocks


class CountingStream(io.BytesIO):
    lines_read = 0

    def readline(self):
        self.lines_read += 1
        return super().readline()


def scan_record_ends(stream, get_scanner):
    content = stream.getvalue()
    start_offsets = map(
        stream.seek, (match.start() for match in re.finditer(PLAIN.magic, content))
    )
    return [get_scanner()(stream, len(content)) for _ in start_offsets]


def test_header_like_payload_lines_are_parsed_once():
    stream = CountingStream(resource(b"a:WARC/1.0\r\n" * 4000))
    scanner = PLAIN.scanner()

    assert (
        scan_record_ends(stream, lambda: scanner)
        == [len(stream.getvalue())] + [None] * 4000
    )
    assert stream.lines_read < 4010


def test_reused_scanner_finds_same_candidates_as_fresh_scanners():
    rng = random.Random(1)
    lines = [
        b"a:WARC/1.0",
        b" WARC/1.1",
        b"WARC/1.0",
        b"Content-Length: 0",
        b"content-length:2",
        b" ",
        b"",
        b"",
        b"",
    ]
    stream = io.BytesIO(b"\r\n".join(rng.choices(lines, k=20_000)))
    scanner = PLAIN.scanner()

    end_offsets = scan_record_ends(stream, lambda: scanner)

    assert any(end_offsets) and end_offsets == scan_record_ends(stream, PLAIN.scanner)


def test_archives_round_trip_on_viewfs_mount(spark, tmp_path):
    with settings(spark, {"fs.viewfs.mounttable.crawl.link./data": tmp_path.as_uri()}):
        write_archives(
            make_pages_df(spark, [(1, "http://a/", "one")]), "viewfs://crawl/data/new"
        )

        assert [
            row.payload
            for row in read_records(spark, "viewfs://crawl/data/n*").collect()
        ] == [b"one"]
        with pytest.raises(ValueError, match="archives must lie on"):
            read_records(spark, "viewfs://crawl/")


def test_session_s3_config_propagates_to_tasks(spark, tmp_path):
    # Dummy settings; no connection is made to the endpoint.
    s3_conf = {
        "endpoint": "http://store.invalid",
        "endpoint.region": "nowhere-1",
        "access.key": "a",
        "secret.key": "b",
    }
    with settings(spark, {f"fs.s3a.{name}": value for name, value in s3_conf.items()}):
        filesystem, path = ArchiveStore(spark, str(tmp_path))._resolve(
            "s3a://bucket/a b.warc"
        )

    assert (filesystem.type_name, filesystem.region, path) == (
        "s3",
        "nowhere-1",
        "bucket/a b.warc",
    )


def test_corrupt_record_raises_if_strict_else_skips_rest_of_file(spark, tmp_path):
    # Simulate corruption with one truncated archive and one file that is not a valid archive.
    (tmp_path / "cut.warc").write_bytes(
        resource(b"whole") + resource(resource(b"inner") + b"lost")[:-6]
    )
    (tmp_path / "other.warc").write_bytes(b"junk" + resource(b"stray"))

    assert [
        row.payload
        for row in read_records(spark, str(tmp_path), 100, strict=False).collect()
    ] == [b"whole"]
    with pytest.raises(
        Exception,
        match=f"cut.warc has no whole record at byte {len(resource(b'whole'))}",
    ):
        read_records(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)) == 0
    assert resolve_revisits(read_records(spark, str(tmp_path))).isEmpty()
