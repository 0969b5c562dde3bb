"""Serialize and parse WARC records, either uncompressed or as one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD_PATTERN = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_CONTINUATION_PREFIXES = (b" ", b"\t")
_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_BYTES = 4096


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload, base32-encoded by WARC convention."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting header fields whose value is None."""
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"%b%bContent-Length: %d%b%b%b" % (
        _VERSIONS[-1],
        header.encode(),
        len(block),
        BLANK_LINE,
        block,
        BLANK_LINE,
    )


def read_header(stream: BinaryIO) -> dict[str, str] | None:
    """Read header fields by lowercase name, stopping at the content block. Return None if no record starts here."""
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    return _read_fields(stream)[0]


def _read_fields(stream: BinaryIO) -> tuple[dict[str, str] | None, int]:
    """Return the fields up to the blank line and the Content-Length line's end offset, or (None, 0) if invalid."""
    values: dict[bytes, list[bytes]] = {}
    name, length_end = None, 0
    while (line := stream.readline()) != b"\r\n":
        if match := _FIELD_PATTERN.fullmatch(line):
            name = match[1].lower()
            values[name] = [match[2].strip()]
            length_end = stream.tell() if name == b"content-length" else length_end
        elif name and line.startswith(_CONTINUATION_PREFIXES):
            values[name].append(line.strip())
        else:
            return None, 0
    fields = {
        name.decode(): b" ".join(lines).decode(errors="replace")
        for name, lines in values.items()
    }
    return (
        (fields, length_end)
        if _LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
        else (None, 0)
    )


class _PlainRecordScanner:
    """Find the end offsets of candidate records in one uncompressed file, visited in ascending offset order.

    A version string can also appear at the end of a header line. The candidate header starting there shares the
    remaining lines, so they are parsed only once, no matter how many such candidates a payload contains.
    """

    def __init__(self) -> None:
        self._parsed_to = self._length_end = 0
        self._record_end: int | None = None

    def __call__(self, stream: BinaryIO, file_bytes: int) -> int | None:
        fields_start = stream.tell() + len(_VERSIONS[0])
        if (
            stream.read(len(_VERSIONS[0])) not in _VERSIONS
            or stream.read(1) in _CONTINUATION_PREFIXES
        ):
            return None
        if fields_start >= self._parsed_to:
            stream.seek(fields_start)
            fields, self._length_end = _read_fields(stream)
            self._parsed_to, self._record_end = stream.tell(), None
            if (
                fields
                and (block_end := self._parsed_to + int(fields["content-length"]))
                <= file_bytes
            ):
                stream.seek(block_end)
                self._record_end = (
                    stream.tell()
                    if stream.read(len(BLANK_LINE)) == BLANK_LINE
                    else None
                )
        return self._record_end if fields_start < self._length_end else None


def _find_gzip_member_end(stream: BinaryIO, _file_bytes: int) -> int | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        if not (compressed := stream.read(_INFLATE_CHUNK_BYTES)):
            return None
        try:
            prefix += decompressor.decompress(compressed)[
                : len(_VERSIONS[0]) - len(prefix)
            ]
        except zlib.error:
            return None
    return (
        stream.tell() - len(decompressor.unused_data) if prefix in _VERSIONS else None
    )


def _deflate(record: bytes) -> bytes:
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, zlib.DEFLATED, _GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _inflate(member: bytes) -> bytes:
    return zlib.decompress(member, _GZIP_WBITS)


class Framing(NamedTuple):
    """How records are delimited and encoded in a file.

    `scanner()` returns a function that takes a stream and its length and finds the current candidate's end offset.
    """

    suffix: str
    magic: bytes
    scanner: Callable[[], Callable[[BinaryIO, int], int | None]]
    wrap: Callable[[bytes], bytes]
    unwrap: Callable[[bytes], bytes]


PLAIN = Framing(".warc", b"WARC/1.", _PlainRecordScanner, bytes, bytes)
GZIP = Framing(
    ".warc.gz", b"\x1f\x8b\x08", lambda: _find_gzip_member_end, _deflate, _inflate
)


def detect_framing(path: str) -> Framing:
    """Infer the framing from the file extension."""
    return GZIP if path.endswith(".gz") else PLAIN
