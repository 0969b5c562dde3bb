"""Archive file access for Python tasks.

Spark has no byte-range reader or raw file writer, so tasks open archives through Arrow. Arrow has no access to
the Spark session configuration, so mounts are resolved up front, the session's S3 settings are forwarded, and
file systems that Arrow does not support are rejected before any task starts.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from ledgerloom.sources.files import FileSystemClient

# Supported Hadoop URI schemes, mapped to their Arrow equivalents.
_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfss": "abfss",
}
# Hadoop `fs.s3a.` settings, mapped to the equivalent Arrow options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}
_WRITE_BUFFER_BYTES = 1024 * 1024


class ArchiveStore:
    """File access for a directory or glob pattern. `location` is the resolved path that Spark lists and tasks open."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.location = FileSystemClient(spark).unmounted(path)
        if self.location.partition(":")[0] not in _SCHEMES:
            raise ValueError(
                f"archives must lie on one of {', '.join(_SCHEMES)}, unlike {self.location}"
            )
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        s3_options = {
            option: hadoop_conf.get(f"fs.s3a.{name}")
            for name, option in _S3_OPTIONS.items()
        }
        self._s3_options = {
            option: value for option, value in s3_options.items() if value
        }

    def open(self, path: str, buffer_bytes: int) -> io.BufferedReader:
        """Open a file for random-access reads, fetching `buffer_bytes` from storage at a time."""
        filesystem, fs_path = self._resolve(path)
        return io.BufferedReader(
            filesystem.open_input_file(fs_path),
            max(buffer_bytes, io.DEFAULT_BUFFER_SIZE),
        )

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file and rename it on success, so a failed task leaves no partial output visible."""
        filesystem, directory = self._resolve(self.location)
        temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            yield stream
        filesystem.move(temp_path, f"{directory}/{name}")

    def _resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
        scheme, _, rest = path.partition(":")
        if _SCHEMES[scheme] == "s3" and self._s3_options:
            return fs.S3FileSystem(**self._s3_options), rest.lstrip("/")
        authority_and_path = rest if rest.startswith("//") else f"//{rest}"
        return fs.FileSystem.from_uri(
            f"{_SCHEMES[scheme]}:{quote(authority_and_path, safe='/:@')}"
        )
