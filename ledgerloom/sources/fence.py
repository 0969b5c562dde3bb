"""Epoch-based writer fencing: exclusive write access to a folder, which a newer writer can take over at any time.

Each writer claims the next *epoch* by exclusively creating its marker file. It stages all output in that epoch's
staging folder, checks that no later epoch exists, and only then commits by renaming. A new writer claims its epoch
and then moves the staging folders of earlier epochs away. If an old writer stalls between its check and its rename,
for however long, the rename fails because the source is gone. No clock or lock service is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from ledgerloom.sources.files import FileSystemClient, TemporaryFolder


class WriterFencedError(Exception):
    """Raised when a newer writer has taken over and this one must stop."""


class FencedFileSystem(FileSystemClient):
    """A file system client that fences all earlier writers of `folder` and fails once a newer writer starts.

    This relies on atomic renames and exclusive file creation, as on POSIX file systems and HDFS. On an object store
    without these guarantees, a fenced writer is still rejected from its next operation onward.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self._folder = folder
        self._writers = f"{folder}/_writers"
        self.epoch = (
            max(map(int, self.names(f"{self._writers}/drafts", "[0-9]*")), default=0)
            + 1
        )
        while not self.claim(self._epoch_file(self.epoch)):
            self.epoch += 1
        self._drafts = f"{self._writers}/drafts/{self.epoch}"
        self.make_folder(self._drafts)
        for epoch_name in self.names(f"{self._writers}/drafts", "[0-9]*"):
            if int(epoch_name) < self.epoch:
                self._end(epoch_name)

    def check(self) -> None:
        """Raise `WriterFencedError` if a newer writer has started."""
        if self.exists(self._epoch_file(self.epoch + 1)):
            raise WriterFencedError(
                f"writer {self.epoch} of {self._folder} has been replaced"
            )

    def temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Return a temporary folder inside this epoch's staging folder. `parent` is ignored."""
        self.check()
        return super().temporary_folder(self._drafts, prefix)

    def write_small(self, path: str, content: bytes) -> None:
        """Stage a small file and rename it to `path`. Fails if this writer has been fenced."""
        staging_path = f"{self._drafts}/{uuid.uuid4().hex}"
        self._write(staging_path, content)
        self.put(staging_path, path)

    def put(self, source: str, target: str) -> None:
        """Rename a file. Fails if this writer has been fenced."""
        with self._while_current():
            super().put(source, target)

    def move_folder(self, folder: str, target: str) -> None:
        """Rename a folder. Fails if this writer has been fenced."""
        with self._while_current():
            super().move_folder(folder, target)

    def _end(self, epoch: str) -> None:
        staging_dir = f"{self._writers}/drafts/{epoch}"
        try:
            self.move_folder(
                staging_dir, f"{self._writers}/ended/{epoch}-{uuid.uuid4().hex}"
            )
        except (OSError, Py4JJavaError):
            # A writer that started just before this one may already have moved the folder.
            if self.exists(staging_dir):
                raise

    @contextmanager
    def _while_current(self) -> Iterator[None]:
        self.check()
        try:
            yield
        except (OSError, Py4JJavaError):
            self.check()
            raise

    def _epoch_file(self, epoch: int) -> str:
        return f"{self._writers}/epochs/{epoch}"
