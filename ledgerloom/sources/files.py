"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Hadoop capability reported by object stores where a file becomes visible atomically on close.
_ABORTABLE_STREAM_CAPABILITY = "fs.capability.outputstream.abortable"


@dataclass(frozen=True)
class TemporaryFolder:
    """A temporary directory created by this process. The library never deletes any other kind of path."""

    path: str
    remove: Callable[[], object]

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark's readers match only this exact path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _is_local(fs: JavaObject) -> bool:
    return fs.getUri().getScheme() == "file"


class FileSystemClient:
    """Hadoop FileSystem wrapper for listings, marker files and renames. It never reads or writes table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop FileSystem and Path objects for a path."""
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        # Hadoop stores a local file's checksum in a sidecar file, and the pair cannot be replaced atomically.
        return (fs.getRawFileSystem() if _is_local(fs) else fs), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        fs, hadoop_path = self._resolve(path)
        return fs.isFile(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as it appears in Spark's file listings."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def unmounted(self, path: str) -> str:
        """Return the fully qualified path, resolved through any mount table. The path may end in a glob."""
        fs, ancestor = self._resolve(self.qualified(path))
        suffix_parts = []
        while not fs.exists(ancestor):
            suffix_parts.insert(0, ancestor.getName())
            ancestor = ancestor.getParent()
        return "/".join(
            [fs.resolvePath(ancestor).toString().rstrip("/"), *suffix_parts]
        )

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, or an empty list if the directory is missing."""
        fs, hadoop_path = self._resolve(directory)
        entries = (
            fs.listStatus(hadoop_path, self._hadoop.GlobFilter(pattern))
            if fs.exists(hadoop_path)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    @contextmanager
    def opened(self, path: str) -> Iterator[JavaObject]:
        """Open a file as a Java input stream and close it on exit."""
        fs, hadoop_path = self._resolve(path)
        with closing(fs.open(hadoop_path)) as stream:
            yield stream

    def read_small(self, path: str) -> bytes | None:
        """Read a small file into memory, or return None if it is missing."""
        if not self.exists(path):
            return None
        with self.opened(path) as stream:
            return bytes(stream.readAllBytes())

    def write_small(self, path: str, content: bytes) -> None:
        """Write a small file atomically, so readers never see it partially written or missing."""
        fs, hadoop_path = self._resolve(path)
        directory, _, name = path.rpartition("/")
        atomic_on_close = fs.hasPathCapability(
            hadoop_path, _ABORTABLE_STREAM_CAPABILITY
        )
        write_path = (
            path if atomic_on_close else f"{directory}/_{name}.{uuid.uuid4().hex}"
        )
        self._write(write_path, content)
        if not atomic_on_close:
            self.put(write_path, path)

    def _write(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._resolve(path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(bytearray(content))

    def claim(self, path: str) -> bool:
        """Atomically create an empty file, or return False if it exists. Only one concurrent caller succeeds."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path.getParent())
        if _is_local(fs):
            # Hadoop's local create is not atomic: it checks for the file and then creates it.
            return fs.pathToFile(hadoop_path).createNewFile()
        try:
            fs.create(hadoop_path, False).close()
        except Py4JJavaError:
            if fs.exists(hadoop_path):
                return False
            raise
        return True

    def put(self, source_path: str, target_path: str) -> None:
        """Rename a fully written file to its final path, overwriting any existing file."""
        fs, source = self._resolve(source_path)
        destination = self._path(target_path)
        fs.mkdirs(destination.getParent())
        if not _is_local(fs) and fs.exists(destination):
            # Unlike POSIX file systems, HDFS and object stores need an explicit option to overwrite on rename.
            options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                fs.getUri(), self._settings
            )
            context.rename(source, destination, options)
        elif not fs.rename(source, destination):
            raise OSError(f"could not rename {source_path} to {target_path}")

    def move_folder(self, source_path: str, target_path: str) -> None:
        """Rename a directory. The target must not already exist."""
        fs, source = self._resolve(source_path)
        destination = self._path(target_path)
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"could not rename {source_path} to {target_path}")

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def temporary_folder(self, parent: str, prefix: str) -> TemporaryFolder:
        """Create a uniquely named temporary directory under `parent`."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        return TemporaryFolder(path, lambda: fs.delete(hadoop_path, True))
