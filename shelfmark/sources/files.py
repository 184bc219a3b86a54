"""Listing, moving and small metadata file I/O on any Hadoop-compatible file system."""

import posixpath
import re
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 8


class StoredFile(NamedTuple):
    path: str
    size: int


class Listing(NamedTuple):
    folders: list[str]
    files: list[StoredFile]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def name_of(path: str) -> str:
    return posixpath.basename(path.rstrip("/"))


class FileSystemClient:
    """Client for the session's Hadoop file systems. Handles metadata only, never table rows."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and host, for use on any cluster node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted non-hidden files and directories matching a path or glob."""
        fs, hadoop_path = self._locate(pattern)
        paths = (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )
        return sorted(path for path in paths if is_visible(path))

    def listing(self, directory: str, hidden: bool = False) -> Listing:
        """List subdirectories and files, each sorted by name; empty if the directory is missing.

        Hidden entries, which Spark's readers skip, are included only if `hidden` is true.
        """
        fs, hadoop_path = self._locate(directory)
        subdirs, files = [], []
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            path = status.getPath().toString()
            if not (hidden or is_visible(path)):
                continue
            if status.isDirectory():
                subdirs.append(path)
            else:
                files.append(StoredFile(path, status.getLen()))
        return Listing(sorted(subdirs), sorted(files))

    def listings(
        self, directories: Iterable[str], hidden: bool = False
    ) -> list[Listing]:
        """List directories concurrently, since remote storage has high latency."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            return list(pool.map(partial(self.listing, hidden=hidden), directories))

    def files_in(self, pattern: str) -> list[StoredFile]:
        """Return non-hidden files matching a path or glob, or directly in a matching directory."""
        files = []
        for path in self.matches(pattern):
            files += self.listing(path).files
        return files

    def subfolder_names(self, directory: str) -> set[str]:
        return {name_of(path) for path in self.listing(directory).folders}

    def size(self, path: str) -> int:
        """Return the total size in bytes of a file or directory tree, or 0 if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def require_vacant(self, directory: str) -> None:
        if any(self.listing(directory)):
            raise FileExistsError(f"{directory} already holds data")

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)

    def move(self, source: str, target: str) -> None:
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if fs.exists(hadoop_path) or not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"Cannot move {source} to {target}")

    def move_all(self, targets_by_source: Mapping[str, str]) -> None:
        """Move each source to its target concurrently."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            list(pool.map(self.move, targets_by_source, targets_by_source.values()))

    def set_aside(self, path: str) -> None:
        """Move a path, if it exists, to a sibling `_replaced` directory that readers ignore."""
        if self.exists(path):
            parent = posixpath.dirname(self.qualified(path))
            self.move(path, f"{parent}/_replaced/{uuid4().hex}/{name_of(path)}")

    def swap_in(self, targets_by_source: Mapping[str, str]) -> None:
        """Move each target to `_replaced`, then immediately replace it with its source, if any."""

        def swap(source: str, target: str) -> None:
            self.set_aside(target)
            if self.exists(source):
                self.move(source, target)

        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            list(pool.map(swap, targets_by_source, targets_by_source.values()))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def tails(self, files: Iterable[StoredFile], num_bytes: int) -> list[bytes]:
        """Read the last `num_bytes` bytes of each file concurrently."""

        def read_tail(file: StoredFile) -> bytes:
            fs, hadoop_path = self._locate(file.path)
            with closing(fs.open(hadoop_path)) as stream:
                stream.seek(max(file.size - num_bytes, 0))
                return bytes(stream.readNBytes(num_bytes))

        with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
            return list(pool.map(read_tail, files))

    def write_text(self, path: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{posixpath.dirname(path) or '.'}/_draft-{uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        if is_instance_of(self._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            # Skip the local checksum file, which would make reads fail after a manual edit.
            fs = fs.getRawFileSystem()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def fresh_folder(self, parent: str, prefix: str) -> "FreshFolder":
        return FreshFolder(self, parent, prefix)


class FreshFolder:
    """A uniquely named directory owned by this run. The library never deletes any other path."""

    def __init__(self, files: FileSystemClient, parent: str, prefix: str):
        self._files = files
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"

    def discard(self) -> None:
        fs, hadoop_path = self._files._locate(self.path)
        fs.delete(hadoop_path, True)


def is_visible(path: str) -> bool:
    return not name_of(path).startswith(("_", "."))
