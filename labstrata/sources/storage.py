"""List files, move them and write markers on any file system that Spark supports.

This module handles only paths and small metadata files, never table data.
"""

import json
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import Any, NamedTuple, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_REQUESTS = 16

# Matches the scheme and authority of a URI, or the empty string for a plain path.
_FILE_SYSTEM_PREFIX = re.compile(r"(?:[^:/]+:)?(?://[^/]*)?")


class FolderListing(NamedTuple):
    """The sorted names of a folder's files and subfolders."""

    files: list[str]
    folders: list[str]


class FileInfo(NamedTuple):
    """A file's qualified path, size in bytes and modification time in epoch milliseconds."""

    path: str
    length: int
    modified: int


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


def map_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `func` to each item in a thread pool to hide object store latency."""
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, items))


class Storage:
    """A wrapper around the session's Hadoop file systems, addressed by path or URI."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._new_array = spark.sparkContext._gateway.new_array
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._systems: dict[str, Any] = {}

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path(path)
        fs_prefix = _FILE_SYSTEM_PREFIX.match(path)[0]
        if fs_prefix not in self._systems:
            fs = hadoop_path.getFileSystem(self._settings)
            # Bypass the local checksum layer, which creates .crc files and rejects names with colons.
            is_local = fs.getUri().getScheme() == "file"
            self._systems[fs_prefix] = fs.getRawFileSystem() if is_local else fs
        return self._systems[fs_prefix], hadoop_path

    def _array(self, java_class: Any, values: Sequence[Any]) -> Any:
        array = self._new_array(java_class, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, as Spark's file sources report it."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def make_folder(self, path: str) -> None:
        """Create the folder and its parents if they don't exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def listing(self, folder: str) -> FolderListing:
        """List the folder's direct children. The listing is empty if the folder doesn't exist."""
        fs, hadoop_path = self._resolve(folder)
        files, folders = [], []
        if fs.exists(hadoop_path):
            for status in fs.listStatus(hadoop_path):
                (folders if status.isDirectory() else files).append(
                    status.getPath().getName()
                )
        return FolderListing(sorted(files), sorted(folders))

    def data_files(self, folder: str) -> list[str]:
        """Recursively list the files that Spark would read, as paths relative to the folder."""
        paths, prefixes = [], [""]
        while prefixes:
            listings = map_concurrently(
                lambda prefix: self.listing(f"{folder}/{prefix}"), prefixes
            )
            prefix_listings = zip(prefixes, listings)
            prefixes = []
            for prefix, (files, folders) in prefix_listings:
                paths += [prefix + name for name in files if not is_hidden(name)]
                prefixes += [
                    f"{prefix}{name}/" for name in folders if not is_hidden(name)
                ]
        return paths

    def matching_files(self, pattern: str) -> list[FileInfo]:
        """List non-hidden files, including empty ones, that match a glob or are directly in a matching folder."""
        fs, hadoop_path = self._resolve(pattern)
        if not (matches := fs.globStatus(hadoop_path)):
            raise FileNotFoundError(f"Nothing matches {pattern}")
        statuses = (
            status for match in matches for status in fs.listStatus(match.getPath())
        )
        return [
            FileInfo(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
            if status.isFile() and not is_hidden(status.getPath().getName())
        ]

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Recursively collect file sizes in bytes, keyed by relative path. Only checksum files are excluded."""
        fs, hadoop_path = self._resolve(folder)
        sizes = {}
        for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
            name = status.getPath().getName()
            if status.isDirectory():
                sizes |= {
                    f"{name}/{file}": size
                    for file, size in self.file_sizes(f"{folder}/{name}").items()
                }
            elif not (name.startswith(".") and name.endswith(".crc")):
                sizes[name] = status.getLen()
        return sizes

    def replace(self, source: str, target: str) -> None:
        """Atomically replace the target file with the source file.

        On a local disk, Hadoop keeps a checksum file next to each file it writes. The target's checksum is
        truncated first, so an interruption never leaves a file with a mismatched checksum.
        """
        target_crc, source_crc = (
            "{}/.{}.crc".format(*posixpath.split(path)) for path in (target, source)
        )
        if self.exists(target_crc):
            self.touch(target_crc)
        self.move(source, target)
        if self.exists(source_crc):
            self.move(source_crc, target_crc)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parents and overwriting any existing target file."""
        fs, source_path = self._resolve(source)
        target_path = self._path(target)
        fs.mkdirs(target_path.getParent())
        with suppress(Py4JJavaError):
            if fs.rename(source_path, target_path):
                return
        # Most file systems need an explicit overwrite option. Any other failure is raised by this retry.
        hadoop = self._jvm.org.apache.hadoop.fs
        overwrite = self._array(
            hadoop.Options.Rename, [hadoop.Options.Rename.OVERWRITE]
        )
        try:
            hadoop.FileContext.getFileContext(fs.getUri(), self._settings).rename(
                source_path, target_path, overwrite
            )
        except Py4JJavaError as error:
            raise OSError(f"Could not move {source} to {target}") from error

    def can_concatenate(self, path: str) -> bool:
        """Return whether the path's file system supports native concatenation, as HDFS does."""
        fs, hadoop_path = self._resolve(path)
        return fs.hasPathCapability(hadoop_path, "fs.capability.paths.concat")

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Concatenate files from the same folder, in order, into the target."""
        merged_path = parts[0]
        if len(parts) > 1:
            merged_path += ".joined"
            self.touch(merged_path)
            fs, hadoop_path = self._resolve(merged_path)
            fs.concat(
                hadoop_path,
                self._array(self._path, [self._path(part) for part in parts]),
            )
        self.move(merged_path, target)

    @contextmanager
    def open_lines(self, path: str) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file and yield a lazy iterator over its lines."""
        fs, hadoop_path = self._resolve(path)
        java_io = self._jvm.java.io
        reader = java_io.BufferedReader(
            java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
        )
        try:
            yield iter(reader.readLine, None)
        finally:
            reader.close()

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        fs, hadoop_path = self._resolve(path)
        fs.create(hadoop_path, True).close()

    def write_note(self, path: str, content: Any) -> None:
        """Write a small JSON document atomically, so readers never see a partial write."""
        folder, name = posixpath.split(path)
        temp_path = f"{folder}/.{name}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def read_note(self, path: str) -> Any:
        """Read the JSON document at the path, or return None if it doesn't exist."""
        if not self.exists(path):
            return None
        with self.open_lines(path) as lines:
            return json.loads("".join(lines))

    def make_temporary_folder(self, path: str) -> None:
        """Create a new folder that is deleted when the application exits."""
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a folder immediately, but only if this application created it with `make_temporary_folder`."""
        hadoop_path = self._path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        if fs.cancelDeleteOnExit(hadoop_path):
            fs.delete(hadoop_path, True)
