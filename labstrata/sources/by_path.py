"""Direct file I/O inside tasks, for operations that Spark's readers and writers don't support.

Spark cannot seek in a file or write at an offset, and it skips some file names and byte-order marks.
Files are opened through Arrow here, so they may be on a shared mount, HDFS, S3, GCS or Azure.
"""

import codecs
import io
import os
import posixpath
import re
import shutil
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs

BATCH_BYTES = 1 << 20

LINE_SCHEMA = pa.schema(
    {"path": pa.string(), "start": pa.int64(), "place": pa.int64(), "line": pa.binary()}
)

# Matches a qualified Hadoop path: scheme, optional host and unescaped path.
_QUALIFIED_PATH_PATTERN = re.compile(r"([a-z0-9]+):(?://([^/]*))?(/.*)", re.DOTALL)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class StorageError(RuntimeError):
    """A storage read failed. Not an OSError, so parsers don't mistake it for corrupt content."""


class _StoredFile(io.BufferedReader):
    def read(self, size: int | None = -1) -> bytes:
        try:
            return super().read(size)
        except OSError as error:
            raise StorageError(error) from error


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow filesystem and the path within it."""
    scheme, host, file_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups()
    filesystem, root = fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    )
    return filesystem, root.rstrip("/") + file_path


def open_file(path: str) -> io.BufferedReader:
    """Open a file for random-access reads."""
    filesystem, file_path = resolve_filesystem(path)
    return _StoredFile(filesystem.open_input_file(file_path), BATCH_BYTES)


def read_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read each `path` into LINE_SCHEMA rows, one per line, without the trailing line feed."""
    for (path,) in _rows(batches):
        with open_file(path) as file:
            line_index = 0
            while lines := [
                line.removesuffix(b"\n") for line in file.readlines(BATCH_BYTES)
            ]:
                count = len(lines)
                yield pa.record_batch(
                    [
                        [path] * count,
                        [0] * count,
                        range(line_index, line_index + count),
                        lines,
                    ],
                    LINE_SCHEMA,
                )
                line_index += count


def find_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the `path` and `mark` of each file that starts with a UTF-8 byte-order mark (BOM)."""
    for (path,) in _rows(batches):
        filesystem, file_path = resolve_filesystem(path)
        with filesystem.open_input_file(file_path) as file:
            if file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8:
                yield pa.record_batch({"path": [path], "mark": [codecs.BOM_UTF8]})


def write_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each row's `content` at offset `start` of the mounted file at `path`, resized to `size` bytes."""
    for path, offset, size, content in _rows(batches):
        file_path = resolve_filesystem(path)[1]
        os.makedirs(posixpath.dirname(file_path), exist_ok=True)
        with open(os.open(file_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.truncate(size)
            file.seek(offset)
            file.write(content)
        yield pa.record_batch({"path": [path]})


def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write a whole file to each `path`, either from bytes or by copying a source path."""
    for path, source in _rows(batches):
        filesystem, file_path = resolve_filesystem(path)
        filesystem.create_dir(posixpath.dirname(file_path))
        with open_source(source) as source_file, filesystem.open_output_stream(
            file_path, compression=None
        ) as target_file:
            shutil.copyfileobj(source_file, target_file, BATCH_BYTES)
        yield pa.record_batch({"path": [path]})


def open_source(source: bytes | str) -> io.BufferedIOBase:
    """Open in-memory bytes or a file path as a binary stream."""
    return io.BytesIO(source) if isinstance(source, bytes) else open_file(source)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
