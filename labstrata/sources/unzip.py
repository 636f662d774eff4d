"""Zip decompression, the only part of reading archives that runs in Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

from labstrata import dialect
from labstrata.sources.by_path import BATCH_BYTES, StorageError, open_source

# Members are streamed in blocks of whole lines to avoid decompressing them fully into memory. Blocks
# are kept small because Spark reads rows back in batches of thousands, regardless of row size.
BLOCK_SIZE = 16 << 10

SUMMARY_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "digest": pa.string(),
        "problem": pa.string(),
        "member_count": pa.int64(),
        "csv_count": pa.int64(),
        "unpacked_bytes": pa.int64(),
    }
)

BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_name": pa.string(),
        "problem": pa.string(),
        "was_opened": pa.bool_(),
        "file_name": pa.string(),
        "columns": pa.list_(pa.string()),
        "text": pa.string(),
    }
)


def summarize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield record batches with one `SUMMARY_SCHEMA` row per archive."""
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(_read_archive_batch(batch, _count_members)), SUMMARY_SCHEMA
        )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield record batches with at least one `BLOCK_SCHEMA` row per CSV member in an archive's assigned `share`.

    Each member is decompressed only once, so blocks preceding a corrupt member have already been
    emitted when the archive's `problem` is reported. The caller is responsible for dropping them.
    """
    rows, buffered_size = [], 0
    for batch in batches:
        for row in _read_archive_batch(batch, _read_blocks):
            rows.append(row)
            buffered_size += len(row.get("text", "")) + 1
            if buffered_size >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)
                rows, buffered_size = [], 0
    yield pa.RecordBatch.from_pylist(rows, BLOCK_SCHEMA)


def _read_archive_batch(
    batch: pa.RecordBatch, read_fn: Callable[[zipfile.ZipFile, dict], Iterator[dict]]
) -> Iterator[dict]:
    """Yield the rows read from each archive, or an error row on failure, along with the other input columns."""
    for labels in batch.to_pylist():
        source, was_opened = labels.pop("source"), False
        with open_source(source) as file:
            try:
                archive, was_opened = zipfile.ZipFile(file), True
                yield from (labels | row for row in read_fn(archive, labels))
            except (MemoryError, StorageError):
                raise
            # Catch broadly: each decompressor has its own exception types, and corrupt headers raise others.
            except Exception as error:
                yield labels | {
                    "problem": f"{type(error).__name__}: {error}",
                    "was_opened": was_opened,
                }


def _verify_checksum(archive: zipfile.ZipFile, member: zipfile.ZipInfo) -> None:
    """Read a member to EOF, which triggers its CRC check."""
    with archive.open(member) as stream:
        while stream.read(BATCH_BYTES):
            pass


def _count_members(archive: zipfile.ZipFile, _: dict) -> Iterator[dict]:
    members = [member for member in archive.infolist() if not member.is_dir()]
    for member in archive.infolist():
        _verify_checksum(archive, member)
    yield {
        "member_count": len(members),
        "csv_count": sum(dialect.is_csv(member.filename) for member in members),
        "unpacked_bytes": sum(member.file_size for member in members),
    }


def _read_blocks(archive: zipfile.ZipFile, labels: dict) -> Iterator[dict]:
    for member in archive.infolist()[labels["share"] :: labels["shares"]]:
        if not dialect.is_csv(member.filename):
            _verify_checksum(archive, member)
            continue
        with io.TextIOWrapper(
            archive.open(member), "utf-8", "replace", newline="\n"
        ) as stream:
            file_metadata = {
                "file_name": member.filename,
                "columns": dialect.consume_header(stream),
            }
            while True:
                text = stream.read(BLOCK_SIZE) + stream.readline()
                yield file_metadata | {"text": text.replace("\r\n", "\n")}
                if len(text) < BLOCK_SIZE:
                    break
