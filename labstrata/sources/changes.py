"""Exactly-once commits to plain Parquet tables, even if the job is interrupted.

A commit is first written in full to a staging folder and recorded in a manifest. Its files are then moved
in alongside those they replace, a single rename of the manifest switches from the old files to the new,
and only then are the old files retired. The manifest always tells readers which files to skip, so reads
have no side effects; the next writer completes any interrupted commit. Between commits, the tables are
ordinary folders that any tool can read, and only then do they have their `_SUCCESS` marker.

    FOLDER/TABLE/...                        tables that are committed together
    FOLDER/_changes/staged/NAME/TABLE/...   new files, until they are moved into the table
    FOLDER/_changes/pending/NAME            the manifest, while the old files are active
    FOLDER/_changes/switched/NAME           the same manifest, once the new files are active
    FOLDER/_changes/applied/NAME            the same manifest, once the old files are retired
    FOLDER/_changes/retired/NAME/TABLE/...  replaced files; expire them with a retention policy

Each table supports only one writer at a time.
"""

import posixpath
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

from labstrata.sources.storage import Storage, map_concurrently, is_hidden

SUCCESS_MARKER = "_SUCCESS"


class TableSnapshot(NamedTuple):
    """A consistent view of a table mid-commit: the files to skip and the folders to search for metadata."""

    skipped_files: list[str]
    note_folders: list[str]


def apply_once(
    spark: SparkSession,
    folder: str,
    commit_name: str,
    write_staged: Callable[[str], Iterable[str] | None],
) -> None:
    """Apply a commit to the tables in a folder, unless one with the same name was already applied.

    `write_staged` receives the staging folder and writes each table's new rows under it. It may
    return the files that those rows replace, relative to `folder`.
    """
    storage = Storage(spark)
    complete_pending_commits(storage, folder)
    if storage.exists(f"{folder}/_changes/applied/{commit_name}"):
        return
    staging_folder = f"{folder}/_changes/staged/{commit_name}"
    retired_files = list(write_staged(staging_folder) or ())
    tables = storage.listing(staging_folder).folders
    added_files = [
        f"{table}/{file}"
        for table in tables
        for file in storage.data_files(f"{staging_folder}/{table}")
    ]
    existing_tables = [
        table
        for table in tables
        if storage.exists(f"{folder}/{table}/{SUCCESS_MARKER}")
    ]
    manifest = {
        "tables": tables,
        "existing": existing_tables,
        "added": added_files,
        "retired": retired_files,
    }
    storage.write_note(f"{folder}/_changes/pending/{commit_name}", manifest)
    complete_pending_commits(storage, folder)


def complete_pending_commits(storage: Storage, folder: str) -> None:
    """Roll forward unfinished commits that have a manifest. Every step is idempotent."""
    changes_folder = f"{folder}/_changes"
    for commit_name, manifest in _read_commit_manifests(
        storage, f"{changes_folder}/pending"
    ):
        markers = [f"{table}/{SUCCESS_MARKER}" for table in manifest["tables"]]
        _move_remaining(
            storage, markers, folder, f"{changes_folder}/retired/{commit_name}"
        )
        _move_remaining(
            storage, manifest["added"], f"{changes_folder}/staged/{commit_name}", folder
        )
        _move_remaining(
            storage,
            [commit_name],
            f"{changes_folder}/pending",
            f"{changes_folder}/switched",
        )
    for commit_name, manifest in _read_commit_manifests(
        storage, f"{changes_folder}/switched"
    ):
        _move_remaining(
            storage,
            manifest["retired"],
            folder,
            f"{changes_folder}/retired/{commit_name}",
        )
        for table in manifest["tables"]:
            staging_folder = f"{changes_folder}/staged/{commit_name}/{table}"
            metadata_files = [
                file
                for file in storage.listing(staging_folder).files
                if file.endswith(".json")
            ]
            _move_remaining(
                storage, metadata_files, staging_folder, f"{folder}/{table}"
            )
            storage.touch(f"{folder}/{table}/{SUCCESS_MARKER}")
        _move_remaining(
            storage,
            [commit_name],
            f"{changes_folder}/switched",
            f"{changes_folder}/applied",
        )


def get_snapshot_during_commit(storage: Storage, path: str) -> TableSnapshot | None:
    """Return the table's pre- or post-commit snapshot, or None if it doesn't exist or isn't mid-commit."""
    folder, table = posixpath.split(path)

    def get_table_files(files: list[str]) -> list[str]:
        return [
            file.removeprefix(f"{table}/")
            for file in files
            if file.startswith(f"{table}/")
        ]

    for _, manifest in _read_commit_manifests(storage, f"{folder}/_changes/pending"):
        if table in manifest["existing"]:
            return TableSnapshot(get_table_files(manifest["added"]), [path])
    for commit_name, manifest in _read_commit_manifests(
        storage, f"{folder}/_changes/switched"
    ):
        if table in manifest["tables"]:
            return TableSnapshot(
                get_table_files(manifest["retired"]),
                [f"{folder}/_changes/staged/{commit_name}/{table}", path],
            )
    return None


def _read_commit_manifests(storage: Storage, folder: str) -> Iterator[tuple[str, dict]]:
    for commit_name in storage.listing(folder).files:
        if not is_hidden(commit_name) and (
            manifest := storage.read_note(f"{folder}/{commit_name}")
        ):
            yield commit_name, manifest


def _move_remaining(
    storage: Storage, files: list[str], source: str, target: str
) -> None:
    """Move files, skipping any already moved by an earlier attempt or by a sibling table's writer."""

    def move_if_exists(file: str) -> None:
        path = f"{source}/{file}"
        try:
            if storage.exists(path):
                storage.move(path, f"{target}/{file}")
        except OSError:
            if storage.exists(path):
                raise

    map_concurrently(move_if_exists, files)
