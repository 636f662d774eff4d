"""Tests for table consistency after job failures and for shared scratch storage."""

from itertools import count
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from labstrata.concurrency import run_concurrently
from labstrata.sources.scratch import (
    release_materialized,
    materialize,
    get_checkpoint_folder,
)
from labstrata.sources.storage import Storage
from labstrata.sources.stored import StoredTable
from labstrata.sources.tables import (
    IncompleteTableError,
    append_table,
    read_table,
    write_table,
)
from tests.builders import bag, read_folder_contents, fail, df_from_columns


@pytest.fixture
def path(lake):
    return lake.service_table("numbers")


def test_read_table_raises_after_failed_write(spark, path):
    failing_df = spark.range(4, numPartitions=4).select(
        (1 / (col("id") - 3)).alias("quotient")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_table(failing_df, path)
    with pytest.raises(IncompleteTableError):
        read_table(spark, path)


def test_read_table_raises_when_schema_metadata_is_missing(spark, path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "write_note", fail)
        write_table(df_from_columns(spark, state=["07"], n=[1]), path, ["state"])
    with pytest.raises(IncompleteTableError):
        read_table(spark, path)


def test_write_table_replaces_all_partitions_even_in_dynamic_overwrite_mode(
    spark, path, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    write_table(df_from_columns(spark, state=["old"], n=[1]), path, ["state"])
    write_table(df_from_columns(spark, state=["new"], n=[2]), path, ["state"])
    assert bag(read_table(spark, path)) == {("new", 2): 1}


def test_append_is_idempotent_per_batch_name(spark, path):
    for batch_name in ("first", "second", "first"):
        append_table(df_from_columns(spark, batch=[batch_name]), path, batch_name)
    assert bag(spark.read.parquet(path)) == {("first",): 1, ("second",): 1}


def test_upsert_is_atomic_when_any_rename_fails(spark, lake, monkeypatch):
    old_df = df_from_columns(spark, key=[1, 2], value=["old"] * 2)
    new_df = df_from_columns(spark, key=[2, 3], value=["new"] * 2)
    before = bag(old_df)
    after = {(1, "old"): 1, (2, "new"): 1, (3, "new"): 1}
    move, snapshots = Storage.move, []
    for fail_after in count():
        table, calls = StoredTable(f"{lake.service}/{fail_after}/table"), count()
        write_table(old_df.coalesce(1), table.path)
        with monkeypatch.context() as patch:
            patch.setattr(
                Storage,
                "move",
                lambda *args: move(*args) if next(calls) < fail_after else fail(),
            )
            try:
                table.upsert(new_df.coalesce(1), ["key"], "update")
                break
            except InterruptedError:
                pass
        files_before_read = read_folder_contents(lake.service)
        snapshots.append(bag(table.read(spark)))
        assert read_folder_contents(lake.service) == files_before_read
        parquet_rows = set(bag(spark.read.parquet(table.path)))
        assert parquet_rows >= set(before) or parquet_rows >= set(after)
        table.upsert(new_df, ["key"], "update")
        assert bag(table.read(spark)) == after
    commit_index = snapshots.index(after)
    assert commit_index > 0 and snapshots == [before] * commit_index + [after] * (
        fail_after - commit_index
    )


def test_upsert_rewrites_only_affected_shards(spark, path):
    table = StoredTable(path, shard=lambda: col("key") % 2)
    table.upsert(df_from_columns(spark, key=[1, 2, 4], value=["old"] * 3), ["key"])
    initial_files = set(Storage(spark).data_files(path))
    table.upsert(df_from_columns(spark, key=[2], value=["new"]), ["key"])
    assert [
        file.split("/")[0]
        for file in initial_files & set(Storage(spark).data_files(path))
    ] == ["shard=1"]
    assert set(bag(table.read(spark))) == {(1, "old"), (2, "new"), (4, "old")}


def test_append_new_skips_existing_keys_including_null(spark, path):
    table = StoredTable(path)
    table.append_new(df_from_columns(spark, key=["a", None], load=[1, 1]), ["key"])
    table.append_new(
        df_from_columns(spark, key=["a", None, ""], load=[2, 2, 2]), ["key"]
    )
    assert bag(table.read(spark)) == {("a", 1): 1, (None, 1): 1, ("", 2): 1}


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = urlparse(get_checkpoint_folder(spark)).path
    assert files and all(
        urlparse(file).path.startswith(checkpoint_dir) for file in files
    )


def test_release_materialized_deletes_only_scratch_files(spark, path):
    write_table(spark.range(3), path)
    source_df = read_table(spark, path)
    materialized_df = materialize(source_df)
    release_materialized(source_df)
    release_materialized(materialized_df)
    assert source_df.count() == 3 and not any(
        map(Storage(spark).exists, materialized_df.inputFiles())
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert get_checkpoint_folder(session) == "hdfs:///scratch"


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(InterruptedError):
        run_concurrently(
            spark, [fail, lambda: row_counts.append(spark.range(5).count())]
        )
    assert row_counts == [5]
