"""Tests for ingesting the staging directory and reading its files as lines."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from labstrata.lake import ingest
from labstrata.lake.ingest import (
    IngestReport,
    NoInputError,
    ingest_archives,
    ingest_stage,
    raw_status,
)
from labstrata.quality.deliveries import file_routing, redelivery_changes
from labstrata.sources.replay import daily_path, build_file_slices, restore_files
from labstrata.sources.stage import read_deliveries
from labstrata.sources.storage import Storage
from labstrata.sources.tables import list_tables, read_table
from tests.builders import (
    DEFAULT_LOAD_DATE,
    make_archives_df,
    bag,
    read_folder_contents,
    fail,
    list_file_names,
    df_from_columns,
    write_files,
    df_from_rows,
    make_zip,
)


def raw(spark, lake, table, *columns):
    return bag(read_table(spark, lake.raw_table(table)), *columns)


def test_ingest_aligns_columns_by_header_and_adds_load_date(spark, lake):
    files = {
        "A_Pacientes_1.csv": [
            "\ufeffID_PACIENTE|CD_UF",
            "a|07",
            "",
            "b",
            'c|"S|P"|surplus',
        ],
        "B_PACIENTES.csv": ["cd_uf|Nu_Lote|id_paciente", '""|9|d'],
    }
    write_files(lake.stage, files)
    assert ingest_stage(spark, lake, DEFAULT_LOAD_DATE) == IngestReport(
        {"pacientes": 2}, unroutable_files=0
    )
    assert set(
        raw(
            spark,
            lake,
            "pacientes",
            "id_paciente",
            "cd_uf",
            "nu_lote",
            "cd_pais",
            "dt_carga",
        )
    ) == {
        ("a", "07", None, None, DEFAULT_LOAD_DATE),
        ("b", None, None, None, DEFAULT_LOAD_DATE),
        ("c", "S|P", None, None, DEFAULT_LOAD_DATE),
        ("d", None, "9", None, DEFAULT_LOAD_DATE),
    }


def test_ingest_moves_top_level_files_to_history_and_overwrites_existing_files(
    spark, lake, caplog
):
    file_names = [
        "A_t.CSV",
        "A_t.csv",
        "_t_[odd]:name.csv",
        "notes.txt",
        "unroutable.csv",
    ]
    history_dir = lake.history_folder(DEFAULT_LOAD_DATE)
    write_files(lake.stage, dict.fromkeys([*file_names, "old/A_t.csv"], ["x", "new"]))
    write_files(history_dir, {"A_t.csv": ["x", "old"]})
    assert ingest_stage(spark, lake, DEFAULT_LOAD_DATE) == IngestReport(
        {"t": 2}, unroutable_files=1
    )
    assert "unroutable.csv gives no table" in caplog.text
    assert (
        history_dir.endswith("history-20240304")
        and list_file_names(history_dir) == file_names
    )
    assert Path(history_dir, "A_t.csv").read_text() == "x\nnew\n"
    assert list_file_names(lake.stage) == [] and list_file_names(
        f"{lake.stage}/old"
    ) == ["A_t.csv"]


def test_ingest_without_csv_files_raises_and_leaves_staging_unchanged(spark, lake):
    write_files(lake.stage, {"A_t.CSV": ["x"], "old/A_t.csv": ["x"]})
    with pytest.raises(NoInputError, match="stage"):
        ingest_stage(spark, lake, DEFAULT_LOAD_DATE)
    assert list_file_names(lake.stage) == ["A_t.CSV"]


def test_failed_ingest_leaves_files_in_staging(spark, lake, monkeypatch):
    write_files(lake.stage, {"A_t.csv": ["x", "1"]})
    monkeypatch.setattr(ingest, "write_table", fail)
    with pytest.raises(InterruptedError):
        ingest_stage(spark, lake, DEFAULT_LOAD_DATE)
    assert list_file_names(lake.stage) == ["A_t.csv"]


def test_ingest_overwrites_only_tables_with_staged_files(spark, lake):
    next_load_date = date(2024, 3, 11)
    write_files(lake.stage, {"A_one.csv": ["x", "1", "2"], "A_two.csv": ["x", "3"]})
    ingest_stage(spark, lake, DEFAULT_LOAD_DATE)
    write_files(lake.stage, {"A_one.csv": ["x"], "B_one.csv": []})
    ingest_stage(spark, lake, next_load_date)
    assert set(bag(raw_status(spark, lake))) == {
        ("one", next_load_date, 2, 0),
        ("two", DEFAULT_LOAD_DATE, 1, 1),
    }


def test_ingest_prevents_path_traversal_via_file_name(spark, lake):
    write_files(lake.stage, {"A_.._1.csv": ["x", "1"]})
    ingest_stage(spark, lake, DEFAULT_LOAD_DATE)
    assert list_tables(spark, lake.raw) == ["%2E%2E"]


def test_ingest_splits_large_file_across_tasks(spark, lake, configure):
    configure("spark.sql.files.maxPartitionBytes", "2048")
    values = [str(i) for i in range(3000)]
    write_files(lake.stage, {"A_t.csv": ["x", *values, "x"]})
    ingest_stage(spark, lake, DEFAULT_LOAD_DATE)
    assert len(Storage(spark).data_files(lake.raw_table("t"))) > 4
    assert raw(spark, lake, "t", "x") == {(text,): 1 for text in [*values, "x"]}


@pytest.mark.parametrize("line_end", ["", "\r"])
def test_malformed_lines_load_identically_from_zip_and_csv_and_match_audit_counts(
    spark, lake, line_end
):
    files = {
        "A_t.csv": [
            "  ",
            "x|y",
            "\t",
            "\x01",
            "wide|1" + "|" * 21_000,
            "  ",
            "x|y",
            "x|y",
        ],
        "B_t.csv": ["\t", "x|y"],
    }
    files = {name: [line + line_end for line in lines] for name, lines in files.items()}
    expected = {
        ("\t", None, None): 1,
        ("\x01", None, None): 1,
        ("wide", "1", None): 1,
        ("x", "y", None): 2,
    }
    expected[None, None, "x"] = 1
    write_files(lake.stage, files)
    audit_df = file_routing(read_deliveries(spark, lake.stage, DEFAULT_LOAD_DATE))
    assert bag(audit_df, "file_name", "data_lines") == {
        ("A_t.csv", 5): 1,
        ("B_t.csv", 1): 1,
    }
    ingest_stage(spark, lake, DEFAULT_LOAD_DATE)
    assert raw(spark, lake, "t", "x", "y", "\t") == expected
    archive = make_zip(
        (name, "".join(f"{line}\n" for line in lines)) for name, lines in files.items()
    )
    ingest_archives(make_archives_df(spark, [archive]), lake, DEFAULT_LOAD_DATE)
    assert raw(spark, lake, "t", "x", "y", "\t") == expected


def test_driver_does_not_open_delivered_files(spark, lake, monkeypatch):
    monkeypatch.setattr(Storage, "open_lines", fail)
    monkeypatch.setattr(Storage, "concatenate", fail)
    lines_df = df_from_columns(
        spark, file_name=["A_t.csv"] * 2, line_no=[1, 2], line_text=["x", "1"]
    )
    restore_files(lines_df, col("file_name"), lake.stage, slice_lines=1)
    ingest_stage(spark, lake, DEFAULT_LOAD_DATE)
    monkeypatch.undo()
    assert raw(spark, lake, "t", "x") == {("1",): 1}


def test_build_file_slices_computes_byte_offsets(spark):
    lines_df = df_from_columns(
        spark, path=["f"] * 4, line_no=[7, 1, 2, 3], line_text=["end", "ã", "", "xy"]
    )
    slices = bag(build_file_slices(lines_df, 2), "start", "size", "content")
    assert set(slices) == {
        (0, 11, "ã\n".encode()),
        (3, 11, b"\nxy\n"),
        (7, 11, b"end\n"),
    }


@pytest.mark.parametrize("mounted", [True, False])
def test_restore_and_read_round_trip_preserves_lines(spark, tmp_path, mounted):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.replay.link./data", tmp_path.as_uri())
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    root = str(tmp_path) if mounted else "viewfs://replay/data"
    line_counts = {"big.csv": 2000, "_a+b 100%25*.csv": 3, "sub/blank.txt": 1}
    rows = [
        (name, i + 1, f"\ufeff|{i}" * (i % 3 - 1) ** 2)
        for name, count in line_counts.items()
        for i in range(count)
    ]
    lines_df = df_from_rows(session, reversed(rows), "file_name line_no line_text")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            "labstrata.sources.replay.scratch_folder", lambda _: f"{root}/scratch"
        )
        restore_files(lines_df, col("file_name"), f"{root}/stage", slice_lines=100)
    assert bag(
        read_deliveries(session, str(tmp_path / "stage"), DEFAULT_LOAD_DATE),
        *lines_df.columns,
    ) == bag(lines_df)


def test_redelivery_audit_reads_daily_directories_without_modifying_them(spark, lake):
    next_date = date(2024, 3, 11)
    rows = [
        (DEFAULT_LOAD_DATE, 1, "x"),
        (DEFAULT_LOAD_DATE, 2, "old"),
        (next_date, 1, "x"),
        (next_date, 2, "new"),
        (next_date, 3, "newer"),
    ]
    lines_df = df_from_rows(spark, rows, "delivered_on line_no line_text").withColumn(
        "file_name", lit("_A_t.csv")
    )
    restore_files(lines_df, daily_path(), lake.stage)
    original_contents = read_folder_contents(lake.stage)
    changes = bag(
        redelivery_changes(read_deliveries(spark, lake.stage, date(2030, 1, 1)))
    )
    assert len(changes) == 1 and changes == bag(redelivery_changes(lines_df))
    assert read_folder_contents(lake.stage) == original_contents


def test_restore_files_rejects_path_traversal(spark, lake):
    lines_df = df_from_columns(
        spark, file_name=["../escape.csv"], line_no=[1], line_text=["x"]
    )
    with pytest.raises(SparkRuntimeException, match="outside"):
        restore_files(lines_df, col("file_name"), lake.stage)
