"""Tests for ZIP archive ingestion, checked against a pure-Python reference parser."""

import hashlib
import io
import zipfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from labstrata.lake.ingest import (
    IngestReport,
    NoInputError,
    ingest_archives,
    ingest_stage,
)
from labstrata.plans.audits.queries import archive_inventory
from labstrata.plans.inputs import AS_OF_DATE
from labstrata.plans.layers.queries import (
    ingest_archives_to_raw,
    ingest_archives_with_stage,
    lake_run_from_archives,
)
from labstrata.plans.sql import load_statements
from labstrata.sources import unzip
from labstrata.sources.archives import parse_blocks, read_archives, unpack_archives
from labstrata.sources.tables import read_table
from tests.builders import (
    EXAM_SCHEMA,
    DEFAULT_LOAD_DATE,
    PATIENT_SCHEMA,
    make_archives_df,
    bag,
    read_folder_contents,
    write_files,
    make_zip,
)
from tests.comparison import assert_matches_sql, select


def read_uploads(data_dir):
    return (
        pq.read_table(f"{data_dir}/source_zips.parquet")
        .sort_by("archive_id")
        .to_pylist()
    )


def read_archive_members(content):
    """Return (name, bytes) for each file in the archive, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return [
                (info.filename, archive.read(info))
                for info in archive.infolist()
                if not info.is_dir()
            ]
    except zipfile.BadZipFile:
        return None


def parse_fields(line):
    fields, in_quotes, pos = [""], False, 0
    while pos < len(line):
        if in_quotes and line.startswith('\\"', pos):
            fields[-1] += '"'
            pos += 1
        elif line[pos] == '"':
            in_quotes = not in_quotes
        elif line[pos] == "|" and not in_quotes:
            fields.append("")
        else:
            fields[-1] += line[pos]
        pos += 1
    return fields


def read_all_archive_members(data_dir):
    return [
        member
        for upload in read_uploads(data_dir)
        for member in read_archive_members(upload["zip_bytes"]) or []
    ]


def records(files):
    """Parse routable CSVs from (name, bytes) pairs, yielding a dict per record with empty fields as None."""
    for name, content in files:
        if "/" in name or "_" not in name or not name.endswith(".csv"):
            continue
        lines = [line.removesuffix("\r") for line in content.decode().split("\n")]
        header, *body = [line for line in lines if line.strip(" ")] or [""]
        columns = parse_fields(header.removeprefix("\ufeff").lower())
        load_metadata = {
            "table_name": name[:-4].split("_")[1].lower(),
            "dt_carga": AS_OF_DATE,
        }
        for line in body:
            reversed_fields = reversed(
                list(zip(columns, parse_fields(line)))
            )  # Keep the first of any duplicate columns.
            yield {
                column: value or None for column, value in reversed_fields
            } | load_metadata


def assert_records_match_files(loaded_df, files):
    expected_records = (
        record
        for record in records(files)
        if record["table_name"] in ("pacientes", "exames")
    )
    columns = loaded_df.columns
    assert bag(loaded_df) == Counter(
        tuple(map(record.get, columns)) for record in expected_records
    )


def test_inventory_counts_members_and_detects_duplicate_archives(spark, data_dir):
    expected, first_id_by_hash = Counter(), {}
    for upload in read_uploads(data_dir):
        archive_id, files = upload["archive_id"], read_archive_members(
            upload["zip_bytes"]
        )
        original_id = first_id_by_hash.setdefault(
            hashlib.sha1(upload["zip_bytes"]).digest(), archive_id
        )
        counts = (None, None, None)
        if files is not None:
            csv_count = sum(
                name.endswith(".csv") and "/" not in name for name, _ in files
            )
            counts = (len(files), csv_count, sum(len(content) for _, content in files))
        status = "broken" if files is None else "ok"
        expected[
            archive_id,
            status,
            None if original_id == archive_id else original_id,
            *counts,
        ] += 1
    assert bag(archive_inventory(spark, data_dir)) == expected


def test_raw_tables_contain_all_records_from_valid_archives(spark, data_dir):
    assert_records_match_files(
        ingest_archives_to_raw(spark, data_dir), read_all_archive_members(data_dir)
    )


def test_ingests_archives_and_non_superseded_staged_files_in_one_run(spark, data_dir):
    staged_files = select(
        data_dir,
        """SELECT file_name, encode(string_agg(line_text, chr(10) ORDER BY line_no)) FROM stage_lines
        GROUP BY file_name, delivered_on QUALIFY delivered_on = max(delivered_on) OVER (PARTITION BY file_name)""",
    )
    archive_members = read_all_archive_members(data_dir)
    files = archive_members + [
        (name, content)
        for name, content in staged_files
        if name not in dict(archive_members)
    ]
    assert_records_match_files(ingest_archives_with_stage(spark, data_dir), files)


def test_only_valid_archives_supersede_staged_files_and_history_retains_all_inputs(
    spark, lake, tmp_path
):
    # The second member of this archive is deliberately corrupted.
    corrupt_zip = make_zip(
        [("B_t.csv", "x\nlost"), ("z.txt", "intact")], zipfile.ZIP_STORED
    ).replace(b"intact", b"broken")
    exports = {
        "good.zip": make_zip([("A_t.csv", "y\nzipped")]),
        "damaged.zip": corrupt_zip,
        "empty.zip": b"",
    }
    for name, content in exports.items():
        (tmp_path / name).write_bytes(content)
    write_files(lake.stage, {"A_t.csv": ["x", "replaced"], "B_t.csv": ["x", "loose"]})
    report = ingest_stage(
        spark,
        lake,
        DEFAULT_LOAD_DATE,
        archives=read_archives(spark, f"{tmp_path}/*.zip"),
    )
    assert report == IngestReport({"t": 2}, unroutable_files=0, broken_archives=2)
    assert set(bag(read_table(spark, lake.raw_table("t")), "x", "y")) == {
        (None, "zipped"),
        ("loose", None),
    }
    history_contents = sorted(
        read_folder_contents(lake.history_folder(DEFAULT_LOAD_DATE)).values()
    )
    assert (
        history_contents == sorted([*exports.values(), b"x\nreplaced\n", b"x\nloose\n"])
        and read_folder_contents(lake.stage) == {}
    )


def test_archive_over_2gb_is_streamed_and_members_are_distributed_across_partitions(
    spark, tmp_path
):
    """The ZIP data follows a 3 GiB sparse region, much as a self-extracting archive follows its executable stub."""
    with open(tmp_path / "export.zip", "wb") as file:
        file.seek(3 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            for i in range(6):
                archive.writestr(f"A_t_{i}.csv", f"n\n{i}")
    blocks_df = unpack_archives(
        read_archives(spark, str(tmp_path)), bytes_per_share=1 << 30
    )
    assert bag(parse_blocks(blocks_df, ["n"])) == {(str(i),): 1 for i in range(6)}
    assert len(bag(blocks_df.select(spark_partition_id()))) > 1


def test_end_to_end_run_publishes_joined_archive_records(spark, data_dir, tmp_path):
    source_records = list(records(read_all_archive_members(data_dir)))
    schemas = {
        "pacientes": PATIENT_SCHEMA,
        "exames": EXAM_SCHEMA.insert(7, pa.field("cd_unidade", "string")),
    }
    for table, schema in schemas.items():
        rows = [record for record in source_records if record["table_name"] == table]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / f"{table}.parquet"
        )
    published_df = lake_run_from_archives(spark, data_dir)
    assert_matches_sql(
        published_df, load_statements()["publish_exams_by_patient"], str(tmp_path)
    )


def test_ingest_reports_problems_and_is_idempotent(spark, lake):
    valid_zip = make_zip([("A_t.csv", "x\n1\n"), ("nameless.csv", "x\n2\n")])
    archives_df = make_archives_df(spark, [valid_zip, valid_zip[:-10], valid_zip])
    for _ in range(2):
        report = ingest_archives(archives_df, lake, DEFAULT_LOAD_DATE)
    assert report == IngestReport({"t": 2}, unroutable_files=2, broken_archives=1)
    assert bag(read_table(spark, lake.raw_table("t"))) == {("1", DEFAULT_LOAD_DATE): 2}
    problems = bag(
        read_table(spark, f"{lake.control}/problems/20240304"),
        "archive_id",
        "file_name",
    )
    assert set(problems) == {(1, "nameless.csv"), (2, None), (3, "nameless.csv")}
    assert bag(
        read_table(spark, f"{lake.history_folder(DEFAULT_LOAD_DATE)}/archives")
    ) == bag(archives_df)


def test_archives_without_csv_files_fail(spark, lake):
    with pytest.raises(NoInputError):
        ingest_archives(
            make_archives_df(spark, [b"", make_zip([("a.txt", "x")])]),
            lake,
            DEFAULT_LOAD_DATE,
        )


def test_large_member_is_split_into_blocks_at_line_boundaries(spark, tmp_path):
    lines = [f"{i}|{'ã' * (i % 300)}" for i in range(20_000)]
    (tmp_path / "export.zip").write_bytes(
        make_zip([("A_t.csv", "\r\n".join(["N|Text", *lines]))])
    )
    blocks_df = unpack_archives(read_archives(spark, str(tmp_path)))
    assert blocks_df.count() > sum(map(len, lines)) // unzip.BLOCK_SIZE > 1
    expected = Counter(
        tuple(field or None for field in line.split("|")) for line in lines
    )
    assert bag(parse_blocks(blocks_df, ["n", "text"])) == expected
