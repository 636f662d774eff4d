"""Tests for patient erasure and load retraction, compared with lakes built without the removed data."""

from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from labstrata.hospital import EXAMS, PATIENTS, STATE_EXTRACT, TABLES, exams_by_patient
from labstrata.lake.config import HOT, REJECTED, LakeConfig
from labstrata.lake.erase import erase
from labstrata.lake.merge import merge_patients
from labstrata.lake.normalize import normalize
from labstrata.lake.publish import publish
from labstrata.lake.retract import retract_load
from labstrata.plans.maintenance.queries import erase_patients
from labstrata.sources.storage import Storage
from labstrata.sources.tables import read_table, write_tables
from tests.builders import (
    DEFAULT_LOAD_DATE,
    bag,
    read_folder_contents,
    exam,
    make_exams_df,
    fail,
    df_from_columns,
    patient,
    make_patients_df,
)
from tests.comparison import select

SERVICE_TABLE_SPEC = exams_by_patient(2024)
LATER = DEFAULT_LOAD_DATE + timedelta(7)
LATEST = DEFAULT_LOAD_DATE + timedelta(14)


def build_lake(spark, folder, exams, patients):
    lake = LakeConfig.under(str(folder))
    raw_tables = {
        EXAMS.name: make_exams_df(spark, exams),
        PATIENTS.name: make_patients_df(spark, patients),
    }
    write_tables({lake.raw_table(name): df for name, df in raw_tables.items()})
    normalize(spark, lake)
    publish(spark, lake, SERVICE_TABLE_SPEC)
    return lake


def read_all_layers(spark, lake):
    zone_paths = (
        lake.curated_table(name, zone) for name in TABLES for zone in (HOT, REJECTED)
    )
    paths = [
        *map(lake.raw_table, TABLES),
        *zone_paths,
        *map(lake.service_table, (SERVICE_TABLE_SPEC.name, STATE_EXTRACT.name)),
    ]
    return [bag(read_table(spark, path)) for path in paths]


def inject_replace_failure(monkeypatch, fail_after):
    replace, calls = Storage.replace, count()
    monkeypatch.setattr(
        Storage,
        "replace",
        lambda *args: replace(*args) if next(calls) < fail_after else fail(),
    )


def test_retried_erasure_removes_all_copies_and_preserves_other_data(
    spark, tmp_path, monkeypatch
):
    exams = [exam("stays"), exam("stays"), exam(None), exam(" "), exam("gone2")]
    patients = [patient("stays", cd_uf="07"), patient(" ", cd_uf="")]
    erased_exams = [exam("gone"), exam(" GONE "), exam("gone", de_exame=None)]
    lake = build_lake(
        spark,
        tmp_path / "a 100% lake",
        exams + erased_exams,
        [*patients, patient("gone", cd_uf="a/b")],
    )
    for load_date in (DEFAULT_LOAD_DATE, LATER):
        merge_patients(
            make_patients_df(spark, [patient("gone", dt_carga=load_date)]), lake
        )
    history_dir = Path(lake.history_folder(DEFAULT_LOAD_DATE))
    (history_dir / "sub").mkdir(parents=True)
    # One line deliberately contains invalid UTF-8.
    files = {
        "_A_t[1].csv": b'\xef\xbb\xbfx|id\r\n1|"Gone"\r\n\r\n\xff|gone2\r\n',
        "sub/all": b"gone\n",
        "other": b"stays",
    }
    for name, content in files.items():
        (history_dir / name).write_bytes(content)

    requests_df = df_from_columns(
        spark, id_paciente=["Gone ", "gone", None, "", " ", "unknown"]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_replace_failure(patch, 3)
        erase(requests_df, lake)
    erase(requests_df, lake)

    assert read_all_layers(spark, lake) == read_all_layers(
        spark, build_lake(spark, tmp_path / "without", exams, patients)
    )
    assert read_folder_contents(history_dir) == files | {
        "_A_t[1].csv": b"\xef\xbb\xbfx|id\r\n\r\n\xff|gone2\r\n",
        "sub/all": b"",
    }
    parquet_files = list(history_dir.parent.rglob("*.parquet"))
    assert any("retired" in file.parts for file in parquet_files)
    assert not any(
        "gone" in pq.ParquetFile(file).read()["id_paciente"].to_pylist()
        for file in parquet_files
    )
    before = read_folder_contents(history_dir.parent)
    assert (
        set(bag(erase(requests_df, lake), "files_changed")) == {(0,)}
        and read_folder_contents(history_dir.parent) == before
    )


def test_erasure_receipt_reports_counts_for_every_dataset(spark, data_dir):
    tables = {f"raw/{name}": name for name in TABLES}
    for name, cte_name in (
        (EXAMS.name, "checked_exams"),
        (PATIENTS.name, "checked_patients"),
    ):
        tables[f"curated/{name}/hot"] = f"(FROM {cte_name} WHERE valid)"
        tables[f"curated/{name}/rejected"] = (
            f"(SELECT DISTINCT * FROM {cte_name} WHERE NOT valid)"
        )
    tables[f"service/{SERVICE_TABLE_SPEC.name}"] = "service_rows"
    tables[f"service/{STATE_EXTRACT.name}"] = "(FROM service_rows WHERE cd_uf = 'SP')"
    erased_ids = "(SELECT list(lower(trim(id_paciente, ' '))) FROM erasure_requests WHERE trim(id_paciente, ' ') <> '')"
    retained_filter = (
        f"FILTER (NOT list_has_any({erased_ids}, [lower(trim(id_paciente, ' '))]))"
    )
    count_queries = [
        f"SELECT '{name}', count(*), count(*) {retained_filter}, count(DISTINCT id_paciente) {retained_filter} FROM {relation}"
        for name, relation in tables.items()
    ]
    fields = r"""[lower(trim(regexp_replace(piece, '^"(.*)"$', '\1'), ' ')) FOR piece IN split(line_text, '|')]"""
    count_queries.append(
        f"SELECT 'history', count(*), count_if(NOT list_has_any({erased_ids}, {fields})), NULL FROM stage_lines"
    )
    receipts = erase_patients(spark, data_dir).collect()
    assert sorted(row[:4] for row in receipts) == sorted(
        select(data_dir, " UNION ALL ".join(count_queries))
    )
    assert all(
        row.files_changed <= min(row.files_before, row.rows_before - row.rows_after)
        for row in receipts
    )
    assert any(row.files_changed for row in receipts)


def test_retractions_match_full_rebuild_after_interruption(
    spark, tmp_path, monkeypatch
):
    exams = [
        exam(patient_id, dt_carga=load_date)
        for patient_id in ("resent", "resent", None)
        for load_date in (DEFAULT_LOAD_DATE, LATER, LATEST)
    ]
    exams += [
        exam("withdrawn"),
        exam("stateless"),
        exam("stateless", dt_carga=LATER),
        exam("untouched"),
    ]
    patients = [
        patient("resent"),
        patient("resent", dt_carga=LATER),
        patient("withdrawn", dt_carga=LATEST),
    ]
    patients += [patient("stateless", cd_uf=""), patient("untouched", cd_uf="RJ")]
    lake = build_lake(spark, tmp_path / "with", exams, patients)
    unaffected_files = read_folder_contents(
        f"{lake.service_table(SERVICE_TABLE_SPEC.name)}/cd_pais=BR/cd_uf=RJ"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_replace_failure(patch, 2)
        retract_load(spark, lake, SERVICE_TABLE_SPEC, LATER)
    for load_date in (LATEST, LATER):
        retract_load(spark, lake, SERVICE_TABLE_SPEC, load_date)
    retained_rows = (
        [row for row in rows if row["dt_carga"] == DEFAULT_LOAD_DATE]
        for rows in (exams, patients)
    )
    assert read_all_layers(spark, lake) == read_all_layers(
        spark, build_lake(spark, tmp_path / "without", *retained_rows)
    )
    assert (
        unaffected_files
        and read_folder_contents(
            f"{lake.service_table(SERVICE_TABLE_SPEC.name)}/cd_pais=BR/cd_uf=RJ"
        )
        == unaffected_files
    )
