"""End-to-end pipeline tests using the Python API and the CLI."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from labstrata.cli import main
from labstrata.lake import run
from labstrata.lake.config import ConfigError, LakeConfig
from labstrata.lake.run import JobFailedError, run_from_stage
from labstrata.plans.catalog import QUERIES
from labstrata.sources.tables import read_table, write_table
from tests.builders import (
    EXAM_HEADER,
    DEFAULT_LOAD_DATE,
    PATIENT_HEADER,
    bag,
    exam,
    make_exams_df,
    fail,
    list_file_names,
    write_files,
    make_zip,
)

EXAM_LINES = [EXAM_HEADER, "p1|01/03/2024|WARD|Urina|Cor|Amarelo  CLARO||", "p1|short"]
DELIVERY = {
    "A_Exames_1.csv": EXAM_LINES,
    "A_Pacientes_1.csv": [PATIENT_HEADER, "p1|F|1980|BR|SP|MMMM|CCCC"],
}
STEPS = ["load", "archive", "normalize exames", "normalize pacientes", "publish"]
PATH_ENV_VARS = [
    "STAGE_PATH",
    "RAW_PATH",
    "CURATED_PATH",
    "SERVICE_PATH",
    "HISTORY_PATH",
]


@pytest.fixture(autouse=True)
def no_lake_in_environment(monkeypatch):
    for env_var in [*PATH_ENV_VARS, "ZIP_FILE_PATH", "SPARK_MASTER"]:
        monkeypatch.delenv(env_var, raising=False)


def assert_delivery_is_published(spark, lake):
    for table in ("exames_por_pacientes", "exames_por_pacientes_sp"):
        df = read_table(spark, lake.service_table(table))
        assert bag(df, "de_resultado", "cd_municipio", "vl_idade") == {
            ("amarelo claro", "HIDEN", 44.0): 1
        }


def test_config_error_lists_all_missing_paths():
    with pytest.raises(ConfigError, match="stage, curated, history"):
        LakeConfig(raw="r", service="s")
    with pytest.raises(
        ConfigError, match="STAGE_PATH, CURATED_PATH, SERVICE_PATH, HISTORY_PATH"
    ):
        LakeConfig.from_environment({"RAW_PATH": "r", "STAGE_PATH": ""})


def test_run_resumes_after_each_step_with_original_files_and_load_date(spark, lake):
    write_files(lake.stage, DELIVERY)
    completed_steps = run_from_stage(spark, lake, DEFAULT_LOAD_DATE, stop_after="load")
    write_files(lake.stage, {"B_Exames_2.csv": EXAM_LINES})
    for step in STEPS[1:]:
        completed_steps += run_from_stage(
            spark, lake, date(2030, 1, 1), stop_after=step
        )
    assert completed_steps == STEPS
    assert_delivery_is_published(spark, lake)
    assert list_file_names(lake.history_folder(DEFAULT_LOAD_DATE)) == sorted(DELIVERY)
    assert list_file_names(lake.stage) == ["B_Exames_2.csv"]
    assert run_from_stage(spark, lake, DEFAULT_LOAD_DATE, stop_after="load") == ["load"]


def test_run_supports_non_default_hadoop_filesystem(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.cluster.link./data", tmp_path.as_uri())
    lake = LakeConfig.under("viewfs://cluster/data")
    for _ in range(2):
        write_files(tmp_path / "stage", DELIVERY)
        assert run_from_stage(session, lake, DEFAULT_LOAD_DATE) == STEPS
    assert_delivery_is_published(session, lake)


def test_failed_job_is_logged_blocks_downstream_jobs_and_reruns_on_resume(
    spark, lake, monkeypatch, caplog
):
    write_files(lake.stage, DELIVERY)
    with monkeypatch.context() as patch, pytest.raises(
        JobFailedError, match="normalize exames"
    ):
        patch.setattr(run, "curate_tables", fail)
        run_from_stage(spark, lake, DEFAULT_LOAD_DATE)
    assert "'normalize exames' failed" in caplog.text
    assert not Path(lake.service).exists()
    assert run_from_stage(spark, lake, DEFAULT_LOAD_DATE) == STEPS[2:]
    assert_delivery_is_published(spark, lake)


def test_cli_processes_zip_and_staged_files_end_to_end(
    spark, lake, tmp_path, monkeypatch, capsys
):
    zip_path = tmp_path / "export.zip"
    zip_path.write_bytes(make_zip([("A_Exames_1.csv", "\n".join(EXAM_LINES))]))
    write_files(lake.stage, DELIVERY)
    monkeypatch.setenv("ZIP_FILE_PATH", str(zip_path))
    for env_var, path in zip(PATH_ENV_VARS, vars(lake).values()):
        monkeypatch.setenv(env_var, path)
    assert main(["run", "--date", "2024-03-04"]) == 0
    assert_delivery_is_published(spark, lake)
    assert main(["report", "--service-path", lake.service]) == 0
    assert capsys.readouterr().out == f"Cor {'#' * 60} 1\n"


def test_cli_reports_all_analytes_unless_row_limit_is_set(spark, lake, capsys):
    rows = [exam(de_analito=f"Analyte {i}", de_resultado="turvo") for i in range(70)]
    write_table(
        make_exams_df(spark, rows), lake.service_table("exames_por_pacientes_sp")
    )
    for limit_args, expected_bars in (([], 70), (["--rows", "3"], 3)):
        assert main(["report", "--service-path", lake.service, *limit_args]) == 0
        assert len(capsys.readouterr().out.splitlines()) == expected_bars


def test_cli_repairs_erases_and_retracts(spark, lake, tmp_path, capsys):
    write_files(lake.stage, DELIVERY)
    lake_args = ["--lake", str(Path(lake.stage).parent)]
    requests_path = str(tmp_path / "requests")
    assert main(["check", "--output", str(tmp_path / "findings"), *lake_args]) == 0
    assert pq.read_table(tmp_path / "findings" / "lines")["problem"].to_pylist() == [
        "too_few_fields"
    ]
    run_from_stage(spark, lake, DEFAULT_LOAD_DATE)
    write_table(make_exams_df(spark, [exam("stranger")]), requests_path)
    assert (
        main(["repair", *lake_args]) == main(["erase", requests_path, *lake_args]) == 0
    )
    assert "history\t5\t5\t\t2\t0" in capsys.readouterr().out
    assert main(["retract", "2024-03-04", "--year", "2024", *lake_args]) == 0
    assert read_table(spark, lake.service_table("exames_por_pacientes")).isEmpty()


def test_cli_runs_jobs_individually(spark, lake, tmp_path, capsys):
    write_files(lake.stage, DELIVERY)
    lake_args = ["--lake", str(Path(lake.stage).parent)]
    date_args = ["--date", "2024-03-04"]
    assert main(["check", *lake_args]) == 0
    assert "too_few_fields" in capsys.readouterr().out
    for command in (["ingest", *date_args], ["normalize"], ["publish", *date_args]):
        assert main([*command, *lake_args]) == 0
    assert_delivery_is_published(spark, lake)
    assert main(["check", *lake_args]) == 0
    assert (
        main(
            ["query", "reject_reasons", lake.raw, "--output", str(tmp_path / "reasons")]
        )
        == 0
    )
    [reason] = pq.read_table(tmp_path / "reasons").to_pylist()
    assert reason["missing_fields"] == "de_origem,de_exame,de_resultado"


def test_cli_appends_and_compacts_deliveries(spark, lake):
    lake_args = ["--lake", str(Path(lake.stage).parent)]
    for load_date, files in {
        "2024-03-04": DELIVERY,
        "2024-03-11": {"A_Exames.csv": EXAM_LINES},
    }.items():
        write_files(f"{lake.stage}/{load_date}", files)
        assert main(["append", *lake_args]) == 0
    assert main(["compact", *lake_args]) == 0
    for table in ("exames_por_pacientes", "exames_por_pacientes_sp"):
        df = read_table(spark, lake.service_table(table))
        assert (df.count(), len(df.inputFiles())) == (2, 1)


def test_cli_returns_nonzero_exit_code_on_failure(spark, tmp_path, caplog):
    assert main(["run"]) == 1
    assert "STAGE_PATH, RAW_PATH" in caplog.text
    assert main(["run", "--lake", str(tmp_path)]) == 1
    assert "no CSV file" in caplog.text


def test_cli_lists_all_queries(capsys):
    assert main(["queries"]) == 0
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
