"""Builders for small test inputs. All patients, senders and results in the tests are synthetic."""

import io
import zipfile
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow as pa

from labstrata.hospital import EXAMS, PATIENTS

DEFAULT_LOAD_DATE = date(2024, 3, 4)

PATIENT_SCHEMA = pa.schema(
    dict.fromkeys(PATIENTS.columns, pa.string()) | {"dt_carga": pa.date32()}
)
EXAM_SCHEMA = pa.schema(
    dict.fromkeys(EXAMS.columns, pa.string()) | {"dt_carga": pa.date32()}
)

PATIENT_HEADER = "|".join(PATIENTS.columns).upper()
EXAM_HEADER = "|".join(EXAMS.columns).upper()


def patient(id_paciente="p1", **changes):
    return {
        "id_paciente": id_paciente,
        "ic_sexo": "F",
        "aa_nascimento": "1980",
        "cd_pais": "BR",
        "cd_uf": "SP",
        "cd_municipio": "SANTOS",
        "cd_cepreduzido": "01310",
        "dt_carga": DEFAULT_LOAD_DATE,
    } | changes


def exam(id_paciente="p1", **changes):
    return {
        "id_paciente": id_paciente,
        "dt_coleta": "01/03/2024",
        "de_origem": "WARD",
        "de_exame": "Panel",
        "de_analito": "Glicose",
        "de_resultado": "90",
        "de_unidade": "mg/dL",
        "de_valor_referencia": "70 a 99",
        "dt_carga": DEFAULT_LOAD_DATE,
    } | changes


def make_patients_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, PATIENT_SCHEMA))


def make_exams_df(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows, EXAM_SCHEMA))


def df_from_columns(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return spark.createDataFrame(pa.table(columns))


def df_from_rows(spark, rows, column_names):
    """Create a DataFrame from tuples and a space-separated string of column names."""
    return df_from_columns(
        spark, **dict(zip(column_names.split(), map(list, zip(*rows))))
    )


def bag(rows, *columns):
    """Collect a DataFrame as a multiset of tuples, optionally selecting only the given columns."""
    table = (rows.select(*columns) if columns else rows).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a zip archive from (name, text) pairs and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members:
            archive.writestr(zipfile.ZipInfo(name), text, compression)
    return buffer.getvalue()


def make_archives_df(spark, contents):
    ids = list(range(1, len(contents) + 1))
    return df_from_columns(
        spark,
        archive_id=ids,
        archive_name=["export.zip"] * len(ids),
        zip_bytes=contents,
    )


def write_files(folder, files):
    """Write text files to a folder from a mapping of file name to lines."""
    for name, lines in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines), encoding="utf-8")


def list_file_names(folder):
    return sorted(path.name for path in Path(folder).iterdir() if path.is_file())


def get_physical_plan(rows):
    """Return the physical plan as text. This is the final adaptive plan if the DataFrame has been collected."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_folder_contents(folder):
    """Return the bytes of every file under a folder, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def fail(*arguments, **options):
    """Simulate a job interruption when patched in place of a step."""
    raise InterruptedError("stopped by the test")
