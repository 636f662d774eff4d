"""Tests for the normalize job and its cleaning and validation rules."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, regexp_replace

from labstrata.hospital import EXAMS, PATIENTS
from labstrata.lake.normalize import UndeclaredTableError, normalize, read_zones
from labstrata.operators.curation import missing_fields, rejected_rows, valid_rows
from labstrata.sources.tables import IncompleteTableError, read_table, write_table
from labstrata.specs import CleaningRule, Mask, TableSpec
from tests.builders import (
    DEFAULT_LOAD_DATE,
    bag,
    exam,
    make_exams_df,
    df_from_columns,
    patient,
    make_patients_df,
    get_physical_plan,
)


def test_patients_are_masked_and_require_id_birth_year_country_and_municipality(spark):
    patients_df = make_patients_df(
        spark,
        [
            patient(
                "a", aa_nascimento="AAAA", cd_municipio=None, cd_cepreduzido="CCCC"
            ),
            patient("b", aa_nascimento="AAAA", cd_cepreduzido="CCCC"),
            patient(None, cd_municipio="MMMM"),
            patient(
                "",
                aa_nascimento=None,
                cd_pais="",
                cd_municipio="MMMM",
                cd_cepreduzido=None,
            ),
            patient(None, cd_municipio=""),
        ],
    )
    columns = ("id_paciente", "cd_municipio", "cd_cepreduzido")
    assert list(bag(valid_rows(patients_df, PATIENTS), *columns).elements()) == [
        ("b", "SANTOS", "HIDEN")
    ]
    assert bag(rejected_rows(patients_df, PATIENTS), *columns) == Counter(
        [
            ("a", None, "HIDEN"),
            (None, "HIDEN", "01310"),
            ("", "HIDEN", None),
            (None, "", "01310"),
        ]
    )
    assert ("id_paciente,aa_nascimento,cd_pais",) in bag(
        patients_df, missing_fields(patients_df, PATIENTS)
    )


def test_exams_are_cleaned_and_require_id_date_origin_exam_and_result(spark):
    invalid_overrides = [
        {"id_paciente": ""},
        {"dt_coleta": None},
        {"de_origem": ""},
        {"de_exame": None},
    ]
    exams = [
        exam(de_resultado="NOVA  COLETA") | override
        for override in [{}, *invalid_overrides]
    ]
    exams = make_exams_df(
        spark, [*exams, exam(de_resultado=" \t"), exam(de_resultado="")]
    )
    assert bag(valid_rows(exams, EXAMS), "de_resultado") == {("nova coleta",): 1}
    assert bag(rejected_rows(exams, EXAMS), "de_resultado") == {
        ("nova coleta",): 4,
        ("",): 1,
        (None,): 1,
    }


def test_optional_fields_may_be_missing_and_fields_without_rules_are_not_trimmed(spark):
    row = exam(
        " ",
        dt_coleta="04/06/202",
        de_analito=None,
        de_unidade="",
        de_valor_referencia=None,
    )
    assert bag(valid_rows(make_exams_df(spark, [row]), EXAMS)) == {
        tuple(row.values()): 1
    }


def test_only_rejected_rows_are_deduplicated_after_cleaning(spark):
    next_load_exam = exam(
        None, de_resultado="x", dt_carga=DEFAULT_LOAD_DATE + timedelta(7)
    )
    exams = [
        exam(),
        exam(),
        exam(None, de_resultado="X"),
        exam(None, de_resultado=" x "),
        next_load_exam,
    ]
    exams = make_exams_df(spark, exams)
    assert valid_rows(exams, EXAMS).count() == 2
    assert rejected_rows(exams, EXAMS).count() == 2
    assert rejected_rows(exams, EXAMS, keep_repeats=True).count() == 3


def test_custom_cleaning_rules_run_before_required_field_validation(spark):
    class DigitsOnly(CleaningRule):
        def apply(self, column):
            return regexp_replace(column, "[^0-9]", "")

    spec = TableSpec(
        "calls", ("room", "note", "cost"), {"room": DigitsOnly(), "note": Mask("?", "")}
    )
    df = df_from_columns(
        spark,
        room=["r-12", "none", "3", "4"],
        note=["ok?", "ok", "??", "ok"],
        cost=[0, 1, 1, None],
    )
    assert bag(valid_rows(df, spec)) == {("12", "ok", 0): 1}
    assert rejected_rows(df, spec).count() == 3


def test_normalize_overwrites_both_zones_for_every_raw_table(spark, lake):
    write_table(
        make_patients_df(spark, [patient(), patient(None)]), lake.raw_table("pacientes")
    )
    write_table(
        make_exams_df(spark, [exam(None)]).withColumn("nu_lote", lit("7")),
        lake.raw_table("exames"),
    )
    normalize(spark, lake)
    normalize(spark, lake)
    assert bag(read_zones(spark, lake, "pacientes"), "zone") == {
        ("hot",): 1,
        ("rejected",): 1,
    }
    assert bag(read_zones(spark, lake, "exames"), "zone", "nu_lote") == {
        ("rejected", "7"): 1
    }


@pytest.mark.parametrize(
    ("folder", "error"),
    [("outros", UndeclaredTableError), ("pacientes", IncompleteTableError)],
)
def test_normalize_writes_nothing_when_a_table_is_undeclared_or_incomplete(
    spark, lake, folder, error
):
    write_table(make_exams_df(spark, [exam()]), lake.raw_table("exames"))
    Path(lake.raw_table(folder)).mkdir()
    with pytest.raises(error, match=folder):
        normalize(spark, lake)
    assert not Path(lake.curated).exists()


def test_valid_rows_plan_has_no_shuffle_or_python_udf(spark, lake):
    write_table(make_exams_df(spark, [exam()]), lake.raw_table("exames"))
    plan = get_physical_plan(
        valid_rows(read_table(spark, lake.raw_table("exames")), EXAMS)
    )
    assert "PushedFilters: [IsNotNull(" in plan
    assert "Exchange" not in plan and "Python" not in plan
