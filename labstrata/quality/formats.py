"""Format validation rules for columns in the hospital's tables."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from labstrata.functions.dates import parse_day
from labstrata.functions.text import extract_first_group, is_full_match
from labstrata.hospital import (
    EXAMS,
    PATIENT_ID,
    PATIENTS,
    SEXES,
    POSTCODE_PLACEHOLDER,
    YEAR_PLACEHOLDER,
)
from labstrata.specs import LOAD_DATE

EARLIEST_BIRTH_YEAR = 1900


def expected_formats(year: int) -> dict[str, dict[str, Column]]:
    """Return validation predicates by table and column, with `year` as the latest valid birth year."""
    is_valid_patient_id = is_full_match(col(PATIENT_ID), "[0-9a-f]{32}")
    birth_year = col("aa_nascimento")
    is_year_in_range = (
        extract_first_group(birth_year, "([0-9]{4})")
        .cast("int")
        .between(EARLIEST_BIRTH_YEAR, year)
    )
    return {
        PATIENTS.name: {
            PATIENT_ID: is_valid_patient_id,
            "ic_sexo": col("ic_sexo").isin(*SEXES),
            "aa_nascimento": (birth_year == YEAR_PLACEHOLDER) | is_year_in_range,
            "cd_pais": is_full_match(col("cd_pais"), "[A-Z]{2}"),
            "cd_uf": is_full_match(col("cd_uf"), "[A-Z]{2}"),
            "cd_cepreduzido": is_full_match(
                col("cd_cepreduzido"), POSTCODE_PLACEHOLDER + "|[0-9]{5}"
            ),
        },
        EXAMS.name: {
            PATIENT_ID: is_valid_patient_id,
            "dt_coleta": parse_day(col("dt_coleta")) <= col(LOAD_DATE),
        },
    }
