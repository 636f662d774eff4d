"""Tests for incremental star schema loads."""

from datetime import timedelta

import pytest

from labstrata.lake import star
from labstrata.lake.star import DIMENSIONS, FACT_TABLE_PATH, load_star, read_star
from labstrata.plans.maintenance.queries import publish_star_schema
from labstrata.plans.sql import with_common_ctes
from labstrata.sources.scratch import materialize
from labstrata.sources.storage import Storage
from tests.builders import (
    DEFAULT_LOAD_DATE,
    bag,
    exam,
    make_exams_df,
    fail,
    patient,
    make_patients_df,
)
from tests.comparison import assert_matches_sql

EXAMS_WITH_LATEST_PATIENT = """
    SELECT e.*, ic_sexo, aa_nascimento, cd_pais, cd_uf
    FROM valid_exams AS e
    LEFT JOIN (FROM patient_per_load QUALIFY dt_carga = max(dt_carga) OVER (PARTITION BY id_paciente))
    USING (id_paciente)"""


def test_each_exam_has_one_fact_row_and_surrogate_keys_are_one_to_one(spark, data_dir):
    star_df = materialize(publish_star_schema(spark, data_dir))
    surrogate_keys = [dimension.key for dimension in DIMENSIONS]
    assert_matches_sql(
        star_df.drop(*surrogate_keys),
        with_common_ctes(EXAMS_WITH_LATEST_PATIENT),
        data_dir,
    )
    for dimension in DIMENSIONS:
        members = bag(star_df, dimension.key, *dimension.identity)
        assert (
            len(members)
            == len({member[0] for member in members} - {None})
            == len({m[1:] for m in members})
        )


def test_late_arriving_patient_keeps_surrogate_key_and_batch_retry_is_idempotent(
    spark, lake, monkeypatch
):
    def load_batch(batch_name, exams, patients):
        load_star(
            make_exams_df(spark, exams),
            make_patients_df(spark, patients),
            lake,
            batch_name,
        )
        return bag(read_star(spark, lake), "id_paciente", "patient_key", "cd_uf")

    [(_, key, state)] = load_batch("first", [exam("late")], [patient("other")])
    initial_files = set(Storage(spark).data_files(lake.service_table(FACT_TABLE_PATH)))
    second_batch = [exam("late")], [
        patient("late"),
        patient("late", cd_uf="RJ", dt_carga=DEFAULT_LOAD_DATE + timedelta(7)),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(star, "append_table", fail)
        load_batch("second", *second_batch)
    assert state is None and load_batch("second", *second_batch) == load_batch(
        "second", *second_batch
    ) == {("late", key, "RJ"): 2}
    assert initial_files < set(
        Storage(spark).data_files(lake.service_table(FACT_TABLE_PATH))
    )
