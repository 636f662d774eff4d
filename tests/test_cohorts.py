"""Tests for case-control matching, checked against an augmenting-path reference implementation."""

import random
from datetime import date, timedelta

from labstrata.clinical.cohorts import match_cases
from tests.builders import (
    DEFAULT_LOAD_DATE,
    bag,
    make_exams_df,
    patient,
    make_patients_df,
)
from tests.worked_examples import virus_test_result


def max_matching_size(eligible_controls):
    case_by_control = {}

    def try_augment(case, visited):
        for control in eligible_controls[case]:
            if control not in visited:
                visited.add(control)
                if control not in case_by_control or try_augment(
                    case_by_control[control], visited
                ):
                    case_by_control[control] = case
                    return True
        return False

    return sum(try_augment(case, set()) for case in eligible_controls)


def test_matching_maximizes_pair_count_regardless_of_row_order(spark, no_broadcast):
    rng = random.Random(5)
    cases, candidates = (
        {f"{prefix}{n}": (rng.choice("FM"), rng.randrange(200)) for n in range(90)}
        for prefix in "+-"
    )
    subjects = cases | candidates
    eligible_controls = {
        case: [
            control
            for control, (control_sex, control_day) in candidates.items()
            if control_sex == sex and abs(control_day - day) <= 14
        ]
        for case, (sex, day) in cases.items()
    }
    exams = [
        virus_test_result(patient_id, day, patient_id in eligible_controls)
        for patient_id, (_, day) in subjects.items()
    ]
    patients = [
        patient(patient_id, ic_sexo=sex) for patient_id, (sex, _) in subjects.items()
    ]
    cohort_df = match_cases(
        make_exams_df(spark, exams), make_patients_df(spark, patients)
    )
    pairs = list(bag(cohort_df, "case_id", "control_id").elements())
    matched_controls = [control for _, control in pairs if control]
    assert sorted(case for case, _ in pairs) == sorted(eligible_controls)
    assert all(control in [None, *eligible_controls[case]] for case, control in pairs)
    assert (
        len(set(matched_controls))
        == len(matched_controls)
        == max_matching_size(eligible_controls)
        < len(eligible_controls)
    )
    assert bag(
        match_cases(
            make_exams_df(spark, exams[::-1] * 2), make_patients_df(spark, patients * 2)
        )
    ) == bag(cohort_df)


def test_matching_uses_fourteen_day_window_and_latest_patient_record_for_eligibility(
    spark,
):
    exams = [
        virus_test_result("a", -30, False),
        virus_test_result("a", 0, True),
        virus_test_result("b", 0, True),
    ]
    exams += [
        virus_test_result("near", 14, False),
        virus_test_result("far", -15, False),
        virus_test_result("far", 0, False),
    ]
    exams += [
        virus_test_result("older", 0, False),
        virus_test_result("withheld", 0, True),
    ]
    patients = [
        patient("a", aa_nascimento="1989"),
        *map(patient, ["b", "near", "far", "withheld"]),
    ]
    patients += [
        patient("older", aa_nascimento="1979"),
        patient("withheld", aa_nascimento="AAAA", dt_carga=date.max),
    ]
    cohort_df = match_cases(
        make_exams_df(spark, exams), make_patients_df(spark, patients)
    )
    assert bag(cohort_df, "birth_decade", "case_day", "control_id", "control_day") == {
        (1980, DEFAULT_LOAD_DATE, "near", DEFAULT_LOAD_DATE + timedelta(14)): 1,
        (1980, DEFAULT_LOAD_DATE, None, None): 1,
    }
