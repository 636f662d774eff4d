"""Tests for the audits on small inputs, with hand-computed expected results. All data quality issues are synthetic."""

from tests.builders import PATIENT_HEADER, exam, patient
from tests.worked_examples import day, result


def test_files_are_routed_by_first_matching_rule(run):
    names = ["A_EXAMES_2.csv", "A__1.csv", "A_t.CSV", "old/A_t.csv"]
    files = {(name, 0): ["x", " ", "ã"] for name in names}
    assert run("stage_file_routing", files=files) == [
        (names[0], day(0), "load", "exames", "history-20240304", 1, 7),
        (names[1], day(0), "unroutable", None, "history-20240304", 1, 7),
        (names[2], day(0), "not_csv", None, "history-20240304", 1, 7),
        (names[3], day(0), "subfolder", None, None, 1, 7),
    ]


def test_header_drift_treats_quoted_field_as_one_column(run):
    drifted_header = PATIENT_HEADER.replace(
        "ID_PACIENTE|IC_SEXO", "ic_sexo|id_paciente"
    ).replace("CD_UF", '"X|Y"')
    files = {
        ("A_Pacientes.csv", 0): ["", "\ufeff" + PATIENT_HEADER],
        ("A_Pacientes.csv", 1): [drifted_header],
    }
    assert run(
        "stage_header_drift",
        files=files,
        columns="missing_columns extra_columns reordered",
    ) == [
        ("", "", False),
        ("cd_uf", "x|y", True),
    ]


def test_malformed_line_check_ignores_quoted_delimiters(run):
    files = {("A_t.csv", 0): ["x|y", '"a|b"|c', "a", " ", "a|b|", "x|y"]}
    assert run(
        "stage_malformed_lines",
        files=files,
        columns="line_no problem expected_fields found_fields",
    ) == [
        (3, "too_few_fields", 2, 1),
        (5, "too_many_fields", 2, 3),
        (6, "repeated_header", 2, 2),
    ]


def test_redelivered_file_is_compared_with_previous_delivery_as_multiset(run):
    files = {
        ("f", 0): ["a", "a", "b"],
        ("f", 1): ["b", "a", "a"],
        ("f", 2): ["a", "B", "c", "c"],
        ("g", 2): ["a"],
    }
    assert run("redelivered_file_changes", files=files) == [
        ("f", day(1), day(0), 3, 0, 0, True),
        ("f", day(2), day(1), 1, 3, 2, False),
    ]


def test_reject_reasons_group_rows_by_missing_field_combination(run):
    exams = [
        exam(" "),
        exam(de_resultado="\t"),
        exam("", de_exame=None),
        exam(None, de_exame="", dt_carga=day(7)),
    ]
    assert run("reject_reasons", exams, [patient(cd_uf=None)]) == [
        ("exames", "de_resultado", 1, 0.25, day(0), day(0)),
        ("exames", "id_paciente,de_exame", 2, 0.5, day(0), day(7)),
    ]


def test_load_alerts_only_when_reject_rate_exceeds_twice_that_of_previous_four_loads(
    run,
):
    reject_counts = [1, 2, 1, 0, 1, 3]
    patients = [
        patient(None if n < reject_count else "p", dt_carga=day(load_offset))
        for load_offset, reject_count in enumerate(reject_counts)
        for n in range(10)
    ]
    assert [row[-2:] for row in run("load_quality_trend", patients=patients)] == [
        (None, False),
        (0.1, False),
        (0.15, False),
        (0.133333, False),
        (0.1, False),
        (0.1, True),
    ]


def test_column_profile_distinguishes_null_from_empty_and_breaks_ties_by_text(run):
    rows = run(
        "raw_column_profile",
        patients=[patient(cd_uf=state) for state in (None, "", "ão", "ão", "RJ", "RJ")],
    )
    assert ("pacientes", "cd_uf", 6, 1, 1, 3, 2, "RJ", 2) in rows
    assert ("exames", "de_exame", 0, 0, 0, 0, None, None, 0) in rows


def test_format_violations_flag_values_just_out_of_bounds(run):
    valid_id = "a" * 32
    patients = [
        patient(valid_id, aa_nascimento=year)
        for year in ("1899", "1900", "2024", "2025", "AAAA", "")
    ]
    assert run(
        "format_violations", [result(valid_id, 0, 1), result(valid_id, 1, 1)], patients
    ) == [
        ("exames", "dt_coleta", "2024-03-05", 1, day(0)),
        ("pacientes", "aa_nascimento", "1899", 1, day(0)),
        ("pacientes", "aa_nascimento", "2025", 1, day(0)),
    ]


JOIN_KEY_EXAMS = [
    *map(exam, ["twice", "twice", "rejected", " Twice", "unknown", "AB"]),
    exam("idle", de_exame=""),
]
JOIN_KEY_PATIENTS = [
    *map(patient, ["twice", "idle", "ab", "Ab"]),
    patient("twice", cd_uf="RJ"),
    patient("rejected", cd_pais=""),
]


def test_exam_counts_reconcile_across_layers(run):
    assert run("layer_reconciliation", JOIN_KEY_EXAMS, JOIN_KEY_PATIENTS) == [
        (day(0), 7, 6, 1, 2, 4, 4, 2)
    ]


def test_orphan_exams_report_first_matching_reason(run):
    assert run(
        "orphan_exams", JOIN_KEY_EXAMS, JOIN_KEY_PATIENTS, columns="id_paciente reason"
    ) == [
        (" Twice", "id_spelling"),
        ("AB", "id_spelling"),
        ("rejected", "patient_rejected"),
        ("unknown", "patient_unknown"),
    ]


def test_orphan_exam_is_reattached_only_when_exactly_one_patient_matches(run):
    rows = run(
        "reattach_orphan_exams",
        JOIN_KEY_EXAMS,
        JOIN_KEY_PATIENTS,
        columns="id_paciente delivered_id",
    )
    assert rows == [("twice", " Twice")]


def test_patients_without_exams_include_those_with_only_rejected_exams(run):
    assert run("patients_without_exams", JOIN_KEY_EXAMS, JOIN_KEY_PATIENTS) == [
        ("Ab", 1, day(0), 0),
        ("ab", 1, day(0), 0),
        ("idle", 1, day(0), 1),
    ]


def test_each_duplicate_patient_key_adds_one_service_row_per_exam(run):
    patients = [*JOIN_KEY_PATIENTS, patient("twice", dt_carga=day(7))]
    assert run("patient_key_fanout", JOIN_KEY_EXAMS, patients) == [
        ("twice", 3, 2, 2, 2, 4)
    ]


def test_rejected_patient_is_recovered_only_by_later_load(run):
    patients = [patient(patient_id, cd_pais=None) for patient_id in ("a", "b", "c", "")]
    patients += [patient("a"), patient("b", dt_carga=day(1))]
    assert run(
        "rejected_patient_recovery",
        patients=patients,
        columns="id_paciente status days_to_recover",
    ) == [
        ("a", "already_valid", None),
        ("b", "recovered", 1),
        ("c", "open", None),
    ]


def test_result_vocabulary_normalizes_case_and_whitespace_but_not_accents(run):
    exams = [
        exam(None, de_resultado=text)
        for text in ("Ausência", " AUSÊNCIA", "ausencia", "1+", " ")
    ]
    assert run("result_vocabulary", exams) == [
        ("ausencia", 1, 1, 1, True),
        ("ausência", 2, 2, 1, False),
    ]


def test_arrival_lag_counts_eight_days_as_late_and_excludes_negative_lags(run):
    exams = [
        *(result("a", -lag, 1) for lag in (-1, 0, 7, 8, 30)),
        exam(dt_coleta="soon"),
    ]
    assert run("arrival_lag_by_origin", exams) == [("WARD", 6, 1, 1, 2, 7, 30, 30)]


def test_unit_conflicts_compare_to_most_frequent_unit_and_break_ties_by_text(run):
    values = [(2, "g"), (4, "g"), (2000, "mg"), (9000, "mg"), (1, "")]
    exams = [result("a", 0, value, de_unidade=unit) for value, unit in values]
    assert run("unit_conflicts", [*exams, exam(de_analito="Ureia")]) == [
        ("Glicose", "g", 2, 2, "g", 1),
        ("Glicose", "mg", 2, 2000, "g", 1000),
    ]


def test_patient_id_linkage_by_shared_panel_requires_six_results(run):
    panels = [("b", 0, 6), ("c", 0, 6), ("c", 1, 5), ("d", 1, 5)]
    exams = [
        result(patient_id, offset, n, de_analito=str(n))
        for patient_id, offset, size in panels
        for n in range(size)
    ]
    assert run("linked_patient_ids", [*exams, exam(" C")]) == [
        (" C", " C", 3),
        ("b", " C", 3),
        ("c", " C", 3),
    ]


def test_analyte_names_of_six_or_more_letters_group_transitively_at_edit_distance_one(
    run,
):
    names = ["Glicose", "Glicose", "Glicos", "glicas", "Ureia", "Ureio"]
    assert run(
        "analyte_spelling_groups", [exam(de_analito=name) for name in names]
    ) == [
        ("Glicos", 1, "Glicose", 3),
        ("Glicose", 2, "Glicose", 3),
        ("Ureia", 1, "Ureia", 1),
        ("Ureio", 1, "Ureio", 1),
        ("glicas", 1, "Glicose", 3),
    ]


def test_masking_matches_placeholders_as_case_sensitive_substrings(run):
    patients = [
        patient(cd_municipio="xMMMMx", aa_nascimento="AAAA"),
        patient(cd_municipio="mmmm", cd_cepreduzido=None),
    ]
    assert run("masking_coverage", patients=patients) == [("BR", "SP", 2, 1, 0, 1, 0.5)]


POSTCODE_GROUP_PATIENTS = [
    patient(str(i), cd_cepreduzido=postcode) for i, postcode in enumerate("aaaaabbbbc")
]


def test_flags_anonymity_groups_with_fewer_than_five_patients(run):
    patients = [
        *POSTCODE_GROUP_PATIENTS,
        *POSTCODE_GROUP_PATIENTS,
        patient("x", cd_municipio="ITU", cd_cepreduzido="d"),
    ]
    assert [row[-4:] for row in run("small_anonymity_groups", patients=patients)] == [
        ("d", 1, 1, 11),
        ("b", 4, 10, 11),
        ("c", 1, 10, 11),
    ]


def test_published_groups_have_at_least_five_patients_and_no_ids(run):
    assert run(
        "publish_anonymous_patients",
        patients=[*POSTCODE_GROUP_PATIENTS, patient("alone", ic_sexo="M")],
    ) == [
        ("F", "1980", "BR", "SP", "SANTOS", None, 5, "postcode"),
        ("F", "1980", "BR", "SP", "SANTOS", "a", 5, "nothing"),
    ]


def test_repair_requires_90_percent_agreement_and_imputes_all_fields_or_none(run):
    reference_exams = (
        [exam("a")] * 9
        + [exam("b")] * 8
        + [exam(patient_id, de_origem="POST") for patient_id in "ab"]
    )
    rejected_exams = [
        exam("a", de_origem="", de_exame=None),
        exam("b", de_origem=None, de_exame=""),
        exam("c", de_exame="", de_analito=""),
    ]
    columns = "id_paciente de_origem de_exame repaired"
    assert run(
        "repair_rejected_exams", reference_exams + rejected_exams * 2, columns=columns
    ) == [
        ("a", "WARD", "Panel", True),
        ("b", None, "", False),
        ("c", "WARD", "", False),
    ]
