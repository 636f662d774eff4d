"""Tests for the analyses on small inputs, with hand-computed expected results at rule boundaries."""

import random
from datetime import date

from tests.builders import exam, patient
from tests.worked_examples import day, result, virus_test_result


def build_load_batches(*means, analyte="Glicose", spread=0.1):
    """Build one weekly load of 150 normally distributed values for each mean."""
    rng = random.Random(1)
    return [
        exam(
            de_analito=analyte,
            de_resultado=f"{mean * rng.gauss(1, spread):.2f}",
            dt_carga=day(7 * week),
        )
        for week, mean in enumerate(means)
        for _ in range(150)
    ]


def test_drift_alerts_flag_only_shifted_loads_without_changing_earlier_rows(run):
    rows = run("analyte_drift_alerts", build_load_batches(*[90] * 8, 900, 900))
    assert [row[-1] for row in rows] == [False] * 8 + [True] * 2
    assert rows[0] == (day(0), "Glicose", "mg/dL", 150, 0, None, False)
    assert run("analyte_drift_alerts", build_load_batches(*[90] * 8)) == rows[:8]


def test_drift_alerts_flag_drop_in_constant_series(run):
    rows = run(
        "analyte_drift_alerts",
        build_load_batches(100, 100, 1, spread=0),
        columns="dt_carga stability_index alert",
    )
    # All values change bins: 2 * (1 - 0.005) * ln(1 / 0.005).
    assert rows == [
        (day(0), None, False),
        (day(7), 0, False),
        (day(14), 10.543652, True),
    ]


def test_reference_intervals_keep_values_at_three_stddevs_and_require_120_values(run):
    boundary_exams = [
        exam(de_resultado=value)
        for value in ["26,9"] * 7 + ["27,1"] * 113 + ["27,3"] * 7
    ]
    exams_with_outliers = [
        exam(de_analito="Ureia", de_resultado=value)
        for value in ["5"] * 118 + ["6", "900"]
    ]
    assert run(
        "trimmed_reference_intervals",
        boundary_exams + exams_with_outliers + [exam(de_analito="Few")] * 119,
    ) == [
        ("Glicose", "mg/dL", 127, 127, 0, 26.9, 27.3),
        ("Ureia", "mg/dL", 120, 118, 2, 5, 5),
    ]


def test_care_episodes_split_on_gaps_over_fourteen_days(run):
    exams = [
        result("a", 0, 1),
        result("a", 0, 1),
        result("a", 14, 1, de_origem="POST"),
        result("a", 29, 1),
    ]
    assert run("care_episodes", [*exams, exam("a", dt_coleta="31/02/2024")]) == [
        ("a", 1, day(0), day(14), 2, 3, 2),
        ("a", 2, day(29), day(29), 1, 1, 1),
    ]


def test_result_jumps_include_exact_doubling_or_halving_within_seven_days(run):
    measurements = [
        (0, "0,1"),
        (0, "0,05"),
        (7, "0,2"),
        (8, "0,1"),
        (9, "0,199999"),
        (17, "9"),
    ]
    exams = [result("a", offset, value) for offset, value in measurements]
    assert run(
        "result_jumps",
        exams,
        columns="collected_on result_value previous_on previous_value",
    ) == [
        (day(7), 0.2, day(0), 0.1),
        (day(8), 0.1, day(7), 0.2),
    ]


INFECTION_TEST_RESULTS = [
    *(
        virus_test_result("a", *test)
        for test in [(-3, False), (0, True), (0, False), (4, False), (9, True)]
    ),
    *(virus_test_result("b", *test) for test in [(1, True), (3, True)]),
    *(virus_test_result("c", *test) for test in [(0, True), (8, False)]),
    virus_test_result("never", 0, False),
]


def test_clearance_date_is_first_negative_day_after_first_positive(run):
    assert run("days_to_negative", INFECTION_TEST_RESULTS) == [
        ("a", day(0), day(4), True, 4, True),
        ("b", day(1), None, False, 2, False),
        ("c", day(0), day(8), True, 8, False),
    ]


def test_clearance_curve_censors_patients_lost_to_follow_up(run):
    march = date(2024, 3, 1)
    assert run("clearance_curve", INFECTION_TEST_RESULTS) == [
        (march, 2, 0, 1, 3, 1),
        (march, 4, 1, 0, 2, 0.5),
        (march, 8, 1, 0, 1, 0),
    ]


def test_antibody_weeks_are_relative_to_first_positive_date(run):
    tests = [
        ("a", -1, "Não reagente"),
        ("a", 6, "Reagente"),
        ("b", 7, "Não reagente"),
        ("b", 8, "Reagente"),
    ]
    antibodies = [
        result(*test, de_analito="COVID-19 IgG")
        for test in [*tests, ("never", 0, "Reagente")]
    ]
    assert run("antibody_response", INFECTION_TEST_RESULTS + antibodies) == [
        (None, 1, 1, 1),
        (-1, 1, 0, 0),
        (0, 2, 1, 0.5),
        (1, 1, 1, 1),
    ]


def test_lab_window_spans_14_days_before_to_27_days_after_first_positive(run):
    lab_results = [result("a", offset, offset) for offset in (-15, -14, -8, 27, 28)] + [
        result("never", 0, 5)
    ]
    assert run("labs_around_first_positive", INFECTION_TEST_RESULTS + lab_results) == [
        ("Glicose", "mg/dL", -2, 2, 1, -14),
        ("Glicose", "mg/dL", 3, 1, 1, 27),
    ]


def test_order_within_two_days_counts_as_early_repeat(run):
    exams = [result("a", offset, 1) for offset in (0, 0, 2, 5)] + [result("b", 1, 1)]
    assert run("early_repeat_orders", exams) == [("Panel", 2, 4, 1, 0.25)]


def test_weekly_positivity_starts_on_monday_and_counts_patients_in_each_of_their_states(
    run,
):
    exams = [
        virus_test_result("a", 0, False),
        virus_test_result("a", 6, True),
        virus_test_result("b", 6, False),
        virus_test_result("b", 7, True),
    ]
    assert run(
        "weekly_positivity_by_state",
        exams,
        [patient("a"), patient("a", cd_uf=""), patient("b")],
    ) == [
        ("BR", None, day(0), 1, 1, 1),
        ("BR", "SP", day(0), 2, 1, 0.5),
        ("BR", "SP", day(7), 1, 1, 1),
    ]


def test_age_bands_end_at_119(run):
    birth_years = {"a": "1905", "b": "1904", "c": " 1984 ", "never": "1975"}
    patients = [
        patient(patient_id, aa_nascimento=year)
        for patient_id, year in birth_years.items()
    ]
    assert run("positivity_by_age_and_sex", INFECTION_TEST_RESULTS, patients) == [
        (None, "F", 1, 1, 1),
        (40, "F", 2, 1, 0.5),
        (110, "F", 1, 1, 1),
    ]


def test_rolling_average_spans_seven_calendar_days(run):
    exams = (
        [result("a", 0, 1)] * 7
        + [result("a", 6, 1)] * 13
        + [result("b", 6, 1)]
        + [result("a", 7, 1)] * 7
    )
    assert run("daily_volume_trend", exams) == [
        ("WARD", day(0), 7, 1, 1, 7),
        ("WARD", day(6), 14, 2, 3, 21),
        ("WARD", day(7), 7, 1, 3, 28),
    ]


def test_quartiles_use_observed_values_without_interpolation(run):
    exams = [
        exam(de_resultado=value) for value in ("1", "1,0", "3", "5", "5.0", "<9")
    ] + [exam(de_unidade=None)]
    assert run("analyte_statistics", exams) == [
        ("Glicose", "", 1, 90, 90, 90, None, 90, 90, 90),
        ("Glicose", "mg/dL", 5, 1, 5, 3, 2, 1, 3, 5),
    ]


def test_reference_range_bounds_are_inclusive(run):
    boundary_exams = [
        exam(de_resultado=value) for value in ("69,9", "70", "99", "99,1")
    ]
    other_range_exams = [
        exam(de_valor_referencia=reference_range)
        for reference_range in ("< 90", "normal")
    ]
    assert run("out_of_range_rates", boundary_exams + other_range_exams) == [
        ("WARD", "Glicose", 5, 1, 1, 0.4)
    ]


def test_correlations_require_thirty_shared_patients(run):
    values = {"A": range(30), "B": range(60, 0, -2), "C": range(29), "D": [7] * 30}
    exams = [
        result(str(n), 0, value, de_analito=name)
        for name in values
        for n, value in enumerate(values[name])
    ]
    assert run(
        "analyte_correlations",
        exams,
        columns="analyte_a analyte_b patients correlation",
    ) == [
        ("A", "B", 30, -1),
        ("A", "D", 30, None),
        ("B", "D", 30, None),
    ]


def test_latest_results_rank_by_collection_date_then_load_date_then_text(run):
    exams = [
        exam(dt_coleta="31/01/2024"),
        result("p1", 0, 9),
        *(result("p1", 0, n, dt_carga=day(7)) for n in (10, 2)),
    ]
    assert run("latest_results", exams) == [
        ("p1", "Glicose", day(0), "2", "mg/dL", date(2024, 1, 31), 4)
    ]


def test_blood_panel_pivot_averages_repeated_results_and_ignores_other_spellings(run):
    values = [
        ("Hemoglobina", 12),
        ("Hemoglobina", 12),
        ("Hemoglobina", 15),
        ("Plaquetas", 200),
        ("hemoglobina", 1),
    ]
    exams = [result("a", 0, value, de_analito=name) for name, value in values]
    assert run("blood_panel_wide", exams) == [("a", day(0), 13, *[None] * 6, 200, 4)]


def test_parses_results_and_reference_ranges_into_typed_columns(run):
    range_by_result = {
        "-1,5": "1 a 2,5",
        "< 0,3": "< 4",
        ">7": "> 3",
        "Turvo": "claro",
        "1.234,5": "1 - 2",
    }
    exams = [
        exam(de_resultado=value, de_valor_referencia=reference_range)
        for value, reference_range in range_by_result.items()
    ]
    assert run(
        "typed_exam_results", exams, columns="result_kind result_value ref_low ref_high"
    ) == [
        ("above_limit", 7, 3, None),
        ("below_limit", 0.3, None, 4),
        ("number", -1.5, 1, 2.5),
        ("other", None, None, None),
        ("qualitative", None, None, None),
    ]


def test_qualitative_rollup_sums_results_and_counts_distinct_patients(run):
    patients = [patient(), patient(), patient(cd_uf="")]
    assert run(
        "qualitative_counts_rollup", [exam(de_resultado="Turvo"), exam()], patients
    ) == [
        ("Glicose", "all", None, None, 3, 1),
        ("Glicose", "country", "BR", None, 3, 1),
        ("Glicose", "state", "BR", None, 1, 1),
        ("Glicose", "state", "BR", "SP", 2, 1),
    ]


def test_top_results_break_ties_by_text_and_include_lower_ranks_in_share_denominator(
    run,
):
    assert run(
        "top_results_per_analyte",
        [exam(de_resultado=text) for text in ("d", " D", "c", "b", "a", "1")],
    ) == [
        ("Glicose", 1, "d", 2, 0.4),
        ("Glicose", 2, "a", 1, 0.2),
        ("Glicose", 3, "b", 1, 0.2),
    ]


def test_frequent_exam_sets_include_exactly_two_percent_support(run):
    visits = {"A": range(100), "B": range(2), "C": range(1)}
    exams = [
        exam(str(visit), de_exame=name) for name in visits for visit in visits[name]
    ]
    assert run("frequent_exam_sets", exams) == [
        (["A"], 1, 100, 1),
        (["A", "B"], 2, 2, 0.02),
        (["B"], 1, 2, 0.02),
    ]


def test_regression_requires_ten_ages_per_sex(run):
    demographics = [(f"{sex}{age}", sex, age) for sex in "FM" for age in range(20, 30)]
    patients = [
        patient(patient_id, ic_sexo=sex, aa_nascimento=str(2024 - age))
        for patient_id, sex, age in demographics
    ]
    exams = [
        result(patient_id, 0, 5 + 2 * age + 3 * (sex == "M"))
        for patient_id, sex, age in demographics
    ]
    below_threshold_exams = [row | {"de_analito": "Ureia"} for row in exams[1:]]
    assert run(
        "analyte_age_sex_regression", exams + below_threshold_exams, patients
    ) == [("Glicose", "mg/dL", 20, 5, 2, 3)]


PATIENT_STATE_CHANGES = [
    patient(cd_uf=state, dt_carga=day(load_offset))
    for state, load_offset in [("SP", 0), ("RJ", 0), ("SP", 7), ("RJ", 14), ("SP", 21)]
]


def test_patient_history_creates_versions_only_for_changes_including_reverts(run):
    assert run(
        "patient_history",
        patients=PATIENT_STATE_CHANGES,
        columns="version_no cd_uf valid_from valid_to",
    ) == [
        (1, "SP", day(0), day(14)),
        (2, "RJ", day(14), day(21)),
        (3, "SP", day(21), None),
    ]


def test_as_of_join_uses_patient_record_at_exam_load_date(run):
    exams = [exam(dt_carga=day(load_offset)) for load_offset in (-1, 13, 14)]
    assert run(
        "exams_with_patient_as_of",
        exams,
        PATIENT_STATE_CHANGES,
        columns="dt_carga patient_load cd_uf",
    ) == [
        (day(-1), None, None),
        (day(13), day(7), "SP"),
        (day(14), day(14), "RJ"),
    ]
