"""Reports on lab results, virus tests, workload and patient timelines."""

from pyspark.sql import DataFrame, SparkSession

from labstrata.clinical import (
    cohorts,
    distributions,
    observations,
    positivity,
    qualitative,
    terms,
    timelines,
    workload,
)
from labstrata.hospital import EXAMS
from labstrata.plans.inputs import (
    AS_OF_DATE,
    exams,
    create_lake,
    patients,
    uncleaned_exams,
)
from labstrata.sources.tables import read_table, write_table


def typed_exam_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the valid exams with typed dates, results and reference ranges.

    `result_kind` classifies results as numeric, detection limit, qualitative or other. Malformed
    strings parse to null instead of raising, and the original columns are kept alongside the typed ones.
    """
    path = create_lake(spark).curated_table(EXAMS.name, "typed")
    write_table(observations.parse_results(exams(spark, data_dir)), path)
    return read_table(spark, path)


def blood_panel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot blood counts to one row per patient and day, with one column per analyte.

    The wide format is intended for models and charts. Each column holds the daily mean, or null if
    the analyte wasn't measured.
    """
    return observations.build_blood_panels(uncleaned_exams(spark, data_dir))


def qualitative_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each analyte's qualitative results by state, with country subtotals and grand totals.

    `area_level` distinguishes a total from an unknown state. `record_count` counts service rows and
    is additive across levels, while `patients` is a distinct count of IDs.
    """
    return qualitative.counts_by_area(patients(spark, data_dir), exams(spark, data_dir))


def top_results_per_analyte(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent qualitative results for each analyte.

    `share` is relative to all of the analyte's qualitative results, so it also shows top-three coverage.
    """
    return qualitative.top_results(exams(spark, data_dir))


def harmonize_result_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each free-text result to a standard term, such as positive or not done.

    Sources use `detectado`, `reagente` or `++` for the same result. Returns one row per analyte and
    text with its `meaning` and the matching rule (`matched_by`), for joining back to the exams.
    """
    return terms.build_term_mapping(exams(spark, data_dir))


def weekly_positivity_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly virus test positivity rate by state.

    Counts patients rather than tests, so retesting doesn't bias the rate. Weeks start on Monday,
    and inconclusive tests are excluded.
    """
    return positivity.weekly_by_state(patients(spark, data_dir), exams(spark, data_dir))


def positivity_by_age_and_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of tested patients who were ever positive, by age band and sex.

    Age bands are ten years wide. Patients with a masked or invalid birth year, or an unknown sex,
    are grouped under null.
    """
    return positivity.by_age_and_sex(
        patients(spark, data_dir), exams(spark, data_dir), AS_OF_DATE.year
    )


def days_to_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each positive patient's first positive test to their next negative.

    Patients who never `cleared` are censored at their last test. `positive_again` flags a relapse
    or reinfection.
    """
    return positivity.days_to_negative(exams(spark, data_dir))


def match_cases_to_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a study cohort that matches positive cases to never-positive controls.

    Pairs match on sex, birth decade, country and state, and were tested at most two weeks apart.
    Matching is without replacement and maximizes the number of pairs. Unmatched cases get nulls.
    """
    path = create_lake(spark).service_table("cohort")
    write_table(
        cohorts.match_cases(exams(spark, data_dir), patients(spark, data_dir)), path
    )
    return read_table(spark, path)


def clearance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of patients still positive on each day after their first positive test.

    Returns one row per onset month and follow-up day, as a guide to isolation periods and retest
    timing.
    """
    return positivity.clearance_curve(exams(spark, data_dir))


def antibody_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of patients with antibodies, by week relative to their first positive virus test.

    This shows how soon an antibody test can confirm an infection.
    """
    return positivity.antibody_response(exams(spark, data_dir))


def labs_around_first_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each analyte's median by week relative to the patient's first positive virus test.

    The window runs from two weeks before the test to the fourth week after it, showing which
    analytes an infection affects and how soon they return to baseline.
    """
    return positivity.labs_around_onset(exams(spark, data_dir))


def daily_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume per origin, with a seven-day moving average and a running total.

    Returns one row per origin and day with results. The average is over calendar days, so days
    without results lower it.
    """
    return workload.volume_trend(exams(spark, data_dir))


def early_repeat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each exam is reordered for the same patient within two days.

    Few results change that quickly, so a high repeat rate suggests avoidable lab work.
    """
    return workload.repeat_orders(exams(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per origin and month, and estimate distinct patients from the sketches alone.

    Distinct counts aren't additive, but sketches can be merged, so new rollups never rescan the
    exams. `group_level` gives each row's aggregation level. `results` is exact, and `patients` is
    accurate to within a few percent.
    """
    path = create_lake(spark).service_table("monthly_summaries")
    write_table(workload.monthly_summaries(exams(spark, data_dir)), path)
    return workload.combine_summaries(read_table(spark, path))


def frequent_exam_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sets of exams that are ordered together in at least 2% of all visits.

    A visit is one patient-day. These frequent itemsets are candidates for standard order panels;
    their counts are exact.
    """
    return workload.frequent_exam_sets(exams(spark, data_dir))


def analyte_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of the numeric results for each analyte and unit.

    Returns the count, min, max, mean, sample standard deviation and discrete (non-interpolated)
    quartiles. Detection limits such as `<0,3` are excluded.
    """
    return distributions.series_statistics(uncleaned_exams(spark, data_dir))


def approx_result_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each analyte per load, to monitor instrument drift.

    Returns the 5th, 50th and 95th percentiles per load, analyte and unit, computed in a single pass.
    """
    return distributions.percentiles_per_load(uncleaned_exams(spark, data_dir))


def analyte_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loads in which an analyte's distribution has drifted from earlier loads.

    A recalibrated instrument or a wrong unit shifts a whole load. Returns one row per load, analyte
    and unit with the drift magnitude and whether it needs review.
    """
    return distributions.drift_per_load(uncleaned_exams(spark, data_dir))


def out_of_range_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each analyte falls outside its reported reference range, per origin.

    Each value is checked against the range delivered with it, bounds inclusive. An unusual rate
    means the origin has sicker patients or incorrect ranges.
    """
    return distributions.out_of_range_rates(uncleaned_exams(spark, data_dir))


def trimmed_reference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each analyte's reference interval from routine results after removing outliers.

    Values more than three standard deviations from the mean are removed until none remain, and the
    interval is the central 95% of the rest. It requires at least 120 values and can be compared with
    the reported range.
    """
    return distributions.estimate_reference_intervals(uncleaned_exams(spark, data_dir))


def analyte_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between numeric analytes across patients.

    Values are averaged per patient first, so frequently tested patients don't dominate. Each pair
    requires at least 30 patients with both analytes.
    """
    return distributions.series_correlations(uncleaned_exams(spark, data_dir))


def latest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest result for each patient and analyte, as shown on a patient's chart.

    Recency is determined by collection date, then by load. Each row also includes when the analyte
    was first measured and the number of measurements.
    """
    return timelines.latest_results(exams(spark, data_dir))


def result_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that double or halve within a week, indicating an acute change or an error.

    Each patient's daily maximum is compared with that of their previous test day for the same
    analyte and unit, and both values are returned.
    """
    return timelines.result_jumps(uncleaned_exams(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's tests into care episodes, split on gaps of more than two weeks.

    The lake has no admissions data, so episodes serve as a proxy. Each has a start and end date,
    and counts of days, results and origins.
    """
    return timelines.care_episodes(exams(spark, data_dir))
